"""Test models for holdout accuracy, reproducibility and data leakage."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from billdock.models import queries, review, segments
from billdock.sources.tables import read_tables


def test_allowance_model_beats_mean_ratio_baseline_on_holdout(spark, large_sample_dir):
    lines_df, bills_df = read_tables(spark, large_sample_dir, "bill_lines", "bills")
    scored = review.estimate_allowances(lines_df, bills_df)
    predictions = scored.lines.toPandas().astype(float)
    valid_df = lines_df.where("charges > 0 AND final_allowance >= 0")
    assert (
        len(predictions)
        == predictions.id.nunique()
        == valid_df.where("date_of_service >= '2024-01-01'").count()
    )
    assert predictions.predicted_allowance.between(0, predictions.charges).all()

    train_df = valid_df.where("date_of_service < '2024-01-01'")
    (mean_ratio,) = train_df.selectExpr(
        "double(avg(final_allowance / charges))"
    ).first()
    model_mae = (
        (predictions.predicted_allowance - predictions.final_allowance).abs()
        / predictions.charges
    ).mean()
    baseline_mae = (
        (mean_ratio - predictions.final_allowance / predictions.charges).abs().mean()
    )
    assert model_mae <= 0.6 * baseline_mae
    assert predictions.predicted_allowance.sum() == pytest.approx(
        predictions.final_allowance.sum(), rel=0.05
    )
    assert tuple(scored.quality.first()) == pytest.approx(
        (len(predictions), model_mae, baseline_mae)
    )


def test_denial_risk_ranks_denied_lines_above_paid_lines(spark, large_sample_dir):
    scored = review.estimate_denial_risks(
        *read_tables(spark, large_sample_dir, "bill_lines", "bills")
    )
    predictions = scored.lines.toPandas()
    assert predictions.risk.between(0, 1).all()
    paid_risks = predictions.risk[~predictions.denied].to_numpy()
    auc = np.mean(
        [
            np.mean(risk > paid_risks) + np.mean(risk == paid_risks) / 2
            for risk in predictions.risk[predictions.denied]
        ]
    )
    assert auc >= 0.75
    assert scored.quality.first().auc == pytest.approx(auc)
    assert predictions.risk.mean() == pytest.approx(predictions.denied.mean(), abs=0.02)


@pytest.mark.parametrize(
    "estimate", [review.estimate_allowances, review.estimate_denial_risks]
)
def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    spark, sample_dir, estimate
):
    lines_df, bills_df = read_tables(spark, sample_dir, "bill_lines", "bills")
    is_train = F.col("date_of_service") < "2024-01-01"
    masked_lines_df = lines_df.withColumn(
        "final_allowance", F.when(is_train, lines_df.final_allowance).otherwise(0)
    )
    masked_lines_df = masked_lines_df.drop(
        "allowed", "fee_schedule", "ppo_discount", "eob"
    ).repartition(5)
    masked_bills_df = bills_df.drop(
        "total_charges", "total_allowed", "provider_check_amount", "provider_check_date"
    )
    expected_predictions = {
        (row[0], row[-1]) for row in estimate(lines_df, bills_df).lines.collect()
    }
    assert expected_predictions <= {
        (row[0], row[-1])
        for row in estimate(
            masked_lines_df, masked_bills_df.repartition(3)
        ).lines.collect()
    }


@pytest.mark.parametrize(
    ("allowances", "lowest", "highest"),
    [
        ([], 99, 100),
        ([0] * 50, 0, 0),
        ([40], 39, 41),
        ([0] * 45 + [80] * 5, 4, 16),
        ([0, 0, 30, 40, 500], 0, 100),
    ],
)
def test_line_with_missing_features_falls_back_to_mean_allowance(
    spark, tables_of, allowances, lowest, highest
):
    outcomes = [
        (date(2024, 1, 1), 1),
        *((date(2023, 12, 31), allowance) for allowance in allowances),
    ]
    lines = [
        {
            "id": line_id,
            "date_of_service": service_date,
            "charges": Decimal(100),
            "final_allowance": Decimal(allowance),
        }
        for line_id, (service_date, allowance) in enumerate(outcomes)
    ]
    data_dir = tables_of(bill_lines=lines)
    (estimate_row,) = queries.allowance_estimate(spark, data_dir).collect()
    (risk_row,) = queries.line_denial_risk(spark, data_dir).collect()
    assert (
        lowest <= estimate_row.predicted_allowance <= highest
        and 0 <= risk_row.risk <= 1
    )


def test_predicts_near_zero_allowance_for_always_denied_code(spark, tables_of):
    lines = [
        {
            "id": line_id,
            "cpt_code": "PAID" if line_id % 2 else "DENIED",
            "date_of_service": date(2024 if line_id < 2 else 2023, 1, 1),
            "charges": Decimal(100),
            "final_allowance": Decimal(80 * (line_id % 2)),
        }
        for line_id in range(200)
    ]
    denied_row, paid_row = sorted(
        queries.allowance_estimate(spark, tables_of(bill_lines=lines)).collect()
    )
    assert denied_row.predicted_allowance < 2 and 78 < paid_row.predicted_allowance < 81


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query",
    [
        queries.allowance_estimate,
        queries.line_denial_risk,
        queries.provider_billing_segments,
    ],
)
def test_edge_case_inputs_produce_finite_results(request, spark, folder, query):
    rows = query(spark, request.getfixturevalue(folder)).collect()
    assert bool(rows) == (folder == "awkward_dir")
    assert all(np.isfinite(row[-1]) and row[-1] >= 0 for row in rows)


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_segments_are_compact_and_deterministic(request, spark, folder):
    profiles_df = segments.billing_profiles(
        *read_tables(spark, request.getfixturevalue(folder), "bills", "bill_lines")
    )
    segmented_df = segments.with_segments(profiles_df)
    assignments = segmented_df.toPandas()
    features = assignments[list(segments.FEATURES)].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(assignments.segment) == set(range(6))

    centroids = np.array(
        [features[assignments.segment == segment].mean(axis=0) for segment in range(6)]
    )
    nearest_segment = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segment == assignments.segment).mean() >= 0.95
    assert ((features - centroids[assignments.segment]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()
    assert set(segments.with_segments(profiles_df.repartition(7)).collect()) == set(
        segmented_df.collect()
    )


def test_providers_with_identical_billing_profiles_share_a_segment(spark, tables_of):
    data_dir = tables_of(
        bills=[{"id": bill_id, "provider": str(bill_id)} for bill_id in range(3)],
        bill_lines=[
            {"id": bill_id, "claim_bill_id": bill_id, "charges": Decimal(3)}
            for bill_id in range(3)
        ],
    )
    assert [
        row.segment
        for row in queries.provider_billing_segments(spark, data_dir).collect()
    ] == [0, 0, 0]
