"""Allowance and denial risk models for bill lines."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billdock.functions.numbers import ratio
from billdock.models.line_model import DEFAULT_CUTOFF, build_line_features, predict
from billdock.operators.concurrency import run_concurrently
from billdock.sources.scratch import materialize

RISK_PLACES = 5
# Just below 1, so that casting the charge to a double cannot push an estimate above the original charge.
_MAX_SHARE = 1 - 1e-12


class ScoringResult(NamedTuple):
    """Predictions for lines dated on or after the cutoff, and a single row of evaluation metrics."""

    lines: DataFrame
    quality: DataFrame


def estimate_allowances(
    lines: DataFrame, bills: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> ScoringResult:
    """Predict allowances for lines dated on or after `cutoff`, training on all earlier lines.

    Estimates are expected values, so they can be summed into reserves: payment probability times amount if paid.
    Quality is the mean absolute error as a share of charges, for both the model and a constant-share baseline.
    """
    charges = F.col("charges")
    allowance = F.col("final_allowance")
    share = ratio(allowance, charges)
    features = materialize(
        build_line_features(lines.filter(allowance >= 0), bills, cutoff)
    )
    log_share_preds, payment_preds = run_concurrently(
        lines.sparkSession,
        # Fee schedules, modifiers and discounts are multiplicative, so they are additive in log space.
        lambda: predict(
            features, F.when(allowance > 0, F.log(share)), "gaussian", default=0.0
        ),
        lambda: predict(features, (allowance > 0).cast("int"), "binomial", default=1.0),
    )
    predictions = log_share_preds.join(
        payment_preds.select("id", F.col("prediction").alias("chance")), "id"
    )

    estimate = (
        F.col("chance")
        * F.least(F.exp("prediction"), F.lit(_MAX_SHARE))
        * charges.cast("double")
    )
    scored = predictions.filter(~F.col("is_training")).select(
        "id", "charges", "final_allowance", estimate.alias("predicted_allowance")
    )
    baseline_share = features.filter(F.col("is_training")).agg(F.avg(share)).scalar()
    metrics = scored.withColumn("flat_share", baseline_share).agg(
        F.count("*").alias("n_scored"),
        F.avg(F.abs(ratio(F.col("predicted_allowance"), charges) - share)).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("flat_share") - share)).alias("baseline_error"),
    )
    return ScoringResult(scored, metrics)


def estimate_denial_risks(
    lines: DataFrame, bills: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> ScoringResult:
    """Predict denial probabilities for lines dated on or after `cutoff`, training on earlier lines."""
    is_denied = F.col("final_allowance") == 0
    predictions = predict(
        build_line_features(lines, bills, cutoff),
        is_denied.cast("int"),
        "binomial",
        default=0.5,
    )
    scored = predictions.filter(~F.col("is_training")).select(
        "id",
        is_denied.alias("denied"),
        F.round("prediction", RISK_PLACES).alias("risk"),
    )
    return ScoringResult(scored, compute_auc(scored))


def compute_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a denied line scores above a paid line, with ties counting half."""
    # Risks are rounded, so the unpartitioned window runs over a histogram of bounded size.
    histogram = scored.groupBy(F.round("risk", RISK_PLACES).alias("risk")).agg(
        F.count_if("denied").alias("n_denied"),
        F.count_if(~F.col("denied")).alias("n_paid"),
    )
    n_paid_below = F.sum("n_paid").over(Window.orderBy("risk")) - F.col("n_paid") / 2
    n_denied = F.sum("n_denied")
    n_paid = F.sum("n_paid")
    return histogram.withColumn("wins", F.col("n_denied") * n_paid_below).agg(
        n_denied.alias("n_denied"),
        n_paid.alias("n_paid"),
        ratio(F.sum("wins"), n_denied.cast("double") * n_paid).alias("auc"),
    )
