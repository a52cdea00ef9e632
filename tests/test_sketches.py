"""Test approximate queries against exact results."""

from decimal import Decimal
from math import ceil, floor

import pytest

from billdock.audits.queries import approx_dominant_values, approx_field_cardinality
from billdock.reports.prices import CHARGE_QUANTILES, customary_charges
from billdock.reports.queries import approx_charge_quantiles
from billdock.sources.tables import read_table
from tests.builders import table
from tests.comparison import fetch_spec_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_cardinality_is_within_error_tolerance(spark, data_dir):
    estimates = {
        row.layout_row: row
        for row in approx_field_cardinality(spark, data_dir).collect()
    }
    exact_counts = fetch_spec_rows(data_dir, "exact_field_cardinality")
    assert len(estimates) == len(exact_counts)
    for layout_row, n_filled, n_distinct in exact_counts:
        assert estimates[layout_row].n_filled == n_filled
        assert abs(estimates[layout_row].approx_distinct - n_distinct) <= min(
            n_filled, max(2, 0.05 * n_distinct)
        )


def test_dominant_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    estimates = {
        (field, value): n
        for field, value, n in approx_dominant_values(spark, data_dir).collect()
    }
    exact_counts = {
        (field, value): n
        for field, value, n in fetch_spec_rows(data_dir, "exact_value_counts")
    }
    n_records = sum(exact_counts.values()) / 3
    assert {
        key for key, n in exact_counts.items() if key[1] and n >= 0.005 * n_records
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert key[1] and exact_counts[key] >= 0.0025 * n_records >= abs(
            estimate - exact_counts[key]
        )


def test_approx_quantiles_are_actual_charges_within_one_percent_rank_error(
    spark, data_dir
):
    quantiles_by_code = {
        row.cpt_code: row for row in approx_charge_quantiles(spark, data_dir).collect()
    }
    charges_by_code = dict(fetch_spec_rows(data_dir, "sorted_charges"))
    assert quantiles_by_code.keys() == charges_by_code.keys()
    for code, charges in charges_by_code.items():
        row, n = quantiles_by_code[code], len(charges)
        assert (row.n_lines, row.min_charge, row.max_charge) == (
            n,
            charges[0],
            charges[-1],
        )
        assert list(row[2:]) == sorted(row[2:])
        for name, q in CHARGE_QUANTILES.items():
            assert (
                row[name]
                in charges[
                    max(floor((100 * q - 1) * n / 100), 1)
                    - 1 : ceil((100 * q + 1) * n / 100)
                ]
            )


@pytest.mark.parametrize("charge", ["99999999999.9999", "999999999999999.9999"])
def test_extreme_charges_preserve_decimal_precision(spark, tables_of, charge):
    data_dir = tables_of(
        bill_lines=[{"id": 1, "cpt_code": "A", "charges": Decimal(charge)}]
    )
    assert approx_charge_quantiles(spark, data_dir).collect() == [
        ("A", 1, *[Decimal(charge)] * 5)
    ]


def test_extreme_charge_does_not_affect_other_cpt_codes(spark, sample_dir):
    lines_df = read_table(spark, sample_dir, "bill_lines")
    outlier_df = table(
        spark, "bill_lines", [{"id": 0, "cpt_code": "HUGE", "charges": Decimal(10**14)}]
    )
    result_df = customary_charges(lines_df.union(outlier_df)).filter(
        "cpt_code <> 'HUGE'"
    )
    assert set(result_df.collect()) == set(customary_charges(lines_df).collect())
