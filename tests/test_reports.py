"""Test reports on small synthetic tables against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from billdock.reports import queries as reports
from tests.builders import make_extract_rows, make_record, make_rows, values

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


def test_savings_subtotals_count_multi_month_bills_once(spark, tables_of):
    extract_rows = make_extract_rows(
        make_record(ppo_network="N", bill_date_inserted="20240131", ppo_discount="5"),
        make_record(ppo_network="N", bill_date_inserted="20240301", allowed="20"),
        make_record(
            bill_number="B2", bill_date_inserted="20240101", charges="", allowed=""
        ),
    )
    report_df = reports.network_savings_report(
        spark, tables_of(extract_records=extract_rows)
    )
    assert values(
        report_df,
        "level",
        "ppo_network",
        "month",
        "n_bills",
        "total_ppo_discount",
        "savings_rate",
    ) == [
        (0, None, None, 2, 5, 0.5),
        (1, "", None, 1, 0, None),
        (1, "N", None, 1, 5, 0.5),
        (2, "", None, 1, 0, None),
        (2, "N", None, 1, 5, 0.5),
        (3, "", JANUARY, 1, 0, None),
        (3, "N", JANUARY, 1, 5, 0.2),
        (3, "N", MARCH, 1, 0, 0.8),
    ]


def test_reason_code_counts_once_per_line_with_full_reduction(spark, tables_of):
    def make_record_with_reason_codes(reason_codes: str, **fields: str) -> str:
        return make_record(**fields)[:-24] + reason_codes

    extract_rows = make_extract_rows(
        make_record_with_reason_codes("A1  0012A1  a1", reviewed_state="tx"),
        make_record_with_reason_codes("    A1", reviewed_state="TX"),
    )
    usage_df = reports.state_reason_code_usage(
        spark, tables_of(extract_records=extract_rows)
    )
    assert sorted(usage_df.collect()) == [
        ("TX", "A1", 2, 1, 40),
        ("TX", "a1", 1, 1, 20),
    ]


def test_turnaround_days_exclude_unpaid_and_prepaid_bills(spark, tables_of):
    paid_dates = ["", "20240109", "20240110", "20240112", "20240115", "20240209"]
    bills = [
        make_record(
            bill_number=f"B{day}", received_date="20240110", provider_check_date=day
        )
        for day in paid_dates
    ]
    resent_bill = make_record(
        bill_number="B20240112",
        received_date="20240301",
        provider_check_date="20240302",
    )
    extract_rows = make_extract_rows(
        *bills, resent_bill, make_record(bill_number="NEVER RECEIVED")
    )
    turnaround_df = reports.bill_turnaround(
        spark, tables_of(extract_records=extract_rows)
    )
    assert turnaround_df.collect() == [("", JANUARY, 6, 1, 1, 2, 30, 30)]


def test_batch_overview_lists_imports_with_next_available_ids(spark, tables_of):
    data_dir = tables_of(
        import_batches=make_rows("id client_id", (-4, 1), (-2, 2), (-1, None), (3, 1)),
        client_accounts=make_rows(
            "source_code client_name", ("src_a ", "Own"), ("SRCXA", "Other")
        ),
        bills=make_rows("batch_id total_allowed", (-4, 7), (-4, None), (3, 1)),
    )
    overview_df = reports.import_batch_overview(spark, data_dir)
    assert values(overview_df, "id", *overview_df.columns[5:]) == [
        (-4, "Own", True, 2, 7, -5, -1),
        (-2, "Other", False, 0, 0, -5, -1),
        (-1, None, False, 0, 0, -5, -1),
    ]


def test_next_tax_suffix_increments_highest_valid_suffix(spark, tables_of):
    published_tax_ids = [
        "1-0007",
        "1-0007",
        "1-0002",
        "1-00099",
        "2-9999",
        "3-12",
        "-0000",
        None,
    ]
    data_dir = tables_of(
        providers=make_rows("tax_id", *zip(published_tax_ids)),
        provider_stage=make_rows("tax_id", *zip(["1", "3", None])),
    )
    suffixes_df = reports.next_tax_suffix(spark, data_dir)
    assert sorted(suffixes_df.collect()) == [
        ("", 1, 1, 0),
        ("1", 3, 8, 1),
        ("2", 1, 10000, 0),
        ("3", 0, 0, 0),
    ]


def test_claim_running_cost_sums_dated_bills_including_reversals(spark, tables_of):
    bills = [
        (1, date(2024, 1, 31), 10),
        (1, JANUARY, None),
        (1, MARCH, -4),
        (1, None, 99),
        (9, MARCH, 99),
    ]
    data_dir = tables_of(
        claims=[{"id": 1}],
        bills=make_rows("claim_id date_inserted total_allowed", *bills),
    )
    costs_df = reports.claim_running_cost(spark, data_dir)
    assert sorted(costs_df.collect()) == [
        (1, JANUARY, None, 2, 10, 10),
        (1, MARCH, None, 1, -4, 6),
    ]


def test_top_providers_breaks_ties_by_tax_id_and_computes_share_over_all_providers(
    spark, tables_of
):
    bills = [
        (1, "Z", 5),
        (2, "Z", 5),
        (1, "", 99),
        (1, None, 99),
        *((1, provider, 1) for provider in "JIHGFEDCBA"),
    ]
    data_dir = tables_of(
        client_accounts=[{"id": 1}],
        claims=make_rows("id client_id", (1, 1), (2, 1)),
        bills=make_rows("claim_id provider total_allowed", *bills),
    )
    top_providers = values(
        reports.client_top_providers(spark, data_dir),
        "position",
        "provider",
        "n_claims",
        "share",
    )
    assert top_providers == [
        (1, "Z", 2, 0.5),
        *((n, name, 1, pytest.approx(0.05)) for n, name in enumerate("ABCDEFGHI", 2)),
    ]


def test_charge_outliers_exceed_five_times_lower_median_of_at_least_twenty_prices(
    spark, tables_of
):
    historical_lines = (
        [("A", 20, 2)] * 10
        + [("A", 30, 1)] * 10
        + [("B", 1, 1)] * 19
        + [("B", 1, 0), ("B", -1, 1)]
    )
    billed_lines = [
        ("A", "50", "1"),
        ("A", "150.01", "3"),
        ("A", "999", ""),
        ("B", "999", "1"),
    ]
    data_dir = tables_of(
        extract_records=make_extract_rows(
            *(
                make_record(billed_code=code, charges=total, units=n)
                for code, total, n in billed_lines
            )
        ),
        bill_lines=make_rows("cpt_code charges units", *historical_lines),
    )
    assert reports.charge_outliers(spark, data_dir).collect() == [
        (2, "B1", "A", Decimal("50.0033"), 10, 20)
    ]
