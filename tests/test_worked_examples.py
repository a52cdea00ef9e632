"""Small synthetic test cases with hand-computed results, including row order where it is guaranteed."""

from datetime import date, datetime
from decimal import Decimal

from billdock.audits import queries as audits
from billdock.audits.headers import header_changes
from billdock.plans import queries as plans
from billdock.reports import queries as reports
from billdock.streaming import queries as streaming
from tests.builders import make_claim, make_extract_rows, make_df, make_record, values


def make_bill(
    bill_id: int,
    bill_number: str,
    allowed: str = "80",
    batch_id: int | None = -18,
    **overrides,
) -> dict:
    row = {
        "id": bill_id,
        "batch_id": batch_id,
        "control_number": bill_number,
        "account_number": f"{bill_number}-01",
    }
    return row | {"total_allowed": Decimal(allowed)} | overrides


def make_bill_line(line_id: int, bill_id: int | None, allowed: str = "80") -> dict:
    return {
        "id": line_id,
        "claim_bill_id": bill_id,
        "final_allowance": Decimal(allowed),
    }


def test_reconciliation_lists_each_mismatch_type_in_account_order(spark, tables_of):
    staged_amounts = {
        "AGREES": ["30", "50"],
        "Z": ["80"],
        "M": ["80"],
        "CENTS": ["0.005"] * 2,
        "NULL": ["80"],
        "ABSENT": ["1"],
    }
    data_dir = tables_of(
        extract_records=make_extract_rows(
            *(
                make_record(bill_number=n, allowed=amount)
                for n in staged_amounts
                for amount in staged_amounts[n]
            )
        ),
        bills=[
            make_bill(-1, "AGREES"),
            make_bill(-2, "Z", "81"),
            make_bill(-3, "M"),
            make_bill(-4, "CENTS", "0.01"),
            make_bill(-5, "NULL", "7", account_number=None),
            make_bill(-6, "ABSENT", batch_id=-1),
        ],
        bill_lines=[
            make_bill_line(1, -1),
            make_bill_line(2, -2),
            make_bill_line(3, -3),
            make_bill_line(4, -3),
            make_bill_line(5, -4, "0.01"),
        ],
    )
    assert audits.reconcile_totals(spark, data_dir).collect() == [
        ("NULL", None, 80, 7, None),
        ("CENTS", "CENTS-01", Decimal("0.02"), Decimal("0.01"), Decimal("0.01")),
        ("M", "M-01", 80, 80, 160),
        ("Z", "Z-01", 80, 81, 80),
    ]
    strict_mismatches_df = audits.reconcile_totals_strict(spark, data_dir)
    assert values(strict_mismatches_df, "bill_number") == [
        "ABSENT",
        "CENTS",
        "M",
        "NULL",
        "Z",
    ]


def test_listings_are_sorted_by_id(spark, tables_of):
    data_dir = tables_of(
        claims=[make_claim(1, "C1")],
        bills=[
            *(make_bill(bill_id, "B", claim_id=1) for bill_id in (-2, -7, -4)),
            make_bill(-9, "NO CLAIM"),
            make_bill(-8, "OTHER", batch_id=-1),
        ],
        bill_lines=[
            make_bill_line(5, -2),
            make_bill_line(9, -8),
            make_bill_line(2, -9),
            make_bill_line(7, -7),
        ],
    )
    assert [
        row.id for row in reports.batch_bill_listing(spark, data_dir).collect()
    ] == [-7, -4, -2]
    assert [
        row.id for row in reports.batch_line_listing(spark, data_dir).collect()
    ] == [2, 5, 7]
    assert [
        row.id for row in reports.latest_lines_top_k(spark, data_dir).collect()
    ] == [9, 7, 5, 2]


def test_purge_preserves_other_batches_and_orphan_rows(spark, tables_of):
    data_dir = tables_of(
        import_batches=[{"id": -18}, {"id": -1}],
        bills=[make_bill(-1, "GOES"), make_bill(-2, "STAYS", batch_id=None)],
        bill_ext=[{"claim_bill_id": -1}],
        bill_lines=[
            make_bill_line(1, -1),
            make_bill_line(2, -2),
            make_bill_line(3, None),
            make_bill_line(4, -99),
        ],
        bill_notes=[{"id": -1, "claim_bill_id": -1}],
    )
    assert sorted(plans.batch_purge(spark, data_dir).collect()) == [
        *(("bill_lines", line_id) for line_id in (2, 3, 4)),
        ("bills", -2),
        ("import_batches", -1),
    ]


def test_reload_reports_each_change_type(spark, tables_of):
    data_dir = tables_of(
        claims=[make_claim(1, "C1")],
        extract_records=make_extract_rows(
            *(
                make_record(bill_number=number)
                for number in ("ADDED", "CHANGED", "SAME", "ELSEWHERE")
            )
        ),
        bills=[
            make_bill(-1, "CHANGED", "79"),
            make_bill(-2, "DROPPED"),
            make_bill(-3, "SAME"),
            make_bill(-4, "ELSEWHERE", batch_id=-1),
        ],
    )
    assert sorted(plans.batch_purge_and_reload(spark, data_dir).collect()) == [
        ("ADDED", 0, 1, None, 80, "added"),
        ("CHANGED", 1, 1, 79, 80, "changed"),
        ("DROPPED", 1, 0, 80, None, "dropped"),
        ("SAME", 1, 1, 80, 80, "same"),
    ]


def test_later_quarter_import_matches_existing_bills_and_providers(spark, tables_of):
    # The amount "x" is intentionally malformed.
    q1_rows = make_extract_rows(
        make_record(),
        make_record(allowed="5"),
        make_record(charges="x"),
        arrived_at=datetime(2024, 3, 31, 23, 59),
    )
    unmatched_record = make_record(bill_number="B2", claim_number="C2")
    q3_rows = make_extract_rows(
        make_record(), unmatched_record, arrived_at=datetime(2024, 7, 1), first_id=9
    )
    data_dir = tables_of(
        claims=[make_claim(1, "C1")], extract_records=q1_rows + q3_rows
    )
    assert sorted(plans.successive_imports(spark, data_dir).collect()) == [
        (-26, date(2024, 7, 1), 2, 0, 0, 0, 1, 1, 0, 0, 0),
        (-25, date(2024, 1, 1), 3, 1, 1, 0, 0, 0, 1, 2, 85),
    ]


def test_stream_emits_each_header_version_once(spark, tables_of):
    records = [
        make_record(),
        make_record(bill_number="B2", claim_number="C2"),
        make_record(),
        make_record(icd9_1="7"),
        make_record(),
        make_record(),
    ]
    headers_df = streaming.stream_header_match(
        spark,
        tables_of(
            claims=[make_claim(4, "c1")], extract_records=make_extract_rows(*records)
        ),
    )
    assert values(headers_df, "bill_number", "icd9_1", "claim_id") == [
        ("B1", "", 4),
        ("B1", "7", 4),
        ("B2", "", None),
    ]


def test_header_diff_ignores_nulls_and_same_file_differences(spark, tables_of):
    file_a_rows = make_extract_rows(
        make_record(icd9_1="1"),
        make_record(bill_number="B2"),
        *(make_record(bill_number="B3", icd9_1=code) for code in "12"),
    )
    file_b_rows = make_extract_rows(
        make_record(icd9_1="2"),
        make_record(bill_number="B2", received_date="20240101"),
        file_name="b",
        first_id=9,
    )
    diff_df = audits.header_diff(
        spark, tables_of(extract_records=file_a_rows + file_b_rows)
    )
    assert values(
        diff_df, "bill_number", "file_a", "file_b", "icd9_1_a", "icd9_1_b"
    ) == [("B1", "a.txt", "b", "1", "2")]


def test_header_changes_compares_value_sets(spark):
    codes_by_bill = {
        "equal": (["a", "b", None], [None, "b", "a"]),
        "gone": (["a"], []),
        "new": ([], ["a"]),
        "null added": (["a"], ["a", None]),
        "null before": ([None], ["b", ""]),
        "values": (["a", "c", "d"], ["a", None]),
    }

    def make_headers(version: int):
        bill_numbers, codes = zip(
            *(
                (number, code)
                for number, versions in codes_by_bill.items()
                for code in versions[version]
            )
        )
        return make_df(
            spark,
            bill_number=bill_numbers,
            code=codes,
            same=[date(2024, 1, 1)] * len(codes),
        )

    assert sorted(
        header_changes(make_headers(0), make_headers(1), ["same", "code"]).collect()
    ) == [
        ("gone", None, "only_old", None, None),
        ("new", None, "only_new", None, None),
        ("null added", "code", "null_only", None, None),
        ("null before", "code", "null_only", None, ""),
        ("values", "code", "value", "c", None),
    ]
    without_null_only_df = header_changes(
        make_headers(0), make_headers(1), ["code"], with_null_only=False
    )
    assert values(without_null_only_df, "bill_number") == ["gone", "new", "values"]


def test_parser_change_check_reports_changed_values_and_rejected_records(
    spark, tables_of
):
    def make_revised_record(
        bill_number: str, new_received_date: str, **fields: str
    ) -> str:
        record = make_record(bill_number=bill_number, **fields)
        return record[:431] + new_received_date + record[439:]

    extract_rows = make_extract_rows(
        make_revised_record(
            "MOVED", "20240202", received_date="20240101", ppo_network="NETWORK123"
        ),
        make_revised_record("REFUSED", "20241399"),
    )
    changes_df = audits.parser_change_check(
        spark, tables_of(extract_records=extract_rows)
    )
    assert sorted(changes_df.collect()) == [
        ("MOVED", "ppo_network", "value", "NETWORK123", "NETWORK1"),
        ("MOVED", "received_date", "value", "2024-01-01", "2024-02-02"),
        ("REFUSED", None, "only_old", None, None),
    ]
