"""Test audit queries on small synthetic tables against hand-computed results. Amounts of "x" are intentionally invalid."""

from datetime import datetime
from decimal import Decimal

from billdock.audits import queries as audits
from tests.builders import make_claim, make_extract_rows, make_record, make_rows, values


def test_control_totals_count_blank_rejected_and_duplicate_records(spark, tables_of):
    first_file_rows = make_extract_rows(
        make_record(),
        make_record(),
        None,
        "  ",
        make_record(charges="x"),
        make_record(bill_number="B2", allowed="")[:2700],
    )
    second_file_rows = make_extract_rows(
        make_record(charges="-0.00005") + " ",
        file_name="b",
        arrived_at=datetime(2024, 2, 1),
        first_id=9,
    )
    assert sorted(
        audits.file_control_totals(
            spark, tables_of(extract_records=first_file_rows + second_file_rows)
        ).collect()
    ) == [
        ("a.txt", datetime(2024, 1, 1), 6, 2, 1, 3, 1, 0, 1, 2, 300, 160),
        ("b", datetime(2024, 2, 1), 1, 0, 0, 1, 0, 1, 0, 1, Decimal("-0.0001"), 80),
    ]


def test_lines_per_bill_includes_rejected_and_truncated_records(spark, tables_of):
    extract_rows = make_extract_rows(
        make_record(),
        make_record(charges="x"),
        make_record(bill_sequence_id=""),
        "cut off",
        " ",
    )
    counts_df = audits.lines_per_bill(spark, tables_of(extract_records=extract_rows))
    assert sorted(counts_df.collect()) == [("", 1, 1), ("B1", 3, 2)]


def test_line_amount_balance_flags_differences_and_unparseable_reductions(
    spark, tables_of
):
    extract_rows = make_extract_rows(
        *(
            make_record(review_reductions=amount, ppo_discount="5")
            for amount in ("15", "-15", "", "x")
        )
    )
    unbalanced_df = audits.line_amount_balance(
        spark, tables_of(extract_records=extract_rows)
    )
    assert values(unbalanced_df, "record_id", "difference") == [
        (2, 30),
        (3, 15),
        (4, None),
    ]


def test_truncation_audit_counts_collisions_between_distinct_values(spark, tables_of):
    extract_rows = make_extract_rows(
        *(
            make_record(provider_zip=zip_code)
            for zip_code in ("12345", "123456789", "999990", "")
        )
    )
    truncation_df = audits.truncation_audit(
        spark, tables_of(extract_records=extract_rows)
    )
    assert sorted(truncation_df.collect()) == [
        ("billed_code", 11, 4, 0, 5, 0),
        ("provider_address", 50, 4, 0, 9, 0),
        ("provider_city", 15, 0, 0, 0, 0),
        ("provider_tax_id", 9, 4, 0, 9, 0),
        ("provider_zip", 5, 3, 2, 9, 1),
    ]


def test_header_conflicts_flags_case_and_null_differences_but_not_duplicates(
    spark, tables_of
):
    conflicting_records = (
        make_record(claim_number="c1"),
        make_record(),
        make_record(received_date="20240101"),
    )
    extract_rows = make_extract_rows(
        *conflicting_records, *[make_record(bill_number="B2")] * 2
    )
    conflicts_df = audits.header_conflicts(
        spark, tables_of(extract_records=extract_rows)
    )
    assert conflicts_df.collect() == [("B1", 3, "claim_number,received_date")]


def test_load_completeness_reports_first_failed_check_per_bill(spark, tables_of):
    stored_bills = [
        (1, "B", 80),
        (2, "B", 80),
        (3, "C", 80),
        (4, "D", 80),
        (5, "E", None),
        (6, "F", 80),
        (7, "G", 80),
    ]
    data_dir = tables_of(
        extract_records=make_extract_rows(
            *(make_record(bill_number=number) for number in "ABCDEFG")
        ),
        bills=make_rows("id control_number total_allowed", *stored_bills),
        bill_lines=make_rows(
            "claim_bill_id final_allowance", (4, 40), (4, 40), (5, 80), (6, 80), (7, 80)
        ),
        bill_notes=make_rows("id claim_bill_id", (1, 7), (2, 7)),
    )
    assert sorted(audits.load_completeness_audit(spark, data_dir).collect()) == [
        ("A", 1, 80, 0, None, 0, None, "not_loaded"),
        ("B", 1, 80, 2, 160, 0, None, "loaded_twice"),
        ("C", 1, 80, 1, 80, 0, None, "no_lines"),
        ("D", 1, 80, 1, 80, 2, 80, "line_count_differs"),
        ("E", 1, 80, 1, None, 1, 80, "amount_differs"),
        ("F", 1, 80, 1, 80, 1, 80, "no_note"),
        ("G", 1, 80, 1, 80, 1, 80, "complete"),
    ]


def test_line_reconciliation_reports_differences_for_stored_bills_only(
    spark, tables_of
):
    lines = [(1, 1, 80), (1, 3, 40), (1, 3, 40), (1, 4, None), (1, None, 7)]
    data_dir = tables_of(
        extract_records=make_extract_rows(
            *(make_record(bill_sequence_id=n) for n in "1234"),
            make_record(bill_number="NOT STORED")
        ),
        bills=[{"id": 1, "control_number": "B1"}],
        bill_lines=make_rows("claim_bill_id line_sequence_no final_allowance", *lines),
    )
    assert set(audits.line_level_reconciliation(spark, data_dir).collect()) == {
        ("B1", 2, 1, 0, 80, None, "missing"),
        ("B1", 3, 1, 2, 80, 80, "count_differs"),
        ("B1", 4, 1, 1, 80, None, "amount_differs"),
        ("B1", None, 0, 1, None, 7, "extra"),
    }


def test_duplicate_account_numbers_uses_exact_match_and_groups_nulls(spark, tables_of):
    accounts = [
        ("A", 1),
        ("a", 1),
        ("A", 2),
        ("A ", 1),
        (None, None),
        ("", 1),
        (None, 1),
    ]
    duplicates_df = audits.duplicate_account_numbers(
        spark, tables_of(bills=make_rows("account_number batch_id", *accounts))
    )
    assert set(duplicates_df.collect()) == {("A", 2, 2, 1, 3), (None, 2, 1, 5, 7)}


def test_null_total_matches_only_lines_with_null_amounts(spark, tables_of):
    lines = [
        (1, 5, 4),
        (1, 5, None),
        (2, None, None),
        (3, 5, 0),
        (None, 1, 1),
        (9, 1, 1),
    ]
    data_dir = tables_of(
        bills=make_rows(
            "total_charges total_allowed",
            (10, 4),
            (None, None),
            (5, None),
            (None, None),
        ),
        bill_lines=make_rows("claim_bill_id charges final_allowance", *lines),
    )
    assert sorted(audits.stored_totals_audit(spark, data_dir).collect()) == [
        (3, None, 1, 5, 5, None, 0),
        (4, None, 0, None, None, None, None),
    ]


def test_orphan_audit_checks_only_direct_foreign_keys(spark, tables_of):
    data_dir = tables_of(
        client_accounts=[{"id": 1}],
        claims=make_rows("id client_id", (1, 1), (2, 8)),
        import_batches=make_rows("id client_id", (1, 1), (2, None)),
        bills=make_rows("id claim_id batch_id", (1, 2, 2), (2, None, 7)),
        bill_lines=make_rows("id claim_bill_id", (1, 2), (2, 6)),
        bill_notes=make_rows("id claim_bill_id", (1, 1), (3, None)),
        bill_ext=[{"claim_bill_id": 1}, {"claim_bill_id": 5}],
    )
    assert sorted(audits.orphan_audit(spark, data_dir).collect()) == [
        ("bill_ext.claim_bill_id", 5, 5),
        ("bill_lines.claim_bill_id", 2, 6),
        ("bill_notes.claim_bill_id", 3, None),
        ("bills.batch_id", 2, 7),
        ("bills.claim_id", 2, None),
        ("claims.client_id", 2, 8),
        ("import_batches.client_id", 2, None),
    ]


def test_batch_is_suspect_when_at_least_90_percent_of_units_are_multiples_of_100(
    spark, tables_of
):
    units_by_bill = {1: [100] * 8 + [-200, 1, 0, None], 2: [100] * 8 + [150], 3: [100]}
    data_dir = tables_of(
        bills=make_rows("id batch_id", (1, -1), (2, -2), (3, None)),
        bill_lines=make_rows(
            "claim_bill_id units",
            *(
                (bill_id, units)
                for bill_id in units_by_bill
                for units in units_by_bill[bill_id]
            )
        ),
    )
    assert sorted(audits.units_scale_suspects(spark, data_dir).collect()) == [
        (-2, 9, 8, 100, 150, False),
        (-1, 10, 9, -200, 100, True),
    ]


def test_blank_tax_id_counts_as_missing_but_empty_suffix_does_not(spark, tables_of):
    staged_providers = make_rows(
        "tax_id tax_suffix", ("1", ""), (" ", "0001"), ("1", None), (None, None)
    )
    missing_df = audits.providers_missing_tax_data(
        spark, tables_of(provider_stage=staged_providers)
    )
    assert values(missing_df, "id", "no_tax_id", "no_suffix") == [
        (2, True, False),
        (3, False, True),
        (4, True, True),
    ]


def test_published_provider_matching_ignores_only_case_and_trailing_spaces(
    spark, tables_of
):
    staged_providers = [
        ("ann ", "1", None),
        (" Ann", "1", "0000"),
        ("Ann", "1", "0001"),
        ("Ann", None, "0000"),
    ]
    data_dir = tables_of(
        provider_stage=make_rows("provider_name tax_id tax_suffix", *staged_providers),
        providers=make_rows("practice_name tax_id", ("ANN", "1-0000 "), ("Ann", None)),
    )
    unpublished_df = audits.unpublished_providers(spark, data_dir)
    assert values(unpublished_df, "id", "expected_tax_id") == [
        (2, "1-0000"),
        (3, "1-0001"),
        (4, None),
    ]


def test_missing_claim_diagnosis_reports_first_reason_per_claim_number(
    spark, tables_of
):
    data_dir = tables_of(
        extract_records=make_extract_rows(
            *(
                make_record(claim_number=number)
                for number in ("C1", "", "c2", "C2", "C3", "C4")
            )
        ),
        claims=[
            make_claim(1, "c1 "),
            make_claim(2, "C2", employer_id=None),
            make_claim(3, "C2", source_code="SRC_B"),
            make_claim(4, "C3", source_code=None),
        ],
    )
    assert sorted(audits.missing_claim_diagnosis(spark, data_dir).collect()) == [
        ("", "blank", 1, 1, 100),
        ("C2", "other_employer", 1, 2, 200),
        ("C3", "other_source", 1, 1, 100),
        ("C4", "unknown", 1, 1, 100),
    ]
