from billdock.audits.queries import coded_value_validation
from billdock.cli import main
from billdock.extract.fields import FIELDS
from tests.builders import make_extract_rows, make_df, make_record, values

ATTRIBUTES = {"reviewed_state": "DV", "bill_type_code": "DV", "bill_number": "AN"}
LAYOUT = [
    dict(
        layout_row=layout_row,
        field_name=name,
        attribute=attribute,
        start_byte=FIELDS[name][0],
        field_length=FIELDS[name][1],
    )
    for layout_row, (name, attribute) in enumerate(ATTRIBUTES.items())
]
# The amount "x" and the bill type "?!x" are intentionally invalid.
RECORDS = make_extract_rows(
    make_record(bill_number="B1", reviewed_state="CA", bill_type_code="131"),
    make_record(bill_number="B2", reviewed_state="ca", bill_type_code="831"),
    make_record(bill_number="B3", reviewed_state="XX", bill_type_code="?!x"),
    make_record(bill_number="B4", reviewed_state="", bill_type_code="?!x"),
    make_record(
        bill_number="B5", reviewed_state="XX", bill_type_code="831", charges="x"
    ),
    None,
)


def test_validates_only_standard_lists_and_formats_without_sender_code_lists(
    spark, tables_of
):
    issues_df = coded_value_validation(
        spark, tables_of(extract_records=RECORDS, record_layout=LAYOUT)
    )
    assert values(issues_df, *issues_df.columns) == [
        (0, "reviewed_state", "XX", "not_listed", 2, 1, 3),
        (0, "reviewed_state", "ca", "wrong_case", 1, 1, 2),
        (1, "bill_type_code", None, "unchecked", 3, 2, 1),
        (1, "bill_type_code", "?!x", "malformed", 2, 2, 3),
    ]


def test_sender_code_list_allows_rare_codes_and_overrides_standard_list(
    spark, tables_of
):
    codes_by_field = {
        "bill_type_code": [" 131 ", "131", None],
        "reviewed_state": ["xx"],
    }
    code_list_rows = [
        {"start_byte": FIELDS[name].start, "code": code}
        for name, codes in codes_by_field.items()
        for code in codes
    ]
    issues_df = coded_value_validation(
        spark,
        tables_of(
            extract_records=RECORDS, record_layout=LAYOUT, code_lists=code_list_rows
        ),
    )
    assert values(issues_df, "code", "problem", "n_records") == [
        ("831", "not_listed", 2),
        ("?!x", "malformed", 2),
        ("CA", "not_listed", 1),
        ("ca", "not_listed", 1),
    ]


def test_cli_accepts_external_code_list_path(spark, tables_of, tmp_path):
    code_lists_path = str(tmp_path / "lists")
    report_path = str(tmp_path / "report")
    make_df(
        spark, start_byte=[FIELDS["bill_type_code"].start], code=["831"]
    ).write.parquet(code_lists_path)
    data_dir = tables_of(extract_records=RECORDS, record_layout=LAYOUT[1:])
    main(
        [
            "run",
            data_dir,
            "coded_value_validation",
            f"code_lists={code_lists_path}",
            "--output",
            report_path,
        ]
    )
    assert values(spark.read.parquet(report_path), "code") == ["131", "?!x"]
