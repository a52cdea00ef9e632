"""Test reading, writing and parsing extract files and record layouts."""

import gzip

import pytest

from billdock.extract import layout, queries
from billdock.sources.extract_files import (
    UnreadableFilesError,
    read_extract_files,
    write_deliveries,
)
from billdock.sources.layout_csv import read_layout_csv, write_layout_csv
from billdock.sources.tables import read_table
from tests.builders import make_extract_rows, make_df, make_record, table, values
from tests.comparison import fetch_spec_rows


@pytest.mark.parametrize("split_bytes", [97, 2**20])
def test_record_ids_follow_file_and_line_order_regardless_of_split_size(
    spark, spark_settings, tmp_path, split_bytes
):
    spark_settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    line_counts = {"b": 40, "a b+%.txt": 9, "C": 1}
    lines_by_file = {
        name: [f'{name},"{line}' for line in range(n_lines)]
        for name, n_lines in line_counts.items()
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes(
            "".join(f"{line}\r\n  \n" for line in lines).encode()
        )
    records_df = read_extract_files(spark, str(tmp_path), keep_blank=False)
    expected = [
        (name, line) for name in sorted(lines_by_file) for line in lines_by_file[name]
    ]
    assert values(records_df, "record_id", "file_name", "record_text") == [
        (i, *row) for i, row in enumerate(expected, 1)
    ]


def test_reading_latin1_preserves_accents_and_blank_lines(spark, tmp_path):
    (tmp_path / "old.txt").write_bytes("Núñez\r\n\r\n\t".encode("latin-1"))
    records_df = read_extract_files(
        spark, str(tmp_path), encoding="ISO-8859-1", first_id=5
    )
    assert values(records_df, "record_id", "record_text") == [
        (5, "Núñez"),
        (6, ""),
        (7, "\t"),
    ]


def test_multipart_deliveries_round_trip_in_order(
    spark, spark_settings, awkward_dir, tmp_path
):
    spark_settings({"spark.sql.adaptive.enabled": False})
    records_df = read_table(spark, awkward_dir, "extract_records")
    write_deliveries(records_df, str(tmp_path / "out"))
    assert any(
        len(list(folder.glob("part-*"))) > 1 for folder in (tmp_path / "out").iterdir()
    )

    to_spaces = str.maketrans("\r\n\ufeff", "   ")
    written_rows = values(records_df, "file_name", "record_id", "record_text")
    reloaded_rows = values(
        read_extract_files(spark, str(tmp_path / "out")),
        "record_id",
        "file_name",
        "record_text",
    )
    assert [row[1:] for row in reloaded_rows] == [
        (name, (text or "").translate(to_spaces)) for name, _, text in written_rows
    ]


def test_compressed_deliveries_round_trip_and_reduce_file_size(
    spark, spark_settings, tmp_path
):
    spark_settings(
        {"spark.sql.adaptive.enabled": False, "spark.sql.files.maxPartitionBytes": 1000}
    )
    record_texts = [make_record(bill_number=f"Bñ{number}") for number in range(400)]
    write_deliveries(
        table(spark, "extract_records", make_extract_rows(*record_texts)),
        str(tmp_path / "out"),
        compressed=True,
    )
    compressed_parts = [
        file.read_bytes() for file in sorted((tmp_path / "out").glob("*/part-*"))
    ]
    expected_bytes = "".join(f"{text}\r\n" for text in record_texts).encode()
    assert (
        len(compressed_parts) > 1
        and b"".join(map(gzip.decompress, compressed_parts)) == expected_bytes
    )
    assert sum(map(len, compressed_parts)) < len(expected_bytes) / 10
    reloaded_df = read_extract_files(spark, str(tmp_path / "out"))
    assert values(reloaded_df, "record_id", "record_text") == list(
        enumerate(record_texts, 1)
    )


def test_reads_plain_nested_and_multipart_files(spark, tmp_path):
    folder = tmp_path / "week 1"
    write_deliveries(
        table(
            spark,
            "extract_records",
            make_extract_rows("in parts", file_name="b+ %.txt"),
        ),
        str(folder),
    )
    (folder / "sub").mkdir()
    (folder / "a.txt").write_text("plain")
    (folder / "sub" / "a.txt").write_text("nested")
    assert values(
        read_extract_files(spark, str(folder)), "record_id", "file_name", "record_text"
    ) == [
        (1, "a.txt", "plain"),
        (2, "b+ %.txt", "in parts"),
        (3, "sub/a.txt", "nested"),
    ]
    assert values(
        read_extract_files(spark, str(folder / "s*" / "*.txt")), "file_name"
    ) == ["sub/a.txt"]
    assert values(
        read_extract_files(spark, str(folder / "sub" / "a.txt")), "file_name"
    ) == ["a.txt"]


@pytest.mark.parametrize("name", ["_b.txt", ".b.txt", "_sub/b.txt"])
def test_files_hidden_from_spark_raise_error_with_file_name(spark, tmp_path, name):
    for file in (tmp_path / "a.txt", tmp_path / name):
        file.parent.mkdir(exist_ok=True)
        file.write_text("a record")
    with pytest.raises(UnreadableFilesError, match=name):
        read_extract_files(spark, str(tmp_path))


def test_layout_round_trips_through_csv(spark, awkward_dir, tmp_path):
    original_df = read_table(spark, awkward_dir, "record_layout")
    write_layout_csv(original_df, str(tmp_path / "layout"))
    assert b",0360,0381" in next((tmp_path / "layout").glob("*.csv")).read_bytes()
    reloaded_df = read_layout_csv(spark, str(tmp_path / "layout"))
    assert sorted(reloaded_df.collect()) == sorted(
        original_df.replace("", None).collect()
    )


def test_sender_layout_rows_are_numbered_in_file_order(spark, tmp_path):
    csv_path = tmp_path / "layout.csv"
    csv_path.write_bytes(
        b'Name,Size,Type,Note,From,To\r\nLate,2,AN,"a, b",017,018\r\nEarly,8,DT,,1,8\r\n'
    )
    checked_df = layout.check_layout(
        read_layout_csv(spark, str(csv_path), has_row_numbers=False)
    )
    assert sorted(checked_df.collect()) == [
        (1, "Late", 2, "AN", "a, b", 17, 18, True, 8),
        (2, "Early", 8, "DT", None, 1, 8, True, 0),
    ]


def test_malformed_layout_row_raises(spark, tmp_path):
    (tmp_path / "layout.csv").write_text("a,b,c,d,e,f,g\n1,Name,eight,AN,,1,8\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_layout_csv(spark, str(tmp_path)).collect()


def test_layout_exceeding_max_rows_raises(spark):
    with pytest.raises(ValueError, match="at most"):
        layout.layout_fields(spark.range(layout.MAX_LAYOUT_ROWS + 1).toDF("layout_row"))


@pytest.mark.parametrize(
    ("query", "corrected"),
    [(queries.layout_parse_wide, None), (queries.layout_pivot_wide, "DV")],
)
def test_wide_format_values_match_long_format(spark, awkward_dir, query, corrected):
    column_names = {
        layout_row: name
        for layout_row, _, name in sorted(
            fetch_spec_rows(awkward_dir, "layout_column_names")
        )
    }
    long_rows = fetch_spec_rows(awkward_dir, "layout_parse_long")
    wide_df = query(spark, awkward_dir)
    assert wide_df.columns == ["record_id", *column_names.values()]
    cells = [
        (row.record_id, name, row[name])
        for row in wide_df.collect()
        for name in column_names.values()
    ]
    assert sorted(cells) == sorted(
        (
            record_id,
            column_names[layout_row],
            value.upper() if attribute == corrected else value,
        )
        for record_id, layout_row, _, value, attribute in long_rows
    )


def test_pivot_takes_max_of_duplicate_cells_and_ignores_unknown_fields(spark):
    layout_rows = [
        dict(layout_row=position, field_name=name, start_byte=position, field_length=1)
        for position, name in enumerate("ABC", 1)
    ]
    layout_df = table(spark, "record_layout", layout_rows)
    raw_df = table(spark, "extract_records", make_extract_rows("123", "456"))
    long_df = make_df(
        spark, record_id=[1] * 4, layout_row=[1, 1, 0, 3], parsed_value=list("azxc")
    )
    assert layout.pivot_wide(long_df, layout_df).collect() == [(1, "z", None, "c")]
    assert sorted(layout.corrected_wide(raw_df, layout_df, long_df).collect()) == [
        (1, "z", "2", "c"),
        (2, "4", "5", "6"),
    ]


def test_pivot_returns_null_for_values_missing_from_long_format(spark, awkward_dir):
    layout_df = read_table(spark, awkward_dir, "record_layout")
    filtered_long_df = queries.layout_parse_long(spark, awkward_dir).filter(
        "parsed_value <> '' OR field_name = 'State'"
    )
    wide_rows = queries.layout_parse_wide(spark, awkward_dir).collect()
    expected = [
        tuple(
            None if v == "" and name != "State" else v
            for name, v in row.asDict().items()
        )
        for row in wide_rows
    ]
    assert sorted(layout.pivot_wide(filtered_long_df, layout_df).collect()) == sorted(
        expected
    )
