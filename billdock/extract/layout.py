"""Metadata-driven record parsing. Layouts are stored as data, so new formats need no code changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from billdock.extract.records import drop_blank_records
from billdock.operators.fixed_width import Span, with_slices
from billdock.sources.scratch import materialize

CODED_ATTRIBUTE = "DV"
# Each layout row becomes a column in the query plan. Exceeding this limit suggests the wrong table was passed.
MAX_LAYOUT_ROWS = 10_000


def layout_fields(layout: DataFrame) -> list[Row]:
    """Collect the layout in `layout_row` order, raising ValueError if it exceeds `MAX_LAYOUT_ROWS`."""
    rows = layout.limit(MAX_LAYOUT_ROWS + 1).collect()
    if len(rows) > MAX_LAYOUT_ROWS:
        raise ValueError(f"A record layout may have at most {MAX_LAYOUT_ROWS} fields.")
    return sorted(rows, key=lambda row: row.layout_row)


def with_column_names(layout: DataFrame) -> DataFrame:
    """Add `column_name`: the field name without spaces, `-` or `/`. Duplicates get a suffix starting at 2."""
    base_name = F.translate("field_name", " -/", "")
    occurrence = F.row_number().over(
        Window.partitionBy(F.upper(base_name)).orderBy("start_byte", "layout_row")
    )
    return layout.withColumn(
        "column_name",
        F.concat_ws("", base_name, F.when(occurrence > 1, occurrence.cast("string"))),
    )


def check_layout(layout: DataFrame) -> DataFrame:
    """Add `length_ok` and `gap_before` (unused positions before the field, negative for an overlap)."""
    preceding_window = Window.orderBy("start_byte", "layout_row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.col("start_byte").cast("bigint")
    return layout.withColumns(
        {
            "length_ok": F.col("end_byte") == start + F.col("field_length") - 1,
            "gap_before": start
            - 1
            - F.coalesce(F.max("end_byte").over(preceding_window), F.lit(0)),
        }
    )


def field_values(
    records: DataFrame, layout: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return `(*keep, layout_row, parsed_value)` for each field of each non-blank record, without a shuffle."""
    fields = layout_fields(layout)
    sliced_df = _slice_fields(records, fields, keep)
    values_sql = (
        f"cast(array({', '.join(sliced_df.columns[len(keep):])}) AS array<string>)"
    )
    long_df = sliced_df.selectExpr(
        *keep, f"posexplode({values_sql}) AS (position, parsed_value)"
    )
    return long_df.selectExpr(
        *keep, f"{_layout_rows_sql(fields)}[position] AS layout_row", "parsed_value"
    )


def parse_long(
    records: DataFrame, layout: DataFrame, keep: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return `field_values` joined with each field's name and attribute."""
    values_df = field_values(records, layout, keep)
    # Safe to broadcast: `field_values` has already checked the layout's size.
    field_metadata = F.broadcast(layout.select("layout_row", "field_name", "attribute"))
    return values_df.join(field_metadata, "layout_row").select(
        *keep, "layout_row", "field_name", "parsed_value", "attribute"
    )


def parse_wide(records: DataFrame, layout: DataFrame) -> DataFrame:
    """Parse non-blank records into `record_id` and one string column per field, without a shuffle."""
    fields = layout_fields(with_column_names(layout))
    return _slice_fields(records, fields, ["record_id"]).toDF(
        "record_id", *(field.column_name for field in fields)
    )


def pivot_wide(long_df: DataFrame, layout: DataFrame) -> DataFrame:
    """Pivot rows from the `parse_long` format to the `parse_wide` format.

    Duplicate fields resolve to their maximum value, missing fields are null, and unknown fields are ignored.
    """
    fields = layout_fields(with_column_names(layout))
    return _pivot(long_df, fields).toDF(
        "record_id", *(field.column_name for field in fields)
    )


def corrected_wide(
    records: DataFrame, layout: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Parse records like `parse_wide` and apply long-format `corrections`. Only the corrections are pivoted."""
    fields = layout_fields(with_column_names(layout))
    # Materialize the corrections so Spark sees how small they are and avoids shuffling the records.
    joined_df = _slice_fields(records, fields, ["record_id"]).join(
        materialize(_pivot(corrections, fields)), "record_id", "left"
    )
    wide_df = joined_df.selectExpr(
        "record_id",
        *(f"coalesce(given_{index}, field_{index})" for index in range(len(fields))),
    )
    return wide_df.toDF("record_id", *(field.column_name for field in fields))


def _pivot(long_df: DataFrame, fields: Sequence[Row]) -> DataFrame:
    agg_exprs = (
        F.expr(
            f"max(if(layout_row = {field.layout_row}, parsed_value, NULL)) AS given_{index}"
        )
        for index, field in enumerate(fields)
    )
    return (
        long_df.groupBy("record_id")
        .agg(F.count("*").alias("n_given"), *agg_exprs)
        .drop("n_given")
    )


def _layout_rows_sql(fields: Sequence[Row]) -> str:
    return f"cast(array({', '.join(str(field.layout_row) for field in fields)}) AS array<bigint>)"


def _slice_fields(
    records: DataFrame, fields: Sequence[Row], keep: Sequence[str]
) -> DataFrame:
    spans = {
        f"field_{index}": Span(field.start_byte, field.field_length)
        for index, field in enumerate(fields)
    }
    return with_slices(drop_blank_records(records), "record_text", spans).selectExpr(
        *keep, *spans
    )
