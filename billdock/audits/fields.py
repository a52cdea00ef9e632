"""Profiling and validation of the fields declared in a record layout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billdock.extract import records
from billdock.extract.layout import field_values, parse_long, with_column_names
from billdock.functions.dates import is_optional_date
from billdock.functions.numbers import is_amount, is_digits
from billdock.functions.text import without_hyphens

# 2**14 registers give a standard error below 1 percent, and near-exact counts at low cardinality.
_HLL_PRECISION = 14


def column_profile(raw: DataFrame, layout: DataFrame) -> DataFrame:
    """Return the non-empty count and maximum value length of each `parse_wide` column."""
    lengths = field_values(raw, layout).select(
        "layout_row", F.length("parsed_value").alias("length")
    )
    stats = lengths.groupBy("layout_row").agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("length") > 0).alias("n_filled"),
        F.max("length").alias("max_length"),
    )
    # The first column is `record_id`. The unpartitioned window covers only the layout, whose size is validated.
    ordinal = F.row_number().over(Window.orderBy("layout_row")) + 1
    columns = with_column_names(layout).select(
        "layout_row", ordinal.alias("ordinal"), "column_name"
    )
    return columns.join(stats, "layout_row", "left").fillna(0)


def field_cardinality(raw: DataFrame, layout: DataFrame) -> DataFrame:
    """Return the non-empty count and approximate distinct count (HyperLogLog) of each field."""
    non_empty = field_values(raw, layout).filter(F.col("parsed_value") != "")
    counts = non_empty.groupBy("layout_row").agg(
        F.count("*").alias("n_filled"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64("parsed_value"), _HLL_PRECISION)
        ).alias("approx_distinct"),
    )
    return (
        layout.select("layout_row", "field_name")
        .join(counts, "layout_row", "left")
        .fillna(0)
    )


def type_violations(raw: DataFrame, layout: DataFrame) -> DataFrame:
    """Count values that violate the declared type per file and field, with the first as an example."""
    attribute = F.col("attribute")
    value = F.col("parsed_value")
    is_date = attribute == "DT"
    is_count = attribute.startswith("N")
    is_signed = attribute.startswith("SN")
    is_valid = (
        F.when(is_date, is_optional_date(value))
        .when(is_count, is_digits(value))
        .otherwise(is_amount(value))
    )

    typed_fields = layout.filter(is_date | is_count | is_signed)
    non_empty = parse_long(raw, typed_fields, keep=["file_name", "record_id"]).filter(
        value != ""
    )
    # Collapse all valid values of a field into one group to keep the shuffle small.
    counts = non_empty.groupBy(
        "file_name", "layout_row", F.when(~is_valid, value).alias("misfit")
    ).agg(F.count("*").alias("n"), F.min("record_id").alias("record_id"))
    is_violation = F.col("misfit").isNotNull()
    per_field = counts.groupBy("file_name", "layout_row").agg(
        F.sum("n").alias("n_filled"),
        F.sum(F.when(is_violation, F.col("n"))).alias("n_invalid"),
        F.min(F.when(is_violation, F.struct("record_id", "misfit"))).alias("first"),
    )
    violations = per_field.filter(F.col("n_invalid") > 0).join(
        typed_fields, "layout_row"
    )
    return violations.select(
        "file_name",
        "layout_row",
        "field_name",
        "attribute",
        "n_filled",
        "n_invalid",
        F.col("first.record_id").alias("first_record_id"),
        F.col("first.misfit").alias("first_value"),
    )


def frequent_values(raw: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return tax ids, claim numbers and billed codes found in at least a `min_support` fraction of records.

    Builds a frequent-items sketch per field in a single pass, so raw values are not shuffled. The count error is
    less than `min_support / 4` of the records, and values with support below `min_support / 2` are never returned.
    """
    field_exprs = {
        "provider_tax_id": without_hyphens(F.upper("provider_tax_id")),
        "claim_number": F.upper("claim_number"),
        "billed_code": without_hyphens(F.upper("billed_code")),
    }
    normalized = records.with_fields(records.drop_blank_records(raw)).withColumns(
        field_exprs
    )
    # The sketch error is at most `3.5 / max_tracked` of the records, and at most `top_k` values can qualify.
    top_k = int(2 / min_support)
    max_tracked = int(15 / min_support)
    sketches = (
        normalized.unpivot([], list(field_exprs), "field", "value")
        .groupBy("field")
        .agg(
            F.count("*").alias("n_records"),
            F.expr(f"approx_top_k(value, {top_k}, {max_tracked})").alias("top"),
        )
    )
    top_values = sketches.select(
        "field", "n_records", F.inline("top").alias("field_value", "approx_records")
    )
    is_frequent = F.col("approx_records") >= F.col("n_records") * (0.75 * min_support)
    return top_values.filter(is_frequent & (F.col("field_value") != "")).drop(
        "n_records"
    )
