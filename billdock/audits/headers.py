"""Comparison of bill headers across deliveries and parser versions."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billdock.sources.scratch import materialize

# Header columns that are expected to stay unchanged when a sender redelivers a bill.
COMPARED_VALUES = (
    "bill_date_inserted",
    "claim_number",
    "icd9_1",
    "icd9_2",
    "icd9_3",
    "icd9_4",
    "ppo_network",
    "provider_bill_date",
    "received_date",
)


def header_differences(
    accepted: DataFrame, columns: Sequence[str] = COMPARED_VALUES
) -> DataFrame:
    """Return pairs of conflicting headers for the same bill from different files, side by side.

    Nulls never conflict. Two rows can only conflict if both their file and their values differ, so rows
    are blocked by either file or values, and joined only across blocks. This keeps the cost proportional
    to the output size when a bill is repeated in many files or has many headers in one file.
    """
    headers = accepted.select(
        "bill_number", F.col("file_name").alias("file"), *columns
    ).distinct()
    # Each window partition holds at most one row per file.
    is_repeated = F.count("*").over(Window.partitionBy("bill_number", *columns)) > 1
    blocking_key = F.when(is_repeated, F.to_json(F.struct(*columns))).otherwise(
        F.to_json(F.struct("file"))
    )
    headers = materialize(headers.withColumn("block", blocking_key))

    def add_suffix(suffix: str) -> DataFrame:
        return headers.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("file", "block", *columns)}
        )

    blocks = (
        add_suffix("b")
        .groupBy("bill_number", "block_b")
        .agg(F.max("file_b").alias("last_file"))
    )
    may_differ = (F.col("block_a") != F.col("block_b")) & (
        F.col("file_a") < F.col("last_file")
    )
    pairs = (
        add_suffix("a")
        .join(blocks, "bill_number")
        .filter(may_differ)
        .join(add_suffix("b"), ["bill_number", "block_b"])
    )
    differs = reduce(
        or_, (F.col(f"{name}_a") != F.col(f"{name}_b") for name in columns)
    )
    return pairs.filter((F.col("file_a") < F.col("file_b")) & differs).select(
        "bill_number",
        *(f"{name}_{suffix}" for name in ("file", *columns) for suffix in "ab"),
    )


def header_changes(
    old: DataFrame,
    new: DataFrame,
    columns: Sequence[str] = COMPARED_VALUES,
    *,
    with_null_only: bool = True,
) -> DataFrame:
    """Return the differences between an old and a new header table.

    Bills in only one table are marked `only_old` or `only_new`. For the rest, each column's set of values is compared,
    which avoids pairing up a bill's headers. `change` is `null_only` if one side is all null or the sets differ only
    by null, and `value` otherwise. `old_value` and `new_value` are the minimum values exclusive to each side.
    """

    def unpivot(headers: DataFrame, is_old: bool) -> DataFrame:
        df = headers.select(
            "bill_number", *(F.col(name).cast("string") for name in columns)
        )
        return df.unpivot(
            "bill_number", list(columns), "column_name", "value"
        ).withColumn("is_old", F.lit(is_old))

    presence = (
        unpivot(old, True)
        .union(unpivot(new, False))
        .groupBy("bill_number", "column_name", "value")
    )
    presence = presence.agg(
        F.bool_or("is_old").alias("in_old"), F.bool_or(~F.col("is_old")).alias("in_new")
    )
    in_old = F.col("in_old")
    in_new = F.col("in_new")
    value = F.col("value")
    old_value = F.min(F.when(~in_new, value))
    new_value = F.min(F.when(~in_old, value))
    both_have_values = F.bool_or(in_old & value.isNotNull()) & F.bool_or(
        in_new & value.isNotNull()
    )
    change_type = (
        F.when(~F.bool_or(in_new), "only_old")
        .when(~F.bool_or(in_old), "only_new")
        .when(both_have_values & F.coalesce(old_value, new_value).isNotNull(), "value")
        .when(F.bool_or(in_old != in_new) & F.lit(with_null_only), "null_only")
    )
    changes = presence.groupBy("bill_number", "column_name").agg(
        change_type.alias("change"),
        old_value.alias("old_value"),
        new_value.alias("new_value"),
    )
    in_both = F.col("change").isin("value", "null_only")
    reported_changes = changes.dropna(subset="change").filter(
        in_both | (F.col("column_name") == columns[0])
    )
    detail_columns = ("column_name", "old_value", "new_value")
    return reported_changes.withColumns(
        {name: F.when(in_both, F.col(name)) for name in detail_columns}
    )
