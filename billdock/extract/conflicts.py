"""Detect bills with conflicting headers, which would cause them to load more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.extract.fields import HEADER_COLUMNS
from billdock.operators.joins import skew_join


def conflicting_bills(headers: DataFrame) -> DataFrame:
    """Return `(bill_number, n_headers)` for bill numbers with multiple distinct headers."""
    return (
        headers.groupBy("bill_number")
        .agg(F.count("*").alias("n_headers"))
        .filter(F.col("n_headers") > 1)
    )


def describe_conflicts(headers: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Annotate the result of `conflicting_bills` with the columns that differ between each bill's headers."""
    conflicting_headers = skew_join(
        headers.select(*HEADER_COLUMNS), conflicts, "bill_number", "inner"
    )

    id_cols = ["bill_number", "n_headers"]
    value_cols = [name for name in HEADER_COLUMNS if name != "bill_number"]
    string_df = conflicting_headers.selectExpr(
        *id_cols, *(f"cast({name} AS string) AS {name}" for name in value_cols)
    )
    distinct_values = string_df.unpivot(
        id_cols, value_cols, "column", "value"
    ).distinct()
    differences = (
        distinct_values.groupBy(*id_cols, "column").count().filter(F.col("count") > 1)
    )
    column_list = F.array_join(F.sort_array(F.collect_list("column")), ",")
    return differences.groupBy(*id_cols).agg(column_list.alias("differing_columns"))
