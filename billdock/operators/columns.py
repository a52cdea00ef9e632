"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent predicate pushdown from re-evaluating its expression.

    Spark pushes a filter below a projection by inlining the expression of each column it references. It
    cannot push one below the generator that produces the column, so the value comes from a one-element explode.
    """
    return df.select("*", F.explode(F.array(expr)).alias(output_col))
