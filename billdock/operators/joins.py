"""Many-to-one joins that tolerate skewed keys on the many side."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 2**20


def skew_join(
    df: DataFrame, aggregated: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to an aggregate in a way that lets adaptive query execution split a hot key across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. An aggregation on the same key, before or after the join, prevents
    that, so the key is wrapped in an identity expression at both points to hide its partitioning from the planner.
    Spark still broadcasts `aggregated` when it is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    opaque_keys = {key: F.greatest(key, key) for key in join_keys}
    return df.join(aggregated.withColumns(opaque_keys), join_keys, how).withColumns(
        opaque_keys
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys` on all of its columns. Nulls never match."""
    return skew_join(df, keys.distinct(), keys.columns, "left_semi").select(*df.columns)


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that `semi_join` excludes. Unlike SQL `NOT IN`, a null in `keys` filters out no rows."""
    return skew_join(df, keys.distinct(), keys.columns, "left_anti").select(*df.columns)


def sized_side(df: DataFrame, size_in_bytes: float) -> DataFrame:
    """Add a join hint where the planner cannot estimate size: broadcast up to the limit, sort-merge above it."""
    return df.hint("broadcast" if size_in_bytes <= BROADCAST_LIMIT_BYTES else "merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)
