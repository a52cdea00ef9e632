"""Parquet data-skipping filters derived from a cheap scan of one column.

Ids are assigned in load order and bill numbers begin with a date, so related rows are clustered together
and a key range filter prunes most files and row groups.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings with the same prefix, such as one month's bill numbers, hash to the same partition.
PART_PREFIX_LENGTH = 6
N_PARTS = 64


def in_range_of(keys: DataFrame) -> Column:
    """Build a range predicate from the minimum and maximum of the single column in `keys`."""
    (key_col,) = keys.columns
    min_key, max_key = keys.agg(F.min(key_col), F.max(key_col)).first()
    return F.col(key_col).between(F.lit(min_key), F.lit(max_key))


def filter_by_key_range(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.filter(in_range_of(keys))


def prefix_partition(text_col: str) -> Column:
    return F.pmod(F.hash(F.substring(text_col, 1, PART_PREFIX_LENGTH)), N_PARTS)


def filter_by_partition_ranges(
    df: DataFrame, keys: DataFrame, partition_col: str | None = None
) -> DataFrame:
    """Filter string keys like `filter_by_key_range`, with one range per `prefix_partition` to isolate outliers.

    If `df` is stored partitioned by that value, pass `partition_col` to enable partition pruning as well.
    """
    (key_col,) = keys.columns
    ranges = (
        keys.dropna()
        .groupBy(prefix_partition(key_col))
        .agg(F.min(key_col), F.max(key_col))
        .collect()
    )
    filtered = df.filter(
        reduce(
            or_,
            (F.col(key_col).between(low, high) for _, low, high in ranges),
            F.lit(False),
        )
    )
    return (
        filtered.filter(
            F.col(partition_col).isin([partition for partition, _, _ in ranges])
        )
        if partition_col
        else filtered
    )


def top_by_id(df: DataFrame, limit: int, *, descending: bool = False) -> DataFrame:
    """Return the first `limit` rows ordered by `id`. Ids are scanned first so only their range is read in full."""
    order = F.desc("id") if descending else F.asc("id")
    return (
        filter_by_key_range(df, df.select("id").orderBy(order).limit(limit))
        .orderBy(order)
        .limit(limit)
    )
