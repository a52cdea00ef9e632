"""Assign consecutive ids without moving all rows to a single partition."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billdock.operators.joins import skew_join, sized_side, union_all
from billdock.sources.scratch import materialize

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_IDS_PER_RANGE = 2**12
_N_BUCKETS = 2**16


def next_id_above(df: DataFrame, id_col: str = "id") -> int:
    """Return the maximum id plus one, or 1 if there are no ids."""
    max_id = df.agg(F.max(id_col)).first()[0]
    return 1 if max_id is None else max_id + 1


def next_negative_id(*id_dfs: DataFrame) -> int:
    """Return one less than the minimum id across the single-column DataFrames, or -1 if no id is negative."""
    min_id = union_all(df.toDF("id") for df in id_dfs).agg(F.min("id")).first()[0]
    return min(min_id or 0, 0) - 1


def number_rows(
    df: DataFrame,
    id_col: str,
    *,
    order: Sequence[str] = (),
    first: int = 1,
    step: int = 1
) -> DataFrame:
    """Add sequential ids starting at `first` and incrementing by `step`.

    If `order` uniquely identifies each row, ids are deterministic regardless of partitioning, and the sort
    spreads a skewed leading key across tasks. Without `order`, rows are numbered in their current partition order.
    """
    partitioned = (df.orderBy(*order) if order else df).withColumn(
        "_task", F.spark_partition_id()
    )
    # Materialize row positions before deriving ids from them, so a task retry cannot change the ids.
    indexed = materialize(_with_monotonic_id(partitioned))
    return _assign_consecutive_ids(
        indexed, _compute_block_stats(indexed, ["_task"]), id_col, first, step
    ).drop("_task")


def renumber(df: DataFrame, id_col: str, first: int) -> DataFrame:
    """Replace mostly unique ids with consecutive ids starting at `first`, without materializing the input.

    Ranges of old ids are assigned round-robin to a fixed number of buckets. Counting the buckets takes a separate
    pass over the id column, so `df` must be deterministic.
    """
    id_range = F.floor(F.coalesce(id_col, F.lit(0)) / _IDS_PER_RANGE)
    bucketed = df.withColumn("_bucket", F.pmod(id_range, _N_BUCKETS))
    bucket_stats = bucketed.groupBy("_bucket").agg(
        F.lit(1).alias("_start"), F.count("*").alias("_size")
    )
    indexed = bucketed.withColumn(
        "_place", F.row_number().over(Window.partitionBy("_bucket").orderBy(id_col))
    )
    return _assign_consecutive_ids(indexed, bucket_stats, id_col, first, 1).drop(
        "_bucket"
    )


def number_splits(
    df: DataFrame, id_col: str, split_cols: Sequence[str], *, first: int = 1
) -> DataFrame:
    """Assign consecutive ids to the rows of a file scan, ordering its splits by `split_cols` ascending.

    The files are scanned twice instead of materialized: now to count rows, and again when the result is used.
    Both scans must run within `steady_splits`.
    """
    indexed = _with_monotonic_id(df)
    return _assign_consecutive_ids(
        indexed, _compute_block_stats(indexed, split_cols), id_col, first, 1
    )


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep partitioning stable across scans of the same files, even if executors are added or removed."""
    previous_value = spark.conf.get(_MIN_PARTITIONS_CONF, None)
    spark.conf.set(
        _MIN_PARTITIONS_CONF, previous_value or spark.sparkContext.defaultParallelism
    )
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_MIN_PARTITIONS_CONF)


def offset_in_group(
    df: DataFrame, output_col: str, id_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based offset within its group, given ids that are consecutive within each group.

    This avoids a `row_number` window, which would sort a whole group in one task.
    """
    group_starts = df.groupBy(*group_cols).agg(F.min(id_col).alias("_group_start"))
    offset = F.col(id_col) - F.col("_group_start")
    return skew_join(df, group_starts, group_cols).select(
        *df.columns, offset.alias(output_col)
    )


def _with_monotonic_id(df: DataFrame) -> DataFrame:
    return df.withColumn("_place", F.monotonically_increasing_id())


def _compute_block_stats(indexed: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    return indexed.groupBy(*block_cols).agg(
        F.min("_place").alias("_start"), F.count("*").alias("_size")
    )


def _assign_consecutive_ids(
    indexed: DataFrame, block_stats: DataFrame, id_col: str, first: int, step: int
) -> DataFrame:
    """Offset each block's consecutive `_place` values into one sequence. Collects only one row per block."""
    block_cols = block_stats.drop("_start", "_size").columns
    blocks = block_stats.toArrow().sort_by(
        [(column, "ascending") for column in block_cols]
    )
    sizes = blocks["_size"].to_numpy()
    starts = blocks["_start"].to_numpy()
    offsets = blocks.select(block_cols).append_column(
        "_shift", pa.array(sizes.cumsum() - sizes - starts)
    )
    joined = indexed.join(
        sized_side(indexed.sparkSession.createDataFrame(offsets), offsets.nbytes),
        block_cols,
    )
    row_id = (F.col("_place") + F.col("_shift")) * step + first
    return (
        joined.select(*indexed.columns, "_shift")
        .withColumn(id_col, row_id)
        .drop("_place", "_shift")
    )
