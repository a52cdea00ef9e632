"""Helpers for running numpy code inside Spark tasks, on batches of bounded size."""

import io
import math
import pickle
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billdock.llm.arrays import sizes_to_offsets
from billdock.sources.filesystem import qualify_path, write_bytes_atomically
from billdock.sources.scratch import process_scratch_path

BLOCK_BYTES = 2**20
BLOCK_ROWS = 10_000
# A batch is held in both JVM and Python memory, so it should not be much larger than a task processes at a time.
BATCH_BYTES = 4_000_000
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = dict[str, object]
Summary = TypeVar("Summary")

_initialized_contexts: WeakSet = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and ship this package to current and future executors."""
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
    if spark.sparkContext in _initialized_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files("billdock"), "billdock"
        ):
            archive.writestr(name, source)
    zip_path = qualify_path(spark, f"{process_scratch_path(spark)}.zip")
    write_bytes_atomically(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _initialized_contexts.add(spark.sparkContext)


def _iter_module_sources(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `mapInArrow`, but `work` yields dicts that map column names to lists, numpy arrays or Arrow arrays."""
    prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(columns, schema=arrow_schema)
            # Arrow and numpy use separate allocators. Release Arrow's unused memory so their peaks do not add up.
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame, keys: list[str], work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Like `applyInArrow`. The caller must ensure that each group is of bounded size."""
    prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(work(group), schema=arrow_schema), schema
    )


def text_blocks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BLOCK_BYTES,
    max_rows: int = BLOCK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Yield blocks limited by `text` size and row count. An oversized text gets its own block and is never split."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            n_rows = int(np.clip(rows_within_limit, 1, max_rows))
            yield batch.slice(start, n_rows)
            start += n_rows


def map_blocks(
    texts: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
    max_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply `work` to each block produced by `text_blocks`, without a shuffle."""
    return map_partitions(
        texts,
        lambda batches: map(work, text_blocks(batches, max_bytes, max_rows)),
        schema,
    )


def tree_aggregate(
    rows: DataFrame,
    summarize_partition: Callable[[Iterator[pa.RecordBatch]], Summary],
    merge: Callable[[Summary, Summary], Summary],
    fan_in: int = 8,
) -> Summary:
    """Merge one fixed-size summary per partition by tree reduction, so that no process receives many of them."""

    def aggregate_partitions(
        df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Summary]
    ) -> DataFrame:
        return map_partitions(
            df,
            lambda batches: [{"summary": [pickle.dumps(work(batches))]}],
            "summary binary",
        )

    def merge_summaries(batches: Iterable[pa.RecordBatch]) -> Summary:
        summaries = (
            pickle.loads(value.as_py())
            for batch in batches
            for value in batch["summary"]
        )
        return reduce(merge, summaries, summarize_partition(iter(())))

    summaries_df = aggregate_partitions(rows, summarize_partition)
    n_partitions = summaries_df.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / fan_in)
        with_parent = summaries_df.withColumn(
            "parent", F.spark_partition_id() % n_partitions
        )
        summaries_df = aggregate_partitions(
            with_parent.repartitionById(n_partitions, "parent"), merge_summaries
        )
    return merge_summaries(summaries_df.toArrow().to_batches())


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each table write, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)
