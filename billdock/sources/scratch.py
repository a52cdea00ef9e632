"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

A written table survives the loss of any executor, cuts the lineage behind it, and tells the planner its
true size, so Spark broadcasts it only when it really is small.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from billdock.sources.filesystem import TemporaryFolder, unique_child_path

_process_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to the system temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.gettempdir()


def process_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is cleaned up on process exit."""
    parent = shared_folder(spark)
    if parent not in _process_folders:
        _process_folders[parent] = TemporaryFolder(spark, parent)
    return unique_child_path(_process_folders[parent].path)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the enclosing `scratch_scope`, if any, or on process exit."""
    folder = _scoped_folder.get()
    return unique_child_path(folder.path) if folder else process_scratch_path(spark)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Long-running jobs need this to avoid leaking storage."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write `rows` to a scratch table and read it back, using the `spark` session if given."""
    spark = spark or rows.sparkSession
    return _write_and_read_back(spark, rows, scratch_path(spark))


def materialize_bucketed(rows: DataFrame, join_key: str, num_buckets: int) -> DataFrame:
    """Like `materialize`, but bucket the table by `join_key` so that joins on it avoid a shuffle.

    Spark stores bucketing metadata only in the catalog, so the table is registered just long enough to be loaded.
    """
    spark = rows.sparkSession
    table_name = f"billdock_{uuid.uuid4().hex}"
    rows.write.bucketBy(num_buckets, join_key).saveAsTable(
        table_name, format="parquet", path=scratch_path(spark)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_scoped(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_read_back(spark, build_df(), path)


class IterationCheckpoint:
    """A checkpoint for iterative computations. Writing a new version deletes the previous one."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = scratch_path(spark)
        self._folder: TemporaryFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, TemporaryFolder(
            self._spark, self._parent
        )
        checkpointed = _write_and_read_back(
            self._spark, rows, unique_child_path(self._folder.path)
        )
        if previous_folder:
            previous_folder.remove()
        return checkpointed


def _write_and_read_back(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
