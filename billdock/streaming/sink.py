"""Exactly-once sink for writing micro-batches to the warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from billdock.operators.joins import semi_join
from billdock.operators.pruning import filter_by_partition_ranges, prefix_partition
from billdock.sources.scratch import scratch_scope
from billdock.sources.warehouse import (
    FILE_COLUMN,
    Change,
    ConcurrentWriteError,
    Snapshot,
    Transaction,
    Warehouse,
)

# Once a table has this many data directories, compact the recent ones and drop their superseded rows.
COMPACT_AFTER = 32
_MAX_COMMIT_ATTEMPTS = 5
_VERSION_COLUMN = "written_after_version"
_PARTITION_COLUMN = "bill_part"


def build_transactional_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that runs `process_batch` in one transaction per micro-batch. Set a trigger and call `start`.

    The batch ID is committed with the data, making writes idempotent. If a job stops after that commit but before
    Spark updates its checkpoint, the replayed micro-batch is detected on restart and is not written again.
    """

    def commit(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
            last_batch_id = txn.last_increment(name)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"The checkpoint of {name} is older than its tables, which are at {last_batch_id}."
                )
            if batch_id == last_batch_id:
                # Stateful operators must still process a replayed batch to update their state.
                rows.write.format("noop").mode("append").save()
                return
            process_batch(txn, rows)
            txn.record_increment(name, batch_id)

    def commit_with_retries(rows: DataFrame, batch_id: int) -> None:
        for attempts_left in reversed(range(_MAX_COMMIT_ATTEMPTS)):
            try:
                return commit(rows, batch_id)
            except ConcurrentWriteError:
                if not attempts_left:
                    raise

    checkpoint_path = f"{warehouse.root}/checkpoints/{name}"
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(commit_with_retries)


def upsert(txn: Transaction, table: str, rows: DataFrame, key: Sequence[str]) -> None:
    """Upsert `rows`, superseding all earlier rows with the same key. Only the changed keys are written."""
    txn.append(
        table, rows.withColumn(_VERSION_COLUMN, F.lit(txn.version).cast("bigint"))
    )
    if len(txn.folders(table)) >= COMPACT_AFTER:
        txn.merge_recent(table, lambda recent_df: _latest_per_key(recent_df, key))


def read_current_rows(tables: Snapshot, table: str, key: Sequence[str]) -> DataFrame:
    """Read the latest rows for each key from a table maintained by `upsert`."""
    return _latest_per_key(tables.table(table), key).drop(_VERSION_COLUMN)


def append_by_bill(
    txn: Transaction, table: str, rows: DataFrame, merge_fn: Change = lambda rows: rows
) -> DataFrame:
    """Append to a history table partitioned by bill number prefix. `merge_fn` reduces rows during compaction."""

    def partition_and_sort(history: DataFrame) -> DataFrame:
        partitioned = history.withColumn(
            _PARTITION_COLUMN, prefix_partition("bill_number")
        ).hint("rebalance", _PARTITION_COLUMN)
        return partitioned.sortWithinPartitions(_PARTITION_COLUMN, "bill_number")

    appended = txn.append(table, partition_and_sort(rows), [_PARTITION_COLUMN])
    if len(txn.folders(table)) >= COMPACT_AFTER:
        txn.merge_recent(
            table, lambda recent_df: partition_and_sort(merge_fn(recent_df))
        )
    return appended


def read_bill_history(tables: Snapshot, table: str, batch_df: DataFrame) -> DataFrame:
    """Read the history of the bills in `batch_df`, pruning the scan by partition and bill number range."""
    bill_numbers = batch_df.select("bill_number")
    return semi_join(
        filter_by_partition_ranges(
            tables.with_storage(table), bill_numbers, _PARTITION_COLUMN
        ).drop(_PARTITION_COLUMN, FILE_COLUMN),
        bill_numbers,
    )


def _latest_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    version_rank = F.rank().over(
        Window.partitionBy(*key).orderBy(F.desc(_VERSION_COLUMN))
    )
    return rows.withColumn("_age", version_rank).filter(F.col("_age") == 1).drop("_age")
