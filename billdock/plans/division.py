"""Partition the bill tables by batch, so that a correction or purge scans only the affected batches."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.operators.concurrency import run_concurrently
from billdock.plans.staging import ControlTotalError
from billdock.schemas import BILL_CHILD_TABLES
from billdock.sources.warehouse import Transaction

BILL_TABLES = ("bills", *BILL_CHILD_TABLES)


def partition_by_batch(txn: Transaction) -> None:
    """Rewrite `bills` and its child tables partitioned by `batch_id`. Rows with no batch go to the null partition."""
    bills = txn.table("bills")

    def partition_table(table: str) -> None:
        source = txn.table(table)
        rows = source if table == "bills" else _with_batch_id(source, bills)
        n_written = txn.replace(
            table, rows.hint("rebalance", "batch_id"), ["batch_id"]
        ).count()
        n_source = source.count()
        if n_written != n_source:
            raise ControlTotalError(
                f"{table} had {n_source} rows, but {n_written} were moved."
            )

    run_concurrently(
        txn.spark, *(partial(partition_table, table) for table in BILL_TABLES)
    )


def append_bill_children(txn: Transaction, table: str, rows: DataFrame) -> DataFrame:
    """Append child rows of existing bills, adding the parent bill's `batch_id` if the table is partitioned by it."""
    is_partitioned = "batch_id" in txn.divided_by(table)
    return txn.append(
        table, _with_batch_id(rows, txn.table("bills")) if is_partitioned else rows
    )


def prune_to_batches(rows: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
    """Filter to the given batches if the `batch_id` partition column is present; otherwise return all rows."""
    return (
        rows.filter(F.col("batch_id").isin(*batch_ids))
        if "batch_id" in rows.columns
        else rows
    )


def _with_batch_id(rows: DataFrame, bills: DataFrame) -> DataFrame:
    batch_id_lookup = bills.select(F.col("id").alias("claim_bill_id"), "batch_id")
    return rows.join(batch_id_lookup, "claim_bill_id", "left").select(
        *rows.columns, "batch_id"
    )
