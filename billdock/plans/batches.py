"""Register and purge import batches."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.operators.concurrency import run_concurrently
from billdock.operators.pruning import in_range_of
from billdock.plans.division import prune_to_batches
from billdock.schemas import BILL_CHILD_TABLES, conform_to_schema
from billdock.settings import ImportSettings
from billdock.sources.scratch import materialize
from billdock.sources.warehouse import Transaction

STATUS_IMPORTED = 99


def register_batch(txn: Transaction, settings: ImportSettings) -> None:
    """Insert the batch into `import_batches` unless its id already exists. An existing row is never updated."""
    txn.create_if_absent("import_batches")
    if (
        not txn.table("import_batches")
        .filter(F.col("id") == settings.batch_id)
        .isEmpty()
    ):
        return
    batch_row = conform_to_schema(
        txn.spark.range(1, numPartitions=1),
        "import_batches",
        id=F.lit(settings.batch_id),
        client_id=F.lit(settings.client_id),
        status=F.lit(STATUS_IMPORTED),
        document_reference=F.lit(settings.description),
    )
    txn.append("import_batches", batch_row)


def content_fingerprint_key(batch_id: int) -> str:
    """Return the warehouse metadata key for a batch's content fingerprint."""
    return f"content of batch {batch_id}"


def get_batch_bill_ids(bills: DataFrame, *batch_ids: int) -> DataFrame:
    """Return the ids of the bills in the given batches, aliased to the foreign key `claim_bill_id`."""
    return bills.filter(F.col("batch_id").isin(*batch_ids)).select(
        F.col("id").alias("claim_bill_id")
    )


def purge_batch(txn: Transaction, batch_id: int) -> None:
    """Delete a batch's row, its bills, and their extension rows, lines and notes. The batch id can then be reused."""
    bill_ids = materialize(get_batch_bill_ids(txn.table("bills"), batch_id))
    in_id_range = in_range_of(bill_ids)
    txn.forget(content_fingerprint_key(batch_id))

    def delete_child_rows(table: str) -> None:
        txn.rewrite(
            table,
            affected=lambda rows: prune_to_batches(rows, [batch_id])
            .filter(in_id_range)
            .join(bill_ids, "claim_bill_id", "semi"),
            change=lambda rows: rows.join(bill_ids, "claim_bill_id", "left_anti"),
        )

    def delete_batch_rows(table: str, batch_id_column: str) -> None:
        in_batch = F.col(batch_id_column).eqNullSafe(batch_id)
        txn.rewrite(
            table,
            affected=lambda rows: rows.filter(in_batch),
            change=lambda rows: rows.filter(~in_batch),
        )

    run_concurrently(
        txn.spark,
        *(partial(delete_child_rows, table) for table in BILL_CHILD_TABLES),
        partial(delete_batch_rows, "bills", "batch_id"),
        partial(delete_batch_rows, "import_batches", "id"),
    )
