"""Integrity checks for stored bills and their related tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.functions.numbers import count_or_zero
from billdock.operators.joins import union_all
from billdock.plans.bills import line_totals
from billdock.schemas import BILL_CHILD_TABLES, get_key_column

# Maps each parent table to the (child table, foreign key column) pairs that reference its id.
FOREIGN_KEYS = {
    "bills": [(child, "claim_bill_id") for child in BILL_CHILD_TABLES],
    "claims": [("bills", "claim_id")],
    "import_batches": [("bills", "batch_id")],
    "client_accounts": [("claims", "client_id"), ("import_batches", "client_id")],
}


def duplicate_accounts(bills: DataFrame) -> DataFrame:
    """Return account numbers that appear on more than one bill. Null account numbers form a single group."""
    accounts = bills.groupBy("account_number").agg(
        F.count("*").alias("n_bills"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.min("id").alias("lowest_id"),
        F.max("id").alias("highest_id"),
    )
    return accounts.filter(F.col("n_bills") > 1)


def inconsistent_totals(bills: DataFrame, lines: DataFrame) -> DataFrame:
    """Return bills that have no lines, or whose totals do not match the sums of their lines."""
    totals = bills.join(line_totals(lines), "id", "left").select(
        "id",
        "batch_id",
        count_or_zero("n_lines"),
        "total_charges",
        "line_charges",
        "total_allowed",
        "line_allowed",
    )
    return totals.filter(
        (F.col("n_lines") == 0)
        | ~F.col("total_charges").eqNullSafe(F.col("line_charges"))
        | ~F.col("total_allowed").eqNullSafe(F.col("line_allowed"))
    )


def find_orphan_rows(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return rows whose foreign key is null or has no parent row. `read_table` reads a table by name."""

    def select_foreign_keys(child: str, column: str) -> DataFrame:
        label = F.lit(f"{child}.{column}")
        return (
            read_table(child)
            .select(label, get_key_column(child), column)
            .toDF("reference", "row_id", "missing_id")
        )

    def find_orphans(parent: str) -> DataFrame:
        references = union_all(
            select_foreign_keys(child, column) for child, column in FOREIGN_KEYS[parent]
        )
        return references.join(
            read_table(parent).select(F.col("id").alias("missing_id")),
            "missing_id",
            "left_anti",
        )

    return union_all(map(find_orphans, FOREIGN_KEYS)).select(
        "reference", "row_id", "missing_id"
    )


def unit_scale_by_batch(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Profile non-zero line units per batch, flagging a batch as suspect if at least 90% are multiples of 100."""
    units = F.col("units")
    bill_batches = bills.select(F.col("id").alias("claim_bill_id"), "batch_id").dropna()
    per_bill = lines.filter(units != 0).groupBy("claim_bill_id")
    per_bill = per_bill.agg(
        F.count("*").alias("n_lines"),
        F.count_if(units % 100 == 0).alias("n_hundreds"),
        F.min(units).alias("min_units"),
        F.max(units).alias("max_units"),
    )
    per_batch = per_bill.join(bill_batches, "claim_bill_id").groupBy("batch_id")
    per_batch = per_batch.agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_hundreds").alias("n_hundreds"),
        F.min("min_units").alias("min_units"),
        F.max("max_units").alias("max_units"),
    )
    return per_batch.withColumn(
        "suspect", F.col("n_hundreds") * 10 >= F.col("n_lines") * 9
    )
