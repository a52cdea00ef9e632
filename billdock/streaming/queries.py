"""Backfill queries that replay the extract from a directory of Parquet tables through each streaming job.

Each query uses its own scratch copy of the directory. The job is stopped after every increment and restarted
from its checkpoint, like a scheduled `availableNow` job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billdock.functions.numbers import count_or_zero
from billdock.plans.bills import line_totals
from billdock.sources.warehouse import Warehouse
from billdock.streaming import bills, ingest, monitors
from billdock.streaming.backfill import backfill, in_file_order


def stream_detail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged lines parsed from the stream. Invalid records are quarantined."""
    return backfill(Warehouse.copy_of(spark, data_dir), ingest.ingest_details).table(
        "streamed_details"
    )


def stream_header_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated bill headers from the stream with their claim IDs."""
    return backfill(Warehouse.copy_of(spark, data_dir), ingest.match_new_headers).table(
        "streamed_headers"
    )


def stream_bill_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills loaded by the streaming import, each with its source file."""
    snapshot = backfill(
        Warehouse.copy_of(spark, data_dir), ingest.import_bills, in_file_order
    )
    sources = snapshot.table("bill_sources").withColumnRenamed("claim_bill_id", "id")
    loaded_bills = sources.join(snapshot.table("bills"), "id").join(
        line_totals(snapshot.table("bill_lines")), "id", "left"
    )
    return loaded_bills.select(
        F.col("control_number").alias("bill_number"),
        "file_name",
        "claim_id",
        "total_charges",
        "total_allowed",
        count_or_zero("n_lines"),
    )


def stream_bill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current totals per bill, accounting for late, duplicate and corrected lines."""
    return bills.read_current_totals(
        backfill(Warehouse.copy_of(spark, data_dir), bills.track_totals)
    )


def stream_bill_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill's delivery sessions and whether their sequence numbers have gaps."""
    return bills.read_current_deliveries(
        backfill(Warehouse.copy_of(spark, data_dir), bills.track_deliveries)
    )


def stream_new_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers that appear in incoming records but are not yet in the dimension table."""
    return monitors.read_current_new_providers(
        backfill(Warehouse.copy_of(spark, data_dir), monitors.track_new_providers)
    )


def stream_intake_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly intake metrics: volume, rejects, unmatched claims and late records."""
    return backfill(Warehouse.copy_of(spark, data_dir), monitors.track_intake).table(
        "weekly_intake"
    )
