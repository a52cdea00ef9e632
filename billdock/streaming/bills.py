"""Incremental per-bill aggregates that handle late, duplicate and corrected lines.

Each micro-batch is pre-aggregated and appended to a history table partitioned by bill number. Aggregates for the
affected bills are then recomputed from their history, so results do not depend on processing order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from billdock.extract.records import accepted_fields
from billdock.functions.numbers import parse_money, parse_number, sum_money
from billdock.operators.joins import skew_join
from billdock.sources.warehouse import Snapshot, Transaction, Warehouse
from billdock.streaming.sink import (
    append_by_bill,
    build_transactional_writer,
    read_current_rows,
    read_bill_history,
    upsert,
)

# Session gap: a record arriving more than this many hours after its bill's previous record starts a new delivery.
DELIVERY_GAP_HOURS = 240
_KEY = ["bill_number"]


def track_totals(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain per-bill totals over the latest version of each line. Read them with `read_current_totals`."""
    line_versions = accepted_fields(records).select(
        "bill_number",
        parse_number("bill_sequence_id").alias("sequence_no"),
        F.struct(
            "arrived_at",
            "record_id",
            *(parse_money(name).alias(name) for name in ("charges", "allowed")),
        ).alias("version"),
        F.lit(1).alias("n_records"),
    )

    def get_latest_versions(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("bill_number", "sequence_no")
        return grouped.agg(
            F.max("version").alias("version"), F.sum("n_records").alias("n_records")
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        appended = append_by_bill(
            txn, "line_versions", get_latest_versions(batch_df), get_latest_versions
        )
        lines = get_latest_versions(read_bill_history(txn, "line_versions", appended))
        totals = lines.groupBy("bill_number").agg(
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_lines"),
            sum_money("version.charges").alias("total_charges"),
            sum_money("version.allowed").alias("total_allowed"),
            F.max("version.arrived_at").alias("last_arrival"),
        )
        upsert(txn, "bill_totals", totals, _KEY)

    return build_transactional_writer(line_versions, warehouse, "totals", process_batch)


def read_current_totals(snapshot: Snapshot) -> DataFrame:
    return read_current_rows(snapshot, "bill_totals", _KEY)


def track_deliveries(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each bill's delivery sessions, including open ones. Read them with `read_current_deliveries`.

    A late record can merge two sessions, so all deliveries of a bill are replaced together.
    """
    arrivals = accepted_fields(records).select(
        "bill_number",
        F.to_date("arrived_at").alias("day"),
        parse_number("bill_sequence_id").alias("sequence_no"),
        *(F.col("arrived_at").alias(name) for name in ("first", "last")),
        F.lit(1).alias("n_records"),
    )

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("bill_number", "day", "sequence_no")
        return grouped.agg(F.min("first"), F.max("last"), F.sum("n_records")).toDF(
            *arrivals.columns
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        appended = append_by_bill(
            txn, "line_arrivals", aggregate_by_day(batch_df), aggregate_by_day
        )
        upsert(
            txn,
            "bill_deliveries",
            _sessionize_arrivals(read_bill_history(txn, "line_arrivals", appended)),
            _KEY,
        )

    return build_transactional_writer(arrivals, warehouse, "deliveries", process_batch)


def read_current_deliveries(snapshot: Snapshot) -> DataFrame:
    return read_current_rows(snapshot, "bill_deliveries", _KEY)


def _sessionize_arrivals(arrivals: DataFrame) -> DataFrame:
    # The session gap exceeds one day, so the window needs only one row per day, however many records a bill has.
    daily_bounds = arrivals.groupBy("bill_number", "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    bill_window = Window.partitionBy("bill_number").orderBy("day")
    within_gap = F.col("first") <= F.lag("last").over(bill_window) + F.expr(
        f"INTERVAL {DELIVERY_GAP_HOURS} HOURS"
    )
    session_starts = daily_bounds.withColumn(
        "start", F.when(within_gap, None).otherwise(F.col("first"))
    )
    session_days = session_starts.select(
        "bill_number", "day", F.max("start").over(bill_window).alias("first_arrival")
    )

    n_sequences = F.count_distinct("sequence_no")
    max_sequence = F.max("sequence_no")
    return (
        skew_join(arrivals, session_days, ["bill_number", "day"], "inner")
        .groupBy("bill_number", "first_arrival")
        .agg(
            F.max("last").alias("last_arrival"),
            F.sum("n_records").alias("n_records"),
            n_sequences.alias("n_sequences"),
            max_sequence.alias("max_sequence"),
            ((F.min("sequence_no") == 1) & (n_sequences == max_sequence)).alias(
                "gapless"
            ),
        )
    )
