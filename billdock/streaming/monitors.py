"""Streaming monitors for weekly intake metrics and providers that have not been staged yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from billdock.extract import records as extract
from billdock.extract.records import ACCEPTED, BLANK, REJECTED, has_status
from billdock.functions.numbers import money_or_zero, parse_money, sum_money
from billdock.functions.text import match_key
from billdock.operators.joins import anti_join
from billdock.plans.claims import with_claim_id
from billdock.plans.providers import IDENTITY_COLUMNS, provider_candidates
from billdock.settings import ClaimScope
from billdock.sources.warehouse import Snapshot, Transaction, Warehouse
from billdock.streaming.sink import (
    build_transactional_writer,
    read_current_rows,
    upsert,
)

# A record is late if it arrives more than this many days after its bill was entered.
LATE_AFTER_DAYS = 14


def track_new_providers(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track providers missing from the dimension table. Read them with `read_current_new_providers`.

    The streaming state holds one row per provider. Records are aggregated before the dimension join, so even
    a large provider chain contributes only a few rows to it.
    """
    provider_keys = [match_key(name).alias(name) for name in IDENTITY_COLUMNS]
    provider_stats = provider_candidates(
        extract.accepted_records(records), "arrived_at"
    ).groupBy(*provider_keys)
    provider_stats = provider_stats.agg(
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
        F.count("*").alias("n_records"),
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        upsert(
            txn,
            "new_providers",
            anti_join(batch_df, txn.table("provider_stage").select(*provider_keys)),
            IDENTITY_COLUMNS,
        )

    return build_transactional_writer(
        provider_stats, warehouse, "new_providers", process_batch
    ).outputMode("update")


def read_current_new_providers(snapshot: Snapshot) -> DataFrame:
    """Return the tracked providers, excluding any that have been staged since they were last seen."""
    staged = snapshot.table("provider_stage").select(
        *(match_key(name).alias(name) for name in IDENTITY_COLUMNS)
    )
    return anti_join(
        read_current_rows(snapshot, "new_providers", IDENTITY_COLUMNS), staged
    )


def track_intake(
    records: DataFrame, warehouse: Warehouse, scope: ClaimScope = ClaimScope()
) -> DataStreamWriter:
    """Maintain `weekly_intake`: volume, rejects, unmatched claims and late records by week of arrival."""
    is_accepted = has_status(ACCEPTED)
    arrival_date = F.to_date("arrived_at")
    arrivals = extract.with_types(extract.check_records(records)).select(
        F.trunc(arrival_date, "week").alias("week_start"),
        "status",
        "claim_number",
        (
            is_accepted
            & (F.datediff(arrival_date, "bill_date_inserted") > LATE_AFTER_DAYS)
        ).alias("late"),
        F.when(is_accepted, parse_money("charges")).alias("charges"),
    )
    count_conditions = {
        "n_rows": F.lit(True),
        "n_blank": has_status(BLANK),
        "n_rejected": has_status(REJECTED),
        "n_no_claim": is_accepted & F.col("claim_id").isNull(),
        "n_late": F.col("late"),
    }

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        grouped = batch_df.groupBy("week_start", "status", "claim_number", "late")
        grouped = grouped.agg(
            F.count("*").alias("n"), F.sum("charges").alias("total_charges")
        )
        metrics = with_claim_id(grouped, txn.table("claims"), scope).select(
            "week_start",
            *(
                F.when(condition, F.col("n")).otherwise(0).alias(name)
                for name, condition in count_conditions.items()
            ),
            "total_charges",
        )
        if "weekly_intake" in txn.table_names:
            metrics = metrics.unionByName(txn.table("weekly_intake"))
        weekly_metrics = metrics.groupBy("week_start").agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            money_or_zero(sum_money("total_charges")).alias("total_charges"),
        )
        txn.replace("weekly_intake", weekly_metrics)

    return build_transactional_writer(arrivals, warehouse, "intake", process_batch)
