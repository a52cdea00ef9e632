"""Streaming jobs that stage and load records from the landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from billdock.extract.fields import DETAIL_COLUMNS, HEADER_COLUMNS
from billdock.extract.records import accepted_records
from billdock.operators.concurrency import run_concurrently
from billdock.operators.joins import skew_join
from billdock.operators.numbering import next_id_above, next_negative_id, number_rows
from billdock.plans import bills
from billdock.plans.batches import register_batch
from billdock.plans.claims import with_claim_id
from billdock.plans.division import BILL_TABLES, append_bill_children
from billdock.plans.staging import (
    STAGED_COLUMNS,
    ParsedExtract,
    parse_records,
    store_parsed,
)
from billdock.settings import ClaimScope, ImportSettings
from billdock.sources.scratch import materialize
from billdock.sources.warehouse import Transaction, Warehouse
from billdock.streaming.landing import DELIVERY_COLUMN, find_incomplete_deliveries
from billdock.streaming.sink import (
    append_by_bill,
    build_transactional_writer,
    read_bill_history,
)

_NEXT_IDS_KEY = "next bill and line ids"
_PENDING_TABLE = "waiting_records"


def ingest_details(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append accepted records to `streamed_details` as lines, and rejected ones to `streamed_quarantine`."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        extract = store_parsed(
            txn,
            batch_df,
            "streamed_details",
            (*DETAIL_COLUMNS, "file_name", "arrived_at"),
        )
        txn.append("streamed_quarantine", extract.rejected)

    return build_transactional_writer(
        parse_records(records, DETAIL_COLUMNS), warehouse, "details", process_batch
    )


def match_new_headers(
    records: DataFrame, warehouse: Warehouse, scope: ClaimScope = ClaimScope()
) -> DataStreamWriter:
    """Deduplicate headers across micro-batches and append new ones to `streamed_headers` with their claim IDs."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        headers = materialize(batch_df.distinct(), txn.spark)
        if "streamed_headers" in txn.table_names:
            headers = headers.subtract(
                read_bill_history(txn, "streamed_headers", headers).select(
                    *HEADER_COLUMNS
                )
            )
        append_by_bill(
            txn, "streamed_headers", with_claim_id(headers, txn.table("claims"), scope)
        )

    return build_transactional_writer(
        accepted_records(records).select(*HEADER_COLUMNS),
        warehouse,
        "headers",
        process_batch,
    )


def import_bills(
    records: DataFrame,
    warehouse: Warehouse,
    settings: ImportSettings = ImportSettings(),
) -> DataStreamWriter:
    """Load each bill once, from the first file with a valid header for it, and record that file in `bill_sources`.

    Files must arrive in order and must not span deliveries. Each file is loaded once its delivery is complete and
    is validated independently, so results do not depend on micro-batch boundaries. The next available IDs are
    committed with the data and recomputed only after another job has modified the tables.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.create_if_absent(*BILL_TABLES)
        extract, (first_bill_id, first_line_id), _ = run_concurrently(
            txn.spark,
            lambda: ParsedExtract(
                _release_complete_deliveries(txn, materialize(batch_df, txn.spark))
            ),
            lambda: txn.recall(_NEXT_IDS_KEY, BILL_TABLES) or _free_ids(txn),
            lambda: register_batch(txn, settings),
        )
        valid_headers = get_first_valid_headers(
            extract, txn.table("claims"), settings.scope
        )
        headers = number_rows(
            valid_headers,
            "claim_bill_id",
            order=["bill_number"],
            first=first_bill_id,
            step=-1,
        )
        source_keys = ["bill_number", "file_name"]
        details = extract.accepted.join(
            headers.select(*source_keys), source_keys, "left_semi"
        ).select(*DETAIL_COLUMNS)

        new_bills = bills.load_bills(txn, headers, details, settings)
        next_bill_id, next_line_id, *_ = run_concurrently(
            txn.spark,
            lambda: next_negative_id(new_bills.select("id")),
            lambda: next_id_above(
                bills.load_lines(txn, headers, details, new_bills, first_line_id)
            ),
            lambda: bills.load_notes(txn, headers, new_bills, settings),
            lambda: append_bill_children(
                txn, "bill_ext", new_bills.select(F.col("id").alias("claim_bill_id"))
            ),
            lambda: txn.append(
                "bill_sources",
                bills.get_bill_headers(headers, new_bills).select(
                    "claim_bill_id", *source_keys
                ),
            ),
            lambda: txn.append("import_quarantine", extract.rejected),
        )
        txn.remember(
            _NEXT_IDS_KEY,
            [min(first_bill_id, next_bill_id), max(first_line_id, next_line_id)],
            BILL_TABLES,
        )

    parsed = parse_records(
        records, (*STAGED_COLUMNS, DELIVERY_COLUMN), settings.implied_decimals
    )
    return build_transactional_writer(parsed, warehouse, "bills", process_batch)


def get_first_valid_headers(
    extract: ParsedExtract, claims: DataFrame, scope: ClaimScope
) -> DataFrame:
    """Return each bill's header from the earliest file where it has exactly one distinct header and matches a claim."""
    source_keys = ["bill_number", "file_name"]
    headers = materialize(
        extract.accepted.select("file_name", *HEADER_COLUMNS).distinct()
    )
    header_stats = with_claim_id(headers, claims, scope).groupBy(*source_keys)
    header_stats = header_stats.agg(
        F.count("*").alias("n_headers"), F.min("claim_id").alias("claim_id")
    )
    valid_sources = header_stats.filter(
        (F.col("n_headers") == 1) & F.col("claim_id").isNotNull()
    )

    file_arrivals = extract.rows.groupBy("file_name").agg(
        F.min("arrived_at").alias("first_arrival")
    )
    earliest = F.min(F.struct("first_arrival", "file_name", "claim_id")).alias("first")
    first_sources = (
        skew_join(valid_sources, file_arrivals, "file_name")
        .groupBy("bill_number")
        .agg(earliest)
    )
    return headers.join(
        first_sources.select("bill_number", "first.file_name", "first.claim_id"),
        source_keys,
    )


def _release_complete_deliveries(txn: Transaction, batch_df: DataFrame) -> DataFrame:
    """Return the records of complete deliveries and buffer the rest in the pending table."""
    has_pending_table = _PENDING_TABLE in txn.table_names
    rows = (
        batch_df.unionByName(txn.table(_PENDING_TABLE))
        if has_pending_table
        else batch_df
    )
    incomplete = find_incomplete_deliveries(rows)
    if incomplete or has_pending_table:
        txn.replace(
            _PENDING_TABLE, rows.filter(F.col(DELIVERY_COLUMN).isin(incomplete))
        )
    return rows.filter(~F.col(DELIVERY_COLUMN).isin(incomplete))


def _free_ids(txn: Transaction) -> list[int]:
    return run_concurrently(
        txn.spark,
        lambda: bills.next_unused_bill_id(txn),
        lambda: next_id_above(txn.table("bill_lines")),
    )
