"""End-to-end import pipeline, from raw records to providers, bills, lines, notes, reports and the archive."""

import dataclasses
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.extract.conflicts import conflicting_bills, describe_conflicts
from billdock.extract.fields import DETAIL_COLUMNS, HEADER_COLUMNS
from billdock.extract.records import BLANK, has_status, drop_blank_records
from billdock.functions.numbers import count_or_zero, money_or_zero, sum_money
from billdock.operators.concurrency import run_concurrently
from billdock.operators.joins import skew_join
from billdock.plans import bills
from billdock.plans.batches import content_fingerprint_key, register_batch
from billdock.plans.claims import match_headers, missing_claimants
from billdock.plans.providers import publish_providers
from billdock.plans.staging import (
    STAGED_COLUMNS,
    ControlTotalError,
    parse_records,
    stage_and_archive,
    store_parsed,
    write_parsed,
)
from billdock.schemas import BILL_CHILD_TABLES
from billdock.session import unsorted_writes
from billdock.settings import ImportSettings
from billdock.sources.extract_files import read_extract_files
from billdock.sources.scratch import materialize, scratch_scope
from billdock.sources.warehouse import (
    NoSuchTableError,
    Snapshot,
    Transaction,
    Warehouse,
)

# Possible import outcomes for a bill number, in order of precedence.
OUTCOMES = ("conflict", "no_claim", "already_loaded", "loaded")
QUARTERS_PARSED_TOGETHER = 8

Progress = Callable[[str], None]


class BatchInUseError(RuntimeError):
    """Raised when a batch id was already loaded with different content, whose archive would be overwritten."""


@dataclasses.dataclass(frozen=True)
class ImportResult:
    """Result of one import. `outcomes` has one row per bill number and is also stored in `import_outcomes`.

    If `repeated` is true, the run was a no-op and the outcomes are those of the original run.
    """

    batch_id: int
    n_records: int
    quarantine: DataFrame
    new_providers: DataFrame
    outcomes: DataFrame
    repeated: bool = False

    def summary(self) -> DataFrame:
        """Return the run's counts and total allowed amount as a single row."""
        totals = self.outcomes.agg(
            *(
                F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
                for outcome in OUTCOMES
            ),
            F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_lines"),
            money_or_zero(sum_money("total_allowed")).alias("total_allowed"),
        )
        return totals.select(
            F.lit(self.batch_id).cast("bigint").alias("batch_id"),
            F.lit(self.n_records).cast("bigint").alias("n_records"),
            self.quarantine.agg(F.count("*")).scalar().alias("n_rejected"),
            self.new_providers.agg(F.count("*")).scalar().alias("n_new_providers"),
            "*",
        )


def run_import(
    warehouse: Warehouse,
    extract: DataFrame | str,
    settings: ImportSettings = ImportSettings(),
    progress: Progress = lambda step: None,
    parsed_to: str | None = None,
) -> ImportResult:
    """Import raw records, or the extract files at a path, as one batch.

    The import is atomic and idempotent: it is safe to retry after a failure, and rerunning it after a success
    is a no-op. A different extract with the same batch id is rejected until that batch is purged.
    `parsed_to` is the path returned by `parse_ahead` for the same records and settings.
    """
    with scratch_scope(warehouse.spark), warehouse.transaction() as txn:
        raw = (
            extract
            if isinstance(extract, DataFrame)
            else read_extract_files(warehouse.spark, str(extract))
        )
        return import_batch(txn, raw, settings, progress, parsed_to)


def parse_ahead(
    tables: Snapshot, raw: DataFrame, settings: ImportSettings
) -> str | None:
    """Parse records into an uncommitted directory for a later `run_import`. Returns None for an already loaded batch."""
    if tables.recall(content_fingerprint_key(settings.batch_id)) is not None:
        return None
    return write_parsed(
        _parse_with_hash(raw, settings),
        tables.new_folder("detail_history"),
        settings.batch_id,
    )


def import_batch(
    txn: Transaction,
    raw: DataFrame,
    settings: ImportSettings,
    progress: Progress = lambda step: None,
    parsed_to: str | None = None,
) -> ImportResult:
    """Run the `run_import` steps in `txn`, calling `progress` after each: "parsing", "bills", "lines" and "checks"."""
    spark, batch_id = txn.spark, settings.batch_id
    txn.create_if_absent("bills", *BILL_CHILD_TABLES)
    if _was_loaded(
        txn,
        batch_id,
        lambda: _content_fingerprint(
            drop_blank_records(_with_text_hash(raw)), settings
        ),
    ):
        quarantine, outcomes = (
            txn.batch(name, batch_id)
            for name in ("quarantine_history", "import_outcomes")
        )
        return ImportResult(
            batch_id,
            raw.count(),
            quarantine,
            txn.table("providers").limit(0),
            outcomes,
            repeated=True,
        )

    extract, first_bill_id, _ = run_concurrently(
        spark,
        lambda: store_parsed(
            txn,
            _parse_with_hash(raw, settings),
            "detail_history",
            DETAIL_COLUMNS,
            batch_id,
            parsed_to,
        ),
        lambda: bills.next_unused_bill_id(txn),
        lambda: register_batch(txn, settings),
    )
    progress("parsing")

    def stage_and_load_bills() -> tuple[DataFrame, DataFrame, DataFrame]:
        headers, details = stage_and_archive(txn, extract, first_bill_id, settings)
        # A bill number with multiple headers would load once per header, so exclude it until the extract is corrected.
        # Materializing the conflicts lets Spark see that they are small and avoid shuffling the wide headers.
        conflicts = materialize(conflicting_bills(headers))
        new_bills, _ = run_concurrently(
            spark,
            lambda: bills.load_bills(
                txn,
                skew_join(headers, conflicts, "bill_number", "left_anti"),
                details,
                settings,
            ),
            lambda: txn.replace_batch(
                "header_conflicts", batch_id, describe_conflicts(headers, conflicts)
            ),
        )
        return headers, details, new_bills

    new_providers, staged, n_records, _ = run_concurrently(
        spark,
        lambda: publish_providers(
            txn, extract.accepted, batch_id, settings.first_suffixes
        ),
        stage_and_load_bills,
        extract.rows.count,
        lambda: txn.remember(
            content_fingerprint_key(batch_id),
            _content_fingerprint(extract.rows.filter(~has_status(BLANK)), settings),
        ),
    )
    progress("bills")
    outcomes = _complete_batch(txn, *staged, settings, progress)
    return ImportResult(
        batch_id, n_records, txn.table("quarantine"), new_providers, outcomes
    )


def release_held_bills(
    txn: Transaction, held_batch_id: int, settings: ImportSettings
) -> DataFrame:
    """Retry claim matching for a batch's `no_claim` bills, and load the matches as batch `settings.batch_id`.

    Headers and lines are read from the held batch's archive, which is not modified. The new batch gets its own
    archive and missing claims report. Returns the new batch's outcomes; repeating the release is a no-op.
    """
    batch_id = settings.batch_id
    fingerprint = f"bills held by batch {held_batch_id}"
    if not txn.has_batch("import_outcomes", held_batch_id):
        raise NoSuchTableError(
            f"There is no archive of batch {held_batch_id} in {txn.root}."
        )
    if _was_loaded(txn, batch_id, lambda: fingerprint):
        return txn.batch("import_outcomes", batch_id)
    held_bills = txn.batch("import_outcomes", held_batch_id).filter(
        F.col("outcome") == "no_claim"
    )

    def read_held_rows(history_table: str, columns: tuple[str, ...]) -> DataFrame:
        return (
            txn.batch(history_table, held_batch_id)
            .join(held_bills, "bill_number", "left_semi")
            .select(*columns)
        )

    def rematch_headers() -> DataFrame:
        headers = read_held_rows("header_history", HEADER_COLUMNS)
        return match_headers(
            headers, txn.table("claims"), bills.next_unused_bill_id(txn), settings.scope
        )

    headers, details, _ = run_concurrently(
        txn.spark,
        lambda: txn.replace_batch("header_history", batch_id, rematch_headers()),
        lambda: txn.replace_batch(
            "detail_history", batch_id, read_held_rows("detail_history", DETAIL_COLUMNS)
        ),
        lambda: register_batch(txn, settings),
    )
    txn.remember(content_fingerprint_key(batch_id), fingerprint)
    return _complete_batch(
        txn,
        headers,
        details,
        bills.load_bills(txn, headers, details, settings),
        settings,
    )


def import_by_quarter(
    warehouse: Warehouse, raw: DataFrame, settings: ImportSettings = ImportSettings()
) -> dict[date, ImportResult]:
    """Import one batch per calendar quarter of `arrived_at`, oldest first, with descending batch ids.

    A quarter spans only a few files, so parsing one at a time would leave most cores idle. Parsing does not
    depend on any stored table, so several quarters are parsed concurrently before they are imported.
    """
    quarters = raw.groupBy(
        F.trunc(F.to_date("arrived_at"), "quarter").alias("start")
    ).agg(
        F.min("arrived_at").cast("string").alias("first"),
        F.max("arrived_at").cast("string").alias("last"),
    )
    runs, results = [], {}
    for index, (quarter_start, min_arrival, max_arrival) in enumerate(
        sorted(quarters.collect())
    ):
        # A plain range predicate is pushed down to Parquet, which skips the other quarters' row groups.
        in_quarter = F.col("arrived_at").between(
            F.lit(min_arrival).cast("timestamp_ntz"),
            F.lit(max_arrival).cast("timestamp_ntz"),
        )
        runs.append(
            (
                quarter_start,
                raw.filter(in_quarter),
                dataclasses.replace(settings, batch_id=settings.batch_id - index),
            )
        )
    for offset in range(0, len(runs), QUARTERS_PARSED_TOGETHER):
        chunk, tables = (
            runs[offset : offset + QUARTERS_PARSED_TOGETHER],
            warehouse.snapshot(),
        )
        with unsorted_writes(raw.sparkSession):
            parsed_dirs = run_concurrently(
                warehouse.spark,
                *(
                    partial(parse_ahead, tables, rows, batch_settings)
                    for _, rows, batch_settings in chunk
                ),
            )
        for (quarter_start, rows, batch_settings), parsed_dir in zip(
            chunk, parsed_dirs
        ):
            results[quarter_start] = run_import(
                warehouse, rows, batch_settings, parsed_to=parsed_dir
            )
    return results


def check_totals(outcomes: DataFrame, details: DataFrame) -> None:
    """Raise `ControlTotalError` unless each loaded bill's line count, bill totals and line totals match staging."""
    staged = bills.staged_totals(details).toDF(
        "bill_number", "staged_lines", "staged_charges", "staged_allowed"
    )
    actual = F.struct(
        "n_lines", "total_charges", "line_charges", "total_allowed", "line_allowed"
    )
    expected = F.struct(
        "staged_lines",
        "staged_charges",
        "staged_charges",
        "staged_allowed",
        "staged_allowed",
    )
    loaded_bills = outcomes.filter(F.col("outcome") == "loaded")
    mismatch = (
        loaded_bills.join(staged, "bill_number", "left")
        .filter(~actual.eqNullSafe(expected))
        .first()
    )
    if mismatch:
        raise ControlTotalError(
            f"The totals of a loaded bill disagree: {mismatch.asDict()}"
        )


def _with_text_hash(raw: DataFrame) -> DataFrame:
    return raw.withColumn("text_hash", F.xxhash64("record_text"))


def _parse_with_hash(raw: DataFrame, settings: ImportSettings) -> DataFrame:
    return parse_records(
        _with_text_hash(raw), (*STAGED_COLUMNS, "text_hash"), settings.implied_decimals
    )


def _was_loaded(tables: Snapshot, batch_id: int, content: Callable[[], str]) -> bool:
    """Return whether the batch is already loaded. Raises `BatchInUseError` if it holds different content."""
    stored_fingerprint = tables.recall(content_fingerprint_key(batch_id))
    if stored_fingerprint is None and not tables.has_batch("import_outcomes", batch_id):
        return False
    if (
        stored_fingerprint is None
        and tables.table("bills").filter(F.col("batch_id") == batch_id).isEmpty()
    ):
        return False
    if stored_fingerprint != content():
        raise BatchInUseError(
            f"Batch {batch_id} holds other records or settings. Purge it, or choose another id."
        )
    return True


def _content_fingerprint(records: DataFrame, settings: ImportSettings) -> str:
    """Return an order-independent fingerprint of the records and the settings that affect how they are loaded."""
    n_records, checksum = records.agg(
        F.count("*"), F.sum(F.col("text_hash").cast("decimal(28,0)"))
    ).first()
    return repr(
        (
            n_records,
            str(checksum),
            settings.scope,
            settings.implied_decimals,
            settings.account_prefix,
        )
    )


def _complete_batch(
    txn: Transaction,
    headers: DataFrame,
    details: DataFrame,
    new_bills: DataFrame,
    settings: ImportSettings,
    progress: Progress = lambda step: None,
) -> DataFrame:
    """Load the new bills' child rows, reconcile their totals, and return the outcome of each staged bill number."""
    lines, notes, extensions, _ = run_concurrently(
        txn.spark,
        lambda: bills.load_lines(txn, headers, details, new_bills),
        lambda: bills.load_notes(txn, headers, new_bills, settings),
        lambda: bills.backfill_extensions(txn),
        lambda: txn.replace_batch(
            "missing_claims", settings.batch_id, missing_claimants(headers)
        ),
    )
    progress("lines")
    bill_summaries = _summarize_stored_bills(new_bills, lines, notes, extensions)
    outcomes = txn.replace_batch(
        "import_outcomes", settings.batch_id, _build_outcomes(headers, bill_summaries)
    )
    check_totals(outcomes, details)
    progress("checks")
    return outcomes


def _summarize_stored_bills(
    new_bills: DataFrame, lines: DataFrame, notes: DataFrame, extensions: DataFrame
) -> DataFrame:
    """Return each new bill with the line totals, note count and extension flag computed from the written rows."""
    note_counts = notes.groupBy(F.col("claim_bill_id").alias("id")).agg(
        F.count("*").alias("n_notes")
    )
    extension_flags = extensions.select(
        F.col("claim_bill_id").alias("id"), F.lit(True).alias("has_ext")
    )
    joined = new_bills.join(bills.line_totals(lines), "id", "left")
    joined = joined.join(note_counts, "id", "left").join(extension_flags, "id", "left")
    return joined.select(
        F.col("control_number").alias("bill_number"),
        "claim_id",
        "total_charges",
        "total_allowed",
        count_or_zero("n_lines"),
        count_or_zero("n_notes"),
        "line_charges",
        "line_allowed",
        F.col("has_ext").isNotNull().alias("has_ext"),
    )


def _build_outcomes(headers: DataFrame, bill_summaries: DataFrame) -> DataFrame:
    header_counts = headers.groupBy("bill_number").agg(
        F.count("*").alias("n_headers"), F.count("claim_id").alias("n_matched")
    )
    outcome = (
        F.when(F.col("n_headers") > 1, "conflict")
        .when(F.col("n_matched") == 0, "no_claim")
        .when(F.col("claim_id").isNull(), "already_loaded")
        .otherwise("loaded")
    )
    joined = header_counts.join(bill_summaries, "bill_number", "left")
    return joined.select(
        "bill_number", outcome.alias("outcome"), *bill_summaries.columns[1:]
    )
