"""Stage and archive an extract's parsed lines, headers and rejected records."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.extract import fields, records
from billdock.extract.records import ACCEPTED, BLANK, REJECTED, has_status
from billdock.operators.concurrency import run_concurrently
from billdock.plans.claims import match_headers
from billdock.schemas import get_columns
from billdock.session import unsorted_writes
from billdock.settings import ImportSettings
from billdock.sources.extract_files import read_extract_files
from billdock.sources.scratch import materialize
from billdock.sources.warehouse import BATCH_COLUMN, Transaction

DETAIL_VIEW = "bill_detail_view"
HEADER_VIEW = "bill_header_view"
STAGED_COLUMNS = fields.DETAIL_COLUMNS + fields.HEADER_COLUMNS

# Maps each staging table to the history table that stores its per-batch snapshots.
HISTORY_TABLES = {
    "staged_details": "detail_history",
    "staged_headers": "header_history",
    "quarantine": "quarantine_history",
}


class ControlTotalError(RuntimeError):
    """Raised when output totals do not reconcile with the input."""


@dataclass(frozen=True)
class ParsedExtract:
    """All records of an extract, with status and typed columns. Only rejected records retain their raw text."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(has_status(ACCEPTED))

    @property
    def rejected(self) -> DataFrame:
        """Rejected records in the quarantine schema. There are few, so they are rebalanced to avoid small files."""
        rejected = self.rows.filter(has_status(REJECTED))
        return rejected.select(*get_columns("extract_records"), "failed_fields").hint(
            "rebalance"
        )

    @property
    def details(self) -> DataFrame:
        return records.bill_details(self.accepted)

    @property
    def headers(self) -> DataFrame:
        return records.bill_headers(self.accepted)


def ingest_files(txn: Transaction, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Replace `extract_records` with the non-blank lines of the files at `path`, numbered in file order."""
    write_records = partial(txn.replace, "extract_records")
    return read_extract_files(
        txn.spark, path, encoding=encoding, keep_blank=False, store=write_records
    )


def parse_records(
    raw: DataFrame, columns: Sequence[str] = STAGED_COLUMNS, implied_decimals: int = 0
) -> DataFrame:
    """Validate and parse raw records into `ParsedExtract` rows with the given line and header columns."""
    output_columns = dict.fromkeys(
        ("record_id", "file_name", "arrived_at", "status", "failed_fields", *columns)
    )
    rejected_text = F.when(has_status(REJECTED), F.col("record_text")).alias(
        "record_text"
    )
    validated = records.with_implied_decimals(
        records.check_records(raw), implied_decimals
    )
    return records.with_types(validated).select(*output_columns, rejected_text)


def parse_extract(
    raw: DataFrame, columns: Sequence[str] = STAGED_COLUMNS, implied_decimals: int = 0
) -> ParsedExtract:
    """Parse the raw text once and materialize it as a temporary columnar table for all downstream steps."""
    return ParsedExtract(materialize(parse_records(raw, columns, implied_decimals)))


def write_parsed(
    parsed: DataFrame, output_dir: str, batch_id: int | None = None
) -> str:
    """Write the output of `parse_records` to a new directory, partitioned by status, and return its path."""
    with unsorted_writes(parsed.sparkSession):
        _with_batch_column(parsed, batch_id).write.partitionBy("status").parquet(
            output_dir
        )
    return output_dir


def store_parsed(
    txn: Transaction,
    parsed: DataFrame,
    table: str,
    columns: Sequence[str],
    batch_id: int | None = None,
    existing_dir: str | None = None,
) -> ParsedExtract:
    """Write the output of `parse_records` and register its accepted partition as `table` with the given `columns`.

    Pass `existing_dir` to reuse files from an earlier `write_parsed` call instead of writing them again.
    """
    output_dir = existing_dir or write_parsed(parsed, txn.new_folder(table), batch_id)
    if batch_id is not None:
        parsed = _with_batch_column(parsed, batch_id)
        columns = (BATCH_COLUMN, *columns)
    extract = ParsedExtract(txn.spark.read.schema(parsed.schema).parquet(output_dir))
    txn.adopt(
        table,
        extract.accepted.select(*columns),
        f"{output_dir}/status={ACCEPTED}",
        batch_id,
    )
    return extract


def quarantine_records(txn: Transaction, raw: DataFrame) -> DataFrame:
    """Replace the quarantine table, raising `ControlTotalError` if record counts do not reconcile with the input."""
    validation_results = materialize(parse_records(raw, columns=()))
    quarantine = txn.replace("quarantine", ParsedExtract(validation_results).rejected)
    n_raw, n_rejected, (n_blank, n_accepted) = run_concurrently(
        txn.spark,
        raw.count,
        quarantine.count,
        validation_results.agg(
            F.count_if(has_status(BLANK)), F.count_if(has_status(ACCEPTED))
        ).first,
    )
    if n_blank + n_rejected + n_accepted != n_raw:
        raise ControlTotalError(
            f"{n_blank} blank, {n_rejected} rejected and {n_accepted} accepted records are not the {n_raw} read."
        )
    return quarantine


def refresh_staging(txn: Transaction, raw: DataFrame) -> ParsedExtract:
    """Create the detail and header temp views over an extract and overwrite the staging tables."""
    extract = parse_extract(raw)
    extract.details.createOrReplaceTempView(DETAIL_VIEW)
    extract.headers.createOrReplaceTempView(HEADER_VIEW)
    run_concurrently(
        txn.spark,
        partial(txn.replace, "staged_details", txn.spark.table(DETAIL_VIEW)),
        partial(txn.replace, "staged_headers", txn.spark.table(HEADER_VIEW)),
        partial(txn.replace, "quarantine", extract.rejected),
    )
    return extract


def stage_and_archive(
    txn: Transaction,
    extract: ParsedExtract,
    first_bill_id: int,
    settings: ImportSettings,
) -> tuple[DataFrame, DataFrame]:
    """Replace the staging tables, assigning each header a bill id and claim. Return the headers and details.

    Each table is written once, as this batch's snapshot in its history table, and staging references the same files.
    The detail lines must already have been written to their history table by `store_parsed`.
    """
    batch_id = settings.batch_id
    claims = txn.table("claims")

    def archive_headers() -> None:
        matched = match_headers(extract.headers, claims, first_bill_id, settings.scope)
        txn.replace_batch("header_history", batch_id, matched)

    run_concurrently(
        txn.spark,
        archive_headers,
        lambda: txn.replace_batch("quarantine_history", batch_id, extract.rejected),
    )
    staged = {
        table: txn.replace_by_batch(table, history, batch_id)
        for table, history in HISTORY_TABLES.items()
    }
    return staged["staged_headers"], staged["staged_details"]


def archive_staging(txn: Transaction, batch_id: int) -> None:
    """Copy the staging tables to their history tables, overwriting only this batch's previous snapshot."""
    copy_tasks = [
        partial(txn.replace_batch, history_table, batch_id, txn.table(staging_table))
        for staging_table, history_table in HISTORY_TABLES.items()
    ]
    run_concurrently(txn.spark, *copy_tasks)


def _with_batch_column(parsed: DataFrame, batch_id: int | None) -> DataFrame:
    return (
        parsed
        if batch_id is None
        else parsed.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    )
