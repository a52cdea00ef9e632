"""Dry runs of the jobs that write to the warehouse.

Each function runs against its own temporary copy of a Parquet table directory and reads back its output.
The source directory is never modified, so imports and corrections can be tested safely on production data.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billdock.extract import records
from billdock.extract.fields import DETAIL_COLUMNS, HEADER_COLUMNS
from billdock.functions.numbers import count_or_zero, sum_money
from billdock.operators.concurrency import run_concurrently
from billdock.operators.joins import union_all
from billdock.plans import (
    batches,
    bills,
    claims,
    corrections,
    division,
    importing,
    providers,
    staging,
)
from billdock.schemas import BILL_CHILD_TABLES, MONEY, get_key_column
from billdock.settings import ClaimScope, ImportSettings
from billdock.sources.tables import read_table
from billdock.sources.warehouse import (
    BATCH_COLUMN,
    FILE_COLUMN,
    Snapshot,
    Transaction,
    Warehouse,
)

BATCH_TABLES = ("import_batches", "bills", *BILL_CHILD_TABLES)
IMPORTED_TABLES = ("provider_stage", "providers", *BATCH_TABLES)


class _SimulatedFailure(Exception):
    """Raised to deliberately interrupt an import."""


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose dates, numbers or amounts would abort the load, with the fields that failed validation."""
    with Warehouse.copy_of(spark, data_dir).transaction() as txn:
        quarantine = staging.quarantine_records(txn, txn.table("extract_records"))
    return quarantine.select("record_id", "file_name", "failed_fields")


def staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh staging twice and return row counts per stage to show that no rows are lost or duplicated."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    raw = warehouse.table("extract_records")
    for _ in range(2):
        with warehouse.transaction() as txn:
            extract = staging.refresh_staging(txn, raw)
    snapshot = warehouse.snapshot()
    stages = {
        "raw": raw,
        "blank": extract.rows.filter(records.has_status(records.BLANK)),
        "rejected": snapshot.table("quarantine"),
        "detail_view": spark.table(staging.DETAIL_VIEW),
        "header_view": spark.table(staging.HEADER_VIEW),
        "detail_table": snapshot.table("staged_details"),
        "header_table": snapshot.table("staged_headers"),
    }
    return union_all(
        df.select(F.lit(stage).alias("stage"), F.count("*").alias("n_rows"))
        for stage, df in stages.items()
    )


def staging_archive(
    spark: SparkSession, data_dir: str, batch_ids: tuple[int, ...] = (-25, -26, -25)
) -> DataFrame:
    """Archive the same staged data under each batch id in turn and count history rows per batch and bill."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    with warehouse.transaction() as txn:
        staging.refresh_staging(txn, txn.table("extract_records"))
        claims.stage_matched_headers(
            txn, txn.table("staged_headers"), bills.next_bill_id(txn)
        )
    for batch_id in batch_ids:
        with warehouse.transaction() as txn:
            staging.archive_staging(txn, batch_id)
    key_columns = [BATCH_COLUMN, "bill_number"]
    headers = warehouse.table("header_history").groupBy(*key_columns)
    detail_counts = (
        warehouse.table("detail_history")
        .groupBy(*key_columns)
        .agg(F.count("*").alias("n_details"))
    )
    return headers.agg(
        F.count("*").alias("n_headers"), F.count("missing_data").alias("n_missing")
    ).join(detail_counts, key_columns, "full")


def provider_stage_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the extract's unknown providers, flagged as new, and return the provider dimension."""
    with Warehouse.copy_of(spark, data_dir).transaction() as txn:
        return providers.sync_provider_stage(
            txn, records.read_accepted(spark, data_dir)
        )


def provider_publish(
    spark: SparkSession, data_dir: str, settings: ImportSettings = ImportSettings()
) -> DataFrame:
    """Publish and return the extract's new providers, each with the next available suffix for its tax id."""
    with Warehouse.copy_of(spark, data_dir).transaction() as txn:
        accepted = records.read_accepted(spark, data_dir)
        return providers.publish_providers(
            txn, accepted, settings.batch_id, settings.first_suffixes
        )


def tax_suffix_collisions(
    spark: SparkSession, data_dir: str, settings: ImportSettings = ImportSettings()
) -> DataFrame:
    """Publish the extract's new providers and return the suffixed tax ids shared by multiple providers."""
    with Warehouse.copy_of(spark, data_dir).transaction() as txn:
        accepted = records.read_accepted(spark, data_dir)
        providers.publish_providers(
            txn, accepted, settings.batch_id, settings.first_suffixes
        )
        return providers.find_tax_id_collisions(txn.table("providers"))


def provider_licence_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill licence numbers for new providers and return the provider dimension."""
    with Warehouse.copy_of(spark, data_dir).transaction() as txn:
        backfilled = providers.with_licence(
            txn.table("provider_stage"), txn.table("provider_licences")
        )
        stored = txn.replace("provider_stage", backfilled)
    return stored.select("id", "provider_name", "tax_id", "is_new", "license_number")


def claim_match(
    spark: SparkSession, data_dir: str, scope: ClaimScope = ClaimScope()
) -> DataFrame:
    """Return each header's new bill id and matched claim, flagging unmatched headers."""
    headers = records.bill_headers(records.read_accepted(spark, data_dir))
    with Warehouse.copy_of(spark, data_dir).transaction() as txn:
        matched = claims.stage_matched_headers(
            txn, headers, bills.next_bill_id(txn), scope
        )
    return matched.select(
        "claim_bill_id", "bill_number", "claim_number", "claim_id", "missing_data"
    )


def missing_claim_report(
    spark: SparkSession, data_dir: str, scope: ClaimScope = ClaimScope()
) -> DataFrame:
    """Return the claimants whose bills cannot be loaded because no claim was found."""
    accepted = records.read_accepted(spark, data_dir)
    injuries = accepted.select(
        "claim_number", "claimant_first_name", "claimant_last_name", "injury_date"
    )
    matched = claims.with_claim_id(
        injuries.distinct(), read_table(spark, data_dir, "claims"), scope
    )
    return claims.missing_claimants(matched)


def tag_headers_by_client(
    spark: SparkSession,
    data_dir: str,
    client_id: int = 61,
    comment: str = "POOLED",
    scope: ClaimScope = ClaimScope(),
) -> DataFrame:
    """Return the staged headers, with `comment` set on those whose claim belongs to `client_id`."""
    headers = records.bill_headers(records.read_accepted(spark, data_dir))
    with Warehouse.copy_of(spark, data_dir).transaction() as txn:
        matched = claims.with_claim_id(headers, txn.table("claims"), scope)
        tagged = txn.replace(
            "staged_headers",
            claims.tag_by_client(matched, txn.table("claims"), client_id, comment),
        )
    return tagged.select("bill_number", "claim_number", "claim_id", "comment")


def unmatched_records_export(
    spark: SparkSession, data_dir: str, scope: ClaimScope = ClaimScope()
) -> DataFrame:
    """Export records with no matching claim and return the hash and count of each distinct exported line."""
    with Warehouse.copy_of(spark, data_dir).transaction() as txn:
        export_dir = claims.export_unmatched_records(
            txn, txn.table("extract_records"), scope
        )
    exported = records.with_fields(spark.read.text(export_dir).toDF("record_text"))
    lines = exported.select(
        F.sha2("record_text", 256).alias("record_sha256"), "bill_number", "claim_number"
    )
    return lines.groupBy(*lines.columns).agg(F.count("*").alias("n_copies"))


def batch_register(
    spark: SparkSession, data_dir: str, batch_ids: tuple[int, ...] = (-25, -25, -18)
) -> DataFrame:
    """Register each batch id in turn and return the batch table. Registering an existing id is a no-op."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    for batch_id in batch_ids:
        with warehouse.transaction() as txn:
            batches.register_batch(txn, ImportSettings(batch_id=batch_id))
    return warehouse.table("import_batches")


def bill_load(
    spark: SparkSession, data_dir: str, settings: ImportSettings = ImportSettings()
) -> DataFrame:
    """Load and return bills for the matched headers. Unlike the full import, this loads every conflicting header."""
    with Warehouse.copy_of(spark, data_dir).transaction() as txn:
        headers, _, new_bills = _load_every_header(txn, settings)
        run_concurrently(
            spark,
            lambda: txn.replace_batch(
                "missing_claims", settings.batch_id, claims.missing_claimants(headers)
            ),
            lambda: bills.backfill_extensions(txn),
        )
    return new_bills


def bill_line_load(
    spark: SparkSession, data_dir: str, settings: ImportSettings = ImportSettings()
) -> DataFrame:
    """Load and return the lines for the bills that `bill_load` adds, with typed amounts and new ids."""
    with Warehouse.copy_of(spark, data_dir).transaction() as txn:
        return bills.load_lines(txn, *_load_every_header(txn, settings, DETAIL_COLUMNS))


def bill_note_load(
    spark: SparkSession, data_dir: str, settings: ImportSettings = ImportSettings()
) -> DataFrame:
    """Load and return the notes for the bills that `bill_load` adds, each with its bill number."""
    with Warehouse.copy_of(spark, data_dir).transaction() as txn:
        headers, _, new_bills = _load_every_header(txn, settings)
        notes = bills.load_notes(txn, headers, new_bills, settings)
    return notes.join(
        new_bills.select("id", F.col("control_number").alias("bill_number")), "id"
    )


def bill_ext_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing bill extension rows and return the extension table with the inserted rows flagged."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    with warehouse.transaction() as txn:
        added = bills.backfill_extensions(txn).withColumn("added", F.lit(True))
    return (
        warehouse.table("bill_ext")
        .join(added, "claim_bill_id", "left")
        .fillna({"added": False})
    )


def bill_import_end_to_end(
    spark: SparkSession, data_dir: str, settings: ImportSettings = ImportSettings()
) -> DataFrame:
    """Run the full import and return the outcome for each bill number."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    importing.run_import(warehouse, warehouse.table("extract_records"), settings)
    return (
        warehouse.snapshot()
        .batch("import_outcomes", settings.batch_id)
        .drop("line_charges")
    )


def import_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: fail an import before the line load, retry it, rerun it, and count committed rows per phase."""
    root = Warehouse.copy_of(spark, data_dir).root

    def fail_after_bills(step: str) -> None:
        if step == "bills":
            raise _SimulatedFailure

    def attempt_import(**options: importing.Progress) -> Snapshot:
        warehouse = Warehouse(spark, root)
        with suppress(_SimulatedFailure):
            importing.run_import(
                warehouse, warehouse.table("extract_records"), **options
            )
        return warehouse.snapshot()

    phases = {
        "before": Warehouse(spark, root).snapshot(),
        "stopped": attempt_import(progress=fail_after_bills),
        "restarted": attempt_import(),
        "repeated": attempt_import(),
    }
    committed_ids = union_all(
        _row_ids(snapshot, IMPORTED_TABLES).withColumn("phase", F.lit(phase))
        for phase, snapshot in phases.items()
    )
    counts = committed_ids.groupBy("phase", "table_name").agg(
        F.count("*").alias("n_rows"), F.count_distinct("row_id").alias("n_ids")
    )
    phase_table_pairs = spark.range(1).select(
        F.explode(F.lit(list(phases))).alias("phase")
    )
    phase_table_pairs = phase_table_pairs.withColumn(
        "table_name", F.explode(F.lit(list(IMPORTED_TABLES)))
    )
    return phase_table_pairs.join(counts, ["phase", "table_name"], "left").fillna(0)


def successive_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each quarter's deliveries as a separate batch and summarize each run."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    runs = importing.import_by_quarter(warehouse, warehouse.table("extract_records"))
    counts = [
        "n_records",
        "n_rejected",
        "n_new_providers",
        *(f"n_{name}" for name in importing.OUTCOMES),
        "n_lines",
    ]
    if not runs:
        counts_ddl = ", ".join(f"{name} bigint" for name in counts)
        return spark.createDataFrame(
            [],
            f"batch_id bigint, quarter_start date, {counts_ddl}, total_allowed decimal(19,4)",
        )
    summaries = union_all(
        run.summary().withColumn("quarter_start", F.lit(start))
        for start, run in runs.items()
    )
    return summaries.select("batch_id", "quarter_start", *counts, "total_allowed")


def batch_purge(spark: SparkSession, data_dir: str, batch_id: int = -18) -> DataFrame:
    """Delete a batch, its bills and their child rows, and return the remaining row ids."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    with warehouse.transaction() as txn:
        batches.purge_batch(txn, batch_id)
    return _row_ids(warehouse.snapshot(), BATCH_TABLES)


def batch_purge_and_reload(
    spark: SparkSession, data_dir: str, batch_id: int = -18
) -> DataFrame:
    """Purge and reimport a faulty batch in a single transaction and report how each bill changed."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    before = _summarize_batch_bills(warehouse.table("bills"), batch_id, "before")
    with warehouse.transaction() as txn:
        batches.purge_batch(txn, batch_id)
        importing.import_batch(
            txn, txn.table("extract_records"), ImportSettings(batch_id=batch_id)
        )
    after = _summarize_batch_bills(warehouse.table("bills"), batch_id, "after")

    is_unchanged = (F.col("n_before") == F.col("n_after")) & (
        F.col("allowed_before") == F.col("allowed_after")
    )
    change_type = (
        F.when(F.col("n_before").isNull(), "added")
        .when(F.col("n_after").isNull(), "dropped")
        .when(is_unchanged, "same")
        .otherwise("changed")
    )
    return before.join(after, "control_number", "full").select(
        "control_number",
        count_or_zero("n_before"),
        count_or_zero("n_after"),
        "allowed_before",
        "allowed_after",
        change_type.alias("change"),
    )


def rescale_units(
    spark: SparkSession,
    data_dir: str,
    batch_ids: tuple[int, ...] = (-9, -10),
    divisor: int = 100,
) -> DataFrame:
    """Divide the units in the given batches by `divisor` and return the units of all bill lines."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    with warehouse.transaction() as txn:
        corrections.rescale_units(txn, batch_ids, divisor)
    return warehouse.table("bill_lines").select("id", "claim_bill_id", "units")


def batch_store_migration(
    spark: SparkSession,
    data_dir: str,
    rescaled_ids: tuple[int, ...] = (-9, -10),
    divisor: int = 100,
    purged_id: int = -18,
) -> DataFrame:
    """Partition the bill tables by batch, rescale and purge the given batches, and report which had file changes."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    with warehouse.transaction() as migration_txn:
        division.partition_by_batch(migration_txn)
    with warehouse.transaction() as correction_txn:
        corrections.rescale_units(correction_txn, rescaled_ids, divisor)
        batches.purge_batch(correction_txn, purged_id)

    phases = {"before": migration_txn, "after": correction_txn}
    rows = union_all(
        txn.with_storage(name).select(
            F.lit(name).alias("table_name"),
            "batch_id",
            FILE_COLUMN,
            F.lit(phase).alias("moment"),
            "units" if name == "bill_lines" else F.lit(None).cast(MONEY).alias("units"),
        )
        for phase, txn in phases.items()
        for name in division.BILL_TABLES
    )
    files = rows.groupBy("table_name", "batch_id", FILE_COLUMN).pivot(
        "moment", list(phases)
    )
    files = files.agg(
        F.count(F.lit(1)).alias("n"), F.sum("units").alias("units")
    ).fillna(0, ["before_n", "after_n"])
    return files.groupBy("table_name", "batch_id").agg(
        *(F.sum(f"{phase}_n").alias(f"n_{phase}") for phase in phases),
        *(sum_money(f"{phase}_units").alias(f"units_{phase}") for phase in phases),
        F.bool_or(F.col("before_n") != F.col("after_n")).alias("touched"),
    )


def repeated_line_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines from repeated loads and return each remaining line with its number of removed duplicates."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    with warehouse.transaction() as txn:
        removed_counts = corrections.remove_repeated_lines(txn)
    deduplicated = warehouse.table("bill_lines").join(removed_counts, "id", "left")
    return deduplicated.select(
        "id",
        "claim_bill_id",
        "line_sequence_no",
        "final_allowance",
        count_or_zero("n_removed"),
    )


def bill_provider_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published provider matched to each bill that was loaded without one."""
    with Warehouse.copy_of(spark, data_dir).transaction() as txn:
        return corrections.link_providers(txn)


def resent_bill_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract's latest lines into the existing bills it resends and return those bills."""
    with Warehouse.copy_of(spark, data_dir).transaction() as txn:
        return corrections.merge_resent_lines(
            txn, records.read_accepted(spark, data_dir)
        )


def _load_every_header(
    txn: Transaction,
    settings: ImportSettings,
    line_columns: tuple[str, ...] = ("bill_number", "charges", "allowed"),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Register the batch and load its bills. Return the matched headers, the staged lines and the new bills."""
    raw = txn.table("extract_records")
    columns = line_columns + HEADER_COLUMNS
    extract, first_bill_id, _ = run_concurrently(
        txn.spark,
        lambda: staging.parse_extract(raw, columns, settings.implied_decimals),
        lambda: bills.next_bill_id(txn),
        lambda: batches.register_batch(txn, settings),
    )
    headers = claims.stage_matched_headers(
        txn, extract.headers, first_bill_id, settings.scope
    )
    details = extract.accepted.select(*line_columns)
    return headers, details, bills.load_bills(txn, headers, details, settings)


def _row_ids(snapshot: Snapshot, tables: tuple[str, ...]) -> DataFrame:
    return union_all(
        snapshot.table(name).select(
            F.lit(name).alias("table_name"), F.col(get_key_column(name)).alias("row_id")
        )
        for name in tables
    )


def _summarize_batch_bills(
    bills_df: DataFrame, batch_id: int, suffix: str
) -> DataFrame:
    batch_bills = bills_df.filter(
        (F.col("batch_id") == batch_id) & F.col("control_number").isNotNull()
    )
    return batch_bills.groupBy("control_number").agg(
        F.count("*").alias(f"n_{suffix}"),
        sum_money("total_allowed").alias(f"allowed_{suffix}"),
    )
