"""Audit queries over a directory of Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from billdock.audits import (
    claims,
    codes,
    fields,
    headers,
    providers,
    reconciliation,
    records,
    stored,
)
from billdock.extract import conflicts
from billdock.extract.fields import FIELDS
from billdock.extract.records import accepted_records, bill_headers, read_accepted
from billdock.operators.fixed_width import Span
from billdock.settings import ClaimScope
from billdock.sources.tables import read_optional_table, read_table, read_tables
from billdock.sources.warehouse import open_folder

# The fields that the next revision of the record format moves or shortens.
REVISED_FIELDS = {"received_date": Span(432, 8), "ppo_network": Span(406, 8)}


def file_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals and data quality counts for each delivered file."""
    return records.file_control_totals(read_table(spark, data_dir, "extract_records"))


def lines_per_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records per bill, before validation."""
    return records.records_per_bill(read_table(spark, data_dir, "extract_records"))


def line_amount_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose charge, reductions and allowed amount do not balance."""
    return records.unbalanced_lines(read_accepted(spark, data_dir))


def truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data loss from truncating values to the target column widths."""
    return records.truncation_losses(read_accepted(spark, data_dir))


def header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills whose records have conflicting header fields, with the names of those fields."""
    distinct_headers = bill_headers(read_accepted(spark, data_dir))
    return conflicts.describe_conflicts(
        distinct_headers, conflicts.conflicting_bills(distinct_headers)
    )


def header_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headers of the same bill that differ between two deliveries, side by side."""
    return headers.header_differences(read_accepted(spark, data_dir))


def parser_change_check(
    spark: SparkSession, data_dir: str, revised: Mapping[str, Span] = REVISED_FIELDS
) -> DataFrame:
    """Return the bills and header fields that would change if the parser used the `revised` field positions."""
    raw = read_table(spark, data_dir, "extract_records")
    columns = ["bill_number", *headers.COMPARED_VALUES]
    old, new = (
        accepted_records(raw, spans).select(columns).distinct()
        for spans in (FIELDS, {**FIELDS, **revised})
    )
    return headers.header_changes(old, new)


def parsed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordinal position, non-empty count and maximum value length of each parsed column."""
    return fields.column_profile(
        *read_tables(spark, data_dir, "extract_records", "record_layout")
    )


def field_type_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields in each file with values that violate the type declared in the layout."""
    return fields.type_violations(
        *read_tables(spark, data_dir, "extract_records", "record_layout")
    )


def coded_value_validation(
    spark: SparkSession, data_dir: str, code_lists: str = ""
) -> DataFrame:
    """Validate coded fields against the sender's lists, from the `code_lists` Parquet path or else `data_dir`."""
    sender_codes = (
        spark.read.parquet(code_lists)
        if code_lists
        else read_optional_table(spark, data_dir, "code_lists")
    )
    return codes.find_invalid_codes(
        *read_tables(spark, data_dir, "extract_records", "record_layout"), sender_codes
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's cardinality to identify constant, coded and key-like fields."""
    return fields.field_cardinality(
        *read_tables(spark, data_dir, "extract_records", "record_layout")
    )


def approx_dominant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the providers, claims and procedure codes found in roughly 0.5% or more of the records."""
    return fields.frequent_values(read_table(spark, data_dir, "extract_records"))


def staged_allowed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's allowed total per bill, to the cent. A load must reproduce these totals."""
    return reconciliation.staged_allowances(read_accepted(spark, data_dir))


def loaded_line_totals(
    spark: SparkSession, data_dir: str, batch_id: int = -18
) -> DataFrame:
    """Sum the allowed amounts of a batch's stored lines per account."""
    return reconciliation.loaded_allowances(
        *read_tables(spark, data_dir, "bills", "bill_lines"), batch_id
    )


def reconcile_totals(
    spark: SparkSession, data_dir: str, batch_id: int = -18
) -> DataFrame:
    """Return bills in a loaded batch whose staged, bill-level and line-level allowed amounts differ."""
    bills, lines = read_tables(spark, data_dir, "bills", "bill_lines")
    return reconciliation.total_mismatches(
        read_accepted(spark, data_dir), bills, lines, batch_id
    )


def reconcile_totals_strict(
    spark: SparkSession, data_dir: str, batch_id: int = -18
) -> DataFrame:
    """Like `reconcile_totals`, but also return staged bills that are missing from the batch or have no stored lines."""
    bills, lines = read_tables(spark, data_dir, "bills", "bill_lines")
    return reconciliation.total_mismatches(
        read_accepted(spark, data_dir), bills, lines, batch_id, null_differs=True
    )


def load_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bill in the extract is fully loaded, with the reason if it is not."""
    tables = read_tables(spark, data_dir, "bills", "bill_lines", "bill_notes")
    return reconciliation.load_completeness(read_accepted(spark, data_dir), *tables)


def line_level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that differ between the extract and the stored bills."""
    tables = read_tables(spark, data_dir, "bills", "bill_lines")
    return reconciliation.line_mismatches(read_accepted(spark, data_dir), *tables)


def duplicate_account_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account numbers that appear on more than one stored bill."""
    return stored.duplicate_accounts(read_table(spark, data_dir, "bills"))


def stored_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored bills, across all batches, whose totals do not match the sums of their lines."""
    return stored.inconsistent_totals(
        *read_tables(spark, data_dir, "bills", "bill_lines")
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broken foreign key among the stored tables, as partial loads and purges leave them."""
    return stored.find_orphan_rows(open_folder(spark, data_dir).table)


def units_scale_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unit statistics per batch, flagging batches whose units appear to be 100 times too large."""
    return stored.unit_scale_by_batch(
        *read_tables(spark, data_dir, "bill_lines", "bills")
    )


def providers_missing_tax_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged providers that are missing a tax id or suffix."""
    return providers.missing_tax_data(read_table(spark, data_dir, "provider_stage"))


def unpublished_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged providers that are missing from the published table."""
    return providers.find_unpublished_providers(
        *read_tables(spark, data_dir, "provider_stage", "providers")
    )


def missing_claim_diagnosis(
    spark: SparkSession, data_dir: str, scope: ClaimScope = ClaimScope()
) -> DataFrame:
    """Return each unmatched claim number with the reason, bill and line counts, and total charges."""
    return claims.diagnose_missing_claims(
        read_accepted(spark, data_dir), read_table(spark, data_dir, "claims"), scope
    )
