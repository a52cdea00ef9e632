"""Report queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from billdock.extract.records import read_accepted
from billdock.plans.bills import staged_totals
from billdock.plans.providers import suffix_usage
from billdock.reports import costs, extract, listings, prices
from billdock.settings import ClaimScope
from billdock.sources.tables import read_table, read_tables


def bill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, charges and allowed amount for each bill in the extract, with or without a claim."""
    return staged_totals(read_accepted(spark, data_dir))


def matched_bill_totals(
    spark: SparkSession, data_dir: str, scope: ClaimScope = ClaimScope()
) -> DataFrame:
    """Preview an import by listing the bills that match a claim, with their charged and allowed totals."""
    return extract.matched_totals(
        read_accepted(spark, data_dir), read_table(spark, data_dir, "claims"), scope
    )


def bill_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged bill's billed codes in line order."""
    return extract.code_lists(read_accepted(spark, data_dir))


def network_savings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report charges, network discounts and savings by network, form type and month, with subtotals."""
    return extract.network_savings(read_accepted(spark, data_dir))


def state_reason_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage counts and total reductions by state and reduction reason code."""
    return extract.reason_code_usage(read_accepted(spark, data_dir))


def bill_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days from bill receipt to payment, by state and month."""
    return extract.turnaround(read_accepted(spark, data_dir))


def import_batch_overview(
    spark: SparkSession, data_dir: str, scope: ClaimScope = ClaimScope()
) -> DataFrame:
    """List previous import batches with their client and bill totals, plus the next available batch id and bill id."""
    return listings.batch_overview(
        *read_tables(spark, data_dir, "import_batches", "client_accounts", "bills"),
        scope
    )


def batch_bill_listing(
    spark: SparkSession, data_dir: str, batch_id: int = -18, limit: int = 1000
) -> DataFrame:
    """Return the first page of a batch's bills, with client id and claim number."""
    return listings.first_bills(
        *read_tables(spark, data_dir, "bills", "claims"), batch_id, limit
    )


def batch_line_listing(
    spark: SparkSession, data_dir: str, batch_id: int = -18, limit: int = 1000
) -> DataFrame:
    """Return the first page of lines belonging to a batch's bills."""
    return listings.first_lines(
        *read_tables(spark, data_dir, "bill_lines", "bills"), batch_id, limit
    )


def latest_lines_top_k(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most recently stored bill lines."""
    return listings.latest_lines(read_table(spark, data_dir, "bill_lines"), limit)


def provider_lookup_by_tax_id(
    spark: SparkSession, data_dir: str, tax_id: str = "070000417"
) -> DataFrame:
    """Return all staged providers for a tax id, with the number of providers published under it."""
    return listings.providers_by_tax_id(
        *read_tables(spark, data_dir, "provider_stage", "providers"), tax_id
    )


def next_tax_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next available provider suffix and the number of duplicated suffixes for each known tax id."""
    return suffix_usage(*read_tables(spark, data_dir, "providers", "provider_stage"))


def claim_running_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's cumulative medical cost by month."""
    return costs.running_claim_costs(*read_tables(spark, data_dir, "bills", "claims"))


def client_top_providers(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each client's top providers by allowed amount."""
    return costs.top_providers(
        *read_tables(spark, data_dir, "bills", "claims", "client_accounts"), limit
    )


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customary charges per procedure code from all stored lines."""
    return prices.customary_charges(read_table(spark, data_dir, "bill_lines"))


def charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extract lines whose unit price is far above the historical median for the same code."""
    return prices.find_overpriced_lines(
        read_accepted(spark, data_dir), read_table(spark, data_dir, "bill_lines")
    )
