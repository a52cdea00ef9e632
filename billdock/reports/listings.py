"""Listings for inspecting stored data before and after an import."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.extract.fields import TARGET_WIDTHS
from billdock.functions.numbers import count_or_zero, money_or_zero, sum_money
from billdock.functions.text import cut
from billdock.operators.pruning import top_by_id
from billdock.plans.batches import get_batch_bill_ids
from billdock.plans.claims import has_source
from billdock.settings import ClaimScope


def batch_overview(
    batches: DataFrame,
    clients: DataFrame,
    bills: DataFrame,
    scope: ClaimScope = ClaimScope(),
) -> DataFrame:
    """List import batches with their client and bill totals, plus the next available batch id and bill id."""
    imported = bills.filter(F.col("batch_id") < 0).groupBy(
        F.col("batch_id").alias("id")
    )
    totals = imported.agg(
        F.count("*").alias("n_bills"), sum_money("total_allowed").alias("total_allowed")
    )
    enriched_batches = (
        batches.filter(F.col("id") < 0)
        .join(clients.withColumnRenamed("id", "client_id"), "client_id", "left")
        .join(totals, "id", "left")
    )
    return enriched_batches.select(
        *batches.columns,
        "client_name",
        F.coalesce(has_source(scope), F.lit(False)).alias("own_source"),
        count_or_zero("n_bills"),
        money_or_zero("total_allowed").alias("total_allowed"),
        batches.agg(F.min("id") - 1).scalar().alias("next_batch_id"),
        bills.agg(F.least(F.min("id"), F.lit(0)) - 1).scalar().alias("next_bill_id"),
    )


def first_bills(
    bills: DataFrame, claims: DataFrame, batch_id: int, limit: int
) -> DataFrame:
    """Return a batch's first `limit` bills by id, excluding bills with no matching claim."""
    claim_lookup = claims.select(F.col("id").alias("claim_id"), "client_id", "claim_no")
    batch_bills = bills.filter(F.col("batch_id") == batch_id).join(
        claim_lookup, "claim_id"
    )
    return top_by_id(batch_bills.select("client_id", "claim_no", *bills.columns), limit)


def first_lines(
    lines: DataFrame, bills: DataFrame, batch_id: int, limit: int
) -> DataFrame:
    """Return a batch's first `limit` lines by id."""
    batch_lines = lines.join(
        get_batch_bill_ids(bills, batch_id), "claim_bill_id", "left_semi"
    )
    return top_by_id(batch_lines.select(*lines.columns), limit)


def latest_lines(lines: DataFrame, limit: int) -> DataFrame:
    return top_by_id(lines, limit, descending=True)


def providers_by_tax_id(
    provider_stage: DataFrame, providers: DataFrame, tax_id: str
) -> DataFrame:
    """Return the staged providers for a tax id, with the number of providers published under it."""
    # Both equality checks imply this prefix filter, but it can be pushed down to the Parquet scan.
    has_prefix = F.col("tax_id").startswith(tax_id)
    published = providers.filter(
        has_prefix & (cut("tax_id", TARGET_WIDTHS["provider_tax_id"]) == tax_id)
    )
    staged = provider_stage.filter(has_prefix & (F.rtrim("tax_id") == tax_id))
    return staged.withColumn("n_published", published.agg(F.count("*")).scalar())
