"""Duplicate detection for billed services."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billdock.extract.fields import TARGET_WIDTHS
from billdock.functions.numbers import parse_money
from billdock.functions.text import cut
from billdock.operators.components import connected_components, edges_by_key
from billdock.operators.joins import skew_join, semi_join
from billdock.plans.claims import with_claim_id
from billdock.settings import ClaimScope
from billdock.sources.scratch import materialize

# Composite key that identifies a billed service.
SERVICE_KEY = ["claim_id", "provider", "date_of_service", "cpt_code", "charges"]


def stored_services(bills: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the service key, `line_id`, `claim_bill_id` and `bill_number` of stored lines with a valid service."""
    bill_headers = bills.select(
        F.col("id").alias("claim_bill_id"),
        "claim_id",
        "provider",
        F.col("control_number").alias("bill_number"),
    )
    joined = lines.join(bill_headers, "claim_bill_id")
    return _filter_valid_services(
        joined.select(
            *SERVICE_KEY, F.col("id").alias("line_id"), "claim_bill_id", "bill_number"
        )
    )


def find_rebilled_services(
    accepted: DataFrame,
    claims: DataFrame,
    bills: DataFrame,
    lines: DataFrame,
    scope: ClaimScope = ClaimScope(),
) -> DataFrame:
    """Find records whose service is stored under another bill number, with the count and lowest id of those lines.

    To avoid a many-to-many join of records and lines, each service is aggregated once and the contribution
    of the record's own bill is then subtracted.
    """
    incoming = with_claim_id(accepted, claims, scope).select(
        "record_id",
        "bill_number",
        "claim_id",
        cut("provider_tax_id", TARGET_WIDTHS["provider_tax_id"]).alias("provider"),
        "date_of_service",
        F.col("billed_code").alias("cpt_code"),
        parse_money("charges").alias("charges"),
    )
    incoming = _filter_valid_services(materialize(incoming))
    stored = semi_join(stored_services(bills, lines), incoming.select(*SERVICE_KEY))
    per_bill = materialize(
        stored.groupBy(*SERVICE_KEY, "bill_number").agg(
            F.count("*").alias("n_own"), F.min("line_id").alias("own_first")
        )
    )

    # If a service's first line is on the record's own bill, fall back to the next bill's first line.
    rank = F.row_number().over(Window.partitionBy(*SERVICE_KEY).orderBy("own_first"))
    second_bills = per_bill.withColumn("rank", rank).filter(F.col("rank") == 2)
    summary = per_bill.groupBy(*SERVICE_KEY).agg(
        F.sum("n_own").alias("n_all"), F.min("own_first").alias("first")
    )
    summary = summary.join(
        second_bills.select(*SERVICE_KEY, F.col("own_first").alias("second")),
        SERVICE_KEY,
        "left",
    )

    joined = skew_join(incoming, summary, SERVICE_KEY, "inner").join(
        per_bill, [*SERVICE_KEY, "bill_number"], "left"
    )
    first_other_line_id = F.when(
        F.col("own_first") == F.col("first"), F.col("second")
    ).otherwise(F.col("first"))
    return joined.select(
        "record_id",
        "bill_number",
        "claim_id",
        "charges",
        (F.col("n_all") - F.coalesce("n_own", F.lit(0))).alias("n_stored_lines"),
        first_other_line_id.alias("first_line_id"),
    ).filter(F.col("n_stored_lines") > 0)


def find_duplicate_groups(bills: DataFrame, lines: DataFrame) -> DataFrame:
    """Group bills transitively connected by shared services, treating the earliest as the original."""
    edges = edges_by_key(stored_services(bills, lines), "claim_bill_id", SERVICE_KEY)
    members = (
        connected_components(edges)
        .toDF("id", "group")
        .join(bills.select("id", "date_inserted"), "id")
    )
    sort_key = F.struct(F.col("date_inserted").isNull(), "date_inserted", "id")
    groups = members.groupBy("group").agg(
        F.min_by("id", sort_key).alias("original_id"), F.count("*").alias("group_size")
    )
    is_duplicate = (F.col("id") != F.col("original_id")).cast("int")
    return skew_join(members, groups, "group").select(
        "id", "original_id", "group_size", is_duplicate.alias("is_duplicate")
    )


def _filter_valid_services(df: DataFrame) -> DataFrame:
    has_provider_and_code = (F.col("provider") != "") & (F.col("cpt_code") != "")
    return df.dropna(subset=["claim_id", "date_of_service"]).filter(
        has_provider_and_code & (F.col("charges") > 0)
    )
