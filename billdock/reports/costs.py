"""Cost reports for stored bills, by claim and by client."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billdock.functions.numbers import money_or_zero, ratio, sum_money
from billdock.schemas import MONEY


def running_claim_costs(bills: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each claim's allowed amount per billing month, with a running total."""
    valid_bills = bills.dropna(subset=["claim_id", "date_inserted"])
    monthly_totals = valid_bills.groupBy(
        "claim_id", F.trunc("date_inserted", "month").alias("month")
    ).agg(
        F.count("*").alias("n_bills"),
        money_or_zero(sum_money("total_allowed")).alias("month_allowed"),
    )
    # Pre-aggregation limits each window partition to one row per month, regardless of the claim's bill count.
    running_total = F.sum("month_allowed").over(
        Window.partitionBy("claim_id").orderBy("month")
    )
    return monthly_totals.join(_claim_clients(claims), "claim_id").select(
        "claim_id",
        "month",
        "client_id",
        "n_bills",
        "month_allowed",
        running_total.cast(MONEY).alias("running_allowed"),
    )


def top_providers(
    bills: DataFrame, claims: DataFrame, clients: DataFrame, limit: int
) -> DataFrame:
    """Return each client's top providers by allowed amount, with their share of the client's total."""
    per_claim = bills.filter(F.col("provider") != "").groupBy("claim_id", "provider")
    per_claim = per_claim.agg(
        F.count("*").alias("n_bills"),
        F.sum(money_or_zero("total_allowed")).alias("allowed"),
    )
    claim_costs = per_claim.join(_claim_clients(claims), "claim_id")
    per_provider = claim_costs.groupBy("client_id", "provider").agg(
        F.sum("n_bills").alias("n_bills"),
        F.count("*").alias("n_claims"),
        sum_money("allowed").alias("total_allowed"),
    )
    # Spark applies the limit within each task before the shuffle, which avoids a full sort for large clients.
    rank = F.row_number().over(
        Window.partitionBy("client_id").orderBy(F.desc("total_allowed"), "provider")
    )
    top_ranked = per_provider.withColumn("position", rank).filter(
        F.col("position") <= limit
    )

    client_totals = claim_costs.groupBy("client_id").agg(
        F.sum("allowed").alias("client_allowed")
    )
    client_summary = client_totals.join(
        clients.withColumnRenamed("id", "client_id"), "client_id"
    )
    return top_ranked.join(client_summary, "client_id").select(
        "client_id",
        "position",
        "client_name",
        "provider",
        "n_bills",
        "n_claims",
        "total_allowed",
        ratio(F.col("total_allowed"), F.col("client_allowed")).alias("share"),
    )


def _claim_clients(claims: DataFrame) -> DataFrame:
    return claims.select(F.col("id").alias("claim_id"), "client_id")
