"""Diagnostics for claim numbers with no matching claim."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.functions.numbers import parse_money, sum_money
from billdock.functions.text import match_key
from billdock.plans.claims import has_source, is_eligible
from billdock.settings import ClaimScope


def diagnose_missing_claims(
    details: DataFrame, claims: DataFrame, scope: ClaimScope = ClaimScope()
) -> DataFrame:
    """Return each unmatched claim number with the reason, bill and line counts, and total charges."""
    billing_totals = details.groupBy(
        match_key("claim_number").alias("claim_number")
    ).agg(
        F.count_distinct("bill_number").alias("n_bills"),
        F.count("*").alias("n_lines"),
        sum_money(parse_money("charges")).alias("total_charges"),
    )
    claim_counts = claims.groupBy(match_key("claim_no").alias("claim_number")).agg(
        F.count_if(is_eligible(scope)).alias("n_eligible"),
        F.count_if(has_source(scope)).alias("n_in_source"),
    )
    reason = (
        F.when(F.col("claim_number") == "", "blank")
        .when(F.col("n_in_source") > 0, "other_employer")
        .when(F.col("n_in_source") == 0, "other_source")
        .otherwise("unknown")
    )
    unmatched = billing_totals.join(claim_counts, "claim_number", "left").filter(
        F.coalesce("n_eligible", F.lit(0)) == 0
    )
    return unmatched.select(
        "claim_number", reason.alias("reason"), "n_bills", "n_lines", "total_charges"
    )
