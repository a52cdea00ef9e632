"""Fuzzy matching of provider names and claim numbers by edit distance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billdock.functions.text import match_key
from billdock.operators.edit_distance import edit_distance_join
from billdock.plans.claims import eligible_claims, filter_unmatched_records
from billdock.plans.providers import find_new_providers
from billdock.settings import ClaimScope
from billdock.sources.scratch import materialize


def find_misspelled_providers(
    headers: DataFrame, stage: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find new providers whose name is 1 to `max_edits` edits from a staged name with the same tax id."""
    normalized_name = F.upper(F.trim("provider_name"))
    tax_key = match_key("tax_id").alias("tax_key")
    new_providers = (
        find_new_providers(headers, stage)
        .filter(F.col("tax_id") != "")
        .select("tax_id", "provider_name")
    )
    new_providers = materialize(
        new_providers.distinct().select("*", tax_key, normalized_name.alias("probe"))
    )
    staged = stage.select(
        F.col("id").alias("stage_id"),
        F.col("provider_name").alias("stage_name"),
        tax_key,
        normalized_name.alias("target"),
    )
    matches = edit_distance_join(new_providers, staged, max_edits, ["tax_key"]).filter(
        F.col("distance") > 0
    )
    enriched = matches.join(new_providers, ["tax_key", "probe"]).join(
        staged, ["tax_key", "target"]
    )
    return enriched.select(
        "tax_id", "provider_name", "stage_id", "stage_name", "distance"
    )


def fuzzy_match_claim_numbers(
    headers: DataFrame, claims: DataFrame, scope: ClaimScope = ClaimScope()
) -> DataFrame:
    """Return all eligible claims whose number is one edit away from an unmatched claim number."""
    claim_numbers = headers.select(
        match_key("claim_number").alias("claim_number")
    ).distinct()
    unmatched = filter_unmatched_records(claim_numbers, claims, scope).filter(
        F.col("claim_number") != ""
    )
    eligible = eligible_claims(claims, scope).withColumnRenamed("claim_key", "target")
    matches = edit_distance_join(unmatched.toDF("probe"), eligible, 1).join(
        eligible, "target"
    )
    return matches.select(
        F.col("probe").alias("claim_number"),
        F.col("target").alias("claim_no"),
        "claim_id",
        # Each window partition holds only strings one edit from its probe, so length and alphabet size bound it.
        F.count("*").over(Window.partitionBy("probe")).alias("n_suggestions"),
    )
