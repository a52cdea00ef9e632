"""Cluster providers by organization and claim numbers by injury."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.functions.text import loose_key
from billdock.operators.components import edges_by_key, with_component
from billdock.operators.joins import skew_join, union_all
from billdock.sources.scratch import materialize

# Records that match on either composite key refer to the same person and injury.
INJURY_KEYS = (
    ("injury_date", "person_number"),
    ("injury_date", "claimant_last_name", "claimant_first_name", "birth_date"),
)


def base_tax_id(tax_id_col: str) -> Column:
    """Strip the suffix from a published tax id and normalize it."""
    return loose_key(F.substring_index(tax_id_col, "-", 1))


def cluster_providers(providers: DataFrame) -> DataFrame:
    """Cluster providers into organizations: connected components linked by tax id, or by name and address."""
    match_keys = providers.select(
        "id",
        base_tax_id("tax_id").alias("stem"),
        loose_key("practice_name").alias("name"),
        loose_key("billing_address1").alias("address"),
    )
    edges = union_all(
        edges_by_key(match_keys, "id", key) for key in (["stem"], ["name", "address"])
    )
    members = with_component(match_keys, "id", edges, "cluster_id")
    sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), F.count_distinct("stem").alias("n_tax_ids")
    )
    return skew_join(members, sizes, "cluster_id").select(
        "id", "cluster_id", "cluster_size", "n_tax_ids"
    )


def cluster_claims_by_injury(records: DataFrame) -> DataFrame:
    """Cluster claim numbers by injury. Expects accepted records as strings, so that empty dates are still empty."""
    key_columns = sorted({name for key in INJURY_KEYS for name in key})
    claim_keys = records.select(
        *(loose_key(name).alias(name) for name in ("claim_number", *key_columns))
    )
    claim_keys = materialize(claim_keys.distinct()).dropna(subset="claim_number")
    edges = union_all(
        edges_by_key(claim_keys, "claim_number", key) for key in INJURY_KEYS
    )
    members = with_component(
        claim_keys.select("claim_number").distinct(),
        "claim_number",
        edges,
        "cluster_key",
    )
    sizes = members.groupBy("cluster_key").agg(F.count("*").alias("cluster_size"))
    return skew_join(members, sizes, "cluster_key").select(
        "claim_number", "cluster_key", "cluster_size"
    )
