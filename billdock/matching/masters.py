"""Build one master record per practice from published, staged and listed rows with varying names and addresses."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.functions.text import cut, loose_key
from billdock.matching import practices
from billdock.matching.candidates import (
    min_max_candidate_pairs,
    remaining_candidate_pairs,
)
from billdock.matching.clusters import base_tax_id
from billdock.matching.linkage import Weights, fit_weights, log_odds
from billdock.operators.components import with_component
from billdock.operators.concurrency import run_concurrently
from billdock.operators.joins import skew_join, union_all
from billdock.operators.numbering import number_rows
from billdock.plans.providers import LICENCE_WIDTH
from billdock.sources.scratch import materialize

# The source tables, from the most to the least authoritative.
SOURCES = ("providers", "provider_stage", "provider_listings")
# Match threshold for merging two rows, equivalent to odds of about 7 to 3.
MIN_LOG_ODDS = 0.85


class ProviderMerge(NamedTuple):
    """Merge result: `masters` has one row per practice, and `members` maps each source row to its `master_key`."""

    masters: DataFrame
    members: DataFrame
    weights: Weights


def merge_providers(
    providers: DataFrame,
    stage: DataFrame,
    listings: DataFrame,
    licences: DataFrame,
    reviews: DataFrame,
) -> ProviderMerge:
    """Score candidate pairs with weights learned from clerical `reviews` of listings, and merge the matches.

    A practice that moved is still matched by its tax id or licence, and one that changed its tax id by its
    address. Conflicting licences and tax ids count against a match, and different branch numbers rule it out.
    """
    rows = materialize(
        _with_profile(_union_provider_sources(providers, stage, listings))
    )
    profiles = rows.filter(F.col("row") == F.col("profile")).select(
        "profile", *practices.MATCH_KEYS
    )
    profiles = materialize(practices.with_chain_flag(profiles))
    profile_licences = materialize(_profile_licences(rows, profiles, licences))

    def compare(pairs: DataFrame) -> DataFrame:
        return practices.compare_pairs(materialize(pairs), profiles, profile_licences)

    weights, initial_comparisons = run_concurrently(
        rows.sparkSession,
        lambda: fit_weights(
            compare(_reviewed_pairs(reviews, rows)),
            "same_practice",
            practices.INITIAL_WEIGHTS,
        ),
        lambda: materialize(
            compare(min_max_candidate_pairs(profiles, profile_licences))
        ),
    )
    matches = _select_matches(initial_comparisons, weights)
    components = materialize(
        with_component(profiles, "profile", matches.filter("is_firm"), "component")
    )
    remaining_matches = _select_matches(
        compare(
            remaining_candidate_pairs(
                components, profile_licences, weights, MIN_LOG_ODDS
            )
        ),
        weights,
    )
    clustered = skew_join(
        rows,
        _cluster_practices(
            materialize(matches.union(remaining_matches)), profiles, profile_licences
        ),
        "profile",
    )

    fallback_licences = profile_licences.groupBy("profile").agg(
        F.min("licence").alias("reported")
    )
    enriched = skew_join(clustered, fallback_licences, "profile").withColumn(
        "licence", F.coalesce("licence", "reported")
    )
    masters = materialize(enriched.groupBy("practice").agg(*_survivorship_columns()))
    members = skew_join(clustered, masters.select("practice", "master_key"), "practice")
    return ProviderMerge(
        masters.select(
            "master_key",
            "practice_name",
            "location.*",
            "tax_id",
            "licence",
            "n_published",
            "n_staged",
            "n_listed",
        ),
        members.select("source_table", "source_id", "master_key"),
        weights,
    )


def _union_provider_sources(
    providers: DataFrame, stage: DataFrame, listings: DataFrame
) -> DataFrame:
    """Union the sources into a common schema, numbered by `row` in `SOURCES` order and then oldest first."""
    address_cols = ("address1", "city", "state", "zip")
    billing_address_cols = (f"billing_{name}" for name in address_cols)
    tables = (
        providers.select(
            "id",
            "practice_name",
            *billing_address_cols,
            base_tax_id("tax_id"),
            "state_license_no",
        ),
        stage.select(
            "id", "provider_name", *address_cols, "tax_id", F.lit(None).cast("string")
        ),
        listings.select(
            "id", "provider_name", *address_cols, "tax_id", "license_number"
        ),
    )
    rows = union_all(
        table.toDF("source_id", "name", *address_cols, "tax_id", "licence").withColumns(
            {
                "source_table": F.lit(SOURCES[source_index]),
                "source_number": F.lit(source_index),
            }
        )
        for source_index, table in enumerate(tables)
    )
    match_keys = practices.identity_keys("name", "tax_id") | practices.address_keys(
        "address1", "zip"
    )
    keyed = rows.withColumns(match_keys | {"licence": _licence_key("licence")})
    return number_rows(keyed, "row", order=["source_number", "source_id"])


def _with_profile(rows: DataFrame) -> DataFrame:
    """Add `profile`, the lowest row number with the same match keys and licence.

    A row with no name, or with no street, tax id or licence to support it, gets its own profile.
    """
    supporting_key = F.coalesce("street_key", "tax_key", "licence")
    is_identifiable = F.col("name_key").isNotNull() & supporting_key.isNotNull()
    keyed = rows.withColumn(
        "traits",
        F.when(is_identifiable, F.to_json(F.struct(*practices.MATCH_KEYS, "licence"))),
    )
    profile_ids = keyed.groupBy("traits").agg(F.min("row").alias("profile"))
    return (
        skew_join(keyed, profile_ids, "traits")
        .withColumn("profile", F.coalesce("profile", "row"))
        .drop("traits")
    )


def _profile_licences(
    rows: DataFrame, profiles: DataFrame, licences: DataFrame
) -> DataFrame:
    """Return `(profile, licence)` for licences on a profile's own rows or reported for its name and tax id."""
    join_keys = practices.identity_keys("provider_name", "tax_id")
    reported = licences.withColumns(join_keys).select(
        *join_keys, _licence_key("license_number").alias("licence")
    )
    reported = profiles.join(reported.distinct(), list(join_keys))
    return (
        rows.select("profile", "licence")
        .union(reported.select("profile", "licence"))
        .dropna()
        .distinct()
    )


def _reviewed_pairs(reviews: DataFrame, rows: DataFrame) -> DataFrame:
    listings = rows.filter(F.col("source_table") == "provider_listings").select(
        "source_id", "profile"
    )
    pairs = reviews.join(listings.toDF("listing_a", "profile"), "listing_a")
    return pairs.join(listings.toDF("listing_b", "other"), "listing_b").select(
        "profile", "other", "same_practice"
    )


def _select_matches(candidates: DataFrame, weights: Weights) -> DataFrame:
    """Return eligible pairs that meet the threshold. `is_firm` marks those that hold regardless of other matches."""
    eligible = candidates.filter(
        ~practices.has_identity_conflict() & ~practices.is_other_branch()
    )
    scored = eligible.withColumn("odds", log_odds(weights))
    matches = scored.filter(F.col("odds") >= MIN_LOG_ODDS).withColumnRenamed(
        "profile", "node"
    )
    return matches.withColumn(
        "is_firm", F.col("tax_id").isNotNull() & ~practices.is_ambiguous()
    )


def _cluster_practices(
    matches: DataFrame, profiles: DataFrame, profile_licences: DataFrame
) -> DataFrame:
    """Return `(profile, practice)`. Ambiguous matches are resolved last, between clusters built from the others.

    They merge clusters sharing a licence. A cluster with none keeps only its best match, to avoid linking two branches.
    """
    edges = _build_match_edges(matches.filter(~practices.is_ambiguous()), profiles)
    clusters = materialize(
        with_component(profiles.select("profile"), "profile", edges, "node")
    )
    ambiguous = (
        matches.filter(practices.is_ambiguous())
        .select("node", "other", "odds")
        .toDF("a", "b", "odds")
    )
    ambiguous = ambiguous.join(clusters.toDF("a", "node"), "a").join(
        clusters.toDF("b", "other"), "b"
    )
    ambiguous = ambiguous.filter(F.col("node") != F.col("other")).select(
        "node", "other", "odds"
    )
    licences = (
        profile_licences.join(clusters, "profile").select("node", "licence").distinct()
    )
    confirmed = ambiguous.join(licences, "node").join(
        licences.toDF("other", "licence"), ["other", "licence"]
    )
    candidates = ambiguous.union(ambiguous.select("other", "node", "odds")).join(
        licences, "node", "left_anti"
    )
    candidates = skew_join(
        candidates,
        licences.groupBy("node").count().toDF("other", "n_licences"),
        "other",
    )
    rank_key = F.struct("odds", F.col("n_licences").isNotNull(), -F.col("other"))
    best_matches = candidates.groupBy("node").agg(
        F.max_by("other", rank_key).alias("other")
    )
    return with_component(
        clusters,
        "node",
        best_matches.union(confirmed.select("node", "other")),
        "practice",
    ).drop("node")


def _build_match_edges(matches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build match edges. A profile with no tax id keeps only its best match, to avoid linking two similar practices."""
    weak_matches = matches.filter(F.col("tax_id").isNull()).select(
        "node", "other", "odds"
    )
    missing_tax_id = profiles.filter(F.col("tax_key").isNull()).select(
        "profile", F.lit(True)
    )
    candidates = weak_matches.union(weak_matches.select("other", "node", "odds")).join(
        missing_tax_id.toDF("node", "chooses"), "node"
    )
    candidates = candidates.join(
        missing_tax_id.toDF("other", "other_untaxed"), "other", "left"
    )
    rank_key = F.struct(F.col("other_untaxed").isNull(), "odds", -F.col("other"))
    best_matches = candidates.groupBy("node").agg(
        F.max_by("other", rank_key).alias("other")
    )
    return (
        matches.filter(F.col("tax_id").isNotNull())
        .select("node", "other")
        .union(best_matches)
    )


def _survivorship_columns() -> list[Column]:
    """Return the master record aggregates: the oldest row's key and the latest non-null values, by source priority."""

    def latest_value(
        value: Column, presence_col: Column, *preferences: Column
    ) -> Column:
        return F.max_by(
            value,
            F.struct(
                presence_col.isNotNull(),
                *preferences,
                -F.col("source_number"),
                "source_id",
            ),
        )

    name = F.trim("name")
    location = F.struct(F.trim("address1").alias("address1"), "city", "state", "zip")
    return [
        F.min_by(F.concat_ws(":", "source_table", "source_id"), "row").alias(
            "master_key"
        ),
        latest_value(name, F.col("name_key"), name != F.upper(name)).alias(
            "practice_name"
        ),
        latest_value(location, F.col("street_key")).alias("location"),
        latest_value(F.col("tax_key"), F.col("tax_key")).alias("tax_id"),
        latest_value(F.col("licence"), F.col("licence")).alias("licence"),
        *(
            F.count_if(F.col("source_table") == source).alias(name)
            for source, name in zip(SOURCES, ("n_published", "n_staged", "n_listed"))
        ),
    ]


def _licence_key(licence_col: str) -> Column:
    return loose_key(cut(licence_col, LICENCE_WIDTH))
