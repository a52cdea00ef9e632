"""Blocking and candidate pair generation for provider profiles.

Two profiles are *candidates* if they have the same branch number, share a street, zip, tax id or licence, and have
names that are similar or share an affix. `min_max_candidate_pairs` cheaply connects most matching profiles, and
`remaining_candidate_pairs` finds every other candidate pair that could still change a cluster.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.matching.linkage import Weights
from billdock.matching.practices import MAX_NAME_TYPOS, name_edit_distance, rotate_name
from billdock.operators.columns import with_column_no_pushdown
from billdock.operators.edit_distance import (
    char_count_signature,
    may_be_within_distance,
    edit_distance_join,
)
from billdock.operators.joins import skew_join, union_all
from billdock.sources.scratch import materialize

NAME_AFFIX_LENGTH = 4
# Break-even block size: comparing a name with this many others costs about as much as its edit-distance join keys.
DIRECT_NAMES = 256
# Maps each comparison name to its blocking column.
_BLOCKING_COLUMNS = {
    "street": "street_key",
    "zip": "zip_key",
    "tax_id": "tax_key",
    "licence": "licence",
}
_SINGLE_FIELD_BLOCKING_RULES = [(name,) for name in _BLOCKING_COLUMNS]


def min_max_candidate_pairs(profiles: DataFrame, licences: DataFrame) -> DataFrame:
    """Pair each `profile` with the min and max profile (`other`) that share a blocking value and name affix with it."""
    members = _split_blocks_by_affix(
        _assign_blocks(profiles, licences, _SINGLE_FIELD_BLOCKING_RULES)
    ).select("profile", "block")
    blocks = members.groupBy("block").agg(
        F.array(F.min("profile"), F.max("profile")).alias("ends")
    )
    return _deduplicate_pairs(
        skew_join(members, blocks, "block", "inner").select(
            "profile", F.explode("ends").alias("other")
        )
    )


def remaining_candidate_pairs(
    profiles: DataFrame, licences: DataFrame, weights: Weights, min_log_odds: float
) -> DataFrame:
    """Return all `(profile, other)` candidates that could reach `min_log_odds` and do not yet share a `component`."""
    members = _unresolved_block_members(
        _assign_blocks(profiles, licences, _SINGLE_FIELD_BLOCKING_RULES)
    )
    names = members.select("block", "name_key").distinct()
    exact_name_pairs = names.withColumn("other_name", F.col("name_key"))
    pairs = _cross_component_pairs(
        members, exact_name_pairs.union(_similar_name_pairs(names))
    )
    if blocking_rules := _blocking_key_sets(weights, min_log_odds):
        members = _unresolved_block_members(
            _split_blocks_by_affix(
                _assign_blocks(profiles, licences, blocking_rules)
            ).withColumn("name_key", F.lit(""))
        )
        wildcard_name_pairs = members.select(
            "block", "name_key", F.col("name_key").alias("other_name")
        ).distinct()
        pairs = pairs.union(_cross_component_pairs(members, wildcard_name_pairs))
    return _deduplicate_pairs(pairs)


def _assign_blocks(
    profiles: DataFrame, licences: DataFrame, blocking_rules: Sequence[Sequence[str]]
) -> DataFrame:
    """Assign named profiles a `block` per rule, keyed on branch number and the rule's columns if none is null."""
    block_keys = []
    for rule_index, rule in enumerate(blocking_rules):
        values = F.array(*(_BLOCKING_COLUMNS[name] for name in rule))
        block_keys.append(
            F.when(
                F.forall(values, F.isnotnull),
                F.xxhash64(F.lit(rule_index), "branch", values),
            )
        )
    named_profiles = profiles.filter(F.col("name_key").isNotNull()).join(
        licences, "profile", "left"
    )
    return named_profiles.select(
        *profiles.columns,
        F.explode(F.array_compact(F.array(*block_keys))).alias("block"),
    )


def _split_blocks_by_affix(members: DataFrame) -> DataFrame:
    """Split blocks by the prefix and suffix of each word in the name."""
    affix_length = F.lit(NAME_AFFIX_LENGTH)
    affixes = F.transform(
        F.split("name_key", " "),
        lambda word: F.array(F.left(word, affix_length), F.right(word, affix_length)),
    )
    exploded = members.withColumn(
        "piece", F.explode(F.array_distinct(F.flatten(affixes)))
    )
    return exploded.withColumn("block", F.xxhash64("block", "piece"))


def _unresolved_block_members(members: DataFrame) -> DataFrame:
    """Return the members of blocks that span multiple components."""
    block_flags = members.groupBy("block").agg(
        (F.min("component") < F.max("component")).alias("is_split")
    )
    members = skew_join(members, block_flags.filter("is_split"), "block", "left_semi")
    return materialize(
        members.select("block", "name_key", "component", "profile").distinct()
    )


def _similar_name_pairs(names: DataFrame) -> DataFrame:
    """Return `(block, name_key, other_name)` for every pair of names in a block that may be spelling variants.

    Small blocks use a self-join and large blocks use an edit-distance join. Both strategies find the
    same pairs.
    """
    block_flags = names.groupBy("block").agg(
        (F.count("*") > DIRECT_NAMES).alias("is_crowded")
    )
    names = materialize(
        skew_join(names, block_flags, "block", "inner").withColumn(
            "letters", char_count_signature("name_key")
        )
    )
    small_blocks = names.filter("NOT is_crowded").select(
        "block", "name_key", "letters", F.length("name_key").alias("length")
    )
    large_blocks = names.filter("is_crowded").select("block", "name_key")
    name = F.col("name_key")
    other_name = F.col("other_name")
    length_diff = F.col("length") - F.col("other_length")
    prefilter = may_be_within_distance(
        F.col("letters"), F.col("other_letters"), length_diff, MAX_NAME_TYPOS
    )
    pairs = small_blocks.join(
        small_blocks.toDF("block", "other_name", "other_letters", "other_length"),
        "block",
    )
    pairs = pairs.filter(prefilter & (name < other_name)).select(
        "block", "name_key", "other_name"
    )
    if not large_blocks.isEmpty():
        variants = large_blocks.withColumn(
            "target", F.explode(F.array(name, rotate_name(name)))
        )
        fuzzy_matches = edit_distance_join(
            large_blocks.toDF("block", "probe"), variants, MAX_NAME_TYPOS, ["block"]
        )
        fuzzy_matches = fuzzy_matches.join(variants, ["block", "target"]).filter(
            name != F.col("probe")
        )
        pairs = pairs.union(
            fuzzy_matches.select(
                "block", F.least(name, "probe"), F.greatest(name, "probe")
            ).distinct()
        )
    distances = with_column_no_pushdown(
        pairs, "typos", name_edit_distance(name, other_name)
    )
    return materialize(distances.filter(F.col("typos").isNotNull()).drop("typos"))


def _blocking_key_sets(weights: Weights, min_log_odds: float) -> list[tuple[str, ...]]:
    """Return the minimal sets of agreeing fields that could make two profiles match despite different names."""
    max_other_weight = {
        name: max(0, *(w for outcome, w in weights[name].items() if outcome != "same"))
        for name in _BLOCKING_COLUMNS
    }
    key_sets = []
    for size in range(1, len(_BLOCKING_COLUMNS) + 1):
        for fields in combinations(_BLOCKING_COLUMNS, size):
            max_score = sum(
                weights[name]["same"] if name in fields else max_other_weight[name]
                for name in _BLOCKING_COLUMNS
            )
            meets_threshold = (
                round(weights["name"]["differs"] + max_score, 9) >= min_log_odds
            )
            if meets_threshold and not any(
                set(key_set) <= set(fields) for key_set in key_sets
            ):
                key_sets.append(fields)
    return key_sets


def _cross_component_pairs(members: DataFrame, name_pairs: DataFrame) -> DataFrame:
    """Expand `(block, name_key, other_name)` to profile pairs. Pair components first to skip intra-component pairs."""
    others = members.toDF("block", "other_name", "other_component", "other")
    left_keys = members.columns[:3]
    right_keys = others.columns[:3]
    components = name_pairs.join(members.select(left_keys).distinct(), left_keys[:2])
    components = skew_join(
        components, others.select(right_keys).distinct(), right_keys[:2], "inner"
    )
    cross_component = components.filter(F.col("component") != F.col("other_component"))
    return (
        cross_component.join(members, left_keys)
        .join(others, right_keys)
        .select("profile", "other")
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(
        F.greatest("profile", "other").alias("profile"),
        F.least("profile", "other").alias("other"),
    )
    return ordered.filter(F.col("profile") != F.col("other")).distinct()
