"""Match keys for practices and pairwise field comparisons for provider rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.functions.text import null_if, words_key
from billdock.matching.linkage import Weights
from billdock.operators.joins import semi_join

# Rows that are equal on these keys share one *profile*, so comparisons run per profile rather than per row.
MATCH_KEYS = ("name_key", "branch", "street_key", "zip_key", "tax_key")

LEGAL_SUFFIXES = ("CORP", "INC", "LLC", "LLP", "LTD", "PC", "PLLC")
# Street words and their postal abbreviations.
STREET_ABBREVIATIONS = {
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "DRIVE": "DR",
    "LANE": "LN",
    "PARKWAY": "PKWY",
    "ROAD": "RD",
    "STREET": "ST",
    "SUITE": "STE",
}
MAX_NAME_TYPOS = 3
CHARACTERS_PER_TYPO = 4
# If at least this many names share a tax id and a word, treat them as chain branches rather than spelling variants.
MIN_CHAIN_NAMES = 10

# The log-odds weight of each comparison outcome before training on reviews.
INITIAL_WEIGHTS: Weights = {
    "name": {
        "same": 1.0,
        "1 typo": 0.0,
        "2 typos": -1.0,
        "3 typos": -3.0,
        "differs": -14.0,
    },
    "street": {"same": 2.5, "close": 2.0, "differs": -1.0},
    "zip": {"same": 0.5, "differs": -0.5},
    "tax_id": {"same": 3.0, "close": 1.5, "differs": -2.5},
    "licence": {"same": 4.0, "differs": -3.0},
}


def identity_keys(name_col: str, tax_id_col: str) -> dict[str, Column]:
    """Return the normalized name without legal suffixes, its digits as the branch number, and the tax id's digits."""
    normalized_name = F.regexp_replace(
        words_key(name_col), rf"(\b({'|'.join(LEGAL_SUFFIXES)})\b|[0-9 ])+", " "
    )
    return {
        "name_key": null_if(F.trim(normalized_name), ""),
        "branch": F.regexp_replace(name_col, "[^0-9]", ""),
        "tax_key": null_if(F.regexp_replace(tax_id_col, "[^0-9]", ""), ""),
    }


def address_keys(street_col: str, zip_col: str) -> dict[str, Column]:
    street_key = words_key(street_col)
    for word, abbreviation in STREET_ABBREVIATIONS.items():
        street_key = F.regexp_replace(street_key, rf"\b{word}\b", abbreviation)
    return {"street_key": street_key, "zip_key": words_key(zip_col)}


def with_chain_flag(profiles: DataFrame) -> DataFrame:
    """Add `in_chain`: whether a profile belongs to a chain whose branches have names instead of numbers."""
    words = profiles.filter(F.col("branch") == "").withColumn(
        "word", F.explode(F.split("name_key", " "))
    )
    name_counts = words.groupBy("tax_key", "word").agg(
        F.count_distinct("name_key").alias("n_names")
    )
    branches = semi_join(
        words, name_counts.filter(F.col("n_names") >= MIN_CHAIN_NAMES).drop("n_names")
    )
    branches = branches.select("profile", F.lit(True).alias("in_chain")).distinct()
    return profiles.join(branches, "profile", "left").fillna({"in_chain": False})


def compare_pairs(
    pairs: DataFrame, profiles: DataFrame, licences: DataFrame
) -> DataFrame:
    """Add each comparison's outcome to the `(profile, other)` pairs, or null where a value is missing.

    `licences` contains every `(profile, licence)`. Two profiles agree on licence if they share at least one.
    """
    with_licence_counts = profiles.join(
        licences.groupBy("profile").count(), "profile", "left"
    )
    attributes = with_licence_counts.select(
        "profile",
        F.struct(*MATCH_KEYS, "in_chain", F.col("count").isNotNull().alias("licensed")),
    )
    licence_matches = pairs.join(licences, "profile").join(
        licences.toDF("other", "licence"), ["other", "licence"]
    )
    licence_matches = licence_matches.select(
        "profile", "other", F.lit(True).alias("share_licence")
    ).distinct()
    enriched_pairs = pairs.join(attributes.toDF("profile", "a"), "profile").join(
        attributes.toDF("other", "b"), "other"
    )
    licence_outcome = F.when(F.col("share_licence"), "same").when(
        F.col("a.licensed") & F.col("b.licensed"), "differs"
    )
    return enriched_pairs.join(licence_matches, ["profile", "other"], "left").select(
        *pairs.columns,
        _compare_names().alias("name"),
        _compare_field("street_key", max_typos=2).alias("street"),
        _compare_field("zip_key", max_typos=0).alias("zip"),
        _compare_field("tax_key", max_typos=1).alias("tax_id"),
        licence_outcome.alias("licence"),
        (F.col("a.in_chain") | F.col("b.in_chain")).alias("in_chain"),
        F.least(
            _unshared_words_length("a", "b"), _unshared_words_length("b", "a")
        ).alias("own_length"),
    )


def has_identity_conflict() -> Column:
    """Check whether a pair differs in name, tax id and licence, which rules out a match regardless of address."""
    has_conflict = (
        (F.col("name") != "same")
        & (F.col("tax_id") != "same")
        & (F.col("licence") == "differs")
    )
    return F.coalesce(has_conflict, F.lit(False))


def is_ambiguous() -> Column:
    """Check whether a pair could be either two similarly named chain branches or one misspelled, relocated practice."""
    is_confirmed = F.coalesce(
        F.col("street").isin("same", "close") | (F.col("licence") == "same"),
        F.lit(False),
    )
    return (
        F.col("in_chain")
        & (F.col("name") != "same")
        & F.col("tax_id").isNotNull()
        & ~is_confirmed
    )


def is_other_branch() -> Column:
    """Check whether an ambiguous pair's name edit distance exceeds 1 and is too large for their unshared words."""
    distance = F.array_position(F.lit(list(INITIAL_WEIGHTS["name"])), F.col("name")) - 1
    return (
        is_ambiguous()
        & (distance > 1)
        & (distance * CHARACTERS_PER_TYPO > F.col("own_length"))
    )


def rotate_name(name: Column) -> Column:
    """Move the first word of a name to the end, to handle last-name-first ordering."""
    return F.regexp_replace(name, r"\A(\S+) (.*)", "$2 $1")


def name_edit_distance(left: Column, right: Column) -> Column:
    """Return the edit distance between two names, allowing either to be rotated, or null if too large for a match."""
    variants = (left, right), (rotate_name(left), right), (left, rotate_name(right))
    distance = F.least(
        *(_bounded_edit_distance(*variant, MAX_NAME_TYPOS) for variant in variants)
    )
    max_distance = F.least(
        F.lit(MAX_NAME_TYPOS),
        F.least(F.length(left), F.length(right)) / CHARACTERS_PER_TYPO,
    )
    return F.when(distance <= max_distance, distance)


def _unshared_words_length(side: str, other_side: str) -> Column:
    """Return the length of one side's name after removing the words it shares with the other."""
    words, other_words = (
        F.split(f"{name}.name_key", " ") for name in (side, other_side)
    )
    return F.length(F.array_join(F.array_except(words, other_words), " "))


def _bounded_edit_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Return the edit distance capped at `max_distance + 1`, or null if either input is null."""
    return F.pmod(F.levenshtein(left, right, max_distance), max_distance + 2)


def _compare_field(field: str, max_typos: int) -> Column:
    distance = _bounded_edit_distance(
        F.col(f"a.{field}"), F.col(f"b.{field}"), max_typos
    )
    return (
        F.when(distance == 0, "same")
        .when(distance <= max_typos, "close")
        .when(distance > max_typos, "differs")
    )


def _compare_names() -> Column:
    outcome = F.get(
        F.lit(list(INITIAL_WEIGHTS["name"])),
        name_edit_distance(F.col("a.name_key"), F.col("b.name_key")),
    )
    return F.coalesce(
        F.when(F.col("a.branch") == F.col("b.branch"), outcome), F.lit("differs")
    )
