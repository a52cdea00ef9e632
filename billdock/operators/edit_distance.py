"""Edit distance joins that use blocking keys to avoid comparing all pairs.

Two strings within k edits become equal after at most k deletions from each, so an equi-join on those
deletion variants finds every match (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007).
A shared prefix, as in claim numbers or the branch names of a chain, produces no extra candidates.

A string of n characters has about n^k / k! deletion variants, which is too many beyond two edits. For larger k, a
probe is instead split into k + 1 segments, one of which must appear unchanged in the target near its original
position (Li et al., "Pass-Join", 2011). This needs only a few keys regardless of length. False positives that share
a segment are filtered inside the join, mostly by `char_count_signature`, and are never shuffled as pairs.

Targets too long to match any probe are filtered out up front.
"""

from collections.abc import Sequence
from itertools import product
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.operators.columns import with_column_no_pushdown
from billdock.operators.joins import semi_join, sized_side
from billdock.sources.scratch import materialize

_ROW_OVERHEAD_BYTES = 64
_MAX_DELETIONS = 2


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    max_edits: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return all distinct `(*group_cols, probe, target, distance)` within Levenshtein distance `max_edits`.

    `probes`, the smaller side, needs a string column `probe`, and `targets` needs one named `target`. Both
    must have the `group_cols`, which are used as equi-join keys.
    """
    pairs = candidate_pairs(probes, targets, max_edits, group_cols)
    return with_column_no_pushdown(
        pairs, "distance", F.levenshtein("probe", "target")
    ).filter(F.col("distance") <= max_edits)


def candidate_pairs(
    probes: DataFrame,
    targets: DataFrame,
    max_edits: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct pairs that may be within `max_edits`. Their distance is at most `2 * max_edits`."""
    probes = materialize(probes.select(*group_cols, "probe").dropna().distinct())
    length = F.length("probe")
    use_segments = max_edits > _MAX_DELETIONS
    n_keys = (
        F.lit(max_edits + 1)
        if use_segments
        else F.pow(length + max_edits, max_edits) / factorial(max_edits)
    )
    row_bytes = (
        F.octet_length(F.concat_ws("", *group_cols, "probe")) + _ROW_OVERHEAD_BYTES
    )
    max_length, size_in_bytes = (
        stat or 0
        for stat in probes.agg(F.max(length), F.sum(n_keys * row_bytes)).first()
    )

    targets = targets.select(*group_cols, "target").filter(
        F.length("target") <= max_length + max_edits
    )
    targets = (
        semi_join(targets, probes.select(*group_cols)) if group_cols else targets
    ).distinct()

    if use_segments:
        # Each target is compared with many probes, so repartition to use all cores even when the input is small.
        targets = targets.repartition(
            targets.sparkSession.sparkContext.defaultParallelism
        )
        probe_keys = _probe_segments(probes, max_edits)
        target_keys = _target_segments(targets, max_edits)
    else:
        probe_keys = _deletion_variants(probes, "probe", max_edits)
        target_keys = _deletion_variants(targets, "target", max_edits)
    pairs = target_keys.join(
        sized_side(probe_keys, size_in_bytes), [*group_cols, "_key"]
    )
    if use_segments:
        is_candidate = may_be_within_distance(
            F.col("_probe_letters"),
            F.col("_target_letters"),
            F.col("_growth"),
            max_edits,
        )
        pairs = pairs.filter(
            is_candidate & (F.levenshtein("probe", "target", max_edits) >= 0)
        )
    return pairs.select(*group_cols, "probe", "target").distinct()


def char_count_signature(text: Column | str) -> Column:
    """Count characters in 32 buckets, each stored as a 2-bit Gray code so that an increment flips one bit."""

    def increment_count(acc: Column, char: Column) -> Column:
        low_bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.ascii(char), 32) * 2
        )
        high_bit = F.shiftleft(low_bit, 1)
        is_odd = F.bit_count(acc.bitwiseAND(low_bit.bitwiseOR(high_bit))) == 1
        return acc.bitwiseXOR(
            F.when(char == "", 0).when(is_odd, high_bit).otherwise(low_bit)
        )

    return F.aggregate(F.split(text, ""), F.lit(0).cast("bigint"), increment_count)


def may_be_within_distance(
    signature: Column, other_signature: Column, length_diff: Column, max_edits: int
) -> Column:
    """Return false if two `char_count_signature` values prove a distance above `max_edits`, in any character order."""
    return (
        F.bit_count(signature.bitwiseXOR(other_signature)) + F.abs(length_diff)
        <= 2 * max_edits
    )


def _probe_segments(probes: DataFrame, max_edits: int) -> DataFrame:
    """Explode each probe into `max_edits + 1` segments, each with its join key in `_key`."""
    with_signature = with_column_no_pushdown(
        probes, "_probe_letters", char_count_signature("probe")
    )
    segments = with_signature.withColumn(
        "_piece", F.explode(F.lit(list(range(max_edits + 1))))
    )
    return segments.select(
        *with_signature.columns,
        _segment_key("probe", F.length("probe"), F.lit(0), max_edits)
    )


def _target_segments(targets: DataFrame, max_edits: int) -> DataFrame:
    """Emit a row and `_key` for each target substring that could match a segment of a probe `_growth` shorter.

    At least one unchanged segment has no more edits than segments on either side of it, which bounds its shift.
    """
    offsets = range(-max_edits, max_edits + 1)
    alignments = [
        F.struct(
            F.lit(length_diff).alias("_growth"),
            F.lit(segment).alias("_piece"),
            F.lit(shift).alias("_shift"),
        )
        for length_diff, segment, shift in product(
            offsets, range(max_edits + 1), offsets
        )
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]
    with_signature = with_column_no_pushdown(
        targets, "_target_letters", char_count_signature("target")
    )
    probe_length = F.length("target") - F.col("_growth")
    segments = with_signature.select("*", F.inline(F.array(*alignments))).filter(
        probe_length >= 0
    )
    return segments.select(
        *with_signature.columns,
        "_growth",
        _segment_key("target", probe_length, F.col("_shift"), max_edits)
    )


def _segment_key(
    text_col: str, probe_length: Column, shift: Column, max_edits: int
) -> Column:
    """Hash the substring at the position of segment `_piece` in a probe of `probe_length`, offset by `shift`."""
    start, end = (
        F.floor(probe_length * (F.col("_piece") + step) / (max_edits + 1)).cast("int")
        for step in (0, 1)
    )
    return F.xxhash64(
        probe_length,
        "_piece",
        F.substr(F.col(text_col), start + shift + 1, end - start),
    ).alias("_key")


def _deletion_variants(df: DataFrame, text_col: str, max_deletions: int) -> DataFrame:
    """Emit a row for each way to delete up to `max_deletions` characters, with the variant's hash as `_key`."""
    variants = df.withColumns({"_left": F.col(text_col), "_last": F.length(text_col)})
    for _ in range(max_deletions):
        # Deleting from right to left enumerates each set of positions once. Position 0 is a no-op.
        variants = variants.withColumn(
            "_at", F.explode(F.sequence(F.lit(0), "_last"))
        ).withColumns(
            {
                "_left": _delete_char(F.col("_left"), F.col("_at")),
                "_last": F.greatest(F.col("_at") - 1, F.lit(0)),
            }
        )
    return variants.select(*df.columns, F.xxhash64("_left").alias("_key"))


def _delete_char(text: Column, position: Column) -> Column:
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))
