"""Near-duplicate detection using LSH banding on SetSketch registers, verified against the full shingle sets.

1. Sketch every document and collapse documents with identical shingle sets into a single node.
2. Bucket together documents that match on all registers of a band. Compare each one only with the minimum node
   of each of its buckets: estimate similarity from the sketches by maximum likelihood, then verify the best
   candidate pairs. This connects even a very large cluster of duplicates in linear time.
3. Search buckets that still span multiple groups for missed links with `find_remaining_links`, which is exact.

Bucket sizes are not capped, and links are never based on an estimate alone. The band width is chosen so that even
a pair exactly at the threshold has less than a one-in-a-million chance of sharing no bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.llm import set_sketch
from billdock.llm.arrays import from_binary, group_sums, mix64, to_binary
from billdock.llm.corpus import (
    broadcast_if_small,
    text_bytes,
    text_key,
    exclude_documents,
)
from billdock.llm.remaining_links import find_remaining_links
from billdock.llm.shingles import ShingleSets, are_similar
from billdock.llm.tasks import Columns, freeing_shuffles, map_blocks, map_partitions
from billdock.operators.components import edges_by_key, with_component
from billdock.operators.joins import skew_join, semi_join
from billdock.sources.scratch import materialize, materialize_scoped

SKETCH_ROWS = 1024
MAX_FALSE_NEGATIVE_RATE = 1e-6
# A pair is pruned only if its estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 7


@dataclass(frozen=True)
class Similarity:
    """Matching settings: documents are linked if their word shingles have a Jaccard similarity >= `threshold`.

    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    n_registers: int = 280

    @property
    def band_registers(self) -> int:
        """The largest band width (fewest false positives) that stays within `MAX_FALSE_NEGATIVE_RATE`."""
        p_collision = set_sketch.min_collision_probability(self.threshold)
        n = self.n_registers
        valid_widths = (
            w
            for w in range(1, n + 1)
            if (1 - p_collision**w) ** (n // w) <= MAX_FALSE_NEGATIVE_RATE
        )
        return max(valid_widths, default=1)

    @property
    def lowest_estimate(self) -> float:
        variance = self.threshold * (1 - self.threshold) / self.n_registers
        return (
            self.threshold
            - ESTIMATE_MARGIN * math.sqrt(variance)
            - float(set_sketch.SIMILARITIES[1])
        )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near duplicates and return `(doc_id, text_key, n_shingles, component_id, kept)` for every row.

    `component_id` is the minimum `doc_id` in the connected component, and that document is marked `kept`. Texts
    with no words are never linked. Neither are rows with a null id, which are kept with a null component. Rows
    that share an id are treated as one document, linked through any of its texts, and are kept or dropped together.
    """
    with freeing_shuffles(docs.sparkSession):
        return materialize_scoped(
            docs.sparkSession,
            lambda: _assign_components(text_bytes(docs, text_key()), similarity),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, preserving all input columns."""
    return exclude_documents(
        docs, find_near_duplicates(docs, similarity).filter(~F.col("kept"))
    )


def _assign_components(texts: DataFrame, similarity: Similarity) -> DataFrame:
    sketches = materialize(_compute_sketches(texts, similarity))
    is_linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    by_shingle_set = sketches.filter(is_linkable).groupBy(
        "set_digest", "n_shingles", "registers"
    )
    representatives = materialize(by_shingle_set.agg(F.min("doc_id").alias("node")))
    doc_nodes = skew_join(
        sketches, representatives.select("set_digest", "node"), "set_digest"
    )
    doc_nodes = doc_nodes.withColumn("node", F.when(is_linkable, F.col("node")))
    nodes = representatives.select("node", "n_shingles", "registers")

    members = materialize(_shared_buckets(nodes, similarity))
    pairs = materialize(_estimate_pair_similarity(members, nodes, similarity))
    candidates = broadcast_if_small(
        pairs.select(F.explode(F.array("node", "other")).alias("node")).distinct()
    )
    shingle_sets = materialize(_build_shingle_sets(texts, candidates, similarity))
    initial_links = _verify_pairs(
        _select_best_candidates(pairs, similarity), shingle_sets, similarity.threshold
    )
    groups = materialize(
        with_component(
            shingle_sets.select("node").distinct(), "node", initial_links, "group"
        )
    )
    extra_links = find_remaining_links(
        _unresolved_buckets(members, groups), shingle_sets, groups, similarity.threshold
    )
    components = with_component(groups, "group", extra_links, "component").select(
        "node", "component"
    )

    component_id = F.coalesce("component", "node", "doc_id").alias("component_id")
    assignments = skew_join(doc_nodes, components, "node").select(
        "doc_id", "text_key", "n_shingles", component_id
    )
    return _merge_components_by_id(assignments, sketches).withColumn(
        "kept", F.col("component_id").eqNullSafe(F.col("doc_id"))
    )


def _merge_components_by_id(assignments: DataFrame, sketches: DataFrame) -> DataFrame:
    """Merge components that contain different texts with the same `doc_id`."""
    doc_ids = sketches.groupBy("doc_id").agg(
        (F.min("text_key") != F.max("text_key")).alias("is_shared")
    )
    if doc_ids.filter("is_shared AND doc_id IS NOT NULL").isEmpty():
        return assignments
    merged = with_component(
        assignments,
        "component_id",
        edges_by_key(assignments, "component_id", ["doc_id"]),
        "united",
    )
    return merged.withColumn("component_id", F.col("united")).select(
        *assignments.columns
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_block(block: pa.RecordBatch) -> Columns:
        sets = ShingleSets.of_texts(block["text"], similarity.shingle_words)
        row_offsets = np.arange(len(block) + 1)
        digests = np.column_stack(
            [
                group_sums(hashes, sets.bounds)
                for hashes in (sets.elements, mix64(sets.elements))
            ]
        )
        registers = set_sketch.compute_sketches(
            sets.elements, sets.bounds, similarity.n_registers
        )
        return {
            "doc_id": block["doc_id"],
            "text_key": block["text_key"],
            "n_shingles": sets.sizes,
            "set_digest": to_binary(digests, 2 * row_offsets),
            "registers": to_binary(registers, similarity.n_registers * row_offsets),
        }

    schema = "doc_id long, text_key long, n_shingles long, set_digest binary, registers binary"
    return map_blocks(texts, sketch_block, schema, max_rows=SKETCH_ROWS)


def _shared_buckets(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `(bucket, node, other, crowd)` for LSH buckets with at least two members.

    `other` is the minimum node in the bucket and `crowd` is the bucket size.
    """
    band_bytes = similarity.band_registers * set_sketch.REGISTER.itemsize
    n_bands = similarity.n_registers // similarity.band_registers
    band_keys = [
        F.xxhash64(F.lit(i), F.substring("registers", i * band_bytes + 1, band_bytes))
        for i in range(n_bands)
    ]
    members = nodes.select(F.explode(F.array(*band_keys)).alias("bucket"), "node")
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("other"), F.count("*").alias("crowd")
    )
    return skew_join(members, buckets.filter(F.col("crowd") > 1), "bucket", "inner")


def _estimate_pair_similarity(
    members: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Estimate the Jaccard similarity between each node and the minimum node of each of its buckets.

    Pairs estimated below `lowest_estimate` are dropped if their buckets have no other members.
    """

    def estimate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            register_cols = batch["registers"], batch["other_registers"]
            registers = [
                from_binary(col, set_sketch.REGISTER)[0].reshape(len(batch), -1)
                for col in register_cols
            ]
            sizes = batch["n_shingles"].to_numpy(), batch["other_shingles"].to_numpy()
            estimate = set_sketch.estimate_jaccard(*registers, *sizes)
            yield {
                "node": batch["node"],
                "other": batch["other"],
                "crowd": batch["crowd"],
                "estimate": estimate,
            }

    pairs = (
        members.filter(F.col("node") != F.col("other"))
        .groupBy("node", "other")
        .agg(F.max("crowd").alias("crowd"))
    )
    other_nodes = nodes.toDF("other", "other_shingles", "other_registers")
    pair_sketches = skew_join(
        skew_join(pairs, other_nodes, "other", "inner"), nodes, "node", "inner"
    )
    estimates = map_partitions(
        pair_sketches,
        estimate_batches,
        "node long, other long, crowd long, estimate double",
    )
    return estimates.filter(
        (F.col("crowd") > 2) | (F.col("estimate") >= similarity.lowest_estimate)
    )


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Recompute shingle sets for the candidate nodes.

    Shingle sets are larger than their source text, so they are not stored for the whole corpus.
    """

    def shingle_block(block: pa.RecordBatch) -> Columns:
        sets = ShingleSets.of_texts(block["text"], similarity.shingle_words)
        return {
            "node": block["node"],
            "size": sets.sizes,
            "shingles": to_binary(sets.elements, sets.bounds),
        }

    candidate_texts = (
        texts.select(F.col("doc_id").alias("node"), "text")
        .join(nodes, "node", "left_semi")
        .distinct()
    )
    return map_blocks(
        candidate_texts, shingle_block, "node long, size long, shingles binary"
    )


def _select_best_candidates(pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Select up to two plausible matches per node: the one with the highest estimate and the one with the lowest id.

    The lowest id connects a cluster of duplicates to a single root.
    """
    candidates = pairs.filter(F.col("estimate") >= similarity.lowest_estimate)
    best_matches = F.array(
        F.max_by("other", F.struct("estimate", -F.col("other"))), F.min("other")
    )
    selected = candidates.groupBy("node").agg(
        F.array_distinct(best_matches).alias("partners")
    )
    return selected.select("node", F.explode("partners").alias("other"))


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            left = ShingleSets.of_cells(batch["shingles"])
            right = ShingleSets.of_cells(batch["other_shingles"])
            is_similar = are_similar(
                left.paired_overlaps(right), left.sizes, right.sizes, threshold
            )
            yield {
                "node": batch["node"].filter(is_similar),
                "other": batch["other"].filter(is_similar),
            }

    # Force a sort-merge join: duplicate sets compress so well that on-disk size is no guide to broadcast size.
    shingle_sets = shingle_sets.select("node", "shingles").hint("merge")
    pair_shingles = pairs.join(
        shingle_sets.toDF("other", "other_shingles"), "other"
    ).join(shingle_sets, "node")
    return map_partitions(pair_shingles, verify_batches, "node long, other long")


def _unresolved_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return `(bucket, group)` for buckets that still span multiple groups."""
    bucket_groups = materialize(
        skew_join(members, groups, "node", "inner").select("bucket", "group").distinct()
    )
    return materialize(
        semi_join(
            bucket_groups,
            bucket_groups.groupBy("bucket")
            .count()
            .filter("count > 1")
            .select("bucket"),
        )
    )
