"""Exact similarity search between near-duplicate groups that share a bucket, without materializing all pairs.

A shingle unique to one group cannot contribute to a link with another. This prunes, in linear time, documents that
share a bucket only because of boilerplate. The rest form families: connected sets of groups with similarity close
to the threshold. Each family is partitioned into blocks of bounded size (the `side` column). A pair of blocks forms
a tile, which computes one overlap matrix and emits no more links than it has groups. A family's largest group is
not compared with itself.

Members of a large family are replicated to many tiles, so each is shuffled as a delta (`changes`): its symmetric
difference from the family's reference set (`core`). The symmetric difference of two sets equals that of their
deltas, regardless of the reference set.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.llm.arrays import sizes_to_offsets, to_list_array, to_binary
from billdock.llm.shingles import ShingleSets, are_similar
from billdock.llm.tasks import Columns, map_groups, map_partitions
from billdock.operators.components import edges_by_key, with_component
from billdock.operators.joins import skew_join, semi_join, sized_side
from billdock.sources.scratch import materialize

# Target number of shingles per block. Each document adds a fixed weight, which also bounds the overlap matrix size.
SIDE_WEIGHT = 600_000
DOCUMENT_WEIGHT = 400
# Approximate number of members sampled to build a family's core by majority vote. Affects delta size, never links.
CORE_SAMPLE_SIZE = 64

_LINKS_SCHEMA = "node long, other long"
_TILE_KEYS = ["family", "left", "right"]


def find_remaining_links(
    buckets: DataFrame, shingle_sets: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return enough `(node, other)` links to connect all groups that have similar members in the same bucket.

    Expects `buckets` as `(bucket, group)`, `shingle_sets` as `(node, size, shingles)` and `groups` as `(node, group)`.
    """
    empty_links = shingle_sets.sparkSession.createDataFrame([], _LINKS_SCHEMA).limit(0)
    if buckets.isEmpty():
        return empty_links
    unresolved_sets = materialize(
        shingle_sets.hint("merge").join(
            semi_join(groups, buckets.select("group")), "node"
        )
    )
    candidates = materialize(_filter_by_shared_shingles(unresolved_sets, threshold))
    if candidates.isEmpty():
        return empty_links
    bucket_edges = edges_by_key(
        semi_join(buckets, candidates.select("group")), "group", ["bucket"]
    )
    members = materialize(with_component(candidates, "group", bucket_edges, "family"))
    deltas = materialize(
        _delta_encode_sets(
            materialize(_prune_by_min_overlap(members, threshold)), unresolved_sets
        )
    )
    other_side = F.explode(F.sequence(F.lit(0), F.col("n_facing") - 1)).alias("facing")
    replicated = _assign_tile_sides(deltas).select(
        "family", "side", "group", "size", "changes", other_side
    )
    tiles = replicated.withColumns(
        {"left": F.least("side", "facing"), "right": F.greatest("side", "facing")}
    )
    # Tiles are compute-heavy for their size, so fix the partition count to stop Spark from coalescing them.
    n_partitions = int(
        shingle_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return map_groups(
        tiles.repartition(n_partitions, *_TILE_KEYS),
        _TILE_KEYS,
        partial(_tile_links, threshold),
        _LINKS_SCHEMA,
    )


def _filter_by_shared_shingles(
    shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `(node, group, size, n_shared)` for nodes sharing enough shingles with other groups to allow a match."""

    def decode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = ShingleSets.of_cells(batch["shingles"])
            shingles = to_list_array(sets.elements.view(np.int64), sets.bounds)
            yield {"node": batch["node"], "group": batch["group"], "shingles": shingles}

    node_shingles = map_partitions(
        shingle_sets, decode_shingles, "node long, group long, shingles array<long>"
    )
    node_shingles = node_shingles.select(
        "node", "group", F.explode("shingles").alias("shingle")
    )
    shared = (
        node_shingles.groupBy("shingle")
        .agg((F.min("group") != F.max("group")).alias("is_shared"))
        .filter("is_shared")
    )
    # Force a sort-merge join: the planner estimates one shingle per set and would broadcast many millions of rows.
    counts = skew_join(
        node_shingles.drop("group"), shared.hint("merge"), "shingle", "left_semi"
    )
    counts = counts.groupBy("node").count().toDF("node", "n_shared")
    sizes = shingle_sets.groupBy("node", "group").agg(F.min("size").alias("size"))
    n_shared = F.col("n_shared")
    return sizes.join(counts, "node").filter(
        are_similar(n_shared, F.col("size"), n_shared, threshold)
    )


def _prune_by_min_overlap(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop members with too few shared shingles to match even the smallest set in their family."""
    min_sizes = members.groupBy("family").agg(F.min("size").alias("smallest"))
    can_match = are_similar(
        F.col("n_shared"), F.col("size"), F.col("smallest"), threshold
    )
    return (
        skew_join(members, min_sizes, "family")
        .filter(can_match)
        .select("family", "group", "node", "size")
    )


def _delta_encode_sets(members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Delta-encode the members' shingle sets against their family's core, which is empty for small families.

    Returns one `(family, group, node, size, n_changes, changes)` row per set.
    """

    def compute_core(sample_table: pa.Table) -> Columns:
        shingles = ShingleSets.of_cells(sample_table["shingles"]).majority()
        return {
            "family": sample_table["family"][:1],
            "core": to_binary(shingles, sizes_to_offsets(np.array([len(shingles)]))),
        }

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sets = ShingleSets.of_cells(batch["shingles"])
            deltas = sets.paired_differences(ShingleSets.of_cells(batch["core"]))
            yield {
                **{name: batch[name] for name in ("family", "group", "node")},
                "size": sets.sizes,
                "n_changes": deltas.sizes,
                "changes": to_binary(deltas.elements, deltas.bounds),
            }

    member_sets = materialize(
        members.drop("size").join(
            shingle_sets.select("node", "shingles").hint("merge"), "node"
        )
    )
    large_families = (
        members.groupBy("family").count().filter(F.col("count") > CORE_SAMPLE_SIZE)
    )
    sample = skew_join(members, large_families, "family", "inner").filter(
        F.pmod(F.xxhash64("node"), "count") < CORE_SAMPLE_SIZE
    )
    cores = materialize(
        map_groups(
            semi_join(member_sets, sample.select("node")),
            ["family"],
            compute_core,
            "family long, core binary",
        )
    )
    core_bytes = cores.agg(F.sum(F.octet_length("core"))).first()[0] or 0
    with_cores = skew_join(
        member_sets, sized_side(cores, core_bytes), "family"
    ).withColumn("core", F.coalesce("core", F.lit(b"")))
    schema = (
        "family long, group long, node long, size long, n_changes long, changes binary"
    )
    return map_partitions(with_cores, compute_deltas, schema)


def _assign_tile_sides(members: DataFrame) -> DataFrame:
    """Hash-partition each family into blocks, assigning its largest group to the last blocks.

    Each member's block (`side`) must be compared with the first `n_facing` blocks.
    """
    weights = members.groupBy("family", "group").agg(
        F.sum(F.col("n_changes") + DOCUMENT_WEIGHT).alias("weight")
    )
    families = weights.groupBy("family").agg(
        F.max(F.struct("weight", "group"))["group"].alias("largest"),
        F.ceil(F.max("weight") / SIDE_WEIGHT).alias("n_largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / SIDE_WEIGHT).alias("n_rest"),
    )
    in_largest = F.col("group") == F.col("largest")
    n_rest = F.col("n_rest")
    node_hash = F.xxhash64("node")
    return skew_join(members, families.filter(n_rest > 0), "family", "inner").select(
        "family",
        "group",
        "size",
        "changes",
        F.when(in_largest, n_rest + F.pmod(node_hash, "n_largest"))
        .otherwise(F.pmod(node_hash, n_rest))
        .alias("side"),
        F.when(in_largest, n_rest)
        .otherwise(n_rest + F.col("n_largest"))
        .alias("n_facing"),
    )


def _tile_links(threshold: Fraction, tile: pa.Table) -> Columns:
    """Return a spanning forest of the groups connected by similar sets across the tile's two blocks."""
    left, right = (
        tile.filter(pc.equal(tile["side"], tile[side_col]))
        for side_col in ("left", "right")
    )
    left_deltas = ShingleSets.of_cells(left["changes"])
    right_deltas = ShingleSets.of_cells(right["changes"])
    left_sizes = left["size"].to_numpy()
    right_sizes = right["size"].to_numpy()
    overlaps = left_deltas.overlap_matrix(right_deltas)
    overlaps += (
        np.add.outer(left_sizes - left_deltas.sizes, right_sizes - right_deltas.sizes)
        >> 1
    )
    is_similar = are_similar(overlaps, left_sizes[:, None], right_sizes, threshold)
    groups, group_idx = np.unique(
        np.append(left["group"].to_numpy(), right["group"].to_numpy()),
        return_inverse=True,
    )
    roots = np.arange(len(groups))
    for row in np.flatnonzero(is_similar.any(axis=1)):
        merge_mask = np.zeros(len(groups), bool)
        merge_mask[roots[group_idx[row]]] = merge_mask[
            roots[group_idx[len(left) :][is_similar[row]]]
        ] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    is_non_root = groups != groups[roots]
    return {"node": groups[is_non_root], "other": groups[roots][is_non_root]}
