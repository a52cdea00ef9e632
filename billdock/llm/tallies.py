"""Compute corpus-wide counts for the keys in each block of documents.

This is a grouped sum joined back to its input, designed for about as many keys as the corpus has words. Each block
pre-aggregates its keys, so even a hot key costs one entry per block. Entries are packed into binary values, one
per block and key range, and totals are returned in request order without their keys. This shuffles about nine
bytes per entry. Nothing is broadcast or collected, and the blocks are bucketed, so they are not reshuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.llm.arrays import (
    is_run_start,
    from_binary,
    group_sums,
    pack,
    to_binary,
    unpack,
)
from billdock.llm.tasks import Columns, map_blocks, map_groups, map_partitions
from billdock.operators.joins import union_all
from billdock.sources.scratch import materialize, materialize_bucketed

ENTRIES_PER_RANGE = 2**19
MAX_BUCKETS = 100_000
# Counts are encoded as one byte each. This sentinel means the count is the next entry in the overflow list.
_LARGE = 255
_COUNTS_SCHEMA = "block long, key_range long, small binary, large binary"

Block = dict[str, object]


class Totals(NamedTuple):
    """Corpus-wide total weight of each key. `owned` flags exactly one occurrence of the key across the corpus."""

    counts: np.ndarray
    owned: np.ndarray


def materialize_blocks(
    texts: DataFrame,
    build_row: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int,
) -> DataFrame:
    """Materialize each block of documents as one row with a unique `block` id.

    The id's upper 32 bits are the block's `home`, the table's bucketing key. Block contents depend on row order,
    so blocks are built after the shuffle, by the task that writes them. This makes task retries safe.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = min(max(texts.rdd.getNumPartitions(), parallelism), MAX_BUCKETS)
    partitioned = texts.withColumn(
        "home", F.pmod(F.xxhash64("doc_id", "text"), 2**31)
    ).repartition(n_buckets, "home")
    schema = f"{schema}, home long"
    blocks = map_blocks(
        partitioned,
        lambda batch: build_row(batch) | {"home": batch["home"][:1]},
        schema,
        max_bytes,
    )
    block_id = F.col("home") * 2**32 + F.monotonically_increasing_id() % 2**32
    return materialize_bucketed(blocks.withColumn("block", block_id), "home", n_buckets)


def map_each_block(
    blocks: DataFrame, work: Callable[[Block], Columns], schema: str
) -> DataFrame:
    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield work(batch.slice(row_index, 1).to_pylist()[0])

    return map_partitions(blocks, process_partition, schema)


def tally(
    blocks: DataFrame,
    output_col: str,
    get_weighted_keys: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    max_entries: int,
    passes: int = 1,
) -> DataFrame:
    """Sum the weights of uniformly distributed 64-bit keys. Return each `block` with its totals in `output_col`.

    `max_entries` is an upper bound on the key count across all blocks, and determines the number of key ranges.
    With multiple `passes`, each shuffles a subset of the ranges, which reduces peak disk usage.
    """
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    ranges_per_pass = max(
        parallelism, math.ceil(max_entries / ENTRIES_PER_RANGE / passes)
    )

    def run_pass(pass_index: int) -> DataFrame:
        def build_block_requests(block: Block) -> Columns:
            keys, weights = get_weighted_keys(block)
            in_pass = _key_range(keys, passes) == pass_index
            return _build_requests(
                block["block"],
                keys[in_pass],
                weights[in_pass],
                ranges_per_pass * passes,
            )

        requests = map_each_block(
            blocks, build_block_requests, f"{_COUNTS_SCHEMA}, keys binary"
        )
        responses = map_groups(
            requests, ["key_range"], _aggregate_requests, _COUNTS_SCHEMA
        )
        totals = map_groups(
            responses, ["block"], _gather_responses, "block long, totals binary"
        )
        return materialize(totals).select(
            "block", F.struct(F.lit(pass_index).alias("number"), "totals").alias("part")
        )

    parts = union_all([run_pass(pass_index) for pass_index in range(passes)])
    return parts.groupBy("block").agg(
        F.sort_array(F.collect_list("part"))["totals"].alias(output_col)
    )


def join_by_block(blocks: DataFrame, *block_dfs: DataFrame) -> DataFrame:
    """Left join `tally` results, or other tables with at most one row per `block`, without shuffling the blocks."""
    for df in block_dfs:
        right_df = df.withColumn(
            "for_home", F.shiftright("block", 32)
        ).withColumnRenamed("block", "for_block")
        # Using the block id as a second equi-join key would make Spark shuffle both sides.
        same_block = F.col("block") - F.col("for_block") == 0
        blocks = blocks.join(
            right_df.hint("merge"),
            (F.col("home") == F.col("for_home")) & same_block,
            "left",
        )
        blocks = blocks.drop("for_home", "for_block")
    return blocks


def lookup_totals(keys: np.ndarray, packed_totals: list[bytes] | None) -> Totals:
    """Decode a block's `tally` column. `keys` must be the same keys that the block supplied to `tally`."""
    responses = np.concatenate(
        [
            np.zeros(0, np.int64),
            *(unpack(part)[0].astype(np.int64) for part in packed_totals or ()),
        ]
    )
    order = np.argsort(keys)
    is_first = is_run_start(keys[order])
    counts = np.empty(len(keys), np.int64)
    owned = np.zeros(len(keys), bool)
    counts[order] = (responses >> 1)[np.cumsum(is_first) - 1]
    owned[np.minimum.reduceat(order, np.flatnonzero(is_first))] = responses & 1
    return Totals(counts, owned)


def _key_range(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(n_ranges) >> 32).view(np.int64)


def _run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start(sorted_values)), len(sorted_values))


def _encode_counts(counts: np.ndarray, offsets: np.ndarray) -> Columns:
    clipped = np.minimum(counts, _LARGE).astype(np.uint8)
    overflow = np.flatnonzero(counts >= _LARGE)
    return {
        "small": to_binary(clipped, offsets),
        "large": to_binary(counts[overflow], np.searchsorted(overflow, offsets)),
    }


def _decode_counts(table: pa.Table) -> np.ndarray:
    counts = from_binary(table["small"], np.uint8)[0].astype(np.int64)
    counts[counts == _LARGE] = from_binary(table["large"], np.int64)[0]
    return counts


def _build_requests(
    block_id: int, keys: np.ndarray, weights: np.ndarray, n_ranges: int
) -> Columns:
    order = np.argsort(keys)
    run_offsets = _run_bounds(keys[order])
    keys = keys[order[run_offsets[:-1]]]
    weights = group_sums(weights[order].astype(np.int64), run_offsets)
    key_range = _key_range(keys, n_ranges)
    request_offsets = _run_bounds(key_range)
    return {
        "block": np.full(len(request_offsets) - 1, block_id),
        "key_range": key_range[request_offsets[:-1]],
        **_encode_counts(weights, request_offsets),
        "keys": to_binary(keys, request_offsets),
    }


def _aggregate_requests(requests: pa.Table) -> Columns:
    """Sum weights by key and encode each entry as `2 * total + owned`. The lowest block id with a key owns it."""
    requests = requests.sort_by("block")
    keys, request_offsets = from_binary(requests["keys"], np.uint64)
    order = np.argsort(keys)
    run_offsets = _run_bounds(keys[order])
    sums = group_sums(_decode_counts(requests)[order], run_offsets)
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(2 * sums, np.diff(run_offsets))
    totals[np.minimum.reduceat(order, run_offsets[:-1])] += 1
    return {
        "block": requests["block"],
        "key_range": requests["key_range"],
        **_encode_counts(totals, request_offsets),
    }


def _gather_responses(answers: pa.Table) -> Columns:
    totals = _decode_counts(answers.sort_by("key_range"))
    return {
        "block": answers["block"][:1],
        "totals": [pack(totals.astype(np.min_scalar_type(totals.max())))],
    }
