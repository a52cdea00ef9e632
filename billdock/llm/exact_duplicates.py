"""Two-pass exact deduplication, using a Bloom filter to find candidate duplicates.

Texts are duplicates if they are identical after removing ASCII whitespace. The first pass builds and merges
per-partition filters. The second shuffles only the candidate rows and compares their SHA-256 digests.
The filter has no false negatives, so its size affects shuffle volume but not the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.llm.arrays import GOLDEN_RATIO_64, mix64
from billdock.llm.corpus import text_or_empty
from billdock.llm.tasks import tree_aggregate
from billdock.operators.columns import with_column_no_pushdown
from billdock.operators.joins import skew_join
from billdock.sources.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"
BITS_PER_ROW = 12
MAX_FILTER_BYTES = 128 * 2**20
MAX_FILTER_TASKS = 512


@dataclass(frozen=True)
class BloomFilter:
    bitmap: np.ndarray
    n_probes: int

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        return _has_bits(
            self.bitmap, _probe_positions(hashes, self.n_probes, len(self.bitmap))
        ).all(axis=1)


class RepeatFilter:
    """A Bloom filter that also tracks which bits were set more than once."""

    def __init__(self, n_rows: int, max_bytes: int):
        n_bytes = min(max_bytes, BITS_PER_ROW * n_rows // 8 + 1)
        self.n_probes = max(1, round(math.log(2) * 8 * n_bytes / max(n_rows, 1)))
        self.once = np.zeros(n_bytes, np.uint8)
        self.twice = np.zeros(n_bytes, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        bits, counts = np.unique(
            _probe_positions(hashes, self.n_probes, len(self.once)), return_counts=True
        )
        _set_bits(self.twice, bits[(counts > 1) | _has_bits(self.once, bits)])
        _set_bits(self.once, bits)

    def merge(self, other: "RepeatFilter") -> "RepeatFilter":
        self.twice = self.twice | other.twice | (self.once & other.once)
        self.once = self.once | other.once
        return self

    def suspects(self) -> BloomFilter:
        """Return a Bloom filter containing every hash that was added more than once."""
        return BloomFilter(self.twice, self.n_probes)


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, text_sha256)` for every document.

    Each duplicate group keeps the text with the most code points, breaking ties by lowest `doc_id`, nulls last.
    Duplicate rows with the same id are reported once, but every occurrence counts towards `group_size`.
    """
    digests = materialize(docs.select(_digest().alias("digest"), _rank().alias("rank")))
    is_candidate = _build_candidate_filter(digests, max_filter_bytes)
    unique_docs = digests.filter(~is_candidate).withColumns(
        {"best": F.col("rank"), "group_size": F.lit(1).cast("long")}
    )
    candidates = digests.filter(is_candidate).groupBy("digest", "rank").count()
    groups = candidates.groupBy("digest").agg(
        F.min("rank").alias("best"), F.sum("count").alias("group_size")
    )
    return unique_docs.unionByName(
        skew_join(candidates, groups, "digest", "inner").drop("count")
    ).select(
        F.col("rank.doc_id"),
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("best")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return one copy of each row that `find_exact_duplicates` marks as kept, with all its columns."""
    is_candidate = _build_candidate_filter(
        materialize(docs.select(_digest().alias("digest"))), max_filter_bytes
    )
    hashed_docs = with_column_no_pushdown(
        docs.select("doc_id", "text", F.struct("*").alias("row")), "digest", _digest()
    )
    deduplicated = (
        hashed_docs.filter(is_candidate)
        .groupBy("digest")
        .agg(F.min_by("row", _rank()).alias("row"))
    )
    return (
        hashed_docs.filter(~is_candidate)
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def _digest() -> Column:
    text = text_or_empty()
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return F.unhex(F.sha2(text, 256))


def _rank() -> Column:
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        (-F.length(text_or_empty())).alias("brevity"),
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
    )


def _build_candidate_filter(digests: DataFrame, max_bytes: int) -> Column:
    """Run the first pass and return a predicate that matches every duplicate `digest`, with few false positives."""
    short_hash = F.xxhash64("digest")
    n_rows = digests.count()

    def build_partition_filter(batches: Iterator[pa.RecordBatch]) -> RepeatFilter:
        partition_filter = RepeatFilter(n_rows, max_bytes)
        for batch in batches:
            partition_filter.add(batch[0].to_numpy())
        return partition_filter

    merged_filter = tree_aggregate(
        digests.select(short_hash).coalesce(MAX_FILTER_TASKS),
        build_partition_filter,
        RepeatFilter.merge,
    )
    broadcast_filter = digests.sparkSession.sparkContext.broadcast(
        merged_filter.suspects()
    )

    @F.arrow_udf("boolean")
    def is_candidate_duplicate(hashes: pa.Array) -> pa.Array:
        return pa.array(broadcast_filter.value.contains(hashes.to_numpy()))

    return is_candidate_duplicate(short_hash)


def _probe_positions(hashes: np.ndarray, n_probes: int, n_bytes: int) -> np.ndarray:
    return mix64(
        hashes.view(np.uint64)[:, None]
        + np.arange(n_probes, dtype=np.uint64) * GOLDEN_RATIO_64
    ) % (8 * n_bytes)


def _has_bits(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 3] >> (bits & 7) & 1).astype(bool)


def _set_bits(bitmap: np.ndarray, bits: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
