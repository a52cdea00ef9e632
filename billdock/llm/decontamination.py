"""Detect benchmark contamination in training documents, using one suffix array per document shard.

Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Each task sorts the
word suffixes of a few megabytes of documents at a time and binary-searches them for every suffix of every
benchmark item. This yields the longest exact matches and their positions. Words are compared by value, not by
hash, and no document text is shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.llm.arrays import (
    is_run_start,
    distinct,
    to_list_array,
    group_indices,
    concat_ranges,
    to_span_array,
)
from billdock.llm.corpus import text_bytes, text_key, text_or_empty, exclude_documents
from billdock.llm.suffix_sort import suffix_array
from billdock.llm.tasks import Columns, map_blocks
from billdock.llm.texts import ALPHANUMERIC, Texts
from billdock.operators.joins import union_all

SHARD_BYTES = 4 * 2**20
MAX_BENCHMARK_BYTES = 16 * 2**20

_MATCHES_SCHEMA = """doc_id long, text_key long, n_words long, item_ids array<string>,
    matches array<struct<start: bigint, end: bigint>>"""


@dataclass(frozen=True)
class _Items:
    """Benchmark items encoded as word ids and terminated by -1, with one suffix starting at each word."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    suffix_start: np.ndarray
    suffix_item: np.ndarray
    needed_words: np.ndarray
    longest: int

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Items":
        words, offsets = Texts.of(items["text"]).lower().words(ALPHANUMERIC)
        dict_encoded = words.to_arrow().dictionary_encode()
        item_indices = group_indices(offsets)
        sizes = np.diff(offsets)
        starts = np.arange(len(words)) + item_indices
        symbols = np.full(len(words) + len(items), -1)
        symbols[starts] = dict_encoded.indices.to_numpy()
        ids = items["item_id"].combine_chunks()
        min_match_words = np.minimum(sizes, window)[item_indices]
        return cls(
            ids,
            dict_encoded.dictionary,
            symbols,
            starts,
            item_indices,
            min_match_words,
            int(sizes.max(initial=0)),
        )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: Fraction = Fraction(1, 20),
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Report each document's overlap with the `(item_id, text)` rows of a benchmark.

    A match is `window` or more consecutive words of an item, or an entire shorter item. `matches` lists the
    maximal matches as word ranges in the document, `n_hit` counts the words they cover, and `item_ids` lists the
    matched items as sorted strings. A document is `contaminated` if at least `min_share` of its words match.

    Items without words match nothing. Items with a null id can match but are omitted from `item_ids`. Each row is
    evaluated on its own text, regardless of its id, and duplicate rows are reported once. The benchmark is
    broadcast in chunks of about `max_benchmark_bytes`, and the documents are scanned once per chunk.
    """
    texts = text_bytes(docs, text_key())
    chunk_matches = union_all(
        _find_matches(texts, _Items.of(chunk, window))
        for chunk in _split_benchmark(benchmark, max_benchmark_bytes)
    )
    agg_exprs = (
        F.array_distinct(F.flatten(F.collect_set(name)))
        for name in ("item_ids", "matches")
    )
    merged = (
        chunk_matches.groupBy("doc_id", "text_key", "n_words")
        .agg(*map(F.sort_array, agg_exprs))
        .toDF(*chunk_matches.columns)
    )
    lengths = F.transform("matches", lambda match: match["end"] - match["start"])
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return merged.withColumns(
        {
            "n_hit": _covered_length(F.col("matches")),
            "longest_match": F.coalesce(F.array_max(lengths), F.lit(0)),
        }
    ).withColumn(
        "contaminated",
        (n_hit > 0) & (n_hit * min_share.denominator >= n_words * min_share.numerator),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of `docs` that `detect_contamination` flags as contaminated with the given options."""
    return exclude_documents(
        docs, detect_contamination(docs, benchmark, **options).filter("contaminated")
    )


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    )
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")) + 8)
    ).first()[0]
    n_chunks = math.ceil((total_bytes or 1) / max_bytes)
    for chunk_index in range(n_chunks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_chunks) == chunk_index
        ).distinct().toArrow()


def _find_matches(texts: DataFrame, items: _Items) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)
    return map_blocks(
        texts,
        lambda shard: _shard_matches(shard, broadcast_items.value),
        _MATCHES_SCHEMA,
        SHARD_BYTES,
    )


def _shard_matches(shard: pa.RecordBatch, items: _Items) -> Columns:
    words, word_offsets = Texts.of(shard["text"]).lower().words(ALPHANUMERIC)
    word_ids = pc.index_in(words.to_arrow(), items.vocabulary).fill_null(-1).to_numpy()
    offsets = word_offsets + np.arange(len(word_offsets))
    # Document terminators and out-of-vocabulary words can never match, so each gets a unique symbol.
    symbols = len(items.vocabulary) + np.arange(offsets[-1])
    in_vocab = np.flatnonzero(word_ids >= 0)
    symbols[in_vocab + group_indices(word_offsets)[in_vocab]] = word_ids[in_vocab]
    suffixes = suffix_array(symbols, items.longest + 1)
    doc_indices = group_indices(offsets)

    match_ends = np.zeros(len(symbols), np.int64)
    doc_item_pairs = np.zeros(0, np.int64)
    for length, item_indices, low, high in _matching_ranges(symbols, suffixes, items):
        positions = suffixes[concat_ranges(low, high - low)]
        match_ends[positions] = positions + length
        doc_item_pairs = distinct(
            np.append(
                doc_item_pairs,
                doc_indices[positions] << 32 | np.repeat(item_indices, high - low),
            )
        )

    starts = np.flatnonzero(np.diff(np.maximum.accumulate(match_ends), prepend=0))
    doc_starts = offsets[doc_indices[starts]]
    doc_item_pairs = doc_item_pairs[
        items.ids.is_valid().to_numpy(zero_copy_only=False)[doc_item_pairs & 0xFFFFFFFF]
    ]
    return {
        "doc_id": shard["doc_id"],
        "text_key": shard["text_key"],
        "n_words": np.diff(word_offsets),
        "item_ids": to_list_array(
            items.ids.take(doc_item_pairs & 0xFFFFFFFF),
            np.searchsorted(doc_item_pairs >> 32, np.arange(len(offsets))),
        ),
        "matches": to_span_array(
            starts - doc_starts,
            match_ends[starts] - doc_starts,
            np.searchsorted(starts, offsets),
        ),
    }


def _matching_ranges(
    symbols: np.ndarray, suffixes: np.ndarray, items: _Items
) -> Iterator[tuple]:
    """Narrow each item suffix's range in the suffix array, one word at a time, until nothing matches.

    Yields `(length, item_indices, low, high)` by increasing length for matches that reach the minimum length, just
    before their ranges shrink. A suffix is pruned once the item's previous word precedes all its occurrences,
    because its remaining matches are contained in those of the previous suffix. A long passage is therefore
    traversed once instead of once per word.
    """
    prev_symbols = symbols[suffixes - 1]
    prev_run_ids = np.cumsum(is_run_start(prev_symbols))
    active = np.arange(len(items.suffix_start))
    low = np.zeros_like(active)
    high = np.full_like(active, len(suffixes))
    length = 0
    while len(active):
        targets = items.symbols[items.suffix_start[active] + length]
        shifted = symbols[length:]
        to_narrow = np.flatnonzero(
            (shifted[suffixes[low]] != targets)
            | (shifted[suffixes[high - 1]] != targets)
        )
        to_emit = to_narrow[items.needed_words[active[to_narrow]] <= length]
        if len(to_emit):
            yield length, *np.unique(
                [items.suffix_item[active[to_emit]], low[to_emit], high[to_emit]],
                axis=1,
            )
        low[to_narrow] = _lower_bound(
            shifted, suffixes, low[to_narrow], high[to_narrow], targets[to_narrow]
        )
        high[to_narrow] = _lower_bound(
            shifted, suffixes, low[to_narrow], high[to_narrow], targets[to_narrow] + 1
        )
        has_match = low < high
        active = active[has_match]
        low = low[has_match]
        high = high[has_match]
        prev_word = items.symbols[items.suffix_start[active] - 1]
        is_match_start = (prev_symbols[low] != prev_word) | (
            prev_run_ids[low] != prev_run_ids[high - 1]
        )
        active = active[is_match_start]
        low = low[is_match_start]
        high = high[is_match_start]
        length += 1


def _lower_bound(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Run a vectorized binary search over multiple ranges. Modifies `low` and `high` in place."""
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        is_below = symbols[suffixes[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low


def _covered_length(sorted_ranges: Column) -> Column:
    """Count the positions covered by at least one range."""

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        return F.struct(
            (acc["n"] + end - F.greatest(acc["end"], span["start"])).alias("n"),
            end.alias("end"),
        )

    initial_value = F.struct(F.lit(0), F.lit(0)).cast("struct<n: bigint, end: bigint>")
    return F.aggregate(sorted_ranges, initial_value, add_span, lambda acc: acc["n"])
