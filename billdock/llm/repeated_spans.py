"""Exact substring deduplication: remove long byte strings that occur earlier in the corpus, using suffix arrays.

Building a global suffix array would shuffle many times the corpus size. Only suffixes with a common prefix need
to be compared, so the corpus is instead partitioned by anchor (see `segments`):

1. Split each block of documents into segments and record the duplicates within the block.
2. Count anchors globally. A segment with a unique anchor cannot contain a repeat and is not shuffled.
3. Split the segments of skewed anchors (those with too many distinct segments, as in boilerplate) into single
   windows, and count those the same way.
4. Shuffle the remaining segments by anchor. Tasks sort their suffixes in bounded batches by bucket-pointer
   refinement. Equal windows end up adjacent, and all but the first occurrence are marked.
5. Join the marked ranges back to their blocks and remove them.

Hashes are only used for routing. Bytes are compared before removal, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.llm.arrays import (
    sizes_to_offsets,
    group_sums,
    group_indices,
    pack,
    to_span_array,
    to_binary,
    unpack,
)
from billdock.llm.corpus import text_bytes
from billdock.llm.segments import MIN_WINDOW_BYTES, Segments, anchor_size
from billdock.llm.suffix_sort import suffix_array
from billdock.llm.tallies import (
    Block,
    join_by_block,
    map_each_block,
    materialize_blocks,
    tally,
    lookup_totals,
)
from billdock.llm.tasks import Columns, freeing_shuffles, map_groups, map_partitions
from billdock.llm.texts import Texts, sliding_uint64
from billdock.operators.joins import union_all
from billdock.sources.scratch import materialize

BLOCK_BYTES = 4 * 2**20
SORT_BYTES = 2**19
MAX_SEGMENTS_PER_ANCHOR = 4096
# When counting anchors, one occurrence of each distinct segment gets this weight and its duplicates get weight 1.
VARIANT_WEIGHT = 2**26

_SEGMENTS_SCHEMA = "anchor long, doc_id long, block long, start long, content binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    passes: int = 1,
    max_segments_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove repeated spans and return `(doc_id, n_bytes, removed, kept)` for every input row.

    `removed` holds the maximal removed byte ranges and `kept` the remaining bytes. `kept` is binary because a
    range boundary may fall inside a multi-byte character.

    A byte is removed if it is covered by a substring of `min_bytes` that also starts earlier, either under a lower
    `doc_id` or in the same text. Substrings are matched against the original input, may overlap, and never cross
    document boundaries. Null ids sort last and ties are broken arbitrarily, so one copy of a duplicated row is
    preserved. Increasing `passes` reduces peak disk usage.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    processor = _BlockProcessor(min_bytes, max_segments_per_anchor)
    with freeing_shuffles(docs.sparkSession):
        schema = "doc_id array<long>, content binary, n_segments long"
        blocks = materialize_blocks(
            text_bytes(docs), processor.segmented, schema, BLOCK_BYTES
        )
        n_segments = blocks.agg(F.sum("n_segments")).first()[0] or 0
        variant_totals = tally(blocks, "variants", processor.segment_keys, n_segments)
        anchor_totals = tally(
            join_by_block(blocks, variant_totals),
            "anchors",
            processor.anchor_keys,
            n_segments,
        )
        with_anchors = join_by_block(blocks, anchor_totals)
        window_totals = tally(
            with_anchors,
            "windows",
            processor.window_keys,
            _count_skewed_windows(with_anchors, processor),
        )
        with_totals = join_by_block(with_anchors, variant_totals, window_totals)
        marked = union_all(
            [
                _mark_repeated_ranges(with_totals, processor, i, passes)
                for i in range(passes)
            ]
        )
    ranges_by_block = map_groups(
        marked, ["block"], _pack_ranges, "block long, marked binary"
    )
    return map_each_block(
        join_by_block(with_anchors, ranges_by_block), processor.cut, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block operations for each stage of the deduplication pipeline."""

    window: int
    max_segments_per_anchor: int

    def segmented(self, batch: pa.RecordBatch) -> Columns:
        batch = batch.sort_by("doc_id")
        texts = Texts.of(batch["text"])
        unique, duplicates = Segments.of(texts, self.window).firsts_and_copies()
        layout = (
            np.diff(unique.starts, prepend=0),
            unique.n_windows,
            unique.anchors - unique.starts,
        )
        dup_ranges = _merge_ranges(duplicates.starts, duplicates.contents().ends)
        content = pack(
            np.frombuffer(texts.data, np.uint8), texts.bounds, *layout, *dup_ranges
        )
        return {
            "doc_id": [batch["doc_id"].to_pylist()],
            "content": [content],
            "n_segments": [len(unique.starts)],
        }

    def segment_keys(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        keys = self._opened(block)[1].contents().hashes()
        return keys, np.ones(len(keys), np.int64)

    def anchor_keys(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        segments = self._opened(block)[1]
        return segments.anchor_keys(), self._weights(block, segments)

    def window_keys(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        keys = self.crowded(block).single_windows().firsts_and_copies()[0].anchor_keys()
        return keys, np.ones(len(keys), np.int64)

    def crowded(self, block: Block, segments: Segments | None = None) -> Segments:
        segments = segments or self._opened(block)[1]
        return segments.take(
            self._is_crowded(
                lookup_totals(segments.anchor_keys(), block["anchors"]).counts
            )
        )

    def to_sort(self, pass_index: int, passes: int, block: Block) -> Columns:
        """Return the segments and single windows assigned to this pass whose anchor occurs more than once."""
        texts, segments, _ = self._opened(block)
        keys = segments.anchor_keys()
        totals = lookup_totals(keys, block["anchors"]).counts
        is_skewed = self._is_crowded(totals)
        windows, _ = segments.take(is_skewed).single_windows().firsts_and_copies()
        window_keys = windows.anchor_keys()
        segment_mask = (
            (totals > self._weights(block, segments))
            & ~is_skewed
            & (keys % passes == pass_index)
        )
        window_mask = (lookup_totals(window_keys, block["windows"]).counts > 1) & (
            window_keys % passes == pass_index
        )
        starts = np.append(segments.starts[segment_mask], windows.starts[window_mask])
        doc_ids = pa.array(block["doc_id"], pa.int64()).fill_null(2**63 - 1)
        return {
            "anchor": np.append(keys[segment_mask], window_keys[window_mask]).view(
                np.int64
            ),
            "doc_id": doc_ids.take(np.searchsorted(texts.bounds, starts, "right") - 1),
            "block": np.full(len(starts), block["block"]),
            "start": starts,
            "content": segments.take(segment_mask).contents().to_list()
            + windows.take(window_mask).contents().to_list(),
        }

    def cut(self, block: Block) -> Columns:
        texts, segments, dup_ranges = self._opened(block)
        windows = (
            self.crowded(block, segments)
            .single_windows()
            .firsts_and_copies()[1]
            .contents()
        )
        ranges = [
            dup_ranges,
            (windows.starts, windows.ends),
            *([unpack(block["marked"])] if block["marked"] else []),
        ]
        return {
            "doc_id": block["doc_id"],
            **_remove_ranges(texts, *_merge_ranges(*map(np.concatenate, zip(*ranges)))),
        }

    def _opened(self, block: Block) -> tuple[Texts, Segments, list[np.ndarray]]:
        data, offsets, start_deltas, n_windows, anchor_offsets, *dup_ranges = unpack(
            block["content"]
        )
        texts = Texts(data.tobytes(), offsets)
        starts = np.cumsum(start_deltas)
        anchors = starts + anchor_offsets
        return (
            texts,
            Segments(
                texts.data,
                self.window,
                starts,
                n_windows,
                anchors,
                anchor_size(self.window),
            ),
            dup_ranges,
        )

    def _is_crowded(self, anchor_totals: np.ndarray) -> np.ndarray:
        return anchor_totals // VARIANT_WEIGHT > self.max_segments_per_anchor

    @staticmethod
    def _weights(block: Block, segments: Segments) -> np.ndarray:
        return np.where(
            lookup_totals(segments.contents().hashes(), block["variants"]).owned,
            VARIANT_WEIGHT,
            1,
        )


def _count_skewed_windows(blocks: DataFrame, processor: _BlockProcessor) -> int:
    counts = map_each_block(
        blocks,
        lambda block: {"n": [processor.crowded(block).n_windows.sum()]},
        "n long",
    )
    return counts.agg(F.sum("n")).first()[0] or 0


def _mark_repeated_ranges(
    blocks: DataFrame, processor: _BlockProcessor, pass_index: int, passes: int
) -> DataFrame:
    segments = map_each_block(
        blocks, partial(processor.to_sort, pass_index, passes), _SEGMENTS_SCHEMA
    )
    sorted_df = segments.repartition("anchor").sortWithinPartitions(
        "anchor", "doc_id", "block", "start"
    )
    return materialize(
        map_partitions(
            sorted_df,
            partial(_find_repeats, processor.window),
            "block long, start long, end long",
        )
    )


def _find_repeats(window: int, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield repeated byte ranges, suffix-sorting all segments that share an anchor together.

    Exact duplicates of a buffered segment are marked without sorting.
    """
    locations: dict[bytes, list[int]] = {}
    buffered_bytes, current_anchor = 0, None
    for batch in batches:
        dup_ranges = []
        columns = (
            batch[name].to_numpy().tolist()
            for name in ("anchor", "doc_id", "block", "start")
        )
        for content, anchor, doc_id, block_id, start in zip(
            batch["content"].to_numpy(zero_copy_only=False), *columns
        ):
            if anchor != current_anchor and buffered_bytes >= SORT_BYTES:
                yield _find_duplicate_windows(locations, window)
                locations, buffered_bytes = {}, 0
            current_anchor = anchor
            if content in locations:
                dup_ranges.append((block_id, start, start + len(content)))
            else:
                locations[content] = [doc_id, block_id, start]
                buffered_bytes += len(content)
        yield dict(
            zip(
                ("block", "start", "end"),
                np.array(dup_ranges, np.int64).reshape(-1, 3).T,
            )
        )
    if locations:
        yield _find_duplicate_windows(locations, window)


def _find_duplicate_windows(locations: dict[bytes, list[int]], window: int) -> Columns:
    """Return the ranges covered by windows that duplicate an earlier one.

    `locations` maps each segment's content to its `(doc_id, block, start)`.
    """
    contents = sorted(locations, key=locations.get)
    _, block_ids, starts = np.array([locations[content] for content in contents]).T
    data = b"".join(contents)
    offsets = sizes_to_offsets(np.array([len(content) for content in contents]))
    segment_ids = group_indices(offsets)
    suffixes = suffix_array(np.frombuffer(data, np.uint8), window)
    suffixes = suffixes[suffixes + window <= offsets[segment_ids[suffixes] + 1]]
    is_group_start = np.ones(len(suffixes), bool)
    is_group_start[_equal_to_previous(data, suffixes, window)] = False
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = True
    is_duplicate[np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))] = False
    dup_starts, dup_ends = _merge_ranges(
        np.flatnonzero(is_duplicate), np.flatnonzero(is_duplicate) + window
    )
    shift = (starts - offsets[:-1])[segment_ids[dup_starts]]
    return {
        "block": block_ids[segment_ids[dup_starts]],
        "start": dup_starts + shift,
        "end": dup_ends + shift,
    }


def _equal_to_previous(data: bytes, suffixes: np.ndarray, window: int) -> np.ndarray:
    """Return the indices of suffixes whose first `window` bytes match those of the preceding suffix."""
    values = sliding_uint64(data)
    matches = np.arange(1, len(suffixes))
    for offset in (window - 8, *range(0, window - 8, 8)):
        matches = matches[
            values[suffixes[matches] + offset] == values[suffixes[matches - 1] + offset]
        ]
    return matches


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping ranges. Adjacent ranges are not merged, as they may belong to different texts."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _pack_ranges(marked: pa.Table) -> Columns:
    merged = _merge_ranges(marked["start"].to_numpy(), marked["end"].to_numpy())
    return {"block": marked["block"][:1], "marked": [pack(*merged)]}


def _remove_ranges(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Columns:
    """Remove sorted, non-overlapping byte ranges from the texts."""
    adjacent = np.flatnonzero(
        (starts[1:] == ends[:-1]) & ~np.isin(starts[1:], texts.bounds)
    )
    starts = np.delete(starts, adjacent + 1)
    ends = np.delete(ends, adjacent)
    range_offsets = np.searchsorted(starts, texts.bounds)
    n_bytes = np.diff(texts.bounds)
    text_starts = texts.bounds[group_indices(range_offsets)]
    run_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(texts.data)
    )
    kept_bytes = np.frombuffer(texts.data, np.uint8)[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    return {
        "n_bytes": n_bytes,
        "removed": to_span_array(
            starts - text_starts, ends - text_starts, range_offsets
        ),
        "kept": to_binary(
            kept_bytes,
            sizes_to_offsets(n_bytes - group_sums(ends - starts, range_offsets)),
        ),
    }
