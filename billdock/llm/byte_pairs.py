"""Byte-level BPE encoding and decoding, using a priority queue of merge ranks.

The bytes of each distinct pre-token in a block are stored as a linked list. Each adjacent pair that forms a token
is queued in the bucket for that token's rank. The lowest-rank bucket is merged as a batch, skipping entries made
stale by earlier merges, and the resulting pairs are enqueued. Pre-tokens are never rescanned, so a million-byte
pre-token costs about as much as many short ones. Token ids match tiktoken's. No shuffle is required.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.llm.arrays import (
    is_run_start,
    sizes_to_offsets,
    distinct,
    from_binary,
    to_list_array,
)
from billdock.llm.corpus import text_bytes
from billdock.llm.pre_tokens import Splitter
from billdock.llm.rank_queue import RankQueue
from billdock.llm.tasks import Columns, map_blocks, map_partitions

# Pre-tokenization pattern used by the common 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 8 * 2**20
MAX_VOCABULARY_BYTES = 64 * 2**20
NONE = -1


class BytePairCodec:
    """BPE codec whose token ids are also its merge ranks. The vocabulary must have a token for every byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.splitter = Splitter(pattern)
        self.n_ids = max(ranks.values()) + 1
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(tokens_by_id.get, range(self.n_ids)), pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pair_keys = np.append(left << 32 | right, 2**62)
        self._pair_ranks = np.append(merged, NONE)
        self.part_of_lower_rank = set(left[merged < left].tolist()) | set(
            right[merged < right].tolist()
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        """Load a `.tiktoken` file with one base64 token and rank per line. Only the driver needs access to it."""
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to send to every executor.")
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or `NONE` if the pair does not form a token."""
        keys = left.astype(np.int64) << 32 | right
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], NONE
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        pre_tokens = [
            pa.array(self.splitter.split(text), pa.binary()) for text in texts
        ]
        dict_encoded = (
            pa.chunked_array(pre_tokens, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        ids = _Merger(self, dict_encoded.dictionary).run().take(dict_encoded.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[
                sizes_to_offsets(np.array([len(chunk) for chunk in pre_tokens]))
            ],
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. Null lists are treated as empty; out-of-vocabulary ids raise an error."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError("An id is null or not in the vocabulary.")
        return pc.binary_join(
            to_list_array(
                tokens, sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ),
            b"",
        )


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Return `(doc_id, ids)` for every row, regardless of its id. Special tokens are encoded as ordinary text.

    With `round_trip`, the same task also decodes the ids into a binary `decoded` column. Invalid UTF-8 bytes
    are encoded as the replacement character.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_block(block: pa.RecordBatch) -> Columns:
        ids = broadcast_codec.value.encode(
            [text.decode(errors="replace") for text in block["text"].to_pylist()]
        )
        return {"doc_id": block["doc_id"], "ids": ids} | (
            {"decoded": broadcast_codec.value.decode(ids)} if round_trip else {}
        )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return map_blocks(text_bytes(docs), encode_block, schema, BLOCK_BYTES)


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `(doc_id, ids)` rows to `(doc_id, decoded)`. The output is binary because ids may end mid-character."""
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(codec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {
                "doc_id": batch["doc_id"],
                "decoded": broadcast_codec.value.decode(batch["ids"]),
            }
            for batch in batches
        )

    rows = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids")
    return map_partitions(rows, decode_batches, "doc_id long, decoded binary")


class _Merger:
    """Applies BPE merges to non-empty pre-tokens held as linked lists. Each token is indexed by its first byte's offset.

    Every array ends with an empty sentinel slot, which `NONE` indexes.
    """

    def __init__(self, codec: BytePairCodec, pre_tokens: pa.BinaryArray):
        self.codec = codec
        self.pieces = pre_tokens
        self.queue = RankQueue(codec.n_ids)
        data, self.bounds = from_binary(pre_tokens, np.uint8)
        self.ids = np.append(codec.byte_ids[data], np.int32(NONE))
        self.following = np.arange(1, len(data) + 2, dtype=np.int32)
        self.preceding = self.following - 2
        self.following[self.bounds[1:] - 1] = self.preceding[self.bounds[:-1]] = NONE
        self.ranks = np.full(len(self.ids), NONE, np.int32)

    def run(self) -> pa.ListArray:
        """Return the token ids of each pre-token. Pre-tokens already in the vocabulary are looked up, not merged."""
        vocab_ids = (
            pc.index_in(self.pieces, self.codec.tokens).fill_null(NONE).to_numpy()
        )
        in_vocab = np.repeat(vocab_ids != NONE, np.diff(self.bounds))
        self.ids[:-1][in_vocab] = NONE
        self.ids[self.bounds[:-1][vocab_ids != NONE]] = vocab_ids[vocab_ids != NONE]
        for positions in np.array_split(
            np.flatnonzero(~in_vocab).astype(np.int32), len(in_vocab) // 2**18 + 1
        ):
            self._enqueue(positions)
        while self.queue:
            rank, positions = self.queue.pop()
            positions = positions[self.ranks[positions] == rank]
            if len(positions):
                self._merge(rank, self._due(rank, distinct(positions)))
        token_starts = np.flatnonzero(self.ids != NONE)
        return to_list_array(
            self.ids[token_starts], np.searchsorted(token_starts, self.bounds)
        )

    def _enqueue(self, positions: np.ndarray) -> None:
        ranks = self.ranks[positions] = self.codec.pair_ranks(
            self.ids[positions], self.ids[self.following[positions]]
        )
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        run_starts = is_run_start(ranks).nonzero()[0].tolist()
        for rank, start, end in zip(
            ranks[run_starts].tolist(), run_starts, [*run_starts[1:], len(ranks)]
        ):
            if rank != NONE:
                self.queue.push(rank, positions[start:end])

    def _due(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions of the pairs that sequential, leftmost-first BPE would merge next."""
        right = self.following[positions]
        if rank in self.codec.part_of_lower_rank and self._would_be_overtaken(
            rank, positions, right
        ):
            is_leftmost = is_run_start(self.bounds.searchsorted(positions, "right"))
            self.queue.push(rank, positions[~is_leftmost])
            return positions[is_leftmost]
        overlaps = right[:-1] == positions[1:]
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        return positions[
            (index - np.maximum.accumulate(index * np.append(True, ~overlaps))) % 2 == 0
        ]

    def _would_be_overtaken(
        self, rank: int, positions: np.ndarray, right: np.ndarray
    ) -> bool:
        """Check whether a merge could create a lower-rank pair, as happens in vocabularies not built by BPE training."""
        merged_ids = np.full(len(positions), rank)
        prev_ids = self.ids[self.preceding[positions]]
        next_ids = self.ids[self.following[right]]
        ranks = self.codec.pair_ranks(
            np.concatenate((prev_ids, merged_ids, [rank])),
            np.concatenate((merged_ids, next_ids, [rank])),
        )
        return bool(((ranks != NONE) & (ranks < rank)).any())

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right = self.following[positions]
        next_positions = self.following[right]
        self.ids[positions], self.ids[right], self.ranks[right] = rank, NONE, NONE
        self.following[positions], self.preceding[next_positions] = (
            next_positions,
            positions,
        )
        prev_positions = self.preceding[positions]
        self._enqueue(
            np.concatenate((prev_positions[prev_positions != NONE], positions))
        )
