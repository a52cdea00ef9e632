"""Exact token counts from a two-tier lookup of pre-token counts, without shuffling any text.

A SentencePiece model never merges two characters unless they are adjacent in one of its pieces. Texts are split
at these boundaries into pre-tokens, whose counts sum to the text's count. Frequent pre-tokens are looked up in a
broadcast hash table and the rest in a per-worker cache, so only cache misses are encoded. Both tiers compare
whole pre-tokens, so their sizes affect performance but never the counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from billdock.llm.arrays import GOLDEN_RATIO_64, is_run_start, group_sums, mix64
from billdock.llm.corpus import text_bytes
from billdock.llm.tasks import Columns, map_blocks, tree_aggregate, text_blocks
from billdock.llm.texts import Slices, Texts

TABLE_ENTRIES = 2**17
WORKER_CACHE_ENTRIES = 2**18
MAX_CACHED_BYTES = 64
MAX_MODEL_BYTES = 64 * 2**20
# A key packs up to 15 bytes of a pre-token and its length into two 64-bit integers.
MAX_KEY_BYTES = 15
SPACE_MARK = "▁"
# The serialized protobuf `normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}`. Appending it
# to a model overrides the two settings that special-case the start and end of a text.
PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"


class _Tokenizer:
    """Splits texts into pre-tokens for a SentencePiece model and caches their token counts."""

    def __init__(self, model: bytes):
        self._whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        piece_ids = range(self._whole.get_piece_size())
        if not any(map(self._whole.is_byte, piece_ids)):
            raise ValueError(
                "Only models with byte fallback can be counted by pre-token."
            )
        self._bare = sentencepiece.SentencePieceProcessor(
            model_proto=model + PRESERVE_WHITESPACE_SPEC
        )
        self._cache: dict[bytes, int] = {}
        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = False
        for piece in (
            self._whole.id_to_piece(i) for i in piece_ids if not self._whole.is_byte(i)
        ):
            piece_bytes = piece.replace(SPACE_MARK, " ").encode()
            for pair in zip(piece_bytes, piece_bytes[1:]):
                self._apart[pair] = False

    def n_tokens(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Return each pre-token's token count. Cache misses are batch-encoded, and the cache is cleared when full."""
        if len(self._cache) > WORKER_CACHE_ENTRIES:
            self._cache.clear()
        cache_misses = list(set(pre_tokens).difference(self._cache))
        self._cache.update(
            zip(cache_misses, map(len, self._bare.encode(cache_misses, num_threads=1)))
        )
        counts = np.fromiter(
            map(self._cache.__getitem__, pre_tokens), np.int64, len(pre_tokens)
        )
        for pre_token in cache_misses:
            if len(pre_token) > MAX_CACHED_BYTES:
                del self._cache[pre_token]
        return counts

    def pre_tokens(self, text_array: pa.Array) -> tuple[Slices, np.ndarray]:
        """Return the pre-tokens of the normalized texts and each text's offsets into them."""
        normalized = (
            self._whole.normalize(text.decode(errors="replace"))
            for text in text_array.to_pylist()
        )
        texts = Texts.of(
            pa.array(
                (text.replace(SPACE_MARK, " ") for text in normalized),
                pa.large_string(),
            )
        )
        data = np.frombuffer(texts.data, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._apart.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[texts.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        return Slices(texts.data, boundaries[:-1], boundaries[1:]), np.searchsorted(
            boundaries, texts.bounds
        )


@lru_cache(maxsize=2)
def _get_tokenizer(model: bytes) -> _Tokenizer:
    """Return the model's per-process tokenizer, so that a worker reuses its cache across tasks."""
    return _Tokenizer(model)


@dataclass(frozen=True)
class _FrequentKeys:
    """A mergeable, bounded-size summary of the most frequent keys seen so far."""

    capacity: int
    keys: np.ndarray
    counts: np.ndarray

    def add(self, keys: np.ndarray, counts: np.ndarray) -> "_FrequentKeys":
        keys = np.concatenate((self.keys, keys), axis=1)
        counts = np.concatenate((self.counts, counts))
        hashes = _hashes(keys)
        order = np.argsort(hashes)
        run_starts = np.flatnonzero(is_run_start(hashes[order]))
        sums = np.add.reduceat(counts[order], run_starts)
        top = np.argsort(-sums)[: self.capacity]
        return _FrequentKeys(self.capacity, keys[:, order[run_starts[top]]], sums[top])

    def merge(self, other: "_FrequentKeys") -> "_FrequentKeys":
        return self.add(other.keys, other.counts)


class TokenCountTable:
    """A model and precomputed pre-token counts, stored in an open-addressing hash table with 17 bytes per slot."""

    def __init__(self, model: bytes, keys: np.ndarray):
        self.model = model
        self._mask = 2 ** (2 * keys.shape[1]).bit_length() - 1
        self._keys = np.zeros((2, self._mask + 1), np.uint64)
        self._n_tokens = np.zeros(self._mask + 1, np.uint8)
        key_bytes = (key.tobytes() for key in keys.T.astype("<u8"))
        counts = _get_tokenizer(model).n_tokens(
            [key[: key[MAX_KEY_BYTES]] for key in key_bytes]
        )
        pending = np.arange(len(counts))
        slots = self._first_slots(keys)
        while len(pending):
            unique_slots, to_insert = np.unique(slots, return_index=True)
            to_insert = to_insert[self._n_tokens[unique_slots] == 0]
            self._keys[:, slots[to_insert]] = keys[:, pending[to_insert]]
            self._n_tokens[slots[to_insert]] = counts[pending[to_insert]]
            pending = np.delete(pending, to_insert)
            slots = (np.delete(slots, to_insert) + 1) & self._mask

    def n_tokens(self, pre_tokens: Slices) -> np.ndarray:
        """Look up each pre-token's token count, returning 0 for those not in the table."""
        keys = _keys(pre_tokens)
        counts = np.zeros(len(pre_tokens), np.int64)
        pending = np.arange(len(counts))
        slots = self._first_slots(keys)
        while len(pending):
            stored_counts = self._n_tokens[slots]
            is_hit = (self._keys[0][slots] == keys[0][pending]) & (
                self._keys[1][slots] == keys[1][pending]
            )
            counts[pending] = stored_counts * is_hit
            collisions = np.flatnonzero(~is_hit & (stored_counts > 0))
            pending = pending[collisions]
            slots = (slots[collisions] + 1) & self._mask
        return counts

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return _hashes(keys).view(np.int64) & self._mask


def build_token_count_table(
    docs: DataFrame, model_path: str, max_entries: int = TABLE_ENTRIES
) -> TokenCountTable:
    """Scan all documents to build a table of their most frequent pre-tokens. It can be reused for any corpus.

    `model_path` must point to a SentencePiece model with byte fallback. Executors do not need access to the file.
    """
    if Path(model_path).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is too large to send to every executor.")
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def find_frequent_keys(batches: Iterator[pa.RecordBatch]) -> _FrequentKeys:
        summary = _FrequentKeys(
            max_entries, np.zeros((2, 0), np.uint64), np.zeros(0, np.int64)
        )
        for block in text_blocks(batches):
            pre_tokens, _ = _get_tokenizer(model.value).pre_tokens(block["text"])
            keys = _keys(pre_tokens.take(pre_tokens.lengths <= MAX_KEY_BYTES))
            summary = summary.add(keys, np.ones(keys.shape[1], np.int64))
        return summary

    return TokenCountTable(
        model.value,
        tree_aggregate(
            text_bytes(docs).select("text"), find_frequent_keys, _FrequentKeys.merge
        ).keys,
    )


def count_tokens(docs: DataFrame, table: TokenCountTable) -> DataFrame:
    """Return `(doc_id, n_bytes, n_tokens)` for every row, regardless of its id. Counts exclude BOS and EOS tokens."""
    broadcast_table = docs.sparkSession.sparkContext.broadcast(table)

    def count_block_tokens(block: pa.RecordBatch) -> Columns:
        tokenizer = _get_tokenizer(broadcast_table.value.model)
        pre_tokens, offsets = tokenizer.pre_tokens(block["text"])
        counts = broadcast_table.value.n_tokens(pre_tokens)
        misses = np.flatnonzero(counts == 0)
        counts[misses] = tokenizer.n_tokens(pre_tokens.take(misses).to_list())
        n_bytes = pc.binary_length(block["text"])
        return {
            "doc_id": block["doc_id"],
            "n_bytes": n_bytes,
            "n_tokens": group_sums(counts, offsets),
        }

    return map_blocks(
        text_bytes(docs), count_block_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def _keys(pre_tokens: Slices) -> np.ndarray:
    """Pack each pre-token into two integers. Oversized pre-tokens get a sentinel length that matches no stored key."""
    length = np.where(
        pre_tokens.lengths > MAX_KEY_BYTES, 0xFF, pre_tokens.lengths
    ).astype(np.uint64)
    return np.stack((pre_tokens.octet(), pre_tokens.octet(8) | length << 56))


def _hashes(keys: np.ndarray) -> np.ndarray:
    return mix64(mix64(keys[0]) + keys[1] * GOLDEN_RATIO_64)
