"""Score documents with an n-gram model trained on the corpus itself and smoothed by deleted interpolation.

See Jelinek and Mercer, "Interpolated estimation of Markov source parameters from sparse data" (1980). A token's
probability is a mixture of a uniform distribution and the relative frequencies at each order. The weights depend
on the longest observed context and its count. They are fitted by expectation-maximisation on leave-one-out counts:
each training document in turn is removed from the counts and predicted from all the others.

Text is tokenized on ASCII whitespace, with ASCII letters lowercased and an end token appended to each document.
N-grams are identified by 64-bit hashes. None are pruned, and the counts stay distributed; see `tallies`.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.llm.arrays import (
    GOLDEN_RATIO_64,
    group_sums,
    mix64,
    group_indices,
    pack,
    unpack,
)
from billdock.llm.corpus import text_bytes
from billdock.llm.tallies import (
    Block,
    join_by_block,
    map_each_block,
    materialize_blocks,
    tally,
    lookup_totals,
)
from billdock.llm.tasks import Columns, freeing_shuffles, map_groups
from billdock.llm.texts import NOT_SPACE, Texts
from billdock.sources.scratch import materialize, materialize_scoped

BLOCK_BYTES = 2 * 2**20
MAX_ORDER = 5
EM_ITERATIONS = 100
# A held-out event is packed as its bucket followed by one byte per order: the rounded negative log2 frequency.
ZERO_FREQUENCY = 255
BUCKETS_PER_ORDER = 64

_SCORES_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double"""


@dataclass(frozen=True)
class _Model:
    """Global model parameters that every task needs in addition to its own n-gram counts."""

    order: int
    n_tokens: int
    n_documents: int


class _Tokens:
    """Token hashes for the documents in a block. Each document's last token is the end-of-document token."""

    def __init__(self, block: Block):
        vocabulary, token_ids, self.bounds = unpack(block["tokens"])
        self.hashes = vocabulary[token_ids]
        self.document = group_indices(self.bounds)
        self.training = ~np.array(block["held_out"], bool)[self.document]

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each document, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, padded at the start of a document."""
        return (
            self.hashes
            if n == 1
            else mix64(
                self.before(self.grams(n - 1), 1) * GOLDEN_RATIO_64 + self.hashes
            )
        )


def score_documents(
    docs: DataFrame, held_out: Column | None = None, order: int = 3, passes: int = 2
) -> DataFrame:
    """Train on the rows where `held_out` is not true, then score every row, regardless of its `doc_id`.

    `score` is the text's log10 probability under the model, and `base_score` is the add-one unigram baseline.
    `n_known` of the `n_tokens` occur among the `train_tokens`. Training rows contribute to the counts used to
    score them, so only compare held-out rows with each other. Duplicate rows are counted each time. Without
    training data, every token maps to a single unknown token and both scores are 0. Increasing `passes` reduces
    peak disk usage.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = text_bytes(docs, is_held_out.alias("held_out"))
    with freeing_shuffles(docs.sparkSession):
        return materialize_scoped(
            docs.sparkSession, lambda: _score_texts(texts, order, passes)
        )


def fit_mixture_weights(probabilities: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights by EM, given one row per event and one column per component.

    Each component gets a pseudocount of one, so sparse buckets never produce a zero weight.
    """
    weights = np.full(probabilities.shape[1], 1 / probabilities.shape[1])
    for _ in range(EM_ITERATIONS):
        expected_counts = (
            weights * ((counts / (probabilities @ weights)) @ probabilities) + 1
        )
        weights = expected_counts / expected_counts.sum()
    return weights


def _score_texts(texts: DataFrame, order: int, passes: int) -> DataFrame:
    schema = "doc_id array<long>, held_out array<boolean>, tokens binary, n_all long, n_tokens long, n_documents long"
    blocks = materialize_blocks(texts, _tokenize_block, schema, BLOCK_BYTES)
    total_tokens, *training_size = (
        n or 0 for n in blocks.groupBy().sum("n_all", "n_tokens", "n_documents").first()
    )
    model = _Model(order, *training_size)
    ngram_counts = [
        tally(
            blocks,
            f"order_{n}",
            partial(_training_ngrams, n),
            total_tokens,
            passes if n > 1 else 1,
        )
        for n in range(1, order + 1)
    ]
    blocks_with_counts = join_by_block(blocks, *ngram_counts)
    schema = "n_types long, event array<long>, n array<long>"
    held_out_events = materialize(
        map_each_block(
            blocks_with_counts, partial(_leave_one_out_events, model), schema
        )
    )
    n_types = held_out_events.agg(F.sum("n_types")).first()[0] or 0
    weights = _learn_weights(
        held_out_events.select(F.inline(F.arrays_zip("event", "n"))), order, n_types
    )
    return map_each_block(
        blocks_with_counts,
        partial(_block_scores, model, n_types, weights),
        _SCORES_SCHEMA,
    )


def _tokenize_block(texts: pa.RecordBatch) -> Columns:
    words, word_offsets = Texts.of(texts["text"]).lower().words(NOT_SPACE)
    dict_encoded = pa.array(
        np.insert(words.hashes(), word_offsets[1:], GOLDEN_RATIO_64)
    ).dictionary_encode()
    offsets = word_offsets + np.arange(len(word_offsets))
    is_training = ~texts["held_out"].to_numpy(zero_copy_only=False)
    return {
        "doc_id": [texts["doc_id"].to_pylist()],
        "held_out": [~is_training],
        "tokens": [
            pack(
                dict_encoded.dictionary.to_numpy(),
                dict_encoded.indices.to_numpy(),
                offsets,
            )
        ],
        "n_all": [offsets[-1]],
        "n_tokens": [np.diff(offsets)[is_training].sum()],
        "n_documents": [is_training.sum()],
    }


def _training_ngrams(n: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens(block)
    return tokens.grams(n), tokens.training


def _estimate_probabilities(
    tokens: _Tokens,
    counts: list[np.ndarray],
    n_tokens: int | np.ndarray,
    n_documents: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its relative frequency at each order.

    The context count is that of the (n-1)-gram ending at the previous token, or `n_documents` at a document's start.
    """
    context_counts = [np.broadcast_to(n_tokens, len(counts[0]))] + [
        tokens.before(n, n_documents) for n in counts[:-1]
    ]
    buckets = np.zeros(len(counts[0]), np.int64)
    for n, context_count in enumerate(context_counts, 1):
        frequency_class = np.frexp(context_count)[1] if n > 1 else 0
        buckets = np.where(
            context_count > 0, n * BUCKETS_PER_ORDER + frequency_class, buckets
        )
    return buckets, [
        count / np.maximum(context_count, 1)
        for count, context_count in zip(counts, context_counts)
    ]


def _leave_one_out_events(model: _Model, block: Block) -> Columns:
    """Count the leave-one-out events of a block's training documents, and its contribution to the vocabulary size."""
    tokens, counts, n_types = _Tokens(block), [], 0
    for n in range(1, model.order + 1):
        ngrams = tokens.grams(n)
        totals = lookup_totals(ngrams, block[f"order_{n}"])
        doc_ngram_keys = ngrams + tokens.document.view(np.uint64) * GOLDEN_RATIO_64
        _, inverse, doc_ngram_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        counts.append(totals.counts - doc_ngram_counts[inverse])
        if n == 1:
            n_types = np.count_nonzero(totals.counts[totals.owned])
    n_other_tokens = model.n_tokens - np.diff(tokens.bounds)[tokens.document]
    events, frequencies = _estimate_probabilities(
        tokens, counts, n_other_tokens, model.n_documents - 1
    )
    for frequency in frequencies:
        events = events << 8 | np.rint(
            -np.log2(np.maximum(frequency, 0.5**ZERO_FREQUENCY))
        ).astype(np.int64)
    events, event_counts = np.unique(events[tokens.training], return_counts=True)
    return {"n_types": [n_types], "event": [events], "n": [event_counts]}


def _learn_weights(events: DataFrame, order: int, n_types: int) -> np.ndarray:
    """Fit one row of weights per bucket, uniform component first. Orders with an unseen context get zero weight."""

    def fit_bucket(group: pa.Table) -> Columns:
        n_orders = group["bucket"][0].as_py() // BUCKETS_PER_ORDER
        exponents = (
            group["event"].to_numpy()[:, None] >> 8 * (order - 1 - np.arange(n_orders))
            & 0xFF
        )
        probabilities = np.column_stack(
            (np.full(len(group), 1 / (n_types + 1)), 0.5**exponents)
        )
        return {
            "bucket": group["bucket"][:1],
            "weights": [fit_mixture_weights(probabilities, group["n"].to_numpy())],
        }

    histogram = events.groupBy("event").agg(F.sum("n").alias("n"))
    histogram = histogram.withColumn("bucket", F.shiftright("event", 8 * order))
    schema = "bucket long, weights array<double>"
    fitted_weights = map_groups(
        histogram, ["bucket"], lambda group: fit_bucket(group.sort_by("event")), schema
    )
    weights = np.repeat(
        np.tri(order + 1) / np.arange(1, order + 2)[:, None], BUCKETS_PER_ORDER, axis=0
    )
    for bucket, bucket_weights in fitted_weights.collect():
        weights[bucket, : len(bucket_weights)] = bucket_weights
    return weights


def _block_scores(
    model: _Model, n_types: int, weights: np.ndarray, block: Block
) -> Columns:
    tokens = _Tokens(block)
    counts = [
        lookup_totals(tokens.grams(n), block[f"order_{n}"]).counts
        for n in range(1, model.order + 1)
    ]
    buckets, frequencies = _estimate_probabilities(
        tokens, counts, model.n_tokens, model.n_documents
    )
    probability = sum(
        weight[buckets] * component
        for weight, component in zip(weights.T, [1 / (n_types + 1), *frequencies])
    )
    return {
        "doc_id": block["doc_id"],
        "held_out": block["held_out"],
        "n_tokens": np.diff(tokens.bounds),
        "n_known": group_sums(counts[0] > 0, tokens.bounds),
        "train_tokens": np.full(len(block["doc_id"]), model.n_tokens),
        "base_score": group_sums(
            np.log10((counts[0] + 1) / (model.n_tokens + n_types + 1)), tokens.bounds
        ),
        "score": group_sums(np.log10(probability), tokens.bounds),
    }
