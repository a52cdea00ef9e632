"""A toxicity classifier trained on confirmed toxic and unlabelled documents, with no negative examples.

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (NeurIPS 2017). The loss on clean
text is estimated as the loss on unlabelled text, minus the share that the class prior attributes to unlabelled
toxic text. Overfitting drives this estimate below zero, so it is constrained to be non-negative.

The model is a logistic regression on binary features called *cues*: words or word prefixes, occurring at least
once, twice or four times, that are more common in toxic documents. Cue weights are non-negative, so an insult is
not diluted by a long surrounding text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    group_sums,
    to_list_array,
    mix64,
    group_indices,
)
from billdock.llm.corpus import sample_examples, text_bytes
from billdock.llm.logistic import logit, sigmoid
from billdock.llm.tasks import BLOCK_ROWS, Columns, map_blocks
from billdock.llm.texts import ALPHANUMERIC, LOW_BYTE_MASKS, Texts
from billdock.sources.scratch import materialize, scratch_scope

MAX_EXAMPLES = 50_000
STEM_BYTES = range(4, 9)
REPEATS = (1, 2, 4)
# Cue selection thresholds: log-likelihood ratio against chance, and the toxic fraction of documents with the cue.
MIN_EVIDENCE = 2.5
MIN_PRECISION = 0.5
STEPS = 400
STEP_SIZE = 0.1
# L1 penalty per unit of weight, in units of per-example loss.
SPARSITY_PENALTY = 0.3

# A feature is a hash whose low bits hold an index into REPEATS. It packs into one integer with a row index.
_REPEAT_BITS = 2
_ROW_BITS = BLOCK_ROWS.bit_length()


@dataclass(frozen=True)
class ToxicityModel:
    cues: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on the documents whose `doc_id` is in `toxic_ids` as positives, and all of `docs` as unlabelled examples.

    `prior` is the fraction of toxic documents in `docs`. At most `max_examples` ids per set are used, and only their
    cues reach the driver. Rows with a null id are ignored. Without positives, the model scores nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be from 0 to 1")
    positive_ids = (
        toxic_ids.select("doc_id")
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    label_sets = (
        positive_ids.withColumn("toxic", F.lit(True)),
        docs.select("doc_id", F.lit(False).alias("toxic")).dropna(),
    )
    with scratch_scope(docs.sparkSession):
        positives, unlabelled = (
            sample_examples(docs, labels, max_examples) for labels in label_sets
        )
        examples = materialize(positives.union(unlabelled).distinct())
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if True not in class_counts:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(logit(0.0)))
        cues = _select_cues(examples, class_counts[True], class_counts[False], prior)

        def featurize_block(block: pa.RecordBatch) -> Columns:
            return {
                "toxic": block["toxic"],
                "cues": to_list_array(*_match_cues(block["text"], cues)),
            }

        patterns = (
            map_blocks(examples, featurize_block, "toxic boolean, cues array<int>")
            .groupBy("toxic", "cues")
            .count()
        )
        return ToxicityModel(
            cues,
            *_minimise_risk(
                patterns.orderBy("toxic", "cues").toArrow(), len(cues), prior
            ),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `(doc_id, score)` for every row, regardless of its id. Texts with no cues (e.g. empty) score lowest."""

    def score_block(block: pa.RecordBatch) -> Columns:
        cue_indices, offsets = _match_cues(block["text"], model.cues)
        return {
            "doc_id": block["doc_id"],
            "score": sigmoid(
                model.bias + group_sums(model.weights[cue_indices], offsets)
            ),
        }

    return map_blocks(text_bytes(docs), score_block, "doc_id long, score double")


def risk_gradient(
    margins: np.ndarray, toxic_weights: np.ndarray, unlabelled_weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the non-negative risk under logistic loss with respect to each example's margin.

    `toxic_weights` sums to the prior and `unlabelled_weights` sums to 1. When the estimated loss on clean
    text is negative, the returned gradient only pushes that estimate back towards zero.
    """
    clean_weights = unlabelled_weights - toxic_weights
    probabilities = sigmoid(margins)
    if clean_weights @ np.logaddexp(0, margins) < 0:
        return -clean_weights * probabilities
    return toxic_weights * (probabilities - 1) + clean_weights * probabilities


def _extract_features(
    text_array: pa.Array, cues: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features and their rows, sorted by feature. May skip words unrelated to `cues`."""
    words, offsets = Texts.of(text_array).lower().words(ALPHANUMERIC)
    prefixes = words.octet()
    word_rows = group_indices(offsets)
    hashes, rows = [words.hashes()], [word_rows]
    for size in STEM_BYTES:
        long_enough = np.flatnonzero(words.lengths >= size)
        hashes.append(
            mix64((prefixes[long_enough] & LOW_BYTE_MASKS[size]) ^ GOLDEN_RATIO_64)
        )
        rows.append(word_rows[long_enough])
    hashes = (np.concatenate(hashes) >> (_REPEAT_BITS + _ROW_BITS + 1)).view(np.int64)
    rows = np.concatenate(rows)
    if cues is not None:
        matched = np.flatnonzero(pc.is_in(hashes, pa.array(cues >> _REPEAT_BITS)))
        hashes, rows = hashes[matched], rows[matched]
    pairs, counts = np.unique(
        hashes << (_REPEAT_BITS + _ROW_BITS) | rows, return_counts=True
    )
    pairs = np.sort(
        np.concatenate(
            [pairs[counts >= n] | level << _ROW_BITS for level, n in enumerate(REPEATS)]
        )
    )
    return np.divmod(pairs, 2**_ROW_BITS)


def _match_cues(
    text_array: pa.Array, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the cues found in each text, and each text's offsets into them."""
    features, rows = _extract_features(text_array, cues)
    cue_indices = pc.index_in(features, pa.array(cues)).fill_null(-1).to_numpy()
    pairs = np.sort((rows << 32 | cue_indices)[cue_indices >= 0])
    return pairs.astype(np.int32), np.searchsorted(
        pairs >> 32, np.arange(len(text_array) + 1)
    )


def _document_frequencies(texts: DataFrame) -> DataFrame:
    def count_features(block: pa.RecordBatch) -> Columns:
        features, n_documents = np.unique(
            _extract_features(block["text"])[0], return_counts=True
        )
        return {"feature": features, "n": n_documents}

    return (
        map_blocks(texts, count_features, "feature long, n long")
        .groupBy("feature")
        .sum("n")
    )


def _select_cues(
    examples: DataFrame, n_toxic: int, n_unlabelled: int, prior: float
) -> np.ndarray:
    """Select features found in multiple toxic documents and significantly more common there than in unlabelled ones.

    The number of cues is not capped: the sparsity penalty determines which get a non-zero weight.
    """

    def log_likelihood(hits: Column, trials: int) -> Column:
        return sum(
            F.coalesce(n * F.log(n / trials), F.lit(0.0)) for n in (hits, trials - hits)
        )

    in_toxic = F.col("in_toxic")
    in_unlabelled = F.coalesce("in_unlabelled", F.lit(0))
    toxic_counts = (
        _document_frequencies(examples.filter("toxic"))
        .toDF("feature", "in_toxic")
        .filter(in_toxic > 1)
    )
    unlabelled_counts = _document_frequencies(examples.filter("NOT toxic"))
    counts = toxic_counts.join(
        unlabelled_counts.toDF("feature", "in_unlabelled"), "feature", "left"
    )
    unpooled_log_likelihood = log_likelihood(in_toxic, n_toxic) + log_likelihood(
        in_unlabelled, n_unlabelled
    )
    log_likelihood_ratio = unpooled_log_likelihood - log_likelihood(
        in_toxic + in_unlabelled, n_toxic + n_unlabelled
    )
    meets_precision = (
        prior * in_toxic / n_toxic
        >= max(MIN_PRECISION, prior) * in_unlabelled / n_unlabelled
    )
    selected = counts.filter(
        meets_precision & (log_likelihood_ratio >= MIN_EVIDENCE)
    ).select("feature")
    return np.sort(selected.toArrow()["feature"].to_numpy())


def _minimise_risk(
    patterns: pa.Table, n_cues: int, prior: float
) -> tuple[np.ndarray, float]:
    """Fit the cue weights and bias with projected Adam over the distinct `(toxic, cues, count)` rows."""
    cues = patterns["cues"].combine_chunks()
    cue_indices = cues.flatten().to_numpy()
    offsets = sizes_to_offsets(cues.value_lengths().to_numpy())
    is_toxic = patterns["toxic"].to_numpy()
    counts = patterns["count"].to_numpy()
    rows = group_indices(offsets)
    toxic_weights = prior * counts * is_toxic / counts[is_toxic].sum()
    unlabelled_weights = counts * ~is_toxic / counts[~is_toxic].sum()
    penalty = SPARSITY_PENALTY * prior / counts[is_toxic].sum()

    params = np.append(np.zeros(n_cues), logit(prior))
    first_moment = np.zeros(n_cues + 1)
    second_moment = np.zeros(n_cues + 1)
    for step in range(STEPS):
        margin_grads = risk_gradient(
            params[-1] + group_sums(params[cue_indices], offsets),
            toxic_weights,
            unlabelled_weights,
        )
        gradient = np.append(
            np.bincount(cue_indices, margin_grads[rows], n_cues) + penalty,
            margin_grads.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        params -= (
            STEP_SIZE
            * (1 - step / STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
