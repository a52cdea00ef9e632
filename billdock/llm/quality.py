"""Document quality scoring that combines a text classifier with empirical Bayes site priors.

A logistic regression scores each text on surface features: character classes, word lengths and repetition. The
scores are then aggregated by path and by host. A host's fraction of good documents is shrunk towards the corpus
mean, and a path's towards its host's, with the shrinkage strength estimated from the between-group variance. A
document's posterior odds are its likelihood ratio times the odds of its path, so the site prior decides borderline
cases without overriding confident ones. Site scores are leave-one-out, to avoid counting a document's evidence twice.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.llm.arrays import (
    GOLDEN_RATIO_64,
    is_run_start,
    from_binary,
    group_indices,
    to_binary,
)
from billdock.llm.corpus import sample_examples, text_bytes, text_key, exclude_documents
from billdock.llm.logistic import MIN_PROBABILITY, fit_logistic, logit
from billdock.llm.tasks import Columns, map_blocks
from billdock.llm.texts import NOT_SPACE, Slices, Texts, byte_class
from billdock.operators.joins import skew_join
from billdock.sources.scratch import materialize, scratch_scope

MAX_EXAMPLES = 50_000
RIDGE = 0.01
MAX_WORD_LENGTH = 16
# Bounds on the prior strength, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6

# Byte categories whose frequencies are used as features; all remaining bytes form one extra category.
_BYTE_KINDS = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb" ",
    rb"\n",
    rb"[.]",
    rb"[,;:]",
    rb"[!?]",
    rb"['\"()-]",
)
_KIND_OF_BYTE = bytes(
    next(
        (category for category, is_member in enumerate(memberships) if is_member),
        len(_BYTE_KINDS),
    )
    for memberships in zip(*map(byte_class, _BYTE_KINDS))
)
_IN_LINE = byte_class(rb"[^\n]")
_N_FEATURES = 2 * (len(_BYTE_KINDS) + 1 + MAX_WORD_LENGTH + 3) + 3


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    good_share: float


def url_site(url: Column) -> tuple[Column, Column]:
    """Extract a URL's lowercased host and top-level path directory. Both are null for a malformed URL."""
    path = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), path


def train_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit the classifier to at most `max_examples` documents whose `quality` in `labels` is 1 (good) or 0.

    Other labels and rows with a null id are ignored, and training rows are deduplicated. With no training examples,
    every document scores 0.5 and is kept.
    """

    def featurize_block(block: pa.RecordBatch) -> Columns:
        features = to_binary(
            _extract_features(block["text"]), _N_FEATURES * np.arange(len(block) + 1)
        )
        return {
            "doc_id": block["doc_id"],
            "quality": block["quality"],
            "features": features,
        }

    valid_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("quality")
    ).filter("quality IN (0, 1)")
    with scratch_scope(docs.sparkSession):
        examples = sample_examples(
            docs,
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
            max_examples,
        )
        table = (
            map_blocks(
                examples, featurize_block, "doc_id long, quality int, features binary"
            )
            .distinct()
            .toArrow()
        )
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    y = table["quality"].to_numpy()
    weights, bias = fit_logistic(
        from_binary(table["features"], np.float64)[0].reshape(-1, _N_FEATURES), y, RIDGE
    )
    return QualityModel(weights, bias, float((y.sum() + 1) / (len(y) + 2)))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    min_score: float = 0.5,
) -> DataFrame:
    """Return `(doc_id, text_key, text_score, host_score, path_score, score, kept)` for every row, regardless of id.

    Each score is the probability that the document is good, based respectively on the text alone, the other
    documents on its host, the other documents on its path, and all of these combined. A null host or path is
    treated as a regular site, and duplicate rows are counted separately.
    """

    def score_block(block: pa.RecordBatch) -> Columns:
        margin = (_extract_features(block["text"]) * model.weights).sum(
            axis=1
        ) + model.bias
        return {
            name: block[name] for name in ("doc_id", "text_key", "host", "path")
        } | {"margin": margin}

    host, path = (F.coalesce(col.cast("string"), F.lit("")) for col in (host, path))
    texts = text_bytes(docs, text_key(), host.alias("host"), path.alias("path"))
    schema = "doc_id long, text_key long, host string, path string, margin double"
    text_scores = materialize(map_blocks(texts, score_block, schema)).withColumn(
        "text_score", _sigmoid(F.col("margin"))
    )
    score = _sigmoid(
        F.col("margin") - float(logit(model.good_share)) + _logit(F.col("path_score"))
    )
    scored = with_site_scores(text_scores).withColumns(
        {"score": score, "kept": score >= min_score}
    )
    return scored.select(
        "doc_id", "text_key", "text_score", "host_score", "path_score", "score", "kept"
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, preserving all input columns."""
    return exclude_documents(
        docs, score_quality(docs, model, host, path, min_score).filter(~F.col("kept"))
    )


def with_site_scores(df: DataFrame) -> DataFrame:
    """Add `host_score` and `path_score` columns. Requires non-null `host`, `path` and `text_score`."""
    text_score = F.col("text_score")
    # Sum as decimals so the result does not depend on row order.
    n_good = F.sum(text_score.cast("decimal(13,12)")).alias("good")
    path_stats = materialize(
        df.groupBy("host", "path").agg(F.count("*").alias("n"), n_good)
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
        )
    )
    n, n_good, host_n, host_n_good = (
        F.col(name).cast("double") for name in ("n", "good", "host_n", "host_good")
    )

    corpus_mean = F.lit(
        host_stats.agg(
            (F.sum("host_good").cast("double") + 1) / (F.sum("host_n") + 2)
        ).first()[0]
        or 0.5
    )
    host_strength = _prior_strength(host_stats, host_n_good, host_n, corpus_mean)
    site_stats = skew_join(path_stats, host_stats, "host")
    path_prior_mean = _posterior_mean(
        host_n_good - n_good, host_n - n, corpus_mean, host_strength
    )
    path_strength = _prior_strength(site_stats, n_good, n, path_prior_mean)
    return skew_join(df, site_stats, ["host", "path"]).select(
        *df.columns,
        _posterior_mean(
            host_n_good - text_score, host_n - 1, corpus_mean, host_strength
        ).alias("host_score"),
        _posterior_mean(
            n_good - text_score, n - 1, path_prior_mean, path_strength
        ).alias("path_score"),
    )


def _posterior_mean(
    n_good: Column, n: Column, prior_mean: Column, strength: float
) -> Column:
    """Return the posterior mean of a beta-binomial model."""
    return (n_good + strength * prior_mean) / (n + strength)


def _prior_strength(
    group_stats: DataFrame, n_good: Column, n: Column, mean: Column
) -> float:
    """Estimate the concentration of a beta prior from the groups' overdispersion, using the method of moments."""
    variance = mean * (1 - mean)
    excess_var = F.sum((n_good - n * mean) ** 2 / n - variance)
    correlation = (
        group_stats.filter(n > 1)
        .agg(F.try_divide(excess_var, F.sum((n - 1) * variance)))
        .first()[0]
        or 0.0
    )
    return max(1 / max(correlation, 1 / MAX_STRENGTH) - 1, MIN_STRENGTH)


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _logit(probability: Column) -> Column:
    return F.log(probability + MIN_PROBABILITY) - F.log(
        1 - probability + MIN_PROBABILITY
    )


def _extract_features(text_array: pa.Array) -> np.ndarray:
    """Build a feature matrix with one row per text.

    Features are byte category, word length and duplicate fractions, their square roots, and text length statistics.
    """
    texts = Texts.of(text_array)
    words, word_offsets = texts.lower().words(NOT_SPACE)
    lines, line_offsets = texts.words(_IN_LINE)
    word_hashes = words.hashes()
    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[is_run_start(group_indices(word_offsets))] = 0
    fractions = np.column_stack(
        (
            _category_fractions(
                np.frombuffer(texts.data.translate(_KIND_OF_BYTE), np.uint8),
                texts.bounds,
                len(_BYTE_KINDS) + 1,
            ),
            _category_fractions(
                np.minimum(words.lengths, MAX_WORD_LENGTH) - 1,
                word_offsets,
                MAX_WORD_LENGTH,
            ),
            _duplicate_fraction(word_hashes, words, word_offsets),
            _duplicate_fraction(
                prev_hashes * GOLDEN_RATIO_64 + word_hashes, words, word_offsets
            ),
            _duplicate_fraction(lines.hashes(), lines, line_offsets),
        )
    )
    n_words = np.diff(word_offsets) + 1
    n_lines = np.diff(line_offsets) + 1
    return np.column_stack(
        (
            fractions,
            np.sqrt(fractions),
            n_words**-0.5,
            n_words**-0.25,
            np.sqrt(n_lines / n_words),
        )
    )


def _category_fractions(
    categories: np.ndarray, offsets: np.ndarray, n_categories: int
) -> np.ndarray:
    counts = np.bincount(
        group_indices(offsets) * n_categories + categories,
        minlength=(len(offsets) - 1) * n_categories,
    )
    return counts.reshape(-1, n_categories) / np.maximum(np.diff(offsets), 1)[:, None]


def _duplicate_fraction(
    hashes: np.ndarray, slices: Slices, offsets: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's slices that are duplicates within that text, weighted by byte length."""
    row_ids = group_indices(offsets)
    n_rows = len(offsets) - 1
    salted_hashes = hashes + row_ids.view(np.uint64)
    order = np.argsort(salted_hashes)
    duplicates = order[~is_run_start(salted_hashes[order])]
    total_bytes = np.bincount(row_ids, slices.lengths, n_rows)
    return np.bincount(
        row_ids[duplicates], slices.lengths[duplicates], n_rows
    ) / np.maximum(total_bytes, 1)
