import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from billdock.llm.language_model import fit_mixture_weights, score_documents
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_documents_from_texts,
    words_of,
)

VOCABULARY = "a b c d e f".split()


def generate_markov_text(rng: random.Random) -> str:
    """Generate text from a mostly deterministic second-order Markov chain."""
    word_ids = [rng.randrange(6), rng.randrange(6)]
    for _ in range(rng.randrange(60)):
        word_ids.append(
            (word_ids[-1] + word_ids[-2]) % 6
            if rng.random() < 0.85
            else rng.randrange(6)
        )
    return " ".join(VOCABULARY[word_id] for word_id in word_ids)


def trigrams(text):
    tokens = ["<start>", "<start>", *words_of(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts):
    ngrams = [
        trigram[start:]
        for text in texts
        for trigram in trigrams(text)
        for start in range(3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def brute_force_scores(train_texts, texts):
    ngram_counts, context_counts = count_ngrams(train_texts)
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def estimate_frequencies(
        trigram, excluded_ngrams=Counter(), excluded_contexts=Counter()
    ):
        counts_by_order = [
            (
                ngram_counts[g] - excluded_ngrams[g],
                context_counts[g[:-1]] - excluded_contexts[g[:-1]],
            )
            for g in (trigram[2:], trigram[1:], trigram)
        ]
        observed = [
            (count, context_count)
            for count, context_count in counts_by_order
            if context_count
        ]
        bucket = len(observed), observed[-1][1].bit_length() * (len(observed) > 1)
        return bucket, [count / context_count for count, context_count in observed]

    events = defaultdict(list)
    for text in train_texts:
        doc_counts = count_ngrams([text])
        for bucket, frequencies in (
            estimate_frequencies(trigram, *doc_counts) for trigram in trigrams(text)
        ):
            events[bucket].append(
                [
                    1 / (vocab_size + 1),
                    *(f and 2.0 ** round(math.log2(f)) for f in frequencies),
                ]
            )
    weights = {
        bucket: fit_mixture_weights(np.array(rows), np.ones(len(rows)))
        for bucket, rows in events.items()
    }

    def interpolate_probability(trigram):
        bucket, frequencies = estimate_frequencies(trigram)
        return np.average(
            [1 / (vocab_size + 1), *frequencies], weights=weights.get(bucket)
        )

    for doc_trigrams in map(trigrams, texts):
        unigram_counts = [ngram_counts[trigram[2:]] for trigram in doc_trigrams]
        base_score = sum(
            math.log10((count + 1) / (context_counts[()] + vocab_size + 1))
            for count in unigram_counts
        )
        yield len(doc_trigrams), sum(map(bool, unigram_counts)), context_counts[
            ()
        ], base_score, sum(math.log10(interpolate_probability(g)) for g in doc_trigrams)


def test_scores_match_brute_force_and_beat_unigrams_on_held_out_text(spark):
    rng = random.Random(5)
    train_texts = EDGE_CASE_TEXTS[::2] + [generate_markov_text(rng) for _ in range(120)]
    held_out_texts = [generate_markov_text(rng) for _ in range(20)]
    texts = train_texts + EDGE_CASE_TEXTS + held_out_texts
    scored_df = score_documents(
        make_documents_from_texts(spark, texts), F.col("doc_id") >= len(train_texts)
    )
    rows = np.array(
        collect_by_doc_id(
            scored_df, "n_tokens", "n_known", "train_tokens", "base_score", "score"
        )
    )
    np.testing.assert_allclose(
        rows, list(brute_force_scores(train_texts, texts)), rtol=1e-9
    )
    base_score, score = rows[-len(held_out_texts) :, 3:].sum(axis=0)
    assert 0.6 * base_score < score < 0


def test_expectation_maximisation_recovers_a_known_mixture():
    components = np.array([[0.7, 0.1], [0.2, 0.1], [0.1, 0.8]])
    assert fit_mixture_weights(
        components, 1e6 * components @ [0.3, 0.7]
    ) == pytest.approx([0.3, 0.7], abs=1e-3)


def test_counts_duplicate_rows_and_accepts_null_ids(spark):
    scored_df = score_documents(
        make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, None)]),
        order=2,
        passes=1,
    )
    assert collect_by_doc_id(scored_df, "held_out", "n_known", "train_tokens") == [
        (False, 3, 7),
        (False, 3, 7),
        (False, 1, 7),
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_documents(
        make_documents_from_texts(spark, ["a b"]), F.lit(True), order=2, passes=1
    )
    assert collect_by_doc_id(
        scored_df, "n_tokens", "n_known", "base_score", "score"
    ) == [(3, 0, 0.0, 0.0)]
    assert score_documents(make_documents_df(spark, []), order=1).collect() == []
