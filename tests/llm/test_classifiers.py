"""Tests for the toxicity and quality classifiers. All toxic words and sites are synthetic."""

import random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from billdock.llm import queries
from billdock.llm.corpus import sample_examples, read_corpus_table
from billdock.llm.quality import (
    drop_low_quality,
    score_quality,
    train_quality,
    url_site,
    with_site_scores,
)
from billdock.llm.toxicity import risk_gradient, score_toxicity, train_toxicity
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_documents_from_texts,
    random_words,
)


def get_held_out_rows(spark, query, data_dir):
    scores_df = query(spark, data_dir)
    assert (
        scores_df.where(F.col("score").between(0, 1)).count()
        == read_corpus_table(spark, data_dir).count()
    )
    return (
        scores_df.where("held_out")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )


def test_detects_toxic_documents_in_held_out_set(spark, large_sample_dir):
    rows = get_held_out_rows(spark, queries.toxicity_scores, large_sample_dir)
    assert rows.predicted[rows.toxic == 1].mean() >= 0.88
    assert rows.predicted[rows.toxic == 0].mean() <= 0.02


def test_flags_unlabelled_toxic_documents(spark):
    rng = random.Random(8)
    texts = [
        " ".join(random_words(rng, 30, 300) + [f"Grumph{n}!"] * (n % 5 == 0))
        for n in range(1000)
    ]
    positives_df = spark.range(0, 1000, 25).toDF("doc_id")
    model = train_toxicity(
        make_documents_from_texts(spark, texts),
        positives_df.union(positives_df),
        prior=0.2,
    )
    long_text = " ".join(["calm"] * 100_000)
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, long_text]),
        *[(None, f"{long_text} grumphish")] * 2,
    ]
    flagged = (
        np.array(
            collect_by_doc_id(
                score_toxicity(make_documents_df(spark, rows), model), "score"
            )
        )
        >= 0.7
    )
    assert flagged.tolist() == ["grumph" in (text or "").lower() for _, text in rows]


@pytest.mark.parametrize(
    ("n_rude", "n_harmless"),
    [(1200, 1), (2, 30_000)],
    ids=["many rude", "many harmless"],
)
def test_learns_every_toxic_word_regardless_of_vocabulary_size(
    spark, n_rude, n_harmless
):
    # The words are synthetic strings of random letters. Every training text contains all the non-toxic words.
    rng = random.Random(9)
    words = [
        "".join(rng.choices(ascii_lowercase, k=9)) for _ in range(n_rude + n_harmless)
    ]
    toxic_words = words[:n_rude]
    clean_text = " ".join(words[n_rude:])
    toxic_texts = [f"{clean_text} {word}" for word in toxic_words] * 4
    docs_df = make_documents_from_texts(
        spark, toxic_texts + [clean_text] * 9 * len(toxic_texts)
    )
    model = train_toxicity(
        docs_df, spark.range(len(toxic_texts)).toDF("doc_id"), prior=0.1
    )
    *toxic_scores, clean_score = collect_by_doc_id(
        score_toxicity(
            make_documents_from_texts(spark, [*toxic_words, clean_text]), model
        ),
        "score",
    )
    assert sum(score >= 0.7 for score in toxic_scores) == n_rude and clean_score < 0.7


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        sample_examples(
            make_documents_from_texts(spark, ["text"] * 900, n),
            spark.range(900).toDF("doc_id"),
            20,
        )
        for n in (1, 4)
    ]
    assert len(collect_by_doc_id(samples[0], "doc_id")) == 20 and collect_by_doc_id(
        samples[0], "doc_id"
    ) == collect_by_doc_id(samples[1], "doc_id")


def test_gradient_reverses_when_clean_risk_estimate_is_negative():
    toxic_weights = np.array([0.5, 0.0])
    unlabelled_weights = np.array([0.0, 1.0])
    assert np.sign(
        risk_gradient(np.array([0.0, 0.0]), toxic_weights, unlabelled_weights)
    ).tolist() == [-1, 1]
    assert np.sign(
        risk_gradient(np.array([9.0, -9.0]), toxic_weights, unlabelled_weights)
    ).tolist() == [1, -1]


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, tmp_path, query
):
    scores_df = query(spark, sample_dir)
    train_labels_df = read_corpus_table(spark, sample_dir, "labels").join(
        scores_df.where("held_out"), "doc_id", "left_anti"
    )
    train_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_corpus_table(spark, sample_dir).repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_by_doc_id(query(spark, str(tmp_path)), "score") == pytest.approx(
        collect_by_doc_id(scores_df, "score")
    )


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_empty_labels_give_zero_toxicity_and_keep_all_documents(spark, texts):
    docs_df = make_documents_from_texts(spark, texts)
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    toxicity_df = score_toxicity(docs_df, train_toxicity(docs_df, labels_df, 0.1))
    assert collect_by_doc_id(toxicity_df, "score") == pytest.approx(
        [0] * len(texts), abs=1e-6
    )
    assert (
        collect_by_doc_id(
            drop_low_quality(
                docs_df, train_quality(docs_df, labels_df), F.lit(None), F.lit(None)
            ),
            "text",
        )
        == texts
    )


def test_separates_low_and_high_quality_documents_in_held_out_set(
    spark, large_sample_dir
):
    rows = get_held_out_rows(spark, queries.quality_scores, large_sample_dir)
    assert rows.kept[rows.quality == 1].mean() >= 0.99
    assert rows.kept[rows.quality == 0].mean() <= 0.03


def test_quality_filter_handles_edge_case_rows_and_preserves_schema(spark, sample_dir):
    model = train_quality(
        read_corpus_table(spark, sample_dir),
        read_corpus_table(spark, sample_dir, "labels"),
    )
    prose = "The rain fell on the hills, and the river rose. It was late in the year.\nNo one came by the old mill."
    spam = "BUY!! NOW!! CHEAP!! " * 20
    docs_df = make_documents_df(
        spark,
        [
            (0, prose),
            (0, prose),
            (0, spam),
            (None, spam),
            (None, prose),
            *enumerate(EDGE_CASE_TEXTS, 1),
        ],
    )
    assert all(
        0 <= score <= 1
        for score in collect_by_doc_id(
            score_quality(docs_df, model, F.col("host"), F.lit(None)), "score"
        )
    )
    filtered_df = drop_low_quality(docs_df, model, F.col("host"), F.lit(None))
    assert filtered_df.dtypes == docs_df.dtypes
    assert (
        collect_by_doc_id(filtered_df.where("doc_id = 0 OR doc_id IS NULL"), "text")
        == [prose] * 3
    )


def test_site_scores_track_large_site_means_and_shrink_sparse_sites_to_prior(spark):
    sites = {
        ("good", "a"): [1.0] * 60,
        ("good", "b"): [1.0] * 60,
        ("good", "spam"): [0.0] * 20,
    }
    sites |= {("bad", "a"): [0.0] * 60, ("bad", "b"): [0.0] * 60}
    sites |= {("good", "new"): [], ("bad", "new"): [], ("new", "a"): []}
    rows = [
        (*site, score) for site, scores in sites.items() for score in [*scores, 0.5]
    ]
    scored_df = with_site_scores(
        spark.createDataFrame(rows, "host string, path string, text_score double")
    )
    path_scores = {
        (row.host, row.path): row.path_score
        for row in scored_df.where("text_score = 0.5").collect()
    }
    expected_order = [
        ("bad", "a"),
        ("bad", "new"),
        ("new", "a"),
        ("good", "new"),
        ("good", "a"),
    ]
    assert sorted(expected_order[::-1], key=path_scores.get) == expected_order
    assert path_scores["new", "a"] == pytest.approx(
        np.mean([row[2] for row in rows]), abs=0.01
    )
    assert path_scores["good", "spam"] < 0.2


def test_site_score_changes_outcome_only_for_ambiguous_text(spark):
    good, ambiguous, bad = (
        "Plain words in a line.",
        "Plain words ### %%%",
        "### %%% ### $$$",
    )
    examples = [(good, 1)] * 40 + [(bad, 0)] * 40 + [(ambiguous, 0), (ambiguous, 1)] * 5
    labels_df = spark.createDataFrame(
        [(n, label) for n, (_, label) in enumerate(examples)],
        "doc_id long, quality int",
    )
    model = train_quality(
        make_documents_from_texts(spark, [text for text, _ in examples]), labels_df
    )
    docs_df = make_documents_from_texts(
        spark, [ambiguous, ambiguous, bad, good] + [good, bad] * 10
    )
    url = F.when(F.col("doc_id") % 2 == 0, "https://Good.example/a/1").otherwise(
        "http://bad.example/a/2?x=1"
    )
    assert collect_by_doc_id(score_quality(docs_df, model, *url_site(url)), "kept")[
        :4
    ] == [True, False, False, True]
