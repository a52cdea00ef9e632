import random
import re

import pytest

from billdock.llm.decontamination import detect_contamination, drop_contaminated
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    lowercase_ascii,
    make_documents_df,
    make_documents_from_texts,
    random_words,
)

BENCHMARK_ITEM = " ".join(f"q{n}" for n in range(20))


@pytest.fixture
def items_of(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id long, text string")


def brute_force_contamination(text, items, window):
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(raw_text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words) - width + 1)
            if tuple(words[start : start + width]) in ngrams
        ):
            hit_positions.update(range(start, start + width))
            matched_ids.add(str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("benchmark_bytes", [2**20, 600])
def test_hits_match_brute_force_with_single_or_multiple_broadcasts(
    spark, items_of, benchmark_bytes
):
    rng = random.Random(2)
    items = [" ".join(random_words(rng, rng.randrange(4, 25), 4)) for _ in range(20)]
    items = list(
        enumerate([*items, items[0], None, "?!", "ONE, two", "ab " * 30, "İstanbul ß"])
    )
    texts = EDGE_CASE_TEXTS + [
        ", ".join(random_words(rng, rng.randrange(150), 5)).upper() for _ in range(150)
    ]
    result_df = detect_contamination(
        make_documents_from_texts(spark, texts),
        items_of(items),
        window=6,
        max_benchmark_bytes=benchmark_bytes,
    )
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [brute_force_contamination(t, items, 6) for t in texts]


def test_locates_longest_matches_within_document_boundaries(spark, items_of):
    words = BENCHMARK_ITEM.split()
    texts = [
        f"x y {BENCHMARK_ITEM} z {' '.join(words[2:16])}",
        " ".join(words[:12]),
        " ".join(words[12:]),
    ]
    result_df = detect_contamination(
        make_documents_from_texts(spark, texts, partitions=1).sortWithinPartitions(
            "doc_id"
        ),
        items_of([(1, BENCHMARK_ITEM)]),
    )
    assert collect_by_doc_id(result_df, "matches", "longest_match") == [
        ([(2, 22), (23, 37)], 20),
        ([], 0),
        ([], 0),
    ]


def test_finds_full_and_partial_matches_of_very_long_item(spark, items_of):
    words = random_words(random.Random(5), 100_000)
    texts = [" ".join(["x", *words]), " ".join(words[500:60_500])]
    result_df = detect_contamination(
        make_documents_from_texts(spark, texts, partitions=1),
        items_of([(1, " ".join(words))]),
    )
    assert collect_by_doc_id(result_df, "matches") == [[(1, 100_001)], [(0, 60_000)]]


def test_drops_documents_with_at_least_five_percent_overlap_regardless_of_id(
    spark, items_of
):
    at_threshold = BENCHMARK_ITEM + " x" * 380
    below_threshold = BENCHMARK_ITEM + " x" * 381
    docs_df = make_documents_df(
        spark,
        [
            (1, at_threshold),
            (1, at_threshold),
            (1, "clean"),
            (2, below_threshold),
            (None, BENCHMARK_ITEM),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, items_of([(None, BENCHMARK_ITEM)]))
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_by_doc_id(clean_df, "text") == ["clean", below_threshold, None]


def test_handles_empty_corpus_and_empty_benchmark(spark, items_of):
    assert (
        detect_contamination(
            make_documents_df(spark, []), items_of([(1, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    assert collect_by_doc_id(
        detect_contamination(
            make_documents_from_texts(spark, [BENCHMARK_ITEM]), items_of([])
        ),
        "n_words",
        "n_hit",
    ) == [(20, 0)]
