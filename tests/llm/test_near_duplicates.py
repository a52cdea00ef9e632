import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from billdock.llm import remaining_links, set_sketch, shingles
from billdock.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_documents_from_texts,
    random_words,
    words_of,
)


def brute_force_clusters(texts, similarity):
    width, shingle_sets = similarity.shingle_words, []
    for words in map(words_of, texts):
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    component_ids = list(range(len(texts)))
    for (a, first), (b, second) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            component_ids[a] != component_ids[b]
            and first
            and len(first & second) >= similarity.threshold * len(first | second)
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (len(doc_shingles), label, label == doc_id)
        for doc_id, (doc_shingles, label) in enumerate(zip(shingle_sets, component_ids))
    ]


def generate_edge_case_texts() -> list[str | None]:
    """Generate variants near the similarity threshold, a chain of successive edits, and texts sharing only boilerplate."""
    rng = random.Random(3)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            position = rng.randrange(len(words))
            words[position : position + 1] = random_words(rng, rng.randrange(3), 4)
        return words

    base_words = random_words(rng, 70)
    boilerplate = random_words(rng, 80)
    edit_chain = [random_words(rng, 60)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1))
    variants = [apply_random_edits(base_words, rng.randrange(2, 5)) for _ in range(250)]
    boilerplate_docs = [
        boilerplate + random_words(rng, rng.randrange(4, 30)) for _ in range(80)
    ]
    texts = (
        [
            " ".join(words)
            for words in variants + edit_chain + boilerplate_docs + variants[:9]
        ]
        + EDGE_CASE_TEXTS * 2
        + ["one two"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "side_weight"),
    [(Similarity(3, Fraction(85, 100)), 15_000), (Similarity(), 600_000)],
)
def test_components_match_brute_force(spark, monkeypatch, similarity, side_weight):
    monkeypatch.setattr(remaining_links, "SIDE_WEIGHT", side_weight)
    texts = generate_edge_case_texts()
    result_df = find_near_duplicates(
        make_documents_from_texts(spark, texts), similarity
    )
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(texts, similarity)


def test_large_cluster_omits_common_shingles_from_tile_payloads(spark, monkeypatch):
    rng = random.Random(8)
    similarity = Similarity(3, Fraction(85, 100))
    base_words = random_words(rng, 300)
    texts = []
    payload_sizes = []
    for _ in range(300):
        edits = dict(
            zip(rng.sample(range(300), rng.randrange(4, 8)), random_words(rng, 8))
        )
        texts.append(
            " ".join(
                edits.get(position, word) for position, word in enumerate(base_words)
            )
        )
    original_map_groups = remaining_links.map_groups

    def spy_map_groups(df, keys, func, schema):
        if "left" in keys:
            payload_sizes.extend(
                len(value)
                for row in df.collect()
                for value in row
                if isinstance(value, bytes | bytearray)
            )
        return original_map_groups(df, keys, func, schema)

    monkeypatch.setattr(remaining_links, "map_groups", spy_map_groups)
    monkeypatch.setattr(remaining_links, "SIDE_WEIGHT", 30_000)
    result_df = find_near_duplicates(
        make_documents_from_texts(spark, texts), similarity
    )
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(texts, similarity)
    assert (
        len(payload_sizes) > len(texts)
        and np.mean(payload_sizes) < 8 * len(base_words) / 5
    )


@pytest.mark.parametrize(("n_rows", "n_columns"), [(90, 70), (1, 1), (0, 5)])
def test_overlap_matrix_counts_both_rare_and_frequent_shingles(
    monkeypatch, n_rows, n_columns
):
    monkeypatch.setattr(shingles, "MATRIX_COLUMNS", 7)
    monkeypatch.setattr(shingles, "PAIRS_AT_ONCE", 50)
    rng = np.random.default_rng(2)
    sets = [
        np.unique(rng.zipf(1.3, rng.integers(60))).astype(np.uint64)
        for _ in range(n_rows + n_columns)
    ]
    rows, columns = (
        shingles.ShingleSets(
            np.concatenate([sets[0][:0], *axis_sets]),
            np.cumsum([0, *map(len, axis_sets)]),
        )
        for axis_sets in (sets[:n_rows], sets[n_rows:])
    )
    expected = [
        [len(set(first) & set(second)) for second in sets[n_rows:]]
        for first in sets[:n_rows]
    ]
    assert rows.overlap_matrix(columns).tolist() == expected


def test_threshold_is_inclusive_and_duplicate_and_null_ids_are_kept(spark):
    words = random_words(random.Random(4), 104)
    full_text = " ".join(words)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    docs_df = make_documents_df(
        spark,
        [
            (1, full_text),
            (1, full_text),
            (2, at_threshold),
            (3, below_threshold),
            (None, full_text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_by_doc_id(deduplicated_df, "text") == [
        full_text,
        full_text,
        below_threshold,
        full_text,
    ]


def test_rows_that_share_an_id_are_linked_through_any_of_their_texts(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a b"),
            (5, "a b"),
            (5, "c d"),
            (5, None),
            (3, "c d"),
            (7, "e"),
            (7, ""),
            (None, "e"),
        ],
    )
    assert collect_by_doc_id(find_near_duplicates(docs_df), "component_id", "kept") == [
        (1, True),
        *[(1, False)] * 4,
        *[(7, True)] * 2,
        (None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_lower_threshold_gives_narrower_lsh_bands():
    assert [
        Similarity(threshold=Fraction(percent, 100)).band_registers
        for percent in (85, 80, 50)
    ] == [7, 6, 2]


def build_sketches(*sets):
    return set_sketch.compute_sketches(
        np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 252
    )


def test_sketches_are_mergeable_and_independent_within_a_batch():
    elements = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    small_sketch, large_sketch, empty_sketch = build_sketches(
        elements[:3], elements[2:], elements[:0]
    )
    assert (
        set_sketch.union(small_sketch, large_sketch) == build_sketches(elements)[0]
    ).all()
    assert not empty_sketch.any()


@pytest.mark.parametrize(
    ("shared", "only_first", "only_second"),
    [(850, 75, 75), (17, 3, 0), (30, 10, 60), (0, 9, 9)],
)
def test_jaccard_estimate_is_close_to_true_similarity(shared, only_first, only_second):
    union_size = shared + only_first + only_second
    elements = np.random.default_rng(1).integers(0, 2**64, (200, union_size), np.uint64)
    first = elements[:, : only_first + shared]
    second = elements[:, only_first:]
    sizes = (np.full(200, sets.shape[1]) for sets in (first, second))
    errors = (
        set_sketch.estimate_jaccard(
            build_sketches(*first), build_sketches(*second), *sizes
        )
        - shared / union_size
    )
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.03
