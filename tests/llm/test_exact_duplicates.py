import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from billdock.llm.exact_duplicates import (
    RepeatFilter,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_documents_from_texts,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "ab",
    "a\tb",
    "A b",
    "a b",
    "é é",
    "éé  ",
    *(f"text {n % 150}" for n in range(200)),
]


def expected_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(doc_id)
    rows_by_id = {}
    for normalized_text, ids in groups.items():
        keep_id = min(ids, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id))
        rows_by_id |= {
            n: (
                keep_id,
                len(ids),
                n == keep_id,
                hashlib.sha256(normalized_text.encode()).hexdigest(),
            )
            for n in ids
        }
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


@pytest.mark.parametrize("filter_bytes", [1, 2**20])
def test_groups_match_brute_force_even_with_a_saturated_filter(spark, filter_bytes):
    result_df = find_exact_duplicates(
        make_documents_from_texts(spark, TEXTS, partitions=12), filter_bytes
    )
    assert collect_by_doc_id(
        result_df, "keep_id", "group_size", "kept", "text_sha256"
    ) == expected_groups(TEXTS)


def test_deduplication_keeps_expected_rows_and_preserves_schema(spark):
    docs_df = make_documents_from_texts(spark, TEXTS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_by_doc_id(deduplicated_df, "text") == [
        text for text, row in zip(TEXTS, expected_groups(TEXTS)) if row[2]
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = make_documents_df(spark, [(5, "x"), (5, "x"), (None, "x"), (None, "y")])
    groups = collect_by_doc_id(
        find_exact_duplicates(docs_df), "keep_id", "group_size", "kept"
    )
    assert groups == [(5, 3, True), (5, 3, False), (None, 1, True)]
    assert collect_by_doc_id(drop_exact_duplicates(docs_df), "text") == ["x", "y"]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(make_documents_df(spark, [])).collect()
        == drop_exact_duplicates(make_documents_df(spark, [])).collect()
        == []
    )


def test_merged_filters_flag_all_duplicates_with_few_false_positives():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    first = RepeatFilter(len(hashes), 2**20)
    second = RepeatFilter(len(hashes), 2**20)
    first.add(np.append(hashes[:10_000], hashes[:50]))
    first.add(hashes[50:100])
    second.add(np.append(hashes[10_000:], hashes[100:150]))
    is_candidate = first.merge(second).suspects().contains(hashes)
    assert is_candidate[:150].all() and is_candidate[150:].mean() < 0.01
