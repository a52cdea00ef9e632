import random
import re

import pytest

from billdock.llm.repeated_spans import remove_repeated_spans
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_documents_from_texts,
)


def brute_force_remove_spans(texts, width):
    seen = set()
    for text in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if text[start : start + width] in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(text[start : start + width])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield len(text), [
            run.span() for run in re.finditer(b"\1+", removal_mask)
        ], kept_bytes


def generate_texts_with_repeats() -> list[str | None]:
    """Mix random text with excerpts of shared passages to produce repeated spans of varying length and context."""
    rng = random.Random(6)

    def random_text(n):
        return "".join(rng.choices("abcé ", k=n))

    def random_fragment():
        passage = rng.choice(passages)
        start = rng.randrange(200)
        return (
            passage[start : start + rng.randrange(150)]
            if rng.random() < 0.6
            else random_text(rng.randrange(40))
        )

    passages = [random_text(300) for _ in range(12)]
    texts = [
        "".join(random_fragment() for _ in range(rng.randrange(8))) for _ in range(200)
    ]
    texts += texts[:20] + EDGE_CASE_TEXTS * 2 + [random_text(70_000) * 2 + passages[0]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "passes", "crowd"), [(100, 1, 4096), (100, 2, 3), (19, 1, 8)]
)
def test_removal_matches_brute_force_even_with_skewed_anchors(
    spark, width, passes, crowd
):
    texts = generate_texts_with_repeats()
    result_df = remove_repeated_spans(
        make_documents_from_texts(spark, texts, partitions=5), width, passes, crowd
    )
    assert collect_by_doc_id(result_df, "n_bytes", "removed", "kept") == list(
        brute_force_remove_spans(texts, width)
    )


def test_keeps_text_of_one_duplicate_row_and_orders_null_ids_last(spark):
    text = "".join(map(chr, range(20, 120)))
    result_df = remove_repeated_spans(
        make_documents_df(spark, [(None, text), (7, text), (7, text), (8, text[:99])])
    )
    first, second, *rest = collect_by_doc_id(result_df, "kept")
    assert sorted([first, second]) == [b"", text.encode()] and rest == [
        text[:99].encode(),
        b"",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []
