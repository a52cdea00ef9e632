import base64
import random
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from billdock.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from billdock.llm.corpus import tokenizer_file
from billdock.llm.queries import BYTE_RANKS, PIECE_MODEL
from billdock.llm.rank_queue import RankQueue
from billdock.llm.texts import Slices
from billdock.llm.token_counts import count_tokens, build_token_count_table
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_documents_from_texts,
)

FRAGMENTS = [
    *" \t\n\r\x1c\u0085 　▁'.,!-=_09aAéßЖ中😀́�",
    "  ",
    "'s",
    "'ll",
    "the",
    " of",
    "ing",
    "ation",
]


def generate_varied_texts() -> list[str | None]:
    rng = random.Random(7)
    assigned_chars = [
        chr(n)
        for n in range(0x32000)
        if unicodedata.category(chr(n)) not in ("Cn", "Cs")
    ]
    fragment_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(400)
    ]
    unicode_texts = [
        "".join(
            f"{character}{rng.choice(FRAGMENTS)}"
            for character in rng.sample(assigned_chars, 5000)
        )
    ]
    return (
        EDGE_CASE_TEXTS
        + fragment_texts
        + unicode_texts
        + ["".join(rng.choices("etaoinshr", k=200_000))]
    )


def reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def read_ranks(name: str) -> dict[bytes, int]:
    lines = (
        line.split() for line in Path(tokenizer_file(name)).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.mark.parametrize("name", [BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    texts = generate_varied_texts()
    codec = BytePairCodec.from_file(tokenizer_file(name))
    encoded_df = encode_documents(make_documents_from_texts(spark, texts), codec)
    encoding = reference_encoding(read_ranks(name))
    assert collect_by_doc_id(encoded_df, "ids") == [
        encoding.encode_ordinary(text or "") for text in texts
    ]
    assert collect_by_doc_id(decode_documents(encoded_df, codec), "decoded") == [
        (text or "").encode() for text in texts
    ]


def test_pre_tokenization_matches_tiktoken_for_every_code_point():
    characters = [chr(n) for n in range(0x110000) if not 0xD800 <= n < 0xE000]
    # "'s" is one pre-token after a letter or digit, and two after most other characters.
    texts = [
        "'s".join(characters[start : start + 1000]) + "'s"
        for start in range(0, len(characters), 1000)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([value]) for value in range(256)), b"'s"])
    }
    id_pairs = zip(
        BytePairCodec(ranks).encode(texts),
        reference_encoding(ranks).encode_ordinary_batch(texts),
    )
    assert [
        n
        for n, (actual, expected) in enumerate(id_pairs)
        if not np.array_equal(actual.values, expected)
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_when_ranks_are_not_in_merge_order(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randrange(2, 7))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([value]) for value in range(256)), *tokens]
        )
    }
    texts = ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(50)]
    assert BytePairCodec(ranks).encode(texts).to_pylist() == reference_encoding(
        ranks
    ).encode_ordinary_batch(texts)


def test_codec_handles_empty_and_null_input_and_rejects_unknown_ids():
    codec = BytePairCodec({bytes([value]): value for value in range(256)})
    assert codec.decode(codec.encode(["", ""])).to_pylist() == [b"", b""]
    assert codec.decode(pa.array([None, [104, 105], []])).to_pylist() == [
        b"",
        b"hi",
        b"",
    ]
    with pytest.raises(IndexError):
        codec.decode(pa.array([[256]]))


def test_queue_pops_entire_buckets_in_rank_order():
    queue = RankQueue(300_000)
    ranks = [299_999, 0, 64, 4096, 63, 64]
    for position, rank in enumerate(ranks):
        queue.push(rank, np.array([position]))
    popped = [
        (rank, positions.tolist())
        for rank, positions in (queue.pop() for _ in set(ranks))
    ]
    assert (
        popped == [(0, [1]), (63, [4]), (64, [2, 5]), (4096, [3]), (299_999, [0])]
        and not queue
    )


@pytest.mark.parametrize("entries", [0, 50, 100_000])
def test_token_counts_match_sentencepiece_regardless_of_lookup_table_size(
    spark, entries
):
    texts = generate_varied_texts()
    model_path = tokenizer_file(PIECE_MODEL)
    docs_df = make_documents_from_texts(spark, texts)
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = [
        (len((text or "").encode()), len(processor.encode(text or "")))
        for text in texts
    ]
    assert (
        collect_by_doc_id(
            count_tokens(
                docs_df, build_token_count_table(docs_df, model_path, entries)
            ),
            "n_bytes",
            "n_tokens",
        )
        == expected
    )


def test_lookup_table_contains_most_frequent_pre_tokens_across_partitions(spark):
    table = build_token_count_table(
        make_documents_from_texts(spark, ["the cat the", "the dog the", "the the"]),
        tokenizer_file(PIECE_MODEL),
        1,
    )
    assert table.n_tokens(
        Slices(b" the cat", np.array([0, 4]), np.array([4, 8]))
    ).tolist() == [1, 0]


@pytest.mark.parametrize("rows", [[], [(1, "the"), (1, "the"), (None, "the")]])
def test_returns_one_result_per_row_regardless_of_id(spark, rows):
    docs_df = make_documents_df(spark, rows)
    codec = BytePairCodec.from_file(tokenizer_file(BYTE_RANKS))
    assert collect_by_doc_id(
        count_tokens(
            docs_df, build_token_count_table(docs_df, tokenizer_file(PIECE_MODEL))
        ),
        "n_tokens",
    ) == [1] * len(rows)
    assert collect_by_doc_id(
        encode_documents(docs_df, codec, round_trip=True), "decoded"
    ) == [b"the"] * len(rows)
