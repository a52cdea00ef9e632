import hashlib

import duckdb
import pytest

import corpus_pipeline
from billdock import specification
from billdock.llm import queries
from billdock.llm.byte_pairs import BytePairCodec, decode_documents
from billdock.llm.corpus import read_corpus_table, tokenizer_file
from tests.llm.documents import collect_by_doc_id
from tests.llm.test_repeated_spans import (
    brute_force_remove_spans as spans_by_brute_force,
)
from tests.llm.test_tokenizers import read_ranks, reference_encoding


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def sample_texts(spark, sample_dir) -> list[str]:
    return collect_by_doc_id(read_corpus_table(spark, sample_dir), "text")


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "exact_duplicate_groups", "near_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(specification.sql_for(name))
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_round_trip_digests_match_tiktoken(spark, sample_dir, sample_texts):
    expected_ids = reference_encoding(
        read_ranks(queries.BYTE_RANKS)
    ).encode_ordinary_batch(sample_texts)
    assert collect_by_doc_id(
        queries.byte_pair_round_trip(spark, sample_dir),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == [
        (
            len(token_ids),
            sha256(" ".join(map(str, token_ids)).encode()),
            sha256(text.encode()),
        )
        for token_ids, text in zip(expected_ids, sample_texts)
    ]


def test_repeated_span_digests_match_brute_force(spark, sample_dir, sample_texts):
    assert collect_by_doc_id(
        queries.repeated_span_removal(spark, sample_dir),
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == [
        (n_bytes - len(kept_bytes), len(spans), sha256(kept_bytes))
        for n_bytes, spans, kept_bytes in spans_by_brute_force(sample_texts, 100)
    ]


def test_pipeline_drops_one_injected_document_per_stage_and_encodes_the_rest(
    spark, sample_dir, tmp_path
):
    tables = {
        name: read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels", "benchmark")
    }
    high_quality_df = (
        tables["documents"]
        .join(tables["labels"], "doc_id")
        .filter("quality = 1 AND n_chars > 3000")
    )
    # Reverse the word order to get prose that is not a near-duplicate of any existing document.
    first, second, third = (
        " ".join(text.split(" ")[::-1])
        for text in dict.fromkeys(collect_by_doc_id(high_quality_df, "text")[:9:3])
    )
    benchmark_text = " ".join(row.text for row in tables["benchmark"].take(10))
    injected_texts = [
        first,
        first.replace("\n", ""),
        second,
        f"{second} Indeed.",
        f"{third} {benchmark_text}",
        "BUY!! NOW!! " * 99,
    ]
    rows = [
        (-10 + n, text, "en", "src1", len(text))
        for n, text in enumerate(injected_texts)
    ]
    tables["documents"] = tables["documents"].union(
        spark.createDataFrame(rows, tables["documents"].schema)
    )
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    decoded_df = decode_documents(
        encoded_df.filter("doc_id < 0"),
        BytePairCodec.from_file(tokenizer_file(queries.BYTE_RANKS)),
    )
    assert collect_by_doc_id(decoded_df, "decoded") == [first.encode(), second.encode()]
    assert encoded_df.count() > 0.7 * tables["documents"].count()
