"""From raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the data directory containing `labels` and
`benchmark`. All stages except the last preserve the input schema. Null text is treated as empty; see the
operators in `billdock.llm` for how other edge cases are handled.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billdock.llm.byte_pairs import BytePairCodec, encode_documents
from billdock.llm.corpus import read_corpus_table, tokenizer_file
from billdock.llm.decontamination import drop_contaminated
from billdock.llm.exact_duplicates import drop_exact_duplicates
from billdock.llm.near_duplicates import drop_near_duplicates
from billdock.llm.quality import drop_low_quality, train_quality
from billdock.llm.queries import BYTE_RANKS
from billdock.session import build_session
from billdock.sources.scratch import materialize_scoped


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, using `source` as the host and `lang` as the path."""
    model = train_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, F.col("source"), F.col("lang"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (five-word shingles, similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and the SHA-256 digest of the decoded text."""
    encoded = encode_documents(
        docs, BytePairCodec.from_file(tokenizer_file(BYTE_RANKS)), round_trip=True
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet. Only the final output is retained."""

    def run_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir)
        for _, stage in STAGES:
            docs = materialize_scoped(spark, partial(stage, spark, docs, sf_dir))
        return docs

    return materialize_scoped(spark, run_stages)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
