"""Helpers for reading documents, sampling examples, and filtering out documents rejected by an operator."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billdock.operators.joins import sized_side
from billdock.sources.scratch import materialize

# Size of a two-integer row in a join's hash table.
KEY_ROW_BYTES = 48


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_key() -> Column:
    """Hash the text to distinguish documents with a duplicate or null `doc_id`."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def text_bytes(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the task input columns: `doc_id`, `text` as non-null UTF-8 bytes, and any `extra_cols`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().cast("binary").alias("text"),
        *extra_cols,
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize a join input of a few integer columns, and broadcast it only if its row count is small enough."""
    keys = materialize(keys)
    return sized_side(keys, KEY_ROW_BYTES * keys.count())


def sample_examples(
    docs: DataFrame, labelled: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` rows of `labelled` by `doc_id` hash and join them to their `text_bytes`."""
    uniform_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Without this pre-filter, every task would send `max_examples` rows to the task that applies the global limit.
    candidates = labelled.filter(
        uniform_hash * labelled.count() <= 2 * max_examples + 100
    )
    sampled = (
        candidates.orderBy(uniform_hash, *labelled.columns)
        .limit(max_examples)
        .distinct()
    )
    return text_bytes(docs).join(broadcast_if_small(sampled), "doc_id")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` against `rejected` on `doc_id` and `text_key`, leaving the remaining rows unchanged."""
    rejected_keys = broadcast_if_small(
        rejected.select(
            F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")
        )
    )
    keyed_docs = docs.select("doc_id", text_key(), F.struct("*").alias("row"))
    join_condition = F.col("doc_id").eqNullSafe(F.col("gone_id")) & (
        F.col("text_key") == F.col("gone_key")
    )
    return keyed_docs.join(rejected_keys, join_condition, "left_anti").select("row.*")
