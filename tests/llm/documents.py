"""Synthetic documents and helpers for the tests."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One  TWO",
    "İSTANBUL ß Ǆ É é x\u0085y",
    "漢字 😀👨‍👩‍👧 é \x00\x1c\x7f",
    "it's I'LL <|endoftext|> <s> </s> <unk> <0x0A> ▁ ▁▁x",
    "  leading and trailing   \n\n ",
    "a" * 5000,
    "ab " * 2000,
    " " * 300,
    "1234567890" * 30,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row digest rank count block node group score margin host path kept text_key gone_id held_out
    toxic quality n_tokens n_words ids size shingles a.b""".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def random_words(rng: random.Random, n: int, vocab_size: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n)]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of `(doc_id, text)` rows, with extra columns to test for name collisions."""
    table = pa.table({"doc_id": pa.array([row[0] for row in rows], pa.int64())})
    table = table.append_column("text", pa.array([row[1] for row in rows], pa.string()))
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        spark.createDataFrame(table).repartition(partitions).select("*", *extra_columns)
    )


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None], partitions: int = 3
) -> DataFrame:
    return make_documents_df(spark, list(enumerate(texts)), partitions)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the given columns ordered by `doc_id`, as scalars for one column or tuples for several."""
    rows = sorted(
        df.select("doc_id", *columns).collect(),
        key=lambda row: (row[0] is None, row[0] or 0, repr(row)),
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
