"""Run each operator with production settings on a data directory's `documents`, `labels` and `benchmark` tables."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billdock.llm.byte_pairs import BytePairCodec, encode_documents
from billdock.llm.corpus import read_corpus_table, tokenizer_file
from billdock.llm.decontamination import detect_contamination
from billdock.llm.exact_duplicates import find_exact_duplicates
from billdock.llm.language_model import score_documents
from billdock.llm.near_duplicates import Similarity, find_near_duplicates
from billdock.llm.quality import score_quality, train_quality
from billdock.llm.repeated_spans import remove_repeated_spans
from billdock.llm.token_counts import count_tokens, build_token_count_table
from billdock.llm.toxicity import score_toxicity, train_toxicity

TOXIC_SCORE = 0.7
CONTEXT_TOKENS = 4096
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=3, threshold=Fraction(85, 100))
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity.

    One third of the documents are held out. Labels for the rest provide the toxic examples and the class prior.
    """
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(1, 3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out & F.col("toxic").isin(0, 1)
    )
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = train_toxicity(
        docs.filter(~is_held_out), labels.filter(F.col("toxic") == 1), prior
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the context window."""
    docs = read_corpus_table(spark, data_dir)
    counts = count_tokens(
        docs, build_token_count_table(docs, tokenizer_file(PIECE_MODEL, tokenizer_dir))
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap with benchmark items, and the number of items matched."""
    contamination = detect_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum `doc_id` in its connected component of near duplicates."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    ).drop("text_key")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on 6/7 of the corpus."""
    return score_documents(read_corpus_table(spark, data_dir), _in_fold(2, 7))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good, using `source` as the host and `lang` as the path.

    Labels for one third of the documents are held out to evaluate accuracy.
    """
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(1, 3)
    model = train_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs, model, F.col("source"), F.col("lang")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "kept",
        "text_score",
        "host_score",
        "path_score",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, returning SHA-256 digests of the token ids and the decoded text."""
    codec = BytePairCodec.from_file(tokenizer_file(BYTE_RANKS, tokenizer_dir))
    return encode_documents(
        read_corpus_table(spark, data_dir), codec, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a digest of its remaining text."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Folds are deterministic, and null ids belong to none."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
