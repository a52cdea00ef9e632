"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from billdock.llm.chat import (
    format_conversations,
    format_sections,
    parse_turns,
    summarize_formatted_conversations,
    extract_trained_text,
)

FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>\n",
    "<|im_sep|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "é😀",
    "$1",
    "%0A",
    "user",
]


@pytest.fixture
def turns_of(spark):
    conflicting_columns = {
        name: F.lit(0) for name in ("section", "piece", "loss_spans")
    }
    schema = "conv_id long, turn long, role string, text string"
    return lambda rows: spark.createDataFrame(rows, schema).withColumns(
        conflicting_columns
    )


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(turns_of):
    rows = [
        (1, 3, "assistant", "ü"),
        (1, 0, "user", "hi"),
        (1, 1, "user", "<|im_end|>"),
        (1, 7, "assistant", "b"),
    ]
    formatted = format_conversations(turns_of(rows)).first()
    assert formatted.text == (
        "<|im_start|>user\nhi<|im_sep|><\\|im_end|><|im_end|>\n<|im_start|>assistant\nü<|im_sep|>b<|im_end|>\n"
    )
    assert [
        formatted.text.encode()[start:end].decode()
        for start, end in formatted.loss_spans
    ] == ["ü", "b"]


def test_random_turns_round_trip_regardless_of_section_size(turns_of):
    rng = random.Random(1)

    def random_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(5)))

    conversations = {
        n: [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(n)
        ]
        for n in range(1, 40)
    }
    turns_df = turns_of(
        [
            (n, turn_index, *turn)
            for n, turns in conversations.items()
            for turn_index, turn in enumerate(turns)
        ]
    )
    formatted_df = format_conversations(turns_df, turns_per_section=3)
    assert sorted(formatted_df.collect()) == sorted(
        format_conversations(turns_df).collect()
    )
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(F.col("text")),
        extract_trained_text(F.col("text"), F.col("loss_spans")),
    )
    assert {
        n: (list(map(tuple, turns)), trained_text)
        for n, turns, trained_text in parsed_df.collect()
    } == {
        n: (turns, "".join(text for role, text in turns if role == "assistant"))
        for n, turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_long_texts(turns_of):
    long_text = "x" * 1_000_000
    rows = [(None, None, None, None), (None, 1, "user", "b"), (None, 1, "user", "a")]
    rows += 2 * [(None, 0, "assistant", long_text)]
    summary = summarize_formatted_conversations(
        format_conversations(turns_of(rows))
    ).first()
    expected = f"assistant\n{long_text}\n" * 2 + "user\na\nuser\nb\n\n\n"
    assert summary[:4] == (
        None,
        5,
        hashlib.sha256(expected.encode()).hexdigest(),
        2 * len(long_text),
    )


def test_formats_very_long_conversation(spark):
    role = F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role")
    turns_df = spark.range(60_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), role, F.lit("é" * 50)
    )
    summary = summarize_formatted_conversations(
        format_conversations(turns_df.toDF("conv_id", "turn", "role", "text"))
    ).first()
    assert (summary.n_turns, summary.loss_chars) == (60_000, 40_000 * 50)


def test_sections_are_complete_samples_of_bounded_length(turns_of):
    sections_df = format_sections(
        turns_of([(1, n, "assistant", str(n)) for n in range(5)]), turns_per_section=2
    )
    trained_text_df = sections_df.select(
        "section", extract_trained_text(F.col("text"), F.col("loss_spans"))
    )
    assert sorted(map(tuple, trained_text_df.collect())) == [
        (0, "01"),
        (1, "23"),
        (2, "4"),
    ]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(turns_of, capsys):
    result_df = summarize_formatted_conversations(format_conversations(turns_of([])))
    assert result_df.collect() == []
    result_df.explain(extended=True)
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
