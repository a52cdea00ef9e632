"""Format conversations as training text with a loss mask, using only built-in Spark expressions.

    <|im_start|>user
    first turn<|im_sep|>second turn of the same speaker<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Consecutive turns with the same role are merged into one message. In roles and texts, `<|` is escaped by inserting
a backslash between the two characters, even if backslashes already separate them. This prevents marker injection,
leaves other backslashes unchanged, and lets `parse_turns` recover the input exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.llm.corpus import broadcast_if_small, text_or_empty

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_SECTION = 256

_SPANS = "array<struct<start: bigint, end: bigint>>"


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_section: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Aggregate `(conv_id, turn, role, text)` rows into `(conv_id, text, loss_spans)`.

    `loss_spans` holds the UTF-8 byte range of each turn in `trained_roles`, excluding the markers. Turns are
    ordered by `turn`, nulls last, then by role and text. Duplicate rows are kept as separate turns. A null role
    or text is treated as empty, and rows with a null `conv_id` form one conversation.

    Long conversations are split into sections by turn number, which are sorted and merged in parallel and then
    combined. Use `format_sections` if a conversation's text is too large for a single row.
    """
    rows = _assign_sections(turns, turns_per_section)
    length_flags = rows.groupBy(F.col("conv_id").alias("long_id")).agg(
        (F.min("section") < F.max("section")).alias("long")
    )
    long_ids = broadcast_if_small(length_flags.filter("long"))
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    short_convs, long_convs = (
        _aggregate_sections(rows.join(long_ids, join_condition, how), trained_roles)
        for how in ("left_anti", "left_semi")
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("section", "piece")))[
        "piece"
    ]
    return _finalize_fragments(
        short_convs.drop("section").union(
            long_convs.groupBy("conv_id").agg(_merge_fragments(sorted_fragments))
        )
    )


def format_sections(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_section: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Like `format_conversations`, but return one complete sample per `section` of consecutive turn numbers."""
    return _finalize_fragments(
        _aggregate_sections(_assign_sections(turns, turns_per_section), trained_roles)
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation back into its `(role, text)` turns."""

    def parse_message(role_and_body: Column) -> Column:
        role = _unescape_role(role_and_body[0]).alias("role")
        parts = _split(role_and_body[1], SEPARATOR)
        return F.transform(
            parts, lambda part: F.struct(role, unescape_text(part).alias("text"))
        )

    messages = F.filter(_split(text, END), lambda message: message != "")
    role_body_pairs = F.transform(
        messages,
        lambda message: F.split(F.substr(message, F.lit(len(START) + 1)), "\n", 2),
    )
    return F.flatten(F.transform(role_body_pairs, parse_message))


def extract_trained_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by `loss_spans`, unescaped and concatenated without separators."""

    def concat_spans(utf8: Column) -> Column:
        parts = F.transform(
            loss_spans,
            lambda span: F.substr(utf8, span["start"] + 1, span["end"] - span["start"]),
        )
        return F.array_join(
            F.transform(parts, lambda part: unescape_text(part.cast("string"))), ""
        )

    # Bind the text to a lambda argument so it is cast once instead of once per span.
    return F.transform(F.array(text.cast("binary")), concat_spans)[0]


def summarize_formatted_conversations(formatted: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each formatted conversation's turns and trained text."""
    parsed = formatted.select(
        "conv_id",
        parse_turns(F.col("text")).alias("turns"),
        extract_trained_text(F.col("text"), F.col("loss_spans")).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def _header(role: Column) -> Column:
    """Build a message header. A newline terminates the role, so embedded newlines are percent-encoded."""
    encoded_role = F.replace(
        F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")
    )
    return F.concat(F.lit(START), escape_text(encoded_role), F.lit("\n"))


def _unescape_role(role: Column) -> Column:
    return F.replace(
        F.replace(unescape_text(role), F.lit("%0A"), F.lit("\n")),
        F.lit("%25"),
        F.lit("%"),
    )


def _split(text: Column, marker: str) -> Column:
    return F.split(text, rf"\Q{marker}\E")


def _build_fragment(
    first_role: Column, last_role: Column, body: Column, spans: Column
) -> Column:
    """Build a fragment of consecutive turns, omitting the outer header and end marker, which depend on its neighbours."""
    return F.struct(
        first_role.alias("first_role"),
        last_role.alias("last_role"),
        body.alias("body"),
        spans.alias("spans"),
    )


def _assign_sections(turns: DataFrame, turns_per_section: int) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    return turns.select(
        "conv_id",
        F.floor(turn / turns_per_section).alias("section"),
        F.struct(
            turn.alias("turn"), role.alias("role"), text_or_empty().alias("text")
        ).alias("turn"),
    )


def _aggregate_sections(rows: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    def to_fragment(turn: Column) -> Column:
        body = escape_text(turn["text"])
        body_spans = F.array(F.struct(F.lit(0), F.octet_length(body))).cast(_SPANS)
        return _build_fragment(
            turn["role"],
            turn["role"],
            body,
            F.filter(body_spans, lambda _: turn["role"].isin(*trained_roles)),
        )

    sorted_fragments = F.transform(F.sort_array(F.collect_list("turn")), to_fragment)
    return rows.groupBy("conv_id", "section").agg(
        _merge_fragments(sorted_fragments).alias("piece")
    )


def _merge_fragments(fragments: Column) -> Column:
    """Merge sorted fragments into one, starting a new message only where the role changes."""

    def append_fragment(acc: Column, fragment: Column) -> Column:
        delimiter = (
            F.when(acc["role"].isNull(), "")
            .when(acc["role"] == fragment["first_role"], SEPARATOR)
            .otherwise(F.concat(F.lit(END), _header(fragment["first_role"])))
        )
        offset = acc["size"] + F.octet_length(delimiter)
        return F.struct(
            F.coalesce(acc["first_role"], fragment["first_role"]).alias("first_role"),
            fragment["last_role"].alias("role"),
            (offset + F.octet_length(fragment["body"])).alias("size"),
            F.concat(acc["parts"], F.array(delimiter, fragment["body"])).alias("parts"),
            F.concat(
                acc["spans"], F.array(_shift_spans(fragment["spans"], offset))
            ).alias("spans"),
        )

    def finish(acc: Column) -> Column:
        return _build_fragment(
            acc["first_role"],
            acc["role"],
            F.array_join(acc["parts"], ""),
            F.flatten(acc["spans"]),
        )

    acc_schema = f"struct<first_role: string, role: string, size: bigint, parts: array<string>, spans: array<{_SPANS}>>"
    initial_value = F.struct(
        F.lit(None), F.lit(None), F.lit(0), F.array(), F.array()
    ).cast(acc_schema)
    return F.aggregate(fragments, initial_value, append_fragment, finish)


def _shift_spans(spans: Column, offset: Column) -> Column:
    return F.transform(
        spans,
        lambda span: F.struct(
            (span["start"] + offset).alias("start"), (span["end"] + offset).alias("end")
        ),
    )


def _finalize_fragments(fragments: DataFrame) -> DataFrame:
    header = _header(F.col("piece.first_role"))
    text = F.concat(header, "piece.body", F.lit(END))
    loss_spans = _shift_spans(F.col("piece.spans"), F.octet_length(header))
    return fragments.withColumns({"text": text, "loss_spans": loss_spans}).drop("piece")
