"""String cleaning. "Space" always means U+0020; tabs and other whitespace are treated as data."""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = chr(0xFEFF)


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or all spaces. The result is never null."""
    return F.coalesce(F.rtrim(text) == "", F.lit(True))


def match_key(text: Column | str) -> Column:
    """Build a comparison key that ignores case and trailing spaces, as the claim system does."""
    return F.upper(F.rtrim(text))


def loose_key(text: Column | str) -> Column:
    """Trim and uppercase a string, returning null if the result is empty."""
    return null_if(F.upper(F.trim(text)), "")


def words_key(text: Column | str) -> Column:
    """Normalize to uppercase, unaccented words separated by single spaces, or null if there are no words."""
    latin_letters = "".join(map(chr, range(0xC0, 0x180)))
    base_letters = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in latin_letters
    )
    normalized = F.translate(F.upper(text), latin_letters, base_letters)
    return null_if(F.trim(F.regexp_replace(normalized, r"[^\p{L}\p{N}]+", " ")), "")


def null_if(text: Column | str, placeholder: str) -> Column:
    return F.nullif(text, F.lit(placeholder))


def without_hyphens(text: Column | str) -> Column:
    return F.replace(text, F.lit("-"))


def cut(text: Column | str, width: int) -> Column:
    """Truncate a string to fit a target column of `width` characters."""
    return F.substring(text, 1, width)


def concat_with_space(first: Column | str, second: Column | str) -> Column:
    """Concatenate two strings with a space between them, even if either is empty."""
    return F.concat(first, F.lit(" "), second)


def single_line(text: Column | str) -> Column:
    """Replace line breaks and BOMs with spaces to preserve field positions in line-delimited files."""
    line = F.coalesce(text, F.lit(""))
    # `contains` is far cheaper than `translate`, and few records need cleaning.
    needs_cleaning = (
        line.contains("\r") | line.contains("\n") | line.contains(BYTE_ORDER_MARK)
    )
    return F.when(
        needs_cleaning, F.translate(line, "\r\n" + BYTE_ORDER_MARK, "   ")
    ).otherwise(line)


def is_unused_slot(code: Column) -> Column:
    """Check whether a reason code slot is unused. The sender zero-fills unused slots."""
    return code.startswith("00")


def join_code_slots(slots: Sequence[Column]) -> Column:
    """Concatenate the used slots. Each one other than `slots[0]` is prefixed with a comma, even if empty."""
    entries = [slots[0], *(F.concat(F.lit(","), slot) for slot in slots[1:])]
    return F.concat_ws(
        "",
        *(F.when(~is_unused_slot(slot), entry) for slot, entry in zip(slots, entries))
    )


def names_where(conditions: dict[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose condition is true, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )
