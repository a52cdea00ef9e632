"""Parse fixed-width text into fields.

Spark locates a character by scanning UTF-8 from the start, so a plain `substring` per field rescans the
record for every field, which dominates parsing cost. Two optimizations avoid this. ASCII-only records
are sliced by byte offset, with no scan. Other records are sliced from a progressively shorter suffix,
which Spark computes once for all nearby fields, so each record is scanned about once.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.operators.columns import with_column_no_pushdown

# Maximum offset of a field within the current suffix before a shorter suffix is taken.
_STRIDE = 128
# Each batch of fields becomes one generated method, and the JVM does not JIT-compile methods above 8,000 bytes.
_FIELDS_PER_STEP = 37


class Span(NamedTuple):
    """A range of `length` characters beginning at the 1-based position `start`."""

    start: int
    length: int

    def inside_text(self) -> "Span":
        """Return the span clipped to exclude positions before 1."""
        start = max(self.start, 1)
        return Span(start, max(self.start + self.length - start, 0))


def with_slices(df: DataFrame, text_col: str, spans: Mapping[str, Span]) -> DataFrame:
    """Add a space-trimmed column for each span of `text_col`. Out-of-range positions are ignored."""
    sliced = df.selectExpr("*", f"cast(coalesce(`{text_col}`, '') AS binary) AS _bytes")
    # Decoding as Latin-1 expands every byte above 127 to two bytes, so only ASCII keeps its byte length.
    is_ascii = (
        f"octet_length(decode(_bytes, 'ISO-8859-1')) = octet_length(`{text_col}`)"
    )

    # The suffix is null for ASCII records, so their fields fall back to byte slicing.
    suffix = f"if({is_ascii}, NULL, `{text_col}`)"
    suffix_start = 1
    sorted_fields = sorted(spans, key=spans.get)
    for batch_start in range(0, len(sorted_fields), _FIELDS_PER_STEP):
        sliced, suffix = (
            with_column_no_pushdown(sliced, f"_rest_{batch_start}", F.expr(suffix)),
            f"_rest_{batch_start}",
        )
        slices = []
        for name in sorted_fields[batch_start : batch_start + _FIELDS_PER_STEP]:
            start, length = spans[name].inside_text()
            if start - suffix_start > _STRIDE:
                suffix = f"substring({suffix}, {start - suffix_start + 1})"
                suffix_start = start
            char_slice = f"substring({suffix}, {start - suffix_start + 1}, {length})"
            byte_slice = f"cast(substring(_bytes, {start}, {length}) AS string)"
            slices.append(f"trim(coalesce({char_slice}, {byte_slice})) AS `{name}`")
        sliced = sliced.selectExpr("*", *slices)
    return sliced.drop(
        "_bytes", *(name for name in sliced.columns if name.startswith("_rest_"))
    )
