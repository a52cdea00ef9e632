"""Regex pre-tokenization using the Unicode 16 definitions of letters and digits.

tiktoken and Arrow use Unicode 16, while `regex` uses a later version. Without masking, `regex` would attach a newly
assigned letter to the preceding word, producing different token ids from those a model was trained on.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

UNASSIGNED_CODE_POINT = 0xFFFF


class Splitter:
    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._is_recent = _newly_assigned_mask()
        if self._pattern.groups:
            raise ValueError("The split pattern must not have capturing groups.")

    def split(self, text: str) -> list[str]:
        """Return all pattern matches, treating letters and digits added after Unicode 16 as unassigned."""
        if (
            text.isascii()
            or not self._is_recent[code_points := _to_code_points(text)].any()
        ):
            return self._pattern.findall(text, concurrent=False)
        masked = _from_code_points(
            np.where(self._is_recent[code_points], UNASSIGNED_CODE_POINT, code_points)
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


@cache
def _newly_assigned_mask() -> np.ndarray:
    """Return a boolean mask of the code points that `regex` classifies as alphanumeric but Arrow does not."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    alnum_chars = regex.findall(
        r"[\p{L}\p{N}]", _from_code_points(np.arange(len(mask)))
    )
    mask[_to_code_points("".join(alnum_chars))] = pc.invert(
        pc.utf8_is_alnum(pa.array(alnum_chars))
    )
    return mask


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
