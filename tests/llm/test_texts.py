import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from billdock.llm import suffix_sort
from billdock.llm.arrays import pack, unpack
from billdock.llm.segments import Segments
from billdock.llm.tasks import text_blocks
from billdock.llm.texts import NOT_SPACE, Texts

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.text("ab \n\0é", max_size=40)))
def test_words_and_hashes_match_regex_tokenization(texts):
    words, bounds = Texts.of(pa.array(texts, pa.string())).words(NOT_SPACE)
    expected = [re.findall(rb"\S+", text.encode()) for text in texts]
    word_list = words.to_list()
    assert [word_list[start:end] for start, end in zip(bounds, bounds[1:])] == expected
    assert words.to_arrow().to_pylist() == word_list
    assert (
        len(set(word_list))
        == len(set(words.hashes()))
        == len(set(zip(word_list, words.hashes())))
    )


@hypothesis_settings
@given(st.lists(st.sampled_from([0, 1, 2**20]), max_size=200), st.integers(1, 250))
def test_suffixes_are_sorted_to_requested_depth(symbols, depth):
    order = suffix_sort.suffix_array(np.array(symbols, np.int64), depth).tolist()
    assert sorted(order) == list(range(len(symbols)))
    assert [symbols[start : start + depth] for start in order] == sorted(
        symbols[start : start + depth] for start in order
    )


def test_refining_in_small_batches_produces_full_suffix_array(monkeypatch):
    monkeypatch.setattr(suffix_sort, "BATCH_SUFFIXES", 5)
    text = b"abaababaabaab" * 40 + b"a" * 99
    order = suffix_sort.suffix_array(np.frombuffer(text, np.uint8), len(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


@hypothesis_settings
@given(st.lists(st.text("ab", max_size=90), max_size=6), st.integers(8, 30))
def test_every_window_is_in_one_segment_and_equal_windows_share_their_anchor(
    texts, window
):
    block = Texts.of(pa.array(texts * 2, pa.string()))
    segments = Segments.of(block, window)
    windows = segments.single_windows()
    expected = [
        offset
        for start, end in zip(block.bounds, block.bounds[1:])
        for offset in range(start, end - window + 1)
    ]
    assert windows.starts.tolist() == expected
    contents = windows.contents().to_list()
    anchors = np.repeat(segments.anchor_keys(), segments.n_windows)
    assert len(set(zip(contents, anchors))) == len(set(contents))


def test_pack_round_trip_preserves_values_and_dtypes():
    arrays = [np.arange(5, dtype=np.uint16), np.zeros(0), np.array([-1, 2**62])]
    assert [(array.dtype, array.tolist()) for array in unpack(pack(*arrays))] == [
        (a.dtype, a.tolist()) for a in arrays
    ]


def test_blocks_are_bounded_without_splitting_texts():
    batch = pa.record_batch(
        {"text": [b"aa", b"bb", b"c" * 9, b"", b"", b"", b"", b"d"]}
    )
    assert [len(block) for block in text_blocks([batch], max_bytes=4, max_rows=3)] == [
        2,
        1,
        3,
        2,
    ]
