"""Tests for the array helpers shared by tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm.blocks import Words, merge_spans, iter_text_blocks, rebatch_by_key

fast_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@fast_settings
@given(st.lists(st.text("ab\0é \t\n\x0b\x1c", max_size=40), min_size=1))
def test_splits_on_ascii_whitespace_and_hashes_full_words(texts):
    encoded = [text.encode() for text in texts]
    words = Words(encoded)
    expected = [word for text in encoded for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in encoded]
    assert (
        len(set(zip(expected, words.hashes().tolist())))
        == len(set(expected))
        == len(set(words.hashes().tolist()))
    )


@fast_settings
@given(st.lists(st.none() | st.text(max_size=200)))
def test_blocks_contain_each_text_exactly_once(texts):
    blocks = list(iter_text_blocks(pa.array(texts, pa.string()), 300))
    assert [text for _, block in blocks for text in block] == [
        (text or "").encode() for text in texts
    ]
    assert all(len(texts[row_slice]) == len(block) for row_slice, block in blocks)


@fast_settings
@given(st.lists(st.integers(0, 9)).map(sorted), st.integers(1, 5), st.integers(1, 5))
def test_rebatch_preserves_rows_without_splitting_keys(keys, input_size, target_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(input_size)
    groups = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_size)
    ]
    assert [key for group in groups for key in group] == keys
    assert all(groups) and sum(len(set(group)) for group in groups) == len(set(keys))


def test_merges_overlapping_nested_and_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5, 12]), np.array([11, 5, 2, 7, 13]))
    assert list(zip(starts, ends)) == [(0, 7), (9, 11), (12, 13)]
