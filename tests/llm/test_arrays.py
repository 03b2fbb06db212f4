"""Test the array operations against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.arrays import covered, compress_columns, decompress_columns
from cupel.llm.texts import TextBatch, WordSpans, iter_chunk_slices
from tests.llm.corpus import split_words

no_deadline = settings(deadline=None, database=None)
texts = st.lists(st.none() | st.text("ab \n\x00é", max_size=40), max_size=6)


@no_deadline
@given(st.lists(st.tuples(st.integers(-5, 30), st.integers(1, 8))))
def test_covered_marks_the_union_of_spans(spans):
    starts, sizes = np.array(spans, np.int64).reshape(-1, 2).T
    expected = [
        any(start <= position < start + size for start, size in spans)
        for position in range(25)
    ]
    assert covered(starts, starts + sizes, 25).tolist() == expected


@no_deadline
@given(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2)))
def test_column_compression_is_lossless(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert np.array_equal(decompress_columns(compress_columns(columns)), columns)


@no_deadline
@given(texts)
def test_word_hashes_are_equal_iff_words_are_equal(column):
    words = WordSpans(TextBatch(pa.array(column, pa.string())))
    expected = [word for text in column for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in column]
    assert (
        len(set(zip(expected, words.hashes, strict=True)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@no_deadline
@given(texts)
def test_chunk_slices_cover_each_text_exactly_once(column):
    assert [
        text
        for chunk in iter_chunk_slices(pa.array(column, pa.string()), 30)
        for text in column[chunk]
    ] == column
