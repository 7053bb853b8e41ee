"""Check vectorized tokenization against a regex split of each text."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from floodmark.llm.arrays import iter_chunk_slices
from floodmark.llm.words import Words
from tests.llm.corpus import split_on_whitespace

TEXTS = st.lists(st.text("ab é\t\n\x0b\x0c\r\x08\x0e\x1f\xa0", max_size=12), max_size=8)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_never_span_two_texts(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string()).cast(pa.binary())[1:])
    expected = [split_on_whitespace(text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert words.joined().to_pylist() == [
        " ".join(tokens).encode() for tokens in expected
    ]
    assert len(words.window_starts(2)) == sum(len(tokens[1:]) for tokens in expected)
    assert words.joined(np.zeros(len(words), bool)).to_pylist() == [b""] * len(texts)


def test_word_hashes_are_consistent_and_do_not_collide():
    edits = [
        ("a" * n, char, "a" * m) for n in range(60) for char in "\0b" for m in (0, 1, 9)
    ]
    distinct_words = [*map("".join, edits), *("a" * n for n in range(1, 60)), "\0\0"]
    hashes = Words(
        pa.array([" ".join(distinct_words), "\t\n".join(distinct_words[::-1])])
    ).hashes(2)
    assert (hashes == hashes[:, ::-1]).all() and len(np.unique(hashes)) == 2 * len(
        distinct_words
    )


@settings(database=None, deadline=None)
@given(TEXTS)
def test_chunks_cover_each_text_once_and_respect_soft_size_limit(texts):
    chunks = [
        texts[row_slice]
        for row_slice in iter_chunk_slices(pa.array(texts, pa.string()), 10)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1]).encode()) < 10 for chunk in chunks)
