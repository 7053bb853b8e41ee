"""Check substring deduplication against exact counts of every sliding window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from floodmark.llm import queries, substrings
from floodmark.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    read_stored_rows,
    split_on_whitespace,
)


def reference_substring_dedup(rows, size):
    """Yield (doc_id, deduplicated text, original word count, removed positions) for each row."""
    tokenized_docs = [split_on_whitespace(text) for _, text in rows]
    windows_by_doc = [
        [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]
        for tokens in tokenized_docs
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    for (doc_id, _), words, windows in zip(rows, tokenized_docs, windows_by_doc):
        removed_positions = {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(size)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, deduplicated_text, len(words), sorted(removed_positions)


@pytest.mark.parametrize(
    "size, options",
    [
        (5, {}),
        (5, {"windows_per_shard": 300, "bundle_bytes": 400, "counters_per_window": 2}),
        (3, {"bundle_bytes": 400, "counters_per_window": 0}),
        (1, {"windows_per_shard": 5000}),
    ],
)
def test_result_is_independent_of_sketch_configuration(spark, size, options):
    rng = random.Random(size)
    rows = [
        (i, " ".join(rng.choices("abcdefgA", k=rng.randrange(60)))) for i in range(100)
    ]
    rows += [
        (i, f"own{i} a  passage\tthat a third\nof them share own{i}")
        for i in range(100, 150)
    ]
    rows += [(200, "la " * 50), (201, "p q r s t u p q r s t"), *EDGE_CASE_DOCUMENTS]
    result_rows = remove_repeated_passages(
        documents(spark, rows), size, **options
    ).collect()
    removed_by_doc = [
        [pos for span in row.removed for pos in range(*span)] for row in result_rows
    ]
    assert [row.n_removed for row in result_rows] == [
        len(positions) for positions in removed_by_doc
    ]
    actual = (
        (*row[:3], positions) for row, positions in zip(result_rows, removed_by_doc)
    )
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(rows, size))


def test_merged_sketch_has_no_false_negatives_and_few_false_positives():
    hashes = (
        np.random.default_rng(0).choice(2**32, 16_000, replace=False).astype(np.uint32)
    )
    singletons = [hashes[:8000], hashes[7000:15_000]]
    duplicates = [hashes[14_500:], hashes[:0]]
    sketches = {
        "once": [h.tobytes() for h in singletons],
        "often": [h.tobytes() for h in duplicates],
    }
    sketch_table = pa.table({"bundle": [0, 1], "shard": [0, 0], **sketches})
    bitmaps = substrings._estimate_counts(sketch_table, depth=3, width=8 * len(hashes))[
        "repeats"
    ].to_pylist()
    is_candidate = np.unpackbits(np.frombuffer(b"".join(bitmaps), np.uint8))
    is_duplicate = np.isin(
        np.concatenate(singletons), [*hashes[7000:8000], *hashes[14_500:]]
    )
    assert (
        is_candidate[is_duplicate].all() and is_candidate[~is_duplicate].mean() < 0.01
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert actual == [(doc_id, "", 0, 0, []) for doc_id, _ in rows]


def test_repeated_passages_query_matches_reference(spark, small_data):
    reference_rows = reference_substring_dedup(
        read_stored_rows(small_data, "documents", "doc_id", "text"), 35
    )
    expected = [
        (
            doc_id,
            n_words,
            len(removed_positions),
            hashlib.sha256(deduplicated_text.encode()).hexdigest(),
        )
        for doc_id, deduplicated_text, n_words, removed_positions in reference_rows
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    actual = queries.repeated_passages(spark, small_data).collect()
    assert sort_rows(actual) == sort_rows(expected)
