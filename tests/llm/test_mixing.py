"""Tests for source mixing: target sizes, sampling rates and rounding rates to copy counts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from floodmark.llm import mixing, queries
from floodmark.llm.mixing import (
    assign_copies,
    allocate_capped_shares,
    mix_sources,
    plan_mix,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_stored_rows,
    split_on_whitespace,
)

# Target size of each source as a multiple of its input size.
SAMPLING_FACTORS = {
    "shrunk": 0.02,
    "halved": 0.5,
    "same": 1,
    None: 1.7,
    "nearly full": 2.999,
    "unwanted": 0,
}


def make_documents_with_source(spark, rows, partitions=3):
    return documents(spark, rows, partitions, source=pa.string())


@pytest.fixture(scope="module")
def corpus():
    """Return synthetic rows of heavy-tailed size, weights for `SAMPLING_FACTORS` and the overall sampling ratio."""
    sizes = np.random.default_rng(0).lognormal(3.5, 1.3, 1200).astype(int)
    rows = [
        (i, "w " * size, list(SAMPLING_FACTORS)[i % 6]) for i, size in enumerate(sizes)
    ]
    weights = {
        source: factor * sizes[i::6].sum()
        for i, (source, factor) in enumerate(SAMPLING_FACTORS.items())
    }
    return rows, weights, sum(weights.values()) / sizes.sum()


@pytest.fixture(scope="module")
def plan(spark, corpus):
    return plan_mix(make_documents_with_source(spark, corpus[0]), *corpus[1:])


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    weights = np.array([1.0, 2, 3, 2])
    caps = np.array([900, 30, 6, 0])
    assert allocate_capped_shares(weights, caps, 100).tolist() == [64, 30, 6, 0]
    assert allocate_capped_shares(weights, caps, 5000).tolist() == [900, 30, 6, 0]


def test_tilted_rates_and_copy_counts_meet_targets_within_tolerance(
    spark, corpus, plan
):
    rows_by_source = defaultdict(list)
    for row in assign_copies(
        make_documents_with_source(spark, corpus[0]), plan
    ).collect():
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        target = corpus[1][source]
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=0.02
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, abs=5
        )
        tilts = [
            math.log(row.rate) / row.size for row in source_rows if 1e-9 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_row_replication_is_independent_of_order_and_partitioning(spark, corpus, plan):
    docs_df = make_documents_with_source(spark, corpus[0][::-1], partitions=5)
    mixed_df = mix_sources(docs_df, plan_mix(docs_df, *corpus[1:]))
    copies = (
        assign_copies(make_documents_with_source(spark, corpus[0]), plan)
        .select("doc_id", "copies")
        .collect()
    )
    assert mixed_df.columns == docs_df.columns and mixed_df.first().size == "extra"
    assert Counter(mixed_df.toArrow()["doc_id"].to_pylist()) == Counter(dict(copies))


def test_handles_edge_case_documents_and_source_without_words(spark):
    rows = [
        (doc_id, text, "a" if split_on_whitespace(text) else "blank")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    docs_df = make_documents_with_source(spark, [*rows, (1, "tiny source", None)])
    actual = assign_copies(
        docs_df, plan_mix(docs_df, queries.rotating_weights)
    ).collect()
    total_words = sum(row.size for row in actual)
    assert len(actual) == len(rows) + 1
    assert {row.source: row.target for row in actual} == {
        "a": total_words - 6,
        "blank": 0,
        None: 6,
    }
    assert sum(row.size * row.copies for row in actual) == pytest.approx(
        total_words, abs=10
    )


def test_accepts_empty_input_and_rejects_too_many_sources(spark, monkeypatch):
    empty_df = make_documents_with_source(spark, [])
    assert mix_sources(empty_df, plan_mix(empty_df, {})).isEmpty()
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        plan_mix(make_documents_with_source(spark, [(1, "a", "a"), (2, "b", "b")]), {})


def test_source_mix_query_meets_every_target(spark, medium_data):
    stored_rows = read_stored_rows(medium_data, "documents", "doc_id", "text", "source")
    rows_by_id = {row[0]: row for row in stored_rows}
    sampled_sizes = Counter()
    input_sizes = Counter()
    targets = {}
    for row in queries.source_mix(spark, medium_data).collect():
        _, text, source = rows_by_id.pop(row.doc_id)
        assert row.size == len(split_on_whitespace(text)) and row.taken <= 3 * row.size
        sampled_sizes[source] += row.taken
        input_sizes[source] += row.size
        targets[source] = row.target
    assert not rows_by_id and sum(targets.values()) == pytest.approx(
        input_sizes.total()
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    indexed_targets = enumerate(sorted(targets.items()))
    words_per_weight = [
        target / (i % 3 + 1)
        for i, (name, target) in indexed_targets
        if target < 3 * input_sizes[name]
    ]
    assert words_per_weight == pytest.approx(
        words_per_weight[:1] * len(words_per_weight)
    )
