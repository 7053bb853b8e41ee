"""Check histogram-based top-k selection against a full sort of the scores."""

import math

import numpy as np
import pytest

from floodmark.llm import queries, top_k
from floodmark.llm.top_k import top_k_neighbours
from tests.llm.corpus import embeddings, sort_rows, read_stored_rows

EDGE_CASE_VECTORS = [
    (1000, None),
    (1100, []),
    (1200, [0.0, 0.0, 0.0]),
    (1300, [1.0, None, 1.0]),
    (1301, [9.0, 9.0, 9.0, math.nan]),
    (1302, [math.inf, 0.0, 0.0]),
    (-100, [-0.0001, 2.0]),
    (-100, [-0.0001, 2.0]),
    (None, [5.0, 5.0, 5.0]),
]


def reference_top_k(rows):
    quantized_rows = [
        (vec_id, tuple(math.floor(1024 * float(np.float32(x))) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    neighbours = []
    for query_id, query in {row for row in quantized_rows if row[0] % 100 == 0}:
        neg_scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in quantized_rows
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:10], 1)
        ]
    return sort_rows(neighbours)


def search(spark, rows, **options):
    vectors_df = embeddings(spark, rows)
    neighbours_df = top_k_neighbours(
        vectors_df.where("vec_id % 100 = 0"), vectors_df, **options
    )
    return sort_rows(neighbours_df.collect())


def test_matches_reference_with_many_ties_blocks_and_passes(spark, monkeypatch):
    monkeypatch.setattr(top_k, "_CANDIDATES_AT_ONCE", 16)
    rng = np.random.default_rng(0)
    vectors = np.vstack([rng.integers(-2, 3, (400, 3)) / 4, [[0.5, 0.25, 0.5]] * 200])
    rows = (
        list(zip(rng.permutation(600).tolist(), vectors.tolist())) + EDGE_CASE_VECTORS
    )
    assert search(spark, rows, block_size=5, bits_per_pass=5) == reference_top_k(rows)


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(i, [1e6, (i * 7 % 30 + 1) / 1024]) for i in range(30)]
    assert search(spark, rows) == reference_top_k(rows)
    with pytest.raises(ValueError, match="64 bits"):
        search(spark, [(0, [1e30]), (1, [1e30])])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], EDGE_CASE_VECTORS])
def test_handles_fewer_than_k_candidates(spark, rows):
    assert search(spark, rows) == reference_top_k(rows)


def test_top_neighbours_query_matches_reference(spark, small_data):
    expected = reference_top_k(
        read_stored_rows(small_data, "embeddings", "vec_id", "embedding")
    )
    assert sort_rows(queries.top_neighbours(spark, small_data).collect()) == expected
