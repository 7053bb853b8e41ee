"""Tests for embedding deduplication against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from floodmark.llm import embedding_dedup, queries
from floodmark.llm.embedding_dedup import group_similar_vectors, passes_needed
from floodmark.llm.frames import SHUFFLE_CLEANUP_SETTING
from tests.llm.corpus import (
    embeddings,
    sort_rows,
    reference_component_ids,
    read_stored_rows,
)

EDGE_CASE_VECTORS = [
    (9000, None),
    (9001, []),
    (9002, [0.0, -0.0]),
    (9003, [0.0, 0.0]),
    (9004, [1.0, None]),
    (9005, [1.0, math.nan]),
    (9006, [1.0, math.nan]),
    (9007, [math.inf, 1.0]),
    (9008, [1.0, 0.0]),
    (9008, [1.0, 0.0]),
    (9009, [3e38, 1e37]),
    (9010, [1e-40, -0.0]),
    (None, [2.0, 0.1]),
    (None, [-1.0, 0.0]),
    (9011, [1.0, 0.0, 0.0]),
]


def brute_force_dedup(rows):
    ids = [row[0] for row in rows]
    adjacency = np.zeros((len(rows), len(rows)), bool)
    vectors = [np.array(row[1] or [], np.float32).astype(float) for row in rows]
    valid_indices = [
        i
        for i, vector in enumerate(vectors)
        if np.isfinite(vector).all() and vector.any()
    ]
    for size in {len(vectors[i]) for i in valid_indices}:
        indices = [i for i in valid_indices if len(vectors[i]) == size]
        unit_vectors = np.array(
            [vectors[i] / np.linalg.norm(vectors[i]) for i in indices]
        )
        adjacency[np.ix_(indices, indices)] = unit_vectors @ unit_vectors.T >= 0.9
    np.fill_diagonal(adjacency, False)
    component_ids = reference_component_ids(ids, lambda a, b: adjacency[a, b])
    is_canonical = [
        vec_id is not None and vec_id == component_id
        for vec_id, component_id in zip(ids, component_ids)
    ]
    return sort_rows(zip(ids, adjacency.sum(1).tolist(), component_ids, is_canonical))


def make_near_duplicate_vectors():
    """Generate pairs around the threshold, tight and loose clusters, a chain, and duplicates."""
    rng = np.random.default_rng(0)

    def make_rotated_vectors(angles):
        plane = np.linalg.qr(rng.standard_normal((32, 2)))[0]
        return [plane @ [math.cos(angle), math.sin(angle)] for angle in angles]

    vectors = [
        v
        for cosine in [0.901, 0.899] * 40
        for v in make_rotated_vectors([0, math.acos(cosine)])
    ]
    vectors += list(rng.standard_normal(32) + rng.normal(0, 0.05, (150, 32)))
    vectors += list(rng.standard_normal(32) + rng.normal(0, 0.27, (120, 32)))
    vectors += (
        make_rotated_vectors(np.arange(12) * 0.4) + [vectors[0], vectors[-1]] * 30
    )
    return list(zip(rng.permutation(len(vectors)).tolist(), np.array(vectors).tolist()))


def make_cluster_with_pairs(n_vectors=900, n_pairs=100, size=256):
    """Generate vectors with pairwise cosine similarity near 0.8, some with a neighbour at 0.91."""
    rng = np.random.default_rng(0)
    planes = np.linalg.qr(rng.standard_normal((n_vectors, size - 1, 2)))[0]
    angle = math.acos((0.91 - 0.8) / 0.2)
    residuals = [
        *planes[:, :, 0],
        *planes[:n_pairs] @ [math.cos(angle), math.sin(angle)],
    ]
    return [[0.8**0.5, *(0.2**0.5 * residual).tolist()] for residual in residuals]


def test_finds_pairs_within_dense_below_threshold_cluster(spark):
    rows = list(enumerate(make_cluster_with_pairs()))
    expected = brute_force_dedup(rows)
    assert sum(degree for _, degree, *_ in expected) == 2 * 100
    actual = group_similar_vectors(embeddings(spark, rows), window=4)
    assert sort_rows(actual.collect()) == expected


@pytest.mark.usefixtures("as_if_large")
def test_cluster_around_near_duplicates_is_compared_in_blocks_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "PASSES_PER_LOOKUP", 16)
    monkeypatch.setattr(embedding_dedup, "ROWS_PER_TASK", 15_000)
    vectors = make_cluster_with_pairs()
    vectors += (
        vectors[0] + np.random.default_rng(1).normal(0, 0.001, (120, 256))
    ).tolist()
    rows = list(enumerate(vectors))
    actual = group_similar_vectors(embeddings(spark, rows), window=4, block_size=10)
    assert sort_rows(actual.collect()) == brute_force_dedup(rows)


@pytest.mark.usefixtures("as_if_large")
def test_groups_larger_than_window_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_ROWS_PER_PRODUCT", 7)
    rows = make_near_duplicate_vectors() + EDGE_CASE_VECTORS
    actual = group_similar_vectors(embeddings(spark, rows), window=16, block_size=20)
    assert sort_rows(actual.collect()) == brute_force_dedup(rows)


def test_windows_span_partition_boundaries(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "passes_needed", lambda *_: 1)
    # Disable dense-cluster comparison, which would mask an edge missed at a partition boundary.
    monkeypatch.setattr(embedding_dedup, "_crowd_links", lambda *_: spark.range(0))
    rows = [(n, [1.0, n / 1000]) for n in range(200)]
    actual = group_similar_vectors(embeddings(spark, rows), window=1)
    assert sort_rows(actual.collect()) == brute_force_dedup(rows)


def test_more_vectors_or_lower_threshold_require_more_passes():
    baseline = passes_needed(10**5, 0.9, 256, 0.999)
    assert (
        passes_needed(10**5, 0.99, 256, 0.999)
        < baseline
        < passes_needed(10**8, 0.9, 256, 0.999)
    )


def test_blocks_of_large_group_grow_up_to_size_limit(spark):
    counts = [F.lit(n).cast("long") for n in (0, 5, 3000, 200_000, 2**20)]
    n_blocks = (embedding_dedup._n_blocks(n, F.lit(64), 1024) for n in counts)
    assert spark.range(1).select(*n_blocks).first() == (0, 1, 3, 8, 32)


def test_empty_input_produces_no_groups(spark):
    assert group_similar_vectors(embeddings(spark, [])).isEmpty()


def test_embedding_groups_query_matches_brute_force(spark, small_data):
    expected = brute_force_dedup(
        read_stored_rows(small_data, "embeddings", "vec_id", "embedding")
    )
    assert sort_rows(queries.embedding_groups(spark, small_data).collect()) == expected
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
