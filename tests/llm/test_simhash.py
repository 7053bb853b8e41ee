"""Check SimHash near-duplicate groups against a brute-force pairwise comparison."""

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from floodmark.llm import components, queries, simhash, vantage_tree
from floodmark.llm.simhash import drop_near_duplicates, group_near_duplicates
from floodmark.llm.vantage_tree import NeighbourIndex, VantageTree, hamming_distance
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    reference_component_ids,
    read_stored_rows,
    split_on_whitespace,
)


def reference_fingerprint(text):
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows):
    doc_ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    group_ids = reference_component_ids(
        doc_ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return list(zip(doc_ids, fingerprints, group_ids))


def make_near_duplicate_chains():
    """Generate chains of near-duplicates by editing synthetic texts one word at a time."""
    rng, rows = np.random.default_rng(0), []
    for _ in range(12):
        words = [f"w{word_id}" for word_id in rng.integers(0, 10**6, 500)]
        for _ in range(20):
            words[rng.integers(500)] = f"edit{len(rows)}"
            rows.append((len(rows) * 7 % 241, " ".join(words)))
    return rows + [(1000 + i, rows[5][1]) for i in range(120)]


def test_neighbour_index_matches_brute_force(monkeypatch):
    monkeypatch.setattr(vantage_tree, "_POINTS_PER_LEAF", 8)
    monkeypatch.setattr(vantage_tree, "_PAIRS_AT_ONCE", 3000)
    rng = np.random.default_rng(0)
    centres = rng.integers(-(2**63), 2**63, 400)[
        np.maximum(rng.integers(-200, 400, 3000), 0)
    ]
    bit_flips = 1 << rng.integers(0, 64, 3000) ^ 1 << rng.integers(0, 4, 3000)
    points = np.unique(centres ^ bit_flips)
    left, right = np.nonzero(hamming_distance(points[:, None], points) <= 2)
    actual = np.hstack(list(NeighbourIndex(points).pairs(points, 2)))
    expected = zip(points[left[left != right]], points[right[left != right]])
    assert sorted(zip(*actual)) == sorted(expected)


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    leaf_visits = sum(
        len(indices) for indices, _ in VantageTree(points, 8).overlaps(points, 2)
    )
    assert leaf_visits / len(points) < 2**8 / 10


def test_sparsify_edges_preserves_connected_components(monkeypatch):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 100)
    rng = np.random.default_rng(0)
    edges = rng.integers(0, 6, (2, 600)) + 10 * np.sort(rng.integers(0, 20, 600))
    sparse_edges = np.hstack(
        list(components.sparsify_edges(np.array_split(edges, 30, axis=1)))
    )

    def get_component_ids(pairs):
        edge_set = set(zip(*pairs)) | set(zip(*pairs[::-1]))
        return reference_component_ids(range(200), lambda a, b: (a, b) in edge_set)

    assert (
        get_component_ids(sparse_edges) == get_component_ids(edges)
        and sparse_edges.shape[1] < 150
    )


def test_retried_task_produces_same_edges_regardless_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", 100)
    monkeypatch.setattr(vantage_tree, "_PAIRS_AT_ONCE", 3000)
    points = np.random.default_rng(0).choice(2**12, 1000, replace=False)
    shard_tree = VantageTree(points, 2)

    def collect_edges(fingerprints):
        nodes_df = spark.createDataFrame(pa.table({"node": fingerprints}))
        return set(simhash._links(nodes_df, shard_tree, 2).collect())

    assert collect_edges(points) == collect_edges(np.sort(points))


@pytest.mark.usefixtures("as_if_large")
def test_groups_across_many_shards_match_brute_force(spark):
    rows = make_near_duplicate_chains() + EDGE_CASE_DOCUMENTS
    expected = reference_groups(rows)
    assert len({row[1] for row in expected}) > 1.5 * len({row[2] for row in expected})
    actual = group_near_duplicates(documents(spark, rows), shard_size=16).collect()
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ]
    assert sort_rows(actual_unsigned) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (5, "ONE"), (None, "one"), *[(None, "twice")] * 2]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [-3, 5, 900, 904, 905, 906, 907, 907, 908, None, None]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip(expected_ids)
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_simhash_groups_query_matches_brute_force(spark, small_data):
    expected = reference_groups(
        read_stored_rows(small_data, "documents", "doc_id", "text")
    )
    actual = queries.simhash_groups(spark, small_data).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )
