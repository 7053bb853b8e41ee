"""Group near-duplicate documents by SimHash (Charikar, 2002) using an exact Hamming search.

Fingerprints are deduplicated first. A vantage-point tree then partitions them into shards, and each
fingerprint is also sent as a query to the shards that its search radius overlaps. Each shard builds
a local tree index, streams the queries against it, and emits only enough edges to preserve the
connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.llm.arrays import (
    Batches,
    flatten_bytes,
    split_batches_by_key,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from floodmark.llm.components import sparsify_edges, with_connected_components
from floodmark.llm.frames import prepare_for_kernels, apply_kernel, text_bytes
from floodmark.llm.vantage_tree import NeighbourIndex, VantageTree
from floodmark.llm.words import Words
from floodmark.operators.joins import lookup_join, salted_join
from floodmark.storage.scratch import materialize

HASH_SEED = 42

# Fingerprints sampled per shard to fit the partitioning tree, at most 2^22 in total. The sample
# only affects shard balance.
SAMPLE_PER_SHARD = 32
MAX_SHARD_DEPTH = 17

_SHINGLES_PER_BATCH = 2**15


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the `text` column.

    Shingles are `shingle_words` consecutive words, ASCII-lowercased and joined by single spaces; a
    shorter text is one shingle. A bit is set if it is set in the XXH64 of more than half of the
    shingles, counting duplicates. Text that is null or has no words hashes to 0.
    """
    return apply_kernel(partial(_fingerprints, shingle_words), text_bytes(), "long")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 2**19,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row.

    Fingerprints within Hamming distance `max_distance` share an edge, and `component_id` is the
    smallest id in the connected component. Texts without words have fingerprint 0 and are matched
    like any others. Duplicate rows are kept. Rows with null ids are matched too; `component_id` is
    null if every id in the component is null.
    """
    groups = _build_duplicate_groups(docs, shingle_words, max_distance, shard_size)
    return groups.selectExpr(
        "key.doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 2**19,
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest id and preserving all columns.

    Null ids sort last, and ties on id are broken by text hash. Among rows with the same id and
    text, an arbitrary one is kept.
    """
    duplicate_keys = materialize(
        _build_duplicate_groups(docs, shingle_words, max_distance, shard_size)
        .where("count > 1 OR n_nodes > 1")
        .groupBy("key", F.expr("key = leader AS leads"))
        .count()
        .where("count > 1 OR NOT leads")
    )
    keyed_df = docs.select(_row_key().alias("key"), F.struct("*").alias("row"))
    deduplicated_df = lookup_join(
        keyed_df, duplicate_keys.select("key"), ["key"], "left_anti"
    )
    duplicate_leader_keys = duplicate_keys.where("leads").select("key")
    if not duplicate_leader_keys.isEmpty():
        leader_rows = lookup_join(keyed_df, duplicate_leader_keys, ["key"], "left_semi")
        deduplicated_df = deduplicated_df.union(leader_rows.dropDuplicates(["key"]))
    return deduplicated_df.select("row.*")


def _row_key() -> Column:
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(
        F.isnull("doc_id").alias("no_id"), doc_id, F.xxhash64("text").alias("digest")
    )


def _build_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's `key`, fingerprint (`node`), fingerprint `count` and component."""
    texts = prepare_for_kernels(docs.select("doc_id", "text"))
    fingerprints = materialize(
        texts.select(_row_key(), fingerprint(shingle_words)).toDF("key", "node")
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("key").alias("first"), F.count("*").alias("count")
        )
    )
    edges = _links(nodes, _build_shard_tree(nodes, shard_size), max_distance)
    return salted_join(
        fingerprints,
        materialize(with_connected_components(nodes, edges)),
        ["node"],
        key_counts=nodes,
    )


def _links(nodes: DataFrame, shard_tree: VantageTree, reach: int) -> DataFrame:
    """Build edges that connect all fingerprints within Hamming distance `reach` of each other.

    The edges a task emits depend on row order, so the sort must be a total order. A retried task
    must emit exactly the same edges, as part of its earlier output may already have been consumed.
    """
    return (
        nodes.select("node")
        .mapInArrow(
            partial(_route_to_shards, shard_tree, reach),
            "shard long, is_visitor boolean, node long",
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "is_visitor", "node")
        .mapInArrow(partial(_find_edges_in_shards, reach), "node long, other long")
    )


def _build_shard_tree(nodes: DataFrame, shard_size: int) -> VantageTree:
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    n_nodes = nodes.count()
    n_shards = max(
        -(-n_nodes // shard_size),
        min(4 * parallelism, n_nodes // SAMPLE_PER_SHARD**2),
        1,
    )
    depth = min((n_shards - 1).bit_length(), MAX_SHARD_DEPTH)
    sample = (
        nodes.select("node")
        .orderBy(F.xxhash64("node"))
        .limit(SAMPLE_PER_SHARD << depth)
    )
    return VantageTree(sample.toArrow()["node"].to_numpy(), depth)


def _route_to_shards(tree: VantageTree, reach: int, batches: Batches) -> Batches:
    """Route each fingerprint to its primary shard and to overlapping lower-numbered shards.

    Cross-shard pairs are compared in the lower-numbered shard.
    """
    for batch in batches:
        points = batch["node"].to_numpy()
        primary_shards = tree.leaves(points)
        for point_idx, shards in tree.overlaps(points, reach):
            assignments = {
                "shard": shards,
                "is_visitor": shards != primary_shards[point_idx],
                "node": points[point_idx],
            }
            yield pa.record_batch(assignments).filter(
                shards <= primary_shards[point_idx]
            )


def _find_edges_in_shards(reach: int, batches: Batches) -> Batches:
    def iter_pairs() -> Iterator[np.ndarray]:
        indexed_shard = index = None
        groups = groupby(
            split_batches_by_key(batches, ["shard", "is_visitor"]), itemgetter(0)
        )
        for (shard, is_visitor), group in groups:
            queries = (batch["node"].to_numpy() for _, batch in group)
            if not is_visitor:
                queries = [np.concatenate(list(queries))]
                indexed_shard = shard
                index = NeighbourIndex(queries[0])
            if shard == indexed_shard:
                for points in queries:
                    yield from index.pairs(points, reach)

    for src_nodes, dst_nodes in sparsify_edges(iter_pairs()):
        yield pa.record_batch({"node": src_nodes, "other": dst_nodes})


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())))
    normalized, text_offsets = flatten_bytes(words.joined())
    normalized = normalized.tobytes()
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    first_word_idx = concat_ranges(words.offsets[:-1], n_shingles)
    text_idx = lengths_to_parent_indices(n_shingles)
    byte_offsets = lengths_to_offsets(words.lengths + 1)
    shift = (text_offsets - byte_offsets[words.offsets])[text_idx]
    starts = byte_offsets[first_word_idx] + shift
    ends = (
        byte_offsets[
            np.minimum(first_word_idx + shingle_words, words.offsets[text_idx + 1])
        ]
        + shift
        - 1
    )

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(first_word_idx), _SHINGLES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        shingles = [
            normalized[start:end]
            for start, end in zip(
                starts[batch_slice].tolist(), ends[batch_slice].tolist()
            )
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        # View as uint64 to sum four 16-bit counters per addition.
        bits = np.unpackbits(hashes.view(np.uint8)).astype(np.uint16).view(np.uint64)
        unique_text_idx, segment_starts = np.unique(
            text_idx[batch_slice], return_index=True
        )
        bit_counts[unique_text_idx] += np.add.reduceat(
            bits.reshape(-1, 16), segment_starts
        ).view(np.uint16)
    return pa.array(np.packbits(2 * bit_counts > n_shingles[:, None]).view("<i8"))
