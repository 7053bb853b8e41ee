"""Cluster near-duplicate embeddings with random-hyperplane LSH (Charikar, 2002).

Each pass sorts the vectors by signature, which places similar ones close together, and computes
exact cosine similarities within a sliding window. Vectors with the same signature prefix form a
bucket, and hot buckets that exceed the window are compared block by block. Verified pairs from all
passes are merged into connected components. A large component does not fit in a window, so the
edges within each component are then counted exactly, without materializing them.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floodmark.llm.arrays import Batches, split_batches_by_key, list_array
from floodmark.llm.components import sparsify_edges, with_connected_components
from floodmark.llm.frames import (
    prepare_for_kernels,
    apply_kernel,
    materialize_with_row_key,
    materialize_and_clean_shuffles,
)
from floodmark.llm.vectors import dot, is_finite, normalise_rows
from floodmark.operators.joins import lookup_join, salted_join
from floodmark.storage.scratch import materialize

HASH_BITS = 63
# Caps the number of copies of the vectors on disk at once, regardless of the total pass count.
PASSES_PER_SHUFFLE = 3
# Hot bucket members are looked up without their vectors, so more passes fit in the same space.
PASSES_PER_LOOKUP = 32
ROWS_PER_TASK = 250_000

# A vector is shuffled once per block it is compared with. Once a group has `TARGET_BLOCKS` blocks,
# increase the block size instead of the block count, up to `MAX_BLOCK_VALUES` elements per block.
TARGET_BLOCKS = 8
MAX_BLOCK_VALUES = 2**21

_ROWS_PER_PRODUCT = 512
_PASS_KEYS = ["pass", "size"]
_SORT_KEYS = [*_PASS_KEYS, "signs", "tie"]
_BUCKET_KEYS = [*_PASS_KEYS, "prefix"]
_TILE_KEYS = ["low_block", "high_block"]


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    window: int = 256,
    recall: float = 0.999,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster similar vectors and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows share an edge only if their double-precision cosine similarity is at least
    `min_cosine`. `n_links` is the row's degree, `component_id` is the smallest id in its component,
    and `kept` flags the rows with that id. Enough passes are run to find a pair at the threshold
    with probability `recall` for any data distribution; recall is higher for more similar pairs.

    Vectors that are null, empty, all zero or contain a null or non-finite element have no edges,
    and vectors of different dimensions never match. Duplicate rows are preserved and match each
    other. A row with a null id can have edges, but is never flagged as `kept`.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    is_valid = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    vector = F.when(is_valid, F.col("embedding")).alias("vector")
    vectors = embeddings.select(F.col("vec_id").cast("long"), vector)
    aggs = F.min("vec_id").alias("first"), F.count("*").alias("count")
    nodes = materialize_with_row_key(
        vectors.dropna(subset="vector").groupBy("vector").agg(*aggs), "node"
    )

    n_nodes = nodes.count()
    passes = range(passes_needed(n_nodes, min_cosine, window, recall))
    edges, hot_buckets = _run_sorted_neighbourhood_passes(
        nodes, n_nodes, passes, window, min_cosine, seed
    )
    components = with_connected_components(nodes.drop("vector"), edges)
    for start in () if hot_buckets.isEmpty() else passes[::PASSES_PER_LOOKUP]:
        pass_batch = passes[start : start + PASSES_PER_LOOKUP]
        bucket_members = _get_hot_bucket_members(
            nodes, hot_buckets, pass_batch, prefix_length(n_nodes, window), seed
        )
        roots = components.select("node", "root")
        new_edges = _crowd_links(
            bucket_members.join(roots, "node"), nodes, n_nodes, min_cosine, block_size
        )
        if not new_edges.isEmpty():
            components = with_connected_components(
                nodes.drop("vector"), roots.union(new_edges)
            )

    components = components.where("count > 1 OR n_nodes > 1")
    members = materialize_and_clean_shuffles(
        nodes.select("node", "vector").join(components, "node")
    )
    edge_counts = _count_edges(members.where("n_nodes > 1"), min_cosine, block_size)
    with_counts = members.join(edge_counts, "node", "left")
    degree = F.expr("count - 1 + zeroifnull(n_links) AS n_links")
    duplicates = materialize_and_clean_shuffles(
        with_counts.select("vector", "count", "leader", degree)
    )
    return salted_join(
        vectors, duplicates, ["vector"], key_counts=duplicates
    ).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "nvl(leader, vec_id) AS component_id",
        "nvl(nvl(leader, vec_id) = vec_id, false) AS kept",
    )


def prefix_length(n_vectors: int, window: int) -> int:
    """Return how many leading signature bits two vectors must share to guarantee a comparison.

    The average bucket fills at most half a window, so uniform data produces few hot buckets.
    """
    return math.ceil(math.log2(max(2 * n_vectors / window, 2)))


def passes_needed(n_vectors: int, min_cosine: float, window: int, recall: float) -> int:
    """Return the passes needed for a pair at `min_cosine` to collide with probability `recall`."""
    bit_match_prob = 1 - math.acos(min_cosine) / math.pi
    collision_prob = bit_match_prob ** prefix_length(n_vectors, window)
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _run_sorted_neighbourhood_passes(
    nodes: DataFrame,
    n_nodes: int,
    passes: range,
    window: int,
    min_cosine: float,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return edges connecting all similar pairs that share a window in any pass, and hot buckets.

    Each task scans one range partition and emits its first and last rows for comparison with the
    adjacent partitions. A bucket is hot if these steps may not have compared all of its pairs.
    """
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    results = []
    for start in passes[::PASSES_PER_SHUFFLE]:
        pass_batch = passes[start : start + PASSES_PER_SHUFFLE]
        hashed = _with_signatures(
            nodes, pass_batch, prefix_length(n_nodes, window), seed
        )
        n_rows = n_nodes * len(pass_batch)
        n_partitions = max(
            n_rows // ROWS_PER_TASK, min(parallelism, n_rows // (8 * window)), 1
        )
        sorted_df = hashed.repartitionByRange(
            n_partitions, *_SORT_KEYS
        ).sortWithinPartitions(*_SORT_KEYS)
        schema = StructType([*hashed.schema.toNullable()])
        schema.add("other", "long").add("border", "long").add("n_rows", "long")
        scan = partial(_scan_range, window, min_cosine)
        results.append(
            materialize_and_clean_shuffles(sorted_df.mapInArrow(scan, schema))
        )

    scan_output = reduce(DataFrame.union, results)
    boundary_edges = (
        scan_output.where("border IS NOT NULL")
        .repartition("border", "pass")
        .sortWithinPartitions("border", *_SORT_KEYS)
        .mapInArrow(
            partial(_links, ["border", *_PASS_KEYS], window, min_cosine),
            "node long, other long",
        )
    )
    edges = (
        scan_output.where("other IS NOT NULL")
        .select("node", "other")
        .union(boundary_edges)
    )
    is_hot = (F.sum("n_rows") > window + 1) | (F.count("*") > 2)
    buckets = (
        scan_output.where("n_rows IS NOT NULL")
        .groupBy(_BUCKET_KEYS)
        .agg(is_hot.alias("is_crowd"))
    )
    return edges, materialize(buckets.where("is_crowd").select(_BUCKET_KEYS))


def _with_signatures(
    nodes: DataFrame, passes: range, prefix_bits: int, seed: int
) -> DataFrame:
    """Return one row per node and pass, with its sort keys and signature `prefix`."""
    signatures = apply_kernel(
        partial(_compute_signatures, passes, seed), F.col("vector"), "array<long>"
    )
    return (
        prepare_for_kernels(nodes.select("node", "vector"))
        .withColumn("all_signs", signatures)
        .selectExpr("*", "posexplode(all_signs) AS (turn, signs)")
        .selectExpr(
            f"turn + {passes.start} AS pass",
            "size(vector) AS size",
            f"shiftright(signs, {HASH_BITS - prefix_bits}) AS prefix",
            "signs",
            "xxhash64(signs, vector) AS tie",
            "node",
            "vector",
        )
    )


def _compute_signatures(passes: range, seed: int, vectors: pa.Array) -> pa.Array:
    """Compute an LSH signature per vector and pass. The first hyperplane sets the highest bit."""
    dims = vectors.value_lengths().to_numpy()
    signatures = np.zeros((len(vectors), len(passes)), np.int64)
    for dim in np.unique(dims):
        matrix = normalise_rows(vectors.filter(dims == dim))
        for column, pass_id in enumerate(passes):
            planes = np.random.default_rng([seed, pass_id]).standard_normal(
                (dim, HASH_BITS)
            )
            signatures[dims == dim, column] = (matrix @ planes > 0) @ (
                1 << np.arange(HASH_BITS)[::-1]
            )
    return list_array(signatures.ravel(), np.arange(len(vectors) + 1) * len(passes))


def _scan_range(window: int, min_cosine: float, batches: Batches) -> Batches:
    """Yield a sorted partition's edges, boundary rows tagged by `border`, and bucket row counts."""
    head = tail = None
    bucket_counts = Counter()

    def track_batches() -> Batches:
        nonlocal head, tail
        for batch in batches:
            if head is None:
                head = tail = batch[:0]
            head = pa.concat_batches([head, batch[: window - len(head)]])
            tail = pa.concat_batches([tail, batch[-window:]])[-window:]
            bucket_counts.update(
                {
                    key: len(rows)
                    for key, rows in split_batches_by_key([batch], _BUCKET_KEYS)
                }
            )
            yield batch

    def pad_to_schema(rows: pa.RecordBatch) -> pa.RecordBatch:
        types = dict(zip(head.schema.names, head.schema.types))
        types |= dict.fromkeys(["other", "border", "n_rows"], pa.int64())
        null_columns = {
            name: pa.nulls(len(rows), dtype) for name, dtype in types.items()
        }
        return pa.record_batch(
            null_columns | dict(zip(rows.schema.names, rows.columns))
        )

    yield from map(
        pad_to_schema, _links(_PASS_KEYS, window, min_cosine, track_batches())
    )
    if head is not None:
        for boundary_id, rows in enumerate(
            [head, tail], TaskContext.get().partitionId()
        ):
            yield pad_to_schema(
                rows.append_column("border", pa.repeat(boundary_id, len(rows)))
            )
        buckets = pa.record_batch(
            list(zip(*bucket_counts)), schema=head.select(_BUCKET_KEYS).schema
        )
        yield pad_to_schema(
            buckets.append_column(
                "n_rows", pa.array(bucket_counts.values(), pa.int64())
            )
        )


def _links(
    run_keys: list[str], window: int, min_cosine: float, batches: Batches
) -> Batches:
    def iter_similar_pairs() -> Iterator[np.ndarray]:
        for (*_, dim), group in groupby(
            split_batches_by_key(batches, run_keys), itemgetter(0)
        ):
            nodes = np.zeros(0, np.int64)
            unit_vectors = np.zeros((0, dim))
            for _, batch in group:
                for start in range(0, len(batch), window):
                    block = batch[start : start + window]
                    n_preceding = min(len(nodes), window)
                    nodes = np.concatenate([nodes[-window:], block["node"].to_numpy()])
                    unit_vectors = np.concatenate(
                        [unit_vectors[-window:], normalise_rows(block["vector"])]
                    )
                    row_idx, prev_idx = np.nonzero(
                        unit_vectors[n_preceding:] @ unit_vectors.T >= min_cosine
                    )
                    row_idx = row_idx + n_preceding
                    in_window = (prev_idx < row_idx) & (row_idx - prev_idx <= window)
                    yield nodes[np.stack([row_idx, prev_idx])[:, in_window]]

    for src, dst in sparsify_edges(iter_similar_pairs()):
        yield pa.record_batch({"node": src, "other": dst})


def _get_hot_bucket_members(
    nodes: DataFrame, hot_buckets: DataFrame, passes: range, prefix_bits: int, seed: int
) -> DataFrame:
    """Return one row per `node` and hot bucket it belongs to in the given passes."""
    node_buckets = _with_signatures(nodes, passes, prefix_bits, seed).select(
        *_BUCKET_KEYS, "node"
    )
    selected_buckets = hot_buckets.where(F.col("pass").between(passes[0], passes[-1]))
    return lookup_join(node_buckets, selected_buckets, _BUCKET_KEYS, "left_semi")


def _crowd_links(
    bucket_members: DataFrame,
    nodes: DataFrame,
    n_nodes: int,
    min_cosine: float,
    block_size: int,
) -> DataFrame:
    """Return edges between the `root`s of similar pairs sharing a hot bucket but not a component.

    A bucket's dominant component (the core) is compared only with the remaining nodes (the rim),
    so a large cluster of near-duplicates takes linear time. Tiles (block pairs) are shuffled in
    batches about the size of a sorted-neighbourhood shuffle.
    """
    bucket_members = materialize_and_clean_shuffles(bucket_members)
    largest = F.max(F.struct("count", "root"))
    core = F.when(largest["count"] * TARGET_BLOCKS > F.sum("count"), largest).alias(
        "core"
    )
    # Hot buckets from many passes give enough parallelism; small blocks would only add shuffle.
    n_blocks = partial(
        _n_blocks, size=F.col("size"), block_size=TARGET_BLOCKS * block_size
    )
    bucket_stats = materialize_and_clean_shuffles(
        bucket_members.groupBy(*_BUCKET_KEYS, "root")
        .count()
        .groupBy(_BUCKET_KEYS)
        .agg(F.sum("count").alias("count"), core)
        .withColumn("n_rim", F.expr("count - zeroifnull(core.count)"))
        .withColumn("core_blocks", n_blocks(F.expr("count - n_rim")))
        .withColumn("rim_blocks", n_blocks(F.col("n_rim")))
    )
    n_shuffle_rows = F.expr("sum(count * rim_blocks + n_rim * core_blocks)")
    rows_per_batch = max(PASSES_PER_SHUFFLE * n_nodes, ROWS_PER_TASK)
    n_batches = (bucket_stats.agg(n_shuffle_rows).first()[0] or 0) // rows_per_batch + 1

    with_stats = salted_join(
        bucket_members, bucket_stats, _BUCKET_KEYS, "inner", key_counts=bucket_stats
    )
    tiled = _replicate_to_tiles(
        with_stats.withColumn("in_core", F.expr("root <=> core.root")),
        *_BUCKET_KEYS,
        "root",
    )
    results = [
        materialize_and_clean_shuffles(
            tiled.where(
                F.pmod(F.xxhash64(*_BUCKET_KEYS, *_TILE_KEYS), n_batches) == batch_id
            )
            .join(nodes.select("node", "vector"), "node")
            .groupBy(*_BUCKET_KEYS, *_TILE_KEYS)
            .applyInArrow(
                lambda tile: _find_edges_in_tile(tile, min_cosine),
                "node long, other long",
            )
        )
        for batch_id in range(n_batches)
    ]
    return reduce(DataFrame.union, results)


def _count_edges(members: DataFrame, min_cosine: float, block_size: int) -> DataFrame:
    """Return `n_links`, the exact count of rows matching each `node`, excluding identical vectors.

    Vectors within half the threshold angle of their component's centroid (the core) all match each
    other, so those comparisons are skipped. The remaining vectors (the rim) are compared with the
    whole component, block by block.
    """
    scale = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))).alias(
        "scale"
    )
    centroids = materialize(
        members.select("root", "n_nodes", "vector", scale)
        .select("*", F.posexplode("vector"))
        .groupBy("root", "n_nodes", "pos")
        .agg(F.expr("sum(col / scale) AS total"))
        .groupBy("root", F.col("n_nodes").alias("count"))
        .agg(F.expr("sort_array(collect_list(struct(pos, total))).total AS centre"))
    )

    def join_on_root(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return salted_join(df, lookup_df, ["root"], key_counts=centroids)

    norm_product = F.sqrt(dot("vector", "vector") * dot("centre", "centre"))
    cosine = F.nanvl(
        F.zeroifnull(F.try_divide(dot("vector", "centre"), norm_product)), F.lit(0)
    )
    in_core = (cosine > math.cos(math.acos(min_cosine) / 2) + 1e-9).alias("in_core")
    with_centroids = join_on_root(members, centroids.drop("count"))
    size = F.size("vector").alias("size")
    flagged = materialize(
        with_centroids.select("root", "node", "vector", "count", size, in_core)
    )
    component_stats = flagged.groupBy("root").agg(
        F.expr("sum(if(in_core, count, 0)) AS core_rows"),
        _n_blocks(F.count_if("in_core"), F.max("size"), block_size).alias(
            "core_blocks"
        ),
        _n_blocks(F.count_if(~F.col("in_core")), F.max("size"), block_size).alias(
            "rim_blocks"
        ),
    )
    flagged = join_on_root(flagged, materialize(component_stats))
    tile_counts = (
        _replicate_to_tiles(flagged, "root", "vector", "count")
        .groupBy("root", *_TILE_KEYS)
        .applyInArrow(
            lambda tile: _count_edges_in_tile(tile, min_cosine),
            "node long, n_links long",
        )
    )
    core_counts = flagged.where("in_core").selectExpr(
        "node", "core_rows - count AS n_links"
    )
    return (
        tile_counts.union(core_counts)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _n_blocks(n_vectors: Column, size: Column, block_size: int) -> Column:
    capped_blocks = F.least(F.ceil(n_vectors / block_size), F.lit(TARGET_BLOCKS))
    return F.greatest(capped_blocks, F.ceil(n_vectors * size / MAX_BLOCK_VALUES))


def _replicate_to_tiles(nodes: DataFrame, *columns: str) -> DataFrame:
    """Replicate each `node` per `partner` of its `block`. Core blocks pair only with rim blocks."""
    return (
        nodes.where("rim_blocks > 0")
        .selectExpr(
            "node",
            *columns,
            """if(in_core, rim_blocks + pmod(xxhash64(node), core_blocks),
                  pmod(xxhash64(node), rim_blocks)) AS block""",
            "explode(sequence(0, rim_blocks + if(in_core, 0, core_blocks) - 1)) AS partner",
        )
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
    )


def _compare_blocks(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Compare two blocks, or one with itself, yielding indices and a similarity mask per chunk."""
    unit_vectors = normalise_rows(tile["vector"].combine_chunks())
    blocks = tile["block"].to_numpy()
    partners = tile["partner"].to_numpy()
    sides = np.flatnonzero(blocks <= partners), np.flatnonzero(blocks >= partners)
    chunks = (
        np.array_split(side, len(side) // _ROWS_PER_PRODUCT + 1) for side in sides
    )
    for left, right in product(*chunks):
        yield left, right, unit_vectors[left] @ unit_vectors[right].T >= min_cosine


def _find_edges_in_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return edges between components that have similar members in one tile of a hot bucket."""
    roots = tile["root"].to_numpy()

    def iter_root_pairs() -> Iterator[np.ndarray]:
        for left, right, is_similar in _compare_blocks(tile, min_cosine):
            if is_similar.any():
                left_idx, right_idx = np.nonzero(
                    is_similar & (roots[left, None] != roots[right])
                )
                yield roots[np.stack([left[left_idx], right[right_idx]])]

    src, dst = np.hstack(
        [np.zeros((2, 0), np.int64), *sparsify_edges(iter_root_pairs())]
    )
    return pa.table({"node": src, "other": dst})


def _count_edges_in_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Count each node's edges between two blocks of a component, or within a single block."""
    row_counts = tile["count"].to_numpy()
    left_degrees, right_degrees = np.zeros((2, len(tile)), np.int64)
    for left, right, is_similar in _compare_blocks(tile, min_cosine):
        is_edge = is_similar & (left[:, None] != right)
        left_degrees[left] += is_edge @ row_counts[right]
        right_degrees[right] += row_counts[left] @ is_edge
    degrees = np.where(
        tile["block"].to_numpy() <= tile["partner"].to_numpy(),
        left_degrees,
        right_degrees,
    )
    return pa.table({"node": tile["node"], "n_links": degrees}).filter(degrees > 0)
