"""Exact nearest neighbour search by inner product, using distributed histogram selection.

Queries are processed in blocks, and each block is scored locally against every candidate partition.
Tasks emit histograms rather than scores. The merged histogram identifies the bin containing each
query's k-th score, and the next pass subdivides only that bin, until it is a single value. A final
pass filters on that threshold. Neither the candidate vectors nor the full scores are ever shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.llm.arrays import Batches
from floodmark.llm.frames import prepare_for_kernels, materialize_with_row_key
from floodmark.llm.vectors import as_matrix, dot, is_finite
from floodmark.operators.ordering import top_n_per_group
from floodmark.storage.scratch import new_scratch_path

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_CANDIDATES_AT_ONCE = 1024
_NO_SCORE = np.iinfo(np.int64).min


def top_k_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_size: int = 1024,
    bits_per_pass: int = 11,
) -> DataFrame:
    """Return the top `k` candidates per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Each component x is quantised to floor(scale * x), and the score is the exact integer inner
    product. Ties are broken by smallest id. Candidates with the query's own id are excluded, and a
    query with fewer than `k` candidates returns them all. Only `block_size` queries are collected
    and broadcast at a time.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. The shorter
    of two vectors is zero-padded. Duplicate candidates are ranked separately; queries are
    deduplicated. Raises `ValueError` if vector norms are so large that scores might overflow int64.
    """
    queries = materialize_with_row_key(
        _select_vectors(queries).where(is_finite("vector")).distinct(), "key"
    )
    candidates = prepare_for_kernels(_select_vectors(candidates))
    score_bound = _max_norm_bound(queries, scale) * _max_norm_bound(candidates, scale)
    if not score_bound < 2**61:
        raise ValueError("scores would not fit 64 bits; use a smaller scale")

    spark = queries.sparkSession
    path = new_scratch_path(spark, "neighbours")
    spark.createDataFrame([], _RESULT_SCHEMA).limit(0).write.parquet(path)
    for page in _paginate_queries(queries, block_size):
        matrix = np.floor(scale * as_matrix(page["vector"].combine_chunks()))
        block = _QueryBlock(
            page["vec_id"].to_numpy(), matrix, scale, math.ceil(score_bound)
        )
        kth = _locate_kth_scores(block, candidates, k, 1 << bits_per_pass)
        top_candidates = candidates.mapInArrow(
            partial(_select_top_candidates, block, kth),
            "query long, query_id long, vec_id long, score long",
        )
        ranked_df = top_n_per_group(
            top_candidates, ["query"], [F.desc("score"), "vec_id"], k
        )
        neighbours = ranked_df.selectExpr(
            "query_id", "position AS rank", "vec_id", "score"
        )
        neighbours.write.parquet(path, mode="append")
    return spark.read.schema(_RESULT_SCHEMA).parquet(path)


@dataclass(frozen=True)
class _QueryBlock:
    """A block of quantised query vectors, with an upper bound on the absolute score."""

    ids: np.ndarray
    matrix: np.ndarray
    scale: int
    bound: int

    def scores(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate ids and their score matrix, with one row per query."""
        # float64 multiplication is much faster, and is exact for integers below 2^53.
        dtype = np.float64 if self.bound < 2**53 else np.int64
        queries = self.matrix.astype(dtype)
        for batch in batches:
            for start in range(0, len(batch), _CANDIDATES_AT_ONCE):
                rows = batch[start : start + _CANDIDATES_AT_ONCE]
                matrix = np.floor(self.scale * as_matrix(rows["vector"]))
                is_valid = np.isfinite(matrix).all(1)
                n_dims = min(matrix.shape[1], queries.shape[1])
                ids = rows["vec_id"].to_numpy()[is_valid]
                matrix = matrix[is_valid, :n_dims]
                scores = (queries[:, :n_dims] @ matrix.astype(dtype).T).astype(np.int64)
                scores[self.ids[:, None] == ids] = _NO_SCORE
                yield ids, scores


@dataclass(frozen=True)
class _ScoreInterval:
    """Per-query interval [low, low + width) whose `wanted`-th highest score is the k-th overall."""

    low: np.ndarray
    width: int
    wanted: np.ndarray

    def step(self, bins: int) -> int:
        """Return the bin width when the interval is split into `bins` bins."""
        return max(self.width // bins, 1)

    def deciding_bins(self, counts: np.ndarray) -> np.ndarray:
        """Return each query's highest bin with at least `wanted` scores in or above it, else 0."""
        cumulative_counts = counts[:, ::-1].cumsum(1)
        return np.maximum((cumulative_counts >= self.wanted[:, None]).sum(1) - 1, 0)


def _select_vectors(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    ).dropna()


def _max_norm_bound(rows: DataFrame, scale: int) -> float:
    """Return an upper bound on the L2 norm of any quantised vector."""
    norm_bound = scale * F.sqrt(dot("vector", "vector")) + F.sqrt(F.size("vector"))
    return (rows.where(is_finite("vector")).agg(F.max(norm_bound)).first()[0] or 0) * (
        1 + 1e-9
    ) + 1


def _paginate_queries(queries: DataFrame, size: int) -> Iterator[pa.Table]:
    page = queries.orderBy("key").limit(size).toArrow()
    while len(page):
        yield page
        remaining_df = queries.where(F.col("key") > page["key"][-1].as_py())
        page = (
            remaining_df.orderBy("key").limit(size).toArrow()
            if len(page) == size
            else []
        )


def _locate_kth_scores(
    block: _QueryBlock, candidates: DataFrame, k: int, bins: int
) -> _ScoreInterval:
    # Widths are powers of two, so that bins divide them evenly.
    n_queries = len(block.ids)
    width = 2 << block.bound.bit_length()
    kth = _ScoreInterval(np.full(n_queries, -width // 2), width, np.full(n_queries, k))
    while kth.width > 1:
        totals = (
            candidates.mapInArrow(
                partial(_build_score_histograms, block, kth, bins),
                "cell long, count long",
            )
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((n_queries, bins), np.int64)
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        kth_bins = kth.deciding_bins(counts)
        n_higher = counts.sum(1, where=np.arange(bins) > kth_bins[:, None])
        kth = _ScoreInterval(
            kth.low + kth_bins * kth.step(bins), kth.step(bins), kth.wanted - n_higher
        )
    return kth


def _build_score_histograms(
    block: _QueryBlock, kth: _ScoreInterval, bins: int, batches: Batches
) -> Batches:
    """Yield per-query score histograms for one partition.

    Bins below the local k-th score are pruned, since the global k-th score cannot be lower.
    """
    counts = np.zeros((len(block.ids), bins), np.int64)
    bin_width = kth.step(bins)
    lower_bound = kth.low
    upper_bound = kth.low + kth.width
    for n_tiles, (_, scores) in enumerate(block.scores(batches), 1):
        flat_idx = np.flatnonzero(
            (scores >= lower_bound[:, None]) & (scores < upper_bound[:, None])
        )
        query_idx = flat_idx // max(scores.shape[1], 1)
        np.add.at(
            counts.ravel(),
            query_idx * bins
            + (scores.flat[flat_idx] - kth.low[query_idx]) // bin_width,
            1,
        )
        if n_tiles.bit_count() == 1:
            lower_bound = kth.low + kth.deciding_bins(counts) * bin_width
    flat_idx = np.flatnonzero(
        (counts > 0) & (np.arange(bins) >= kth.deciding_bins(counts)[:, None])
    )
    yield pa.record_batch({"cell": flat_idx, "count": counts.flat[flat_idx]})


def _select_top_candidates(
    block: _QueryBlock, kth: _ScoreInterval, batches: Batches
) -> Batches:
    """Yield a partition's candidates above the k-th score, plus up to `kth.wanted` ties per query.

    Ties are broken by smallest id.
    """
    selected = np.zeros((3, 0), np.int64)
    for ids, scores in block.scores(batches):
        query_idx, candidate_idx = np.nonzero(scores >= kth.low[:, None])
        selected = np.hstack(
            [
                selected,
                [ids[candidate_idx], scores[query_idx, candidate_idx], query_idx],
            ]
        )
        selected = selected[:, np.lexsort(selected)]
        _, score, query_idx = selected
        position = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        selected = selected[
            :, (score > kth.low[query_idx]) | (position < kth.wanted[query_idx])
        ]
    ids, score, query_idx = selected
    columns = {
        "query": query_idx,
        "query_id": block.ids[query_idx],
        "vec_id": ids,
        "score": score,
    }
    yield pa.record_batch(columns)
