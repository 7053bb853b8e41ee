"""Upsample and downsample documents so that each source contributes its target share of words.

Entropy balancing (Hainmueller, 2012) finds the sampling rates that meet every source's target while
staying closest, in relative entropy, to one copy per document. With one dual variable `tilt` per
source,

    rate = min(max_copies, exp(tilt * size))

so long documents, which affect the total the most, are adjusted the most. The dual is convex, and
is solved by Newton's method with Spark summing its gradient and Hessian over all documents.

Each document then gets `floor(rate)` copies, and possibly one more. Extra copies are assigned in
Pareto sampling order (Rosén, 1997) until the target is reached, so the probability of an extra copy
is roughly the fractional part of the rate. A source misses its target by at most half a document,
and usually by a few words.
"""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from floodmark.llm.frames import prepare_for_kernels
from floodmark.llm.words import WORD_PATTERN
from floodmark.operators.ordering import top_n_per_group, with_prefix_sums
from floodmark.storage.scratch import materialize

Sources = Sequence[str | None]
SourceWeights = Mapping[str | None, float] | Callable[[Sources], Sequence[float]]

# Per-source statistics are collected to the driver and broadcast, so the source count is limited.
MAX_SOURCES = 100_000
MAX_ITERATIONS = 100
# Number of documents on each side of a source's cutoff that may be swapped to meet its target.
MARGINAL_DOCUMENTS = 8


@dataclass(frozen=True)
class MixPlan:
    """Sampling parameters for computing each document's copy count independently of other rows.

    `sources` has one row per `source`: its `size`, `target` and `tilt`, the `cutoff` (the largest
    priority that gets an extra copy), and `swaps`, a few priorities for which that is inverted.
    """

    sources: pa.Table
    max_copies: int
    seed: int


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `fraction` times the word count of `docs`, split across sources by `weights`.

    `weights` maps each `source` to its weight (0 if absent), or is a function that takes the
    sources, in code-point order with null last, and returns their weights. Null is treated as a
    regular source. Each target is capped at `max_copies` times the source's size, and the excess is
    redistributed to the other sources by weight.
    """
    source = F.col("source").cast("string")
    doc_sizes = materialize(
        prepare_for_kernels(docs).select(source, _word_count(), _uniform_draw(seed))
    )
    size_counts = materialize(doc_sizes.groupBy("source", "size").count())
    totals = size_counts.groupBy("source").agg(F.expr("sum(size * count) AS size"))
    sources = (
        totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")

    names = sources["source"].to_pylist()
    word_counts = sources["size"].to_numpy()
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_shares(
        np.array(source_weights, float),
        max_copies * word_counts,
        fraction * word_counts.sum(),
    )
    sources = _with_columns(sources, index=np.arange(len(names)), target=targets)
    sources = _with_columns(
        sources, tilt=_solve_tilts(size_counts, sources, max_copies)
    )
    return MixPlan(
        _with_rounding(doc_sizes, size_counts, sources, max_copies), max_copies, seed
    )


def assign_copies(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Add `size` (word count), `source_size`, `target`, `rate` and `copies`, without a shuffle.

    Null texts, texts with no words, and sources missing from the plan get zero copies. Sampling
    uses a hash of `doc_id` and `text`, so it is deterministic. Duplicates on both columns, even
    with a null id, get the same number of copies and count as one large document when rounding.
    """
    temp_col_name = f"_{uuid.uuid4().hex}"
    source_plan = F.col(temp_col_name)
    docs_with_rates = (
        _with_source_plan(prepare_for_kernels(docs), plan.sources, temp_col_name)
        .withColumn("size", _word_count())
        .withColumns({"source_size": source_plan.size, "target": source_plan.target})
        .withColumn("rate", _sampling_rate(source_plan.tilt, plan.max_copies))
    )
    priority = _sampling_priority(F.col("rate"), _uniform_draw(plan.seed))
    has_extra_copy = (priority <= source_plan.cutoff) != F.array_contains(
        source_plan.swaps, priority
    )
    copies = F.floor("rate") + F.when(has_extra_copy, 1).otherwise(0)
    return docs_with_rates.withColumn("copies", copies).drop(temp_col_name)


def mix_sources(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Resample `docs` by emitting each row, with its columns unchanged, once per assigned copy."""
    wrapped = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return assign_copies(wrapped, plan).selectExpr(
        "inline(array_repeat(row, int(copies)))"
    )


def allocate_capped_shares(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate `total` by weight, redistributing the excess until no share exceeds its cap."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum() or 1
        shares = np.where(
            is_capped, caps, (total - caps[is_capped].sum()) * weights / uncapped_weight
        )
        if not (shares > caps).any():
            return shares
        is_capped |= shares > caps


def _word_count() -> Column:
    return (
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )


def _uniform_draw(seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    return ((bits + 0.5) / 2**52).alias("draw")


def _sampling_rate(tilt: Column, max_copies: int) -> Column:
    capped_rate = F.least(F.exp(tilt * F.col("size")), F.lit(max_copies))
    return F.when((F.col("size") > 0) & tilt.isNotNull(), capped_rate).otherwise(0.0)


def _sampling_priority(rate: Column, draw: Column) -> Column:
    """Return the odds ratio of `draw` to the rate's fractional part; null for an integer rate."""
    fraction = rate - F.floor(rate)
    return F.try_divide(draw * (1 - fraction), (1 - draw) * fraction)


def _solve_tilts(
    size_counts: DataFrame, sources: pa.Table, max_copies: int
) -> np.ndarray:
    """Minimise the dual, whose gradient is each source's expected word count minus its target.

    Sources are disjoint, so the Hessian is diagonal. Falls back to bisection when a Newton step
    would leave the bracketing interval or makes too little progress.
    """
    word_counts = sources["size"].to_numpy()
    targets = sources["target"].to_numpy()
    is_interior = (targets > 0) & (targets < max_copies * word_counts)
    # The solution is bounded by the tilt that would be exact if every document had one word.
    tilt_bound = np.log(np.where(is_interior, targets / np.maximum(word_counts, 1), 1))
    low, high = np.sort([tilt_bound, tilt_bound / np.maximum(word_counts, 1)], axis=0)
    tilts = np.where(is_interior, 0, np.where(targets > 0, math.inf, -math.inf))
    min_abs_gradient = np.full(len(word_counts), math.inf)

    rate = _sampling_rate(F.col("own.tilt"), max_copies)
    expected_words = rate * F.col("size") * F.col("count")
    hessian_term = F.when(rate < max_copies, expected_words * F.col("size"))
    for _ in range(MAX_ITERATIONS):
        trial_sources = _with_columns(sources, tilt=tilts)
        expected_totals, hessian = _aggregate_by_source(
            size_counts, trial_sources, F.sum(expected_words), F.sum(hessian_term)
        )
        gradient = expected_totals - targets
        is_unconverged = is_interior & (abs(gradient) > 0.01 + 1e-9 * targets)
        if not is_unconverged.any():
            return tilts
        low = np.where(gradient < 0, np.maximum(low, tilts), low)
        high = np.where(gradient > 0, np.minimum(high, tilts), high)
        with np.errstate(all="ignore"):
            newton, midpoint = tilts - gradient / hessian, np.sign(low) * np.sqrt(
                low * high
            )
        use_newton = (
            (low <= newton) & (newton <= high) & (abs(gradient) < abs(min_abs_gradient))
        )
        tilts = np.where(
            is_unconverged, _round_tilts(np.where(use_newton, newton, midpoint)), tilts
        )
        min_abs_gradient = np.minimum(abs(min_abs_gradient), abs(gradient))
    raise ArithmeticError("the rates of the mix did not converge")


def _round_tilts(tilts: np.ndarray) -> np.ndarray:
    """Round off the low mantissa bits, which depend on Spark's nondeterministic summation order."""
    mantissas, exponents = np.frexp(tilts)
    return np.ldexp(np.rint(mantissas * 2**36), exponents - 36)


def _with_rounding(
    doc_sizes: DataFrame, size_counts: DataFrame, sources: pa.Table, max_copies: int
) -> pa.Table:
    """Add the largest `cutoff` that stays within each target, and `swaps` for the remaining gap."""
    rate = _sampling_rate(F.col("own.tilt"), max_copies)
    (base_words,) = _aggregate_by_source(
        size_counts, sources, F.sum(F.floor(rate) * F.col("size") * F.col("count"))
    )
    shortfall = sources["target"].to_numpy() - base_words
    words_by_priority = materialize(
        _with_source_plan(doc_sizes, sources)
        .groupBy(
            "source",
            "own.index",
            _sampling_priority(rate, F.col("draw")).alias("priority"),
        )
        .agg(F.sum("size").alias("words"))
        .dropna(subset="priority")
    )
    is_within_target = F.expr("before + words <= own.missing")
    cutoffs, extra_words = _aggregate_by_source(
        with_prefix_sums(
            words_by_priority, ["priority"], {"before": "words"}, by=["index"]
        ),
        _with_columns(sources, missing=shortfall),
        F.max(F.when(is_within_target, F.col("priority"))),
        F.sum(F.when(is_within_target, F.col("words"))),
    )
    gaps = shortfall - extra_words
    sources = _with_columns(sources, cutoff=cutoffs)

    flagged = _with_source_plan(words_by_priority, sources).withColumn(
        "is_in", F.expr("priority <= own.cutoff")
    )
    nearest_first = F.expr("if(is_in, -priority, priority)")
    near_cutoff = top_n_per_group(
        flagged, ["index", "is_in"], [nearest_first], MARGINAL_DOCUMENTS
    )
    sorted_candidates = F.expr(
        "sort_array(collect_list(struct(position, is_in, priority, words)))"
    )
    swaps = [[] for _ in gaps]
    for index, candidates in (
        near_cutoff.groupBy("index").agg(sorted_candidates).collect()
    ):
        swaps[index] = _find_best_swaps(candidates, gaps[index])
    return _with_columns(sources, swaps=pa.array(swaps, pa.list_(pa.float64())))


def _find_best_swaps(candidates: Sequence[Row], gap: float) -> list[float]:
    """Return the priorities of the candidates to swap across the cutoff to minimise the gap."""
    residuals = np.array([gap])
    for row in candidates:
        residuals = np.concatenate(
            [residuals, residuals + (row.words if row.is_in else -row.words)]
        )
    best_mask = abs(residuals).argmin()
    return [row.priority for bit, row in enumerate(candidates) if best_mask >> bit & 1]


def _with_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def _with_source_plan(
    rows: DataFrame, sources: pa.Table, name: str = "own"
) -> DataFrame:
    """Broadcast join `sources` on `source`, adding the matching row as a struct column."""
    sources_df = rows.sparkSession.createDataFrame(sources).select(
        F.struct("*").alias(name)
    )
    join_condition = F.col("source").cast("string").eqNullSafe(F.col(name).source)
    return rows.join(F.broadcast(sources_df), join_condition, "left")


def _aggregate_by_source(
    rows: DataFrame, sources: pa.Table, *aggregates: Column
) -> np.ndarray:
    """Compute each aggregate per source, in the order of `sources`, replacing nulls with 0."""
    values = np.zeros((len(aggregates), len(sources)))
    summary = _with_source_plan(rows, sources).groupBy("own.index").agg(*aggregates)
    for index, *source_values in summary.collect():
        values[:, index] = [value or 0 for value in source_values]
    return values
