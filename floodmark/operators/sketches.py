"""Sketch-based approximate aggregations, for when a flood makes exact counting expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.functions import all_not_null
from floodmark.operators.joins import lookup_join
from floodmark.operators.rates import explode_domain_levels

# 2^13 HyperLogLog registers: at most 8 KiB, a standard error near 1%, and exact at low cardinality.
SKETCH_LOG_SIZE = 13

# Three names per Bloom filter word on average, six bits each: a false positive rate of about 0.15%.
NAMES_PER_WORD = 3
BITS_PER_NAME = 6

# A frequent-items sketch of this size has a count error of at most 0.025% of the rows.
MAX_TRACKED_ITEMS = 10_000

# A KLL quantile sketch of this size has a rank error of at most about 0.03%.
QUANTILE_SKETCH_SIZE = 10_000

# Global sketches are pre-merged within these groups so that no single task receives them all.
_MERGE_GROUP = "spark_partition_id() % 256 AS merge_group"


def build_cardinality_sketches() -> list[Column]:
    """Return aggregate expressions for `n_queries` and mergeable HLL sketches `names` and `ips`."""
    return [
        F.count("*").alias("n_queries"),
        F.hll_sketch_agg("name", SKETCH_LOG_SIZE).alias("names"),
        F.hll_sketch_agg("src_ip", SKETCH_LOG_SIZE).alias("ips"),
    ]


def merge_cardinality_sketches() -> list[Column]:
    """Return aggregate expressions that merge rows produced by `build_cardinality_sketches`."""
    return [
        F.sum("n_queries").alias("n_queries"),
        F.hll_union_agg("names").alias("names"),
        F.hll_union_agg("ips").alias("ips"),
    ]


def with_cardinality_estimates(sketches_df: DataFrame) -> DataFrame:
    """Replace the `names` and `ips` sketches with their estimates, `n_names` and `n_ips`."""
    estimates = {
        "n_names": F.hll_sketch_estimate("names"),
        "n_ips": F.hll_sketch_estimate("ips"),
    }
    return sketches_df.withColumns(estimates).drop("names", "ips")


def approx_count_distinct_by_level(queries_df: DataFrame) -> DataFrame:
    """Estimate distinct names and source IPs per minute and domain, at every domain level."""
    by_domain = explode_domain_levels(queries_df).groupBy("minute", "level", "domain")
    return with_cardinality_estimates(by_domain.agg(*build_cardinality_sketches()))


def hourly_zone_sketches(queries_df: DataFrame) -> DataFrame:
    """Build cardinality sketches per zone and `hour` (hours since the Unix epoch)."""
    hour = F.floor(F.col("minute") / 60).alias("hour")
    return queries_df.groupBy(hour, "sld").agg(*build_cardinality_sketches())


def roll_up_zone_cardinalities(sketches_df: DataFrame) -> DataFrame:
    """Roll up `hourly_zone_sketches` into hourly, daily and overall cardinalities per zone."""
    grains_expr = "stack(2, 'day', floor(hour / 24), 'all', 0L) AS (grain, period)"
    rollup_df = (
        sketches_df.selectExpr("*", grains_expr)
        .groupBy("grain", "period", "sld")
        .agg(*merge_cardinality_sketches())
    )
    hourly_df = sketches_df.withColumnRenamed("hour", "period").withColumn(
        "grain", F.lit("hour")
    )
    return with_cardinality_estimates(rollup_df.unionByName(hourly_df))


def find_heavy_hitters(queries_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the names, zones and source IPs that account for at least `min_share` of the traffic.

    Items down to 90% of that share may also be returned. Each task keeps one bounded sketch per
    dimension, and only those sketches are shuffled.
    """
    threshold = 0.9 * min_share
    capacity = max(MAX_TRACKED_ITEMS, math.ceil(50 / min_share))
    items_df = (
        queries_df.select(F.lower("name").alias("name"), "sld", "src_ip")
        .unpivot([], ["name", "sld", "src_ip"], "dimension", "item")
        .where(all_not_null("item"))
        .selectExpr("*", _MERGE_GROUP)
    )
    merged_df = (
        items_df.groupBy("dimension", "merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(item, {capacity}) AS sketch"),
        )
        .groupBy("dimension")
        .agg(
            F.sum("n").alias("n"),
            F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        )
    )
    candidates_expr = (
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))"
    )
    return (
        merged_df.selectExpr("dimension", "n", candidates_expr)
        .where(F.col("count") >= F.col("n") * threshold)
        .selectExpr("dimension", "item", "count AS estimate")
    )


def compute_quantile_boundaries(
    df: DataFrame, features: Sequence[str], bins: int = 32
) -> DataFrame:
    """Estimate boundaries of `bins` equal-frequency bins per feature, skipping all-null ones."""
    sketch_structs = (
        F.struct(
            F.lit(feature).alias("feature"),
            F.count(feature).alias("n"),
            F.expr(
                f"kll_sketch_agg_double(double({feature}), {QUANTILE_SKETCH_SIZE}) AS sketch"
            ),
        )
        for feature in features
    )
    probabilities = ", ".join(f"{i / bins}D" for i in range(1, bins))
    merge_expr = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"
    quantiles = F.expr(
        f"kll_sketch_get_quantile_double({merge_expr}, array({probabilities})) AS cuts"
    )
    return (
        df.selectExpr(*features, _MERGE_GROUP)
        .groupBy("merge_group")
        .agg(F.array(*sketch_structs).alias("summaries"))
        .select(F.inline("summaries"))
        .where("n > 0")
        .groupBy("feature")
        .agg(F.sum("n").alias("n_values"), quantiles)
        .select("feature", "n_values", F.posexplode("cuts"))
        .selectExpr("feature", "pos + 1 AS cut_no", "n_values", "col AS cut")
    )


def compute_bloom_filter_size(names_df: DataFrame) -> int:
    """Return the number of 64-bit words needed for a Bloom filter of the given names."""
    n_distinct = names_df.agg(F.approx_count_distinct(F.lower("name"))).first()[0]
    return n_distinct // NAMES_PER_WORD + 1


def build_bloom_filter(names_df: DataFrame, n_words: int) -> DataFrame:
    """Build a blocked Bloom filter of the lower-cased names, as rows of `word` index and `bits`.

    All bits for a name fall in one word, so the filter can be built with an aggregation and probed
    with a join, and never has to fit on one machine.
    """
    masks_df = names_df.where(all_not_null("name")).withColumns(
        _bloom_word_and_mask(F.lower("name"), n_words)
    )
    return masks_df.groupBy("word").agg(F.bit_or("mask").alias("bits"))


def unknown_names(
    queries_df: DataFrame, bloom_filter_df: DataFrame, n_words: int
) -> DataFrame:
    """Count each zone's distinct names and those that are definitely not in the Bloom filter."""
    names_df = queries_df.select("sld", "name").distinct()
    masks_df = names_df.withColumns(_bloom_word_and_mask(F.col("name"), n_words)).drop(
        "name"
    )
    joined_df = lookup_join(masks_df, bloom_filter_df, ["word"])
    return joined_df.groupBy("sld").agg(
        F.count("*").alias("n_names"),
        F.expr("count_if((nvl(bits, 0) & mask) != mask) AS n_unknown"),
    )


def _bloom_word_and_mask(name: Column, n_words: int) -> dict[str, Column]:
    word_hash = F.xxhash64(name)
    bit_hash = F.xxhash64(word_hash)
    mask = one = F.lit(1).cast("bigint")
    for index in range(BITS_PER_NAME):
        position = F.pmod(F.shiftright(bit_hash, 6 * index), 64).cast("int")
        bit = F.call_function("shiftleft", one, position)
        mask = mask.bitwiseOR(bit) if index else bit
    return {"word": F.pmod(word_hash, n_words), "mask": mask}
