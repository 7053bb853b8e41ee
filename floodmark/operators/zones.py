"""Time-series analysis of per-zone traffic.

Every window here runs over per-minute counts, so its size is bounded by the time range of the
data, regardless of the zone's query volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodmark.functions import all_not_null
from floodmark.operators.ordering import top_n_with_share
from floodmark.operators.rates import zone_rates

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def _count_by_zone_minute(queries_df: DataFrame) -> DataFrame:
    return zone_rates(queries_df).select("minute", "sld", "n_queries")


def detect_rate_spikes(
    queries_df: DataFrame, lookback: int = 5, min_queries: int = 8
) -> DataFrame:
    """Find minutes where a zone's query count exceeds its total for the prior `lookback` minutes.

    The earliest minutes of the input lack a full lookback window and are excluded.
    """
    lookback_window = (
        Window.partitionBy("sld").orderBy("minute").rangeBetween(-lookback, -1)
    )
    first_minute = queries_df.agg(F.min("minute")).scalar()
    n_queries = F.col("n_queries")
    n_before = F.col("n_before")
    return (
        _count_by_zone_minute(queries_df)
        .withColumn("n_before", F.zeroifnull(F.sum(n_queries).over(lookback_window)))
        .where(
            (n_queries >= min_queries)
            & (n_queries > n_before)
            & (F.col("minute") >= first_minute + lookback)
        )
        .withColumn("ratio", F.try_divide(n_queries, n_before / lookback))
    )


def get_top_zones(queries_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` zones by query count per minute, with their share of its traffic."""
    counts_df = _count_by_zone_minute(queries_df)
    top_df = top_n_with_share(
        counts_df, by="minute", item="sld", size="n_queries", top=top_n
    )
    return top_df.select("minute", "position", "sld", "n_queries", "share")


def compute_name_novelty(queries_df: DataFrame) -> DataFrame:
    """Count distinct names, first-seen names and names queried only once, per minute and zone."""
    name_window = Window.partitionBy("sld", "name")
    name_counts_df = (
        queries_df.where(all_not_null("name", "sld"))
        .groupBy("minute", "sld", F.lower("name").alias("name"))
        .count()
        .withColumn("is_new", F.col("minute") == F.min("minute").over(name_window))
        .withColumn("is_once", F.sum("count").over(name_window) == 1)
    )
    return name_counts_df.groupBy("minute", "sld").agg(
        F.count("*").alias("n_names"),
        F.count_if("is_new").alias("n_new"),
        F.count_if("is_once").alias("n_once"),
        (F.count_if("is_new") / F.count("*")).alias("new_share"),
    )


def compute_robust_baseline(queries_df: DataFrame, n_sigma: int = 3) -> DataFrame:
    """Compute each zone's baseline query rate by iterative sigma clipping of per-minute counts.

    Only high outliers are removed, so the retained minutes are always those up to a cutoff count.
    Cumulative sums give the moments at every cutoff, and one descending scan of the cutoffs
    replaces repeated table scans. A zone with q queries has fewer than sqrt(2q) distinct counts.
    """
    histogram_df = _count_by_zone_minute(queries_df).groupBy("sld", "n_queries").count()
    rate = F.col("n_queries").cast(_EXACT_DECIMAL_TYPE)
    n_minutes = F.col("count")
    cumulative_window = Window.partitionBy("sld").orderBy("n_queries")
    cutoff_stats = F.struct(
        F.col("n_queries").alias("top"),
        F.sum(n_minutes).over(cumulative_window).alias("n"),
        F.sum(n_minutes * rate).over(cumulative_window).alias("total"),
        F.sum(n_minutes * rate * rate).over(cumulative_window).alias("squares"),
    )
    cutoffs_df = (
        histogram_df.select("sld", cutoff_stats.alias("cut"))
        .groupBy("sld")
        .agg(F.sort_array(F.collect_list("cut"), asc=False).alias("cuts"))
    )
    return cutoffs_df.withColumn(
        "clipped", _sigma_clip(F.col("cuts"), n_sigma)
    ).selectExpr(
        "sld",
        "cuts[0].n AS n_minutes",
        "clipped.kept.n AS n_kept",
        "clipped.passes AS n_rounds",
        "double(clipped.kept.total) / clipped.kept.n AS baseline",
        "clipped.kept.top AS max_kept",
    )


def _sigma_clip(cutoffs: Column, n_sigma: int) -> Column:
    """Scan the descending `cutoffs` until no outliers remain, counting the clipping iterations."""

    def is_outlier(count: Column, stats: Column) -> Column:
        # count > mean + n_sigma * stddev, rearranged to use exact integer arithmetic
        scaled_diff = stats["n"].cast(_EXACT_DECIMAL_TYPE) * count - stats["total"]
        scaled_variance = (
            stats["n"] * stats["squares"] - stats["total"] * stats["total"]
        )
        return (scaled_diff > 0) & (
            scaled_diff * scaled_diff > n_sigma**2 * scaled_variance
        )

    def start_iteration(stats: Column, n_iterations: Column) -> Column:
        has_outliers = is_outlier(stats["top"], stats)
        return F.struct(
            stats.alias("kept"),
            (n_iterations + has_outliers.cast("int")).alias("passes"),
            (~has_outliers).alias("is_final"),
        )

    def update_state(state: Column, cutoff: Column) -> Column:
        should_skip = state["is_final"] | is_outlier(cutoff["top"], state["kept"])
        return F.when(should_skip, state).otherwise(
            start_iteration(cutoff, state["passes"])
        )

    return F.aggregate(cutoffs, start_iteration(cutoffs[0], F.lit(0)), update_state)
