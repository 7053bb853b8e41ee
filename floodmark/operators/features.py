"""Classifier features shared by training, batch scoring and streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodmark.functions import all_not_null
from floodmark.functions.domain import forward_lookup_flag, name_depth, nameserver_flag
from floodmark.operators.joins import find_hot_keys, hot_key_broadcast_join, salted_join
from floodmark.operators.rates import (
    client_rate_measures,
    client_rates,
    zone_rate_measures,
    zone_rates,
)

# Classifier inputs, in order. `ZONE_FEATURES` replaces the client's rate with the zone's name
# and IP counts, so it cannot detect amplification.
FEATURES = ("gpm", "ipc", "name_len", "name_lvl", "is_arpa", "is_ns", "score")
ZONE_FEATURES = (
    "gpm",
    "nsp",
    "ipsp",
    "name_len",
    "name_lvl",
    "is_arpa",
    "is_ns",
    "score",
)

NUMERIC_FEATURES = ("gpm", "ipc", "name_len", "name_lvl", "score")
ALL_FEATURES = (
    "gpm",
    "nsp",
    "ipsp",
    "ipc",
    "name_len",
    "name_lvl",
    "is_ns",
    "score",
    "is_arpa",
)


def with_name_features(queries: DataFrame) -> DataFrame:
    """Add the row-level features derived from the query name."""
    return queries.withColumns(
        {
            "name_len": F.length("name"),
            "name_lvl": name_depth("name"),
            "is_ns": nameserver_flag("thirdld"),
            "is_arpa": forward_lookup_flag("sld"),
        }
    )


def with_rates(df: DataFrame, queries: DataFrame, period: str) -> DataFrame:
    """Add zone and client rates to `df`, computed from `queries` per period.

    The rates are aggregated and joined back, because a window would put a flooded zone's whole
    minute into one task.
    """
    for key, compute_rates in (("sld", zone_rates), ("src_ip", client_rates)):
        rates = compute_rates(queries.where(all_not_null(period)), period).drop(
            "n_queries"
        )
        # Reference every rate so both uses of `rates` share the same plan, scan and shuffle.
        key_counts = rates.withColumn(
            "count", F.exp(F.array_max(F.array(*rates.columns[2:])))
        )
        df = salted_join(df, rates, [period, key], key_counts=key_counts)
    return df


def with_windowed_rates(queries: DataFrame, period: str) -> DataFrame:
    """Add the `with_rates` columns to `queries` in one shuffle. Each period must fit in a task."""
    # Spark normalises floating-point window keys, which would cause an extra shuffle.
    df = queries.repartition(F.hash(period)).withColumn("_period", F.hash(period))
    # Process zones last, because output clustered by zone compresses best.
    for key, measures in (
        ("src_ip", client_rate_measures),
        ("sld", zone_rate_measures),
    ):
        # The leading hash resolves most sort comparisons.
        window = Window.partitionBy(F.xxhash64(period, key), "_period", period, key)
        windowed = df.select("*", *measures(window)[1:])
        rate_columns = windowed.columns[len(df.columns) :]
        df = windowed.withColumns(
            {c: F.when(all_not_null(period, key), F.col(c)) for c in rate_columns}
        )
    return df.drop("_period")


def with_name_score(
    queries: DataFrame, scores: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add the `score` of the lower-cased name, or 0.0 if it is missing from `scores`.

    If `scores` has an `n_rows` column, it is used to identify hot keys without recounting.
    """
    join_keys = [*within, "_lower_name"]
    scores = scores.withColumnRenamed("name", "_lower_name")
    nonzero_scores = scores.where("score != 0").select(*join_keys, "score")
    keyed_queries = queries.withColumn("_lower_name", F.lower("name"))
    if "n_rows" in scores.columns:
        key_counts = scores.withColumnRenamed("n_rows", "count")
        scored = hot_key_broadcast_join(
            keyed_queries, nonzero_scores, join_keys, key_counts
        )
    else:
        scored = salted_join(keyed_queries, nonzero_scores, join_keys)
    return scored.fillna({"score": 0.0}).drop("_lower_name")


def with_features(
    queries: DataFrame, scores: DataFrame, period: str = "min"
) -> DataFrame:
    """Add `ALL_FEATURES` to queries covering complete minutes, keeping exactly one row per query.

    `period` is the minute column. If `scores` also has it, scores are joined per minute. Minutes
    too large for one task get their rates from salted joins; the rest use windows in one shuffle.
    """
    within = [period] if period in scores.columns else []
    # Add name features first, so the domain level columns they read need not be shuffled.
    queries = with_name_features(queries)

    def enrich_with_windows(df: DataFrame) -> DataFrame:
        return with_windowed_rates(with_name_score(df, scores, within), period)

    def enrich_with_joins(df: DataFrame) -> DataFrame:
        return with_rates(with_name_score(df, scores, within), df, period)

    hot_periods = find_hot_keys(queries, period)
    if hot_periods is None:
        return enrich_with_joins(queries)
    if not hot_periods:
        return enrich_with_windows(queries)
    in_hot_periods = F.col(period).isin(
        [value for value in hot_periods if value is not None]
    )
    is_hot = F.when(F.isnull(period), None in hot_periods).otherwise(in_hot_periods)
    return enrich_with_windows(queries.where(~is_hot)).unionByName(
        enrich_with_joins(queries.where(is_hot))
    )


def select_feature_columns(
    df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the columns of a stored feature table, followed by any `extra_columns`."""
    return df.select("min", "id", "sld", "name", *ALL_FEATURES, "label", *extra_columns)
