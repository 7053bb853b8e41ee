"""Random-subdomain flood analysis of parsed logs: episodes, source networks and allow lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodmark.functions.domain import source_network
from floodmark.functions.flood_rule import (
    count_queries,
    flagged_count,
    is_flooded,
    tree_prediction,
)
from floodmark.operators.joins import salted_join
from floodmark.operators.ordering import weighted_mode, top_n_with_share, with_run_start
from floodmark.storage.scratch import materialize

ZONE_MINUTE_KEYS = ["minute", "sld"]


def compute_zone_counters(queries: DataFrame) -> DataFrame:
    """Compute the recorded decision tree's counters per zone-minute, additive across logs."""
    return queries.groupBy(ZONE_MINUTE_KEYS).agg(*count_queries())


def build_flood_report(counters: DataFrame) -> DataFrame:
    """Report `queries` and `flagged` for each `compute_zone_counters` row with a flagged query."""
    flagged = flagged_count("n_queries").alias("flagged")
    report = counters.select(
        *ZONE_MINUTE_KEYS, F.col("n_queries").alias("queries"), flagged
    )
    return report.where("flagged > 0")


def flooded_zones(queries: DataFrame) -> DataFrame:
    """Build the flood report with one scan and one shuffle of per-zone counters."""
    return build_flood_report(compute_zone_counters(queries))


def diff_flood_reports(
    previous: DataFrame, current: DataFrame, counters: DataFrame
) -> DataFrame:
    """Return the rows of either flood report with their `change` type and current values.

    `counters` must be those used to build `current`; they supply the query counts of deleted rows.
    """
    change_expr = """
        CASE WHEN earlier IS NULL THEN 'inserted'
             WHEN flagged IS NULL THEN 'deleted'
             WHEN earlier = struct(queries, flagged) THEN 'unchanged'
             ELSE 'updated' END AS change
    """
    previous_values = previous.selectExpr(
        *ZONE_MINUTE_KEYS, "struct(queries, flagged) AS earlier"
    )
    return (
        current.join(previous_values, ZONE_MINUTE_KEYS, "full")
        .join(counters, ZONE_MINUTE_KEYS)
        .selectExpr(
            *ZONE_MINUTE_KEYS,
            "n_queries AS queries",
            "nvl(flagged, 0) AS flagged",
            change_expr
        )
    )


def join_zone_minutes(
    queries: DataFrame, zone_minutes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join queries to `zone_minutes`, using its `queries` column to identify hot keys to salt."""
    key_counts = zone_minutes.withColumnRenamed("queries", "count")
    return salted_join(queries, zone_minutes, ZONE_MINUTE_KEYS, how, key_counts)


def get_flagged_queries(queries: DataFrame, report: DataFrame) -> DataFrame:
    """Return the individual queries counted as `flagged` in `report`, with the report's columns."""
    return join_zone_minutes(queries, report).where(tree_prediction("queries") == 1.0)


def flood_episodes(queries: DataFrame) -> DataFrame:
    """Summarise consecutive flagged minutes per zone: volume, peak, and distinct names and IPs."""
    report = materialize(with_run_start(flooded_zones(queries)))
    episode_keys = ["sld", "first_minute"]
    episode_stats = report.groupBy(episode_keys).agg(
        F.max("minute").alias("last_minute"),
        F.sum("queries").alias("n_queries"),
        F.sum("flagged").alias("n_flagged"),
        weighted_mode("minute", "queries").alias("peak_minute"),
    )
    distinct_counts = (
        get_flagged_queries(queries, report)
        .groupBy(episode_keys)
        .agg(
            F.count_distinct("name").alias("n_names"),
            F.count_distinct("src_ip").alias("n_ips"),
        )
    )
    return episode_stats.join(distinct_counts, episode_keys)


def get_top_source_networks(queries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each zone's `top_n` source networks by flagged query count."""
    flagged = get_flagged_queries(queries, materialize(flooded_zones(queries)))
    networks = (
        flagged.groupBy("sld", "src_ip")
        .count()
        .groupBy("sld", source_network("src_ip").alias("network"))
        .agg(F.sum("count").alias("n_flagged"), F.count("*").alias("n_ips"))
    )
    top_networks = top_n_with_share(
        networks, by="sld", item="network", size="n_flagged", top=top_n
    )
    return top_networks.select(
        "sld", "position", "network", "n_flagged", "n_ips", "share"
    )


def detect_cross_site_floods(queries: DataFrame) -> DataFrame:
    """Detect floods in the combined logs, marking those the busiest `site` would detect alone."""
    per_site = queries.groupBy(*ZONE_MINUTE_KEYS, "site").count()
    combined = per_site.groupBy(ZONE_MINUTE_KEYS).agg(
        F.sum("count").alias("n_queries"),
        F.count("*").alias("n_sites"),
        weighted_mode("site", "count").alias("top_site"),
        F.max("count").alias("top_site_queries"),
    )
    floods = combined.where(is_flooded("n_queries"))
    return floods.withColumn("seen_locally", is_flooded("top_site_queries"))


def build_allow_list(queries: DataFrame, min_addresses: int = 2) -> DataFrame:
    """List names in flooded zones queried by at least `min_addresses` IPs in non-flood minutes."""
    return _get_allowed_names(
        queries, _get_flooded_zone_activity(queries), min_addresses
    )


def simulate_suppression(queries: DataFrame, min_addresses: int = 2) -> DataFrame:
    """Count the queries each flooded zone would drop by enforcing its allow list during floods."""
    zone_minutes = _get_flooded_zone_activity(queries)
    flood_totals = (
        zone_minutes.where("flooded")
        .groupBy("sld")
        .agg(F.count("*").alias("n_minutes"), F.sum("queries").alias("n_queries"))
    )
    allowed_totals = (
        _get_allowed_names(queries, zone_minutes, min_addresses)
        .groupBy("sld")
        .agg(
            F.count("*").alias("n_allowed_names"),
            F.sum("n_flood_queries").alias("n_answered"),
        )
    )
    summary = flood_totals.join(allowed_totals, "sld", "left").fillna(0)
    return summary.selectExpr("*", "n_queries - n_answered AS n_dropped")


def _get_flooded_zone_activity(queries: DataFrame) -> DataFrame:
    """Return query counts for all minutes, `flooded` or not, of zones flooded at least once."""
    return materialize(
        queries.groupBy(ZONE_MINUTE_KEYS)
        .agg(F.count("*").alias("queries"))
        .withColumn("flooded", is_flooded("queries"))
        .withColumn("ever_flooded", F.max("flooded").over(Window.partitionBy("sld")))
        .where("ever_flooded")
    )


def _get_allowed_names(
    queries: DataFrame, zone_minutes: DataFrame, min_addresses: int
) -> DataFrame:
    return (
        join_zone_minutes(queries, zone_minutes)
        .groupBy("sld", "name")
        .agg(
            F.expr("count(DISTINCT if(flooded, NULL, src_ip)) AS n_calm_ips"),
            F.expr("count_if(NOT flooded) AS n_calm_queries"),
            F.expr("count_if(flooded) AS n_flood_queries"),
        )
        .where(F.col("n_calm_ips") >= min_addresses)
    )
