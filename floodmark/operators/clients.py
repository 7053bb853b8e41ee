"""Source IP analysis of parsed logs: resolvers, bots and amplification victims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.functions.flood_rule import tree_prediction
from floodmark.operators.floods import flooded_zones, join_zone_minutes
from floodmark.operators.ordering import weighted_mode
from floodmark.storage.scratch import materialize

# The query type that requests every record for a name, producing the largest response.
LARGE_ANSWER_TYPE = "ANY"


def find_amplification_victims(queries: DataFrame, min_queries: int = 20) -> DataFrame:
    """Find minutes in which a source IP sends `min_queries` or more, at least half of type ANY.

    The source IP is spoofed, so it identifies the victim.
    """
    group_keys = ["minute", "src_ip"]
    dimensions = ["sld", "ns_ip", "src_port"]
    # Count per zone, server and port in one pass; in each row the other two dimensions are null.
    per_dimension = queries.groupingSets(
        [[*group_keys, dimension] for dimension in dimensions], *group_keys, *dimensions
    ).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("qtype") == LARGE_ANSWER_TYPE).alias("n_large"),
    )
    per_client = per_dimension.groupBy(group_keys).agg(
        F.expr("sum(n) FILTER (WHERE sld IS NOT NULL) AS n_queries"),
        F.expr("sum(n_large) FILTER (WHERE sld IS NOT NULL) AS n_any"),
        F.count("sld").alias("n_zones"),
        F.count("ns_ip").alias("n_servers"),
        weighted_mode("src_port", "n").alias("top_port"),
    )
    return per_client.where(F.col("n_queries") >= min_queries).where(
        "2 * n_any >= n_queries"
    )


def aggregate_client_activity(queries: DataFrame) -> DataFrame:
    """Count queries and distinct names, zones, minutes and ports per source IP."""
    # Each name has one zone, so zones are counted over the distinct names instead of all queries.
    dimensions = [["name", "sld"], ["minute"], ["src_port"]]
    per_dimension = queries.groupingSets(
        [["src_ip", *cols] for cols in dimensions],
        "src_ip",
        "name",
        "sld",
        "minute",
        "src_port",
    ).count()
    return per_dimension.groupBy("src_ip").agg(
        F.expr("sum(count) FILTER (WHERE minute IS NOT NULL) AS n_queries"),
        F.count("name").alias("n_names"),
        F.count_distinct("sld").alias("n_zones"),
        F.count("minute").alias("n_minutes"),
        F.count("src_port").alias("n_ports"),
    )


def client_profiles(queries: DataFrame) -> DataFrame:
    """Extend `aggregate_client_activity` with peak queries per minute and flagged query counts."""
    enriched_queries = join_zone_minutes(
        queries, materialize(flooded_zones(queries)), "left"
    )
    query_stats = (
        enriched_queries.groupBy("src_ip", "minute")
        .agg(
            F.count("*").alias("n"),
            F.count_if(tree_prediction("queries") == 1.0).alias("hits"),
        )
        .groupBy("src_ip")
        .agg(
            F.sum("n").alias("n_queries"),
            F.count("*").alias("n_minutes"),
            F.max("n").alias("peak_queries"),
            F.sum("hits").alias("n_flagged"),
        )
    )
    client_activity = aggregate_client_activity(queries)
    profiles = client_activity.drop("n_queries", "n_minutes").join(
        query_stats, "src_ip"
    )
    return profiles.select(*client_activity.columns, "peak_queries", "n_flagged")
