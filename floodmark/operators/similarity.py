"""Set similarity join to find zones attacked from largely the same source IPs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodmark.operators.graphs import compute_degrees, with_degrees
from floodmark.operators.joins import salted_join
from floodmark.storage.scratch import materialize

# Number of hash buckets used to break ties between equally frequent IPs.
_TIE_BREAK_BUCKETS = 64
# Prevents floating-point error from pruning a pair that lies exactly on a bound.
_TOLERANCE_FACTOR = 1 - 1e-9


def find_similar_zones(
    edges: DataFrame, min_similarity: float = 0.5, min_sources: int = 10
) -> DataFrame:
    """Return all zone pairs whose `src_ip` sets have exact Jaccard similarity >= `min_similarity`.

    `edges` must have one row per source IP and zone. Identical IP sets are deduplicated before
    comparison. Prefix filtering (Xiao et al., 2008) avoids comparing every pair of overlapping
    sets: similar sets must share one of their rarest IPs, so an IP that attacks every zone does
    not generate candidate pairs.
    """
    edges = materialize(edges.select("src_ip", "sld"))
    zones = edges.groupBy("sld").agg(F.count("*").alias("count"), _set_fingerprint())
    zones = materialize(zones.where(F.col("count") >= min_sources))
    ip_sets = zones.groupBy("set", "count").agg(
        F.min("sld").alias("sld"), F.expr("count(*) n_zones")
    )
    set_edges = salted_join(edges, ip_sets, ["sld"], "inner", key_counts=zones)
    set_edges = materialize(set_edges.selectExpr("src_ip", "set AS sld"))

    identical_pairs = ip_sets.where("n_zones > 1").selectExpr(
        "set AS small", "set AS large", "count AS n_shared", "1.0D AS similarity"
    )
    pairs = materialize(
        _find_similar_sets(set_edges, min_similarity).unionByName(identical_pairs)
    )
    for side in ("small", "large"):
        members = zones.selectExpr(f"set AS {side}", f"sld AS {side}_zone")
        output_counts = ip_sets.selectExpr(
            f"set AS {side}", "n_zones * n_zones AS count"
        )
        pairs = _fan_out_join(members, pairs, side, output_counts)
    return pairs.where("small != large OR small_zone < large_zone").selectExpr(
        "least(small_zone, large_zone) AS sld_a",
        "greatest(small_zone, large_zone) AS sld_b",
        "n_shared",
        "similarity",
    )


def _set_fingerprint() -> Column:
    """Return the aggregate `set`, an order-independent 128-bit fingerprint of distinct IPs."""
    sums = (
        F.sum(F.xxhash64(F.lit(seed), "src_ip").cast("decimal(38, 0)"))
        for seed in (1, 2)
    )
    return F.md5(F.concat_ws(",", *sums)).alias("set")


def _find_similar_sets(edges: DataFrame, min_similarity: float) -> DataFrame:
    """Return similar (`small`, `large`) set pairs. In `edges`, `sld` holds the set fingerprint."""
    # An IP that appears in only one set counts towards its size but never towards an intersection.
    nodes = materialize(compute_degrees(edges).where("kind = 'zone' OR n_links > 1"))
    shared_edges = materialize(with_degrees(edges, nodes))
    candidates = materialize(
        _generate_candidate_pairs(shared_edges, min_similarity * _TOLERANCE_FACTOR)
    )
    jaccard_sql = "n_shared / (small_size + large_size - n_shared) AS similarity"
    overlaps = _count_shared_sources(candidates, shared_edges).selectExpr(
        "small", "large", "n_shared", jaccard_sql
    )
    return overlaps.where(F.col("similarity") >= min_similarity)


def _apply_prefix_filter(shared_edges: DataFrame, threshold: float) -> DataFrame:
    """Return each zone's prefix: the edges that could hold its rarest IP shared with a similar zone.

    `remaining` counts the zone's edges at or after that rank. Edges are ranked by IP bucket rather
    than individually, so the window runs over a small histogram even for a zone with millions of
    source IPs.
    """
    sort_key = F.col("client_links") * _TIE_BREAK_BUCKETS + F.pmod(
        F.xxhash64("src_ip"), _TIE_BREAK_BUCKETS
    )
    ranked = shared_edges.withColumn("rarity", sort_key)
    suffix_window = Window.partitionBy("sld").orderBy(F.desc("rarity"))
    histogram = ranked.groupBy("sld", "rarity").count()
    buckets = histogram.withColumn(
        "remaining", F.sum("count").over(suffix_window)
    ).drop("count")
    with_remaining = salted_join(
        ranked, buckets, ["sld", "rarity"], "inner", key_counts=histogram
    )
    prefixes = with_remaining.where(
        F.col("remaining") >= F.col("zone_links") * threshold
    )
    return prefixes.select("src_ip", "sld", "zone_links", "remaining")


def _generate_candidate_pairs(shared_edges: DataFrame, threshold: float) -> DataFrame:
    """Return (`small`, `large`) zone pairs with enough remaining edges to reach `threshold`."""
    prefixes = materialize(_apply_prefix_filter(shared_edges, threshold))
    overlap_ratio = threshold / (1 + threshold)
    large_prefixes = prefixes.toDF("src_ip", "large", "large_size", "large_left")
    small_prefixes = prefixes.toDF("src_ip", "small", "small_size", "small_left").where(
        F.col("small_left") >= F.col("small_size") * 2 * overlap_ratio
    )
    output_counts = prefixes.groupBy("src_ip").agg(
        F.pow(F.count("*"), 2).alias("count")
    )
    min_overlap = (F.col("small_size") + F.col("large_size")) * overlap_ratio
    return (
        _fan_out_join(large_prefixes, small_prefixes, "src_ip", output_counts)
        .where("small_size < large_size OR (small_size = large_size AND small < large)")
        .where(F.least("small_left", "large_left") >= min_overlap)
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )


def _count_shared_sources(candidates: DataFrame, shared_edges: DataFrame) -> DataFrame:
    """Compute the intersection size `n_shared` by probing the larger set with the smaller's IPs."""
    sources = shared_edges.select("sld", "src_ip")
    output_counts = candidates.groupBy("small").agg(F.sum("small_size").alias("count"))
    probes = _fan_out_join(
        sources.toDF("small", "src_ip"), candidates, "small", output_counts
    )
    matches = probes.join(
        sources.toDF("large", "src_ip"), ["large", "src_ip"], "left_semi"
    )
    return matches.groupBy(candidates.columns).agg(F.count("*").alias("n_shared"))


def _fan_out_join(
    left: DataFrame, right: DataFrame, join_key: str, output_counts: DataFrame
) -> DataFrame:
    """Run a high fan-out inner join; `output_counts` holds the `count` of output rows per key.

    Spark sizes tasks by their input, so both sides are explicitly repartitioned across the cluster.
    """
    n_partitions = left.sparkSession.sparkContext.defaultParallelism
    left, right = (df.repartition(n_partitions, *df.columns) for df in (left, right))
    return salted_join(
        left, right, [join_key], "inner", key_counts=output_counts, expands=True
    )
