"""Operators on the bipartite graph of source IPs and the zones they query.

Iterations are checkpointed to shared storage, which truncates the lineage and limits recomputation
after an executor failure. Adjacency lists are never collected, as a supernode can be connected to
most of the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.functions import all_not_null
from floodmark.operators import joins
from floodmark.operators.joins import lookup_join, salted_join
from floodmark.storage.scratch import IterationCheckpointer, materialize

# Maps each node type to the edge column that holds its ID.
NODE_TYPE_COLUMNS = {"client": "src_ip", "zone": "sld"}

_CHECKPOINT_INTERVAL = 5


def build_attack_edges(labelled: DataFrame) -> DataFrame:
    """Return one edge per source IP and attacked zone, with its attack count in `n_queries`."""
    attacks = labelled.where("label = 1").where(all_not_null("src_ip", "sld"))
    return attacks.groupBy("src_ip", "sld").agg(F.count("*").alias("n_queries"))


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the degree (`n_links`) of each node, keyed by `kind` and `node`."""
    endpoints = "stack(2, 'client', src_ip, 'zone', sld) AS (kind, node)"
    return (
        edges.selectExpr(endpoints)
        .groupBy("kind", "node")
        .agg(F.count("*").alias("n_links"))
    )


def with_degrees(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep edges with both endpoints in `nodes`, adding degrees `client_links` and `zone_links`."""
    for kind, column in NODE_TYPE_COLUMNS.items():
        degrees = nodes.where(f"kind = '{kind}'").selectExpr(
            f"node AS {column}", "n_links AS count"
        )
        lookup = degrees.withColumnRenamed("count", f"{kind}_links")
        edges = salted_join(edges, lookup, [column], "inner", key_counts=degrees)
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` must have two columns. Uses the large-star/small-star algorithm (Kiveris et al., 2014),
    whose iteration count grows with the logarithm of a component's size rather than its diameter.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)

    def normalise_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.toDF("a", "b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        return checkpointer.materialize(ordered.where("high != low").distinct())

    edges = normalise_edges(edges)
    while True:
        nodes = checkpointer.materialize(
            edges.selectExpr("stack(2, high, low, low, low) AS (node, lower)")
            .groupBy("node")
            .agg(F.min("lower").alias("smallest"), F.count("*").alias("count"))
        )
        if nodes.where("smallest < node AND count > 1").isEmpty():
            return edges.toDF("node", "root")

        low_nodes = nodes.withColumnRenamed("node", "low")
        large_stars = salted_join(
            edges, low_nodes, ["low"], "inner", key_counts=low_nodes
        )
        edges = normalise_edges(large_stars.select("high", "smallest"))

        high_nodes = edges.groupBy("high").agg(
            F.min("low").alias("smallest"), F.expr("count(*) count")
        )
        small_stars = salted_join(
            edges, high_nodes, ["high"], "inner", key_counts=high_nodes
        )
        edges = normalise_edges(
            small_stars.selectExpr("if(low = smallest, high, low)", "smallest")
        )


def find_attack_campaigns(labelled: DataFrame, min_queries: int = 2) -> DataFrame:
    """Group attacked zones that are connected through shared source IPs.

    An edge requires at least `min_queries` attack queries, which excludes one-off spoofed IPs.
    Each IP is first contracted into its lexicographically smallest zone, so connected components
    runs only on the much smaller zone graph.
    """
    edges = materialize(
        build_attack_edges(labelled).where(F.col("n_queries") >= min_queries)
    )
    min_zone_by_ip = edges.groupBy("src_ip").agg(
        F.min("sld").alias("home"), F.count("*").alias("count")
    )
    zone_pairs = materialize(
        salted_join(
            edges, min_zone_by_ip, ["src_ip"], "inner", key_counts=min_zone_by_ip
        )
        .groupBy("sld", "home")
        .agg(
            F.expr("count_if(sld = home) AS n_ips"),
            F.sum("n_queries").alias("n_queries"),
        )
    )
    size_aggs = (F.sum("n_ips").alias("n_ips"), F.sum("n_queries").alias("n_queries"))
    roots = connected_components(zone_pairs.select("sld", "home")).toDF("sld", "root")
    zones = materialize(
        zone_pairs.groupBy("sld")
        .agg(*size_aggs)
        .join(roots, "sld", "left")
        .withColumn("campaign", F.coalesce("root", "sld"))
    )
    campaigns = zones.groupBy("campaign").agg(F.count("*").alias("n_zones"), *size_aggs)
    members = salted_join(zones.select("sld", "campaign"), campaigns, ["campaign"])
    return members.select("sld", *campaigns.columns)


def attack_core(labelled: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the nodes in the k-core of the attack graph, where k is `min_degree`.

    Nodes below `min_degree` are pruned until convergence, with no iteration limit. The first pass
    removes the many one-off spoofed IPs and materializes the remaining edges. Later iterations
    only decrement the degrees of the removed nodes' neighbours.
    """
    meets_min_degree = F.col("n_links") >= min_degree
    all_edges = materialize(build_attack_edges(labelled).select("src_ip", "sld"))
    initial_nodes = materialize(compute_degrees(all_edges).where(meets_min_degree))
    edges = materialize(with_degrees(all_edges, initial_nodes).select("src_ip", "sld"))
    stack_args = "'client', src_ip, 'zone', sld, 'zone', sld, 'client', src_ip"
    directed_edges = edges.selectExpr(
        f"stack(2, {stack_args}) AS (kind, node, other_kind, other)"
    )

    checkpointer = IterationCheckpointer(labelled.sparkSession)
    node_keys = ["kind", "node"]
    nodes = checkpointer.materialize(compute_degrees(edges))
    while not (
        removed_nodes := nodes.where(~meets_min_degree).select(node_keys)
    ).isEmpty():
        removed_edges = lookup_join(
            directed_edges, removed_nodes, node_keys, "left_semi"
        )
        decrements = (
            removed_edges.groupBy("other_kind", "other")
            .count()
            .toDF(*node_keys, "n_lost")
        )
        remaining = nodes.where(meets_min_degree).join(decrements, node_keys, "left")
        nodes = checkpointer.materialize(
            remaining.selectExpr(*node_keys, "n_links - nvl(n_lost, 0) n_links")
        )
    core = nodes.withColumnRenamed("n_links", "core_links")
    return core.join(initial_nodes.withColumnRenamed("n_links", "all_links"), node_keys)


def propagate_risk(
    queries: DataFrame,
    attacked_zones: DataFrame,
    steps: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Compute a `risk` score per node using personalised PageRank seeded with `attacked_zones`.

    Seed zones start with equal scores that sum to 1. In each iteration, every node distributes its
    score evenly among its neighbours, except for the `restart_prob` fraction, which returns to the
    seeds.
    """
    client_zone_pairs = materialize(queries.select("src_ip", "sld").distinct())
    edges = client_zone_pairs.where("sld != ''")
    attacked_nodes = attacked_zones.selectExpr(
        "'zone' AS kind", "sld AS node", "true AS is_listed"
    )
    nodes = compute_degrees(edges).join(
        attacked_nodes.distinct(), ["kind", "node"], "left"
    )
    nodes = materialize(nodes.fillna({"is_listed": False}))
    salted_edges = materialize(_build_salted_edges(with_degrees(edges, nodes)))

    seeds = nodes.where("is_listed").drop("is_listed")
    scores = initial_scores = seeds.withColumn("risk", F.lit(1 / max(seeds.count(), 1)))
    restart_scores = initial_scores.withColumn("risk", F.col("risk") * restart_prob)
    contribution = (F.col("risk") / F.col("n_links") * (1 - restart_prob)).alias("risk")
    all_salts = F.expr(
        f"explode(sequence(0, {_salt_bucket_count_sql('n_links')} - 1)) AS slice"
    )
    for step in range(1, steps + 1):
        outgoing = scores.select("kind", "node", contribution, all_salts)
        incoming = salted_edges.join(outgoing, ["kind", "node", "slice"]).select(
            "target.*", "risk"
        )
        scores = (
            incoming.unionByName(restart_scores)
            .groupBy(seeds.columns)
            .agg(F.expr("sum(risk) risk"))
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return nodes.join(scores.drop("n_links"), ["kind", "node"], "left").fillna(
        {"risk": 0.0}
    )


def _salt_bucket_count_sql(degree_col: str) -> str:
    return f"ceil({degree_col} / {joins.ROWS_PER_SLICE})"


def _build_salted_edges(edges: DataFrame) -> DataFrame:
    """Return both directions of each edge, salting high-degree nodes once for all iterations."""

    def build_edge_sql(source: str, target: str) -> str:
        return f"""
            '{source}', {NODE_TYPE_COLUMNS[source]},
            pmod(xxhash64({NODE_TYPE_COLUMNS[target]}), {_salt_bucket_count_sql(f"{source}_links")}),
            named_struct('kind', '{target}', 'node', {NODE_TYPE_COLUMNS[target]}, 'n_links', {target}_links)
        """

    stack_args = (
        f"{build_edge_sql('client', 'zone')}, {build_edge_sql('zone', 'client')}"
    )
    return edges.selectExpr(f"stack(2, {stack_args}) AS (kind, node, slice, target)")
