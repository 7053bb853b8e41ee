"""Compare graph operators with brute-force results, including graphs that need many iterations."""

import itertools
import random
from collections import Counter

import pytest
from pytest import approx

from floodmark.operators import graphs
from floodmark.operators.similarity import find_similar_zones
from floodmark.sources.schemas import ZONES
from tests.helpers import make_df, collect_sorted_rows

EDGES_SCHEMA = "src_ip string, sld string"


def attacks(spark, edges):
    return make_df(spark, edges, EDGES_SCHEMA).selectExpr("*", "1.0D AS label")


def test_long_chain_is_one_connected_component(spark):
    chain = random.Random(2).sample(range(100, 400), 300)
    edges = [*itertools.pairwise(chain), (1, 2), (2, 1), (3, 3), (9, 8), (9, 7)]
    components_df = graphs.connected_components(
        make_df(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(components_df) == [
        (2, 1),
        (8, 7),
        (9, 7),
        *((node, 100) for node in range(101, 400)),
    ]


def test_campaigns_require_repeated_edges_and_distinguish_node_types(
    spark, as_if_large
):
    repeated_edges = [("1", "c"), ("1", "b"), ("2", "c"), ("2", "a"), ("a", "d")]
    hub_edges = [("hub", f"z{i}") for i in range(9)]
    campaigns_df = graphs.find_attack_campaigns(
        attacks(spark, (repeated_edges + hub_edges) * 2 + [("1", "d")])
    )
    assert collect_sorted_rows(campaigns_df) == [
        *((zone, "a", 3, 2, 8) for zone in "abc"),
        ("d", "d", 1, 1, 2),
        *((zone, "z0", 9, 1, 18) for _, zone in hub_edges),
    ]


def test_attack_core_matches_sequential_k_core_peeling(spark):
    biclique_edges = [(str(a), str(b)) for a in range(3) for b in range(3)]
    # Removals cascade from the end of this chain: each node is pruned only after the one beyond it.
    chain_edges = [(str(n), str(m)) for n in range(3, 6) for m in (n - 1, n, n + 1)] + [
        ("2", "3")
    ]

    def compute_degrees(edges):
        return Counter(
            node for ip, zone in edges for node in (("client", ip), ("zone", zone))
        )

    core_edges, initial_degrees = biclique_edges + chain_edges, compute_degrees(
        biclique_edges + chain_edges
    )
    while low_degree_nodes := [
        node for node, degree in compute_degrees(core_edges).items() if degree < 3
    ]:
        core_edges = [
            edge
            for edge in core_edges
            if low_degree_nodes[0] not in zip(("client", "zone"), edge)
        ]
    expected = sorted(
        (*node, degree, initial_degrees[node])
        for node, degree in compute_degrees(core_edges).items()
    )
    assert (
        collect_sorted_rows(
            graphs.attack_core(attacks(spark, biclique_edges * 2 + chain_edges))
        )
        == expected
        != []
    )


def test_graph_without_k_core_or_seed_zones(spark):
    edges = [("1", "a"), ("2", "a"), ("2", "")]
    assert graphs.attack_core(attacks(spark, edges)).count() == 0
    risks_df = graphs.propagate_risk(
        make_df(spark, edges, EDGES_SCHEMA), make_df(spark, ["1"], ZONES), steps=2
    )
    assert collect_sorted_rows(risks_df, "node", "risk") == [
        ("1", 0.0),
        ("2", 0.0),
        ("a", 0.0),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_zones_match_all_pairs_jaccard(spark, as_if_large, threshold):
    rng = random.Random(4)
    ips_by_zone = {
        f"zone{n}": {
            "everywhere",
            *(f"{n % 3}.{rng.randrange(22)}" for _ in range(8 + n)),
        }
        for n in range(45)
    }
    ips_by_zone |= {"half": set("abcdefghij"), "whole": set("abcdefghijklmnopqrst")}
    ips_by_zone |= {f"copy{n}": ips_by_zone["zone20"] for n in range(3)} | {
        "tiny": set("abcdefghi")
    }
    eligible_zones = sorted(zone for zone, ips in ips_by_zone.items() if len(ips) >= 10)
    expected = [
        (a, b, n_shared, approx(n_shared / n_union))
        for a, b in itertools.combinations(eligible_zones, 2)
        for n_shared, n_union in [
            (len(ips_by_zone[a] & ips_by_zone[b]), len(ips_by_zone[a] | ips_by_zone[b]))
        ]
        if n_shared / n_union >= threshold
    ]
    edges = [(ip, zone) for zone, ips in ips_by_zone.items() for ip in ips]
    assert (
        collect_sorted_rows(
            find_similar_zones(make_df(spark, edges, EDGES_SCHEMA), threshold)
        )
        == expected
        != []
    )
