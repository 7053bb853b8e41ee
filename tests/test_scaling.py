"""Tests for data skew handling and the query plan properties needed to scale to large inputs."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from floodmark.operators import joins, ordering
from floodmark.operators.features import (
    with_features,
    with_name_score,
    with_name_features,
    with_rates,
)
from floodmark.plans import floods, recorded_tree, traffic
from floodmark.plans.stages import Stages
from floodmark.streaming.verdicts import ScoreIndex
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    keys = random.Random(5).choices(
        ["a", "b", "c", "d", "rare", None], [9, 5, 5, 5, 0.1, 5], k=400
    )
    df = make_df(
        spark, [(key, n % 3) for n, key in enumerate(keys)], "key string, n bigint"
    )
    lookup_rows = [
        ("a", 1),
        ("a", 2),
        ("b", 3),
        ("c", 4),
        ("rare", 5),
        ("unused", 6),
        (None, 7),
    ]
    lookup_df = make_df(spark, lookup_rows, "key string, value bigint")
    joined_df = joins.salted_join(df.repartition(7), lookup_df, ["key"], how)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_salted_join_spreads_duplicates_and_null_keys_across_partitions(
    spark, as_if_large, fixed_partitions, hot_key
):
    df = spark.range(0, 6400, 1, 64).selectExpr(f"if(id % 2 = 0, {hot_key}, id) AS key")
    lookup_df = spark.range(-1, 6400).selectExpr("id AS key", "id AS value")
    partition_counts = (
        joins.salted_join(df, lookup_df, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [count for _, count in collect_sorted_rows(partition_counts)]
    assert sum(sizes) == 6400
    assert max(sizes) < 6400 / 4


def test_salted_join_recovers_from_lost_shuffle_output(
    spark, as_if_large, fixed_partitions
):
    df = spark.range(0, 3000, 1, 12).selectExpr("id", "id % 3 AS key").repartition("id")
    joined_df = joins.salted_join(df, spark.range(3).selectExpr("id AS key"), ["key"])
    # Partitions are fetched one at a time, so the later ones come from recomputed map tasks.
    row_iterator = joined_df.toLocalIterator()
    first_rows = list(itertools.islice(row_iterator, 500))
    tracker = spark._jsc.sc().env().mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
    assert sorted(row.id for row in [*first_rows, *row_iterator]) == list(range(3000))


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    assert joins.fits_broadcast(spark.range(100))
    assert not joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(
        spark.range(2).selectExpr("repeat('x', 9000) AS wide")
    )


def test_prefix_sums_accumulate_across_range_partitions(spark, fixed_partitions):
    df = spark.range(500).selectExpr("id % 2 AS side", "id").repartition(3)
    totals = ordering.with_prefix_sums(df, [F.desc("id")], {"above": "id"}, by=["side"])
    assert collect_sorted_rows(totals, "id", "above") == [
        (n, sum(range(n + 2, 500, 2))) for n in range(500)
    ]


def test_flood_report_uses_one_column_pruned_scan_and_one_shuffle(
    spark, small_data, capsys
):
    plan = get_query_plan(floods.flooded_zones(spark, small_data), capsys)
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<value:string>"]
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "Join" not in plan and "Python" not in plan


def test_feature_table_scans_input_three_times(spark, small_data, as_if_large, capsys):
    stages = Stages(spark, small_data)
    features_df = with_features(
        stages.data.labelled_queries(), stages.name_scores().read()
    )
    features_df.collect()
    plan = get_query_plan(features_df, capsys)
    executed_scan_ids = re.findall(
        r"Scan parquet +\((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    locations = dict(
        re.findall(r"(?s)\((\d+)\) Scan parquet.*?Location: ([^\n]*)", plan)
    )
    assert (
        sum("labelled_queries" in locations[scan_id] for scan_id in executed_scan_ids)
        == 3
    )


@pytest.fixture
def queries_and_scores(spark):
    """Return synthetic queries with nulls in every column, and their name scores.

    Minute 0 and the null minute have 300 rows each.
    """
    queries = spark.range(2000).selectExpr(
        "double(CASE WHEN id < 300 THEN 0 WHEN id >= 600 THEN 1 + id % 70 END) AS min",
        "CASE WHEN id % 3 = 0 THEN 'WWW.a.test' WHEN id % 11 > 0 THEN id || '.a.test' END AS name",
        "nullif('ns' || id % 30, 'ns7') AS thirdld",
        "nullif('zone' || id % 4, 'zone0') AS sld",
        "nullif('ip' || id % 9, 'ip0') AS src_ip",
    )
    counts = queries.groupBy(F.lower("name").alias("name")).agg(
        F.count("*").alias("n_rows")
    )
    return queries, counts.dropna().selectExpr("*", "double(length(name) % 3) AS score")


def test_low_volume_minutes_and_frequent_names_are_shuffled_once(
    queries_and_scores, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", 0)
    queries, scores = queries_and_scores
    queries.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = get_query_plan(with_features(queries, scores), capsys)
    finally:
        queries.sparkSession.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One shuffle joins the rare names to their scores; the other partitions all rows by minute.
    assert len(re.findall(r"\) Exchange\nInput .*src_ip", plan)) == 2
    assert "BroadcastHashJoin LeftAnti" in plan


@pytest.mark.parametrize(
    "rows_per_slice, crowded", [(100, set()), (10, {0, None}), (1, None)]
)
def test_skew_handling_does_not_change_features(
    queries_and_scores, monkeypatch, rows_per_slice, crowded
):
    queries, scores = queries_and_scores
    expected = with_name_features(
        with_rates(with_name_score(queries, scores), queries, "min")
    )
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", rows_per_slice)
    hot_keys = joins.find_hot_keys(queries, "min")
    assert (hot_keys if hot_keys is None else set(hot_keys)) == crowded
    assert_same_rows(with_features(queries, scores).select(expected.columns), expected)


def test_score_lookup_does_not_shuffle_score_table(
    spark, warehouse, as_if_large, capsys
):
    def replace_and_look_up_scores(score):
        scores.replace(
            spark.range(99).selectExpr("string(id) AS name", f"{score}D AS score")
        )
        return index.scores_of(make_df(spark, ["7", "7", "unknown"], "name string"))

    scores = warehouse.table("scores")
    index = ScoreIndex(scores)
    assert collect_sorted_rows(replace_and_look_up_scores(1)) == [("7", 1)]
    lookup_df = replace_and_look_up_scores(2)
    assert collect_sorted_rows(lookup_df) == [("7", 2)]
    assert (
        "Exchange"
        not in get_query_plan(lookup_df, capsys).partition("InMemoryTableScan")[0]
    )
    index.close()


def test_tree_metrics_need_no_join(spark, small_data, capsys):
    plan = get_query_plan(
        recorded_tree.recorded_tree_metrics(spark, small_data), capsys
    )
    assert "Join" not in plan and "PushedFilters: [IsNotNull(sld)]" in plan


@pytest.mark.parametrize(
    "query", [traffic.rate_limit_effect, traffic.top_zones_per_minute]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_data, capsys, query):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(query(spark, small_data), capsys),
    )
