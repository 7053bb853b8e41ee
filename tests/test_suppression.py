"""Flood suppression avoids redundant computation and keeps output file counts low."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from floodmark.operators.logs import parse_log
from floodmark.sources import schemas
from floodmark.sources.topic import open_recorded_topic
from floodmark.storage.table import PartitionedTable
from floodmark.streaming.suppression import suppression_stream
from tests.helpers import (
    envelope,
    make_df,
    make_log_line,
    collect_sorted_rows,
    write_parquet,
)
from tests.odd_tables import START


@pytest.fixture
def topic(spark, tmp_path):
    """Synthetic traffic for one zone: a normal minute, a flood, then the normal names again."""
    normal_hosts = [f"host{n}" for n in range(20)]
    flood_hosts = [f"random{n}" for n in range(97)]
    queries = [
        (minute, host)
        for minute, hosts in enumerate([normal_hosts, flood_hosts, normal_hosts])
        for host in hosts
    ]
    records = [
        (
            0,
            offset,
            START + timedelta(minutes=minute),
            envelope(make_log_line(f"{host}.foo.test")),
        )
        for offset, (minute, host) in enumerate(queries)
    ]
    write_parquet(tmp_path / "topic" / "0.parquet", records, schemas.TOPIC_RECORDS)
    return open_recorded_topic(spark, str(tmp_path / "topic"))


@pytest.mark.parametrize("task_size, is_split", [("64m", False), ("100b", True)])
def test_writes_one_file_per_minute_unless_advisory_size_is_exceeded(
    spark, topic, warehouse, tmp_path, task_size, is_split
):
    log_queries = parse_log(make_df(spark, [make_log_line()], schemas.TEXT_LINES))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", task_size)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        suppression_stream(topic, warehouse, log_queries).run()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    partition_dirs = [
        partition_dir
        for table in ("suppression_evidence", "suppression_actions")
        for partition_dir in (tmp_path / "warehouse" / "tables" / table).glob("batch=*")
    ]
    file_counts = [
        len(list(partition_dir.glob("*.parquet"))) for partition_dir in partition_dirs
    ]
    assert len(file_counts) == 6
    assert (max(file_counts) > 1) == is_split


def test_logs_are_read_once_and_cache_is_released(spark, topic, warehouse, as_if_large):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def assign_zone(row_id):
        rows_read.add(1)
        return "calm" if row_id < 3 else "flooded"

    log_queries = spark.range(0, 100, 1, 2).withColumn("sld", assign_zone("id"))
    log_queries = log_queries.selectExpr(
        "0L AS minute", "sld", "string(id) AS name", "'10.0.0.1' AS src_ip"
    )
    cached_before = set(spark._jsc.getPersistentRDDs())
    suppression_stream(topic, warehouse, log_queries)
    assert rows_read.value == 100
    assert set(spark._jsc.getPersistentRDDs()) <= cached_before
    evidence = warehouse.table("suppression_log_evidence").read()
    assert collect_sorted_rows(evidence, "name") == [("0",), ("1",), ("2",)]


def test_newly_computed_floods_are_not_reread_from_storage(
    spark, topic, warehouse, monkeypatch
):
    original_read = PartitionedTable.read
    minutes_read = []

    def spy_read(table, partitions=None):
        if table.folder.path.endswith("suppression_evidence"):
            minutes_read.extend(partitions or ())
        return original_read(table, partitions)

    monkeypatch.setattr(PartitionedTable, "read", spy_read)
    lines = make_df(
        spark, [make_log_line("host0.foo.test", ip="10.0.0.2")], schemas.TEXT_LINES
    )
    actions = suppression_stream(topic, warehouse, parse_log(lines)).run()
    assert collect_sorted_rows(actions.groupBy("action").count()) == [
        ("allow", 1),
        ("drop", 19),
        ("pass", 117),
    ]
    assert len(minutes_read) == len(set(minutes_read)) == 4


def test_log_rows_with_nulls_or_duplicates_count_as_evidence_outside_floods(
    spark, topic, warehouse, as_if_large
):
    # Synthetic queries. Reverse lookups and rows with a null zone or minute never count as a flood.
    row_counts = {
        (0, "calm", "a", "10.0.0.1"): 96,
        (0, "flooded", "b", "10.0.0.1"): 96,
        (0, "flooded", None, None): 1,
        (0, "in-addr", "c", "10.0.0.1"): 97,
        (0, None, "d", "10.0.0.1"): 97,
        (None, "flooded", "e", "10.0.0.1"): 97,
        (1, "calm", "f", None): 1,
        (1, "", "", "10.0.0.1"): 2,
    }
    rows = [row for row, count in row_counts.items() for _ in range(count)]
    log_queries = make_df(
        spark, rows, "minute bigint, sld string, name string, src_ip string"
    )
    suppression_stream(topic, warehouse, log_queries)
    evidence = dict(
        collect_sorted_rows(
            warehouse.table("suppression_log_evidence").read(), "name", "src_ips"
        )
    )
    assert evidence == {name: ["10.0.0.1"] for name in ("", "a", "c", "d", "e")} | {
        "f": [None]
    }


def test_empty_logs_produce_no_evidence(spark, topic, warehouse):
    suppression_stream(
        topic, warehouse, parse_log(make_df(spark, [], schemas.TEXT_LINES))
    )
    assert warehouse.table("suppression_log_evidence").read().isEmpty()
