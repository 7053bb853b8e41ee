"""Tests for the command-line interface."""

import re

import pytest

from floodmark import cli
from floodmark.plans.catalogue import discover_queries
from floodmark.plans.definitions import load_definition
from floodmark.plans.stages import Stages
from floodmark.sources.dataset import Dataset
from tests.helpers import assert_matches_sql, make_log_line, run_sql, write_lines


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_queries())


def test_run_writes_query_result_to_output_directory(spark, small_data, tmp_path):
    cli.main(
        [
            "run",
            "flooded_zones",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(output_df, load_definition("flooded_zones"), small_data)
    with pytest.raises(SystemExit, match="takes no warehouse"):
        cli.main(
            ["run", "flooded_zones", "--data", small_data, "--warehouse", str(tmp_path)]
        )


def test_run_passes_extra_parameters_to_query(spark, small_data, tmp_path):
    output_path = str(tmp_path / "out")
    command = ["run", "sample_training_names", "--set", "limit=7"]
    cli.main([*command, "--data", small_data, "--output", output_path])
    assert spark.read.parquet(output_path).count() == 7


def test_ingested_logs_can_be_shown_and_published(spark, warehouse, tmp_path, capsys):
    write_lines(tmp_path / "inbox" / "a.log", [make_log_line(), "not a query"])
    cli.main(
        ["load-logs", "--inbox", str(tmp_path / "inbox"), "--warehouse", warehouse.root]
    )
    assert "www.foo.test" in capsys.readouterr().out
    cli.main(["show", "delivered_rejects", "--warehouse", warehouse.root])
    assert "not a query" in capsys.readouterr().out
    cli.main(
        [
            "publish",
            "delivered_queries",
            "--database=dns",
            "--warehouse",
            warehouse.root,
        ]
    )
    published_df = spark.sql(
        "SELECT name FROM dns.delivered_queries WHERE day = DATE '2024-02-29'"
    )
    assert published_df.first().name == "www.foo.test"


def test_tables_lists_versions_and_superseded_directories(spark, warehouse, capsys):
    (old_file,) = (
        warehouse.table("numbers").replace(spark.range(1).coalesce(1)).inputFiles()
    )
    warehouse.table("numbers").replace(spark.range(2))
    cli.main(["tables", "--warehouse", warehouse.root])
    assert capsys.readouterr().out.split() == ["numbers", "version", "2"]
    cli.main(["tables", "--unused", "--warehouse", warehouse.root])
    (unused_dir,) = capsys.readouterr().out.splitlines()
    assert unused_dir in old_file


def test_watch_classifies_every_query(
    spark, small_data, warehouse, monkeypatch, capsys
):
    Stages(spark, small_data, warehouse.root).forest()
    # Replay recorded topic data instead of connecting to a Kafka broker.
    monkeypatch.setattr(
        cli, "kafka_topic", lambda *_: Dataset(spark, small_data).topic()
    )
    cli.main(
        [
            "watch",
            "--servers=broker.test",
            "--topic=logs",
            "--warehouse",
            warehouse.root,
        ]
    )
    classified_df = (
        warehouse.stored("live_verdicts").read().where("prediction IN (0, 1)")
    )
    assert (
        classified_df.count()
        == run_sql(load_definition("stream_parse"), small_data).num_rows
    )
    assert re.search(r"\|name +\|src_ip +\|prediction\|gpm", capsys.readouterr().out)
