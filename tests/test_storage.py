"""Tests that table writes are atomic and cleanup deletes only files the writer owns."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from floodmark.storage import versions
from floodmark.storage.folder import Folder
from floodmark.storage.scratch import (
    SHARED_FOLDER_SETTING,
    IterationCheckpointer,
    clean_up_scratch,
    materialize,
    get_shared_folder,
)
from floodmark.storage.table import Table
from tests.helpers import PowerCut, inject_commit_failures, make_df, collect_sorted_rows

COUNTS_SCHEMA = "minute bigint, n bigint"
HOURLY_PARTITIONING = {"hour": "floor(minute / 60)"}


def test_missing_table_reads_as_empty_only_with_schema(warehouse):
    assert warehouse.table("counts", schema=COUNTS_SCHEMA).read().count() == 0
    assert (
        warehouse.growing_table("counts", COUNTS_SCHEMA, HOURLY_PARTITIONING)
        .read()
        .count()
        == 0
    )
    with pytest.raises(FileNotFoundError):
        warehouse.table("counts").read()


def test_failed_commit_preserves_previous_version(spark, warehouse, monkeypatch):
    inject_commit_failures(monkeypatch, at_commits={1, 3})
    with pytest.raises(PowerCut):
        warehouse.table("numbers").replace(spark.range(5))
    assert not warehouse.table("numbers").exists()

    previous_df = warehouse.table("numbers").replace(spark.range(2))
    with pytest.raises(PowerCut):
        warehouse.table("numbers").replace(spark.range(9))
    assert warehouse.table("numbers").read().count() == 2
    assert (
        warehouse.table("numbers").replace(spark.range(3)).count(),
        previous_df.count(),
    ) == (3, 2)


def test_write_overwrites_only_affected_partitions_and_is_idempotent(spark, warehouse):
    previous_run_table, table = (
        warehouse.growing_table("counts", COUNTS_SCHEMA, HOURLY_PARTITIONING)
        for _ in range(2)
    )
    previous_run_table.write(make_df(spark, [(-1, 1), (60, 1)], COUNTS_SCHEMA))
    untouched_files = table.read([-1]).inputFiles()
    for _ in range(3):
        table.write(make_df(spark, [(60, 3), (61, 7), (120, 1)], COUNTS_SCHEMA))

    assert collect_sorted_rows(table.read()) == [(-1, 1), (60, 3), (61, 7), (120, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(table.folder.path), "minute", "n"
    ) == collect_sorted_rows(table.read())
    assert table.read([-1, 99]).inputFiles() == untouched_files != []
    (previous_run_folder,) = table.unused_folders()
    assert collect_sorted_rows(
        spark.read.parquet(f"{previous_run_folder}/*.parquet")
    ) == [(60, 1)]


def test_registered_tables_reflect_later_overwrites_and_appends(spark, warehouse):
    incremental_table = warehouse.growing_table(
        "growing", COUNTS_SCHEMA, HOURLY_PARTITIONING
    )
    incremental_table.write(make_df(spark, [(0, 1)], COUNTS_SCHEMA))
    warehouse.table("replaced").replace(spark.range(3))
    for name in ("growing", "replaced"):
        warehouse.stored(name).register("default", name)
    assert (spark.table("growing").count(), spark.table("replaced").count()) == (1, 3)

    incremental_table.write(make_df(spark, [(60, 1)], COUNTS_SCHEMA))
    warehouse.table("replaced").replace(spark.range(9))
    assert (spark.table("growing").count(), spark.table("replaced").count()) == (2, 9)


def test_writer_deletes_only_its_own_superseded_files(spark, warehouse, monkeypatch):
    monkeypatch.setattr(versions, "KEPT_VERSIONS", 2)
    previous_run_df = warehouse.table("numbers").replace(spark.range(1))
    table = warehouse.table("numbers")
    unrelated_file = Path(table.folder / "notes.txt")
    unrelated_file.write_text("not written by the table")
    for n_rows in range(2, 7):
        table.replace(spark.range(n_rows))

    assert len(list(unrelated_file.parent.glob("rows-*"))) == 1 + 2
    assert (unrelated_file.exists(), previous_run_df.count(), table.read().count()) == (
        True,
        1,
        6,
    )


def test_second_writer_cannot_overwrite_marker(spark, tmp_path):
    first_writer, second_writer = (Folder(spark, tmp_path) for _ in range(2))
    first_writer.create_text("marker", "first")
    with pytest.raises(FileExistsError):
        second_writer.create_text("marker", "second")
    assert second_writer.read_text("marker") == "first"


def test_checkpointer_retains_only_latest_iterations(spark):
    checkpointer, df, files = (
        IterationCheckpointer(spark),
        spark.range(1).coalesce(1),
        [],
    )
    for _ in range(4):
        df = checkpointer.materialize(df.selectExpr("id + 1 AS id"))
        files += df.inputFiles()
    assert df.first().id == 4
    assert [Path(file.removeprefix("file:")).exists() for file in files] == [0, 0, 1, 1]


def test_materialized_data_stays_in_shared_folder_until_cleanup(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    path = Path(file.removeprefix("file:"))
    assert (
        path.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
        and path.exists()
    )
    unrelated_file = path.parent.with_name("notes.txt")
    unrelated_file.write_text("not written by the library")
    clean_up_scratch(spark)
    assert unrelated_file.exists() and not path.exists()


def test_register_does_not_drop_managed_table(spark, warehouse):
    spark.range(3).write.saveAsTable("kept")
    table = warehouse.table("numbers")
    table.replace(spark.range(5))
    with pytest.raises(ValueError, match="not an external table"):
        table.register("default", "kept")
    table.register("default", "numbers")
    assert (spark.table("kept").count(), spark.table("numbers").count()) == (3, 5)


def test_register_supports_relative_paths(spark, tmp_path):
    table = Table(spark, os.path.relpath(tmp_path / "it's here"))
    table.replace(spark.range(100).toDF("minute"), HOURLY_PARTITIONING)
    table.register("default", "relative")
    assert spark.table("relative").where("hour = 1").count() == 40


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    def make_fake_session(conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(make_fake_session({SHARED_FOLDER_SETTING: "hdfs:/shared/"}))
        == "hdfs:/shared"
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_fake_session({}))
