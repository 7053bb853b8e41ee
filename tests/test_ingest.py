"""Test batch, per-site and incremental file ingestion, and end-to-end experiment runs."""

import gzip
import os
from datetime import datetime

import pytest

from floodmark.jobs import ingest
from floodmark.jobs.experiment import Inputs, run_experiment
from floodmark.jobs.floods import FloodReport
from floodmark.jobs.sites import describe_site_logs, import_site_logs, list_sites
from floodmark.operators.floods import diff_flood_reports
from floodmark.plans.logs import site_log_tables
from floodmark.sources import schemas
from floodmark.sources.text import write_labelled_csv
from floodmark.storage.models import VersionedModel
from floodmark.streaming.log_files import summarise_loaded_files, log_file_stream
from tests.helpers import (
    PowerCut,
    inject_commit_failures,
    make_df,
    make_log_line,
    collect_sorted_rows,
    write_lines,
    write_parquet,
)


def test_log_import_quarantines_malformed_lines_and_rerun_overwrites_both_tables(
    warehouse, tmp_path
):
    write_lines(
        tmp_path / "logs" / "a b+c%.log",
        [make_log_line(), "", make_log_line(), make_log_line(port="x")],
    )
    (tmp_path / "logs" / "b.log.gz").write_bytes(
        gzip.compress(make_log_line("packed.test").encode())
    )
    queries_df = ingest.import_log(warehouse, str(tmp_path / "logs"))
    assert queries_df.dtypes == list(schemas.column_types(schemas.QUERY_LOG).items())
    assert collect_sorted_rows(queries_df, "name") == [
        ("packed.test",),
        ("www.foo.test",),
        ("www.foo.test",),
    ]
    rejects_table = warehouse.table(ingest.REJECTED_LINES)
    expected_reasons = [("a b+c%.log", "endpoint"), ("a b+c%.log", "tokens")]
    assert (
        collect_sorted_rows(rejects_table.read(), "log_file", "reason")
        == expected_reasons
    )

    assert (
        ingest.import_log(warehouse, write_lines(tmp_path / "bad.log", ["?"])).count()
        == 0
    )
    assert collect_sorted_rows(rejects_table.read()) == [("bad.log", "?", "tokens")]


def test_invalid_utf8_does_not_fail_import(warehouse, tmp_path):
    # Synthetic corruption: one invalid byte inside a name, and a line of only binary data.
    corrupt_line = make_log_line("x?x.test").encode().replace(b"?", b"\xff")
    (tmp_path / "a.log").write_bytes(corrupt_line + b"\r\n" + b"\x00\xf0\x9f" * 5000)
    assert collect_sorted_rows(
        ingest.import_log(warehouse, str(tmp_path / "a.log")), "sld"
    ) == [("x\ufffdx",)]
    assert collect_sorted_rows(
        warehouse.table(ingest.REJECTED_LINES).read(), "reason"
    ) == [("tokens",)]


def test_names_are_loaded_exactly_as_written(warehouse, tmp_path):
    names = ["", " Padded ", "a,b", '"quoted', "tab\there", "twice", "twice", "🌿"]
    files = [write_lines(tmp_path / f"{n}.txt", names[n::2]) for n in range(2)]
    assert collect_sorted_rows(ingest.import_names(warehouse, files)) == [
        (name,) for name in sorted(names)
    ]


def test_labelled_import_retains_malformed_rows(warehouse, tmp_path):
    # Synthetic malformed input: a header, missing and extra fields, and other numeric formats.
    expected_by_line = {
        '1,23769540,-007," a,,foo,cn,10.0.0.1,0.0,extra': (
            (1, 23769540.0, -7, '" a', "", "foo", "cn", "10.0.0.1", 0.0)
        ),
        "2,-1.5,,": (2, -1.5, None, "", None, None, None, None, None),
        "3,1e3,+1,,,,,,NaN": (3, None, None, "", "", "", "", "", None),
        "4, 1,1.0,,,,,,1.": (4, None, None, "", "", "", "", "", None),
        f"{2**63 - 1},.5,{2**63}": (2**63 - 1, *[None] * 8),
        "id,min,sec,name": (None, None, None, "name", *[None] * 5),
    }
    imported_df = ingest.import_labelled(
        warehouse, write_lines(tmp_path / "a.csv", [*expected_by_line, "", "  "])
    )
    assert collect_sorted_rows(imported_df) == list(expected_by_line.values())


def test_csv_export_fails_on_comma_in_name(spark, tmp_path):
    df = make_df(
        spark, [(1, 1.0, 60, "a,b", "", "", "", "", 0.0)], schemas.LABELLED_QUERIES
    )
    with pytest.raises(Exception, match="cannot be written without quoting"):
        write_labelled_csv(df, str(tmp_path / "out"))


def test_exceeding_max_sites_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr("floodmark.jobs.sites.MAX_SITES", 2)
    assert sorted(list_sites(make_df(spark, ["a", "b", "a"], "site string"))) == [
        "a",
        "b",
    ]
    with pytest.raises(ValueError, match="more than 2 sites"):
        list_sites(make_df(spark, ["a", "b", "c"], "site string"))


def test_each_site_has_its_own_table(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr("floodmark.jobs.sites.TABLES_PER_PLAN", 2)
    first_ts = datetime(2024, 2, 29, 23, 59)
    last_ts = datetime(2024, 3, 1)
    lines = [
        ("a", 1, "north", make_log_line(at=first_ts)),
        ("b", 1, "north", make_log_line(at=last_ts)),
        ("b", 2, "north", ""),
        ("c", 1, "North", make_log_line(at=last_ts)),
        ("d", 1, "it's `odd`", "rejected"),
    ]
    write_parquet(tmp_path / "log_lines.parquet", lines, schemas.LOG_LINES)
    sites_df = site_log_tables(spark, str(tmp_path), warehouse.root, "test_sites")
    assert collect_sorted_rows(sites_df.drop("table_name")) == [
        ("North", 1, 1, 1, 0, last_ts, last_ts),
        ("it's `odd`", 1, 1, 0, 1, None, None),
        ("north", 2, 3, 2, 1, first_ts, last_ts),
    ]

    reimport_df = make_df(
        spark, [("e", n, "North", make_log_line()) for n in range(5)], schemas.LOG_LINES
    )
    import_site_logs(warehouse, reimport_df, "test_sites", ["North"])
    tables_by_site = dict(collect_sorted_rows(sites_df, "site", "table_name"))
    row_counts = {
        site: spark.table(name).count() for site, name in tables_by_site.items()
    }
    assert row_counts == {"North": 5, "it's `odd`": 0, "north": 2}
    assert spark.table(tables_by_site["north"]).where("day = '2024-03-01'").count() == 1
    # A valid line that is missing from its table must not be counted as rejected.
    summary_df = describe_site_logs(
        reimport_df.union(reimport_df.limit(1)), "test_sites", ["North"]
    )
    assert collect_sorted_rows(summary_df, "n_lines", "n_queries", "n_rejects") == [
        (6, 5, 0)
    ]
    assert describe_site_logs(reimport_df, "test_sites", ["never imported"]).isEmpty()


def test_files_are_ingested_exactly_once_despite_commit_failures(
    warehouse, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "inbox"
    lines = [make_log_line(), make_log_line(), "rejected"]

    def run_stream():
        return log_file_stream(str(landing_dir), warehouse).run()

    write_lines(landing_dir / "monday" / "a.log", lines)
    write_lines(landing_dir / "monday-again" / "a.log", lines)
    run_stream()
    write_lines(landing_dir / "tuesday" / "a.log", lines)
    os.utime(
        write_lines(landing_dir / "tuesday" / "very old.log", lines), (10**9, 10**9)
    )
    inject_commit_failures(monkeypatch, at_commits={2, 4})
    for _ in range(2):
        with pytest.raises(Exception, match="PowerCut"):
            run_stream()

    counts_per_file = collect_sorted_rows(
        summarise_loaded_files(run_stream()), "log_file", "n_queries"
    )
    assert counts_per_file == [("a.log", 2), ("very old.log", 2)]
    for table_name in ("delivered_rejects", "delivered_files"):
        files = collect_sorted_rows(warehouse.stored(table_name).read(), "log_file")
        assert files == [("a.log",), ("very old.log",)]


def test_distinct_files_with_same_name_are_all_ingested(warehouse, tmp_path):
    def write_server_log(server, n_lines):
        write_lines(
            tmp_path / "inbox" / server / "query.log", [make_log_line()] * n_lines
        )

    write_server_log("a", 2)
    write_server_log("b", 5)
    assert log_file_stream(str(tmp_path / "inbox"), warehouse).run().count() == 7
    write_server_log("c", 4)
    write_server_log("b-again", 5)
    assert log_file_stream(str(tmp_path / "inbox"), warehouse).run().count() == 11


def test_late_arriving_lines_insert_update_and_delete_report_rows(
    spark, warehouse, monkeypatch
):
    def make_batch(**counts_by_zone):
        deep_names = [f"a.b.c.{zone}.test".rjust(25, "x") for zone in counts_by_zone]
        lines = [
            make_log_line(name)
            for name, n in zip(deep_names, counts_by_zone.values())
            for _ in range(n)
        ]
        return make_df(spark, lines, schemas.TEXT_LINES)

    previous_report_df = FloodReport(warehouse).add(
        make_batch(same=8, more=8, gone=12, new=7), "first"
    )
    late_batch_df = make_batch(more=1, gone=1, new=1)
    inject_commit_failures(monkeypatch, at_commits={2})
    with pytest.raises(PowerCut):
        FloodReport(warehouse).add(late_batch_df, "second")
    FloodReport(warehouse).add(late_batch_df, "second")
    report_df = FloodReport(warehouse).add(late_batch_df, "second")

    assert collect_sorted_rows(report_df, "sld", "flagged") == [
        ("more", 9),
        ("new", 8),
        ("same", 8),
    ]
    changes_df = diff_flood_reports(
        previous_report_df, report_df, FloodReport(warehouse).counters()
    )
    assert collect_sorted_rows(changes_df.drop("minute")) == [
        ("gone", 13, 0, "deleted"),
        ("more", 9, 9, "updated"),
        ("new", 8, 8, "inserted"),
        ("same", 8, 8, "unchanged"),
    ]


def test_experiment_without_labels_reports_every_stage(warehouse, tmp_path):
    inputs = Inputs(
        logs=write_lines(tmp_path / "log", [make_log_line()]),
        names=write_lines(tmp_path / "names", ["abc"]),
        labelled=write_lines(
            tmp_path / "labelled", ["1,5,300,a.test,,a,test,10.0.0.1,"]
        ),
    )
    report_df = run_experiment(warehouse, inputs)
    row_counts = dict(collect_sorted_rows(report_df, "stage", "n_rows"))
    assert (row_counts["predictions"], row_counts["scored"]) == (0, 1)
    assert collect_sorted_rows(report_df, "accuracy") == [(None,)] * 8


def test_experiment_resumes_and_recomputes_only_stale_stages(
    warehouse, tmp_path, monkeypatch
):
    def make_labelled_line(row_id):
        name, label = (
            (f"{row_id:09}.victim.test", 1) if row_id % 2 else ("www.foo.test", 0)
        )
        return (
            f"{row_id},5,300,{name},,{name.split('.')[1]},test,10.0.0.{row_id},{label}"
        )

    def get_table_versions():
        tables = (
            "query_log",
            "names",
            "bigram_model",
            "labelled",
            "name_scores",
            "features",
        )
        return [warehouse.table(name).version().number for name in tables]

    def simulate_crash(*_, **__):
        raise PowerCut

    inputs = Inputs(
        logs=write_lines(tmp_path / "log", [make_log_line(), "rejected"]),
        names=write_lines(tmp_path / "names", ["abc"]),
        labelled=write_lines(
            tmp_path / "labelled", ["id,min", *map(make_labelled_line, range(100))]
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(PowerCut):
        patch.setattr(VersionedModel, "save", simulate_crash)
        run_experiment(warehouse, inputs)
    assert get_table_versions() == [1] * 6

    write_lines(tmp_path / "log", [make_log_line()] * 3)
    assert {
        stage: tuple(metrics)
        for stage, *metrics in collect_sorted_rows(run_experiment(warehouse, inputs))
    } == {
        "query_log": (3, None),
        "names": (1, None),
        "bigram_model": (2, None),
        "labelled": (101, None),
        "name_scores": (51, None),
        "features": (100, None),
        "predictions": (warehouse.table("forest_predictions").read().count(), 1.0),
        "scored": (100, None),
    }
    assert get_table_versions() == [2, 1, 1, 1, 1, 1]
