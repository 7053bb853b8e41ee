"""Helpers for building small test inputs and comparing results."""

import inspect
import itertools
import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from floodmark.plans.catalogue import discover_queries
from floodmark.sources.schemas import column_types
from floodmark.storage.folder import Folder

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_log_line(
    name="www.foo.test", at=datetime(2024, 2, 29, 23, 58), ip="10.0.0.1", **fields
):
    """Build a well-formed synthetic log line."""
    timestamp = f"{at:%d-%b-%Y %H:%M:%S}.{at.microsecond // 1000:03}"
    fields = {"port": 4000, "qtype": "A", "server": "192.0.2.53"} | fields
    return (
        f"{timestamp} queries: info: client {ip}#{fields['port']} ({name}): query: {name} "
        f"IN {fields['qtype']} -ED ({fields['server']})"
    )


def envelope(line):
    """Wrap a log line in the topic's JSON message envelope."""
    record = {"schema": {"type": "string", "optional": False}, "payload": line}
    return json.dumps(record, separators=(",", ":"), ensure_ascii=False)


def make_arrow_table(rows, schema):
    types = column_types(schema)
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in types.items()
    )
    records = [
        dict(zip(types, row if isinstance(row, tuple) else (row,))) for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples, or from scalars for a single column."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_parquet(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def collect_sorted_rows(table, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    if not isinstance(table, pa.Table):
        table = (table.select(*columns) if columns else table).toArrow()
    rows = zip(
        *([_to_utc(value) for value in column.to_pylist()] for column in table.columns)
    )
    types = table.schema.types
    sort_indices = sorted(
        range(len(types)), key=lambda index: types[index] == pa.float64()
    )
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in sort_indices])


def run_sql(sql, data_dir):
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_query(name, spark, data_dir, warehouse_dir):
    """Run a catalogue query by name, passing `warehouse_dir` if the query accepts it."""
    query = discover_queries()[name]
    if "warehouse_dir" in inspect.signature(query).parameters:
        return query(spark, str(data_dir), str(warehouse_dir))
    return query(spark, str(data_dir))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert mismatches[:3] == []


def assert_matches_sql(actual, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0, "an empty result proves nothing"
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


class PowerCut(Exception):
    """A simulated crash between writing a table's files and committing them."""


def inject_commit_failures(monkeypatch, at_commits):
    """Fail the renames numbered in `at_commits` (1-based, counting markers and partitions)."""
    original_move_in = Folder.move_in
    attempts = itertools.count(1)

    def failing_move(folder, staged, name):
        if next(attempts) in at_commits:
            raise PowerCut
        original_move_in(folder, staged, name)

    monkeypatch.setattr(Folder, "move_in", failing_move)


def _to_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value):
    return (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
