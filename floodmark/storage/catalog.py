"""Catalog registration that exposes stored tables to SQL as `database.table`."""

import re
from collections.abc import Collection

from pyspark.sql import SparkSession

from floodmark.functions import to_sql_literals
from floodmark.storage.folder import Folder


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    quoted_name = _quote_identifier(database)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_name} {_location_clause(spark, location)}"
    )


def register_folder(
    spark: SparkSession,
    location: str,
    database: str,
    name: str,
    schema: str,
    partition_columns: Collection[str] = (),
) -> None:
    """Register a directory of Parquet files as the table `database.name`.

    The table is external, so dropping or recreating it does not affect the data files.
    """
    qualified_name = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(f"{qualified_name} exists and is not an external table")
        spark.sql(f"DROP TABLE {qualified_name}")

    # A partitioned write with no rows does not create the directory.
    Folder(spark, location).create()
    clauses = _location_clause(spark, location)
    if partition_columns:
        clauses += f" PARTITIONED BY ({', '.join(partition_columns)})"
    spark.sql(f"CREATE TABLE {qualified_name} ({schema}) USING parquet {clauses}")
    if partition_columns:
        spark.catalog.recoverPartitions(qualified_name)


def register_view(spark: SparkSession, location: str, database: str, name: str) -> None:
    """Register `database.name` as a view over the Parquet files in `location` at query time."""
    qualified_name = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    path = Folder(spark, location).absolute_path().replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_name} AS SELECT * FROM parquet.`{path}`"
    )


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(f"not a valid database or table name: {name!r}")
    return f"`{name}`"


def _location_clause(spark: SparkSession, path: str) -> str:
    # Use an absolute path, as the catalog would resolve a relative one against its own directory.
    return f"LOCATION {to_sql_literals(Folder(spark, path).absolute_path())}"
