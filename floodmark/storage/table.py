"""Parquet tables that are either replaced in full or written partition by partition.

Given a DDL `schema`, both table types return an empty DataFrame before their first write.
"""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.sources.schemas import column_names
from floodmark.storage import catalog
from floodmark.storage.folder import Folder
from floodmark.storage.scratch import PARQUET_OPTIONS
from floodmark.storage.versions import VersionLog

# Maps each partition column to the SQL expression that computes it.
Partitioning = Mapping[str, str]

BY_DAY = {"day": "date_from_unix_date(int(floor(unix_seconds(ts) / 86400)))"}

_DATA_DIR = "rows"
_CATALOG_DIR = "_catalog"


class Table(VersionLog):
    """A table that stores each version as a plain Parquet directory."""

    def __init__(self, spark: SparkSession, path: str, schema: str = ""):
        super().__init__(spark, path)
        self._schema = schema

    def read(self) -> DataFrame:
        """Return a snapshot of the current version. Later writes do not affect the result."""
        version = self.version()
        if version.number:
            reader = self.spark.read.schema(version.notes["schema"])
            return reader.parquet(self.folder / version.folder).drop(
                *version.notes["partitions"]
            )
        if not self._schema:
            raise FileNotFoundError(f"no finished table in {self.folder.path}")
        return self.spark.read.schema(self._schema).parquet()

    def replace(
        self, df: DataFrame, by: Partitioning | None = None, **notes: Any
    ) -> DataFrame:
        """Commit `df` as a new version, update its catalog entries and return the stored data."""
        data_dir = self.folder.new_name(_DATA_DIR)
        by = by or {}
        schema = _write_parquet(df, by, self.folder / data_dir)
        self.publish(data_dir, **notes, schema=schema, partitions=list(by))
        for table_name in self.folder.names(_CATALOG_DIR):
            if self.spark.catalog.tableExists(table_name):
                self.register(*table_name.split("."))
        return self.read()

    def register(self, database: str, name: str) -> None:
        """Register the table in the catalog as `database.name`. Each `replace` updates it."""
        _, folder, notes = self.version()
        layout = notes["schema"], notes["partitions"]
        catalog.register_folder(
            self.spark, self.folder / folder, database, name, *layout
        )
        if not self.folder.has(f"{_CATALOG_DIR}/{database}.{name}"):
            self.folder.create_text(f"{_CATALOG_DIR}/{database}.{name}", "")

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes, including any in progress."""
        names = set(self.folder.names()) - {self.version().folder}
        return [
            self.folder / name for name in sorted(names) if name.startswith(_DATA_DIR)
        ]


class PartitionedTable:
    """A plain partitioned Parquet table that any engine can read from `path`.

    A write overwrites only the partitions present in its input, so writes are idempotent when
    the table is partitioned by minute or by micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = "",
        by: Partitioning | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema, self._by = schema, dict(by or {})

    def write(self, df: DataFrame) -> None:
        """Write `df`, committing each partition atomically with a single rename.

        Works like Spark's dynamic partition overwrite, but does not delete files from earlier runs.
        """
        staging_dir = self.folder.new_name("_draft")
        _write_parquet(df, self._by, self.folder / staging_dir)
        for partition in self.folder.partitions(staging_dir, depth=len(self._by)):
            self.folder.discard_own(partition)
            if self.folder.has(partition):
                self.folder.set_aside(partition)
            self.folder.move_in(f"{staging_dir}/{partition}", partition)
        self.folder.discard_own(staging_dir)

    def partitions_of(self, df: DataFrame) -> set[Any]:
        """Return the distinct values of the first partition column for `df`."""
        values_df = df.selectExpr(next(iter(self._by.values()))).distinct()
        return {value for (value,) in values_df.collect()}

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read all rows, or only the given values of the first partition column.

        Passing `partitions` avoids listing the files of the other partitions.
        """
        names = (
            [""]
            if partitions is None
            else [f"{next(iter(self._by))}={p}" for p in partitions]
        )
        paths = [self.folder / name for name in names if self.folder.has(name)]
        reader = self.spark.read.options(
            **{"basePath": self.folder.path} if paths else {}
        )
        if not self._schema:
            return reader.parquet(*paths)
        return (
            reader.schema(self._schema)
            .parquet(*paths)
            .select(column_names(self._schema))
        )

    def register(self, database: str, name: str) -> None:
        """Register the table as the view `database.name`, which also covers future partitions."""
        catalog.register_view(self.spark, self.folder.path, database, name)

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes, including any in progress."""
        return [
            self.folder / name
            for name in sorted(self.folder.names())
            if "=" not in name
        ]


def _write_parquet(df: DataFrame, by: Partitioning, path: str) -> str:
    """Write `df` to a new Parquet directory and return its schema as DDL."""
    df = df.withColumns(
        {column: F.expr(expression) for column, expression in by.items()}
    )
    df.write.options(**PARQUET_OPTIONS).partitionBy(*by).parquet(path)
    return df.schema.toNullable().toDDL()
