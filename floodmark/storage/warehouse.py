"""A shared root directory for the outputs and state of a set of jobs."""

from pyspark.sql import SparkSession

from floodmark.storage.folder import Folder
from floodmark.storage.models import VersionedModel
from floodmark.storage.scratch import new_scratch_path
from floodmark.storage.table import PartitionedTable, Partitioning, Table
from floodmark.storage.versions import VersionLog


class Warehouse:
    """Named tables, models and stream checkpoints under `root`.

    Run jobs on the same root to overwrite, append to or resume from existing data. If `root` is
    omitted, a new path in the session's shared scratch directory is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def table(self, name: str, schema: str = "") -> Table:
        """Return the named versioned table, which each write replaces in full."""
        return Table(self.spark, f"{self.root}/tables/{name}", schema)

    def growing_table(
        self, name: str, schema: str = "", by: Partitioning | None = None
    ) -> PartitionedTable:
        """Return the named partitioned table."""
        return PartitionedTable(self.spark, f"{self.root}/tables/{name}", schema, by)

    def stored(self, name: str) -> Table | PartitionedTable:
        """Return an existing table for reading, whether versioned or partitioned."""
        table = self.table(name)
        return table if table.exists() else self.growing_table(name)

    def progress(self, name: str) -> VersionLog:
        """Return the progress log of the named job."""
        return VersionLog(self.spark, f"{self.root}/progress/{name}")

    def model(self, name: str) -> VersionedModel:
        """Return the named versioned classifier."""
        return VersionedModel(self.spark, f"{self.root}/models/{name}")

    def database(self, name: str) -> str:
        """Return the location of the named catalog database."""
        return f"{self.root}/databases/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.root}/checkpoints/{name}"

    def table_names(self) -> list[str]:
        """Return the names of all tables, including those with no committed write."""
        return sorted(Folder(self.spark, self.root).names("tables"))
