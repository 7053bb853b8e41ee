"""Scratch storage for intermediate results that survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from floodmark.storage.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# The Parquet v2 writer uses delta encoding for IDs and timestamps.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scratch_folders: dict[str, Folder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="floodmark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory on shared storage."""
    folder = _get_application_folder(spark)
    return folder / folder.new_name(prefix)


def clean_up_scratch(spark: SparkSession) -> None:
    """Delete the scratch data written by this process. Call it after all results are consumed."""
    _get_application_folder(spark).discard_all_own()


def _get_application_folder(spark: SparkSession) -> Folder:
    path = f"{get_shared_folder(spark)}/floodmark-{spark.sparkContext.applicationId}"
    return _scratch_folders.get(path) or _scratch_folders.setdefault(
        path, Folder(spark, path)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing them to shared storage as Parquet and reading them back.

    This truncates the lineage like `checkpoint()`, but later reads can prune columns, and the
    planner has accurate size statistics when it decides whether to broadcast.
    """
    return _stored(rows, new_scratch_path(rows.sparkSession, "rows"))


class IterationCheckpointer:
    """Materializes each iteration of a loop, retaining only the last `keep` results on disk."""

    def __init__(self, spark: SparkSession, keep: int = 2):
        self._folder = _get_application_folder(spark)
        self._keep = keep
        self._names: list[str] = []

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows`, then delete the oldest checkpoint if over the retention limit."""
        self._names.append(self._folder.new_name("step"))
        materialized_df = _stored(rows, self._folder / self._names[-1])
        if len(self._names) > self._keep:
            self._folder.discard_own(self._names.pop(0))
        return materialized_df


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but persist to disk only so large DataFrames do not fill executor memory."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
