"""Commit markers for outputs that are replaced in full.

Spark's `overwrite` mode deletes before it writes: a failed rerun loses the old output, and a
running stream can load a partially written model. Instead, each write goes to a new directory and
is then committed by a small numbered marker that points to it. Each output supports only one
writer at a time.
"""

import json
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from floodmark.storage.folder import Folder

# A long-running writer retains this many of its own versions for in-flight readers.
KEPT_VERSIONS = 10

_COMMIT_MARKER_DIR = "_finished"


class Version(NamedTuple):
    """A version of an output. Version 0 is the empty state before the first commit."""

    number: int
    folder: str | None
    notes: dict[str, Any]


class VersionLog:
    """The commit log of one output. Used on its own, it stores a job's progress metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any version is committed. Files from interrupted writes are ignored."""
        return bool(self.folder.names(_COMMIT_MARKER_DIR))

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default."""
        number = number or max(
            map(int, self.folder.names(_COMMIT_MARKER_DIR)), default=0
        )
        if not number:
            return Version(0, None, {})
        return Version(
            number,
            **json.loads(self.folder.read_text(f"{_COMMIT_MARKER_DIR}/{number}")),
        )

    def publish(self, folder: str | None = None, /, **notes: Any) -> None:
        """Commit the next version, storing `notes` as small JSON metadata."""
        next_version = self.version().number + 1
        marker = json.dumps({"folder": folder, "notes": notes})
        self.folder.create_text(f"{_COMMIT_MARKER_DIR}/{next_version}", marker)
        expired_version = next_version - KEPT_VERSIONS
        if self.folder.is_own(f"{_COMMIT_MARKER_DIR}/{expired_version}"):
            self.folder.discard_own(self.version(expired_version).folder)
            self.folder.discard_own(f"{_COMMIT_MARKER_DIR}/{expired_version}")
