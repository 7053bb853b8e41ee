"""Small-file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a file system with atomic renames, such as HDFS. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute_path(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._files.exists(self._hadoop_path(self / name))

    def partitions(self, subdir: str, depth: int) -> list[str]:
        """List the partition paths, such as `a=1/b=2`, under a subdirectory."""
        statuses = self._files.globStatus(
            self._hadoop_path(self / subdir + "/*=*" * depth)
        )
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def names(self, subdir: str = "") -> list[str]:
        """List entry names in the directory or a subdirectory. Return `[]` if it does not exist."""
        path = self._hadoop_path(self / subdir)
        if not self._files.exists(path):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(path)]

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._hadoop_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move_in(temp_name, name)

    def move_in(self, temp_name: str, name: str) -> None:
        """Rename a newly written entry to its final name, which must not already exist."""
        self._rename(temp_name, name)
        self._own.add(name)

    def set_aside(self, name: str) -> None:
        """Free `name` by moving its files to a hidden path that Parquet readers ignore."""
        self._rename(name, f"_superseded-{uuid.uuid4().hex}")

    def new_name(self, prefix: str) -> str:
        """Generate a unique name for a file or directory that the caller will write."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def is_own(self, name: str) -> bool:
        """Return whether this instance created the entry."""
        return name in self._own

    def discard_own(self, name: str | None) -> None:
        """Delete an entry if this instance created it; otherwise do nothing."""
        if name in self._own:
            self._own.remove(name)
            self._files.delete(self._hadoop_path(self / name), True)

    def discard_all_own(self) -> None:
        """Delete all entries created by this instance."""
        for name in list(self._own):
            self.discard_own(name)

    def _rename(self, old_name: str, new_name: str) -> None:
        source = self._hadoop_path(self / old_name)
        target = self._hadoop_path(self / new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(f"{self / new_name} was created by another writer")
