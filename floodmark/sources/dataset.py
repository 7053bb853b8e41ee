"""A directory of Parquet input tables, each a file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from floodmark.sources import schemas
from floodmark.sources.text import fingerprint_files
from floodmark.sources.topic import Topic, open_recorded_topic


@dataclass(frozen=True)
class Dataset:
    """The input tables under `path`. Only those that a query reads need to be present."""

    spark: SparkSession
    path: str

    def log_lines(self) -> DataFrame:
        """Read raw query log lines with their file name, line number and site."""
        return self._read("log_lines", schemas.LOG_LINES)

    def labelled_queries(self) -> DataFrame:
        """Read the training set: one row per query, labelled 1.0 (attack), 0.0 (benign) or null."""
        return self._read("labelled_queries", schemas.LABELLED_QUERIES)

    def labelled_lines(self) -> DataFrame:
        """Read the second labelled dataset as raw CSV lines."""
        return self._read("labelled_lines", schemas.TEXT_LINES)

    def known_names(self) -> DataFrame:
        """Read the benign names used to train the character bigram model."""
        return self._read("known_names", schemas.NAMES)

    def common_names(self) -> DataFrame:
        """Read the popular names that training examples are sampled from."""
        return self._read("common_names", schemas.NAMES)

    def attacked_zones(self) -> DataFrame:
        """Read the manually maintained list of known attacked zones."""
        return self._read("attacked_zones", schemas.ZONES)

    def topic_records(self) -> DataFrame:
        """Read the recorded topic as a batch DataFrame."""
        return self._read("topic_records", schemas.TOPIC_RECORDS)

    def topic(self) -> Topic:
        """Open the recorded topic as a stream."""
        # A file stream needs a directory or a glob; using a glob also matches a single file.
        return open_recorded_topic(self.spark, f"{self.path}/{{topic_records.parquet}}")

    def fingerprint(self, table: str) -> int | None:
        """Return a hash that changes whenever the table's files change."""
        return fingerprint_files(self.spark, f"{self.path}/{table}.parquet")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}.parquet")
