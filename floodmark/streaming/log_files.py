"""Incremental, exactly-once ingestion of log files into the query table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.operators.logs import parse_log, rejected_lines
from floodmark.sources.schemas import QUERY_LOG, column_names
from floodmark.sources.text import with_file_name
from floodmark.storage.table import BY_DAY
from floodmark.storage.warehouse import Warehouse
from floodmark.streaming.stream import AppendTable, Sink, Stream

FILES_PER_BATCH = 1_000

_QUERIES_SCHEMA = f"log_file string, {QUERY_LOG}"
_REJECTS_SCHEMA = "log_file string, value string, reason string"
_FILES_SCHEMA = "log_file string, content string, path string"


class LogFileSink(Sink):
    """Parses log files, skipping those already recorded in the `files` table."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = AppendTable(warehouse, f"{name}_queries", _QUERIES_SCHEMA, BY_DAY)
        self.rejects = AppendTable(warehouse, f"{name}_rejects", _REJECTS_SCHEMA)
        self.files = AppendTable(warehouse, f"{name}_files", _FILES_SCHEMA)

    def update(self, df: DataFrame, batch_id: int) -> None:
        # Summing line hashes makes the checksum independent of how the file is split across tasks.
        checksum = F.expr(
            "string(sum(cast(xxhash64(value) AS decimal(28)))) AS content"
        )
        dedup_keys = ["log_file", "content"]
        incoming_files = df.groupBy("log_file", "path").agg(checksum)
        unique_files = incoming_files.groupBy(dedup_keys).agg(
            F.min("path").alias("path")
        )
        loaded_files = self.files.read(before=batch_id)
        self.files.append(
            unique_files.join(loaded_files, dedup_keys, "left_anti"), batch_id
        )

        # The broadcast has at most FILES_PER_BATCH rows.
        lines = df.join(
            F.broadcast(self.files.read([batch_id])), "path", "left_semi"
        ).drop("path")
        self.rejects.append(rejected_lines(lines), batch_id)
        self.table.append(
            parse_log(lines).select(column_names(_QUERIES_SCHEMA)), batch_id
        )


def log_file_stream(
    input_dir: str,
    warehouse: Warehouse,
    name: str = "delivered",
    interval: str | None = None,
) -> Stream:
    """Build a stream that recursively loads the files under `input_dir`, each exactly once.

    Files are deduplicated by name and content, regardless of directory, so servers may share a log
    name. Files must appear atomically, for example by a rename. Each `run` loads the new files and
    stops, unless `interval` is set, in which case it keeps polling.
    """
    raw_lines = warehouse.spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=FILES_PER_BATCH,
        # By default Spark ignores files more than a week older than the newest one.
        maxFileAge="36500d",
    ).text(input_dir)
    lines = with_file_name(raw_lines.withColumn("path", F.col("_metadata.file_path")))
    return Stream(lines, [LogFileSink(warehouse, name)], warehouse, name, interval)


def summarise_loaded_files(queries: DataFrame) -> DataFrame:
    """Summarise the queries loaded by `log_file_stream` per file and UTC query date."""
    return queries.groupBy("log_file", F.expr(BY_DAY["day"]).alias("day")).agg(
        F.count("*").alias("n_queries"),
        F.count_distinct("sld").alias("n_zones"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
