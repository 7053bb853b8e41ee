"""Streams of topic records, from a Kafka broker or from recorded files."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from floodmark.sources import schemas

LIVE_INTERVAL = "60 seconds"
LIVE_IDLE_TIMEOUT_SECONDS = 45
RECORDED_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True)
class Topic:
    """A stream of `records` with its trigger interval and settings for tracking completeness.

    If `interval` is set, micro-batches trigger at that interval until the job is stopped. Otherwise
    the job processes the available data and exits. A bounded topic also has a `recording`, the same
    records as a batch DataFrame. On a live topic, `patience` is the idle timeout in seconds, after
    which the job stops waiting for a shard.
    """

    records: DataFrame
    interval: str | None = None
    recording: DataFrame | None = None
    patience: float = LIVE_IDLE_TIMEOUT_SECONDS


def open_recorded_topic(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> Topic:
    """Stream topic records from Parquet. By default, micro-batch size scales with core count."""
    reader = spark.readStream.schema(schemas.TOPIC_RECORDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        n_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", n_cores * RECORDED_BYTES_PER_CORE)
    recording = spark.read.schema(schemas.TOPIC_RECORDS).parquet(path)
    return Topic(reader.parquet(path), recording=recording)


def open_live_topic(
    records: DataFrame,
    interval: str = LIVE_INTERVAL,
    patience: float = LIVE_IDLE_TIMEOUT_SECONDS,
) -> Topic:
    """Open an unbounded topic that triggers a micro-batch every `interval`, even with no data."""
    # Spark skips a trigger unless a source has new offsets. The filtered rate source acts as a
    # heartbeat: it always advances and adds no rows.
    heartbeat = (
        records.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    stream_df = records.unionByName(
        heartbeat.where("value < 0").select(), allowMissingColumns=True
    )
    return Topic(stream_df, interval, patience=patience)


def kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    name: str,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Open a Kafka topic at the latest offsets on the first run, or from the checkpoint on restart.

    Requires the `spark-sql-kafka-0-10` package. `options` are passed to the connector unchanged.
    """
    defaults = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": name,
        "startingOffsets": "latest",
    }
    messages = (
        spark.readStream.format("kafka")
        .options(**{**defaults, **(options or {})})
        .load()
    )
    return open_live_topic(convert_kafka_messages(messages))


def convert_kafka_messages(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka connector to the topic record schema."""
    return messages.selectExpr(
        "bigint(partition) AS shard",
        "offset AS record_offset",
        "timestamp AS arrived_at",
        "make_valid_utf8(string(value)) AS value",
    )
