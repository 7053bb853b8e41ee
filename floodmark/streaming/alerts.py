"""Flood alerts that open when a zone is flooded, extend while the flood lasts, and then close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodmark.functions.flood_rule import is_flooded
from floodmark.operators.logs import parse_valid_records
from floodmark.sources.topic import Topic
from floodmark.storage.scratch import cached
from floodmark.storage.warehouse import Warehouse
from floodmark.streaming.records import BY_ARRIVAL_HOUR, record_stream
from floodmark.streaming.stream import AppendTable, Sink, Stream

_ALERTS_SCHEMA = (
    "sld string, first_batch bigint, last_batch bigint, n_queries bigint, peak_queries bigint, "
    "is_open boolean"
)
_COUNTS_SCHEMA = "batch bigint, sld string, count bigint"


class FloodAlertSink(Sink):
    """Maintains one alert per zone and run of consecutive flooded arrival minutes.

    Existing alerts and a micro-batch's flooded minutes are both treated as intervals. Merging
    overlapping or adjacent intervals opens and extends alerts, and combines two alerts when a
    lagging shard fills the gap between them.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = warehouse.table(name, _ALERTS_SCHEMA)
        self.counts = AppendTable(
            warehouse, f"{name}_counts", _COUNTS_SCHEMA, BY_ARRIVAL_HOUR
        )

    def update(self, df: DataFrame, batch_id: int) -> None:
        min_minute, max_minute = df.agg(F.min("batch"), F.max("batch")).first()
        metadata = self.table.version().notes
        if max_minute is None or metadata.get("through") == batch_id:
            return
        latest = max(max_minute, metadata.get("newest", max_minute))
        with cached(
            parse_valid_records(df).groupBy("batch", "sld").count()
        ) as new_counts:
            self.counts.append(new_counts, batch_id)
            prior = self.counts.read(
                self.counts.stored.partitions_of(new_counts), before=batch_id
            )
            new_intervals = self._growth(
                new_counts, prior.where(F.col("batch") >= min_minute)
            )
            intervals = self.table.read().drop("is_open").unionByName(new_intervals)
            alerts = merge_intervals(intervals).withColumn(
                "is_open", F.col("last_batch") == latest
            )
            self.table.replace(alerts, newest=latest, through=batch_id)

    @staticmethod
    def _growth(new_counts: DataFrame, prior_counts: DataFrame) -> DataFrame:
        """Return a one-minute interval per flooded minute, counting queries not yet in an alert."""
        prior_totals = prior_counts.groupBy("batch", "sld").agg(
            F.sum("count").alias("before")
        )
        previous = F.zeroifnull("before")
        total = previous + F.col("count")
        return (
            new_counts.join(prior_totals, ["batch", "sld"], "left")
            .where(is_flooded(total))
            .select(
                "sld",
                F.col("batch").alias("first_batch"),
                F.col("batch").alias("last_batch"),
                F.when(is_flooded(previous), F.col("count"))
                .otherwise(total)
                .alias("n_queries"),
                total.alias("peak_queries"),
            )
        )


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals within each zone."""
    window = Window.partitionBy("sld").orderBy("first_batch")
    prior_max_end = F.max("last_batch").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_interval_start = prior_max_end.isNull() | (
        F.col("first_batch") > prior_max_end + 1
    )
    return (
        intervals.withColumn("start", F.when(is_interval_start, F.col("first_batch")))
        .withColumn("start", F.max("start").over(window))
        .groupBy("sld", F.col("start").alias("first_batch"))
        .agg(
            F.max("last_batch").alias("last_batch"),
            F.sum("n_queries").alias("n_queries"),
            F.max("peak_queries").alias("peak_queries"),
        )
    )


def alert_stream(
    topic: Topic, warehouse: Warehouse, name: str = "flood_alerts"
) -> Stream:
    """Build the alert stream. An alert `is_open` while its last minute is the topic's latest."""
    return record_stream(topic, warehouse, name, FloodAlertSink(warehouse, name))
