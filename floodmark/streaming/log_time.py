"""Streaming jobs keyed by a query's event time (its log timestamp) or name.

Records can arrive arbitrarily late and must still be counted, so no watermark could evict this
state. It is kept in tables instead, and each micro-batch reads only the partitions it affects.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodmark.functions import is_in_numbers
from floodmark.operators.clients import LARGE_ANSWER_TYPE
from floodmark.operators.joins import prefilter_by_keys
from floodmark.sources.schemas import column_names
from floodmark.sources.topic import Topic
from floodmark.storage.scratch import cached
from floodmark.storage.warehouse import Warehouse
from floodmark.streaming.records import topic_queries
from floodmark.streaming.stream import AppendTable, Sink, Stream
from floodmark.streaming.totals import AggregateSink, make_sum_merger


def event_time_rate_stream(
    topic: Topic,
    warehouse: Warehouse,
    max_delay: int = 2,
    name: str = "event_time_rates",
) -> Stream:
    """Build a stream that counts queries per zone and event-time minute.

    Queries that arrive more than `max_delay` minutes late are counted separately in `n_late`.
    """

    def aggregate(queries: DataFrame) -> DataFrame:
        is_late = F.col("batch") - F.col("minute") > max_delay
        return queries.groupBy("minute", "sld").agg(
            F.count_if(~is_late).alias("n_queries"), F.count_if(is_late).alias("n_late")
        )

    def merge(partials: DataFrame) -> DataFrame:
        return make_sum_merger("minute", "sld")(partials).withColumn(
            "gpm", F.log("n_queries")
        )

    queries = topic_queries(topic, "batch", "minute", "sld")
    sink = AggregateSink(
        warehouse, name, queries, {"minute": "minute"}, aggregate, merge
    )
    return Stream(queries, [sink], warehouse, name, topic.interval)


class QuerySink(Sink):
    """Base sink for parsed queries. Subclasses set `name` and list input columns in `reads`."""

    name: str
    reads: tuple[str, ...]


def query_stream(topic: Topic, warehouse: Warehouse, sink: QuerySink) -> Stream:
    """Build a stream that writes the topic's valid queries to `sink`."""
    return Stream(
        topic_queries(topic, *sink.reads), [sink], warehouse, sink.name, topic.interval
    )


class DeduplicationSink(QuerySink):
    """Deduplicates queries, regardless of how often or how far apart the duplicates arrive.

    A lagging shard can deliver a duplicate with an earlier arrival minute than the stored record.
    That minute is written to `corrections`, which `read` applies.
    """

    name = "first_deliveries"
    _IDENTITY = "ts timestamp, src_ip string, src_port int, name string, qtype string, ns_ip string"
    reads = (*column_names(_IDENTITY), "sld", "batch")

    def __init__(self, warehouse: Warehouse):
        schema = f"{self._IDENTITY}, sld string, first_batch bigint"
        by_hour = {"hour": "floor(unix_seconds(ts) / 3600)"}
        self.table = AppendTable(warehouse, self.name, schema, by_hour)
        self.corrections = AppendTable(
            warehouse, f"{self.name}_corrections", schema, by_hour
        )

    def update(self, df: DataFrame, batch_id: int) -> None:
        keys = column_names(self._IDENTITY)
        incoming = df.groupBy(*keys, "sld").agg(F.min("batch").alias("first_batch"))
        # Duplicates share an event time, so only the matching hour partitions need to be read.
        candidates = self.table.read(
            self.table.stored.partitions_of(df), before=batch_id
        )
        existing = prefilter_by_keys(candidates, df, "ts").selectExpr(
            *keys, "first_batch AS stored"
        )
        joined = incoming.join(existing, keys, "left")
        with cached(joined.where("stored IS NULL OR first_batch < stored")) as upserts:
            self.table.append(upserts.where("stored IS NULL").drop("stored"), batch_id)
            self.corrections.append(
                upserts.where("stored IS NOT NULL").drop("stored"), batch_id
            )

    def read(self) -> DataFrame:
        keys = column_names(self._IDENTITY)
        corrections = (
            self.corrections.read()
            .groupBy(keys)
            .agg(F.expr("min(first_batch) earlier"))
        )
        joined = self.table.read().join(corrections, keys, "left")
        return joined.selectExpr(
            *keys, "sld", "least(first_batch, earlier) AS first_batch"
        )


class SlidingClientRateSink(QuerySink):
    """Finds source IPs with at least `min_queries` in a sliding event-time window.

    Each window is `span_minutes` long. Counts are stored per minute rather than per window, and
    only windows that cover a minute in the micro-batch are recomputed.
    """

    name = "busy_client_spans"
    reads = ("minute", "src_ip", "qtype")

    def __init__(
        self, warehouse: Warehouse, span_minutes: int = 5, min_queries: int = 25
    ):
        fields = "src_ip string, n_queries bigint, n_any bigint"
        minute_schema = f"minute bigint, {fields}"
        by_hour = {"hour": "floor(minute / 60)"}
        self.minutes = AppendTable(
            warehouse, f"{self.name}_minutes", minute_schema, by_hour
        )
        self.table = warehouse.growing_table(
            self.name, f"start bigint, {fields}", {"start": "start"}
        )
        self.reach = span_minutes - 1
        self.min_queries = min_queries

    def update(self, df: DataFrame, batch_id: int) -> None:
        counts = df.groupBy("minute", "src_ip").agg(
            F.count("*").alias("n_queries"),
            F.count_if(F.col("qtype") == LARGE_ANSWER_TYPE).alias("n_any"),
        )
        self.minutes.append(counts, batch_id)

        minutes = [minute for (minute,) in df.select("minute").distinct().collect()]
        window_starts = {
            minute - i for minute in minutes for i in range(self.reach + 1)
        }
        covered_minutes = {
            start + i for start in window_starts for i in range(self.reach + 1)
        }
        self.table.write(
            self.minutes.read({minute // 60 for minute in covered_minutes})
            .where(is_in_numbers("minute", covered_minutes))
            # Filter early: most IPs, especially spoofed ones, miss the threshold in every window.
            .withColumn("total", F.sum("n_queries").over(Window.partitionBy("src_ip")))
            .where(F.col("total") >= self.min_queries)
            .selectExpr(
                "*", f"explode(sequence(minute - {self.reach}, minute)) AS start"
            )
            .where(is_in_numbers("start", window_starts))
            .groupBy("start", "src_ip")
            .agg(F.sum("n_queries").alias("n_queries"), F.sum("n_any").alias("n_any"))
            .where(F.col("n_queries") >= self.min_queries)
        )

    def read(self) -> DataFrame:
        window_start = "timestamp_seconds(start * 60) AS window_start"
        return self.table.read().selectExpr(
            window_start, "src_ip", "n_queries", "n_any"
        )


class NameHistorySink(QuerySink):
    """Tracks the first-seen time, last-seen time and query count of each name.

    A flood's names are spread across the whole table, so merging every micro-batch would require a
    full rewrite each time. Instead, summaries are appended to `additions` and compacted into the
    main table once they exceed `merge_share` of its row count, which keeps the amortised cost per
    name constant. `read` always returns one row per name.
    """

    name = "name_history"
    reads = ("name", "sld", "ts")

    def __init__(self, warehouse: Warehouse, merge_share: float = 0.1):
        schema = (
            "name string, sld string, first_seen timestamp, last_seen timestamp, "
            "n_queries bigint, is_new boolean"
        )
        self.table = warehouse.table(self.name, schema)
        self.additions = AppendTable(warehouse, f"{self.name}_additions", schema)
        self.merge_share = merge_share
        self._room: float | None = None

    def start_from(self, historical_queries: DataFrame) -> None:
        """Seed the table with historical names, marked as not new, unless it already exists."""
        if not self.table.exists():
            self.table.replace(self._summary(historical_queries, is_new=False))

    def update(self, df: DataFrame, batch_id: int) -> None:
        if self._room is None:
            self._room = (
                self.merge_share * self.table.read().count() - self._unmerged().count()
            )
        self.additions.append(self._summary(df, is_new=True), batch_id)
        self._room -= self.additions.read([batch_id]).count()
        if self._room < 0:
            self.table.replace(self.read(), through=batch_id)
            self._room = None

    def read(self) -> DataFrame:
        if self._unmerged().isEmpty():
            return self.table.read()
        return (
            self.table.read()
            .union(self._unmerged())
            .groupBy("name", "sld")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("n_queries").alias("n_queries"),
                F.bool_and("is_new").alias("is_new"),
            )
        )

    def _unmerged(self) -> DataFrame:
        last_merged = self.table.version().notes.get("through", -1)
        return (
            self.additions.stored.read()
            .where(f"micro_batch > {last_merged}")
            .drop("micro_batch")
        )

    @staticmethod
    def _summary(queries: DataFrame, is_new: bool) -> DataFrame:
        return queries.groupBy("name", "sld").agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.count("*").alias("n_queries"),
            F.lit(is_new).alias("is_new"),
        )
