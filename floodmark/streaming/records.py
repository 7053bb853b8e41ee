"""Streams that parse topic records, count them, and maintain a snapshot of the latest minute."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.operators.logs import BAD_ENVELOPE, parse_valid_records, validate_records
from floodmark.sources.schemas import STREAM_QUERIES, column_names
from floodmark.sources.topic import Topic
from floodmark.storage.warehouse import Warehouse
from floodmark.streaming.stream import AppendTable, Sink, Stream
from floodmark.streaming.totals import AggregateSink, make_sum_merger

BY_ARRIVAL_MINUTE = {"batch": "batch"}
BY_ARRIVAL_HOUR = {"hour": "floor(batch / 60)"}

_REJECTS_SCHEMA = (
    "shard bigint, record_offset bigint, batch bigint, value string, reason string"
)

logger = logging.getLogger(__name__)


def record_stream(
    topic: Topic, warehouse: Warehouse, name: str, *sinks: Sink
) -> Stream:
    """Build a stream that unwraps and validates topic records and passes all of them to `sinks`."""
    # Only rejected records need their envelope; nulling the rest halves the cached micro-batch.
    records = validate_records(topic.records).withColumn(
        "value", F.expr("nvl2(reason, value, NULL)")
    )
    return Stream(records, sinks, warehouse, name, topic.interval)


def topic_queries(topic: Topic, *columns: str) -> DataFrame:
    """Select only the given columns or SQL expressions from the topic's valid queries."""
    return parse_valid_records(validate_records(topic.records)).selectExpr(*columns)


class IngestionSink(Sink):
    """Appends valid records to `<name>_queries` and rejected records to `<name>_rejects`."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = AppendTable(
            warehouse, f"{name}_queries", STREAM_QUERIES, BY_ARRIVAL_HOUR
        )
        self.rejects = AppendTable(
            warehouse, f"{name}_rejects", _REJECTS_SCHEMA, BY_ARRIVAL_HOUR
        )

    def update(self, df: DataFrame, batch_id: int) -> None:
        self.rejects.append(
            df.where("reason IS NOT NULL").select(column_names(_REJECTS_SCHEMA)),
            batch_id,
        )
        self.table.append(
            parse_valid_records(df).select(column_names(STREAM_QUERIES)), batch_id
        )


class BatchCountSink(AggregateSink):
    """Counts records per arrival minute and validation outcome in `<name>_batch_counts`."""

    def __init__(self, topic: Topic, warehouse: Warehouse, name: str):
        records = validate_records(topic.records)
        agg_fns = (self._count, make_sum_merger("batch"))
        super().__init__(
            warehouse, f"{name}_batch_counts", records, BY_ARRIVAL_HOUR, *agg_fns
        )

    def update(self, df: DataFrame, batch_id: int) -> None:
        super().update(df, batch_id)
        if logger.isEnabledFor(logging.INFO):
            for row in self._count(df).orderBy("batch").toLocalIterator():
                logger.info("received %s", row.asDict())

    @staticmethod
    def _count(df: DataFrame) -> DataFrame:
        return df.groupBy("batch").agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("reason") == BAD_ENVELOPE).alias("n_bad_envelopes"),
            F.count_if(F.col("reason") != BAD_ENVELOPE).alias("n_bad_lines"),
            F.count_if(F.isnull("reason")).alias("n_queries"),
        )


class SnapshotSink(Sink):
    """Keeps only the queries from the latest arrival minute in `<name>_latest`."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.table = warehouse.table(f"{name}_latest", STREAM_QUERIES)

    def update(self, df: DataFrame, batch_id: int) -> None:
        latest = df.agg(F.max("batch")).first()[0]
        state = self.table.version().notes
        if latest is None or (
            state and (latest, batch_id) <= (state["batch"], state["through"])
        ):
            return
        snapshot = parse_valid_records(df.where(f"batch = {latest}"))
        snapshot = snapshot.select(column_names(STREAM_QUERIES))
        if latest == state.get("batch"):
            snapshot = snapshot.union(self.table.read())
        self.table.replace(snapshot, batch=latest, through=batch_id)


def parse_stream(topic: Topic, warehouse: Warehouse, name: str = "parsed") -> Stream:
    """Build a stream that appends parsed queries to a table and quarantines rejected records."""
    return record_stream(topic, warehouse, name, IngestionSink(warehouse, name))


def count_stream(topic: Topic, warehouse: Warehouse, name: str = "counted") -> Stream:
    """Build a stream that counts records per arrival minute, before and after validation."""
    return record_stream(topic, warehouse, name, BatchCountSink(topic, warehouse, name))


def snapshot_stream(
    topic: Topic, warehouse: Warehouse, name: str = "snapshot"
) -> Stream:
    """Build a stream that maintains a snapshot of the latest arrival minute's queries."""
    return record_stream(topic, warehouse, name, SnapshotSink(warehouse, name))
