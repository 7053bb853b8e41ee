"""Write a streaming DataFrame to one or more sinks using `foreachBatch`."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floodmark.storage.scratch import cached
from floodmark.storage.table import PartitionedTable, Partitioning, Table
from floodmark.storage.warehouse import Warehouse

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_POLL_SECONDS = 0.2


class AppendTable:
    """An append-only table, partitioned by the `by` columns and then by micro-batch ID."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        by: Partitioning | None = None,
    ):
        partitioning = {**(by or {}), "micro_batch": "micro_batch"}
        self.stored = warehouse.growing_table(
            name, f"{schema}, micro_batch bigint", partitioning
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, overwriting the output of any earlier attempt."""
        self.stored.write(df.withColumn("micro_batch", F.lit(batch_id)))

    def read(
        self, partitions: Iterable | None = None, before: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions, optionally only for micro-batch IDs below `before`."""
        df = self.stored.read(partitions)
        if before is not None:
            df = df.where(F.col("micro_batch") < before)
        return df.drop("micro_batch")


class Sink(ABC):
    """Base class for sinks that update `table` from micro-batches."""

    table: Table | PartitionedTable | AppendTable

    @abstractmethod
    def update(self, df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch.

        Implementations must be idempotent: after a failure, Spark replays the same micro-batch
        with the same `batch_id`.
        """

    def finish(self) -> None:
        """Flush any buffered data once the input has ended."""

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.table.read()


@dataclass(frozen=True)
class Stream:
    """Reads each micro-batch of `rows` once and passes it to all `sinks` in order.

    With a trigger `interval`, it runs until stopped. Otherwise, it processes the available input
    and terminates.
    """

    rows: DataFrame
    sinks: Sequence[Sink]
    warehouse: Warehouse
    name: str
    interval: str | None = None

    def start(self) -> StreamingQuery:
        """Start the streaming query in the background, resuming from its checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            self.rows.writeStream.foreachBatch(self._update)
            .option("checkpointLocation", self.warehouse.checkpoint(self.name))
            .trigger(**trigger)
            .start()
        )

    def run(self, until: Callable[[], bool] | None = None) -> DataFrame:
        """Run the query to completion, flush the sinks and return the last sink's result.

        Stops early if `until` returns true between triggers.
        """
        query = self.start()
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if until and _is_idle(query) and until() and _is_idle(query):
                    break
        finally:
            query.stop()
        for sink in self.sinks:
            sink.finish()
        return self.sinks[-1].read()

    def _update(self, df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self._claim_tables(
                df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
            )
        with cached(df):
            for sink in self.sinks:
                sink.update(df, batch_id)

    def _claim_tables(self, checkpoint_id: str) -> None:
        """A new checkpoint counts from 0 again, and would write over an old one's partitions."""
        ownership_log = self.warehouse.progress(f"{self.name}_stream")
        if not ownership_log.exists():
            ownership_log.publish(checkpoint_id=checkpoint_id)
        elif ownership_log.version().notes["checkpoint_id"] != checkpoint_id:
            raise RuntimeError(
                f"the stream {self.name} has lost its checkpoint; use a new name"
            )


def _is_idle(query: StreamingQuery) -> bool:
    return query.lastProgress is not None and not query.status["isTriggerActive"]
