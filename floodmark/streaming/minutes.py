"""Regroup micro-batches into complete arrival minutes.

A query's rate features need its minute to be complete, but a micro-batch can end mid-minute.
Joining a stream to its own windowed counts would hold every query in the state store and drop
those behind the watermark. Queries are buffered in their Parquet table instead.
"""

import logging
import math
import time
from abc import abstractmethod
from collections import Counter
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame

from floodmark.functions import is_in_numbers
from floodmark.functions.clock import epoch_minute
from floodmark.sources.topic import Topic
from floodmark.storage.warehouse import Warehouse
from floodmark.streaming.records import BY_ARRIVAL_MINUTE, IngestionSink
from floodmark.streaming.stream import Sink

logger = logging.getLogger(__name__)


class WatermarkTracker:
    """Tracks which arrival minutes are complete. State persists across micro-batches and restarts.

    A recording may be read in any order, so a replayed minute is complete once all of its records
    have been read. A live minute is complete once every shard has advanced past it or gone idle.
    In both cases, minutes complete in chronological order.
    """

    def __init__(self, topic: Topic, warehouse: Warehouse, name: str):
        self._topic = topic
        self._stored = warehouse.progress(f"{name}_minutes")
        state = self._stored.version().notes
        self._counted: int = state.get("counted", -1)
        self._shards = {
            shard: (minute, ts) for shard, minute, ts in state.get("shards", ())
        }
        self.waiting = Counter(dict(state.get("waiting", ())))
        self.newest_written: int | None = state.get("newest_written")

    def advance(self, df: DataFrame, batch_id: int) -> set[int]:
        """Record a micro-batch's counts and return the pending minutes that are ready to write."""
        now = time.time()
        shard_counts = df.groupBy("shard", "batch").count().collect()
        for shard, minute, count in shard_counts:
            self._shards[shard] = max(minute, self._shards.get(shard, [minute])[0]), now
            if batch_id > self._counted:
                self.waiting[minute] += count
        if shard_counts:
            self._counted = batch_id
            self._save()

        reopened = {minute for minute in self.waiting if self.was_passed(minute)}
        if self._topic.recording is None:
            active = (
                m for m, ts in self._shards.values() if now - ts < self._topic.patience
            )
            watermark = min(active, default=math.inf)
            # Defer a reopened minute while its late records keep arriving, to avoid recomputing
            # it in every micro-batch.
            reopened &= {row.batch for row in shard_counts}
        else:
            incomplete = (
                m for m, expected in self._recorded if self.waiting[m] < expected
            )
            watermark = min(
                (m for m in incomplete if not self.was_passed(m)), default=math.inf
            )
        return {
            minute for minute in self.waiting.keys() - reopened if minute < watermark
        }

    def was_passed(self, minute: int) -> bool:
        """Return whether this minute or a later one has been written."""
        return self.newest_written is not None and minute <= self.newest_written

    def mark_written(self, minutes: Collection[int]) -> None:
        """Mark the given pending minutes as written and persist the state."""
        for minute in minutes:
            del self.waiting[minute]
        if not self.was_passed(max(minutes)):
            self.newest_written = max(minutes)
        self._save()

    @cached_property
    def _recorded(self) -> list[tuple[int, int]]:
        return (
            self._topic.recording.groupBy(epoch_minute("arrived_at")).count().collect()
        )

    def _save(self) -> None:
        self._stored.publish(
            counted=self._counted,
            shards=[(shard, *state) for shard, state in self._shards.items()],
            waiting=list(self.waiting.items()),
            newest_written=self.newest_written,
        )


class CompletedMinuteSink(Sink):
    """Writes the result of `compute` for each completed arrival minute to its own partition.

    A written minute can receive late data only if a timed-out shard resumes with old records, or
    a file is added to a recording after a run has ended. Late data is never dropped: the affected
    partition is recomputed and a warning is logged.
    """

    output: str
    schema: str

    def __init__(self, topic: Topic, warehouse: Warehouse, name: str):
        self.store = IngestionSink(warehouse, name)
        self.progress = WatermarkTracker(topic, warehouse, name)
        table_name = f"{name}_{self.output}"
        self.table = warehouse.growing_table(table_name, self.schema, BY_ARRIVAL_MINUTE)

    @abstractmethod
    def compute(self, queries: DataFrame, minutes: set[int]) -> DataFrame:
        """Return the output rows, including the `batch` column, for all queries in `minutes`."""

    def update(self, df: DataFrame, batch_id: int) -> None:
        self.store.update(df, batch_id)
        self.release(self.progress.advance(df, batch_id))

    def finish(self) -> None:
        self.release(set(self.progress.waiting))

    def release(self, minutes: set[int]) -> None:
        """Compute and write the output for the given minutes."""
        if not minutes:
            return
        if n_late := sum(map(self.progress.was_passed, minutes)):
            logger.warning(
                "late records change %d written minutes from %d on",
                n_late,
                min(minutes),
            )
        queries = self.store.table.read({minute // 60 for minute in minutes})
        self.table.write(
            self.compute(queries.where(is_in_numbers("batch", minutes)), minutes)
        )
        self.progress.mark_written(minutes)
