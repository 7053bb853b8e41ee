"""Running aggregates that need no state store, and so no watermark that would drop late rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.storage.table import Partitioning
from floodmark.storage.warehouse import Warehouse
from floodmark.streaming.stream import AppendTable, Sink

Transform = Callable[[DataFrame], DataFrame]


class AggregateSink(Sink):
    """Maintains one aggregated row per key in the table `name`.

    Each micro-batch is partially aggregated with `aggregate_fn` and stored in `<name>_parts`.
    `merge_fn` then rebuilds the affected partitions from those partials, so replays are idempotent.
    `rows` is a batch or streaming DataFrame with the schema of the micro-batches.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        rows: DataFrame,
        by: Partitioning,
        aggregate_fn: Transform,
        merge_fn: Transform,
    ):
        self.summary, self.merge = aggregate_fn, merge_fn
        partial_df = aggregate_fn(rows)
        self.parts = AppendTable(
            warehouse, f"{name}_parts", _schema_ddl(partial_df), by
        )
        self.table = warehouse.growing_table(
            name, _schema_ddl(merge_fn(partial_df)), by
        )

    def update(self, rows: DataFrame, batch_id: int) -> None:
        if affected_partitions := self.table.partitions_of(rows):
            self.parts.append(self.summary(rows), batch_id)
            self.table.write(self.merge(self.parts.read(affected_partitions)))


def make_sum_merger(*keys: str) -> Transform:
    """Return a merge function for counts that groups by `keys` and sums all other columns."""

    def merge(partials_df: DataFrame) -> DataFrame:
        count_cols = (name for name in partials_df.columns if name not in keys)
        return partials_df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )

    return merge


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(map(" ".join, rows.dtypes))
