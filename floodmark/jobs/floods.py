"""Incrementally update the stored flood report as new logs arrive."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.functions import is_in_numbers
from floodmark.functions.flood_rule import COUNTERS
from floodmark.operators.floods import (
    ZONE_MINUTE_KEYS,
    build_flood_report,
    compute_zone_counters,
)
from floodmark.operators.logs import parse_log
from floodmark.storage.scratch import cached
from floodmark.storage.warehouse import Warehouse

_HOUR = "floor(minute / 60)"


class FloodReport:
    """Maintain the `report` table incrementally from each delivery's per-zone counters.

    Late-arriving data can insert or update a row, or delete one by moving its zone into another
    rate band of the decision tree. Old logs are never reread: only the hours affected by a
    delivery are recomputed.
    """

    def __init__(self, warehouse: Warehouse):
        counters_ddl = ", ".join(f"{name} bigint" for name in COUNTERS)
        self._deliveries = warehouse.growing_table(
            "flood_counters",
            f"minute bigint, sld string, {counters_ddl}, delivery string",
            {"hour": _HOUR, "delivery": "delivery"},
        )
        self.report = warehouse.table("flooded_zones")

    def counters(self, hours: Iterable[int] | None = None) -> DataFrame:
        """Sum the counters across all deliveries, optionally limited to the given epoch hours."""
        sums = (F.sum(name).alias(name) for name in COUNTERS)
        return self._deliveries.read(hours).groupBy(ZONE_MINUTE_KEYS).agg(*sums)

    def add(self, lines: DataFrame, delivery_id: str) -> DataFrame:
        """Aggregate raw log lines and return the updated report. Idempotent per `delivery_id`."""
        with cached(compute_zone_counters(parse_log(lines))) as new_counters:
            self._deliveries.write(
                new_counters.withColumn("delivery", F.lit(delivery_id))
            )
            affected_hours = self._deliveries.partitions_of(new_counters)
        report = build_flood_report(self.counters(affected_hours))
        if self.report.exists():
            report = report.unionByName(
                self.report.read().where(~is_in_numbers(_HOUR, affected_hours))
            )
        return self.report.replace(report)
