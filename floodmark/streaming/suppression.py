"""Real-time flood suppression: in a flooded zone, allow only names seen in non-flood traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.functions import is_in_numbers
from floodmark.functions.flood_rule import FLOOD_RATE, is_flooded
from floodmark.operators.joins import lookup_join, prefilter_by_keys, salted_join
from floodmark.operators.ordering import top_n_per_group
from floodmark.sources.schemas import column_names
from floodmark.sources.topic import Topic
from floodmark.storage.scratch import IterationCheckpointer, on_disk
from floodmark.storage.warehouse import Warehouse
from floodmark.streaming.minutes import CompletedMinuteSink
from floodmark.streaming.records import BY_ARRIVAL_MINUTE, record_stream
from floodmark.streaming.stream import Stream

# During a flood, compact earlier evidence once it spans this many minutes, to bound the read size.
COMPACTION_THRESHOLD_MINUTES = 60

_EVIDENCE_SCHEMA = "batch bigint, sld string, name string, src_ips array<string>"
_BOOTSTRAP_BATCH = -(2**63)


class SuppressionSink(CompletedMinuteSink):
    """Writes each query's `action`: allow or drop if its zone flooded a minute earlier, else pass.

    A name is allowed once two distinct source IPs have queried it while its zone was not flooded,
    either in the historical logs or in earlier minutes of the stream. Each minute's new evidence
    and flooded zones are persisted, so both survive a restart.
    """

    output = "actions"
    schema = (
        "shard bigint, record_offset bigint, batch bigint, sld string, name string, "
        "src_ip string, action string"
    )

    def __init__(self, topic: Topic, warehouse: Warehouse, name: str):
        super().__init__(topic, warehouse, name)
        self.logged = warehouse.table(f"{name}_log_evidence")
        self.evidence = warehouse.growing_table(
            f"{name}_evidence", _EVIDENCE_SCHEMA, BY_ARRIVAL_MINUTE
        )
        self.summary = warehouse.table(f"{name}_evidence_summary", _EVIDENCE_SCHEMA)
        self._counts = IterationCheckpointer(warehouse.spark, keep=1)

    def start_from(self, logged_queries: DataFrame) -> None:
        """Bootstrap the evidence from historical logs, unless an earlier run already did."""
        if self.logged.exists():
            return
        with on_disk(
            logged_queries.select("minute", "sld", "name", "src_ip")
        ) as queries:
            zone_counts = self._busy_zones(queries, "minute")
            non_flood_df = _with_flood_flag(queries, zone_counts, "minute").where(
                "flooded IS NULL"
            )
            self.logged.replace(
                _evidence(non_flood_df.withColumn("batch", F.lit(_BOOTSTRAP_BATCH)))
            )

    def release(self, minutes: set[int]) -> None:
        # A late record in an already written minute affects all later minutes, so recompute them.
        if minutes and self.progress.was_passed(min(minutes)):
            minutes = minutes.union(
                range(min(minutes), self.progress.newest_written + 1)
            )
        super().release(minutes)

    def compute(self, queries: DataFrame, minutes: set[int]) -> DataFrame:
        # A late record can add evidence to a compacted minute, or invalidate it by causing a flood.
        if min(minutes) < self._first_unsummarised():
            self.summary.replace(self.summary.read().limit(0))
        zone_counts = self._busy_zones(queries, "batch")
        self.evidence.write(
            _rebalance_by_minute(
                _evidence(_with_flood_flag(queries, zone_counts, "batch"))
            )
        )
        floods = self._floods_just_before(minutes, zone_counts)
        suppressed_zones = floods.selectExpr(
            "batch + 1 AS batch", "sld", "true AS is_suppressed"
        )
        if suppressed_zones.isEmpty():
            return queries.withColumn("action", F.lit("pass")).select(
                column_names(self.schema)
            )

        history = self.logged.read().unionByName(self._stream_evidence(minutes))
        trusted_names = _get_trusted_names(
            prefilter_by_keys(history, suppressed_zones, "sld")
        )
        flagged_df = lookup_join(queries, suppressed_zones, ["batch", "sld"])
        action = F.expr("""
            CASE WHEN is_suppressed IS NULL THEN 'pass'
                 WHEN trusted_after < batch THEN 'allow' ELSE 'drop' END
        """)
        actions_df = salted_join(flagged_df, trusted_names, ["name"]).withColumn(
            "action", action
        )
        return _rebalance_by_minute(actions_df.select(column_names(self.schema)))

    def _busy_zones(self, queries: DataFrame, period_col: str) -> DataFrame:
        """Return counts of possibly flooded or skewed zone-minutes, valid until the next call."""
        counts = queries.groupBy(period_col, "sld").count()
        return self._counts.materialize(counts.where(F.col("count") > FLOOD_RATE))

    def _floods_just_before(
        self, minutes: set[int], zone_counts: DataFrame
    ) -> DataFrame:
        """Return the floods one minute before any of `minutes`. `zone_counts` covers `minutes`."""
        previous_minutes = {minute - 1 for minute in minutes}
        new_floods = zone_counts.where(
            is_flooded("count") & is_in_numbers("batch", previous_minutes)
        )
        stored_floods = self.evidence.read(previous_minutes - minutes).where(
            "name IS NULL"
        )
        return new_floods.select("batch", "sld").union(
            stored_floods.select("batch", "sld")
        )

    def _stream_evidence(self, minutes: set[int]) -> DataFrame:
        """Return evidence for `minutes` and earlier, compacting older data to one row per name."""
        first_uncompacted = self._first_unsummarised()
        first_minute = min(minutes)
        if first_minute - first_uncompacted >= COMPACTION_THRESHOLD_MINUTES:
            delta_df = self.evidence.read().where(
                F.col("batch").between(first_uncompacted, first_minute - 1)
            )
            compacted_df = _compact_evidence(
                self.summary.read().unionByName(delta_df), first_minute - 1
            )
            self.summary.replace(compacted_df, before=first_minute)
            first_uncompacted = first_minute
        recent_df = self.evidence.read(
            minutes.union(range(first_uncompacted, first_minute))
        )
        return self.summary.read().unionByName(recent_df)

    def _first_unsummarised(self) -> int:
        return self.summary.version().notes.get("before", _BOOTSTRAP_BATCH)


def suppression_stream(
    topic: Topic,
    warehouse: Warehouse,
    logged_queries: DataFrame,
    name: str = "suppression",
) -> Stream:
    """Build a stream that writes to `<name>_actions`, bootstrapping trust from `logged_queries`."""
    sink = SuppressionSink(topic, warehouse, name)
    sink.start_from(logged_queries)
    return record_stream(topic, warehouse, name, sink)


def _rebalance_by_minute(df: DataFrame) -> DataFrame:
    """Rebalance by minute to avoid a file per task per minute. Spark splits skewed partitions."""
    return df.hint("rebalance", "batch")


def _with_flood_flag(
    queries: DataFrame, zone_counts: DataFrame, period_col: str
) -> DataFrame:
    """Add `flooded`: true where the query's zone is flooded in its minute, else null."""
    floods = zone_counts.where(is_flooded("count")).selectExpr(
        period_col, "sld", "true AS flooded"
    )
    return salted_join(queries, floods, [period_col, "sld"], key_counts=zone_counts)


def _evidence(flagged_df: DataFrame) -> DataFrame:
    """Aggregate per minute: up to two IPs per non-flood name, and a null-name row per flood."""
    name = F.when(F.isnull("flooded"), F.col("name")).alias("name")
    return flagged_df.groupBy("batch", "sld", name).agg(_min_max_source_ips())


def _compact_evidence(evidence: DataFrame, minute: int) -> DataFrame:
    """Compact to one row per name, preserving trust decisions for all minutes after `minute`."""
    exploded_df = _explode_source_ips(evidence).withColumn(
        "batch", F.lit(minute).cast("long")
    )
    return exploded_df.groupBy("batch", "sld", "name").agg(_min_max_source_ips())


def _min_max_source_ips() -> Column:
    return F.array_distinct(F.array(F.min("src_ip"), F.max("src_ip"))).alias("src_ips")


def _explode_source_ips(evidence: DataFrame) -> DataFrame:
    return evidence.where("name IS NOT NULL").withColumn("src_ip", F.explode("src_ips"))


def _get_trusted_names(evidence: DataFrame) -> DataFrame:
    """Return names queried by at least two IPs, with the minute the second IP was first seen."""
    by_name_and_ip = _explode_source_ips(evidence).groupBy("name", "src_ip")
    first_seen_df = by_name_and_ip.agg(F.min("batch").alias("trusted_after"))
    ranked_df = top_n_per_group(first_seen_df, ["name"], ["trusted_after"], 2)
    return ranked_df.where("position = 2").select("name", "trusted_after")
