"""Aggregations by arrival time. Every record is counted, regardless of shard lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.functions.flood_rule import count_queries
from floodmark.operators.evaluation import (
    CONFUSION_MATRIX_CELLS,
    compute_confusion_counts,
)
from floodmark.operators.logs import label_by_zone
from floodmark.operators.ordering import with_prefix_sums
from floodmark.operators.recorded_tree import count_predictions
from floodmark.operators.sketches import (
    merge_cardinality_sketches,
    build_cardinality_sketches,
    with_cardinality_estimates,
)
from floodmark.sources.topic import Topic
from floodmark.storage.warehouse import Warehouse
from floodmark.streaming.records import BY_ARRIVAL_MINUTE, topic_queries
from floodmark.streaming.stream import Stream
from floodmark.streaming.totals import AggregateSink, make_sum_merger

_ZONE_MINUTE_KEYS = ("batch", "sld")


class RunningErrorRates(AggregateSink):
    """Stores confusion counts per minute and adds cumulative error rates on read."""

    def read(self) -> DataFrame:
        sums_df = with_prefix_sums(
            self.table.read(),
            ["batch"],
            {f"{c}_before": c for c in CONFUSION_MATRIX_CELLS},
        )
        tp, tn, fp, fn = (
            F.col(cell) + F.col(f"{cell}_before") for cell in CONFUSION_MATRIX_CELLS
        )
        return sums_df.select(
            "batch",
            *CONFUSION_MATRIX_CELLS,
            F.try_divide(fn, fn + tp).alias("running_fnr"),
            F.try_divide(fp, fp + tn).alias("running_fpr"),
        )


def zone_rate_stream(
    topic: Topic, warehouse: Warehouse, name: str = "zone_rates"
) -> Stream:
    """Build a stream that computes query rates per zone and arrival minute."""

    def aggregate(queries: DataFrame) -> DataFrame:
        return queries.groupBy(*_ZONE_MINUTE_KEYS).agg(F.count("*").alias("n_queries"))

    def merge(partials: DataFrame) -> DataFrame:
        # A parsed query always has a name and a source IP, so the three rates are equal.
        log_rates = dict.fromkeys(("gpm", "nsp", "ipsp"), F.log("n_queries"))
        return make_sum_merger(*_ZONE_MINUTE_KEYS)(partials).withColumns(log_rates)

    queries = topic_queries(topic, *_ZONE_MINUTE_KEYS)
    sink = AggregateSink(warehouse, name, queries, BY_ARRIVAL_MINUTE, aggregate, merge)
    return Stream(queries, [sink], warehouse, name, topic.interval)


def zone_cardinality_stream(
    topic: Topic, warehouse: Warehouse, name: str = "zone_spaces"
) -> Stream:
    """Build a stream that estimates distinct names and source IPs per zone and hour.

    Each of the two estimates comes from a sketch of bounded size.
    """

    def aggregate(queries: DataFrame) -> DataFrame:
        return queries.groupBy("hour", "sld").agg(*build_cardinality_sketches())

    def merge(partials: DataFrame) -> DataFrame:
        return with_cardinality_estimates(
            partials.groupBy("hour", "sld").agg(*merge_cardinality_sketches())
        )

    queries = topic_queries(topic, "floor(batch / 60) AS hour", "sld", "name", "src_ip")
    sink = AggregateSink(warehouse, name, queries, {"hour": "hour"}, aggregate, merge)
    return Stream(queries, [sink], warehouse, name, topic.interval)


def running_error_stream(
    topic: Topic,
    warehouse: Warehouse,
    attacked_zones: DataFrame,
    name: str = "running_errors",
) -> Stream:
    """Build a stream that evaluates the recorded decision tree against `attacked_zones`.

    The result has per-minute confusion counts and cumulative error rates.
    """

    def aggregate(queries: DataFrame) -> DataFrame:
        return queries.groupBy(*_ZONE_MINUTE_KEYS).agg(*count_queries())

    def evaluate(partials: DataFrame) -> DataFrame:
        labelled = label_by_zone(
            make_sum_merger(*_ZONE_MINUTE_KEYS)(partials), attacked_zones
        )
        return compute_confusion_counts(
            count_predictions(labelled, "n_queries"), ["batch"], weight="n"
        )

    queries = topic_queries(topic, *_ZONE_MINUTE_KEYS, "name")
    sink = RunningErrorRates(
        warehouse, name, queries, BY_ARRIVAL_MINUTE, aggregate, evaluate
    )
    return Stream(queries, [sink], warehouse, name, topic.interval)
