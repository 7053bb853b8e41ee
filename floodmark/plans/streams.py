"""Streaming jobs that replay a recorded topic to completion.

Each job returns its output table. When rerun with the same `warehouse_dir`, it resumes from its
checkpoint and reads only the files added to the recording since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.operators.features import FEATURES
from floodmark.operators.logs import find_midpoint_batch, parse_log
from floodmark.plans.stages import Stages
from floodmark.sources.dataset import Dataset
from floodmark.sources.topic import Topic, open_live_topic
from floodmark.storage.warehouse import Warehouse
from floodmark.streaming import (
    alerts,
    arrival,
    log_time,
    records,
    suppression,
    verdicts,
)
from floodmark.streaming.stream import Stream

REFRESHED_FOREST = "refreshed_forest"

_RECORD_COLUMNS = ("shard", "record_offset", "batch")


def stream_parse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Unwrap, parse and append topic records to a query table, storing rejects separately."""
    return records.parse_stream(
        *_open_topic_and_warehouse(spark, data_dir, warehouse_dir)
    ).run()


def stream_batch_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count records per arrival minute, before and after validation."""
    return records.count_stream(
        *_open_topic_and_warehouse(spark, data_dir, warehouse_dir)
    ).run()


def stream_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain a snapshot table of the queries from the latest arrival minute."""
    return records.snapshot_stream(
        *_open_topic_and_warehouse(spark, data_dir, warehouse_dir)
    ).run()


def stream_zone_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the query rate per zone and arrival minute."""
    return arrival.zone_rate_stream(
        *_open_topic_and_warehouse(spark, data_dir, warehouse_dir)
    ).run()


def stream_approx_zone_spaces(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct name and source IP counts per zone and arrival hour."""
    return arrival.zone_cardinality_stream(
        *_open_topic_and_warehouse(spark, data_dir, warehouse_dir)
    ).run()


def stream_running_errors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track the recorded tree's per-minute and cumulative errors against the attacked-zone list."""
    topic, warehouse = _open_topic_and_warehouse(spark, data_dir, warehouse_dir)
    attacked_zones = Dataset(spark, data_dir).attacked_zones()
    return arrival.running_error_stream(topic, warehouse, attacked_zones).run()


def stream_flood_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Open an alert when a zone is flooded, extend it while the flood lasts, and then close it."""
    return alerts.alert_stream(
        *_open_topic_and_warehouse(spark, data_dir, warehouse_dir)
    ).run()


def stream_event_time_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count queries per zone and event-time minute, separating those over two minutes late."""
    return log_time.event_time_rate_stream(
        *_open_topic_and_warehouse(spark, data_dir, warehouse_dir)
    ).run()


def stream_drop_resent(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate queries so that redelivered records do not inflate the rates."""
    topic, warehouse = _open_topic_and_warehouse(spark, data_dir, warehouse_dir)
    return log_time.query_stream(
        topic, warehouse, log_time.DeduplicationSink(warehouse)
    ).run()


def stream_sliding_client_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find source IPs with at least 25 queries in any five-minute sliding window."""
    topic, warehouse = _open_topic_and_warehouse(spark, data_dir, warehouse_dir)
    return log_time.query_stream(
        topic, warehouse, log_time.SlidingClientRateSink(warehouse)
    ).run()


def stream_name_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track when each name was first and last queried, bootstrapping the state from the logs."""
    topic, warehouse = _open_topic_and_warehouse(spark, data_dir, warehouse_dir)
    history_sink = log_time.NameHistorySink(warehouse)
    history_sink.start_from(parse_log(Dataset(spark, data_dir).log_lines()))
    return log_time.query_stream(topic, warehouse, history_sink).run()


def stream_suppress_floods(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Once a zone is flooded, drop its queries except those for names seen in normal traffic."""
    topic, warehouse = _open_topic_and_warehouse(spark, data_dir, warehouse_dir)
    log_queries = parse_log(Dataset(spark, data_dir).log_lines())
    return suppression.suppression_stream(topic, warehouse, log_queries).run()


def stream_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each live query's training features from its minute and the logs' name scores."""
    stages = Stages(spark, data_dir, warehouse_dir)
    return verdicts.feature_stream(
        stages.data.topic(), stages.warehouse, _build_lookups(stages)
    ).run()


def stream_fresh_name_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Like `stream_features`, but score each minute's names on arrival to cover unseen names."""
    stages = Stages(spark, data_dir, warehouse_dir)
    lookups = verdicts.Lookups(
        stages.data.attacked_zones(), pair_model=stages.pair_model()
    )
    return verdicts.feature_stream(
        stages.data.topic(), stages.warehouse, lookups, "fresh"
    ).run()


def stream_predict(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify each minute's live queries with the saved random forest and store predictions."""
    stages = Stages(spark, data_dir, warehouse_dir)
    predictions = _build_forest_stream(stages, stages.data.topic(), "live").run()
    return predictions.select(
        *_RECORD_COLUMNS, "name", "src_ip", *FEATURES, "label", "prediction"
    )


def stream_model_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify with the log-trained random forest, then switch to a retrained one halfway."""
    stages = Stages(spark, data_dir, warehouse_dir)
    midpoint_batch = find_midpoint_batch(stages.data.topic_records())
    # The stream updates its own copy of the model, so versions start at 1 in any warehouse.
    model = stages.warehouse.model(REFRESHED_FOREST)
    if not model.exists():
        model.save(stages.log_forest().load())
    stream = verdicts.prediction_stream(
        stages.data.topic(),
        stages.warehouse,
        _build_lookups(stages),
        model,
        name="refreshed",
        retraining=verdicts.RetrainingConfig(
            midpoint_batch, stages.log_features().read()
        ),
    )
    return stream.run().select(
        *_RECORD_COLUMNS, "name", "label", "model_version", "prediction"
    )


def stream_live_topic(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Simulate the live service on a recording, classifying every 60 seconds until caught up.

    `python -m floodmark watch` runs the same stream indefinitely on a Kafka topic.
    """
    stages = Stages(spark, data_dir, warehouse_dir)
    topic = open_live_topic(stages.data.topic().records)
    stream = _build_forest_stream(stages, topic, "rehearsal")
    total_records = stages.data.topic_records().count()
    count_sink = records.BatchCountSink(topic, stages.warehouse, "rehearsal")

    def has_caught_up() -> bool:
        return (
            count_sink.read().agg(F.sum("n_records")).first()[0] or 0
        ) >= total_records

    return stream.run(has_caught_up).select(
        *_RECORD_COLUMNS, "name", "src_ip", *FEATURES, "prediction"
    )


def _open_topic_and_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> tuple[Topic, Warehouse]:
    return Dataset(spark, data_dir).topic(), Warehouse(spark, warehouse_dir)


def _build_lookups(stages: Stages) -> verdicts.Lookups:
    return verdicts.Lookups(stages.data.attacked_zones(), stages.log_name_scores())


def _build_forest_stream(stages: Stages, topic: Topic, name: str) -> Stream:
    stages.prepare(stages.log_name_scores, stages.forest)
    return verdicts.prediction_stream(
        topic, stages.warehouse, _build_lookups(stages), stages.forest(), name
    )
