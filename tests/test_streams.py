"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random
import time
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from floodmark.ml import classifiers
from floodmark.operators import joins
from floodmark.operators.features import FEATURES
from floodmark.operators.logs import parse_log
from floodmark.plans import streams
from floodmark.plans.definitions import (
    load_definition,
    list_definitions,
    prepend_dependencies,
)
from floodmark.plans.stages import Stages
from floodmark.sources import schemas
from floodmark.sources.dataset import Dataset
from floodmark.sources.topic import (
    convert_kafka_messages,
    kafka_topic,
    open_live_topic,
    open_recorded_topic,
)
from floodmark.streaming import alerts, arrival, log_time, suppression, verdicts
from floodmark.streaming.records import parse_stream, snapshot_stream
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    inject_commit_failures,
    envelope,
    make_df,
    make_log_line,
    collect_sorted_rows,
    run_query,
    run_sql,
    write_parquet,
)
from tests.odd_tables import START, write_edge_case_tables

EXACT_STREAMS = [name for name in list_definitions() if name.startswith("stream_")]
FIRST_MINUTE = int(START.timestamp()) // 60
QUERY_MESSAGE = envelope(make_log_line())


def with_stragglers(records):
    """Split records mid-minute into two ordered chunks, delaying a random 10% to a third."""
    rng = random.Random(8)
    chunks = [[], [], []]
    for index, record in enumerate(records):
        chunks[2 if rng.random() < 0.1 else index * 2 // len(records)].append(record)
    return chunks


def with_a_lagging_shard(records):
    """Split records into three chunks, ordered per shard, with shard 0 lagging by two minutes."""
    chunks = [[], [], []]
    for record in records:
        minutes = (record[2] - START) / timedelta(minutes=1) + (
            2 if record[0] == 0 else 0
        )
        chunks[min(int(minutes / 3.4), 2)].append(record)
    return chunks


def by_shard(records):
    """Split records into one chunk per shard, so no minute is complete until the last chunk."""
    shards = sorted({record[0] for record in records})
    return [[record for record in records if record[0] == shard] for shard in shards]


def newest_first(records):
    """Split records into the second hour, the first hour, then the minute linking their floods."""
    chunks = [[], [], []]
    for record in records:
        minute = (record[2] - START) // timedelta(minutes=1)
        chunks[0 if minute > 4 else 1 if minute < 4 else 2].append(record)
    return chunks


@pytest.fixture(scope="module")
def straggling_data(tmp_path_factory):
    return write_edge_case_tables(
        tmp_path_factory.mktemp("stragglers"), with_stragglers
    )


@pytest.fixture
def one_file_per_batch(monkeypatch):
    def open_topic(dataset):
        return open_recorded_topic(
            dataset.spark, f"{dataset.path}/topic_records.parquet", files_per_batch=1
        )

    monkeypatch.setattr(Dataset, "topic", open_topic)


def append_to_topic(spark, topic_dir, minute, values):
    """Write `values` to a new file, timestamped at `minute`, and return the recorded topic."""
    shard = len(list(topic_dir.glob("*")))
    timestamp = START + timedelta(minutes=minute)
    records = [(shard, offset, timestamp, value) for offset, value in enumerate(values)]
    write_parquet(topic_dir / f"{shard}.parquet", records, schemas.TOPIC_RECORDS)
    return open_recorded_topic(spark, str(topic_dir))


def run_with_failure_recovery(run_stream):
    with pytest.raises(StreamingQueryException, match="PowerCut"):
        run_stream()
    return run_stream()


def wait_until(query, condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert not query.awaitTermination(0.3) and time.monotonic() < deadline


def compute_balanced_accuracy(predictions):
    by_label = predictions.selectExpr(
        "label", "int(label = prediction) AS hit"
    ).groupBy("label")
    return sum(recall for _, recall in collect_sorted_rows(by_label.avg("hit"))) / 2


@pytest.mark.parametrize("name", EXACT_STREAMS)
def test_stream_matches_sql_with_late_records_and_commit_failure(
    spark, straggling_data, one_file_per_batch, tmp_path, monkeypatch, name
):
    def run_stream():
        return run_query(name, spark, straggling_data, tmp_path)

    if name.endswith("_features"):
        Stages(spark, straggling_data, tmp_path).log_name_scores()
    # Force the large-table path, which prefilters stored tables before a join.
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", 0)
    # The third commit occurs in a later micro-batch, or after the first is partially written.
    inject_commit_failures(monkeypatch, at_commits={3})
    assert_matches_sql(
        run_with_failure_recovery(run_stream), load_definition(name), straggling_data
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_flood_alerts",
        "stream_name_history",
        "stream_running_errors",
        "stream_features",
    ],
)
def test_replaying_uncheckpointed_micro_batch_is_idempotent(
    spark, straggling_data, tmp_path, name
):
    run_query(name, spark, straggling_data, tmp_path)
    # Deleting the commit marker makes Spark replay the completed micro-batch.
    for marker in tmp_path.glob("checkpoints/*/commits/*0*"):
        marker.unlink()
    result = run_query(name, spark, straggling_data, tmp_path)
    assert list(tmp_path.glob("checkpoints/*/commits/0"))
    assert_matches_sql(result, load_definition(name), straggling_data)


@pytest.mark.parametrize(
    "name", ["stream_flood_alerts", "stream_running_errors", "stream_snapshot"]
)
def test_stream_matches_sql_when_newest_records_arrive_first(
    spark, one_file_per_batch, tmp_path, name
):
    data_dir = write_edge_case_tables(tmp_path / "data", newest_first)
    assert_matches_sql(
        run_query(name, spark, data_dir, tmp_path), load_definition(name), data_dir
    )


def test_name_history_is_complete_between_merges(spark, straggling_data, warehouse):
    history = log_time.NameHistorySink(warehouse, merge_share=0.5)
    history.start_from(parse_log(Dataset(spark, straggling_data).log_lines()))
    topic = open_recorded_topic(
        spark, f"{straggling_data}/topic_records.parquet", files_per_batch=1
    )
    log_time.query_stream(topic, warehouse, history).start().awaitTermination()
    assert (
        history.table.version().number == 2
        and history.table.version().notes["through"] < 2
    )
    assert_matches_sql(
        history.read(), load_definition("stream_name_history"), straggling_data
    )


@pytest.mark.parametrize(
    "cut, n_writes", [(with_a_lagging_shard, 3), (by_shard, 1), (newest_first, 2)]
)
def test_each_minute_is_written_once_as_soon_as_complete(
    spark, one_file_per_batch, tmp_path, monkeypatch, cut, n_writes
):
    data_dir = write_edge_case_tables(tmp_path / "data", cut)
    original_compute = verdicts.FeatureSink.compute
    minutes_per_write = []

    def spy_compute(sink, queries, minutes):
        minutes_per_write.append(minutes)
        return original_compute(sink, queries, minutes)

    monkeypatch.setattr(verdicts.FeatureSink, "compute", spy_compute)
    result = streams.stream_features(spark, data_dir, str(tmp_path))
    assert_matches_sql(result, load_definition("stream_features"), data_dir)
    assert len(minutes_per_write) == n_writes
    assert sum(map(len, minutes_per_write)) == len(set().union(*minutes_per_write))


def test_idle_live_topic_flushes_pending_predictions(
    spark, medium_data, medium_warehouse, warehouse, tmp_path
):
    stages = Stages(spark, medium_data, medium_warehouse)
    lookups = verdicts.Lookups(
        stages.data.attacked_zones(), pair_model=stages.pair_model()
    )
    records = append_to_topic(spark, tmp_path / "topic", 0, [QUERY_MESSAGE] * 3).records
    topic = open_live_topic(records, "1 second", patience=1)
    stream = verdicts.prediction_stream(topic, warehouse, lookups, stages.forest())
    query, sink = stream.start(), stream.sinks[-1]
    try:
        wait_until(query, lambda: sink.progress.was_passed(FIRST_MINUTE))
        assert sink.read().count() == 3
        append_to_topic(spark, tmp_path / "topic", 1, [QUERY_MESSAGE] * 2)
        wait_until(query, lambda: sink.progress.was_passed(FIRST_MINUTE + 1))
        assert sink.read().where("prediction IN (0, 1)").count() == 5 and query.isActive
    finally:
        query.stop()


def test_shard_lagging_five_hours_loses_no_records(spark, warehouse, tmp_path):
    for minute, n_queries in [(0, 1), (300, 2), (301, 1), (0, 4)]:
        append_to_topic(spark, tmp_path / "topic", minute, [QUERY_MESSAGE] * n_queries)
    records = open_recorded_topic(
        spark, str(tmp_path / "topic"), files_per_batch=1
    ).records
    topic = open_live_topic(records, "1 second")
    zones = make_df(spark, ["victim"], schemas.ZONES)
    streams_by_count_expr = {
        "n_queries": arrival.zone_rate_stream(topic, warehouse),
        "n_queries * n_names": arrival.zone_cardinality_stream(topic, warehouse),
        "tn": arrival.running_error_stream(topic, warehouse, zones),
    }
    for count_expr, stream in streams_by_count_expr.items():
        query = stream.start()
        try:
            wait_until(
                query, lambda: query.lastProgress and query.lastProgress.batchId >= 3
            )
        finally:
            query.stop()
        assert stream.sinks[-1].read().selectExpr(f"sum({count_expr})").first()[0] == 8


def test_zone_spaces_merge_across_micro_batches_and_restart(
    spark, straggling_data, one_file_per_batch, tmp_path, monkeypatch
):
    inject_commit_failures(monkeypatch, at_commits={6})
    zone_spaces = run_with_failure_recovery(
        lambda: streams.stream_approx_zone_spaces(spark, straggling_data, str(tmp_path))
    )
    exact_sql = prepend_dependencies("""-- uses: stream_parse
        SELECT batch // 60, sld, count(*), count(DISTINCT name), count(DISTINCT src_ip)
        FROM stream_parse GROUP BY ALL
    """)
    for actual, expected in zip(
        collect_sorted_rows(zone_spaces),
        collect_sorted_rows(run_sql(exact_sql, straggling_data)),
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=0.05, abs=1
        )


def test_suppression_learns_names_across_restarts_and_late_records(
    spark, warehouse, tmp_path
):
    log_queries = parse_log(
        make_df(
            spark, [make_log_line("old.foo.test", ip="10.0.0.9")], schemas.TEXT_LINES
        )
    )

    def append_and_run(minute, hosts):
        values = [envelope(make_log_line(f"{host}.foo.test")) for host in hosts]
        topic = append_to_topic(spark, tmp_path / "topic", minute, values)
        actions = suppression.suppression_stream(topic, warehouse, log_queries).run()
        return collect_sorted_rows(actions.where("action != 'pass'"), "name", "action")

    assert append_and_run(0, ["old", "new"]) == append_and_run(1, ["flood"] * 96) == []
    assert append_and_run(2, ["old", "new"]) == []
    # One late query pushes minute 1 over the flood threshold.
    assert append_and_run(1, ["flood"]) == [
        ("new.foo.test", "drop"),
        ("old.foo.test", "allow"),
    ]


def test_suppression_summarises_old_evidence_and_recomputes_for_late_records(
    spark, warehouse, tmp_path
):
    log_queries = parse_log(
        make_df(spark, [make_log_line("old.foo.test")], schemas.TEXT_LINES)
    )
    flood_queries = [("flood", 1)] * 97

    def append_queries(minute, queries):
        values = [
            envelope(make_log_line(f"{host}.foo.test", ip=f"10.0.0.{octet}"))
            for host, octet in queries
        ]
        return append_to_topic(spark, tmp_path / "topic", minute, values)

    def collect_allowed_names(topic):
        actions = suppression.suppression_stream(topic, warehouse, log_queries).run()
        return collect_sorted_rows(actions.where("action = 'allow'"), "name")

    append_queries(0, [("a", 1), ("b", 1), ("c", 1)])
    append_queries(1, flood_queries)
    assert collect_allowed_names(append_queries(2, [("a", 1)])) == []
    append_queries(3, [("a", 2), ("b", 1)])
    assert collect_allowed_names(append_queries(70, flood_queries)) == []
    assert collect_allowed_names(
        append_queries(71, [("a", 3), ("b", 3), ("c", 3)])
    ) == [("a.foo.test",)]
    assert warehouse.stored("suppression_evidence_summary").read().count() == 3
    # Late records give "b" a second source IP, and a late flood invalidates the second IP of "a".
    append_queries(0, [("b", 2)])
    assert collect_allowed_names(append_queries(3, flood_queries)) == [("b.foo.test",)]


def test_stream_table_stays_queryable_and_rejects_new_checkpoint(
    spark, warehouse, tmp_path, monkeypatch
):
    def append_and_run(minute):
        parse_stream(
            append_to_topic(spark, tmp_path / "topic", minute, [QUERY_MESSAGE]),
            warehouse,
        ).run()

    append_and_run(0)
    warehouse.stored("parsed_queries").register("default", "parsed_queries")
    append_and_run(90)
    monkeypatch.setattr(
        warehouse, "checkpoint", lambda name: str(tmp_path / "new checkpoint")
    )
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        append_and_run(1)
    assert spark.table("parsed_queries").count() == 2


def test_alert_is_opened_extended_and_closed_across_restarts(
    spark, warehouse, tmp_path
):
    def append_and_run(minute, values):
        topic = append_to_topic(spark, tmp_path / "topic", minute, values)
        alerts_df = alerts.alert_stream(topic, warehouse).run()
        return [
            (start - FIRST_MINUTE, end - FIRST_MINUTE, *rest)
            for _, start, end, *rest in collect_sorted_rows(alerts_df)
        ]

    assert append_and_run(4, [QUERY_MESSAGE] * 96) == []
    assert append_and_run(4, [QUERY_MESSAGE] * 4) == [(4, 4, 100, 100, True)]
    assert append_and_run(5, [QUERY_MESSAGE] * 97) == [(4, 5, 197, 100, True)]
    assert append_and_run(200, [None]) == [(4, 5, 197, 100, False)]


def test_minute_without_queries_clears_snapshot_despite_late_records(
    spark, warehouse, tmp_path
):
    def append_and_run(minute, values):
        topic = append_to_topic(spark, tmp_path / "topic", minute, values)
        return snapshot_stream(topic, warehouse).run().count()

    assert [
        append_and_run(1, [QUERY_MESSAGE]),
        append_and_run(2, [None]),
        append_and_run(1, [QUERY_MESSAGE]),
    ] == [1, 0, 0]


def test_streaming_predictions_match_batch_scoring(
    spark, medium_data, medium_warehouse
):
    stages = Stages(spark, medium_data, medium_warehouse)
    result = streams.stream_predict(spark, medium_data, medium_warehouse)
    inputs = result.drop("prediction")
    expected_sql = f"-- uses: stream_features\nSELECT {', '.join(inputs.columns)} FROM stream_features"
    assert_matches_sql(inputs, prepend_dependencies(expected_sql), medium_data)
    assert_same_rows(result, classifiers.predict(stages.forest().load(), inputs))
    assert compute_balanced_accuracy(result) >= 0.75
    for table_suffix, definition_name in [
        ("latest", "stream_snapshot"),
        ("batch_counts", "stream_batch_counts"),
    ]:
        stored_df = stages.warehouse.stored(f"live_{table_suffix}").read().drop("hour")
        assert_matches_sql(stored_df, load_definition(definition_name), medium_data)

    live_result = streams.stream_live_topic(spark, medium_data, medium_warehouse)
    assert_same_rows(live_result, result.drop("label"))
    assert not spark.streams.active


def test_predictions_are_independent_of_batch_size_and_restart(
    spark, straggling_data, tmp_path, monkeypatch
):
    def run_predictions(files_per_batch):
        topic = open_recorded_topic(
            spark, f"{straggling_data}/topic_records.parquet", files_per_batch
        )
        return streams._build_forest_stream(
            stages, topic, f"cut_{files_per_batch}"
        ).run()

    stages = Stages(spark, straggling_data, tmp_path)
    single_batch_result = run_predictions(3)
    inject_commit_failures(monkeypatch, at_commits={12})
    assert_same_rows(
        run_with_failure_recovery(lambda: run_predictions(1)), single_batch_result
    )
    assert (
        single_batch_result.count()
        == run_sql(load_definition("stream_parse"), straggling_data).num_rows
    )


def test_refreshed_model_trains_through_cutoff_and_scores_only_later_minutes(
    spark, straggling_data, one_file_per_batch, tmp_path, monkeypatch
):
    def run_stream():
        return streams.stream_model_refresh(spark, straggling_data, str(tmp_path))

    stages = Stages(spark, straggling_data, tmp_path)
    for _ in range(2):
        stages.build_log_forest()
    model = stages.warehouse.model(streams.REFRESHED_FOREST)
    inject_commit_failures(monkeypatch, at_commits={13})
    result = run_with_failure_recovery(run_stream)

    expected_sql = prepend_dependencies("""-- uses: stream_features
        SELECT shard, record_offset, batch, name, label,
               1 + (batch > (min(batch) OVER () + max(batch) OVER ()) // 2)::INT AS model_version
        FROM stream_features
    """)
    assert_matches_sql(result.drop("prediction"), expected_sql, straggling_data)
    assert model.version().number == 2
    assert compute_balanced_accuracy(result) >= 0.8
    stored_df = stages.warehouse.stored("refreshed_verdicts").read().drop("probability")
    training_df = stored_df.where("model_version = 1").select(*FEATURES, "label")
    training_df = training_df.union(
        stages.log_features().read().select(training_df.columns)
    )
    reference_models = [
        stages.log_forest().load(),
        classifiers.fit(classifiers.forest(), training_df),
    ]
    for version, forest in enumerate(reference_models, 1):
        scored_df = stored_df.where(f"model_version = {version}")
        rescored_df = classifiers.predict(forest, scored_df.drop("prediction"))
        assert_same_rows(scored_df, rescored_df.select(scored_df.columns))
        saved_importances, expected_importances = (
            pipeline.stages[-1].featureImportances
            for pipeline in (model.load(version), forest)
        )
        assert saved_importances.toArray() == pytest.approx(
            expected_importances.toArray()
        )


def test_kafka_topic_starts_at_latest_offset_and_triggers_every_minute(spark):
    # Mock the Kafka connector with a reader backed by the rate source.
    mock_spark = Mock()
    rate_df = spark.readStream.format("rate").load()
    mock_options = mock_spark.readStream.format.return_value.options
    mock_options.return_value.load.return_value = rate_df.selectExpr(
        "0 AS partition", "value AS offset", "timestamp", "X'41' AS value"
    )
    topic = kafka_topic(
        mock_spark, "broker.test:9092", "queries", {"minPartitions": "64"}
    )
    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert mock_options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "subscribe": "queries",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }
    assert (topic.interval, topic.recording) == ("60 seconds", None)
    assert topic.records.dtypes == list(
        schemas.column_types(schemas.TOPIC_RECORDS).items()
    )


def test_converts_kafka_messages_to_topic_records(spark):
    # Synthetic messages in the Kafka connector's schema: text, a tombstone, and invalid UTF-8.
    messages = spark.sql("""
        SELECT 3 AS partition, bigint(offset) AS offset, timestamp_seconds(0) AS timestamp, value
        FROM VALUES (1, X'C3A9'), (2, NULL), (3, X'FF') AS messages (offset, value)
    """)
    records = convert_kafka_messages(messages)
    assert records.dtypes == list(schemas.column_types(schemas.TOPIC_RECORDS).items())
    assert collect_sorted_rows(records, "record_offset", "value") == [
        (1, "é"),
        (2, None),
        (3, "�"),
    ]
