"""Streaming inference: compute the training features for live queries and apply a saved model."""

import itertools
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.ml import classifiers
from floodmark.operators import bigrams
from floodmark.operators.features import FEATURES, with_features
from floodmark.operators.logs import label_by_zone
from floodmark.sources.schemas import column_names
from floodmark.sources.topic import Topic
from floodmark.storage.models import VersionedModel
from floodmark.storage.table import Table
from floodmark.storage.warehouse import Warehouse
from floodmark.streaming.minutes import CompletedMinuteSink
from floodmark.streaming.records import BatchCountSink, SnapshotSink, record_stream
from floodmark.streaming.stream import Sink, Stream

_FEATURES_SCHEMA = (
    "shard bigint, record_offset bigint, batch bigint, id string, sld string, name string, "
    "src_ip string, gpm double, nsp double, ipsp double, ipc double, name_len int, name_lvl int, "
    "is_ns double, score double, is_arpa double, label double"
)


@dataclass(frozen=True)
class Lookups:
    """Lookup tables used to enrich a stream. A replaced table takes effect from the next minute.

    Names missing from `scores` default to 0.0. If a bigram `pair_model` is given instead, each
    minute's names are scored on the fly, which also covers previously unseen names in a flood.
    """

    attacked_zones: DataFrame
    scores: Table | None = None
    pair_model: Table | None = None

    def __post_init__(self) -> None:
        if (self.scores is None) == (self.pair_model is None):
            raise ValueError("give either stored scores or a pair model")


class ScoreIndex:
    """Caches a score table's non-zero rows on the executors, partitioned and sorted by name.

    The table holds every name ever logged. With the cache, it is read and shuffled once per
    version, and each minute shuffles only its own names.
    """

    def __init__(self, scores: Table):
        self._scores = scores
        self._version, self._rows = None, None

    def scores_of(self, queries: DataFrame) -> DataFrame:
        """Return `name` and `score` for the names in `queries`."""
        version = self._scores.version().number
        if version != self._version:
            self.close()
            n_partitions = int(
                self._scores.spark.conf.get("spark.sql.shuffle.partitions")
            )
            scores_df = self._scores.read().where("score != 0").select("name", "score")
            self._rows = (
                scores_df.repartition(n_partitions, "name")
                .sortWithinPartitions("name")
                .persist()
            )
            self._version = version
        return self._rows.join(queries.select("name").distinct(), "name", "left_semi")

    def close(self) -> None:
        """Unpersist the cached scores to free executor memory."""
        if self._rows is not None:
            self._rows.unpersist()
        self._version, self._rows = None, None


class FeatureSink(CompletedMinuteSink):
    """Writes each query's features and label, with rates computed over its arrival minute."""

    output = "features"
    schema = _FEATURES_SCHEMA

    def __init__(self, topic: Topic, warehouse: Warehouse, name: str, lookups: Lookups):
        super().__init__(topic, warehouse, name)
        self.lookups = lookups
        self._index = lookups.scores and ScoreIndex(lookups.scores)

    def compute(self, queries: DataFrame, minutes: set[int]) -> DataFrame:
        if self._index:
            scores = self._index.scores_of(queries)
        else:
            model = self.lookups.pair_model.read()
            scores = bigrams.score_names(queries, model, within=["batch"]).drop(
                "n_rows"
            )
        features = with_features(queries, scores, period="batch")
        return label_by_zone(features, self.lookups.attacked_zones).select(
            column_names(_FEATURES_SCHEMA)
        )

    def finish(self) -> None:
        super().finish()
        if self._index:
            self._index.close()


class PredictionSink(FeatureSink):
    """Writes features and `prediction`. A newly saved model takes effect from the next minute.

    Each minute is scored by a single model version: the latest that was not trained on it.
    """

    output = "verdicts"
    schema = (
        f"{_FEATURES_SCHEMA}, model_version int, probability double, prediction double"
    )

    def __init__(
        self,
        topic: Topic,
        warehouse: Warehouse,
        name: str,
        lookups: Lookups,
        model: VersionedModel,
    ):
        super().__init__(topic, warehouse, name, lookups)
        self.model = model

    def release(self, minutes: set[int]) -> None:
        for _, version_minutes in itertools.groupby(sorted(minutes), self._version_for):
            super().release(set(version_minutes))

    def compute(self, queries: DataFrame, minutes: set[int]) -> DataFrame:
        version = self._version_for(min(minutes))
        features = (
            super()
            .compute(queries, minutes)
            .withColumn("model_version", F.lit(version))
        )
        return classifiers.predict(self.model.load(version), features, probability=True)

    def _version_for(self, minute: int) -> int:
        version = self.model.version()
        while (
            version.number > 1
            and version.notes.get("trained_through", minute - 1) >= minute
        ):
            version = self.model.version(version.number - 1)
        return version.number


@dataclass(frozen=True)
class RetrainingConfig:
    """Once all minutes through `after_minute` are complete, retrain on them and `base_features`."""

    after_minute: int
    base_features: DataFrame


class RetrainingPredictionSink(PredictionSink):
    """A `PredictionSink` that replaces its model with a retrained random forest between minutes."""

    def __init__(self, *args: Any, plan: RetrainingConfig):
        super().__init__(*args)
        self.plan = plan

    def release(self, minutes: set[int]) -> None:
        cutoff = self.plan.after_minute
        later_minutes = {minute for minute in minutes if minute > cutoff}
        super().release(minutes - later_minutes)
        if (
            later_minutes
            and self.model.version().notes.get("trained_through", cutoff - 1) < cutoff
        ):
            streamed_df = (
                self.table.read().where(f"batch <= {cutoff}").select(*FEATURES, "label")
            )
            training_df = streamed_df.unionByName(
                self.plan.base_features.select(streamed_df.columns)
            )
            retrained_model = classifiers.fit(classifiers.forest(), training_df)
            self.model.save(retrained_model, features=FEATURES, trained_through=cutoff)
        super().release(later_minutes)


class PreviewSink(Sink):
    """Prints up to `limit` rows of a prediction table whenever a newer minute is written."""

    def __init__(self, prediction_sink: PredictionSink, limit: int = 100):
        self.table = prediction_sink.table
        self.progress = prediction_sink.progress
        self.limit = limit
        self._shown: int | None = None

    def update(self, rows: DataFrame, batch_id: int) -> None:
        self.finish()

    def finish(self) -> None:
        if self.progress.newest_written != self._shown:
            self._shown = self.progress.newest_written
            columns = "name", "src_ip", "prediction", *FEATURES, "probability"
            self.table.read([self._shown]).select(*columns).show(self.limit, False)


def feature_stream(
    topic: Topic, warehouse: Warehouse, lookups: Lookups, name: str = "featured"
) -> Stream:
    """Build a stream that writes each query's features to `<name>_features`."""
    return record_stream(
        topic, warehouse, name, FeatureSink(topic, warehouse, name, lookups)
    )


def prediction_stream(
    topic: Topic,
    warehouse: Warehouse,
    lookups: Lookups,
    model: VersionedModel,
    name: str = "live",
    retraining: RetrainingConfig | None = None,
) -> Stream:
    """Build a stream that writes `<name>_verdicts`, record counts and a latest-minute snapshot."""
    # Fail fast on a missing model instead of waiting for the first minute to complete.
    model.load()
    sink_args = topic, warehouse, name, lookups, model
    sink = (
        RetrainingPredictionSink(*sink_args, plan=retraining)
        if retraining
        else PredictionSink(*sink_args)
    )
    monitoring_sinks = (
        BatchCountSink(topic, warehouse, name),
        SnapshotSink(warehouse, name),
    )
    return record_stream(topic, warehouse, name, *monitoring_sinks, sink)
