"""Persisted pipeline stages that queries depend on."""

import operator
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from floodmark.jobs import features, names, training
from floodmark.ml.classifiers import forest
from floodmark.operators.features import FEATURES
from floodmark.operators.logs import to_training_schema, parse_log
from floodmark.parallel import run_concurrently
from floodmark.sources.dataset import Dataset
from floodmark.sources.text import filter_valid_queries, parse_labelled_lines
from floodmark.storage.models import VersionedModel
from floodmark.storage.scratch import materialize
from floodmark.storage.table import Table
from floodmark.storage.versions import VersionLog
from floodmark.storage.warehouse import Warehouse

Result = TypeVar("Result")

# The direct dependencies of each stage: input tables and upstream stages.
STAGE_DEPENDENCIES = {
    names.BIGRAM_MODEL: ("known_names",),
    names.NAME_SCORES: ("labelled_queries", names.BIGRAM_MODEL),
    names.LOG_NAME_SCORES: ("log_lines", names.BIGRAM_MODEL),
    features.FEATURE_TABLE: (names.NAME_SCORES,),
    features.LOG_FEATURE_TABLE: ("attacked_zones", names.LOG_NAME_SCORES),
    training.FOREST: (features.FEATURE_TABLE,),
    training.LOG_FOREST: (features.LOG_FEATURE_TABLE,),
}


class Stages:
    """Provides stage outputs from the warehouse, building any that are missing or stale.

    A stage is up to date if its input files and upstream stages are unchanged since it was built,
    and nothing else has written to it since.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ):
        self.data = Dataset(spark, data_dir)
        self.warehouse = Warehouse(spark, warehouse_dir)
        self._is_kept = warehouse_dir is not None
        self._fingerprints: dict[str, int | None] = {}
        self._parsed_log: DataFrame | None = None

    def prepare(self, *stages: Callable[[], Result]) -> list[Result]:
        """Build stages concurrently. The bigram model must be their only shared upstream stage."""
        self.pair_model()
        return run_concurrently(self.warehouse.spark, operator.call, stages)

    def logged_queries(self) -> DataFrame:
        """Return the parsed logs in the training schema, materialized once for reuse."""
        if self._parsed_log is None:
            self._parsed_log = materialize(
                to_training_schema(parse_log(self.data.log_lines()))
            )
        return self._parsed_log

    def pair_model(self) -> Table:
        """Return the character bigram model trained on the known names."""
        return self._current(names.BIGRAM_MODEL, self.build_pair_model)

    def name_scores(self) -> Table:
        """Return the name scores for the labelled dataset."""
        return self._current(names.NAME_SCORES, self.build_name_scores)

    def log_name_scores(self) -> Table:
        """Return the name scores for the logs."""
        return self._current(names.LOG_NAME_SCORES, self.build_log_name_scores)

    def features(self) -> Table:
        """Return the feature table for the labelled dataset."""
        return self._current(features.FEATURE_TABLE, self.build_features)

    def log_features(self) -> Table:
        """Return the feature table for the logs, labelled using the attacked-zone list."""
        return self._current(features.LOG_FEATURE_TABLE, self.build_log_features)

    def forest(self) -> VersionedModel:
        """Return the random forest trained on the labelled dataset."""
        return self._current(training.FOREST, self.build_forest)

    def log_forest(self) -> VersionedModel:
        """Return the random forest trained on the logs."""
        return self._current(training.LOG_FOREST, self.build_log_forest)

    def build_pair_model(self, max_names: int | None = None) -> DataFrame:
        """Rebuild the `pair_model` stage."""
        model = names.train_bigram_model(
            self.warehouse, self.data.known_names(), max_names
        )
        return self._recorded(names.BIGRAM_MODEL, model)

    def build_name_scores(self) -> DataFrame:
        """Rebuild the `name_scores` stage."""
        self.pair_model()
        scores = names.score_names(self.warehouse, self.data.labelled_queries())
        return self._recorded(names.NAME_SCORES, scores)

    def build_log_name_scores(self) -> DataFrame:
        """Rebuild the `log_name_scores` stage."""
        self.pair_model()
        queries = (
            parse_log(self.data.log_lines())
            if self._parsed_log is None
            else self._parsed_log
        )
        scores = names.score_names(self.warehouse, queries, names.LOG_NAME_SCORES)
        return self._recorded(names.LOG_NAME_SCORES, scores)

    def build_features(self) -> DataFrame:
        """Rebuild the `features` stage."""
        self.name_scores()
        features_df = features.build_features(
            self.warehouse, self.data.labelled_queries()
        )
        return self._recorded(features.FEATURE_TABLE, features_df)

    def build_log_features(self) -> DataFrame:
        """Rebuild the `log_features` stage."""
        queries = self.logged_queries()
        self.log_name_scores()
        features_df = features.build_log_features(
            self.warehouse, queries, self.data.attacked_zones()
        )
        return self._recorded(features.LOG_FEATURE_TABLE, features_df)

    def build_second_features(self) -> DataFrame:
        """Rebuild the feature table for the second labelled dataset, using its own counts."""
        self.pair_model()
        labelled_queries = filter_valid_queries(
            materialize(parse_labelled_lines(self.data.labelled_lines()))
        )
        scores_table = "second_name_scores"
        names.score_names(self.warehouse, labelled_queries, scores_table)
        return features.build_features(
            self.warehouse, labelled_queries, scores_table, "second_features"
        )

    def build_forest(
        self, columns: Sequence[str] = FEATURES, max_rows: int | None = None
    ) -> None:
        """Rebuild the `forest` stage."""
        self._train(training.FOREST, self.features(), columns, max_rows)

    def build_log_forest(
        self, columns: Sequence[str] = FEATURES, max_rows: int | None = None
    ) -> None:
        """Rebuild the `log_forest` stage."""
        self._train(training.LOG_FOREST, self.log_features(), columns, max_rows)

    def _train(
        self, name: str, table: Table, columns: Sequence[str], max_rows: int | None
    ) -> None:
        model = training.train(
            self.warehouse, table.read(), forest(columns), name, max_rows
        )
        self._recorded(name, model)

    def _current(self, name: str, build: Callable[[], object]) -> VersionLog:
        if self.warehouse.progress(name).version().notes.get("origin") != self._origin(
            name
        ):
            build()
        return self._output(name)

    def _recorded(self, name: str, result: Result) -> Result:
        self.warehouse.progress(name).publish(origin=self._origin(name))
        return result

    def _output(self, name: str) -> VersionLog:
        is_model = name in (training.FOREST, training.LOG_FOREST)
        return self.warehouse.model(name) if is_model else self.warehouse.table(name)

    def _origin(self, name: str) -> list | int | None:
        """Return a stage's lineage: its version, upstream versions and input file fingerprints."""
        if name in STAGE_DEPENDENCIES:
            return [
                self._output(name).version().number,
                *map(self._origin, STAGE_DEPENDENCIES[name]),
            ]
        # A scratch warehouse is never reused with different inputs, so skip the file listing.
        if self._is_kept and name not in self._fingerprints:
            self._fingerprints[name] = self.data.fingerprint(name)
        return self._fingerprints.get(name)
