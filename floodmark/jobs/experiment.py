"""End-to-end experiment pipeline, from raw files to a saved random forest and scored queries."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.jobs import features, ingest, names, training
from floodmark.ml.classifiers import forest
from floodmark.ml.training_set import filter_complete_rows
from floodmark.operators.features import FEATURES
from floodmark.operators.split import split_train_test
from floodmark.sources.literals import create_literal_df
from floodmark.sources.text import Paths, fingerprint_files, filter_valid_queries
from floodmark.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Inputs(NamedTuple):
    """Paths to the raw inputs: query logs, benign domain names and labelled queries in CSV."""

    logs: Paths
    names: Paths
    labelled: Paths


class _Stage(NamedTuple):
    name: str
    depends_on: tuple[str, ...]
    build: Callable[[], DataFrame]


def run_experiment(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Run pending stages and return each stage's `n_rows` along with the model's `accuracy`.

    Once all of a stage's outputs are written, it is checkpointed with the fingerprints of its
    input files. Later runs on the same warehouse skip it unless those files have changed. If there
    are no training rows, no model is trained or evaluated and all predictions are null.
    """
    spark = warehouse.spark
    fingerprints = {
        name: fingerprint_files(spark, paths)
        for name, paths in inputs._asdict().items()
    }
    progress = warehouse.progress("experiment")
    checkpoints = progress.version().notes
    row_counts = []
    for stage in _build_stages(warehouse, inputs):
        stage_fingerprints = [fingerprints[name] for name in stage.depends_on]
        if checkpoints.get(stage.name, {}).get("files") != stage_fingerprints:
            logger.info("running stage %s", stage.name)
            progress.publish(**checkpoints | {stage.name: {}})
            checkpoints[stage.name] = {
                "files": stage_fingerprints,
                "n_rows": stage.build().count(),
            }
            progress.publish(**checkpoints)
        row_counts.append((stage.name, checkpoints[stage.name]["n_rows"]))

    accuracy = (
        warehouse.table(f"{training.FOREST}_metrics").read().select("accuracy").scalar()
    )
    report = create_literal_df(spark, row_counts, "stage string, n_rows bigint")
    return report.withColumn(
        "accuracy", F.when(F.col("stage") == "predictions", accuracy)
    )


def _build_stages(warehouse: Warehouse, inputs: Inputs) -> list[_Stage]:
    def read_table(table_name: str) -> DataFrame:
        return warehouse.table(table_name).read()

    def read_labelled() -> DataFrame:
        return filter_valid_queries(read_table(ingest.LABELLED))

    def build_null_predictions() -> DataFrame:
        return read_table(features.FEATURE_TABLE).withColumn(
            "prediction", F.lit(None).cast("double")
        )

    def can_train() -> bool:
        train_df, _ = split_train_test(
            filter_complete_rows(read_table(features.FEATURE_TABLE))
        )
        return not train_df.isEmpty()

    def train_and_evaluate() -> DataFrame:
        if not can_train():
            logger.warning(
                "no labelled row is usable for training; nothing will be classified"
            )
            return training.report(
                warehouse, build_null_predictions().limit(0), training.FOREST
            )
        features_df = read_table(features.FEATURE_TABLE)
        training.train(warehouse, features_df, forest(), training.FOREST)
        return training.evaluate_held_out(warehouse, features_df, training.FOREST)

    def score() -> DataFrame:
        if can_train():
            return training.score(warehouse, read_table(features.FEATURE_TABLE))
        unscored_df = build_null_predictions().select(
            "id", "name", *FEATURES, "label", "prediction"
        )
        return warehouse.table(training.SCORED).replace(unscored_df)

    feature_inputs = ("names", "labelled")
    return [
        _Stage(
            "query_log", ("logs",), lambda: ingest.import_log(warehouse, inputs.logs)
        ),
        _Stage(
            "names", ("names",), lambda: ingest.import_names(warehouse, inputs.names)
        ),
        _Stage(
            "bigram_model",
            ("names",),
            lambda: names.train_bigram_model(warehouse, read_table(ingest.NAMES)),
        ),
        _Stage(
            "labelled",
            ("labelled",),
            lambda: ingest.import_labelled(warehouse, inputs.labelled),
        ),
        _Stage(
            "name_scores",
            feature_inputs,
            lambda: names.score_names(warehouse, read_labelled()),
        ),
        _Stage(
            "features",
            feature_inputs,
            lambda: features.build_features(warehouse, read_labelled()),
        ),
        _Stage("predictions", feature_inputs, train_and_evaluate),
        _Stage("scored", feature_inputs, score),
    ]
