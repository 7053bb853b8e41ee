"""Train, evaluate, save and apply classifiers.

Evaluating the model `name` overwrites three tables: `<name>_predictions`, `<name>_misclassified`
and `<name>_metrics`. The metrics are also logged. Feature columns are read from the saved model
rather than hard-coded here.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.ml import classifiers, studies
from floodmark.ml.training_set import filter_complete_rows
from floodmark.operators import evaluation
from floodmark.operators.features import FEATURES
from floodmark.operators.split import sample_rows, split_train_test
from floodmark.storage.scratch import materialize
from floodmark.storage.warehouse import Warehouse

FOREST = "forest"
LOG_FOREST = "log_forest"
SELECTED_FOREST = "selected_forest"
PERCEPTRON = "perceptron"
SCORED = "scored"

logger = logging.getLogger(__name__)


def train(
    warehouse: Warehouse,
    features: DataFrame,
    pipeline: Pipeline,
    name: str,
    max_training_rows: int | None = None,
) -> PipelineModel:
    """Fit a classifier on the training split and save it, overwriting any existing model."""
    feature_columns = classifiers.get_feature_columns(pipeline)
    train_df, _ = split_train_test(filter_complete_rows(features, feature_columns))
    model = classifiers.fit(pipeline, train_df, max_training_rows)
    warehouse.model(name).save(model, features=feature_columns)
    return model


def evaluate_held_out(
    warehouse: Warehouse, features: DataFrame, name: str
) -> DataFrame:
    """Evaluate a saved model on the test split held out by `train`."""
    _, test_df = split_train_test(features)
    return evaluate(warehouse, test_df, name)


def evaluate(
    warehouse: Warehouse, features: DataFrame, name: str = FOREST
) -> DataFrame:
    """Evaluate a saved model on all complete rows of a feature table and return the predictions."""
    model = warehouse.model(name).load()
    scored = classifiers.predict(
        model, filter_complete_rows(features, classifiers.get_feature_columns(model))
    )
    return report(warehouse, scored, name)


def report(
    warehouse: Warehouse, scored: DataFrame, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the three evaluation tables, computing metrics overall or grouped by `by`."""
    selected = scored.select(*by, *evaluation.PREDICTION_COLUMNS)
    predictions = warehouse.table(f"{name}_predictions").replace(selected)
    warehouse.table(f"{name}_misclassified").replace(
        evaluation.filter_misclassified(predictions)
    )
    _write_metrics(warehouse, predictions, name, by)
    return predictions


def score(
    warehouse: Warehouse,
    features: DataFrame,
    name: str = FOREST,
    limit: int | None = None,
    probability: bool = False,
) -> DataFrame:
    """Score all rows, or a sample of `limit` rows, with a saved model and overwrite `scored`."""
    if limit is not None:
        features = sample_rows(features, limit)
    model = warehouse.model(name).load()
    inputs = features.select(
        "id", "name", *classifiers.get_feature_columns(model), "label"
    )
    return warehouse.table(SCORED).replace(
        classifiers.predict(model, inputs, probability)
    )


def raise_alerts(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    tuning_source: str,
    false_alarm_budget: float,
    name: str = FOREST,
) -> DataFrame:
    """Rank the rows of several feature tables by a saved model's attack probability.

    Uses the lowest threshold that keeps false positives on `tuning_source` within the budget.
    Overwrites `<name>_alerts` and the per-source metrics in `<name>_alert_metrics`.
    """
    model = warehouse.model(name).load()
    feature_columns = classifiers.get_feature_columns(model)
    source_dfs = (
        df.withColumn("source", F.lit(source)) for source, df in sources.items()
    )
    complete_df = filter_complete_rows(
        reduce(DataFrame.unionByName, source_dfs), feature_columns
    )
    inputs = complete_df.select("source", "id", "name", *feature_columns, "label")
    scored = materialize(
        classifiers.predict(model, inputs, probability=True).drop("prediction")
    )
    ranked = evaluation.with_alerts(scored, tuning_source, false_alarm_budget)
    alerts = warehouse.table(f"{name}_alerts").replace(ranked)
    predictions = alerts.withColumn("prediction", F.col("alert").cast("double"))
    _write_metrics(warehouse, predictions, f"{name}_alert", ["source"])
    return alerts


def select_forest(
    warehouse: Warehouse, features: DataFrame, max_training_rows: int | None = None
) -> DataFrame:
    """Cross-validate the tree depth, then refit the best forest on complete rows and save it."""
    complete_df = filter_complete_rows(features)
    cv_results, best_depth = studies.cross_validate_depth(
        complete_df, max_training_rows=max_training_rows
    )
    if not complete_df.isEmpty():
        model = classifiers.fit(
            classifiers.forest(maxDepth=best_depth), complete_df, max_training_rows
        )
        warehouse.model(SELECTED_FOREST).save(
            model, features=FEATURES, max_depth=best_depth
        )
    return cv_results


def _write_metrics(
    warehouse: Warehouse, predictions: DataFrame, name: str, by: Sequence[str]
) -> None:
    metrics = warehouse.table(f"{name}_metrics").replace(
        evaluation.compute_metrics(predictions, by)
    )
    if logger.isEnabledFor(logging.INFO):
        for row in metrics.toLocalIterator():
            logger.info("%s: %s", name, row.asDict())
