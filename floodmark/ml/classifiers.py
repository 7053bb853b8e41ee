"""Classifiers for attack detection.

Each is a pipeline that reads feature columns by name, so a saved model stores its feature order and
always uses the same order for scoring.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.functions import all_not_null
from floodmark.ml.bins import BinCounts, bin_columns, should_prebin
from floodmark.ml.training_set import training_set
from floodmark.operators.features import FEATURES

# Default hyperparameters for the three classifiers.
TREE_SETTINGS = {"maxDepth": 5, "maxBins": 32, "impurity": "gini", "seed": 207336481}
FOREST_SETTINGS = {**TREE_SETTINGS, "numTrees": 20}
PERCEPTRON_SETTINGS = {"blockSize": 128, "seed": 1234, "maxIter": 3000}

# Each of the perceptron's thousands of iterations scans the training set, so by default it trains
# on a sample of about thirty rows for each of its 172 weights.
PERCEPTRON_TRAINING_ROWS = 5_000


def build_assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    """Build an assembler that combines the columns into a `features` vector; nulls become NaN."""
    return VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid="keep"
    )


def forest(features: Sequence[str] = FEATURES, **params: Any) -> Pipeline:
    """Build a random forest pipeline. `params` override `FOREST_SETTINGS`."""
    classifier = RandomForestClassifier(**(FOREST_SETTINGS | params))
    return Pipeline(stages=[build_assembler(features), classifier])


def build_decision_tree(features: Sequence[str] = FEATURES, **params: Any) -> Pipeline:
    """Build a decision tree pipeline that also outputs the `leaf` index (0-based, left to right)."""
    classifier = DecisionTreeClassifier(leafCol="leaf", **(TREE_SETTINGS | params))
    return Pipeline(stages=[build_assembler(features), classifier])


def perceptron(features: Sequence[str] = FEATURES, **params: Any) -> Pipeline:
    """Build an MLP pipeline with one hidden layer of 2n + 3 units for n unscaled features.

    `score` can reach the millions, so it is log-transformed first (0.0 where the log is undefined).
    """
    log_score = SQLTransformer(
        statement="SELECT * EXCEPT (score), nvl(ln(score), 0.0D) AS score FROM __THIS__"
    )
    layers = [len(features), 2 * len(features) + 3, 2]
    classifier = MultilayerPerceptronClassifier(
        layers=layers, **(PERCEPTRON_SETTINGS | params)
    )
    return Pipeline(stages=[log_score, build_assembler(features), classifier])


def get_feature_columns(pipeline: Pipeline | PipelineModel) -> list[str]:
    """Return a classifier's input columns in feature vector order."""
    stages = (
        pipeline.stages if isinstance(pipeline, PipelineModel) else pipeline.getStages()
    )
    feature_stages = (
        stage for stage in stages if isinstance(stage, Bucketizer | VectorAssembler)
    )
    return next(feature_stages).getInputCols()


def fit(
    pipeline: Pipeline, df: DataFrame, max_training_rows: int | None = None
) -> PipelineModel:
    """Fit a classifier to `df`, whose rows must have a label and every feature.

    All rows are used unless `max_training_rows` limits them to a deterministic sample. For tree
    models, large tables are pre-aggregated into `BinCounts`.
    """
    features = get_feature_columns(pipeline)
    n_rows = df.count()
    if should_prebin(n_rows, max_training_rows) and _supports_prebinning(pipeline):
        n_bins = pipeline.getStages()[-1].getMaxBins()
        return BinCounts.of(df, features, n_rows, n_bins).fit(pipeline)
    with training_set(df, features, max_training_rows, n_rows) as prepared:
        return pipeline.fit(prepared)


def _supports_prebinning(pipeline: Pipeline) -> bool:
    match pipeline.getStages():
        case [
            VectorAssembler(),
            RandomForestClassifier() | DecisionTreeClassifier() as classifier,
        ]:
            # `minInstancesPerNode` would count aggregated rows instead of the original ones.
            return classifier.getMinInstancesPerNode() == 1
    return False


def predict(
    model: PipelineModel, df: DataFrame, probability: bool = False
) -> DataFrame:
    """Add `prediction` (1.0 or 0.0) to every row, and optionally the attack `probability`.

    Both are null if any of the model's features is null.
    """
    outputs = {"prediction": F.col("prediction")}
    if probability:
        outputs = {"probability": vector_to_array("probability")[1], **outputs}
    features = get_feature_columns(model)
    has_all_features = all_not_null(*features)
    output_cols = (
        F.when(has_all_features, value).alias(name) for name, value in outputs.items()
    )
    scored = model.transform(df).drop(*bin_columns(features))
    passthrough_cols = scored.drop(
        "features", "rawPrediction", "probability", "prediction"
    ).columns
    return scored.select(*passthrough_cols, *output_cols)
