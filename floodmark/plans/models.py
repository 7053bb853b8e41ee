"""Classifier training, evaluation and inference.

`features` selects the columns that a model is trained on and saved with. `max_training_rows` caps
the training set with a deterministic sample of unmodified rows; None uses all rows. Evaluation and
scoring always use every row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from floodmark.jobs import training
from floodmark.jobs.examples import train_on_mix
from floodmark.ml import classifiers, explain, spelling, studies
from floodmark.ml.training_set import filter_complete_rows
from floodmark.operators import evaluation, examples
from floodmark.operators.features import FEATURES, ZONE_FEATURES
from floodmark.operators.split import split_train_test, with_split_assignment
from floodmark.plans.stages import Stages
from floodmark.storage.scratch import materialize


def train_forest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    features: Sequence[str] = FEATURES,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Train and save the random forest on the labelled dataset, and score the test set."""
    stages = Stages(spark, data_dir, warehouse_dir)
    stages.build_forest(features, max_training_rows)
    return training.evaluate_held_out(
        stages.warehouse, stages.features().read(), training.FOREST
    )


def forest_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the saved forest's training and test error rates; a gap indicates overfitting."""
    stages = Stages(spark, data_dir, warehouse_dir)
    split_df = with_split_assignment(filter_complete_rows(stages.features().read()))
    return evaluation.compute_metrics(
        classifiers.predict(stages.forest().load(), split_df), by=["side"]
    )


def train_forest_on_log(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    features: Sequence[str] = FEATURES,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Train and save the forest on logs labelled by attacked zone, and score the test set."""
    stages = Stages(spark, data_dir, warehouse_dir)
    stages.build_log_forest(features, max_training_rows)
    features_df = stages.log_features().read()
    return training.evaluate_held_out(
        stages.warehouse, features_df, training.LOG_FOREST
    )


def train_on_generated_mix(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    training_rates: tuple[float, float] = (0.5, 0.5),
    test_rates: tuple[float, float] = (0.3, 0.3),
    max_training_rows: int | None = None,
) -> DataFrame:
    """Train one forest per feature set on synthetic traffic, and evaluate both on a separate mix.

    Each pair of rates is (amplification, random subdomain). The test rates are lower by default.
    """
    stages = Stages(spark, data_dir, warehouse_dir)
    stages.pair_model()
    dataset = stages.data
    timeline_df = materialize(
        examples.build_timeline(dataset.labelled_queries()).sortWithinPartitions("sec")
    )
    name_pool = examples.NamePool.of(dataset.common_names())
    mix_dfs = (
        examples.training_mix(
            timeline_df, name_pool, dataset.attacked_zones(), *rates, seed=seed
        )
        for seed, rates in enumerate([training_rates, test_rates])
    )
    feature_sets = {"f7": FEATURES, "f8": ZONE_FEATURES}
    return train_on_mix(
        stages.warehouse, *mix_dfs, feature_sets, max_training_rows
    ).select(
        "base_id",
        "kind",
        "min",
        "name",
        "sld",
        "src_ip",
        "gpm",
        "nsp",
        "ipsp",
        "ipc",
        "name_len",
        "name_lvl",
        "is_arpa",
        "is_ns",
        "score",
        "label",
        "prediction_f7",
        "prediction_f8",
    )


def train_mlp(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    features: Sequence[str] = FEATURES,
    max_training_rows: int | None = classifiers.PERCEPTRON_TRAINING_ROWS,
) -> DataFrame:
    """Train and save a multilayer perceptron on the forest's features, and score the test set."""
    stages = Stages(spark, data_dir, warehouse_dir)
    features_df = stages.features().read()
    pipeline = classifiers.perceptron(features)
    training.train(
        stages.warehouse, features_df, pipeline, training.PERCEPTRON, max_training_rows
    )
    return training.evaluate_held_out(
        stages.warehouse, features_df, training.PERCEPTRON
    )


def train_tree(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Train a shallow decision tree and return its leaves as readable rules."""
    split_df = with_split_assignment(
        filter_complete_rows(Stages(spark, data_dir, warehouse_dir).features().read())
    )
    tree = classifiers.build_decision_tree()
    train_df = split_df.where("side = 'train'")
    return explain.describe_leaves(
        classifiers.fit(tree, train_df, max_training_rows), split_df
    )


def predict_batch(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    probability: bool = False,
) -> DataFrame:
    """Run batch inference on the full feature table with the saved forest."""
    stages = Stages(spark, data_dir, warehouse_dir)
    stages.forest()
    return training.score(
        stages.warehouse, stages.features().read(), probability=probability
    )


def evaluate_saved_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved forest on features built from the full second labelled dataset."""
    stages = Stages(spark, data_dir, warehouse_dir)
    _, second_features_df = stages.prepare(stages.forest, stages.build_second_features)
    return training.evaluate(stages.warehouse, second_features_df)


def forest_alert_threshold(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    false_alarm_budget: float = 0.01,
) -> DataFrame:
    """Rank queries by attack probability and alert above a threshold tuned on the holdout set."""
    stages = Stages(spark, data_dir, warehouse_dir)
    _, second_features_df = stages.prepare(stages.forest, stages.build_second_features)
    _, holdout_df = split_train_test(stages.features().read())
    sources = {"holdout": holdout_df, "second": second_features_df}
    return training.raise_alerts(
        stages.warehouse, sources, "holdout", false_alarm_budget
    )


def forest_time_holdout(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Train the forest on the first 70% of minutes and count its errors in each later minute."""
    features_df = Stages(spark, data_dir, warehouse_dir).features().read()
    return studies.evaluate_time_holdout(
        filter_complete_rows(features_df), max_training_rows=max_training_rows
    )


def forest_model_selection(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Tune the forest's depth with cross-validation grouped by minute, and save the best model."""
    stages = Stages(spark, data_dir, warehouse_dir)
    return training.select_forest(
        stages.warehouse, stages.features().read(), max_training_rows
    )


def forest_feature_ablation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Compute the forest's test errors for both feature sets and with each feature left out."""
    features_df = Stages(spark, data_dir, warehouse_dir).features().read()
    return studies.run_feature_ablation(
        filter_complete_rows(features_df), max_training_rows=max_training_rows
    )


def name_only_classifier(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a flood name classifier on lexical features only and score the held-out names."""
    stages = Stages(spark, data_dir, warehouse_dir)
    labelled_df = stages.data.labelled_queries()
    bigram_model_df = stages.pair_model().read()
    return spelling.classify_held_out_names(labelled_df, bigram_model_df)
