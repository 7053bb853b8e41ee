"""Feature tables and analysis of their distributions before training."""

from pyspark.sql import DataFrame, SparkSession

from floodmark.operators import distributions
from floodmark.operators.audit import audit_labelled
from floodmark.operators.features import with_features
from floodmark.operators.split import with_split_assignment
from floodmark.plans.stages import Stages
from floodmark.sources.dataset import Dataset


def labelled_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields, duplicates, non-unique ids and inconsistent levels in labelled data."""
    return audit_labelled(Dataset(spark, data_dir).labelled_queries())


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled query to the training or test set using a 70/30 split."""
    return with_split_assignment(
        Dataset(spark, data_dir).labelled_queries().select("id", "name", "label")
    )


def feature_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and save the rate, lexical and name score features for every labelled query."""
    return Stages(spark, data_dir, warehouse_dir).build_features()


def log_feature_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and save the feature table directly from the logs, labelled by attacked zone."""
    return Stages(spark, data_dir, warehouse_dir).build_log_features()


def feature_separation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure how well each individual feature separates attacks from benign queries."""
    features_df = Stages(spark, data_dir, warehouse_dir).features().read()
    return distributions.compute_feature_separation(features_df)


def feature_drift(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure each feature's distribution drift between the training set and the logs."""
    stages = Stages(spark, data_dir, warehouse_dir)
    queries_df = stages.logged_queries()
    stages.prepare(stages.features, stages.log_name_scores)
    log_features_df = with_features(queries_df, stages.log_name_scores().read())
    return distributions.compute_feature_drift(
        stages.features().read(), log_features_df
    )
