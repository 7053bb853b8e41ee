"""Evaluation of the recorded decision tree on the labelled dataset and the topic records."""

from pyspark.sql import DataFrame, SparkSession

from floodmark.functions import all_not_null
from floodmark.operators import evaluation, recorded_tree
from floodmark.operators.logs import parse_valid_records, validate_records
from floodmark.operators.rates import with_minute
from floodmark.sources.dataset import Dataset
from floodmark.storage.scratch import materialize
from floodmark.storage.warehouse import Warehouse


def predict_recorded_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every labelled query with the recorded tree, which needs no training."""
    predictions_df = recorded_tree.predict(
        with_minute(Dataset(spark, data_dir).labelled_queries())
    )
    return predictions_df.select(
        "id", "minute", "sld", "name", "n_zone", "label", "prediction"
    )


def recorded_tree_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recorded tree's confusion matrix, error rates and classification metrics."""
    labelled_df = with_minute(Dataset(spark, data_dir).labelled_queries())
    return evaluation.compute_metrics(
        recorded_tree.count_predictions_by_label(labelled_df), weight="n"
    )


def errors_by_zone(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save the queries that the recorded tree misclassifies, and summarise them per zone."""
    table = Warehouse(spark, warehouse_dir).table("recorded_tree_misclassified")
    misclassified_df = table.replace(
        evaluation.filter_misclassified(predict_recorded_tree(spark, data_dir))
    )
    evaluated_df = (
        Dataset(spark, data_dir)
        .labelled_queries()
        .where(all_not_null("name", "sld", "label"))
    )
    return evaluation.summarise_errors_by_zone(misclassified_df, evaluated_df)


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recorded tree's detection delay for each attack on a zone."""
    return recorded_tree.compute_detection_delay(
        with_minute(Dataset(spark, data_dir).labelled_queries())
    )


def arrival_verdict_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queries whose streaming and batch predictions differ because of late-arriving data."""
    columns = ["shard", "record_offset", "batch", "minute", "sld", "name"]
    queries_df = parse_valid_records(
        validate_records(Dataset(spark, data_dir).topic_records())
    )
    mismatches_df = recorded_tree.arrival_verdict_differences(
        materialize(queries_df.select(columns))
    )
    return mismatches_df.select(*columns, "n_by_arrival", "n_by_log_time", "flagged_by")
