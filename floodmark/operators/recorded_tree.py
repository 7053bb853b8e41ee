"""Score queries with the recorded decision tree and evaluate its accuracy and detection delay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodmark.functions import all_not_null
from floodmark.functions.flood_rule import (
    QUIET_RATE,
    count_queries,
    flagged_count,
    tree_prediction,
)
from floodmark.operators.joins import salted_join
from floodmark.operators.ordering import with_run_start


def predict(queries: DataFrame) -> DataFrame:
    """Add `n_zone` and `prediction` to each query with a non-null name and zone.

    Queries with a null name are dropped from the output but still count towards their zone's rate.
    """
    rates = (
        queries.where(all_not_null("minute", "sld")).groupBy("minute", "sld").count()
    )
    valid_queries = queries.where(all_not_null("name", "sld"))
    lookup = rates.withColumnRenamed("count", "n_zone")
    with_rates = salted_join(valid_queries, lookup, ["minute", "sld"], key_counts=rates)
    return with_rates.withColumn("prediction", tree_prediction("n_zone"))


def count_predictions(counts: DataFrame, zone_rate_col: str) -> DataFrame:
    """Unpivot each row of `counts` into two rows, one per `prediction`, with query count `n`."""
    with_flagged = counts.withColumn("_flagged", flagged_count(zone_rate_col))
    stack_sql = (
        "stack(2, 1.0D, _flagged, 0.0D, n_queries - _flagged) AS (prediction, n)"
    )
    return with_flagged.selectExpr("*", stack_sql).drop("_flagged")


def count_predictions_by_label(labelled: DataFrame) -> DataFrame:
    """Return the results of `predict` as counts `n` of `label` and `prediction`, without a join."""
    counts = (
        labelled.where(all_not_null("sld"))
        .groupBy("minute", "sld", "label")
        .agg(F.count("*").alias("n_rows"), *count_queries())
        .withColumn("n_zone", F.sum("n_rows").over(Window.partitionBy("minute", "sld")))
    )
    return count_predictions(counts, "n_zone").select("label", "prediction", "n")


def compute_detection_delay(
    labelled: DataFrame, min_attack_queries: int = 3
) -> DataFrame:
    """Compute the time to first detection for each run of consecutive attack minutes in a zone.

    `n_before` counts the attack queries missed in the minutes before the first detection.
    """
    attack_name = F.when(F.col("label") == 1.0, F.col("name"))
    attacked_minutes = (
        labelled.where(all_not_null("sld"))
        .groupBy("minute", "sld")
        .agg(F.count("*").alias("n_zone"), *count_queries(attack_name))
        .where(F.col("n_queries") >= min_attack_queries)
        .withColumn("n_caught", flagged_count("n_zone"))
    )
    first_detection = F.expr("min(if(n_caught > 0, minute, NULL))")
    runs = with_run_start(attacked_minutes).withColumn(
        "noticed", first_detection.over(Window.partitionBy("sld", "first_minute"))
    )
    return runs.groupBy("sld", "first_minute").agg(
        F.max("minute").alias("last_minute"),
        F.sum("n_queries").alias("n_attack"),
        F.sum("n_caught").alias("n_caught"),
        F.expr("min(noticed - first_minute) AS delay_minutes"),
        F.expr("sum(if(minute >= noticed, 0, n_queries)) AS n_before"),
    )


def arrival_verdict_differences(queries: DataFrame) -> DataFrame:
    """Return the topic queries whose prediction differs between arrival-time and log-time rates."""
    group_keys = ["sld", "batch", "minute"]
    group_counts = queries.groupBy(group_keys).count()
    rates = group_counts.select(
        *group_keys,
        F.sum("count").over(Window.partitionBy("sld", "batch")).alias("n_by_arrival"),
        F.sum("count").over(Window.partitionBy("sld", "minute")).alias("n_by_log_time"),
    )
    mismatched_rates = rates.where("n_by_arrival != n_by_log_time").where(
        F.greatest("n_by_arrival", "n_by_log_time") > QUIET_RATE
    )
    arrival_prediction = tree_prediction("n_by_arrival")
    return (
        salted_join(
            queries, mismatched_rates, group_keys, "inner", key_counts=group_counts
        )
        .where(arrival_prediction != tree_prediction("n_by_log_time"))
        .withColumn(
            "flagged_by",
            F.when(arrival_prediction == 1.0, "arrival").otherwise("log_time"),
        )
    )
