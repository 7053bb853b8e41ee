"""Binary classification metrics. Attack (1.0) is the positive class."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.operators.joins import salted_join
from floodmark.operators.ordering import weighted_mode, with_prefix_sums
from floodmark.storage.scratch import materialize

# The cells of the confusion matrix, as (label, prediction).
CONFUSION_MATRIX_CELLS = {"tp": (1, 1), "tn": (0, 0), "fp": (0, 1), "fn": (1, 0)}

PREDICTION_COLUMNS = (
    "min",
    "id",
    "sld",
    "name",
    "gpm",
    "name_len",
    "name_lvl",
    "is_ns",
    "score",
    "is_arpa",
    "label",
    "prediction",
)


def filter_misclassified(predictions: DataFrame) -> DataFrame:
    """Return rows whose label and prediction are both non-null and differ."""
    return predictions.where("label != prediction")


def compute_confusion_counts(
    predictions: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count `tp`, `tn`, `fp` and `fn`, overall or per group. A row represents `weight` queries."""
    cell_aggs = (
        F.expr(
            f"nvl(sum(if(label = {label} AND prediction = {pred}, {weight}, 0)), 0) AS {cell}"
        )
        for cell, (label, pred) in CONFUSION_MATRIX_CELLS.items()
    )
    return predictions.groupBy(*by).agg(*cell_aggs)


def with_error_rates(counts: DataFrame) -> DataFrame:
    """Add the false-negative and false-positive rates; each is null if its class is empty."""
    rate_exprs = ("try_divide(fn, fn + tp) AS fnr", "try_divide(fp, fp + tn) AS fpr")
    return counts.selectExpr("*", *rate_exprs)


def with_quality_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, and precision and recall weighted by class support.

    A class that is never predicted has precision 0. Weighted recall always equals accuracy.
    """
    tp, tn, fp, fn = (F.col(cell) for cell in CONFUSION_MATRIX_CELLS)
    total = tp + tn + fp + fn
    attack_precision = F.zeroifnull(F.try_divide(tp, tp + fp))
    benign_precision = F.zeroifnull(F.try_divide(tn, tn + fn))
    weighted_sum = (tp + fn) * attack_precision + (tn + fp) * benign_precision
    accuracy = F.try_divide(tp + tn, total)
    return counts.withColumns(
        {
            "accuracy": accuracy,
            "weighted_precision": F.try_divide(weighted_sum, total),
            "weighted_recall": accuracy,
        }
    )


def compute_metrics(
    predictions: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute confusion counts, error rates and quality metrics, overall or per group."""
    return with_quality_metrics(
        with_error_rates(compute_confusion_counts(predictions, by, weight))
    )


def with_alerts(scored: DataFrame, tuning_source: str, max_fpr: float) -> DataFrame:
    """Add `position` (rank by descending `probability` per `source`), `threshold` and `alert`.

    Ties share a rank. The threshold is the lowest that keeps the false-positive rate on
    `tuning_source` at or below `max_fpr`. Rows above the threshold raise an alert.
    """
    if not 0 <= max_fpr <= 1:
        raise ValueError("the false-alarm budget must lie between 0 and 1")
    keys = ["source", "probability"]
    count_aggs = F.count("*").alias("count"), F.expr("count_if(label = 0) AS benign")
    counts = scored.groupBy(keys).agg(*count_aggs)
    sum_columns = {"n_above": "count", "false_alarms": "benign"}
    cumulative = materialize(
        with_prefix_sums(counts, [F.desc("probability")], sum_columns, by=["source"])
    )

    tuning_counts = cumulative.where(F.col("source") == tuning_source)
    n_benign = tuning_counts.agg(F.sum("benign")).first()[0] or 0
    max_fp_count = math.floor(Fraction(str(max_fpr)) * n_benign)
    threshold = 0.0
    if max_fp_count < n_benign:
        threshold = (
            tuning_counts.where(f"false_alarms <= {max_fp_count}")
            .agg(F.min("probability"))
            .first()[0]
        )
    ranks = cumulative.selectExpr(*keys, "n_above + 1 AS position")
    return salted_join(scored, ranks, keys, key_counts=cumulative).select(
        *scored.columns,
        "position",
        F.lit(threshold).alias("threshold"),
        (F.col("probability") > threshold).alias("alert"),
    )


def summarise_errors_by_zone(
    misclassified: DataFrame, evaluated: DataFrame
) -> DataFrame:
    """Summarise `misclassified` rows per zone, relative to all `evaluated` queries in that zone."""
    per_name = compute_confusion_counts(misclassified, ["sld", "name"]).selectExpr(
        "*", "fp + fn AS n_wrong"
    )
    errors = per_name.groupBy("sld").agg(
        F.sum("fp").alias("fp"),
        F.sum("fn").alias("fn"),
        weighted_mode("name", "n_wrong").alias("top_wrong_name"),
    )
    zone_counts = evaluated.groupBy("sld").agg(F.count("*").alias("n_rows"))
    return errors.join(zone_counts, "sld").selectExpr(
        "sld",
        "n_rows",
        "fp",
        "fn",
        "(fp + fn) / n_rows AS error_rate",
        "top_wrong_name",
    )
