"""Exact comparison of feature distributions between two classes or two tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.functions import all_not_null
from floodmark.operators.features import FEATURES
from floodmark.operators.ordering import with_prefix_sums
from floodmark.sources.literals import create_literal_df

# Values that match to six decimal places are treated as equal.
_STEPS_PER_UNIT = 1e6


def _build_paired_histograms(
    df: DataFrame, is_group_a: Column, features: Sequence[str]
) -> DataFrame:
    """Compute count, sum and count of smaller values per feature value, for groups `a` and `b`."""
    values = df.select(
        is_group_a.alias("is_a"), *(F.col(f).cast("double") for f in features)
    )
    histograms = (
        values.unpivot("is_a", list(features), "feature", "value")
        .where(all_not_null("value"))
        .groupBy("feature", F.rint(F.col("value") * _STEPS_PER_UNIT).alias("step"))
        .agg(
            F.expr("count_if(is_a) AS n_a"),
            F.expr("count_if(NOT is_a) AS n_b"),
            F.expr("sum(if(is_a, value, 0)) AS sum_a"),
            F.expr("sum(if(NOT is_a, value, 0)) AS sum_b"),
        )
    )
    return with_prefix_sums(
        histograms, ["step"], {"below_a": "n_a", "below_b": "n_b"}, ["feature"]
    )


def _count_and_mean_columns(group: str, suffix: str) -> list[Column]:
    count = F.sum(f"n_{group}")
    mean = F.try_divide(F.sum(f"sum_{group}"), count)
    return [count.alias(f"n_{suffix}"), mean.alias(f"mean_{suffix}")]


def _fill_missing_features(summary: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row with zero counts for each feature missing from `summary`."""
    feature_names = create_literal_df(
        summary.sparkSession, [(name,) for name in features], "feature string"
    )
    count_columns = [column for column in summary.columns if column.startswith("n_")]
    return feature_names.join(summary, "feature", "left").fillna(0, count_columns)


def compute_feature_separation(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the class means and exact univariate ROC AUC of each feature."""
    histograms = _build_paired_histograms(
        df.where(all_not_null("label")), F.col("label") == 1.0, features
    )
    auc_expr = (
        "try_divide(sum(n_a * (below_b + n_b / 2)), double(sum(n_a)) * sum(n_b)) AS auc"
    )
    summary = histograms.groupBy("feature").agg(
        *_count_and_mean_columns("a", "attack"),
        *_count_and_mean_columns("b", "benign"),
        F.expr(auc_expr),
    )
    return _fill_missing_features(summary, features).select(
        "feature", "n_attack", "n_benign", "mean_attack", "mean_benign", "auc"
    )


def compute_feature_drift(
    labelled_df: DataFrame, log_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's means and exact Kolmogorov-Smirnov distance between two tables."""

    def tag_source(df: DataFrame, is_labelled: bool) -> DataFrame:
        return df.select(*features, F.lit(is_labelled).alias("is_labelled"))

    combined = tag_source(labelled_df, True).unionByName(tag_source(log_df, False))
    histograms = _build_paired_histograms(combined, F.col("is_labelled"), features)
    summary = histograms.groupBy("feature").agg(
        *_count_and_mean_columns("a", "labelled"), *_count_and_mean_columns("b", "log")
    )
    cdf_diff_expr = (
        "abs(try_divide(below_a + n_a, n_labelled) - try_divide(below_b + n_b, n_log))"
    )
    # The summary has only one row per feature, so it is safe to broadcast.
    drift = (
        histograms.join(F.broadcast(summary), "feature")
        .groupBy(summary.columns)
        .agg(F.expr(f"max({cdf_diff_expr}) AS max_gap"))
    )
    return _fill_missing_features(drift, features).select(
        "feature", "n_labelled", "n_log", "mean_labelled", "mean_log", "max_gap"
    )
