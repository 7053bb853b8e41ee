"""Tests for tree models trained on binned feature counts."""

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from floodmark.ml import bins, classifiers, explain, studies
from floodmark.operators.features import FEATURES
from tests.helpers import assert_same_rows, collect_sorted_rows

N_ROWS = 30_000


@pytest.fixture
def rows(spark, monkeypatch):
    """Return a synthetic feature table that triggers binning. Rates above 101 are labelled attacks."""
    monkeypatch.setattr(bins, "MAX_SINGLE_ROWS", 1000)
    monkeypatch.setattr(bins, "BUNDLES", 500)
    rates_df = spark.range(N_ROWS).selectExpr(
        "id", "double(id DIV 100) AS min", "96 + id % 12 AS n"
    )
    return rates_df.selectExpr(
        "*",
        *(f"ln(n) AS {feature}" for feature in FEATURES),
        "double(n > 101) AS label",
    )


@pytest.fixture
def fitted_sizes(monkeypatch):
    """Record the input row count and total weight (queries represented) of each `Pipeline.fit` call."""
    sizes, original_fit = [], Pipeline.fit

    def spy_fit(pipeline, df):
        weight_expr = "weight" if "weight" in df.columns else "1"
        sizes.append(tuple(df.selectExpr("count(*)", f"sum({weight_expr})").first()))
        return original_fit(pipeline, df)

    monkeypatch.setattr(Pipeline, "fit", spy_fit)
    return sizes


def test_cross_validation_fits_aggregated_rows_and_preserves_total_weight(
    rows, fitted_sizes
):
    report_df, _ = studies.cross_validate_depth(rows, depths=[3])
    assert (
        collect_sorted_rows(report_df, "n_train", "n_test", "n_wrong")
        == [(20_000, 10_000, 0)] * 3
    )
    assert [weight for _, weight in fitted_sizes] == [20_000] * 3
    assert all(size < 600 for size, _ in fitted_sizes)


def test_binned_forest_is_deterministic_and_round_trips_through_storage(
    rows, warehouse
):
    pipeline = classifiers.forest(["id", "gpm"])
    warehouse.model("binned").save(classifiers.fit(pipeline, rows))
    loaded_model = warehouse.model("binned").load()
    assert classifiers.get_feature_columns(loaded_model) == ["id", "gpm"]

    with_nulls_df = rows.where("id < 500").withColumn(
        "gpm", F.expr("if(id = 0, NULL, gpm)")
    )
    scored_df = classifiers.predict(loaded_model, with_nulls_df, probability=True)
    assert scored_df.columns == [*rows.columns, "probability", "prediction"]
    assert collect_sorted_rows(
        scored_df.where("NOT label <=> prediction"), "id", "prediction"
    ) == [(0, None)]
    refitted_model = classifiers.fit(pipeline, rows.repartition(5))
    assert_same_rows(
        scored_df, classifiers.predict(refitted_model, with_nulls_df, probability=True)
    )


def test_binned_tree_rules_match_unbinned_tree(rows):
    train_df = rows.selectExpr(
        "gpm",
        "1.0D AS fixed",
        "id % 97 = 0 AS rare",
        "double(n > 101 OR id % 97 = 0) AS label",
    ).withColumn("rare", F.col("rare").cast("int"))
    tree = classifiers.build_decision_tree(["fixed", "gpm", "rare"])
    rules = explain.extract_leaf_rules(classifiers.fit(tree, train_df))
    assert len(rules) == 3 and rules == explain.extract_leaf_rules(tree.fit(train_df))


def test_high_cardinality_feature_has_equal_frequency_bins(rows):
    bin_counts_df = bins.BinCounts.of(rows, ["id"], N_ROWS, 32).cells
    sizes = [
        size
        for _, size in collect_sorted_rows(
            bin_counts_df.groupBy(bins.bin_columns(["id"])).sum("count")
        )
    ]
    assert sum(sizes) == N_ROWS and sizes == pytest.approx([N_ROWS / 32] * 32, abs=4)


def test_feature_ablation_computes_bin_counts_once(rows, fitted_sizes, monkeypatch):
    calls, compute_bin_counts = [], bins.BinCounts.of
    monkeypatch.setattr(
        bins.BinCounts, "of", lambda *args: calls.append(1) or compute_bin_counts(*args)
    )
    report_df = studies.run_feature_ablation(
        rows, {"both": ["gpm", "ipc"], "one": ["score"]}
    )
    assert collect_sorted_rows(report_df, "feature_set", "fn", "fp") == [
        ("both", 0, 0),
        ("one", 0, 0),
    ]
    n_test = sum(collect_sorted_rows(report_df, "n_attack", "n_benign")[0])
    assert [weight for _, weight in fitted_sizes] == [N_ROWS - n_test] * 2
    assert len(calls) == 1 and all(size < 600 for size, _ in fitted_sizes)
