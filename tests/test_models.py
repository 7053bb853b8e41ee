"""Tests for classification and clustering models, evaluated on held-out data."""

import math
import random
import shutil
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pytest import approx

from floodmark.jobs import training
from floodmark.ml import classifiers, clusters, explain, studies
from floodmark.ml.training_set import training_set, filter_complete_rows
from floodmark.operators import anomalies, bigrams
from floodmark.operators.evaluation import with_alerts
from floodmark.operators.features import FEATURES, ZONE_FEATURES
from floodmark.operators.split import split_train_test, with_split_assignment
from floodmark.plans import models, traffic
from floodmark.plans.definitions import load_definition, prepend_dependencies
from floodmark.plans.stages import Stages
from floodmark.sources.schemas import NAMES
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
)

NOT_NULL_PREDICATE = " AND ".join(
    f"{name} IS NOT NULL" for name in (*FEATURES, "label")
)
TEST_SPLIT_PREDICATE = "('0x' || md5('split:' || id)[1:8])::BIGINT % 100 >= 70"
REPORT_COLUMNS_SQL = "min, id, sld, name, gpm, name_len, name_lvl, is_ns, {score} AS score, is_arpa, label"


@pytest.fixture(scope="module")
def where(spark, medium_data, medium_warehouse):
    return spark, medium_data, medium_warehouse


@pytest.fixture(scope="module")
def stages(where):
    return Stages(*where)


def compute_accuracy_metrics(predictions):
    """Return the overall accuracy and the balanced accuracy (mean per-class recall)."""
    actual, predicted = np.array(
        collect_sorted_rows(predictions.dropna(), "label", "prediction")
    ).T
    return (actual == predicted).mean(), (
        predicted[actual == 1].mean() + 1 - predicted[actual == 0].mean()
    ) / 2


def held_out(table, score="score"):
    return prepend_dependencies(f"""-- uses: {table}
        SELECT {REPORT_COLUMNS_SQL.format(score=score)} FROM {table} WHERE {NOT_NULL_PREDICATE} AND {TEST_SPLIT_PREDICATE}
    """)


def test_forest_training_stores_metrics_and_misclassified_rows(
    where, stages, medium_data
):
    predictions = models.train_forest(*where)
    assert_matches_sql(
        predictions.drop("prediction"), held_out("feature_table"), medium_data
    )
    assert compute_accuracy_metrics(predictions)[0] >= 0.93

    misclassified_df = stages.warehouse.table("forest_misclassified").read()
    assert_same_rows(misclassified_df, predictions.where("label != prediction"))
    metrics = stages.warehouse.table("forest_metrics").read().first()
    for column, metric_name in [
        ("accuracy", "accuracy"),
        ("weighted_precision", "weightedPrecision"),
    ]:
        evaluator = MulticlassClassificationEvaluator(metricName=metric_name)
        assert metrics[column] == approx(evaluator.evaluate(predictions))
    split_metrics = collect_sorted_rows(models.forest_metrics(*where))
    assert [row[0] for row in split_metrics] == ["test", "train"] and split_metrics[0][
        1:
    ] == tuple(metrics)


def test_saved_forest_matches_refit_on_repartitioned_data(stages):
    features_df = stages.features().read()
    train_df, _ = split_train_test(filter_complete_rows(features_df))
    refitted_model = classifiers.fit(classifiers.forest(), train_df.repartition(5))
    saved_model = stages.forest().load()
    assert classifiers.get_feature_columns(saved_model) == list(FEATURES)
    assert_same_rows(
        classifiers.predict(saved_model, features_df),
        classifiers.predict(refitted_model, features_df),
    )


def test_batch_scoring_preserves_all_rows(where, stages):
    scored_df = models.predict_batch(*where)
    input_df = scored_df.drop("prediction")
    assert_same_rows(input_df, stages.features().read().select(input_df.columns))
    null_feature_predicate = " OR ".join(f"{name} IS NULL" for name in FEATURES)
    assert_same_rows(
        scored_df.where("prediction IS NULL"), scored_df.where(null_feature_predicate)
    )
    assert compute_accuracy_metrics(scored_df)[0] >= 0.93


def test_scoring_with_limit_samples_deterministically(stages):
    stages.forest()
    features_df = stages.features().read()
    sample_df = training.score(stages.warehouse, features_df, limit=50)
    assert sample_df.count() == 50
    assert_same_rows(
        sample_df,
        training.score(stages.warehouse, features_df.repartition(3), limit=50),
    )


def test_evaluates_second_dataset_without_refitting(
    where, stages, medium_data, tmp_path
):
    version = stages.forest().version().number
    predictions = models.evaluate_saved_model(*where)
    assert compute_accuracy_metrics(predictions)[0] >= 0.9
    assert stages.forest().version().number == version

    # Compute the expected features from a data folder where the second dataset replaces the first.
    second_set_sql = (
        f"FROM ({load_definition('second_labelled_set')}) WHERE id + min IS NOT NULL"
    )
    pq.write_table(
        run_sql(second_set_sql, medium_data), tmp_path / "labelled_queries.parquet"
    )
    for table in (
        "known_names",
        "log_lines",
        "labelled_lines",
        "common_names",
        "topic_records",
    ):
        shutil.copy(f"{medium_data}/{table}.parquet", tmp_path)
    expected_sql = held_out("feature_table").replace(TEST_SPLIT_PREDICATE, "true")
    assert_matches_sql(predictions.drop("prediction"), expected_sql, tmp_path)

    misclassified_df = predictions.where("label != prediction")
    assert_same_rows(stages.warehouse.table("forest_predictions").read(), predictions)
    assert_same_rows(
        stages.warehouse.table("forest_misclassified").read(), misclassified_df
    )
    metrics = stages.warehouse.table("forest_metrics").read().first()
    assert (metrics.fp, metrics.fn) == tuple(
        misclassified_df.where(f"label = {label}").count() for label in (0, 1)
    )


def test_alert_threshold_is_lowest_within_holdout_false_positive_budget(where, stages):
    alerts = models.forest_alert_threshold(*where).toPandas()
    benign_probs = alerts.query("source == 'holdout' and label == 0").probability
    valid_thresholds = (
        p
        for p in [0, *benign_probs.unique()]
        if 100 * (benign_probs > p).sum() <= len(benign_probs)
    )
    assert set(alerts.threshold) == {min(valid_thresholds)}
    assert alerts.alert.equals(alerts.probability > alerts.threshold)

    metrics = stages.warehouse.table("forest_alert_metrics").read()
    false_positives = dict(collect_sorted_rows(metrics, "source", "fp"))
    assert false_positives.keys() == {"holdout", "second"}
    for source, group in alerts.groupby("source"):
        assert (
            group.position == group.probability.rank(method="min", ascending=False)
        ).all()
        assert (
            group.probability.nunique() > 20
            and ((group.probability - group.label) ** 2).mean() < 0.1
        )
        assert false_positives[source] == (group.alert & (group.label == 0)).sum()


@pytest.mark.parametrize(
    "budget, threshold", [(0, 1.0), (0.29, 0.71), (0.999, 0.01), (1, 0.0)]
)
def test_alert_threshold_at_budget_boundaries(spark, budget, threshold):
    scored_df = spark.range(1, 101).selectExpr(
        "'a' AS source", "id / 100 AS probability", "0 label"
    )
    assert with_alerts(scored_df, "a", budget).first().threshold == threshold


def test_detecting_synthetic_amplification_requires_client_rate(where, stages):
    scored_pdf = models.train_on_generated_mix(*where).toPandas()
    assert not scored_pdf.duplicated(["base_id", "kind"]).any()
    kind_counts = scored_pdf.kind.value_counts()
    assert kind_counts["amplification"] / kind_counts["benign"] == approx(0.3, abs=0.02)
    client_counts = scored_pdf.groupby(["min", "src_ip"]).kind.transform("size")
    assert scored_pdf.ipc.to_numpy() == approx(np.log(client_counts.to_numpy()))

    prediction_columns = ["prediction_f7", "prediction_f8"]
    positive_rates = scored_pdf.groupby("kind")[prediction_columns].mean()
    assert positive_rates.loc["subdomain"].min() >= 0.5
    assert (
        positive_rates.prediction_f7["amplification"]
        >= 0.9
        > positive_rates.prediction_f8["amplification"]
    )
    assert scored_pdf.query("label == 0")[prediction_columns].mean().max() <= 0.05
    saved_model = stages.warehouse.model("mix_forest_f8")
    assert classifiers.get_feature_columns(saved_model.load()) == list(ZONE_FEATURES)
    rescored_df = training.score(
        stages.warehouse, stages.features().read(), "mix_forest_f8", 5, True
    )
    assert rescored_df.columns == [
        "id",
        "name",
        *ZONE_FEATURES,
        "label",
        "probability",
        "prediction",
    ]
    false_negatives = dict(
        collect_sorted_rows(
            stages.warehouse.table("mix_forest_f8_metrics").read(), "kind", "fn"
        )
    )
    expected = len(scored_pdf.query("kind == 'amplification' and prediction_f8 == 0"))
    assert false_negatives["amplification"] == expected


def test_forest_trains_on_log_features(where, medium_data):
    predictions = models.train_forest_on_log(*where)
    assert_matches_sql(
        predictions.drop("prediction"), held_out("log_feature_table"), medium_data
    )
    assert compute_accuracy_metrics(predictions)[1] >= 0.85


def test_mlp_uses_log_transformed_score(where, stages, medium_data):
    predictions = models.train_mlp(*where)
    model = stages.warehouse.model(training.PERCEPTRON).load().stages[-1]
    params = model.getLayers(), model.getSeed(), model.getMaxIter(), model.getTol()
    assert params == ([7, 17, 2], 1234, 3000, 1e-6)
    expected_sql = held_out(
        "feature_table", score="CASE WHEN score > 0 THEN ln(score) ELSE 0 END"
    )
    assert_matches_sql(predictions.drop("prediction"), expected_sql, medium_data)
    assert compute_accuracy_metrics(predictions)[0] >= 0.9


def test_tree_rules_reproduce_leaf_counts(where, medium_data):
    leaves = collect_sorted_rows(models.train_tree(*where))
    leaf_counts_sql = " UNION ALL ".join(
        f"""SELECT {leaf}, count(*) FILTER (NOT test), count(*) FILTER (NOT test AND label = 1),
                   count(*) FILTER (test), count(*) FILTER (test AND label = 1)
            FROM (SELECT *, {TEST_SPLIT_PREDICATE} AS test FROM feature_table) WHERE {NOT_NULL_PREDICATE} AND {rule}"""
        for leaf, rule, *_ in leaves
    )
    leaf_counts = run_sql(
        prepend_dependencies(f"-- uses: feature_table\n{leaf_counts_sql}"), medium_data
    )
    assert collect_sorted_rows(leaf_counts) == [(leaf[0], *leaf[3:]) for leaf in leaves]
    assert [leaf[0] for leaf in leaves] == list(range(1, len(leaves) + 1))
    n_correct = sum(
        n_attacks if prediction else n - n_attacks
        for _, _, prediction, _, _, n, n_attacks in leaves
    )
    assert n_correct / sum(leaf[5] for leaf in leaves) >= 0.93


def test_single_class_tree_has_one_empty_rule(spark):
    df = with_split_assignment(
        spark.range(20).selectExpr("id", "double(id) AS gpm", "0.0D AS label")
    )
    model = classifiers.fit(classifiers.build_decision_tree(["gpm"]), df)
    leaves = explain.describe_leaves(model, df)
    assert collect_sorted_rows(leaves, "leaf", "rule", "prediction") == [(1, "", 0)]


def test_training_set_preserves_duplicates(spark):
    df = spark.range(45_001).selectExpr("double(id < 20000) AS gpm", "1.0D AS label")
    with training_set(df, ["gpm"]) as train_df:
        assert collect_sorted_rows(train_df.groupBy("gpm").count()) == [
            (1.0, 20_000),
            (0.0, 25_001),
        ]
    with pytest.raises(ValueError, match="no rows"):
        classifiers.fit(classifiers.forest(["gpm"]), df.limit(0))


def test_large_training_set_is_fitted_without_altering_values(spark):
    rates = spark.range(500_004).selectExpr("96 + id % 12 AS rate")
    df = rates.selectExpr("ln(rate) AS gpm", "double(rate > 101) AS label")
    model = classifiers.fit(classifiers.forest(["gpm"]), df)
    assert compute_accuracy_metrics(classifiers.predict(model, df.distinct()))[0] == 1.0


def test_capped_training_set_is_deterministic_sample_of_input_rows(spark):
    def collect_sample(df):
        with training_set(df, ["gpm"], max_training_rows=300) as train_df:
            return [gpm for gpm, _ in collect_sorted_rows(train_df)]

    df = spark.range(9000).selectExpr(
        "if(id < 3000, 0, id / 7) AS gpm", "1.0D AS label"
    )
    sample = collect_sample(df)
    assert (len(sample), sample.count(0)) == (300, 100)
    assert set(sample) <= {n / 7 for n in range(9000)} and sample == collect_sample(
        df.repartition(5)
    )


def test_capped_training_set_truncates_lineage_to_source_table(spark, warehouse):
    df = spark.range(900).selectExpr("id / 7 AS gpm", "1.0D AS label")
    source_df = warehouse.table("whole").replace(df)
    with training_set(source_df, ["gpm"], max_training_rows=30) as train_df:
        assert train_df.count() == 30
    files = set(train_df.select("gpm").inputFiles())
    assert files and spark.read.parquet(*files).count() == 30


def test_time_holdout_evaluates_latest_minutes(where, stages):
    minute_counts = collect_sorted_rows(
        filter_complete_rows(stages.features().read()).groupBy("min").count()
    )
    holdout_counts = sorted(minute_counts)[len(minute_counts) * 7 // 10 :]
    report = collect_sorted_rows(models.forest_time_holdout(*where))
    assert [
        (minute, n_attacks + n_benign) for minute, n_attacks, n_benign, _, _ in report
    ] == holdout_counts
    assert sum(fn + fp for *_, fn, fp in report) <= 0.15 * sum(
        count for _, count in holdout_counts
    )


def test_model_selection_saves_depth_with_fewest_errors(where, stages):
    report = collect_sorted_rows(models.forest_model_selection(*where))
    n_complete = filter_complete_rows(stages.features().read()).count()
    errors = {
        depth: sum(row[4] for row in report if row[0] == depth) for depth in (3, 5, 8)
    }
    best_depth = min(errors, key=errors.get)
    assert [row[:2] for row in report] == [
        (depth, fold) for depth in errors for fold in range(3)
    ]
    assert all(
        row[2] + row[3] == n_complete and row[5] == (row[0] == best_depth)
        for row in report
    )
    assert errors[best_depth] <= 0.07 * n_complete
    assert (
        stages.warehouse.model(training.SELECTED_FOREST).load().stages[-1].getMaxDepth()
        == best_depth
    )


def test_time_holdout_and_cross_validation_handle_single_minute(spark):
    df = spark.range(4).selectExpr(
        "3.0D AS min", *(f"1.0D AS {f}" for f in (*FEATURES, "label"))
    )
    assert studies.evaluate_time_holdout(df).count() == 0
    report, depth = studies.cross_validate_depth(df, depths=[5, 3])
    assert depth == 3
    assert collect_sorted_rows(
        report.where("chosen"), "fold", "n_train", "n_wrong"
    ) == [
        (0, 0, 4),
        (1, 4, 0),
        (2, 4, 0),
    ]


def test_ablating_client_rate_increases_errors(where):
    report = collect_sorted_rows(models.forest_feature_ablation(*where))
    errors = {feature_set: fn + fp for feature_set, _, _, fn, fp in report}
    assert errors.keys() == studies.FEATURE_SETS.keys()
    assert len({row[1:3] for row in report}) == 1
    assert errors["f7"] < min(errors["f8"], errors["without_ipc"])


def test_name_only_classifier_detects_flood_names(where, medium_data):
    predictions = models.name_only_classifier(*where)
    expected_sql = f"""
        SELECT id AS name, (avg(label) > 0.5)::DOUBLE AS label
        FROM (SELECT lower(name) AS id, label FROM labelled_queries WHERE label IS NOT NULL)
        WHERE {TEST_SPLIT_PREDICATE} GROUP BY id
    """
    assert_matches_sql(predictions.drop("prediction"), expected_sql, medium_data)
    assert compute_accuracy_metrics(predictions)[1] >= 0.88


def test_client_clusters_explain_most_variance(spark, medium_data):
    cluster_by_ip = dict(
        collect_sorted_rows(
            traffic.cluster_clients(spark, medium_data), "src_ip", "cluster"
        )
    )
    points_by_cluster = defaultdict(list)
    for src_ip, *counts, _, _ in collect_sorted_rows(
        run_sql(load_definition("client_profiles"), medium_data)
    ):
        points_by_cluster[cluster_by_ip.pop(src_ip)].append(
            tuple(map(math.log, counts))
        )

    def compute_sum_of_squares(points):
        return np.var(points, axis=0).sum() * len(points)

    all_points = [point for points in points_by_cluster.values() for point in points]
    assert not cluster_by_ip and sorted(points_by_cluster) == list(range(5))
    assert sum(len(set(points)) for points in points_by_cluster.values()) == len(
        set(all_points)
    )
    assert sum(
        map(compute_sum_of_squares, points_by_cluster.values())
    ) <= 0.2 * compute_sum_of_squares(all_points)


@pytest.mark.parametrize("kinds", [1, 2])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, kinds):
    profiles = spark.range(4).selectExpr(
        *(f"1 + id % {kinds} AS {c}" for c in clusters.BEHAVIOUR_FEATURES)
    )
    assignments = collect_sorted_rows(
        clusters.cluster_clients(profiles), "n_queries", "cluster"
    )
    assert set(assignments) == {(cluster + 1, cluster) for cluster in range(kinds)}


def test_anomaly_ranking_covers_all_zone_minutes_and_ranks_floods_high(
    where, medium_data
):
    ranking = traffic.zone_anomaly_scores(*where)
    counts_sql = (
        "SELECT minute, sld, count(*) AS n_queries FROM logged_queries GROUP BY ALL"
    )
    expected_sql = prepend_dependencies(f"-- uses: logged_queries\n{counts_sql}")
    assert_matches_sql(
        ranking.select("minute", "sld", "n_queries"), expected_sql, medium_data
    )

    ranking = ranking.toPandas().sort_values("position")
    assert ranking.position.tolist() == list(range(1, len(ranking) + 1))
    assert ranking.anomaly_score.is_monotonic_decreasing
    attacked_zones = run_sql("FROM attacked_zones", medium_data)["sld"].to_pylist()
    floods = ranking[ranking.sld.isin(attacked_zones) & (ranking.n_queries > 96)]
    assert floods.position.median() < 0.05 * len(ranking)


def test_three_injected_attack_types_rank_highest(spark):
    rng = random.Random(6)

    def make_benign_queries(minute, zone, count):
        return [(minute, zone, f"www.{zone}.test", f"ip{n}", "A") for n in range(count)]

    rates = {
        "busy": 200,
        "calm": 6,
        "reflector": 30,
        **{f"small{n}": 2 for n in range(5)},
    }
    queries = [
        query
        for zone, rate in rates.items()
        for minute in range(60)
        for query in make_benign_queries(minute, zone, rate + rng.randrange(3))
    ]
    queries += [
        (10, "calm", f"{rng.random()}.calm.test", f"bot{n}", "A") for n in range(80)
    ]
    queries += [(20, "reflector", "www.reflector.test", "victim", "ANY")] * 25
    queries += [
        (30, "unheard", f"{rng.random()}.unheard.test", "bot", "A") for _ in range(40)
    ]
    schema = "minute bigint, sld string, name string, src_ip string, qtype string"
    model = bigrams.fit_bigram_model(
        make_df(spark, [f"www.{zone}.test" for zone in rates], NAMES)
    )

    signals = anomalies.compute_zone_minute_signals(
        make_df(spark, queries, schema), model
    )
    ranking = collect_sorted_rows(anomalies.rank_anomalies(signals))
    assert [row[0] for row in ranking] == list(range(1, 8 * 60 + 2))
    assert {row[1:3] for row in ranking[:3]} == {
        (10, "calm"),
        (20, "reflector"),
        (30, "unheard"),
    }
    assert ranking[2][4] > 3 * ranking[3][4]
