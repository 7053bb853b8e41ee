"""Test features, the recorded decision tree and evaluation against hand-computed cases."""

import math
import random
from datetime import datetime
from fractions import Fraction

from pytest import approx

from floodmark.functions.flood_rule import tree_prediction
from floodmark.operators import distributions, evaluation, floods, limits, zones
from floodmark.operators.audit import audit_labelled
from floodmark.operators.features import with_features
from floodmark.operators.logs import parse_log
from floodmark.sources.schemas import LABELLED_QUERIES, TEXT_LINES
from tests.helpers import make_df, make_log_line, collect_sorted_rows

PREDICTIONS_SCHEMA = "label double, prediction double"


def test_rates_include_duplicates_and_are_null_for_null_keys(spark):
    queries = [
        (1, 5.0, 300, "WWW.foo.test", "www", "foo", "test", "10.0.0.1", 0.0),
        (1, 5.0, 300, "WWW.foo.test", "www", "foo", "test", "10.0.0.1", 0.0),
        (2, 5.0, 300, None, None, "foo", "test", None, None),
        (3, 5.0, 300, "other", "", None, "", "10.0.0.1", 1.0),
        (4, 6.0, 360, None, "", "foo", "", None, 1.0),
    ]
    scores_df = make_df(spark, [("www.foo.test", 2.5)], "name string, score double")
    features_df = with_features(make_df(spark, queries, LABELLED_QUERIES), scores_df)
    ln_2 = approx(math.log(2))
    ln_3 = approx(math.log(3))
    assert collect_sorted_rows(
        features_df, "id", "gpm", "nsp", "ipsp", "ipc", "name_len", "score"
    ) == [
        (1, ln_3, ln_2, ln_2, ln_3, 12, 2.5),
        (1, ln_3, ln_2, ln_2, ln_3, 12, 2.5),
        (2, ln_3, ln_2, ln_2, None, None, 0.0),
        (3, None, None, None, ln_3, 5, 0.0),
        (4, 0.0, None, None, None, None, 0.0),
    ]


def test_recorded_tree_predictions_at_split_thresholds(spark):
    cases = [
        (7, 25, 3, "foo", 0.0),
        (8, 24, 3, "foo", 1.0),
        (8, 23, 3, "foo", 0.0),
        (12, 27, 5, "in-addr", 1.0),
        (13, 27, 5, "foo", 0.0),
        (13, 27, 4, "foo", 1.0),
        (96, 28, 3, "foo", 0.0),
        (97, 28, 3, "foo", 1.0),
        (97, 25, 3, "in-addr", 0.0),
    ]
    queries = [
        (rate, ("." * (depth - 1)).ljust(length, "🌿"), zone, expected)
        for rate, length, depth, zone, expected in cases
    ]
    df = make_df(spark, queries, "rate bigint, name string, sld string, verdict double")
    assert collect_sorted_rows(
        df.select("rate", "name", "sld", tree_prediction("rate"))
    ) == sorted(queries)


def test_same_minute_on_different_days_is_aggregated_separately(spark):
    lines = [
        make_log_line(at=datetime(2024, 3, day, 12)) for day in [1] * 97 + [2] * 96
    ]
    report_df = floods.flooded_zones(parse_log(make_df(spark, lines, TEXT_LINES)))
    assert collect_sorted_rows(report_df) == [(28488240, "foo", 97, 97)]


def test_metrics_match_known_confusion_matrix(spark):
    rows = (
        [(1, 1)] * 3 + [(0, 0)] * 4 + [(0, 1)] + [(1, 0)] * 2 + [(None, 1), (1, None)]
    )
    (result,) = collect_sorted_rows(
        evaluation.compute_metrics(make_df(spark, rows, PREDICTIONS_SCHEMA))
    )
    assert result == approx((3, 4, 1, 2, 0.4, 0.2, 0.7, 0.708333, 0.7))


def test_metrics_of_missing_classes_are_null(spark):
    benign_metrics_df = evaluation.compute_metrics(
        make_df(spark, [(0, 0)], PREDICTIONS_SCHEMA)
    )
    assert collect_sorted_rows(benign_metrics_df) == [
        (0, 1, 0, 0, None, 0.0, 1.0, 1.0, 1.0)
    ]
    assert collect_sorted_rows(
        evaluation.compute_metrics(make_df(spark, [], PREDICTIONS_SCHEMA))
    ) == [(0,) * 4 + (None,) * 5]


def test_fixed_size_reports_return_all_rows_for_empty_input(spark):
    empty_df = make_df(spark, [], LABELLED_QUERIES)
    assert collect_sorted_rows(audit_labelled(empty_df), "n_rows") == [(0,)] * 7
    assert [
        row[2:] for row in collect_sorted_rows(limits.simulate_rate_limits(empty_df))
    ] == [(0, 0, 0, 0)] * 6


def test_distributions_handle_ties_and_empty_groups(spark):
    schema = "label double, tied double, lopsided double, absent double"
    features = ["tied", "lopsided", "absent"]
    df = make_df(
        spark,
        [(1, 2.0, 1, None), (1, 1.0, 1, None), (0, 1.0000001, None, None)],
        schema,
    )
    assert collect_sorted_rows(
        distributions.compute_feature_separation(df, features)
    ) == [
        ("absent", 0, 0, None, None, None),
        ("lopsided", 2, 0, 1.0, None, None),
        ("tied", 2, 1, 1.5, 1.0000001, 0.75),
    ]
    class_dfs = df.where("label = 1"), df.where("label = 0")
    gaps = collect_sorted_rows(
        distributions.compute_feature_drift(*class_dfs, features), "feature", "max_gap"
    )
    assert gaps == [("absent", None), ("lopsided", None), ("tied", 0.5)]


def test_robust_baseline_matches_iterative_sigma_clipping(spark):
    def reference_sigma_clip(counts):
        inliers, iterations = counts, 0
        while True:
            mean = Fraction(sum(inliers), len(inliers))
            variance = sum((count - mean) ** 2 for count in inliers) / len(inliers)
            next_inliers = [
                count
                for count in inliers
                if count <= mean or (count - mean) ** 2 <= 9 * variance
            ]
            if next_inliers == inliers:
                return (
                    len(counts),
                    len(inliers),
                    iterations,
                    approx(float(mean)),
                    max(inliers),
                )
            inliers, iterations = next_inliers, iterations + 1

    rng = random.Random(3)
    counts_by_zone = {
        f"z{n}": [int(rng.paretovariate(1.2)) % 500 + 1 for _ in range(80)]
        for n in range(9)
    }
    counts_by_zone |= {
        "on the limit": [1] * 9 + [11],
        "over it": [1] * 10 + [11],
        "single": [4],
    }
    queries = [
        (minute, zone, "name", "ip")
        for zone, rates in counts_by_zone.items()
        for minute, rate in enumerate(rates)
        for _ in range(rate)
    ]
    df = make_df(
        spark, queries, "minute bigint, sld string, name string, src_ip string"
    )
    result = collect_sorted_rows(zones.compute_robust_baseline(df))
    assert result == [
        (zone, *reference_sigma_clip(counts_by_zone[zone]))
        for zone in sorted(counts_by_zone)
    ]
    assert max(row[3] for row in result) >= 4
