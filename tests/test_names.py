"""Tests for the character bigram model, name scoring and name sampling."""

import hashlib
import math

import pytest
from pytest import approx

from floodmark.jobs import names as jobs
from floodmark.operators import bigrams
from floodmark.operators.names import rank_names_by_hash
from floodmark.sources.schemas import NAMES
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows

CORPUS = ["abab", "ABC", "abab", "x"]


def test_weights_are_normalized_by_distinct_bigram_count(spark):
    model = bigrams.fit_bigram_model(make_df(spark, CORPUS, NAMES))
    assert collect_sorted_rows(model) == [
        ("", 1, 0.25),
        ("a b", 5, 1.25),
        ("b a", 2, 0.5),
        ("b c", 1, 0.25),
    ]


def test_bigrams_use_code_points_and_treat_all_characters_literally(spark):
    bigram_counts = bigrams.count_bigrams(make_df(spark, ["🌿/ .", "", None], NAMES))
    assert collect_sorted_rows(bigram_counts) == [
        ("", 1),
        ("  .", 1),
        ("/  ", 1),
        ("🌿 /", 1),
    ]


def test_scores_preserve_sign_and_magnitude_on_overflow_and_underflow(spark):
    query_names = [
        "ab",
        "abc",
        "bab",
        "BAB",
        "zzz",
        "x",
        "",
        None,
        *["zz"] * 221,
        *["aba"] * 400,
    ]
    model = bigrams.fit_bigram_model(make_df(spark, CORPUS, NAMES))
    scores_df = bigrams.score_names(make_df(spark, query_names, NAMES), model)
    scores = {name: values for name, *values in collect_sorted_rows(scores_df)}
    expected = {
        "ab": [1, 1, -1.499940, 0.223144, -1.499940],
        "abc": [1, -1, -1.173306, -0.309343, 0.0],
        "bab": [2, 1, -3.732906, 0.023923, -3.732906],
        "zzz": [1, 1, 6.463855, 641.529671, 6.463855],
        "x": [1, 0, None, 0.0, 0.0],
        "": [1, 0, None, 0.0, 0.0],
        "zz": [221, -1, 714.256026, -math.inf, 0.0],
        "aba": [400, 1, -746.581163, 0.0, -746.581163],
    }
    assert scores == {
        name: approx(values, abs=1e-5) for name, values in expected.items()
    }


def test_weight_of_one_yields_zero_score(spark):
    model = bigrams.fit_bigram_model(make_df(spark, ["ab"], NAMES))
    scores = bigrams.score_names(make_df(spark, ["abc"], NAMES), model)
    assert collect_sorted_rows(scores) == [("abc", 1, 0, None, 0.0, 0.0)]


def test_model_update_is_idempotent_and_retraining_resets_state(spark, warehouse):
    first_df = make_df(spark, CORPUS, NAMES)
    second_df = make_df(spark, ["abz", ""], NAMES)
    jobs.train_bigram_model(warehouse, first_df)
    jobs.update_bigram_model(warehouse, second_df, "second")
    rerun_model = jobs.update_bigram_model(warehouse, second_df, "second")
    assert_same_rows(rerun_model, bigrams.fit_bigram_model(first_df.union(second_df)))

    retrained_model = jobs.train_bigram_model(
        warehouse, make_df(spark, ["q"] * 5, NAMES), max_names=2
    )
    assert collect_sorted_rows(retrained_model) == [("", 2, 2.0)]
    assert jobs.update_bigram_model(warehouse, second_df, "second").count() == 3


def test_name_score_update_is_idempotent(spark, warehouse):
    first_df = make_df(spark, ["abc", "ab"], NAMES)
    second_df = make_df(spark, ["ABC", "new", None], NAMES)
    model = jobs.train_bigram_model(warehouse, make_df(spark, CORPUS, NAMES))
    jobs.score_names(warehouse, first_df)
    jobs.update_name_scores(warehouse, second_df, "second")
    rerun_scores = jobs.update_name_scores(warehouse, second_df, "second")
    assert_same_rows(
        rerun_scores, bigrams.score_names(first_df.union(second_df), model)
    )


@pytest.mark.parametrize("limit", [1, 330, 10_000])
def test_sample_takes_first_names_in_hash_order(spark, limit):
    names = [f"name-{number}" for number in range(300)] + ["copy"] * 300 + [""]
    sorted_names = sorted(
        names, key=lambda name: hashlib.md5(name.encode()).hexdigest()
    )
    sample_df = rank_names_by_hash(make_df(spark, names, NAMES).repartition(5), limit)
    assert collect_sorted_rows(sample_df) == list(
        enumerate(sorted_names[:limit], start=1)
    )
