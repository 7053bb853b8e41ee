"""Test that distinct name and IP counts per domain level are exact and avoid per-level shuffles."""

import random
import re

from pyspark.sql import functions as F

from floodmark.functions.domain import LEVELS
from floodmark.operators.logs import with_domain_levels
from floodmark.operators.rates import count_distinct_by_level, explode_domain_levels
from tests.helpers import assert_same_rows, make_df

QUERIES_SCHEMA = "minute bigint, name string, src_ip string"


def compute_reference_counts(queries_df):
    per_domain = explode_domain_levels(queries_df).groupBy("minute", "level", "domain")
    return per_domain.agg(F.count_distinct("name"), F.count_distinct("src_ip"))


def test_counts_are_exact_with_nulls_duplicates_and_edge_case_names(spark):
    # Synthetic names with labels that are empty, share a prefix, or sort before or after a dot.
    labels = ["a", "a", "a", "a-", "ab", "a b", "", "com", "NULL", "é"]
    rng = random.Random(3)
    names = [".".join(rng.choices(labels, k=rng.randint(1, 7))) for _ in range(400)]
    names += [None, "", ".", "a.a.a.a.a", "a.a.a.a.a.", "b.a.a.a.a", "b.a.a.a.a.a"]
    addresses = ["10.0.0.1", "10.0.0.2", "a", "", None]
    rows = [
        (rng.choice([0, 1, None]), name, rng.choice(addresses)) for name in names * 8
    ]
    queries_df = with_domain_levels(make_df(spark, rows * 2, QUERIES_SCHEMA))
    assert_same_rows(
        count_distinct_by_level(queries_df), compute_reference_counts(queries_df)
    )
    assert count_distinct_by_level(queries_df.limit(0)).isEmpty()


def test_null_level_is_distinct_from_empty_string(spark):
    rows = [
        (0, "a", "10.0.0.1", "test", None, "www", "", ""),
        (0, "b", "10.0.0.1", "test", "", "www", "", ""),
        (0, "c", "10.0.0.1", None, None, None, None, None),
        (0, None, None, "test", "foo", "", "", ""),
    ]
    queries_df = make_df(
        spark, rows, QUERIES_SCHEMA + "".join(f", {level} string" for level in LEVELS)
    )
    assert_same_rows(
        count_distinct_by_level(queries_df), compute_reference_counts(queries_df)
    )


def test_ips_are_shuffled_with_pruned_columns_before_exploding_levels(spark, capsys):
    queries_df = with_domain_levels(
        make_df(spark, [(0, "www.foo.test", "10.0.0.1")] * 2, QUERIES_SCHEMA)
    )
    count_distinct_by_level(queries_df).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    ip_shuffle_inputs = [columns for columns in shuffle_inputs if "src_ip#" in columns]
    assert ip_shuffle_inputs
    assert not any(
        "level#" in columns or "fifthld#" in columns for columns in ip_shuffle_inputs
    )
