"""Tests that compare sketch estimates with exact values."""

import bisect
from collections import Counter

from floodmark.operators import sketches
from floodmark.plans import sketches as plans
from floodmark.plans.definitions import load_definition, prepend_dependencies
from floodmark.plans.streams import stream_approx_zone_spaces
from floodmark.sources.schemas import NAMES
from tests.helpers import make_df, collect_sorted_rows, run_sql

SPACE_AGGREGATES_SQL = "count(*), count(DISTINCT name), count(DISTINCT src_ip)"


def assert_close_spaces(estimated, exact):
    """Assert that keys and query counts match and the last two columns are within sketch error."""
    estimated, exact = collect_sorted_rows(estimated), collect_sorted_rows(exact)
    assert [row[:-2] for row in estimated] == [row[:-2] for row in exact]
    for column in (-2, -1):
        errors = [
            (abs(a[column] - b[column]), b[column]) for a, b in zip(estimated, exact)
        ]
        assert all(error <= max(3, 0.2 * exact_count) for error, exact_count in errors)
        assert sum(
            error <= max(1, 0.05 * exact_count) for error, exact_count in errors
        ) >= 0.95 * len(errors)


def test_level_cardinalities_are_within_tolerance(spark, medium_data):
    exact = run_sql(load_definition("level_counts"), medium_data)
    assert_close_spaces(plans.approx_level_spaces(spark, medium_data), exact)


def test_zone_cardinality_rollup_is_within_tolerance(spark, medium_data, tmp_path):
    exact_sql = prepend_dependencies(f"""-- uses: logged_queries
        SELECT 'hour', minute // 60, sld, {SPACE_AGGREGATES_SQL} FROM logged_queries GROUP BY ALL
        UNION ALL SELECT 'day', minute // 1440, sld, {SPACE_AGGREGATES_SQL} FROM logged_queries GROUP BY ALL
        UNION ALL SELECT 'all', 0, sld, {SPACE_AGGREGATES_SQL} FROM logged_queries GROUP BY ALL
    """)
    estimated = plans.approx_zone_space_rollup(spark, medium_data, str(tmp_path))
    assert_close_spaces(estimated, run_sql(exact_sql, medium_data))


def test_streaming_zone_cardinalities_are_within_tolerance(
    spark, medium_data, tmp_path
):
    exact_sql = prepend_dependencies(f"""-- uses: topic_queries
        SELECT batch // 60, sld, {SPACE_AGGREGATES_SQL} FROM topic_queries GROUP BY ALL
    """)
    estimated = stream_approx_zone_spaces(spark, medium_data, str(tmp_path))
    assert_close_spaces(estimated, run_sql(exact_sql, medium_data))


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    flood_df = spark.range(300_000).selectExpr(
        "0 minute", "'z' sld", "string(id) name", "'ip' src_ip"
    )
    hourly_df = sketches.hourly_zone_sketches(flood_df).selectExpr(
        "*", "length(names) AS size"
    )
    ((size, n_names, n_ips),) = collect_sorted_rows(
        sketches.with_cardinality_estimates(hourly_df), "size", "n_names", "n_ips"
    )
    assert size < 9000 and abs(n_names - 300_000) < 15_000 and n_ips == 1


def test_finds_heavy_hitters_among_many_unique_names(spark):
    queries = spark.range(0, 200_000, 1, 6).selectExpr(
        "CASE WHEN id % 200 = 0 THEN if(id % 400 = 0, 'Ü🌿', 'ü🌿') WHEN id % 252 = 1 THEN 'light'"
        " ELSE string(id) END AS name",
        "if(id % 3 = 0, '', NULL) AS sld",
        "string(NULL) AS src_ip",
    )
    name_row, zone_row = collect_sorted_rows(sketches.find_heavy_hitters(queries))
    assert name_row[:2] == ("name", "ü🌿") and abs(name_row[2] - 1000) <= 200
    assert zone_row == ("sld", "", 66_667)


def test_heavy_hitters_on_sample_data_are_within_tolerance(spark, medium_data):
    heavy_hitters = {
        row[:2]: row[2]
        for row in collect_sorted_rows(plans.approx_heavy_hitters(spark, medium_data))
    }
    queries = run_sql(
        "SELECT lower(name) AS name, sld, src_ip FROM labelled_queries", medium_data
    )
    for dimension in queries.column_names:
        counts = Counter(queries[dimension].drop_null().to_pylist())
        total = counts.total()
        for item, count in counts.items():
            if (dimension, item) in heavy_hitters:
                assert count >= 0.004 * total
                assert abs(heavy_hitters[dimension, item] - count) <= 0.001 * total
            else:
                assert count < 0.005 * total


def test_bloom_filter_never_overcounts_unknown_names(spark, medium_data, tmp_path):
    exact_sql = prepend_dependencies("""-- uses: logged_queries
        SELECT sld, count(DISTINCT name),
               count(DISTINCT name) FILTER (name NOT IN (SELECT lower(name) FROM known_names))
        FROM logged_queries GROUP BY sld
    """)
    exact = collect_sorted_rows(run_sql(exact_sql, medium_data))
    estimated = collect_sorted_rows(
        plans.approx_unknown_names(spark, medium_data, str(tmp_path))
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    undercounts = [
        exact_row[2] - estimated_row[2]
        for estimated_row, exact_row in zip(estimated, exact)
    ]
    assert min(undercounts) >= 0 and sum(undercounts) <= 0.01 * sum(
        row[2] for row in exact
    )


def test_empty_bloom_filter_reports_all_names_as_unknown(spark):
    empty_df = make_df(spark, [], NAMES)
    size = sketches.compute_bloom_filter_size(empty_df)
    queries = make_df(
        spark, [("z", "a"), ("z", "a"), ("z", "b")], "sld string, name string"
    )
    unknown_df = sketches.unknown_names(
        queries, sketches.build_bloom_filter(empty_df, size), size
    )
    assert collect_sorted_rows(unknown_df) == [("z", 2, 2)]


def test_quantiles_are_input_values_within_rank_error(
    spark, medium_data, medium_warehouse
):
    table = run_sql(load_definition("feature_table"), medium_data)
    quantiles = collect_sorted_rows(
        plans.approx_feature_quantiles(spark, medium_data, medium_warehouse)
    )
    sorted_values = {
        name: sorted(table[name].drop_null().to_pylist())
        for name in {row[0] for row in quantiles}
    }
    assert len(quantiles) == 5 * 31
    for feature, index, n_values, boundary in quantiles:
        lower_rank = bisect.bisect_left(sorted_values[feature], boundary - 1e-7)
        upper_rank = bisect.bisect_right(sorted_values[feature], boundary + 1e-7)
        assert n_values == len(sorted_values[feature]) and lower_rank < upper_rank
        assert (
            lower_rank / n_values - 0.001 <= index / 32 <= upper_rank / n_values + 0.001
        )


def test_quantiles_stay_accurate_after_sketch_compaction_and_merge(spark):
    df = spark.range(0, 640_000, 1, 12).selectExpr(
        "id AS even", "double(NULL) AS absent"
    )
    quantiles = collect_sorted_rows(
        sketches.compute_quantile_boundaries(df, ["even", "absent"])
    )
    assert [row[:3] for row in quantiles] == [
        ("even", index, 640_000) for index in range(1, 32)
    ]
    assert all(
        abs(boundary - index * 20_000) <= 640 for _, index, _, boundary in quantiles
    )
