"""Compare each query that has an exact result with its DuckDB SQL reference definition."""

import pytest

from floodmark.plans.catalogue import discover_queries
from floodmark.plans.definitions import load_definition, list_definitions
from tests.helpers import assert_matches_sql, run_query
from tests.odd_tables import write_edge_case_tables

EXACT_QUERIES = [name for name in discover_queries() if name in list_definitions()]
QUERIES_WITH_SKEWED_JOINS = [
    "feature_table",
    "label_log_by_zone",
    "predict_recorded_tree",
    "arrival_verdict_differences",
    "flood_episodes",
    "client_profiles",
    "zone_risk_propagation",
    "attack_core",
    "stream_features",
    "stream_suppress_floods",
]


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def odd_warehouse(tmp_path_factory):
    return tmp_path_factory.mktemp("odd-warehouse")


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql_on_edge_cases(
    spark, odd_data, odd_warehouse, name
):
    assert_matches_sql(
        run_query(name, spark, odd_data, odd_warehouse), load_definition(name), odd_data
    )


@pytest.mark.parametrize(
    "name", ["flooded_zones", "feature_table", "log_feature_table"]
)
def test_main_queries_match_reference_sql_on_sample_data(
    spark, medium_data, medium_warehouse, name
):
    result = run_query(name, spark, medium_data, medium_warehouse)
    assert_matches_sql(result, load_definition(name), medium_data)


def test_stage_is_reused_only_when_inputs_are_unchanged(
    spark, small_data, odd_data, warehouse
):
    def check_features_and_get_model_version():
        features_df = run_query("feature_table", spark, odd_data, warehouse.root)
        assert_matches_sql(features_df, load_definition("feature_table"), odd_data)
        return warehouse.table("bigram_model").version().number

    run_query("score_names", spark, small_data, warehouse.root)
    assert check_features_and_get_model_version() == 2
    run_query("incremental_name_scores", spark, odd_data, warehouse.root)
    assert check_features_and_get_model_version() == 2


@pytest.mark.parametrize("name", QUERIES_WITH_SKEWED_JOINS)
def test_salting_preserves_results(spark, odd_data, tmp_path, as_if_large, name):
    assert_matches_sql(
        run_query(name, spark, odd_data, tmp_path), load_definition(name), odd_data
    )
