"""Approximate counts in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from floodmark.jobs import summaries
from floodmark.operators import sketches
from floodmark.operators.features import NUMERIC_FEATURES
from floodmark.operators.logs import parse_log
from floodmark.plans.stages import Stages
from floodmark.sources.dataset import Dataset
from floodmark.storage.warehouse import Warehouse


def approx_level_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct names and source IPs per minute of the logs, at every domain level."""
    return sketches.approx_count_distinct_by_level(
        parse_log(Dataset(spark, data_dir).log_lines())
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names, zones and source IPs that account for at least 0.5% of labelled traffic."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).labelled_queries())


def approx_zone_space_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save hourly sketches per zone and roll them up to daily and overall cardinality estimates."""
    warehouse = Warehouse(spark, warehouse_dir)
    summaries.build_zone_sketches(
        warehouse, parse_log(Dataset(spark, data_dir).log_lines())
    )
    return summaries.zone_spaces(warehouse)


def approx_unknown_names(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the known names and count each zone's logged names absent from it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    summaries.build_known_name_filter(warehouse, dataset.known_names())
    return summaries.count_unknown_names(warehouse, parse_log(dataset.log_lines()))


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the quantiles that divide each numeric feature into 32 equal-frequency bins."""
    features_df = Stages(spark, data_dir, warehouse_dir).features().read()
    return sketches.compute_quantile_boundaries(features_df, NUMERIC_FEATURES)
