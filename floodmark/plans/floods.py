"""Flood reports from raw logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.jobs.floods import FloodReport
from floodmark.operators import floods
from floodmark.operators.logs import parse_log
from floodmark.operators.ordering import with_row_index
from floodmark.sources.dataset import Dataset
from floodmark.storage.scratch import materialize
from floodmark.storage.warehouse import Warehouse


def flooded_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flooded zones per minute, aggregating traffic across all sites."""
    return floods.flooded_zones(parse_log(Dataset(spark, data_dir).log_lines()))


def cross_site_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect floods across all sites and report whether any single site would detect them."""
    return floods.detect_cross_site_floods(
        parse_log(Dataset(spark, data_dir).log_lines())
    )


def flood_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each zone's consecutive flagged minutes into episodes with size, peak and spread."""
    return floods.flood_episodes(_materialize_parsed_log(spark, data_dir))


def flood_source_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's top ten source networks by flagged queries, as candidates for blocking."""
    return floods.get_top_source_networks(_materialize_parsed_log(spark, data_dir))


def flood_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each flooded zone's legitimate names, which must still resolve during suppression."""
    return floods.build_allow_list(_materialize_parsed_log(spark, data_dir))


def flood_suppression_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate how much of each zone's flood would be dropped by enforcing its allow list."""
    return floods.simulate_suppression(_materialize_parsed_log(spark, data_dir))


def incremental_flooded_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a report for the first half of the log files, add the rest, and return the diff.

    Each call uses a new warehouse. To maintain a report across many batches, use `FloodReport`.
    """
    lines_df = Dataset(spark, data_dir).log_lines()
    files_df = with_row_index(
        lines_df.select("log_file").distinct(), ["log_file"], "rank"
    )
    first_half_df = files_df.where(F.col("rank") * 2 < files_df.count())
    is_first_half = F.col("log_file") <= F.lit(
        first_half_df.agg(F.max("log_file")).first()[0]
    )

    report = FloodReport(Warehouse(spark))
    initial_df = report.add(lines_df.where(is_first_half), "first half")
    updated_df = report.add(lines_df.where(~is_first_half), "second half")
    return floods.diff_flood_reports(initial_df, updated_df, report.counters())


def _materialize_parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the four columns the two-pass reports need, to avoid parsing the logs twice."""
    queries_df = parse_log(Dataset(spark, data_dir).log_lines())
    return materialize(queries_df.select("minute", "sld", "name", "src_ip"))
