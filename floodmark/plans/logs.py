"""Validation, parsing, labelling and per-site ingestion of raw logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from floodmark.jobs.sites import describe_site_logs, import_site_logs, list_sites
from floodmark.operators import logs
from floodmark.sources.dataset import Dataset
from floodmark.storage.warehouse import Warehouse


def log_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed log lines with their position and first failed validation check."""
    lines_df = Dataset(spark, data_dir).log_lines()
    return logs.rejected_lines(lines_df.select("log_file", "line_no", "value"))


def domain_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct known name into its suffix, zone and three subdomain levels."""
    return logs.with_domain_levels(Dataset(spark, data_dir).known_names().distinct())


def label_log_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the logs, marking a query as an attack if its zone is in the attacked zones list."""
    dataset = Dataset(spark, data_dir)
    queries_df = logs.to_training_schema(logs.parse_log(dataset.log_lines()))
    return logs.label_by_zone(queries_df, dataset.attacked_zones()).select(
        *queries_df.columns, "label"
    )


def site_log_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    database: str = "site_logs",
    sites: Sequence[str] | None = None,
) -> DataFrame:
    """Import the logs of `sites` (all by default) into one table per site and list the tables."""
    lines_df = Dataset(spark, data_dir).log_lines()
    warehouse = Warehouse(spark, warehouse_dir)
    if sites is None:
        sites = list_sites(lines_df)
    import_site_logs(warehouse, lines_df, database, sites)
    summary_df = describe_site_logs(lines_df, database, sites)
    return warehouse.table("site_imports").replace(summary_df)
