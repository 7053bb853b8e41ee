"""Import query logs into one catalog table per site."""

import hashlib
import re
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.functions.log_line import is_wellformed
from floodmark.jobs.ingest import QUERY_COLUMNS
from floodmark.operators.logs import parse_log
from floodmark.parallel import run_concurrently
from floodmark.sources.literals import create_literal_df
from floodmark.storage.catalog import create_database, register_folder
from floodmark.storage.folder import Folder
from floodmark.storage.scratch import new_scratch_path
from floodmark.storage.table import BY_DAY
from floodmark.storage.warehouse import Warehouse

# Per-import limit. Each site needs a catalog entry, so site names are collected to the driver.
MAX_SITES = 10_000
TABLES_PER_PLAN = 200

_TABLE_SUMMARY_SCHEMA = (
    "table_name string, n_queries bigint, first_ts timestamp, last_ts timestamp"
)


def list_sites(lines: DataFrame) -> list[str]:
    """Return the distinct sites in `lines`. Raise ValueError if there are more than `MAX_SITES`."""
    sites = [site for (site,) in lines.select("site").distinct().take(MAX_SITES + 1)]
    if len(sites) > MAX_SITES:
        raise ValueError(
            f"more than {MAX_SITES} sites; name some of them for each import"
        )
    return sites


def site_table_name(site: str) -> str:
    """Return a valid table name for any site. The hash separates sites that differ only in case."""
    slug = re.sub(r"[^a-z0-9]+", "_", site.lower())[:40]
    return f"log_{slug}_{hashlib.sha256(site.encode()).hexdigest()[:12]}"


def import_site_logs(
    warehouse: Warehouse, lines: DataFrame, database: str, sites: Sequence[str]
) -> None:
    """Overwrite the table in `database` for each of the `sites`, leaving other tables unchanged.

    All sites are parsed and written in one pass without a shuffle, so skew from large sites causes
    no straggler tasks. Tables are pointed at their new locations only after the write completes.
    """
    spark = warehouse.spark
    folder = Folder(spark, warehouse.database(database))
    create_database(spark, database, folder.path)
    if not sites:
        return

    table_by_site = {site: site_table_name(site) for site in sites}
    site_lookup = create_literal_df(
        spark, list(table_by_site.items()), "site string, table string"
    )
    queries = (
        parse_log(lines.where(F.col("site").isin(*table_by_site)))
        .join(F.broadcast(site_lookup), "site")
        .select(*QUERY_COLUMNS, F.expr(BY_DAY["day"]).alias("day"), "table")
    )
    output_path = folder / folder.new_name("import")
    queries.write.partitionBy("table", "day").parquet(output_path)

    def register_table(name: str) -> None:
        schema = queries.drop("table").schema.toDDL()
        register_folder(
            spark, f"{output_path}/table={name}", database, name, schema, ["day"]
        )

    run_concurrently(spark, register_table, table_by_site.values())


def describe_site_logs(
    lines: DataFrame, database: str, sites: Sequence[str]
) -> DataFrame:
    """Return input and table statistics for each of the `sites` that has a table in `database`."""
    spark = lines.sparkSession
    existing_tables = {table.name for table in spark.catalog.listTables(database)}
    table_by_site = {site: site_table_name(site) for site in sites}
    qualified_names = {
        site: f"{database}.{name}"
        for site, name in table_by_site.items()
        if name in existing_tables
    }
    site_lookup = create_literal_df(
        spark, list(qualified_names.items()), "site string, table_name string"
    )
    table_stats = site_lookup.join(
        _summarise_tables(spark, list(qualified_names.values())), "table_name", "left"
    )
    input_stats = lines.groupBy("site").agg(
        F.count_distinct("log_file").alias("n_files"),
        F.count("*").alias("n_lines"),
        F.count_if(~is_wellformed("value")).alias("n_rejects"),
    )
    count_cols = ("n_files", "n_lines", "n_queries", "n_rejects")
    summary = table_stats.join(input_stats, "site", "left").fillna(0)
    return summary.selectExpr("site", "table_name", *count_cols, "first_ts", "last_ts")


def _summarise_tables(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return each non-empty table's row count and time range, aggregating tables in batches."""
    paths = []
    for batch in batched(table_names, TABLES_PER_PLAN):
        scans = (f"SELECT '{name}' AS table_name, ts FROM {name}" for name in batch)
        summary = spark.sql(f"""
            SELECT table_name, count(*) AS n_queries, min(ts) AS first_ts, max(ts) AS last_ts
            FROM ({" UNION ALL ".join(scans)}) GROUP BY table_name
        """)
        paths.append(new_scratch_path(spark, "sites"))
        summary.write.parquet(paths[-1])
    return spark.read.schema(_TABLE_SUMMARY_SCHEMA).parquet(*paths)
