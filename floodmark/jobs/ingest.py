"""Ingest raw files into typed tables. Rerunning a job overwrites its tables."""

from pyspark.sql import DataFrame

from floodmark.operators.logs import parse_log, rejected_lines
from floodmark.sources import schemas
from floodmark.sources.text import Paths, read_labelled_csv, read_log_lines, read_names
from floodmark.storage.table import BY_DAY
from floodmark.storage.warehouse import Warehouse

QUERY_LOG = "query_log"
REJECTED_LINES = "rejected_lines"
NAMES = "names"
LABELLED = "labelled"

QUERY_COLUMNS = schemas.column_names(schemas.QUERY_LOG)


def import_log(warehouse: Warehouse, paths: Paths) -> DataFrame:
    """Load logs into `query_log`, partitioned by day, and malformed lines into `rejected_lines`."""
    lines = read_log_lines(warehouse.spark, paths)
    warehouse.table(REJECTED_LINES).replace(rejected_lines(lines))
    return warehouse.table(QUERY_LOG).replace(
        parse_log(lines).select(QUERY_COLUMNS), BY_DAY
    )


def import_names(warehouse: Warehouse, paths: Paths) -> DataFrame:
    """Load a list of benign domain names into `names`, one row per line."""
    return warehouse.table(NAMES).replace(read_names(warehouse.spark, paths))


def import_labelled(warehouse: Warehouse, paths: Paths) -> DataFrame:
    """Load labelled queries from CSV into `labelled`."""
    return warehouse.table(LABELLED).replace(read_labelled_csv(warehouse.spark, paths))
