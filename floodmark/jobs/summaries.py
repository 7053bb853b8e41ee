"""Store sketches that support approximate queries without rereading the source rows."""

from pyspark.sql import DataFrame

from floodmark.operators import sketches
from floodmark.storage.warehouse import Warehouse

ZONE_SKETCHES = "hourly_zone_sketches"
NAME_FILTER = "known_name_filter"


def build_zone_sketches(warehouse: Warehouse, queries: DataFrame) -> None:
    """Overwrite the hourly sketches of each zone's names and addresses."""
    warehouse.table(ZONE_SKETCHES).replace(sketches.hourly_zone_sketches(queries))


def zone_spaces(warehouse: Warehouse) -> DataFrame:
    """Return hourly, daily and overall cardinality estimates from the stored sketches."""
    return sketches.roll_up_zone_cardinalities(warehouse.table(ZONE_SKETCHES).read())


def build_known_name_filter(warehouse: Warehouse, names: DataFrame) -> None:
    """Overwrite the Bloom filter of known names."""
    n_words = sketches.compute_bloom_filter_size(names)
    bloom_filter = sketches.build_bloom_filter(names, n_words)
    warehouse.table(NAME_FILTER).replace(bloom_filter, n_words=n_words)


def count_unknown_names(warehouse: Warehouse, queries: DataFrame) -> DataFrame:
    """Count the names in each zone that are absent from the stored Bloom filter."""
    filter_table = warehouse.table(NAME_FILTER)
    return sketches.unknown_names(
        queries, filter_table.read(), filter_table.version().notes["n_words"]
    )
