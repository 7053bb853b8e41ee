"""A hard-coded decision tree that classifies floods without training.

Only three leaves predict "attack", depending on the zone's query count in that minute:

    above 96    every query, unless the zone is the reverse-lookup zone
    13 to 96    names of 24 to 27 characters with at most four labels
    8 to 12     names of 24 to 27 characters

The rule therefore needs only three additive `COUNTERS` per group of queries. Reports sum them in
a single partial aggregation instead of joining the zone's rate back to every query.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodmark.functions import ColumnOrName, as_column
from floodmark.functions.domain import REVERSE_LOOKUP_ZONE, name_depth

# Decision tree thresholds: three per-minute query rates, a name length range and a name depth.
QUIET_RATE, BUSY_RATE, FLOOD_RATE = 7, 12, 96
SUSPECT_LENGTHS = (24, 27)
SHALLOW_DEPTH = 4

COUNTERS = ("n_queries", "n_suspect", "n_suspect_shallow")


def query_counters(name: ColumnOrName = "name") -> dict[str, Column]:
    """Return a single query's increment (0 or 1) for each of the `COUNTERS`."""
    is_suspect = F.length(name).between(*SUSPECT_LENGTHS)
    is_suspect_shallow = is_suspect & (name_depth(name) <= SHALLOW_DEPTH)
    conditions = (F.isnotnull(name), is_suspect, is_suspect_shallow)
    return {
        counter: F.when(cond, 1).otherwise(0)
        for counter, cond in zip(COUNTERS, conditions)
    }


def count_queries(name: ColumnOrName = "name") -> list[Column]:
    """Return aggregate expressions that compute the `COUNTERS` for a group of queries."""
    return [
        F.sum(value).alias(counter) for counter, value in query_counters(name).items()
    ]


def is_flooded(zone_rate: ColumnOrName, sld: ColumnOrName = "sld") -> Column:
    """Return whether the rate alone is high enough to flag every query for the zone."""
    # Use a single comparison so no part of the predicate is pushed down and reparses the raw lines.
    threshold = F.when(as_column(sld) == REVERSE_LOOKUP_ZONE, math.inf).otherwise(
        FLOOD_RATE
    )
    return as_column(zone_rate) > threshold


def flagged_count(
    zone_rate: ColumnOrName, counters: Mapping[str, Column] | None = None
) -> Column:
    """Return the number of flagged queries in a group, given the zone's rate in that minute.

    If `counters` is omitted, the values are read from the columns named in `COUNTERS`.
    """
    rate = as_column(zone_rate)
    n_queries, n_suspect, n_suspect_shallow = (
        counters[name] if counters else F.col(name) for name in COUNTERS
    )
    return (
        F.when(is_flooded(rate), n_queries)
        .when(rate > FLOOD_RATE, 0)
        .when(rate > BUSY_RATE, n_suspect_shallow)
        .when(rate > QUIET_RATE, n_suspect)
        .otherwise(0)
    )


def tree_prediction(zone_rate: ColumnOrName, name: ColumnOrName = "name") -> Column:
    """Return the tree's prediction for a single query: 1.0 for attack, 0.0 for benign."""
    return flagged_count(zone_rate, query_counters(name)).cast("double")
