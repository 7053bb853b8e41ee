"""Deterministic hash-based sampling of domain names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.functions import all_not_null
from floodmark.operators.ordering import with_prefix_sums

MAX_TRAINING_NAMES = 100_000
_PREFIX_DIGITS = 3


def rank_names_by_hash(names: DataFrame, limit: int | None = None) -> DataFrame:
    """Assign each row a 1-based `position` ordered by the MD5 of `name`; duplicates are adjacent.

    With a `limit`, the result is a uniform sample that is independent of the input order.
    """
    if limit is not None:
        names = _prefilter_by_hash_prefix(names, limit)
    name_counts = names.groupBy("name").count().withColumn("digest", F.md5("name"))
    offsets = with_prefix_sums(name_counts, ["digest", "name"], {"before": "count"})
    first = F.col("before") + 1
    last = F.col("before") + F.col("count")
    if limit is not None:
        offsets = offsets.where(first <= limit)
        last = F.least(last, F.lit(limit))
    return offsets.select(F.explode(F.sequence(first, last)).alias("position"), "name")


def _prefilter_by_hash_prefix(names: DataFrame, limit: int) -> DataFrame:
    """Drop names that cannot rank within `limit`, using a histogram of 4,096 hash prefixes."""
    hash_prefix = F.substring(F.md5("name"), 1, _PREFIX_DIGITS)
    histogram = names.where(all_not_null("name")).groupBy(hash_prefix).count().collect()
    cumulative_count = 0
    for prefix_value, count in sorted(histogram):
        cumulative_count += count
        if cumulative_count >= limit:
            return names.where(hash_prefix <= prefix_value)
    return names
