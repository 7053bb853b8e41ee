"""Join strategies for skewed keys.

Flood traffic is inherently skewed: one zone, IP or name can account for a third of all rows.
Adaptive query execution (AQE) does not split a skewed join when the other side is an aggregate,
which is the case for every rate join here.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Inputs below this size fit in a single task, so they need no skew handling.
SMALL_INPUT_BYTES = 8 * 2**20

ROWS_PER_SLICE = 200_000
MAX_SALT_BUCKETS = 65_536
MAX_HOT_KEYS = 100_000

# A single task can sort a group of up to this many salt buckets in memory.
SALT_BUCKETS_PER_TASK = 5

MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 64


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
    expands: bool = False,
) -> DataFrame:
    """Join `rows` to `lookup`, salting hot keys. Supports inner, left, semi and anti joins.

    Each hot key gets one salt bucket per `ROWS_PER_SLICE` rows, and only that key's lookup rows
    are replicated to each bucket. Only a hash and a bucket count are broadcast, for at most
    `MAX_HOT_KEYS` keys; any hot keys beyond that limit are too small to dominate the join.

    Pass `key_counts` (the join keys and `count`) to avoid recounting `rows`. It affects only the
    partition balance, never the result. Set `expands` for a high fan-out join to salt it even when
    the input is small.
    """
    join_keys = list(join_keys)
    if not expands and estimate_input_bytes(rows) < SMALL_INPUT_BYTES:
        return rows.join(lookup, join_keys, how)

    key_hash = F.xxhash64(*join_keys).alias("_digest")
    if key_counts is None:
        counts = rows.groupBy(key_hash).count()
    else:
        counts = key_counts.select(key_hash, "count")
    hot_keys = F.broadcast(
        counts.where(f"count > {ROWS_PER_SLICE}")
        .orderBy(F.desc("count"), "_digest")
        .limit(MAX_HOT_KEYS)
        .groupBy("_digest")
        .agg(
            F.expr(
                f"least(ceil(max(count) / {ROWS_PER_SLICE}), {MAX_SALT_BUCKETS}) AS _slices"
            )
        )
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_bucket_counts = df.select("*", key_hash).join(hot_keys, "_digest", "left")
        return with_bucket_counts.selectExpr("*", f"{salt_sql} AS _salt").drop(
            "_digest", "_slices"
        )

    # Salt by input partition ID: unlike a random number it is stable across task retries, and
    # unlike a row hash it also distributes exact duplicates. Null keys never match, so they can go
    # to any bucket.
    has_null_key = " OR ".join(f"`{key}` IS NULL" for key in join_keys)
    row_salt = f"spark_partition_id() % if({has_null_key}, {MAX_SALT_BUCKETS}, nvl(_slices, 1))"
    all_salts = "explode(sequence(0, nvl(_slices, 1) - 1))"
    joined = add_salt(rows, row_salt).join(
        add_salt(lookup, all_salts), [*join_keys, "_salt"], how
    )
    return joined.drop("_salt")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether `table` is small enough to broadcast. Runs a job to measure its size."""
    size_bytes = F.sum(
        F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    )
    return (table.agg(size_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join a typically small lookup table if it fits; otherwise use `salted_join`."""
    if estimate_input_bytes(rows) >= SMALL_INPUT_BYTES and fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    return salted_join(rows, lookup, join_keys, how)


def hot_key_broadcast_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], key_counts: DataFrame
) -> DataFrame:
    """Left join hot keys by broadcast to avoid shuffling their rows, and the rest by `salted_join`.

    `key_counts` must have one row per key, with its `count`. A key is hot if it accounts for more
    than 1 / `MAX_HOT_KEYS` of the rows. Hot keys and their lookup rows are broadcast only if they
    fit.
    """
    join_keys = list(join_keys)
    if estimate_input_bytes(rows) >= SMALL_INPUT_BYTES:
        n_rows = key_counts.agg(F.sum("count")).first()[0] or 0
        hot_keys = key_counts.where(
            F.col("count") > max(n_rows // MAX_HOT_KEYS, 1)
        ).select(join_keys)
        hot_lookup = lookup.join(F.broadcast(hot_keys), join_keys, "left_semi")
        if n_rows and fits_broadcast(hot_keys) and fits_broadcast(hot_lookup):
            hot_rows = rows.join(F.broadcast(hot_keys), join_keys, "left_semi")
            cold_rows = rows.join(F.broadcast(hot_keys), join_keys, "left_anti")
            cold_joined = salted_join(
                cold_rows, lookup, join_keys, key_counts=key_counts
            )
            return hot_rows.join(
                F.broadcast(hot_lookup), join_keys, "left"
            ).unionByName(cold_joined)
    return salted_join(rows, lookup, join_keys, key_counts=key_counts)


def find_hot_keys(rows: DataFrame, key: str) -> list | None:
    """Return the values of `key` that have too many rows to sort in a single task.

    Returns None if those values account for more than half of all rows.
    """
    if estimate_input_bytes(rows) < SMALL_INPUT_BYTES:
        return []
    is_hot = F.col("count") > SALT_BUCKETS_PER_TASK * ROWS_PER_SLICE
    hot_keys_agg = F.collect_list(F.when(is_hot, F.struct(key, "count")))
    hot_key_counts, n_rows = (
        rows.groupBy(key).count().agg(hot_keys_agg, F.sum("count")).first()
    )
    if 2 * sum(count for _, count in hot_key_counts) > (n_rows or 0):
        return None
    return [value for value, _ in hot_key_counts]


def prefilter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Prefilter a large stored `table` with a broadcast semi join before joining it to few `rows`.

    Drops only rows whose `key` is not in `rows`, and only if the keys of `rows` can be broadcast.
    """
    distinct_keys = rows.select(key).distinct()
    if estimate_input_bytes(table) >= SMALL_INPUT_BYTES and fits_broadcast(
        distinct_keys
    ):
        return table.join(F.broadcast(distinct_keys), key, "left_semi")
    return table


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the largest source of `rows` from plan statistics, without a job.

    Returns a very large value if the size is unknown.
    """
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
