"""Training set preparation for Spark ML."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.functions import ColumnOrName, all_not_null
from floodmark.operators.features import FEATURES
from floodmark.operators.ordering import with_prefix_sums
from floodmark.parallel import MAX_CONCURRENT_JOBS
from floodmark.storage.scratch import cached, materialize

# Keep partitions small so modest datasets use several cores; past this count, increase their size.
SMALL_PARTITIONS = 64
MIN_PARTITION_ROWS = 32_000
MAX_PARTITION_ROWS = 1_000_000
_COPIES_PER_CHUNK = 10_000

# Tells Spark ML that there are two classes, even if the training data contains only one.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def filter_complete_rows(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return rows with a binary label and no null features, for training or testing."""
    return df.where("label IN (0, 1)").where(all_not_null(*features))


def repartition_deterministically(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort `rows` so that their layout depends only on their values.

    Spark ML generates random numbers per partition, so a seed reproduces a model only if the
    partitioning and row order are also the same.
    """
    return rows.repartition(
        _num_partitions(n_rows), *rows.columns
    ).sortWithinPartitions(*rows.columns)


def get_fit_parallelism(spark: SparkSession, n_rows: int) -> int:
    """Return the number of concurrent fits. Each caches its own data, so large fits run alone."""
    fits_to_saturate = (
        2 * spark.sparkContext.defaultParallelism / _num_partitions(n_rows)
    )
    return min(math.ceil(fits_to_saturate), MAX_CONCURRENT_JOBS)


@contextmanager
def training_set(
    rows: DataFrame,
    columns: Sequence[str],
    max_training_rows: int | None = None,
    n_rows: int | None = None,
) -> Iterator[DataFrame]:
    """Yield the unmodified `columns` and `label`, cached and deterministically partitioned.

    This makes the model independent of file layout, cluster size and task retries. Duplicate rows,
    which are common in floods, are shuffled as chunks with counts and distributed evenly.
    A dataset larger than `max_training_rows` is reproducibly downsampled to exactly that size.
    Pass `n_rows` to avoid recounting the rows.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    if n_rows == 0:
        raise ValueError("there are no rows to train on")
    row_counts = rows.groupBy(*columns, "label").count()
    if max_training_rows is not None and n_rows > max_training_rows:
        # Truncate the lineage so a fit's thousands of jobs do not each carry the upstream stages.
        row_counts = materialize(
            _sample_counted_rows(row_counts, n_rows, max_training_rows)
        )
        n_rows = max_training_rows

    starts_expr = f"explode(sequence(0, count - 1, {_COPIES_PER_CHUNK})) AS start"
    copies_expr = (
        f"explode(array_repeat(0, int(least(count - start, {_COPIES_PER_CHUNK}))))"
    )
    chunks = repartition_deterministically(
        row_counts.selectExpr("*", starts_expr), n_rows
    )
    expanded = chunks.selectExpr("*", copies_expr).select(*columns, "label")
    with cached(expanded.withMetadata("label", BINARY_LABEL_METADATA)) as training_df:
        yield training_df


def _sample_counted_rows(row_counts: DataFrame, n_rows: int, size: int) -> DataFrame:
    """Take a systematic sample in hash order, preserving the proportions of frequent rows."""
    return systematic_sample(
        row_counts, [F.xxhash64(*row_counts.columns), *row_counts.columns], n_rows, size
    )


def systematic_sample(
    row_counts: DataFrame,
    order_by: Sequence[ColumnOrName],
    n_rows: int,
    size: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Downsample each group's total `count` from `n_rows` to `size`, evenly along `order_by`."""

    def sampled_count_sql(cumulative_count: str) -> str:
        return f"(cast({cumulative_count} AS decimal(19)) * {size}) DIV {n_rows}"

    cumulative = with_prefix_sums(row_counts, order_by, {"before": "count"}, by)
    n_sampled = F.expr(
        f"{sampled_count_sql('before + count')} - {sampled_count_sql('before')}"
    )
    return cumulative.withColumn("count", n_sampled).where("count > 0").drop("before")


def _num_partitions(n_rows: int) -> int:
    rows_per_partition = min(
        max(n_rows / SMALL_PARTITIONS, MIN_PARTITION_ROWS), MAX_PARTITION_ROWS
    )
    return max(math.ceil(n_rows / rows_per_partition), 1)
