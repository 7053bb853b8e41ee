"""Order-dependent transformations that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodmark.functions import ColumnOrName
from floodmark.storage.scratch import materialize


def with_prefix_sums(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    sum_cols: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add exclusive prefix sums per group; `sum_cols` maps output names to the values to sum.

    Rows are range-partitioned. Each task computes running sums within its partition and adds an
    offset from the preceding partitions' totals, which take one row per partition. `order_by`
    should be unique within a group, so aggregate duplicates first.
    """
    repartitioned = rows.repartitionByRange(*by, *order_by)
    with_range_id = materialize(
        repartitioned.withColumn("_range", F.spark_partition_id())
    )
    frame = (Window.unboundedPreceding, -1)
    preceding_ranges = Window.partitionBy(*by).orderBy("_range").rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy(*by, "_range").orderBy(*order_by).rowsBetween(*frame)
    )

    range_totals = (F.sum(value).alias(name) for name, value in sum_cols.items())
    offsets = (
        with_range_id.groupBy(*by, "_range")
        .agg(*range_totals)
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(preceding_ranges))
                for name in sum_cols
            }
        )
    )
    prefix_sums = {
        name: F.col(name) + F.zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in sum_cols.items()
    }
    return (
        with_range_id.join(offsets, [*by, "_range"])
        .withColumns(prefix_sums)
        .drop("_range")
    )


def with_row_index(
    rows: DataFrame, order_by: Sequence[ColumnOrName], index_col: str
) -> DataFrame:
    """Add a global 0-based row index ordered by `order_by`, which must be unique."""
    return with_prefix_sums(rows, order_by, {index_col: F.lit(1)})


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based `position`.

    For `n` up to 1,000, Spark applies the group limit on the map side, so a hot group shuffles
    only `n` rows per input partition.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("position", position).where(F.col("position") <= n)


def top_n_with_share(
    counts: DataFrame, by: str, item: str, size: str, top: int
) -> DataFrame:
    """Return each group's `top` items by `size`, with `position` and `share` of the group total."""
    totals = counts.groupBy(by).agg(F.sum(size).alias("_total"))
    top_items = top_n_per_group(counts, [by], [F.desc(size), item], top)
    with_totals = top_items.join(totals, by)
    return with_totals.withColumn("share", F.col(size) / F.col("_total")).drop("_total")


def with_run_start(zone_minutes: DataFrame) -> DataFrame:
    """Add `first_minute`, the start of each run of consecutive minutes per zone (gaps and islands).

    The input must have one row per `sld` and `minute`, so window size is bounded by the time range
    rather than by traffic volume.
    """
    run_id = F.col("minute") - F.row_number().over(
        Window.partitionBy("sld").orderBy("minute")
    )
    return (
        zone_minutes.withColumn("_run", run_id)
        .withColumn(
            "first_minute", F.min("minute").over(Window.partitionBy("sld", "_run"))
        )
        .drop("_run")
    )


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null value with the highest count (smallest value on ties)."""
    sort_key = F.struct(F.negative(count_col), F.col(value_col).alias("value"))
    return F.min(F.when(F.isnotnull(value_col), sort_key))["value"]
