"""Per-minute query rates and distinct counts of names and source IPs."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from floodmark.functions import all_not_null
from floodmark.functions.domain import LEVELS

# Domain levels are lowercase, so this sentinel cannot collide with a real label.
_NULL_LABEL = "NULL"


def with_minute(labelled: DataFrame) -> DataFrame:
    """Add `minute` by casting a labelled dataset's `min` to bigint, matching parsed logs."""
    return labelled.withColumn("minute", F.col("min").cast("bigint"))


def zone_rate_measures(over: WindowSpec | None = None) -> list[Column]:
    """Return the aggregates per zone and minute: `n_queries` and three log-transformed counts.

    `gpm` counts all queries; `nsp` and `ipsp` count those with a non-null name and source IP,
    respectively. All three include duplicates, so they differ only when values are null.
    """
    return [
        _count("*", over).alias("n_queries"),
        F.log(_count("*", over)).alias("gpm"),
        F.log(_count("name", over)).alias("nsp"),
        F.log(_count("src_ip", over)).alias("ipsp"),
    ]


def client_rate_measures(over: WindowSpec | None = None) -> list[Column]:
    """Return the aggregates per source IP and minute: `n_queries` and its logarithm `ipc`."""
    return [_count("*", over).alias("n_queries"), F.log(_count("*", over)).alias("ipc")]


def _count(column: str, over: WindowSpec | None) -> Column:
    return F.count(column) if over is None else F.count(column).over(over)


def zone_rates(queries: DataFrame, period: str = "minute", *extra: Column) -> DataFrame:
    """Compute `zone_rate_measures` and any `extra` aggregates per period and non-null zone."""
    return (
        queries.where(all_not_null("sld"))
        .groupBy(period, "sld")
        .agg(*zone_rate_measures(), *extra)
    )


def client_rates(
    queries: DataFrame, period: str = "minute", *extra: Column
) -> DataFrame:
    """Compute `client_rate_measures` and any `extra` aggregates per period and non-null IP."""
    per_client = queries.where(all_not_null("src_ip")).groupBy(period, "src_ip")
    return per_client.agg(*client_rate_measures(), *extra)


def compute_zone_stats(queries: DataFrame) -> DataFrame:
    """Compute query rates and distinct name and source IP counts per zone and minute."""
    n_names = F.count_distinct(F.lower("name")).alias("n_names")
    return zone_rates(
        queries, "minute", n_names, F.count_distinct("src_ip").alias("n_ips")
    )


def compute_client_stats(queries: DataFrame) -> DataFrame:
    """Compute the query rate and distinct zone count per source IP and minute."""
    return client_rates(queries, "minute", F.count_distinct("sld").alias("n_zones"))


def explode_domain_levels(queries: DataFrame) -> DataFrame:
    """Explode each query into one row per `level`, with the `domain` at that level.

    Levels start at 1 and stop before the first empty one. Domains are written suffix first:
    `test.com`, `test.com.foo`, `test.com.foo.www`.
    """
    levels_sql = ", ".join(LEVELS)
    depth_sql = f"int(array_position(array({levels_sql}, ''), '')) - 1"
    return (
        queries.withColumn("_levels", F.array(*LEVELS))
        .selectExpr(
            "*", f"explode(slice(sequence(1, {len(LEVELS)}), 1, {depth_sql})) AS level"
        )
        .withColumn("domain", F.expr("array_join(slice(_levels, 1, level), '.')"))
        .drop("_levels")
    )


def count_distinct_by_level(queries: DataFrame) -> DataFrame:
    """Compute exact distinct name and source IP counts per minute at every domain level.

    Names and IPs are first deduplicated per minute and domain. They are shuffled by name or IP
    before being exploded to every level, which avoids skew even if one zone has all the traffic.
    The largest window partition holds the distinct domains of one IP in one minute.
    """
    stack_sql = "stack(2, name, NULL, NULL, src_ip) AS (name, src_ip)"
    with_labels = queries.withColumn("labels", _concat_labels())
    deduplicated = with_labels.selectExpr(
        "minute", "tld", "labels", stack_sql
    ).distinct()

    # Rows are sorted by labels, so count an IP for a domain only if its previous row is outside it.
    window = Window.partitionBy("minute", "tld", "name", "src_ip").orderBy("labels")
    with_previous = deduplicated.withColumn("previous", F.lag("labels").over(window))
    common_depth = _common_prefix_depth("labels", "previous")
    with_depth = with_previous.withColumns(
        {**_split_labels("labels"), "n_shared": common_depth}
    )
    is_new_ip = F.isnotnull("src_ip") & (F.col("level") > F.col("n_shared"))
    per_domain = explode_domain_levels(with_depth).groupBy("minute", "level", "domain")
    return per_domain.agg(
        F.count("name").alias("n_names"), F.count_if(is_new_ip).alias("n_ips")
    )


def _concat_labels() -> Column:
    """Concatenate the levels below `tld`, as one string is much cheaper to shuffle than four."""
    return F.array_join(F.array(*LEVELS[1:]), ".", _NULL_LABEL)


def _split_labels(labels_col: str) -> dict[str, Column]:
    """Split a `_concat_labels` string back into level columns.

    Splitting on dots is safe because, unlike `tld`, each of these levels is a single label.
    """
    labels = F.split(labels_col, r"\.")
    return {
        level: F.nullif(labels[i], F.lit(_NULL_LABEL))
        for i, level in enumerate(LEVELS[1:])
    }


def _common_prefix_depth(labels_col: str, other_col: str) -> Column:
    """Return the deepest level shared by two `_concat_labels` strings with the same `tld`.

    The result is 0 if `other_col` is null.
    """
    depth = F.when(F.isnull(other_col), 0)
    for level in range(1, len(LEVELS)):
        differs = F.substring_index(labels_col, ".", level) != F.substring_index(
            other_col, ".", level
        )
        depth = depth.when(differs, level)
    return depth.otherwise(len(LEVELS))
