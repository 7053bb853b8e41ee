"""Simulate per-minute rate limits and thresholds for zones and clients on labelled traffic."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodmark.functions import all_not_null
from floodmark.functions.flood_rule import BUSY_RATE, FLOOD_RATE, QUIET_RATE
from floodmark.operators.evaluation import with_error_rates
from floodmark.operators.ordering import top_n_per_group

SCOPE_COLUMNS = {"zone": "sld", "client": "src_ip"}
_CLASS_LABELS = {"attack": 1, "benign": 0}


def _union_scopes(build_df: Callable[[str], DataFrame]) -> DataFrame:
    dfs = (
        build_df(key).select(F.lit(scope).alias("scope"), "*")
        for scope, key in SCOPE_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, dfs)


def simulate_rate_limits(
    labelled: DataFrame, limits: Sequence[int] = (QUIET_RATE, BUSY_RATE, FLOOD_RATE)
) -> DataFrame:
    """Count the attack and benign queries passed and dropped under each per-minute rate limit.

    Only queries within the highest limit are ranked; dropped counts are derived from the totals.
    Queries with a null scope key always pass.
    """
    arrival_order = ["sec", "id", F.asc_nulls_last("label")]

    def count_by_position(key: str) -> DataFrame:
        keyed = labelled.where(all_not_null(key))
        earliest = top_n_per_group(keyed, ["min", key], arrival_order, max(limits))
        position_counts = earliest.groupBy("label", "position").agg(
            F.count("*").alias("n_passing")
        )
        totals = labelled.groupBy("label", F.lit(0).alias("position")).agg(
            F.count_if(F.isnull(key)).alias("n_passing"), F.count("*").alias("n_all")
        )
        return position_counts.unionByName(totals, allowMissingColumns=True)

    def build_outcome_sql(limit: int) -> str:
        fields = [f"'max_per_minute', {limit:d}"]
        for name, label in _CLASS_LABELS.items():
            passed = f"nvl(sum(if(label = {label} AND position <= {limit}, n_passing, 0)), 0)"
            total = f"nvl(sum(if(label = {label}, n_all, 0)), 0)"
            fields += [
                f"'{name}_passed', {passed}",
                f"'{name}_dropped', {total} - {passed}",
            ]
        return f"named_struct({', '.join(fields)})"

    outcomes = F.array(*(F.expr(build_outcome_sql(limit)) for limit in limits)).alias(
        "outcomes"
    )
    return _union_scopes(
        lambda key: count_by_position(key).agg(outcomes).select(F.inline("outcomes"))
    )


def sweep_rate_thresholds(labelled: DataFrame) -> DataFrame:
    """Compute the confusion matrix and error rates of "attack if rate >= t" for every rate t.

    The cumulative sums run over distinct rates, of which there are at most sqrt(2n) for n queries.
    """

    def count_labels_by_rate(key: str) -> DataFrame:
        return (
            labelled.where(all_not_null(key))
            .groupBy("min", key)
            .agg(
                F.count("*").alias("threshold"),
                F.expr("count_if(label = 1) AS attacks"),
                F.expr("count_if(label = 0) AS harmless"),
            )
            .where("attacks + harmless > 0")
            .groupBy("threshold")
            .agg(F.sum("attacks").alias("attacks"), F.sum("harmless").alias("harmless"))
        )

    scope_window = Window.partitionBy("scope")
    cumulative_window = scope_window.orderBy(F.desc("threshold"))
    tp = F.sum("attacks").over(cumulative_window)
    fp = F.sum("harmless").over(cumulative_window)
    counts = _union_scopes(count_labels_by_rate).select(
        "scope",
        "threshold",
        tp.alias("tp"),
        (F.sum("harmless").over(scope_window) - fp).alias("tn"),
        fp.alias("fp"),
        (F.sum("attacks").over(scope_window) - tp).alias("fn"),
    )
    return with_error_rates(counts)
