"""Unsupervised anomaly detection per zone and minute, independent of attack type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodmark.operators.bigrams import with_log_weights
from floodmark.operators.clients import LARGE_ANSWER_TYPE
from floodmark.operators.ordering import with_row_index
from floodmark.storage.scratch import materialize

SIGNALS = (
    "rate",
    "names",
    "odd_spelling",
    "clients",
    "busiest_client",
    "large_answers",
)

# Lower bound on the spread, so that small fluctuations in a very stable zone do not score highly.
MIN_SPREAD = 0.5
# Minutes of history at which a zone's own median and the global median are weighted equally.
PRIOR_MINUTES = 5
# Converts median absolute deviation (MAD) to standard deviation for normally distributed values.
_MAD_TO_SIGMA = 1.4826


def compute_zone_minute_signals(queries: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the `SIGNALS` per minute and zone.

    The signals count queries, distinct names, unusually spelt names, clients, the busiest client's
    queries, and ANY queries. All are log-scaled to limit the effect of a single unusual query. Each
    name adds to `odd_spelling` the fraction of its bigrams that are rarer than the `model` average.
    """
    log_mean_weight = model.agg(F.log(F.avg("possibility"))).first()[0]
    is_rare = F.col("is_unseen") | (F.col("log_weight") < F.lit(log_mean_weight))
    is_large_answer = F.col("qtype") == LARGE_ANSWER_TYPE
    client_signals = (
        queries.groupBy("minute", "sld", "src_ip")
        .agg(F.count("*").alias("n"), F.count_if(is_large_answer).alias("n_large"))
        .groupBy("minute", "sld")
        .agg(
            F.sum("n").alias("n_queries"),
            F.log(F.sum("n")).alias("rate"),
            F.log(F.count("*")).alias("clients"),
            F.log(F.max("n")).alias("busiest_client"),
            F.log1p(F.sum("n_large")).alias("large_answers"),
        )
    )
    name_signals = (
        with_log_weights(queries.select("minute", "sld", "name").distinct(), model)
        .groupBy("minute", "sld", "name")
        .agg(F.zeroifnull(F.avg(is_rare.cast("int"))).alias("oddness"))
        .groupBy("minute", "sld")
        .agg(
            F.log(F.count("*")).alias("names"),
            F.log1p(F.sum("oddness")).alias("odd_spelling"),
        )
    )
    return client_signals.join(name_signals, ["minute", "sld"])


def rank_anomalies(signals: DataFrame) -> DataFrame:
    """Rank all `compute_zone_minute_signals` rows by how far they exceed their zone's baseline.

    The baseline is the zone's median and MAD, which are robust to the attack minutes themselves.
    The median of a zone with little history is shrunk towards the global median, so a zone that
    appears only under attack still stands out. `anomaly_score` is the Euclidean norm of the
    positive robust z-scores, and `main_signal` is the signal with the largest one.
    """
    signals = materialize(signals)
    median_aggs = (
        F.percentile_approx(name, 0.5, accuracy=1000).alias(name) for name in SIGNALS
    )
    global_medians = signals.agg(*median_aggs).first()
    zone_window = Window.partitionBy("sld")
    n_minutes = F.count("*").over(zone_window)
    with_medians = signals.withColumns(
        {
            "trust": n_minutes / (n_minutes + PRIOR_MINUTES),
            **{f"{name}_median": F.median(name).over(zone_window) for name in SIGNALS},
        }
    )

    def positive_z_score(name: str) -> Column:
        value = F.col(name)
        median = F.col(f"{name}_median")
        zone_weight = F.col("trust")
        baseline = zone_weight * median + (1 - zone_weight) * F.lit(
            global_medians[name]
        )
        spread = F.median(F.abs(value - median)).over(zone_window) * _MAD_TO_SIGMA
        return F.greatest(value - baseline, F.lit(0.0)) / F.greatest(
            spread, F.lit(MIN_SPREAD)
        )

    z_scores = with_medians.withColumns(
        {name: positive_z_score(name) for name in SIGNALS}
    )
    score = F.sqrt(sum(F.col(name) ** 2 for name in SIGNALS))
    signal_structs = (
        F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
        for name in SIGNALS
    )
    scored = z_scores.select(
        "minute",
        "sld",
        "n_queries",
        F.round(score, 6).alias("anomaly_score"),
        F.when(score > 0, F.greatest(*signal_structs)["name"]).alias("main_signal"),
    )
    ranked = with_row_index(
        scored, [F.desc("anomaly_score"), "minute", "sld"], "before"
    )
    return ranked.selectExpr("before + 1 AS position", *scored.columns)
