"""Character bigram model of benign domain names, and the name scores derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.functions import all_not_null
from floodmark.operators.joins import lookup_join

# Fallback weight for unseen bigrams, and the magnitude below which a raw score is set to 0.
UNSEEN_WEIGHT = 1e-11
SMALLEST_RAW_SCORE = 1e-300


def explode_bigrams(names: DataFrame, column: str = "name") -> DataFrame:
    """Explode text into one row per code point bigram, as `pair` (`"a b"`); null if it has none."""
    with_chars = names.withColumn("_chars", F.split(column, ""))
    next_char_expr = (
        "posexplode_outer(slice(_chars, 2, size(_chars))) AS (_index, _follower)"
    )
    return (
        with_chars.selectExpr("*", next_char_expr)
        .withColumn("pair", F.expr("concat(get(_chars, _index), ' ', _follower)"))
        .drop("_chars", "_index", "_follower")
    )


def count_bigrams(names: DataFrame) -> DataFrame:
    """Count `n_occurrences` per `pair` in the lower-cased names; a name with none counts as ''."""
    lowercase_names = names.where(all_not_null("name")).select(
        F.lower("name").alias("name")
    )
    bigrams = explode_bigrams(lowercase_names).fillna({"pair": ""})
    return bigrams.groupBy("pair").agg(F.count("*").alias("n_occurrences"))


def compute_bigram_weights(bigram_counts: DataFrame) -> DataFrame:
    """Aggregate bigram counts into model weights.

    `possibility` is normalised by the number of distinct bigrams, not by total occurrences. It is
    a weight that can exceed 1, not a probability.
    """
    totals = bigram_counts.groupBy("pair").agg(
        F.sum("n_occurrences").alias("n_occurrences")
    )
    # Count the summed column so both uses of `totals` have the same plan and reuse one shuffle.
    n_bigrams = totals.agg(F.count("n_occurrences")).scalar()
    return totals.withColumn("possibility", F.col("n_occurrences") / n_bigrams)


def fit_bigram_model(names: DataFrame) -> DataFrame:
    """Fit a bigram model (`pair`, `n_occurrences`, `possibility`) on benign domain names."""
    return compute_bigram_weights(count_bigrams(names))


def with_log_weights(
    names: DataFrame, model: DataFrame, column: str = "name"
) -> DataFrame:
    """Explode text into one row per bigram and add its `log_weight` and `is_unseen` flag.

    Text without bigrams keeps one row, in which both columns are null.
    """
    weights = model.select("pair", F.log("possibility").alias("log_weight"))
    has_bigram = F.isnotnull("pair")
    unseen_log_weight = F.log(F.lit(UNSEEN_WEIGHT))
    return lookup_join(explode_bigrams(names, column), weights, ["pair"]).withColumns(
        {
            "is_unseen": F.when(has_bigram, F.isnull("log_weight")),
            "log_weight": F.when(
                has_bigram, F.coalesce("log_weight", unseen_log_weight)
            ),
        }
    )


def count_names(queries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count `n_rows` for each distinct lower-cased `name`, overall or `within` each group."""
    per_name = queries.where(all_not_null("name")).groupBy(
        *within, F.lower("name").alias("name")
    )
    return per_name.agg(F.count("*").alias("n_rows"))


def score_counted_names(name_counts: DataFrame, model: DataFrame) -> DataFrame:
    """Score the output of `count_names`.

    A name's `raw_score` is the product of its bigram log weights, raised to the power `n_rows`.
    That overflows for frequent names, so it is represented as `sign` and `log_magnitude`. The
    classifier feature, `score`, is the logarithm of the raw score where defined, otherwise 0.0.
    """
    weight_stats = (
        with_log_weights(name_counts, model)
        .groupBy(name_counts.columns)
        .agg(
            F.expr("bool_or(nvl(log_weight, 0) = 0) AS is_zero"),
            F.expr("count_if(log_weight < 0) AS n_negative"),
            F.expr("sum(ln(abs(log_weight))) AS log_product"),
        )
    )
    log_scores = weight_stats.selectExpr(
        *name_counts.columns,
        "CASE WHEN is_zero THEN 0 WHEN n_negative % 2 = 1 AND n_rows % 2 = 1 THEN -1 ELSE 1 END"
        " AS sign",
        "if(is_zero, NULL, n_rows * log_product) AS log_magnitude",
    )
    magnitude = F.exp("log_magnitude")
    return log_scores.withColumns(
        {
            "raw_score": F.when(
                magnitude >= SMALLEST_RAW_SCORE, F.col("sign") * magnitude
            ).otherwise(0.0),
            "score": F.when(F.col("sign") == 1, F.col("log_magnitude")).otherwise(0.0),
        }
    )


def score_names(
    queries: DataFrame, model: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Score each distinct name in `queries` once, however often it is queried."""
    return score_counted_names(count_names(queries, within), model)


def compute_zone_name_randomness(queries: DataFrame, model: DataFrame) -> DataFrame:
    """Aggregate bigram weights over each zone's distinct names; random names have low weights."""
    per_name = (
        with_log_weights(queries.select("sld", "name").distinct(), model)
        .groupBy("sld", "name")
        .agg(
            F.count("pair").alias("n_pairs"),
            F.count_if("is_unseen").alias("n_unseen"),
            F.sum("log_weight").alias("log_weight"),
        )
        .where("n_pairs > 0")
    )
    return per_name.groupBy("sld").agg(
        F.count("*").alias("n_names"),
        F.sum("n_pairs").alias("n_pairs"),
        F.sum("n_unseen").alias("n_unseen"),
        (F.sum("log_weight") / F.sum("n_pairs")).alias("mean_log_weight"),
    )
