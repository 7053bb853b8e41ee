"""Classify domain names by spelling alone, to detect floods too slow to show in query rates.

The features are lexical and do not identify a name's zone, so the classifier generalises to zones
with no attacks in the training data.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.functions import all_not_null
from floodmark.functions.domain import name_depth
from floodmark.ml.classifiers import forest, predict
from floodmark.ml.training_set import training_set
from floodmark.operators.bigrams import with_log_weights
from floodmark.operators.logs import with_domain_levels
from floodmark.operators.split import split_train_test
from floodmark.storage.scratch import materialize

# `host` is the subdomain to the left of the zone, which is the part that a flood generates.
_HOST_SHAPE_FEATURES = {
    "host_len": "length(host)",
    "first_label_len": "length(substring_index(host, '.', 1))",
    "digit_share": "regexp_count(host, '[0-9]') / (length(host) + 1)",
    "vowel_share": "regexp_count(host, '[aeiou]') / (length(host) + 1)",
    "hex_share": "regexp_count(host, '[0-9a-f]') / (length(host) + 1)",
    "consonant_runs": "regexp_count(host, '[b-df-hj-np-tv-z]{3}')",
}
_BIGRAM_WEIGHT_FEATURES = {
    "mean_weight": "avg(log_weight)",
    "least_weight": "min(log_weight)",
    "unseen_share": "avg(int(is_unseen))",
}
SPELLING_FEATURES = ("name_lvl", *_HOST_SHAPE_FEATURES, *_BIGRAM_WEIGHT_FEATURES)
SPELLING_DEPTH = 8


def label_names(queries: DataFrame) -> DataFrame:
    """Label each distinct lowercased name 1.0 if most of its labelled queries are attacks."""
    labelled = queries.where(all_not_null("name", "label"))
    majority_label = F.expr("double(2 * count_if(label = 1) > count(*)) AS label")
    return labelled.groupBy(F.lower("name").alias("name")).agg(majority_label)


def with_spelling_features(names: DataFrame, bigram_model: DataFrame) -> DataFrame:
    """Add the `SPELLING_FEATURES` to a table of distinct lowercased names."""
    host = F.expr(
        "left(name, length(trim(TRAILING '.' FROM name)) - length(sld || tld) - 2)"
    )
    hosts = with_domain_levels(names).select(*names.columns, host.alias("host"))
    bigram_stats = (
        with_log_weights(hosts, bigram_model, "host")
        .groupBy(hosts.columns)
        .agg(
            *(
                F.expr(f"nvl({expr}, 0) AS {name}")
                for name, expr in _BIGRAM_WEIGHT_FEATURES.items()
            )
        )
    )
    shape_features = {name: F.expr(expr) for name, expr in _HOST_SHAPE_FEATURES.items()}
    return bigram_stats.withColumns(
        {"name_lvl": name_depth("name"), **shape_features}
    ).drop("host")


def fit_spelling_classifier(names: DataFrame) -> PipelineModel:
    """Fit a random forest to names with spelling features, using balanced class weights."""
    with training_set(names, SPELLING_FEATURES) as prepared:
        attack_fraction = prepared.agg(F.avg("label")).first()[0]
        class_prior = F.when(F.col("label") == 1.0, attack_fraction).otherwise(
            1 - attack_fraction
        )
        pipeline = forest(
            SPELLING_FEATURES, maxDepth=SPELLING_DEPTH, weightCol="weight"
        )
        return pipeline.fit(prepared.withColumn("weight", 1 / class_prior))


def classify_held_out_names(queries: DataFrame, bigram_model: DataFrame) -> DataFrame:
    """Split the names in labelled queries, fit on the training set and predict on the test set."""
    names = materialize(with_spelling_features(label_names(queries), bigram_model))
    train, test = split_train_test(names, key="name")
    return predict(fit_spelling_classifier(train), test).select(
        "name", "label", "prediction"
    )
