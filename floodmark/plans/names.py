"""Character bigram model training and name scoring."""

from pyspark.sql import DataFrame, SparkSession

from floodmark.jobs import names
from floodmark.operators import bigrams
from floodmark.operators.logs import parse_log
from floodmark.operators.names import MAX_TRAINING_NAMES, rank_names_by_hash
from floodmark.plans.stages import Stages
from floodmark.sources.dataset import Dataset
from floodmark.sources.text import filter_valid_queries, parse_labelled_lines


def sample_training_names(
    spark: SparkSession, data_dir: str, limit: int = MAX_TRAINING_NAMES
) -> DataFrame:
    """Sample the known names deterministically to cap the bigram model's training corpus."""
    return rank_names_by_hash(Dataset(spark, data_dir).known_names(), limit)


def bigram_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_names: int | None = None,
) -> DataFrame:
    """Train and save the character bigram model on the known names."""
    return Stages(spark, data_dir, warehouse_dir).build_pair_model(max_names)


def score_names(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score every name in the labelled dataset with the saved bigram model."""
    return Stages(spark, data_dir, warehouse_dir).build_name_scores()


def score_log_names(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score every name in the logs to build the lookup table for the streaming job."""
    return (
        Stages(spark, data_dir, warehouse_dir).build_log_name_scores().drop("raw_score")
    )


def incremental_bigram_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the saved bigram model with the common names; `n_added` is each count's increment."""
    stages = Stages(spark, data_dir, warehouse_dir)
    stages.pair_model()
    common_names_df = stages.data.common_names()
    model_df = names.update_bigram_model(
        stages.warehouse, common_names_df, "common_names"
    )
    return _merge_added_counts(model_df, bigrams.count_bigrams(common_names_df))


def incremental_name_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update saved scores with the second labelled dataset; `n_added` is the `n_rows` increment."""
    stages = Stages(spark, data_dir, warehouse_dir)
    stages.name_scores()
    new_queries_df = filter_valid_queries(
        parse_labelled_lines(stages.data.labelled_lines())
    )
    scores_df = names.update_name_scores(
        stages.warehouse, new_queries_df, "labelled_lines"
    )
    return _merge_added_counts(
        scores_df.drop("raw_score"), bigrams.count_names(new_queries_df)
    )


def zone_name_randomness(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure the randomness of each zone's logged names, regardless of query frequency."""
    stages = Stages(spark, data_dir, warehouse_dir)
    queries_df = parse_log(stages.data.log_lines())
    return bigrams.compute_zone_name_randomness(queries_df, stages.pair_model().read())


def _merge_added_counts(totals_df: DataFrame, added_counts_df: DataFrame) -> DataFrame:
    join_key, total_col, *other_cols = totals_df.columns
    joined_df = totals_df.join(
        added_counts_df.toDF(join_key, "n_added"), join_key, "left"
    )
    return joined_df.fillna({"n_added": 0}).select(
        join_key, total_col, "n_added", *other_cols
    )
