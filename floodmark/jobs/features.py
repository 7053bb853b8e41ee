"""Build and store feature tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from floodmark.jobs.names import LOG_NAME_SCORES, NAME_SCORES
from floodmark.operators.features import select_feature_columns, with_features
from floodmark.operators.logs import label_by_zone
from floodmark.storage.warehouse import Warehouse

FEATURE_TABLE = "features"
LOG_FEATURE_TABLE = "log_features"


def build_features(
    warehouse: Warehouse,
    labelled_df: DataFrame,
    scores_table: str = NAME_SCORES,
    output_table: str = FEATURE_TABLE,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the feature table for a labelled dataset, using name scores from `scores_table`.

    Input columns listed in `extra_cols` are passed through to the output.
    """
    features_df = with_features(labelled_df, warehouse.table(scores_table).read())
    return warehouse.table(output_table).replace(
        select_feature_columns(features_df, extra_cols)
    )


def build_log_features(
    warehouse: Warehouse, queries: DataFrame, attacked_zones: DataFrame
) -> DataFrame:
    """Overwrite the feature table for logged queries, deriving labels from `attacked_zones`."""
    features_df = with_features(queries, warehouse.table(LOG_NAME_SCORES).read())
    labelled_df = label_by_zone(features_df, attacked_zones)
    return warehouse.table(LOG_FEATURE_TABLE).replace(
        select_feature_columns(labelled_df)
    )
