"""Deterministic train/test splitting and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.functions.draws import split_bucket

TRAIN_PERCENT = 70


def with_split_assignment(
    df: DataFrame, key: str = "id", train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add `bucket` and `side` (`train` or `test`) columns. Both depend only on the row's `key`."""
    split_name = F.when(F.col("bucket") < train_percent, "train").otherwise("test")
    return df.withColumn("bucket", split_bucket(key)).withColumn("side", split_name)


def split_train_test(
    df: DataFrame, key: str = "id", train_percent: int = TRAIN_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, using the same split as `with_split_assignment`."""
    is_training = split_bucket(key) < train_percent
    return df.where(is_training), df.where(~is_training)


def sample_rows(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` rows by row hash, so the result is independent of input order."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(limit)
