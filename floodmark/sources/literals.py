"""Small DataFrames built from driver-side values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Like `createDataFrame`, but embed rows as plan literals to avoid starting Python workers."""
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        F.inline(records.cast(f"array<struct<{schema}>>"))
    )
