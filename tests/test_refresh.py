"""Tests for the retraining split point of a recorded stream and its per-minute file layout."""

import pytest
from pyspark.sql import functions as F

from floodmark.operators.features import with_features
from floodmark.operators.logs import find_midpoint_batch
from tests.helpers import make_df

# Synthetic record for these tests.
VALID_RECORD = (
    '{"payload":"29-Feb-2024 23:58:00.531 queries: info: client 10.0.9.70#12887 (www.foo.test): '
    'query: www.foo.test IN A -ED (192.0.2.53)"}'
)


def recording(spark, value_column):
    return spark.range(11).select(
        F.expr("timestamp_seconds(60 * id) AS arrived_at"), value_column
    )


@pytest.mark.parametrize(
    "accepted, middle",
    [("true", 5), ("id > 2", 6), ("id < 4", 1), ("id = 10", 10), ("false", 0)],
)
def test_midpoint_batch_ignores_rejected_records(spark, accepted, middle):
    records = recording(spark, F.when(F.expr(accepted), VALID_RECORD).alias("value"))
    assert find_midpoint_batch(records) == middle
    assert find_midpoint_batch(records.limit(0)) == 0


def test_midpoint_search_parses_only_first_and_last_batches(spark):
    value_column = F.when(F.expr("id IN (0, 10)"), VALID_RECORD).otherwise(
        F.raise_error("parsed")
    )
    assert find_midpoint_batch(recording(spark, value_column.alias("value"))) == 5


def test_writes_one_file_per_low_volume_minute(spark, warehouse):
    string_exprs = (
        f"string(id) AS {column}" for column in ("name", "thirdld", "sld", "src_ip")
    )
    queries = spark.range(0, 600, 1, 6).selectExpr("id % 5 AS batch", *string_exprs)
    scores = make_df(spark, [("7", 1.0)], "name string, score double")
    table = warehouse.growing_table("minutes", by={"batch": "batch"})
    table.write(with_features(queries, scores, period="batch"))
    assert (table.read().count(), len(table.read().inputFiles())) == (600, 5)
