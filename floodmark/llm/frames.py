"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.llm.arrays import iter_chunk_slices
from floodmark.operators.joins import estimate_input_bytes
from floodmark.storage.scratch import materialize

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes. Null becomes empty, and invalid sequences become U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).cast("binary").alias("text")


def prepare_for_kernels(df: DataFrame) -> DataFrame:
    """Tune partitioning and Arrow batch size for expensive Python UDFs, without changing the data.

    Inputs with only a few small files are repartitioned to use all cores. Unless the session
    already sets a limit, Arrow batches are capped at `BATCH_BYTES`, since Spark's default uses
    several hundred megabytes per worker on long texts.
    """
    spark = df.sparkSession
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        0 < len(df.inputFiles()) < parallelism
        and estimate_input_bytes(df) < parallelism * BATCH_BYTES
    ):
        return df.repartition(parallelism)
    return df


def apply_kernel(
    kernel: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `kernel` as an Arrow UDF to a column of texts or lists, in chunks of bounded size."""

    def apply_in_chunks(batch: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [kernel(batch[chunk]) for chunk in iter_chunk_slices(batch)]
        )
        # Workers are reused across tasks, so an idle one would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()
        return result

    # Mark the UDF nondeterministic so Catalyst does not copy it into later filters and projections.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(column)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any of the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def materialize_with_row_key(df: DataFrame, key_col: str) -> DataFrame:
    """Materialize `df` with a unique surrogate key, since source ids may be null or duplicated."""
    return materialize(df.withColumn(key_col, F.monotonically_increasing_id()))


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` and have Spark delete its upstream shuffle files immediately.

    Otherwise they remain until a later garbage collection and accumulate across loop iterations.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
