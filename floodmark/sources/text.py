"""Text file I/O for query logs, name lists and labelled queries in CSV format."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.functions import all_not_null
from floodmark.sources import schemas

Paths = str | list[str]

# Fields after the nine labelled-query fields, mapped to their types: string, bigint or double.
ExtraFields = Mapping[str, str] | None

# Gzip files are not splittable, so capping their size limits the input of each read task.
LINES_PER_GZIP_FILE = 500_000

_LABELLED_TYPES = schemas.column_types(schemas.LABELLED_QUERIES)
_NUMBER_PATTERNS = {"bigint": r"\A-?[0-9]+\z", "double": r"\A-?[0-9]+(?:\.[0-9]+)?\z"}


def read_log_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines from plain or compressed log files into `log_file` and `value` columns."""
    return with_file_name(spark.read.text(paths))


def with_file_name(lines: DataFrame) -> DataFrame:
    """Add `log_file`, the name of the file that each line was read from."""
    # Spark URI-encodes the name. Escape plus signs so `url_decode` does not turn them into spaces.
    encoded_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    return lines.select(F.url_decode(encoded_name).alias("log_file"), "*")


def read_names(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each line verbatim into a `name` column."""
    return spark.read.text(paths).toDF("name")


def read_labelled_csv(
    spark: SparkSession, paths: Paths, extra_fields: ExtraFields = None
) -> DataFrame:
    """Read labelled queries from CSV files; see `parse_labelled_lines`."""
    return parse_labelled_lines(spark.read.text(paths), extra_fields)


def parse_labelled_lines(
    lines: DataFrame, extra_fields: ExtraFields = None
) -> DataFrame:
    """Parse each non-blank line in `value` into nine typed columns plus any `extra_fields`.

    There is no header, quoting or trimming. Other fields are ignored; missing fields and malformed
    numbers become null. Spark's CSV reader is not used because it cannot distinguish an empty field
    from a missing one, and accepts `NaN` and `1e3` as numbers.
    """

    def parse_field(index: int, data_type: str) -> Column:
        raw_value = F.get("fields", index)
        if data_type == "string":
            return raw_value
        return F.when(
            raw_value.rlike(_NUMBER_PATTERNS[data_type]), raw_value.try_cast(data_type)
        )

    split_df = lines.where("rtrim(value) != ''").select(
        F.split("value", ",").alias("fields")
    )
    field_types = {**_LABELLED_TYPES, **(extra_fields or {})}
    columns = (
        parse_field(index, dtype) for index, dtype in enumerate(field_types.values())
    )
    return split_df.select(*columns).toDF(*field_types)


def filter_valid_queries(labelled_queries: DataFrame) -> DataFrame:
    """Drop parsed rows with a null `id` or `min`, such as headers and truncated lines."""
    return labelled_queries.where(all_not_null("id", "min"))


def write_labelled_csv(
    queries: DataFrame, path: str, extra_fields: ExtraFields = None, gzip: bool = False
) -> None:
    """Write labelled queries to a new directory in the format that `read_labelled_csv` expects.

    A null is written as an empty field. The format has no quoting, so a comma or line break in a
    field fails the write rather than shifting the columns.
    """

    def format_field(name: str, data_type: str) -> Column:
        sql_expr = f"string({name})"
        if data_type == "double":
            # Avoid scientific notation: Spark would write a minute as 2.849469E7.
            sql_expr = f"if({name} = floor({name}), floor({name}) || '.0', {sql_expr})"
        return F.expr(f"nvl({sql_expr}, '')")

    field_types = {**_LABELLED_TYPES, **(extra_fields or {})}
    fields = (format_field(name, dtype) for name, dtype in field_types.items())
    text = F.concat_ws(
        " ", *(name for name, dtype in field_types.items() if dtype == "string")
    )
    needs_quoting = text.contains(",") | text.contains("\n") | text.contains("\r")
    error = F.raise_error(F.concat(F.lit("cannot be written without quoting: "), text))
    line = F.when(needs_quoting, error).otherwise(F.concat_ws(",", *fields))
    options = (
        {"compression": "gzip", "maxRecordsPerFile": LINES_PER_GZIP_FILE}
        if gzip
        else {}
    )
    queries.select(line).write.options(**options).text(path)


def fingerprint_files(spark: SparkSession, paths: Paths) -> int | None:
    """Hash file metadata to detect added, removed or rewritten files. No content is read."""
    files_df = spark.read.format("binaryFile").load(paths)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
