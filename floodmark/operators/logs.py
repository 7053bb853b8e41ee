"""Raw log lines and topic records as typed queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.functions.clock import epoch_minute, time_of_day_buckets
from floodmark.functions.domain import REGISTRY_LABELS, parse_domain_levels
from floodmark.functions.envelope import extract_payload
from floodmark.functions.log_line import is_wellformed, parse_line_fields, reject_reason
from floodmark.operators.joins import lookup_join

BAD_ENVELOPE = "envelope"


def parse_log(lines: DataFrame) -> DataFrame:
    """One typed query per well-formed line in `value`; other columns pass through.

    Besides the query table's columns it has `id` and `minute`, the log minute since 1970.
    """
    return _parse_query_fields(lines.where(is_wellformed("value")), "value")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The lines that `parse_log` leaves out, each with its `reason`."""
    return lines.where(~is_wellformed("value")).withColumn(
        "reason", reject_reason("value")
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Unwrap topic records, of a table or a stream.

    Adds `batch` (the arrival minute since 1970), the log `line`, and `reason`, which is null for
    a record that can be parsed.
    """
    # Coming out of a generator, the line is not computed again inside every later filter.
    line = F.explode(F.array(extract_payload("value"))).alias("line")
    reason = F.when(F.isnull("line"), BAD_ENVELOPE).otherwise(reject_reason("line"))
    unwrapped = records.select("*", epoch_minute("arrived_at").alias("batch"), line)
    return unwrapped.withColumn("reason", reason)


def parse_valid_records(checked: DataFrame) -> DataFrame:
    """The typed queries of the records that passed `check_records`."""
    return _parse_query_fields(
        checked.where("reason IS NULL").drop("reason", "value"), "line"
    )


def find_midpoint_batch(records: DataFrame) -> int:
    """The arrival minute half-way between the first and the last accepted record; 0 without any.

    The minutes in between are parsed only if the first or the last one has no such record.
    """

    def ends(some: DataFrame) -> tuple[int | None, int | None]:
        return tuple(some.agg(F.min(minute), F.max(minute)).first())

    minute = epoch_minute("arrived_at")
    first, last = ends(records)
    outermost = records.where(minute.isin(first, last))
    if ends(parse_valid_records(validate_records(outermost))) != (first, last):
        first, last = ends(parse_valid_records(validate_records(records)))
    return 0 if first is None else (first + last) // 2


def with_domain_levels(
    names: DataFrame, registry_labels: Sequence[str] = REGISTRY_LABELS
) -> DataFrame:
    """Add the five levels of `name`, lower-cased."""
    levels = parse_domain_levels("_lower_name", registry_labels)
    return (
        names.withColumn("_lower_name", F.lower("name"))
        .withColumns(levels)
        .drop("_lower_name")
    )


def label_by_zone(queries: DataFrame, attacked_zones: DataFrame) -> DataFrame:
    """Set `label` to 1.0 where `sld` is listed in `attacked_zones` exactly, else to 0.0."""
    listed = attacked_zones.select("sld").distinct().withColumn("label", F.lit(1.0))
    return lookup_join(queries.drop("label"), listed, ["sld"]).fillna({"label": 0.0})


def to_training_schema(queries: DataFrame) -> DataFrame:
    """Parsed queries in the columns of a labelled set, whose clock counts from 1970."""
    return queries.selectExpr(
        "id",
        "double(minute) AS min",
        "unix_seconds(ts) AS sec",
        "name",
        "thirdld",
        "sld",
        "tld",
        "src_ip",
    )


def _parse_query_fields(wellformed: DataFrame, line: str) -> DataFrame:
    fields = wellformed.withColumns(parse_line_fields(line)).drop(line)
    derived = {
        "minute": epoch_minute("ts"),
        **time_of_day_buckets("ts"),
        **parse_domain_levels("name"),
    }
    return fields.withColumns(derived)
