"""DDL schemas for the inputs and for tables shared across jobs."""

LOG_LINES = "log_file string, line_no bigint, site string, value string"
TOPIC_RECORDS = "shard bigint, record_offset bigint, arrived_at timestamp, value string"
TEXT_LINES = "value string"
NAMES = "name string"
ZONES = "sld string"

LABELLED_QUERIES = (
    "id bigint, min double, sec bigint, name string, thirdld string, sld string, tld string, "
    "src_ip string, label double"
)
QUERY_LOG = (
    "date string, time string, msec double, sec double, min double, src_ip string, src_port int, "
    "infer_name string, name string, tld string, sld string, thirdld string, fourthld string, "
    "fifthld string, ntype string, qtype string, param string, ns_ip string, ts timestamp"
)
STREAM_QUERIES = (
    f"shard bigint, record_offset bigint, batch bigint, id string, {QUERY_LOG}"
)


def column_types(schema: str) -> dict[str, str]:
    """Map column names to types, in order, for one of this module's schemas."""
    return dict(column.split() for column in schema.split(","))


def column_names(schema: str) -> list[str]:
    """Return the column names, in order, for one of this module's schemas."""
    return list(column_types(schema))
