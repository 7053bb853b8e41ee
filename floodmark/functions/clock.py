"""Time buckets based on the Unix epoch (UTC), independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodmark.functions import ColumnOrName


def epoch_minute(ts: ColumnOrName) -> Column:
    """Return whole minutes since the Unix epoch, so buckets are unique across dates."""
    return F.floor(F.unix_seconds(ts) / 60)


def time_of_day_buckets(ts_col: str) -> dict[str, Column]:
    """Return the query table's `min`, `sec` and `msec` columns, which reset at midnight.

    By convention, `msec` is 60 * `sec` + milliseconds. It does not sort chronologically; order by
    the timestamp instead.
    """
    second_of_day = f"pmod(unix_seconds({ts_col}), 86400)"
    return {
        "msec": F.expr(
            f"double({second_of_day} * 60 + pmod(unix_millis({ts_col}), 1000))"
        ),
        "sec": F.expr(f"double({second_of_day})"),
        "min": F.expr(f"double({second_of_day} DIV 60)"),
    }
