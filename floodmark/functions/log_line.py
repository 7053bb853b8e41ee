"""Validate and parse query log lines: 13 tokens separated by single spaces, trailing spaces ignored.

    0           1            2        3     4      5               6               7
    29-Feb-2024 23:58:00.531 queries: info: client 10.0.9.70#12887 (www.foo.test): query:
    8            9  10 11  12
    www.foo.test IN A  -ED (192.0.2.53)

Lines are validated with one regex on the raw text instead of per-token predicates. Spark splits a
line once for all fields of a projection, but would split it again for each predicate of a filter.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"

# The regex encodes month lengths and leap years, so a single match validates a line without
# parsing its date.
_DAY_AND_MONTH = (
    "(?:0[1-9]|[12][0-9]|3[01])-(?:Jan|Mar|May|Jul|Aug|Oct|Dec)"
    "|(?:0[1-9]|[12][0-9]|30)-(?:Apr|Jun|Sep|Nov)"
    "|(?:0[1-9]|1[0-9]|2[0-8])-Feb"
)
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_DATE = f"(?:(?:{_DAY_AND_MONTH})-(?!0000)[0-9]{{4}}|29-Feb-(?:{_LEAP_YEAR}))"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}"
_ENDPOINT = "[^ #]+#[0-9]{1,9}"


def _build_line_pattern(token_patterns: dict[int, str]) -> str:
    return (
        r"\A"
        + " ".join(token_patterns.get(index, "[^ ]+") for index in range(13))
        + r" *\z"
    )


_VALID_TOKENS_PATTERN = _build_line_pattern({})
_VALID_TIME_PATTERN = _build_line_pattern({0: _DATE, 1: _TIME})
_VALID_ENDPOINT_PATTERN = _build_line_pattern({0: _DATE, 1: _TIME, 5: _ENDPOINT})


def is_wellformed(line_col: str) -> Column:
    """Return whether the line in `line_col` can be parsed. The result is never null."""
    return F.isnotnull(line_col) & F.rlike(line_col, F.lit(_VALID_ENDPOINT_PATTERN))


def reject_reason(line_col: str) -> Column:
    """Return the first failed check (`tokens`, `time` or `endpoint`), or null for a valid line."""
    return (
        F.when(is_wellformed(line_col), None)
        .when(F.rlike(line_col, F.lit(_VALID_TIME_PATTERN)), "endpoint")
        .when(F.rlike(line_col, F.lit(_VALID_TOKENS_PATTERN)), "time")
        .otherwise("tokens")
    )


def parse_log_timestamp(line_col: str) -> Column:
    """Parse the date and time of a well-formed line as a UTC timestamp.

    The fields are at fixed offsets, and arithmetic on them is twice as fast as a date parser.
    """

    def parse_int(position: int, length: int) -> str:
        return f"try_cast(substr({line_col}, {position}, {length}) AS bigint)"

    month = f"(instr('{MONTHS}', substr({line_col}, 4, 3)) + 3) DIV 4"
    date = f"try_cast(concat(substr({line_col}, 8, 4), '-', {month}, '-', left({line_col}, 2)) AS date)"
    hours = f"unix_date({date}) * 24L + {parse_int(13, 2)}"
    seconds = f"(({hours}) * 60 + {parse_int(16, 2)}) * 60 + {parse_int(19, 2)}"
    return F.expr(f"timestamp_millis(({seconds}) * 1000 + {parse_int(22, 3)})")


def parse_line_fields(line_col: str) -> dict[str, Column]:
    """Parse a well-formed line into named columns.

    `id` concatenates the time and the query name in its original case. It is not unique, so it can
    be used to split datasets but never as a join key.
    """

    def get_token(index: int) -> str:
        return f"get(split({line_col}, ' '), {index})"

    def unwrap_token(index: int, delimiters: str) -> str:
        return f"lower(substr({get_token(index)}, 2, length({get_token(index)}) - {len(delimiters)}))"

    field_exprs = {
        "id": f"concat({get_token(1)}, {get_token(8)})",
        "date": get_token(0),
        "time": get_token(1),
        "src_ip": f"substring_index({get_token(5)}, '#', 1)",
        "src_port": f"try_cast(substring_index({get_token(5)}, '#', -1) AS int)",
        "infer_name": unwrap_token(6, "():"),
        "name": f"lower({get_token(8)})",
        "ntype": get_token(9),
        "qtype": get_token(10),
        "param": get_token(11),
        "ns_ip": unwrap_token(12, "()"),
    }
    return {name: F.expr(expr) for name, expr in field_exprs.items()} | {
        "ts": parse_log_timestamp(line_col)
    }
