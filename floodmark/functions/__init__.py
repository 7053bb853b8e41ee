"""Column expressions. All use built-in Spark functions and run in the JVM."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, supports predicate pushdown."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def is_in_numbers(expression: str, numbers: Collection[int]) -> Column:
    """Build an `IN` predicate, avoiding the per-value JVM call that `isin` makes."""
    return F.expr(
        f"{expression} IN ({', '.join(map(str, numbers))})" if numbers else "false"
    )


def to_sql_literals(*values: str) -> str:
    """Format the values as comma-separated, escaped SQL string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)
