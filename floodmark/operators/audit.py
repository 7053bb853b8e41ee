"""Data quality checks for a labelled dataset, run before feature engineering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.functions import all_not_null
from floodmark.functions.domain import parse_domain_levels


def audit_labelled(labelled: DataFrame) -> DataFrame:
    """Count the rows flagged by each check; a row can be flagged by several.

    `repeated_row` counts duplicates after the first occurrence, and `shared_id` counts all rows
    whose id is also used by a different row. The `_mismatch` checks compare a column with the
    value derived from `sec` or `name`.
    """
    levels = parse_domain_levels("lower(name)")
    row_checks = {
        "all": F.lit(True),
        "null_field": ~all_not_null(*labelled.columns),
        "minute_mismatch": F.expr("min != sec DIV 60"),
        "sld_mismatch": (F.lower("sld") != levels["sld"]) & all_not_null("name"),
        "thirdld_mismatch": (F.lower("thirdld") != levels["thirdld"])
        & all_not_null("name"),
    }
    check_aggs = (
        F.sum(F.when(condition, F.col("count"))).alias(check)
        for check, condition in row_checks.items()
    )
    per_id = (
        labelled.groupBy(labelled.columns)
        .count()
        .groupBy("id")
        .agg(
            *check_aggs,
            F.expr("sum(count - 1) AS repeated_row"),
            F.expr("if(count(*) > 1, sum(count), 0) AS shared_id"),
        )
        .drop("id")
    )
    totals = per_id.agg(
        *(F.zeroifnull(F.sum(check)).alias(check) for check in per_id.columns)
    )
    return totals.unpivot([], per_id.columns, "check_name", "n_rows")
