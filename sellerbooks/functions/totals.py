"""Report aggregates and ratios. Empty sums are 0; ratios with a zero or null divisor are null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerbooks.schema import AD_MONEY_METRICS, MONEY_TOTAL_TYPE


def _sum(value: str, where: str | None, result_type: str) -> Column:
    filter_clause = f"FILTER (WHERE {where})" if where else ""
    return F.expr(f"CAST(coalesce(sum({value}) {filter_clause}, 0) AS {result_type})")


def money_sum(value: str, where: str | None = None) -> Column:
    """Return the exact sum of a SQL expression, optionally filtered by a SQL predicate."""
    return _sum(value, where, MONEY_TOTAL_TYPE)


def count_sum(value: str, where: str | None = None) -> Column:
    """Like ``money_sum``, for integers."""
    return _sum(value, where, "bigint")


def share_sum(value: str, where: str | None = None) -> Column:
    """Like ``money_sum``, for fractional shares."""
    return _sum(value, where, "double")


def money_sums(*columns: str) -> list[Column]:
    """Apply ``money_sum`` to each column, keeping its name."""
    return [money_sum(name).alias(name) for name in columns]


def share_sums(*columns: str) -> list[Column]:
    """Apply ``share_sum`` to each column, keeping its name."""
    return [share_sum(name).alias(name) for name in columns]


def subtotals(*columns: str) -> list[Column]:
    """Return plain partial sums for further aggregation, keeping the column names."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in columns]


def ad_metric_sums(*metrics: str) -> list[Column]:
    """Sum each ad metric as money or as a count, depending on the metric."""
    return [
        (money_sum if name in AD_MONEY_METRICS else count_sum)(name).alias(name)
        for name in metrics
    ]


def row_sum_sql(columns: Sequence[str]) -> str:
    """Build SQL for the row-wise sum of the columns, treating nulls as 0."""
    return " + ".join(f"coalesce({name}, 0)" for name in columns)


def as_money(value: str) -> Column:
    """Cast a SQL expression to ``MONEY_TOTAL_TYPE``."""
    return F.expr(f"CAST({value} AS {MONEY_TOTAL_TYPE})")


def ratio(dividend: str, divisor: str) -> Column:
    """Divide two SQL expressions as doubles. Adding zero normalizes -0.0 so that it never appears in reports."""
    return F.expr(
        f"try_divide(CAST({dividend} AS double), CAST({divisor} AS double)) + 0D"
    )


def ad_ratios() -> dict[str, Column]:
    """Compute conversion rate, click-through rate and cost per click from aggregated metrics."""
    return {
        "cr": ratio("units", "clicks"),
        "ctr": ratio("clicks", "impressions"),
        "cpc": ratio("spend", "clicks"),
    }
