"""Helpers for listing and filtering reporting periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config that overrides the limit on the number of periods collected to the driver.
MAX_PERIODS_SETTING = "spark.sellerbooks.maxPeriods"
MAX_PERIODS = 10_000


def list_periods(df: DataFrame) -> list[str]:
    """Collect the distinct periods in sorted order. The result grows with the time span, not the data volume."""
    limit = int(df.sparkSession.conf.get(MAX_PERIODS_SETTING, str(MAX_PERIODS)))
    periods = df.select("period").distinct().orderBy("period").take(limit + 1)
    if len(periods) > limit:
        raise ValueError(
            f"more than {limit} different periods, which should be months; see {MAX_PERIODS_SETTING}"
        )
    return [row.period for row in periods]


def build_period_filter(df: DataFrame) -> Column:
    """Build a partition-pruning predicate that limits a scan to the periods present in ``df``."""
    return F.col("period").isin(list_periods(df))


def get_latest_period(df: DataFrame) -> str | None:
    """Return the latest period in ``df``, or None if it is empty."""
    return df.select(F.max("period")).first()[0]


def periods_between(start_col: str, end_col: str, periods: Sequence[str]) -> Column:
    """Return an array of the ``periods`` from ``start_col`` (inclusive) to ``end_col`` (exclusive; unbounded if null)."""
    period_array = F.lit(list(periods)).cast("array<string>")
    start = F.array_position(period_array, F.col(start_col))
    stop = F.coalesce(
        F.array_position(period_array, F.col(end_col)), F.lit(len(periods) + 1)
    )
    return F.slice(period_array, start, stop - start)
