"""Forecast unit sales one period ahead."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerbooks.operators.joins import Lookup


def forecast_units(
    history: DataFrame, market_keys: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute ``forecast_units`` for each series in each market from the full, checkpointed history.

    ``keys`` identify a series within a market. ``history`` holds its ``units`` for every period with sales, and
    the lag in periods as ``ago``.

    The forecast is the series' median market share since its first sale, times the market's latest volume.
    Most product models have intermittent demand, so one strong month would skew a mean; the median also
    minimizes absolute error. Using shares lets each series track the growth of its market.
    """
    sales = history.withColumn("units", F.expr("greatest(double(units), 0)"))
    by_period = "map_from_entries(collect_list(struct(ago, units)))"
    volumes = sales.groupBy(*market_keys, "ago").agg(F.sum("units").alias("units"))
    volumes = volumes.groupBy(*market_keys).agg(F.expr(f"{by_period} AS volumes"))
    series = sales.groupBy(*market_keys, *keys).agg(
        F.expr(f"{by_period} AS own"), F.max("ago").alias("first_sold_ago")
    )
    shares_sql = """
        sort_array(array_compact(map_values(map_zip_with(own, volumes,
            (ago, units, volume) -> if(ago <= first_sold_ago, try_divide(coalesce(units, 0), volume), NULL)))))"""
    median_sql = "(get(shares, int((size(shares) - 1) / 2)) + get(shares, int(size(shares) / 2))) / 2"
    return (
        Lookup(volumes, market_keys)
        .join(series)
        .withColumn("shares", F.expr(shares_sql))
        .selectExpr(
            *market_keys,
            *keys,
            f"coalesce({median_sql} * try_element_at(volumes, 1L), 0) AS forecast_units",
        )
    )
