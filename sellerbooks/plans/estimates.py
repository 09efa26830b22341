"""Approximate aggregations using sketches whose size is independent of the row count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.functions.totals import subtotals
from sellerbooks.operators.ledger import IS_SALE
from sellerbooks.operators.partitioning import task_group_id
from sellerbooks.operators.subtotals import aggregate_by_levels
from sellerbooks.plans.ledger import read_booked_lines
from sellerbooks.schema import ACCOUNT_KEY, ORDER_KEY
from sellerbooks.session import resolve_work_dir
from sellerbooks.sinks.table import Table
from sellerbooks.sources.tables import DataFolder


def approx_distinct_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log2_registers: int = 14,
) -> DataFrame:
    """Estimate distinct orders and SKUs per account and period, per account and per country, with about 1% error.

    A HyperLogLog sketch is published for each account and period. The rollups merge the stored
    sketches, so an order that spans periods is counted once and the lines are not rescanned.
    """
    levels = {
        "period": [*ACCOUNT_KEY, "period"],
        "account": ACCOUNT_KEY,
        "country": ["country"],
    }
    sketch_cols = {"orders": "order_id", "skus": "sku"}
    # The sketch ignores empty strings, so prefix every value to make sure they are counted.
    sketches = [
        F.hll_sketch_agg(F.concat(F.lit("#"), col), log2_registers).alias(name)
        for name, col in sketch_cols.items()
    ]
    period_sketches = (
        DataFolder(spark, data_dir)
        .settlements.groupBy(*levels["period"], task_group_id())
        .agg(F.count("*").alias("n_rows"), *sketches)
        .groupBy(*levels["period"])
        .agg(
            *subtotals("n_rows"),
            *[F.hll_union_agg(name).alias(name) for name in sketch_cols],
        )
    )
    stored = Table(
        spark, f"{resolve_work_dir(spark, output_dir)}/distinct_sketches"
    ).replace(period_sketches)
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in sketch_cols
    ]
    return aggregate_by_levels(stored, levels, [*subtotals("n_rows"), *estimates])


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per account, with a relative rank error of 1/``accuracy``."""
    sales = (
        read_booked_lines(DataFolder(spark, data_dir))
        .filter(IS_SALE)
        .dropna(subset="order_id")
    )
    orders = (
        sales.groupBy(*ORDER_KEY)
        .agg(F.sum("net_sales").cast("double").alias("value"))
        .dropna(subset="value")
    )
    return (
        orders.groupBy(*ACCOUNT_KEY)
        .agg(
            F.count("*").alias("n_orders"),
            F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .selectExpr(
            *ACCOUNT_KEY, "n_orders", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def approx_heavy_skus(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter SKUs with at least ``share`` of their country's lines, using a frequent-items sketch.

    There are no false negatives, and no false positives below half of ``share``: the error of each country's
    sketch is always below a quarter of ``share``, and the cutoff is three quarters of it.
    """
    lines = DataFolder(spark, data_dir).settlements.dropna(subset="sku")
    top_k = round(2 / share)
    max_tracked = round(16 / share)
    merged_sketch = f"approx_top_k_combine(sketch, {max_tracked})"
    return (
        lines.groupBy("country", task_group_id())
        .agg(
            F.count("*").alias("country_rows"),
            F.expr(f"approx_top_k_accumulate(sku, {max_tracked}) AS sketch"),
        )
        .groupBy("country")
        .agg(
            *subtotals("country_rows"),
            F.expr(f"approx_top_k_estimate({merged_sketch}, {top_k}) AS frequent"),
        )
        .selectExpr("country", "inline(frequent) AS (sku, approx_rows)", "country_rows")
        .filter(F.col("approx_rows") >= F.col("country_rows") * (0.75 * share))
    )
