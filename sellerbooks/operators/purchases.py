"""Aggregate purchases by order and model, and match them to refunds across all periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerbooks.functions.totals import money_sum
from sellerbooks.operators.catalog import with_settlement_model
from sellerbooks.operators.ledger import IS_SALE
from sellerbooks.schema import ORDER_KEY

PURCHASE_KEY = (*ORDER_KEY, "model_no")


def match_refunds(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Match refunds to sales, returning one row per order and model that was sold or refunded.

    ``order_period`` and ``refund_period`` are the earliest sale and refund periods, or null if there is none.
    ``sold`` and ``refunded`` are the product sales amounts. Matching uses a single aggregation, so orders with
    many lines do not cause skew.
    """
    lines = ledger.filter(f"order_id IS NOT NULL AND ({IS_SALE} OR route = 'refund')")
    return (
        with_settlement_model(
            lines.select(
                "row_id", *ORDER_KEY, "sku", "period", "route", "product_sales"
            ),
            products,
        )
        .groupBy(*PURCHASE_KEY)
        .agg(
            F.expr("min(period) FILTER (WHERE route = 'order') AS order_period"),
            F.expr("min(period) FILTER (WHERE route = 'refund') AS refund_period"),
            money_sum("product_sales", where="route = 'order'").alias("sold"),
            money_sum("-product_sales", where="route = 'refund'").alias("refunded"),
        )
    )
