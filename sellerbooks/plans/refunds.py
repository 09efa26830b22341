"""Match refunds to their original sales across periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.functions.totals import ratio
from sellerbooks.operators.deliveries import deduplicate_across_deliveries
from sellerbooks.operators.key_filter import split_by_bloom_filter
from sellerbooks.operators.ledger import build_ledger
from sellerbooks.operators.normalize import normalize_settlements
from sellerbooks.operators.purchases import match_refunds
from sellerbooks.plans.ledger import read_booked_lines
from sellerbooks.schema import ORDER_KEY
from sellerbooks.session import checkpoint
from sellerbooks.sources.tables import DataFolder


def refund_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refunded purchase to its sale, flagging refunds that have no order or exceed the amount sold.

    Overlapping downloads are deduplicated first, since a refund loaded twice would look like an over-refund.
    Orders with no refund produce no output, so their lines are filtered out before the shuffles.
    """
    data = DataFolder(spark, data_dir)
    settlements = data.settlements.dropna(subset="order_id")
    order_hash = F.xxhash64(*ORDER_KEY)
    refunds = build_ledger(normalize_settlements(settlements), data.rules).filter(
        "route = 'refund'"
    )
    # Duplicate lines share an order key, so the Bloom filter never splits a group of duplicates.
    candidate_lines, _ = split_by_bloom_filter(
        settlements, order_hash, refunds.select(order_hash)
    )
    ledger = build_ledger(
        normalize_settlements(
            deduplicate_across_deliveries(checkpoint(candidate_lines))
        ),
        data.rules,
    )
    status = """CASE WHEN order_period IS NULL THEN 'no_order' WHEN refunded > sold THEN 'over_refunded'
                     WHEN refunded = sold THEN 'full' ELSE 'partial' END"""
    return (
        match_refunds(ledger, data.products)
        .dropna(subset="refund_period")
        .withColumn("status", F.expr(status))
    )


def refund_rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's refund rate by order period, regardless of when the refund was booked."""
    data = DataFolder(spark, data_dir)
    return (
        match_refunds(read_booked_lines(data), data.products)
        .dropna(subset="order_period")
        .groupBy("country", "model_no", "order_period")
        .agg(
            F.count("*").alias("n_purchases"),
            F.count("refund_period").alias("n_refunded"),
            F.count_if(F.col("refund_period") > F.col("order_period")).alias(
                "n_refunded_later"
            ),
        )
        .withColumn("refund_rate", ratio("n_refunded", "n_purchases"))
    )
