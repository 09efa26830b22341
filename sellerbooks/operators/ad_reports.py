"""Advertising reports built from loaded ad rows. Each period is aggregated separately."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerbooks.functions.text import normalize_model
from sellerbooks.functions.totals import (
    ad_metric_sums,
    ad_ratios,
    count_sum,
    share_sums,
)
from sellerbooks.operators.attribution import (
    model_shares,
    aggregate_token_shares,
    with_token_models,
)
from sellerbooks.operators.catalog import with_exact_model
from sellerbooks.operators.checks import require_same_count
from sellerbooks.schema import ACCOUNT_PERIOD_KEY, AD_METRICS
from sellerbooks.session import checkpoint

logger = logging.getLogger(__name__)


def paid(ads: DataFrame) -> DataFrame:
    """Filter out rows with zero spend, even if they have sales. Rows with null spend are kept."""
    return ads.filter("spend IS NULL OR spend != 0")


def listing_performance(
    ads: DataFrame, products: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Compute metrics and ratios per model and ASIN for ads keyed by ``sku``.

    SKUs must match the catalogue exactly; rows without a model or an ASIN are dropped.
    """
    paid_ads = (
        paid(ads)
        .dropna(subset=["sku", "asin"])
        .select(*ACCOUNT_PERIOD_KEY, "sku", "asin", *metrics)
    )
    return (
        with_exact_model(paid_ads, products, summable=metrics)
        .dropna(subset="model_no")
        .groupBy(
            "period",
            F.col("country").alias("country_region"),
            "account",
            "model_no",
            "asin",
        )
        .agg(*ad_metric_sums(*metrics))
        .withColumns(ad_ratios())
    )


def campaign_performance(
    ads: DataFrame, products: DataFrame, legacy: bool = False
) -> DataFrame:
    """Compute metrics and ratios per family and model for ads whose products are identified only in ``name``."""
    return (
        model_shares(
            paid(ads),
            products,
            [*ACCOUNT_PERIOD_KEY, "family"],
            AD_METRICS,
            legacy=legacy,
        )
        .groupBy(
            "period",
            "family",
            F.col("country").alias("country_region"),
            "account",
            "model_no",
        )
        .agg(*share_sums(*AD_METRICS))
        .withColumns(ad_ratios())
    )


def spend_by_model(
    ads: DataFrame, products: DataFrame, legacy: bool = False
) -> DataFrame:
    """Aggregate spend per account and model, merging model variants. Expects ``name`` and ``spend`` columns.

    Raises if model matching changes the token count, and logs a warning if any tokens are unresolved.
    """
    tokens = aggregate_token_shares(ads, ACCOUNT_PERIOD_KEY, ["spend"], legacy=legacy)
    totals = checkpoint(
        with_token_models(tokens, products)
        .withColumn("model_no", normalize_model(F.col("model_no")))
        .groupBy(
            "period", "account", F.col("country").alias("country_region"), "model_no"
        )
        .agg(
            *share_sums("spend"),
            count_sum("n_shares").alias("n_tokens"),
            count_sum("n_shares", where="matched_by = 'none'").alias("n_unresolved"),
        )
    )
    counts = tokens.select("n_shares").unionByName(
        totals.select("n_tokens", "n_unresolved"), allowMissingColumns=True
    )
    n_input_tokens, n_output_tokens, n_unresolved = counts.select(
        *map(count_sum, counts.columns)
    ).first()
    require_same_count("matching ad tokens to models", n_input_tokens, n_output_tokens)
    level = logging.WARNING if n_unresolved else logging.INFO
    logger.log(level, "%d of %d ad tokens got no model", n_unresolved, n_output_tokens)
    return totals.drop("n_tokens", "n_unresolved")
