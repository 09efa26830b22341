"""Listing and campaign performance reports over the ad archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerbooks.functions.times import trailing_days_window
from sellerbooks.functions.totals import (
    ad_metric_sums,
    ad_ratios,
    as_money,
    money_sums,
    subtotals,
)
from sellerbooks.operators.ad_reports import paid
from sellerbooks.operators.catalog import with_exact_model
from sellerbooks.schema import ACCOUNT_KEY, PRODUCT_ADS, SKU_AD_FAMILIES
from sellerbooks.sources.tables import DataFolder


def product_ad_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend and sales excluded from the product and display ad reports by reason, alongside reported totals."""
    data = DataFolder(spark, data_dir)
    report_key = ["period", "family", *ACCOUNT_KEY]
    ads = data.ads.filter(F.col("family").isin(*SKU_AD_FAMILIES)).selectExpr(
        *report_key,
        "advertised_sku AS sku",
        "spend = 0 AS free",
        "asin IS NULL AS unlisted",
        "spend",
        "sales",
        "1L AS n_rows",
    )
    outcome = """CASE WHEN free THEN 'zero_spend' WHEN model_no IS NULL THEN 'no_model'
                      WHEN unlisted THEN 'no_asin' ELSE 'reported' END"""
    return (
        with_exact_model(ads, data.products, summable=["spend", "sales", "n_rows"])
        .groupBy(*report_key, F.expr(outcome).alias("outcome"))
        .agg(*subtotals("n_rows"), *money_sums("spend", "sales"))
    )


def product_ad_trend(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute rolling metrics and ratios per advertised listing and day over the last ``days`` calendar days."""
    listing_key = [*ACCOUNT_KEY, "asin"]
    metrics = ["spend", "sales", "units", "clicks", "impressions"]
    ads = paid(DataFolder(spark, data_dir).ads).filter(F.col("family") == PRODUCT_ADS)
    daily = (
        ads.dropna(subset=["asin", "report_date"])
        .groupBy(*listing_key, "report_date")
        .agg(*ad_metric_sums(*metrics))
    )
    rolling_window = trailing_days_window(listing_key, "report_date", days)
    return daily.select(
        *listing_key,
        "report_date",
        F.col("spend").alias("day_spend"),
        *[F.sum(metric).over(rolling_window).alias(metric) for metric in metrics],
    ).withColumns(ad_ratios())


def wasted_ad_spend(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return each account's top ``places`` loss-making campaigns, ranked by spend minus sales.

    Spark applies the rank limit within each task before the shuffle, so large accounts do not cause skew.
    """
    ads = DataFolder(spark, data_dir).ads.dropna(subset="campaign_name")
    rank_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(
        F.desc("loss"), "family", "campaign_name"
    )
    return (
        ads.groupBy(*ACCOUNT_KEY, "family", "campaign_name")
        .agg(*ad_metric_sums("spend", "sales", "clicks"))
        .withColumn("loss", as_money("spend - sales"))
        .filter("loss > 0")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            *ACCOUNT_KEY,
            "place",
            "family",
            "campaign_name",
            "spend",
            "sales",
            "loss",
            "clicks",
        )
    )


def ad_spend_response(
    spark: SparkSession, data_dir: str, min_days: int = 10
) -> DataFrame:
    """Estimate each listing's elasticity of daily ad sales to daily spend using a log-log linear regression."""
    ads = DataFolder(spark, data_dir).ads.filter(F.col("family").isin(*SKU_AD_FAMILIES))
    log_sales = F.ln("sales")
    log_spend = F.ln("spend")
    return (
        ads.dropna(subset=["asin", "report_date"])
        .groupBy("country", "asin", "report_date")
        .agg(*subtotals("spend", "sales"))
        .filter("spend > 0 AND sales > 0")
        .groupBy("country", "asin")
        .agg(
            F.count("*").alias("n_days"),
            F.regr_slope(log_sales, log_spend).alias("elasticity"),
            F.regr_intercept(log_sales, log_spend).alias("intercept"),
            F.regr_r2(log_sales, log_spend).alias("r_squared"),
            F.expr("min(spend) < max(spend) AND min(sales) < max(sales)").alias(
                "both_vary"
            ),
        )
        .filter((F.col("n_days") >= min_days) & F.col("both_vary"))
        .drop("both_vary")
    )
