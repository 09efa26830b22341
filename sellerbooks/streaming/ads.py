"""Streaming jobs that incrementally update advertising metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sellerbooks.functions.text import normalize_model
from sellerbooks.functions.totals import ad_metric_sums, ad_ratios, share_sums
from sellerbooks.operators.ad_reports import paid
from sellerbooks.operators.attribution import model_shares, with_ad_name
from sellerbooks.schema import ACCOUNT_KEY, ACCOUNT_PERIOD_KEY, AD_METRICS
from sellerbooks.session import resolve_work_dir
from sellerbooks.sinks.table import Table
from sellerbooks.sources.tables import DataFolder
from sellerbooks.streaming.runner import StreamConfig, backfill

_MODEL_KEY = ("period", "account", "country", "model_no")
_DAY_KEY = ("report_date", *ACCOUNT_KEY, "family")


def start_ad_spend(
    ads: DataFrame, products: DataFrame, path: str, run: StreamConfig
) -> StreamingQuery:
    """Start a stream that maintains ad spend and the latest load time per period, account and model at ``path``."""

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*_MODEL_KEY).agg(
            *share_sums("spend"), F.max("last_loaded_at").alias("last_loaded_at")
        )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        shares = model_shares(
            with_ad_name(batch), products, [*ACCOUNT_PERIOD_KEY, "loaded_at"], ["spend"]
        )
        normalized = shares.withColumn("model_no", normalize_model(F.col("model_no")))
        return merge_totals(normalized.withColumnRenamed("loaded_at", "last_loaded_at"))

    return run.add_into(
        ads,
        Table(ads.sparkSession, path, keys=_MODEL_KEY, partition_by=["period"]),
        aggregate_batch,
        merge_totals,
    )


def start_daily_ad_performance(
    ads: DataFrame, path: str, run: StreamConfig
) -> StreamingQuery:
    """Start a stream that upserts metrics and ratios per day, account and family into the table at ``path``.

    No watermark is set, so late data always updates the totals for its report date.
    """
    daily_totals = (
        paid(ads)
        .dropna(subset="report_date")
        .groupBy(*_DAY_KEY)
        .agg(*ad_metric_sums(*AD_METRICS))
    )
    return run.upsert_into(
        daily_totals.withColumns(ad_ratios()),
        Table(ads.sparkSession, path, keys=_DAY_KEY),
    )


def stream_ad_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the per-model ad spend stream from the ad archive and return its output table."""
    data = DataFolder(spark, data_dir)
    start_query = partial(start_ad_spend, products=data.products)
    return Table(
        spark,
        backfill(
            data,
            "ad_rows",
            start_query,
            resolve_work_dir(spark, output_dir),
            "ad_spend",
        ),
    ).read()


def stream_daily_ad_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the daily ad performance stream from the ad archive and return its output table."""
    data = DataFolder(spark, data_dir)
    root = resolve_work_dir(spark, output_dir)
    return Table(
        spark,
        backfill(
            data, "ad_rows", start_daily_ad_performance, root, "daily_ad_performance"
        ),
    ).read()
