"""Periodic reports built directly from the source report files.

Each job first stages the columns it needs, along with a list of skipped files, so the files are parsed only once
no matter how often the report scans the rows. ``periods`` restricts a job to the given periods: only their files are
read and only their data is overwritten in the ``output_dir`` tables, which allows incremental monthly loads.
Outputs written under the legacy rules have a ``_legacy`` suffix.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.operators.ad_reports import (
    campaign_performance,
    listing_performance,
    spend_by_model,
)
from sellerbooks.operators.export import (
    get_dynamic_pool_columns,
    list_pools,
    apply_column_labels,
)
from sellerbooks.operators.ledger import build_ledger, with_unclassified_reason
from sellerbooks.operators.statement import (
    ALL_SUMS,
    build_statement,
    compute_statement_sums,
)
from sellerbooks.schema import (
    ACCOUNT_PERIOD_KEY,
    AD_FAMILIES,
    AD_METRICS,
    CAMPAIGN_AD_FAMILIES,
    DISPLAY_ADS,
    PRODUCT_AD_METRICS,
    PRODUCT_ADS,
    SETTLEMENT_MEASURES,
    SETTLEMENTS,
)
from sellerbooks.session import checkpoint, resolve_work_dir
from sellerbooks.sinks.loads import FileLoad
from sellerbooks.sinks.periods import LabelledSummary, Periods, replace_periods
from sellerbooks.sinks.table import Table
from sellerbooks.sources.report_files import (
    build_header_map,
    read_ad_files,
    read_settlement_files,
)
from sellerbooks.sources.tables import DataFolder

logger = logging.getLogger(__name__)

SUMMARY_INPUT_COLUMNS = ("type", "description", "sku", *SETTLEMENT_MEASURES)


def _table_path(output_dir: str, name: str, legacy: bool = False) -> str:
    return f"{output_dir}/{name}_legacy" if legacy else f"{output_dir}/{name}"


def _store_input(
    rows: DataFrame,
    output_dir: str | None,
    name: str,
    periods: Periods,
    legacy: bool = False,
) -> DataFrame:
    path = _table_path(resolve_work_dir(rows.sparkSession, output_dir), name, legacy)
    return FileLoad(rows.sparkSession, path, by_period=output_dir is not None).replace(
        rows, periods
    )


def _read_ads(
    data: DataFolder, periods: Periods, families: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return read_ad_files(
        data.report_files(periods, families),
        build_header_map(data.column_map),
        families,
        columns,
    )


def ad_spend_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = None,
    legacy: bool = False,
) -> DataFrame:
    """Return ad spend per period, account, country and product model, across all four ad families.

    The two required headers are the same in every language, so the header map is not used.
    """
    data = DataFolder(spark, data_dir)
    raw_ads = read_ad_files(
        data.report_files(periods, AD_FAMILIES), {}, AD_FAMILIES, ["sku", "spend"]
    )
    ads = _store_input(raw_ads, output_dir, "ad_spend_input", periods, legacy)
    return spend_by_model(ads.withColumnRenamed("sku", "name"), data.products, legacy)


def product_ad_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = None,
) -> DataFrame:
    """Return product ad sales, clicks, conversion rate, click-through rate and cost per click by model and ASIN."""
    data = DataFolder(spark, data_dir)
    raw_ads = _read_ads(
        data, periods, [PRODUCT_ADS], ["sku", "asin", *PRODUCT_AD_METRICS]
    )
    ads = _store_input(raw_ads, output_dir, "product_ad_input", periods)
    return listing_performance(ads, data.products, PRODUCT_AD_METRICS)


def display_ad_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = None,
) -> DataFrame:
    """Return the six common ad metrics and their ratios for display ads, per model and ASIN."""
    data = DataFolder(spark, data_dir)
    raw_ads = _read_ads(data, periods, [DISPLAY_ADS], ["sku", "asin", *AD_METRICS])
    ads = _store_input(raw_ads, output_dir, "display_ad_input", periods)
    return listing_performance(ads, data.products, AD_METRICS)


def campaign_ad_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = None,
    legacy: bool = False,
) -> DataFrame:
    """Return video and headline ad performance per model, with products parsed from campaign names."""
    data = DataFolder(spark, data_dir)
    raw_ads = _read_ads(data, periods, CAMPAIGN_AD_FAMILIES, ["sku", *AD_METRICS])
    ads = _store_input(raw_ads, output_dir, "campaign_ad_input", periods, legacy)
    return campaign_performance(
        ads.withColumnRenamed("sku", "name"), data.products, legacy
    )


def summarize_settlements(
    lines: DataFrame,
    rules: DataFrame,
    products: DataFrame,
    output_dir: str,
    legacy: bool = False,
    periods: Periods = None,
) -> DataFrame:
    """Build the statement from loaded settlement lines, reading and classifying them only once.

    Also publishes ``unclassified_lines``, which are excluded from the statement, and ``labelled_summary``, the
    accounting export, which has one column per pool and is partitioned by period, country and account.
    If ``periods`` is given, other periods in both tables are preserved.
    """
    spark = lines.sparkSession
    # Carry lines that match no rule through the aggregation as separate groups.
    unclassified_key = F.expr(
        "if(rule_id IS NULL, struct(file_id, file_name, type, description, sku, total), NULL)"
    )
    ledger = build_ledger(lines, rules, keep_unmatched=True, legacy=legacy).withColumn(
        "lost", unclassified_key
    )
    sums = checkpoint(
        compute_statement_sums(
            ledger, products, [*ALL_SUMS, "n_unused"], also_by=["lost"]
        )
    )

    exploded = sums.filter("lost IS NOT NULL").withColumn(
        "repeat", F.expr("explode(sequence(1, n_unused))")
    )
    unclassified_table = Table(
        spark,
        _table_path(output_dir, "unclassified_lines", legacy),
        partition_by=["period"],
    )
    unclassified = with_unclassified_reason(
        exploded.select(*ACCOUNT_PERIOD_KEY, "lost.*"), rules
    ).hint("rebalance", "period")
    if n_unclassified := replace_periods(
        unclassified_table, unclassified, periods
    ).count():
        logger.warning(
            "no rule classifies %d settlement line(s); they are listed in %s",
            n_unclassified,
            unclassified_table.path,
        )

    summary_sink = LabelledSummary(
        spark, _table_path(output_dir, "labelled_summary", legacy), periods
    )
    pools = get_dynamic_pool_columns(
        sorted({*list_pools(sums), *summary_sink.stored_pools()})
    )
    statement = checkpoint(build_statement(sums, pools, legacy).drop("other_overhead"))
    summary_sink.publish(apply_column_labels(statement, pools))
    other_overhead = F.expr(
        f"aggregate(array({', '.join(['0D', *pools])}), 0D, (total, share) -> total + share)"
    )
    return statement.withColumn("other_overhead", other_overhead).drop(*pools)


def settlement_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = None,
    legacy: bool = False,
) -> DataFrame:
    """Summarize revenue, fees, refunds, adjustments and overhead from settlements by country, account and model."""
    data = DataFolder(spark, data_dir)
    files = data.report_files(periods, [SETTLEMENTS])
    raw_lines = read_settlement_files(
        files, build_header_map(data.column_map), SUMMARY_INPUT_COLUMNS, legacy
    )
    lines = _store_input(raw_lines, output_dir, "settlement_input", periods, legacy)
    return summarize_settlements(
        lines,
        data.rules,
        data.products,
        resolve_work_dir(spark, output_dir),
        legacy,
        periods,
    )


def campaign_ad_report_legacy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = None,
) -> DataFrame:
    """Build the campaign report with the legacy split, to reconcile previously reported figures."""
    return campaign_ad_report(spark, data_dir, output_dir, periods, legacy=True)


def settlement_summary_legacy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = None,
) -> DataFrame:
    """Build the settlement summary with the legacy rules, to reconcile previously booked figures."""
    return settlement_summary(spark, data_dir, output_dir, periods, legacy=True)
