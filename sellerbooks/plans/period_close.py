"""Period close: publish all periodic reports in a single resumable run."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.filesystem import Folder
from sellerbooks.functions.totals import share_sum
from sellerbooks.operators.ad_reports import (
    campaign_performance,
    listing_performance,
    spend_by_model,
)
from sellerbooks.operators.partitioning import sort_for_write
from sellerbooks.operators.periods import get_latest_period
from sellerbooks.operators.running_totals import with_running_totals
from sellerbooks.operators.statement import STATEMENT_KEY
from sellerbooks.plans.reports import SUMMARY_INPUT_COLUMNS, summarize_settlements
from sellerbooks.schema import (
    ACCOUNT_PERIOD_KEY,
    AD_FAMILIES,
    AD_METRICS,
    CAMPAIGN_AD_FAMILIES,
    DISPLAY_ADS,
    PRODUCT_AD_METRICS,
    PRODUCT_ADS,
    SETTLEMENTS,
)
from sellerbooks.session import resolve_work_dir
from sellerbooks.sinks.loads import FileLoad
from sellerbooks.sinks.periods import Periods
from sellerbooks.sinks.table import Table
from sellerbooks.sources.report_files import (
    AD_COLUMNS,
    UNTRANSLATED,
    build_header_map,
    get_ignored_files,
    read_ad_files,
    read_settlement_files,
)
from sellerbooks.sources.tables import DIMENSIONS, DataFolder

logger = logging.getLogger(__name__)

# Maps each report in a close to the column summed for its control total.
CONTROL_COLUMNS = {
    "ad_spend_report": "spend",
    "product_ad_report": "spend",
    "display_ad_report": "spend",
    "campaign_ad_report": "spend",
    "settlement_summary": "net_sales",
}
# Sort keys for each report.
REPORT_KEYS = {
    "ad_spend_report": ("period", "account", "country_region", "model_no"),
    "product_ad_report": ("period", "country_region", "account", "model_no", "asin"),
    "display_ad_report": ("period", "country_region", "account", "model_no", "asin"),
    "campaign_ad_report": ("period", "family", "country_region", "account", "model_no"),
    "settlement_summary": STATEMENT_KEY,
}
REPORTS = tuple(CONTROL_COLUMNS)
AD_REPORTS = REPORTS[:-1]


class _PeriodCloseJob:
    """The steps of a period close. Each publishes one table and is skipped if a previous attempt completed it."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str, periods: Periods
    ):
        self.spark = spark
        self.periods = None if periods is None else sorted(set(periods))
        self.output_dir = output_dir
        self.live = DataFolder(spark, data_dir)
        self.frozen = DataFolder(spark, f"{output_dir}/dimensions")

    def freeze_inputs(self) -> None:
        folder = Folder(self.spark, self.output_dir)
        if not folder.has("periods.json"):
            folder.create_text("periods.json", json.dumps(self.periods))
        if json.loads(folder.read_text("periods.json")) != self.periods:
            raise ValueError(
                f"{self.output_dir} holds a close of other periods; use a new folder"
            )
        for name in DIMENSIONS:
            snapshot = Table(self.spark, f"{self.frozen.path}/{name}")
            if not snapshot.exists():
                snapshot.publish(self.live.read(name))

    def publish_audit(self) -> None:
        audit_table = Table(self.spark, f"{self.output_dir}/ingest_audit")
        if not audit_table.exists():
            audit_table.publish(self.audit())

    def audit(self) -> DataFrame:
        ignored_files = get_ignored_files(
            self.live.file_names(self.periods)
        ).withColumn("n_rows", F.lit(0))
        return (
            self.ad_load.audit()
            .union(self.settlement_load.audit())
            .union(ignored_files)
        )

    def sorted_report(self, name: str) -> DataFrame:
        return sort_for_write(getattr(self, name)(), REPORT_KEYS[name])

    def publish_report(self, name: str) -> DataFrame:
        table = Table(self.spark, f"{self.output_dir}/{name}", partition_by=["period"])
        if table.exists():
            logger.info("%s is already published", name)
            return table.read()
        return table.replace(self.sorted_report(name))

    def _load(
        self,
        name: str,
        families: Sequence[str],
        read_files: Callable[..., DataFrame],
        columns: Sequence[str],
    ) -> FileLoad:
        load = FileLoad(self.spark, f"{self.output_dir}/{name}")
        if not load.table.exists():
            files = self.live.report_files(self.periods, families)
            load.replace(
                read_files(
                    files, build_header_map(self.frozen.column_map), columns=columns
                )
            )
        return load

    @cached_property
    def ad_load(self) -> FileLoad:
        columns = [*AD_COLUMNS, f"{UNTRANSLATED}sku", f"{UNTRANSLATED}spend"]
        return self._load("ad_input", AD_FAMILIES, read_ad_files, columns)

    @cached_property
    def settlement_load(self) -> FileLoad:
        return self._load(
            "settlement_input",
            [SETTLEMENTS],
            read_settlement_files,
            SUMMARY_INPUT_COLUMNS,
        )

    def _ads(self, *families: str) -> DataFrame:
        return self.ad_load.rows().filter(F.col("family").isin(*families))

    def ad_spend_report(self) -> DataFrame:
        ads = self.ad_load.rows()
        ad_spend = ads.selectExpr(
            *ACCOUNT_PERIOD_KEY,
            f"{UNTRANSLATED}sku AS name",
            f"{UNTRANSLATED}spend AS spend",
        )
        return spend_by_model(ad_spend, self.frozen.products)

    def product_ad_report(self) -> DataFrame:
        return listing_performance(
            self._ads(PRODUCT_ADS), self.frozen.products, PRODUCT_AD_METRICS
        )

    def display_ad_report(self) -> DataFrame:
        return listing_performance(
            self._ads(DISPLAY_ADS), self.frozen.products, AD_METRICS
        )

    def campaign_ad_report(self) -> DataFrame:
        ads = self._ads(*CAMPAIGN_AD_FAMILIES).withColumnRenamed("sku", "name")
        return campaign_performance(ads, self.frozen.products)

    def settlement_summary(self) -> DataFrame:
        lines = self.settlement_load.rows()
        return summarize_settlements(
            lines, self.frozen.rules, self.frozen.products, self.output_dir
        )


def close_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    reports: Sequence[str] = REPORTS,
    periods: Periods = None,
) -> DataFrame:
    """Publish the ingest audit and the requested reports, and return control totals per period and report.

    The catalogue, rules, header map and file rows are snapshotted to ``output_dir`` first, and all reports
    read from those snapshots. Rerunning with the same ``output_dir`` reuses the snapshots and runs only the
    remaining steps; use a new directory to close with new data or different ``periods``.
    """
    if not reports or not set(reports) <= set(REPORTS):
        raise ValueError(f"choose reports among: {', '.join(REPORTS)}")
    job = _PeriodCloseJob(spark, data_dir, output_dir, periods)
    job.freeze_inputs()
    job.publish_audit()
    control_totals = [
        job.publish_report(name)
        .groupBy("period", F.lit(name).alias("report"))
        .agg(
            F.count("*").alias("n_rows"),
            share_sum(CONTROL_COLUMNS[name]).alias("control_total"),
        )
        for name in dict.fromkeys(reports)
    ]
    return reduce(DataFrame.union, control_totals)


def period_close_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close all periods in two runs: publish the ad reports, then resume to publish the rest."""
    output_dir = resolve_work_dir(spark, output_dir)
    close_periods(spark, data_dir, output_dir, AD_REPORTS)
    return close_periods(spark, data_dir, output_dir)


def _select_report_lines(name: str, report: DataFrame) -> DataFrame:
    report = report.withColumnRenamed("country_region", "country")
    keys = ("family", "country", "account", "model_no", "asin")
    return report.selectExpr(
        "period",
        f"'{name}' AS report",
        *[key if key in report.columns else f"string(NULL) AS {key}" for key in keys],
        f"double({CONTROL_COLUMNS[name]}) AS amount",
    )


def monthly_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Periods = None,
) -> DataFrame:
    """Incrementally close the latest month, or the given ``periods``, and return the report lines.

    Overwrites only those periods' partitions in the ingest audit and the five sorted reports in ``output_dir``.
    The run's input snapshots, unclassified lines and labelled summary are kept in a new directory under
    ``workpapers``. ``line_no`` is the row number within each period, report, family, country and account.
    """
    base_dir = resolve_work_dir(spark, output_dir)
    if periods is None:
        latest_period = get_latest_period(DataFolder(spark, data_dir).file_names())
        periods = [] if latest_period is None else [latest_period]
    job = _PeriodCloseJob(
        spark, data_dir, f"{base_dir}/workpapers/{uuid.uuid4().hex}", periods
    )
    logger.info(
        "closing %s; the workpapers are in %s", ", ".join(periods), job.output_dir
    )
    job.freeze_inputs()
    Table(spark, f"{base_dir}/ingest_audit", partition_by=["period"]).publish_sections(
        job.audit(), periods
    )
    report_lines = []
    for name in REPORTS:
        table = Table(spark, f"{base_dir}/{name}", partition_by=["period"])
        table.publish_sections(job.sorted_report(name), periods)
        report_lines.append(
            _select_report_lines(name, table.read(F.col("period").isin(list(periods))))
        )

    lines = reduce(DataFrame.union, report_lines)
    keyed_lines = lines.selectExpr(
        "*", "struct(period, report, family, country, account) AS sheet", "1 AS line"
    )
    numbered_lines = with_running_totals(
        keyed_lines, ["sheet"], ["model_no", "asin"], ["line"]
    )
    return numbered_lines.selectExpr(
        *lines.columns[:-1], "running_line AS line_no", "amount"
    )
