"""Line-level settlement processing: normalization, classification, timestamp parsing and deduplication."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sellerbooks.functions.times import parse_posting_time, utc_month
from sellerbooks.functions.totals import as_money
from sellerbooks.operators.catalog import with_settlement_model
from sellerbooks.operators.checks import require_same_count
from sellerbooks.operators.deliveries import deduplicate_across_deliveries
from sellerbooks.operators.ledger import (
    DEFAULT_RULE,
    build_ledger,
    classify,
    get_unclassified_lines,
)
from sellerbooks.operators.normalize import normalize_settlements
from sellerbooks.operators.partitioning import ensure_parallelism
from sellerbooks.schema import (
    ACCOUNT_KEY,
    ACCOUNT_PERIOD_KEY,
    FILE_KEY,
    SETTLEMENT_COLUMNS,
)
from sellerbooks.session import resolve_work_dir
from sellerbooks.sinks.table import Table
from sellerbooks.sources.tables import DataFolder


def read_raw_settlements(data: DataFolder) -> DataFrame:
    """Read the raw settlement archive with enough partitions to parse it on all cores."""
    return ensure_parallelism(data.settlements, "row_id")


def read_settlement_lines(data: DataFolder, legacy: bool = False) -> DataFrame:
    """Read the settlement archive as normalized, typed lines."""
    return normalize_settlements(read_raw_settlements(data), legacy)


def read_booked_lines(data: DataFolder, legacy: bool = False) -> DataFrame:
    """Return the classified and routed settlement lines with their totals."""
    return build_ledger(read_settlement_lines(data, legacy), data.rules, legacy=legacy)


def read_order_lines(data: DataFolder) -> DataFrame:
    """Return the booked lines that make up revenue."""
    return read_booked_lines(data).filter("route = 'order'")


def settlement_normalize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the archive as typed rows: parse localized amounts, repair Japanese mojibake and trim descriptions."""
    lines = read_settlement_lines(DataFolder(spark, data_dir)).select(
        "row_id", *ACCOUNT_PERIOD_KEY, *SETTLEMENT_COLUMNS
    )
    return Table(
        spark,
        f"{resolve_work_dir(spark, output_dir)}/settlement_lines",
        partition_by=["period"],
    ).replace(lines)


def transaction_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per settlement line and applied rule, with the rule's accounting class."""
    data = DataFolder(spark, data_dir)
    return classify(read_settlement_lines(data), data.rules).selectExpr(
        "row_id",
        "rule_id",
        *ACCOUNT_PERIOD_KEY,
        "type",
        "description",
        "transaction_type",
        f"rule_description = '{DEFAULT_RULE}' AS by_default",
        "total",
    )


def unclassified_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine settlement lines that match no rule and would be silently dropped from the statement."""
    data = DataFolder(spark, data_dir)
    lines = read_settlement_lines(data).select(
        "row_id", *ACCOUNT_PERIOD_KEY, "type", "description", "sku", "total"
    )
    quarantine = Table(
        spark, f"{resolve_work_dir(spark, output_dir)}/unclassified_transactions"
    )
    return quarantine.replace(get_unclassified_lines(lines, data.rules))


def settlement_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the statement's detail lines with class, product model, route, order total and net sales.

    Nothing is published if the model lookup changes the row count.
    """
    data = DataFolder(spark, data_dir)
    booked = read_booked_lines(data)
    input_metrics = Observation()
    observed = booked.observe(input_metrics, F.count("*").alias("n_lines"))
    ledger = with_settlement_model(
        observed, data.products, keys_like=data.settlements
    ).select(
        "row_id",
        "rule_id",
        *ACCOUNT_PERIOD_KEY,
        "order_id",
        "sku",
        "model_no",
        "matched_by",
        "transaction_type",
        "route",
        "quantity",
        "total",
        as_money("order_total").alias("order_total"),
        as_money("net_sales").alias("net_sales"),
    )

    def validate_row_count(written: DataFrame) -> None:
        # Observations double-count retried stages and skip empty ones, so recount the input only if the output
        # is empty or the counts differ.
        n_written = written.count()
        if n_written == 0 or n_written != input_metrics.get["n_lines"]:
            require_same_count("matching lines to models", booked.count(), n_written)

    table = Table(
        spark,
        f"{resolve_work_dir(spark, output_dir)}/settlement_ledger",
        partition_by=["period"],
    )
    return table.replace(ledger, validate_row_count)


def transaction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's posting time and flag it as booked ``late``, ``early`` or ``on_time`` for that month."""
    rows = read_raw_settlements(DataFolder(spark, data_dir))
    posted = rows.select(
        "row_id",
        *ACCOUNT_PERIOD_KEY,
        parse_posting_time(F.col("date_time")).alias("posted_at"),
    )
    month = utc_month(F.col("posted_at"))
    period = F.col("period")
    timing = (
        F.when(month == period, "on_time")
        .when(month < period, "late")
        .when(month > period, "early")
    )
    return posted.withColumn("timing", timing.otherwise("unknown"))


def overlap_dedupe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate settlement lines across overlapping or repeated downloads and publish the result."""
    deduplicated = deduplicate_across_deliveries(
        DataFolder(spark, data_dir).settlements
    )
    stored = Table(
        spark, f"{resolve_work_dir(spark, output_dir)}/deduplicated_settlement_rows"
    ).replace(deduplicated)
    return stored.select(
        "row_id",
        *FILE_KEY,
        *ACCOUNT_KEY,
        "settlement_id",
        "order_id",
        "sku",
        "total",
        "n_dropped",
    )
