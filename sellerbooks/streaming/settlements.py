"""Streaming jobs that incrementally update settlement totals and alerts.

Refunds and duplicates can arrive months after a sale, so none of these streams uses a watermark.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sellerbooks.functions.totals import count_sum, money_sum, money_sums
from sellerbooks.operators.deliveries import LINE_CONTENT_COLUMNS, line_fingerprint
from sellerbooks.operators.ledger import build_ledger, classify
from sellerbooks.operators.normalize import normalize_settlements
from sellerbooks.operators.partitioning import ensure_parallelism
from sellerbooks.operators.statement import (
    CORE_SUMS,
    NETTED_TAXES,
    STATEMENT_KEY,
    SUMS_KEY,
    build_statement,
    merge_sums,
    compute_statement_sums,
)
from sellerbooks.schema import ORDER_KEY, ORDER_CLASS, REFUND_CLASS
from sellerbooks.session import resolve_work_dir
from sellerbooks.sinks.table import TOMBSTONE_COLUMN, Table
from sellerbooks.sources.tables import DataFolder
from sellerbooks.streaming.runner import StreamConfig, backfill

_RUNNING_COLUMNS = ("quantity", "order_total", "net_sales", *NETTED_TAXES, "total")


def start_settlement_statement(
    rows: DataFrame, rules: DataFrame, products: DataFrame, path: str, run: StreamConfig
) -> StreamingQuery:
    """Start a stream that maintains the statement aggregates at ``path`` for ``running_statement`` to read."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        ledger = build_ledger(
            normalize_settlements(ensure_parallelism(batch, "row_id")), rules
        )
        return compute_statement_sums(
            ledger, products, list(dict.fromkeys([*_RUNNING_COLUMNS, *CORE_SUMS]))
        )

    sums_table = Table(rows.sparkSession, path, keys=SUMS_KEY, partition_by=["period"])
    return run.add_into(rows, sums_table, aggregate_batch, merge_sums)


def running_statement(spark: SparkSession, path: str) -> DataFrame:
    """Return the statement as of the latest micro-batch.

    Overhead is allocated at read time. A single new order changes the allocation for every model in its account,
    so storing allocations would require rewriting them all.
    """
    statement = build_statement(Table(spark, path).read())
    return statement.select(
        *STATEMENT_KEY,
        *_RUNNING_COLUMNS,
        "refund",
        "adjustment",
        "freight",
        "other_overhead",
    )


def start_transaction_dedupe(
    rows: DataFrame, path: str, run: StreamConfig, salts: int = 1024
) -> StreamingQuery:
    """Start a stream that deduplicates settlement lines and appends first occurrences to ``path`` as Parquet.

    The state stores fingerprints rather than full lines. Streaming deduplication has no map-side combine, so a
    salted first pass limits skew by reducing a heavily duplicated line to at most ``salts`` copies.
    """
    deduplicated = (
        rows.select(
            *LINE_CONTENT_COLUMNS,
            line_fingerprint().alias("line"),
            F.pmod(F.hash("row_id"), salts).alias("salt"),
        )
        .dropDuplicates(["line", "salt"])
        .dropDuplicates(["line"])
        .select(*LINE_CONTENT_COLUMNS)
    )
    return run.start(
        rows.sparkSession,
        deduplicated.writeStream.format("parquet").option("path", path),
    )


def start_unclassified_alerts(
    rows: DataFrame, rules: DataFrame, path: str, run: StreamConfig
) -> StreamingQuery:
    """Start a stream that tracks transaction types with no matching rule, per country, in the table at ``path``."""
    alerts = (
        classify(normalize_settlements(rows), rules, keep_unmatched=True)
        .filter("rule_id IS NULL")
        .groupBy("country", "type")
        .agg(
            F.count("*").alias("n_rows"),
            *money_sums("total"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min("row_id").alias("example_row_id"),
        )
    )
    return run.upsert_into(
        alerts, Table(rows.sparkSession, path, keys=["country", "type"])
    )


def start_refund_watch(
    rows: DataFrame, rules: DataFrame, path: str, run: StreamConfig
) -> StreamingQuery:
    """Start a stream that tracks orders whose refunds exceed their sales in the table at ``path``.

    An order is deleted from the table as soon as late-arriving sales cover its refunds.
    """
    is_sale = f"transaction_type = '{ORDER_CLASS}'"
    is_refund = f"transaction_type = '{REFUND_CLASS}'"
    refunded_orders = (
        classify(normalize_settlements(rows.dropna(subset=["order_id", "sku"])), rules)
        .filter(f"{is_sale} OR {is_refund}")
        .groupBy(*ORDER_KEY)
        .agg(
            count_sum("1", is_sale).alias("n_sales"),
            count_sum("1", is_refund).alias("n_refunds"),
            money_sum("product_sales", is_sale).alias("sold"),
            money_sum("-product_sales", is_refund).alias("refunded"),
        )
        .filter("n_refunds > 0")
    )
    watch_list = Table(rows.sparkSession, path, keys=ORDER_KEY)
    return run.upsert_into(
        refunded_orders.withColumn(
            TOMBSTONE_COLUMN, F.col("refunded") <= F.col("sold")
        ),
        watch_list,
    )


def stream_settlement_statement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the running statement from the settlement archive and return it."""
    data = DataFolder(spark, data_dir)
    start_query = partial(
        start_settlement_statement, rules=data.rules, products=data.products
    )
    path = backfill(
        data,
        "settlement_rows",
        start_query,
        resolve_work_dir(spark, output_dir),
        "statement",
    )
    return running_statement(spark, path)


def stream_transaction_dedupe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the deduplication stream from the settlement archive and return all emitted lines."""
    data = DataFolder(spark, data_dir)
    root = resolve_work_dir(spark, output_dir)
    return spark.read.parquet(
        backfill(
            data, "settlement_rows", start_transaction_dedupe, root, "distinct_lines"
        )
    )


def stream_unclassified_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the table of unclassified transaction types from the settlement archive and return it."""
    data = DataFolder(spark, data_dir)
    start_query = partial(start_unclassified_alerts, rules=data.rules)
    return Table(
        spark,
        backfill(
            data,
            "settlement_rows",
            start_query,
            resolve_work_dir(spark, output_dir),
            "alerts",
        ),
    ).read()


def stream_refund_watch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the table of over-refunded orders from the settlement archive and return it."""
    data = DataFolder(spark, data_dir)
    start_query = partial(start_refund_watch, rules=data.rules)
    return Table(
        spark,
        backfill(
            data,
            "settlement_rows",
            start_query,
            resolve_work_dir(spark, output_dir),
            "refund_watch",
        ),
    ).read()
