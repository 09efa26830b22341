"""Settlement statement and overhead allocation queries over all periods of the settlement archive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerbooks.functions.amounts import parse_local_amount
from sellerbooks.functions.text import trim_end
from sellerbooks.functions.totals import as_money, money_sum, money_sums
from sellerbooks.operators import statement
from sellerbooks.operators.export import build_labelled_statement
from sellerbooks.operators.ledger import build_ledger, pool_name
from sellerbooks.operators.normalize import repair_japanese_rows
from sellerbooks.operators.statement import ALL_SUMS, OVERHEAD_SUMS, STATEMENT_KEY
from sellerbooks.plans.ledger import read_raw_settlements, read_booked_lines
from sellerbooks.schema import (
    ACCOUNT_PERIOD_KEY,
    FREIGHT_POOL,
    REFUND_POOL,
    SETTLEMENT_MEASURES,
)
from sellerbooks.session import checkpoint
from sellerbooks.sources.tables import DataFolder

# Pools that always get a column, in addition to freight and refunds, even in periods where they do not occur.
STANDARD_POOLS = (
    "service_fee",
    "storage_fee",
    "ad_fee",
    "deal_fee",
    "coupon_fee",
    "transfer",
)
PIVOT_COLUMNS = {
    "freight": FREIGHT_POOL,
    "refund_pool": REFUND_POOL,
    **{pool: pool for pool in STANDARD_POOLS},
}


def compute_archive_sums(
    data: DataFolder, sum_columns: Sequence[str] = ALL_SUMS, legacy: bool = False
) -> DataFrame:
    """Compute and checkpoint the archive's statement sums, parsing only the amounts needed for ``sum_columns``."""
    return checkpoint(
        statement.compute_statement_sums(
            read_booked_lines(data, legacy), data.products, sum_columns
        )
    )


def settlement_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, fees, refunds, adjustments and overhead per period, country, account and model."""
    return statement.build_statement(compute_archive_sums(DataFolder(spark, data_dir)))


def settlement_statement_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the statement under the legacy rules, including their bugs, to reproduce previously booked figures."""
    return statement.build_statement(
        compute_archive_sums(DataFolder(spark, data_dir), legacy=True), legacy=True
    )


def _read_current_and_legacy_lines(data: DataFolder) -> DataFrame:
    """Return a current and a legacy version of each archived line from a single scan, flagged by ``legacy``."""
    is_legacy = F.col("legacy")
    amount_exprs = {
        name: F.when(is_legacy, parse_local_amount(name, legacy=True)).otherwise(
            parse_local_amount(name)
        )
        for name in SETTLEMENT_MEASURES
    }
    exploded_df = repair_japanese_rows(read_raw_settlements(data)).withColumn(
        "legacy", F.explode(F.lit([False, True]))
    )
    # A null description matches only the default rules, which reproduces the legacy behavior.
    return exploded_df.withColumns(
        amount_exprs
        | {"description": F.when(~is_legacy, trim_end(F.col("description")))}
    )


def legacy_statement_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the legacy and current statements and return the corrections to book per account and period.

    All amounts are exact. An account's overhead shares are rounded to four decimal places after aggregation.
    """
    data = DataFolder(spark, data_dir)
    ledger_df = build_ledger(_read_current_and_legacy_lines(data), data.rules)
    sums_df = checkpoint(
        statement.compute_statement_sums(ledger_df, data.products, also_by=["legacy"])
    )
    current_df, legacy_df = (
        statement.build_statement(
            sums_df.filter(sums_df.legacy == legacy), legacy=legacy
        ).withColumn("legacy", F.lit(legacy))
        for legacy in (False, True)
    )
    measure_columns = [
        name for name in current_df.columns if name not in (*STATEMENT_KEY, "legacy")
    ]
    return (
        current_df.union(legacy_df)
        .groupBy(*ACCOUNT_PERIOD_KEY, "legacy")
        .agg(*money_sums(*measure_columns))
        .unpivot([*ACCOUNT_PERIOD_KEY, "legacy"], measure_columns, "figure", "value")
        .groupBy(*ACCOUNT_PERIOD_KEY, "figure")
        .agg(
            money_sum("value", "legacy").alias("booked"),
            money_sum("value", "NOT legacy").alias("correct"),
        )
        .withColumn("correction", as_money("correct - booked"))
        .filter("correction != 0")
    )


def statement_export(
    spark: SparkSession, data_dir: str, pools: Sequence[str] | None = STANDARD_POOLS
) -> DataFrame:
    """Build the sorted statement for the accounting department, with Chinese labels and one column per pool."""
    return build_labelled_statement(
        compute_archive_sums(DataFolder(spark, data_dir)), pools
    ).orderBy(*STATEMENT_KEY)


def overhead_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's non-product charges by class, flagged as allocatable if its net sales are nonzero."""
    class_totals_df = (
        read_booked_lines(DataFolder(spark, data_dir))
        .filter("route IN ('pool', 'order')")
        .groupBy(*ACCOUNT_PERIOD_KEY, "route", "transaction_type")
        .agg(F.count("*").alias("n_rows"), *money_sums("total", "net_sales"))
    )
    # Window partitions stay small because each account is already aggregated to one row per class.
    account_sales = F.sum(F.expr("if(route = 'order', net_sales, 0)")).over(
        Window.partitionBy(*ACCOUNT_PERIOD_KEY)
    )
    return (
        class_totals_df.withColumn("allocatable", account_sales != 0)
        .filter("route = 'pool'")
        .withColumn("pool", pool_name(F.col("transaction_type")))
        .select(
            *ACCOUNT_PERIOD_KEY,
            "transaction_type",
            "pool",
            "n_rows",
            "total",
            "allocatable"
        )
    )


def overhead_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each account's overhead pools to its models in proportion to their net sales."""
    return statement.allocate_overhead(
        compute_archive_sums(DataFolder(spark, data_dir), OVERHEAD_SUMS)
    )


def overhead_pivot(
    spark: SparkSession, data_dir: str, pools: Mapping[str, str] = PIVOT_COLUMNS
) -> DataFrame:
    """Pivot each model's overhead shares by pool. Pools not listed in ``pools`` are summed into ``other_pools``."""
    columns = statement.pool_columns(pools, "other_pools")
    shares_df = statement.with_overhead(
        compute_archive_sums(DataFolder(spark, data_dir), OVERHEAD_SUMS), columns
    )
    return shares_df.filter("n_orders > 0").select(*STATEMENT_KEY, *columns)
