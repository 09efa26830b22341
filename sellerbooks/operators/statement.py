"""Build the statement of revenue, fees, refunds, adjustments and overhead per account, period and model.

There are two steps. ``compute_statement_sums`` scans the ledger once and produces additive aggregates,
which can be persisted and updated incrementally. Overhead is then allocated from those aggregates, because
each model's share depends on the account's total sales.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerbooks.functions.totals import (
    as_money,
    count_sum,
    money_sum,
    ratio,
    row_sum_sql,
)
from sellerbooks.operators.catalog import with_settlement_model
from sellerbooks.operators.joins import Lookup
from sellerbooks.operators.ledger import pool_name
from sellerbooks.schema import (
    ACCOUNT_PERIOD_KEY,
    ADJUSTMENT_CLASS,
    FREIGHT_POOL,
    REFUND_POOL,
    SETTLEMENT_MEASURES,
)

STATEMENT_KEY = (*ACCOUNT_PERIOD_KEY, "model_no")
SUMS_KEY = (*STATEMENT_KEY, "pool_class")
ORDER_COLUMNS = (*SETTLEMENT_MEASURES, "order_total", "net_sales")

# Amounts refunded to the customer, and taxes whose refunds are netted against the order columns.
REFUNDED_AMOUNTS = (
    "product_sales",
    "shipping_credits",
    "points_fees",
    "gift_wrap_credits",
    "promotional_rebates",
)
NETTED_TAXES = ("product_sales_tax", "marketplace_withheld_tax")

# Maps each aggregate to the routes it includes and the SQL expression to sum.
_SUM_TERMS = {
    **{
        name: ("'order', 'refund'" if name in NETTED_TAXES else "'order'", name)
        for name in ORDER_COLUMNS
    },
    "refund": ("'refund'", row_sum_sql(REFUNDED_AMOUNTS)),
    "adjustment": ("'adjustment'", row_sum_sql(["total", "other"])),
    "pool_total": ("'pool'", "total"),
    "n_orders": ("'order'", "1"),
    "n_refunds": ("'refund'", "1"),
    "n_unused": ("'unused'", "1"),
}
ALL_SUMS = tuple(name for name in _SUM_TERMS if name != "n_unused")
OVERHEAD_SUMS = ("net_sales", "pool_total", "n_orders")
# Aggregates required by ``build_statement``. Other order columns are included in its output if present.
CORE_SUMS = (*OVERHEAD_SUMS, "refund", "adjustment", "n_refunds")


def compute_statement_sums(
    ledger: DataFrame,
    products: DataFrame,
    sums: Sequence[str] = ALL_SUMS,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ledger lines by account and period, with one row per model and one per overhead class.

    Lines excluded from the statement produce a row of zeros with a null model and class.
    """
    terms = ledger.selectExpr(
        *ACCOUNT_PERIOD_KEY,
        *also_by,
        "if(route = 'unused', NULL, sku) AS sku",
        "if(route = 'pool', transaction_type, NULL) AS pool_class",
        *[
            f"if(route IN ({_SUM_TERMS[name][0]}), {_SUM_TERMS[name][1]}, NULL) AS {name}"
            for name in sums
        ],
    )
    return merge_sums(with_settlement_model(terms, products, summable=sums), also_by)


def merge_sums(sums: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Merge partial statement aggregates, such as those computed per file or per micro-batch."""
    totals = [
        (count_sum if name.startswith("n_") else money_sum)(name).alias(name)
        for name in sums.columns
        if name in _SUM_TERMS
    ]
    return sums.groupBy(*SUMS_KEY, *also_by).agg(*totals)


def pool_total(condition: Column) -> Column:
    """Build a ``with_overhead`` aggregate that sums the pools matching a condition on ``pool`` or ``pool_class``."""
    return F.sum(F.when(condition, F.col("pool_total")))


def _overhead_share(total_col: str) -> Column:
    return ratio(
        f"CAST(net_sales AS double) * CAST({total_col} AS double)", "account_sales"
    )


def with_overhead(sums: DataFrame, totals: Mapping[str, Column]) -> DataFrame:
    """Return the model rows of ``sums``, with each ``pool_total`` allocated in proportion to net sales.

    A share is 0 if the account has no such pool or no net sales. Account totals are aggregated and joined
    back because a window would put all models of the largest account into one task. ``sums`` is read more
    than once, so it should be persisted or checkpointed.
    """
    account_totals = (
        sums.withColumn("pool", pool_name(F.col("pool_class")))
        .groupBy(*ACCOUNT_PERIOD_KEY)
        .agg(
            F.sum("net_sales").alias("account_sales"),
            *[total.alias(name) for name, total in totals.items()],
        )
    )
    return (
        Lookup(account_totals, ACCOUNT_PERIOD_KEY)
        .join(sums.dropna(subset="model_no"))
        .withColumns(
            {
                name: F.coalesce(_overhead_share(f"`{name}`"), F.lit(0.0))
                for name in totals
            }
        )
        .drop("account_sales")
    )


def allocate_overhead(sums: DataFrame) -> DataFrame:
    """Return the allocated ``share`` per pool and model with orders. It is null if the account has no net sales."""
    account_totals = sums.groupBy(*ACCOUNT_PERIOD_KEY).agg(
        F.sum("net_sales").alias("account_sales")
    )
    pools = (
        sums.dropna(subset="pool_class")
        .groupBy(*ACCOUNT_PERIOD_KEY, pool_name(F.col("pool_class")).alias("pool"))
        .agg(money_sum("pool_total").alias("pool_total"))
        .join(account_totals, list(ACCOUNT_PERIOD_KEY))
    )
    model_sales = sums.filter("n_orders > 0").select(*STATEMENT_KEY, "net_sales")
    shares = Lookup(pools, ACCOUNT_PERIOD_KEY).join(model_sales, "inner")
    return shares.select(
        *STATEMENT_KEY,
        "pool",
        "net_sales",
        "pool_total",
        _overhead_share("pool_total").alias("share"),
    )


def pool_columns(pools: Mapping[str, str], remainder_col: str) -> dict[str, Column]:
    """Build ``with_overhead`` aggregates: one per listed pool, plus ``remainder_col`` for all other pools."""
    pool = F.col("pool")
    named_totals = {column: pool_total(pool == name) for column, name in pools.items()}
    return named_totals | {remainder_col: pool_total(~pool.isin(*pools.values()))}


def build_statement(
    sums: DataFrame, pools: Mapping[str, str] | None = None, legacy: bool = False
) -> DataFrame:
    """Build the statement from persisted or checkpointed ``compute_statement_sums`` output.

    ``total`` excludes allocated overhead. The refund pool is added to ``refund`` and the freight pool becomes
    ``freight``. ``pools`` maps extra output columns to pool names; the remaining pools are summed in ``other_overhead``.

    ``legacy`` reproduces three cases where the legacy rules dropped amounts: adjustment freight overwrites
    order freight, a model's own refunds overwrite its share of the refund pool, and refund tax is dropped
    for models without orders.
    """
    pools = pools or {}
    totals = pool_columns(
        {"freight": FREIGHT_POOL, "refund_share": REFUND_POOL, **pools},
        "other_overhead",
    )
    available_cols = [name for name in ORDER_COLUMNS if name in sums.columns]
    legacy_overrides = {}
    if legacy:
        totals["freight"] = F.coalesce(
            pool_total(F.col("pool_class") == ADJUSTMENT_CLASS), totals["freight"]
        )
        legacy_overrides = {
            name: as_money(f"if(n_orders > 0, {name}, 0)")
            for name in NETTED_TAXES
            if name in available_cols
        }
        legacy_overrides["refund_share"] = F.expr("if(n_refunds > 0, 0D, refund_share)")
    return (
        with_overhead(sums, totals)
        .withColumns(legacy_overrides)
        .withColumn("refund", F.col("refund").cast("double") + F.col("refund_share"))
        .select(
            *STATEMENT_KEY,
            *available_cols,
            "refund",
            "adjustment",
            "freight",
            *pools,
            "other_overhead",
        )
    )
