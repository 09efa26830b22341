"""DuckDB SQL equivalents of the queries in ``statements``."""

from sellerbooks.operators.export import LABELS
from sellerbooks.plans.ledger_sql import (
    LEDGER_TABLES,
    build_ledger_ctes,
    safe_divide,
    total,
)
from sellerbooks.schema import SETTLEMENT_MEASURES

_TAXES = ("product_sales_tax", "marketplace_withheld_tax")
_REFUNDED = (
    "product_sales",
    "shipping_credits",
    "points_fees",
    "gift_wrap_credits",
    "promotional_rebates",
)
_NAMED_POOLS = (
    "service_fee",
    "storage_fee",
    "ad_fee",
    "deal_fee",
    "coupon_fee",
    "transfer",
)


def build_statement_ctes(legacy: bool = False) -> str:
    """Build the ``allocation`` and ``statement`` CTEs on top of an existing ``ledger`` table."""
    sum_exprs = []
    for name in (*SETTLEMENT_MEASURES, "order_total", "net_sales"):
        expr = total(
            name,
            "route IN ('order', 'refund')" if name in _TAXES else "route = 'order'",
        )
        sum_exprs.append(
            f"if(bool_or(route = 'order'), {expr}, 0) AS {name}"
            if legacy
            else f"{expr} AS {name}"
        )
    legacy_freight_filter = """QUALIFY NOT (pool = 'FBA运费' AND transaction_type != '调整'
                                AND bool_or(transaction_type = '调整') OVER (PARTITION BY period, country, account))"""
    return f"""
pools AS (
    SELECT period, country, account, pool, {total("total")} AS pool_total
    FROM (FROM ledger WHERE route = 'pool' {legacy_freight_filter if legacy else ""}) GROUP BY ALL
), sellers AS (
    SELECT period, country, account, model_no, {total("net_sales")} AS net_sales
    FROM ledger WHERE route = 'order' GROUP BY ALL
), allocation AS (
    SELECT period, country, account, model_no, pool, net_sales, pool_total,
           {safe_divide("net_sales::DOUBLE * pool_total", "sum(net_sales) OVER same_pool")} AS share
    FROM sellers JOIN pools USING (period, country, account)
    WINDOW same_pool AS (PARTITION BY period, country, account, pool)
), own AS (
    SELECT period, country, account, model_no, {", ".join(sum_exprs)},
           {" + ".join(total(name, "route = 'refund'") for name in _REFUNDED)} AS refund,
           {" + ".join(total(name, "route = 'adjustment'") for name in ("total", "other"))} AS adjustment,
           bool_or(route = 'refund') AS has_refunds
    FROM ledger WHERE route IN ('order', 'refund', 'adjustment') GROUP BY ALL
), shares AS (
    SELECT period, country, account, model_no, sum(share) FILTER (pool = '退款') AS refund_share,
           sum(share) FILTER (pool = 'FBA运费') AS freight, sum(share) FILTER (pool NOT IN ('退款', 'FBA运费')) AS rest
    FROM allocation GROUP BY ALL
), statement AS (
    SELECT own.* EXCLUDE (has_refunds)
                 REPLACE (refund::DOUBLE + if({legacy} AND has_refunds, 0, coalesce(refund_share, 0)) AS refund),
           coalesce(freight, 0) AS freight, coalesce(rest, 0) AS other_overhead
    FROM own LEFT JOIN shares USING (period, country, account, model_no)
)"""


STATEMENT_TABLES = f"{LEDGER_TABLES}, {build_statement_ctes()}"

_PIVOT_TABLE = f"""
side_by_side AS (
    SELECT period, country, account, model_no,
           coalesce(sum(share) FILTER (pool = 'FBA运费'), 0) AS freight,
           coalesce(sum(share) FILTER (pool = '退款'), 0) AS refund_pool,
           {", ".join(f"coalesce(sum(share) FILTER (pool = '{name}'), 0) AS {name}" for name in _NAMED_POOLS)},
           coalesce(sum(share) FILTER (pool NOT IN {("FBA运费", "退款", *_NAMED_POOLS)}), 0) AS other_pools
    FROM sellers LEFT JOIN allocation USING (period, country, account, model_no) GROUP BY ALL
)"""

SETTLEMENT_STATEMENT = f"WITH {STATEMENT_TABLES} SELECT * FROM statement"

SETTLEMENT_STATEMENT_LEGACY = f"""
WITH {build_ledger_ctes(legacy=True)}, {build_statement_ctes(legacy=True)} SELECT * FROM statement
"""

_ACCOUNT_FIGURES = """
UNPIVOT (SELECT period, country, account, sum(COLUMNS(* EXCLUDE (period, country, account, model_no)))::DECIMAL(38,4)
         FROM ({}) GROUP BY period, country, account)
ON COLUMNS(* EXCLUDE (period, country, account)) INTO NAME figure VALUE value
"""

LEGACY_STATEMENT_GAP = f"""
SELECT period, country, account, figure, coalesce(before.value, 0) AS booked, coalesce(now.value, 0) AS correct,
       correct - booked AS correction
FROM ({_ACCOUNT_FIGURES.format(SETTLEMENT_STATEMENT_LEGACY)}) before
FULL JOIN ({_ACCOUNT_FIGURES.format(SETTLEMENT_STATEMENT)}) now USING (period, country, account, figure)
WHERE correction != 0
"""

STATEMENT_EXPORT = f"""
WITH {STATEMENT_TABLES}, {_PIVOT_TABLE}
SELECT s.* EXCLUDE (other_overhead) RENAME ({", ".join(f'{name} AS "{label}"' for name, label in LABELS.items())}),
       {", ".join(_NAMED_POOLS)}, other_pools AS other_overhead
FROM statement s
JOIN (SELECT period, country, account, model_no,
             {", ".join(f"coalesce({name}, 0) AS {name}" for name in (*_NAMED_POOLS, "other_pools"))}
      FROM own LEFT JOIN side_by_side USING (period, country, account, model_no))
USING (period, country, account, model_no)
"""

OVERHEAD_POOLS = f"""
WITH {LEDGER_TABLES},
accounts AS (SELECT period, country, account, sum(net_sales) AS sales FROM ledger WHERE route = 'order' GROUP BY ALL)
SELECT period, country, account, transaction_type, pool, count(*) AS n_rows, {total("total")} AS total,
       coalesce(sales, 0) != 0 AS allocatable
FROM ledger LEFT JOIN accounts USING (period, country, account) WHERE route = 'pool' GROUP BY ALL
"""

OVERHEAD_ALLOCATION = f"WITH {STATEMENT_TABLES} SELECT * FROM allocation"

OVERHEAD_PIVOT = f"WITH {STATEMENT_TABLES}, {_PIVOT_TABLE} SELECT * FROM side_by_side"
