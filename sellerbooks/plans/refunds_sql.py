"""DuckDB SQL equivalents of the ``refunds`` queries."""

from sellerbooks.plans.ledger_sql import KEPT_TABLE, LEDGER_TABLES, total

PURCHASES_TABLE = """
purchases AS (
    FROM (SELECT country, account, order_id, model_no, min(period) AS order_period FROM ledger
          WHERE route = 'order' AND transaction_type = 'Order' AND order_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT country, account, order_id, model_no, min(period) AS refund_period FROM ledger
               WHERE route = 'refund' GROUP BY ALL)
    USING (country, account, order_id, model_no)
)"""

REFUND_ORDER_MATCH = f"""
WITH {LEDGER_TABLES}, {KEPT_TABLE},
once AS (FROM ledger SEMI JOIN kept USING (row_id) WHERE order_id IS NOT NULL),
refunds AS (
    SELECT country, account, order_id, model_no, min(period) AS refund_period, -{total("product_sales")} AS refunded
    FROM once WHERE route = 'refund' GROUP BY ALL
), sales AS (
    SELECT country, account, order_id, model_no, min(period) AS order_period, sum(product_sales) AS value
    FROM once WHERE route = 'order' AND transaction_type = 'Order' GROUP BY ALL
)
SELECT country, account, order_id, model_no, order_period, refund_period, coalesce(value, 0) AS sold, refunded,
       CASE WHEN order_period IS NULL THEN 'no_order' WHEN refunded > sold THEN 'over_refunded'
            WHEN refunded = sold THEN 'full' ELSE 'partial' END AS status
FROM refunds LEFT JOIN sales USING (country, account, order_id, model_no)
"""

REFUND_RATE_BY_COHORT = f"""
WITH {LEDGER_TABLES}, {PURCHASES_TABLE}
SELECT country, model_no, order_period, count(*) AS n_purchases, count(refund_period) AS n_refunded,
       count(*) FILTER (refund_period > order_period) AS n_refunded_later,
       count(refund_period) / count(*) AS refund_rate
FROM purchases GROUP BY ALL
"""
