"""Batch DuckDB SQL queries that reproduce the final output of the settlement streams."""

from sellerbooks.plans.ledger_sql import LEDGER_TABLES, total
from sellerbooks.plans.statements_sql import STATEMENT_TABLES

STREAM_SETTLEMENT_STATEMENT = f"""
WITH {STATEMENT_TABLES}
SELECT period, country, account, model_no, quantity, order_total, net_sales, product_sales_tax,
       marketplace_withheld_tax, total, refund, adjustment, freight, other_overhead
FROM statement
"""

STREAM_TRANSACTION_DEDUPE = "SELECT DISTINCT * EXCLUDE (row_id, period, file_name, loaded_at) FROM settlement_rows"

STREAM_UNCLASSIFIED_ALERTS = f"""
WITH {LEDGER_TABLES}
SELECT country, type, count(*) AS n_rows, {total("total")} AS total, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, min(row_id) AS example_row_id
FROM lines ANTI JOIN classes USING (row_id) GROUP BY ALL
"""

STREAM_REFUND_WATCH = f"""
WITH {LEDGER_TABLES}
SELECT country, account, order_id, count(*) FILTER (transaction_type = 'Order') AS n_sales,
       count(*) FILTER (transaction_type = '退款') AS n_refunds,
       {total("product_sales", "transaction_type = 'Order'")} AS sold,
       -{total("product_sales", "transaction_type = '退款'")} AS refunded
FROM classes WHERE order_id IS NOT NULL AND sku IS NOT NULL GROUP BY ALL HAVING n_refunds > 0 AND refunded > sold
"""
