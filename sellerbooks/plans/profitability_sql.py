"""DuckDB SQL equivalents of the ``profitability`` queries."""

from sellerbooks.plans.attribution_sql import ATTRIBUTION_TABLES, CLEAN_MODEL
from sellerbooks.plans.ledger_sql import (
    FIRST_BY_SKU,
    LEDGER_TABLES,
    POSTED_TABLE,
    safe_divide,
    total,
)
from sellerbooks.plans.statements_sql import STATEMENT_TABLES

MODEL_MARGIN_AFTER_ADS = f"""
WITH {STATEMENT_TABLES}, {ATTRIBUTION_TABLES},
earned AS (
    SELECT period, country, account, {CLEAN_MODEL} AS model_no, sum(net_sales) AS sales,
           sum(total + refund + adjustment + freight) AS income
    FROM statement GROUP BY ALL
), spent AS (SELECT period, country, account, {CLEAN_MODEL} AS model_no, sum(spend) AS spend FROM resolved GROUP BY ALL)
SELECT period, country, account, model_no, coalesce(sales, 0) AS net_sales, coalesce(income, 0) AS proceeds,
       coalesce(spend, 0) AS ad_spend, proceeds - ad_spend AS margin, {safe_divide("ad_spend", "net_sales")} AS ad_share
FROM earned FULL JOIN spent USING (period, country, account, model_no)
"""

ORGANIC_SALES_SHARE = f"""
WITH {LEDGER_TABLES}, {FIRST_BY_SKU},
sold AS (
    SELECT period, country, account, model_no, {total("quantity")} AS units_sold
    FROM ledger WHERE route = 'order' AND transaction_type = 'Order' GROUP BY ALL
), claimed AS (
    SELECT period, country, account, model_no, sum(sku_units) AS units
    FROM ad_rows JOIN first_by_sku ON advertised_sku = sku WHERE family = 'A' GROUP BY ALL
)
SELECT sold.*, coalesce(units, 0)::BIGINT AS ad_units, greatest(units_sold - ad_units, 0) AS organic_units,
       if(units_sold > 0, organic_units::DOUBLE / units_sold, NULL) AS organic_share
FROM sold LEFT JOIN claimed USING (period, country, account, model_no)
"""

FEE_BURDEN_ROLLUP = f"""
WITH {STATEMENT_TABLES}
SELECT *, {safe_divide("-selling_fees - fba_fees", "net_sales")} AS fee_share,
       {safe_divide("-refund", "net_sales")} AS refund_share
FROM (SELECT ['account_period', 'account', 'country_period', 'country'][1 + grouping(account, period)] AS level,
             country, account, period, count(DISTINCT model_no) AS n_models, sum(net_sales) AS net_sales,
             sum(selling_fees) AS selling_fees, sum(fba_fees) AS fba_fees, sum(refund) AS refund
      FROM statement GROUP BY country, CUBE (account, period))
"""

MODEL_PERIOD_TREND = f"""
WITH {LEDGER_TABLES},
sold AS (SELECT country, model_no, period, sum(net_sales) AS sales FROM ledger WHERE route = 'order' GROUP BY ALL),
filled AS (
    SELECT country, model_no, period, coalesce(sales, 0) AS net_sales
    FROM (SELECT country, model_no, min(period) AS since FROM sold GROUP BY ALL)
    JOIN (SELECT DISTINCT period FROM settlement_rows) ON period >= since
    LEFT JOIN sold USING (country, model_no, period)
)
SELECT *, lag(net_sales) OVER timeline AS previous_sales, sum(net_sales) OVER timeline AS cumulative_sales,
       {safe_divide("net_sales - previous_sales", "abs(previous_sales)")} AS growth
FROM filled WINDOW timeline AS (PARTITION BY country, model_no ORDER BY period)
"""

MODEL_ABC_RANKING = f"""
WITH {LEDGER_TABLES},
ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(net_sales) OVER best_first AS so_far,
           sum(net_sales) OVER (PARTITION BY country) AS whole
    FROM (SELECT country, model_no, sum(net_sales) AS net_sales FROM ledger WHERE route = 'order' GROUP BY ALL)
    WHERE net_sales > 0 WINDOW best_first AS (PARTITION BY country ORDER BY net_sales DESC, model_no)
)
SELECT country, model_no, net_sales, place, {safe_divide("so_far", "whole")} AS cumulative_share,
       CASE WHEN so_far - net_sales < whole * 0.8 THEN 'A' WHEN so_far - net_sales < whole * 0.95 THEN 'B' ELSE 'C'
       END AS tier
FROM ranked
"""

TAX_BY_DESTINATION = f"""
WITH {LEDGER_TABLES}
SELECT *, tax_collected + tax_withheld AS tax_due
FROM (SELECT period, country, account, upper(trim(coalesce(order_state, ''), ' ')) AS state,
             {total("net_sales")} AS net_sales,
             {total("product_sales_tax")} + {total("shipping_credits_tax")} + {total("giftwrap_credits_tax")}
                 + {total("promotional_rebates_tax")} AS tax_collected,
             {total("marketplace_withheld_tax")} AS tax_withheld
      FROM ledger WHERE route IN ('order', 'refund') GROUP BY ALL)
"""

DAILY_SALES_AND_AD_SPEND = f"""
WITH {LEDGER_TABLES}, {POSTED_TABLE},
sold AS (
    SELECT l.country, l.account, posted_at::DATE AS day, count(DISTINCT order_id) AS orders, sum(net_sales) AS sales
    FROM ledger l JOIN posted USING (row_id) WHERE route = 'order' GROUP BY ALL
), spent AS (SELECT country, account, report_date AS day, sum(spend) AS spend FROM ad_rows GROUP BY ALL),
days AS (
    SELECT country, account, day, coalesce(orders, 0) AS n_orders, coalesce(sales, 0) AS net_sales,
           coalesce(spend, 0) AS ad_spend
    FROM sold FULL JOIN spent USING (country, account, day) WHERE day IS NOT NULL
)
SELECT *, {safe_divide("sum(ad_spend) OVER week", "sum(net_sales) OVER week")} AS ad_share_7d
FROM days WINDOW week AS (PARTITION BY country, account ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
"""
