"""DuckDB reference queries for ``audits``."""

from sellerbooks.plans.ledger_sql import KEPT_TABLE, LEDGER_TABLES, amount, total
from sellerbooks.schema import SETTLEMENT_MEASURES, TOTAL_COMPONENTS

AMOUNT_QUARANTINE = f"""
SELECT row_id, measure, raw_value, period, file_name, country, account
FROM settlement_rows UNPIVOT (raw_value FOR measure IN ({", ".join(SETTLEMENT_MEASURES)}))
WHERE {amount("raw_value")} IS NULL
"""

ROW_TOTAL_CHECK = f"""
WITH {LEDGER_TABLES}
SELECT row_id, period, country, account, total, coalesce(list_sum(parts), 0)::DECIMAL(38,4) AS components,
       total - components AS difference, (len(parts) - list_count(parts))::INT AS n_missing
FROM (SELECT *, [{", ".join(TOTAL_COMPONENTS)}] AS parts FROM lines)
WHERE total IS NULL OR total != components
"""

RULE_USAGE_AUDIT = f"""
WITH {LEDGER_TABLES},
usage AS (SELECT rule_id, count(*) AS n_rows, sum(total) AS total FROM classes GROUP BY ALL),
twins AS (
    SELECT r.rule_id, count(*) - 1 AS n_twins,
           bool_or(r.transaction_type IS DISTINCT FROM t.transaction_type) AS conflicting
    FROM type_rules r JOIN type_rules t
      ON r.country IS NOT DISTINCT FROM t.country AND r.type IS NOT DISTINCT FROM t.type
         AND r.description IS NOT DISTINCT FROM t.description
    GROUP BY ALL
)
SELECT type_rules.*, coalesce(n_rows, 0) AS n_rows, coalesce(total, 0)::DECIMAL(38,4) AS total, n_twins, conflicting
FROM type_rules LEFT JOIN usage USING (rule_id) JOIN twins USING (rule_id)
"""

STATEMENT_RECONCILIATION = f"""
WITH {LEDGER_TABLES},
received AS (
    SELECT period, country, account, {total("total")} AS received,
           {total("total::DECIMAL(38,4) * (k - 1)")} AS multiplied, {total("total", "k IS NULL")} AS unclassified
    FROM lines LEFT JOIN (SELECT row_id, count(*) AS k FROM classes GROUP BY ALL) USING (row_id) GROUP BY ALL
), routed AS (
    SELECT *, coalesce(sum(net_sales) FILTER (route = 'order') OVER (PARTITION BY period, country, account), 0) AS sales
    FROM ledger
)
SELECT period, country, account, received, multiplied, unclassified,
       {total("total", "route = 'order'")} AS ordered, {total("total", "route = 'refund'")} AS refunded,
       {total("total", "route = 'adjustment'")} AS adjusted,
       {total("total", "route = 'pool' AND sales != 0")} AS allocated,
       {total("total", "route = 'pool' AND sales = 0")} AS unallocated, {total("total", "route = 'unused'")} AS unused
FROM received LEFT JOIN routed USING (period, country, account) GROUP BY ALL
"""

PAYOUT_RECONCILIATION = f"""
WITH {LEDGER_TABLES}, {KEPT_TABLE}
SELECT country, account, settlement_id, count(*) AS n_rows, count(*) FILTER (payout) AS n_payouts,
       {total("total", "NOT payout")} AS activity, -{total("total", "payout")} AS paid_out,
       activity - paid_out AS balance,
       CASE WHEN n_payouts = 0 THEN 'open' WHEN balance = 0 THEN 'settled' ELSE 'mismatch' END AS status
FROM (SELECT *, row_id IN (SELECT row_id FROM classes WHERE transaction_type = 'transfer') AS payout
      FROM lines SEMI JOIN kept USING (row_id) WHERE settlement_id IS NOT NULL)
GROUP BY country, account, settlement_id
"""

AD_CHARGE_RECONCILIATION = f"""
WITH {LEDGER_TABLES},
ads AS (SELECT period, country, account, sum(spend) AS spend FROM ad_rows GROUP BY ALL),
fees AS (
    SELECT period, country, account, sum(total) AS fees FROM classes WHERE transaction_type = 'ad-fee' GROUP BY ALL
)
SELECT *, sum(gap) OVER (PARTITION BY country, account ORDER BY period) AS running_gap
FROM (SELECT period, country, account, coalesce(spend, 0) AS reported, -coalesce(fees, 0) AS charged,
             charged - reported AS gap
      FROM ads FULL JOIN fees USING (period, country, account))
"""

FULFILLMENT_FEE_OUTLIERS = f"""
WITH {LEDGER_TABLES},
fees AS (
    SELECT *, (quantity::DECIMAL(38,4) * 10000)::HUGEINT AS scaled_quantity,
           ((((-fba_fees)::DECIMAL(38,4) * 200000000)::HUGEINT + scaled_quantity) // (2 * scaled_quantity)
            * 0.0001)::DECIMAL(38,4) AS unit_fee
    FROM ledger WHERE route = 'order' AND quantity > 0 AND fba_fees < 0
), usual AS (
    SELECT country, sku, list(unit_fee ORDER BY unit_fee)[(count(*) + 1) // 2] AS usual_fee
    FROM fees GROUP BY ALL HAVING count(*) >= 5
)
SELECT row_id, rule_id, country, account, sku, unit_fee, usual_fee,
       (unit_fee - usual_fee)::DOUBLE * quantity AS overcharge
FROM fees JOIN usual USING (country, sku) WHERE unit_fee * 4 > usual_fee * 5
"""
