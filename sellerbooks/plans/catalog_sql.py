"""DuckDB SQL reference queries for ``catalog``."""

from sellerbooks.plans.attribution_sql import CLEAN_MODEL
from sellerbooks.plans.incremental_sql import CATALOG_MERGE
from sellerbooks.plans.ledger_sql import LEDGER_TABLES, total, with_models

PRODUCT_LOOKUPS = " UNION ALL ".join(
    f"""
    SELECT '{key_col}' AS key_kind, {key_col} AS key_value, min(product_id) AS product_id,
           arg_min_null(model_no, product_id) AS model_no, count(*) AS n_rows, count(DISTINCT model_no) AS n_models
    FROM product_codes WHERE {key_col} IS NOT NULL GROUP BY product_codes.{key_col}"""
    for key_col in ("sku", "asin", "model_no")
)

MODEL_VARIANTS = f"""
SELECT *, plain_model IN (SELECT model_no FROM product_codes WHERE model_no IS NOT NULL) AS plain_exists
FROM (SELECT model_no, count(*) AS n_rows, min(product_id) AS product_id, {CLEAN_MODEL} AS plain_model
      FROM product_codes GROUP BY model_no)
WHERE plain_model != model_no
"""

CATALOG_RESTATEMENT = f"""
WITH {LEDGER_TABLES},
edited AS ({CATALOG_MERGE}),
sales AS (SELECT * EXCLUDE (matched_by) RENAME (model_no AS old_model) FROM ledger WHERE route = 'order')
SELECT period, country, account, old_model, model_no AS new_model, count(*) AS n_rows,
       {total("quantity")} AS quantity, {total("net_sales")} AS net_sales
FROM ({with_models("sales", "edited")}) WHERE old_model != model_no GROUP BY ALL
"""

UNCATALOGUED_SKUS = f"""
WITH {LEDGER_TABLES}
SELECT country, sku, reason, count(*) AS n_rows, count(DISTINCT account) AS n_accounts,
       {total("net_sales", "route = 'order'")} AS net_sales, min(period) AS first_period, max(period) AS last_period
FROM (SELECT *, if(sku IN (SELECT unnest([sku, asin]) FROM product_codes), 'no_model', 'unknown') AS reason
      FROM ledger WHERE matched_by = 'raw')
GROUP BY ALL
"""

PRODUCT_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM (
        SELECT a.product_id AS here, b.product_id AS there FROM product_codes a JOIN product_codes b USING (sku)
        UNION ALL SELECT a.product_id, b.product_id FROM product_codes a JOIN product_codes b USING (asin))
), reach(product_id, here) AS (
    SELECT product_id, product_id FROM product_codes
    UNION SELECT product_id, there FROM reach JOIN links USING (here)
)
SELECT product_id, group_id, count(*) OVER same AS n_rows, count(DISTINCT model_no) OVER same AS n_models
FROM (SELECT product_id, min(here) AS group_id FROM reach GROUP BY product_id) JOIN product_codes USING (product_id)
WINDOW same AS (PARTITION BY group_id)
"""

SIMILAR_SKU_SUGGESTIONS = """
WITH skus AS (
    SELECT DISTINCT false AS known, sku FROM settlement_rows
    ANTI JOIN (SELECT unnest([sku, asin]) AS sku FROM product_codes) USING (sku)
    UNION SELECT true, sku FROM product_codes
), pieces AS (
    SELECT known, sku, len(runs) AS size, unnest(runs) AS piece
    FROM (SELECT *, list_distinct([folded[i:i + 2] FOR i IN range(1, length(folded) - 1)]) AS runs
          FROM (SELECT *, upper(trim(sku, ' ')) AS folded FROM skus))
)
SELECT u.sku AS unknown_sku, c.sku AS catalog_sku, count(*) / (u.size + c.size - count(*)) AS similarity
FROM pieces u JOIN pieces c USING (piece) WHERE c.known AND NOT u.known
GROUP BY u.sku, c.sku, u.size, c.size HAVING similarity >= 0.5
"""
