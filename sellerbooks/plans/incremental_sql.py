"""DuckDB SQL reference queries that compute the final tables of ``incremental`` as a full refresh."""

from sellerbooks.plans.ledger_sql import build_ledger_ctes
from sellerbooks.plans.statements_sql import build_statement_ctes

_LATEST_DELIVERY = (
    "QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY period, file_name)"
)

CATALOG_MERGE = """
SELECT product_id, sku, asin, model_no, change_id
FROM (FROM product_changes
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1)
WHERE op != 'delete'
UNION ALL
SELECT product_id, sku, asin, model_no, NULL FROM product_codes ANTI JOIN product_changes USING (product_id)
"""

AD_REDELIVERY_UPSERT = f"""
SELECT * EXCLUDE (sku_sales, sku_units, other_sku_sales, other_sku_units) FROM ad_rows {_LATEST_DELIVERY}
"""

STATEMENT_REDELIVERY_UPSERT = f"""
WITH {build_ledger_ctes(f"(FROM settlement_rows {_LATEST_DELIVERY})")}, {build_statement_ctes()} SELECT * FROM statement
"""
