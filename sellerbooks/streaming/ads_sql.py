"""Batch DuckDB SQL queries that reproduce the final output of the ad streams."""

from sellerbooks.plans.attribution_sql import ATTRIBUTION_TABLES, CLEAN_MODEL, RATIOS
from sellerbooks.plans.ledger_sql import total

STREAM_AD_SPEND = f"""
WITH {ATTRIBUTION_TABLES}
SELECT period, account, country, {CLEAN_MODEL} AS model_no, coalesce(sum(spend), 0) AS spend,
       max(loaded_at) AS last_loaded_at
FROM resolved GROUP BY ALL
"""

STREAM_DAILY_AD_PERFORMANCE = f"""
SELECT *, {RATIOS}
FROM (SELECT report_date, country, account, family, {total("sales")} AS sales, coalesce(sum(units), 0)::BIGINT AS units,
             coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(impressions), 0)::BIGINT AS impressions,
             {total("spend")} AS spend, coalesce(sum(orders), 0)::BIGINT AS orders
      FROM ad_rows WHERE report_date IS NOT NULL AND spend IS DISTINCT FROM 0 GROUP BY ALL)
"""
