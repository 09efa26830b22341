"""DuckDB reference queries for ``ad_insights``."""

from sellerbooks.plans.attribution_sql import RATIOS
from sellerbooks.plans.ledger_sql import FIRST_BY_SKU, total

PRODUCT_AD_EXCLUSIONS = f"""
WITH {FIRST_BY_SKU}
SELECT period, family, country, account,
       CASE WHEN spend = 0 THEN 'zero_spend' WHEN model_no IS NULL THEN 'no_model' WHEN asin IS NULL THEN 'no_asin'
            ELSE 'reported' END AS outcome,
       count(*) AS n_rows, {total("spend")} AS spend, {total("sales")} AS sales
FROM ad_rows LEFT JOIN first_by_sku ON advertised_sku = sku WHERE family IN ('A', 'D') GROUP BY ALL
"""

PRODUCT_AD_TREND = f"""
WITH paid AS (
    FROM ad_rows WHERE family = 'A' AND asin IS NOT NULL AND report_date IS NOT NULL AND spend IS DISTINCT FROM 0
)
SELECT *, {RATIOS}
FROM (SELECT country, account, asin, day AS report_date, {total("spend", "paid.report_date = day")} AS day_spend,
             {total("spend")} AS spend, {total("sales")} AS sales, coalesce(sum(units), 0)::BIGINT AS units,
             coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(impressions), 0)::BIGINT AS impressions
      FROM (SELECT DISTINCT country, account, asin, report_date AS day FROM paid)
      JOIN paid USING (country, account, asin) WHERE day - paid.report_date BETWEEN 0 AND 6 GROUP BY ALL)
"""

WASTED_AD_SPEND = f"""
SELECT country, account,
       row_number() OVER (PARTITION BY country, account
                          ORDER BY spend - sales DESC, family, campaign_name)::INT AS place,
       family, campaign_name, spend, sales, spend - sales AS loss, clicks
FROM (SELECT country, account, family, campaign_name, {total("spend")} AS spend, {total("sales")} AS sales,
             coalesce(sum(clicks), 0)::BIGINT AS clicks
      FROM ad_rows WHERE campaign_name IS NOT NULL GROUP BY ALL)
WHERE spend > sales QUALIFY place <= 10
"""

AD_SPEND_RESPONSE = """
SELECT country, asin, count(*) AS n_days, regr_slope(ln(sales), ln(spend)) AS elasticity,
       regr_intercept(ln(sales), ln(spend)) AS intercept, corr(ln(sales), ln(spend)) ** 2 AS r_squared
FROM (SELECT country, asin, report_date, sum(spend) AS spend, sum(sales) AS sales
      FROM ad_rows WHERE family IN ('A', 'D') AND asin IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL)
WHERE spend > 0 AND sales > 0
GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT spend) > 1 AND count(DISTINCT sales) > 1
"""
