"""DuckDB SQL equivalents of the ``reports`` queries.

DuckDB cannot read the report files, so these queries use the parsed rows in ``loaded_ads`` and ``loaded_settlements``.
"""

from sellerbooks.plans.attribution_sql import (
    CLEAN_MODEL,
    RATIOS,
    SHARE_SUMS,
    build_attribution_ctes,
)
from sellerbooks.plans.ledger_sql import FIRST_BY_SKU, build_booking_ctes, total
from sellerbooks.plans.statements_sql import build_statement_ctes
from sellerbooks.schema import AD_METRICS, AD_MONEY_METRICS, PRODUCT_AD_METRICS

_NAMED_ADS = "SELECT *, sku AS name FROM loaded_ads"


def _build_listing_report_sql(family: str, metrics: tuple[str, ...]) -> str:
    sum_exprs = [
        f"{total(name)}{'' if name in AD_MONEY_METRICS else '::BIGINT'} AS {name}"
        for name in metrics
    ]
    return f"""
        WITH {FIRST_BY_SKU}
        SELECT *, {RATIOS}
        FROM (SELECT period, country AS country_region, account, model_no, asin, {", ".join(sum_exprs)}
              FROM loaded_ads JOIN first_by_sku USING (sku)
              WHERE family = '{family}' AND spend IS DISTINCT FROM 0 AND model_no IS NOT NULL AND asin IS NOT NULL
              GROUP BY ALL)"""


def _build_campaign_report_sql(sums_sql: str) -> str:
    return f"""
        WITH {build_attribution_ctes(f"{_NAMED_ADS} WHERE family IN ('V', 'H') AND spend IS DISTINCT FROM 0")}
        SELECT *, {RATIOS}
        FROM (SELECT period, family, country AS country_region, account, model_no, {sums_sql} FROM resolved GROUP BY ALL)"""


def _build_summary_sql(legacy: bool) -> str:
    return f"""
        WITH lines AS (SELECT *, row_number() OVER () AS row_id FROM loaded_settlements),
             {build_booking_ctes(legacy)}, {build_statement_ctes(legacy)}
        SELECT * FROM statement"""


AD_SPEND_REPORT = f"""
WITH {build_attribution_ctes(_NAMED_ADS)}
SELECT period, account, country AS country_region, {CLEAN_MODEL} AS model_no, coalesce(sum(spend), 0) AS spend
FROM resolved GROUP BY ALL
"""
PRODUCT_AD_REPORT = _build_listing_report_sql("A", PRODUCT_AD_METRICS)
DISPLAY_AD_REPORT = _build_listing_report_sql("D", AD_METRICS)
CAMPAIGN_AD_REPORT = _build_campaign_report_sql(SHARE_SUMS)
CAMPAIGN_AD_REPORT_LEGACY = _build_campaign_report_sql(
    ", ".join(
        f"coalesce(sum({name} * n_tokens / pow(n_tokens, n_tokens)), 0) AS {name}"
        for name in AD_METRICS
    )
)
SETTLEMENT_SUMMARY = _build_summary_sql(legacy=False)
SETTLEMENT_SUMMARY_LEGACY = _build_summary_sql(legacy=True)
