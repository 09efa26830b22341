"""DuckDB reference queries for ``attribution``. Fuzzy patterns are matched against every SKU by brute force."""

from sellerbooks.plans.ledger_sql import FIRST_BY_SKU, safe_divide
from sellerbooks.schema import AD_METRICS

CLEAN_MODEL = "replace(replace(model_no, chr(9), ''), '-New', '')"
RATIOS = f"""{safe_divide("units", "clicks")} AS cr, {safe_divide("clicks", "impressions")} AS ctr,
             {safe_divide("spend", "clicks")} AS cpc"""
SHARE_SUMS = ", ".join(f"coalesce(sum({name}), 0) AS {name}" for name in AD_METRICS)


def build_attribution_ctes(ads_query: str) -> str:
    """Build the ``tokens``, ``fuzzy`` and ``resolved`` CTEs from a query returning ad rows with a ``name`` column."""
    return rf"""{FIRST_BY_SKU},
lists AS (
    SELECT *,
           replace(replace(replace(replace(name, ' new(1)', ''), '-EAN', ''), 'AMS_Ads_', ''), '-ASIN', '') AS unmarked,
           regexp_replace(unmarked, '[Brand \-]{{6}}|Video[ \-]|-201217', '', 'g') AS without_noise,
           regexp_replace(without_noise, '(?s)([;,；=，]|[+_ ]?[\-VIDEvideSB]{{3,4}}|[ ][A-Z\-]).*', '') AS head,
           regexp_extract(head, '[A-Z\-]{{2,10}}') AS series,
           if(contains(head, ' ') AND NOT contains(head, ' new') AND series != '',
              coalesce(nullif([series || n FOR n IN regexp_extract_all(head, '[0-9]{{3}}')], []), ['']),
              coalesce(string_split(head, '+'), [NULL])) AS list
    FROM ({ads_query})
), tokens AS (
    SELECT * REPLACE ({", ".join(f"{name}::DOUBLE / len(list) AS {name}" for name in AD_METRICS)}),
           spend::DOUBLE / pow(len(list), len(list)) AS legacy_spend,
           generate_subscripts(list, 1)::INT AS token_no, len(list)::INT AS n_tokens, unnest(list) AS token
    FROM lists
), exact AS (
    SELECT token, s.model_no AS by_sku, m.model_no AS by_model
    FROM (SELECT DISTINCT token FROM tokens WHERE token IS NOT NULL)
    LEFT JOIN first_by_sku s ON token = s.sku
    LEFT JOIN (SELECT DISTINCT model_no FROM first_by_sku) m ON token = m.model_no
), patterns AS (
    SELECT token, nullif(regexp_extract(token, '[0-9]+'), '') AS digits,
           CASE WHEN token = '' THEN NULL
                WHEN token[1] IN ('A', 'B', 'U', 'F') OR token[:2] = 'SW' THEN token[1] || '%' || digits || '%'
                WHEN token[1] = 'S' THEN '%S' || digits || '%'
                ELSE '%' || string_split(token, '-')[-1] || '%' END AS pattern
    FROM exact WHERE by_sku IS NULL AND by_model IS NULL
), fuzzy AS (
    SELECT token, pattern, product_id, coalesce(model_no, '') AS model_no
    FROM patterns
    LEFT JOIN (SELECT pattern, min(product_id) AS product_id
               FROM (SELECT DISTINCT pattern, lower(pattern) AS folded FROM patterns)
               JOIN (SELECT product_id, lower(sku) AS sku FROM product_codes) ON sku LIKE folded
               GROUP BY ALL) USING (pattern)
    LEFT JOIN product_codes USING (product_id)
), resolved AS (
    SELECT tokens.*, coalesce(by_sku, by_model, fuzzy.model_no, '') AS model_no,
           CASE WHEN by_sku IS NOT NULL THEN 'sku' WHEN by_model IS NOT NULL THEN 'model'
                WHEN fuzzy.model_no != '' THEN 'fuzzy' ELSE 'none' END AS matched_by
    FROM tokens LEFT JOIN exact USING (token) LEFT JOIN fuzzy USING (token)
)"""


ATTRIBUTION_TABLES = build_attribution_ctes(
    "SELECT *, if(family IN ('A', 'D'), advertised_sku, campaign_name) AS name FROM ad_rows"
)

CAMPAIGN_SKU_SPLIT = f"""
WITH {ATTRIBUTION_TABLES} SELECT row_id, token_no, n_tokens, token, {", ".join(AD_METRICS)} FROM tokens
"""

CAMPAIGN_NAME_TRACE = f"""
WITH {ATTRIBUTION_TABLES}
SELECT name, count(*) AS n_rows, coalesce(sum(spend), 0) AS spend, without_noise, head AS product_list,
       array_to_string(list, '+') AS spelled_out, len(list)::INT AS n_tokens
FROM lists WHERE name IS NOT NULL GROUP BY name, without_noise, head, list
"""

FUZZY_MODEL_LOOKUP = f"WITH {ATTRIBUTION_TABLES} SELECT * FROM fuzzy"

AD_MODEL_RESOLUTION = f"""
WITH {ATTRIBUTION_TABLES} SELECT row_id, token_no, token, model_no, matched_by, spend FROM resolved
"""

AD_MODEL_COMPLETENESS = f"""
WITH {ATTRIBUTION_TABLES}
SELECT period, country, account, count(DISTINCT row_id) AS n_rows, count(*) AS n_tokens,
       count(*) FILTER (model_no != '' AND matched_by = 'sku') AS n_by_sku,
       count(*) FILTER (model_no != '' AND matched_by = 'model') AS n_by_model,
       count(*) FILTER (model_no != '' AND matched_by = 'fuzzy') AS n_by_fuzzy,
       count(*) FILTER (model_no = '') AS n_unresolved,
       coalesce(sum(spend) FILTER (model_no = ''), 0) AS unresolved_spend, bool_and(model_no != '') AS complete
FROM resolved GROUP BY ALL
"""

AD_SPEND_HISTORY = f"""
WITH {ATTRIBUTION_TABLES}
SELECT period, account, country, {CLEAN_MODEL} AS model_no, coalesce(sum(spend), 0) AS spend,
       coalesce(sum(legacy_spend), 0) AS legacy_spend
FROM resolved GROUP BY ALL
"""

AD_PERFORMANCE_ROLLUP = f"""
WITH {ATTRIBUTION_TABLES}
SELECT *, {RATIOS}
FROM (SELECT ['family', 'model', 'account', 'country'][1 + bit_count(grouping(account, model_no, family))] AS level,
             country, account, model_no, family, {SHARE_SUMS}
      FROM resolved WHERE spend IS DISTINCT FROM 0 GROUP BY country, ROLLUP (account, model_no, family))
"""

SHARED_CAMPAIGN_GROUPS = f"""
WITH RECURSIVE {ATTRIBUTION_TABLES},
mentions AS (FROM resolved WHERE model_no != ''),
models AS (SELECT country, account, model_no, sum(spend) AS spend FROM mentions GROUP BY ALL),
links AS (
    SELECT DISTINCT a.country, a.account, a.model_no AS here, b.model_no AS there
    FROM mentions a JOIN mentions b USING (row_id)
), reach(country, account, model_no, here) AS (
    SELECT country, account, model_no, model_no FROM models
    UNION SELECT country, account, model_no, there FROM reach JOIN links USING (country, account, here)
)
SELECT country, account, model_no, group_model, count(*) OVER same AS n_models,
       coalesce(sum(spend) OVER same, 0) AS group_spend
FROM (SELECT country, account, model_no, min(here) AS group_model FROM reach GROUP BY country, account, model_no)
JOIN models USING (country, account, model_no)
WINDOW same AS (PARTITION BY country, account, group_model)
"""
