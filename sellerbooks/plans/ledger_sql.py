"""DuckDB SQL reference queries for ``ledger``, and the CTEs shared with other reference queries."""

from sellerbooks.schema import SETTLEMENT_COLUMNS, SETTLEMENT_MEASURES

# Lead and trail byte ranges of double-byte GBK and Shift_JIS characters.
_LEADS = range(0x81, 0xFF)
_TRAILS = range(0x40, 0xFF)


def total(value: str, where: str = "true") -> str:
    """Return SQL for an exact decimal sum that defaults to 0 when there are no values."""
    return f"coalesce(sum({value}) FILTER ({where}), 0)::DECIMAL(38,4)"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return SQL for a division that yields null if the divisor is 0."""
    return f"(({dividend})::DOUBLE / nullif(({divisor})::DOUBLE, 0) + 0)"


def _build_charset_table(codec: str) -> str:
    """Return all double-byte characters of a charset in byte order, with ``?`` for unmapped byte pairs.

    DuckDB has no codecs, so the queries use this as a lookup table.
    """
    decoded = (
        bytes([lead, trail]).decode(codec, "replace")
        for lead in _LEADS
        for trail in _TRAILS
    )
    return "".join(
        text if len(text) == 1 and text != "\ufffd" else "?" for text in decoded
    )


def amount(column: str, legacy: bool = False) -> str:
    """Return SQL that parses a locale-formatted amount as a decimal."""
    text = f"trim(translate({column}, chr(8722) || chr(8239) || chr(160), '-'), ' ')"
    if legacy:
        normalized = f"if({text} LIKE '%.%', replace({text}, ',', ''), replace({text}, ',', '.'))"
    else:
        normalized = f"""CASE
            WHEN regexp_matches({text}, '[.].*,[^.]*$') THEN translate({text}, ',.', '.')
            WHEN {text} LIKE '%.%' OR {text} LIKE '%,%,%' THEN replace({text}, ',', '')
            WHEN country IN ('US', 'UK', 'JP') AND regexp_matches({text}, ',[0-9]{{3}}$') THEN replace({text}, ',', '')
            ELSE replace({text}, ',', '.') END"""
    return f"try_cast(regexp_extract({normalized}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') AS DECIMAL(18,4))"


_REPAIRED = f"""
codes AS (
    SELECT printf('%02X%02X', {_LEADS.start} + i // {len(_TRAILS)}, {_TRAILS.start} + i % {len(_TRAILS)}) AS hex,
           nullif(gbk, '?') AS gbk, nullif(sjis, '?') AS sjis
    FROM (SELECT unnest(range({len(_LEADS) * len(_TRAILS)})) AS i,
                 unnest(string_split('{_build_charset_table("gbk")}', '')) AS gbk,
                 unnest(string_split('{_build_charset_table("shift_jis")}', '')) AS sjis)
    UNION ALL SELECT printf('%02X', b), chr(b::INT), chr(b::INT) FROM range(128) ascii(b)
    UNION ALL SELECT printf('%02X', b), NULL, chr(65216 + b::INT) FROM range(161, 224) katakana(b)
), garbled AS (
    SELECT DISTINCT text, string_split(text, '') AS units
    FROM (SELECT unnest([type, description]) AS text FROM settlement_rows WHERE country = 'JP')
), as_bytes AS (
    SELECT text, regexp_extract_all(string_agg(hex, '' ORDER BY place), '[89EF]...|..') AS units
    FROM (SELECT text, unnest(units) AS gbk, generate_subscripts(units, 1) AS place FROM garbled)
    LEFT JOIN codes USING (gbk) GROUP BY text HAVING count(hex) = count(*)
), repaired AS (
    SELECT text, string_agg(sjis, '' ORDER BY place) AS proper
    FROM (SELECT text, unnest(units) AS hex, generate_subscripts(units, 1) AS place FROM as_bytes)
    LEFT JOIN codes USING (hex) GROUP BY text HAVING count(sjis) = count(*)
)"""

FIRST_BY_SKU = """
first_by_sku AS (
    SELECT sku, model_no FROM product_codes WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY product_id) = 1
)"""


def with_models(rows: str, catalog: str = "product_codes") -> str:
    """Return SQL that joins ``rows`` to ``catalog`` to look up the model for each SKU."""
    lookup_template = f"(FROM {catalog} QUALIFY row_number() OVER (PARTITION BY {{}} ORDER BY product_id) = 1)"
    return f"""
        SELECT r.*, coalesce(s.model_no, a.model_no, r.sku) AS model_no,
               CASE WHEN s.model_no IS NOT NULL THEN 'sku' WHEN a.model_no IS NOT NULL THEN 'asin'
                    WHEN r.sku IS NOT NULL THEN 'raw' END AS matched_by
        FROM {rows} r LEFT JOIN {lookup_template.format("sku")} s ON r.sku = s.sku
                      LEFT JOIN {lookup_template.format("asin")} a ON r.sku = a.asin"""


def build_booking_ctes(legacy: bool = False) -> str:
    """Build the ``classes`` and ``ledger`` CTEs, which require a ``lines`` table of typed settlement lines."""
    rule_priority = (
        "true" if legacy else "coalesce(r.description = l.description, false) DESC"
    )
    return f"""
classes AS (
    SELECT l.*, r.rule_id, r.transaction_type, r.description = '1' AS by_default
    FROM lines l JOIN type_rules r ON l.country = r.country AND l.type IS NOT DISTINCT FROM r.type
    WHERE r.description = '1' {"" if legacy else "OR r.description = l.description"}
    QUALIFY rank() OVER (PARTITION BY l.row_id ORDER BY {rule_priority}) = 1
), ledger AS (
    SELECT *,
           CASE WHEN sku IS NULL AND transaction_type IS NOT NULL THEN 'pool'
                WHEN transaction_type IN ('Order', '其他-税费') THEN 'order'
                WHEN transaction_type = '退款' THEN 'refund'
                WHEN transaction_type = '调整' THEN 'adjustment' ELSE 'unused' END AS route,
           if(transaction_type IN ('Order', '调整'), 'FBA运费', replace(transaction_type, '-', '_')) AS pool,
           product_sales::DECIMAL(38,4) + shipping_credits + gift_wrap_credits
               + if(country = 'JP', points_fees::DECIMAL(38,4) + other, 0) AS order_total,
           order_total + promotional_rebates AS net_sales
    FROM ({with_models("classes")})
)"""


def build_ledger_ctes(rows: str = "settlement_rows", legacy: bool = False) -> str:
    """Build the ``lines``, ``classes`` and ``ledger`` CTEs from raw settlement rows."""
    amounts = ", ".join(
        f"{amount(name, legacy)} AS {name}" for name in SETTLEMENT_MEASURES
    )
    return rf"""{_REPAIRED},
lines AS (
    SELECT s.* REPLACE (
        coalesce(t.proper, type) AS type,
        regexp_replace(coalesce(d.proper, description), '[\t-\r\x{{85}}\pZ]+$', '') AS description,
        {amounts})
    FROM {rows} s LEFT JOIN repaired t ON if(country = 'JP', type, NULL) = t.text
                  LEFT JOIN repaired d ON if(country = 'JP', description, NULL) = d.text
), {build_booking_ctes(legacy)}"""


LEDGER_TABLES = build_ledger_ctes()

KEPT_TABLE = f"""
kept AS (
    SELECT *, count(*) OVER twins - count(*) OVER (twins ORDER BY loaded_at, period, file_name) AS n_dropped
    FROM settlement_rows
    WINDOW twins AS (PARTITION BY country, account, {", ".join(SETTLEMENT_COLUMNS)})
    QUALIFY rank() OVER (twins ORDER BY loaded_at, period, file_name) = 1
)"""

POSTED_TABLE = r"""
posted AS (
    SELECT row_id, period, country, account,
           if(regexp_full_match(clock, '[^ ]+( [^ ]+)*') AND NOT regexp_matches(clock, ':6|[0 ]0:..:.. .M'),
              try_strptime(if(french IS NULL, clock, replace(clock, ' ' || month || ' ', '.' || french || '.')),
                           ['%b %d, %Y %I:%M:%S %p', '%d %b %Y %H:%M:%S', '%d.%m.%Y %H:%M:%S', '%Y/%m/%d %H:%M:%S']),
              NULL) - to_hours(hours_ahead) AS posted_at
    FROM (SELECT *, date_time[:-5] AS clock, split_part(date_time, ' ', 2) AS month,
                 list_position(['janv.', 'févr.', 'mars', 'avr.', 'mai', 'juin', 'juil.', 'août', 'sept.', 'oct.',
                                'nov.', 'déc.'], month) AS french,
                 CASE date_time[-4:] WHEN ' UTC' THEN 0 WHEN ' PDT' THEN -7 WHEN ' PST' THEN -8 WHEN ' JST' THEN 9
                 END AS hours_ahead
          FROM settlement_rows)
)"""

SETTLEMENT_NORMALIZE = (
    f"WITH {LEDGER_TABLES} SELECT * EXCLUDE (file_name, loaded_at) FROM lines"
)

TRANSACTION_CLASSES = f"""
WITH {LEDGER_TABLES}
SELECT row_id, rule_id, period, country, account, type, description, transaction_type, by_default, total FROM classes
"""

UNCLASSIFIED_TRANSACTIONS = f"""
WITH {LEDGER_TABLES}
SELECT row_id, period, country, account, type, description, sku, total,
       CASE WHEN NOT EXISTS (FROM type_rules r WHERE r.country = l.country) THEN 'unknown_country'
            WHEN NOT EXISTS (FROM type_rules r WHERE r.country = l.country AND r.type IS NOT DISTINCT FROM l.type)
            THEN 'unknown_type' ELSE 'no_default' END AS reason
FROM lines l ANTI JOIN classes USING (row_id)
"""

SETTLEMENT_LEDGER = f"""
WITH {LEDGER_TABLES}
SELECT row_id, rule_id, period, country, account, order_id, sku, model_no, matched_by, transaction_type, route,
       quantity, total, order_total, net_sales
FROM ledger
"""

TRANSACTION_TIMES = f"""
WITH {POSTED_TABLE}
SELECT * REPLACE (posted_at AT TIME ZONE 'UTC' AS posted_at),
       CASE WHEN posted_at IS NULL THEN 'unknown' WHEN strftime(posted_at, '%Y-%m') < period THEN 'late'
            WHEN strftime(posted_at, '%Y-%m') > period THEN 'early' ELSE 'on_time' END AS timing
FROM posted
"""

OVERLAP_DEDUPE = f"""
WITH {KEPT_TABLE}
SELECT row_id, period, file_name, country, account, settlement_id, order_id, sku, total, n_dropped FROM kept
"""
