"""Parsers for the number formats used in reports.

These functions take column names and are written as SQL strings, because they are applied to sixteen
columns at a time and one ``expr`` call builds far faster than the equivalent tree of Python calls.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerbooks.schema import MONEY_TYPE

# Countries where the comma in "1,234" is a thousands separator rather than a decimal separator.
COMMA_GROUPING_COUNTRIES = ("US", "UK", "JP")

# Typographic characters found in the amounts of French reports.
_MINUS_SIGN = "\u2212"
_NARROW_NO_BREAK_SPACE = "\u202f"
_NO_BREAK_SPACE = "\u00a0"

_PLAIN_DECIMAL = r"^[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)\z"
_PLAIN_INTEGER = r"^[+-]?[0-9]+(?:[.]0*)?\z"
# Fast path: most amounts match this pattern, which parses the same way in every locale.
_UNGROUPED_AMOUNT = r"^-?[0-9]+(?:[.,][0-9][0-9])?\z"


def _money_sql(text_sql: str) -> str:
    return f"CASE WHEN {text_sql} RLIKE r'{_PLAIN_DECIMAL}' THEN try_cast({text_sql} AS {MONEY_TYPE}) END"


def plain_money(name: str) -> Column:
    """Parse a decimal with no thousands separators or exponent, rounding half up; return null for other text."""
    return F.expr(_money_sql(f"`{name}`"))


def plain_count(name: str) -> Column:
    """Parse an integer such as ``12`` or ``12.0``; return null for other text."""
    integer_part = f"substring_index(`{name}`, '.', 1)"
    return F.expr(
        f"CASE WHEN `{name}` RLIKE r'{_PLAIN_INTEGER}' THEN try_cast({integer_part} AS bigint) END"
    )


def parse_local_amount(
    name: str,
    country_col: str = "country",
    *,
    comma_grouping_countries: Sequence[str] = COMMA_GROUPING_COUNTRIES,
    legacy: bool = False,
) -> Column:
    """Parse a locale-formatted amount (``1,234.56``, ``1.234,56``, ``1 234,56``); return null if not numeric.

    If both a comma and a dot appear, the last one is the decimal separator. Without a dot, commas are thousands
    separators if there are several, or if the country uses comma grouping and three digits follow.

    With ``legacy``, the decimal separator is the dot if present and the comma otherwise, which
    misparses ``1.234,56`` as 1.2346 and 1,234 yen as 1.234.
    """
    raw = f"`{name}`"
    without_nbsp = f"replace(replace({raw}, '{_NARROW_NO_BREAK_SPACE}', ''), '{_NO_BREAK_SPACE}', '')"
    cleaned = f"trim(replace({without_nbsp}, '{_MINUS_SIGN}', '-'))"
    if legacy:
        comma_is_decimal = "NOT contains(x, '.')"
    else:
        countries = ", ".join(f"'{code}'" for code in comma_grouping_countries)
        comma_is_thousands = rf"array_contains(array({countries}), `{country_col}`) AND x RLIKE r',[0-9]{{3}}\z'"
        comma_is_decimal = f"""
            contains(x, ',') AND NOT contains(substring_index(x, ',', -1), '.')
            AND (contains(x, '.') OR (x LIKE '%,%,%' OR {comma_is_thousands}) IS NOT TRUE)"""
    normalized = f"if({comma_is_decimal}, replace(replace(x, '.', ''), ',', '.'), replace(x, ',', ''))"
    # The single-element array lets each step reuse the previous result without recomputing it.
    return F.expr(f"""
        CASE WHEN {raw} = '0' THEN CAST(0 AS {MONEY_TYPE})
             WHEN {raw} RLIKE r'{_UNGROUPED_AMOUNT}' THEN try_cast(replace({raw}, ',', '.') AS {MONEY_TYPE})
             WHEN {raw} IS NOT NULL
             THEN transform(transform(array({cleaned}), x -> {normalized}), x -> {_money_sql("x")})[0]
        END""")
