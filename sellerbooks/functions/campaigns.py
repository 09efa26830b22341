"""Extract product references from free-text campaign names."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NamingRules:
    """The advertising team's campaign naming conventions.

    The brackets are regex character classes, not literal words, so they also truncate names such as ``USB-100``.
    The defaults preserve this behavior because booked figures depend on it.
    """

    # Non-product tags and patterns, in removal order.
    markers: tuple[str, ...] = (" new(1)", "-EAN", "AMS_Ads_", "-ASIN")
    noise: str = r"[Brand \-]{6}|Video[ \-]|-201217"
    # Delimiter between the product list and any trailing remarks.
    list_end: str = r"[;,；=，]|[+_ ]?[\-VIDEvideSB]{3,4}|[ ][A-Z\-]"
    # The series and number in shorthand such as "HM101 102", and the marker that disables expansion.
    series: str = r"[A-Z\-]{2,10}"
    number: str = r"[0-9]{3}"
    not_shorthand: str = " new"


DEFAULT_NAMING = NamingRules()


def strip_noise(name: Column, rules: NamingRules = DEFAULT_NAMING) -> Column:
    """``AMS_Ads_HM101-ASIN`` becomes ``HM101``."""
    for marker in rules.markers:
        name = F.replace(name, F.lit(marker))
    return F.regexp_replace(name, rules.noise, "")


def product_list(name: Column, rules: NamingRules = DEFAULT_NAMING) -> Column:
    """``HM101+HM102,auto`` becomes ``HM101+HM102``."""
    return F.regexp_replace(name, f"(?:{rules.list_end})(?s:.*)", "")


def expand_shorthand(products: Column, rules: NamingRules = DEFAULT_NAMING) -> Column:
    """Expand ``HM101 102`` to ``HM101+HM102``; shorthand with no number becomes an empty string."""
    series = F.regexp_extract(products, rules.series, 0)
    numbers = F.regexp_extract_all(products, F.lit(rules.number), 0)
    is_shorthand = (
        products.contains(" ")
        & ~products.contains(rules.not_shorthand)
        & (series != "")
    )
    expanded = F.array_join(
        F.transform(numbers, lambda number: F.concat(series, number)), "+"
    )
    return F.when(is_shorthand, expanded).otherwise(products)


def split_product_tokens(products: Column) -> Column:
    """Split on ``+``, keeping empty and duplicate tokens. Null input yields a single null token."""
    return F.coalesce(F.split(products, r"\+"), F.array(F.lit(None).cast("string")))


def build_fuzzy_pattern(token: Column) -> Column:
    """Build a LIKE pattern for the SKU that an unmatched token probably abbreviates.

    Series A, B, U, F and SW match on their first letter and number; other S series match on an S directly
    followed by the number. Remaining tokens match on the text after their last hyphen. Returns null for
    empty tokens and for series without a number.
    """
    wildcard = F.lit("%")
    number = F.regexp_substr(token, F.lit("[0-9]+"))
    return (
        F.when(
            token.rlike("^([ABUF]|SW)"),
            F.concat(F.substring(token, 1, 1), wildcard, number, wildcard),
        )
        .when(token.startswith("S"), F.concat(F.lit("%S"), number, wildcard))
        .when(
            token != "", F.concat(wildcard, F.substring_index(token, "-", -1), wildcard)
        )
    )
