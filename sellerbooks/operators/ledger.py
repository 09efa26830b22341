"""Build the ledger from settlement lines: accounting class, statement route, order total and net sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerbooks.operators.joins import Lookup
from sellerbooks.schema import (
    ADJUSTMENT_CLASS,
    FREIGHT_POOL,
    ORDER_CLASS,
    REFUND_CLASS,
    TAX_CLASS,
)

# Sentinel description that marks a rule as the default for its country and type.
DEFAULT_RULE = "1"

# Matches product sales. The route alone is not enough because "order" also includes tax corrections.
IS_SALE = f"route = 'order' AND transaction_type = '{ORDER_CLASS}'"

_RULE_SCOPE = ("country", "type")
# Rules with the same values in these columns are duplicates and match the same lines.
RULE_KEY = (*_RULE_SCOPE, "description")


def deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep the rule with the lowest id for each ``RULE_KEY``, so that every line matches at most one rule."""
    return rules.groupBy(*RULE_KEY).agg(
        F.min("rule_id").alias("rule_id"),
        F.min_by("transaction_type", "rule_id").alias("transaction_type"),
    )


def classify(
    lines: DataFrame,
    rules: DataFrame,
    *,
    keep_unmatched: bool = False,
    legacy: bool = False,
) -> DataFrame:
    """Join each line to its matching rules, adding ``rule_id``, ``rule_description`` and ``transaction_type``.

    Within the line's country and type, rules that match its description take precedence over the
    defaults. Duplicate rules produce duplicate output rows. Unmatched lines are dropped, unless
    ``keep_unmatched`` keeps them with a null ``rule_id``. ``legacy`` uses default rules only.
    """
    rule_lookup = Lookup(
        rules.selectExpr(
            "rule_id",
            *_RULE_SCOPE,
            "description AS rule_description",
            "transaction_type",
        ),
        on=[*_RULE_SCOPE, "rule_description"],
        null_safe=["type"],
        sized_by=rules,
    )
    if legacy:
        keyed_lines = lines.withColumn("rule_description", F.lit(DEFAULT_RULE))
    else:
        descriptions = rules.selectExpr(
            *_RULE_SCOPE, "description", "description AS rule_description"
        ).distinct()
        description_lookup = Lookup(
            descriptions,
            [*_RULE_SCOPE, "description"],
            null_safe=["type"],
            sized_by=rules,
        )
        keyed_lines = description_lookup.join(lines).fillna(
            {"rule_description": DEFAULT_RULE}
        )
    return rule_lookup.join(keyed_lines, "left" if keep_unmatched else "inner")


def get_unclassified_lines(
    lines: DataFrame, rules: DataFrame, legacy: bool = False
) -> DataFrame:
    """Return the lines that ``classify`` drops, with a ``reason`` column explaining why no rule matched."""
    unmatched = classify(lines, rules, keep_unmatched=True, legacy=legacy).filter(
        "rule_id IS NULL"
    )
    return with_unclassified_reason(unmatched.select(*lines.columns), rules)


def with_unclassified_reason(unmatched: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``reason`` column to lines already known to have no matching rule."""
    type_lookup = Lookup(
        rules.selectExpr(*_RULE_SCOPE, "true AS type_known").distinct(),
        _RULE_SCOPE,
        null_safe=["type"],
        sized_by=rules,
    )
    country_lookup = Lookup(
        rules.selectExpr("country", "true AS country_known").distinct(),
        ["country"],
        sized_by=rules,
    )
    return country_lookup.join(type_lookup.join(unmatched)).selectExpr(
        *unmatched.columns,
        "CASE WHEN type_known THEN 'no_default' WHEN country_known THEN 'unknown_type' ELSE 'unknown_country' END"
        " AS reason",
    )


def with_route(classified: DataFrame) -> DataFrame:
    """Add ``route``, the statement section that each line belongs to.

    Lines with a SKU are routed to ``order``, ``refund`` or ``adjustment`` by class. Lines without one go to
    an overhead ``pool``. All other lines are marked ``unused`` and excluded from the statement.
    """
    route = f"""
        CASE WHEN transaction_type IS NULL THEN 'unused'
             WHEN sku IS NULL THEN 'pool'
             WHEN transaction_type IN ('{ORDER_CLASS}', '{TAX_CLASS}') THEN 'order'
             WHEN transaction_type = '{REFUND_CLASS}' THEN 'refund'
             WHEN transaction_type = '{ADJUSTMENT_CLASS}' THEN 'adjustment'
             ELSE 'unused'
        END"""
    return classified.withColumn("route", F.expr(route))


def with_order_totals(lines: DataFrame) -> DataFrame:
    """Add ``order_total``, which in Japan includes ``points_fees`` and ``other``, and ``net_sales`` after discounts.

    Null amounts propagate, so the totals are null rather than understated.
    """
    order_total = "product_sales + shipping_credits + gift_wrap_credits + if(country = 'JP', points_fees + other, 0)"
    return lines.withColumn("order_total", F.expr(order_total)).withColumn(
        "net_sales", F.expr("order_total + promotional_rebates")
    )


def build_ledger(
    lines: DataFrame,
    rules: DataFrame,
    *,
    keep_unmatched: bool = False,
    legacy: bool = False,
) -> DataFrame:
    """Build the ledger by classifying and routing typed lines and adding totals. Does not add product models."""
    return with_order_totals(
        with_route(classify(lines, rules, keep_unmatched=keep_unmatched, legacy=legacy))
    )


def pool_name(transaction_type: Column) -> Column:
    """Map an accounting class to its overhead pool. Orders and adjustments without a product count as freight."""
    is_freight = transaction_type.isin(ORDER_CLASS, ADJUSTMENT_CLASS)
    return F.when(is_freight, FREIGHT_POOL).otherwise(
        F.replace(transaction_type, F.lit("-"), F.lit("_"))
    )
