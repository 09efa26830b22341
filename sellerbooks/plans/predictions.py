"""Prediction jobs trained on the archives. Jobs that predict the latest period train on earlier periods only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.functions.campaigns import product_list, strip_noise
from sellerbooks.functions.totals import money_sum, share_sums, subtotals
from sellerbooks.learning.campaign_names import fit_decision_list, suggest_models
from sellerbooks.learning.demand import forecast_units
from sellerbooks.learning.line_classes import suggest_classes
from sellerbooks.learning.rates import with_learned_rate
from sellerbooks.operators.attribution import (
    UNRESOLVED,
    resolve_tokens,
    split_among_tokens,
    with_ad_model,
    with_ad_name,
)
from sellerbooks.operators.catalog import get_first_model_by_key, with_settlement_model
from sellerbooks.operators.ledger import IS_SALE, classify, deduplicate_rules
from sellerbooks.operators.periods import get_latest_period, list_periods
from sellerbooks.operators.purchases import PURCHASE_KEY, match_refunds
from sellerbooks.plans.ledger import read_settlement_lines, read_booked_lines
from sellerbooks.schema import ACCOUNT_KEY, CAMPAIGN_AD_FAMILIES
from sellerbooks.session import checkpoint
from sellerbooks.sources.tables import DataFolder

# Grouping columns and prior strengths of each rate model: the event count at which a group's own data gets 50% weight.
CONVERSION_EFFECTS = {
    ("family",): 20,
    ("family", "country"): 200,
    ("product",): 3,
    (*ACCOUNT_KEY, "family", "campaign_name", "product"): 6,
}
REFUND_EFFECTS = {("country",): 10, ("model_no",): 1.5, ("country", "model_no"): 20}


def ad_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected and actual orders for each ad row in the latest period."""
    ads = DataFolder(spark, data_dir).ads
    features = with_ad_name(ads.filter("clicks > 0 AND orders >= 0")).withColumns(
        {
            "product": F.upper(
                F.regexp_extract(
                    product_list(strip_noise(F.col("name"))), r"^[^+ ]*", 0
                )
            ),
            "training": F.col("period") < get_latest_period(ads),
        }
    )
    predictions = with_learned_rate(
        features, "orders", "clicks", CONVERSION_EFFECTS, "training"
    )
    return predictions.selectExpr(
        "row_id", "clicks", "orders", "clicks * rate AS expected_orders"
    )


def refund_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the refund probability of each purchase in the latest period, as a basis for a refund reserve."""
    data = DataFolder(spark, data_dir)
    purchases = checkpoint(
        match_refunds(read_booked_lines(data), data.products)
        .dropna(subset="order_period")
        .select(
            *PURCHASE_KEY,
            F.col("refund_period").isNotNull().alias("refunded"),
            (F.col("order_period") < get_latest_period(data.settlements)).alias(
                "training"
            ),
        )
    )
    predictions = with_learned_rate(
        purchases, "int(refunded)", "1", REFUND_EFFECTS, "training"
    )
    return predictions.selectExpr(
        *PURCHASE_KEY, "refunded", "if(rate > 1, 1, rate) AS risk"
    )


def transaction_class_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a class for each line that matches no rule, and score the latest period as a holdout set."""
    data = DataFolder(spark, data_dir)
    lines = classify(
        read_settlement_lines(data), deduplicate_rules(data.rules), keep_unmatched=True
    )
    is_prior_period = F.col("period") < get_latest_period(data.settlements)
    dataset = lines.withColumns(
        {
            "rule_class": F.col("transaction_type"),
            "training": is_prior_period & F.col("transaction_type").isNotNull(),
        }
    )
    return suggest_classes(dataset).select(
        "row_id", "period", "rule_class", "suggested_class", "confidence"
    )


def model_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product model's units in the latest period from all earlier periods, alongside the actuals."""
    data = DataFolder(spark, data_dir)
    periods = list_periods(data.settlements)
    periods_ago = (
        F.array_position(F.lit(periods[::-1]).cast("array<string>"), F.col("period"))
        - 1
    )
    sales = (
        read_booked_lines(data)
        .filter(IS_SALE)
        .select("country", periods_ago.alias("ago"), "sku", "quantity")
    )
    units = checkpoint(
        with_settlement_model(sales, data.products, summable=["quantity"])
        .groupBy("country", "model_no", "ago")
        .agg(money_sum("quantity").alias("units"))
    )
    actuals = units.groupBy("country", "model_no").agg(
        money_sum("units", "ago = 1").alias("previous_units"),
        money_sum("units", "ago = 0").alias("actual_units"),
    )
    return actuals.join(
        forecast_units(units.filter("ago > 0"), ["country"], ["model_no"]),
        ["country", "model_no"],
    )


def campaign_model_matcher(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.3
) -> DataFrame:
    """Predict a product model for each campaign token that the pattern rules miss or may match incorrectly.

    Trains on tokens that are a SKU or a model, the names of campaigns that advertise a single such product,
    and the catalogue. ``verdict`` compares ``suggested_model`` with ``rule_model``: ``confirmed``, ``disputed``,
    ``recovered`` if the rules found no match, or ``unknown`` if no suggestion reaches ``min_confidence``.
    """
    data = DataFolder(spark, data_dir)
    ads = with_ad_name(data.ads.dropna(subset="campaign_name"))
    is_campaign_ad = F.col("family").isin(*CAMPAIGN_AD_FAMILIES).alias("by_name")
    campaigns = ads.groupBy(*ACCOUNT_KEY, "campaign_name", "name", is_campaign_ad).agg(
        *subtotals("spend")
    )
    tokens = checkpoint(
        with_ad_model(
            split_among_tokens(campaigns, ["spend"]), resolve_tokens(ads, data.products)
        )
    )

    is_exact_match = F.col("matched_by").isin("sku", "model")
    text_expr = "explode(array(token, if(n_tokens = 1 AND NOT by_name, campaign_name, NULL))) AS text"
    ad_examples = (
        tokens.filter(is_exact_match)
        .selectExpr(*ACCOUNT_KEY, text_expr, "model_no")
        .distinct()
    )
    catalog_examples = (
        get_first_model_by_key(data.products, "sku")
        .dropna()
        .withColumnRenamed("sku", "text")
    )
    decision_list = fit_decision_list(
        ad_examples.unionByName(catalog_examples, allowMissingColumns=True)
    )

    join_keys = [*ACCOUNT_KEY, "campaign_name", "token"]
    uncertain_tokens = (
        tokens.filter(F.col("by_name") & ~is_exact_match)
        .groupBy(
            *join_keys,
            F.col("model_no").alias("rule_model"),
            F.expr("if(n_tokens = 1, name, token)").alias("text"),
        )
        .agg(*share_sums("spend"))
    )
    suggestions = suggest_models(uncertain_tokens, join_keys, decision_list).filter(
        F.col("confidence") >= min_confidence
    )
    verdict_expr = f"""CASE WHEN suggested_model IS NULL THEN 'unknown' WHEN rule_model = '{UNRESOLVED}' THEN 'recovered'
                       WHEN rule_model = suggested_model THEN 'confirmed' ELSE 'disputed' END AS verdict"""
    return uncertain_tokens.join(suggestions, join_keys, "left").selectExpr(
        *join_keys, "rule_model", "suggested_model", "confidence", verdict_expr, "spend"
    )
