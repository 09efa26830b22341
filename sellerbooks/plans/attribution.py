"""Jobs that attribute archived ad metrics to product models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerbooks.functions.campaigns import (
    expand_shorthand,
    product_list,
    split_product_tokens,
    strip_noise,
)
from sellerbooks.functions.text import normalize_model
from sellerbooks.functions.totals import (
    ad_ratios,
    count_sum,
    money_sums,
    share_sum,
    share_sums,
    subtotals,
)
from sellerbooks.operators.ad_reports import paid
from sellerbooks.operators.attribution import (
    UNRESOLVED,
    model_shares,
    resolve_tokens,
    split_among_tokens,
    with_ad_model,
    with_ad_name,
)
from sellerbooks.operators.components import with_component
from sellerbooks.operators.joins import Lookup
from sellerbooks.operators.subtotals import aggregate_by_levels
from sellerbooks.schema import ACCOUNT_KEY, ACCOUNT_PERIOD_KEY, AD_METRICS
from sellerbooks.session import checkpoint, resolve_work_dir
from sellerbooks.sinks.table import Table
from sellerbooks.sources.tables import DataFolder


def campaign_sku_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each ad row into the product tokens in its free-text name, splitting its metrics evenly."""
    tokens = split_among_tokens(
        with_ad_name(DataFolder(spark, data_dir).ads), AD_METRICS
    )
    return tokens.select("row_id", "token_no", "n_tokens", "token", *AD_METRICS)


def campaign_name_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ad name with its spend and the output of each cleaning step, for debugging."""
    ads = with_ad_name(DataFolder(spark, data_dir).ads).dropna(subset="name")
    return (
        ads.groupBy("name")
        .agg(F.count("*").alias("n_rows"), *money_sums("spend"))
        .withColumn("without_noise", strip_noise(F.col("name")))
        .withColumn("product_list", product_list(F.col("without_noise")))
        .withColumn("spelled_out", expand_shorthand(F.col("product_list")))
        .withColumn("n_tokens", F.size(split_product_tokens(F.col("spelled_out"))))
    )


def fuzzy_model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fuzzy pattern and first matching product for ad tokens with no exact SKU or model match."""
    data = DataFolder(spark, data_dir)
    tokens = resolve_tokens(with_ad_name(data.ads), data.products).table
    return tokens.filter("matched_by IN ('fuzzy', 'none')").select(
        "token", "pattern", "product_id", "model_no"
    )


def ad_model_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved product model, match method and allocated spend for each token of each ad row."""
    data = DataFolder(spark, data_dir)
    ads = with_ad_name(data.ads)
    tokens = with_ad_model(
        split_among_tokens(ads, ["spend"]), resolve_tokens(ads, data.products)
    )
    return tokens.select(
        "row_id", "token_no", "token", "model_no", "matched_by", "spend"
    )


def ad_model_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per account and period that model matching dropped no tokens, and report unresolved tokens and spend.

    Tokens are counted independently before and after matching so that dropped tokens can be detected.
    """
    data = DataFolder(spark, data_dir)
    ads = with_ad_name(data.ads)
    input_counts = (
        split_among_tokens(ads)
        .groupBy(*ACCOUNT_PERIOD_KEY)
        .agg(
            F.count_if(F.col("token_no") == 1).alias("n_rows"),
            F.count("*").alias("n_tokens"),
        )
    )
    is_unresolved = f"model_no = '{UNRESOLVED}'"
    count_filters = {
        f"n_by_{step}": f"matched_by = '{step}' AND NOT {is_unresolved}"
        for step in ("sku", "model", "fuzzy")
    }
    count_filters["n_unresolved"] = is_unresolved
    match_counts = (
        model_shares(ads, data.products, ACCOUNT_PERIOD_KEY, ["spend"])
        .groupBy(*ACCOUNT_PERIOD_KEY)
        .agg(
            *[
                count_sum("n_shares", condition).alias(name)
                for name, condition in count_filters.items()
            ],
            share_sum("spend", is_unresolved).alias("unresolved_spend"),
        )
    )
    is_complete = F.expr(f"{' + '.join(count_filters)} = n_tokens AND n_unresolved = 0")
    return (
        input_counts.join(match_counts, list(ACCOUNT_PERIOD_KEY), "left")
        .fillna(0)
        .withColumn("complete", is_complete)
    )


def ad_spend_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ad spend per model for all periods, alongside the lower amount produced by the legacy allocation."""
    data = DataFolder(spark, data_dir)
    history = (
        model_shares(
            with_ad_name(data.ads), data.products, ACCOUNT_PERIOD_KEY, ["spend"]
        )
        .groupBy(
            "period",
            "account",
            "country",
            normalize_model(F.col("model_no")).alias("model_no"),
        )
        .agg(
            *share_sums("spend"),
            share_sum("spend / pow(n_tokens, n_tokens - 1)").alias("legacy_spend"),
        )
    )
    return Table(
        spark,
        f"{resolve_work_dir(spark, output_dir)}/ad_spend_history",
        partition_by=["period"],
    ).replace(history)


def ad_performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ad metrics by family, model, account and country. There is no grand total because currencies differ."""
    data = DataFolder(spark, data_dir)
    levels = {
        "family": [*ACCOUNT_KEY, "model_no", "family"],
        "model": [*ACCOUNT_KEY, "model_no"],
        "account": ACCOUNT_KEY,
        "country": ["country"],
    }
    shares = model_shares(
        paid(with_ad_name(data.ads)),
        data.products,
        [*ACCOUNT_KEY, "family"],
        AD_METRICS,
    )
    family_totals = shares.groupBy(*levels["family"]).agg(*subtotals(*AD_METRICS))
    return aggregate_by_levels(
        family_totals, levels, share_sums(*AD_METRICS)
    ).withColumns(ad_ratios())


def shared_campaign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of models that share campaigns. Component spend is independent of the even split."""
    data = DataFolder(spark, data_dir)
    ads = with_ad_name(data.ads)
    campaigns = ads.groupBy(*ACCOUNT_KEY, "name").agg(*subtotals("spend"))
    mentions = checkpoint(
        with_ad_model(
            split_among_tokens(campaigns, ["spend"]), resolve_tokens(ads, data.products)
        )
        .filter(F.col("model_no") != UNRESOLVED)
        .select(*ACCOUNT_KEY, "name", "model_no", "n_tokens", "spend")
        .withColumn("node", F.to_json(F.array(*ACCOUNT_KEY, "model_no")))
    )
    # Linking each model to its campaign's minimum node yields the same components as linking all pairs.
    edges = mentions.filter("n_tokens > 1").select(
        "node", F.min("node").over(Window.partitionBy(*ACCOUNT_KEY, "name"))
    )
    models = checkpoint(
        with_component(
            mentions.groupBy(*ACCOUNT_KEY, "model_no", "node").agg(*subtotals("spend")),
            edges,
        )
    )
    components = models.groupBy("component").agg(
        F.min("model_no").alias("group_model"),
        F.count("*").alias("n_models"),
        share_sum("spend").alias("group_spend"),
    )
    enriched_models = Lookup(components, ["component"], sized_by=models).join(models)
    return enriched_models.select(
        *ACCOUNT_KEY, "model_no", "group_model", "n_models", "group_spend"
    )
