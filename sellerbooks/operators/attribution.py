"""Attribute ad rows to product models using the product tokens in their ``name`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerbooks.functions import campaigns
from sellerbooks.functions.campaigns import DEFAULT_NAMING, NamingRules
from sellerbooks.functions.totals import subtotals
from sellerbooks.operators.catalog import get_first_model_by_key
from sellerbooks.operators.joins import Lookup
from sellerbooks.operators.like_join import find_first_like_matches
from sellerbooks.schema import SKU_AD_FAMILIES
from sellerbooks.session import checkpoint

# Placeholder model for tokens that cannot be resolved.
UNRESOLVED = ""


def with_ad_name(ads: DataFrame) -> DataFrame:
    """Add ``name`` to archived ad rows: the advertised SKU for SKU-based families, otherwise the campaign name."""
    is_sku_family = F.col("family").isin(*SKU_AD_FAMILIES)
    return ads.withColumn(
        "name",
        F.when(is_sku_family, F.col("advertised_sku")).otherwise(
            F.col("campaign_name")
        ),
    )


def split_among_tokens(
    df: DataFrame,
    metrics: Sequence[str] = (),
    *,
    naming: NamingRules = DEFAULT_NAMING,
    legacy: bool = False,
) -> DataFrame:
    """Explode ``name`` into one row per product ``token``, splitting each metric equally among the tokens.

    Also adds ``token_no`` and ``n_tokens``. ``legacy`` gives each of n tokens 1/n^n instead of 1/n, which
    loses most of a multi-product campaign's spend.
    """
    divisor = "pow(n_tokens, n_tokens)" if legacy else "n_tokens"
    return (
        df.withColumn(
            "tokens",
            campaigns.product_list(
                campaigns.strip_noise(F.col("name"), naming), naming
            ),
        )
        .withColumn(
            "tokens",
            campaigns.split_product_tokens(
                campaigns.expand_shorthand(F.col("tokens"), naming)
            ),
        )
        .withColumn("n_tokens", F.size("tokens"))
        .selectExpr("*", "posexplode_outer(tokens) AS (token_no, token)")
        .withColumns(
            {"token_no": F.col("token_no") + 1}
            | {
                metric: F.expr(f"CAST({metric} AS double) / {divisor}")
                for metric in metrics
            }
        )
        .drop("tokens")
    )


def _build_exact_model_lookup(products: DataFrame) -> DataFrame:
    """Build the exact-match lookup from token to model, covering catalogue SKUs and their model numbers."""
    candidates = (
        get_first_model_by_key(products, "sku")
        .dropna(subset="model_no")
        .selectExpr("stack(2, sku, model_no, model_no, NULL) AS (token, sku_model)")
    )
    return (
        candidates.groupBy("token")
        .agg(F.max("sku_model").alias("sku_model"))
        .selectExpr(
            "token",
            "coalesce(sku_model, token) AS exact_model",
            "if(sku_model IS NULL, 'model', 'sku') AS exact_by",
        )
    )


def resolve_tokens(
    df: DataFrame, products: DataFrame, naming: NamingRules = DEFAULT_NAMING
) -> Lookup:
    """Build a lookup that resolves each distinct token in the ``name`` column of ``df`` exactly once.

    The lookup contains ``token``, ``model_no`` and ``matched_by``, the first matching step that succeeded: ``sku``,
    ``model``, ``fuzzy`` or ``none``. For the last two it also has the attempted ``pattern`` and any matching
    ``product_id``. The lookup carries the token frequencies of ``df``, so joining it to those tokens needs
    no extra pass over them, regardless of the lookup's size.
    """
    name_counts = df.groupBy("name").agg(F.count("*").alias("n_facts"))
    return _build_token_lookup(
        split_among_tokens(name_counts, naming=naming)
        .groupBy("token")
        .agg(*subtotals("n_facts")),
        products,
    )


def _build_token_lookup(token_counts: DataFrame, products: DataFrame) -> Lookup:
    # Both sides are already grouped by token, so a sort-merge join needs no extra shuffle or catalogue broadcast.
    counted_tokens = checkpoint(
        token_counts.join(
            _build_exact_model_lookup(products).hint("merge"), "token", "left"
        ).withColumn(
            "pattern",
            F.when(
                F.col("exact_by").isNull(),
                campaigns.build_fuzzy_pattern(F.col("token")),
            ),
        )
    )
    candidates = counted_tokens.dropna(subset="token").drop("n_facts")
    token_lookup = Lookup(candidates, ["token"])
    fuzzy_matches = find_first_like_matches(candidates, products, sized_by=token_lookup)
    # A pattern can match an arbitrarily long model for many tokens, so few tokens do not guarantee small lookups.
    fuzzy_matches, sized_by = (
        (checkpoint(fuzzy_matches), None)
        if token_lookup.small
        else (fuzzy_matches, token_lookup)
    )
    resolved = checkpoint(
        Lookup(fuzzy_matches, ["pattern"], sized_by=sized_by)
        .join(candidates)
        .selectExpr(
            "token",
            "pattern",
            "product_id",
            f"coalesce(exact_model, model_no, '{UNRESOLVED}') AS model_no",
            f"coalesce(exact_by, if(model_no != '{UNRESOLVED}', 'fuzzy', 'none')) AS matched_by",
        )
    )
    return Lookup(resolved, ["token"], sized_by=sized_by, key_counts=counted_tokens)


def with_ad_model(
    tokens: DataFrame, model_lookup: Lookup, summable: Sequence[str] = ()
) -> DataFrame:
    """Add a non-null ``model_no`` and ``matched_by`` to the output of ``split_among_tokens``."""
    joined = model_lookup.join(tokens, summable=summable).drop("pattern", "product_id")
    return joined.fillna({"model_no": UNRESOLVED, "matched_by": "none"})


def aggregate_token_shares(
    df: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str],
    *,
    naming: NamingRules = DEFAULT_NAMING,
    legacy: bool = False,
) -> DataFrame:
    """Compute the metric shares of each ``token`` in a single pass over ``df`` and checkpoint the result.

    Campaigns report daily under the same name, so rows are pre-aggregated before the name is tokenized.
    Each output row can therefore represent several token occurrences, counted in ``n_shares``.
    """
    totals_by_name = df.groupBy(*group_cols, "name").agg(
        *subtotals(*metrics), F.count("*").alias("n_shares")
    )
    tokens = split_among_tokens(totals_by_name, metrics, naming=naming, legacy=legacy)
    return checkpoint(
        tokens.select(*group_cols, "token", "n_tokens", *metrics, "n_shares")
    )


def with_token_models(tokens: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``model_no`` and ``matched_by`` to the output of ``aggregate_token_shares``."""
    return with_ad_model(
        tokens,
        _build_token_lookup(
            tokens.groupBy("token").agg(F.count("*").alias("n_facts")), products
        ),
    )


def model_shares(
    df: DataFrame,
    products: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str],
    *,
    naming: NamingRules = DEFAULT_NAMING,
    legacy: bool = False,
) -> DataFrame:
    """Run ``aggregate_token_shares`` and add each token's model, ready for aggregation by ``group_cols`` and model."""
    return with_token_models(
        aggregate_token_shares(df, group_cols, metrics, naming=naming, legacy=legacy),
        products,
    )
