"""Product catalogue maintenance: conflicting mappings, missing SKUs, and the impact of pending changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.functions.text import normalize_model
from sellerbooks.functions.totals import money_sums, subtotals
from sellerbooks.operators.catalog import (
    PRODUCT_FIELDS,
    apply_changes,
    with_settlement_model,
)
from sellerbooks.operators.components import with_component
from sellerbooks.operators.joins import Lookup
from sellerbooks.operators.similarity import similarity_join
from sellerbooks.plans.ledger import read_booked_lines, read_order_lines
from sellerbooks.schema import ACCOUNT_PERIOD_KEY
from sellerbooks.session import checkpoint
from sellerbooks.sources.tables import DataFolder


def product_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue row with the lowest ``product_id`` for each SKU, ASIN and model.

    ``n_models`` above 1 indicates conflicting mappings.
    """
    stack_args = ", ".join(f"'{name}', {name}" for name in PRODUCT_FIELDS)
    unpivoted = DataFolder(spark, data_dir).products.selectExpr(
        f"stack({len(PRODUCT_FIELDS)}, {stack_args}) AS (key_kind, key_value)",
        "product_id",
        "model_no",
    )
    return (
        unpivoted.dropna(subset="key_value")
        .groupBy("key_kind", "key_value")
        .agg(
            F.min("product_id").alias("product_id"),
            F.min_by("model_no", "product_id").alias("model_no"),
            F.count("*").alias("n_rows"),
            F.count_distinct("model_no").alias("n_models"),
        )
    )


def model_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model numbers containing a tab or ``-New``, which only the spend report normalizes.

    ``plain_exists`` is true if the catalogue also has the normalized form, splitting one product across models.
    """
    products = DataFolder(spark, data_dir).products
    models = products.groupBy("model_no").agg(
        F.count("*").alias("n_rows"), F.min("product_id").alias("product_id")
    )
    variants = models.withColumn(
        "plain_model", normalize_model(F.col("model_no"))
    ).filter("plain_model != model_no")
    lookup = models.selectExpr("model_no AS plain_model", "true AS plain_exists")
    return (
        variants.join(lookup, "plain_model", "left")
        .select(*variants.columns, "plain_exists")
        .fillna(False)
    )


def catalog_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booked revenue that would move between models if the pending changes were applied."""
    data = DataFolder(spark, data_dir)
    sum_cols = ["n_rows", "quantity", "net_sales"]
    sales = read_order_lines(data).selectExpr(
        *ACCOUNT_PERIOD_KEY, "sku", "1L AS n_rows", "quantity", "net_sales"
    )
    booked = with_settlement_model(sales, data.products, sum_cols).selectExpr(
        *sales.columns, "model_no AS old_model"
    )
    return (
        with_settlement_model(
            booked, apply_changes(data.products, data.product_changes), sum_cols
        )
        .filter("old_model != model_no")
        .groupBy(*ACCOUNT_PERIOD_KEY, "old_model", F.col("model_no").alias("new_model"))
        .agg(*subtotals("n_rows"), *money_sums("quantity", "net_sales"))
    )


def uncatalogued_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the SKUs that have transactions but no model in the catalogue, with their net sales."""
    data = DataFolder(spark, data_dir)
    lines = read_booked_lines(data).dropna(subset="sku")
    sku_lines = lines.selectExpr(
        *ACCOUNT_PERIOD_KEY,
        "sku",
        "1L AS n_rows",
        "if(route = 'order', net_sales, 0) AS net_sales",
    )
    return (
        with_settlement_model(sku_lines, data.products, ["n_rows", "net_sales"])
        .filter("matched_by = 'raw'")
        .groupBy(
            "country",
            "sku",
            F.expr("if(catalogued, 'no_model', 'unknown')").alias("reason"),
        )
        .agg(
            *subtotals("n_rows"),
            F.count_distinct("account").alias("n_accounts"),
            *money_sums("net_sales"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogue rows into products using connected components over shared SKUs and ASINs.

    Codes are the nodes and each row is an edge from its SKU to its ASIN, which avoids a self-join of rows that
    share a code. ``n_models`` above 1 indicates a product that is booked under several models.
    """
    products = DataFolder(spark, data_dir).products
    sku, asin = "'sku:' || sku", "'asin:' || asin"
    rows = products.selectExpr(
        "product_id",
        "model_no",
        f"coalesce({sku}, {asin}, 'row:' || product_id) AS node",
    )
    rows = checkpoint(with_component(rows, products.selectExpr(sku, asin)).drop("node"))
    component_stats = rows.groupBy("component").agg(
        F.min("product_id").alias("group_id"),
        F.count("*").alias("n_rows"),
        F.count_distinct("model_no").alias("n_models"),
    )
    joined = Lookup(component_stats, ["component"], sized_by=rows).join(rows)
    return joined.select("product_id", "group_id", "n_rows", "n_models")


def similar_sku_suggestions(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Suggest mappings for unknown settlement SKUs by fuzzy matching them against catalogue SKUs."""
    data = DataFolder(spark, data_dir)
    catalog_codes = data.products.selectExpr(
        "explode(array(sku, asin)) AS unknown_sku"
    ).distinct()
    settlement_skus = (
        data.settlements.selectExpr("sku AS unknown_sku").dropna().distinct()
    )
    unknown_skus = settlement_skus.join(catalog_codes, "unknown_sku", "left_anti")
    return similarity_join(
        unknown_skus, data.products.selectExpr("sku AS catalog_sku"), threshold
    )
