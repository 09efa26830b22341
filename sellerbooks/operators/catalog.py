"""Product catalogue operations: code-to-model lookups and change processing.

The catalogue is maintained manually, so it contains duplicate codes. The row with the lowest ``product_id``
takes precedence, even if its model is null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerbooks.operators.joins import Lookup

PRODUCT_FIELDS = ("sku", "asin", "model_no")
DELETE = "delete"


def get_first_model_by_key(products: DataFrame, key: str) -> DataFrame:
    """Return the model of the lowest ``product_id`` for each value of ``key`` (``sku`` or ``asin``)."""
    return (
        products.dropna(subset=key)
        .groupBy(key)
        .agg(F.min_by("model_no", "product_id").alias("model_no"))
    )


def with_exact_model(
    df: DataFrame, products: DataFrame, summable: Sequence[str] = ()
) -> DataFrame:
    """Add ``model_no`` by exact ``sku`` match, or null if the catalogue has none. Never increases the row count."""
    return Lookup(
        get_first_model_by_key(products, "sku"), ["sku"], sized_by=products
    ).join(df, summable=summable)


def with_settlement_model(
    lines: DataFrame,
    products: DataFrame,
    summable: Sequence[str] = (),
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``model_no``, ``matched_by`` and ``catalogued`` to lines whose ``sku`` column may contain an ASIN.

    The value is matched as a ``sku``, then as an ``asin``. If neither yields a model, the ``raw`` value is used
    so that no revenue is lost. SKUs and ASINs share one lookup, so only one join is needed.
    """
    codes = products.selectExpr(
        "stack(2, sku, product_id, NULL, asin, NULL, product_id) AS (sku, id_as_sku, id_as_asin)",
        "model_no",
    ).dropna(subset="sku")
    models = codes.groupBy("sku").agg(
        F.min_by("model_no", "id_as_sku").alias("sku_model"),
        F.min_by("model_no", "id_as_asin").alias("asin_model"),
        F.lit(True).alias("catalogued"),
    )
    return (
        Lookup(models, ["sku"], sized_by=codes)
        .join(lines, summable=summable, keys_like=keys_like)
        .selectExpr(
            *lines.columns,
            "coalesce(sku_model, asin_model, sku) AS model_no",
            """CASE WHEN sku_model IS NOT NULL THEN 'sku'
                    WHEN asin_model IS NOT NULL THEN 'asin'
                    WHEN sku IS NOT NULL THEN 'raw'
               END AS matched_by""",
            "catalogued IS NOT NULL AS catalogued",
        )
    )


def products_to_changes(products: DataFrame) -> DataFrame:
    """Convert catalogue rows to insert records that sort before any real change."""
    return products.selectExpr(
        "product_id",
        "CAST(NULL AS timestamp) AS changed_at",
        "CAST(NULL AS bigint) AS change_id",
        "'insert' AS op",
        *PRODUCT_FIELDS,
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each product by ``changed_at``, breaking ties by highest ``change_id``."""
    change = F.struct("changed_at", "change_id", "op", *PRODUCT_FIELDS)
    return (
        changes.groupBy("product_id")
        .agg(F.max(change).alias("change"))
        .select("product_id", "change.*")
    )


def filter_newer_changes(changes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the latest change for each product, unless ``entries`` already has the same or a newer version."""
    version = "struct(changed_at, change_id)"
    current_versions = entries.selectExpr("product_id", f"{version} AS held")
    joined = get_latest_changes(changes).join(current_versions, "product_id", "left")
    return joined.filter(f"held IS NULL OR held < {version}").drop("held")


def get_active_products(entries: DataFrame) -> DataFrame:
    """Return the products that have not been deleted. Expects one entry per product."""
    return entries.filter(F.col("op") != DELETE).select(
        "product_id", *PRODUCT_FIELDS, "change_id"
    )


def apply_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes to the catalogue. Duplicate or out-of-order changes do not affect the result."""
    return get_active_products(
        get_latest_changes(products_to_changes(products).unionByName(changes))
    )
