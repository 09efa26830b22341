"""Column names, types and codes shared by the whole library."""

MONEY_TYPE = "decimal(18,4)"
MONEY_TOTAL_TYPE = "decimal(38,4)"

ACCOUNT_KEY = ("country", "account")
ACCOUNT_PERIOD_KEY = ("period", *ACCOUNT_KEY)
ORDER_KEY = (*ACCOUNT_KEY, "order_id")
FILE_KEY = ("period", "file_name")
DELIVERY_KEY = (*FILE_KEY, "loaded_at")

# Report families, identified by the first letter of the file name.
PRODUCT_ADS = "A"
DISPLAY_ADS = "D"
SETTLEMENTS = "P"
SKU_AD_FAMILIES = (PRODUCT_ADS, DISPLAY_ADS)
CAMPAIGN_AD_FAMILIES = ("V", "H")
AD_FAMILIES = (*SKU_AD_FAMILIES, *CAMPAIGN_AD_FAMILIES)
FAMILIES = (*AD_FAMILIES, SETTLEMENTS)

# Metrics common to all ad families, and the extended set for product ads.
AD_METRICS = ("sales", "units", "clicks", "impressions", "spend", "orders")
PRODUCT_AD_METRICS = (
    "sales",
    "units",
    "sku_sales",
    "sku_units",
    "other_sku_sales",
    "other_sku_units",
    "clicks",
    "impressions",
    "spend",
    "orders",
)
AD_MONEY_METRICS = frozenset({"spend", "sales", "sku_sales", "other_sku_sales"})

# Settlement report columns, in the order the marketplace exports them.
SETTLEMENT_TEXTS = (
    "date_time",
    "settlement_id",
    "type",
    "order_id",
    "sku",
    "description",
    "marketplace",
    "fulfillment",
    "order_city",
    "order_state",
    "order_postal",
    "tax_collection_model",
)
TOTAL_COMPONENTS = (
    "product_sales",
    "product_sales_tax",
    "shipping_credits",
    "shipping_credits_tax",
    "gift_wrap_credits",
    "giftwrap_credits_tax",
    "promotional_rebates",
    "promotional_rebates_tax",
    "marketplace_withheld_tax",
    "selling_fees",
    "fba_fees",
    "other_transaction_fees",
    "points_fees",
    "other",
)
SETTLEMENT_MEASURES = ("quantity", *TOTAL_COMPONENTS, "total")
SETTLEMENT_COLUMNS = (*SETTLEMENT_TEXTS, *SETTLEMENT_MEASURES)

# Accounting classes that need special handling. All other classes are handled generically.
ORDER_CLASS = "Order"
TAX_CLASS = "其他-税费"
REFUND_CLASS = "退款"
ADJUSTMENT_CLASS = "调整"
PAYOUT_CLASS = "transfer"
AD_FEE_CLASS = "ad-fee"

# Overhead pools that are reported separately in the statement.
FREIGHT_POOL = "FBA运费"
REFUND_POOL = REFUND_CLASS
