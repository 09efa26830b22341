"""Profitability by model and account: sales compared with fees, advertising and tax."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerbooks.functions.text import normalize_model
from sellerbooks.functions.times import (
    parse_posting_time,
    trailing_days_window,
    utc_day,
)
from sellerbooks.functions.totals import (
    as_money,
    count_sum,
    money_sum,
    money_sums,
    ratio,
    row_sum_sql,
    share_sums,
    subtotals,
)
from sellerbooks.operators.attribution import model_shares, with_ad_name
from sellerbooks.operators.catalog import with_exact_model, with_settlement_model
from sellerbooks.operators.ledger import IS_SALE
from sellerbooks.operators.periods import list_periods, periods_between
from sellerbooks.operators.running_totals import with_running_totals
from sellerbooks.operators.statement import CORE_SUMS, STATEMENT_KEY, build_statement
from sellerbooks.operators.subtotals import aggregate_by_levels
from sellerbooks.plans.ledger import read_booked_lines, read_order_lines
from sellerbooks.plans.statements import compute_archive_sums
from sellerbooks.schema import ACCOUNT_KEY, ACCOUNT_PERIOD_KEY, PRODUCT_ADS
from sellerbooks.sources.tables import DataFolder

COLLECTED_TAXES = (
    "product_sales_tax",
    "shipping_credits_tax",
    "giftwrap_credits_tax",
    "promotional_rebates_tax",
)


def _aggregate_sales_by_model(data: DataFolder, *group_cols: str) -> DataFrame:
    sales = read_order_lines(data).select(*group_cols, "sku", "net_sales")
    sales_with_model = with_settlement_model(
        sales, data.products, summable=["net_sales"]
    )
    return sales_with_model.groupBy(*group_cols, "model_no").agg(
        *money_sums("net_sales")
    )


def model_margin_after_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's margin after ad spend, with variants merged; unresolved spend goes to model ``''``.

    Overhead other than freight is excluded from ``proceeds`` because it includes payouts and billed ad fees.
    """
    data = DataFolder(spark, data_dir)
    proceeds = build_statement(
        compute_archive_sums(data, [*CORE_SUMS, "total"])
    ).selectExpr(
        *STATEMENT_KEY, "net_sales", "total + refund + adjustment + freight AS proceeds"
    )
    ad_spend = model_shares(
        with_ad_name(data.ads), data.products, ACCOUNT_PERIOD_KEY, ["spend"]
    )
    return (
        proceeds.unionByName(
            ad_spend.selectExpr(*STATEMENT_KEY, "spend AS ad_spend"),
            allowMissingColumns=True,
        )
        .groupBy(
            *ACCOUNT_PERIOD_KEY, normalize_model(F.col("model_no")).alias("model_no")
        )
        .agg(*money_sums("net_sales"), *share_sums("proceeds", "ad_spend"))
        .withColumns(
            {
                "margin": F.expr("proceeds - ad_spend"),
                "ad_share": ratio("ad_spend", "net_sales"),
            }
        )
    )


def organic_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and share of each model's units sold that are not attributed to product ads."""
    data = DataFolder(spark, data_dir)
    sales = read_booked_lines(data).filter(IS_SALE)
    units_sold = sales.selectExpr(
        *ACCOUNT_PERIOD_KEY, "sku", "quantity AS units_sold", "true AS sold"
    )
    ad_units = data.ads.filter(F.col("family") == PRODUCT_ADS).selectExpr(
        *ACCOUNT_PERIOD_KEY, "advertised_sku AS sku", "sku_units AS ad_units"
    )
    return (
        with_settlement_model(units_sold, data.products, summable=["units_sold"])
        .unionByName(
            with_exact_model(ad_units, data.products, summable=["ad_units"]),
            allowMissingColumns=True,
        )
        .groupBy(*STATEMENT_KEY)
        .agg(
            *money_sums("units_sold"),
            count_sum("ad_units").alias("ad_units"),
            F.bool_or("sold").alias("sold"),
        )
        .filter("sold")
        .drop("sold")
        .withColumn("organic_units", as_money("greatest(units_sold - ad_units, 0)"))
        .withColumn(
            "organic_share",
            F.when(F.col("units_sold") > 0, ratio("organic_units", "units_sold")),
        )
    )


def fee_burden_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of net sales that goes to commission, fulfilment and refunds, with subtotals per country."""
    levels = {
        "account_period": [*ACCOUNT_KEY, "period"],
        "account": ACCOUNT_KEY,
        "country_period": ["country", "period"],
        "country": ["country"],
    }
    statement = build_statement(
        compute_archive_sums(
            DataFolder(spark, data_dir), [*CORE_SUMS, "selling_fees", "fba_fees"]
        )
    )
    agg_exprs = [
        F.count_distinct("model_no").alias("n_models"),
        *money_sums("net_sales", "selling_fees", "fba_fees"),
        *share_sums("refund"),
    ]
    return aggregate_by_levels(statement, levels, agg_exprs).withColumns(
        {
            "fee_share": ratio("-(selling_fees + fba_fees)", "net_sales"),
            "refund_share": ratio("-refund", "net_sales"),
        }
    )


def model_period_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's net sales from its first period onward, zero-filling periods with no sales."""
    data = DataFolder(spark, data_dir)
    model_window = Window.partitionBy("country", "model_no").orderBy("period")
    # Fill gaps by exploding each period with sales into itself and the empty periods that follow it.
    filled_sales = (
        _aggregate_sales_by_model(data, "country", "period")
        .withColumns(
            {
                "sold_in": F.col("period"),
                "next_sold_in": F.lead("period").over(model_window),
            }
        )
        .withColumn(
            "period",
            F.explode(
                periods_between(
                    "sold_in", "next_sold_in", list_periods(data.settlements)
                )
            ),
        )
        .select(
            "country",
            "model_no",
            "period",
            as_money("if(period = sold_in, net_sales, 0)").alias("net_sales"),
        )
    )
    return filled_sales.withColumns(
        {
            "previous_sales": F.lag("net_sales").over(model_window),
            "cumulative_sales": F.sum("net_sales").over(model_window),
        }
    ).withColumn("growth", ratio("net_sales - previous_sales", "abs(previous_sales)"))


def model_abc_ranking(
    spark: SparkSession, data_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank each country's models by net sales and assign ABC tiers by the cumulative share of higher-ranked models."""
    models = (
        _aggregate_sales_by_model(DataFolder(spark, data_dir), "country")
        .filter("net_sales > 0")
        .selectExpr("*", "1L AS models")
    )
    ranked = with_running_totals(
        models, ["country"], [F.desc("net_sales"), "model_no"], ["net_sales", "models"]
    )
    preceding_x100 = F.expr("(running_net_sales - net_sales) * 100")
    total = F.col("whole_net_sales")
    return ranked.select(
        "country",
        "model_no",
        "net_sales",
        F.col("running_models").alias("place"),
        ratio("running_net_sales", "whole_net_sales").alias("cumulative_share"),
        F.when(preceding_x100 < total * a_percent, "A")
        .when(preceding_x100 < total * b_percent, "B")
        .otherwise("C")
        .alias("tier"),
    )


def tax_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tax collected, withheld and due per destination region, net of refunds."""
    return (
        read_booked_lines(DataFolder(spark, data_dir))
        .filter("route IN ('order', 'refund')")
        .groupBy(
            *ACCOUNT_PERIOD_KEY,
            F.expr("coalesce(upper(trim(order_state)), '')").alias("state"),
        )
        .agg(
            *money_sums("net_sales"),
            money_sum(row_sum_sql(COLLECTED_TAXES)).alias("tax_collected"),
            money_sum("marketplace_withheld_tax").alias("tax_withheld"),
        )
        .withColumn("tax_due", as_money("tax_collected + tax_withheld"))
    )


def daily_sales_and_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, net sales and ad spend per account and UTC day, with the trailing seven-day ad share."""
    data = DataFolder(spark, data_dir)
    sales = (
        read_order_lines(data)
        .withColumn(
            "day",
            F.explode(
                F.array_compact(
                    F.array(utc_day(parse_posting_time(F.col("date_time"))))
                )
            ),
        )
        .groupBy(*ACCOUNT_KEY, "day")
        .agg(F.count_distinct("order_id").alias("n_orders"), *subtotals("net_sales"))
    )
    ads = data.ads.selectExpr(
        *ACCOUNT_KEY, "report_date AS day", "spend AS ad_spend"
    ).dropna(subset="day")
    window_7d = trailing_days_window(ACCOUNT_KEY, "day", 7)
    return (
        sales.unionByName(ads, allowMissingColumns=True)
        .groupBy(*ACCOUNT_KEY, "day")
        .agg(
            count_sum("n_orders").alias("n_orders"),
            *money_sums("net_sales", "ad_spend"),
        )
        .withColumns(
            {
                "week_spend": F.sum("ad_spend").over(window_7d),
                "week_sales": F.sum("net_sales").over(window_7d),
            }
        )
        .withColumn("ad_share_7d", ratio("week_spend", "week_sales"))
        .drop("week_spend", "week_sales")
    )
