"""Tests for the ML models: holdout accuracy and absence of data leakage."""

import math
import random

import pytest

from sellerbooks.plans import predictions
from sellerbooks.plans.ledger_sql import LEDGER_TABLES, total
from sellerbooks.plans.refunds_sql import PURCHASES_TABLE
from tests.builders import products, rules, write_data_folder
from tests.compare import assert_matches_sql, assert_rows_equal, open_duckdb
from tests.oddities import PERIODS, build_edge_case_tables

LATEST_PERIOD = PERIODS[-1]

# For each model: its prediction columns, and reference SQL for its other columns on the edge-case data.
MODELS = {
    "ad_conversion_model": (
        ["expected_orders"],
        f"SELECT row_id, clicks, orders FROM ad_rows WHERE period = '{LATEST_PERIOD}' AND clicks > 0 AND orders >= 0",
    ),
    "refund_risk_scores": (
        ["risk"],
        f"""WITH {LEDGER_TABLES}, {PURCHASES_TABLE}
            SELECT country, account, order_id, model_no, refund_period IS NOT NULL AS refunded
            FROM purchases WHERE order_period = '{LATEST_PERIOD}'""",
    ),
    "transaction_class_suggestions": (
        ["suggested_class", "confidence"],
        f"""WITH {LEDGER_TABLES}
            SELECT row_id, lines.period, arg_min_null(transaction_type, rule_id) AS rule_class
            FROM lines LEFT JOIN classes USING (row_id)
            GROUP BY ALL HAVING rule_class IS NULL OR lines.period = '{LATEST_PERIOD}'""",
    ),
    "model_demand_forecast": (
        ["forecast_units"],
        f"""WITH {LEDGER_TABLES}
            SELECT country, model_no, {total("quantity", f"period = '{PERIODS[-2]}'")} AS previous_units,
                   {total("quantity", f"period = '{LATEST_PERIOD}'")} AS actual_units
            FROM ledger WHERE route = 'order' AND transaction_type = 'Order'
            GROUP BY ALL HAVING min(period) < '{LATEST_PERIOD}'""",
    ),
}


def write_modified_data_folder(folder, get_overrides):
    tables = build_edge_case_tables()
    modified_tables = {
        name: [row | get_overrides(row) for row in tables[name]]
        for name in ("ad_rows", "settlement_rows")
    }
    return write_data_folder(folder, **tables | modified_tables)


@pytest.mark.parametrize("name", MODELS)
def test_predictions_are_finite_for_all_edge_case_rows(side_by_side, odd_dir, name):
    def check(spark, name):
        prediction_cols, sql = MODELS[name]
        result_df = getattr(predictions, name)(spark, odd_dir)
        assert_matches_sql(result_df.drop(*prediction_cols), open_duckdb(odd_dir), sql)
        upper_bound = 1 if prediction_cols[-1] in ("risk", "confidence") else math.inf
        assert all(
            math.isfinite(row[-1]) and 0 <= row[-1] <= upper_bound
            for row in result_df.collect()
        )

    side_by_side(check)


@pytest.mark.parametrize("name", MODELS)
def test_single_period_yields_no_predictions(side_by_side, tmp_path, name):
    data_dir = write_modified_data_folder(
        tmp_path, lambda row: {"period": LATEST_PERIOD}
    )

    def check(spark, name):
        rows = (
            getattr(predictions, name)(spark, data_dir)
            .select(*MODELS[name][0])
            .collect()
        )
        assert {value for row in rows for value in row} == (
            set() if name == "model_demand_forecast" else {None}
        )

    side_by_side(check)


@pytest.mark.parametrize(
    ("name", "outcome"),
    [("ad_conversion_model", "orders"), ("model_demand_forecast", "actual_units")],
)
def test_latest_period_outcomes_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, name, outcome
):
    def inflate_outcomes(row):
        return (
            {"orders": row.get("orders") and 999, "units": 5, "quantity": "50"}
            if row["period"] == LATEST_PERIOD
            else {}
        )

    job = getattr(predictions, name)
    inflated_dir = write_modified_data_folder(tmp_path, inflate_outcomes)
    assert_rows_equal(
        job(spark, inflated_dir).drop(outcome),
        job(spark, odd_dir).drop(outcome).collect(),
    )


def test_refunds_of_scored_purchases_do_not_leak_into_risk_scores(spark, tmp_path):
    tables = build_edge_case_tables()
    purchases = [
        {"period": LATEST_PERIOD, "type": "Order", "order_id": f"N{i}", "sku": "HM101"}
        for i in range(50)
    ]
    risk_scores = []
    for scenario, refunds in {
        "kept": [],
        "returned": [row | {"type": "Refund"} for row in purchases],
    }.items():
        rows = tables["settlement_rows"] + purchases + refunds
        data_dir = write_data_folder(
            tmp_path / scenario, **tables | {"settlement_rows": rows}
        )
        risk_scores.append(
            predictions.refund_risk_scores(spark, data_dir).drop("refunded").collect()
        )
    assert_rows_equal(*risk_scores)


def test_conversion_model_halves_squared_error_of_global_rate_baseline(
    spark, large_dir
):
    [(global_rate,)] = (
        open_duckdb(large_dir)
        .sql(
            """
        SELECT sum(orders) / sum(clicks) FROM ad_rows
        WHERE clicks > 0 AND orders >= 0 AND period < (SELECT max(period) FROM ad_rows)"""
        )
        .fetchall()
    )
    pdf = predictions.ad_conversion_model(spark, large_dir).toPandas()
    assert ((pdf.orders - pdf.expected_orders) ** 2).sum() < 0.5 * (
        (pdf.orders - pdf.clicks * global_rate) ** 2
    ).sum()


def test_refund_risk_auc_exceeds_threshold(spark, large_dir):
    pdf = predictions.refund_risk_scores(spark, large_dir).toPandas()
    n_refunded = pdf.refunded.sum()
    n_not_refunded = (~pdf.refunded).sum()
    mann_whitney_u = (
        pdf.risk.rank()[pdf.refunded].sum() - n_refunded * (n_refunded + 1) / 2
    )
    assert mann_whitney_u / (n_refunded * n_not_refunded) > 0.7


def test_suggested_classes_agree_with_rules(spark, large_dir):
    pdf = (
        predictions.transaction_class_suggestions(spark, large_dir)
        .dropna(subset="rule_class")
        .toPandas()
    )
    is_correct = pdf.suggested_class == pdf.rule_class
    assert is_correct.mean() > 0.99
    assert is_correct[pdf.rule_class != "Order"].mean() > 0.95


def test_forecast_outperforms_previous_period_baseline(spark, large_dir):
    pdf = (
        predictions.model_demand_forecast(spark, large_dir)
        .drop("country", "model_no")
        .toPandas()
        .astype(float)
    )
    abs_errors = pdf.sub(pdf.actual_units, axis="index").abs().sum()
    assert abs_errors.forecast_units < 0.8 * abs_errors.previous_units


def test_forecast_uses_full_history_since_first_sale_of_each_model(spark, tmp_path):
    # "steady" has a 50% share for seven months, then no sales for five; only the early months determine its median.
    units_by_sku = {
        "steady": [5] * 7 + [0] * 5,
        "filler": [5] * 7 + [10] * 4 + [6],
        "launched": [0] * 11 + [4],
    }
    lines = [
        {
            "type": "Order",
            "sku": sku,
            "period": f"2023-{month:02d}",
            "quantity": str(quantity),
        }
        for sku, history in units_by_sku.items()
        for month, quantity in enumerate(history, 1)
        if quantity
    ]
    lines.append(
        {"type": "Order", "sku": "launched", "period": "2024-01", "quantity": "99"}
    )
    data_dir = write_data_folder(
        tmp_path, settlement_rows=lines, type_rules=rules(Order="Order")
    )
    forecasts = dict(
        predictions.model_demand_forecast(spark, data_dir)
        .select("model_no", "forecast_units")
        .collect()
    )
    assert forecasts == pytest.approx({"steady": 5, "filler": 5, "launched": 4})


def test_matcher_resolves_abbreviations_mismatched_by_patterns(spark, tmp_path):
    rng = random.Random(8)
    # Ten accounts use the same initials and numbers for different products, so only the account disambiguates them.
    account_products = [
        (
            f"AC{account}",
            f"FL{''.join(rng.choices('GHJKLMNOPQ', k=4))}{number}",
            f"M{account}-{number}",
        )
        for account in range(10)
        for number in range(100, 105)
    ]
    name_builders = {
        "clean": lambda sku: f"{sku}_VIDEO",
        "initials": lambda sku: f"FL{sku[-3:]}",
        "series": lambda sku: f"{sku[:-3]} auto",
        "nonsense": lambda sku: "summer promo",
    }
    ads = [
        {"account": account, "campaign_name": build_name(sku)}
        for account, sku, _ in account_products
        for build_name in name_builders.values()
    ]
    catalog = products(*[(sku, None, model) for _, sku, model in account_products])
    result_df = predictions.campaign_model_matcher(
        spark, write_data_folder(tmp_path, product_codes=catalog, ad_rows=ads)
    )
    matches = {(row.account, row.campaign_name): row for row in result_df.collect()}
    for account, sku, model in account_products:
        initials_match = matches[account, name_builders["initials"](sku)]
        series_match = matches[account, name_builders["series"](sku)]
        assert initials_match.suggested_model == model
        assert initials_match.verdict == (
            "confirmed" if account == "AC0" else "disputed"
        )
        assert (series_match.suggested_model, series_match.verdict) == (
            model,
            "recovered",
        )
        assert matches[account, "summer promo"].verdict == "unknown"
        assert (account, name_builders["clean"](sku)) not in matches


def test_matcher_outperforms_patterns_on_unambiguous_names(spark, large_dir):
    ground_truth = open_duckdb(large_dir).sql(r"""
        SELECT campaign_name, min(model_no) AS meant
        FROM (SELECT model_no, unnest([lower(sku), 'Q-' || sku[2:], sku[:2] || sku[-3:]]) AS campaign_name
              FROM product_codes WHERE regexp_full_match(sku, '[A-Z]{5,}\d{3}'))
        GROUP BY ALL HAVING count(*) = 1 AND meant IS NOT NULL""")
    pdf = (
        predictions.campaign_model_matcher(spark, large_dir)
        .toPandas()
        .merge(ground_truth.df())
    )
    assert len(pdf) > 200
    assert (
        (pdf.suggested_model == pdf.meant).mean()
        > 0.9
        > (pdf.rule_model == pdf.meant).mean()
    )


def test_matcher_returns_one_row_per_uncertain_token_on_edge_cases(spark, odd_dir):
    keys = [
        row[:4] for row in predictions.campaign_model_matcher(spark, odd_dir).collect()
    ]
    assert 0 < len(keys) == len(set(keys))
