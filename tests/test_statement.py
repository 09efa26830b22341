"""Tests for one account's statement and campaign spend allocation, using hand-computed expected values."""

from decimal import Decimal

import pytest

from sellerbooks.operators.attribution import split_among_tokens
from sellerbooks.operators.checks import RowCountError
from sellerbooks.plans import ledger
from sellerbooks.plans.statements import (
    legacy_statement_gap,
    settlement_statement,
    settlement_statement_legacy,
    statement_export,
)
from sellerbooks.sinks.table import Table
from tests.builders import products, rules, write_data_folder
from tests.compare import assert_rows_equal

INPUT_COLUMNS = "type sku product_sales shipping_credits promotional_rebates product_sales_tax other total".split()
OUTPUT_COLUMNS = "model_no order_total net_sales product_sales_tax total other_overhead freight refund adjustment".split()


@pytest.fixture
def account(tmp_path):
    lines = [
        ("Order", "S1", "300", "20", "-20", "30", "0", "330"),
        ("Order", "B2", "100", "0", "0", "10", "0", "110"),
        ("Refund", "S1", "-50", "0", "0", "-5", "0", "-55"),
        ("Refund", "M3", "-20", "0", "0", "-2", "0", "-22"),
        ("Adjustment", "S2", "0", "0", "0", "0", "7", "7"),
        ("Fee", None, "0", "0", "0", "0", "0", "-40"),
        ("Order", None, "0", "0", "0", "0", "0", "-8"),
        ("Adjustment", None, "0", "0", "0", "0", "0", "-4"),
        ("Refund", None, "0", "0", "0", "0", "0", "-16"),
    ]
    return write_data_folder(
        tmp_path / "data",
        settlement_rows=[dict(zip(INPUT_COLUMNS, line)) for line in lines],
        type_rules=rules(
            Order="Order", Refund="退款", Adjustment="调整", Fee="service-fee"
        ),
        product_codes=products(
            ("S1", "B1", "M1"), ("S2", "B2", "M2"), ("S1", "B1", "entered later")
        ),
    )


def test_statement_matches_expected_totals(spark, account):
    expected = [
        ("M1", 320, 300, 25, 330, -30.0, -9.0, -62.0, 0),
        ("M2", 100, 100, 10, 110, -10.0, -3.0, -4.0, 14),
        ("M3", 0, 0, -2, 0, 0.0, 0.0, -20.0, 0),
    ]
    assert_rows_equal(
        settlement_statement(spark, account).select(*OUTPUT_COLUMNS), expected
    )


def test_legacy_statement_understates_freight_pooled_refunds_and_tax(spark, account):
    expected = [
        ("M1", 320, 300, 25, 330, -30.0, -3.0, -50.0, 0),
        ("M2", 100, 100, 10, 110, -10.0, -1.0, -4.0, 14),
        ("M3", 0, 0, 0, 0, 0.0, 0.0, -20.0, 0),
    ]
    assert_rows_equal(
        settlement_statement_legacy(spark, account).select(*OUTPUT_COLUMNS), expected
    )


@pytest.mark.parametrize(
    ("legacy", "shares"), [(False, [108.0, 54.0, 36.0]), (True, [108.0, 27.0, 4.0])]
)
def test_spend_is_allocated_across_tokens(spark, legacy, shares):
    ads_df = spark.sql(
        "SELECT explode(array('HM101', 'HM101 102', 'HM101 102 103')) AS name, 108 AS spend"
    )
    expected = [
        (n_tokens, share)
        for n_tokens, share in enumerate(shares, 1)
        for _ in range(n_tokens)
    ]
    assert_rows_equal(
        split_among_tokens(ads_df, ["spend"], legacy=legacy).select(
            "n_tokens", "spend"
        ),
        expected,
    )


def test_ledger_is_not_published_if_row_count_increases(
    spark, account, tmp_path, monkeypatch
):
    original_match = ledger.with_settlement_model
    monkeypatch.setattr(
        ledger,
        "with_settlement_model",
        lambda df, catalog, **_: original_match(df.union(df), catalog),
    )
    with pytest.raises(RowCountError, match="9 rows into 18"):
        ledger.settlement_ledger(spark, account, str(tmp_path))
    assert not Table(spark, f"{tmp_path}/settlement_ledger").exists()


def test_corrections_are_exact_beyond_double_precision(spark, tmp_path):
    lines = [
        {
            "type": "Order",
            "sku": "S1",
            "product_sales": "1",
            "selling_fees": "9999999999999.9901",
        },
        {"type": "Order", "sku": "S1", "selling_fees": "1,234"},
        {"type": "Order", "total": "-8"},
        {"type": "Adjustment", "total": "-4"},
    ]
    data_dir = write_data_folder(
        tmp_path,
        settlement_rows=lines,
        type_rules=rules(Order="Order", Adjustment="调整"),
    )
    expected_fees = (
        "selling_fees",
        Decimal("10000000000001.2241"),
        Decimal("10000000001233.9901"),
        Decimal("1232.766"),
    )
    corrections_df = legacy_statement_gap(spark, data_dir).select(
        "figure", "booked", "correct", "correction"
    )
    assert sorted(corrections_df.collect()) == [("freight", -4, -12, -8), expected_fees]


def test_export_is_sorted_and_uses_accounting_workbook_labels(spark, tmp_path):
    keys = [
        (period, account, sku)
        for period in ("2024-07", "2024-08")
        for account in "AB"
        for sku in ("M", "Z", "a")
    ]
    lines = [
        {"type": "Order", "period": period, "account": account, "sku": sku}
        for period, account, sku in keys[::-1]
    ]
    data_dir = write_data_folder(
        tmp_path, settlement_rows=lines, type_rules=rules(Order="Order")
    )
    export_df = statement_export(spark, data_dir, pools=["ad_fee"])
    assert [
        (row.period, row.account, row.model_no) for row in export_df.collect()
    ] == keys
    expected_labels = """period country account model_no 数量 产品收入 代收销售税 运费收入 代收运费税 包装收入 代收包装税 销售折扣
        代收销售折扣税 市场预扣税 selling_fees FBA配送费 其他交易费用 积分费 其他 合计 订单总额 销售金额 退款 调整 FBA运费
        ad_fee other_overhead"""
    assert export_df.columns == expected_labels.split()
