"""Tests for audits and analyses on one synthetic account, using hand-computed expected values."""

import math
from datetime import date

import pytest

from sellerbooks.jobs import JOBS
from tests.builders import products, rules, write_data_folder
from tests.compare import assert_rows_equal

JULY, AUGUST = "2024-07", "2024-08"
NOON = "Jul 1, 2024 12:00:00 PM PDT"
LATE_EVENING = "Jul 1, 2024 11:00:00 PM PDT"

SETTLEMENT_COLUMNS = """period settlement_id type sku order_id quantity product_sales product_sales_tax marketplace_withheld_tax
    selling_fees fba_fees other total order_state date_time""".split()
SETTLEMENT_ROWS = [
    (JULY, "P1", "Order", "S1", "W1", 1, 100, 8, -8, -15, -5, 0, 80, "wa ", NOON),
    (JULY, "P1", "Order", "S1", "W2", 1, 100, 8, -8, -15, -5, 0, 80, " Wa", NOON),
    (JULY, "P1", "Order", "S1", "W3", 1, 100, 8, -8, -15, -5, 0, 80, "WA", NOON),
    (JULY, "P1", "Order", "S1", "W4", 1, 100, 8, -8, -15, -5, 0, 80, "WA", NOON),
    (
        JULY,
        "P1",
        "Order",
        "S1",
        "W5",
        2,
        200,
        16,
        0,
        -30,
        -16,
        0,
        170,
        "OR",
        LATE_EVENING,
    ),
    (JULY, "P1", "Order", "S2", "W6", 1, 40, 0, 0, -6, -4, 0, 31),
    (JULY, "P1", "Transfer", None, None, 0, 0, 0, 0, 0, 0, -521, -521),
    (AUGUST, "P2", "Refund", "S1", "W1", 1, -100, -8, 8, 0, 0, 0, -100, "WA"),
    (AUGUST, "P2", "Refund", "S2", "W9", 1, -40, 0, 0, 0, 0, 0, -40),
    (AUGUST, "P2", "Ads", None, None, 0, 0, 0, 0, 0, 0, -25, -25),
    (AUGUST, "P2", "Fee", None, None, 0, 0, 0, 0, 0, 0, -3, -3),
    (AUGUST, "P2", "Mystery", None, None, 0, 0, 0, 0, 0, 0, "n/a", 7),
]
AD = "family campaign_name advertised_sku asin report_date impressions clicks spend sales units sku_units".split()
AD_ROWS = [
    ("A", "c1", "S1", "B1", date(2024, 7, 1), 100, 10, 10, 100, 1, 2),
    ("A", "c1", "S1", "B1", date(2024, 7, 7), 100, 10, 5, 0, 0, 0),
    ("A", "c1", "S1", "B1", date(2024, 7, 8), 200, 20, 3, 0, 0, 0),
    ("A", "c1", "S1", "B1", date(2024, 7, 8), 9, 9, 0, 50, 1, 1),
    ("A", "c2", "ZZZ", "B9", None, 0, 4, 12, 2),
    ("D", "c3", "S2", None, None, 0, 1, 2, 1),
]
FEES_IN_JULY = (JULY, 640, 136 / 640, 0.0)
FEES_IN_AUGUST = (AUGUST, 0, None, None)
EXPECTED_FEE_TOTALS = (None, 640, 136 / 640, 140 / 640)


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    type_rules = rules(
        Order="Order",
        Refund="退款",
        Ads="ad-fee",
        Transfer="transfer",
        Fee="service-fee",
        Deal="deal-fee",
    )
    return write_data_folder(
        tmp_path_factory.mktemp("worked"),
        settlement_rows=[
            {
                column: str(value)
                for column, value in zip(SETTLEMENT_COLUMNS, line)
                if value is not None
            }
            for line in SETTLEMENT_ROWS
        ],
        ad_rows=[dict(zip(AD, ad)) for ad in AD_ROWS],
        type_rules=type_rules + rules(Fee="storage-fee"),
        product_codes=products(("S1", "B1", "M1"), ("S2", "B2", "M2-New")),
    )


def test_elasticity_is_one_half_when_sales_scale_with_sqrt_of_spend(spark, tmp_path):
    daily_metrics = [
        {"report_date": date(2024, 7, day), "spend": day**2, "sales": 3 * day}
        for day in range(1, 11)
    ]
    ads = [
        {"family": "A", "asin": asin, **metrics}
        for asin, history in (("B1", daily_metrics), ("B2", daily_metrics[1:]))
        for metrics in history
    ]
    result_df = JOBS["ad_spend_response"](
        spark, write_data_folder(tmp_path, ad_rows=ads)
    )
    assert_rows_equal(result_df, [("US", "B1", 10, 0.5, math.log(3), 1.0)])
