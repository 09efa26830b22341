"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from sellerbooks.plans import estimates
from sellerbooks.plans.ledger_sql import LEDGER_TABLES
from tests.compare import open_duckdb


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = open_duckdb(data_dir).sql("""
        SELECT country, account, period, count(*), count(DISTINCT order_id), count(DISTINCT sku)
        FROM settlement_rows GROUP BY country, ROLLUP (account, period)""")
    expected = {row[:3]: row[3:] for row in exact.fetchall()}
    actual = estimates.approx_distinct_orders(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        n_rows, *distinct_counts = expected[row.country, row.account, row.period]
        assert row.level == (
            "country"
            if row.account is None
            else "account" if row.period is None else "period"
        )
        assert row.n_rows == n_rows
        assert [row.approx_orders, row.approx_skus] == pytest.approx(
            distinct_counts, rel=0.05
        )


def test_quantiles_are_order_values_within_rank_tolerance(spark, data_dir):
    exact = open_duckdb(data_dir).sql(f"""
        WITH {LEDGER_TABLES}
        SELECT country, account, list(value::DOUBLE ORDER BY value)
        FROM (SELECT country, account, order_id, sum(net_sales) AS value FROM ledger
              WHERE route = 'order' AND transaction_type = 'Order' AND order_id IS NOT NULL AND net_sales IS NOT NULL
              GROUP BY ALL)
        GROUP BY ALL""")
    values_by_account = {row[:2]: row[2] for row in exact.fetchall()}
    actual = estimates.approx_order_value_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_orders for row in actual} == {
        key: len(values) for key, values in values_by_account.items()
    }
    for row in actual:
        values = values_by_account[row[:2]]
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1
                for rank in ranks
            )


def test_heavy_hitters_include_all_frequent_skus_and_exclude_rare_skus(spark, data_dir):
    exact = open_duckdb(data_dir).sql("""
        SELECT country, sku, count(*), sum(count(*)) OVER (PARTITION BY country)
        FROM settlement_rows WHERE sku IS NOT NULL GROUP BY country, sku""")
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    actual = estimates.approx_heavy_skus(spark, data_dir).collect()
    assert {row[:2] for row in actual} >= {
        key for key, (n_rows, total) in expected.items() if n_rows >= 0.002 * total
    }
    for row in actual:
        n_rows, total = expected[row[:2]]
        assert row.country_rows == total
        assert n_rows >= 0.001 * total >= abs(row.approx_rows - n_rows)


def test_heavy_hitters_when_sku_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    sku_expr = """CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1100 = 1 THEN 'light'
                  WHEN id % 3 = 2 THEN '' ELSE string(id) END"""
    settlements_df = spark.range(0, 150_000, numPartitions=4).selectExpr(
        "'US' AS country", f"{sku_expr} AS sku"
    )
    settlements_df.write.parquet(f"{tmp_path}/settlement_rows.parquet")
    actual = {
        row.sku: row.approx_rows
        for row in estimates.approx_heavy_skus(spark, str(tmp_path)).collect()
    }
    assert actual == pytest.approx({"heavy": 300, "": 49_855}, abs=150)
