"""Test that a catalogue that is small on disk but large in memory is not broadcast based on its file size."""

import re
from pathlib import Path

import pytest

from sellerbooks.jobs import JOBS
from sellerbooks.session import settings
from tests.builders import products, rules, write_data_folder

BROADCAST_LIMIT = 100_000
N_PRODUCTS = 600


@pytest.fixture
def run_on_wide_catalogue(spark, tmp_path, monkeypatch, capsys):
    """Return a job runner that fails if any query plan broadcasts the catalogue's tokens or substrings."""
    catalogue = products(
        *[(f"HM{i}", None, f"{i}{'m' * 300}") for i in range(N_PRODUCTS)]
    )
    ads = [
        {"campaign_name": name, "clicks": 1}
        for name in (*[row["sku"] for row in catalogue], "X-m599", "QQ")
    ]
    data_dir = write_data_folder(tmp_path, product_codes=catalogue, ad_rows=ads)
    assert (
        2 * Path(data_dir, "product_codes.parquet").stat().st_size
        < BROADCAST_LIMIT
        < 300 * N_PRODUCTS
    )
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def print_plan(df):
        df.explain()
        return df

    def run_job(job_name, threshold=BROADCAST_LIMIT):
        monkeypatch.setattr(
            dataframe_cls, "checkpoint", lambda df: original_checkpoint(print_plan(df))
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
            rows = print_plan(JOBS[job_name](spark, data_dir)).collect()
        assert not re.findall(
            r"BroadcastHashJoin \[(?:sku|token|pattern|anchor.*BuildLeft)",
            capsys.readouterr().out,
        )
        return rows

    return run_job


def test_completeness_does_not_broadcast_wide_catalogue(run_on_wide_catalogue):
    [row] = run_on_wide_catalogue("ad_model_completeness")
    assert (row.n_by_sku, row.n_by_fuzzy, row.n_unresolved) == (N_PRODUCTS, 1, 1)


def test_resolution_does_not_broadcast_wide_catalogue(run_on_wide_catalogue):
    match_methods = [
        row.matched_by for row in sorted(run_on_wide_catalogue("ad_model_resolution"))
    ]
    assert match_methods == ["sku"] * N_PRODUCTS + ["fuzzy", "none"]


def test_rollup_does_not_broadcast_wide_catalogue(run_on_wide_catalogue):
    rows = run_on_wide_catalogue("ad_performance_rollup")
    assert [row.clicks for row in rows if row.level == "country"] == [N_PRODUCTS + 2]


def test_margins_do_not_broadcast_wide_catalogue(run_on_wide_catalogue):
    assert len(run_on_wide_catalogue("model_margin_after_ads")) == N_PRODUCTS + 1


def test_few_tokens_matching_wide_model_are_not_broadcast(spark, tmp_path, capsys):
    model = "m" * 2000
    ads = [{"campaign_name": f"K{i}-2PK"} for i in range(200)]
    data_dir = write_data_folder(
        tmp_path, product_codes=products(("HM101-2PK", None, model)), ad_rows=ads
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_LIMIT)}
    ):
        resolved_df = JOBS["ad_model_resolution"](spark, data_dir)
        assert [row.model_no for row in resolved_df.collect()] == [model] * 200
        resolved_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.fixture
def small_heap(spark):
    """Override the reported driver memory so the per-broadcast budget is about ``BROADCAST_LIMIT``."""
    with (
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {"spark.driver.memory": "10m"}),
    ):
        yield


def test_rollup_caps_broadcasts_by_heap_size_regardless_of_threshold(
    run_on_wide_catalogue, small_heap
):
    rows = run_on_wide_catalogue("ad_performance_rollup", threshold="1g")
    assert [row.clicks for row in rows if row.level == "country"] == [N_PRODUCTS + 2]


def test_margins_cap_broadcasts_by_heap_size_regardless_of_threshold(
    run_on_wide_catalogue, small_heap
):
    assert (
        len(run_on_wide_catalogue("model_margin_after_ads", threshold="1g"))
        == N_PRODUCTS + 1
    )


def test_margins_plan_size_does_not_grow_with_partition_count(
    spark, no_broadcast, tmp_path, capsys
):
    data_dir = write_data_folder(
        tmp_path,
        product_codes=products(("HM101", None, "M1")),
        type_rules=rules(Order="Order"),
        settlement_rows=[
            {"type": "Order", "sku": "HM101", "product_sales": "10", "total": "8"}
        ],
        ad_rows=[{"campaign_name": "HM101", "spend": 3}],
    )
    plan_sizes = []
    for n_partitions in (8, 2048):
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            margins_df = JOBS["model_margin_after_ads"](spark, data_dir)
            margins_df.explain("formatted")
            plan_sizes.append(len(capsys.readouterr().out))
            assert [
                (row.model_no, row.net_sales, row.margin)
                for row in margins_df.collect()
            ] == [("M1", 10, 5)]
    assert plan_sizes[1] < 1.2 * plan_sizes[0]
