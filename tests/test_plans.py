"""Query plan regression tests, guarding against seemingly harmless changes that could greatly increase run time."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sellerbooks.functions import campaigns
from sellerbooks.jobs import JOBS
from sellerbooks.operators.attribution import with_ad_name
from sellerbooks.operators.joins import fits_broadcast
from sellerbooks.session import settings
from sellerbooks.sources.report_files import read_settlement_files
from sellerbooks.sources.tables import DataFolder
from tests.builders import write_data_folder


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name", ["ad_model_resolution", "similar_sku_suggestions", "refund_rate_by_cohort"]
)
def test_large_tables_use_equi_joins_without_broadcast_or_python_udfs(
    spark, no_broadcast, odd_dir, plan_of, name
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python",
        plan_of(JOBS[name](spark, odd_dir)),
    )


def test_file_filter_is_pushed_down_and_content_is_decoded_once(
    spark, odd_dir, plan_of
):
    plan = plan_of(read_settlement_files(DataFolder(spark, odd_dir).files, {}))
    assert "StringStartsWith(file_name,P)" in plan
    assert (
        len(re.findall("ReadSchema.*content", plan))
        == plan.count("unpack(")
        == plan.count("(?s:.++)")
        == 1
    )


def test_wasted_ad_spend_applies_partial_top_n_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        JOBS["wasted_ad_spend"](spark, odd_dir)
    )


@pytest.mark.parametrize(
    "name", ["settlement_statement", "catalog_restatement", "legacy_statement_gap"]
)
def test_settlements_are_scanned_once_when_catalog_exceeds_broadcast_threshold(
    spark, small_dir, monkeypatch, name
):
    settlements_df = DataFolder(spark, small_dir).settlements
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        DataFolder,
        "settlements",
        settlements_df.mapInArrow(count_rows, settlements_df.schema),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16KB"}):
        assert not fits_broadcast(DataFolder(spark, small_dir).products)
        assert JOBS[name](spark, small_dir).count() > 0
    assert n_read.value == settlements_df.count()


def test_ad_name_is_cleaned_once_per_row_when_tokens_cannot_be_broadcast(
    spark, no_broadcast, small_dir, monkeypatch
):
    ads = DataFolder(spark, small_dir).ads
    n_cleaned = spark.sparkContext.accumulator(0)
    strip_noise = campaigns.strip_noise

    @F.arrow_udf("string")
    def count_names(names: pa.Array) -> pa.Array:
        n_cleaned.add(len(names))
        return names

    monkeypatch.setattr(
        campaigns,
        "strip_noise",
        lambda name, naming: strip_noise(count_names(name), naming),
    )
    assert JOBS["ad_model_resolution"](spark, small_dir).count() > ads.count()
    assert (
        n_cleaned.value
        == ads.count() + with_ad_name(ads).select("name").distinct().count()
    )


@pytest.mark.parametrize("hot_name", ["HM101", None])
def test_skewed_ad_token_is_spread_across_partitions(
    spark, no_broadcast, tmp_path, hot_name
):
    ads = [{"campaign_name": hot_name if i % 4 else f"XY{i}"} for i in range(2000)]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        resolved_df = JOBS["ad_model_resolution"](
            spark, write_data_folder(tmp_path, ad_rows=ads)
        )
        partition_sizes = [
            count
            for _, count in resolved_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 500
