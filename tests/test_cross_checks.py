"""Cross-check every job that can be expressed in SQL against its reference query in DuckDB."""

from functools import partial

import pytest

from sellerbooks.jobs import JOBS
from sellerbooks.plans import (
    ad_insights_sql,
    attribution_sql,
    audits_sql,
    catalog_sql,
    incremental_sql,
    intake_sql,
    ledger_sql,
    profitability_sql,
    refunds_sql,
    statements_sql,
)
from sellerbooks.streaming import ads_sql, settlements_sql
from tests.compare import assert_matches_sql, open_duckdb

SQL_MODULES = (
    intake_sql,
    catalog_sql,
    attribution_sql,
    ad_insights_sql,
    ledger_sql,
    statements_sql,
    audits_sql,
    profitability_sql,
    refunds_sql,
    incremental_sql,
    ads_sql,
    settlements_sql,
)
SQL_BY_JOB = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in JOBS
    if hasattr(module, name.upper())
}

# Together, these jobs cover every type of lookup in the library.
JOBS_WITH_LOOKUPS = (
    "duplicate_report_files",
    "product_identity_groups",
    "ad_model_resolution",
    "product_ad_exclusions",
    "unclassified_transactions",
    "overhead_allocation",
    "model_margin_after_ads",
    "refund_order_match",
    "ad_redelivery_upsert",
)


def cross_check(data_dir, spark, name):
    assert_matches_sql(
        JOBS[name](spark, data_dir), open_duckdb(data_dir), SQL_BY_JOB[name]
    )


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_matches_sql_on_edge_cases(side_by_side, odd_dir, name):
    side_by_side(partial(cross_check, odd_dir))


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_matches_sql_on_edge_cases_without_broadcast(side_by_side, odd_dir, name):
    def check_without_broadcast(spark, name):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        cross_check(odd_dir, spark, name)

    side_by_side(check_without_broadcast)


@pytest.mark.parametrize(
    "name", ["settlement_normalize", "settlement_statement", "ad_model_resolution"]
)
def test_matches_sql_on_sample_tables(side_by_side, small_dir, name):
    side_by_side(partial(cross_check, small_dir))
