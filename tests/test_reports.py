"""Tests for the file-based periodic reports and the period close."""

import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sellerbooks.cli import main
from sellerbooks.operators import ad_reports
from sellerbooks.operators.checks import RowCountError
from sellerbooks.plans import period_close, reports, reports_sql
from sellerbooks.schema import AD_MONEY_METRICS, SETTLEMENT_MEASURES
from sellerbooks.sinks.loads import FileLoad
from sellerbooks.sinks.table import Table
from tests import brute_force
from tests.builders import products, rules, write_data_folder
from tests.compare import assert_matches_sql, assert_rows_equal, open_duckdb
from tests.oddities import build_edge_case_tables

LEGACY_REPORTS = ("campaign_ad_report_legacy", "settlement_summary_legacy")


def load_report_rows_into_duckdb(data_dir, report_name):
    """Return a DuckDB connection loaded with the rows the report is expected to parse from its input files."""
    files = brute_force.read_reports(
        data_dir, translate=report_name != "ad_spend_report"
    )
    input_tables = {
        "loaded_ads": (brute_force.ad_rows(files), AD_MONEY_METRICS),
        "loaded_settlements": (
            brute_force.settlement_rows(files, report_name in LEGACY_REPORTS),
            SETTLEMENT_MEASURES,
        ),
    }
    table_name = (
        "loaded_settlements" if report_name.startswith("settlement") else "loaded_ads"
    )
    rows, decimal_cols = input_tables[table_name]
    connection = open_duckdb(data_dir)
    casts = ", ".join(f"{column}::DECIMAL(18,4) AS {column}" for column in decimal_cols)
    connection.from_arrow(pa.Table.from_pylist(rows)).project(
        f"* REPLACE ({casts})"
    ).create(table_name)
    return connection


def compute_expected_controls(data_dir):
    control_totals = []
    for name, column in period_close.CONTROL_COLUMNS.items():
        sql = f"SELECT period, '{name}', count(*), sum({column})::DOUBLE FROM ({getattr(reports_sql, name.upper())})"
        control_totals += (
            load_report_rows_into_duckdb(data_dir, name)
            .sql(f"{sql} GROUP BY period")
            .fetchall()
        )
    return control_totals


@pytest.mark.parametrize("name", [*period_close.REPORTS, *LEGACY_REPORTS])
def test_report_matches_reference_sql_on_edge_case_files(side_by_side, odd_dir, name):
    def check(spark, name):
        result_df = getattr(reports, name)(spark, odd_dir)
        assert_matches_sql(
            result_df,
            load_report_rows_into_duckdb(odd_dir, name),
            getattr(reports_sql, name.upper()),
        )

    side_by_side(check)


def test_period_close_publishes_all_reports_and_audit(spark, small_dir, tmp_path):
    assert_rows_equal(
        period_close.period_close_run(spark, small_dir, str(tmp_path)),
        compute_expected_controls(small_dir),
    )
    for name in period_close.REPORTS:
        published_df = Table(spark, f"{tmp_path}/{name}").read()
        assert_matches_sql(
            published_df,
            load_report_rows_into_duckdb(small_dir, name),
            getattr(reports_sql, name.upper()),
        )
    expected_audit = [file.audit for file in brute_force.read_reports(small_dir)]
    assert_rows_equal(Table(spark, f"{tmp_path}/ingest_audit").read(), expected_audit)


def test_interrupted_period_close_resumes_with_original_inputs(
    spark, odd_dir, tmp_path, stop_before_commit
):
    output_dir = tmp_path / "close"
    with stop_before_commit("display_ad_report"):
        period_close.close_periods(spark, odd_dir, str(output_dir))
    assert list(output_dir.glob("display_ad_report/part=*"))
    assert not Table(spark, f"{output_dir}/display_ad_report").exists()

    modified_dir = write_data_folder(
        tmp_path / "edited",
        **build_edge_case_tables() | {"product_codes": [], "type_rules": []},
    )
    assert_rows_equal(
        period_close.close_periods(spark, modified_dir, str(output_dir)),
        compute_expected_controls(odd_dir),
    )
    assert len(list(output_dir.glob("ad_spend_report/part=*"))) == 1

    paths_before = sorted(output_dir.rglob("*"))
    period_close.close_periods(spark, modified_dir, str(output_dir))
    assert sorted(output_dir.rglob("*")) == paths_before
    with pytest.raises(ValueError, match="other periods"):
        period_close.close_periods(
            spark, modified_dir, str(output_dir), periods=["2024-07"]
        )


def test_period_close_rejects_unknown_reports(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="choose reports"):
        period_close.close_periods(spark, odd_dir, str(tmp_path), ["publish_audit"])


def test_published_summary_is_labelled_and_partitioned_by_account(
    spark, odd_dir, tmp_path, caplog
):
    summary_df = reports.settlement_summary(spark, odd_dir, str(tmp_path))
    published_df = Table(spark, f"{tmp_path}/labelled_summary").read()
    assert published_df.columns[-6:] == [
        "退款",
        "调整",
        "FBA运费",
        "Account_pool",
        "ad_fee",
        "service_fee",
    ]
    assert_rows_equal(
        published_df.selectExpr(
            "account",
            "model_no",
            "`销售金额`",
            "`FBA运费`",
            "Account_pool + ad_fee + service_fee",
        ),
        summary_df.select(
            "account", "model_no", "net_sales", "freight", "other_overhead"
        ).collect(),
    )
    assert list(
        tmp_path.glob(
            "labelled_summary/part=*/period=2024-07/country=US/account=007/*.parquet"
        )
    )
    unclassified_df = (
        Table(spark, f"{tmp_path}/unclassified_lines")
        .read()
        .select("country", "type", "reason")
    )
    expected = [
        ("US", "Deal", "no_default"),
        ("US", "Mystery", "unknown_type"),
        ("DE", "Mystery", "unknown_type"),
    ]
    assert_rows_equal(unclassified_df, expected)
    assert "no rule classifies 3 settlement line(s)" in caplog.text


def make_report_file_row(file_name, *lines, period="2024-07"):
    return {
        "period": period,
        "file_name": file_name,
        "content": "\n".join(lines).encode(),
    }


SETTLEMENT_HEADER = "date_time,type,SKU,product_sales,shipping_credits,gift_wrap_credits,promotional_rebates,total"


def test_summary_has_one_column_per_pool_with_many_pools(spark, tmp_path):
    pools = [f"fee{i:03d}" for i in range(205)]
    lines = [
        "x,Order,S1,10,0,0,0,10",
        *[f"x,{pool},,0,0,0,0,{i}" for i, pool in enumerate(pools)],
    ]
    data_dir = write_data_folder(
        tmp_path / "data",
        report_files=[make_report_file_row("PUS-AC-a.csv", SETTLEMENT_HEADER, *lines)],
        type_rules=rules(Order="Order", **{pool: pool for pool in pools}),
    )
    assert reports.settlement_summary(
        spark, data_dir, str(tmp_path)
    ).first().other_overhead == sum(range(205))
    published_df = Table(spark, f"{tmp_path}/labelled_summary").read()
    assert published_df.columns[-206:] == ["FBA运费", *pools]
    assert published_df.first()[-205:] == tuple(range(205))


def test_legacy_summary_does_not_overwrite_current_summary(spark, tmp_path):
    lines = ['x,Order,S1,"1,234",0,0,0,0', *["x,Mystery,S1,0,0,0,0,5"] * 2]
    files = [make_report_file_row("PUS-AC-a.csv", SETTLEMENT_HEADER, *lines)]
    data_dir = write_data_folder(
        tmp_path / "data", report_files=files, type_rules=rules(Order="Order")
    )
    reports.settlement_summary(spark, data_dir, str(tmp_path))
    reports.settlement_summary_legacy(spark, data_dir, str(tmp_path))
    assert (
        Table(spark, f"{tmp_path}/labelled_summary").read().first()["销售金额"] == 1234
    )
    assert (
        str(
            Table(spark, f"{tmp_path}/labelled_summary_legacy")
            .read()
            .first()["销售金额"]
        )
        == "1.2340"
    )
    assert_rows_equal(
        Table(spark, f"{tmp_path}/unclassified_lines").read().select("sku", "total"),
        [("S1", 5)] * 2,
    )


def test_incremental_monthly_summaries_match_full_run(spark, tmp_path):
    def write_inputs(name: str, *extra_july_lines: str) -> str:
        august_lines = [
            "x,Order,S2,20,0,0,0,20",
            "x,Storage,,0,0,0,0,-4",
            "x,Coupon,,0,0,0,0,-6",
            "x,Riddle,S2,0,0,0,0,8",
        ]
        files = [
            make_report_file_row(
                "PUS-AC-a.csv",
                SETTLEMENT_HEADER,
                "x,Order,S1,10,0,0,0,10",
                "x,Rent,,0,0,0,0,-3",
                *extra_july_lines,
            ),
            make_report_file_row("PUS-AC-failed.csv"),
            make_report_file_row(
                "PUS-AC-a.csv", SETTLEMENT_HEADER, *august_lines, period="2024-08"
            ),
        ]
        # Each month has pools that the other lacks, and two of them differ only in case.
        type_rules = rules(Order="Order", Rent="fee", Storage="Fee", Coupon="coupon")
        return write_data_folder(
            tmp_path / name, report_files=files, type_rules=type_rules
        )

    def read_outputs(folder: str) -> list:
        table_names = ("labelled_summary", "unclassified_lines")
        dfs = [
            Table(spark, f"{tmp_path}/{folder}/{name}").read() for name in table_names
        ]
        return [*dfs, FileLoad(spark, f"{tmp_path}/{folder}/settlement_input").audit()]

    faulty_dir = write_inputs("faulty", "x,Typo,S1,0,0,0,0,1")
    corrected_dir = write_inputs("corrected", "x,Mystery,S1,0,0,0,0,5")
    for data_dir, period, model in [
        (faulty_dir, "2024-07", "S1"),
        (faulty_dir, "2024-08", "S2"),
        (corrected_dir, "2024-07", "S1"),
    ]:
        august_files = set(
            tmp_path.glob("monthly/*/part=*/period=2024-08/**/*.parquet")
        )
        summary_df = reports.settlement_summary(
            spark, data_dir, f"{tmp_path}/monthly", [period]
        )
        assert_rows_equal(summary_df.select("period", "model_no"), [(period, model)])
    assert (
        set(tmp_path.glob("monthly/*/part=*/period=2024-08/**/*.parquet"))
        == august_files
    )

    reports.settlement_summary(spark, corrected_dir, f"{tmp_path}/at_once")
    for incremental_df, full_df in zip(
        read_outputs("monthly"), read_outputs("at_once")
    ):
        assert incremental_df.columns == full_df.columns
        assert_rows_equal(incremental_df, full_df.collect())
    labelled_df, unclassified_df, _ = read_outputs("monthly")
    allocations_df = labelled_df.select("period", "Fee", "coupon", "fee_pool")
    assert_rows_equal(
        allocations_df, [("2024-07", 0.0, 0.0, -3.0), ("2024-08", -4.0, -6.0, 0.0)]
    )
    assert_rows_equal(
        unclassified_df.select("period", "type"),
        [("2024-07", "Mystery"), ("2024-08", "Riddle")],
    )


@pytest.fixture
def two_months(tmp_path):
    files = [
        make_report_file_row(
            "VUS-AC-a.csv", "Campaign Name,Spend", "HM101 102,8", "HM101 102,2"
        ),
        make_report_file_row(
            "VUS-AC-a.csv", "Campaign Name,Spend", "HM101,3", period="2024-08"
        ),
    ]
    return write_data_folder(
        tmp_path / "data",
        report_files=files,
        product_codes=products(("HM101", None, "M1")),
    )


def test_single_period_spend_report_logs_unresolved_token_count(
    spark, two_months, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "sellerbooks")
    main(
        [
            "run",
            "ad_spend_report",
            "--data",
            two_months,
            "--periods",
            "2024-07",
            "--publish",
            f"{tmp_path}/out",
        ]
    )
    published_df = (
        Table(spark, f"{tmp_path}/out").read().select("period", "model_no", "spend")
    )
    assert_rows_equal(published_df, [("2024-07", "M1", 5.0), ("2024-07", "", 5.0)])
    assert "2 of 4 ad tokens got no model" in caplog.text

    main(
        [
            "run",
            "ad_spend_report",
            "--data",
            two_months,
            "--periods",
            "2024-08",
            "--publish",
            f"{tmp_path}/out",
        ]
    )
    published_df = (
        Table(spark, f"{tmp_path}/out").read().select("period", "model_no", "spend")
    )
    assert_rows_equal(
        published_df,
        [("2024-07", "M1", 5.0), ("2024-07", "", 5.0), ("2024-08", "M1", 3.0)],
    )


def test_spend_report_fails_if_matching_drops_tokens(spark, two_months, monkeypatch):
    original_match = ad_reports.with_token_models
    monkeypatch.setattr(
        ad_reports,
        "with_token_models",
        lambda *args: original_match(*args).filter("model_no != ''"),
    )
    with pytest.raises(RowCountError, match="5 rows into 3"):
        reports.ad_spend_report(spark, two_months)


def test_monthly_close_sorts_output_and_preserves_earlier_periods(
    spark, small_dir, two_months, tmp_path
):
    output_dir = tmp_path / "books"
    period_close.monthly_close(
        spark, two_months, str(output_dir), ["2024-07", "2024-08"]
    )
    july_snapshot = {
        path: path.read_bytes()
        for path in output_dir.glob("*/part=*/period=2024-07/*.parquet")
    }
    lines = period_close.monthly_close(
        spark, small_dir, str(output_dir), ["2024-08"]
    ).collect()
    assert {
        path: path.read_bytes()
        for path in output_dir.glob("*/part=*/period=2024-07/*.parquet")
    } == july_snapshot
    assert (
        Table(spark, f"{output_dir}/ad_spend_report")
        .read()
        .filter("period = '2024-07'")
        .count()
        == 2
    )

    for name, keys in period_close.REPORT_KEYS.items():
        august_df = (
            Table(spark, f"{output_dir}/{name}").read().filter("period > '2024-07'")
        )
        sql = f"SELECT * FROM ({getattr(reports_sql, name.upper())}) WHERE period = '2024-08'"
        assert_matches_sql(
            august_df, load_report_rows_into_duckdb(small_dir, name), sql
        )
        files = sorted(max(output_dir.glob(f"{name}/part=*")).glob("*/*.parquet"))
        stored_keys = [
            [row[key] for key in keys[1:]]
            for path in files
            for row in pq.read_table(path).to_pylist()
        ]
        assert stored_keys == sorted(stored_keys) and len(stored_keys) == sum(
            line.report == name for line in lines
        )
    for sheet_key in {line[:5] for line in lines}:
        line_numbers = [
            line.line_no
            for line in sorted(line for line in lines if line[:5] == sheet_key)
        ]
        assert line_numbers == list(range(1, len(line_numbers) + 1))
