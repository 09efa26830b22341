"""Tests comparing the report ingestion jobs with a file-by-file reference implementation."""

from collections import defaultdict

import pytest

from sellerbooks.plans import intake
from sellerbooks.sinks.loads import FileLoad
from sellerbooks.sources import report_files
from sellerbooks.sources.tables import DataFolder
from sellerbooks.streaming.ingest import stream_folder_ingest
from tests import brute_force
from tests.builders import write_data_folder, make_workbook_from_xml
from tests.compare import assert_rows_equal


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def reports(data_dir):
    return brute_force.read_reports(data_dir)


def project_to_result_columns(rows, result_df):
    columns = result_df.columns
    return [tuple(row[name] for name in columns) for row in rows]


def test_audit(spark, data_dir, reports):
    assert_rows_equal(
        intake.ingest_audit(spark, data_dir), [file.audit for file in reports]
    )


def test_edge_case_files_have_expected_statuses(odd_dir):
    statuses = {file.name: file.status for file in brute_force.read_reports(odd_dir)}
    assert statuses.items() >= {
        ("aUS-AC1-lower.csv", "ignored"),
        ("Pexport.csv", "bad_name"),
        ("PUS-AC1-upper.CSV", "unknown_extension"),
        ("HUS-AC1-zero.csv", "empty"),
        ("HUS-AC1-chinese.txt", "unreadable"),
        ("HUS-AC1-unclosed.csv", "unreadable"),
        ("HUS-AC1-cut.xlsx", "unreadable"),
        ("PUS-AC1-eight.csv", "no_header"),
        ("DUS-AC1-header.csv", "no_rows"),
        ("PUS-AC1-seven.csv", "loaded"),
    }


def test_ad_load(spark, data_dir, reports):
    loaded_df = intake.ad_files_load(spark, data_dir)
    assert_rows_equal(
        loaded_df, project_to_result_columns(brute_force.ad_rows(reports), loaded_df)
    )


def test_settlement_load(spark, data_dir, reports):
    loaded_df = intake.settlement_files_load(spark, data_dir)
    assert_rows_equal(
        loaded_df,
        project_to_result_columns(brute_force.settlement_rows(reports), loaded_df),
    )


def test_load_is_idempotent_and_reports_rejects_and_parse_errors(
    spark, odd_dir, tmp_path, caplog
):
    initial_count = intake.settlement_files_load(spark, odd_dir, str(tmp_path)).count()
    assert (
        intake.settlement_files_load(spark, odd_dir, str(tmp_path)).count()
        == initial_count
    )
    rejects = FileLoad(spark, f"{tmp_path}/settlement_files_load").rejects()
    assert sorted(row.status for row in rejects.collect()) == [
        "bad_name",
        "no_header",
        *["unknown_extension"] * 3,
    ]
    assert "3 file(s) gave no rows (unknown_extension)" in caplog.text
    assert "3 amount(s) could not be parsed" in caplog.text


def test_workbook_cells(spark, data_dir, reports):
    workbooks = [file for file in reports if file.name.endswith(".xlsx")]
    sheets = {
        file.file_id: brute_force.read_sheet_cells(file.content) or {}
        for file in workbooks
    }
    expected = [
        (file_id, row, column, cells.get((1, column)), value)
        for file_id, cells in sheets.items()
        for (row, column), value in cells.items()
        if row > 1
    ]
    assert_rows_equal(intake.workbook_cells(spark, data_dir), expected)


def test_workbook_cells_with_shared_strings_and_without_addresses(spark, tmp_path):
    strings = "<si><r><t>受</t></r><r><t>注</t></r><rPh><t>ジュチュウ</t></rPh></si><si><t/></si>"
    sheet = """<row><c t="s"><v>0</v></c></row>
               <row><c><f>1+1</f><v>2.50</v></c><c t="s"><v>1</v></c><c t="str"><v> x</v></c></row>
               <row r="9"><c r="AB9"><v>1E-3</v></c></row>"""
    # The second workbook is deliberately corrupt: its shared string index is out of range.
    contents = [
        make_workbook_from_xml(sheet, strings),
        make_workbook_from_xml('<row r="2"><c t="s"><v>5</v></c></row>'),
    ]
    data_dir = write_data_folder(
        tmp_path,
        report_files=[{"file_name": "x.xlsx", "content": item} for item in contents],
    )
    expected = [
        (1, 2, 1, "受注", "2.50"),
        (1, 2, 3, None, " x"),
        (1, 9, 28, None, "1E-3"),
    ]
    assert_rows_equal(intake.workbook_cells(spark, data_dir), expected)


def test_header_drift(spark, data_dir, reports):
    occurrences_by_header = defaultdict(list)
    for file in reports:
        for position, header in enumerate(file.header, 1):
            if header:
                key = (*file.feed[:2], header, file.headers.get(header))
                occurrences_by_header[key].append((file.file_id, position, file.period))
    expected = []
    for key, occurrences in occurrences_by_header.items():
        file_ids, positions, periods = zip(*occurrences)
        expected.append(
            (
                *key,
                len(set(file_ids)),
                min(positions),
                max(positions),
                min(periods),
                max(periods),
            )
        )
    assert_rows_equal(intake.header_drift(spark, data_dir), expected)


def test_file_layouts(spark, odd_dir):
    layouts = {
        row.file_name: row for row in intake.file_layouts(spark, odd_dir).collect()
    }
    reports = brute_force.read_reports(odd_dir)
    expected = {
        file.name: (file.header_no, len(file.header)) for file in reports if file.header
    }
    assert {
        name: (row.header_no, row.n_columns) for name, row in layouts.items()
    } == expected
    assert (
        layouts["VUS-AC1-shared.csv"].missing_columns
        == "sales|units|impressions|orders"
    )
    assert layouts["ADE--layout.csv"].dropped_headers == "Klicks||sales"


def test_missing_reports(spark, data_dir, reports):
    recognized_files = [
        file for file in reports if file.status not in ("ignored", "bad_name")
    ]
    expected = []
    for feed in {file.feed for file in recognized_files}:
        feed_files = [file for file in recognized_files if file.feed == feed]
        covered_periods = {file.period for file in feed_files if file.header}
        for period in {file.period for file in reports} - covered_periods:
            if earlier_periods := [
                other for other in covered_periods if other < period
            ]:
                expected.append(
                    (
                        *feed,
                        period,
                        max(earlier_periods),
                        sum(file.period == period for file in feed_files),
                    )
                )
    assert_rows_equal(intake.missing_reports(spark, data_dir), expected)


def test_streaming_ingest_matches_batch_reference(spark, odd_dir):
    reports = brute_force.read_reports(odd_dir)
    amounts = defaultdict(int)
    for row in brute_force.ad_rows(reports) + brute_force.settlement_rows(reports):
        amounts[row["file_id"]] += row.get("spend") or row.get("total") or 0
    expected = [(*file.audit, amounts[file.file_id]) for file in reports]
    assert_rows_equal(stream_folder_ingest(spark, odd_dir), expected)


def test_rejects_oversized_header_map(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(report_files, "MAX_HEADER_MAP_ENTRIES", 3)
    with pytest.raises(ValueError, match="more than 3"):
        report_files.build_header_map(DataFolder(spark, odd_dir).column_map)
