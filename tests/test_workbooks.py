"""Tests for streaming workbooks in bounded chunks. All workbooks are synthetic, and any corruption is intentional."""

import io
import random
import tracemalloc

from sellerbooks.plans import intake
from sellerbooks.session import settings
from sellerbooks.sinks.loads import FileLoad
from sellerbooks.sources.pieces import PIECE_BYTES, PIECE_BYTES_SETTING
from sellerbooks.sources.report_files import as_pieces, read_ad_files
from sellerbooks.sources.tables import DataFolder
from sellerbooks.sources.workbooks import iter_sheet_rows, iter_workbook_pieces
from tests import brute_force
from tests.builders import make_workbook, write_data_folder, make_workbook_from_xml
from tests.compare import assert_rows_equal

HEADER_ROW_XML = '<row><c t="inlineStr"><is><t>Campaign Name</t></is></c><c t="inlineStr"><is><t>Spend</t></is></c></row>'


def build_campaign_workbook(n_rows: int, trailing_xml: str = "") -> bytes:
    """Build a workbook where each row has a unique shared-string campaign name and a spend equal to its index."""
    rows_xml = "".join(
        f'<row><c t="s"><v>{i}</v></c><c><v>{i}</v></c></row>' for i in range(n_rows)
    )
    return make_workbook_from_xml(
        HEADER_ROW_XML + rows_xml + trailing_xml,
        "".join(f"<si><t>HM{i}</t></si>" for i in range(n_rows)),
    )


def test_million_row_sheet_loads_in_bounded_chunks(spark, tmp_path):
    n_rows = 1_000_000
    file = {"file_name": "VUS-AC-a.xlsx", "content": build_campaign_workbook(n_rows)}
    data_dir = write_data_folder(tmp_path, report_files=[file])
    as_pieces(DataFolder(spark, data_dir).files).write.parquet(f"{tmp_path}/pieces")
    chunks_df = spark.read.parquet(f"{tmp_path}/pieces")
    max_sizes_df = chunks_df.selectExpr(
        "max(length(content))",
        "max(length(concat_ws('', sheet.record)))",
        "max(size(sheet))",
    )
    assert all(
        size <= bound
        for size, bound in zip(
            max_sizes_df.first(), (PIECE_BYTES, PIECE_BYTES, n_rows / 25)
        )
    )
    loaded_df = read_ad_files(chunks_df, {}, columns=["sku", "spend"])
    totals_df = loaded_df.selectExpr(
        "count(*)", "count_if(sku = 'HM' || bigint(spend))", "sum(spend)"
    )
    assert totals_df.first() == (n_rows, n_rows, sum(range(n_rows)))


def test_peak_memory_does_not_grow_with_row_count():
    def measure_peak_bytes(n_rows: int) -> int:
        hyperlinks_xml = (
            f"</sheetData><hyperlinks>{'<hyperlink/>' * n_rows}</hyperlinks><sheetData>"
        )
        content = io.BytesIO(
            make_workbook_from_xml(
                "<row><c><v>1</v></c></row>" * n_rows + hyperlinks_xml
            )
        )
        tracemalloc.start()
        try:
            assert (
                sum(
                    len(chunk["sheet"])
                    for chunk in iter_workbook_pieces(content, 50_000)
                )
                == n_rows
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(40_000) < 1.2 * measure_peak_bytes(5_000)


def test_shared_strings_support_random_access():
    rng = random.Random(2)
    shared_strings = [f"{i} " + "語" * rng.choice([0, 5, 3000]) for i in range(4000)]
    indices = rng.choices(range(len(shared_strings)), k=5000)
    rows_xml = "".join(f'<row><c t="s"><v>{i}</v></c></row>' for i in indices)
    content = make_workbook_from_xml(
        rows_xml, "".join(f"<si><t>{text}</t></si>" for text in shared_strings)
    )
    assert [record for _, record in iter_sheet_rows(io.BytesIO(content))] == [
        shared_strings[i] for i in indices
    ]


def test_corrupted_workbook_never_raises_or_yields_partial_results():
    valid_content = build_campaign_workbook(60)
    rng = random.Random(7)
    expected_rows = list(iter_sheet_rows(io.BytesIO(valid_content)))
    for offset in range(len(valid_content)):
        corrupted_content = (
            valid_content[:offset]
            + bytes([valid_content[offset] ^ rng.randint(1, 255)])
            + valid_content[offset + 1 :]
        )
        chunks = list(iter_workbook_pieces(io.BytesIO(corrupted_content), 1000))
        assert b"".join(chunk["content"] for chunk in chunks) == corrupted_content
        assert [row for chunk in chunks for row in chunk["sheet"]] == (
            expected_rows if chunks[0]["outline"] else []
        )


def test_workbook_malformed_after_many_chunks_is_unreadable_and_yields_no_rows(
    spark, tmp_path
):
    malformed_rows = [
        '<row><c t="s"><v>500</v></c></row>',
        '<row><c r="7"/></row>',
        '<row r="0"/>',
        "<row><c></row>",
    ]
    edge_case_rows = [[i, ' "x" ', "two\nlines", " "] for i in range(150)]
    contents = [
        make_workbook(["Spend", None, "a,b"], *edge_case_rows, [], [None, "NA"])
    ]
    contents += [build_campaign_workbook(500, row_xml) for row_xml in malformed_rows]
    files = [
        {"file_name": f"VUS-AC-{i}.xlsx", "content": content}
        for i, content in enumerate(contents)
    ]
    data_dir = write_data_folder(tmp_path / "data", report_files=files)
    cells = brute_force.read_sheet_cells(contents[0])
    expected_rejects = [(file_id, "unreadable") for file_id in range(2, 6)]
    with settings(spark, {PIECE_BYTES_SETTING: "1000"}):
        audit_df = intake.ingest_audit(spark, data_dir).select(
            "file_id", "status", "n_rows"
        )
        assert_rows_equal(
            audit_df,
            [(1, "loaded", 151), *[(*reject, 0) for reject in expected_rejects]],
        )
        loaded_df = intake.ad_files_load(spark, data_dir, str(tmp_path)).select(
            "file_id", "spend"
        )
        assert_rows_equal(loaded_df, [(1, spend) for spend in (*range(150), None)])
        expected = [
            (1, *position, cells.get((1, position[1])), value)
            for position, value in cells.items()
            if position[0] > 1
        ]
        assert_rows_equal(
            intake.workbook_cells(spark, data_dir, str(tmp_path)), expected
        )
    for name in ("ad_files_load", "workbook_cells"):
        assert_rows_equal(
            FileLoad(spark, f"{tmp_path}/{name}").rejects().select("file_id", "status"),
            expected_rejects,
        )
