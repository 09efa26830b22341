"""Tests for listing, chunked reading, archiving and streaming ingestion of downloads. All files are synthetic."""

import csv
import hashlib
import io
import os
import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from sellerbooks.cli import main
from sellerbooks.jobs import JOBS
from sellerbooks.plans.archive import (
    read_archive_audit,
    archive_report_folders,
    build_download_inventory,
)
from sellerbooks.session import settings
from sellerbooks.sinks.loads import FileLoad
from sellerbooks.sources import storage
from sellerbooks.sources.downloads import read_downloads
from sellerbooks.sources.folders import list_downloads
from sellerbooks.sources.large_files import MAX_RECORD_BYTES_SETTING
from sellerbooks.sources.pieces import PIECE_BYTES_SETTING
from sellerbooks.sources.report_files import (
    summarize_files,
    open_reports,
    read_ad_files,
)
from sellerbooks.sources.tables import DataFolder
from sellerbooks.streaming.ingest import read_ingested_files, watch_downloads
from tests import brute_force
from tests.builders import column_map, write_download, make_workbook, write_data_folder
from tests.compare import assert_rows_equal

HEADER_MAPPING = {"計上日時": "date_time"}
SMALL_CHUNK_CONF = {PIECE_BYTES_SETTING: "500"}
UTF8_BOM = b"\xef\xbb\xbf"


def generate_random_download(rng: random.Random) -> tuple[str, bytes]:
    """Generate a file with chunking edge cases: stray quotes, mixed line endings, BOMs and invalid bytes."""
    family = rng.choice("PV")
    country = rng.choice(["US", "JP"])
    extension = rng.choice(["csv", "csv", "txt"])
    parts = [
        "a",
        "7",
        "表",
        "﻿",
        ",",
        ",",
        " ",
        "\n",
        "\r",
        "\r\n",
        '""',
        'x"',
        ',"q\n,\r""",',
        "date_time",
    ]
    parts += rng.choice([[], [], ['"']])
    header = (
        "note\n" * rng.randint(0, 8) + "date_time,type,SKU"
        if family == "P"
        else "Campaign Name,Spend"
    )
    text = header + "\n" + "".join(rng.choices(parts, k=rng.randint(200, 900)))
    content = text.encode(
        rng.choice(["utf-8", "shift_jis" if country == "JP" else "gbk"]), "ignore"
    )
    name = f"{family}{country}-AC2-{rng.getrandbits(40)}.{extension}"
    return name, rng.choice([b"", b"", UTF8_BOM]) + content + rng.choice(
        [b"\xff", *[b""] * 9]
    )


def build_large_downloads() -> dict[str, bytes]:
    rng = random.Random(9)
    cells = ["注文", 'ソ"表', "two\nlines", 'three\r\n"\n,lines', "\n", ',"\n', "plain"]
    records = [(f"day {i}", rng.choice(cells), rng.choice(cells)) for i in range(1500)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            ["a note,\nand more"],
            ["another"],
            ["計上日時", "type", "description"],
            *records,
        ]
    )
    plain_rows = b"".join(b"day %d,Order,goods\n" % i for i in range(140))
    header = b"date_time,type,description\n"
    return {
        "PJP-AC1-big [1]+%41.csv": (buffer.getvalue() + 'last,12" wide,x').encode(
            "shift_jis"
        ),
        "PUS-AC1-unclosed.csv": header
        + plain_rows
        + b'day,"never closed\n'
        + plain_rows,
        "PUS-AC1-long cell.csv": header
        + plain_rows
        + b'day,Order,"'
        + b"line\n" * 200
        + b'"\n'
        + plain_rows,
        "PUS-AC1-mostly quoted.csv": header + (b'day,"' + b"x\n" * 49 + b'"\n') * 60,
        "PUS-AC1-late chinese.csv": header
        + "día,é,é\n".encode()
        + plain_rows
        + "day,订单,货\n".encode("gbk"),
        "PUS-AC1-late chinese.txt": header + plain_rows + "day,订单,货\n".encode("gbk"),
        "PUS-AC1-marked.csv": UTF8_BOM
        + b'"a\nnote"\n'
        + b"\n" * 1200
        + header
        + plain_rows
        + b"\n" * 1200,
        "PUS-AC1-long notes.csv": (b"note " * 90 + b"\r") * 7
        + (header + plain_rows).replace(b"\n", b"\r"),
        "VUS-AC1-marked chinese.csv": UTF8_BOM
        + b"Campaign Name,Spend\n"
        + "订单,1\n".encode("gbk") * 300,
        "VUS-AC1-marks within.csv": UTF8_BOM
        + b"Campaign Name,Spend\n"
        + (UTF8_BOM + b"HM101,1\n") * 300,
        "PUS-AC1-no header.csv": UTF8_BOM + plain_rows[:-1],
        "PUS-AC1-no rows.csv": header + b" \r\n" * 300,
        "VUS-AC1-blank.csv": b"\r\n" * 600,
        "VUS-AC1-scan.pdf": rng.randbytes(3000),
        "VUS-AC1-a.csv._COPYING_": plain_rows,
        "VUS-AC1-failed.csv": b"",
        "VUS-AC1-failed.xlsx": b"",
        "XUS-AC1-ignored.csv": plain_rows,
        "PJP-AC1-small.csv": b"date_time\nsmall",
        "PJP-AC1-sheet.xlsx": make_workbook(
            *[["note"]] * 6,
            ["計上日時", "type"],
            *[[f"day {i}", "注,文"] for i in range(90)],
        ),
        "PJP-AC1-cut off.xlsx": make_workbook(["date_time"], ["sheet"])[:-40],
        **dict(generate_random_download(rng) for _ in range(120)),
    }


@pytest.fixture(scope="module")
def routes(spark, tmp_path_factory) -> Path:
    """Write the same files as ``table`` rows, as raw ``downloads`` and as an ``archive`` with small chunks."""
    root = tmp_path_factory.mktemp("routes")
    contents = build_large_downloads()
    files = [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]
    write_data_folder(
        root / "table",
        report_files=files,
        column_map=column_map(*HEADER_MAPPING.items()),
    )
    for name, content in contents.items():
        write_download(root / "downloads/report_files", "2024-07", name, content)
    for route in ("downloads", "archive"):
        write_download(
            root,
            route,
            "column_map.parquet",
            (root / "table/column_map.parquet").read_bytes(),
        )
    with settings(spark, SMALL_CHUNK_CONF):
        archive_report_folders(
            spark,
            f"{root}/downloads/report_files",
            f"{root}/archive/report_files",
            HEADER_MAPPING,
        )
    return root


@pytest.fixture(scope="module")
def reports(routes) -> list[brute_force.ParsedReport]:
    parsed_reports = brute_force.read_reports(routes / "table")
    assert {
        (file.name[8:], file.status, len(file.records)) for file in parsed_reports
    } >= {
        ("big [1]+%41.csv", "loaded", 1501),
        ("unclosed.csv", "unreadable", 0),
        ("long cell.csv", "loaded", 281),
        ("late chinese.txt", "unreadable", 0),
        ("marked.csv", "loaded", 140),
        ("marked chinese.csv", "loaded", 300),
        ("a.csv._COPYING_", "unknown_extension", 0),
    }
    return parsed_reports


@pytest.mark.parametrize(
    "route", ["table", "downloads", "archive", "watch", "backfill"]
)
def test_all_ingestion_routes_match_reference(side_by_side, routes, reports, route):
    def check(spark, route):
        spark.conf.set(PIECE_BYTES_SETTING, SMALL_CHUNK_CONF[PIECE_BYTES_SETTING])
        if route == "watch":
            path, column_map_df = (
                f"{routes}/watched",
                DataFolder(spark, routes / "table").column_map,
            )
            watch_downloads(
                spark, f"{routes}/downloads/report_files", column_map_df, path
            )
        elif route == "backfill":
            path = f"{routes}/replayed/ingest/output"
            JOBS["stream_folder_ingest"](
                spark, f"{routes}/archive", f"{routes}/replayed"
            )
        if route in ("watch", "backfill"):
            audit = read_ingested_files(spark, path)
            ads, settlements = (
                FileLoad(spark, f"{path}/{name}").rows()
                for name in ("ads", "settlements")
            )
        else:
            job_names = ("ingest_audit", "ad_files_load", "settlement_files_load")
            audit, ads, settlements = (
                JOBS[name](spark, f"{routes}/{route}") for name in job_names
            )

        expected = [(file.name, file.status, len(file.records)) for file in reports]
        assert_rows_equal(audit.select("file_name", "status", "n_rows"), expected)
        file_ids_by_name = dict(audit.select("file_name", "file_id").collect())
        file_id_map = {file.file_id: file_ids_by_name[file.name] for file in reports}
        for loaded_df, reference_rows, columns in [
            (ads, brute_force.ad_rows(reports), ["sku", "spend"]),
            (
                settlements,
                brute_force.settlement_rows(reports),
                ["date_time", "type", "description", "sku"],
            ),
        ]:
            expected = [
                (file_id_map[row["file_id"]], *map(row.get, columns))
                for row in reference_rows
            ]
            assert_rows_equal(loaded_df.select("file_id", *columns), expected)

    side_by_side(check)


@pytest.mark.parametrize("route", ["downloads", "archive"])
def test_whole_file_jobs_are_unaffected_by_chunking(side_by_side, routes, route):
    def check(spark, route):
        spark.conf.set(PIECE_BYTES_SETTING, SMALL_CHUNK_CONF[PIECE_BYTES_SETTING])
        for job in (JOBS["report_manifest"], JOBS["workbook_cells"]):
            chunked_df, unchunked_df = (
                job(spark, f"{routes}/{name}").drop("file_id")
                for name in (route, "table")
            )
            assert_rows_equal(chunked_df, unchunked_df.collect())

    side_by_side(check)


def test_archive_preserves_content_in_small_chunks(spark, routes, reports):
    contents = {file.name: file.content for file in reports}
    chunks_df = DataFolder(spark, f"{routes}/archive").files
    chunks = chunks_df.orderBy("piece_no").select("file_name", "content").collect()
    assert {
        name: b"".join(row.content for row in chunks if row.file_name == name)
        for name in contents
    } == contents
    assert sum("big" in row.file_name for row in chunks) > 30
    assert (
        max(
            len(row.content)
            for row in chunks
            if re.search("big|unclosed|quoted|pdf|xlsx", row.file_name)
        )
        < 700
    )
    digests = [
        (name, hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    ]
    assert_rows_equal(summarize_files(chunks_df).select("file_name", "digest"), digests)


def test_archive_audit_does_not_scan_file_content(spark, routes, reports, capsys):
    audit = read_archive_audit(spark, f"{routes}/archive/report_files")
    files = DataFolder(spark, f"{routes}/archive").files
    expected = [
        (
            file.name,
            len(file.content),
            hashlib.sha256(file.content).hexdigest(),
            file.status,
            len(file.records),
        )
        for file in reports
    ]
    assert_rows_equal(
        audit.select("file_name", "n_bytes", "digest", "status", "n_rows"), expected
    )
    unmapped_reports_df = open_reports(files, {})
    no_header_df = unmapped_reports_df.filter("file_name RLIKE 'big|sheet'").select(
        "status", "n_rows"
    )
    assert_rows_equal(no_header_df, [("no_header", 0)] * 2)

    results = [
        JOBS[name](spark, f"{routes}/archive")
        for name in ("report_manifest", "header_drift", "file_layouts")
    ]
    for df in (audit, unmapped_reports_df, *results):
        df.explain("formatted")
        assert not re.search("ReadSchema.*(content|sheet)", capsys.readouterr().out)
    read_ad_files(files, {}).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall("ReadSchema.*content", plan)) == 1 and not re.search(
        "Arrow|Python", plan
    )


def test_listing_includes_hidden_and_unusual_file_names(spark, tmp_path):
    names = [
        "AUS-a-2.csv._COPYING_",
        "_hidden",
        ".hidden",
        "AUS-10:30 [x]{y}*?\\ 100%+#.csv",
        "AUS-日本\né.csv",
        "empty",
    ]
    root = tmp_path / "down loads%41"
    periods = ["2024-07", "year=二〇二四: [q3]?"]
    for period in periods:
        for name in [*names, os.fsdecode(b"AUS-\xb6\xa9.csv")]:
            write_download(
                root, period, name, b"" if name == "empty" else b"Spend\n1\n"
            )
    write_download(root, "2024-07/deeper", "AUS-a-b.csv", b"not in a period's folder")
    write_download(root, ".", "AUS-a-b.csv", b"beside the periods")
    (root / "2024-07/dangling").symlink_to(tmp_path / "nowhere")
    files = read_downloads(list_downloads(spark, str(root))).select(
        "period", "file_name", "n_bytes", "content"
    )
    sizes = {
        name: 0 if name == "empty" else 8 for name in [*names, "AUS-\\xb6\\xa9.csv"]
    }
    expected = [
        (period, name, size, b"Spend\n1\n"[:size])
        for period in periods
        for name, size in sizes.items()
    ]
    assert_rows_equal(files, expected)


def test_listing_runs_on_executors_and_skips_unselected_files(
    spark, tmp_path, monkeypatch
):
    root = tmp_path / "report_files"
    for period in ("2024-07", "2024-08"):
        for name in ("AUS-AC1-a.csv", "aUS-AC1-a.csv", "PUS-AC1-a.csv"):
            write_download(root, period, name, b"x")
    # Self-referencing symlinks: even a stat call on these unselected files would fail.
    for symlink in (root / "2024-07/AUS-trap.csv", root / "2024-08/PUS-trap.csv"):
        symlink.symlink_to(symlink)
    listed_on_driver, scandir = [], os.scandir
    monkeypatch.setattr(
        os, "scandir", lambda path: listed_on_driver.append(path) or scandir(path)
    )
    selected_df = DataFolder(spark, str(tmp_path)).report_files(["2024-08"], ["A"])
    assert_rows_equal(
        selected_df.select("period", "file_name"), [("2024-08", "AUS-AC1-a.csv")]
    )
    assert listed_on_driver == [bytes(root)] and selected_df.inputFiles() == []


@pytest.mark.parametrize("scheme", ["file", "remote"])
def test_storage_lists_files_and_reads_exactly_the_listed_size(
    tmp_path, monkeypatch, scheme
):
    # PyArrow's local file system stands in for an object store.
    monkeypatch.setitem(storage.ARROW_SCHEMES, "remote", "file")
    write_download(tmp_path, "a b", "A 1%.csv", b"0123456789")
    write_download(tmp_path, "a b", "B.csv", b"")
    fs = storage.Storage()
    folder = f"{scheme}://{tmp_path}/a%20b"
    uri = f"{folder}/A%201%25.csv"
    assert [entry[:2] for entry in fs.entries(f"{scheme}://{tmp_path}")] == [
        (b"a b", None)
    ]
    assert [*fs.entries(folder, (b"A",))] == [fs.entry(uri)] and fs.entry(
        f"{folder}/gone"
    ) is None
    assert fs.entry(uri)[:2] == (b"A 1%.csv", 10)
    assert fs.open(uri, 4).read() == fs.open(f"{uri}._COPYING_", 4).read() == b"0123"
    with pytest.raises(storage.DownloadError, match="shorter"):
        fs.open(uri, 11).read()
    with pytest.raises(storage.DownloadError, match="cannot be opened"):
        fs.open(f"{folder}/gone", 1)


def test_file_with_oversized_record_is_unreadable_and_still_chunked(spark, tmp_path):
    write_download(
        tmp_path, "2024-07", "VUS-AC-never filled.csv", b"Spend\n1\n" + bytes(9000)
    )
    write_download(
        tmp_path,
        "2024-07",
        "VUS-AC-long lines.csv",
        b"Spend\n" + (b"1" * 999 + b"\n") * 9,
    )
    with settings(spark, SMALL_CHUNK_CONF | {MAX_RECORD_BYTES_SETTING: "1000"}):
        chunks_df = read_downloads(list_downloads(spark, str(tmp_path)))
    assert_rows_equal(
        open_reports(chunks_df, {}).select("status", "n_rows"),
        [("unreadable", 0), ("loaded", 9)],
    )
    assert chunks_df.selectExpr(
        "sum(length(content))", "max(length(content)) <= 1500"
    ).first() == (18_014, True)


def test_inventory_reports_archive_state_per_file(spark, tmp_path, capsys):
    archive = f"{tmp_path}/report_files"
    write_download(tmp_path / "last year", "2023-12", "VUS-AC-a.csv", b"Spend\n")
    for name, content in {
        "VUS-AC-a.csv": b"Spend\n1",
        "VUS-AC-b.csv": b"",
        "VUS-AC-c.csv": b"Spend\n1",
    }.items():
        os.utime(
            write_download(tmp_path / "in", "2024-07", name, content),
            (1_000_000_000, 1_000_000_000),
        )
    assert {
        row.state
        for row in build_download_inventory(spark, f"{tmp_path}/in", archive).collect()
    } == {"new"}
    for folder in ("last year", "in"):
        archive_report_folders(spark, f"{tmp_path}/{folder}", archive, {})
    for name in ("VUS-AC-b.csv", "VUS-AC-c.csv", "HUS-AC-d.csv"):
        write_download(tmp_path / "in", "2024-07", name, b"Spend\n2")
    expected = [
        ("2023-12", "VUS-AC-a.csv", "only_archived", None, 6, "no_rows"),
        ("2024-07", "VUS-AC-a.csv", "archived", 7, 7, "loaded"),
        ("2024-07", "VUS-AC-b.csv", "changed", 7, 0, "empty"),
        ("2024-07", "VUS-AC-c.csv", "changed", 7, 7, "loaded"),
        ("2024-07", "HUS-AC-d.csv", "new", 7, None, None),
    ]
    assert_rows_equal(
        build_download_inventory(spark, f"{tmp_path}/in", archive), expected
    )
    main(
        [
            "inventory",
            f"{tmp_path}/in",
            "--data",
            str(tmp_path),
            "--periods",
            "2024-07",
            "--families",
            "H",
        ]
    )
    assert re.findall(r"\w+-AC-\w", capsys.readouterr().out) == ["HUS-AC-d"]


def test_running_watch_retries_failed_downloads_and_skips_loaded_files(
    spark, odd_dir, tmp_path
):
    def write_atomically(name: str, content: bytes) -> None:
        write_download(tmp_path, "incomplete", name, content).replace(
            tmp_path / "in/2024-07" / name
        )

    def read_audit_rows() -> set:
        has_output = FileLoad(spark, f"{tmp_path}/out/ignored").table.exists()
        return (
            {row[2:] for row in read_ingested_files(spark, f"{tmp_path}/out").collect()}
            if has_output
            else set()
        )

    def wait_for(expected: set) -> None:
        deadline = time.monotonic() + 180
        while read_audit_rows() != expected:
            assert time.monotonic() < deadline and not (
                future.done() and future.result() is None
            )
            time.sleep(0.5)

    for name, content in {
        "VUS-AC-a.csv": b"Spend\n1",
        "VUS-AC-b.csv": b"",
        "VUS-AC-c.csv": b"",
    }.items():
        write_download(tmp_path / "in", "2024-07", name, content)
    loaded_row = ("VUS-AC-a.csv", "loaded", 1, 1)
    with ThreadPoolExecutor(1) as pool:
        column_map_df = DataFolder(spark, odd_dir).column_map
        future = pool.submit(
            watch_downloads,
            spark,
            f"{tmp_path}/in",
            column_map_df,
            f"{tmp_path}/out",
            "2 seconds",
        )
        try:
            wait_for(
                {
                    loaded_row,
                    ("VUS-AC-b.csv", "empty", 0, 0),
                    ("VUS-AC-c.csv", "empty", 0, 0),
                }
            )
            write_atomically("VUS-AC-a.csv", b"Spend\n1\n5")
            write_atomically("VUS-AC-b.csv", b"Spend\n2\n3")
            write_atomically("VUS-AC-c.csv", b'Spend\n"cut off')
            wait_for(
                {
                    loaded_row,
                    ("VUS-AC-b.csv", "loaded", 2, 5),
                    ("VUS-AC-c.csv", "unreadable", 0, 0),
                }
            )
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
