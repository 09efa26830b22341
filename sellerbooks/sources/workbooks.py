"""Read the first sheet of ``.xlsx`` workbooks. Spark has no built-in reader, so executors unzip them in Python.

Each sheet is streamed and emitted as ``pieces`` of bounded size, with one CSV record per row, and is then loaded like
any other report. A task keeps one piece in memory, plus the workbook's shared strings at about their compressed size.
A sheet that spans several pieces is read twice: the first pass validates that no part of it is corrupt.
"""

import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache, partial
from itertools import zip_longest
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sellerbooks.sources.pieces import (
    HEAD_RECORDS,
    OUTLINE_TYPE,
    SHEET_TYPE,
    batch_by_size,
    get_piece_bytes,
)
from sellerbooks.sources.storage import Storage

_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_PIECE_ARROW_SCHEMA = pa.schema(
    {
        "content": pa.binary(),
        "piece_no": pa.int64(),
        "records_before": pa.int64(),
        "sheet": pa.list_(pa.struct({"row_no": pa.int32(), "record": pa.string()})),
        "outline": pa.struct(
            {
                "head": pa.list_(pa.string()),
                "head_row_no": pa.int32(),
                "n_records": pa.int64(),
            }
        ),
    }
)
_PIECE_DDL = f"content binary, piece_no long, records_before long, sheet {SHEET_TYPE}, outline {OUTLINE_TYPE}"
_CELL_ADDRESS = re.compile(r"([A-Z]{1,3})[0-9]+")
_NEEDS_QUOTES = re.compile(r'[",\r\n]')
_MAX_ROW_NO = 2**31 - 1
_XML_CHUNK_BYTES = 16 << 10
# Approximate Python memory overhead per row, excluding its text.
_ROW_OVERHEAD_BYTES = 128
_CHARS_PER_STRING_BLOCK = 2 << 10
_MAX_CACHED_STRING_BLOCKS = 1024

_SheetRow = tuple[int, str]


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield each element with this tag in any namespace, pruning fully parsed elements to bound memory use."""
    parser = ElementTree.XMLPullParser(["start"])
    document = ElementTree.Element("")
    xpath = f".//{{*}}{tag}"

    def attach_root() -> None:
        start_events = list(parser.read_events())
        if start_events and not len(document):
            document.append(start_events[0][1])

    with archive.open(member) as stream:
        for chunk in iter(partial(stream.read, _XML_CHUNK_BYTES), b""):
            parser.feed(chunk)
            attach_root()
            pending, completed = document, ElementTree.Element("")
            while len(pending) and pending.tag.rpartition("}")[2] != tag:
                completed.extend(pending[:-1])
                del pending[:-1]
                pending = pending[0]
            yield from completed.iterfind(xpath)
    parser.close()
    attach_root()
    yield from document.iterfind(xpath)


def _get_namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a string item and its rich text runs, excluding phonetic hints."""
    namespace = _get_namespace(item)
    return "".join(
        [
            run.findtext(f"{namespace}t", "")
            for run in (item, *item.findall(f"{namespace}r"))
        ]
    )


class _SharedStrings:
    """A workbook's shared string table, stored in small compressed blocks with an LRU cache of decompressed blocks."""

    def __init__(self, strings: Iterable[str]):
        self._starts, blocks = [0], []
        for block in batch_by_size(
            strings, lambda text: len(text) + 1, _CHARS_PER_STRING_BLOCK
        ):
            self._starts.append(self._starts[-1] + len(block))
            blocks.append(zlib.compress("\0".join(block).encode(), 1))
        self._block = lru_cache(_MAX_CACHED_STRING_BLOCKS)(
            lambda block_no: zlib.decompress(blocks[block_no]).decode().split("\0")
        )

    def __getitem__(self, number: int) -> str:
        if not 0 <= number < self._starts[-1]:
            raise IndexError(f"no shared string {number}")
        block_no = bisect_right(self._starts, number) - 1
        return self._block(block_no)[number - self._starts[block_no]]


def _get_first_sheet_and_strings(
    archive: zipfile.ZipFile,
) -> tuple[str, _SharedStrings]:
    members_by_id, string_items = {}, ()
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        member = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        members_by_id[relationship.attrib["Id"]] = member
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            string_items = _iter_elements(archive, member, "si")
    sheet_paths = [
        members_by_id[value]
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
        for name, value in sheet.attrib.items()
        if name.endswith("}id")
    ]
    return sheet_paths[0], _SharedStrings(map(_extract_text, string_items))


def _parse_column_number(letters: str) -> int:
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def _row_to_csv_record(
    row: ElementTree.Element,
    strings: _SharedStrings,
    parse_column_no: Callable[[str], int],
) -> str:
    """Serialize a row as a CSV record, omitting trailing empty cells."""
    cell_tag, value_tag, inline_tag = (
        _get_namespace(row) + tag for tag in ("c", "v", "is")
    )
    values, column_no = {}, 0
    for cell in row.findall(cell_tag):
        if (address := cell.get("r")) is None:
            column_no += 1
        elif match := _CELL_ADDRESS.fullmatch(address):
            column_no = parse_column_no(match[1])
        else:
            raise ValueError(f"not a cell address: {address}")
        inline_string = cell.find(inline_tag)
        value = (
            cell.findtext(value_tag)
            if inline_string is None
            else _extract_text(inline_string)
        )
        if value and cell.get("t") == "s":
            value = strings[int(value)]
        if value:
            values[column_no] = (
                '"' + value.replace('"', '""') + '"'
                if _NEEDS_QUOTES.search(value)
                else value
            )
    return ",".join(
        [values.get(number, "") for number in range(1, max(values, default=0) + 1)]
    )


def iter_sheet_rows(workbook: BinaryIO) -> Iterator[_SheetRow]:
    """Yield the row number and CSV record of each non-empty row, raising an error on reaching corrupt data."""
    with zipfile.ZipFile(workbook) as archive:
        (sheet_path, strings), parse_column_no, row_no = (
            _get_first_sheet_and_strings(archive),
            cache(_parse_column_number),
            0,
        )
        for row in _iter_elements(archive, sheet_path, "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no <= _MAX_ROW_NO:
                raise ValueError(f"not a row number: {row_no}")
            if record := _row_to_csv_record(row, strings, parse_column_no):
                yield row_no, record


def _estimate_row_bytes(row: _SheetRow) -> int:
    return len(row[1]) + _ROW_OVERHEAD_BYTES


def _read_validated_sheet(
    workbook: BinaryIO, piece_bytes: int
) -> tuple[dict, Iterable[list[_SheetRow]]]:
    """Return the sheet's outline and row batches. Both are empty if any part of the sheet is corrupt."""
    head, n_records, batch = [], 0, []
    try:
        for batch in batch_by_size(
            iter_sheet_rows(workbook), _estimate_row_bytes, piece_bytes
        ):
            head += batch[: HEAD_RECORDS - len(head)]
            n_records += len(batch)
    except _CORRUPT_WORKBOOK_ERRORS:
        return {}, []
    outline = {
        "head": [record for _, record in head],
        "head_row_no": head[0][0] if head else 0,
        "n_records": n_records,
    }
    return outline, (
        [batch]
        if len(batch) == n_records
        else batch_by_size(iter_sheet_rows(workbook), _estimate_row_bytes, piece_bytes)
    )


def iter_workbook_pieces(workbook: BinaryIO, piece_bytes: int) -> Iterator[dict]:
    """Yield one or more pieces with about ``piece_bytes`` each of raw content and sheet rows, then close the file."""
    with workbook:
        (outline, batches), records_before = (
            _read_validated_sheet(workbook, piece_bytes),
            0,
        )
        n_bytes = workbook.seek(0, io.SEEK_END)
        for piece_no, (_, rows) in enumerate(
            zip_longest(range(0, n_bytes or 1, piece_bytes), batches, fillvalue=[]), 1
        ):
            workbook.seek(min((piece_no - 1) * piece_bytes, n_bytes))
            yield dict(
                zip(
                    _PIECE_ARROW_SCHEMA.names,
                    (
                        workbook.read(piece_bytes),
                        piece_no,
                        records_before,
                        rows,
                        outline,
                    ),
                )
            )
            records_before += len(rows)


def _concat_columns(files: pa.RecordBatch, pieces: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        files.columns + pieces.columns, files.column_names + pieces.column_names
    )


def _iter_piece_batches(
    files: pa.RecordBatch, workbooks: Iterable[BinaryIO], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield Arrow batches of workbook pieces, each piece combined with its workbook's row in ``files``."""

    def estimate_piece_bytes(indexed_piece: tuple[int, dict]) -> int:
        return len(indexed_piece[1]["content"]) + sum(
            map(_estimate_row_bytes, indexed_piece[1]["sheet"])
        )

    indexed_pieces = (
        (file_index, piece)
        for file_index, workbook in enumerate(workbooks)
        for piece in iter_workbook_pieces(workbook, piece_bytes)
    )
    for batch in batch_by_size(indexed_pieces, estimate_piece_bytes, piece_bytes):
        file_indices, pieces = zip(*batch)
        yield _concat_columns(
            files.take(list(file_indices)),
            pa.RecordBatch.from_pylist(pieces, _PIECE_ARROW_SCHEMA),
        )


def _build_output_schema(files: DataFrame) -> str:
    return ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in files.dtypes if name != "content"),
            _PIECE_DDL,
        ]
    )


def unpack_workbooks(files: DataFrame) -> DataFrame:
    """Convert a plain file table to pieces in one scan. Non-workbook files pass through unchanged as a single piece."""
    piece_bytes = get_piece_bytes(files.sparkSession)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_workbook = pc.and_(
                pc.ends_with(batch["file_name"], ".xlsx"), batch["content"].is_valid()
            )
            other_files, workbooks = batch.filter(pc.invert(is_workbook)), batch.filter(
                is_workbook
            )
            default_metadata = [
                pa.repeat(pa.scalar(*value), len(other_files))
                for value in zip((1, 0, None, None), _PIECE_ARROW_SCHEMA.types[1:])
            ]
            yield _concat_columns(
                other_files.drop_columns("content"),
                pa.record_batch(
                    [other_files["content"], *default_metadata],
                    _PIECE_ARROW_SCHEMA.names,
                ),
            )
            readers = (
                pa.BufferReader(content.as_buffer()) for content in workbooks["content"]
            )
            yield from _iter_piece_batches(
                workbooks.drop_columns("content"), readers, piece_bytes
            )

    return files.mapInArrow(unpack_batches, _build_output_schema(files))


def read_workbooks(listing: DataFrame) -> DataFrame:
    """Stream the listed workbooks from storage as pieces, without loading even the zipped file fully into memory."""
    piece_bytes = get_piece_bytes(listing.sparkSession)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = Storage()
        for batch in batches:
            yield from _iter_piece_batches(
                batch,
                map(storage.open, batch["uri"].tolist(), batch["n_bytes"].tolist()),
                piece_bytes,
            )

    return listing.mapInArrow(read_batches, _build_output_schema(listing))
