"""Builders for small test inputs. All generated data is synthetic."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from sellerbooks.schema import SETTLEMENT_MEASURES
from sellerbooks.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,4)": pa.decimal128(18, 4),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_timestamp(day_offset: float) -> datetime:
    """Return the UTC timestamp ``day_offset`` days after the start of July 2024."""
    return datetime(2024, 7, 1, tzinfo=UTC) + timedelta(days=day_offset)


_ARCHIVE_DEFAULTS = {
    "period": "2024-07",
    "file_name": "file",
    "loaded_at": make_timestamp(0),
    "country": "US",
    "account": "AC",
}
_DEFAULTS = {
    "settlement_rows": {**_ARCHIVE_DEFAULTS, **dict.fromkeys(SETTLEMENT_MEASURES, "0")},
    "ad_rows": {**_ARCHIVE_DEFAULTS, "family": "V"},
    "report_files": {"period": "2024-07", "modified_at": make_timestamp(0)},
    "type_rules": {"country": "US", "description": "1"},
}


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an input table from partial rows. IDs start at 1; other missing columns get a default value or null."""
    fields = [field.split() for field in " ".join(SCHEMAS[name].split()).split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [
        {schema.names[0]: row_id, **_DEFAULTS.get(name, {}), **row}
        for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def write_data_folder(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write the input tables to a data folder and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_download(root: Path, period: str, file_name: str, content: bytes) -> Path:
    """Write a file to the directory for ``period`` and return its path."""
    path = Path(root, period, file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def products(*rows: tuple) -> list[dict]:
    """Build product catalogue rows from ``(sku, asin, model_no)`` tuples."""
    return [dict(zip(("sku", "asin", "model_no"), row)) for row in rows]


def rules(**class_by_type: str) -> list[dict]:
    """Build default US classification rules from ``type=class`` keyword arguments."""
    return [
        {"type": raw_type, "transaction_type": class_name}
        for raw_type, class_name in class_by_type.items()
    ]


def column_map(*entries: tuple) -> list[dict]:
    """Build column mapping rows from ``(header, canonical name)`` tuples."""
    return [
        {"org_column_name": header, "new_column_name": name} for header, name in entries
    ]


def make_workbook_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build a workbook with the given ``sheetData`` XML in its first sheet, which is stored as ``sheet2.xml``."""
    relationships = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
        ("sharedStrings", "strings.xml"),
    ]
    members = {
        "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>
            <sheet name="Report" r:id="rId1"/><sheet name="Notes" r:id="rId0"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": "<Relationships>{}</Relationships>".format(
            "".join(
                f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
                for index, (rel_type, target) in enumerate(relationships)
            )
        ),
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": f"""<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>
            <row r="2"><c r="A2"><v>999</v></c></row></sheetData></worksheet>""",
        "xl/worksheets/sheet2.xml": f"""<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>
            {sheet_data}</sheetData></worksheet>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_workbook(*rows: Sequence) -> bytes:
    """Build a workbook with up to 26 columns of text and numbers. Cells set to None are omitted."""
    sheet_xml = ""
    for row_no, row in enumerate(rows, 1):
        sheet_xml += f'<row r="{row_no}">'
        for column, value in zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", row):
            if isinstance(value, str):
                sheet_xml += f'<c r="{column}{row_no}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            elif value is not None:
                sheet_xml += f'<c r="{column}{row_no}"><v>{value}</v></c>'
        sheet_xml += "</row>"
    return make_workbook_from_xml(sheet_xml)


def make_mojibake(japanese_text: str) -> str:
    """Deliberately corrupt text by encoding it as Shift_JIS and decoding it as GBK."""
    return japanese_text.encode("shift_jis").decode("gbk", "replace")
