"""Reference implementation that parses report files with the standard library, used to validate the Spark readers."""

import csv
import io
import re
import zipfile
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq

from sellerbooks.schema import (
    AD_MONEY_METRICS,
    PRODUCT_AD_METRICS,
    SETTLEMENT_COLUMNS,
    SETTLEMENT_MEASURES,
)


def money(text: str | None) -> Decimal | None:
    if text is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return None
    value = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP, Context(prec=200))
    return value if abs(value) < 10**14 else None


def count(text: str | None) -> int | None:
    int_match = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", text or "")
    return int(int_match[1]) if int_match and abs(int(int_match[1])) < 2**63 else None


def amount(text: str | None, country: str, legacy: bool = False) -> Decimal | None:
    if text is None:
        return None
    text = re.sub("[\u202f\u00a0]", "", text).replace("\u2212", "-").strip(" ")
    separators = re.findall("[,.]", text)
    if legacy:
        decimal_sep = "." if "." in separators else ","
    elif set(separators) == {","}:
        has_thousands_sep = len(separators) > 1 or (
            country in ("US", "UK", "JP") and re.search(r",[0-9]{3}\Z", text)
        )
        decimal_sep = "." if has_thousands_sep else ","
    else:
        decimal_sep = separators[-1] if separators else "."
    return money(
        "".join(
            "." if char == decimal_sep else char
            for char in text
            if char == decimal_sep or char not in ",."
        )
    )


def parse_csv_records(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, skipping blank lines. Return None if a quoted field is unterminated."""
    lines = [*io.StringIO(text, newline=""), "\n", "end"]
    reader = csv.reader(lines)
    records = []
    first_line = 0
    for record in reader:
        if lines[first_line].strip(" \t\r\n"):
            records.append(record)
        first_line = reader.line_num
    return records[:-1] if records[-1] == ["end"] else None


def read_sheet_cells(content: bytes) -> dict[tuple[int, int], str] | None:
    """Return the first sheet's non-empty cells keyed by (row, column), or None if the workbook is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def parse_xml(target: str) -> ElementTree.Element:
        return ElementTree.fromstring(archive.read("xl/" + target.removeprefix("/xl/")))

    relationships = list(parse_xml("_rels/workbook.xml.rels"))
    first_sheet = parse_xml("workbook.xml").find(".//{*}sheet")
    sheet = next(
        parse_xml(rel.get("Target"))
        for rel in relationships
        if rel.get("Id") in first_sheet.attrib.values()
    )
    shared_strings = next(
        parse_xml(rel.get("Target"))
        for rel in relationships
        if "sharedStrings" in rel.get("Type")
    )
    cells = {}
    for cell in sheet.findall(".//{*}c"):
        letters, digits = re.fullmatch(r"(\D+)(\d+)", cell.get("r")).groups()
        text = "".join(cell.itertext())
        text = (
            "".join(shared_strings[int(text)].itertext())
            if cell.get("t") == "s"
            else text
        )
        if text:
            cells[
                int(digits),
                sum(
                    (ord(char) - 64) * 26**power
                    for power, char in enumerate(letters[::-1])
                ),
            ] = text
    return cells


def _parse_records(file_name: str, content: bytes) -> list[list[str]] | None:
    if file_name.endswith(".xlsx"):
        cells = read_sheet_cells(content)
        if cells is None:
            return None
        row_widths = dict(sorted(cells))
        return [
            [cells.get((row, column), "") for column in range(1, width + 1)]
            for row, width in row_widths.items()
        ]
    fallback_encodings = (
        ["shift_jis" if file_name[1:3] == "JP" else "gbk"]
        if file_name.endswith(".csv")
        else []
    )
    for encoding in ["utf-8-sig", *fallback_encodings]:
        try:
            return parse_csv_records(content.decode(encoding))
        except UnicodeDecodeError:
            continue
    return None


@dataclass
class ParsedReport:
    """A report file with its parsed header, records and load status."""

    file_id: int
    period: str
    name: str
    content: bytes
    headers: dict[str, str]
    header_no: int = 0
    header: list[str] = field(default_factory=list)
    records: list[list[str]] = field(default_factory=list)

    def __post_init__(self):
        self.status = self._open()

    def _open(self) -> str:
        if not re.match("[ADVHP]", self.name):
            return "ignored"
        if "-" not in self.name:
            return "bad_name"
        if not self.name.endswith((".csv", ".txt", ".xlsx")):
            return "unknown_extension"
        if not self.content:
            return "empty"
        records = _parse_records(self.name, self.content)
        if records is None:
            return "unreadable"
        for record_no, record in enumerate(records[:8], 1):
            if (
                self.name[0] != "P"
                or self.headers.get(record[0], record[0]) == "date_time"
            ):
                self.header_no, self.header, self.records = (
                    record_no,
                    record,
                    records[record_no:],
                )
                return "loaded" if self.records else "no_rows"
        return "no_header"

    @property
    def audit(self) -> tuple:
        return self.file_id, self.period, self.name, self.status, len(self.records)

    @property
    def feed(self) -> tuple[str, str, str]:
        return self.name[0], self.name[1:3], self.name.split("-")[1]

    @property
    def names(self) -> list[str]:
        if self.name[0] == "P":
            return [self.headers.get(name, name) for name in self.header]
        family_aliases = {
            "Advertised SKU" if self.name[0] in "AD" else "Campaign Name": "SKU",
            "Spend": "spend",
        }
        names = [family_aliases.get(name, name) for name in self.header]
        return [self.headers.get(name, name).replace(" ", "_") for name in names]

    def text_rows(self, columns: tuple[str, ...]) -> list[dict]:
        rows = []
        for record in self.records:
            cells = dict(
                reversed(list(zip(self.names, record + [""] * len(self.header))))
            )
            values = {
                column: cells.get("SKU" if column == "sku" else column, "")
                for column in columns
            }
            row = {
                column: None if value in ("", "NA", "N/A", "null") else value
                for column, value in values.items()
            }
            feed_metadata = dict(zip(("family", "country", "account"), self.feed))
            rows.append(
                {"file_id": self.file_id, "period": self.period, **feed_metadata, **row}
            )
        return rows


def read_reports(data_dir: str, translate: bool = True) -> list[ParsedReport]:
    entries = (
        pq.read_table(Path(data_dir, "column_map.parquet"))
        .drop_null()
        .sort_by("map_id")
        .to_pylist()
    )
    header_map = {
        entry["org_column_name"]: entry["new_column_name"]
        for entry in entries
        if translate
    }
    files = pq.read_table(Path(data_dir, "report_files.parquet")).to_pylist()
    return [
        ParsedReport(
            file["file_id"],
            file["period"],
            file["file_name"],
            file["content"],
            header_map,
        )
        for file in files
    ]


def ad_rows(reports: list[ParsedReport]) -> list[dict]:
    return [
        row
        | {
            name: (money if name in AD_MONEY_METRICS else count)(row[name])
            for name in PRODUCT_AD_METRICS
        }
        for report in reports
        if not report.name.startswith("P")
        for row in report.text_rows(("sku", "asin", *PRODUCT_AD_METRICS))
    ]


def settlement_rows(reports: list[ParsedReport], legacy: bool = False) -> list[dict]:
    return [
        row
        | {
            name: amount(row[name], row["country"], legacy)
            for name in SETTLEMENT_MEASURES
        }
        | {"description": row["description"] and row["description"].rstrip()}
        for report in reports
        if report.name.startswith("P")
        for row in report.text_rows(SETTLEMENT_COLUMNS)
    ]
