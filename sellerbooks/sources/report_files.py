"""Parse downloaded report files into typed rows.

The input is a table with one row per file (``file_id``, ``period``, ``file_name``, ``content``). Encoding,
header position, language and column order vary, so all four are detected per file, by expressions in
the same scan that produces the rows. A malformed file never fails the job: it gets a ``status`` that
explains why it could not be loaded. A large file may span several input rows; see ``pieces``.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerbooks.functions import delimited, text
from sellerbooks.functions.amounts import plain_count, plain_money
from sellerbooks.operators.normalize import parse_settlement_text
from sellerbooks.operators.partitioning import (
    repartition_by_cores,
    ensure_parallelism,
    tasks_per_core,
)
from sellerbooks.schema import (
    AD_FAMILIES,
    AD_MONEY_METRICS,
    FAMILIES,
    PRODUCT_AD_METRICS,
    SETTLEMENT_COLUMNS,
    SETTLEMENT_MEASURES,
    SETTLEMENTS,
    SKU_AD_FAMILIES,
)
from sellerbooks.sources.pieces import (
    HEAD_RECORDS,
    file_encoding,
    has_piece_columns,
    text_outline,
    parse_text_records,
)
from sellerbooks.sources.workbooks import unpack_workbooks

LOADED = "loaded"
NO_ROWS = "no_rows"
NO_HEADER = "no_header"
IGNORED = "ignored"
UNREADABLE = "unreadable"
USABLE = (LOADED, NO_ROWS)

FILE_IDENTITY = ("file_id", "period", "file_name")
FILE_COLUMNS = (*FILE_IDENTITY, "family", "country", "account", "status")

AD_COLUMNS = (
    "sku",
    "asin",
    "impressions",
    "clicks",
    "spend",
    "sales",
    "orders",
    "units",
    "sku_sales",
    "sku_units",
    "other_sku_sales",
    "other_sku_units",
)
# Prefix an ad column name with this to resolve the column without applying the header map.
UNTRANSLATED = "untranslated_"

# Headers that are the same in every language.
SKU_HEADER = "SKU"
ADVERTISED_SKU_HEADER = "Advertised SKU"
CAMPAIGN_HEADER = "Campaign Name"
SPEND_HEADER = "Spend"

# Cell values that are treated as null.
MISSING_CELLS = ("", "NA", "N/A", "null")

# A settlement's header is the first leading record that starts with this column.
SETTLEMENT_FIRST_COLUMN = "date_time"

# Session config for the maximum size of the header map, which is sent to every task.
MAX_HEADER_MAP_SETTING = "spark.sellerbooks.maxHeaderMapEntries"
MAX_HEADER_MAP_ENTRIES = 50_000

# A file is at most 2 GB, or 16 default-sized input splits. With at least that many tasks per core, even
# the largest file cannot cause a straggler task, so records do not need to be shuffled.
_TASKS_THAT_OUTWEIGH_A_FILE = 16


def get_header_translations(column_map: DataFrame) -> DataFrame:
    """Return the latest ``mapped_name`` for each ``header``, ignoring incomplete entries."""
    entries = column_map.dropna(subset=["org_column_name", "new_column_name"])
    return entries.groupBy(F.col("org_column_name").alias("header")).agg(
        F.max_by("new_column_name", "map_id").alias("mapped_name")
    )


def build_header_map(column_map: DataFrame) -> dict[str, str]:
    """Collect the header translations into a dict. They are configuration and do not grow with sales volume."""
    max_entries = int(
        column_map.sparkSession.conf.get(
            MAX_HEADER_MAP_SETTING, str(MAX_HEADER_MAP_ENTRIES)
        )
    )
    entries = get_header_translations(column_map).limit(max_entries + 1).collect()
    if len(entries) > max_entries:
        raise ValueError(
            f"column_map translates more than {max_entries} different headers; see {MAX_HEADER_MAP_SETTING}"
        )
    return dict(entries)


def filter_by_families(files: DataFrame, families: Sequence[str]) -> DataFrame:
    """Filter files by report family, the capital letter that starts the name. Archives are partitioned by family."""
    if "family" in files.columns:
        return files.filter(F.col("family").isin(*families))
    return files.filter(
        " OR ".join(f"startswith(file_name, '{family}')" for family in families)
    )


def _filter_first_pieces(files: DataFrame) -> DataFrame:
    return files.filter("piece_no = 1") if has_piece_columns(files) else files


def summarize_files(files: DataFrame) -> DataFrame:
    """Return each unsplit file or first piece with the file-level ``n_bytes``, SHA-256 ``digest`` and ``encoding``."""
    if has_piece_columns(files):
        return _filter_first_pieces(files)
    metadata = {
        "n_bytes": F.length("content").cast("long"),
        "digest": F.sha2("content", 256),
        "encoding": file_encoding(),
    }
    return files.withColumns(metadata)


def get_ignored_files(files: DataFrame) -> DataFrame:
    """Return files with no known report family, in the readers' reject schema. Requires only a file listing."""
    is_unknown_family = ~F.substring("file_name", 1, 1).isin(*FAMILIES)
    return (
        _filter_first_pieces(files)
        .filter(is_unknown_family)
        .select(*FILE_IDENTITY, F.lit(IGNORED).alias("status"))
    )


def with_name_tags(files: DataFrame) -> DataFrame:
    """Add the columns parsed from a file name of the form ``<family><country>-<account>-<rest>.<extension>``."""
    return files.drop("family").selectExpr(
        "*",
        "substring(file_name, 1, 1) AS family",
        "substring(file_name, 2, 2) AS country",
        "get(split(file_name, '-'), 1) AS account",
        "if(contains(file_name, '.'), substring_index(file_name, '.', -1), NULL) AS extension",
    )


def as_pieces(files: DataFrame) -> DataFrame:
    """Convert any file table to the piece schema in a single scan, with enough partitions to use all cores."""
    if has_piece_columns(files):
        return ensure_parallelism(files, "file_id", "piece_no")
    unsplit_files = ensure_parallelism(
        files.select(*FILE_IDENTITY, "content"), "file_id"
    )
    return unpack_workbooks(summarize_files(unsplit_files).drop("digest"))


def _translate_headers(names: Column, headers: Mapping[str, str]) -> Column:
    translations = F.from_json(F.lit(json.dumps(dict(headers))), "map<string,string>")
    return F.transform(
        names, lambda name: F.coalesce(F.try_element_at(translations, name), name)
    )


def _with_outline(pieces: DataFrame, all_records: bool) -> DataFrame:
    """Add the file name tags, any missing outlines, and a ``refusal`` reason for files rejected before parsing.

    ``records`` is populated only for pieces decoded to build an outline, or for every piece if ``all_records`` is set.
    """
    reject_reason = f"""CASE WHEN family NOT IN {FAMILIES} THEN '{IGNORED}'
                       WHEN account IS NULL THEN 'bad_name'
                       WHEN (extension IN ('csv', 'txt', 'xlsx')) IS NOT TRUE THEN 'unknown_extension'
                       WHEN n_bytes = 0 THEN 'empty' END"""
    should_decode = F.expr(
        f"refusal IS NULL AND (outline IS NULL OR {all_records} AND outline.n_records > 0)"
    )
    with text.asian_charsets(pieces.sparkSession):
        parsed = with_name_tags(pieces).withColumn("refusal", F.expr(reject_reason))
        parsed = parsed.withColumn(
            "records",
            F.when(should_decode, F.coalesce("sheet.record", parse_text_records())),
        )
    if "status" in pieces.columns:
        # The archive already stores every outline, so jobs that need no records can skip scanning the content.
        return parsed
    records = F.col("records")
    n_records = F.when(~delimited.has_unclosed_quote(records), F.array_size(records))
    return parsed.withColumn(
        "outline",
        F.coalesce("outline", text_outline(_header_candidates(records), n_records)),
    )


def _header_candidates(records: Column) -> Column:
    """Return the leading records that could be the header."""
    return F.slice(
        records, 1, F.expr(f"if(family = '{SETTLEMENTS}', {HEAD_RECORDS}, 1)")
    )


def with_file_status(
    pieces: DataFrame, headers: Mapping[str, str], all_records: bool = False
) -> DataFrame:
    """Add the file-level columns described in ``open_reports`` to each piece."""
    candidates = F.when(
        F.expr("refusal IS NULL AND outline.n_records IS NOT NULL"),
        _header_candidates(F.col("outline.head")),
    )
    first_cells = F.expr(
        f"transform(candidates, cells -> {delimited.unquote_sql('cells[0]')})"
    )
    settlement_header_no = F.array_position(
        _translate_headers(first_cells, headers), SETTLEMENT_FIRST_COLUMN
    ).cast("int")
    header_no = F.when(F.col("family") == SETTLEMENTS, settlement_header_no).otherwise(
        F.array_size("candidates")
    )
    status_exprs = {
        "status": f"""CASE WHEN refusal IS NOT NULL THEN refusal
                           WHEN header_no IS NULL THEN '{UNREADABLE}'
                           WHEN header_no = 0 THEN '{NO_HEADER}'
                           WHEN header_no = outline.n_records THEN '{NO_ROWS}'
                           ELSE '{LOADED}' END""",
        "header_no": "nullif(header_no, 0)",
        "header": f"transform(get(candidates, header_no - 1), cell -> {delimited.unquote_sql('cell')})",
        "n_rows": "if(header_no > 0, outline.n_records - header_no, 0L)",
    }
    return (
        _with_outline(pieces, all_records)
        .withColumn("candidates", F.transform(candidates, delimited.split_cells))
        .withColumn("header_no", header_no)
        .withColumns({name: F.expr(sql) for name, sql in status_exprs.items()})
    )


def open_reports(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Return one row per file with its file name tags, ``status``, ``header`` cells and ``n_rows``.

    ``status`` is the first match among ``ignored`` (no known family), ``bad_name`` (no account),
    ``unknown_extension``, ``empty``, ``unreadable`` (undecodable, unclosed quote, corrupt workbook),
    ``no_header``, ``no_rows`` and ``loaded``. ``header_no`` is the header's 1-based record number.
    """
    return with_file_status(_filter_first_pieces(as_pieces(files)), headers).select(
        *FILE_COLUMNS, "header_no", "header", "n_rows"
    )


def _extract_text_rows(
    pieces: DataFrame, column_lookups: Mapping[str, tuple[str, str]], rebalance: bool
) -> DataFrame:
    """Return one row per data record, plus a row of null values for each file without data records.

    ``column_lookups`` maps each output column to the array column of header names to search and the name to find.
    """
    positions_sql = ", ".join(
        f"CAST(array_position({names}, '{name}') AS int) - 1"
        for names, name in column_lookups.values()
    )
    data_records_sql = "slice(records, greatest(header_no - records_before, 0) + 1, array_size(records))"
    records = (
        pieces.selectExpr(
            *FILE_COLUMNS,
            "piece_no",
            f"array({positions_sql}) AS places",
            f"{data_records_sql} AS records",
        )
        .selectExpr(
            "*",
            f"posexplode_outer(if(status = '{LOADED}', records, NULL)) AS (record_index, record)",
        )
        .filter(f"record IS NOT NULL OR status != '{LOADED}' AND piece_no = 1")
    )
    if rebalance:
        records = repartition_by_cores(
            records, "file_id", "piece_no", F.expr("record_index DIV 256")
        )
    cells_sql = ", ".join(
        f"get(cells, places[{index}])" for index in range(len(column_lookups))
    )
    null_markers_sql = ", ".join(f"'{cell}'" for cell in MISSING_CELLS)
    values_sql = f"""transform(transform(array({cells_sql}), cell -> {delimited.unquote_sql("cell")}),
                           value -> if(value IN ({null_markers_sql}), NULL, value))"""
    return (
        records.withColumn("cells", delimited.split_cells(F.col("record")))
        .selectExpr(*FILE_COLUMNS, f"{values_sql} AS cell_values")
        .selectExpr(
            *FILE_COLUMNS,
            *[
                f"cell_values[{index}] AS {column}"
                for index, column in enumerate(column_lookups)
            ],
        )
    )


def _get_canonical_header(column: str) -> str:
    return SKU_HEADER if column == "sku" else column


def canonical_names(columns: Sequence[str]) -> Column:
    """Return an array of the canonical header names that ``with_column_names`` uses for these columns."""
    return F.lit([_get_canonical_header(column) for column in columns])


def with_column_names(reports: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Add the canonical header names as ``names``, and the names before translation as ``untranslated_names``.

    In ad files, the family's product key is renamed to ``SKU`` before the header map is applied, and spaces are
    replaced with underscores afterwards. The map is applied once, not transitively.
    """
    is_settlement = F.col("family") == SETTLEMENTS
    key_header = F.when(
        F.col("family").isin(*SKU_AD_FAMILIES), ADVERTISED_SKU_HEADER
    ).otherwise(CAMPAIGN_HEADER)

    def normalize_ad_header(cell: Column) -> Column:
        return (
            F.when(cell == key_header, SKU_HEADER)
            .when(cell == SPEND_HEADER, "spend")
            .otherwise(cell)
        )

    ad_names = F.transform("header", normalize_ad_header)
    underscored_names = F.expr("transform(names, name -> replace(name, ' ', '_'))")
    return (
        reports.withColumn(
            f"{UNTRANSLATED}names",
            F.when(is_settlement, F.col("header")).otherwise(ad_names),
        )
        .withColumn("names", _translate_headers(F.col(f"{UNTRANSLATED}names"), headers))
        .withColumn(
            "names", F.when(is_settlement, F.col("names")).otherwise(underscored_names)
        )
    )


def read_report_text(
    files: DataFrame, headers: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Read the requested columns as strings, regardless of each file's column order and header language.

    Duplicate column names resolve to the leftmost column, and missing columns are null. A file without
    data records produces a single row of nulls with the reason in ``status``, so one pass over the files
    yields both the data and the rejects.
    """
    column_lookups = {}
    for column in columns:
        prefix = UNTRANSLATED if column.startswith(UNTRANSLATED) else ""
        column_lookups[column] = (
            f"{prefix}names",
            _get_canonical_header(column.removeprefix(prefix)),
        )
    pieces = with_column_names(
        with_file_status(as_pieces(files), headers, all_records=True), headers
    )
    return _extract_text_rows(
        pieces,
        column_lookups,
        rebalance=tasks_per_core(files) < _TASKS_THAT_OUTWEIGH_A_FILE,
    )


def read_ad_files(
    files: DataFrame,
    headers: Mapping[str, str],
    families: Sequence[str] = AD_FAMILIES,
    columns: Sequence[str] = AD_COLUMNS,
) -> DataFrame:
    """Read ad files with ``read_report_text`` and parse the metrics. In V and H files, ``sku`` is the campaign name."""
    metrics = {
        column: (plain_money if metric in AD_MONEY_METRICS else plain_count)(column)
        for column in columns
        if (metric := column.removeprefix(UNTRANSLATED)) in PRODUCT_AD_METRICS
    }
    return read_report_text(
        filter_by_families(files, families), headers, columns
    ).withColumns(metrics)


def read_settlement_files(
    files: DataFrame,
    headers: Mapping[str, str],
    columns: Sequence[str] = SETTLEMENT_COLUMNS,
    legacy: bool = False,
) -> DataFrame:
    """Read settlement files into typed rows with ``read_report_text``. ``n_bad_amounts`` counts unparseable amounts."""
    measures = [column for column in columns if column in SETTLEMENT_MEASURES]
    n_non_null = F.expr(
        " + ".join(["0", *(f"int({name} IS NOT NULL)" for name in measures)])
    )
    rows = read_report_text(
        filter_by_families(files, [SETTLEMENTS]), headers, columns
    ).withColumn("n_bad_amounts", n_non_null)
    return parse_settlement_text(rows, legacy).withColumn(
        "n_bad_amounts", F.col("n_bad_amounts") - n_non_null
    )
