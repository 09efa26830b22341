"""Report file discovery, validation and ingestion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerbooks.functions import delimited
from sellerbooks.operators.joins import Lookup
from sellerbooks.operators.periods import list_periods, periods_between
from sellerbooks.schema import (
    ACCOUNT_KEY,
    AD_FAMILIES,
    AD_METRICS,
    DISPLAY_ADS,
    FAMILIES,
    PRODUCT_AD_METRICS,
    PRODUCT_ADS,
    SETTLEMENT_COLUMNS,
    SETTLEMENTS,
)
from sellerbooks.session import checkpoint, resolve_work_dir
from sellerbooks.sinks.loads import FileLoad
from sellerbooks.sinks.table import Table
from sellerbooks.sources import report_files
from sellerbooks.sources.pieces import is_workbook
from sellerbooks.sources.report_files import (
    FILE_IDENTITY,
    build_header_map,
    summarize_files,
    open_reports,
    with_name_tags,
)
from sellerbooks.sources.tables import DataFolder

_FEED_KEY = ("family", *ACCOUNT_KEY)


def report_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report file with its file name tags, size and encoding, without loading its rows."""
    files = with_name_tags(
        summarize_files(DataFolder(spark, data_dir).report_files(families=FAMILIES))
    )
    return files.select(*FILE_IDENTITY, *_FEED_KEY, "extension", "encoding", "n_bytes")


def ingest_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each file's row count and load status, which identifies the reason for any failure."""
    data = DataFolder(spark, data_dir)
    audit = open_reports(data.files, build_header_map(data.column_map)).select(
        *FILE_IDENTITY, "status", "n_rows"
    )
    return Table(spark, f"{resolve_work_dir(spark, output_dir)}/ingest_audit").replace(
        audit
    )


def ad_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all ad files into one typed table, regardless of format, encoding or layout."""
    data = DataFolder(spark, data_dir)
    rows = report_files.read_ad_files(
        data.report_files(families=AD_FAMILIES), build_header_map(data.column_map)
    )
    stored = FileLoad(
        spark, f"{resolve_work_dir(spark, output_dir)}/ad_files_load"
    ).replace(rows)
    return stored.select("file_id", "period", *_FEED_KEY, *report_files.AD_COLUMNS)


def settlement_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all settlement files into one typed table, regardless of language or number format."""
    data = DataFolder(spark, data_dir)
    rows = report_files.read_settlement_files(
        data.report_files(families=[SETTLEMENTS]), build_header_map(data.column_map)
    )
    stored = FileLoad(
        spark, f"{resolve_work_dir(spark, output_dir)}/settlement_files_load"
    ).replace(rows)
    return stored.select("file_id", "period", *ACCOUNT_KEY, *SETTLEMENT_COLUMNS)


def workbook_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the non-empty cells of each workbook's first sheet, with their position and column header.

    This preserves the columns that the typed loads drop.
    """
    unquoted_sql = (
        f"transform(cells, cell -> nullif({delimited.unquote_sql('cell')}, ''))"
    )
    status_sql = f"""CASE WHEN outline.n_records IS NULL THEN '{report_files.UNREADABLE}'
                      WHEN outline.n_records > int(outline.head_row_no = 1) THEN '{report_files.LOADED}'
                      ELSE '{report_files.NO_ROWS}' END"""
    cells = (
        report_files.as_pieces(DataFolder(spark, data_dir).files.filter(is_workbook()))
        .withColumn(
            "cells",
            delimited.split_cells(
                F.expr("if(outline.head_row_no = 1, outline.head[0], NULL)")
            ),
        )
        .selectExpr(
            *FILE_IDENTITY,
            "piece_no",
            "sheet",
            f"{status_sql} AS status",
            f"{unquoted_sql} AS headers",
        )
        .selectExpr("*", "inline_outer(filter(sheet, row -> row.row_no > 1))")
        .withColumn("cells", delimited.split_cells(F.col("record")))
        .selectExpr("*", f"posexplode_outer({unquoted_sql}) AS (place, value)")
        .filter(
            f"value IS NOT NULL OR status != '{report_files.LOADED}' AND piece_no = 1"
        )
        .withColumns(
            {"column_no": F.col("place") + 1, "header": F.get("headers", "place")}
        )
        .select(*FILE_IDENTITY, "status", "row_no", "column_no", "header", "value")
    )
    stored = FileLoad(
        spark, f"{resolve_work_dir(spark, output_dir)}/workbook_cells"
    ).replace(cells)
    return stored.select("file_id", "row_no", "column_no", "header", "value")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per family and country: each header's position range, period range and mapped name.

    A null ``mapped_name`` means the header is missing from the header map.
    """
    data = DataFolder(spark, data_dir)
    reports = open_reports(
        data.report_files(families=FAMILIES), build_header_map(data.column_map)
    )
    positions_sql = """
        transform(array_distinct(array_remove(header, '')),
                  name -> named_struct('name', name,
                                       'leftmost', array_position(header, name),
                                       'rightmost', size(header) + 1 - array_position(reverse(header), name)))"""
    header_stats = (
        reports.selectExpr("family", "country", "period", f"inline({positions_sql})")
        .groupBy("family", "country", F.col("name").alias("header"))
        .agg(
            F.count("*").alias("n_files"),
            F.min("leftmost").cast("int").alias("min_position"),
            F.max("rightmost").cast("int").alias("max_position"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )
    mapped = header_stats.join(
        report_files.get_header_translations(data.column_map), "header", "left"
    )
    return mapped.select(
        *header_stats.columns[:3], "mapped_name", *header_stats.columns[3:]
    )


def file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each usable file's header position, missing columns (loaded as null) and dropped headers.

    Both lists are ``|``-delimited. A header that is missing from the header map shows up in both.
    """
    data = DataFolder(spark, data_dir)
    header_map = build_header_map(data.column_map)
    family = F.col("family")
    expected_cols = (
        F.when(family == SETTLEMENTS, report_files.canonical_names(SETTLEMENT_COLUMNS))
        .when(
            family == PRODUCT_ADS,
            report_files.canonical_names(["sku", "asin", *PRODUCT_AD_METRICS]),
        )
        .when(
            family == DISPLAY_ADS,
            report_files.canonical_names(["sku", "asin", *AD_METRICS]),
        )
        .otherwise(report_files.canonical_names(["sku", *AD_METRICS]))
    )
    is_loaded = (
        "array_contains(expected, names[i]) AND array_position(names, names[i]) = i + 1"
    )
    layout_sql = f"""
        named_struct('header_no', header_no,
                     'n_columns', size(header),
                     'missing_columns', array_join(array_except(expected, names), '|'),
                     'dropped_headers', array_join(filter(header, (cell, i) -> NOT ({is_loaded})), '|'))"""
    return (
        report_files.with_column_names(
            open_reports(data.report_files(families=FAMILIES), header_map), header_map
        )
        .withColumn("expected", expected_cols)
        .selectExpr(
            *FILE_IDENTITY, f"inline(if(header IS NULL, NULL, array({layout_sql})))"
        )
    )


def duplicate_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that are byte-identical to an earlier download of the same feed and would be double-counted.

    Contents are compared by SHA-256, so they are read once and never shuffled.
    """
    reports = with_name_tags(
        summarize_files(DataFolder(spark, data_dir).report_files(families=FAMILIES))
    )
    files = checkpoint(
        reports.filter("account IS NOT NULL AND n_bytes > 0").select(
            *FILE_IDENTITY, *_FEED_KEY, "modified_at", "digest"
        )
    )
    duplicate_groups = (
        files.groupBy(*_FEED_KEY, "digest")
        .agg(
            F.min(F.struct("modified_at", "file_id", "period")).alias("original"),
            F.count("*").alias("n_files"),
        )
        .filter("n_files > 1")
    )
    return (
        Lookup(duplicate_groups, [*_FEED_KEY, "digest"])
        .join(files, "inner")
        .filter("file_id != original.file_id")
        .withColumn("same_period", F.expr("period = original.period"))
        .selectExpr(
            *FILE_IDENTITY,
            "original.file_id AS original_file_id",
            "n_files",
            "same_period",
        )
    )


def missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with no usable file for a feed (family, country and account) that previously delivered one."""
    data = DataFolder(spark, data_dir)
    files_with_account = data.report_files(families=FAMILIES).filter(
        F.col("file_name").contains("-")
    )
    feed_status = checkpoint(
        open_reports(files_with_account, build_header_map(data.column_map))
        .groupBy(*_FEED_KEY, "period")
        .agg(
            F.bool_or(F.col("status").isin(*report_files.USABLE)).alias("usable"),
            F.count("*").alias("n_files"),
        )
    )
    periods = list_periods(data.file_names())
    next_good_period = F.lead("period").over(
        Window.partitionBy(*_FEED_KEY).orderBy("period")
    )
    gaps = (
        feed_status.filter("usable")
        .select(
            *_FEED_KEY,
            F.col("period").alias("last_good_period"),
            next_good_period.alias("next_good_period"),
        )
        .withColumn(
            "period",
            F.explode(periods_between("last_good_period", "next_good_period", periods)),
        )
        .filter("period != last_good_period")
    )
    return gaps.join(feed_status, [*_FEED_KEY, "period"], "left").selectExpr(
        *_FEED_KEY, "period", "last_good_period", "coalesce(n_files, 0) AS n_bad_files"
    )
