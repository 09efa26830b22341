"""Archive the raw bytes of downloaded report files together with their audit metadata.

Jobs can read downloads in place, but the archive compacts small files, splits very large files into chunks, and stores
each workbook's parsed rows alongside its bytes. Downstream scans therefore have evenly sized tasks and need no Python
workers. Size, digest, encoding, outline, status and row count are separate columns, written in the same commit as the
content and readable without loading it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.operators.joins import Lookup
from sellerbooks.operators.periods import list_periods
from sellerbooks.schema import FILE_KEY
from sellerbooks.session import settings
from sellerbooks.sinks.table import Table
from sellerbooks.sources.downloads import read_downloads
from sellerbooks.sources.folders import list_downloads
from sellerbooks.sources.report_files import (
    filter_by_families,
    summarize_files,
    with_file_status,
)

Selection = Sequence[str] | None

AUDIT_COLUMNS = (*FILE_KEY, "family", "n_bytes", "digest", "status", "n_rows")


def read_archive_audit(
    spark: SparkSession,
    archive_dir: str,
    periods: Selection = None,
    families: Selection = None,
) -> DataFrame:
    """Return each file's ``AUDIT_COLUMNS`` and ``modified_at`` as recorded at archive time, without reading content."""
    files = summarize_files(Table(spark, archive_dir).read())
    files = files if periods is None else files.filter(F.col("period").isin([*periods]))
    return (files if families is None else filter_by_families(files, families)).select(
        *AUDIT_COLUMNS, "modified_at"
    )


def archive_report_folders(
    spark: SparkSession,
    reports_dir: str,
    archive_dir: str,
    headers: Mapping[str, str],
    periods: Selection = None,
    families: Selection = None,
) -> DataFrame:
    """Upsert downloads into the archive and return the ``AUDIT_COLUMNS`` of all archived files.

    Each incoming file replaces its archived version. All other archived files are retained.

    Args:
        spark: The Spark session.
        reports_dir: Source directory, laid out as ``<period>/<file>``.
        archive_dir: Archive table path, which is ``report_files`` within a data directory.
        headers: Header mapping used to detect the header row of settlement files.
        periods: Period directories to include. Defaults to all.
        families: Report families (first letter of the file name) to include. Defaults to all.
    """
    archive = Table(spark, archive_dir, partition_by=["period", "family"])
    listing = list_downloads(spark, reports_dir, periods, families)
    chunks = read_downloads(listing)
    affected_periods = list_periods(listing)
    files = with_file_status(chunks, headers).select(
        *chunks.columns, "family", "status", "n_rows"
    )
    if archive.exists():
        existing = archive.read(F.col("period").isin(affected_periods))
        retained_keys = (
            summarize_files(existing)
            .join(listing, list(FILE_KEY), "left_anti")
            .select(*FILE_KEY)
        )
        if not retained_keys.isEmpty():
            files = files.unionByName(
                Lookup(retained_keys, FILE_KEY).join(existing, "left_semi")
            )
    # Rows can be megabytes each, so Parquet must check the page size sooner than its default of 100 rows.
    with settings(spark, {"parquet.page.size.row.check.min": "1"}):
        archive.publish_sections(files, affected_periods)
    return read_archive_audit(spark, archive_dir).select(*AUDIT_COLUMNS)


def build_download_inventory(
    spark: SparkSession,
    reports_dir: str,
    archive_dir: str,
    periods: Selection = None,
    families: Selection = None,
) -> DataFrame:
    """List every file on disk or in the archive with its size in each, without opening any report files.

    ``state`` is ``new``, ``changed`` (size or modification time differs from the archived version), ``archived``,
    or ``only_archived`` (no longer on disk). ``status`` refers to the archived version.
    """
    listing = list_downloads(spark, reports_dir, periods, families)
    if Table(spark, archive_dir).exists():
        archived = read_archive_audit(spark, archive_dir, periods, families)
    else:
        archived = listing.filter("false").withColumn(
            "status", F.lit(None).cast("string")
        )
    archived = archived.selectExpr(
        *FILE_KEY, "n_bytes AS archived_bytes", "modified_at AS archived_time", "status"
    )
    state = """CASE WHEN archived_bytes IS NULL THEN 'new'
                    WHEN n_bytes IS NULL THEN 'only_archived'
                    WHEN n_bytes = archived_bytes AND modified_at = archived_time THEN 'archived'
                    ELSE 'changed' END AS state"""
    return listing.join(archived, list(FILE_KEY), "full").selectExpr(
        *FILE_KEY, state, "n_bytes", "archived_bytes", "status"
    )
