"""List report directories (``<root>/<period>/<file>``) as a DataFrame of file paths and sizes.

The driver lists only the period names; each period directory is listed in its own task. Empty and partially copied
files are deliberately included, because they are failed downloads that audits must report.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sellerbooks.filesystem import Folder
from sellerbooks.operators.partitioning import repartition_by_cores
from sellerbooks.session import checkpoint
from sellerbooks.sources.storage import Entry, Storage

LISTING_COLUMNS = ("file_id", "period", "file_name", "modified_at", "n_bytes", "uri")

_FILES_PER_BATCH = 10_000
_RAW_LISTING_SCHEMA = (
    "period string, uri string, file_name string, n_bytes long, micros long"
)


def _decode_file_name(name: bytes) -> str:
    """Decode a file name as UTF-8, escaping invalid bytes so that distinct names stay distinct."""
    return name.decode(errors="backslashreplace")


def _to_record_batches(
    entries: Iterator[tuple[str, str, Entry | None]],
) -> Iterator[pa.RecordBatch]:
    files = (
        {
            "period": period,
            "uri": uri,
            "file_name": _decode_file_name(name),
            "n_bytes": n_bytes,
            "micros": mtime_micros,
        }
        for period, uri, entry in entries
        for name, n_bytes, mtime_micros in filter(None, [entry])
        if n_bytes is not None
    )
    return map(pa.RecordBatch.from_pylist, batched(files, _FILES_PER_BATCH))


def _build_listing(raw_df: DataFrame) -> DataFrame:
    listing_df = raw_df.selectExpr(
        "*",
        "xxhash64(period || '/' || file_name) AS file_id",
        "timestamp_micros(micros) AS modified_at",
    )
    return checkpoint(listing_df.select(*LISTING_COLUMNS))


def list_downloads(
    spark: SparkSession,
    root: str,
    periods: Sequence[str] | None = None,
    families: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row of ``LISTING_COLUMNS`` per download, without opening files or listing unselected periods.

    The result is checkpointed so that every step of a job sees the same snapshot, even if new files arrive mid-run.

    Args:
        spark: The Spark session.
        root: Directory containing ``<period>/<file>``. Top-level files and more deeply nested directories are ignored.
        periods: Period directories to list. Defaults to all.
        families: Report families to include, matched case-sensitively on the file name's first letter. Defaults to all.
    """
    root_uri = Folder(spark, root).uri()
    period_dirs = [
        (_decode_file_name(entry.name), f"{root_uri}/{quote(entry.name)}")
        for entry in Storage().entries(root_uri)
        if entry.n_bytes is None
        and (periods is None or _decode_file_name(entry.name) in periods)
    ]
    prefixes = (
        (b"",) if families is None else tuple(family.encode() for family in families)
    )

    def list_period_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        storage = Storage()
        assigned_dirs = (
            period_dirs[index] for batch in batches for index in batch["id"].to_pylist()
        )
        return _to_record_batches(
            (period, f"{uri}/{quote(entry.name)}", entry)
            for period, uri in assigned_dirs
            for entry in storage.entries(uri, prefixes)
        )

    return _build_listing(
        spark.range(len(period_dirs), numPartitions=len(period_dirs) or 1).mapInArrow(
            list_period_files, _RAW_LISTING_SCHEMA
        )
    )


def refresh_listing(listing_df: DataFrame) -> DataFrame:
    """Deduplicate an existing listing, refresh its file metadata and drop files that no longer exist."""

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = Storage()
        files = (file for batch in batches for file in batch.to_pylist())
        return _to_record_batches(
            (file["period"], file["uri"], storage.entry(file["uri"])) for file in files
        )

    return _build_listing(
        repartition_by_cores(listing_df.select("period", "uri"), "uri")
        .distinct()
        .mapInArrow(stat_files, _RAW_LISTING_SCHEMA)
    )
