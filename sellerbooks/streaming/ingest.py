"""Exactly-once streaming ingestion of report files."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sellerbooks.functions.totals import money_sum
from sellerbooks.operators.periods import build_period_filter
from sellerbooks.schema import AD_FAMILIES, SETTLEMENTS
from sellerbooks.session import checkpoint, resolve_work_dir
from sellerbooks.sinks.loads import FileLoad
from sellerbooks.sources.downloads import read_downloads
from sellerbooks.sources.folders import refresh_listing, list_downloads
from sellerbooks.sources.report_files import (
    FILE_IDENTITY,
    build_header_map,
    get_ignored_files,
    filter_by_families,
    read_ad_files,
    read_settlement_files,
)
from sellerbooks.sources.tables import DataFolder
from sellerbooks.streaming.runner import StreamConfig, backfill, tail_table

_READERS = {
    "ads": (AD_FAMILIES, read_ad_files),
    "settlements": ([SETTLEMENTS], read_settlement_files),
}

# Takes a micro-batch and the target FileLoad, and returns the files to append.
_FetchFn = Callable[[DataFrame, FileLoad], DataFrame]


def _start(
    arrivals: DataFrame,
    fetch: _FetchFn,
    column_map: DataFrame,
    path: str,
    run: StreamConfig,
) -> StreamingQuery:
    header_map = build_header_map(column_map)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        for name, (families, read_files) in _READERS.items():
            load = FileLoad(batch.sparkSession, f"{path}/{name}")
            if not load.table.has_batch(batch_id):
                load.append(
                    read_files(
                        fetch(filter_by_families(batch, families), load), header_map
                    ),
                    batch_id,
                )
        FileLoad(batch.sparkSession, f"{path}/ignored").append(
            get_ignored_files(batch), batch_id
        )

    return run.each_batch(arrivals, process_batch)


def start_folder_ingest(
    files: DataFrame, column_map: DataFrame, path: str, run: StreamConfig
) -> StreamingQuery:
    """Append incoming files to the ``ads`` and ``settlements`` sinks under ``path``; record the rest in ``ignored``.

    Each of the three sinks tracks its last committed micro-batch, so an interrupted batch is completed on restart
    without duplicating rows.
    """
    return _start(files, lambda batch, _: batch, column_map, path, run)


def _read_pending_downloads(listing: DataFrame, load: FileLoad) -> DataFrame:
    # Refresh file sizes on every attempt so that a modified or deleted file cannot block the stream permanently.
    listing = refresh_listing(listing)
    if load.table.exists():
        loaded_ids = (
            load.rows()
            .filter(build_period_filter(listing))
            .select("file_id")
            .distinct()
        )
        listing = checkpoint(listing.join(loaded_ids, "file_id", "left_anti"))
    return read_downloads(listing)


def watch_downloads(
    spark: SparkSession,
    reports_dir: str,
    column_map: DataFrame,
    path: str,
    every: str | None = None,
) -> None:
    """Ingest downloads from a file system like ``start_folder_ingest``. Without ``every``, stop once caught up.

    The stream contains only file paths and sizes, stored under ``landing``. Each micro-batch reads its files in
    splits, like other jobs that read downloads. A file that has produced rows is never reloaded. A file that produced
    none, such as an empty or truncated download, is retried whenever it changes.
    """
    start_query = partial(_start, fetch=_read_pending_downloads, column_map=column_map)
    version_hash = F.xxhash64("file_id", "modified_at", "n_bytes")
    tail_table(
        lambda: list_downloads(spark, reports_dir).withColumn("row_id", version_hash),
        "downloads",
        start_query,
        path,
        every,
    )


def read_ingested_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest status, row count and ``amount`` (sum of spend or total) for each file seen so far."""
    amount_exprs = {
        "ads": money_sum("spend"),
        "settlements": money_sum("total"),
        "ignored": money_sum("0"),
    }
    audits = [
        FileLoad(spark, f"{path}/{name}").audit(
            [amount.alias("amount"), F.max("batch_id").alias("batch_id")]
        )
        for name, amount in amount_exprs.items()
    ]
    latest = F.max_by(F.struct("status", "n_rows", "amount"), "batch_id").alias(
        "latest"
    )
    return (
        reduce(DataFrame.union, audits)
        .groupBy(*FILE_IDENTITY)
        .agg(latest)
        .select(*FILE_IDENTITY, "latest.*")
    )


def stream_folder_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the ingest stream from the stored report files and return each file's audit record."""
    data = DataFolder(spark, data_dir)
    start_query = partial(start_folder_ingest, column_map=data.column_map)
    return read_ingested_files(
        spark,
        backfill(
            data,
            "report_files",
            start_query,
            resolve_work_dir(spark, output_dir),
            "ingest",
        ),
    )
