"""Read listed downloads in chunks (pieces). Shared by the download jobs, the archive and the directory watcher."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerbooks.session import checkpoint
from sellerbooks.sources.byte_ranges import (
    repartition_by_size,
    file_digest,
    read_range_content,
)
from sellerbooks.sources.large_files import split_by_size, split_at_record_boundaries
from sellerbooks.sources.pieces import (
    OUTLINE_TYPE,
    SHEET_TYPE,
    file_encoding,
    is_text_file,
    is_workbook,
    get_piece_bytes,
)
from sellerbooks.sources.workbooks import read_workbooks

# Estimated read costs: opening a file costs about this many bytes of text, and a workbook this multiple of its size.
_FILE_OPEN_COST_BYTES = 64 << 10
_WORKBOOK_COST_FACTOR = 16


def _read_ranges(ranges_df: DataFrame) -> DataFrame:
    is_split = F.col("outline").isNotNull()
    digest = F.when(
        is_split, file_digest(is_split & (F.col("piece_no") == 1))
    ).otherwise(F.sha2("content", 256))
    encoding = F.when(is_split, F.col("encoding")).otherwise(file_encoding())
    metadata_columns = {
        "digest": digest,
        "encoding": encoding,
        "sheet": F.lit(None).cast(SHEET_TYPE),
    }
    return (
        ranges_df.withColumn("content", read_range_content())
        .withColumns(metadata_columns)
        .drop("start", "end", "uri")
    )


def read_downloads(listing_df: DataFrame) -> DataFrame:
    """Read the files in a persisted listing into the ``pieces`` schema. Rows are roughly capped at the piece size.

    Files are distributed across tasks by size, and large text files are split across multiple tasks. Large text files
    are inspected eagerly; all other files are opened lazily, when the result is evaluated.
    """
    piece_bytes = get_piece_bytes(listing_df.sparkSession)
    is_large = F.col("n_bytes") > piece_bytes
    read_cost = F.col("n_bytes") + _FILE_OPEN_COST_BYTES
    cost_aggs = [
        F.sum(F.when(condition, read_cost))
        for condition in (is_workbook(), ~is_workbook(), is_text_file() & is_large)
    ]
    workbook_bytes, other_bytes, large_text_bytes = listing_df.select(
        *cost_aggs
    ).first()

    non_workbooks_df = listing_df.filter(~is_workbook()).withColumn(
        "encoding", F.lit(None).cast("string")
    )
    ranges_df = non_workbooks_df.filter(~is_large).selectExpr(
        "*",
        "0L AS start",
        "n_bytes AS end",
        "1L AS piece_no",
        "0L AS records_before",
        f"CAST(NULL AS {OUTLINE_TYPE}) AS outline",
    )
    ranges_df = ranges_df.unionByName(
        split_by_size(non_workbooks_df.filter(is_large & ~is_text_file()), piece_bytes)
    )
    if large_text_bytes:
        large_text_df = listing_df.filter(is_large & is_text_file())
        ranges_df = ranges_df.unionByName(
            split_at_record_boundaries(large_text_df, piece_bytes, large_text_bytes)
        )
    pieces_df = _read_ranges(
        checkpoint(
            repartition_by_size(ranges_df, other_bytes or 0, "file_id", "piece_no")
        )
    )
    if not workbook_bytes:
        return pieces_df

    workbooks_df = checkpoint(
        repartition_by_size(
            listing_df.filter(is_workbook()),
            workbook_bytes * _WORKBOOK_COST_FACTOR,
            "file_id",
        )
    )
    sheets_df = read_workbooks(workbooks_df).withColumn(
        "digest", file_digest(F.col("piece_no") == 1)
    )
    return pieces_df.unionByName(sheets_df.drop("uri"), allowMissingColumns=True)
