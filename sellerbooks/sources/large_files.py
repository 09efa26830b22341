"""Split text files that are too large for one task at record boundaries.

A line break inside a quoted cell is not a record boundary, and the quote state at any offset depends on all preceding
bytes. Each file is therefore divided into line-aligned blocks, which are profiled in parallel for both possible initial
states: outside and inside a quoted cell. Only the per-block results are combined, so file content is never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerbooks.functions.delimited import has_unclosed_quote, split_records
from sellerbooks.functions.text import asian_charsets
from sellerbooks.session import checkpoint
from sellerbooks.sources.byte_ranges import (
    repartition_by_size,
    split_into_byte_ranges,
    first_line_start,
    read_range_content,
)
from sellerbooks.sources.folders import LISTING_COLUMNS
from sellerbooks.sources.pieces import (
    HEAD_RECORDS,
    decode_content,
    file_encoding,
    text_outline,
    parse_text_records,
    strip_byte_order_mark,
)

# Session config for the largest record size that is guaranteed to be read. A file with no record boundary in range,
# such as a preallocated download that was never written, is marked unreadable instead of crashing an executor.
MAX_RECORD_BYTES_SETTING = "spark.sellerbooks.maxRecordBytes"
MAX_RECORD_BYTES = 64 << 20

# One character per byte. Quotes, commas and line breaks are single bytes in every encoding that reports use.
_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def _split_into_line_blocks(
    files: DataFrame, block_bytes: int, total_bytes: int
) -> DataFrame:
    """Split files into line-aligned byte ranges of about ``block_bytes`` each."""
    ranges = repartition_by_size(
        split_into_byte_ranges(files, block_bytes), total_bytes, "file_id", "start"
    )
    starts = ranges.select(
        *LISTING_COLUMNS, F.explode(F.array(first_line_start())).alias("start")
    )
    end = F.coalesce(
        F.lead("start").over(Window.partitionBy("file_id").orderBy("start")), "n_bytes"
    )
    return repartition_by_size(
        starts.dropna(subset="start").withColumn("end", end),
        total_bytes,
        "file_id",
        "start",
    )


def _profile_blocks(blocks: DataFrame, within_size_limit: Column) -> DataFrame:
    """Compute each block's valid encodings, plus its record count and final quote state for both initial states."""
    text_by_state = {
        "outside": F.col("bytewise"),
        "inside": F.concat(F.lit('"'), "bytewise"),
    }
    with asian_charsets(blocks.sparkSession):
        return (
            blocks.withColumn("content", read_range_content(within_size_limit))
            .withColumn(
                "bytewise",
                F.decode(strip_byte_order_mark("start = 0"), _SINGLE_BYTE_ENCODING),
            )
            .withColumns(
                {state: split_records(text) for state, text in text_by_state.items()}
            )
            .withColumns(
                {
                    f"open_from_{state}": has_unclosed_quote(F.col(state))
                    for state in text_by_state
                }
            )
            .select(
                *blocks.columns,
                *[f"open_from_{state}" for state in text_by_state],
                *[
                    F.expr(f"size({state}) - int(open_from_{state}) AS n_from_{state}")
                    for state in text_by_state
                ],
                F.expr("start + length(get(inside, 0)) - 1 AS first_end_from_inside"),
                F.expr("is_valid_utf8(string(content)) AS is_utf8"),
                decode_content(file_encoding(F.lit(False)))
                .isNotNull()
                .alias("fits_second_choice"),
            )
        )


def _compute_record_ranges(blocks: DataFrame, within_size_limit: Column) -> DataFrame:
    """Split each file at the first record boundary in each block. ``n_records`` is null for an unreadable file."""
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("start")
    # A block either resets the quote state regardless of its initial value, toggles it, or leaves it unchanged.
    reset_state = F.expr(
        "if(open_from_outside = open_from_inside, int(open_from_outside) + inversions, NULL)"
    )
    is_utf8 = F.bool_and("is_utf8").over(file_window)
    is_decodable = is_utf8 | F.bool_and("fits_second_choice").over(file_window)
    is_readable = is_decodable & ~F.max_by("ends_inside", "start").over(file_window)
    split_points = (
        blocks.withColumn(
            "inversions",
            F.count_if(F.expr("open_from_outside AND NOT open_from_inside")).over(
                running_window
            ),
        )
        .withColumn(
            "settled", F.last(reset_state, ignorenulls=True).over(running_window)
        )
        .withColumn(
            "ends_inside", F.expr("bit_get(coalesce(settled, 0) + inversions, 0) = 1")
        )
        .withColumn(
            "begins_inside", F.lag("ends_inside", default=False).over(running_window)
        )
        .withColumn("n_own", F.expr("if(begins_inside, n_from_inside, n_from_outside)"))
        .select(
            *LISTING_COLUMNS,
            F.expr(
                "CASE WHEN NOT begins_inside THEN start WHEN n_own > 0 THEN first_end_from_inside END AS cut"
            ),
            (
                F.sum("n_own").over(running_window)
                + F.expr("int(begins_inside) - n_own")
            ).alias("records_before"),
            F.when(is_readable, F.sum("n_own").over(file_window)).alias("n_records"),
            file_encoding(is_utf8).alias("encoding"),
        )
    )
    return (
        split_points.filter("cut < n_bytes")
        .withColumnRenamed("cut", "start")
        .withColumn("piece_no", F.row_number().over(running_window).cast("long"))
        .withColumn("end", F.coalesce(F.lead("start").over(running_window), "n_bytes"))
        .withColumn(
            "n_own",
            F.coalesce(F.lead("records_before").over(running_window), "n_records")
            - F.col("records_before"),
        )
        .withColumn(
            "n_records",
            F.when(F.bool_and(within_size_limit).over(file_window), F.col("n_records")),
        )
    )


def _read_head_records(ranges: DataFrame) -> DataFrame:
    """Read the first records of each file, using the same decoding as for an unsplit file."""
    head_ranges = ranges.filter(f"records_before < {HEAD_RECORDS} AND n_own > 0")
    with asian_charsets(ranges.sparkSession):
        head_pieces = repartition_by_size(head_ranges, 0, "file_id").withColumn(
            "content", read_range_content()
        )
        head_pieces = head_pieces.withColumn(
            "records", F.slice(parse_text_records(), 1, HEAD_RECORDS)
        )
    ordered_records = F.sort_array(F.collect_list(F.struct("piece_no", "records")))[
        "records"
    ]
    return head_pieces.groupBy("file_id").agg(
        F.slice(F.flatten(ordered_records), 1, HEAD_RECORDS).alias("head")
    )


def split_by_size(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Split files that have no record boundaries to preserve into fixed-size byte ranges."""
    default_metadata = {
        "records_before": F.lit(0).cast("long"),
        "outline": text_outline(F.lit(None), F.lit(None)),
    }
    return split_into_byte_ranges(files, piece_bytes).withColumns(default_metadata)


def split_at_record_boundaries(
    files: DataFrame, piece_bytes: int, total_bytes: int
) -> DataFrame:
    """Split the listed text files into record-aligned byte ranges, each with its file-level metadata.

    A range exceeds ``piece_bytes`` by at most two records.
    """
    max_record_bytes = int(
        files.sparkSession.conf.get(MAX_RECORD_BYTES_SETTING, str(MAX_RECORD_BYTES))
    )
    within_size_limit = F.expr(f"end - start <= {piece_bytes + 2 * max_record_bytes}")
    ranges = checkpoint(
        _compute_record_ranges(
            _profile_blocks(
                _split_into_line_blocks(files, piece_bytes, total_bytes),
                within_size_limit,
            ),
            within_size_limit,
        )
    )
    readable = ranges.dropna(subset="n_records")
    outline = text_outline(F.coalesce("head", F.array()), F.col("n_records"))
    pieces = readable.join(_read_head_records(readable), "file_id", "left").withColumn(
        "outline", outline
    )
    unreadable = ranges.filter("n_records IS NULL AND piece_no = 1").select(
        *LISTING_COLUMNS, "encoding"
    )
    return pieces.drop("head", "n_records", "n_own").unionByName(
        split_by_size(unreadable, piece_bytes)
    )
