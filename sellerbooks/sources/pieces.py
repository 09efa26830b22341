"""Represent report files as rows of bounded size.

A plain file table has one row per file. The download reader and the archive split a large file into *pieces*, whose
``content`` concatenated in ``piece_no`` order reproduces the file's bytes. Each piece can be parsed independently:

- A text file piece holds complete records. A workbook piece holds a batch of rows from the first sheet in ``sheet``.
- ``records_before`` is the number of records in the preceding pieces.
- ``n_bytes``, ``encoding`` and ``outline`` are file-level metadata, as is ``digest`` on the first piece.

The outline contains the file's first records (``head``), the sheet row number of the first record, and ``n_records``,
which is null for an unreadable file. It is independent of the header map, so header and status detection follow the
same rules for split and unsplit files. A single-piece text file needs no outline until it is archived.
"""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.functions import delimited, text

# Session config for the size above which a file is split. It does not affect results.
PIECE_BYTES_SETTING = "spark.sellerbooks.pieceBytes"
PIECE_BYTES = 4 << 20
# Number of leading records searched for a settlement header. In all other reports, the header is the first record.
HEAD_RECORDS = 8

SHEET_TYPE = "array<struct<row_no: int, record: string>>"
OUTLINE_TYPE = "struct<head: array<string>, head_row_no: int, n_records: bigint>"


def get_piece_bytes(spark: SparkSession) -> int:
    """Return the configured piece size in bytes."""
    return int(spark.conf.get(PIECE_BYTES_SETTING, str(PIECE_BYTES)))


def has_piece_columns(files: DataFrame) -> bool:
    """Return whether a file table uses the piece schema."""
    return "piece_no" in files.columns


def batch_by_size[T](
    items: Iterable[T], get_size: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        if (batch_size := batch_size + get_size(item)) >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def text_outline(head: Column, n_records: Column) -> Column:
    """Build the ``outline`` struct for a text file."""
    return F.struct(head, F.lit(1), n_records).cast(OUTLINE_TYPE)


def is_text_file() -> Column:
    """Check whether ``file_name`` has a comma-separated text extension (``.csv`` or ``.txt``)."""
    return F.expr("endswith(file_name, '.csv') OR endswith(file_name, '.txt')")


def is_workbook() -> Column:
    """Check whether ``file_name`` has the ``.xlsx`` extension."""
    return F.expr("endswith(file_name, '.xlsx')")


def file_encoding(is_utf8: Column | None = None) -> Column:
    """Detect a text file's encoding, from ``content`` by default. Only ``.csv`` files have a fallback encoding."""
    is_utf8 = F.expr("is_valid_utf8(string(content))") if is_utf8 is None else is_utf8
    fallback_encoding = F.expr(
        f"if(substring(file_name, 2, 2) = 'JP', '{text.SHIFT_JIS}', '{text.GBK}')"
    )
    return F.when(is_text_file() & is_utf8, text.UTF_8).when(
        F.expr("endswith(file_name, '.csv')"), fallback_encoding
    )


def strip_byte_order_mark(first_piece_sql: str = "piece_no = 1") -> Column:
    """Return ``content`` without the UTF-8 byte order mark (BOM), if the file starts with one."""
    return F.expr(
        f"if({first_piece_sql} AND substring(content, 1, 3) = X'EFBBBF', substring(content, 4), content)"
    )


def decode_content(encoding: Column) -> Column:
    """Decode ``content`` as GBK or Shift_JIS; null if it cannot be decoded. Call within ``asian_charsets``."""
    content = F.col("content")
    shift_jis = F.when(encoding == text.SHIFT_JIS, text.decode_shift_jis(content))
    return shift_jis.when(encoding == text.GBK, text.decode_gbk(content))


def parse_text_records() -> Column:
    """Parse a text file piece into records; null if it cannot be decoded. Call within ``asian_charsets``."""
    encoding = F.col("encoding")
    utf8_text = F.when(encoding == text.UTF_8, strip_byte_order_mark().cast("string"))
    return delimited.split_records(utf8_text.otherwise(decode_content(encoding)))
