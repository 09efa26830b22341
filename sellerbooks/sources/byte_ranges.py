"""Byte-range readers for listed files. A range is a file listing row with ``start`` and ``end`` offsets.

Each reader is a column expression, so Spark filters the ranges first and opens no files for pruned columns.
"""

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sellerbooks.sources.pieces import batch_by_size
from sellerbooks.sources.storage import Storage

_BYTES_PER_TASK = 128 << 20
_READ_BUFFER_BYTES = 8 << 20
_SEARCH_BYTES = 64 << 10
_LINE_BREAK = re.compile(rb"[\r\n]")


def split_into_byte_ranges(files_df: DataFrame, range_bytes: int) -> DataFrame:
    """Split non-empty files into ranges of up to ``range_bytes`` bytes, numbered by ``piece_no``."""
    ranges_df = files_df.withColumn(
        "start", F.expr(f"explode(sequence(0L, n_bytes - 1, {range_bytes}L))")
    )
    return ranges_df.selectExpr(
        "*",
        f"least(start + {range_bytes}, n_bytes) AS end",
        f"start DIV {range_bytes} + 1 AS piece_no",
    )


def repartition_by_size(df: DataFrame, n_bytes: int, *keys: str) -> DataFrame:
    """Repartition ``df`` into enough partitions to read ``n_bytes``, with at least one partition per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_bytes // _BYTES_PER_TASK, n_cores), *keys)


def _apply_file_reader(
    read_fn: Callable,
    return_type: pa.DataType,
    where: Column | None,
    *offset_columns: Column | str,
) -> Column:
    """Apply ``read_fn(file, *offsets)`` to rows matching ``where``. Other rows get null without opening their files."""

    @F.arrow_udf(from_arrow_type(return_type))
    def read_files(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        storage = Storage()

        def read_file(uri: str | None, n_bytes: int, *offsets: int):
            if uri is None:
                return None
            with storage.open(uri, n_bytes) as file:
                return read_fn(file, *offsets)

        for columns in batches:
            values = map(read_file, *[column.to_pylist() for column in columns])
            for output_batch in batch_by_size(
                values,
                lambda x: len(x) if isinstance(x, bytes) else 0,
                _READ_BUFFER_BYTES,
            ):
                yield pa.array(output_batch, return_type)

    return read_files(
        "uri" if where is None else F.when(where, F.col("uri")),
        "n_bytes",
        *offset_columns,
    )


def read_range_content(where: Column | None = None) -> Column:
    """Return a binary column with the content of each range."""

    def read_range(file: BinaryIO, start: int, end: int) -> bytes:
        file.seek(start)
        return file.read(end - start)

    return _apply_file_reader(read_range, pa.binary(), where, "start", "end")


def first_line_start() -> Column:
    """Return the byte offset of the first line that starts within each range, or null if there is none."""

    def find_line_start(file: BinaryIO, start: int, end: int) -> int | None:
        if start == 0:
            return 0
        for offset in range(file.seek(start - 1), end - 1, _SEARCH_BYTES):
            if line_break := _LINE_BREAK.search(
                file.read(min(_SEARCH_BYTES, end - 1 - offset))
            ):
                return offset + line_break.end()
        return None

    return _apply_file_reader(find_line_start, pa.int64(), None, "start", "end")


def file_digest(where: Column) -> Column:
    """Compute the SHA-256 of each entire file. Hashing is sequential, so each file is streamed by a single task."""
    return _apply_file_reader(
        lambda file: hashlib.file_digest(file, "sha256").hexdigest(), pa.string(), where
    )
