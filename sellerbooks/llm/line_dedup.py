"""Corpus-wide line deduplication, for boilerplate such as menus, notices and signatures.

1. Pass all line hashes through two Bloom filters, which track hashes seen once and hashes seen twice.
2. Shuffle only the candidates that match the second filter. They are counted by their text, so false positives and
   hash collisions affect runtime but never correctness. The same shuffle finds the first occurrence.
3. Join the line numbers to drop back to the affected documents. Other documents are not shuffled.

Lines are compared by a normalized *key*: the line stripped of surrounding ASCII whitespace, with A to Z lowercased.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from sellerbooks.llm import bloom
from sellerbooks.llm.arrays import portions
from sellerbooks.llm.frames import join_lookup, let, settle
from sellerbooks.llm.text import or_empty, text_hash
from sellerbooks.operators.joins import Lookup, fits_broadcast

_BYTES_PER_BATCH = 2 << 20


@dataclass(frozen=True)
class LineDedupRule:
    """Criteria for dropping duplicate lines.

    Attributes:
        min_count: The minimum number of occurrences for a key to count as a duplicate. Must be at least 2.
        once_per_document: Count the documents that contain a key instead of its total occurrences.
        keep_first: Keep the first occurrence of a duplicate: its earliest line in the document with the smallest id.
        min_chars: Keys with fewer code points are never dropped. The default preserves blank lines.
    """

    min_count: int = 2
    once_per_document: bool = False
    keep_first: bool = True
    min_chars: int = 1

    def __post_init__(self):
        if self.min_count < 2:
            raise ValueError("a repeated line occurs at least twice")


def _extract_line_keys(
    text: bytes, min_chars: int
) -> Iterator[tuple[bytes, list[int]]]:
    """Yield each distinct key of at least ``min_chars`` code points, with its line numbers."""
    line_numbers_by_key = defaultdict(list)
    for line_number, line in enumerate(text.lower().split(b"\n")):
        line_numbers_by_key[line.strip()].append(line_number)
    for key, line_numbers in line_numbers_by_key.items():
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            yield key, line_numbers


def _iter_key_batches(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of line ``numbers`` per ``document`` and ``key``, each paired with its key hashes."""
    for batch in batches:
        for rows in portions(pc.binary_length(batch["text"]), _BYTES_PER_BATCH):
            texts = enumerate(batch["text"][rows].to_pylist(), rows.start)
            if records := [
                (row, *entry)
                for row, text in texts
                for entry in _extract_line_keys(text, min_chars)
            ]:
                row_indices, keys, line_numbers = zip(*records)
                columns = {
                    "document": batch["document"].take(pa.array(row_indices)),
                    "key": pa.array(keys, pa.binary()),
                    "numbers": pa.array(line_numbers, pa.list_(pa.int32())),
                }
                yield pa.record_batch(columns), np.frombuffer(
                    b"".join(map(xxhash.xxh3_64_digest, keys)), np.int64
                )


def find_duplicate_candidates(
    texts: DataFrame, rule: LineDedupRule, max_filter_words: int = bloom.MAX_WORDS
) -> DataFrame:
    """Return ``document``, ``key`` and line ``numbers`` for keys counted at least twice, plus some false positives.

    ``texts`` must have a ``document`` column and a non-null binary ``text`` column.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines, hashes in _iter_key_batches(batches, rule.min_chars):
            if not rule.once_per_document:
                hashes = np.append(
                    hashes,
                    hashes[pc.list_value_length(lines["numbers"]).to_numpy() > 1],
                )
            yield pa.record_batch(
                {"hashes": pa.ListArray.from_arrays([0, len(hashes)], hashes)}
            )

    all_hashes = settle(texts.mapInArrow(hash_lines, "hashes array<long>"))
    filter_bc = texts.sparkSession.sparkContext.broadcast(
        bloom.build_duplicate_filter(all_hashes, max_filter_words).words
    )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lines, hashes in _iter_key_batches(batches, rule.min_chars):
            yield lines.filter(bloom.BloomFilter(filter_bc.value).may_hold(hashes))

    schema = (
        texts.select("document")
        .schema.toNullable()
        .add("key", "binary")
        .add("numbers", ArrayType(IntegerType()))
    )
    return texts.mapInArrow(filter_candidates, schema)


def _lines_to_drop(candidates: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return ``dropped_lines`` for each ``document`` that has lines to drop."""
    count_expr = F.count("*") if rule.once_per_document else F.sum(F.size("numbers"))
    key_counts = candidates.groupBy("key").agg(
        count_expr.alias("count"), F.min("document").alias("first")
    )
    duplicate_keys = settle(
        key_counts.filter(F.col("count") >= rule.min_count).drop("count")
    )
    n_to_keep = (F.lit(rule.keep_first) & (F.col("document") == F.col("first"))).cast(
        "int"
    )
    return (
        Lookup(duplicate_keys, ["key"])
        .join(candidates, "inner")
        .select(
            "document",
            F.explode(F.slice("numbers", n_to_keep + 1, F.size("numbers"))).alias(
                "number"
            ),
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("number")).alias("dropped_lines"))
    )


def with_repeated_lines(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_words: int = bloom.MAX_WORDS,
) -> DataFrame:
    """Add ``dropped_lines``: the sorted, 0-based numbers of the lines that the rule removes from each text.

    Texts are split on ``\\n`` and never truncated; a null or empty text is one empty line. Null ids sort last, and
    different texts that share an id are ordered by hash. Every row counts as a document, but rows with the same id and
    text get the same result, so all of them keep a first occurrence. Empty input gives empty output, and other columns
    pass through.

    Args:
        docs: The corpus. It is scanned several times.
        rule: The criteria for dropping lines.
        id_col: The column used to order documents.
        text_col: The text column.
        max_filter_words: The maximum size of the broadcast Bloom filters, in 8-byte words. Saturated filters let more
            lines and documents into the shuffles but do not affect the result.
    """
    doc_id = F.col(id_col)
    doc_key = F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("id"),
        text_hash(text_col).alias("digest"),
    )
    texts = docs.select(
        doc_key.alias("document"), or_empty(text_col).cast("binary").alias("text")
    )
    dropped_lines = settle(
        _lines_to_drop(
            settle(find_duplicate_candidates(texts, rule, max_filter_words)), rule
        )
    )
    empty_array = F.array().cast("array<int>")

    def join_dropped_lines(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, dropped_lines, {"document": doc_key})
        return joined.withColumn(
            "dropped_lines", F.coalesce("dropped_lines", empty_array)
        )

    if fits_broadcast(dropped_lines):
        return join_dropped_lines(docs)
    affected_filter = bloom.build_bloom_filter(
        dropped_lines.select(F.xxhash64("document")), max_filter_words
    )
    affected, unaffected = affected_filter.divide(docs, F.xxhash64(doc_key))
    return join_dropped_lines(affected).union(
        unaffected.withColumn("dropped_lines", empty_array)
    )


def count_lines(text: Column | str) -> Column:
    """Count the lines in a text. A null or empty text counts as one line."""
    text = or_empty(text)
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))).cast(
        "long"
    ) + 1


def remove_lines(
    text: Column | str, dropped_lines: Column | str = "dropped_lines"
) -> Column:
    """Remove ``dropped_lines`` and join the remaining lines, unmodified, with ``\\n``. A null text stays null."""

    def join_remaining(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_lines
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        text.isNotNull() & (F.size(dropped_lines) > 0),
        let(F.split(text, "\n"), join_remaining),
    ).otherwise(text)
