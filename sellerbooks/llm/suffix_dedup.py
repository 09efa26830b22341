"""Exact substring deduplication with suffix arrays: removes long strings that occur earlier in the corpus.

A single suffix array over the corpus would shuffle dozens of bytes per byte of text. Only suffixes with a common
prefix need to be adjacent, though, so Spark partitions the suffixes by anchor:

1. Anchors that occur only once in the corpus are filtered out, because their suffixes cannot have duplicates.
2. The segments of the remaining anchors are shuffled into buckets. To keep buckets small, segments are
   deduplicated first, and any anchor that still has too many is split using longer anchors.
3. Each bucket is sorted with the difference-cover algorithm, and adjacent prefixes are compared byte by byte.

Hashes only determine how suffixes are partitioned, so the result is exact.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerbooks.llm.anchors import NGRAM_BYTES, split_into_segments, window_start_mask
from sellerbooks.llm.arrays import flatten_bytes
from sellerbooks.llm.difference_cover import MAX_SYMBOLS, find_first_occurrences
from sellerbooks.llm.frames import join_lookup, let, settle
from sellerbooks.llm.text import or_empty, text_hash

BUCKET_BYTES = 1 << 17

_SEGMENT_SCHEMA = "anchor long, start long, end long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
# Matches an incomplete UTF-8 sequence at either end of a byte string decoded as Latin-1.
_PARTIAL_UTF8_PATTERN = r"\A[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"


def _symmetric_difference(left: Column, right: Column) -> Column:
    """Return the values that appear in exactly one of two arrays, in ascending order."""
    return F.sort_array(
        F.concat(F.array_except(left, right), F.array_except(right, left))
    )


def _merge_run_boundaries(runs: DataFrame, output_col: str) -> DataFrame:
    """Merge each text's non-overlapping runs of windows into an array of alternating start and end offsets."""
    return runs.groupBy("key").agg(
        _symmetric_difference(F.collect_set("start"), F.collect_set("end")).alias(
            output_col
        )
    )


def _find_candidate_windows(texts: DataFrame, length: int, n_choices: int) -> DataFrame:
    """For each distinct text, return the run boundaries of the windows whose anchor also occurs elsewhere."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = (
                (row, 0, content.as_py()) for row, content in enumerate(batch["bytes"])
            )
            yield from split_into_segments(
                batch.select(["key"]), passages, length, n_choices, with_bytes=False
            )

    segments = texts.select("key", "bytes").mapInArrow(
        split_texts, f"key binary, {_SEGMENT_SCHEMA}, anchor_start long"
    )
    location = F.xxhash64("key", "anchor_start")
    shared = (
        segments.groupBy("anchor")
        .agg((F.min(location) != F.max(location)).alias("shared"))
        .filter("shared")
    )
    return _merge_run_boundaries(
        join_lookup(segments, settle(shared), {"anchor": F.col("anchor")}).filter(
            "shared"
        ),
        "suspect",
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest copy of each segment, since later copies cannot contain a first occurrence."""
    location = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "start"
    )
    earliest = segments.groupBy("anchor", "bytes").agg(F.min(location).alias("place"))
    return settle(
        earliest.select("place.doc_id", "place.key", "place.start", "anchor", "bytes")
    )


def _bucket_segments(
    candidate_texts: DataFrame, length: int, n_choices: int, bucket_bytes: int
) -> DataFrame:
    """Split the candidate windows into distinct segments, with at most ``bucket_bytes`` per anchor."""
    schema = f"doc_id {dict(candidate_texts.dtypes)['doc_id']}, key binary, {_SEGMENT_SCHEMA}, bytes binary"

    def split_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = (content.as_py() for content in batch["bytes"])
            passages = (
                (row, start, content[start : end + length - 1])
                for row, (content, boundaries) in enumerate(
                    zip(contents, batch["suspect"].to_pylist())
                )
                for start, end in batched(boundaries, 2)
            )
            yield from split_into_segments(
                batch.select(["doc_id", "key"]),
                passages,
                length,
                n_choices,
                with_bytes=True,
            )

    def refine_segments(segments: DataFrame, reduced_choices: int) -> DataFrame:
        def split_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                passages = zip(
                    range(len(batch)),
                    batch["start"].to_pylist(),
                    batch["bytes"].to_pylist(),
                )
                yield from split_into_segments(
                    batch.select(["doc_id", "key"]),
                    passages,
                    length,
                    reduced_choices,
                    with_bytes=True,
                )

        return segments.mapInArrow(split_segments, schema)

    pending = _deduplicate_segments(
        candidate_texts.mapInArrow(split_candidates, schema)
    )
    done = []
    remaining_choices = n_choices
    # With only one choice, the anchor is the entire window and has a single distinct segment.
    while remaining_choices > 1:
        size_flags = pending.groupBy("anchor").agg(
            (F.sum(F.length("bytes")) > bucket_bytes).alias("crowded")
        )
        oversized_anchors = settle(size_flags.filter("crowded"))
        if oversized_anchors.isEmpty():
            break
        flagged = join_lookup(pending, oversized_anchors, {"anchor": F.col("anchor")})
        done.append(flagged.filter("crowded IS NULL").drop("crowded"))
        remaining_choices = max(remaining_choices // 6, 1)
        pending = _deduplicate_segments(
            refine_segments(flagged.filter("crowded"), remaining_choices)
        )
    return reduce(DataFrame.unionByName, done, pending)


def _batch_by_anchor(
    batches: Iterator[pa.RecordBatch], bucket_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by anchor into batches of about ``bucket_bytes``, keeping each anchor in one batch."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        anchors, (_, offsets) = pending["anchor"].to_numpy(), flatten_bytes(
            pending["bytes"]
        )
        boundaries = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        start = 0
        for boundary in boundaries[
            np.diff(offsets[boundaries] // bucket_bytes, prepend=0) > 0
        ]:
            yield pending[start:boundary]
            start = boundary
        pending = pending[start:]
    if pending:
        yield pending


def _find_first_windows(
    segments: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Return the runs of candidate windows that are the first occurrence of their bytes."""

    def sort_and_compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _batch_by_anchor(batches, bucket_bytes):
            # Sort in corpus order so that the first occurrence in the bucket is also the first in the corpus.
            bucket = bucket.sort_by(
                [(name, "ascending") for name in ("doc_id", "key", "start")]
            )
            data, offsets = flatten_bytes(bucket["bytes"])
            is_first = np.zeros(len(data), bool)
            is_first[
                find_first_occurrences(data, window_start_mask(offsets, length), length)
            ] = True
            starts, ends = (
                np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            shifts = bucket["start"].to_numpy()[rows] - offsets[rows]
            yield pa.record_batch(
                {
                    "key": bucket["key"].take(rows),
                    "start": starts + shifts,
                    "end": ends + shifts,
                }
            )

    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(sort_and_compare, "key binary, start long, end long")


def _covered_spans(run_boundaries: Column, length: int) -> Column:
    """Convert run boundaries into the maximal byte spans covered by their windows."""
    byte_boundaries = F.transform(
        run_boundaries, lambda boundary, index: boundary + index % 2 * (length - 1)
    )

    def merge_spans(boundaries: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            return F.coalesce(
                F.get(boundaries, index) < F.get(boundaries, index + 1), F.lit(True)
            )

        starts = F.filter(
            boundaries, lambda _, index: (index % 2 == 0) & has_gap_after(index - 1)
        )
        ends = F.filter(
            boundaries, lambda _, index: (index % 2 == 1) & has_gap_after(index)
        )
        return F.arrays_zip(starts, ends).cast(_SPANS_TYPE)

    return let(byte_boundaries, merge_spans)


def with_repeated_spans(
    docs: DataFrame,
    length: int = 100,
    bucket_bytes: int = BUCKET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``repeated_spans``: the ``start`` and ``end`` of each maximal run of UTF-8 bytes to remove.

    A byte is marked if it lies in a substring of ``length`` bytes that also starts in a document with a smaller id, or
    earlier in the same one. Substrings may overlap, never cross documents, and are matched against the original input.

    Null texts are treated as empty, and texts shorter than ``length`` get no spans. Null ids sort last, and different
    texts with the same id are ordered by hash. Rows with the same id and text count as one document and get the same
    spans. Empty input yields empty output. Texts are never truncated.

    Args:
        docs: Input corpus.
        length: Minimum length of a repeated substring, in bytes.
        bucket_bytes: Approximate number of bytes sorted at a time. Affects only the execution plan.
        id_col: Name of the column that orders the documents.
        text_col: Name of the text column.
    """
    if not NGRAM_BYTES <= length <= bucket_bytes <= MAX_SYMBOLS // 2:
        raise ValueError(
            f"it must hold that {NGRAM_BYTES} <= length <= bucket_bytes <= {MAX_SYMBOLS // 2}"
        )
    n_choices = max((length - NGRAM_BYTES + 1) // 2, 1)
    doc_id = F.col(id_col)
    key = text_hash(text_col)
    content = or_empty(text_col).cast("binary")
    texts = docs.select(
        doc_id.alias("doc_id"), key.alias("key"), content.alias("bytes")
    )
    texts = texts.filter(F.length("bytes") >= length)

    # Duplicate texts are sorted only once, under their smallest id.
    originals = texts.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")
    )
    affected = settle(
        originals.join(_find_candidate_windows(texts, length, n_choices), "key", "left")
        .filter("n_copies > 1 OR suspect IS NOT NULL")
        .drop("n_copies")
    )
    candidate_texts = join_lookup(
        texts, affected, {name: F.col(name) for name in ("key", "doc_id")}
    )
    segments = _bucket_segments(
        candidate_texts.filter("suspect IS NOT NULL"), length, n_choices, bucket_bytes
    )
    first_runs = _merge_run_boundaries(
        _find_first_windows(segments, length, bucket_bytes), "first"
    )
    repeated_runs = _symmetric_difference(
        *[F.coalesce(name, F.array()) for name in ("suspect", "first")]
    )
    spans = affected.join(first_runs, "key", "left").select(
        "key", "doc_id", _covered_spans(repeated_runs, length).alias("spans")
    )

    def resolve_spans(original: Column) -> dict[str, Column]:
        full_span = F.array(F.struct(F.lit(0), F.length(content))).cast(_SPANS_TYPE)
        row_spans = F.when(original.isNull(), F.array()).when(
            original["doc_id"].eqNullSafe(doc_id), original["spans"]
        )
        return {"repeated_spans": row_spans.otherwise(full_span)}

    return join_lookup(docs, settle(spans), {"key": key}, resolve_spans)


def _slice_outside_spans(text: Column | str, spans: Column) -> Column:
    def slice_content(content: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(content)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start),
        )

    return let(or_empty(text).cast("binary"), slice_content)


def remove_spans_as_bytes(text: Column | str, spans: Column) -> Column:
    """Return the bytes of a text outside its ``repeated_spans``. A span may split a multi-byte character."""
    return F.array_join(
        _slice_outside_spans(text, spans).cast("array<string>"), ""
    ).cast("binary")


def remove_spans_as_text(text: Column | str, spans: Column) -> Column:
    """Remove every character of a text that overlaps its ``repeated_spans``."""

    def trim_partial_characters(part: Column) -> Column:
        trimmed = F.regexp_replace(
            F.decode(part, "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""
        )
        return F.encode(trimmed, "ISO-8859-1").cast("string")

    deduplicated = F.array_join(
        F.transform(_slice_outside_spans(text, spans), trim_partial_characters), ""
    )
    return F.when(F.size(spans) > 0, deduplicated).otherwise(or_empty(text))
