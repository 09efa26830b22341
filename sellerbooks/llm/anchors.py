"""Partition text suffixes into buckets so that suffixes with the same prefix always share a bucket.

The first ``length`` bytes of a suffix are its *window*. One long substring of each window is selected as its
*anchor* based only on content, so equal windows have equal anchors. Consecutive windows usually share an anchor
(Groot Koerkamp and Pibiri, "The mod-minimizer", 2024) and are shuffled together as one *segment*.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from sellerbooks.llm.arrays import lengths_to_offsets, splitmix64

NGRAM_BYTES = 8
_WINDOWS_PER_BATCH = 1 << 16

# (source row index, byte offset in that row's text, content)
Passage = tuple[int, int, bytes]


def window_start_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of window starts for passages concatenated at ``offsets``, each at least ``length`` bytes."""
    counts = np.column_stack(
        [np.diff(offsets) - length + 1, np.full(len(offsets) - 1, length - 1)]
    )
    return np.repeat(np.tile([True, False], len(counts)), counts.ravel())


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values


def _batch_passages(
    passages: Iterable[Passage], length: int
) -> Iterator[list[Passage]]:
    """Split long passages into overlapping chunks and combine short ones so that each batch fits in the CPU cache."""
    batch, batch_bytes = [], 0
    for row_index, offset, content in passages:
        for start in range(0, len(content) - length + 1, _WINDOWS_PER_BATCH):
            chunk = content[start : start + _WINDOWS_PER_BATCH + length - 1]
            batch.append((row_index, offset + start, chunk))
            batch_bytes += len(chunk)
            if batch_bytes >= _WINDOWS_PER_BATCH:
                yield batch
                batch, batch_bytes = [], 0
    if batch:
        yield batch


def split_into_segments(
    source_rows: pa.RecordBatch,
    passages: Iterable[Passage],
    length: int,
    n_choices: int,
    with_bytes: bool,
) -> Iterator[pa.RecordBatch]:
    """Split passages into segments, each carrying the columns of its row in ``source_rows``.

    A segment's windows start in ``[start, end)`` and share the same ``anchor``, a hash of the substring at
    ``anchor_start``. Each window has ``n_choices`` candidate anchors; fewer candidates mean longer anchors.
    """
    anchor_length = length - n_choices + 1
    for batch in _batch_passages(passages, length):
        row_indices, text_offsets, chunks = zip(*batch)
        data = b"".join(chunks)
        offsets = lengths_to_offsets([len(chunk) for chunk in chunks])
        ngrams = np.ndarray(
            len(data) - NGRAM_BYTES + 1, "<u8", data, strides=(1,)
        ).copy()
        # Pack each n-gram's hash and position into one integer so that the minimum also gives the argmin.
        packed = (ngrams * np.uint64(0x9E3779B97F4A7C15)).view(
            np.int64
        ) & ~0xFFFFFFFF | np.arange(len(ngrams))
        windows = np.arange(len(data) - length + 1)
        argmin = (
            _sliding_minimum(
                packed, (length - NGRAM_BYTES + 1) // n_choices * n_choices
            )[: len(windows)]
            & 0xFFFFFFFF
        )
        selected = windows + (np.arange(length) % n_choices).take(argmin - windows)
        selected[~window_start_mask(offsets, length)[: len(windows)]] = -1

        boundaries = np.concatenate(
            [[0], np.flatnonzero(selected[1:] != selected[:-1]) + 1, [len(selected)]]
        )
        is_valid = selected[boundaries[:-1]] >= 0
        starts = boundaries[:-1][is_valid]
        ends = boundaries[1:][is_valid]
        anchor_starts = selected[starts]
        anchors = np.zeros(len(starts), np.uint64)
        for shift in (
            *range(0, anchor_length - NGRAM_BYTES, NGRAM_BYTES),
            anchor_length - NGRAM_BYTES,
        ):
            anchors = splitmix64(anchors ^ ngrams[anchor_starts + shift])

        chunk_indices = np.searchsorted(offsets, starts, "right") - 1
        offset_deltas = (text_offsets - offsets[:-1])[chunk_indices]
        columns = {
            "anchor": anchors.view(np.int64),
            "start": starts + offset_deltas,
            "end": ends + offset_deltas,
        }
        if with_bytes:
            spans = zip(starts.tolist(), (ends + length - 1).tolist())
            columns["bytes"] = pa.array(
                [data[start:end] for start, end in spans], pa.binary()
            )
        else:
            columns["anchor_start"] = anchor_starts + offset_deltas
        passthrough = source_rows.take(np.array(row_indices)[chunk_indices])
        yield pa.record_batch(
            {**dict(zip(passthrough.column_names, passthrough.columns)), **columns}
        )
