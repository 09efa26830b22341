"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to Arrow-style offsets: the start of each item, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> pa.ListArray:
    """Split the texts from ``flatten_bytes`` into words starting at each marked byte, without copying the data."""
    is_boundary = np.append(is_boundary, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), words)


def portions(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits using the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
