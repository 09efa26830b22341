"""Bloom filters of 64-bit hashes, which all tasks build together.

A filter is an array of 64-bit words. The low bits of a hash pick one word, and its top 16 bits pick one bit in each
quarter of that word (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). The number
of words is a power of two, so a filter shrinks by folding its halves onto each other, and still holds all that it held.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerbooks.llm.frames import temp_column_name
from sellerbooks.session import get_shuffle_partitions

# A filter that is sent to the tasks is folded to at most 32 MB. That is enough for some 30 million hashes.
MAX_WORDS = 1 << 22

_HASH_INDICES = range(4)
_HASHES_PER_WORD = 4
_HASHES_PER_BATCH = 1 << 19
_MAX_SLICE_WORDS = 1 << 22


def _next_power_of_two(at_least: int) -> int:
    return 1 << max(at_least - 1, 0).bit_length()


def _bit_positions(hashes: np.ndarray) -> np.ndarray:
    """The four bits of each hash within its word, as four rows."""
    return np.stack(
        [16 * quarter + (hashes >> 48 + 4 * quarter & 15) for quarter in _HASH_INDICES]
    )


def _mask(hash_col: str) -> Column:
    """The bits of ``_bit_numbers`` as one word."""
    numbers = (
        f"{16 * quarter} + int(shiftright({hash_col}, {48 + 4 * quarter}) & 15)"
        for quarter in _HASH_INDICES
    )
    return F.expr(" | ".join(f"shiftleft(1L, {number})" for number in numbers))


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A set of signed 64-bit hashes that never denies a member, and rarely admits a stranger until it is crowded."""

    words: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash, whether it may be a member."""
        return (
            self.words[hashes & len(self.words) - 1] >> _bit_positions(hashes) & 1
        ).all(axis=0)

    def divide(self, rows: DataFrame, hashed: Column) -> tuple[DataFrame, DataFrame]:
        """The rows whose hash may be a member, and the others. Neither is shuffled or leaves the JVM."""
        name = temp_column_name()
        offsets = [0, len(self.words)]
        words = rows.sparkSession.createDataFrame(
            pa.table({"words": pa.ListArray.from_arrays(offsets, self.words)})
        )
        word = F.get(
            words.scalar(), F.col(name).bitwiseAND(len(self.words) - 1).cast("int")
        )
        is_held = word.bitwiseAND(_mask(name)) == _mask(name)
        # The generator keeps the hash from being computed again for each of its bits.
        rows = rows.withColumn(name, F.explode(F.array(hashed)))
        return rows.filter(is_held).drop(name), rows.filter(~is_held).drop(name)


def _collect_filter(entries: DataFrame, max_words: int) -> BloomFilter:
    """Gather ``bits`` by ``word``. At most ``max_words`` rows are collected, and fewer if few words are filled."""
    max_words = 1 << max_words.bit_length() - 1
    filled = (
        entries.groupBy(F.col("word").bitwiseAND(max_words - 1))
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    words = np.zeros(_next_power_of_two(len(filled)), np.int64)
    np.bitwise_or.at(words, filled[0].to_numpy() & len(words) - 1, filled[1].to_numpy())
    return BloomFilter(words)


def build_bloom_filter(hashes: DataFrame, max_words: int = MAX_WORDS) -> BloomFilter:
    """A filter of every hash in a table with one column of them."""
    return _collect_filter(
        hashes.toDF("word").withColumn("bits", _mask("word")), max_words
    )


def _build_partial_filters(
    hashes: np.ndarray, n_words: int, slice_words: int
) -> pa.RecordBatch:
    """The words that some hashes fill in a pair of filters, as one row per slice of the filters."""
    places, counts = np.unique(
        (hashes & n_words - 1) << 6 | _bit_positions(hashes), return_counts=True
    )
    words, word_starts = np.unique(places >> 6, return_index=True)
    slices, slice_starts = np.unique(words // slice_words, return_index=True)
    bits = 1 << (places & 63)
    offsets = np.append(slice_starts, len(words))
    entries = {
        "words": (words % slice_words).astype(np.int32),
        "once": np.bitwise_or.reduceat(bits, word_starts),
        "twice": np.bitwise_or.reduceat(bits * (counts > 1), word_starts),
    }
    lists = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in entries.items()
    }
    return pa.record_batch({"slice": slices, **lists})


def build_duplicate_filter(
    hash_lists: DataFrame, max_words: int = MAX_WORDS
) -> BloomFilter:
    """A filter of every hash that occurs more than once in a settled table with one column of arrays of hashes.

    Each task fills a filter of what it has seen once and one of what it has seen twice. When two such pairs are merged,
    a bit that both have seen once is seen twice too. The filters grow with the table, so no machine holds them whole:
    tasks send only the words that they filled, and each slice of the filters is merged by another task. Only the
    second filter, which is mostly empty, is then folded and collected.
    """
    hash_lists = hash_lists.toDF("hashes")
    n_words = _next_power_of_two(
        (hash_lists.select(F.sum(F.size("hashes"))).first()[0] or 0) // _HASHES_PER_WORD
    )
    slice_words = min(
        -(-n_words // (4 * get_shuffle_partitions(hash_lists.sparkSession))),
        _MAX_SLICE_WORDS,
    )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty(0, np.int64)
        for batch in batches:
            pending = np.append(pending, batch["hashes"].flatten())
            while len(pending) >= _HASHES_PER_BATCH:
                yield _build_partial_filters(
                    pending[:_HASHES_PER_BATCH], n_words, slice_words
                )
                pending = pending[_HASHES_PER_BATCH:]
        if len(pending):
            yield _build_partial_filters(pending, n_words, slice_words)

    def merge(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, slice_words), np.int64)
        for batch in batches:
            for row in zip(batch["words"], batch["once"], batch["twice"]):
                words, own_once, own_twice = (
                    entries.values.to_numpy() for entries in row
                )
                twice[words] |= own_twice | once[words] & own_once
                once[words] |= own_once
        # A word with an empty quarter holds no hash, only bits that different hashes happened to share.
        words = np.flatnonzero(twice.view(np.uint16).reshape(-1, 4).all(axis=1))
        yield pa.record_batch(
            {"word": key[0].as_py() * slice_words + words, "bits": twice[words]}
        )

    own = hash_lists.mapInArrow(
        fill, "slice long, words array<int>, once array<long>, twice array<long>"
    )
    return _collect_filter(
        own.groupBy("slice").applyInArrow(merge, "word long, bits long"), max_words
    )
