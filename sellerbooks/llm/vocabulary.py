"""Corpus vocabulary, split into frequent words to broadcast and rare words to shuffle.

Word frequencies follow Zipf's law, so a few hot keys skew a join on words, while the full vocabulary is too
large to broadcast. Broadcasting only the small set of frequent words removes the hot keys from the shuffle.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerbooks.llm.arrays import portions

MAX_FREQUENT_WORD_BYTES = 32
# Words with fewer occurrences than this are cheaper to shuffle than to broadcast.
MIN_FREQUENT_OCCURRENCES = 3
# The index that ``lookup_word_indices`` returns for a word that is not frequent.
RARE_WORD_INDEX = 0
_TIERS_PER_DOUBLING = 8
_BYTES_PER_BATCH = 4 << 20

# Splits each text in an array into a list of words.
Splitter = Callable[[pa.Array], pa.ListArray]


def iter_word_batches(texts: pa.Array, splitter: Splitter) -> Iterator[pa.ListArray]:
    """Split texts into words, in batches of a few megabytes."""
    return (
        splitter(texts[rows])
        for rows in portions(pc.binary_length(texts), _BYTES_PER_BATCH)
    )


def count_words(texts: DataFrame, splitter: Splitter) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``word`` in the ``text`` column."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in iter_word_batches(batch["text"], splitter):
                yield pa.record_batch(
                    pc.value_counts(words.values).flatten(), ["word", "occurrences"]
                )

    partial_counts = texts.mapInArrow(count_per_batch, "word string, occurrences long")
    return partial_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def is_frequent(vocabulary: DataFrame, max_words: int) -> Column:
    """Build a predicate on ``word`` and ``occurrences`` matching up to ``max_words`` of the most common short words."""
    eligible = (F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES) & (
        F.col("occurrences") >= MIN_FREQUENT_OCCURRENCES
    )
    tier = F.floor(F.log2("occurrences") * _TIERS_PER_DOUBLING)
    n_words = 0
    for tier_index, count in sorted(
        vocabulary.filter(eligible).groupBy(tier).count().collect(), reverse=True
    ):
        n_words += count
        if n_words > max_words:
            return eligible & (tier > tier_index)
    return eligible


def lookup_word_indices(words: pa.Array, frequent_words: pa.Array) -> np.ndarray:
    """Return the 1-based index of each word in ``frequent_words``, or ``RARE_WORD_INDEX`` if it is absent."""
    encoded = words.dictionary_encode()
    # Probe the small dictionary with the large word list to avoid building a hash table of that list for every batch.
    codes = pc.index_in(frequent_words, encoded.dictionary).fill_null(
        len(encoded.dictionary)
    )
    word_indices = np.full(len(encoded.dictionary) + 1, RARE_WORD_INDEX, np.uint32)
    word_indices[codes.to_numpy()] = np.arange(1, len(frequent_words) + 1)
    return word_indices[encoded.indices.to_numpy()]
