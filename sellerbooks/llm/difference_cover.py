"""Per-bucket suffix sorting with DC3, the difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Three symbols are packed into one 63-bit sort key.
MAX_SYMBOLS = (1 << 21) - 2
_COMPARISONS_PER_BATCH = 1 << 14


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be integers from 0 to ``MAX_SYMBOLS``."""
    n = len(symbols)
    if n > MAX_SYMBOLS:
        raise ValueError(f"a bucket holds at most {MAX_SYMBOLS} symbols")
    if n < 2:
        return np.arange(n)
    text = np.zeros(n + 3, np.int64)
    text[:n] = symbols
    text[:n] += 1
    base = int(text.max()) + 1

    # Rank the triples at positions not divisible by 3. A sentinel triple separates the two residue classes.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples = (text[sample] * base + text[sample + 1]) * base + text[sample + 2]
    unique_triples, triple_ranks = np.unique(triples, return_inverse=True)

    # Suffixes of the sequence of triple ranks sort in the same order as the sampled suffixes.
    order = (
        build_suffix_array(triple_ranks)
        if len(unique_triples) < len(triple_ranks)
        else np.argsort(triple_ranks)
    )
    sorted_sample = sample[order][int(n % 3 == 1) :]
    rank = np.zeros(n + 3, np.int64)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    # Any two suffixes both reach sampled positions within two symbols, so non-sample suffixes can be merged by rank.
    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * (n + 1) + rank[starts + 1]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return (text[starts] * base + text[starts + 1]) * (n + 1) + rank[starts + 2]

    sorted_nonsample = 3 * np.argsort(one_symbol_key(np.arange(0, n, 3)))
    is_mod1 = sorted_sample % 3 == 1
    merge_positions = (
        np.arange(len(sorted_nonsample))
        + np.searchsorted(
            one_symbol_key(sorted_sample[is_mod1]), one_symbol_key(sorted_nonsample)
        )
        + np.searchsorted(
            two_symbol_key(sorted_sample[~is_mod1]), two_symbol_key(sorted_nonsample)
        )
    )
    suffix_array = np.full(n, -1)
    suffix_array[merge_positions] = sorted_nonsample
    suffix_array[suffix_array < 0] = sorted_sample
    return suffix_array


def find_first_occurrences(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the first marked position of each distinct ``length``-byte substring. At least one must be marked.

    Equal substrings are adjacent in the suffix array, so comparing adjacent prefixes finds all duplicates.
    """
    starts = build_suffix_array(data)
    starts = starts[is_start[starts]]
    prefixes = sliding_window_view(data, length)
    is_group_start = np.ones(len(starts), bool)
    for offset in range(1, len(starts), _COMPARISONS_PER_BATCH):
        batch = prefixes[starts[offset - 1 : offset + _COMPARISONS_PER_BATCH]]
        is_group_start[offset : offset + _COMPARISONS_PER_BATCH] = (
            batch[1:] != batch[:-1]
        ).any(axis=1)
    return np.minimum.reduceat(starts, np.flatnonzero(is_group_start))
