"""Exact token counts for a byte-level BPE tokenizer, without tokenizing the full corpus.

Merges never cross pre-token boundaries, so a text's token count is the sum over its pre-tokens. Each distinct
pre-token is tokenized once, and its token count is weighted by its frequency in each document, using a map-side
join for frequent pre-tokens and a shuffle join for the rest.
"""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sellerbooks.llm.arrays import lengths_to_offsets
from sellerbooks.llm.frames import join_lookup, settle
from sellerbooks.llm.pre_tokens import PreTokenSplitter
from sellerbooks.llm.text import text_hash
from sellerbooks.llm.vocabulary import (
    RARE_WORD_INDEX,
    Splitter,
    count_words,
    is_frequent,
    lookup_word_indices,
    iter_word_batches,
)


def _word_frequencies(
    words: pa.ListArray,
) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Return the row index, word and frequency of each distinct (row, word) pair, ordered by row."""
    encoded = words.values.dictionary_encode()
    pairs = (np.arange(len(words)) << 32).repeat(
        np.diff(words.offsets)
    ) | encoded.indices.to_numpy()
    pairs, frequencies = np.unique(pairs, return_counts=True)
    return (
        pairs >> 32,
        pa.DictionaryArray.from_arrays(pairs & 0xFFFF_FFFF, encoded.dictionary),
        frequencies,
    )


def _count_frequent_tokens(
    text: Column | str, splitter: Splitter, broadcast_vocab: Broadcast
) -> Column:
    """Return ``n_tokens`` for a text's frequent words, along with its ``rare`` words and their frequencies."""

    @F.arrow_udf(
        "struct<n_tokens: long, rare: array<struct<word: string, amount: long>>>"
    )
    def count_frequent(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        frequent_words = broadcast_vocab.value["word"].combine_chunks()
        n_pieces = np.insert(
            broadcast_vocab.value["n_pieces"].to_numpy(), RARE_WORD_INDEX, 0
        )
        for word_batch in (
            word_batch
            for texts in batches
            for word_batch in iter_word_batches(texts, splitter)
        ):
            rows, words, frequencies = _word_frequencies(word_batch)
            indices = lookup_word_indices(words, frequent_words)
            all_rows = np.arange(len(word_batch) + 1)
            n_tokens = np.diff(
                lengths_to_offsets(frequencies * n_pieces[indices])[
                    np.searchsorted(rows, all_rows)
                ]
            )
            rare_positions = np.flatnonzero(indices == RARE_WORD_INDEX)
            entries = [
                words.take(rare_positions).dictionary_decode(),
                frequencies[rare_positions],
            ]
            entries = pa.StructArray.from_arrays(entries, ["word", "amount"])
            rare_by_row = pa.ListArray.from_arrays(
                np.searchsorted(rows[rare_positions], all_rows), entries
            )
            yield pa.StructArray.from_arrays(
                [n_tokens, rare_by_row], ["n_tokens", "rare"]
            )

    return count_frequent(text)


def _count_word_tokens(word: Column | str, tokenizer_json: str) -> Column:
    @F.arrow_udf("long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = None
        for words in batches:
            tokenizer = tokenizer or Tokenizer.from_str(tokenizer_json)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            word_ids = tokenizer.encode(
                words.to_pylist(), is_pretokenized=True, add_special_tokens=False
            ).word_ids
            yield pa.array(np.bincount(word_ids, minlength=len(words)))

    return count_pieces(word)


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str | Path,
    max_broadcast_words: int = 500_000,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens``: the token count of each text, without truncating, padding or adding special tokens.

    A special token that appears in a text counts as one token. Null and empty texts have zero tokens, duplicate
    rows each get a count, and empty input yields empty output.

    Args:
        docs: Input corpus.
        tokenizer_path: Path to a byte-level tokenizer's JSON file on the driver.
        max_broadcast_words: Maximum number of frequent pre-tokens to broadcast. The rest are shuffled, so
            this affects only the execution plan.
        text_col: Name of the text column.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = docs.select(F.col(text_col).alias("text"))
    splitter = PreTokenSplitter(json.loads(tokenizer_json))
    vocabulary = settle(
        count_words(texts, splitter).withColumn(
            "n_pieces", _count_word_tokens("word", tokenizer_json)
        )
    )
    frequent = is_frequent(vocabulary, max_broadcast_words)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        vocabulary.filter(frequent).drop("occurrences").toArrow()
    )

    # Explode each text into one row per rare word, plus a null-word row holding the token count of its frequent words.
    partial_counts = texts.select(
        text_hash("text").alias("key"),
        _count_frequent_tokens("text", splitter, broadcast_vocab).alias("own"),
    )
    entries = partial_counts.selectExpr(
        "key",
        "inline(array_append(own.rare, (string(NULL) AS word, own.n_tokens AS amount)))",
    )
    # Salt the null-word rows so that they do not all land in one partition.
    salt = F.when(F.col("word").isNull(), F.hash("key")).otherwise(0)
    rare_vocab = vocabulary.filter(~frequent).select(
        F.struct("word", F.lit(0).alias("salt")).alias("salted"), "n_pieces"
    )
    counts = (
        entries.select(
            "key", "amount", F.struct("word", salt.alias("salt")).alias("salted")
        )
        .join(rare_vocab.hint("merge"), "salted", "left")
        .groupBy("key")
        .agg(
            F.expr("sum(amount * coalesce(n_pieces, 1)) AS total"),
            F.expr("count_if(salted.word IS NULL) AS copies"),
        )
        .selectExpr("key", "total DIV copies AS n_tokens")
    )
    return join_lookup(
        docs,
        settle(counts),
        {"key": text_hash(text_col)},
        lambda matched: {"n_tokens": F.coalesce(matched["n_tokens"], F.lit(0))},
        grows=True,
    )
