"""SentencePiece encoding and decoding of a corpus.

Each distinct word is segmented once, using the join-based lattice. Piece ids are then mapped back to the documents,
by broadcast for frequent words and by a join for rare words. During that join, each document is represented only by a
compressed list of word indices.
"""

import json
from base64 import b64encode
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sellerbooks.llm.arrays import lengths_to_offsets, portions
from sellerbooks.llm.frames import join_lookup, temp_column_name, settle
from sellerbooks.llm.piece_lattice import with_best_path, with_lattice
from sellerbooks.llm.piece_model import PieceModel
from sellerbooks.llm.text import or_empty, text_hash
from sellerbooks.llm.vocabulary import (
    RARE_WORD_INDEX,
    count_words,
    is_frequent,
    lookup_word_indices,
    iter_word_batches,
)

# The Viterbi fold is quadratic in word length, so longer words fall back to the library, which gives the same ids.
MAX_LATTICE_WORD = 200

_ENCODED_BYTES_PER_BATCH = 2 << 20


def _segment_vocabulary(vocabulary: DataFrame, model: PieceModel) -> DataFrame:
    @F.arrow_udf("array<int>")
    def segment_long_words(words: pa.Array) -> pa.Array:
        processor = SentencePieceProcessor(model_proto=model.serialized)
        # Prepend a Unicode noncharacter, which is in no piece, to absorb the library's dummy prefix space.
        prefix = "\U0010ffff"
        n_prefix_ids = len(processor.encode(prefix))
        return pa.array(
            [
                processor.encode(prefix + word)[n_prefix_ids:]
                for word in words.to_pylist()
            ],
            pa.list_(pa.int32()),
        )

    is_short = F.length("word") <= MAX_LATTICE_WORD
    short_word_ids = with_best_path(
        with_lattice(vocabulary.filter(is_short), model), model
    )
    return short_word_ids.unionByName(
        vocabulary.filter(~is_short).withColumn("ids", segment_long_words("word"))
    )


def _extract_rare_words(
    text: Column | str, model: PieceModel, frequent_words: Broadcast
) -> Column:
    @F.arrow_udf("array<string>")
    def find_rare_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for words in iter_word_batches(texts, model.words):
                positions = np.flatnonzero(
                    lookup_word_indices(words.values, frequent_words.value)
                    == RARE_WORD_INDEX
                )
                yield pa.ListArray.from_arrays(
                    np.searchsorted(positions, words.offsets),
                    words.values.take(positions),
                )

    return find_rare_words(text)


def _encode_word_indices(
    text: Column | str, model: PieceModel, frequent_words: Broadcast
) -> Column:
    """Encode a text as word indices, split into byte planes and compressed with Zstandard."""

    @F.arrow_udf("binary")
    def encode_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for texts in batches:
            for words in iter_word_batches(texts, model.words):
                planes = (
                    lookup_word_indices(words.values, frequent_words.value)
                    .view(np.uint8)
                    .reshape(-1, 4)
                    .T
                )
                doc_spans = pairwise(words.offsets.to_pylist())
                yield pa.array(
                    [
                        compress(planes[:, start:end].tobytes())
                        for start, end in doc_spans
                    ],
                    pa.binary(),
                )

    return encode_indices(text)


def _resolve_piece_ids(
    encoded_indices: Column | str, rare_ids: Column, frequent_ids: Broadcast
) -> Column:
    @F.arrow_udf("array<int>")
    def resolve_ids(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        decompress = zstandard.ZstdDecompressor().decompress
        lookup = frequent_ids.value
        for encoded_batch, rare_batch in batches:
            blobs = encoded_batch.to_pylist()
            for rows in portions(
                pa.array(map(zstandard.frame_content_size, blobs)),
                _ENCODED_BYTES_PER_BATCH,
            ):
                planes = [
                    np.frombuffer(decompress(blob), np.uint8).reshape(4, -1)
                    for blob in blobs[rows]
                ]
                indices = np.hstack(planes).T.ravel().view(np.uint32)
                is_rare = indices == RARE_WORD_INDEX
                ids = pa.concat_arrays(
                    [
                        lookup.take(indices[~is_rare] - 1),
                        rare_batch[rows].flatten().cast(lookup.type),
                    ]
                )
                positions = (
                    np.where(
                        is_rare,
                        np.cumsum(is_rare) + np.count_nonzero(~is_rare),
                        np.cumsum(~is_rare),
                    )
                    - 1
                )
                ids_by_word = ids.take(positions)
                doc_offsets = lengths_to_offsets([plane.shape[1] for plane in planes])
                yield pa.ListArray.from_arrays(
                    ids_by_word.offsets.take(doc_offsets), ids_by_word.values
                )

    return resolve_ids(encoded_indices, rare_ids)


def with_piece_ids(
    docs: DataFrame,
    model: PieceModel,
    max_broadcast_words: int = 1_000_000,
    text_col: str = "text",
) -> DataFrame:
    """Add ``ids``: the piece ids of each full text, matching the SentencePiece library, without BOS or EOS tokens.

    Null or empty text has no ids, duplicate rows are each encoded, and empty input returns an empty result.

    Args:
        docs: The corpus.
        model: The model returned by ``load_piece_model``.
        max_broadcast_words: The maximum number of frequent words to broadcast with their ids. The rest are
            shuffled, so this affects only the query plan.
        text_col: The text column.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.col(text_col).alias("text"))
    vocabulary = settle(count_words(texts, model.words))
    frequent_filter = is_frequent(vocabulary, max_broadcast_words)
    # The most frequent words get the smallest indices, which compress best.
    top_words = (
        _segment_vocabulary(vocabulary.filter(frequent_filter), model)
        .toArrow()
        .sort_by([("occurrences", "descending")])
    )
    frequent_words, frequent_ids = (
        sc.broadcast(top_words[name].combine_chunks()) for name in ("word", "ids")
    )

    rare_ids = (
        texts.select(
            text_hash("text").alias("key"),
            _extract_rare_words("text", model, frequent_words).alias("words"),
        )
        .select("key", F.posexplode_outer("words").alias("place", "word"))
        .join(
            _segment_vocabulary(
                vocabulary.filter(~frequent_filter).select("word"), model
            ).hint("merge"),
            "word",
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "ids")))["ids"].alias(
                "rare_ids"
            )
        )
    )
    indices_col = temp_column_name()
    return join_lookup(
        docs.withColumn(
            indices_col, _encode_word_indices(text_col, model, frequent_words)
        ),
        settle(rare_ids),
        {"key": text_hash(text_col)},
        lambda match: {
            "ids": _resolve_piece_ids(indices_col, match["rare_ids"], frequent_ids)
        },
        grows=True,
    ).drop(indices_col)


def decode_piece_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. The round trip is lossless, except that U+2581 decodes to a space.

    A null array decodes to an empty string. Control ids produce no text, null or out-of-vocabulary ids decode to the
    unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    # A piece may be a partial character, so pass the table as bytes and repair the UTF-8 only after concatenating.
    surfaces_json = json.dumps(
        [b64encode(surface).decode() for surface in model.surfaces]
    )
    surfaces = F.from_json(F.lit(surfaces_json), "array<binary>").cast("array<string>")
    decoded = F.array_join(
        F.transform(ids, lambda piece_id: F.get(surfaces, piece_id)),
        "",
        model.unknown_surface,
    )
    return F.regexp_replace(F.make_valid_utf8(or_empty(decoded)), "^ ", "")
