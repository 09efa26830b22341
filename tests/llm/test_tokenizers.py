"""Test token counts and SentencePiece IDs against the reference libraries."""

import json
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sellerbooks.llm.piece_codec import decode_piece_ids, with_piece_ids
from sellerbooks.llm.piece_model import load_piece_model
from sellerbooks.llm.pre_tokens import PreTokenSplitter
from sellerbooks.llm.token_counts import with_token_counts
from sellerbooks.llm.vocabulary import is_frequent
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    make_df,
    make_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [*"  \n\t\u00a0'stl1.<é", "<|endoftext|>"]
REPEATED_CHARS_TEXT = " ".join(
    unit * count + "|"
    for unit in (" ", "a", "-", "=", "ab", ".", "s")
    for count in range(1, 40)
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    REPEATED_CHARS_TEXT,
    make_text(1, 3000),
    make_text(2, 50),
    "unbelievably internationalization thethethe a▁b",
]
ROWS = [
    *enumerate(TEXTS),
    (None, "a null id"),
    (900, "a repeated row"),
    (900, "a repeated row"),
    (900, "one id"),
]


@pytest.fixture(scope="module")
def byte_bpe(tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.json"
    return (
        path,
        Tokenizer.from_file(str(path)),
        PreTokenSplitter(json.loads(path.read_text())),
    )


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return load_piece_model(tokenizer_dir / "piece_bpe_32k.model")


def test_splits_ordinary_text_into_single_pre_tokens(byte_bpe):
    pre_tokens = byte_bpe[2](pa.array(["Déjà vu,  42nd...\n\nEnd ", None]))
    assert pre_tokens.to_pylist() == [
        ["Déjà", " vu", ",", " ", " 42", "nd", "...", "\n", "\n", "End", " "],
        [],
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"))
    )
)
def test_pre_tokenization_preserves_token_ids(byte_bpe, fragment_lists):
    _, tokenizer, splitter = byte_bpe
    texts = ["".join(fragments) for fragments in fragment_lists]
    for text, parts in zip(texts, splitter(pa.array(texts, pa.string())).to_pylist()):
        assert [
            token_id for part in parts for token_id in tokenizer.encode(part).ids
        ] == tokenizer.encode(text).ids


@pytest.mark.parametrize("max_broadcast_words", [0, 40])
def test_token_counts_match_library(
    spark, as_on_a_cluster, byte_bpe, max_broadcast_words
):
    path, tokenizer, _ = byte_bpe
    docs_df = with_conflicting_columns(make_df(spark, ROWS)).withColumn(
        "n_tokens", F.lit("replaced")
    )
    rows = collect_and_check_passthrough(
        with_token_counts(docs_df, path, max_broadcast_words)
    )
    assert len(rows) == len(ROWS)
    assert [row["n_tokens"] for row in rows] == [
        len(tokenizer.encode(row["text"] or "")) for row in rows
    ]


def test_rejects_tokenizer_with_normalizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(make_df(spark, []), tokenizer_dir / "word_bpe_49k.json")


def test_is_frequent_limits_word_count_and_length(spark):
    counts = [("x" * 99, 900), ("a", 500), ("b", 70), ("c", 3), ("d", 3)]
    vocabulary_df = make_df(
        spark, counts, pa.schema({"word": pa.string(), "occurrences": pa.int64()})
    )
    assert sorted(
        row.word
        for row in vocabulary_df.filter(is_frequent(vocabulary_df, 3)).collect()
    ) == ["a", "b"]


def assert_ids_match_library(spark, model, docs, max_broadcast_words):
    processor = SentencePieceProcessor(model_proto=model.serialized)
    encoded_df = with_piece_ids(
        with_conflicting_columns(make_df(spark, docs)), model, max_broadcast_words
    )
    rows = collect_and_check_passthrough(
        encoded_df.withColumn("decoded", decode_piece_ids("ids", model))
    )
    assert len(rows) == len(docs)
    for row in rows:
        assert row["ids"] == processor.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").replace("▁", " ")


def test_bpe_ids_match_library_and_round_trip(spark, as_on_a_cluster, model):
    assert model.is_bpe
    assert_ids_match_library(spark, model, ROWS, max_broadcast_words=60)


def test_unigram_ids_match_library(spark, model, tmp_path):
    # Synthetic model: reuse the BPE pieces and append a field that sets the model type to unigram. SentencePiece sums
    # scores over the whole text in float32, so keep scores and texts small enough for the sum to be exact.
    patched_proto = model.serialized.replace(
        struct.pack("<f", -1e9), struct.pack("<f", -50)
    )
    (tmp_path / "unigram.model").write_bytes(patched_proto + b"\x12\x02\x18\x01")
    unigram = load_piece_model(tmp_path / "unigram.model")
    assert not unigram.is_bpe
    truncated_docs = [(doc_id, text and text[:500]) for doc_id, text in ROWS]
    assert_ids_match_library(spark, unigram, truncated_docs, max_broadcast_words=0)


def test_decodes_edge_case_ids_without_error(spark, model):
    the_id = 272
    lead_byte_id = model.first_byte_id + 0xE2
    id_lists = [
        None,
        [],
        [1, the_id, the_id, 2],
        [the_id, lead_byte_id],
        [the_id, None],
        [the_id, -1],
        [the_id, 10**6],
    ]
    ids_df = make_df(
        spark, [(ids,) for ids in id_lists], pa.schema({"ids": pa.list_(pa.int32())})
    )
    decoded = [
        row[0] for row in ids_df.select(decode_piece_ids("ids", model)).collect()
    ]
    assert decoded == ["", "", "the the", "the\ufffd", "the ⁇ ", "the ⁇ ", "the ⁇ "]


def test_empty_input_returns_no_rows(spark, byte_bpe, model):
    assert with_token_counts(make_df(spark, []), byte_bpe[0]).collect() == []
    assert with_piece_ids(make_df(spark, []), model).collect() == []
