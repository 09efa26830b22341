"""Test suffix array construction and substring deduplication against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sellerbooks.llm.difference_cover import build_suffix_array
from sellerbooks.llm.suffix_dedup import (
    remove_spans_as_bytes,
    remove_spans_as_text,
    with_repeated_spans,
)
from tests.llm.by_hand import removed_byte_masks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    make_df,
    make_text,
    with_conflicting_columns,
)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 0, 1, 255]), max_size=200))
def test_suffix_array_is_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.uint8)).tolist() == expected


def assert_equals_brute_force(spark, texts, min_length, **options):
    docs_df = with_conflicting_columns(
        make_df(spark, list(enumerate(texts))[::-1])
    ).repartition(3)
    spans = F.col("repeated_spans")
    result_df = with_repeated_spans(docs_df, min_length, **options)
    rows = collect_and_check_passthrough(
        result_df.withColumns(
            {
                "rest": remove_spans_as_bytes("text", spans),
                "kept": remove_spans_as_text("text", spans),
            }
        )
    )
    masks = removed_byte_masks(texts, min_length)
    assert len(rows) == len(texts) and any(
        mask.any() and not mask.all() for mask in masks
    )
    for row in rows:
        mask, content = masks[row["doc_id"]], (row["text"] or "").encode()
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        assert [
            boundary for span in row["repeated_spans"] for boundary in span.values()
        ] == boundaries
        parts = [
            content[start:end]
            for start, end in zip(
                [0, *boundaries[1::2]], [*boundaries[::2], len(content)]
            )
        ]
        assert row["rest"] == b"".join(parts)
        assert row["kept"] == "".join(part.decode(errors="ignore") for part in parts)


def test_shared_passages_duplicates_and_edge_cases(spark):
    rng = random.Random(0)
    passage = make_text(1, 120)
    long_text = make_text(2, 40_000)
    excerpt_texts = [
        make_text(seed, 30) + passage[rng.randrange(400) :][: rng.randrange(300)]
        for seed in range(10, 60)
    ]
    boundary_texts = [
        f"{marker}{'0123456789' * 9}{'abcdefghij'[:count]}{marker}"
        for marker, count in zip("<|>", (10, 9, 10))
    ]
    split_multibyte_texts = ["é" + passage + "語", "ũ" + passage + "誤"]
    texts = [
        *EDGE_CASE_TEXTS,
        *excerpt_texts,
        *boundary_texts,
        passage,
        *split_multibyte_texts,
        passage,
    ]
    assert_equals_brute_force(
        spark, [*texts, long_text, long_text[70_000:] + long_text[:999]], 100
    )


def test_splitting_skewed_anchor_buckets_preserves_result(spark, as_on_a_cluster):
    rng, passage = random.Random(1), make_text(1, 15)
    noise = ("".join(rng.choices("ab", k=20)) for _ in range(1000))
    assert_equals_brute_force(
        spark,
        [next(noise) + passage + next(noise) for _ in range(200)],
        100,
        bucket_bytes=500,
    )


def test_short_repeats_in_binary_alphabet(spark):
    rng = random.Random(2)
    assert_equals_brute_force(
        spark, ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(100)], 14
    )


def test_null_and_duplicate_ids(spark):
    text_a = "".join(map(str, range(60)))
    text_b = "".join(map(str, range(100, 140)))
    docs = [
        (None, text_a),
        (7, text_a),
        (7, text_a),
        (8, "a" + text_b),
        (8, "b" + text_b),
        (None, "c" + text_b),
    ]
    rows = with_repeated_spans(make_df(spark, docs)).collect()
    spans = {
        doc_id: sorted(row.repeated_spans for row in rows if row.doc_id == doc_id)
        for doc_id in (None, 7, 8)
    }
    assert spans == {None: [[(0, 110)], [(1, 121)]], 7: [[], []], 8: [[], [(1, 121)]]}


def test_empty_input_returns_no_rows(spark):
    assert with_repeated_spans(make_df(spark, [])).collect() == []


def test_rejects_length_too_short_for_anchors(spark):
    with pytest.raises(ValueError, match="8 <= length"):
        with_repeated_spans(make_df(spark, []), length=7)
