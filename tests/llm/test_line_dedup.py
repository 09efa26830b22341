"""Tests for line-level deduplication and the Bloom filters it uses."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sellerbooks.llm import bloom
from sellerbooks.llm.line_dedup import (
    LineDedupRule,
    count_lines,
    remove_lines,
    find_duplicate_candidates,
    with_repeated_lines,
)
from tests.compare import assert_rows_equal
from tests.llm.by_hand import ascii_lower, sha256
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    make_df,
    with_conflicting_columns,
)

SHARED_LINES = [
    "Read more",
    " read MORE\r",
    "\tREAD more\x0b\x0c",
    "read  more",
    "Été",
    "été",
    " été",
    "語",
    "ab",
    "",
]


def corpus() -> list[tuple]:
    rng = random.Random(5)
    pool = SHARED_LINES + [f"line {i}" for i in range(150)]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(90)]
    long_text = "\n".join(f"row {i % 20_000}" for i in range(60_000))
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, long_text, "echo\necho\nECHO\n"], -5)
    )
    id_edge_cases = [
        (None, "no id\nRead more"),
        (None, "No id"),
        (7, "same id\nline 3"),
        (8, "same id"),
    ]
    return [*rows, rows[0], rows[0], *id_edge_cases]


def reference_dropped_lines(rows: list[tuple], rule: LineDedupRule) -> list[list[int]]:
    keys = [
        [ascii_lower(line).strip(" \t\n\v\f\r") for line in (text or "").split("\n")]
        for _, text in rows
    ]
    counts = Counter(
        key
        for doc_keys in keys
        for key in (set(doc_keys) if rule.once_per_document else doc_keys)
    )
    ranks = [(doc_id is None, doc_id, sha256(text or "")) for doc_id, text in rows]
    first_occurrences = {}
    for rank, doc_keys in sorted(zip(ranks, keys)):
        for line_no, key in enumerate(doc_keys):
            first_occurrences.setdefault(key, (rank, line_no))

    def should_drop(key: str, position: tuple) -> bool:
        is_repeated = len(key) >= rule.min_chars and counts[key] >= rule.min_count
        return is_repeated and not (
            rule.keep_first and first_occurrences[key] == position
        )

    return [
        [
            line_no
            for line_no, key in enumerate(doc_keys)
            if should_drop(key, (rank, line_no))
        ]
        for rank, doc_keys in zip(ranks, keys)
    ]


@pytest.mark.parametrize(
    ("rule", "broadcast_bytes", "filter_words"),
    [
        (LineDedupRule(), "-1", bloom.MAX_WORDS),
        (
            LineDedupRule(min_count=4, once_per_document=True, keep_first=False),
            "10m",
            bloom.MAX_WORDS,
        ),
        (LineDedupRule(once_per_document=True, min_chars=4), "-1", 1),
        (LineDedupRule(min_count=3, keep_first=False, min_chars=0), "-1", 20),
    ],
)
def test_dropped_lines_match_reference(
    side_by_side, rule, broadcast_bytes, filter_words
):
    def check(spark, rule, broadcast_bytes, filter_words):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
        rows = corpus()
        docs = with_conflicting_columns(make_df(spark, rows)).withColumns(
            {"document": F.lit(1), "dropped_lines": F.lit("")}
        )
        flagged_docs = with_repeated_lines(
            docs.repartition(3), rule, max_filter_words=filter_words
        )
        actual = collect_and_check_passthrough(
            flagged_docs.withColumns(
                {"kept": remove_lines("text"), "n_lines": count_lines("text")}
            )
        )
        expected = []
        for (doc_id, text), dropped in zip(rows, reference_dropped_lines(rows, rule)):
            lines, dropped_set = (text or "").split("\n"), set(dropped)
            deduped_text = "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in dropped_set
            )
            expected.append(
                (doc_id, 1, dropped, None if text is None else deduped_text, len(lines))
            )
        columns = ("doc_id", "document", "dropped_lines", "kept", "n_lines")
        assert_rows_equal(
            [tuple(row[name] for name in columns) for row in actual], expected
        )

    side_by_side(check)


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    text_expr = "concat('own ', id, '\\nand ', id, '\\npair ', if(id < 200, id % 100, id), '\\nfooter')"
    texts = spark.range(20_000, numPartitions=5).selectExpr(
        "id AS document", f"binary({text_expr}) AS text"
    )
    candidates = Counter(
        find_duplicate_candidates(texts, LineDedupRule()).toArrow()["key"].to_pylist()
    )
    assert candidates.pop(b"footer") == 20_000
    assert all(candidates.pop(b"pair %d" % i) == 2 for i in range(100))
    assert candidates.total() < 0.02 * 60_000


def test_documents_without_duplicate_lines_bypass_join(spark):
    hashes = np.random.default_rng(3).integers(-(2**63), 2**63, 20_000)
    df = spark.createDataFrame(pa.table({"hash": hashes}))
    bloom_filter = bloom.build_bloom_filter(
        spark.createDataFrame(pa.table({"hash": hashes[:2000]}))
    )
    matched, unmatched = (
        part.toArrow()["hash"].to_pylist()
        for part in bloom_filter.divide(df, F.col("hash"))
    )
    assert sorted(matched + unmatched) == sorted(hashes)
    assert (
        set(hashes[:2000]) <= set(matched) == set(hashes[bloom_filter.may_hold(hashes)])
    )
    assert len(matched) < 2100


def test_bloom_filter_respects_size_limit_without_false_negatives(spark):
    hashes = np.random.default_rng(4).integers(-(2**63), 2**63, 600_000)
    df = spark.createDataFrame(pa.table({"hashes": [hashes, hashes[::200]]})).coalesce(
        1
    )
    duplicate_filter = bloom.build_duplicate_filter(df, max_words=1500)
    assert len(duplicate_filter.words) == 1024
    assert duplicate_filter.may_hold(hashes[::200]).all()


def test_empty_input_returns_no_rows(spark, no_broadcast):
    assert with_repeated_lines(make_df(spark, [])).collect() == []


def test_rejects_min_count_below_two():
    with pytest.raises(ValueError, match="at least twice"):
        LineDedupRule(min_count=1)
