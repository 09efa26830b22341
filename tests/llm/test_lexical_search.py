"""Tests for BM25 ranking, compared with brute-force scoring of every query-document pair."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sellerbooks.llm.lexical_search import (
    ITEM_BYTES_PER_BLOCK,
    Bm25,
    group_identical_bags,
    count_document_terms,
    search_top_documents,
)
from tests.compare import assert_rows_equal
from tests.llm.by_hand import ascii_lower
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = pa.schema({"item_id": pa.string(), "text": pa.string()})


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text or "")
    )


def reference_ranking(
    docs: list[tuple], items: list[tuple], k: int, formula: Bm25
) -> list[tuple]:
    bags = [
        (doc_id, bag) for doc_id, text in docs if (bag := Counter(extract_terms(text)))
    ]
    doc_freq = Counter(term for _, bag in bags for term in bag)
    n_terms = sum(bag.total() for _, bag in bags)
    k1 = formula.saturation_tenths
    b = formula.length_percent
    hits = []

    def score_term(term: str, bag: Counter) -> int:
        idf = math.floor(
            1000 * math.log((2 * len(bags) + 2) / (2 * doc_freq[term] + 1))
        )
        norm = 100 - b + b * bag.total() * len(bags) // n_terms
        return idf * (1_000_000_000 * bag[term] // (1000 * bag[term] + k1 * norm))

    for item_id, text in set(items):
        scores = [
            (
                sum(
                    score_term(term, bag) for term in extract_terms(text) if term in bag
                ),
                doc_id,
            )
            for doc_id, bag in bags
        ]
        scores.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1]))
        hits += [
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(scores[:k], 1)
            if score > 0
        ]
    return hits


def corpus() -> list[tuple]:
    texts = [make_text(seed, 5 + seed % 60) for seed in range(150)] + [
        make_text(1, 40_000),
        *EDGE_CASE_TEXTS,
    ]
    # Cover score ties within a group of identical bags of words, between groups, and between texts that differ
    # only in terms outside the query vocabulary.
    texts += (
        ["red fox"] * 30 + ["Red, HEN!"] * 30 + [f"red filler{i}" for i in range(30)]
    )
    ids = random.Random(1).sample(range(-500, 500), len(texts))
    return [
        *zip(ids, texts),
        (None, "red fox"),
        (None, "lonely"),
        *[(600, "lonely")] * 2,
        (600, "lonely hen"),
    ]


ITEMS = [
    *[(f"prose {seed}", make_text(seed, 12)) for seed in range(0, 150, 10)],
    *[(f"odd {index}", text) for index, text in enumerate(EDGE_CASE_TEXTS)],
    *[("red", "red")] * 2,
    ("repeats", "hen hen HEN fox"),
    ("shared id", "lonely"),
    ("shared id", "fox"),
    (None, "red lonely"),
    ("unknown", "zebra"),
]


@pytest.mark.parametrize(
    ("k", "formula", "block_bytes"),
    [
        (10, Bm25(), ITEM_BYTES_PER_BLOCK),
        (1, Bm25(12, 100), 4000),
        (45, Bm25(20, 0), ITEM_BYTES_PER_BLOCK),
    ],
)
def test_ranking_matches_brute_force(side_by_side, k, formula, block_bytes):
    def check(spark, k, formula, block_bytes):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
        docs = with_conflicting_columns(make_df(spark, corpus()))
        items = with_conflicting_columns(make_df(spark, ITEMS, ITEM_SCHEMA))
        docs = docs.withColumns({"score": F.lit(1), "item_id": F.lit(2)}).coalesce(3)
        actual = search_top_documents(
            docs,
            items.withColumn("doc_id", F.lit(3)),
            k,
            formula,
            block_bytes=block_bytes,
        )
        assert actual.dtypes == [
            ("item_id", "string"),
            ("rank", "int"),
            ("doc_id", "bigint"),
            ("score", "bigint"),
        ]
        assert_rows_equal(actual, reference_ranking(corpus(), ITEMS, k, formula))

    side_by_side(check)


def test_groups_identical_bags_despite_hash_collisions(spark, monkeypatch, capsys):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.size("terms") * 0)
    texts = [
        "red fox a",
        "FOX b red",
        "red fox",
        "red fox fox",
        "red hen a",
        "nothing known",
        *["fox, c, red"] * 50,
    ]
    bags = count_document_terms(
        make_df(spark, list(enumerate(texts))).drop("source"),
        pa.array(["red", "fox", "hen"]),
    )
    groups = group_identical_bags(bags.withColumnRenamed("n_terms", "norm"), k=4)
    assert sorted(row.members for row in groups.collect()) == [
        [0, 1, 6, 7],
        [2],
        [3],
        [4],
    ]
    groups.explain()
    assert "row_number(), 4, Partial" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("docs", "items"),
    [
        ([], ITEMS),
        ([(1, "red")], []),
        ([(1, None), (2, "?!")], ITEMS),
        ([(n, "red") for n in range(600)], ITEMS),
    ],
    ids=["no documents", "no items", "no terms", "a term of weight zero"],
)
def test_returns_no_rows_when_nothing_matches(side_by_side, docs, items):
    def check(spark, docs, items):
        assert (
            search_top_documents(
                make_df(spark, docs), make_df(spark, items, ITEM_SCHEMA)
            ).collect()
            == []
        )

    side_by_side(check)
