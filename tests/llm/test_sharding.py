"""Tests for shard balance, slot assignment and the edge cut after label propagation."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sellerbooks.llm.sharding import build_group_edges, with_shards
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_df,
    with_conflicting_columns,
)
from tests.llm.shards_by_hand import reference_shard_assignments

SIZED_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "size": pa.int64(), "family": pa.string()}
)
LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def assert_shards_balanced(rows: list[dict], n_shards: int) -> None:
    sizes = [max(row["size"] or 0, 1) for row in rows]
    for shard in range(n_shards):
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        load = sum(size for size, row in zip(sizes, rows) if row["shard"] == shard)
        assert slots == list(range(len(slots)))
        assert abs(load - sum(sizes) / n_shards) <= 1.5 * max(sizes)


def test_groups_are_colocated_unless_larger_than_a_shard(spark, as_on_a_cluster):
    rng = random.Random(0)
    families = (
        ["hot"] * 500
        + [f"g{i}" for i in range(60) for _ in range(2 + i % 5)]
        + [None] * 760
    )
    docs = [
        (doc_id, rng.randint(1, 100), family) for doc_id, family in enumerate(families)
    ]
    docs += [(None, 50, "g1")] * 30 + [docs[600], docs[-1], (9000, None), (9001, 0)]
    docs = with_conflicting_columns(
        make_df(spark, docs, SIZED_DOCUMENT_SCHEMA)
    ).withColumn("shard", F.lit("replaced"))
    rows = collect_and_check_passthrough(
        with_shards(docs, build_group_edges(docs, "family"), 6)
    )
    assert len(rows) == 1534
    assert_shards_balanced(rows, 6)
    shards_by_family = defaultdict(set)
    for row in rows:
        if row["doc_id"] is not None and row["family"] not in (None, "hot"):
            shards_by_family[row["family"]].add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_by_family.values())


def test_label_propagation_halves_edge_cut_when_all_documents_are_linked(spark):
    rng = random.Random(1)
    edges = [
        (node, node // 15 * 15 + rng.randrange(15))
        for node in range(600)
        for _ in range(4)
    ]
    edges += [(rng.randrange(600), rng.randrange(600)) for _ in range(100)]
    docs_df = make_df(
        spark,
        [(node, rng.randint(5, 15)) for node in range(600)],
        SIZED_DOCUMENT_SCHEMA,
    )
    edges_df = make_df(spark, [*edges, (1, None), (1, 777)], LINK_SCHEMA)

    def count_cut_edges(max_passes: int) -> int:
        rows = with_shards(docs_df, edges_df, 4, max_passes).toArrow().to_pylist()
        assert_shards_balanced(rows, 4)
        shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
        return sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges)

    assert count_cut_edges(max_passes=5) < count_cut_edges(max_passes=0) / 2


def test_assignments_match_reference_and_balance_skewed_sizes(spark, as_on_a_cluster):
    rng = random.Random(2)
    sizes = {node: rng.choice([2, 5, 9, 14, 20, 30, 60, 400]) for node in range(300)}
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(100)
        for _ in range(3)
    ]
    edges += [(100, node) for node in range(90, 180)]
    sharded_df = with_shards(
        make_df(spark, list(sizes.items()), SIZED_DOCUMENT_SCHEMA),
        make_df(spark, edges, LINK_SCHEMA),
        7,
        max_passes=3,
    )
    rows = sharded_df.select("doc_id", "shard", "slot").collect()
    assert_rows_equal(rows, reference_shard_assignments(sizes, edges, 7, max_passes=3))
    loads = [
        sum(sizes[row.doc_id] for row in rows if row.shard == shard)
        for shard in range(7)
    ]
    assert loads == pytest.approx([sum(loads) / 7] * 7, rel=0.02)


def test_handles_fewer_documents_than_shards_and_empty_input(spark):
    empty_edges_df = make_df(spark, [], LINK_SCHEMA)
    rows = with_shards(
        make_df(spark, [(1, 10**12), (2, 10**12)], SIZED_DOCUMENT_SCHEMA),
        empty_edges_df,
        24,
    ).collect()
    assert len({row.shard for row in rows}) == 2 and all(
        0 <= row.shard < 24 and row.slot == 0 for row in rows
    )
    assert (
        with_shards(
            make_df(spark, [], SIZED_DOCUMENT_SCHEMA), empty_edges_df, 24
        ).collect()
        == []
    )
