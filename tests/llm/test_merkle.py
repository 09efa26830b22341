"""Tests for the Merkle manifest, compared with a plain Python reference implementation."""

import pytest
from pyspark.sql import functions as F

from sellerbooks.llm.merkle import (
    build_manifest,
    folded_root,
    build_inclusion_proofs,
    find_unlisted_rows,
    verify_rows,
)
from tests.compare import assert_rows_equal
from tests.llm.by_hand import merkle_root_from_proof, merkle_leaf, merkle_proofs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_text,
    with_conflicting_columns,
)

FIELDS = ("doc_id", "text", "source")
EDGE_CASE_ROWS = [
    (None, "no id"),
    (None, None),
    (None, ""),
    (3, "same id"),
    *[(4, "twice")] * 2,
    (5, make_text(1, 50_000)),
]


def make_dataset(group_sizes: dict) -> list[tuple]:
    return [
        (i * 37 % 701 - 300, EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)], group)
        for group, size in group_sizes.items()
        for i in range(size)
    ]


def reference_proofs(rows: list[tuple], fan_out: int) -> list[tuple]:
    return merkle_proofs([(row[2], row[0], merkle_leaf(*row)) for row in rows], fan_out)


# U+FF5E sorts before the emoji in UTF-8, but after it in UTF-16.
GROUP_SIZES = {
    None: 9,
    "": 1,
    "B": 8,
    "a": 64,
    "b": 65,
    "é": 513,
    "～": 2,
    "😀": 7,
    "z": 1,
    "zz": 72,
}


@pytest.mark.parametrize(
    ("rows", "fan_out"),
    [
        (
            make_dataset(GROUP_SIZES)
            + [
                (*row, "a" if index else None)
                for index, row in enumerate(EDGE_CASE_ROWS)
            ],
            8,
        ),
        (make_dataset({None: 35}), 2),
        (make_dataset({"a": 1, "b": 1, None: 1, "c": 1}), 3),
        (make_dataset({"only": 1}), 8),
    ],
    ids=["many groups", "one group", "lone leaves", "one row"],
)
def test_every_leaf_has_valid_inclusion_proof(side_by_side, rows, fan_out):
    def check(spark, rows, fan_out):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        docs = with_conflicting_columns(make_df(spark, rows)).withColumns(
            {"digest": F.lit(1), "position": F.lit(2)}
        )
        proofs = build_inclusion_proofs(
            build_manifest(docs, FIELDS, "source", fan_out=fan_out)
        )
        proof_rows = proofs.withColumn("folded", folded_root("leaf", "proof")).collect()
        proof_rows.sort(
            key=lambda row: (row.group is not None, row.group, row.position)
        )
        actual = [
            (
                row.group,
                row.id,
                row.leaf,
                row.subroot,
                row.root,
                list(map(tuple, row.proof)),
            )
            for row in proof_rows
        ]
        assert actual == reference_proofs(rows, fan_out)
        assert all(row.folded == row.root for row in proof_rows)

    side_by_side(check)


def test_stored_manifest_detects_updated_deleted_and_inserted_rows(spark, tmp_path):
    rows = [(i, f"text {i}", "ab"[i % 2]) for i in range(12)] + [
        (1, "twin", "b"),
        (None, "x", "a"),
    ]
    manifest = build_manifest(make_df(spark, rows), FIELDS, "source", fan_out=3)
    manifest.write.parquet(f"{tmp_path}/manifest", partitionBy="level")
    stored_manifest = spark.read.parquet(f"{tmp_path}/manifest")
    changes = {rows[2]: (2, "Text 2", "a"), rows[3]: (3, "text 3", None), rows[4]: None}
    inserted_rows = [(99, "new", "a"), rows[5]]
    modified_docs = make_df(
        spark,
        [current for row in rows if (current := changes.get(row, row))] + inserted_rows,
    )

    changed_leaves = {
        merkle_leaf(*row): current and merkle_leaf(*current)
        for row, current in changes.items()
    }
    expected = [
        (
            doc_id,
            found_leaf,
            found_leaf and merkle_root_from_proof(found_leaf, proof),
            leaf not in changed_leaves,
        )
        for _, doc_id, leaf, _, _, proof in reference_proofs(rows, 3)
        for found_leaf in [changed_leaves.get(leaf, leaf)]
    ]
    assert_rows_equal(
        verify_rows(modified_docs, stored_manifest, FIELDS).select(
            "id", "found_leaf", "folded_root", "verified"
        ),
        expected,
    )
    unlisted = [*filter(None, changes.values()), *inserted_rows]
    assert_rows_equal(
        find_unlisted_rows(modified_docs, stored_manifest, FIELDS),
        [(row[0], merkle_leaf(*row)) for row in unlisted],
    )


def test_empty_input_returns_no_nodes_or_proofs(spark):
    manifest = build_manifest(make_df(spark, []), FIELDS, "source")
    assert (
        manifest.collect()
        == verify_rows(make_df(spark, [(1, "new")]), manifest, FIELDS).collect()
        == []
    )
