"""Merkle manifest of a dataset: a single root digest, plus a short inclusion proof for each row.

The rows of each group, sorted by id, are the leaves of a tree. Each *sibling set* of ``fan_out`` consecutive nodes is
hashed into a parent until only the group's *subroot* remains. The subroots, sorted by group, form a top-level tree
that ends in the *root*. All digests are lower-case hex SHA-256, and parents hash them as hex strings.

Each level takes one window operation. Lag and lead at fixed offsets fetch a node's neighbours, and ``slot`` and
``run_length`` mask out non-siblings. Bottom-up, the first child computes the parent's digest. Top-down, each parent
sorts before its children in the same window and its proof is forward-filled to them. A window partition holds a fixed
number of sibling sets, so a group of any size is distributed across all tasks.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from sellerbooks.llm.frames import join_lookup, settle
from sellerbooks.operators.running_totals import with_running_totals

_RUNS_PER_WINDOW = 8
_EMPTY_PROOF_SQL = (
    "CAST(array() AS array<struct<before: array<string>, after: array<string>>>)"
)


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the digest of a row. Each field is serialized as ``<byte length>:<text>``, or ``-`` if null."""
    values = [F.col(name).cast("string") for name in fields]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(col).cast("string"), F.lit(":"), col), F.lit("-")
        )
        for col in values
    ]
    return F.sha2(F.concat(*encoded), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its inclusion proof. Returns null for a null leaf."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(
            F.concat(
                F.array_join(step["before"], ""), node, F.array_join(step["after"], "")
            ),
            256,
        )

    return F.aggregate(proof, leaf, hash_parent)


def proof_siblings(proof: Column | str) -> Column:
    """Flatten a proof into its sibling digests, ordered from the leaf level up and from left to right."""
    return F.flatten(
        F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    )


def _sibling_window() -> WindowSpec:
    """Return a window over a few sibling sets of one tree. A parent's null digest sorts it before its first child."""
    return Window.partitionBy("tree", "stretch").orderBy("position", "digest")


def _with_siblings(nodes: DataFrame, in_group: bool, fan_out: int) -> DataFrame:
    """Add each node's index among its siblings (``slot``) and the sibling digests ``before`` and ``after`` it."""
    slot = F.col("slot")
    n_siblings = F.col("run_length")
    offsets = range(1, fan_out)
    before = [
        F.when(slot >= offset, F.lag("digest", offset).over(_sibling_window()))
        for offset in reversed(offsets)
    ]
    after = [
        F.when(
            slot + offset < n_siblings, F.lead("digest", offset).over(_sibling_window())
        )
        for offset in offsets
    ]
    return nodes.selectExpr(
        "*",
        f"{'group' if in_group else 'NULL'} AS tree",
        f"position DIV {fan_out * _RUNS_PER_WINDOW} AS stretch",
        f"position % {fan_out} AS slot",
        f"least({fan_out}, width - position + position % {fan_out}) AS run_length",
    ).withColumns(
        {
            "before": F.array_compact(F.array(*before)),
            "after": F.array_compact(F.array(*after)),
        }
    )


def _build_parent_level(nodes: DataFrame, in_group: bool, fan_out: int) -> DataFrame:
    """Hash nodes into their parents. A tree already reduced to one node carries its digest up unchanged."""
    return (
        _with_siblings(nodes, in_group, fan_out)
        .filter("slot = 0")
        .selectExpr(
            f"if({in_group}, group, NULL) AS group",
            f"position DIV {fan_out} AS position",
            f"(width + {fan_out - 1}) DIV {fan_out} AS width",
            "if(width = 1, digest, sha2(concat_ws('', digest, after), 256)) AS digest",
        )
    )


def _with_positions(
    nodes: DataFrame, tree_key: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add each node's zero-based ``position`` in its tree, and the tree's ``width``."""
    ranked = with_running_totals(
        nodes.withColumns({"tree": tree_key, "one": F.lit(1)}),
        ["tree"],
        order_by,
        ["one"],
    )
    return ranked.select(
        *nodes.columns,
        F.expr("running_one - 1 AS position"),
        F.expr("whole_one AS width"),
    )


def _build_levels(leaves: DataFrame, in_group: bool, fan_out: int) -> list[DataFrame]:
    """Build levels bottom-up until every tree is reduced to a single node."""
    levels = [settle(leaves)]
    max_width = levels[0].select(F.max("width")).first()[0] or 0
    while fan_out ** (len(levels) - 1) < max_width:
        levels.append(settle(_build_parent_level(levels[-1], in_group, fan_out)))
    return levels


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    group_col: str = "lang",
    id_col: str = "doc_id",
    fan_out: int = 8,
) -> DataFrame:
    """Build all Merkle tree nodes in one pass over a dataset. Store them with the data, partitioned by ``level``.

    Each node has a zero-based ``level``, a ``position`` among its tree's ``width`` nodes at that level, and a
    ``digest``. Leaves carry their row's ``id``. Nodes below the subroots are flagged ``in_group``; these and the
    subroots carry their ``group``. The root is the only node at the highest level.

    Null is a valid group or id and sorts first; strings sort by their UTF-8 bytes. Null and empty fields hash
    differently, and fields are never truncated. Rows with the same id are ordered by digest, and each duplicate row
    gets its own leaf. Empty input returns an empty manifest. All other columns are ignored.

    Args:
        df: The dataset.
        fields: The columns hashed into each leaf, in order.
        group_col: The grouping column. Each distinct value gets a subroot.
        id_col: The sort key within a group.
        fan_out: The number of children per parent. The last parent of a level may have as few as one.
    """
    if fan_out < 2:
        raise ValueError("a parent needs room for at least two children")
    leaves = settle(
        df.select(group_col, id_col, leaf_digest(fields)).toDF("group", "id", "digest")
    )
    lower = _build_levels(
        _with_positions(leaves, F.struct("group"), ["id", "digest"]), True, fan_out
    )
    upper = _build_levels(
        _with_positions(lower[-1].select("group", "digest"), F.lit(0), ["group"]),
        False,
        fan_out,
    )
    lower = lower[:-1] or lower
    levels = [
        nodes.withColumns(
            {
                "level": F.lit(level),
                "in_group": F.lit(level < len(lower)),
                "fan_out": F.lit(fan_out),
            }
        )
        for level, nodes in enumerate([*lower, *upper])
    ]
    return reduce(
        lambda acc, level_df: acc.unionByName(level_df, allowMissingColumns=True),
        levels,
    )


def _with_proofs(leaves: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to all level-0 nodes. Leaf proofs are never shuffled."""
    shape = manifest.selectExpr(
        "max(level)", "min(level) FILTER (WHERE NOT in_group)", "max(fan_out)"
    ).first()
    root_level, subroot_level, fan_out = (1, 1, 2) if shape[0] is None else shape

    def get_level_nodes(level: int) -> DataFrame:
        return manifest.filter(F.col("level") == level).select(
            "group", "position", "width", "digest"
        )

    fill_window = _sibling_window().rowsBetween(Window.unboundedPreceding, 0)
    proofs = get_level_nodes(root_level).selectExpr(
        "*", "digest AS subroot", "digest AS root", f"{_EMPTY_PROOF_SQL} AS proof"
    )
    for level in reversed(range(root_level)):
        first_child = "0L" if level + 1 == subroot_level else f"position * {fan_out}"
        parents = proofs.selectExpr(
            "group",
            f"{first_child} AS position",
            "struct(subroot, root, proof) AS above",
        )
        nodes = get_level_nodes(level) if level else leaves
        proofs = (
            _with_siblings(
                nodes.unionByName(parents, allowMissingColumns=True),
                level < subroot_level,
                fan_out,
            )
            .withColumn("above", F.last("above", ignorenulls=True).over(fill_window))
            .filter("digest IS NOT NULL")
            .selectExpr(
                *nodes.columns,
                f"{'digest' if level == subroot_level else 'above.subroot'} AS subroot",
                "above.root AS root",
                "if(width = 1, above.proof, array(struct(before, after)) || above.proof) AS proof",
            )
        )
    return proofs.drop("width", "level", "in_group", "fan_out").withColumnRenamed(
        "digest", "leaf"
    )


def build_inclusion_proofs(manifest: DataFrame) -> DataFrame:
    """Return each ``leaf`` with its ``group``, ``id``, ``position``, ``subroot``, ``root`` and ``proof``.

    A proof has one step per level, holding the sibling digests ``before`` and ``after`` the leaf's ancestor.
    """
    return _with_proofs(manifest.filter("level = 0"), manifest)


def verify_rows(
    df: DataFrame, manifest: DataFrame, fields: Sequence[str], id_col: str = "doc_id"
) -> DataFrame:
    """Verify a copy of the dataset against the manifest, extending the output of ``build_inclusion_proofs``.

    ``found_leaf`` is the digest of the row with the leaf's id, ``folded_root`` is the root recomputed from that digest
    and the leaf's proof, and ``verified`` is true if it matches ``root``. For duplicate ids, an unchanged row takes
    precedence, then the smallest digest. For a missing row, both digests are null and ``verified`` is false.
    """
    digests = settle(
        df.select(id_col, leaf_digest(fields)).toDF("id", "digest").distinct()
    )
    id_keys = {"id": F.col("id")}
    digest_keys = {"id": F.col("id"), "digest": F.col("digest")}
    min_digests = settle(digests.groupBy("id").agg(F.min("digest").alias("found_leaf")))
    leaves = join_lookup(manifest.filter("level = 0"), min_digests, id_keys, grows=True)
    leaves = join_lookup(
        leaves, digests.withColumn("intact", F.lit(True)), digest_keys, grows=True
    )
    return (
        _with_proofs(
            leaves.withColumn(
                "found_leaf", F.expr("if(intact, digest, found_leaf)")
            ).drop("intact"),
            manifest,
        )
        .withColumn("folded_root", folded_root("found_leaf", "proof"))
        .withColumn("verified", F.expr("folded_root <=> root"))
    )


def find_unlisted_rows(
    df: DataFrame, manifest: DataFrame, fields: Sequence[str], id_col: str = "doc_id"
) -> DataFrame:
    """Return the ``id`` and ``leaf`` of rows missing from the manifest: new rows, changed rows and extra duplicates."""
    digests = df.select(id_col, leaf_digest(fields)).toDF("id", "leaf")
    return digests.exceptAll(manifest.filter("level = 0").select("id", "digest"))
