"""Balanced sharding that co-locates linked documents, using balanced label propagation.

Linked documents get an initial shard, then move in each pass to the shard that holds most of their neighbours,
subject to quotas (Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs", 2013).
Unlinked documents can go to any shard, so they are assigned last to fill the remaining capacity, large ones first.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerbooks.llm.frames import join_lookup, settle
from sellerbooks.operators.running_totals import with_running_totals

# Size class thresholds, as fractions of shard capacity. Each class corrects the imbalance left by the larger ones.
_SIZE_CLASSES = (0.16, 0.04, 0.01)
# Maximum total size of the linked documents kept in a shard, relative to its capacity.
_MAX_LOAD = 1.01


def build_group_edges(
    docs: DataFrame, group_col: str, id_col: str = "doc_id"
) -> DataFrame:
    """Build an edge from each document to the smallest id in its group, skipping null groups and ids."""
    members = docs.select(
        F.col(id_col).alias("member"), F.col(group_col).alias("group")
    ).dropna()
    leaders = members.groupBy("group").agg(
        F.min("member").alias("leader"), F.max("member").alias("last")
    )
    leaders = settle(leaders.filter("leader != last").drop("last"))
    members_with_leader = join_lookup(
        members, leaders, {"group": F.col("group")}, grows=True
    )
    return members_with_leader.filter("member != leader").select("member", "leader")


def _assign_by_share(
    items: DataFrame, weight_col: str, shares: Sequence[float]
) -> DataFrame:
    """Add ``shard`` by splitting the items, ordered by ``draw``, into ranges weighted in proportion to ``shares``."""
    total_share = sum(shares) or 1
    boundaries = F.lit(
        [cumulative / total_share for cumulative in accumulate(shares[:-1])]
        + [float("inf")]
    )
    midpoint = F.try_divide(
        F.col(f"running_{weight_col}") - F.col(weight_col) / 2,
        F.col(f"whole_{weight_col}"),
    )
    strides = F.lit([1 << power for power in reversed(range(len(shares).bit_length()))])

    def bisect(shard: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, shard + stride - 1) <= midpoint, shard + stride
        ).otherwise(shard)

    running_totals = with_running_totals(items, [], ["draw", weight_col], [weight_col])
    return running_totals.select(
        *items.columns, F.aggregate(strides, F.lit(0), bisect).alias("shard")
    )


def _remaining_capacity(
    assignments: DataFrame, n_shards: int, capacity: float
) -> list[float]:
    loads = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [max(capacity - loads.get(shard, 0), 0.0) for shard in range(n_shards)]


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, pass_index: int
) -> DataFrame:
    """Return the nodes that have ``gain`` more neighbours in a ``target`` shard than in their current one.

    Two neighbours that swapped shards would remain separated, so a node only moves towards higher-priority nodes.
    """
    assignments = assignments.withColumn(
        "seniority", F.struct("degree", F.xxhash64("draw", F.lit(pass_index)))
    )
    neighbours = assignments.selectExpr(
        "node AS neighbour", "shard AS target", "seniority"
    )
    votes = (
        edges.join(neighbours, "neighbour")
        .groupBy("node", "target")
        .agg(F.count("*").alias("votes"), F.max("seniority").alias("eldest"))
    )
    return (
        votes.join(assignments, "node")
        .groupBy("node", "size", "draw", "shard")
        .agg(
            F.expr("coalesce(max(votes) FILTER (WHERE target = shard), 0) AS at_home"),
            F.expr(
                "max(struct(votes, eldest, target)) FILTER (WHERE eldest > seniority) AS best"
            ),
        )
        .selectExpr(
            "node",
            "size",
            "draw",
            "shard",
            "best.target",
            "best.votes - at_home AS gain",
        )
        .filter("gain > 0")
    )


def _accept_moves(proposals: DataFrame, free_capacity: Sequence[float]) -> DataFrame:
    """Accept the highest-gain proposals that fit within the quota for their source and target shards.

    Opposite flows cancel out and use no capacity. Excess flows share the target's free capacity proportionally.
    """
    pair_window = Window.partitionBy(
        F.least("shard", "target"), F.greatest("shard", "target")
    )
    swapped_size = F.least(
        "demand", F.sum("demand").over(pair_window) - F.col("demand")
    )
    inflow = F.sum("excess").over(Window.partitionBy("target"))
    rejected_share = 1 - F.least(
        F.try_divide(F.get(F.lit(list(free_capacity)), F.col("target")), inflow),
        F.lit(1.0),
    )
    quotas = (
        proposals.groupBy("shard", "target")
        .agg(F.sum("size").alias("demand"))
        .withColumn("excess", F.col("demand") - swapped_size)
        .select(
            "shard",
            "target",
            (F.col("demand") - F.col("excess") * rejected_share).alias("quota"),
        )
    )
    ranked = with_running_totals(
        proposals, ["shard", "target"], [F.desc("gain"), "draw"], ["size"]
    )
    return (
        ranked.join(quotas, ["shard", "target"])
        .filter("running_size <= quota")
        .select("node", "target")
    )


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, n_shards: int, capacity: float, max_passes: int
) -> DataFrame:
    """Assign a ``shard`` to each linked node by label propagation, omitting nodes that overflow their shard."""
    # A hub attracts its neighbours, so the initial assignment weights each node's size by its degree.
    weighted_nodes = nodes.withColumn("pull", F.col("size") * F.col("degree"))
    assignments = settle(
        _assign_by_share(weighted_nodes, "pull", [1.0] * n_shards).drop("pull")
    )
    for pass_index in range(max_passes):
        proposals = settle(_propose_moves(assignments, edges, pass_index))
        if proposals.isEmpty():
            break
        moves = settle(
            _accept_moves(
                proposals, _remaining_capacity(assignments, n_shards, capacity)
            )
        )
        if moves.isEmpty():
            break
        updated = assignments.join(moves, "node", "left").withColumn(
            "shard", F.coalesce("target", "shard")
        )
        assignments = settle(updated.drop("target"))
    running_loads = with_running_totals(
        assignments, ["shard"], [F.desc("degree"), "draw"], ["size"]
    )
    return settle(
        running_loads.filter(F.col("running_size") <= capacity * _MAX_LOAD).select(
            "node", "shard"
        )
    )


def _assign_remaining(items: DataFrame, n_shards: int, capacity: float) -> DataFrame:
    """Distribute items without a ``shard`` over the remaining capacity, one size class at a time."""
    size_class = sum(
        (F.col("size") <= capacity * share).cast("int") for share in _SIZE_CLASSES
    )
    assigned = items.filter("shard IS NOT NULL")
    unassigned = items.filter("shard IS NULL").drop("shard")
    for (class_id,) in sorted(unassigned.select(size_class).distinct().collect()):
        batch = _assign_by_share(
            unassigned.filter(size_class == class_id),
            "size",
            _remaining_capacity(assigned, n_shards, capacity),
        )
        assigned = assigned.unionByName(settle(batch))
    return assigned


def with_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    max_passes: int = 10,
    seed: int = 0,
    id_col: str = "doc_id",
    size_col: str = "size",
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's 0-based position within its shard in a seeded order.

    Each shard's total size is within about 1% of the mean if there are enough small documents to balance the large
    ones, and within about one document otherwise. Balance takes priority, so a group of linked documents that does
    not fit is split. Entire rows are shuffled, so drop text columns first where possible.

    Sizes that are null or below 1 count as 1. Rows with the same id move together while they are linked, and
    each gets its own slot. Null ids have no links. Duplicate links, self-loops and links to unknown ids are
    ignored. Ties are broken by a seeded hash. Empty input yields empty output.

    Args:
        docs: Documents to shard.
        links: Two columns of ids that should share a shard.
        n_shards: Number of shards.
        max_passes: Maximum number of label propagation passes. Every document gets a shard regardless of this limit.
        seed: Seed for the initial assignment and the order within shards.
        id_col: Name of the document id column.
        size_col: Name of the integer column to balance.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    items = docs.select(
        F.col(id_col).alias("node"),
        F.greatest(F.col(size_col).cast("long"), F.lit(1)).alias("size"),
        F.xxhash64(F.lit(seed), id_col).alias("draw"),
        F.struct("*").alias("row"),
    )
    capacity = (items.select(F.sum("size")).first()[0] or 0) / n_shards
    edges = settle(
        links.toDF("one", "other")
        .filter("one != other")
        .selectExpr("stack(2, one, other, other, one) AS (node, neighbour)")
        .distinct()
    )
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    nodes = (
        items.groupBy("node")
        .agg(F.sum("size").alias("size"), F.min("draw").alias("draw"))
        .join(degrees, "node")
    )
    assignments = _propagate_labels(
        settle(nodes), edges, n_shards, capacity, max_passes
    )

    items = settle(join_lookup(items, assignments, {"node": F.col("node")}, grows=True))
    sharded = _assign_remaining(items, n_shards, capacity).withColumn("one", F.lit(1))
    numbered = with_running_totals(sharded, ["shard"], ["draw", "size"], ["one"])
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("running_one") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")
