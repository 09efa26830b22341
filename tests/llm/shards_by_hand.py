"""Plain Python reference implementation of balanced label propagation."""

import struct
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import xxhash


def chained_hash(type_codes: str, *values: int) -> int:
    """Compute Spark's ``xxhash64`` of several integers. ``type_codes`` gives each width as ``i`` or ``q``."""
    digest = 42
    for type_code, value in zip(type_codes, values):
        digest = xxhash.xxh64_intdigest(struct.pack(f"<{type_code}", value), digest)
    return digest - (digest >> 63 << 64)


def reference_shard_assignments(
    sizes: dict[int, int], edges, n_shards: int, max_passes: int = 10
) -> list[tuple[int, int, int]]:
    """Return ``(id, shard, slot)`` for each document, using seed 0."""
    capacity = sum(sizes.values()) / n_shards
    assignments = {}
    neighbours = defaultdict(set)
    hashes = {node: chained_hash("iq", 0, node) for node in sizes}
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)

    def get_members(shard: int) -> list[int]:
        return sorted(
            (node for node in assignments if assignments[node] == shard), key=hashes.get
        )

    def get_free_capacity() -> list[float]:
        return [
            max(capacity - sum(map(sizes.get, get_members(shard))), 0.0)
            for shard in range(n_shards)
        ]

    def assign_proportionally(weights: dict[int, int], shares: list[float]) -> None:
        boundaries = [
            cumulative / sum(shares) for cumulative in accumulate(shares[:-1])
        ]
        order = sorted(weights, key=hashes.get)
        total_weight = sum(weights.values())
        for node, cumulative in zip(order, accumulate(map(weights.get, order))):
            assignments[node] = bisect_right(
                boundaries, (cumulative - weights[node] / 2) / total_weight
            )

    def take_within_limit(queue: list[int], limit: float) -> list[int]:
        return [
            node
            for node, cumulative in zip(queue, accumulate(map(sizes.get, queue)))
            if cumulative <= limit
        ]

    def propose_moves(pass_no: int) -> dict[tuple[int, int], list[int]]:
        priority = {
            node: (len(adjacent), chained_hash("qi", hashes[node], pass_no))
            for node, adjacent in neighbours.items()
        }
        moves = defaultdict(list)
        for node, adjacent in neighbours.items():
            votes = Counter(assignments[other] for other in adjacent)
            higher_priority = [
                other for other in adjacent if priority[other] > priority[node]
            ]
            target = assignments[
                max(
                    higher_priority,
                    key=lambda other: (votes[assignments[other]], priority[other]),
                    default=node,
                )
            ]
            if (gain := votes[target] - votes[assignments[node]]) > 0:
                moves[assignments[node], target].append((-gain, hashes[node], node))
        return {
            route: [node for *_, node in sorted(queue)]
            for route, queue in moves.items()
        }

    assign_proportionally(
        {node: sizes[node] * len(adjacent) for node, adjacent in neighbours.items()},
        [1.0] * n_shards,
    )
    for pass_no in range(max_passes):
        queues, free_capacity = propose_moves(pass_no), get_free_capacity()
        demand = Counter(
            {route: sum(map(sizes.get, queue)) for route, queue in queues.items()}
        )
        excess = {
            route: max(demand[route] - demand[route[::-1]], 0) for route in queues
        }
        for (source, target), queue in queues.items():
            inflow = sum(
                amount for route, amount in excess.items() if route[1] == target
            )
            rejected = (
                excess[source, target] * (1 - min(free_capacity[target] / inflow, 1.0))
                if inflow
                else 0
            )
            assignments.update(
                dict.fromkeys(
                    take_within_limit(queue, demand[source, target] - rejected), target
                )
            )

    for shard in range(n_shards):
        queue = sorted(get_members(shard), key=lambda node: -len(neighbours[node]))
        for node in queue[len(take_within_limit(queue, capacity * 1.01)) :]:
            del assignments[node]
    for upper, lower in pairwise(
        capacity * share for share in (float("inf"), 0.16, 0.04, 0.01, 0)
    ):
        if unassigned := {
            node: size
            for node, size in sizes.items()
            if node not in assignments and lower < size <= upper
        }:
            assign_proportionally(unassigned, get_free_capacity())
    return [
        (node, shard, slot)
        for shard in range(n_shards)
        for slot, node in enumerate(get_members(shard))
    ]
