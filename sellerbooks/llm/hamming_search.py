"""Hamming distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and give each a radius of -1 or more, such that the radii sum to d - m + 1. Two
fingerprints within distance d are then within the radius in some partition (Qin et al., "GPH: Similarity search in
Hamming space", 2018). The radii can therefore be chosen per fingerprint to minimise the expected candidate count:
-1 for partitions where its bit pattern is common, and larger where it is rare.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerbooks.llm.frames import settle

BITS = 64
_HISTOGRAM_BITS = 11
_PROBES_PER_BATCH = 1 << 20


def _mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(1 << bit if bit < BITS - 1 else -1 << bit for bit in bits)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, distance) for distance in range(radius + 1))


def _bit_flip_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Return all masks that set up to ``radius`` of the given bits, in ascending order of bit count."""
    return [
        _mask(flipped_bits)
        for distance in range(radius + 1)
        for flipped_bits in combinations(bits, distance)
    ]


def _count_bit_cooccurrences(fingerprints_df: DataFrame) -> np.ndarray:
    """Count, for each pair of bits, the fingerprints that have both set."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((BITS, BITS))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            ).astype(float)
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {"bit": np.arange(BITS), "counts": cooccurrences.tolist()}
        )

    sums = F.expr(f"array({', '.join(f'sum(counts[{bit}])' for bit in range(BITS))})")
    rows = (
        fingerprints_df.mapInArrow(count_partition, "bit long, counts array<double>")
        .groupBy("bit")
        .agg(sums)
        .collect()
    )
    return np.array([counts for _, counts in sorted(rows)])


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Choose the bit partition count that minimises probes and candidates. Larger corpora need fewer, wider ones."""

    def estimate_cost(n_partitions: int) -> float:
        radii = [
            (max_distance - partition_id) // n_partitions
            for partition_id in range(n_partitions)
        ]
        width = BITS // n_partitions
        return sum(_hamming_ball_size(width, radius) for radius in radii) * (
            1 + n_fingerprints / 2**width
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    joint_probs: np.ndarray, n_partitions: int
) -> list[list[int]]:
    """Build partitions of near-equal width, greedily adding the bit most correlated with those already selected."""
    marginal_probs = np.diag(joint_probs)
    stddevs = np.sqrt(marginal_probs * (1 - marginal_probs)) + 1e-9
    correlations = np.abs(
        joint_probs - np.outer(marginal_probs, marginal_probs)
    ) / np.outer(stddevs, stddevs)
    unassigned, partitions = list(range(BITS)), []
    for remaining_partitions in range(n_partitions, 0, -1):
        partition = []
        for _ in range(len(unassigned) // remaining_partitions):
            partition.append(
                unassigned.pop(
                    correlations[np.ix_(unassigned, partition or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(partition)
    return partitions


class CandidateEstimator:
    """Estimates how many fingerprints lie within each radius of a query fingerprint, per bit partition.

    Each partition is split into blocks narrow enough for exact histograms, and the blocks are assumed to be
    independent. The histograms have a fixed size.
    """

    def __init__(
        self, fingerprints_df: DataFrame, partitions: list[list[int]], max_distance: int
    ):
        self._blocks = [
            [_mask(block) for block in batched(bits, _HISTOGRAM_BITS)]
            for bits in partitions
        ]
        self._distances = range(max_distance + 1)
        masks = [mask for block_masks in self._blocks for mask in block_masks]
        histograms = (
            fingerprints_df.withColumn("mask", F.explode(F.lit(masks)))
            .groupBy("mask", F.expr("fingerprint & mask AS value"))
            .count()
            .toArrow()
            .sort_by("value")
        )
        all_masks, all_values, all_counts = (
            column.to_numpy() for column in histograms.columns
        )
        self._total = all_counts.sum() / len(masks)
        self._shares = {}
        for mask in masks:
            values, probs = (
                all_values[all_masks == mask],
                all_counts[all_masks == mask] / self._total,
            )
            pairwise_distances = np.bitwise_count(
                (values[:, None] ^ values).view(np.uint64)
            )
            self._shares[mask] = values, np.array(
                [
                    (pairwise_distances == distance) @ probs
                    for distance in self._distances
                ]
            )

    def __call__(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the expected candidate counts, indexed by partition, radius and fingerprint."""
        estimates = []
        for block_masks in self._blocks:
            distance_probs = [
                np.full(len(fingerprints), float(distance == 0))
                for distance in self._distances
            ]
            for mask in block_masks:
                values, probs = self._shares[mask]
                block_probs = probs[:, np.searchsorted(values, fingerprints & mask)]
                distance_probs = [
                    sum(distance_probs[d - k] * block_probs[k] for k in range(d + 1))
                    for d in self._distances
                ]
            estimates.append(np.cumsum(distance_probs, axis=0) * self._total)
        return np.array(estimates)


def allocate_radii(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid radii, indexed by partition and fingerprint.

    ``costs`` is indexed by partition, radius and fingerprint. A radius r uses r + 1 units of a budget of d + 1.
    Dynamic programming tracks the minimum cost of allocating each number of units to the partitions processed so far.
    """
    n_partitions, n_units, n_fingerprints = costs.shape
    costs_by_units = np.concatenate(
        [np.zeros((n_partitions, 1, n_fingerprints)), costs], axis=1
    )
    min_costs, choices = costs_by_units[0], []
    for partition_costs in costs_by_units[1:]:
        options = [
            min_costs[budget::-1] + partition_costs[: budget + 1]
            for budget in range(n_units + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocations = []
    remaining_units = np.full(n_fingerprints, n_units)
    for choice in reversed(choices):
        allocations.append(choice[remaining_units, np.arange(n_fingerprints)])
        remaining_units = remaining_units - allocations[-1]
    return np.array([remaining_units, *reversed(allocations)]) - 1


def _generate_probes(
    fingerprints_df: DataFrame, partitions: list[list[int]], max_distance: int
) -> DataFrame:
    """Return one row for each ``partition`` and ``bucket`` that a fingerprint must probe."""
    estimator = CandidateEstimator(fingerprints_df, partitions, max_distance)
    flip_masks = [np.array(_bit_flip_masks(bits, max_distance)) for bits in partitions]
    probe_counts = np.array(
        [
            [
                _hamming_ball_size(len(bits), radius)
                for radius in range(max_distance + 1)
            ]
            for bits in partitions
        ]
    )

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            radii = allocate_radii(estimator(fingerprints) + probe_counts[:, :, None])
            for (partition_id, radius), n_probes in np.ndenumerate(probe_counts):
                selected = fingerprints[radii[partition_id] == radius]
                for chunk in np.array_split(
                    selected, len(selected) * n_probes // _PROBES_PER_BATCH + 1
                ):
                    buckets = (
                        chunk[:, None] & _mask(partitions[partition_id])
                        ^ flip_masks[partition_id][:n_probes]
                    ).ravel()
                    columns = [
                        chunk.repeat(n_probes),
                        np.full(len(buckets), partition_id, np.int32),
                        buckets,
                    ]
                    yield pa.record_batch(
                        columns, ["fingerprint", "partition", "bucket"]
                    )

    return fingerprints_df.mapInArrow(
        emit_probes, "fingerprint long, partition int, bucket long"
    )


def _build_bucket_index(
    fingerprints_df: DataFrame, partitions: list[list[int]], max_bucket_size: int
) -> DataFrame:
    """Collect the ``members`` of each bucket, or null for buckets larger than ``max_bucket_size``."""
    buckets = F.array(
        *[F.col("fingerprint").bitwiseAND(_mask(bits)) for bits in partitions]
    )
    return (
        fingerprints_df.select(
            "fingerprint", F.posexplode(buckets).alias("partition", "bucket")
        )
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("partition", "bucket").orderBy("fingerprint")
            ),
        )
        .filter(F.col("place") <= max_bucket_size + 1)
        .groupBy("partition", "bucket")
        .agg(
            F.when(
                F.count("*") <= max_bucket_size, F.collect_list("fingerprint")
            ).alias("members")
        )
    )


def _find_edges_via_midpoints(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return edges that preserve the connected components at ``max_distance``, without pairwise comparisons.

    Two fingerprints within the distance are both within half of it from some midpoint, and all fingerprints that near
    a midpoint are within the distance of each other. It is therefore enough to link them to one representative.
    """
    inner_radius = max_distance // 2
    representative = F.min(
        F.when(F.bit_count("flip") <= inner_radius, F.col("fingerprint"))
    ).over(Window.partitionBy("midpoint"))
    return (
        fingerprints_df.withColumn(
            "flip",
            F.explode(
                F.lit(
                    np.array(_bit_flip_masks(range(BITS), max_distance - inner_radius))
                )
            ),
        )
        .withColumn("midpoint", F.expr("fingerprint ^ flip"))
        .select("fingerprint", representative.alias("other"))
    )


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int, max_bucket_size: int = 128
) -> DataFrame:
    """Find enough fingerprint pairs within ``max_distance`` to preserve the connected components of all such pairs.

    ``fingerprints_df`` must be checkpointed and have a single ``fingerprint`` column of distinct values. Buckets larger
    than ``max_bucket_size`` are skipped. This can miss a pair only if both fingerprints probed an oversized bucket,
    and those fingerprints are linked separately through midpoints, so no connectivity is lost.
    """
    n_fingerprints = fingerprints_df.count()
    if n_fingerprints == 0:
        return fingerprints_df.withColumn("other", F.col("fingerprint"))
    partitions = group_correlated_bits(
        _count_bit_cooccurrences(fingerprints_df) / n_fingerprints,
        choose_partition_count(n_fingerprints, max_distance),
    )
    verified_matches = F.expr(
        f"filter(members, member -> bit_count(member ^ fingerprint) BETWEEN 1 AND {max_distance})"
    )
    hits_df = settle(
        _generate_probes(fingerprints_df, partitions, max_distance)
        .join(
            settle(
                _build_bucket_index(fingerprints_df, partitions, max_bucket_size)
            ).hint("merge"),
            ["partition", "bucket"],
        )
        .select("fingerprint", verified_matches.alias("close"))
        .filter("close IS NULL OR size(close) > 0")
    )
    overflow_df = hits_df.filter("close IS NULL").select("fingerprint").distinct()
    edges_df = hits_df.select("fingerprint", F.explode("close").alias("other"))
    return edges_df.unionByName(
        _find_edges_via_midpoints(overflow_df, max_distance)
    ).filter("fingerprint != other")
