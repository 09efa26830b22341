"""Test SimHash fingerprints and their connected components against a brute-force reference."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from sellerbooks.llm.hamming_search import (
    CandidateEstimator,
    allocate_radii,
    choose_partition_count,
    group_correlated_bits,
    find_hamming_edges,
)
from sellerbooks.llm.simhash import drop_simhash_duplicates, with_simhash_components
from tests.llm.by_hand import hamming_distance, simhash, reference_connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    make_df,
    make_text,
    with_conflicting_columns,
)

FINGERPRINT_SCHEMA = pa.schema({"fingerprint": pa.int64()})


def test_components_match_brute_force(spark, as_on_a_cluster):
    long_text = make_text(1, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{long_text} {make_text(seed, seed)}" for seed in range(2, 30)],
        long_text,
        long_text,
        make_text(0, 20_000),
    ]
    docs = [
        *enumerate(texts),
        (3, texts[3]),
        (None, long_text),
        (None, "nobody else has this"),
    ]
    rows = collect_and_check_passthrough(
        with_simhash_components(with_conflicting_columns(make_df(spark, docs)))
    )

    fingerprints = [simhash(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = dict(
        zip(texts, reference_connected_components(range(len(texts)), edges).values())
    )
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    assert len(rows) == len(docs)
    for row in rows:
        assert row["fingerprint"] % 2**64 == simhash(row["text"])
        assert row["component_id"] == expected.get(row["text"])


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 128), (2, 1000), (2, 4), (3, 4)]
)
def test_hamming_edges_match_brute_force_connectivity(spark, max_distance, max_bucket):
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(300):
        values.append(
            rng.choice(values[25:])
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values = sorted({value - 2**63 for value in values})
    fingerprints_df = make_df(spark, [(value,) for value in values], FINGERPRINT_SCHEMA)
    edges = find_hamming_edges(fingerprints_df, max_distance, max_bucket).collect()
    reference_edges = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, reference_edges)


def test_allocate_radii_picks_lowest_cost_valid_allocation():
    costs = np.random.default_rng(0).exponential(size=(3, 4, 200)).cumsum(axis=1)
    valid_radii = [
        radii for radii in product(range(-1, 4), repeat=3) if sum(radii) == 3 - 3 + 1
    ]
    for query_costs, actual in zip(costs.transpose(2, 0, 1), allocate_radii(costs).T):
        assert tuple(actual) == min(
            valid_radii,
            key=lambda radii: sum(
                query_costs[i, r] for i, r in enumerate(radii) if r >= 0
            ),
        )


def test_constant_bit_partition_has_high_candidate_estimate(spark):
    values = np.random.default_rng(0).integers(1 << 31, size=500) << 32
    fingerprints_df = make_df(spark, [(value,) for value in values], FINGERPRINT_SCHEMA)
    estimates = CandidateEstimator(
        fingerprints_df, [list(range(32)), list(range(32, 64))], 2
    )(values)
    assert estimates[0] == pytest.approx(500) and estimates[1].max() < 1
    assert (allocate_radii(estimates).T == [-1, 2]).all()


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = np.tile(rng.integers(2, size=(2000, 2)), 32) ^ (rng.random((2000, 64)) < 0.2)
    partitions = group_correlated_bits(bits.T @ bits / 2000, 2)
    assert sorted(map(sorted, partitions)) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]


def test_larger_corpus_uses_fewer_bit_partitions():
    assert [choose_partition_count(count, 2) for count in (10**5, 10**10)] == [3, 2]


def test_deduplication_keeps_one_row_per_component(spark):
    text_a = make_text(1, 100)
    text_b = make_text(2, 100)
    docs = [
        (5, text_a),
        (2, text_a, "b"),
        (2, text_a, "a"),
        (2, text_a, "a"),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (2, None),
    ]
    rows = collect_and_check_passthrough(
        drop_simhash_duplicates(
            with_conflicting_columns(make_df(spark, [*docs, (7, " ")]))
        )
    )
    actual = [(row["doc_id"], row["text"], row["source"]) for row in rows]
    assert sorted(actual, key=str) == sorted(
        [(2, text_a, "a"), (None, text_b, None), (2, None, None)], key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert with_simhash_components(make_df(spark, [])).collect() == []
