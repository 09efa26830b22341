"""Tests comparing the generic operators with brute-force results on adversarial input."""

import random
import re
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sellerbooks.operators.components import with_component
from sellerbooks.operators.joins import Lookup, fits_broadcast
from sellerbooks.operators.like_join import (
    MAX_PATTERNS_PER_ANCHOR,
    find_first_like_matches,
)
from sellerbooks.operators.partitioning import split_into_batches
from sellerbooks.operators.running_totals import with_running_totals
from sellerbooks.operators.similarity import generate_candidate_pairs, similarity_join
from sellerbooks.session import settings
from tests.builders import make_arrow_table, products
from tests.compare import assert_rows_equal


def create_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles still use multiple tasks."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def generate_random_strings(seed, alphabet, lengths, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [[], ["key"]])
def test_salted_join_matches_broadcast_join(spark, how, null_safe):
    facts = create_df(
        spark,
        row_id=range(303),
        key=["hot"] * 200 + [None] * 100 + ["twice", "cold", "absent"],
    )
    lookup = Lookup(
        create_df(spark, key=["hot", "twice", "twice", "cold", None], value=range(5)),
        ["key"],
        null_safe,
    )
    expected = lookup.join(facts, how).collect()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(lookup.join(facts, how), expected)


def test_salted_join_spreads_hot_key_across_partitions(spark, no_broadcast, many_tasks):
    facts = spark.range(30_000).selectExpr(
        "id AS row_id", "if(id < 15000, 0, id) AS key"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = Lookup(
            spark.range(30_000).selectExpr("id AS key", "-id AS value"), ["key"]
        ).join(facts)
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 5_000


def test_salted_join_evaluates_expensive_input_once(spark, no_broadcast):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    source_df = spark.range(1000).selectExpr("id % 7 AS key", "id AS amount")
    lookup = Lookup(spark.range(7).selectExpr("id AS key", "-id AS value"), ["key"])
    facts = source_df.mapInArrow(count_rows, source_df.schema)
    for joined in (
        lookup.join(facts, summable=["amount"]),
        lookup.join(facts, keys_like=source_df),
    ):
        assert sum(row.amount * row.value for row in joined.collect()) == -sum(
            n * (n % 7) for n in range(1000)
        )
    assert n_computed.value == 2 * 1000


def test_fits_broadcast_uses_measured_size(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert fits_broadcast(spark.range(10).selectExpr("repeat('x', 1000) AS text"))
        assert not fits_broadcast(
            spark.range(10).selectExpr("repeat('x', 200000) AS text")
        )


def matches_wildcard_pattern(pattern, sku):
    wildcards = {"%": ".*", "_": "."}
    return re.fullmatch(
        "".join(wildcards.get(char) or re.escape(char) for char in pattern.lower()),
        sku.lower(),
        re.S,
    )


@pytest.mark.parametrize(
    ("patterns", "skus"),
    [
        pytest.param(
            [
                f"%{text}%"
                for text in generate_random_strings(1, "aB1_%\\.é😀", range(6), 40)
            ]
            + ["A%1%", "%%", "", "_"],
            generate_random_strings(2, "Ab1_\\.É😀\n", range(9), 200),
            id="wildcards",
        ),
        pytest.param(
            [f"%commonprefixofall_{i}%" for i in range(3 * MAX_PATTERNS_PER_ANCHOR)],
            [f"xCommonPrefixOfAll-{i}" for i in range(70, 0, -3)],
            id="one crowded anchor",
        ),
    ],
)
def test_like_join(spark, patterns, skus):
    catalog = products(
        *[(sku, None, f"M{i}" if i % 3 else None) for i, sku in enumerate(skus, 1)]
    )
    expected = []
    for pattern in set(patterns):
        matches = [
            (i, row["model_no"])
            for i, row in enumerate(catalog, 1)
            if matches_wildcard_pattern(pattern, row["sku"])
        ]
        expected += [(pattern, *match) for match in matches[:1]]
    catalog_df = spark.createDataFrame(
        make_arrow_table("product_codes", [*catalog, {}])
    )
    assert_rows_equal(
        find_first_like_matches(
            create_df(spark, pattern=[*patterns, None]), catalog_df
        ),
        expected,
    )


def extract_trigrams(text):
    text = text.strip(" ").upper()
    return {text[start : start + 3] for start in range(len(text) - 2)}


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_similarity_join_finds_all_pairs_meeting_threshold(spark, threshold):
    [long_text] = generate_random_strings(3, "abcdefghij", [150], 1)
    left = {
        *generate_random_strings(4, "aAb😀 ", range(9), 150),
        *(long_text[:length] for length in range(0, 150, 5)),
    }
    right = {
        *generate_random_strings(5, "aAb😀 ", range(9), 150),
        *(long_text[2:length] for length in range(0, 150, 3)),
    }
    pairs = [
        (a, b, extract_trigrams(a), extract_trigrams(b)) for a in left for b in right
    ]
    scored_pairs = [(a, b, len(x & y) / len(x | y)) for a, b, x, y in pairs if x and y]
    actual_df = similarity_join(
        create_df(spark, a=[*left, None]),
        create_df(spark, b=[*right, *right]),
        threshold,
    )
    assert_rows_equal(
        actual_df, [pair for pair in scored_pairs if pair[2] >= threshold]
    )


def test_unrelated_long_codes_generate_few_candidate_pairs(spark):
    unknown, catalog = (
        generate_random_strings(count, "0123456789ABCDEF", [20], count)
        for count in (1000, 2000)
    )
    assert (
        generate_candidate_pairs(
            create_df(spark, a=unknown), create_df(spark, b=catalog), 0.5
        ).count()
        < len(unknown) / 2
    )


def test_hot_key_candidate_pairs_are_spread_across_partitions(spark, many_tasks):
    variants_df = create_df(
        spark,
        a=[
            " " * before + "abc" + " " * after
            for before in range(10)
            for after in range(10)
        ],
    )
    pairs = generate_candidate_pairs(variants_df, variants_df, 0.5, block_size=10)
    partition_sizes = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert pairs.distinct().count() == 100 * 100
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_connected_components_of_chain_and_star_graphs_across_partitions(
    spark, many_tasks
):
    chain = [f"c{i}" for i in random.Random(6).sample(range(600), 600)]
    spokes = [f"s{i}" for i in range(300)]
    edges = [*zip(chain, chain[1:]), *[("hub", spoke) for spoke in spokes * 2]]
    edges += [("loop", "loop"), ("", "x"), ("half", None)]
    expected_components = [
        chain,
        ["hub", *spokes],
        ["loop"],
        ["", "x"],
        ["half"],
        ["alone"],
    ]
    sources, targets = zip(*edges)
    nodes = create_df(
        spark, node=[node for component in expected_components for node in component]
    )
    actual_components = defaultdict(list)
    for row in with_component(
        nodes, create_df(spark, a=sources, b=targets), edges_in_memory=100
    ).collect():
        actual_components[row.component].append(row.node)
    assert sorted(map(sorted, actual_components.values())) == sorted(
        map(sorted, expected_components)
    )


def test_running_totals_across_partitions(spark, many_tasks):
    values = {"large": list(range(500, 0, -1)), "small": [7], "tail": [3, 2]}
    df = create_df(
        spark,
        name=[name for name in values for _ in values[name]],
        value=sum(values.values(), []),
    )
    expected = [
        (name, value, running_total, sum(group))
        for name, group in values.items()
        for value, running_total in zip(group, accumulate(group))
    ]
    assert_rows_equal(
        with_running_totals(df, ["name"], [F.desc("value")], ["value"]), expected
    )


@pytest.mark.parametrize(
    "positions", [[5, 5, 5], [-(2**63), 0, 1, 2**63 - 1], list(range(10))]
)
def test_batches_contain_each_row_exactly_once(spark, positions):
    batches = split_into_batches(create_df(spark, position=positions), "position", 3)
    assert [row.position for batch in batches for row in batch.collect()] == positions
