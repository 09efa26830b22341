"""Tests for water-filling budget allocation and document resampling."""

from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from sellerbooks.llm.mixing import (
    assign_cyclic_weights,
    plan_mixture,
    repeat_documents,
    water_fill,
)
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_df,
    with_conflicting_columns,
)

WEIGHT_SCHEMA = pa.schema(
    {"source": pa.string(), "weight": pa.float64(), "source_size": pa.int64()}
)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, as_on_a_cluster):
    sorted_sources = ["", "B", "a", "src10", "src2", "\uffff", "😀", None]
    weights = assign_cyclic_weights(
        make_df(spark, [(0, "", source) for source in sorted_sources[::-1] * 2]),
        [1, 2, 3],
    )
    assert dict(weights.collect()) == dict(
        zip(sorted_sources, [1, 2, 3, 1, 2, 3, 1, 2])
    )


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (40, [20, 10, 10, 0, 0]),
        (1000, [30, 300, 670, 0, 0]),
        (10**6, [30, 300, 2670, 0, 0]),
    ],
    ids=[
        "no source is clamped",
        "clamping one pushes the next over its cap",
        "all are clamped",
    ],
)
def test_water_filling(spark, budget, targets):
    sources = [
        ("a", 2.0, 10),
        ("b", 1.0, 100),
        ("c", 1.0, 890),
        ("empty", 5.0, 0),
        ("unwanted", 0.0, 50),
    ]
    allocations = water_fill(
        make_df(spark, sources, WEIGHT_SCHEMA), budget, max_epochs=3
    )
    assert [row.target for row in allocations.collect()] == pytest.approx(targets)


def test_each_source_is_within_half_a_document_of_target_regardless_of_partitioning(
    spark, as_on_a_cluster
):
    counts = {"hot": 400, "middle": 100, None: 10, "unlisted": 5}
    docs = [
        (doc_id, "w " * (doc_id % 9 + 1), source)
        for source, count in counts.items()
        for doc_id in range(count)
    ]
    docs += [
        (None, None, "hot"),
        (None, "", "wordless"),
        (1, "twice here", None),
        (1, "twice here", None),
    ]
    docs = with_conflicting_columns(make_df(spark, docs))
    weights = make_df(
        spark,
        [
            ("hot", 1.0),
            ("middle", 0.5),
            ("middle", 0.5),
            (None, 1.0),
            ("wordless", None),
        ],
        WEIGHT_SCHEMA,
    )
    plan = plan_mixture(docs, weights)
    rows = collect_and_check_passthrough(plan)
    assert len(rows) == 519

    share = (1990 + 496 + 50 + 15 - 150) / 2
    for source, (target, copies) in {
        "hot": (share, {0, 1}),
        "middle": (share, {2, 3}),
        None: (150, {3}),
    }.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert {row["target"] for row in source_rows} == {target} and {
            row["copies"] for row in source_rows
        } == copies
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 4.5
    expected = Counter()
    for row in rows:
        expected[row["doc_id"], row["source"]] += row["copies"]
    assert not any(
        expected[key] for key in expected if key[1] in ("unlisted", "wordless")
    )
    mixture = repeat_documents(plan_mixture(docs.repartition(5), weights))
    assert Counter(map(tuple, mixture.select("doc_id", "source").collect())) == expected


def test_skips_long_documents_for_short_ones_at_any_sampling_fraction(spark):
    epochs = {
        "a little": 0.1,
        "half": 0.5,
        "nearly all": 0.95,
        "just over": 1.04,
        "nearly thrice": 2.9,
    }
    lengths = [700] * 4 + [90] * 8 + list(range(1, 41))
    doc_specs = enumerate(product(epochs, lengths))
    docs = make_df(
        spark,
        [(doc_id, "w " * length, source) for doc_id, (source, length) in doc_specs],
    )
    plan = plan_mixture(
        docs,
        make_df(spark, list(epochs.items()), WEIGHT_SCHEMA),
        sum(epochs.values()) / len(epochs),
    )
    rows = plan.collect()
    for source, target_epochs in epochs.items():
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target_epochs * sum(lengths), rel=0.02
        )
        assert {row.copies for row in source_rows} == {
            int(target_epochs),
            int(target_epochs) + 1,
        }


def test_rounds_to_nearest_document_when_all_documents_are_long(spark):
    docs = make_df(
        spark, [(doc_id, "w " * 100, source) for source in "ab" for doc_id in range(10)]
    )
    plan = plan_mixture(docs, make_df(spark, [("a", 0.29), ("b", 1.71)], WEIGHT_SCHEMA))
    assert dict(plan.groupBy("source").sum("taken").collect()) == {"a": 300, "b": 1700}


def test_single_long_document_is_sampled_once(spark):
    docs = make_df(spark, [(0, "word\t" * 200_000, "only")])
    assert plan_mixture(docs, assign_cyclic_weights(docs, [1])).select(
        "size", "copies"
    ).collect() == [(200_000, 1)]


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mixture(
            make_df(spark, []), assign_cyclic_weights(make_df(spark, []), [1])
        ).collect()
        == []
    )
