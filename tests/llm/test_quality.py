"""Tests for the quality rules, the Beta prior and host-level filtering."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sellerbooks.llm.quality import (
    drop_low_quality,
    fit_beta_prior,
    with_host_verdicts,
    with_rule_failures,
)
from tests.llm.by_hand import quality_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    make_df,
    make_text,
    with_conflicting_columns,
)

HOST_SCHEMA = pa.schema({"n_docs": pa.int64(), "n_failed": pa.int64()})


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_quality_counts_match_reference(spark):
    rng = random.Random(0)
    boundary_text = f"{make_numbered_words(0, 9)} {make_numbered_words(10, 52)}\n{make_numbered_words(0, 9)}"
    texts = [
        *EDGE_CASE_TEXTS,
        make_numbered_words(0, 19),
        make_numbered_words(0, 20),
        boundary_text,
        boundary_text.replace("w51", ""),
    ]
    texts += [make_text(1, 30_000) + "\n" + make_text(1, 100), "a " * 8, "a " * 9]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(10, 60)]
    docs_df = with_conflicting_columns(
        make_df(spark, list(enumerate(texts)))
    ).withColumn("n_words", F.lit("replaced"))
    rows = collect_and_check_passthrough(with_rule_failures(docs_df))
    for row in rows:
        assert row.items() >= quality_counts(row["text"] or "").items()
    assert [row["base_failed"] for row in rows[len(EDGE_CASE_TEXTS) :][:4]] == [
        True,
        False,
        False,
        True,
    ]


def test_drops_low_quality_host_but_smoothing_retains_small_host(
    spark, as_on_a_cluster
):
    host_counts = {
        "farm": (4, 36),
        "tiny": (1, 2),
        None: (19, 1),
        **{f"good{i}": (19, 1) for i in range(12)},
    }
    good_text = make_numbered_words(0, 30)
    bad_text = "too short"
    docs = [
        (None, text, host)
        for host, (n_good, n_bad) in host_counts.items()
        for text in [good_text] * n_good + [bad_text] * n_bad
    ]
    rows = collect_and_check_passthrough(
        with_host_verdicts(
            with_rule_failures(with_conflicting_columns(make_df(spark, docs)))
        )
    )
    assert len(rows) == len(docs)
    assert Counter(row["source"] for row in rows if row["kept"]) == {
        host: n_good for host, (n_good, _) in host_counts.items() if host != "farm"
    }
    filtered_rows = collect_and_check_passthrough(
        drop_low_quality(with_conflicting_columns(make_df(spark, docs)))
    )
    assert Counter(row["source"] for row in filtered_rows) == Counter(
        row["source"] for row in rows if row["kept"]
    )
    rates = {row["source"]: row["host_failure_rate"] for row in rows}
    assert 0.05 < rates[None] < rates["tiny"] < 0.5 < 0.8 < rates["farm"] < 0.9


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(1)
    sizes = [rng.randint(1, 200) for _ in range(4000)]
    hosts = [
        (size, rng.binomialvariate(size, rng.betavariate(3, 12))) for size in sizes
    ]
    assert fit_beta_prior(make_df(spark, hosts, HOST_SCHEMA)) == pytest.approx(
        (3, 12), rel=0.1
    )


@pytest.mark.parametrize(
    ("hosts", "prior"),
    [
        ([(10, 2)], (0.4, 1.6)),
        ([(1, 0), (1, 1)], (1, 1)),
        ([(10, 2), (20, 4)], (200, 800)),
    ],
)
def test_fit_beta_prior_without_measurable_variance(spark, hosts, prior):
    assert fit_beta_prior(make_df(spark, hosts, HOST_SCHEMA)) == pytest.approx(prior)


def test_empty_input_returns_no_rows(spark):
    assert with_host_verdicts(with_rule_failures(make_df(spark, []))).collect() == []
