"""Test the sweep-based URL filter against brute-force matching of every rule to every URL."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from sellerbooks.llm.url_filter import with_url_verdicts
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_df,
    with_conflicting_columns,
)

URL_SCHEMA = pa.schema({"url": pa.string()})
RULE_SCHEMA = pa.schema(
    {"host": pa.string(), "path": pa.string(), "verdict": pa.string()}
)


def test_edge_case_urls_and_rules(spark):
    rules = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        ("any.org", None, "allow"),
    ]
    rules += [
        ("tie.com", "/", "allow"),
        ("tie.com", "/", "block"),
        (None, "/", "allow"),
        ("com", "/", None),
    ]
    expected = {
        "https://WWW.Example.NET/en/A?b=/c#d": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net/EN/"
        + "x" * 100_000: ("example.net", "/EN/" + "x" * 100_000, "net/", "block"),
        "https://example.net?next=http://a.org/": ("example.net", "", None, "review"),
        "ftp://É.any.org": ("É.any.org", "", "any.org", "allow"),
        "http://tie.com/\n": ("tie.com", "/\n", "tie.com/", "block"),
        "http://other.com/": ("other.com", "/", None, "review"),
        "example.net/en/": ("", "", None, "review"),
        "": ("", "", None, "review"),
        None: ("", "", None, "review"),
    }
    urls_df = with_conflicting_columns(
        make_df(spark, [(url,) for url in expected] * 2, URL_SCHEMA)
    ).withColumn("host", F.lit(0))
    rows = collect_and_check_passthrough(
        with_url_verdicts(urls_df, make_df(spark, rules, RULE_SCHEMA), default="review")
    )
    assert len(rows) == 2 * len(expected)
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in rows
    } == expected


def test_deeply_nested_rules_across_partitions(spark, as_on_a_cluster):
    rng = random.Random(0)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        suffix = "y" * rng.choice([0, rng.randrange(90)])
        return host, "/" + "".join(rng.choices("x/😀", k=rng.randrange(4))) + suffix

    rules = {make_host_and_path(): rng.choice(["allow", "block"]) for _ in range(500)}
    urls_df = make_df(
        spark,
        [("http://" + "".join(make_host_and_path()),) for _ in range(1500)],
        URL_SCHEMA,
    )
    rows = with_url_verdicts(
        urls_df,
        make_df(
            spark, [(*rule, verdict) for rule, verdict in rules.items()], RULE_SCHEMA
        ),
    ).collect()
    assert len(rows) == 1500
    for row in rows:
        matching_rules = [
            rule
            for rule in rules
            if f".{row.host}".endswith(f".{rule[0]}") and row.path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        assert (row.rule, row.verdict) == (
            ("".join(longest_match), rules[longest_match])
            if longest_match
            else (None, "allow")
        )


def test_handles_empty_rules_or_urls(spark):
    result_df = with_url_verdicts(
        make_df(spark, [("http://a/b",)], URL_SCHEMA), make_df(spark, [], RULE_SCHEMA)
    )
    assert result_df.collect() == [("http://a/b", "a", "/b", None, "allow")]
    assert (
        with_url_verdicts(
            make_df(spark, [], URL_SCHEMA),
            make_df(spark, [("a", "/", "block")], RULE_SCHEMA),
        ).collect()
        == []
    )
