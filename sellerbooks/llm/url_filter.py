"""URL allow and block rules, matched with a sort-merge range join using only DataFrame operations.

With its labels reversed, a host is a prefix of all its subdomains, e.g. ``net.example.`` of ``net.example.www.``.
Keys with a given prefix form an interval, and these intervals are either nested or disjoint. Rules and URLs can
therefore be sorted together, and one sweep-line pass finds the stack of active rules for each URL. The first pass
matches hosts, and the second matches paths under each matched host. Neither side of the join has to be small.
"""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerbooks.llm.frames import join_lookup, settle
from sellerbooks.llm.text import ascii_lower, or_empty, url_host, url_path
from sellerbooks.operators.running_totals import with_running_totals

ALLOW, BLOCK = "allow", "block"

# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"
_BITS_PER_WORD = 60


def _host_key(host: Column | str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host_key: Column | str, path: Column | str) -> Column:
    return F.concat(host_key, F.lit("/"), path)


def with_prefix_stack(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the distinct ``probes`` whose ``key`` starts with a ``prefix``, with a ``stack`` of matches, longest last.

    The prefixes on a stack all differ in length, so a stack is stored as a bitset with one bit per distinct prefix
    length. Entering an interval sets its bit and leaving it clears the bit. This makes the sweep a running sum,
    which each range of sorted events computes independently from the total of the preceding ranges.
    """
    prefixes = prefixes.select("prefix").distinct()
    lengths = sorted(
        row[0] for row in prefixes.select(F.length("prefix")).distinct().collect()
    ) or [0]
    lengths_by_col = {
        f"bits{i}": F.lit(list(chunk))
        for i, chunk in enumerate(batched(lengths, _BITS_PER_WORD))
    }

    def encode_length(bit_lengths: Column) -> Column:
        position = F.array_position(bit_lengths, F.length("prefix")).cast("int")
        return F.when(
            position > 0,
            F.call_function("shiftleft", F.lit(1).cast("long"), position - 1),
        ).otherwise(0)

    def decode_active_lengths(bitset_col: str) -> Column:
        return F.filter(
            lengths_by_col[bitset_col],
            lambda _, index: F.bit_get(f"running_{bitset_col}", index) == 1,
        )

    start = F.col("prefix").cast("binary")
    boundary_events = prefixes.withColumn("step", F.explode(F.lit([1, -1]))).select(
        F.when(F.col("step") == 1, start)
        .otherwise(F.concat(start, F.lit(_UPPER_BOUND_SENTINEL)))
        .alias("position"),
        F.lit(False).alias("is_probe"),
        *[
            (F.col("step") * encode_length(bit_lengths)).alias(name)
            for name, bit_lengths in lengths_by_col.items()
        ],
    )
    probe_events = probes.withColumns(
        {
            "position": F.col("key").cast("binary"),
            "is_probe": F.lit(True),
            **dict.fromkeys(lengths_by_col, F.lit(0)),
        }
    )
    # Append the probe columns to the sort order so that a hot key is split across ranges.
    order_cols = ["position", "is_probe", *probes.columns]
    events = with_running_totals(
        probe_events.unionByName(boundary_events, allowMissingColumns=True),
        [],
        order_cols,
        list(lengths_by_col),
    )
    stack = F.transform(
        F.concat(*map(decode_active_lengths, lengths_by_col)),
        lambda length: F.left("key", length),
    )
    return (
        events.filter("is_probe")
        .select(*probes.columns, stack.alias("stack"))
        .filter(F.size("stack") > 0)
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.filter(F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(ascii_lower("host").alias("host"), or_empty("path").alias("path"))
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
        .select(
            _host_key("host").alias("host_key"),
            _path_key(_host_key("host"), "path").alias("path_key"),
            F.concat("host", "path").alias("rule"),
            F.when(F.col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
        )
    )


def with_url_verdicts(
    df: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and the resulting ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest rule takes precedence, then the longer host, then ``block``. If
    no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. A rule with a null path matches every path. Rules
    with a null host or a verdict other than allow or block are ignored. Duplicate rows are preserved, rules are
    deduplicated, and either input may be empty. URLs are never truncated.
    """
    url_parts = {"host": url_host(url_col), "path": url_path(url_col)}
    rules = settle(_normalize_rules(rules))
    distinct_urls = settle(
        df.select(*[value.alias(name) for name, value in url_parts.items()]).distinct()
    )

    hosts = distinct_urls.select("host").distinct().withColumn("key", _host_key("host"))
    host_stacks = with_prefix_stack(hosts, rules.selectExpr("host_key AS prefix")).drop(
        "key"
    )
    paths = (
        join_lookup(distinct_urls, settle(host_stacks), {"host": F.col("host")})
        .select("host", "path", F.explode("stack").alias("ruled_host"))
        .select("host", "path", _path_key("ruled_host", "path").alias("key"))
    )
    path_stacks = with_prefix_stack(paths, rules.selectExpr("path_key AS prefix"))
    precedence = F.struct(F.length("rule"), F.length("host_key"))
    best_matches = (
        join_lookup(path_stacks, rules, {"path_key": F.element_at("stack", -1)})
        .groupBy("host", "path")
        .agg(
            F.max_by("rule", precedence).alias("rule"),
            F.max_by("verdict", precedence).alias("verdict"),
        )
    )
    return join_lookup(
        df,
        settle(best_matches),
        url_parts,
        lambda matched: {
            **url_parts,
            "rule": matched["rule"],
            "verdict": F.coalesce(matched["verdict"], F.lit(default)),
        },
    )
