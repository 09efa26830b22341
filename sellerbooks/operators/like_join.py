"""Find the first catalogue row that matches each of many LIKE patterns, without a cross join.

A SKU can match a pattern only if it contains every literal substring of that pattern. One such substring
is selected as the pattern's anchor, SKUs are exploded into their substrings, and an equi-join on the anchor
produces the candidate pairs. The full pattern is then evaluated against the full SKU, so
the result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerbooks.operators.joins import Lookup
from sellerbooks.operators.partitioning import ensure_parallelism
from sellerbooks.session import checkpoint

# Each SKU yields at most this many substrings per character.
MAX_ANCHOR_LENGTH = 12
# As long as no anchor exceeds this many patterns, candidate pairs grow only linearly with the catalogue.
MAX_PATTERNS_PER_ANCHOR = 32

_CANDIDATE_ANCHORS = f"""
    array_distinct(flatten(transform(
        split(lower(pattern), '[%_]+'),
        literal -> transform(sequence(1, greatest(length(literal) - {MAX_ANCHOR_LENGTH} + 1, 1)),
                             start -> substring(literal, start, {MAX_ANCHOR_LENGTH})))))"""
_LONGEST_ANCHOR = f"array_max(transform({_CANDIDATE_ANCHORS}, x -> named_struct('size', length(x), 'text', x))).text"


def _explode_substrings(skus: DataFrame) -> DataFrame:
    """Explode each catalogue row into one row per SKU substring of up to ``MAX_ANCHOR_LENGTH`` characters."""
    return (
        ensure_parallelism(skus, "product_id")
        .filter("sku != ''")
        .selectExpr(
            "*",
            f"explode(sequence(1, least(length(sku), {MAX_ANCHOR_LENGTH}))) AS size",
        )
        .selectExpr("*", "explode(sequence(1, length(sku) - size + 1)) AS start")
        .selectExpr(*skus.columns, "substring(sku, start, size) AS anchor")
    )


def _get_first_sku_per_length(skus: DataFrame) -> DataFrame:
    """Return the first SKU of each length. Wildcard-only patterns such as ``%_%`` match on length alone."""
    first_per_length = skus.groupBy(F.length("sku")).agg(
        F.min(F.struct(*skus.columns)).alias("first")
    )
    return first_per_length.selectExpr("first.*", "'' AS anchor")


def _select_rarest_anchors(patterns: DataFrame, substrings: DataFrame) -> DataFrame:
    """Select the anchor that occurs least often in the SKUs for each pattern. Requires one extra pass."""
    candidates = patterns.selectExpr(
        "pattern", f"explode({_CANDIDATE_ANCHORS}) AS anchor"
    )
    anchor_lookup = Lookup(
        candidates.select("anchor").distinct(), ["anchor"], sized_by=candidates
    )
    counts = Lookup(
        anchor_lookup.join(substrings, "left_semi").groupBy("anchor").count(),
        ["anchor"],
        sized_by=anchor_lookup,
    )
    sort_key = F.struct(F.col("anchor") == "", F.coalesce("count", F.lit(0)), "anchor")
    return (
        counts.join(candidates)
        .groupBy("pattern")
        .agg(F.min_by("anchor", sort_key).alias("anchor"))
    )


def find_first_like_matches(
    patterns: DataFrame, products: DataFrame, sized_by: Lookup | None = None
) -> DataFrame:
    """Return the lowest matching ``product_id`` and its model for each ``pattern`` that matches a SKU, ignoring case.

    Only ``%`` and ``_`` are special characters. ``sized_by`` is a lookup of all the patterns, used as a size proxy.
    """
    patterns = patterns.select("pattern").dropna().distinct()
    skus = products.dropna(subset="sku").selectExpr(
        "product_id", "model_no", "lower(sku) AS sku"
    )
    substrings = _explode_substrings(skus)
    anchored = patterns.selectExpr("pattern", f"{_LONGEST_ANCHOR} AS anchor")
    max_patterns, min_anchor = (
        anchored.groupBy("anchor")
        .count()
        .selectExpr("max(count)", "min(anchor)")
        .first()
    )
    if max_patterns and max_patterns > MAX_PATTERNS_PER_ANCHOR:
        anchored = _select_rarest_anchors(patterns, substrings)
    if min_anchor == "":
        substrings = substrings.union(_get_first_sku_per_length(skus))
    if sized_by is not None and not sized_by.small:
        # The patterns alone may still be small enough to broadcast, which avoids shuffling the substrings.
        anchored, sized_by = checkpoint(anchored), None
    return (
        Lookup(anchored, ["anchor"], sized_by=sized_by)
        .join(substrings, "inner")
        .filter(r"sku LIKE replace(lower(pattern), '\\', '\\\\')")
        .groupBy("pattern")
        .agg(
            F.min("product_id").alias("product_id"),
            F.min_by("model_no", "product_id").alias("model_no"),
        )
    )
