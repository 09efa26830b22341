"""Exact trigram similarity join that uses prefix filtering to avoid a cross join.

Each text's trigrams are sorted by ascending document frequency. Two sufficiently similar texts must then share
several trigrams in the prefixes of their sorted lists (Wang, Li and Feng, "Can we beat the prefix filtering?",
2012). Combinations of prefix trigrams serve as join keys, and each candidate pair is verified on the full texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerbooks.operators.joins import Lookup
from sellerbooks.session import checkpoint

# Approximate number of texts per block on each side when a join key is split across tasks.
BLOCK_SIZE = 256
# Maximum trigram counts at which a text uses three-trigram and two-trigram join keys, respectively.
_MAX_SIZE_FOR_TRIPLES = 24
_MAX_SIZE_FOR_PAIRS = 96
_ROUNDING_TOLERANCE = 1e-9


def _trigrams_sql(text_col: str) -> str:
    return f"array_distinct(regexp_extract_all(upper(trim({text_col})), '(?s)(?=(...)).', 1))"


def _get_size_bands(threshold: float) -> list[tuple[int, int, int]]:
    """Return (min size, max size, trigrams per key) bands, where size is the trigram count of a pair's larger text.

    Longer keys yield fewer candidates, but short texts may share few trigrams and long texts have too many combinations.
    """
    short_text_bands = [
        (int(1 / threshold), 1),
        (min(int(2 / threshold), _MAX_SIZE_FOR_PAIRS), 2),
    ]
    bands, min_size = [], 1
    for max_size, key_length in [
        *short_text_bands,
        (_MAX_SIZE_FOR_TRIPLES, 3),
        (_MAX_SIZE_FOR_PAIRS, 2),
        (2**31 - 1, 1),
    ]:
        if max_size >= min_size:
            bands.append((min_size, max_size, key_length))
            min_size = max_size + 1
    return bands


def _with_trigrams_by_frequency(texts: DataFrame) -> DataFrame:
    """Add each text's distinct ``trigrams``, sorted by ascending document frequency."""
    trigrams = checkpoint(
        texts.selectExpr("*", f"explode({_trigrams_sql('text')}) AS trigram")
    )
    return checkpoint(
        Lookup(trigrams.groupBy("trigram").count(), ["trigram"])
        .join(trigrams)
        .groupBy(*texts.columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "trigram")))["trigram"].alias(
                "trigrams"
            )
        )
    )


def _generate_join_keys(texts: DataFrame, threshold: float) -> DataFrame:
    """Generate join keys for each text as the larger of a pair, and as the smaller in every compatible size band."""
    bands = ", ".join(
        f"struct({min_size}, {max_size}, {key_length})"
        for min_size, max_size, key_length in _get_size_bands(threshold)
    )
    min_overlap = f"if(is_larger, size * {threshold}D, (size + greatest(size, least)) * {threshold / (1 + threshold)}D)"
    keyed = (
        texts.selectExpr(
            "*",
            "size(trigrams) AS size",
            f"inline(array({bands})) AS (least, top, depth)",
        )
        .selectExpr("*", "explode(array(true, false)) AS is_larger")
        .filter(f"size <= top AND size >= least * if(is_larger, 1, {threshold}D)")
        .selectExpr("*", f"size - int(ceil({min_overlap})) AS spare", "0 AS at")
        .withColumn("key", F.expr("xxhash64(least, is_left = is_larger)"))
    )
    for step in range(1, 4):
        next_positions = f"sequence(at + 1, least(spare, size - depth) + {step})"
        keyed = keyed.withColumn(
            "at", F.expr(f"explode(if(depth >= {step}, {next_positions}, array(0)))")
        )
        keyed = keyed.withColumn("key", F.expr("xxhash64(key, get(trigrams, at - 1))"))
    return keyed.select("key", "is_left", "text")


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return a (``left_text``, ``right_text``) row for each join key a pair shares. Skewed keys are split across tasks."""
    texts = (
        left.selectExpr("true", "*")
        .union(right.selectExpr("false", "*"))
        .toDF("is_left", "text")
    )
    keyed = _generate_join_keys(
        _with_trigrams_by_frequency(texts.distinct()), threshold - _ROUNDING_TOLERANCE
    )
    block_counts = keyed.groupBy("key").agg(
        F.expr(f"int(ceil(count_if(is_left) / {block_size})) AS left_blocks"),
        F.expr(f"int(ceil(count_if(NOT is_left) / {block_size})) AS right_blocks"),
    )
    block_counts = checkpoint(
        block_counts.filter("left_blocks > 0 AND right_blocks > 0")
    )
    matched = checkpoint(Lookup(block_counts, ["key"]).join(keyed, "inner"))

    def build_salted_side(side: str, other_side: str) -> DataFrame:
        return matched.filter(F.col("is_left") == (side == "left")).selectExpr(
            "key",
            f"text AS {side}_text",
            f"pmod(hash(text), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
        )

    pairs = build_salted_side("left", "right").join(
        build_salted_side("right", "left").hint("merge"),
        ["key", "left_block", "right_block"],
    )
    return pairs.select("left_text", "right_text")


def similarity_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of ``left`` and ``right`` texts whose ``similarity`` is at least ``threshold``.

    Each input must have a single column, whose name is preserved. Similarity is the Jaccard index of the trigram
    sets, ignoring case and leading or trailing spaces. Texts shorter than three characters never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    trigram_sets = (
        f"struct({_trigrams_sql('left_text')}, {_trigrams_sql('right_text')})"
    )
    return (
        generate_candidate_pairs(left, right, threshold)
        .distinct()
        .selectExpr("*", f"inline(array({trigram_sets})) AS (a, b)")
        .selectExpr(
            "left_text",
            "right_text",
            "size(array_intersect(a, b)) / size(array_union(a, b)) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
        .toDF(*left.columns, *right.columns, "similarity")
    )
