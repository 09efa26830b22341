"""Near-duplicate removal with SimHash: similar texts get fingerprints with a small Hamming distance."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sellerbooks.llm.frames import join_lookup, temp_column_name, settle
from sellerbooks.llm.hamming_search import BITS, find_hamming_edges
from sellerbooks.llm.text import or_empty, text_hash
from sellerbooks.operators.components import with_component

# Matches the seed of Spark's built-in ``xxhash64``.
HASH_SEED = 42


def _fingerprint(content: bytes, shingle_words: int) -> bytes:
    words = content.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in over half of the XXH64 hashes of its ASCII-lowercased word shingles.

    Every occurrence of a shingle counts. A text shorter than a shingle forms one shingle; one without words gets 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(contents: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    _fingerprint(item.as_py(), shingle_words) for item in contents
                ),
                "<i8",
            )
        )

    return compute_fingerprints(or_empty(text).cast("binary"))


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each distinct text's ``fingerprint`` and its component leader's ``component_id`` and ``leader_key``."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )
    texts = settle(
        docs.select(
            F.col(id_col).alias("doc_id"),
            text_hash(text_col).alias("key"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
        .groupBy("key", "fingerprint")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    edges = find_hamming_edges(
        settle(texts.select("fingerprint").distinct()), max_distance
    )
    texts = settle(
        with_component(
            texts.withColumn("node", F.hex("fingerprint")),
            edges.select(*map(F.hex, edges)),
        )
    )
    leader = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    leaders = texts.groupBy("component").agg(
        leader["doc_id"].alias("component_id"), leader["key"].alias("leader_key")
    )
    texts_with_leader = join_lookup(
        texts, settle(leaders), {"component": F.col("component")}, grows=True
    )
    return settle(
        texts_with_leader.select("key", "fingerprint", "component_id", "leader_key")
    )


def with_simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add the 64-bit ``fingerprint`` and ``component_id``, the smallest id in the document's connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null and empty texts have fingerprint 0
    and are matched like any other. Null ids are skipped, so ``component_id`` is null only if all ids in the component
    are null. Duplicate rows are preserved, and empty input yields empty output. Texts are never truncated.
    """
    components = _find_components(docs, shingle_words, max_distance, id_col, text_col)
    return join_lookup(
        docs, components.drop("leader_key"), {"key": text_hash(text_col)}, grows=True
    )


def drop_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``with_simhash_components`` component: the one with the smallest id, nulls last.

    Ties are broken by text hash and then by the other columns. Exact duplicate rows are deduplicated too.
    """
    components = _find_components(docs, shingle_words, max_distance, id_col, text_col)
    join_key_col, leader_key_col, leader_id_col, order_col = (
        temp_column_name() for _ in range(4)
    )
    leaders = (
        components.filter("key = leader_key")
        .select("key", "component_id")
        .toDF(leader_key_col, leader_id_col)
    )
    # This key lets the join and the deduplication window share a partitioning, and avoids skew from identical texts.
    doc_join_key = F.struct(F.col(id_col).alias("id"), text_hash(text_col).alias("key"))
    leader_join_key = F.struct(
        F.col(leader_id_col).alias("id"), F.col(leader_key_col).alias("key")
    )
    tiebreaker = F.to_json(F.struct("*").dropFields(text_col))
    return (
        docs.select("*", doc_join_key.alias(join_key_col), tiebreaker.alias(order_col))
        .join(
            leaders.hint("merge"), F.col(join_key_col) == leader_join_key, "left_semi"
        )
        .withColumn(
            order_col,
            F.row_number().over(Window.partitionBy(join_key_col).orderBy(order_col)),
        )
        .filter(F.col(order_col) == 1)
        .drop(join_key_col, order_col)
    )
