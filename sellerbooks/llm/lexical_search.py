"""Top-k BM25 retrieval for each item in a query set, scoring equivalent documents only once.

1. Reduce each document to a *bag* of words: its frequency for each query term, plus its length norm.
2. Group documents with identical bags, since they score the same for every item. Bags are sorted by hash and compared
   in full when hashes match, so grouping is exact. Duplicates and most near duplicates of a text share a group.
3. Score each group once. Every task emits its top groups for each item.
4. Expand the top groups into their member documents, by ascending id.

A *term* is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Scores are integers, so
they do not depend on summation order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerbooks.llm.arrays import flatten_bytes, lengths_to_offsets, portions
from sellerbooks.llm.frames import settle
from sellerbooks.llm.text import or_empty
from sellerbooks.operators.running_totals import with_running_totals

ITEM_BYTES_PER_BLOCK = 8 << 20

_BYTES_PER_ITEM_ID = 64
_TEXT_BYTES_PER_BATCH = 2 << 20
_PRODUCTS_PER_BATCH = 1 << 19
# Byte translation table that lowercases A to Z and maps term separators to spaces.
_TERM_BYTES = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in fixed-point integer arithmetic.

    Attributes:
        saturation_tenths: k1 scaled by 10. Higher values give repeated terms more weight.
        length_percent: b scaled by 100. Controls the strength of document length normalization.
    """

    saturation_tenths: int = 8
    length_percent: int = 75

    def weight(self, n_docs: int, doc_freq: int) -> int:
        """Return a term's inverse document frequency (IDF), scaled by 1000."""
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def norm(self, length_col: str, n_docs: int, n_corpus_terms: int) -> Column:
        """Return the length norm, which is 100 for a document with the mean number of terms."""
        scaled = (
            f"CAST({length_col} AS decimal(12, 0)) * {self.length_percent * n_docs}BD"
        )
        return F.expr(
            f"{100 - self.length_percent} + {scaled} DIV {max(n_corpus_terms, 1)}BD"
        )

    def gains(
        self, idf: np.ndarray, term_freqs: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        """Return each term's contribution to a document's score, per occurrence of the term in the query."""
        return idf * (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.saturation_tenths * norms)
        )


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths())


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into terms. The resulting lists may contain empty strings."""
    data, offsets = flatten_bytes(texts)
    normalized = pa.py_buffer(data.tobytes().translate(_TERM_BYTES))
    return pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> dict[str, pa.Array]:
    """Return each text's length (``n_terms``), sorted vocabulary ids (``terms``) and term frequencies (``counts``)."""
    terms = _tokenize(texts)
    text_indices = _parent_indices(terms)
    term_ids = pc.index_in(terms.values, vocabulary).fill_null(-1).to_numpy()
    pairs, counts = np.unique(
        (text_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return {
        "n_terms": pa.array(
            np.bincount(
                text_indices[pc.binary_length(terms.values).to_numpy() > 0],
                minlength=len(texts),
            )
        ),
        "terms": pa.ListArray.from_arrays(offsets, pairs.astype(np.int32)),
        "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    }


def count_document_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return ``doc_id``, ``n_terms``, ``terms`` and ``counts`` for documents with any term, in vocabulary or not."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in portions(
                pc.binary_length(batch["text"]), _TEXT_BYTES_PER_BATCH
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        **_count_terms(batch["text"][rows], vocab_bc.value),
                    }
                )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_terms long, terms array<int>, counts array<int>"
    return docs.mapInArrow(count_partition_terms, schema).filter("n_terms > 0")


def group_identical_bags(bags: DataFrame, k: int) -> DataFrame:
    """Return one row per distinct ``norm``, ``terms`` and ``counts``, with its ``k`` smallest ids as ``members``.

    Later members cannot reach an item's top ``k``. Spark applies the limit in every task before the shuffle, so the
    window receives few rows even for very large groups.
    """
    bag_cols = ["norm", "terms", "counts"]
    rank_window = Window.partitionBy("bag_hash", *bag_cols).orderBy(
        F.asc_nulls_last("doc_id")
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bags.filter("size(terms) > 0")
        .withColumn("bag_hash", F.xxhash64(*bag_cols))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .withColumn(
            "members", F.collect_list(F.struct("doc_id")).over(group_window)["doc_id"]
        )
        .filter("place = 1")
        .select(*bag_cols, "members")
    )


class _Scorer:
    """Scores document groups against a block of items, using an inverted index from terms to items."""

    def __init__(self, item_bags: dict[str, pa.Array], idf: np.ndarray, bm25: Bm25):
        term_ids = item_bags["terms"].values.to_numpy()
        term_order = np.argsort(term_ids, kind="stable")
        self.n_items = len(item_bags["terms"])
        self._weights, self._formula = idf, bm25
        self._items = _parent_indices(item_bags["terms"])[term_order]
        self._repeats = item_bags["counts"].values.to_numpy()[term_order]
        self._n_postings = np.bincount(term_ids, minlength=len(idf))
        self._first_postings = lengths_to_offsets(self._n_postings)

    def portions(self, groups: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Split the groups into chunks that can be scored in bounded memory."""
        n_products = np.full(len(groups), self.n_items)
        np.add.at(
            n_products,
            _parent_indices(groups["terms"]),
            self._n_postings[groups["terms"].flatten().to_numpy()],
        )
        return (
            groups[rows] for rows in portions(pa.array(n_products), _PRODUCTS_PER_BATCH)
        )

    def scores(self, groups: pa.RecordBatch) -> np.ndarray:
        """Return the score matrix, with one row per group and one column per item."""
        group_indices = _parent_indices(groups["terms"])
        term_ids = groups["terms"].flatten().to_numpy()
        term_freqs = groups["counts"].flatten().to_numpy().astype(np.int64)
        term_scores = self._formula.gains(
            self._weights[term_ids],
            term_freqs,
            groups["norm"].to_numpy()[group_indices],
        )
        fanout = self._n_postings[term_ids]
        postings = np.arange(fanout.sum()) + np.repeat(
            self._first_postings[term_ids] - lengths_to_offsets(fanout)[:-1], fanout
        )
        flat_indices = (
            np.repeat(group_indices * self.n_items, fanout) + self._items[postings]
        )
        scores = np.zeros(len(groups) * self.n_items, np.int64)
        np.add.at(
            scores,
            flat_indices,
            np.repeat(term_scores, fanout) * self._repeats[postings],
        )
        return scores.reshape(len(groups), self.n_items)


def _top_k_per_item(hits: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """Keep the top ``k`` groups per item. Their ``k`` first members outrank every member of the other groups."""
    sort_keys = [
        ("item_no", "ascending"),
        ("score", "descending"),
        ("first_id", "ascending"),
    ]
    ranked = pa.concat_batches(hits).sort_by(sort_keys)
    item_indices = ranked["item_no"].to_numpy()
    return ranked.filter(
        np.arange(len(item_indices)) - np.searchsorted(item_indices, item_indices) < k
    )


def _score_partition(
    batches: Iterator[pa.RecordBatch], scorer: _Scorer, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` groups per item within one partition."""
    hits = []
    n_hits = 0
    min_scores = np.ones(scorer.n_items, np.int64)
    for groups in (chunk for batch in batches for chunk in scorer.portions(batch)):
        scores = scorer.scores(groups)
        if len(groups) >= k:
            min_scores = np.maximum(min_scores, np.partition(scores, -k, axis=0)[-k])
        rows, item_indices = np.nonzero(scores >= min_scores)
        members = groups["members"].take(rows)
        columns = {
            "item_no": item_indices,
            "score": scores[rows, item_indices],
            "first_id": pc.list_element(members, 0),
        }
        hits.append(pa.record_batch({**columns, "members": members}))
        if (n_hits := n_hits + len(rows)) > 2 * k * scorer.n_items:
            hits, n_hits = [_top_k_per_item(hits, k)], 0
    if hits:
        yield _top_k_per_item(hits, k)


def _search_block(docs: DataFrame, items: pa.Table, k: int, bm25: Bm25) -> DataFrame:
    spark = docs.sparkSession
    item_texts = items["text"].combine_chunks()
    vocabulary = pc.unique(_tokenize(item_texts).values)
    vocabulary = vocabulary.filter(pc.not_equal(vocabulary, ""))
    bags = settle(count_document_terms(docs, vocabulary))

    n_docs, n_terms = bags.selectExpr("count(*)", "coalesce(sum(n_terms), 0)").first()
    doc_freqs = (
        bags.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    idf = np.zeros(len(vocabulary), np.int64)
    idf[doc_freqs["term"].to_numpy()] = [
        bm25.weight(n_docs, count) for count in doc_freqs["count"].to_pylist()
    ]
    index_bc = spark.sparkContext.broadcast((_count_terms(item_texts, vocabulary), idf))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _score_partition(batches, _Scorer(*index_bc.value, bm25), k)

    id_type = dict(docs.dtypes)["doc_id"]
    rank_window = Window.partitionBy("item_no").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    item_ids = spark.createDataFrame(
        pa.table({"item_no": np.arange(len(items)), "item_id": items["item_id"]})
    )
    return (
        group_identical_bags(
            bags.withColumn("norm", bm25.norm("n_terms", n_docs, n_terms)), k
        )
        .mapInArrow(
            score_batches,
            f"item_no long, score long, first_id {id_type}, members array<{id_type}>",
        )
        .select("item_no", "score", F.explode("members").alias("doc_id"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .join(F.broadcast(item_ids), "item_no")
        .select("item_id", "rank", "doc_id", "score")
    )


def _item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield deduplicated items in one or more blocks. A block may exceed ``block_bytes`` by less than its last item."""
    items = settle(
        items.distinct().withColumn(
            "size", F.octet_length("text").cast("long") + _BYTES_PER_ITEM_ID
        )
    )
    if (items.select(F.sum("size")).first()[0] or 0) <= block_bytes:
        yield items.toArrow()
        return
    running_totals = with_running_totals(
        items.withColumn("set", F.lit(0)), ["set"], ["item_id", "text"], ["size"]
    )
    blocks = settle(
        running_totals.withColumn(
            "block", F.expr(f"(running_size - size) DIV {block_bytes}")
        )
    )
    for [block_id] in blocks.select("block").distinct().collect():
        yield blocks.filter(F.col("block") == block_id).toArrow()


def search_top_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = ITEM_BYTES_PER_BLOCK,
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    Ties are broken by ascending id, nulls last. A term counts once per occurrence in the item. Null and empty texts
    have no terms: such items match nothing, and such documents are excluded from the corpus statistics. Texts are
    never truncated. Rows of ``docs`` are not deduplicated. Rows of ``items`` are, and different texts that share an
    item id are ranked separately. If either input is empty, the result is empty. Other columns are ignored.

    Args:
        docs: The corpus.
        items: The query set.
        k: The maximum number of documents to return per item.
        bm25: The BM25 parameters.
        id_col: The document id column.
        text_col: The document text column.
        item_id_col: The item id column.
        item_text_col: The item text column.
        block_bytes: The size limit for each block of items broadcast to the executors. The corpus is scanned once per
            block, and the block size does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    docs = docs.select(id_col, or_empty(text_col)).toDF("doc_id", "text")
    items = items.select(item_id_col, or_empty(item_text_col)).toDF("item_id", "text")
    block_results = (
        _search_block(docs, block, k, bm25)
        for block in _item_blocks(items, block_bytes)
    )
    return reduce(DataFrame.union, map(settle, block_results))
