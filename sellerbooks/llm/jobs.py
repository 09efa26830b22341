"""Corpus operators configured with production parameters. Each job takes a SparkSession and a data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.llm.frames import settle
from sellerbooks.llm.html_extraction import with_main_text
from sellerbooks.llm.lexical_search import search_top_documents
from sellerbooks.llm.line_dedup import (
    LineDedupRule,
    count_lines,
    remove_lines,
    with_repeated_lines,
)
from sellerbooks.llm.merkle import build_manifest
from sellerbooks.llm.mixing import assign_cyclic_weights, plan_mixture
from sellerbooks.llm.piece_codec import decode_piece_ids, with_piece_ids
from sellerbooks.llm.piece_model import load_piece_model
from sellerbooks.llm.quality import with_host_verdicts, with_rule_failures
from sellerbooks.llm.sharding import build_group_edges, with_shards
from sellerbooks.llm.simhash import with_simhash_components
from sellerbooks.llm.suffix_dedup import remove_spans_as_bytes, with_repeated_spans
from sellerbooks.llm.text import or_empty, text_hash
from sellerbooks.llm.token_counts import with_token_counts
from sellerbooks.llm.url_filter import ALLOW, BLOCK, with_url_verdicts

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512
REPEAT_BYTES = 100
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 24
RECORD_HEADER_BYTES = 8
HITS_PER_ITEM = 10
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BOILERPLATE = LineDedupRule(min_count=10, once_per_document=True, keep_first=False)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation set: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = with_main_text(read_pages(spark, data_dir))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    encoded = with_piece_ids(
        read_documents(spark, data_dir).withColumn("text_key", text_hash("text")), model
    )
    round_trip = text_hash(decode_piece_ids("ids", model)) == F.col("text_key")
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 100+ bytes that occur earlier in the corpus, and hash the remaining bytes."""
    spans = F.col("repeated_spans")
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return with_repeated_spans(read_documents(spark, data_dir), REPEAT_BYTES).select(
        "doc_id",
        F.octet_length(or_empty("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(remove_spans_as_bytes("text", spans), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its source's failure rate, and whether it passes the filter."""
    evaluated = with_rule_failures(
        read_documents(spark, data_dir).select("doc_id", "source", "text")
    )
    return with_host_verdicts(settle(evaluated.drop("text"))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule_failed",
        "host_failure_rate",
        "host_rejected",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's copy count in a corpus-sized data mixture, capped at three epochs per source."""
    docs = read_documents(spark, data_dir)
    plan = plan_mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = spark.tvf.inline(rule_array).toDF("host", "path", "verdict")
    return with_url_verdicts(read_pages(spark, data_dir), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clustered = with_simhash_components(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clustered.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag documents that exceed the context window."""
    docs = read_documents(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(or_empty("text")).cast("long")
    )
    counts = with_token_counts(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts.

    ``law`` is the balancing metric. ``grown_shard`` is null because changing the shard count requires a new plan.
    """
    text = or_empty("text")
    docs = settle(
        read_documents(spark, data_dir).select(
            "doc_id",
            (F.octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
            F.crc32(text).alias("text_crc32"),
            text_hash(text).alias("text_key"),
        )
    )
    return with_shards(
        docs.drop("text_key"), build_group_edges(docs, "text_key"), N_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten BM25 matches for each benchmark item, as candidates for contamination checks."""
    return search_top_documents(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir), HITS_PER_ITEM
    )


def corpus_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle tree over all document columns, with one subroot per language."""
    return build_manifest(read_documents(spark, data_dir), MANIFEST_FIELDS)


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that occur in at least nine other documents, and hash the remaining text."""
    return with_repeated_lines(read_documents(spark, data_dir), BOILERPLATE).select(
        "doc_id",
        count_lines("text").alias("n_lines"),
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2(or_empty(remove_lines("text")), 256).alias("kept_sha256"),
    )
