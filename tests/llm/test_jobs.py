"""Tests that compare each job's output on the sample tables with a reference implementation."""

import hashlib
import html
import re
import zlib
from collections import Counter
from functools import partial
from itertools import combinations
from operator import itemgetter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sellerbooks.llm import jobs, jobs_sql
from sellerbooks.llm.merkle import build_inclusion_proofs
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.by_hand import (
    hamming_distance,
    merkle_leaf,
    merkle_proofs,
    quality_counts,
    removed_byte_masks,
    simhash,
    reference_connected_components,
)
from tests.llm.shards_by_hand import reference_shard_assignments


def read(data_dir, table_name) -> list[dict]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def check_page_texts(result, data_dir):
    expected = []
    for page in read(data_dir, "pages"):
        [article] = re.findall("<article>(.*)</article>", page["html"], re.DOTALL)
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(result, expected)


def check_piece_encodings(result, data_dir):
    tokenizer = SentencePieceProcessor(
        model_file=str(jobs.resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    encoded = {
        doc["doc_id"]: tokenizer.encode(doc["text"])
        for doc in read(data_dir, "documents")
    }
    assert_rows_equal(
        result, [(doc_id, ids, len(ids), True) for doc_id, ids in encoded.items()]
    )


def check_repeated_passages(result, data_dir):
    docs, expected = read(data_dir, "documents"), []
    for doc, removed in zip(
        docs, removed_byte_masks([doc["text"] for doc in docs], 100)
    ):
        retained_bytes = np.frombuffer(doc["text"].encode(), np.uint8)[~removed]
        n_spans = np.count_nonzero(np.diff(removed, prepend=False) & removed)
        expected.append(
            (
                doc["doc_id"],
                len(removed),
                removed.sum(),
                n_spans,
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_rows_equal(result, expected)


def check_quality_verdicts(result, data_dir):
    counts = {
        doc["doc_id"]: quality_counts(doc["text"])
        for doc in read(data_dir, "documents")
    }
    expected = [
        (doc_id, *metrics.values(), not metrics["base_failed"])
        for doc_id, metrics in counts.items()
    ]
    assert_rows_equal(result.select("doc_id", *quality_counts(""), "kept"), expected)


def check_source_mixture(result, data_dir):
    rows = result.collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for doc in read(data_dir, "documents"):
        sizes[doc["source"]] += quality_counts(doc["text"])["n_words"]
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted(sizes))}
    targets = {
        source: sizes.total() * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in rows if row.source == source) / 2
        )
        assert sampled_sizes[source] == pytest.approx(target, rel=0.02)


def check_by_sql(sql, result, data_dir):
    connection = duckdb.connect()
    for name in ("pages", "documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    assert_matches_sql(result, connection, sql)


def check_simhash_components(result, data_dir):
    fingerprints = {
        doc["doc_id"]: simhash(doc["text"]) for doc in read(data_dir, "documents")
    }
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[src], fingerprints[dst]) <= 2
    ]
    components = reference_connected_components(fingerprints, edges)
    assert_rows_equal(
        result,
        [
            (doc_id, f"{value:016x}", components[doc_id])
            for doc_id, value in fingerprints.items()
        ],
    )


def check_token_counts(result, data_dir):
    tokenizer = Tokenizer.from_file(
        str(jobs.resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    counts = [
        (doc, len(tokenizer.encode(doc["text"]))) for doc in read(data_dir, "documents")
    ]
    assert_rows_equal(
        result,
        [
            (doc["doc_id"], len(doc["text"].encode()), count, count > 512)
            for doc, count in counts
        ],
    )


def check_document_shards(result, data_dir):
    rows = result.collect()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in read(data_dir, "documents")}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    sizes = [row.size for row in rows]
    for shard_rows in (
        [row for row in rows if row.shard == shard] for shard in range(24)
    ):
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 24) <= max(sizes)
        assert sum(row.size for row in shard_rows) == pytest.approx(
            sum(sizes) / 24, rel=0.02
        )
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    edges = [(doc_id, min_id_by_text[text]) for doc_id, text in texts.items()]
    expected_assignments = reference_shard_assignments(
        {doc_id: size for doc_id, size, *_ in expected}, edges, 24
    )
    assert_rows_equal(
        [(row.doc_id, row.shard, row.slot) for row in rows], expected_assignments
    )


def check_corpus_manifest(result, data_dir):
    get_fields = itemgetter("doc_id", "source", "lang", "n_chars", "text")
    leaves = [
        (doc["lang"], doc["doc_id"], merkle_leaf(*get_fields(doc)))
        for doc in read(data_dir, "documents")
    ]
    proofs = (
        build_inclusion_proofs(result)
        .select("group", "id", "leaf", "subroot", "root", "proof")
        .collect()
    )
    assert_rows_equal(
        [(*row[:-1], list(map(tuple, row.proof))) for row in proofs],
        merkle_proofs(leaves, 8),
    )


CHECKS = {
    "page_texts": check_page_texts,
    "piece_encodings": check_piece_encodings,
    "repeated_passages": check_repeated_passages,
    "quality_verdicts": check_quality_verdicts,
    "source_mixture": check_source_mixture,
    "url_verdicts": partial(check_by_sql, jobs_sql.URL_VERDICTS),
    "simhash_components": check_simhash_components,
    "token_counts": check_token_counts,
    "document_shards": check_document_shards,
    "benchmark_neighbours": partial(check_by_sql, jobs_sql.BENCHMARK_NEIGHBOURS),
    "corpus_manifest": check_corpus_manifest,
    "boilerplate_lines": partial(check_by_sql, jobs_sql.BOILERPLATE_LINES),
}


@pytest.mark.parametrize("name", CHECKS)
def test_job_matches_reference_on_sample_tables(side_by_side, small_dir, name):
    side_by_side(
        lambda spark, name: CHECKS[name](
            getattr(jobs, name)(spark, small_dir), small_dir
        )
    )
