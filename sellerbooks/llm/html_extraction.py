"""Main text extraction from web pages, using per-host wrapper induction.

1. Reduce each page to its shape (tree structure) and block digests. A host's most frequent shape is its template.
2. Align each shape with its host's template using simple tree matching, which assigns each block to a slot.
3. Aggregate by host and slot to separate constant texts (boilerplate) from varying slots (content).
4. Join the wrappers back to the pages and apply them.

A host's pages are only aggregated, never collected into a single task.
"""

import json
from ast import literal_eval
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sellerbooks.llm.frames import join_lookup, settle
from sellerbooks.llm.html_tree import HEADINGS, Block, Page
from sellerbooks.llm.html_wrapper import (
    TIMESTAMP_CHARS,
    Slot,
    digest,
    extract_main_text,
)
from sellerbooks.llm.text import or_empty, url_host
from sellerbooks.llm.tree_matching import build_shape, assign_slots

# A text is constant in a slot if it appears there on at least this fraction of the slot's pages, and at least two.
CONSTANT_SHARE = 0.7
# Slots populated on a smaller fraction of a host's pages are dropped, keeping a wrapper the size of a few dozen pages.
MIN_SLOT_SHARE = 0.05

_EMPTY_TEMPLATE = repr(("body",))
_ALIGNMENT_CACHE_SIZE = 256
_SLOT_STATS = ("n_pages", "varying_chars", "link_share")


def _make_cached_aligner() -> Callable[[str, str | None], dict]:
    """Return a function that aligns two serialized shapes, LRU-cached because most of a host's pages share a few."""

    @lru_cache(_ALIGNMENT_CACHE_SIZE)
    def align(shape: str, template: str | None) -> dict:
        return assign_slots(
            literal_eval(shape), literal_eval(template or _EMPTY_TEMPLATE)
        )

    return align


def _is_distinguishing_block(block: Block) -> bool:
    """Return whether a block is part of the page's deduplication key.

    Links, timestamps and counters are excluded because they can change between fetches of the same page.
    """
    is_timestamp_like = len(block.text) <= TIMESTAMP_CHARS and any(
        map(str.isdigit, block.text)
    )
    return (
        block.element.tag in HEADINGS
        or block.link_chars < len(block.text)
        and not is_timestamp_like
    )


def _parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse pages into ``shape`` and ``blocks``, dropping near-duplicates so their text does not appear constant."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content_hashes, shapes, blocks_json = [], [], []
            for html in batch["html"]:
                page = Page(html.as_py())
                shape, positions = build_shape(page.elements)
                blocks = [
                    (
                        positions[block.element],
                        digest(block.text),
                        len(block.text),
                        block.link_chars,
                    )
                    for block in page.blocks
                ]
                content_hashes.append(
                    digest(
                        "\n".join(
                            block.text
                            for block in page.blocks
                            if _is_distinguishing_block(block)
                        )
                    )
                )
                shapes.append(repr(shape))
                blocks_json.append(json.dumps(blocks))
            yield pa.record_batch(
                {
                    "host": batch["host"],
                    "content": content_hashes,
                    "shape": shapes,
                    "blocks": blocks_json,
                }
            )

    return (
        pages_df.mapInArrow(
            parse_batches, "host string, content long, shape string, blocks string"
        )
        .groupBy("host", "content")
        .agg(F.min(F.struct("shape", "blocks")).alias("outline"))
        .select("host", "outline.*")
    )


def _select_host_templates(parsed_df: DataFrame) -> DataFrame:
    """Return each host's ``n_pages`` and its most frequent shape as ``template``, breaking ties by largest shape."""
    sort_key = F.struct("count", F.length("shape"), "shape")
    shape_counts_df = parsed_df.groupBy("host", "shape").count()
    return shape_counts_df.groupBy("host").agg(
        F.sum("count").alias("n_pages"), F.max(sort_key)["shape"].alias("template")
    )


def _extract_slot_texts(parsed_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return one row per page, ``slot`` and ``text``. ``opens_slot`` flags the first row for each page and slot."""
    schema = StructType.fromDDL(
        "host string, slot string, text long, chars long, link_chars long, opens_slot boolean"
    )
    row_type = to_arrow_type(schema)

    def emit_slot_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _make_cached_aligner()
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                slot_names, seen_slots = align(page["shape"], page["template"]), set()
                text_sizes = {
                    (slot_names[tuple(position)], text_hash): sizes
                    for position, text_hash, *sizes in json.loads(page["blocks"])
                }
                for (slot, text_hash), sizes in text_sizes.items():
                    rows.append(
                        (page["host"], slot, text_hash, *sizes, slot not in seen_slots)
                    )
                    seen_slots.add(slot)
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    with_template_df = join_lookup(
        parsed_df, templates_df.drop("n_pages"), {"host": F.col("host")}
    )
    return with_template_df.mapInArrow(emit_slot_rows, schema)


def induce_wrappers(
    pages_df: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Learn one wrapper per ``host``: its ``template`` and ``slots`` statistics. It can be saved for later crawls."""
    parsed_df = settle(
        _parse_pages(
            pages_df.select(
                url_host(url_col).alias("host"), or_empty(html_col).alias("html")
            )
        )
    )
    templates_df = settle(_select_host_templates(parsed_df))
    text_stats_df = settle(
        _extract_slot_texts(parsed_df, templates_df)
        .groupBy("host", "slot", "text")
        .agg(
            F.count("*").alias("pages_with_text"),
            F.count_if("opens_slot").alias("pages_with_slot"),
            F.sum("chars").alias("chars"),
            F.sum("link_chars").alias("link_chars"),
        )
    )
    host_key = {"host": F.col("host")}
    slot_key = {"host": F.col("host"), "slot": F.col("slot")}
    slot_counts_df = text_stats_df.groupBy("host", "slot").agg(
        F.sum("pages_with_slot").alias("pages_with_slot")
    )
    frequent_slots_df = join_lookup(
        slot_counts_df, templates_df.drop("template"), host_key
    ).where(f"pages_with_slot >= {MIN_SLOT_SHARE} * n_pages")
    is_constant = f"pages_with_text >= greatest(2, {CONSTANT_SHARE} * pages_with_slot)"
    slots_df = (
        join_lookup(text_stats_df, settle(frequent_slots_df), slot_key)
        .where("pages_with_slot IS NOT NULL")
        .groupBy("host", "slot")
        .agg(
            F.expr(
                f"collect_list(array(text, pages_with_text)) FILTER (WHERE {is_constant}) AS constants"
            ),
            F.expr(
                f"sum(IF({is_constant}, 0, chars)) / max(pages_with_slot) AS varying_chars"
            ),
            F.expr("sum(link_chars) / sum(chars) AS link_share"),
            F.max("pages_with_slot").alias("n_pages"),
        )
        .groupBy("host")
        .agg(
            F.to_json(
                F.collect_list(F.struct("slot", "constants", *_SLOT_STATS))
            ).alias("slots")
        )
    )
    return settle(
        templates_df.join(slots_df, "host", "left").select("host", "template", "slots")
    )


def _apply_wrapper(html_expr: Column, wrapper: Column) -> Column:
    @F.arrow_udf("string")
    def extract(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        align = _make_cached_aligner()

        @lru_cache(_ALIGNMENT_CACHE_SIZE)
        def parse_slots(slots_json: str | None) -> dict[str, Slot]:
            records = json.loads(slots_json or "[]")
            weights = [
                record["n_pages"] * record["varying_chars"] * (1 - record["link_share"])
                for record in records
            ]
            max_weight = max(weights, default=0)
            return {
                record["slot"]: Slot(
                    dict(record["constants"]),
                    *map(record.get, _SLOT_STATS),
                    is_main=0 < weight == max_weight,
                )
                for record, weight in zip(records, weights)
            }

        def extract_page_text(
            html: str, template: str | None, slots_json: str | None
        ) -> str:
            page, slots = Page(html), parse_slots(slots_json)
            shape, positions = build_shape(page.elements)
            slot_names = align(repr(shape), template)
            return extract_main_text(
                page,
                {
                    element: slots[slot_names[position]]
                    for element, position in positions.items()
                    if slot_names[position] in slots
                },
            )

        for columns in batches:
            yield pa.array(
                [
                    extract_page_text(*[value.as_py() for value in row])
                    for row in zip(*columns)
                ],
                pa.string(),
            )

    return extract(html_expr, wrapper["template"], wrapper["slots"])


def with_main_text(
    pages_df: DataFrame,
    wrappers_df: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's main content, one block per line, without markup or boilerplate.

    ``wrappers_df`` is the output of ``induce_wrappers`` and is induced from ``pages_df`` by default. If a host has no
    wrapper or only one page, extraction falls back to the page's own markup. Pages without a host are grouped as one
    host. Null or empty HTML yields an empty string, duplicate rows are preserved, and empty input yields empty output.
    Pages and templates are never truncated; alignment takes quadratic time only where two layouts differ.
    """
    wrappers_df = (
        induce_wrappers(pages_df, url_col, html_col)
        if wrappers_df is None
        else wrappers_df
    )
    html_expr = or_empty(html_col)
    return join_lookup(
        pages_df,
        wrappers_df,
        {"host": url_host(url_col)},
        lambda wrapper: {"text": _apply_wrapper(html_expr, wrapper)},
    )
