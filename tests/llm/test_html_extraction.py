"""Tests for HTML parsing, tree matching and wrapper induction on synthetic sites with known articles."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sellerbooks import session
from sellerbooks.llm.html_extraction import induce_wrappers, with_main_text
from sellerbooks.llm.html_tree import Page
from sellerbooks.llm.html_wrapper import extract_main_text
from sellerbooks.llm.tree_matching import match_trees, build_shape, assign_slots
from tests.llm.corpus import (
    collect_and_check_passthrough,
    make_df,
    make_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
FRAGMENTS = "< > </ = \" ' <!-- --> a &amp <p> </p> <li> <div> </div> <h1> <svg> <script <nav>".split()


def make_line(seed: int, n_words: int) -> str:
    return " ".join(make_text(seed, n_words).split())


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p> a &amp;\n b&#x21; <b>bo</b>ld&nbsp;&lt;p&gt;<p>next<br>line",
            "a & b! bold <p>\nnext\nline",
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- <p>no</p> --><p>yes',
            "yes",
        ),
        (
            '<P TITLE="a > b">1 < 2</P><ul><li>x<li>y</ul><table><tr><td>c<td>d</table>',
            "1 < 2\nx\ny\nc\nd",
        ),
        (
            '<p>a<span hidden>no</span><svg><text>no</text></svg>b</p><div style="display: none"><p>no</div>',
            "ab",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>text</article>",
            "Title\ntext",
        ),
        (
            '<div class="has-sidebar"><h1>Title</h1><p>most of it all</p><aside>no</aside>',
            "Title\nmost of it all",
        ),
        (
            '<article><p>text</p><form><p>no</form><div id="userComments"><p>a longer comment</div></article>',
            "text",
        ),
        (
            '<div id=header>Site</div><div class="entry-header"><h1>Title</h1></div><div>the text',
            "Title\nthe text",
        ),
        ("<form><main><p>text</p></main></form><footer>no</footer>", "text"),
        (
            "<div><a href=/>Home</a> <a href=/x>More</a></div><p>see <a href=/y>this</a> page",
            "see this page",
        ),
        (
            "<article><h1><a href=/>Title</a></h1><p>text<p><a href=/x>a source</a></article>",
            "Title\ntext\na source",
        ),
        (
            "<article><p>see<ul><li><a href=/x>a source</a></ul></article>",
            "see\na source",
        ),
        (
            "<p>take<ul><li>flour and water<li><a href=/x>salt</a></ul>",
            "take\nflour and water\nsalt",
        ),
        (
            '<p>a <span class="ad">Buy now!</span>b<pre>x <span class="comment"># why</span></pre>',
            "a b\nx # why",
        ),
        (f"<p>a&#{'7' * 5000};b&#{'0' * 5000}65;", "a\ufffdbA"),
        ('<nav>menu</nav><div class="ad">Buy now!</div><footer>imprint</footer>', ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("no markup at all", "no markup at all"),
        ("<p>cut off <a href='x", "cut off"),
    ],
)
def test_extracts_main_text_without_wrapper(source, text):
    assert extract_main_text(Page(source), {}) == text


@pytest.mark.parametrize("opening", ["<div>", "<font>", "<div><span>"])
@pytest.mark.parametrize("depth", [1, 99, 100, 5000])
def test_extraction_is_independent_of_nesting_depth(opening, depth):
    page = """<nav>menu</nav><form><main><article><header><h1>Title</h1></header><div><div>first</div></div>
        <div class="advert">buy</div><p>second<span hidden>unseen</span></article></main></form><footer>imprint"""
    assert extract_main_text(Page(opening * depth + page), {}) == "Title\nfirst\nsecond"


def test_deeply_nested_end_tags_close_only_matching_elements():
    source = f"<div><h1>Title</h1><p>first</p>{'<div>' * 150}second{'</div>' * 150}<p>third</p></div><div>other"
    assert extract_main_text(Page(source), {}) == "Title\nfirst\nsecond\nthird"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parser_handles_arbitrary_markup(fragments):
    page = Page("".join(fragments))
    shape, paths = build_shape(page.elements)
    assert set(paths.values()) == set(assign_slots(shape, shape))
    assert set(extract_main_text(page, {}).splitlines()) <= {
        block.text for block in page.blocks
    }


def test_tree_matching_finds_the_largest_ordered_mapping():
    left = ("a", ("b", ("x",)), ("c", ("x",), ("y",), ("z",)), ("b",))
    right = ("a", ("c", ("x",), ("z",)), ("b", ("x",)))
    assert match_trees(left, right) == {
        (): (),
        (2,): (1,),
        (2, 1): (1, 1),
        (2, 3): (1, 2),
        (3,): (2,),
    }
    assert match_trees(left, ("q", *right[1:])) == {}


TREES = st.recursive(
    st.tuples(st.sampled_from("ab")),
    lambda trees: st.builds(
        lambda label, children: (label, *children),
        st.sampled_from("ab"),
        st.lists(trees, max_size=4),
    ),
    max_leaves=12,
)


@settings(max_examples=300, deadline=None)
@given(TREES, TREES)
def test_common_prefix_and_suffix_shortcut_preserves_maximum_matching(left, right):
    def count_max_matches(lefts: tuple, rights: tuple) -> int:
        if not lefts or not rights:
            return 0
        head_matches = (
            1 + count_max_matches(lefts[0][1:], rights[0][1:])
            if lefts[0][0] == rights[0][0]
            else 0
        )
        return max(
            head_matches + count_max_matches(lefts[1:], rights[1:]),
            count_max_matches(lefts[1:], rights),
            count_max_matches(lefts, rights[1:]),
        )

    assert len(match_trees(left, right)) == count_max_matches((left,), (right,))


def unnamed_boxes(number: int, article: str) -> str:
    """Render a page with no semantic hints in its markup. Odd-numbered pages have an extra section."""
    extra = "<section><div>Closed on Monday</div></section>" if number % 2 else ""
    return f"""<div>The Example Times, {make_line(1, 40)}</div>{extra}<div><a href="/{number}">{make_line(number, 5)}</a></div>
        <div>{article}<p>Please recommend us to a friend.</p></div><div>{make_line(2, 300)}</div>"""


def landmarks(number: int, article: str) -> str:
    """Render a page on which all text varies, so only markup and text length identify the article."""
    return f"""<nav>{make_line(number, 5)}</nav><div class="x{number}">{make_line(number + 1, 9)}</div>
        <article>{article}</article>
        <section class="comments"><article><p>{make_line(number + 2, 500)}</article></section><footer>{make_line(number, 7)}"""


def talkative_readers(number: int, article: str) -> str:
    """Render a page with opaque class names and a comment section longer than the article."""
    comments = "".join(
        f'<div class="r"><b>{make_line(n, 1)}</b><p>{make_line(number * n, 30)}</div>'
        for n in range(7, 10)
    )
    return f'<table><tr><td>{make_line(number, 9)}<td><div class="k">{article}</div><div class="q">{comments}</div></table>'


def make_site_pages(host: str, layout, page_ids) -> dict[tuple, str]:
    """Generate a site's page rows, each mapped to its expected article text."""
    pages = {}
    for page_id in page_ids:
        title, *paragraphs = [
            make_line(100 * page_id + part, 6 + 9 * part)
            for part in range(2 + page_id % 4)
        ]
        article = f"<h1>{title}</h1>" + "".join(
            f"<p>{paragraph}</p>" for paragraph in paragraphs
        )
        pages[page_id, f"https://{host}/{page_id}", layout(page_id, article)] = (
            "\n".join([title, *paragraphs])
        )
    return pages


def test_extracts_articles_from_every_site(spark, as_on_a_cluster):
    pages = make_site_pages(
        "plain.example", unnamed_boxes, range(10, 22)
    ) | make_site_pages("MARKED.example", landmarks, range(30, 36))
    pages |= make_site_pages("alone.example", landmarks, [40]) | make_site_pages(
        "talk.example", talkative_readers, range(43, 70, 4)
    )
    pages |= {
        (page_id, "http://copies.example/", "<div><p>Said <i>once</i>."): "Said once."
        for page_id in range(9)
    }
    pages |= {(None, None, None): "", (50, "no host", ""): ""}
    pages[51, "http://long.example", "<p>x" * 50_000] = "\n".join("x" * 50_000)
    rows = collect_and_check_passthrough(
        with_main_text(
            with_conflicting_columns(make_df(spark, [*pages, *pages], PAGE_SCHEMA))
        )
    )
    assert len(rows) == 2 * len(pages)
    assert {
        (row["page_id"], row["url"], row["html"]): row["text"] for row in rows
    } == pages


def test_host_evidence_outweighs_misleading_names_recrawls_and_page_size(spark):
    pages = {}
    for index, template in enumerate(
        [
            '<div class="layout has-sidebar"><article>{}</article><div class="sidebar">{}</div></div>',
            '<article class="post tag-social-media">{}</article><footer>{}</footer>',
            '<form><div>{}</div><div class="comments"><p>{}</div><form><p>Sign in</form></form>',
            '<div>The Example Times</div><div class="comment">{}</div><div class="ad">{}</div>',
        ]
    ):
        site_pages = make_site_pages(
            f"named{index}.example",
            lambda n, article: template.format(article, make_line(n, 9)),
            range(10, 22),
        )
        pages |= {
            (page_id, url, source.replace("h1>", "h2>")): text
            for (page_id, url, source), text in site_pages.items()
        }

    for page_id in range(12):
        parts = [make_line(10 * page_id + part, 12) for part in range(4)]
        source = '<article><h1>{}</h1><section id="related-work"><p>{}</section><div id="binary-search">{}</div><p>{}'
        pages[page_id, "https://sections.example/", source.format(*parts)] = "\n".join(
            parts
        )

    for host, other_ids in [("again.example", []), ("mostly-again.example", [11, 12])]:
        [((_, url, source), text), *rest] = make_site_pages(
            host, lambda _, article: f"<div>{article}</div>", [10, *other_ids]
        ).items()
        fetch_times = [
            "Monday",
            "Tuesday",
            "Wednesday",
            "Thursday",
            "Friday",
            "Saturday",
            "07:31",
            "07:32",
        ]
        pages |= {
            (10, url, f"{source}<div>Fetched {fetch_time}</div>"): text
            for fetch_time in fetch_times
        } | dict(rest)

    for n_boxes in (1, 3000):
        boxes = "<div><div></div></div>" * n_boxes
        pages |= make_site_pages(
            f"boxes{n_boxes}.example",
            lambda n, article: unnamed_boxes(n, article) + boxes,
            range(10, 22),
        )
    assert {
        row[:3]: row.text
        for row in with_main_text(make_df(spark, list(pages), PAGE_SCHEMA)).collect()
    } == pages


def test_skewed_host_is_split_across_tasks(spark, as_on_a_cluster):
    skew_threshold_key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    url_expr = "'http://' || if(id % 20 = 0, 'host' || id, 'hot') AS url"
    pages = spark.range(2000, numPartitions=8).selectExpr(
        url_expr, "'<p>' || md5(string(id)) AS html"
    )
    conf = {
        skew_threshold_key: "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "8",
    }
    with session.settings(spark, conf):
        rows = (
            with_main_text(pages)
            .select("text", F.spark_partition_id().alias("task"))
            .collect()
        )
    assert max(Counter(row.task for row in rows).values()) < 500


def test_induces_wrappers_for_deeply_nested_sites(spark):
    pages = {}
    for depth in (98, 99, 100, 600):
        for layout in (unnamed_boxes, landmarks):
            shallow_pages = make_site_pages(
                f"{layout.__name__}{depth}.example", layout, range(10, 22)
            )
            pages |= {
                (page_id, url, "<div>" * depth + source): text
                for (page_id, url, source), text in shallow_pages.items()
            }
    assert {
        row[:3]: row.text
        for row in with_main_text(make_df(spark, list(pages), PAGE_SCHEMA)).collect()
    } == pages


def test_wrapper_generalizes_to_held_out_pages(spark):
    wrappers = induce_wrappers(
        make_df(
            spark,
            list(make_site_pages("plain.example", unnamed_boxes, range(10, 22))),
            PAGE_SCHEMA,
        )
    )
    held_out = make_site_pages("plain.example", unnamed_boxes, range(60, 64))
    assert all(
        extract_main_text(Page(source), {}) != text
        for (_, _, source), text in held_out.items()
    )
    extracted = with_main_text(make_df(spark, list(held_out), PAGE_SCHEMA), wrappers)
    assert {row[:3]: row.text for row in extracted.collect()} == held_out


def test_empty_input_returns_no_rows(spark):
    assert with_main_text(make_df(spark, [], PAGE_SCHEMA)).collect() == []
