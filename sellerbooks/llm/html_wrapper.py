"""Extract the main text of a page using the template learned for its host."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import xxhash

from sellerbooks.llm.html_tree import (
    HEADINGS,
    PROSE,
    Block,
    Element,
    BoilerplateLevel,
    Page,
)

# Slots above this link density are treated as navigation.
MAX_LINK_SHARE = 0.6
# Share of the surrounding variable text a container needs to count as main content; lower if it has the headline.
MIN_MAIN_CONTENT_SHARE = 0.6
MIN_HEADLINED_SHARE = 0.25
# Body text repeated on fewer pages than this may be a coincidence rather than part of the template.
MIN_CONFIDENT_PAGES = 5
# Variable text up to this length is assumed to be a timestamp or counter rather than an article.
TIMESTAMP_CHARS = 64
# Class or id tokens that distinguish an article header from the site header.
_ARTICLE_WORDS = frozenset("article entry post story".split())


@dataclass(frozen=True, eq=False)
class Slot:
    """Text statistics for one position in a host's template, aggregated over its pages.

    Attributes:
        constants: Page count by text digest, for texts that appear in this slot on most pages.
        n_pages: The number of pages with any text in this slot.
        varying_chars: The mean number of non-constant characters per page.
        link_share: The fraction of the text inside links.
        is_main: Whether this is the host's slot with the most variable non-link text.
    """

    constants: Mapping[int, int]
    n_pages: int
    varying_chars: float
    link_share: float
    is_main: bool = False


def digest(text: str) -> int:
    """Return a signed 64-bit hash of the text."""
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def _subtree_totals(
    page: Page, values: Iterable[tuple[Element, float]]
) -> Counter[Element]:
    """Sum the values over each element's subtree."""
    totals = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(page.elements[1:]):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _subtree_elements(page: Page, roots: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their descendants."""
    elements = set(roots)
    for element in page.elements:
        if element.parent in elements:
            elements.add(element)
    return elements


def _elements_in_articles(page: Page) -> set[Element]:
    return _subtree_elements(
        page, (element for element in page.elements if element.tag == "article")
    )


def _find_marked_boilerplate(page: Page) -> set[Element]:
    """Return the elements whose markup identifies them as boilerplate (menus, footers, ads, comments, etc.).

    Article headers are exempt. So is any container, regardless of its label, that contains the ``main`` element,
    contains the headline and most of the text, or is an ``article`` with a headline.
    """
    char_counts = _subtree_totals(
        page, ((block.element, len(block.text)) for block in page.blocks)
    )
    main_counts = _subtree_totals(
        page, ((element, 1) for element in page.elements if element.tag == "main")
    )
    h1_chars = _subtree_totals(
        page,
        (
            (block.element, len(block.text))
            for block in page.blocks
            if block.element.tag == "h1"
        ),
    )
    in_article = _elements_in_articles(page)

    def is_boilerplate(element: Element) -> bool:
        label_tokens = set(element.label.split("."))
        if "header" in label_tokens and (
            element in in_article or label_tokens & _ARTICLE_WORDS
        ):
            return False
        has_body = (
            element.tag == "article"
            or 2 * (char_counts[element] - h1_chars[element])
            > char_counts[page.elements[0]]
        )
        return element not in main_counts and not (element in h1_chars and has_body)

    return {
        element
        for element in page.elements
        if element.furniture and is_boilerplate(element)
    }


def _drop_boilerplate_blocks(
    page: Page, blocks: list[Block], slots: Mapping[Element, Slot]
) -> list[Block]:
    """Drop the blocks inside containers marked as boilerplate.

    A marker is ignored if its container has most of the variable text and nothing outside it looks like an article.
    Ignoring an unambiguous marker also requires host-level evidence: the container must include the host's main slot.
    """
    marked = _find_marked_boilerplate(page)
    root = page.elements[0]
    container_of = {root: root}
    nested = defaultdict(list)
    blocks_by_container = defaultdict(list)
    for element in page.elements[1:]:
        container_of[element] = (
            element if element in marked else container_of[element.parent]
        )
        if element in marked:
            nested[container_of[element.parent]].append(element)
    for block in blocks:
        blocks_by_container[container_of[block.element]].append(block)
    char_counts = _subtree_totals(
        page, ((block.element, len(block.text)) for block in blocks)
    )
    with_main_slot = _subtree_totals(
        page, ((element, 1) for element, slot in slots.items() if slot.is_main)
    )

    container, content_containers, n_chars = root, {root}, 0
    while candidates := [
        e
        for e in nested[container]
        if e.furniture == BoilerplateLevel.PERHAPS or e in with_main_slot
    ]:
        n_chars += sum(len(block.text) for block in blocks_by_container[container])
        tags = {block.element.tag for block in blocks_by_container[container]}
        container = max(candidates, key=char_counts.__getitem__)
        if (
            tags & HEADINGS
            and tags - HEADINGS
            or char_counts[container]
            <= MIN_MAIN_CONTENT_SHARE * (char_counts[container] + n_chars)
        ):
            break
        content_containers.add(container)
    return [
        block for block in blocks if container_of[block.element] in content_containers
    ]


def _drop_navigation_blocks(page: Page, slots: Mapping[Element, Slot]) -> list[Block]:
    """Drop link-heavy blocks, except article prose. A list item is dropped only if its list is link-heavy too."""
    in_article = _elements_in_articles(page)
    char_counts = _subtree_totals(
        page, ((block.element, len(block.text)) for block in page.blocks)
    )
    link_chars = _subtree_totals(
        page,
        (
            (block.element, block.link_chars)
            for block in page.blocks
            if block.link_chars
        ),
    )

    def is_navigation(block: Block) -> bool:
        element = block.element
        link_shares = [block.link_chars / len(block.text)]
        if element in slots:
            link_shares.append(slots[element].link_share)
        if element.tag == "li":
            link_shares.append(link_chars[element.parent] / char_counts[element.parent])
        return min(link_shares) > MAX_LINK_SHARE and not (
            element in in_article and element.tag in PROSE
        )

    return [block for block in page.blocks if not is_navigation(block)]


def _content_blocks(page: Page, slots: Mapping[Element, Slot]) -> list[Block]:
    """Return the blocks that are not navigation, template constants or marked boilerplate.

    If almost nothing on the page varies, repeated crawls have made its article look constant. In that case only text
    shared with the host's other pages counts as template. If no page varies, the template is ignored entirely.
    """
    blocks = _drop_navigation_blocks(page, slots)
    in_article = _elements_in_articles(page)
    page_counts = {
        b: (
            slots[b.element].constants.get(digest(b.text), 0)
            if b.element in slots
            else 0
        )
        for b in blocks
    }
    varying_slots = {
        slots.get(block.element) for block in blocks if not page_counts[block]
    }

    def is_constant(block: Block) -> bool:
        in_body_text = (
            block.element in in_article or slots.get(block.element) in varying_slots
        )
        return page_counts[block] >= (MIN_CONFIDENT_PAGES if in_body_text else 1)

    content = _drop_boilerplate_blocks(
        page, [block for block in blocks if not is_constant(block)], slots
    )
    if sum(len(block.text) for block in content) > TIMESTAMP_CHARS or not any(
        map(is_constant, blocks)
    ):
        return content
    fallback = _drop_boilerplate_blocks(page, blocks, {})
    if (
        sum(
            slot.varying_chars
            for slot in {slots.get(block.element) for block in fallback} - {None}
        )
        <= TIMESTAMP_CHARS
    ):
        return (
            content
            if any(block.element.tag in HEADINGS for block in content)
            else fallback
        )
    return [
        block
        for block in fallback
        if not is_constant(block) or page_counts[block] < slots[block.element].n_pages
    ]


def _find_headline_containers(
    page: Page, headlines: set[Element], weights: Counter[Element], min_weight: float
) -> Iterator[Element]:
    """Yield each headline's enclosing article, else its nearest ancestor with enough other text, else the root."""
    ancestors, article_of = [], {}
    for element in page.elements:
        while ancestors and ancestors[-1] is not element.parent:
            ancestors.pop()
        article_of[element] = (
            element if element.tag == "article" else article_of.get(element.parent)
        )
        if element in headlines:
            n_eligible = bisect_left(
                ancestors,
                True,
                key=lambda ancestor: weights[ancestor] - weights[element] < min_weight,
            )
            yield article_of[element] or ancestors[max(n_eligible - 1, 0)]
        ancestors.append(element)


def _find_main_container(container: Element, weights: Counter[Element]) -> Element:
    """Descend while one child has most of the text, without entering prose elements or dropping sibling paragraphs."""
    while container.children and container.tag != "article":
        child = max(container.children, key=weights.__getitem__)
        has_paragraphs = any(
            sibling.tag == "p" and sibling in weights for sibling in container.children
        )
        is_fragment = (
            child.tag in PROSE - {"tr"}
            or has_paragraphs
            and child.tag not in ("article", "main")
        )
        if is_fragment or weights[child] <= MIN_MAIN_CONTENT_SHARE * weights[container]:
            break
        container = child
    return container


def _article_elements(
    page: Page, blocks: list[Block], slots: Mapping[Element, Slot]
) -> list[Element]:
    """Return the innermost containers with a headline and enough variable text, falling back to the main container.

    Weights include each slot's mean variable text length across the host, so that short articles are found too.
    """
    element_by_slot = {
        slots[block.element]: block.element
        for block in blocks
        if block.element in slots
    }
    mean_chars = [
        (element, slot.varying_chars) for slot, element in element_by_slot.items()
    ]
    weights = _subtree_totals(
        page, [(block.element, len(block.text)) for block in blocks] + mean_chars
    )
    root = page.elements[0]
    min_weight = MIN_HEADLINED_SHARE * weights[page.elements[0]]
    headlines = [block.element for block in blocks if block.element.tag == "h1"]
    if containers := [
        c
        for c in _find_headline_containers(page, set(headlines), weights, min_weight)
        if c is not root
    ]:
        return [c for c in containers if weights[c] >= min_weight] or containers
    return [_find_main_container(root, weights), *headlines]


def extract_main_text(page: Page, slots: Mapping[Element, Slot]) -> str:
    """Return the article text, one block per line. ``slots`` maps elements to their template statistics."""
    blocks = _content_blocks(page, slots)
    article = _subtree_elements(page, _article_elements(page, blocks, slots))
    return "\n".join(block.text for block in blocks if block.element in article)
