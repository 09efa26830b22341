"""Lenient, browser-style HTML parsing into a tree of block-level elements and a list of text blocks."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntEnum

# Elements that delimit text blocks.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary tr ul".split()
)
_LAYOUT = frozenset(
    "article center details div fieldset hgroup main section table tbody td tfoot th thead".split()
)
_LANDMARKS = frozenset("aside dialog footer form header menu nav".split())
_BLOCKS = PROSE | _LAYOUT | _LANDMARKS
_BREAKS = frozenset("br hr".split())
_VOID = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_WIDGETS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT = "iframe|noscript|script|style|textarea|title"
_PARAGRAPH_SCOPE = _BLOCKS | _WIDGETS

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

# Keywords in a class, id or role that suggest an element is boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_STRONG_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """breadcrumb breadcrumbs comment comments contentinfo footer gdpr masthead nav navbar newsletter pager pagination
    popup sidebar signup toolbar topbar""".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    """alert aside banner complementary consent cookie cookies dialog foot header login menu modal navigation notice
    related replies reply search share sharing side social subscribe""".split()
)
# Words that only describe position or structure and do not change the meaning of the other words in a name.
_NEUTRAL_WORDS = frozenset(
    """area article articles bar block bottom box buttons container entry form inline inner left links list main page
    post posts reader right section site slot top unit user widget wrap wrapper""".split()
)
# Class name prefixes that describe a page's state or topic rather than the element's purpose.
_STATE_WORDS = frozenset("category has is no tag topic with without".split())

_TOKEN = re.compile(
    rf"""([^<]+|<(?![a-z/!?]))
    |<!--.*?(?:-->|\Z)
    |<({_RAW_TEXT})(?![\w-]).*?(?:</\2\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^=>]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    |<[^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Truncate numeric character references: eight digits already exceed Unicode, and int() rejects thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class BoilerplateLevel(IntEnum):
    """How strongly the markup indicates that an element is boilerplate, such as a menu, footer, advert or comment."""

    NO = 0
    PERHAPS = 1
    PLAINLY = 2


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``label`` combines its tag with the words in its class, id and role, excluding digits."""

    tag: str
    label: str
    parent: "Element | None"
    furniture: BoilerplateLevel = BoilerplateLevel.NO
    children: list["Element"] = field(default_factory=list)


@dataclass(slots=True, eq=False)
class Block:
    """The text between two block-level tags, with character references decoded and whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _classify_name(name: str, hint_words: frozenset[str]) -> BoilerplateLevel:
    """Return the boilerplate level of a class, id or role name. If it has unrelated words, only ``hint_words`` count."""
    words = _split_name(name)
    if _BOILERPLATE_WORDS.isdisjoint(words) or words[0] in _STATE_WORDS:
        return BoilerplateLevel.NO
    if set(words) - _NEUTRAL_WORDS <= _BOILERPLATE_WORDS:
        return BoilerplateLevel.PLAINLY
    return (
        BoilerplateLevel.NO
        if hint_words.isdisjoint(words)
        else BoilerplateLevel.PERHAPS
    )


def _classify_element(tag: str, source: str) -> tuple[str, BoilerplateLevel, bool]:
    """Return an element's label, its boilerplate level and whether it is hidden."""
    # A form is only a weak signal because some sites wrap every page in one.
    tag_level = (
        BoilerplateLevel.PERHAPS
        if tag == "form"
        else BoilerplateLevel.PLAINLY if tag in _LANDMARKS else BoilerplateLevel.NO
    )
    if not source:
        return tag, tag_level, tag in _WIDGETS
    attributes = {
        name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(source)
    }
    names = f"{attributes.get('class', '')} {attributes.get('role', '')}"
    element_id = attributes.get("id", "")
    # Ids within an article are often generated from heading text, which can contain any word.
    id_level = _classify_name(
        element_id,
        frozenset() if tag in PROSE or tag == "section" else _STRONG_BOILERPLATE_WORDS,
    )
    boilerplate_level = max(
        tag_level,
        id_level,
        *[_classify_name(name, _BOILERPLATE_WORDS) for name in names.split()],
    )
    is_hidden = (
        tag in _WIDGETS
        or "hidden" in attributes
        or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
    )
    return (
        ".".join([tag, *sorted({*_split_name(names), *_split_name(element_id)})]),
        boilerplate_level,
        is_hidden,
    )


def _is_inline_boilerplate(
    label: str, boilerplate_level: BoilerplateLevel, container: Element
) -> bool:
    """Return whether an inline element is boilerplate.

    Within prose only adverts count, since a word marked up as a comment or notice is still part of its sentence.
    """
    is_advert = not _ADVERT_WORDS.isdisjoint(label.split("."))
    return bool(boilerplate_level) and (
        is_advert
        or boilerplate_level == BoilerplateLevel.PLAINLY
        and container.tag not in PROSE
    )


class Page:
    """A parsed HTML page with its visible ``elements`` (root first) and text ``blocks``, both in document order."""

    def __init__(self, source: str):
        self.elements = [Element("body", "body", None)]
        self.blocks: list[Block] = []
        # Stack of open tags, each with the block-level element that receives its text, or None to discard the text.
        self._open: list[tuple[str, Element | None]] = [("body", self.elements[0])]
        # Stack positions indexed by tag, so the cost of closing an element is independent of nesting depth.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        for text, _, closing_slash, tag, attributes in _TOKEN.findall(source):
            if text:
                self._add_text(text)
            elif closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if self._open[-1][1] is not None:
            self._parts.append(html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)))
            self._link_chars += len(self._parts[-1]) if self._in_link else 0

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = next(
                    element for _, element in reversed(self._open) if element
                )
                self.blocks.append(
                    Block(element, text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0

    def _innermost(self, tags: set[str] | frozenset[str]) -> int:
        if self._open[-1][0] in tags:
            return len(self._open) - 1
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _close(
        self,
        tags: set[str] | frozenset[str],
        scope_tags: set[str] | frozenset[str] = frozenset(),
    ) -> None:
        depth = self._innermost(tags)
        if depth and (
            depth == len(self._open) - 1 or depth >= self._innermost(scope_tags)
        ):
            while len(self._open) > depth:
                self._depths[self._open.pop()[0]].pop()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS or tag in _BREAKS:
            self._end_block()
        if tag in _BLOCKS:
            self._close({"p"}, _PARAGRAPH_SCOPE)
            if tag in _IMPLIED_ENDS:
                self._close(*_IMPLIED_ENDS[tag])
        elif tag in _VOID or tag in _BREAKS or attributes.endswith("/") and tag != "a":
            return
        elif tag == "a":
            self._in_link = True
        label, boilerplate_level, is_hidden = _classify_element(tag, attributes)
        container = self._open[-1][1]
        if (
            is_hidden
            or container
            and tag not in _BLOCKS
            and _is_inline_boilerplate(label, boilerplate_level, container)
        ):
            container = None
        elif container and tag in _BLOCKS:
            container = Element(tag, label, container, boilerplate_level)
            container.parent.children.append(container)
            self.elements.append(container)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, container))

    def _end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            self._close(HEADINGS if tag in HEADINGS else {tag})
        else:
            self._close({tag}, frozenset() if tag in _WIDGETS else _BLOCKS)
        self._in_link = self._in_link and tag != "a" and bool(self._depths["a"])
