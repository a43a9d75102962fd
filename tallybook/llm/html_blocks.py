"""Split a web page into blocks of visible text, tolerating malformed HTML as a browser does."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Page regions inferred from the markup. Articles nested in a SIDE region, such as comments, remain SIDE.
UNMARKED, MAIN, ARTICLE, FRAME, SIDE = range(5)

# HTML elements grouped by how they are rendered.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in tag names, roles, classes and ids that identify page regions.
_ASIDE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts aside comment commentlist comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus foot footer gdpr modal newsletter notice outbrain popup promo "
    "recommended related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe "
    "taboola trending".split()
)
_NAVIGATION_KEYWORDS = frozenset(
    "alert banner breadcrumb breadcrumbs form header login masthead menu menubar nav navbar navigation pager "
    "pagination search toolbar topbar widget".split()
)
_CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
# Ignore classes that describe the page, not the element ("has-sidebar", "tag-social"), and opaque ones ("x1ad9").
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*|[-_](?:with|and|no)[-_]\S*|\b[a-z]*+[0-9]++[a-z]\w*"
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WRAPPER_TEXT_RATIO = 0.7


class Element:
    """An HTML element with state inherited from its ancestors. ``parent`` and ``block`` skip inline elements."""

    def __init__(
        self,
        number: int,
        tag: str,
        attributes: dict[str, str | None],
        parent: Element | None,
        region: int,
    ):
        self.tag = tag
        self.parent: Element | None = parent and parent.block
        self.block: Element = (
            self if parent is None or tag in _BLOCK_TAGS else parent.block
        )
        self.family = (self.parent, tag, attributes.get("class") or number)
        """Grouping key for siblings with the same tag and class, such as the sections of an article."""
        self.part = region
        self.marked_by: int = (
            parent.marked_by if parent and parent.part == region else number
        )
        self.in_link = bool(parent) and (
            parent.in_link or tag == "a" and "href" in attributes
        )
        self.unseen = bool(parent) and (parent.unseen or _is_hidden(tag, attributes))
        self.holds_blocks = False


class Block(NamedTuple):
    """A run of text between two line breaks. ``part`` is the page region containing most of its characters."""

    text: str
    element: Element
    part: int
    link_share: float

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


class Page(NamedTuple):
    title: str
    blocks: list[Block]
    elements: list[Element]
    """Elements in document order."""


def read_page(html: str) -> Page:
    """Parse a page's title and text blocks, decoding character references and collapsing whitespace."""
    page = _BlockParser().read(html)
    wrapper_index = _find_misclassified_wrapper(page)
    return _BlockParser(unmarked=wrapper_index).read(html) if wrapper_index else page


def _find_misclassified_wrapper(page: Page) -> int | None:
    """Return the index of a div or form marked as boilerplate that contains the main heading and most of the text."""
    if any(block.part in (MAIN, ARTICLE) for block in page.blocks):
        return None
    char_counts: Counter[int] = Counter()
    for block in page.blocks:
        char_counts[block.element.marked_by] += block.prose
    candidates = (
        block.element.marked_by
        for block in page.blocks
        if block.element.tag == "h1" and block.part >= FRAME
    )
    wrappers = (
        index for index in candidates if page.elements[index].tag in ("div", "form")
    )
    return next(
        (
            index
            for index in wrappers
            if char_counts[index] > _WRAPPER_TEXT_RATIO * char_counts.total()
        ),
        None,
    )


def _is_hidden(tag: str, attrs: dict[str, str | None]) -> bool:
    if tag in ("html", "body"):
        return False
    return (
        tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
    )


def _classify_region(tag: str, attrs: dict[str, str | None], parent_region: int) -> int:
    if tag == "main" or attrs.get("role") == "main":
        return ARTICLE if parent_region == ARTICLE else MAIN
    if tag in ("html", "body") or parent_region == SIDE:
        return parent_region
    words = {tag}
    if attrs:
        # Skip heading ids, which are usually generated from the heading text.
        attr_names = (
            ("role", "class")
            if re.fullmatch("h[1-6]", tag)
            else ("role", "class", "id", "itemprop")
        )
        attr_text = _IGNORED_NAME_PATTERN.sub(
            "", " ".join(attrs.get(name) or "" for name in attr_names)
        )
        words.update(word.lower() for word in _NAME_WORD_PATTERN.findall(attr_text))
    if parent_region in (MAIN, ARTICLE) or words & {"article", "entry", "post"}:
        words.discard("header")
    if words & _ASIDE_KEYWORDS:
        return SIDE
    if tag == "article":
        return ARTICLE
    if words & _NAVIGATION_KEYWORDS:
        return FRAME
    return (
        MAIN
        if parent_region == UNMARKED and words & _CONTENT_KEYWORDS
        else parent_region
    )


class _BlockParser(HTMLParser):
    def __init__(self, unmarked: int | None = None):
        super().__init__()
        self._unmarked = unmarked
        self._title: list[str] = []
        self._blocks: list[Block] = []
        self._elements = [Element(0, "", {}, None, UNMARKED)]
        self._open = self._elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, Element]] = []

    def read(self, html: str) -> Page:
        # Browsers treat marked sections as comments, whereas HTMLParser rejects unknown ones.
        # The trailing comment closes markup left open by a truncated page, which the parser would rescan at every "<".
        self.feed(
            html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! [") + "<!---->"
        )
        self.close()
        self._end_block()
        return Page(
            " ".join("".join(self._title).split()), self._blocks, self._elements
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while (
                tag != "br"
                and self._open[-1].block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
                and self._in_sight()
            ):
                self._close(self._open[-1].block.tag)
            if not self._open[-1].unseen:
                self._end_block()
                self._open[-1].block.holds_blocks = True
        elif tag == "a" == self._open[-1].tag:
            self._close(tag)
        if tag not in _VOID_TAGS:
            index = len(self._elements)
            parent = self._open[-1]
            attributes = dict(attrs)
            region = (
                parent.part
                if index == self._unmarked
                else _classify_region(tag, attributes, parent.part)
            )
            self._elements.append(Element(index, tag, attributes, parent, region))
            self._open.append(self._elements[-1])
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self._in_sight():
            self._end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title" and not self._open_tags["svg"]:
            self._title.append(data)
        elif not element.unseen:
            self._runs.append((data, element))

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        if runs and (text := " ".join("".join(data for data, _ in runs).split())):
            counts, link_chars = [0] * (SIDE + 1), 0
            for data, element in runs:
                n_chars = len(data.strip())
                counts[element.part] += n_chars
                link_chars += n_chars * element.in_link
            self._blocks.append(
                Block(
                    text,
                    runs[0][1].block,
                    counts.index(max(counts)),
                    link_chars / sum(counts),
                )
            )

    def _in_sight(self) -> bool:
        """Return whether the current tag applies to the open block rather than to a hidden element inside it."""
        return self._open[-1].unseen == self._open[-1].block.unseen

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
