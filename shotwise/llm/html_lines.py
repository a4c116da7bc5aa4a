"""Parse HTML into lines of text, one per block element, using the standard library's event-based parser."""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Block elements that contain prose.
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary ul".split()
)
# Block elements that contain boilerplate around the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# All elements that start or end a line.
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "address article body br center details div fieldset hr html main section table tbody td tfoot th thead tr".split()
    )
)
# ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright disclaimer footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Keywords indicating that a class name describes a layout or topic rather than the element, e.g. 'has-sidebar'.
LAYOUT_KEYWORDS = frozenset("category has no tag with without".split())
# Maps a start tag to the elements it implicitly closes, whose end tags are optional.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# An element containing the headline and this fraction of a page's lines is a page wrapper, regardless of class or id.
_WRAPPER_TEXT_RATIO = 0.8
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# These references exceed any valid code point, and Python refuses to parse integers with thousands of digits.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with state inherited from its ancestors and the range of lines it spans.

    Elements share a ``path`` if they have the same sequence of tags and classes from the root.
    """

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    block: "Element | None" = None
    article: "Element | None" = None
    declared: bool = False
    furniture: bool = False
    unseen: bool = False
    link: bool = False
    first_line: int = 0
    end_line: int = 0
    number: int = 0
    path: int = 0


@dataclass(slots=True)
class Line:
    """A block's text, its non-link character count, and the number of tags opened since the previous line."""

    text: str
    plain_chars: int
    tags: int
    block: Element


def _has_boilerplate_marker(attributes: dict[str, str | None]) -> bool:
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    word_sets = (
        {part.lower() for part in _NAME_PART_PATTERN.findall(name)} for name in names
    )
    has_keyword = any(
        words & BOILERPLATE_KEYWORDS and not words & LAYOUT_KEYWORDS
        for words in word_sets
    )
    return has_keyword or attributes.get("role") in BOILERPLATE_ROLES


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in style
    )


class _LineParser(HTMLParser):
    """Tracks open elements and the current line without building a DOM. Elements are numbered in document order."""

    def __init__(self, wrapper_numbers: Container[int]):
        super().__init__()
        self.lines: list[Line] = []
        self._frames = wrapper_numbers
        self._n_elements = 0
        self._top = Element("")
        self._top.block = self._top
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while tag != "br" and self._top.block.tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._top.block.tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            self._top = self._child(tag, dict(attrs))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._top.unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._top.link else 0

    def close(self) -> None:
        super().close()
        self._close("")

    def _child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._top
        is_main = tag == "main" or attributes.get("role") == "main"
        self._n_elements += 1
        is_wrapper = tag in ("html", "body") or self._n_elements in self._frames
        has_marker = (
            bool(attributes) and not is_wrapper and _has_boilerplate_marker(attributes)
        )
        is_exempt = tag == "header" and parent.declared or tag == "form" and is_wrapper
        child = Element(
            tag,
            attributes.get("class") or "",
            parent,
            first_line=len(self.lines),
            number=self._n_elements,
        )
        child.path = hash((parent.path, tag, child.classes))
        child.block = child if tag in BLOCK_TAGS else parent.block
        child.article = child if tag == "article" else parent.article
        child.declared = parent.declared or is_main or tag == "article"
        child.furniture = not is_main and (
            parent.furniture or has_marker or tag in BOILERPLATE_TAGS and not is_exempt
        )
        child.unseen = parent.unseen or tag in INVISIBLE_TAGS or _is_hidden(attributes)
        child.link = parent.link or tag == "a" and "href" in attributes
        # Hide inline boilerplate, since it has no line of its own to filter out. Code is exempt because
        # a class like 'comment' is syntax highlighting there.
        child.unseen |= (
            has_marker
            and tag not in BLOCK_TAGS
            and not self._open["pre"]
            and not self._open["code"]
        )
        return child

    def _close(self, tag: str) -> None:
        while True:
            element = self._top
            if element.block is element:
                self._end_line()
            element.end_line = len(self.lines)
            self._open[element.tag] -= 1
            self._top = element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(
                    text,
                    max(len(text) - self._link_chars, 0),
                    self._tags,
                    self._top.block,
                )
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0


def _parse_html(html: str, wrapper_numbers: Container[int] = ()) -> list[Line]:
    parser = _LineParser(wrapper_numbers)
    parser.feed(html)
    parser.close()
    return parser.lines


def _find_misclassified_wrappers(lines: list[Line]) -> set[int]:
    """Return the element numbers of page wrappers and articles that enclose a headline.

    The result is empty unless all prose was classified as boilerplate.
    """
    if any(
        line.plain_chars and line.block.tag in PROSE_TAGS and not line.block.furniture
        for line in lines
    ):
        return set()
    ancestors: set[Element] = set()
    for element in (line.block for line in lines if line.block.tag == "h1"):
        while element.furniture and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    min_lines = max(_WRAPPER_TEXT_RATIO * len(lines), 2)
    return {
        node.number
        for node in ancestors
        if node.tag == "article" or node.end_line - node.first_line >= min_lines
    }


def read_lines(html: str) -> list[Line]:
    """Return a page's visible blocks in document order, with character references decoded and whitespace collapsed."""
    # Browsers treat '<![' as the start of a comment, but some versions of the parser reject it.
    html = _OVERSIZED_CHARREF_PATTERN.sub("�", html).replace("<![", "<! [")
    lines = _parse_html(html)
    wrapper_numbers = _find_misclassified_wrappers(lines)
    return _parse_html(html, wrapper_numbers) if wrapper_numbers else lines
