"""A lenient, linear-time HTML parser that produces elements and text fragments."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"""
    <!--(?:-?>|.*?(?:-->|\Z))                                                       # a comment
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)        # a tag and its attributes
    | <[!?/][^>]*>?                                                                 # a declaration
    """,
    re.DOTALL | re.VERBOSE,
)

# Void tags (no content), raw text tags (content is not page text), and block-level tags.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript noframes iframe".split()
}
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)

# Maps each tag with an optional end tag to (open tags it implicitly closes, enclosing tags that limit the scope).
_IMPLIED_ENDS = {
    "a": ({"a"}, _BLOCK_TAGS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_IMPLIED_END_DEPTH = 32


@dataclass(slots=True)
class Element:
    """An HTML element. `parent` is an index into `Page.elements`, where parents precede children and the body is 0."""

    tag: str
    attributes: str
    parent: int


class Page:
    """A parsed page with its `elements` and `pieces`: (enclosing element index, decoded text), in document order.

    Each block boundary is recorded as a separate piece: a single space assigned to the body.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", "", 0)]
        self.pieces: list[tuple[int, str]] = []
        self._open = [0]
        self._n_open: Counter[str] = Counter()

        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            closing_slash, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if tag in _BLOCK_TAGS or tag == "br":
                self.pieces.append((0, " "))
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            else:
                self._start(tag, attributes)
        self._add_text(html[pos:])

    def _add_text(self, text: str) -> None:
        if text:
            self.pieces.append(
                (self._open[-1], _decode_entities(text) if "&" in text else text)
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
        if tag in _IMPLIED_ENDS:
            to_close, scope_tags = _IMPLIED_ENDS[tag]
            stack = (
                self.elements[idx].tag
                for idx in reversed(self._open[-_IMPLIED_END_DEPTH:])
            )
            if (
                nearest := next(
                    (name for name in stack if name in to_close or name in scope_tags),
                    None,
                )
            ) in to_close:
                self._end(nearest)
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self.elements.append(Element(tag, attributes, self._open[-1]))
            self._open.append(len(self.elements) - 1)
            self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag = self.elements[self._open.pop()].tag
            self._n_open[closed_tag] -= 1


def _decode_entities(text: str) -> str:
    """Decode HTML character references, treating numeric references too long for `int` as invalid."""
    return unescape(re.sub(r"&#\d{100,};?", "�", text))
