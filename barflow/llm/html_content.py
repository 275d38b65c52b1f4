"""Separate a page's main content from boilerplate by scoring its containers and extracting text by normalised path."""

import re
from collections.abc import Sequence

from barflow.llm.html_tree import Element, Page

# Tags, ARIA roles, and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle adslot adv alert aside copyright disclaimer discussion disqus foot ftr gdpr login
    masthead modal navigation overlay pager pagination popup promo recommended related replies reply respond share
    sharing side signup social subscribe toolbar topbar""".split()
)

# These indicate boilerplate even as part of a longer word, like "cookiebar" or "topnav".
_BOILERPLATE_STEMS = re.compile(
    r"advert|banner|breadcrumb|comment(?!ary)|consent|cookie|footer|menu|^nav(?!al|y)|nav$|newsletter|notice|sidebar"
    r"|sponsor|widget"
)

# Words that indicate the article, and class names that describe one page or its state rather than the element.
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
_MODIFIER_CLASS = re.compile(
    r"(?:has|no|with|is|category|tag|author|format)[-_].*|active|current|odd|even", re.I
)

_CONTAINERS = frozenset("article body center div form main section table td".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

PATH_STEPS = 6

# Fraction of a container's score that propagates to the enclosing container.
_DECAY = 0.5

# Score multipliers for an article, a container named like one, and the innermost container with a title and body text.
_ARTICLE_BONUS = 2.0
_NAME_BONUS = 1.3
_TITLE_BONUS = 1.5

# Text up to this length, such as a byline, is too short to count as an article body or as competing content.
_BYLINE_CHARS = 120


class _Node:
    """An HTML element with its markup-derived features and text length statistics."""

    def __init__(self, element: Element):
        self.tag = element.tag
        self.parent = element.parent
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(element.attributes)
        }
        classes = [
            name
            for name in attrs.get("class", "").split()
            if not _MODIFIER_CLASS.fullmatch(name)
        ]
        self.names = classes or attrs.get("id", "").split()
        # Ignore heading ids, which are usually generated from the heading text.
        label = " ".join(classes) + (
            "" if self.tag in _HEADINGS else " " + attrs.get("id", "")
        )
        words = {word.lower() for word in _NAME_WORD.findall(label)}
        role = attrs.get("role", "").lower()

        self.is_article = (
            "article" in (self.tag, role) or attrs.get("itemprop") == "articleBody"
        )
        self.is_container = self.is_article or self.tag in _CONTAINERS
        self.is_main = "main" in (self.tag, role)
        self.is_header = self.tag == "header" or (
            "header" in words and self.tag not in _HEADINGS
        )
        self.is_furniture = (
            self.tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or bool(_INVISIBLE.search(attrs.get("style", "")))
        )
        has_boilerplate_name = any(
            word in _BOILERPLATE_WORDS or _BOILERPLATE_STEMS.search(word)
            for word in words
        )
        self.is_suspect = self.tag == "form" or has_boilerplate_name
        has_article_name = self.is_main or not words.isdisjoint(_ARTICLE_WORDS)
        self.bonus = (
            _ARTICLE_BONUS
            if self.is_article
            else _NAME_BONUS if has_article_name else 1.0
        )

        # Set by `_measure`: character counts for the node's own text, its subtree, its links and its <h1>.
        self.own_chars = self.chars = self.link_chars = self.title_chars = (
            self.n_links
        ) = 0
        self.holds_main = self.is_main

        # Set by `_mark_furniture`.
        self.in_article = self.in_header = self.in_heading = self.dropped = False

        # Set by `_score`: retained non-link characters, in total and excluding nested containers.
        self.kept_chars = self.direct_chars = 0
        self.score = 0.0
        self.holds_story = False

    @property
    def holds_title(self) -> bool:
        return self.title_chars > 0

    @property
    def is_titled_article(self) -> bool:
        return self.is_article and self.holds_title

    @property
    def rank(self) -> tuple[bool, float]:
        return self.is_titled_article, self.score * self.bonus

    @property
    def can_repeat(self) -> bool:
        """Whether repeats of this element belong to the same content. Unnamed containers may just share a path."""
        return bool(self.names) or self.tag in ("article", "section")

    def is_twin_of(self, other: "_Node") -> bool:
        is_matching_sibling = (self.parent, self.tag, self.names) == (
            other.parent,
            other.tag,
            other.names,
        )
        return self is other or (is_matching_sibling and self.can_repeat)

    @property
    def is_menu(self) -> bool:
        """Whether the node has several links and almost no other text, such as just a heading."""
        non_link_chars = self.chars - self.link_chars
        return self.n_links >= 3 and non_link_chars <= min(
            self.link_chars / 4, _BYLINE_CHARS / 2
        )

    @property
    def step(self) -> str:
        """The node's path segment: its tag and sorted class names, with page-specific numbers removed."""
        return ".".join(
            [
                self.tag,
                *sorted(
                    {re.sub(r"\d{2,}", "", name.lower())[:40] for name in self.names}
                )[:4],
            ]
        )

    @property
    def shows_text(self) -> bool:
        return not self.dropped and (self.in_heading or not self.in_header)


class ContentExtractor:
    """Extracts the main content of one page by flagging boilerplate and scoring containers."""

    def __init__(self, html: str):
        page = Page(html)
        self._pieces = page.pieces
        self._nodes = [_Node(element) for element in page.elements]
        self._measure()
        self._mark_furniture()
        self._score()
        self._containers = [
            node for node in self._nodes if node.is_container and not node.dropped
        ]
        self._best = self._widened(max(self._containers, key=lambda node: node.rank))

    def _measure(self) -> None:
        for node_idx, text in self._pieces:
            self._nodes[node_idx].own_chars += len(text.strip())
        for node in reversed(self._nodes):
            node.chars += node.own_chars
            if node.tag == "a":
                node.link_chars, node.n_links = node.chars, 1
            elif node.tag == "p" and node.link_chars < 0.9 * node.chars:
                # Inline links in prose never count towards menu detection, however many there are.
                node.link_chars = node.n_links = 0
            elif node.tag == "h1":
                node.title_chars = node.chars
            node.holds_main |= node.is_titled_article
            if (
                parent := self._nodes[node.parent]
            ) is not node and not node.is_furniture:
                parent.chars += node.chars
                parent.link_chars += node.link_chars
                parent.n_links += node.n_links
                parent.title_chars += node.title_chars
                parent.holds_main |= node.holds_main

    def _mark_furniture(self) -> None:
        """Mark boilerplate nodes as dropped.

        Forms and nodes with boilerplate-like names are dropped unless they wrap the article. An article's header
        contributes only its headings.
        """
        body = self._nodes[0]
        for node in self._nodes[1:]:
            parent = self._nodes[node.parent]
            wraps_article = node.holds_main or (
                node.holds_title and not node.is_header and 2 * node.chars > body.chars
            )
            wraps_article |= node.tag == "form" and node.chars == body.chars > 200
            node.in_article = parent.in_article or node.is_article
            node.in_heading = parent.in_heading or node.tag in _HEADINGS
            node.in_header = parent.in_header or (node.is_header and not wraps_article)
            is_site_header = (
                node.is_header and parent.bonus == 1 and not node.in_article
            )
            is_likely_boilerplate = node.is_suspect or node.is_menu or is_site_header
            node.dropped = (
                parent.dropped
                or node.is_furniture
                or (is_likely_boilerplate and not wraps_article)
            )

    def _score(self) -> None:
        """Score nodes by non-link text length, at full weight for the nearest container and decayed for outer ones."""
        for node in reversed(self._nodes):
            visible_chars = node.own_chars if node.shows_text else 0
            node.score += visible_chars
            node.kept_chars += visible_chars
            node.direct_chars += visible_chars
            has_body = node.kept_chars > node.title_chars + _BYLINE_CHARS
            if (
                node.is_container
                and node.holds_title
                and has_body
                and not node.holds_story
            ):
                node.bonus, node.holds_story = node.bonus * _TITLE_BONUS, True
            if (parent := self._nodes[node.parent]) is not node and node.tag != "a":
                parent.score += node.score * (_DECAY if node.is_container else 1)
                parent.kept_chars += node.kept_chars
                parent.holds_story |= node.holds_story
                parent.direct_chars += 0 if node.is_container else node.direct_chars

    def _lineage(self, node: _Node, max_length: int) -> list[_Node]:
        """Return the node and its nearest ancestors, up to `max_length` nodes in total."""
        lineage = [node]
        while len(lineage) < max_length and lineage[-1] is not self._nodes[0]:
            lineage.append(self._nodes[lineage[-1].parent])
        return lineage

    def _path(self, node: _Node) -> str:
        return ">".join(
            path_node.step for path_node in reversed(self._lineage(node, PATH_STEPS))
        )

    def _widened(self, best: _Node) -> _Node:
        """Expand `best` to its enclosing article, or an ancestor adding mostly direct text or a title and lead."""
        lineage = self._lineage(best, PATH_STEPS)
        trailing_chars = 0
        for child, ancestor in zip(lineage, lineage[1:]):
            if ancestor is self._nodes[0] or best.is_titled_article:
                break
            siblings = [node for node in self._nodes if node.parent == child.parent]
            next_siblings = siblings[siblings.index(child) + 1 :]
            trailing_chars += sum(
                node.kept_chars for node in next_siblings if not node.is_twin_of(best)
            )
            size = sum(
                node.kept_chars for node in self._containers if node.is_twin_of(best)
            )
            added = ancestor.kept_chars - size
            adds_prose = (
                child is best
                and not best.is_article
                and 2 * ancestor.direct_chars > added
            )
            adds_lead = (
                trailing_chars <= _BYLINE_CHARS
                and added <= ancestor.title_chars + max(size, _BYLINE_CHARS)
            )
            adds_title = ancestor.holds_title and not best.holds_title and adds_lead
            if ancestor.is_container and (
                ancestor.is_article
                or adds_title
                or (adds_prose and not best.holds_story)
            ):
                best, trailing_chars = ancestor, 0
        return best

    def best_path(self) -> str:
        """Return the path of the most likely article container, based on this page alone."""
        return self._path(self._best)

    def extract(self, consensus_paths: Sequence[str] = ()) -> tuple[str, str]:
        """Return (text, path) for the first of `consensus_paths` present in the page.

        The page's own best path takes precedence if it is a consensus path or points to an article with a title.
        Otherwise it is the fallback.
        """
        nodes_by_path: dict[str, list[_Node]] = {}
        for node in self._containers:
            nodes_by_path.setdefault(self._path(node), []).append(node)
        own_path = self.best_path()
        prefer_own = own_path in consensus_paths or self._best.is_titled_article
        path = (
            own_path
            if prefer_own
            else next(
                (path for path in consensus_paths if path in nodes_by_path), own_path
            )
        )

        best = max(nodes_by_path[path], key=lambda node: node.rank)
        matches = [
            node
            for node in nodes_by_path[path]
            if (node.names, node.rank[0]) == (best.names, best.rank[0])
        ]
        selected = set(matches if best.can_repeat else [best])
        for node in self._nodes:
            if self._nodes[node.parent] in selected:
                selected.add(node)
        keep_mask = [node in selected and node.shows_text for node in self._nodes]
        text = "".join(
            text
            for node_idx, text in self._pieces
            if keep_mask[node_idx] or text == " "
        )
        return " ".join(text.split()), path
