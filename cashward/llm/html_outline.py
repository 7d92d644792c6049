"""Parse an HTML page into text blocks and the hashed subtrees that contain them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, compress
from typing import NamedTuple

from xxhash import xxh3_64_digest

# Element categories from the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS)

# Tags and ARIA roles that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)

# A class or id marks boilerplate only if it consists entirely of these words, optionally combined
# with generic words: "share-buttons" matches, but "share-price" does not.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie "
    "cookies dialog footer menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related share sidebar social sponsor sponsored subscribe".split()
)
_COMMENT_WORDS = {"comment", "comments", "replies", "reply"}
_HEADER_WORDS = {"header", "masthead"}
_GENERIC_WORDS = set(
    "area articles bar block bottom box button buttons container form global icons item left links "
    "list main page posts primary reader right section site slot top user widget wrapper".split()
)
_HINT_WORDS = _BOILERPLATE_WORDS | _COMMENT_WORDS | _HEADER_WORDS

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Used to truncate numeric character references. Eight significant digits already exceed the
# Unicode range, and thousands of digits would make the decoder raise.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")

# Outside the article, a block with at least this link density is treated as a menu.
_MENU_LINK_DENSITY = 0.6


class Subtree(NamedTuple):
    """An element's hash, its block range ``[start, end)``, and whether it is in the article.

    ``in_article`` is false for an element whose class or id hints at boilerplate. Such an element
    is kept unless it is also repeated on the same host.
    """

    digest: int
    start: int
    end: int
    in_article: bool


class Outline(NamedTuple):
    """A page's text blocks in order (None where the markup excludes one) and its subtrees."""

    blocks: list[str | None]
    subtrees: list[Subtree]


def parse_outline(html: str) -> Outline:
    """Parse a page, tolerating malformed HTML. Subtree hashes cover only tags and text."""
    parser = _OutlineParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    excluded = list(_find_boilerplate(parser))
    excluded += _find_teasers(parser, parser.outside(excluded))
    excluded_mask = parser.covered_by(excluded)
    visible = parser.outside(excluded)
    marked = _find_marked_article(parser, visible)
    body = marked or _find_likely_article(visible)
    article_mask = parser.covered_by(body)
    titles = [element for element in visible if element.tag == "h1"]
    if not any(title.lies_in(article_mask) for title in titles):
        article_mask = parser.covered_by(body + titles)

    blocks = [
        (
            None
            if excluded_mask[i]
            or not article_mask[i]
            and (marked or parser.is_links[i])
            else text
        )
        for i, text in enumerate(parser.blocks)
    ]
    article_prefix_sums = [0, *accumulate(article_mask)]
    hint_mask = parser.covered_by(
        e for e in visible if e.role == "hinted" and not parser.is_most(e)
    )

    def is_in_article(element: _Element) -> bool:
        overlaps_article = (
            article_prefix_sums[element.end] > article_prefix_sums[element.start]
        )
        return overlaps_article and not element.lies_in(hint_mask)

    subtrees = [
        Subtree(e.digest, e.start, e.end, is_in_article(e)) for e in parser.elements
    ]
    return Outline(blocks, subtrees)


@dataclass(slots=True)
class _Element:
    tag: str
    role: str | None
    start: int
    end: int = 0
    digest: int = 0
    paragraph_chars: int = 0
    parts: list[bytes] = field(default_factory=list)

    def lies_in(self, mask: list[bool]) -> bool:
        return all(mask[i] for i in range(self.start, self.end))


class _OutlineParser(HTMLParser):
    """Collect text ``blocks`` in document order and their enclosing ``elements`` in post-order."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []
        self.is_links: list[bool] = []
        self.elements: list[_Element] = []
        self._open = [_Element("", None, 0)]
        self._open_blocks = self._open.copy()
        self._tags: Counter[str] = Counter()
        self._roles: Counter[str | None] = Counter()
        self._text: list[str] = []
        self._link_chars = 0
        self._prose_before = [0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        if tag in _BLOCK_TAGS and not self._roles["unseen"]:
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
            self._end_block()
        in_article = bool(self._roles["article"] or self._roles["main"])
        element = _Element(
            tag, _classify_element(tag, dict(attrs), in_article), len(self.blocks)
        )
        self._open.append(element)
        self._tags[tag] += 1
        self._roles[element.role] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._tags[tag]:
            while self._pop().tag != tag:
                pass
        elif tag in ("br", "p"):
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._is_shown():
            self._text.append(data)
            self._link_chars += len(data) if self._tags["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![`` as a comment, as browsers do. The base class raises on unknown sections."""
        end = self.rawdata.find(">", start)
        return end + 1 if end >= 0 else len(self.rawdata)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if self.rawdata.startswith("<"):
            self.rawdata = ""
        super().close()
        while len(self._open) > 1:
            self._pop()
        self._end_block()

    def covered_by(self, elements: Iterable[_Element]) -> list[bool]:
        """Return a mask of the blocks contained in any of ``elements``."""
        depth_deltas = [0] * (len(self.blocks) + 1)
        for element in elements:
            depth_deltas[element.start] += 1
            depth_deltas[element.end] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]

    def outside(self, elements: list[_Element]) -> list[_Element]:
        """Return the page's elements that have at least one block outside ``elements``."""
        mask = self.covered_by(elements)
        return [element for element in self.elements if not element.lies_in(mask)]

    def is_most(self, element: _Element) -> bool:
        """Return whether ``element`` contains over half of the page's text, ignoring link menus."""
        prefix_sums = self._prose_before
        return (
            2 * (prefix_sums[element.end] - prefix_sums[element.start])
            > prefix_sums[-1]
        )

    def _is_shown(self) -> bool:
        return not (self._roles["unseen"] or self._roles["hidden"])

    def _end_block(self) -> None:
        if not self._text or not self._is_shown():
            return
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(text)
            self.is_links.append(self._link_chars >= _MENU_LINK_DENSITY * len(text))
            self._prose_before.append(
                self._prose_before[-1] + len(text) * (not self.is_links[-1])
            )
            self._open_blocks[-1].parts.append(xxh3_64_digest(text.encode()))
            container_idx = -2 if self._open_blocks[-1].tag == "p" else -1
            self._open_blocks[container_idx].paragraph_chars += (
                len(text) - self._link_chars
            )
        self._text, self._link_chars = [], 0

    def _pop(self) -> _Element:
        element = self._open.pop()
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop()
            if element.parts:
                digest = xxh3_64_digest(element.tag.encode() + b"".join(element.parts))
                self._open_blocks[-1].parts.append(digest)
                element.digest = int.from_bytes(digest, "big", signed=True)
                element.end = len(self.blocks)
                self.elements.append(element)
        self._tags[element.tag] -= 1
        self._roles[element.role] -= 1
        return element


def _classify_element(
    tag: str, attrs: dict[str, str | None], in_article: bool
) -> str | None:
    """Return an element's role based on its markup, or None if it has none.

    The roles are ``unseen`` (not rendered), ``hidden``, ``comments``, ``article``, ``main``,
    ``furniture`` (boilerplate by tag or ARIA role), ``named`` (boilerplate by class or id) and
    ``hinted`` (a class or id only contains a boilerplate word).
    """
    if tag in _NON_RENDERED_TAGS:
        return "unseen"
    token_sets: list[set[str]] = []
    if attrs and tag not in ("html", "body"):
        if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""):
            return "hidden"
        # A heading's id is usually generated from its text, so it does not indicate a role.
        name_attrs = ("class",) if tag in _HEADING_TAGS else ("class", "id")
        names = " ".join(attrs.get(attr) or "" for attr in name_attrs).split()
        token_sets = [
            {word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)}
            for name in names
        ]
    matched = set().union(
        *(tokens for tokens in token_sets if tokens - _GENERIC_WORDS <= _HINT_WORDS)
    )
    aria_role = (attrs.get("role") or "").lower()
    if tag not in _BLOCK_TAGS:
        return (
            "hidden"
            if aria_role in _BOILERPLATE_ROLES or matched & _BOILERPLATE_WORDS
            else None
        )
    if matched & _COMMENT_WORDS:
        return "comments"
    if "article" in (tag, aria_role) or attrs.get("itemprop") == "articleBody":
        return "article"
    if "main" in (tag, aria_role):
        return "main"
    if (
        tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
        or tag == "header"
        and not in_article
    ):
        return "furniture"
    if matched & _BOILERPLATE_WORDS or matched & _HEADER_WORDS and not in_article:
        return "named"
    return "hinted" if any(tokens & _HINT_WORDS for tokens in token_sets) else None


def _find_boilerplate(parser: _OutlineParser) -> Iterable[_Element]:
    """Yield the elements marked as boilerplate, except those that wrap the article.

    A wrapper, such as a page-wide form, contains most of the page's text. It must also either
    contain a landmark (an h1, main or article element), or be flagged only by its class, id or form
    tag on a page with no article or main markup.
    """
    has_content_markup = any(
        element.role in ("article", "main") for element in parser.elements
    )
    last_start = dict.fromkeys(("h1", "main", "article"), -1)
    for element in parser.elements:
        if element.role in ("furniture", "named", "comments"):
            # Comments are often marked up as articles themselves.
            landmarks = ("h1", "main") if element.role == "comments" else last_start
            has_landmark = any(last_start[name] >= element.start for name in landmarks)
            is_ambiguous = not has_content_markup and (
                element.role == "named" or element.tag == "form"
            )
            if not ((has_landmark or is_ambiguous) and parser.is_most(element)):
                yield element
        for name in last_start.keys() & {element.tag, element.role}:
            last_start[name] = element.start


def _find_teasers(parser: _OutlineParser, visible: list[_Element]) -> list[_Element]:
    """Return the marked articles as teasers if the main element has a longer, unmarked article."""
    articles = [element for element in visible if element.role == "article"]
    main_mask = parser.covered_by(
        element for element in visible if element.role == "main"
    )
    candidates = [element for element in visible if element.lies_in(main_mask)]
    return articles if _find_longer_article(parser, articles, candidates) else []


def _find_marked_article(
    parser: _OutlineParser, visible: list[_Element]
) -> list[_Element]:
    """Return the marked articles plus any longer unmarked one, falling back to main elements."""
    if articles := [element for element in visible if element.role == "article"]:
        return articles + _find_longer_article(parser, articles, visible)
    return [element for element in visible if element.role == "main"]


def _find_longer_article(
    parser: _OutlineParser, articles: list[_Element], candidates: list[_Element]
) -> list[_Element]:
    """Find a candidate with more paragraph text than all ``articles``, unless one has the title."""
    article_mask = parser.covered_by(articles)
    if any(
        element.tag == "h1" and element.lies_in(article_mask) for element in candidates
    ):
        return []
    best = _find_likely_article(
        [element for element in candidates if not element.lies_in(article_mask)]
    )
    marked_chars = sum(map(len, compress(parser.blocks, article_mask)))
    return [element for element in best if element.paragraph_chars > marked_chars]


def _find_likely_article(elements: list[_Element]) -> list[_Element]:
    """Find the element with the most direct paragraph text. Ties go to the first one closed."""
    best = max(elements, key=lambda element: element.paragraph_chars, default=None)
    return [best] if best and best.paragraph_chars > 0 else []
