"""Executor-side main-text extraction: parse a page into text blocks with their subtree hashes."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from operator import attrgetter
from typing import NamedTuple

import xxhash

# HTML tag groups: tags that start a text block, by category; void tags, which have no end tag;
# and tags whose content is not rendered as body text.
PROSE_TAGS = set("p h1 h2 h3 h4 h5 h6 pre blockquote figcaption ul ol dl table".split())
ITEM_TAGS = set("li dt dd caption thead tbody tfoot tr th td".split())
BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
CONTAINER_TAGS = set(
    "html body main article section div center figure details summary address".split()
)
BLOCK_TAGS = (
    PROSE_TAGS
    | ITEM_TAGS
    | BOILERPLATE_TAGS
    | CONTAINER_TAGS
    | {"fieldset", "hgroup", "hr"}
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    """title script style noscript template svg iframe object canvas audio video
    button select textarea label""".split()
)
# Open elements that each start tag implicitly closes, in addition to `<p>`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "th": {"th", "td"},
    "td": {"th", "td"},
    "tr": {"th", "td", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate around an article.
BOILERPLATE_KEYWORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination search toolbar
    header masthead banner footer contentinfo copyright sidebar aside complementary widget related
    notice alert dialog modal popup cookie cookies consent newsletter subscribe signup login
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    share sharing social comment comments replies""".split()
)
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A block of text.

    Attributes:
        subtree: Hash of the element's tag path and full content. Items and cells use the hash of
            their list or table. If a subtree repeats, all of its nested subtrees repeat too.
        is_prose: Whether the block is among the paragraphs of the page's main content.
        is_furniture: Whether the markup indicates boilerplate: the block is in a menu, advert,
            comment or similar, is outside the page's marked article (if any), or is mostly links.
    """

    text: str
    subtree: int
    is_prose: bool
    is_furniture: bool


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    place: int = 0
    is_furniture: bool = False
    rank: int = 0
    has_title: bool = False
    content: list = field(default_factory=list)
    digest: int = 0
    weight: int = 0


class _TextRun(NamedTuple):
    text: str
    linked_chars: int


class _OpenTag(NamedTuple):
    tag: str
    block: _Element
    silent: bool = False
    linked: bool = False


def extract_blocks(html: str) -> list[Block]:
    """Return all visible text blocks in document order."""
    elements = _TreeBuilder().build(html)
    article = _find_article_element(elements)
    runs = list(_iter_text_runs(elements[0], article))
    # Identify the main paragraphs as the (parent, tag) group with the most text.
    weights = Counter()
    for run, element, is_boilerplate in runs:
        if not is_boilerplate:
            weights[element.parent, element.tag] += len(run.text) * (
                3 if element.tag == "p" else 1
            )
    container, dominant_tag = max(weights, key=weights.get, default=(None, None))

    blocks = []
    for run, element, is_boilerplate in runs:
        in_main = not is_boilerplate and (
            article is not None or container in (element, element.parent)
        )
        is_prose = in_main and (
            element.tag in PROSE_TAGS or element.tag == dominant_tag
        )
        # Text directly inside a container is hashed as its own subtree, independent of its siblings.
        digest = (
            element.digest
            if element.tag in PROSE_TAGS
            else _hash(run.text, element.place)
        )
        blocks.append(Block(run.text, digest - 2**63, is_prose, is_boilerplate))
    return blocks


class _TreeBuilder(HTMLParser):
    """Builds the tree of block elements, inferring the end tags that are optional in HTML."""

    def build(self, html: str) -> list[_Element]:
        """Parse `html` and return its block elements in document order, starting with the root."""
        self._elements = [_Element("")]
        self._open = [_OpenTag("", self._elements[0])]
        self._open_tags = Counter()
        self._pieces, self._linked_chars = [], 0
        # Browsers read `<![` as the start of a comment; some versions of this parser fail on it.
        self.feed(html.replace("<![", "<!x["))
        self.close()
        self._end_run()
        for element in reversed(self._elements):
            _compute_hash_and_weight(element)
        return self._elements

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self._end_run()
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                if self._open[-1].tag in IGNORED_TAGS:
                    break
                self.handle_endtag(open_tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag in VOID_TAGS:
            return

        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        skip_text = parent.silent or tag in IGNORED_TAGS or _is_hidden(attributes)
        block = parent.block
        if tag in BLOCK_TAGS:
            is_boilerplate = tag in BOILERPLATE_TAGS or _has_boilerplate_name(
                tag, attributes
            )
            path_hash = _hash(tag, block.place)
            block = _Element(
                tag, block, path_hash, is_boilerplate, _article_rank(tag, attributes)
            )
            block.parent.content.append(block)
            self._elements.append(block)
        elif not (self._open_tags["pre"] or self._open_tags["code"]):
            skip_text = skip_text or _has_boilerplate_name(tag, attributes)
        self._open.append(
            _OpenTag(tag, block, skip_text, parent.linked or "href" in attributes)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            open_tag = self._open[-1].tag
            if open_tag in BLOCK_TAGS:
                if tag not in BLOCK_TAGS and tag not in IGNORED_TAGS:
                    return
                self._end_run()
            self._open_tags[self._open.pop().tag] -= 1
            if open_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._pieces.append(data)
            self._linked_chars += len(data.strip()) if self._open[-1].linked else 0

    def _end_run(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._open[-1].block.content.append(_TextRun(text, self._linked_chars))
        self._pieces, self._linked_chars = [], 0


def _compute_hash_and_weight(element: _Element) -> None:
    """Compute an element's hash and weight from its children, in place."""
    parts = []
    for child in element.content:
        if isinstance(child, _TextRun):
            parts.append(child.text)
            element.weight += max(len(child.text) - child.linked_chars, 1)
        elif child.weight:
            parts.append(str(child.digest))
            element.weight += 1 if child.is_furniture else child.weight
            element.has_title |= child.has_title
    element.digest = _hash("\n".join(parts), element.place)
    element.has_title |= element.tag == "h1" and element.weight > 0
    # A form, or a container with a name like "with-sidebar", may wrap the whole article.
    if element.has_title and element.tag in (
        "div",
        "form",
        "article",
        "main",
        "section",
    ):
        element.is_furniture &= element.weight < 200


def _find_article_element(elements: list[_Element]) -> _Element | None:
    """Return the element marked as the article, preferring one with a title, then rank, then length."""
    boilerplate = set()
    for element in elements:
        if element.is_furniture or element.parent in boilerplate:
            boilerplate.add(element)
    candidates = [
        element
        for element in elements
        if element.rank
        and (element.has_title or element.tag == "main" or element not in boilerplate)
    ]
    return max(candidates, key=attrgetter("has_title", "rank", "weight"), default=None)


def _iter_text_runs(
    root: _Element, article: _Element | None
) -> Iterator[tuple[_TextRun, _Element, bool]]:
    """Yield each text run, its element (the list or table, for items) and a boilerplate flag."""
    stack = [(root, root, False, article is not None)]
    while stack:
        node, element, in_article, is_boilerplate = stack.pop()
        if isinstance(node, _TextRun):
            yield node, element, is_boilerplate or (
                not in_article and _is_link_heavy(node, element)
            )
            continue
        # Keep the title from the article's own header. Treat a nested article as a comment.
        if node is article or (in_article and node.tag == "h1"):
            in_article, is_boilerplate = True, False
        elif in_article and node.tag == article.tag == "article":
            is_boilerplate |= node.is_furniture or (
                article.has_title and not node.has_title
            )
        else:
            is_boilerplate |= node.is_furniture
        container = element if node.tag in ITEM_TAGS else node
        stack += [
            (child, container, in_article, is_boilerplate)
            for child in reversed(node.content)
        ]


def _is_link_heavy(run: _TextRun, element: _Element) -> bool:
    density_threshold = 0.9 if element.tag == "p" else 0.5
    return element.tag != "h1" and run.linked_chars >= density_threshold * len(run.text)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    if not attributes or tag in ("html", "body"):
        return False
    # Ignore heading ids, which are usually generated from the heading text.
    attr_names = (
        ("class", "role") if re.fullmatch(r"h\d", tag) else ("class", "id", "role")
    )
    identifiers = " ".join(attributes.get(name, "") for name in attr_names)
    return not BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, IDENTIFIER_WORD_PATTERN.findall(identifiers))
    )


def _article_rank(tag: str, attributes: dict[str, str]) -> int:
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return 2
    return int(tag == "main" or attributes.get("role") == "main")


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed)
