"""Parse HTML into trees of block elements and text, and compare them with simple tree matching."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Elements nested beyond this depth become siblings, as in browsers. No text is lost.
MAX_DEPTH = 120
# Long child lists are matched in chunks of this size to keep the cost linear in their length.
MATCH_STRETCH = 64
# Label for a text node: any number of consecutive plain paragraphs and bare text.
PROSE = "#prose"

# HTML tags grouped by how the parser handles them.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rb rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
_SKIPPED_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_PARAGRAPH_TAGS = set("p h1 h2 h3 h4 h5 h6 li dd dt pre blockquote".split())
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that commonly mark the boilerplate around an article.
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies disqus footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate an element's own role.
_MODIFIER_CLASS_RE = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TRUNCATED_TAG_RE = re.compile(r"<[A-Za-z/!][^<>]*\Z")
_DIGITS_RE = re.compile(r"\d+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

ARTICLE = "article"
MAIN = "main"
HEADLINE = "headline"
HEADER = "header"
FURNITURE = "furniture"


class Node(NamedTuple):
    """An element node with ``children``, or a text node with ``blocks`` of text."""

    label: str
    role: str | None
    children: list["Node"]
    blocks: list[str]
    linked_chars: int

    def walk(self) -> Iterator["Node"]:
        yield self
        for child in self.children:
            yield from child.walk()


def _classify_element(tag: str, attributes: dict[str, str]) -> str | None:
    attr_text = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = {
        word.lower() for word in _WORD_RE.findall(_MODIFIER_CLASS_RE.sub("", attr_text))
    }
    if tag == "main" or attributes.get("role") == "main":
        return MAIN
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_KEYWORDS:
        return FURNITURE
    if "hidden" in attributes or _HIDDEN_STYLE_RE.search(attributes.get("style", "")):
        return FURNITURE
    if tag == "article":
        return ARTICLE
    if tag == "h1":
        return HEADLINE
    return (
        HEADER if tag == "header" or words in ({"header"}, {"site", "header"}) else None
    )


@dataclass
class _OpenElement:
    tag: str
    label: str
    role: str | None = None
    children: list[Node] = field(default_factory=list)

    def add(self, node: Node) -> None:
        if node.label == PROSE and self.children and self.children[-1].label == PROSE:
            last = self.children.pop()
            last.blocks.extend(node.blocks)
            node = last._replace(linked_chars=last.linked_chars + node.linked_chars)
        self.children.append(node)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [_OpenElement("", "#page")]
        self._text: list[str] = []
        self._linked_chars, self._in_link = 0, False
        self._unread: list[str] = []

    def build(self, html: str) -> Node:
        # Treat marked sections as comments, as browsers do. The stdlib parser can fail on them.
        self.feed(_TRUNCATED_TAG_RE.sub("", html).replace("<![", "<!("))
        self.close()
        self._close_from(1)
        return Node("#page", None, self._open[0].children, [], 0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _SKIPPED_TAGS:
            self._unread.append(tag)
        if self._unread or tag in _DOCUMENT_TAGS:
            return
        if tag in ("br", "hr"):
            self._end_block()
        elif tag == "a":
            self._in_link = True
        elif tag not in _INLINE_TAGS and tag not in _VOID_TAGS:
            self._start_element(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if self._unread:
            if tag in self._unread:
                del self._unread[self._unread.index(tag) :]
        elif tag == "a":
            self._in_link = False
        elif tag not in _INLINE_TAGS and tag not in _VOID_TAGS:
            depths = [
                depth for depth, element in enumerate(self._open) if element.tag == tag
            ]
            self._close_from(depths[-1] if depths else len(self._open))

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._text.append(data)
            self._linked_chars += len(data.strip()) * self._in_link

    def _start_element(self, tag: str, attributes: dict[str, str]) -> None:
        self._close_from(MAX_DEPTH)
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_from(len(self._open) - 1)
        names = [
            *attributes.get("class", "").split()[:1],
            *attributes.get("id", "").split(),
        ]
        label = ".".join([tag, *(_DIGITS_RE.sub("", name) for name in names)])
        self._open.append(_OpenElement(tag, label, _classify_element(tag, attributes)))

    def _end_block(self) -> None:
        if block := " ".join("".join(self._text).split()):
            self._open[-1].add(Node(PROSE, None, [], [block], self._linked_chars))
        self._text, self._linked_chars = [], 0

    def _close_from(self, depth: int) -> None:
        self._end_block()
        while len(self._open) > depth:
            element = self._open.pop()
            nodes = element.children
            if nodes and (element.label not in _PARAGRAPH_TAGS or element.role):
                nodes = [Node(element.label, element.role, nodes, [], 0)]
            for node in nodes:
                self._open[-1].add(node)


def parse(html: str) -> Node:
    """Parse possibly malformed HTML into a tree, decoding entities and collapsing whitespace."""
    return _TreeBuilder().build(html)


class TreeShapeIndex:
    """Assigns ids to tree shapes, ignoring text, so that identical shapes are matched only once."""

    def __init__(self) -> None:
        self._numbers: dict[tuple[str, tuple[int, ...]], int] = {}
        self._matches: dict[tuple[int, int], tuple[int, dict[int, int]]] = {}
        self.labels: list[str] = []
        self.children: list[tuple[int, ...]] = []

    def number(self, node: Node) -> int:
        shape = node.label, tuple(map(self.number, node.children))
        if shape not in self._numbers:
            self._numbers[shape] = len(self.labels)
            self.labels.append(node.label)
            self.children.append(shape[1])
        return self._numbers[shape]

    def match(self, left_id: int, right_id: int) -> tuple[int, dict[int, int]]:
        """Return the matched node count and child pairs using simple tree matching (Yang, 1991).

        Nodes match if their labels are equal and their parents match. Sibling order is preserved.
        """
        if self.labels[left_id] != self.labels[right_id]:
            return 0, {}
        if (left_id, right_id) not in self._matches:
            left_children = self.children[left_id]
            right_children = self.children[right_id]
            size = 1
            pairs = {}
            for start in range(
                0, min(len(left_children), len(right_children)), MATCH_STRETCH
            ):
                chunk = slice(start, start + MATCH_STRETCH)
                for row, column, matched in self._align(
                    left_children[chunk], right_children[chunk]
                ):
                    pairs[start + row], size = start + column, size + matched
            self._matches[left_id, right_id] = size, pairs
        return self._matches[left_id, right_id]

    def _align(
        self, left_ids: tuple[int, ...], right_ids: tuple[int, ...]
    ) -> Iterator[tuple[int, int, int]]:
        scores = [
            [self.match(left_id, right_id)[0] for right_id in right_ids]
            for left_id in left_ids
        ]
        best = [[0] * (len(right_ids) + 1) for _ in range(len(left_ids) + 1)]
        for row in reversed(range(len(left_ids))):
            for column in reversed(range(len(right_ids))):
                paired_score = scores[row][column] + best[row + 1][column + 1]
                best[row][column] = max(
                    paired_score, best[row + 1][column], best[row][column + 1]
                )
        row = column = 0
        while best[row][column]:
            score = scores[row][column]
            if score and best[row][column] == score + best[row + 1][column + 1]:
                yield row, column, score
                row, column = row + 1, column + 1
            elif best[row][column] == best[row + 1][column]:
                row += 1
            else:
                column += 1
