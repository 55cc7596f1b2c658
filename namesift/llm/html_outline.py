"""Parse an HTML page into the layout elements and text blocks needed to build a style tree.

Structural elements become *nodes*, identified by their path from the root. Paragraphs, headings
and list items become text blocks of the enclosing node. The parser tolerates unclosed and
misnested tags, and runs in time linear in the page size.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Text in more deeply nested elements is assigned to the ancestor node at this depth.
MAX_NODE_DEPTH = 32
MAX_LABEL_LENGTH = 60

# HTML tags, grouped by how they affect text extraction.
LAYOUT_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section".split()
)
GROUP_TAGS = frozenset("dl ol table td ul".split())
PARAGRAPH_TAGS = frozenset(
    "address blockquote body caption dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup hr legend li p pre summary tbody tfoot th thead tr".split()
)
BLOCK_TAGS = LAYOUT_TAGS | GROUP_TAGS | PARAGRAPH_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup related replies share "
    "sharing sidebar social subscribe".split()
)

# A class or id with these words describes the content (e.g. "has-sidebar") or the content's header.
MODIFIER_WORDS = frozenset("category free has no tag with".split())
CONTENT_WORDS = frozenset("article content entry post story".split())

FURNITURE, ARTICLE = "furniture", "article"

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I) for tag in RAW_TEXT_TAGS
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{9})")
_EXCLUDED_LABEL_CHARS = re.compile(r"[\d/]+")


@dataclass(eq=False)
class Node:
    """A layout element. Its markup may set ``role`` to ``FURNITURE`` (boilerplate) or ``ARTICLE``."""

    parent: "Node | None"
    label: str
    role: str | None = None
    suspect: bool = False
    in_article: bool = False
    holds_title: bool = False
    depth: int = 0
    prose: int = 0
    path: str = ""
    style: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """A contiguous block of text, with its element and its count of non-link characters."""

    node: Node
    tag: str
    text: str
    prose: int


class Outline(NamedTuple):
    """A page's nodes (parents before children) and its text blocks in document order."""

    nodes: list[Node]
    blocks: list[Block]


class _OpenElement(NamedTuple):
    """An open element, with the stack index of the nearest block element (itself or an ancestor)."""

    tag: str
    node: Node
    block_at: int
    unread: bool = False
    linked: bool = False


def parse_outline(page: str, trust_markup: bool = True) -> Outline:
    """Parse an HTML page into an outline. If ``trust_markup`` is false, nodes have no roles."""
    parser, pos = _OutlineParser(), 0
    while markup := _MARKUP.search(page, pos):
        if markup.start() > pos:
            parser.text(page[pos : markup.start()])
        pos = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag not in RAW_TEXT_TAGS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            pos = _RAW_TEXT_END[tag].search(page, pos).start()
    parser.text(page[pos:])
    parser.end_block()
    _resolve_roles(parser.nodes, trust_markup)
    _assign_paths(parser.nodes)
    return Outline(parser.nodes, parser.blocks)


class _OutlineParser:
    def __init__(self):
        self.nodes, self.blocks = [Node(None, "page")], []
        self._stack = [_OpenElement("", self.nodes[0], 0)]
        self._open = Counter()
        self._pieces, self._link_chars = [], 0

    def text(self, raw: str) -> None:
        current = self._stack[-1]
        if not current.unread:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            self._link_chars += current.linked * (len(text) + 1)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[self._stack[-1].block_at]
            prose_chars = max(len(text) - self._link_chars, 0)
            element.node.prose += prose_chars
            self.blocks.append(Block(element.node, element.tag, text, prose_chars))
        self._pieces, self._link_chars = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag == "a":
            self.close("a")
        elif tag in BLOCK_TAGS:
            self.end_block()
            while self._stack[index := self._stack[-1].block_at].tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(index)
        if tag in VOID_TAGS or tag == "svg" and raw_attributes.endswith("/"):
            return

        parent = self._stack[-1]
        matches = _ATTRIBUTE.findall(raw_attributes)
        attributes = {
            name.lower(): "".join(value) for name, *value in reversed(matches)
        }
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        node, block_index = parent.node, parent.block_at
        if tag in BLOCK_TAGS:
            node = self._place(parent.node, tag, attributes)
            block_index = len(self._stack)
        elif attributes and tag != "html":
            hidden |= _matches_keywords(
                ADVERT_WORDS, _get_class_and_id_names(attributes), node.in_article
            )
        skip_text = parent.unread or hidden or tag in SKIPPED_TAGS
        in_link = parent.linked or tag == "a" and "href" in attributes
        self._stack.append(_OpenElement(tag, node, block_index, skip_text, in_link))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if not self._open[tag]:
            return
        # A misnested inline end tag must not close blocks opened after its start tag.
        stop_index = (
            0 if tag in BLOCK_TAGS or tag in SKIPPED_TAGS else self._stack[-1].block_at
        )
        search_depth = len(self._stack) if stop_index == 0 else MAX_NODE_DEPTH
        for index in range(len(self._stack) - 1, stop_index, -1)[:search_depth]:
            if self._stack[index].tag == tag:
                return self._close_from(index)

    def _close_from(self, index: int) -> None:
        while len(self._stack) > index:
            self._open[self._stack.pop().tag] -= 1

    def _place(self, parent: Node, tag: str, attributes: dict[str, str]) -> Node:
        """Return the node that owns a block element's text, creating one for a layout element."""
        names = _get_class_and_id_names(attributes)
        role = _declared_role(
            tag, attributes.get("role", "").lower(), parent.in_article
        )
        suspect = tag == "form" or _matches_keywords(
            BOILERPLATE_WORDS, names, parent.in_article
        )
        parent.holds_title |= tag in ("h1", "main")
        if parent.style[-1:] != [tag]:
            parent.style.append(tag)

        is_layout = (
            tag in LAYOUT_TAGS or not parent.in_article and (tag in GROUP_TAGS or names)
        )
        remaining_depth = MAX_NODE_DEPTH + bool(role or suspect) - parent.depth
        if not (is_layout or role or suspect) or tag == "body" or remaining_depth <= 0:
            return parent
        label = _EXCLUDED_LABEL_CHARS.sub("", ".".join([tag, *names[:1]]))[
            :MAX_LABEL_LENGTH
        ]
        in_article = parent.in_article or role == ARTICLE
        node = Node(
            parent, label, role, suspect, in_article, tag == "main", parent.depth + 1
        )
        self.nodes.append(node)
        return node


def _declared_role(tag: str, aria_role: str, in_article: bool) -> str | None:
    is_article_header = in_article and tag == "header"
    if (
        aria_role in BOILERPLATE_ROLES
        or tag in BOILERPLATE_TAGS
        and not is_article_header
    ):
        return FURNITURE
    return ARTICLE if {tag, aria_role} & {"article", "main"} else None


def _get_class_and_id_names(attributes: dict[str, str]) -> list[str]:
    return attributes.get("class", "").split() + attributes.get("id", "").split()


def _matches_keywords(keywords: frozenset, names: list[str], in_article: bool) -> bool:
    for name in names:
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if in_article or words & CONTENT_WORDS:
            words.discard("header")
        if words & keywords and not words & MODIFIER_WORDS:
            return True
    return False


def _resolve_roles(nodes: list[Node], trust_markup: bool) -> None:
    """Assign node roles from markup hints, ignoring hints that would drop the page's main text."""
    if not trust_markup:
        for node in nodes:
            node.role = None
        return

    # A form, or an element with a boilerplate class or id, may wrap the whole page.
    prose_chars = _count_prose_by_branch(nodes)
    for node in reversed(nodes[1:]):
        node.parent.holds_title |= node.holds_title
        if node.suspect and not (
            node.holds_title and 2 * prose_chars[node] > prose_chars[nodes[0]]
        ):
            node.role = FURNITURE
    for node in nodes[1:]:
        if node.parent.role == FURNITURE:
            node.role = FURNITURE

    # Nodes outside a declared article are also boilerplate, unless the article is only a teaser.
    content_nodes = [node for node in nodes if node.role != FURNITURE]
    article_nodes = [node for node in content_nodes if node.in_article]
    has_title = any(node.holds_title for node in article_nodes)
    if has_title or 2 * sum(n.prose for n in article_nodes) > sum(
        n.prose for n in content_nodes
    ):
        retained_nodes = set(article_nodes)
        for node in reversed(nodes[1:]):
            if node in retained_nodes:
                retained_nodes.add(node.parent)
            else:
                node.role = FURNITURE


def _count_prose_by_branch(nodes: list[Node]) -> Counter:
    prose_chars = Counter({node: node.prose for node in nodes})
    for node in reversed(nodes[1:]):
        if node.role != FURNITURE:
            prose_chars[node.parent] += prose_chars[node]
    return prose_chars


def _assign_paths(nodes: list[Node]) -> None:
    """Assign paths so that nodes at the same position on different pages share a path."""
    nodes[0].path, path_counts = nodes[0].label, Counter()
    for node in nodes[1:]:
        if node.parent.role == FURNITURE:
            node.path = node.parent.path
        else:
            path = f"{node.parent.path}/{node.label}" + (
                f":{node.role}" if node.role else ""
            )
            path_counts[path] += 1
            node.path = (
                path
                if path_counts[path] == 1 or node.role
                else f"{path}[{path_counts[path]}]"
            )
