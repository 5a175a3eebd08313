"""Parse HTML into a tree of block elements and flag the regions that the markup identifies as boilerplate."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}
TEXT_NODE_TAG = "#text"

_BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol search section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object select svg template video".split()
)

# Matches a tag, comment or declaration. An unclosed one consumes the rest of the input, so nothing is scanned twice;
# the standard library's parser takes quadratic time on such pages.
_MARKUP_RE = re.compile(
    r"""<(?P<end>/)?(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_RAW_TEXT_END_RE_BY_TAG = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "textarea", "title")
}
_OVERSIZED_CHAR_REF_RE = re.compile(r"&#[0-9]{20,};?")

# A start tag implicitly closes the nearest open element in the first set, unless one in the second set is nearer.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Boilerplate is detected by tag name, ARIA role, or a keyword in the class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright discussion disqus foot footer gdpr header login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A class such as `has-sidebar` describes the page layout, not the element itself.
_LAYOUT_CLASS_RE = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]")
_IDENTIFIER_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """A block element, or a text node (tag `TEXT_NODE_TAG`) holding the text between block boundaries.

    Counts include all descendants.
    """

    tag: str
    parent: "Node | None" = None
    classes: str = ""
    text: str = ""
    is_furniture: bool = False
    article: "Node | None" = None
    children: list["Node"] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0
    n_tags: int = 0
    n_links: int = 0

    @property
    def kind(self) -> tuple[str, str]:
        return self.tag, self.classes


def parse_page(html: str) -> list[Node]:
    """Return all nodes in document order, starting with the body. Malformed HTML is repaired much as in a browser."""
    builder = _TreeBuilder()
    _read(_OVERSIZED_CHAR_REF_RE.sub("\ufffd", html.removeprefix("\ufeff")), builder)
    builder.end_text()
    for node in reversed(builder.nodes[1:]):
        node.parent.n_chars += node.n_chars
        node.parent.n_link_chars += node.n_link_chars
        # A text node with siblings is delimited by a tag such as `<br>`, so it counts as a paragraph.
        node.parent.n_tags += node.n_tags + (
            node.tag != TEXT_NODE_TAG or len(node.parent.children) > 1
        )
        node.parent.n_links += node.n_links
    return builder.nodes


def _read(html: str, builder: "_TreeBuilder") -> None:
    pos = 0
    while markup := _MARKUP_RE.search(html, pos):
        builder.add_text(unescape(html[pos : markup.start()]))
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        is_self_closing = (
            markup[0].endswith("/>") and tag not in _BLOCK_TAGS and tag != "a"
        )
        if markup["end"]:
            builder.end_tag(tag)
        elif tag in _RAW_TEXT_END_RE_BY_TAG and not is_self_closing:
            pos = _RAW_TEXT_END_RE_BY_TAG[tag].search(html, pos).start()
        elif tag and (tag in _VOID_TAGS or not is_self_closing):
            attribute_pairs = reversed(_ATTRIBUTE_RE.findall(markup["attributes"]))
            builder.start_tag(
                tag,
                {name.lower(): value.strip("\"'") for name, value in attribute_pairs},
            )
    builder.add_text(unescape(html[pos:]))


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Check for boilerplate markers. A header inside an article is exempt because it contains the title."""
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes:
        # Ignore heading ids, which are usually generated from the heading text.
        identifiers = f"{attributes.get('class') or ''} {'' if tag in HEADING_TAGS else attributes.get('id') or ''}".split()
        words = {
            word.lower()
            for name in identifiers
            if not _LAYOUT_CLASS_RE.search(name)
            for word in _IDENTIFIER_WORD_RE.findall(name)
        }
        markers |= (
            words & _BOILERPLATE_KEYWORDS
            | {attributes.get("role")} & _BOILERPLATE_ROLES
        )
    return bool(markers - {"header"} if in_article else markers)


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style") or ""
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_RE.search(style))
    )


class _TreeBuilder:
    """Builds the block tree and counts links. Inline elements create no nodes, so emphasis does not lower text density."""

    def __init__(self) -> None:
        self.nodes = [Node("body")]
        self._open = self.nodes[0]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_links = self._n_link_chars = 0
        self._link_in: Node | None = None
        self._unseen: list[str] = []
        self._n_unseen: Counter[str] = Counter()

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if self._unseen == [tag] == ["li"] or (
            self._unseen[:1] == ["p"] and tag in _BLOCK_TAGS
        ):
            self.end_tag(self._unseen[0])
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._unseen:
                self.end_text()
        elif (
            self._unseen
            or tag in _NON_TEXT_TAGS
            or (attributes and tag not in ("html", "body") and _is_hidden(attributes))
        ):
            self._unseen.append(tag)
            self._n_unseen[tag] += 1
        elif tag == "a" and "href" in attributes:
            self._link_in = self._open
            self._n_links += 1
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)

    def end_tag(self, tag: str) -> None:
        if self._n_unseen[tag]:
            closed_tag = None
            while closed_tag != tag:
                self._n_unseen[closed_tag := self._unseen.pop()] -= 1
        elif tag == "a":
            self._link_in = None
        elif self._n_open[tag]:
            self._unseen.clear()
            self._n_unseen.clear()
            self.end_text()
            while self._end_block().tag != tag:
                pass
        elif tag in ("p", "br") and not self._unseen:
            self.end_text()

    def add_text(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            if self._link_in:
                self._n_link_chars += len(data.strip())

    def end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            text_node = self._add(
                Node(TEXT_NODE_TAG, self._open, text=text, n_chars=len(text))
            )
            text_node.n_link_chars, text_node.n_links, text_node.n_tags = (
                min(self._n_link_chars, len(text)),
                self._n_links,
                self._n_links,
            )
        self._pieces.clear()
        self._n_links = self._n_link_chars = 0

    def _add(self, node: Node) -> Node:
        node.article = self._open.article
        self._open.children.append(node)
        self.nodes.append(node)
        return node

    def _start_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.end_text()
        if self._open.tag == "p" or (
            self._open.tag in HEADING_TAGS and tag in PARAGRAPH_TAGS
        ):
            self._end_block()
        if tag in _IMPLIED_END_TAGS:
            self._end_sibling(*_IMPLIED_END_TAGS[tag])
        in_article = bool(self._open.article or self._n_open["main"])
        node = self._open = self._add(
            Node(tag, self._open, classes=attributes.get("class") or "")
        )
        node.is_furniture = _is_boilerplate(tag, attributes, in_article)
        if tag == "article" or (
            attributes.get("itemprop") == "articleBody" and not node.article
        ):
            node.article = node
        self._n_open[tag] += 1

    def _end_sibling(self, sibling_tags: set[str], container_tags: set[str]) -> None:
        if any(self._n_open[tag] for tag in sibling_tags):
            ancestor = self._open
            while (
                ancestor.tag not in sibling_tags and ancestor.tag not in container_tags
            ):
                ancestor = ancestor.parent
            while ancestor.tag in sibling_tags and self._end_block() is not ancestor:
                pass

    def _end_block(self) -> Node:
        closed_node, self._open = self._open, self._open.parent
        self._n_open[closed_node.tag] -= 1
        if self._link_in is closed_node:
            self._link_in = None
        return closed_node
