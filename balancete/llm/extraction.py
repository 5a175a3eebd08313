"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and few links. Each node is scored by this density, and the node with
the largest sum of child densities is the content root. The minimum density on the path from the content
root to the body is the threshold for including other parts of the page.

Density cannot distinguish a long notice or user comment from a short article. Regions that the markup
identifies as boilerplate therefore count towards the page's densities, but are never selected.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.llm.arrays import map_texts
from balancete.llm.page_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    TEXT_NODE_TAG,
    Node,
    parse_page,
)

# Elements that are part of the content rather than containers for it.
_CONTENT_PART_TAGS = PARAGRAPH_TAGS | {
    TEXT_NODE_TAG,
    "blockquote",
    "dd",
    "dl",
    "dt",
    "figcaption",
    "figure",
    "li",
    "ol",
    "ul",
}


def add_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the main text extracted from the `html` column, and `n_chars`, its length in code points.

    Rows are processed independently, without a shuffle. Duplicates are preserved and empty input returns no rows.
    """
    return pages.withColumn("text", extract_main_text_column("html")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def extract_main_text_column(html: Column | str) -> Column:
    """Extract a page's main text, one line per block, with character references decoded and whitespace collapsed.

    `<br>` ends a block. There is no limit on page length or nesting depth. If regions tie on density, the first
    becomes the content root. Null, empty and boilerplate-only pages return an empty string.
    """
    return map_texts(
        lambda pages: [
            _extract_page_text(page.decode(errors="replace")) for page in pages
        ],
        html,
        "string",
    )


def compute_composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, weighted up for nodes with few link characters and tags relative to the page."""
    if not node.n_chars:
        return 0.0
    n_chars, n_tags = node.n_chars, node.n_tags or 1
    weighted_link_chars = (
        n_chars / (n_chars - node.n_link_chars or 1) * node.n_link_chars
    )
    expected_link_chars = (body.n_link_chars or 1) / body.n_chars * n_chars
    inverse_link_ratio = (
        n_chars / (node.n_link_chars or 1) * n_tags / (node.n_links or 1)
    )
    return (
        n_chars
        / n_tags
        * math.log(inverse_link_ratio)
        / math.log(math.log(weighted_link_chars + expected_link_chars + math.e + 1))
    )


def _extract_page_text(html: str) -> str:
    candidates = _filter_boilerplate(parse_page(html))
    if all(_is_link_list(node) for node in candidates if node.text):
        return ""
    density = {
        node: compute_composite_density(node, candidates[0]) for node in candidates
    }
    path = list(_iter_self_and_ancestors(_find_content_root(candidates, density)))
    threshold = min(density[node] for node in path)

    content = {path[0], *_iter_related_content(path, density, threshold)}
    inline_ads = _find_inline_ads(path[0])
    for node in candidates[1:]:
        if (
            node.parent in content
            and node not in inline_ads
            and not (_is_link_list(node) and density[node] < threshold)
        ):
            content.add(node)
    return "\n".join(node.text for node in candidates if node.text and node in content)


def _find_content_root(candidates: list[Node], density: dict[Node, float]) -> Node:
    """Return the container with the largest sum of child densities, or a marked-up article around or inside it."""
    density_sum: dict[Node, float] = defaultdict(float)
    for node in candidates[1:]:
        density_sum[node.parent] += density[node]
    content_root = max(candidates, key=density_sum.__getitem__)
    while content_root.tag in _CONTENT_PART_TAGS:
        content_root = content_root.parent

    # A few notices around a very short article can outscore the article itself.
    semantic_root = max(
        (node for node in candidates if node.article or node.tag == "main"),
        key=density_sum.__getitem__,
        default=content_root,
    )
    is_significant = 4 * density_sum[semantic_root] >= density_sum[content_root] or any(
        child.tag == "h1" for child in semantic_root.children
    )
    if (
        is_significant
        and content_root in _iter_self_and_ancestors(semantic_root)
        and semantic_root.tag not in _CONTENT_PART_TAGS
    ):
        content_root = semantic_root
    return content_root.article or content_root


def _get_dominant_child_style(node: Node) -> tuple[str, str]:
    """Return the (tag, classes) pair that accounts for the most text among a node's children."""
    chars_by_style: Counter[tuple[str, str]] = Counter()
    for child in node.children:
        chars_by_style[child.kind] += child.n_chars
    return max(chars_by_style, key=chars_by_style.__getitem__, default=node.kind)


def _find_inline_ads(content_root: Node) -> set[Node]:
    """Find likely ads: text-only `div` elements with a class that interrupt blocks of the dominant style."""
    dominant_style = _get_dominant_child_style(content_root)
    return {
        node
        for prev_node, node, next_node in zip(
            content_root.children, content_root.children[1:], content_root.children[2:]
        )
        if prev_node.kind == next_node.kind == dominant_style != node.kind
        and node.tag == "div"
        and node.classes
        if all(child.tag == TEXT_NODE_TAG for child in node.children)
    }


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _filter_boilerplate(nodes: list[Node]) -> list[Node]:
    """Return the candidate content nodes. A boilerplate element that wraps the main content is kept as a layout wrapper."""
    body, landmark_ancestors = nodes[0], set()
    for node in reversed(nodes[1:]):
        is_landmark = node.tag in ("main", "h1") or (
            node.is_furniture and node.parent.tag == "form"
        )
        if is_landmark or node in landmark_ancestors:
            landmark_ancestors.add(node.parent)
    candidates = {body: None}
    for node in nodes[1:]:
        is_wrapper = (
            node in landmark_ancestors
            and node.tag != "header"
            and 2 * node.n_chars > body.n_chars
        )
        if node.parent in candidates and (is_wrapper or not node.is_furniture):
            candidates[node] = None
    return list(candidates)


def _is_link_list(node: Node) -> bool:
    """Check whether a node is mostly link text. Paragraphs and headings with a single link are exempt."""
    is_prose = (
        node.n_links <= 1
        and (node.parent.tag if node.tag == TEXT_NODE_TAG else node.tag)
        in PARAGRAPH_TAGS
    )
    return 2 * node.n_link_chars > node.n_chars and not is_prose


def _iter_related_content(
    path: list[Node], density: dict[Node, float], threshold: float
) -> Iterator[Node]:
    """Yield content nodes that are siblings of the nodes on the path from the content root to the body.

    These are the headline just before the content root, and nodes that reach the threshold and are structured like
    the content: other sections of the same style, and standalone paragraphs next to the content root.
    """
    content_root = path[0]
    for path_node in path[:-1]:
        siblings = [
            node
            for node in path_node.parent.children
            if node in density and node.n_chars
        ]
        signature = (
            None
            if content_root.article
            else (path_node.kind, _get_dominant_child_style(path_node))
        )
        # Matching classes or `section` tags indicate parts of the same text. Other elements must also be comparable in length.
        min_chars = (
            0
            if path_node.classes or path_node.tag == "section"
            else content_root.n_chars / 2
        )
        allow_standalone = (
            path_node is content_root
            and not content_root.article
            and path_node.parent.parent is not None
        )
        for node, next_node in zip(siblings, [*siblings[1:], None]):
            is_similar = (
                node.kind,
                _get_dominant_child_style(node),
            ) == signature and node.n_chars - node.n_link_chars >= min_chars
            is_standalone = allow_standalone and node.tag in _CONTENT_PART_TAGS
            is_headline = node.tag in HEADING_TAGS and (
                is_standalone or next_node is content_root
            )
            if node is not path_node and (
                is_headline
                or ((is_similar or is_standalone) and density[node] >= threshold)
            ):
                yield node
