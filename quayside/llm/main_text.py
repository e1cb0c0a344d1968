"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag, few of them in links. A node's *density* measures this, and its
*density sum* is the total density of its children, which peaks at the element containing the paragraphs.
The minimum density on the path from the body to that element is the threshold for any additional
content. Markup that identifies articles or boilerplate narrows the search, and the page's headline
marks the start of the text.
"""

import math
from bisect import bisect_left
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.documents import (
    alias_passthrough_columns,
    get_column_alias,
    restore_passthrough_columns,
)
from quayside.llm.html_tree import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    TEXT_TAG,
    Node,
    parse_blocks,
)
from quayside.llm.tasks import Columns, make_text_udf

# Elements that form part of an article but are never its container.
_CONTENT_TAGS = HEADING_TAGS | {
    TEXT_TAG,
    *"blockquote dd dl dt figcaption figure li ol p pre ul".split(),
}
_MIN_PEAK_RATIO = 1 / 3
_MENU_LINK_DENSITY = 0.8
_MAX_BYLINE_LENGTH = 60


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, weighted by the ratios of all text to link text and of all tags to link tags."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_tags = max(node.link_tags, 1)
    link_chars = max(node.link_chars, 1)
    link_penalty = node.chars / max(node.chars - node.link_chars, 1) * link_chars
    base = math.log(link_penalty + body.link_chars / body.chars * node.chars + math.e)
    return (
        node.chars / tags * math.log(node.chars / link_chars * tags / link_tags, base)
    )


def _is_menu(node: Node) -> bool:
    return (
        node.tag not in (TEXT_TAG, "p")
        and node.link_tags > 1
        and node.link_chars > _MENU_LINK_DENSITY * node.chars
    )


class _Page:
    """A page's nodes and their densities. The subtree of node ``idx`` is ``range(idx, end[idx])``."""

    def __init__(self, html: str):
        self.nodes = nodes = parse_blocks(html)
        self.end = list(range(1, len(nodes) + 1))
        contains_title = [node.tag in ("h1", "main") for node in nodes]
        for idx in range(len(nodes) - 1, 0, -1):
            node, parent = nodes[idx], nodes[nodes[idx].parent]
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + (node.tag != TEXT_TAG)
            parent.link_tags += node.link_tags
            self.end[node.parent] = max(self.end[node.parent], self.end[idx])
            contains_title[node.parent] |= contains_title[idx]

        self.headlines = [
            idx for idx, node in enumerate(nodes) if node.tag == "h1" and node.chars
        ]
        self.menus = [
            idx for idx, node in enumerate(nodes) if node.tag == "nav" or _is_menu(node)
        ]
        self._mark_threads(contains_title)
        self.article = [0]
        self.in_main = [False]
        self.excluded = [False]
        for idx, node in enumerate(nodes[1:], 1):
            self.article.append(
                self.article[node.parent] or idx * (node.tag == "article")
            )
            self.in_main.append(self.in_main[node.parent] or node.tag == "main")
            self.excluded.append(
                self.excluded[node.parent]
                or self._surrounds_content(node, contains_title[idx])
            )

        self.density = [
            0.0 if is_excluded else composite_density(node, nodes[0])
            for node, is_excluded in zip(nodes, self.excluded)
        ]
        self.density_sum = [0.0] * len(nodes)
        for node, density in zip(nodes[1:], self.density[1:]):
            self.density_sum[node.parent] += density

    def _count_within(self, idx: int, sorted_indices: list[int]) -> int:
        """Count the nodes in ``sorted_indices`` that belong to the subtree of node ``idx``."""
        return bisect_left(sorted_indices, self.end[idx]) - bisect_left(
            sorted_indices, idx
        )

    def _mark_threads(self, contains_title: list[bool]) -> None:
        """Mark similar siblings that start with a byline as boilerplate: user comments are as dense as content."""
        siblings = defaultdict(list)
        first_text = self.nodes[0]
        for idx in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[idx]
            if node.tag == TEXT_TAG and node.chars:
                first_text = node
            elif (
                node.tag in ("div", "article")
                and node.chars > 2 * node.link_chars
                and not contains_title[idx]
            ):
                is_short = first_text.chars <= min(_MAX_BYLINE_LENGTH, node.chars - 1)
                is_byline = (
                    first_text.tags
                    and is_short
                    and not first_text.text.endswith(("?", "!"))
                )
                if is_byline and self.nodes[first_text.parent].tag not in HEADING_TAGS:
                    siblings[node.parent, node.tag, node.classes].append(node)
        for (_, _, classes), posts in siblings.items():
            if len(posts) >= (2 if classes else 3):
                for post in posts:
                    post.furniture = True

    def _surrounds_content(self, node: Node, contains_title: bool) -> bool:
        """Check whether a node is a menu or marked as boilerplate, excluding wrappers around most of the page."""
        if _is_menu(node):
            return node.furniture or not contains_title
        is_wrapper = (
            contains_title
            and node.tag not in BOILERPLATE_TAGS
            and 2 * node.chars > self.nodes[0].chars
        )
        return node.furniture and not is_wrapper

    def _scope(self) -> list[int]:
        """Return the candidate nodes. Articles are skipped as teasers if denser text elsewhere has the headline."""
        eligible = [
            idx
            for idx, node in enumerate(self.nodes)
            if node.chars and not self.excluded[idx]
        ]
        scope = [idx for idx in eligible if self.in_main[idx]] or eligible
        articles = [idx for idx in scope if self.article[idx]]
        others = [idx for idx in scope if not self._count_within(idx, articles)]
        if articles and others and not any(self.article[idx] for idx in self.headlines):
            article_peak, other_peak = (
                max(indices, key=self.density_sum.__getitem__)
                for indices in (articles, others)
            )
            container = self._up_to_headline(self._whole_text(other_peak))
            is_standalone = self._count_within(
                container, self.headlines
            ) and not self._count_within(container, articles)
            if (
                is_standalone
                and self.density_sum[other_peak] > self.density_sum[article_peak]
            ):
                return others
        return articles or scope

    def _content_roots(self) -> tuple[set[int], float]:
        """Return the roots of the content subtrees and the density threshold."""
        if not (scope := self._scope()):
            return set(), 0.0
        peak = max(scope, key=self.density_sum.__getitem__)
        threshold, idx = self.density[peak], peak
        while idx:
            idx = self.nodes[idx].parent
            threshold = min(threshold, self.density[idx])

        meets_threshold = [True]
        for node, density in zip(self.nodes[1:], self.density[1:]):
            meets_threshold.append(
                meets_threshold[node.parent] and density >= threshold
            )
        densest = list(range(len(self.nodes)))
        for idx in range(len(self.nodes) - 1, 0, -1):
            parent = self.nodes[idx].parent
            densest[parent] = max(
                densest[parent], densest[idx], key=self.density_sum.__getitem__
            )
        min_density_sum = _MIN_PEAK_RATIO * self.density_sum[peak]
        candidates = {densest[idx] for idx in scope if meets_threshold[idx]}
        roots = sorted(
            {
                self._whole_text(idx)
                for idx in candidates
                if self.density_sum[idx] >= min_density_sum
            }
        )
        headline_roots = [
            idx for idx in roots if self._count_within(idx, self.headlines)
        ]
        start = headline_roots[0] if headline_roots else self._up_to_headline(roots[0])
        return {
            start,
            self._whole_text(peak),
            *(idx for idx in roots if idx > start),
        }, threshold

    def _whole_text(self, idx: int) -> int:
        """Return the article or container element that holds the full text a node belongs to."""
        if self.article[idx]:
            return self.article[idx]
        while self.nodes[idx].tag in _CONTENT_TAGS or (
            self.nodes[idx].tag == "section" and self.nodes[idx].parent
        ):
            idx = self.nodes[idx].parent
        return idx

    def _up_to_headline(self, root: int) -> int:
        """Expand a non-article root to the nearest element with a headline, unless that is the body or adds a menu."""
        idx = root
        while idx and not self._count_within(idx, self.headlines):
            idx = self.nodes[idx].parent
        adds_menu = self._count_within(idx, self.menus) > self._count_within(
            root, self.menus
        )
        return root if self.article[root] or not idx or adds_menu else idx

    def content(self) -> list[Node]:
        """Return the text nodes under the content roots, plus any headline just before them or in their header."""
        (roots, threshold), content_end, skip_until, content_nodes, pending_heading = (
            self._content_roots(),
            0,
            0,
            [],
            [],
        )
        for idx, node in enumerate(self.nodes):
            content_end = max(content_end, self.end[idx] if idx in roots else 0)
            is_link_block = (
                node.tag == "div"
                and 2 * node.link_chars > node.chars
                and self.density[idx] < threshold
            )
            if is_link_block and idx < content_end and idx not in roots:
                skip_until = max(skip_until, self.end[idx])
            if node.tag != TEXT_TAG or not node.chars or idx < skip_until:
                continue
            parent_tag = self.nodes[node.parent].tag
            if self.excluded[idx]:
                if (
                    idx < content_end
                    and parent_tag == "h1"
                    and (self.article[idx] or 0 not in roots)
                ):
                    content_nodes.append(node)
            elif idx < content_end:
                content_nodes += (
                    [node] if self.article[idx] else [*pending_heading, node]
                )
                pending_heading = []
            else:
                pending_heading = (
                    [node] if parent_tag in HEADING_TAGS and not node.link_chars else []
                )
        return content_nodes


def main_text(html: str | None) -> str:
    """Extract the main text of a single page, as described in ``extract_main_text``."""
    return "\n\n".join(node.text for node in _Page(html or "").content())


def _extract_text_batch(pages: pa.Array) -> Columns:
    return (list(map(main_text, pages.to_pylist())),)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the article ``text`` from each row's full-page ``html``, and ``n_chars``, replacing columns of those names.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed.
    Character references are decoded, whitespace and line breaks within a block collapse to one space,
    and blocks are separated by a blank line. A null page or one with no article yields an empty string.
    Rows are processed independently without a shuffle, and none are dropped.
    """
    extract_udf = make_text_udf(pages.sparkSession, _extract_text_batch, "text string")
    df = alias_passthrough_columns(pages).withColumn(
        "extracted", extract_udf(get_column_alias(pages, "html"))
    )
    return restore_passthrough_columns(
        df,
        pages,
        {"text": df.extracted.text, "n_chars": F.length("extracted.text").cast("long")},
    )
