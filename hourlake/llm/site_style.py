"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, where blocks with the same style path form one
*node*. Parts that repeat across a site are noise and parts that vary are content, so each node is
scored by two entropies across pages: one over its child styles (presentation) and one over its
texts (content). Subtree importance is aggregated bottom-up from these scores. Each page is then
pruned to its most important subtree, and low-importance subtrees within it are removed.

Entropy can't distinguish an article from rotating ads or reader comments, and it gives no signal
for a single-page host. The markup is therefore used as a prior: text in links, or in elements
marked up as boilerplate, has zero importance.

The tree is stored as a distributed table of per-node counts, so it scales to hosts of any size.
To handle skew, a page served under many URLs, such as an error page, is spread across tasks.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    first,
    get,
    inline,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from hourlake.llm.crowds import join_totals
from hourlake.llm.frames import get_unused_column_name
from hourlake.llm.page_tree import PROSE_TAGS, PageTree
from hourlake.llm.words import iter_slices
from hourlake.operators.columns import computed_once
from hourlake.session import stored

# Decay factor per additional style: the more styles a node has, the less its children contribute
# to its importance.
ATTENUATION = 0.9

# Smoothing pseudo-count, in pages, that pulls a node with few observations toward maximum entropy.
PRIOR_PAGES = 2

# Score multiplier for each article signal: being inside article markup, or below the headline.
_FAVOUR = 4

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_NUMBER = re.compile(r"[0-9]+")

# Numbers, such as dates and counters, are masked when comparing texts up to this length.
_LABEL_CHARS = 80


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Replace each page's ``html`` with ``text``, the blocks of its article joined by spaces.

    The host is parsed from ``url``; pages without one are grouped as a single site. Within the
    article, a subtree is dropped if its importance is below ``threshold`` times that of the
    article's paragraphs. Null, empty or boilerplate-only HTML produces an empty text. Duplicate
    pages are all returned with their text but are counted only once in the style tree.
    """
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))
    page_key = xxhash64(host, "html").alias("page")
    observations = pages.select(page_key, host.alias("host"), "html").mapInArrow(
        _extract_observations,
        "page bigint, nodes array<bigint>, seen array<struct<node: int, what: bigint>>",
    )
    distinct_pages = observations.groupBy("page").agg(
        F.count("*").alias("count"),
        *(first(name).alias(name) for name in ("nodes", "seen"))
    )
    scored_pages = _score_pages(stored(distinct_pages))
    num_scores = scored_pages.agg(F.sum(size("ratings"))).first()[0] or 0

    @arrow_udf("string")
    def main_text(sources: pa.Array, page_scores: pa.Array) -> pa.Array:
        texts = [
            _ScoredPage(PageTree(source.as_py() or ""), node_scores.as_py()).main_text(
                threshold
            )
            for source, node_scores in zip(sources, page_scores)
        ]
        return pa.array(texts, pa.string())

    # Salt on the non-HTML columns, which differ between duplicate pages. Casting to string makes
    # them hashable regardless of type.
    salt = col("row").dropFields("html").cast("string")
    scores_col = get_unused_column_name(pages, "_ratings")
    packed = pages.select(page_key, struct("*").alias("row"))
    joined = join_totals(packed, scored_pages, ["page"], [salt], entries=num_scores)
    joined = joined.select("row.*", col("ratings").alias(scores_col))
    return computed_once(joined, "text", main_text("html", scores_col)).drop(
        scores_col, "html"
    )


def build_style_tree(observations: DataFrame) -> DataFrame:
    """Compute the ``styles`` count and ``presentation`` and ``content`` importance per ``node``.

    ``observations`` has one row per style (even ``what``) or text (odd ``what``) that a page has at
    a node. Importance is their entropy, normalized by the maximum possible for their ``count``.
    """
    count = col("count")

    def compute_importance(parity: int) -> Column:
        total = F.sum(when(col("what") % 2 == parity, count).otherwise(0))
        weighted_log_sum = F.sum(when(col("what") % 2 == parity, count * log(count)))
        entropy = when(
            total > 1, 1 - weighted_log_sum / (total * log(total))
        ).otherwise(1.0)
        return ((total * entropy + PRIOR_PAGES) / (total + PRIOR_PAGES)).cast("float")

    return (
        observations.groupBy("node", "what")
        .count()
        .groupBy("node")
        .agg(
            F.sum(count).alias("count"),
            count_if(col("what") % 2 == 0).alias("styles"),
            compute_importance(0).alias("presentation"),
            compute_importance(1).alias("content"),
        )
    )


def _score_pages(pages: DataFrame) -> DataFrame:
    """Return each ``page`` with its ``count`` and node ``ratings`` in ``_number_nodes`` order."""
    observations = transform(
        "seen", lambda obs: obs.withField("node", get("nodes", obs["node"]))
    )
    tree = stored(build_style_tree(pages.select(inline(observations))))
    score = struct("number", "styles", "presentation", "content")
    nodes = pages.select("page", "count", posexplode("nodes").alias("number", "node"))
    return stored(
        join_totals(nodes, tree, ["node"], ["page"])
        .groupBy("page", "count")
        .agg(sort_array(collect_list(score)).alias("ratings"))
    )


def _digest(text: str, seed: int = 0) -> int:
    """Return an even, non-negative 63-bit hash of ``text``."""
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 2 << 1


def _number_nodes(tree: PageTree) -> tuple[list[int], list[tuple[int, str]]]:
    """Return each block's page-local node index, and each node's parent index and style."""
    node_indices, nodes = [0], {(-1, "body"): 0}
    for block in tree.blocks[1:]:
        node_indices.append(
            nodes.setdefault((node_indices[block.parent], block.style), len(nodes))
        )
    return node_indices, list(nodes)


def _extract_observations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each page's style tree nodes and the style and text hashes observed at them."""
    observations_type = pa.list_(pa.struct({"node": pa.int32(), "what": pa.int64()}))
    for batch in batches:
        for row_slice in iter_slices(batch["html"]):
            page_keys, hosts, sources = batch[row_slice].columns
            nodes, observations = zip(
                *map(_extract_page_observations, hosts.to_pylist(), sources.to_pylist())
            )
            columns = pa.array(nodes, pa.list_(pa.int64())), pa.array(
                observations, observations_type
            )
            yield pa.record_batch([page_keys, *columns], ["page", "nodes", "seen"])


def _extract_page_observations(
    host: str, source: str | None
) -> tuple[list[int], list[tuple[int, int]]]:
    tree = PageTree(source or "")
    node_indices, nodes = _number_nodes(tree)
    path_hashes, observations = [_digest(host)], set()
    for parent, style in nodes[1:]:
        path_hashes.append(_digest(style, path_hashes[parent]))
    for node_idx, block in zip(node_indices, tree.blocks):
        if block.children:
            styles = (tree.blocks[child].style for child in block.children)
            observations.add(
                (node_idx, _digest("\n".join(style for style, _ in groupby(styles))))
            )
    for block, text in tree.runs:
        is_label = len(text) <= _LABEL_CHARS and tree.blocks[block].tag == "div"
        observations.add(
            (
                node_indices[block],
                _digest(_NUMBER.sub("0", text) if is_label else text) + 1,
            )
        )
    # Record an empty style for empty nodes so that every node of a page appears in the style tree.
    empty_nodes = set(node_indices) - {node_idx for node_idx, _ in observations}
    return path_hashes, [
        *observations,
        *((node_idx, _digest("")) for node_idx in empty_nodes),
    ]


@dataclass
class _SubtreeStats:
    """Aggregate statistics for a block and its descendants.

    ``mass`` is text length weighted by importance, and ``furniture`` flags boilerplate.
    """

    chars: int = 0
    plain_chars: int = 0
    has_headline: bool = False
    has_main: bool = False
    furniture: bool = False
    own_mass: float = 0.0
    mass: float = 0.0
    importance: float = 0.0


class _ScoredPage:
    """A page tree whose subtrees are scored using the site's style tree."""

    def __init__(self, tree: PageTree, node_scores: list[dict]):
        self.blocks, self.runs = tree.blocks, tree.runs
        self.branches = [_SubtreeStats() for _ in tree.blocks]
        self._mark_furniture()
        self._compose([node_scores[node_idx] for node_idx in _number_nodes(tree)[0]])

    def main_text(self, threshold: float) -> str:
        best_idx = max(range(len(self.blocks)), key=self._claim)
        mass, chars = self._prose(best_idx)
        if not mass:
            return ""
        article_root = self._article_around(best_idx)
        min_importance = threshold * mass / chars
        content_blocks, idx = {article_root}, best_idx
        while idx != article_root:
            content_blocks.add(idx)
            idx = self.blocks[idx].parent
        for idx in range(article_root + 1, len(self.blocks)):
            if self.blocks[idx].parent in content_blocks and not self._is_noise(
                idx, min_importance
            ):
                content_blocks.add(idx)
        return " ".join(text for block, text in self.runs if block in content_blocks)

    def _mark_furniture(self) -> None:
        """Flag boilerplate subtrees, exempting main content wrappers regardless of their markup."""
        for block, stats in zip(reversed(self.blocks), reversed(self.branches)):
            child_stats = [self.branches[child] for child in block.children]
            stats.chars = block.chars + sum(s.chars for s in child_stats)
            stats.has_headline = block.tag == "h1" or any(
                s.has_headline for s in child_stats
            )
            stats.has_main = (
                block.tag == "main"
                or (block.tag == "article" and stats.has_headline)
                or any(s.has_main for s in child_stats)
            )
        for block, stats in zip(self.blocks[1:], self.branches[1:]):
            is_dominant = (
                stats.has_headline and 2 * stats.chars > self.branches[0].chars
            )
            wraps_main = stats.has_main or (
                is_dominant and block.tag in ("div", "form", "section")
            )
            parent_is_boilerplate = self.branches[block.parent].furniture
            stats.furniture = parent_is_boilerplate or (
                block.furniture and not wraps_main
            )

    def _compose(self, block_scores: list[dict]) -> None:
        for idx in reversed(range(len(self.blocks))):
            block, stats, score = (
                self.blocks[idx],
                self.branches[idx],
                block_scores[idx],
            )
            if stats.furniture:
                stats.chars, stats.has_headline = 0, False
                continue
            child_stats = [self.branches[child] for child in block.children]
            plain_chars = max(block.chars - block.link_chars, 0)
            stats.chars = block.chars + sum(s.chars for s in child_stats)
            stats.plain_chars = plain_chars + sum(s.plain_chars for s in child_stats)
            stats.own_mass = plain_chars * score["content"]
            stats.mass = stats.own_mass + sum(s.mass for s in child_stats)
            weighted_sum = block.chars * score["content"] + sum(
                s.chars * s.importance for s in child_stats
            )
            content_weight = (
                math.pow(ATTENUATION, score["styles"] - 1) if child_stats else 1.0
            )
            stats.importance = (
                content_weight * weighted_sum / max(stats.chars, 1)
                + (1 - content_weight) * score["presentation"]
            )

    def _prose(self, idx: int) -> tuple[float, int]:
        """Return the mass and non-link length of a block's own text plus its prose children."""
        block = self.blocks[idx]
        prose_stats = [
            self.branches[child] for child in block.children if self._is_prose(child)
        ]
        return (
            self.branches[idx].own_mass + sum(s.mass for s in prose_stats),
            max(block.chars - block.link_chars, 0)
            + sum(s.plain_chars for s in prose_stats),
        )

    def _is_prose(self, idx: int) -> bool:
        """Return whether a block is prose. A table containing the headline is treated as layout."""
        tag = self.blocks[idx].tag
        return tag in PROSE_TAGS and not (
            tag == "table" and self.branches[idx].has_headline
        )

    def _claim(self, idx: int) -> tuple[bool, float]:
        """Return a sort key that ranks a block as a candidate for the article body."""
        block = self.blocks[idx]
        stats = self.branches[idx]
        if not stats.mass:
            return False, 0.0
        mass = self._prose(idx)[0]
        has_title = stats.has_headline or self._follows_headline(idx)
        num_signals = block.in_article + has_title
        return mass > 0 and num_signals == 2, mass * _FAVOUR**num_signals

    def _follows_headline(self, idx: int) -> bool:
        """Return whether a block is the second or third child after a leading headline."""
        siblings = self.blocks[self.blocks[idx].parent].children[:3] if idx else []
        return idx in siblings[1:] and self._is_title(siblings[0], idx)

    def _is_title(self, idx: int, body_idx: int) -> bool:
        stats = self.branches[idx]
        is_header_like = (
            self.blocks[idx].tag in ("h1", "header")
            or len(self.blocks[idx].children) == 1
        )
        return (
            stats.has_headline
            and is_header_like
            and stats.chars < self.branches[body_idx].chars
        )

    def _article_around(self, body_idx: int) -> int:
        """Return the index of the article's root block.

        Use the enclosing ``article`` element if there is one. Otherwise, expand from ``body_idx``
        to the ancestor that also covers its title and same-style siblings.
        """
        article_root = idx = body_idx
        can_expand = True
        while idx and self.blocks[idx].tag != "article":
            parent = self.blocks[idx].parent
            siblings = [
                c
                for c in self.blocks[parent].children
                if c != idx and self.branches[c].mass
            ]
            include_parent = self.blocks[idx].tag in PROSE_TAGS or any(
                self._is_title(sibling, idx)
                or (self.blocks[sibling].style == self.blocks[idx].style != "div ")
                for sibling in siblings
            )
            can_expand &= include_parent or not siblings
            idx = parent
            article_root = idx if can_expand and include_parent else article_root
        return idx or article_root

    def _is_noise(self, idx: int, min_importance: float) -> bool:
        """Return whether a block is boilerplate, a link menu or below ``min_importance``.

        Non-boilerplate parts of lists and tables are kept or dropped with their parent. Paragraphs
        are exempt from the link density check.
        """
        block = self.blocks[idx]
        stats = self.branches[idx]
        if stats.furniture or block.tag not in PROSE_TAGS | {
            "div",
            "section",
            "article",
        }:
            return stats.furniture
        mostly_links = 3 * stats.plain_chars < stats.chars
        is_menu = mostly_links and block.tag in ("div", "section", "ul", "ol")
        return is_menu or stats.importance < min_importance
