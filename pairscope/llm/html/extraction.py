"""Main text extraction from HTML using tag path ratios.

An article's paragraphs share a tag path, which has more text and punctuation per node than the
paths of menus and notices (Wu et al., 2013, "Web News Extraction via Path Ratios"). Each path's
ratios are fused into one score. Scores are smoothed over the path tree so that headings and lists
inherit from neighbouring paragraphs, and paths are then selected by a threshold.

Ratios cannot distinguish a very short article from an unmarked neighbouring element with several
times as much text. In that case, both are kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from pairscope.llm.batches import apply_kernel, clean_text
from pairscope.llm.html.parsing import TextBlock, PathNode, parse_blocks

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")
_ARTICLE_TAGS = ("article", "main")
_CONTAINER_TAGS = ("article", "center", "div", "section")

# Paths outside the headline's article element are weighted by _OUTSIDE_ARTICLE. Outside any other
# ancestor, the weight halves if that ancestor has _HALVING_CHARS of text, down to _LEAST_WEIGHT.
_OUTSIDE_ARTICLE = 0.01
_HALVING_CHARS = 100
_LEAST_WEIGHT = 0.15
# Penalty for each of the first two containers below that ancestor, since user comments nest deeper.
_INSIDE_BOX, _BOXES_COUNTED = 0.6, 2
# Smoothing decay when a score propagates up (except into an article) or down into a container.
# All other tags structure body text and propagate the full score.
_UPWARD, _INTO_BOX = 0.3, 0.2
# Paths with a higher link density are treated as navigation.
_MAX_LINK_DENSITY = 0.6


def extract_main_text(
    pages: DataFrame, html: str = "html", threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with each page's article, stripped of boilerplate and markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. A path is kept if its smoothed score is at least ``threshold``
    times the page's best fused score, so tied paths are kept or dropped together. Pages are parsed
    in full and malformed markup is repaired. Null pages and pages without an article yield "". All
    rows are preserved, including duplicates, as are all columns except an existing ``text``.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(page, threshold) for page in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", apply_kernel(extract, "string", clean_text(html)))


def extract_article(html: str, threshold: float = 0.5) -> str:
    """Extract the article text from a single page."""
    paths, blocks = parse_blocks(html)
    is_boilerplate = _flag_boilerplate_paths(paths, blocks)
    blocks_by_path = defaultdict(list)
    for block in blocks:
        if not is_boilerplate[block.path]:
            blocks_by_path[block.path].append(block)
    if not blocks_by_path:
        return ""

    weights = _headline_proximity_weights(paths, blocks_by_path)
    scores = [0.0] * len(paths)
    for path, path_blocks in blocks_by_path.items():
        scores[path] = _fuse_path_ratios(path_blocks) * weights[path]
    min_score = min(threshold, 1.0) * max(scores)
    smoothed = _smooth_scores(
        paths, scores, _find_article_sections(paths, scores, min_score)
    )
    # A headline also inherits the score of the next path, regardless of its position in the tree.
    for path, next_path in pairwise(blocks_by_path):
        if paths[path].tag == "h1":
            smoothed[path] = max(smoothed[path], smoothed[next_path])
    return "\n".join(
        b.text for b in blocks if scores[b.path] and smoothed[b.path] >= min_score
    )


def _fuse_path_ratios(blocks: list[TextBlock]) -> float:
    """Return the geometric mean of a path's text and punctuation per block and per container.

    The per-container ratios distinguish an article from comments, which have one container each.
    """
    n_chars = sum(len(block.text) for block in blocks)
    n_link_chars = sum(block.link_chars for block in blocks)
    if n_link_chars > _MAX_LINK_DENSITY * n_chars:
        return 0.0
    n_punctuation = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    n_nodes = (len(blocks) * len({block.container for block in blocks})) ** 0.5
    return ((n_chars - n_link_chars) / n_nodes * n_punctuation / n_nodes) ** 0.5


def _smooth_scores(
    paths: list[PathNode], scores: list[float], sections: set[int]
) -> list[float]:
    """Propagate scores up and down the path tree, keeping the maximum for each path."""
    smoothed = list(scores)
    for path in range(len(paths) - 1, 0, -1):
        parent = paths[path].parent
        up_factor = (
            1.0 if path in sections or paths[parent].tag == "article" else _UPWARD
        )
        smoothed[parent] = max(
            smoothed[parent], scores[path], up_factor * smoothed[path]
        )
    for path, node in enumerate(paths[1:], 1):
        down_factor = (
            _INTO_BOX if node.tag in _CONTAINER_TAGS and path not in sections else 1.0
        )
        smoothed[path] = max(smoothed[path], down_factor * smoothed[node.parent])
    # Text directly under <body> is close to every path, so it keeps its unsmoothed score.
    return [scores[0], *smoothed[1:]]


def _find_article_sections(
    paths: list[PathNode], scores: list[float], min_score: float
) -> set[int]:
    """Find the containers that are part of the article body.

    These are the sections of an article element, plus containers inside one or next to a headline
    that have the same tag structure as the top-scoring path. Without an article element, the body
    ends at the last container whose own text reaches ``min_score``.
    """
    articles = {path for path, node in enumerate(paths) if node.tag == "article"}
    roots = articles | {
        node.parent for node in paths if node.tag == "h1" and node.parent
    }
    last_path = max(path for path, score in enumerate(scores) if score >= min_score)

    def get_container(path: int) -> int:
        return path if paths[path].parent in roots else paths[path].parent

    def get_signature(path: int) -> tuple:
        container = paths[get_container(path)]
        return (
            container.parent,
            container.tag,
            container is paths[path],
            paths[path].tag,
        )

    root, *_ = best_signature = get_signature(scores.index(max(scores)))
    matches = (
        path
        for path, score in enumerate(scores)
        if score and get_signature(path) == best_signature
    )
    containers = {
        get_container(path)
        for path in matches
        if root in articles or (root in roots and path <= last_path)
    }
    sections = (path for path, node in enumerate(paths) if node.tag == "section")
    return containers | {path for path in sections if paths[path].parent in articles}


def _flag_boilerplate_paths(
    paths: list[PathNode], blocks: list[TextBlock]
) -> list[bool]:
    """Flag paths that pass through an element marked as boilerplate, such as a menu or advert.

    Markers are ignored on wrappers: ``central`` elements that contain most of the page's text.
    """
    subtree_chars = _count_subtree_chars(paths, blocks)
    is_boilerplate = [False]
    for path, node in enumerate(paths[1:], 1):
        is_wrapper = node.central and 2 * subtree_chars[path] > subtree_chars[0]
        is_boilerplate.append(
            is_boilerplate[node.parent] or (node.surrounding and not is_wrapper)
        )
    return is_boilerplate


def _headline_proximity_weights(
    paths: list[PathNode], blocks_by_path: dict[int, list[TextBlock]]
) -> list[float]:
    """Compute a weight for each path that decays with distance from the start of the article.

    The start is the first headline in an article element, falling back to the first headline and
    then to the first text in an article element. If none exists, all paths have equal weight.
    """
    in_article = [False]
    for node in paths[1:]:
        in_article.append(in_article[node.parent] or node.tag in _ARTICLE_TAGS)
    start = max(
        blocks_by_path, key=lambda path: (paths[path].tag == "h1", in_article[path])
    )
    if paths[start].tag != "h1" and not in_article[start]:
        return [1.0] * len(paths)

    body_blocks = (
        block
        for path, blocks in blocks_by_path.items()
        if paths[path].tag != "h1"
        for block in blocks
    )
    subtree_chars = _count_subtree_chars(paths, body_blocks)
    ancestor_weights = {}
    weight = 1.0
    path = start if paths[start].tag in _ARTICLE_TAGS else paths[start].parent
    while path:
        ancestor_weights[path] = weight
        weight *= _OUTSIDE_ARTICLE if paths[path].tag in _ARTICLE_TAGS else 1.0
        outside_weight = max(
            _HALVING_CHARS / (_HALVING_CHARS + subtree_chars[path]), _LEAST_WEIGHT
        )
        weight, path = min(weight, outside_weight), paths[path].parent
    weights, depths = [weight], [0]
    for path, node in enumerate(paths[1:], 1):
        weights.append(ancestor_weights.get(path, weights[node.parent]))
        depths.append(
            0
            if path in ancestor_weights
            else depths[node.parent] + (node.tag in _CONTAINER_TAGS)
        )
    return [w * _INSIDE_BOX ** min(n, _BOXES_COUNTED) for w, n in zip(weights, depths)]


def _count_subtree_chars(
    paths: list[PathNode], blocks: Iterable[TextBlock]
) -> list[int]:
    """Count the text characters on each path, including its descendants."""
    char_counts = [0] * len(paths)
    for block in blocks:
        char_counts[block.path] += len(block.text)
    for path in range(len(paths) - 1, 0, -1):
        char_counts[paths[path].parent] += char_counts[path]
    return char_counts
