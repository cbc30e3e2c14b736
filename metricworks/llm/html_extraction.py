"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a tag path from the root, and that path has long, punctuation-rich
text. Following Wu et al., "Web News Extraction via Path Ratios" (2013), the ratios of each path are
combined into one score. Scores are then smoothed over the tree, so that an article's headings and
lists inherit the score of its paragraphs, and blocks are filtered by a threshold.

Tags and attributes that indicate boilerplate only down-weight scores; they never remove text
directly. If a path scores highest despite them, they are treated as false positives and ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from metricworks.llm.batches import with_computed_columns
from metricworks.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    BoilerplateLevel,
    parse_blocks,
)

# Punctuation that ends a clause or a sentence in Latin, Chinese, Arabic and Indic scripts.
_PUNCTUATION = ".,;:!?。，、！？،؟।"
_WEIGHTS = {
    BoilerplateLevel.NONE: 1,
    BoilerplateLevel.FAINT: 0.25,
    BoilerplateLevel.LIKELY: 0.1,
    BoilerplateLevel.PLAIN: 0.001,
}
# Score multiplier for a path inside an element that the page marks up as an article.
_ARTICLE_WEIGHT = 16
# Weight multiplier for a boilerplate element whose text scores as well as the best path's.
_PROSE_WEIGHT = 4
# The fraction of a score that a nested container inherits, unless both are in the same article.
_NESTED_WEIGHT = 0.25
_SEPARATOR_TAGS = CONTAINER_TAGS - {"td", "th"}
_MAX_LINK_DENSITY = 0.5
# Any unpenalised text scores above this. If no path does, the page is all boilerplate.
_MIN_SCORE = 1


def extract_main_text(pages: DataFrame, *, threshold: float = 0.5) -> DataFrame:
    """Add the main ``text`` of each page's ``html`` and its length ``n_chars``, without a shuffle.

    The text is the page's content blocks in order, one per line; a block is content if its smoothed
    score is at least ``threshold`` times the page's highest. Tied paths are all included. Null,
    empty or boilerplate-only pages yield an empty text. Pages of any length or depth are parsed in
    full, duplicate rows are preserved, and empty input returns no rows. Existing ``text`` and
    ``n_chars`` columns are replaced.
    """
    extract = partial(_extract_batch, threshold=threshold)
    return with_computed_columns(
        pages, extract, ["html"], "text string, n_chars bigint"
    )


def main_text(page: str, threshold: float = 0.5) -> str:
    """Extract the main text of a single page."""
    return "\n".join(text for text, score in score_blocks(page) if score >= threshold)


def score_blocks(page: str) -> list[tuple[str, float]]:
    """Return each visible block's text and smoothed score, relative to the highest path score."""
    elements, blocks = parse_blocks(page)
    layout = _Layout(elements, blocks)
    block_groups = defaultdict(list)
    for block in blocks:
        block_groups[block.element.path, layout.link_weights[block]].append(block)
    paths = [_TagPath.of(group) for group in block_groups.values()]

    weights = layout.weights()
    scores = layout.path_scores(paths, weights)
    candidates = [path for path in paths if scores[path] > _MIN_SCORE]
    if not candidates:
        return [(block.text, 0.0) for block in blocks]
    best_path = max(
        candidates,
        key=lambda path: (path.element.tag not in HEADING_TAGS, scores[path]),
    )
    weights.update(
        dict.fromkeys(_with_ancestors([block.element for block in best_path.blocks]), 1)
    )
    scores = layout.path_scores(paths, weights)

    smoothed = layout.smoothed(scores, weights, best_path)
    max_score = max(scores.values())
    relative_scores = {
        b: smoothed[b.element] * layout.link_weights[b] / max_score for b in blocks
    }
    if headline := layout.headline_of(best_path.blocks[0]):
        relative_scores[headline] = max(
            relative_scores[headline], relative_scores[best_path.blocks[0]]
        )
    return [(block.text, score) for block, score in relative_scores.items()]


@dataclass(eq=False)
class _TagPath:
    """The blocks that share a tag path, and its ``ratio`` of text and punctuation to containers."""

    blocks: list[Block]
    element: Element
    ratio: float

    @classmethod
    def of(cls, blocks: list[Block]) -> _TagPath:
        """Build a path scored by the geometric mean of total and per-container text and punctuation.

        Comments and teasers may have more text in total than the article, but each has its own
        container.
        """
        num_containers = len({_get_container(block.element) for block in blocks})
        return cls(
            blocks, blocks[0].element, _content_score(blocks) / num_containers**0.5
        )


class _Layout:
    """Structural features of a page's element tree, used alongside the text ratios."""

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self._elements, self._blocks = elements, blocks
        self._articles: dict[Element, Element | None] = {}
        for element in elements:
            parent_article = self._articles.get(element.parent)
            self._articles[element] = element if element.is_article else parent_article
        self._has_headline = _with_ancestors(
            [node for node in elements if node.tag == "h1"]
        )
        self._marks = self._marks_in_context()
        self.link_weights = self._link_weights()

    def weights(self) -> dict[Element, float]:
        """Return each element's boilerplate weight, which scales all scores in its subtree."""
        return {element: _WEIGHTS[level] for element, level in self._marks.items()}

    def path_scores(
        self, paths: list[_TagPath], weights: dict[Element, float]
    ) -> dict[_TagPath, float]:
        """Score each path as its combined ratio times the weights along it."""
        cumulative_weights = {None: 1.0}
        in_main_article = {None: False}
        has_titled_article = any(element.is_article for element in self._has_headline)
        for element in self._elements:
            cumulative_weights[element] = (
                cumulative_weights[element.parent] * weights[element]
            )
            is_main_article = element.is_article and (
                element in self._has_headline or not has_titled_article
            )
            in_main_article[element] = (
                is_main_article or in_main_article[element.parent]
            )
        return {
            path: path.ratio
            * cumulative_weights[path.element]
            * self.link_weights[path.blocks[0]]
            * (_ARTICLE_WEIGHT if in_main_article[path.element] else 1)
            for path in paths
        }

    def smoothed(
        self,
        path_scores: dict[_TagPath, float],
        weights: dict[Element, float],
        best_path: _TagPath,
    ) -> dict[Element, float]:
        """Propagate each path's score from the element enclosing its blocks to all descendants."""
        scores = dict.fromkeys(self._elements, 0.0)
        prose_scores = dict.fromkeys(self._elements, 0.0)
        for path, score in path_scores.items():
            ancestor = _common_ancestor(
                *(_get_container(path.blocks[i].element) for i in (0, -1))
            )
            for block in path.blocks:
                prose_scores[block.element] = max(
                    prose_scores[block.element], _content_score([block])
                )
                for container in (
                    _get_container(block.element),
                    self._articles[block.element] or ancestor,
                ):
                    scores[container] = max(scores[container], score)
        for element in self._elements[:0:-1]:
            prose_scores[element.parent] = max(
                prose_scores[element.parent], prose_scores[element]
            )

        avg_block_score = _content_score(best_path.blocks) / len(best_path.blocks)
        for element in self._elements[1:]:
            prose_ratio = min(prose_scores[element] / avg_block_score, 1)
            decay = min(weights[element] * (1 + (_PROSE_WEIGHT - 1) * prose_ratio), 1)
            if element.tag in _SEPARATOR_TAGS and not self._articles[element.parent]:
                decay *= _NESTED_WEIGHT
            scores[element] = max(scores[element], scores[element.parent] * decay)
        return scores

    def headline_of(self, body: Block) -> Block | None:
        """Return the title before ``body`` that has the deepest common ancestor with it.

        A title is an ``h1``, or any heading in the same article as ``body``, outside boilerplate.
        Ties go to the highest-level heading, then to the last one.
        """
        article = self._articles[body.element]
        ancestors = _with_ancestors([body.element])
        # Lowest common ancestor depth for each element not separated from the body by boilerplate.
        lca_depths = {element: element.depth for element in ancestors}
        for element in self._elements:
            if element not in ancestors and element.parent in lca_depths:
                if self._marks[element] <= BoilerplateLevel.FAINT:
                    lca_depths[element] = lca_depths[element.parent]

        def rank(block: Block) -> tuple[int, int]:
            return lca_depths[block.element], -int(block.element.tag[1])

        titles = [
            block
            for block in self._blocks[: self._blocks.index(body)]
            if block.element.tag in HEADING_TAGS
            and block.element in lca_depths
            and self.link_weights[block] == 1
            and (
                block.element.tag == "h1"
                or article
                and self._articles[block.element] is article
            )
        ]
        return max(reversed(titles), key=rank, default=None)

    def _marks_in_context(self) -> dict[Element, BoilerplateLevel]:
        """Lower the boilerplate level of page wrappers and article headers; raise it for comments."""
        body_blocks = [
            block for block in self._blocks if block.element.tag not in HEADING_TAGS
        ]
        char_counts, comment_char_counts = map(
            self._characters, (body_blocks, self._remarks(body_blocks))
        )
        main_ancestors = _with_ancestors(
            [node for node in self._elements if node.tag == "main"]
        )
        lacks_article_markup = not self._has_headline and not any(
            self._articles.values()
        )

        levels, in_main = {}, {None: False}
        for element in self._elements:
            level = element.mark
            in_main[element] = element.tag == "main" or in_main[element.parent]
            has_most_text = 2 * char_counts[element] > char_counts[self._elements[0]]
            may_be_wrapper = (
                element in self._has_headline
                or lacks_article_markup
                and level < BoilerplateLevel.PLAIN
            )
            if element in main_ancestors or may_be_wrapper and has_most_text:
                level = min(level, BoilerplateLevel.FAINT)
            elif comment_char_counts[element] == char_counts[element] > 0:
                level = BoilerplateLevel.PLAIN
            elif element.is_header and (self._articles[element] or in_main[element]):
                level = BoilerplateLevel.FAINT
            levels[element] = level
        return levels

    def _remarks(self, blocks: list[Block]) -> Iterator[Block]:
        """Yield likely user comments: blocks of nested articles that follow the parent's text."""
        seen_articles = set()
        for block in blocks:
            if article := self._articles[block.element]:
                parent_article = self._articles[article.parent]
                if article.tag == "article" and parent_article in seen_articles:
                    yield block
                # An element that is an article only by attribute counts as its enclosing article.
                seen_articles.add(
                    article if article.tag == "article" else parent_article or article
                )

    def _characters(self, blocks: Iterable[Block]) -> Counter[Element]:
        """Count the non-link characters of ``blocks`` in each element's subtree."""
        char_counts = Counter()
        for block in blocks:
            char_counts[block.element] += len(block.text) - block.link_chars
        for element in self._elements[:0:-1]:
            char_counts[element.parent] += char_counts[element]
        return char_counts

    def _link_weights(self) -> dict[Block, float]:
        """Down-weight sibling blocks with high link density as menus, except for article prose."""
        link_budget: dict[tuple, float] = defaultdict(float)
        for block in self._blocks:
            sibling_key = block.element.parent, block.element.path
            link_budget[sibling_key] += (
                _MAX_LINK_DENSITY * len(block.text) - block.link_chars
            )

        def get_weight(element: Element) -> float:
            is_prose = self._articles[element] and (
                element.tag == "p" or element.tag in HEADING_TAGS
            )
            is_menu = link_budget[element.parent, element.path] < 0 and not is_prose
            return _WEIGHTS[
                BoilerplateLevel.PLAIN if is_menu else BoilerplateLevel.NONE
            ]

        return {block: get_weight(block.element) for block in self._blocks}


def _extract_batch(pages: pa.Array, threshold: float) -> tuple[list[str], list[int]]:
    texts = [main_text(page, threshold) for page in pages.to_pylist()]
    return texts, [len(text) for text in texts]


def _content_score(blocks: list[Block]) -> float:
    """Return the geometric mean of the blocks' non-link character count and punctuation count."""
    text = "".join(block.text for block in blocks)
    length = 1 + len(text) - sum(block.link_chars for block in blocks)
    return (length * (1 + sum(map(text.count, _PUNCTUATION)))) ** 0.5


def _with_ancestors(elements: list[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _get_container(element: Element) -> Element:
    return element if element.tag in CONTAINER_TAGS else element.parent or element


def _common_ancestor(left: Element, right: Element) -> Element:
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
    return left
