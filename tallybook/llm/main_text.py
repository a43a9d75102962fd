"""Extract the main text of web pages using a minimum graph cut.

A logistic classifier predicts the log-odds that each text block is content, which set the capacity of
its source or sink edge. Pairwise edges connect blocks that are adjacent or close in the DOM tree. The
minimum cut balances classifier scores against label smoothness, so a short line inside an article is
kept while a long notice surrounded by menus is dropped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallybook.llm.batches import map_text_batches
from tallybook.llm.fitting import labelled_sample, minimize, sigmoid
from tallybook.llm.html_blocks import (
    ARTICLE,
    FRAME,
    MAIN,
    UNMARKED,
    Block,
    Element,
    Page,
    read_page,
)
from tallybook.llm.min_cut import source_side

_CAPACITY_PER_NAT = 100
_ADJACENCY_WEIGHT = 0.3
_PROXIMITY_WEIGHT = 1.2
_MAX_ANCESTORS = 5
_INHERITED_SCORE_WEIGHT = 0.4
_OPENING_BONUS = 5
_LONG_LINE = 80
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_CONTAINER_TAGS = ("article", "body", "center", "div", "form", "main", "td")


class BlockFeatures(NamedTuple):
    """Feature values for a text block, or the corresponding classifier weights."""

    constant: float
    log_words: float
    link_share: float
    is_sentence: float
    is_paragraph: float
    is_heading: float
    is_headline: float
    in_heart: float
    """Whether the block is inside the highest-scoring container, which most likely holds the article."""
    container_claim: float
    """Score of the block's container relative to the highest container score."""
    in_main: float = 0
    in_article: float = 0
    in_boilerplate: float = 0
    marked_elsewhere: float = 0
    """How much of the page's text has stronger content markup than this block."""


PRIOR_WEIGHTS = BlockFeatures(
    -4.5, 0.4, -6.0, 0.5, 0.7, 0.9, 4.5, 3.0, 2.0, 0.8, 3.5, -16.0, -4.0
)


def fit_block_classifier(
    pages: DataFrame,
    *,
    id_column: str = "page_id",
    html_column: str = "html",
    prior_strength: float = 0.2,
    max_examples: int = 500,
    max_bytes: int = 8 << 20,
) -> BlockFeatures:
    """Fit the block classifier to a crawl, using semantic markup as weak labels.

    Blocks inside articles are labelled as content; those in menus, ads and similar elements are labelled
    as boilerplate. Markup features are zeroed during training so the model generalizes to pages without
    semantic markup. The sample is capped at ``max_examples`` pages and ``max_bytes``. Weights are
    regularized towards ``PRIOR_WEIGHTS``, which is returned if there are no labelled blocks.
    """
    dummy_labels = pages.select(col(id_column), lit(1).alias("label"))
    sample, _ = labelled_sample(
        pages, dummy_labels, "label", id_column, html_column, max_examples, max_bytes
    )
    examples = [
        (block_features._replace(**BlockFeatures._field_defaults), block.part < FRAME)
        for page in map(read_page, sample.to_pylist())
        for block, block_features in zip(page.blocks, _extract_features(page))
        if block.part not in (UNMARKED, MAIN)
    ]
    if not examples:
        return PRIOR_WEIGHTS
    features, is_content = map(np.array, zip(*examples))
    prior = np.array(PRIOR_WEIGHTS)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        delta = weights - prior
        loss = (
            np.logaddexp(0, log_odds) - is_content * log_odds
        ).mean() + prior_strength / 2 * (delta @ delta)
        return (
            loss,
            (sigmoid(log_odds) - is_content) @ features / len(features)
            + prior_strength * delta,
        )

    return BlockFeatures(*minimize(objective, prior, 50).tolist())


def extract_main_text(
    pages: DataFrame,
    weights: BlockFeatures = PRIOR_WEIGHTS,
    *,
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's content blocks in document order, one per line.

    There is no limit on page size or nesting depth, and malformed HTML is repaired where possible.
    Null, empty and boilerplate-only pages produce an empty string. Blocks tied between content and
    boilerplate are dropped. Rows are processed independently, including duplicates. An existing
    ``text`` column is replaced; all other columns are preserved.
    """

    def extract_batch(documents: pa.Array) -> tuple:
        return (
            [_main_text(read_page(html), weights) for html in documents.to_pylist()],
        )

    return map_text_batches(pages, html_column, extract_batch, "text string")


def _main_text(page: Page, weights: BlockFeatures) -> str:
    if not page.blocks:
        return ""
    gains = (
        np.rint(_CAPACITY_PER_NAT * np.array(_extract_features(page)) @ weights)
        .astype(int)
        .tolist()
    )
    edges = (
        (u, v, round(_CAPACITY_PER_NAT * weight))
        for u, v, weight in _build_edges(page.blocks)
    )
    return "\n".join(
        page.blocks[index].text for index in sorted(source_side(gains, edges))
    )


def _nearest_ancestors(element: Element | None) -> list[Element]:
    ancestors = []
    while element and len(ancestors) < _MAX_ANCESTORS:
        ancestors.append(element)
        element = element.parent
    return ancestors


def _find_headline(page: Page) -> int | None:
    """Return the block index of the heading that best matches the page title, falling back to the last main heading."""
    candidates = [
        (
            len(text) * (text in page.title) * (1 + page.title.startswith(text)),
            -link_share,
            index,
        )
        for index, (text, element, part, link_share) in enumerate(page.blocks)
        if part < FRAME
        and (element.tag == "h1" or element.tag in _HEADINGS and text in page.title)
    ]
    return max(candidates)[-1] if candidates else None


def _nearest_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its nearest layout container, which may be the element itself."""
    containers: dict[Element, Element] = {}
    for element in page.elements:
        is_container = (
            element.parent is None
            or element.holds_blocks
            and element.tag in _CONTAINER_TAGS
        )
        containers[element] = element if is_container else containers[element.parent]
    return containers


def _score_containers(
    page: Page, containers: dict[Element, Element], headline_index: int | None
) -> Counter:
    """Score each container family by its amount of prose, with partial credit for direct child containers.

    To rank a short article above a long comment thread, families with more members are penalized and
    the family containing the first prose after the headline is boosted.
    """
    prose_scores: Counter[Element] = Counter()
    for block in page.blocks:
        if block.part < FRAME:
            container = containers[block.element]
            prose_scores[container] += block.prose
            if container.parent:
                prose_scores[containers[container.parent]] += (
                    _INHERITED_SCORE_WEIGHT * block.prose
                )
    family_sizes = Counter(container.family for container in prose_scores)
    family_scores = Counter()
    for container, score in prose_scores.items():
        family_scores[container.family] += score / math.sqrt(
            family_sizes[container.family]
        )
    if headline_index is not None:
        following = (
            block for block in page.blocks[headline_index + 1 :] if block.part < FRAME
        )
        if lead_block := next(
            (
                block
                for block in following
                if block.prose > _LONG_LINE or _is_sentence(block)
            ),
            None,
        ):
            family_scores[containers[lead_block.element].family] *= _OPENING_BONUS
    return family_scores


def _is_sentence(block: Block) -> bool:
    return block.text[-1] in ".!?。" and block.link_share < 1


def _extract_features(page: Page) -> list[BlockFeatures]:
    headline_index = _find_headline(page)
    containers = _nearest_containers(page)
    family_scores = _score_containers(page, containers, headline_index)
    best_family = max(family_scores, key=family_scores.get, default=None)
    in_best_family: dict[Element | None, bool] = {None: False}
    for element in page.elements:
        in_best_family[element] = (
            in_best_family[element.parent] or element.family == best_family
        )
    prose_by_part = [
        sum(block.prose for block in page.blocks if block.part == part)
        for part in range(FRAME)
    ]
    return [
        BlockFeatures(
            constant=1,
            log_words=math.log(2 + block.text.count(" ")),
            link_share=block.link_share,
            is_sentence=_is_sentence(block),
            is_paragraph=block.element.tag in ("p", "pre", "blockquote"),
            is_heading=block.element.tag in _HEADINGS,
            is_headline=index == headline_index,
            in_heart=in_best_family[block.element],
            container_claim=family_scores[containers[block.element].family]
            / max(family_scores[best_family], 1),
            in_main=block.part == MAIN,
            in_article=block.part == ARTICLE,
            in_boilerplate=block.part >= FRAME,
            marked_elsewhere=math.sqrt(
                sum(prose_by_part[block.part + 1 :]) / max(sum(prose_by_part), 1)
            ),
        )
        for index, block in enumerate(page.blocks)
    ]


def _build_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges linking each block to the previous block and, if not adjacent, its previous sibling."""
    last_child: dict[Element | None, int] = {}
    prev_ancestors: list[Element] = []
    for index, block in enumerate(blocks):
        ancestors = _nearest_ancestors(block.element)
        if index:
            distances = [
                hops + prev_ancestors.index(node)
                for hops, node in enumerate(ancestors)
                if node in prev_ancestors
            ]
            yield index - 1, index, _ADJACENCY_WEIGHT + (
                _PROXIMITY_WEIGHT / max(distances[0] - 1, 1) ** 2 if distances else 0
            )
        if (sibling := last_child.get(block.element.parent, index - 1)) < index - 1:
            yield sibling, index, _PROXIMITY_WEIGHT / 2
        last_child[block.element.parent], prev_ancestors = index, ancestors
