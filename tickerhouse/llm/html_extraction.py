"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A linear classifier scores each text block with its log-odds of being content. A positive score becomes the capacity
of an edge from the source, and a negative score that of an edge to the sink. Consecutive blocks and DOM siblings are
connected by smoothness edges whose capacity decreases with tree distance. The maximum flow then gives the
minimum-cost labelling, which keeps short lines within an article and drops isolated sentences among menus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tickerhouse.llm.frames import with_text_analysis
from tickerhouse.llm.html_blocks import TextBlock, Element, parse_page
from tickerhouse.llm.html_classifier import PRIOR, BlockFeatures, extract_block_features
from tickerhouse.llm.min_cut import find_source_side

_CAPACITY_SCALE = 100


def _build_smoothness_edges(
    elements: list[Element], blocks: list[TextBlock], strength: float
) -> Iterator[tuple[int, int, int]]:
    """Yield edges linking each block to the previous block, and to its previous sibling if they are not adjacent."""
    last_child: dict[int, int] = {}
    for idx, block in enumerate(blocks):
        if idx:
            yield idx - 1, idx, round(strength / max(block.distance - 1, 1) ** 2)
        parent = elements[block.box].parent
        if last_child.get(parent, idx) < idx - 1:
            yield last_child[parent], idx, round(strength / 2)
        last_child[parent] = idx


def extract_main_text(
    html: str, classifier: BlockFeatures = PRIOR, smoothness: float = 2.0
) -> str:
    """Return a page's content blocks in document order, with whitespace collapsed, separated by blank lines.

    ``smoothness`` is the cost, in log-odds, of labelling two adjacent siblings differently.
    """
    elements, blocks = parse_page(html)
    scores = [
        round(_CAPACITY_SCALE * math.sumprod(classifier, features))
        for features in extract_block_features(elements, blocks)
    ]
    content_mask = find_source_side(
        scores, _build_smoothness_edges(elements, blocks, _CAPACITY_SCALE * smoothness)
    )
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def with_main_text(
    pages_df: DataFrame, classifier: BlockFeatures = PRIOR, smoothness: float = 2.0
) -> DataFrame:
    """Add a ``text`` column by applying ``extract_main_text`` to each row's full ``html``.

    Pages are processed independently, so duplicate rows get identical results. Any existing ``text`` column is
    replaced and other columns pass through. Null, empty and boilerplate-only pages produce an empty string, and ties
    are classified as boilerplate. An empty input produces an empty result.
    """

    def extract_batch(html_batch: pa.Array) -> dict:
        return {
            "text": [
                extract_main_text(html, classifier, smoothness)
                for html in html_batch.to_pylist()
            ]
        }

    return with_text_analysis(pages_df, "html", "text string", lambda: extract_batch)
