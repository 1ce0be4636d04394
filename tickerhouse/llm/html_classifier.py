"""Classify a page's text blocks as content or boilerplate with logistic regression.

Training is weakly supervised and needs no labelled pages. Labels derived from semantic markup are used to fit the
weights of the text features, which the classifier relies on for pages without such markup.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, xxhash64

from tickerhouse.llm.frames import analyse_text, sanitize_text
from tickerhouse.llm.html_blocks import HEADING_TAGS, TextBlock, Element, parse_page
from tickerhouse.llm.training import sigmoid

# Tags and class, id and role attribute tokens that mark boilerplate or content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_BOILERPLATE_COMPOUND = re.compile(
    r"(adsby|advert|cookie|commentlist|footer|sidebar).*|.*(comments|footer|menu|nav)"
)
# Headings that identify otherwise unmarked boilerplate sections.
_BOILERPLATE_HEADING = re.compile(
    r"((\d+|all|reader|user) )?comments( ?\(\d+\))?|\d+ (comment|replies|reply|responses)|leave a (comment|reply)"
    r"|(more|related) (articles|posts|stories)|you (may|might) also like|share this( \w+)?|advertisement",
    re.IGNORECASE,
)
# Boilerplate markers that also appear on layout wrappers around a whole page.
_LAYOUT_MARKERS = frozenset("form side sidebar widget".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_QUALIFIERS = frozenset(
    "category disabled enabled has no open tag with without".split()
)
_PROSE_TAGS = frozenset("blockquote p pre".split())
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TITLE_BOOST = 4
_NUM_TEXT_FEATURES = 7
_NEWTON_STEPS = 200


class BlockFeatures(NamedTuple):
    """Feature vector of a text block. A classifier uses the same tuple to hold one weight per feature."""

    constant: float
    log_words: float
    ends_sentence: float
    link_share: float
    is_prose: float
    is_heading: float
    is_title: float
    in_densest: float
    beside_densest: float
    in_article: float
    in_content: float
    beside_content: float
    in_furniture: float


# Prior weights, in log-odds. The first seven features depend only on the block itself.
PRIOR = BlockFeatures(
    constant=-3.0,
    log_words=0.9,
    ends_sentence=0.7,
    link_share=-7.0,
    is_prose=1.5,
    is_heading=1.0,
    is_title=2.0,
    in_densest=3.0,
    beside_densest=-8.0,
    in_article=4.0,
    in_content=3.0,
    beside_content=-5.0,
    in_furniture=-24.0,
)


def _find_opening_headings(
    elements: list[Element], blocks: list[TextBlock]
) -> dict[int, str]:
    """Return ``h2``-``h6`` text keyed by element index, and by parent index if it is the parent's first text."""
    headings, max_seen_idx = {}, 0
    for block in blocks:
        container = elements[block.box]
        if container.tag in HEADING_TAGS and container.tag != "h1":
            headings[block.box] = block.text
            if container.parent > max_seen_idx:
                headings[container.parent] = block.text
        max_seen_idx = max(max_seen_idx, block.holder)
    return headings


def _extract_name_tokens(element: Element, heading: str = "") -> set[str]:
    """Tokenize an element's class, id, role and itemprop values, skipping those that do not describe its role.

    Skipped values include modifiers such as ``has-sidebar`` and anchors such as ``side-effects`` that only repeat
    the heading.
    """
    if not element.names or element.tag in ("html", "body"):
        return set()
    is_anchor = " " in heading and (
        element.tag == "section" or element.tag in HEADING_TAGS
    )
    anchor_tokens = (
        {token.lower() for token in _NAME_TOKEN.findall(heading)} if is_anchor else None
    )
    token_sets = (
        {token.lower() for token in _NAME_TOKEN.findall(name)}
        for name in element.names.split()
    )
    return set().union(
        *(
            tokens
            for tokens in token_sets
            if not tokens & _QUALIFIERS and tokens != anchor_tokens
        )
    )


def _is_content(element: Element, tokens: set[str]) -> bool:
    return element.tag in ("article", "main") or bool(tokens & _CONTENT_WORDS)


def _get_boilerplate_markers(element: Element, tokens: set[str]) -> set[str]:
    markers = {
        token
        for token in tokens
        if token in _BOILERPLATE_WORDS or _BOILERPLATE_COMPOUND.fullmatch(token)
    }
    return markers | {element.tag} if element.tag in _BOILERPLATE_TAGS else markers


def _flag_wrappers(elements: list[Element], blocks: list[TextBlock]) -> list[bool]:
    """Flag page wrappers, whose boilerplate markers should be ignored.

    A wrapper contains ``main``, or an ``h1`` and most of the text. On a page without an ``h1``, a form or layout
    container also qualifies if it contains most of the text and all elements marked as content.
    """
    text_lengths = [0] * len(elements)
    for block in blocks:
        text_lengths[block.box] += len(block.text)
    main_counts, h1_counts, h2_counts = (
        [int(element.tag == tag) for element in elements]
        for tag in ("main", "h1", "h2")
    )
    content_counts = [
        int(_is_content(element, _extract_name_tokens(element))) for element in elements
    ]
    for idx in range(len(elements) - 1, 0, -1):
        parent = elements[idx].parent
        for totals in (text_lengths, main_counts, h1_counts, h2_counts, content_counts):
            totals[parent] += totals[idx]

    def is_layout_wrapper(idx: int) -> bool:
        element = elements[idx]
        has_article = (
            content_counts[idx] == content_counts[0]
            if content_counts[0]
            else element.tag == "form" and h2_counts[idx] > 0
        )
        return (
            not h1_counts[0]
            and has_article
            and _get_boilerplate_markers(element, _extract_name_tokens(element))
            <= _LAYOUT_MARKERS
        )

    return [
        main_counts[idx] > 0
        or 2 * length > text_lengths[0]
        and (h1_counts[idx] > 0 or is_layout_wrapper(idx))
        for idx, length in enumerate(text_lengths)
    ]


def _classify_regions(
    elements: list[Element], blocks: list[TextBlock]
) -> list[tuple[bool, bool, bool]]:
    """Return ``(in_article, in_content, in_boilerplate)`` flags for each element."""
    regions = [(False, False, False)]
    headings = _find_opening_headings(elements, blocks)
    for idx, (element, is_wrapper) in enumerate(
        zip(elements[1:], _flag_wrappers(elements, blocks)[1:]), 1
    ):
        in_article, in_content, in_boilerplate = regions[element.parent]
        heading = headings.get(idx, "")
        tokens = _extract_name_tokens(element, heading if in_content else "")
        is_content = _is_content(element, tokens)
        is_page_header = (element.tag == "header" or "header" in tokens) and not (
            in_content or is_content
        )
        has_boilerplate_heading = bool(
            heading and _BOILERPLATE_HEADING.fullmatch(heading.rstrip(":"))
        )
        is_boilerplate = (
            has_boilerplate_heading or bool(_get_boilerplate_markers(element, tokens))
        ) and not is_wrapper
        regions.append(
            (
                in_article or element.tag == "article",
                in_content or is_content,
                in_boilerplate or is_boilerplate or is_page_header,
            )
        )
    return regions


def _flag_secondary_articles(
    elements: list[Element], blocks: list[TextBlock]
) -> list[bool]:
    """Flag elements in an untitled ``article`` separate from the primary articles, such as a comment or teaser.

    Primary articles have both an ``h1`` and prose in ``blocks``. Their ancestors, siblings and children are treated
    as continuations and are not flagged.
    """
    nearest_article = [0]
    for idx, element in enumerate(elements[1:], 1):
        nearest_article.append(
            idx if element.tag == "article" else nearest_article[element.parent]
        )
    titled = {
        nearest_article[block.box]
        for block in blocks
        if elements[block.box].tag == "h1"
    }
    primary = titled & {
        nearest_article[block.box]
        for block in blocks
        if elements[block.box].tag in _PROSE_TAGS
    } - {0}
    allowed_parents = primary | {elements[article].parent for article in primary}
    ancestors = {0}
    for article in titled:
        while article not in ancestors:
            ancestors.add(article)
            article = nearest_article[elements[article].parent]
    return [
        bool(primary)
        and article not in ancestors
        and elements[article].parent not in allowed_parents
        for article in nearest_article
    ]


def _find_common_ancestor(elements: list[Element], left: int, right: int) -> int:
    while left != right:
        left, right = min(left, right), elements[max(left, right)].parent
    return left


def _find_densest_subtree(
    elements: list[Element], blocks: list[TextBlock]
) -> tuple[list[bool], bool]:
    """Locate the likely article on a page without article markup.

    Select the element whose direct paragraphs contain the most non-link text, strongly preferring one that starts at
    a title. Expand the selection to include that title and any matching siblings (sections, or elements of the same
    class). Return a membership flag for each element, and whether the article has a title.
    """
    containers = [elements[block.box] for block in blocks]
    scores: Counter[int] = Counter()
    titles: dict[int, int] = {}
    for idx, (block, container) in enumerate(zip(blocks, containers)):
        scores[container.parent] += (
            len(block.text)
            * (1 - block.link_share)
            * (container.tag not in HEADING_TAGS)
        )
        if container.tag == "h1":
            following = containers[idx + 1 : idx + 3]
            titles |= {
                candidate.parent: block.box
                for candidate in following
                if candidate.depth >= following[0].depth
            }
    best_idx = max(
        scores,
        key=lambda parent: scores[parent] * (_TITLE_BOOST if parent in titles else 1),
        default=0,
    )
    common_ancestor = _find_common_ancestor(
        elements, best_idx, titles.get(best_idx, best_idx)
    )
    root_idx = (
        best_idx
        if elements[common_ancestor].tag in ("", "html", "body")
        else common_ancestor
    )
    root = elements[root_idx]
    in_subtree = [root_idx == 0]
    for idx, element in enumerate(elements[1:], 1):
        matches_root = (element.parent, element.tag, element.names) == (
            root.parent,
            root.tag,
            root.names,
        )
        is_continuation = matches_root and (
            bool(element.names) or element.tag == "section"
        )
        in_subtree.append(
            in_subtree[element.parent] or idx == root_idx or is_continuation
        )
    return in_subtree, best_idx in titles


def extract_block_features(
    elements: list[Element], blocks: list[TextBlock]
) -> list[BlockFeatures]:
    regions = _classify_regions(elements, blocks)
    in_secondary = _flag_secondary_articles(
        elements, [block for block in blocks if not regions[block.holder][-1]]
    )
    block_regions = [
        (False, False, True) if in_secondary[block.holder] else regions[block.holder]
        for block in blocks
    ]
    max_markup_score = max(
        (
            article + content
            for article, content, boilerplate in block_regions
            if not boilerplate
        ),
        default=0,
    )
    in_densest, confidence = [True] * len(elements), 0
    if max_markup_score < 2:
        candidate_blocks = [
            block
            for block, (*_, boilerplate) in zip(blocks, block_regions)
            if not boilerplate
        ]
        in_densest, has_title = _find_densest_subtree(elements, candidate_blocks)
        confidence = 1 if has_title else 0 if max_markup_score else 0.5
    features = []
    for block, (in_article, in_content, in_boilerplate) in zip(blocks, block_regions):
        tag = elements[block.box].tag
        is_likely_content = in_densest[block.box] or tag == "h1"
        ignore_links = in_article and (tag in _PROSE_TAGS or tag in HEADING_TAGS)
        features.append(
            BlockFeatures(
                constant=1,
                log_words=math.log1p(min(len(block.text) / 6, 150)),
                ends_sentence=block.text[-1] in ".!?\u3002",
                link_share=0 if ignore_links else block.link_share,
                is_prose=tag in _PROSE_TAGS,
                is_heading=tag in HEADING_TAGS,
                is_title=tag == "h1",
                in_densest=confidence * is_likely_content,
                beside_densest=confidence * (not is_likely_content),
                in_article=in_article,
                in_content=in_content,
                beside_content=in_article + in_content < max_markup_score
                and not (in_content and tag == "h1"),
                in_furniture=in_boilerplate,
            )
        )
    return features


def _extract_training_examples(html: str) -> list[list[float]]:
    """Return the rounded text features followed by the label for each block that can be labelled from markup."""
    return [
        [
            *(round(float(value), 1) for value in features[:_NUM_TEXT_FEATURES]),
            float(not is_boilerplate),
        ]
        for features in extract_block_features(*parse_page(html))
        if (is_boilerplate := features.in_furniture or features.beside_content)
        or features.in_content
    ]


def fit_classifier(
    pages_df: DataFrame, max_pages: int = 2000, prior_weight: float = 0.1
) -> BlockFeatures:
    """Fit the text feature weights on at most ``max_pages`` pages, sampled by a hash of ``page_id``.

    Minimize the mean log loss with L2 regularization of strength ``prior_weight`` towards ``PRIOR``. If no page has
    markup to learn from, return ``PRIOR``. Only the distinct rounded examples and their counts are collected to the
    driver.
    """

    def extract_examples(html_batch: pa.Array) -> dict:
        return {"blocks": list(map(_extract_training_examples, html_batch.to_pylist()))}

    sampled_ids_df = (
        pages_df.select("page_id")
        .orderBy(xxhash64("page_id"), "page_id")
        .limit(max_pages)
    )
    sample_df = pages_df.select("page_id", "html").join(
        broadcast(sampled_ids_df), "page_id", "left_semi"
    )
    blocks = analyse_text(
        sanitize_text("html"), "blocks array<array<double>>", lambda: extract_examples
    )["blocks"]
    example_counts = sorted(
        sample_df.select(explode(blocks).alias("block"))
        .groupBy("block")
        .count()
        .collect()
    )
    if not example_counts:
        return PRIOR
    examples, counts = map(np.array, zip(*example_counts))
    features = examples[:, :-1]
    labels = examples[:, -1]
    sample_weights = counts / counts.sum()
    weights = prior = np.array(PRIOR[:_NUM_TEXT_FEATURES])
    # The second derivative of the log loss is at most 1/4, so these steps never overshoot.
    hessian_bound = (
        features.T * sample_weights
    ) @ features / 4 + prior_weight * np.eye(_NUM_TEXT_FEATURES)
    for _ in range(_NEWTON_STEPS):
        gradient = (
            sample_weights * (sigmoid(features @ weights) - labels)
        ) @ features + prior_weight * (weights - prior)
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return BlockFeatures(*weights.tolist(), *PRIOR[_NUM_TEXT_FEATURES:])
