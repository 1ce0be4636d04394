"""Detect licence notices by Dice similarity over word bigrams, using only Spark SQL expressions.

Every paragraph, line and sentence is lowercased, stripped of punctuation and compared with the templates. To find
notices inside sentences, template-length sliding windows around a template's rarer bigrams are also compared.
Sets of sizes a and b cannot score above ``2 * min(a, b) / (a + b)``, which prunes most templates before computing
any intersection. The templates are embedded in the query plan as a literal, so no join or shuffle is needed.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_substr,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tickerhouse.llm.frames import sanitize_text
from tickerhouse.llm.license_templates import EXTENSIONS, TEMPLATES
from tickerhouse.operators.relational import with_column_evaluated_once

_WORD_SEPARATOR = r"[^a-z0-9\u00df-\u1fff\u3040-\ud7ff]+"
# Delimiters for paragraphs (including in code comments), lines, wrapped sentences, and sentences within a line.
_PASSAGE_BREAKS = (r"\n[\t\r #*/;-]*+\n", r"\n", r"(?<=[.!?:])\s", r"\n|(?<=[.!?])\s")
_NOTICES_SCHEMA = "array<struct<license: string, dice: double, passage: string>>"
_TEMPLATES_SCHEMA = "array<struct<license: string, width: int, least_overlap: int, bigrams: array<string>, cues: array<string>>>"
_EPSILON = 1e-9


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def _tokenize(text: Column) -> Column:
    return split(replace(lower(text), lit("licenc"), lit("licens")), _WORD_SEPARATOR)


def _build_bigram_sequence(words: Column) -> Column:
    """Return the bigrams in text order, including duplicates."""

    def concat_adjacent(tokens: Column) -> Column:
        return transform(
            tokens, lambda word, i: concat(word, lit(" "), get(tokens, i + 1))
        )

    return array_compact(_let(array_remove(words, ""), concat_adjacent))


def _compile_template(license_id: str, template_text: str, threshold: float) -> dict:
    """Build a template record. Any match must contain one of its ``cues`` bigrams to reach the minimum overlap.

    Longer bigrams are preferred as cues because they are rarer in ordinary text.
    """
    words = filter(
        None,
        re.split(_WORD_SEPARATOR, template_text.lower().replace("licenc", "licens")),
    )
    bigram_seq = list(map(" ".join, pairwise(words)))
    bigrams = sorted(set(bigram_seq), key=lambda bigram: (len(bigram), bigram))
    min_overlap = math.ceil(threshold * len(bigrams) / (2 - threshold) - _EPSILON)
    cues = bigrams[max(min_overlap - 1, 0) :]
    return {
        "license": license_id,
        "width": len(bigram_seq),
        "least_overlap": min_overlap,
        "bigrams": bigrams,
        "cues": cues,
    }


def _dice_coefficient(bigrams: Column, template: Column) -> Column:
    template_bigrams = template["bigrams"]
    return (
        2
        * F.size(array_intersect(bigrams, template_bigrams))
        / (F.size(bigrams) + F.size(template_bigrams))
    )


def _rank_templates(bigrams: Column, templates: Column, threshold: float) -> Column:
    """Filter templates by size and return ``(distance, license, bigrams)``, best first, where distance = -Dice."""
    size = F.size(bigrams)

    def passes_size_filter(template: Column) -> Column:
        template_size = F.size(template["bigrams"])
        return 2 * least(size, template_size) >= (threshold - _EPSILON) * (
            size + template_size
        )

    def score_template(template: Column) -> Column:
        fields = [template[name].alias(name) for name in ("license", "bigrams")]
        return struct(
            (-_dice_coefficient(bigrams, template)).alias("distance"), *fields
        )

    return sort_array(
        transform(F.filter(templates, passes_size_filter), score_template)
    )


def _find_matching_window_starts(
    bigram_seq: Column, template: Column, threshold: float
) -> Column:
    """Return the start indices of template-length windows that match the template, in ascending order."""
    width = template["width"]

    def is_match(start: Column) -> Column:
        dice = _let(
            array_distinct(F.slice(bigram_seq, start + 1, width)),
            lambda bigrams: _dice_coefficient(bigrams, template),
        )
        return (start + width <= F.size(bigram_seq)) & (dice >= threshold - _EPSILON)

    cue_positions = array_compact(
        transform(
            bigram_seq,
            lambda bigram, i: when(array_contains(template["cues"], bigram), i),
        )
    )
    candidate_starts = transform(
        cue_positions, lambda pos: sequence(greatest(pos - width + 1, lit(0)), pos)
    )
    return F.filter(array_distinct(flatten(candidate_starts)), is_match)


def _windows(
    words: Column, bigram_seq: Column, templates: Column, threshold: float
) -> Column:
    """Return the distinct word windows that match a template of the same length."""

    def filter_by_min_overlap(shared_bigrams: Column) -> Column:
        return F.filter(
            templates,
            lambda template: F.size(
                array_intersect(template["bigrams"], shared_bigrams)
            )
            >= template["least_overlap"],
        )

    def extract_matching_windows(template: Column) -> Column:
        starts = _find_matching_window_starts(bigram_seq, template, threshold)
        return transform(
            starts,
            lambda start: array_join(
                F.slice(words, start + 1, template["width"] + 1), " "
            ),
        )

    candidates = _let(
        array_intersect(bigram_seq, flatten(templates["bigrams"])),
        filter_by_min_overlap,
    )
    return array_distinct(flatten(transform(candidates, extract_matching_windows)))


def _drop_partial_matches(notices: Column) -> Column:
    """Drop inexact window matches that are covered by a better match or are tied between licences."""

    def is_partial_match(window: Column) -> Column:
        def supersedes_window(other: Column) -> Column:
            wins_tiebreak = (other["distance"] == window["distance"]) & ~other[
                "is_window"
            ]
            is_better_match = (other["distance"] < window["distance"]) | wins_tiebreak
            return is_better_match & (
                F.size(array_except(window["shared"], other["bigrams"])) == 0
            )

        return (
            window["is_window"]
            & (window["distance"] > -1)
            & (window["is_tied"] | exists(notices, supersedes_window))
        )

    return F.filter(notices, lambda notice: ~is_partial_match(notice))


def _count_occurrences(
    bigram_seq: Column, template: Column, threshold: float
) -> Column:
    def collapse_nearby_starts(starts: Column) -> Column:
        return F.filter(
            starts,
            lambda start, i: (i == 0)
            | (start - get(starts, i - 1) > template["width"] / 2),
        )

    return F.size(
        _let(
            _find_matching_window_starts(bigram_seq, template, threshold),
            collapse_nearby_starts,
        )
    )


def _resolve_license_extension(
    notices: Column,
    bigram_seq: Column,
    preamble: Column,
    clause: Column,
    threshold: float,
) -> Column:
    """Relabel a shared preamble as the extended licence if that was detected, unless preambles outnumber clauses."""

    def relabel_preamble(notice: Column) -> Column:
        is_preamble = notice["template"] == preamble["bigrams"]
        return when(
            is_preamble, notice.withField("license", clause["license"])
        ).otherwise(notice)

    def resolve_matches(matches: Column) -> Column:
        preamble_count, clause_count = (
            _count_occurrences(bigram_seq, template, threshold)
            for template in (preamble, clause)
        )
        is_extended = array_contains(matches["license"], clause["license"]) & (
            preamble_count <= greatest(clause_count, lit(1))
        )
        return when(
            is_extended, sort_array(transform(matches, relabel_preamble))
        ).otherwise(matches)

    return _let(notices, resolve_matches)


def _extract_original_passage(text: Column, window: Column) -> Column:
    """Return the window's text with its original case and punctuation."""
    pattern = replace(
        replace(window, lit("licens"), lit("licen[cs]")), lit(" "), lit(_WORD_SEPARATOR)
    )
    return coalesce(regexp_substr(text, concat(lit("(?iu)"), pattern)), window)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` array of the (``license``, ``dice``, ``passage``) matches in each row's full ``text``.

    ``templates`` are ``(license, template_text)`` pairs. A passage is assigned the licence of its best-matching
    template if their Dice coefficient is at least ``threshold``. Each licence is listed once with its best passage,
    sorted by descending score, and ties are broken by licence name. Rows are processed independently, so duplicate
    rows get the same result. An existing ``licenses`` column is overwritten and other columns pass through. Null or
    empty text yields an empty array, and empty input produces empty output.

    The preamble shared by the BSD licences is classified as BSD-3-Clause if the text has a corresponding third clause.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    records = [
        record
        for license_id, template_text in templates
        if (record := _compile_template(license_id, template_text, threshold))[
            "bigrams"
        ]
    ]
    cues = sorted({cue for record in records for cue in record["cues"]})
    cue_first_words = [
        lit(word) for word in sorted({cue.partition(" ")[0] for cue in cues})
    ]
    cue_bigrams = [lit(cue) for cue in cues]
    template_array = from_json(lit(json.dumps(records)), _TEMPLATES_SCHEMA)
    text = sanitize_text()

    def has_cue(words: Column) -> Column:
        def is_cue_start(word: Column, i: Column) -> Column:
            bigram = concat(word, lit(" "), get(words, i + 1))
            return word.isin(cue_first_words) & bigram.isin(cue_bigrams)

        return F.size(F.filter(words, is_cue_start)) > 0

    def score_passage(passage: Column, is_window: bool) -> Column:
        def build_notice(bigrams: Column, ranked_templates: Column) -> Column:
            best_match = get(ranked_templates, 0)
            distance = best_match["distance"]
            license_id = best_match["license"]
            return struct(
                distance.alias("distance"),
                license_id.alias("license"),
                lit(is_window).alias("is_window"),
                length(passage).alias("length"),
                passage.alias("passage"),
                exists(
                    ranked_templates,
                    lambda other: (other["distance"] == distance)
                    & (other["license"] != license_id),
                ).alias("is_tied"),
                bigrams.alias("bigrams"),
                array_intersect(bigrams, best_match["bigrams"]).alias("shared"),
                best_match["bigrams"].alias("template"),
            )

        def find_best_match(bigrams: Column) -> Column:
            return _let(
                _rank_templates(bigrams, template_array, threshold),
                lambda ranked_templates: build_notice(bigrams, ranked_templates),
            )

        def score_if_has_cue(words: Column) -> Column:
            return when(
                has_cue(words),
                _let(array_distinct(_build_bigram_sequence(words)), find_best_match),
            )

        return _let(_tokenize(passage), score_if_has_cue)

    def find_notices(passages: Column, is_window: bool) -> Column:
        scored_passages = transform(
            passages, lambda passage: score_passage(passage, is_window)
        )
        return F.filter(
            scored_passages, lambda notice: -notice["distance"] >= threshold - _EPSILON
        )

    def deduplicate_by_license(ranked_notices: Column) -> Column:
        def format_notice(notice: Column) -> Column:
            passage = when(
                notice["is_window"], _extract_original_passage(text, notice["passage"])
            ).otherwise(notice["passage"])
            return struct(notice["license"], -notice["distance"], passage)

        def get_first_per_license(license_ids: Column) -> Column:
            return transform(
                array_distinct(license_ids),
                lambda license_id: ranked_notices[
                    array_position(license_ids, license_id) - 1
                ],
            )

        return transform(
            _let(ranked_notices["license"], get_first_per_license), format_notice
        )

    def match_licenses(words: Column, bigram_seq: Column) -> Column:
        passages = array_distinct(
            concat(array(text), *[split(text, pattern) for pattern in _PASSAGE_BREAKS])
        )
        candidates = concat(
            find_notices(passages, False),
            find_notices(_windows(words, bigram_seq, template_array, threshold), True),
        )
        notices = _let(sort_array(candidates), _drop_partial_matches)
        for pair in EXTENSIONS:
            if all(template in templates for template in pair):
                preamble, clause = (
                    template_array[
                        records.index(_compile_template(*template, threshold))
                    ]
                    for template in pair
                )
                notices = _resolve_license_extension(
                    notices, bigram_seq, preamble, clause, threshold
                )
        return _let(notices, deduplicate_by_license).cast(_NOTICES_SCHEMA)

    def detect_licenses(words: Column) -> Column:
        matches = _let(
            array_remove(words, ""),
            lambda tokens: _let(
                _build_bigram_sequence(tokens),
                lambda bigram_seq: match_licenses(tokens, bigram_seq),
            ),
        )
        return when(has_cue(words), matches).otherwise(array().cast(_NOTICES_SCHEMA))

    return with_column_evaluated_once(
        docs, "licenses", _let(_tokenize(text), detect_licenses)
    )
