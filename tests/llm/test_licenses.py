from __future__ import annotations

import random
import re
import textwrap
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    edited,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import physical_plan
from tickerhouse.llm.license_templates import TEMPLATES
from tickerhouse.llm.licenses import with_licenses


def bigrams(text: str) -> set:
    return set(pairwise(re.findall(r"\w+", text.lower())))


TEMPLATE_BIGRAMS = [
    (name, bigrams(wording), len(re.findall(r"\w+", wording)))
    for name, wording in TEMPLATES
]


def dice(left: set, right: set) -> float:
    return 2 * len(left & right) / (len(left) + len(right))


def brute_force_licenses(sentence: str, threshold: float) -> list[tuple[str, float]]:
    """Detect licenses by comparing the sentence and each of its sliding windows with every template."""
    words = sentence.split()
    windows = {
        window
        for _, template, width in TEMPLATE_BIGRAMS
        for start in range(len(words) - width + 1)
        if dice(bigrams(window := " ".join(words[start : start + width])), template)
        >= threshold
    }
    notices = []
    for i, passage_bigrams in enumerate(map(bigrams, [sentence, *windows])):
        score = max(
            dice(passage_bigrams, template) for _, template, _ in TEMPLATE_BIGRAMS
        )
        best_matches = [
            (name, template)
            for name, template, _ in TEMPLATE_BIGRAMS
            if dice(passage_bigrams, template) == score
        ]
        name, template = min(best_matches, key=lambda match: match[0])
        if score >= threshold:
            notices.append(
                (
                    (score, i == 0),
                    name,
                    passage_bigrams,
                    passage_bigrams & template,
                    len(dict(best_matches)) > 1,
                )
            )
    scores_by_license = {}
    for rank, name, _, shared_bigrams, is_tied in notices:
        score, is_sentence = rank
        is_subsumed = any(
            other_rank > rank and shared_bigrams <= other_bigrams
            for other_rank, _, other_bigrams, _, _ in notices
        )
        if is_sentence or score == 1 or not (is_tied or is_subsumed):
            scores_by_license[name] = max(score, scores_by_license.get(name, 0))
    return sorted(scores_by_license.items(), key=lambda item: (-item[1], item[0]))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_search_matches_brute_force(spark, threshold):
    rng = random.Random(16)
    texts = [
        " ".join(edited(rng, re.findall(r"\w+", wording), rng.randint(0, 2)))
        for _, wording in TEMPLATES * 2
    ]
    expected = [brute_force_licenses(text, threshold) for text in texts]
    actual = collect_column_by_id(
        with_licenses(documents(spark, texts), threshold=threshold), "licenses"
    )
    assert [
        [(notice["license"], notice["dice"]) for notice in row] for row in actual
    ] == expected


def test_detects_notices_in_sentences_lines_and_wrapped_paragraphs(spark):
    rng = random.Random(17)
    mit_grant = max((wording for name, wording in TEMPLATES if name == "MIT"), key=len)
    cases = {
        f"{generate_prose(rng, 3)} RELEASED under the MIT licence! {generate_prose(rng, 3)}": [
            "MIT"
        ],
        f"{generate_prose(rng, 30_000)}\nLicensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0"
        ],
        f"# {generate_prose(rng, 9)}\n#\n{textwrap.indent(textwrap.fill(mit_grant, 60), '# ')}\n#\n# {generate_prose(rng, 9)}": [
            "MIT"
        ],
        "All rights reserved.\nLicensed under the Apache License, Version 2.0.\nAll rights reserved.": [
            "Apache-2.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "This work is licensed under the Foo License. The pilot lost his license under the new rules.": [],
    }
    actual = collect_column_by_id(with_licenses(documents(spark, cases)), "licenses")
    assert [[notice["license"] for notice in row] for row in actual] == list(
        cases.values()
    )


def test_detects_notices_inside_longer_sentences(spark):
    reserved = "LicenseRef-All-Rights-Reserved"
    gpl = "under the terms of the GNU General Public License"
    cases = {
        "This project is licensed under the MIT License.": [
            ("MIT", 1.0, "licensed under the MIT License")
        ],
        "This software is released under the MIT Licence.": [
            ("MIT", 1.0, "released under the MIT Licence")
        ],
        "Copyright 2024 Acme, all rights reserved.": [
            (reserved, 1.0, "all rights reserved")
        ],
        f"(c) Acme, all rights reserved, distributed {gpl}, version 3, as is": [
            ("GPL-3.0", 1.0, f"distributed {gpl}, version 3"),
            (reserved, 1.0, "all rights reserved"),
        ],
        f"Each of the tools in this folder is distributed {gpl} (GPL), version 3, as is": [
            ("GPL-3.0", 9 / 11, f"{gpl} (GPL), version 3")
        ],
        "This project is licensed under the Foo License, with some rights reserved.": [],
    }
    actual = collect_column_by_id(with_licenses(documents(spark, cases)), "licenses")
    assert [[tuple(notice.values()) for notice in row] for row in actual] == list(
        cases.values()
    )


def test_shared_bsd_preamble_is_disambiguated_by_following_clauses(spark):
    preamble, third_clause = (
        max(
            (wording for name, wording in TEMPLATES if name == f"BSD-{count}-Clause"),
            key=len,
        )
        for count in (2, 3)
    )
    bsd2_text = (
        f"Copyright 2024 Acme. All rights reserved.\n\n{preamble}\n\n"
        "1. Redistributions of source code must retain the above copyright notice.\n\n"
        "2. Redistributions in binary form must reproduce the above copyright notice.\n\n"
    )
    bsd3_text = f"{bsd2_text}3. {third_clause}\n\n"
    cases = {
        bsd2_text: ["BSD-2-Clause"],
        bsd3_text: ["BSD-3-Clause"],
        bsd3_text.replace("the copyright holder", "Acme Inc.") * 2: ["BSD-3-Clause"],
        bsd2_text + bsd3_text: ["BSD-2-Clause", "BSD-3-Clause"],
        f"{bsd3_text}The fonts are released under the BSD 2-Clause License.": [
            "BSD-2-Clause",
            "BSD-3-Clause",
        ],
    }
    actual = collect_column_by_id(with_licenses(documents(spark, cases)), "licenses")
    expected = [[*names, "LicenseRef-All-Rights-Reserved"] for names in cases.values()]
    assert [[notice["license"] for notice in row] for row in actual] == expected


def test_handles_edge_case_rows_and_ties_without_python_udfs_or_shuffle(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "free to use", "free to use"])
    )
    templates = [("B", "Free to use."), ("A", "free to use"), ("wordless", "")]
    result_df = with_licenses(with_licenses(docs, []), templates)
    assert (
        collect_column_by_id(result_df, "licenses")
        == [[]] * 6 + [[{"license": "A", "dice": 1.0, "passage": "free to use"}]] * 2
    )
    assert result_df.columns == [*docs.columns, "licenses"]
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(result_df))
    assert with_licenses(documents(spark, [])).count() == 0
