from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    edited,
    with_conflicting_columns,
    words,
)
from tests.support import frame, physical_plan, collect_sorted_rows
from tickerhouse.llm import decontamination
from tickerhouse.llm.decontamination import (
    MatchTolerance,
    decontaminate,
    substring_edit_distance,
    with_leaks,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = "Which river runs through the old town, and in which year was its first bridge built?"


def reference_edit_distance(pattern, text) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


def brute_force_leaks(items, texts) -> list[list[dict]]:
    return [
        [
            {"item_id": item_id, "distance": distance, "end_word": end}
            for item_id, item in enumerate(items)
            for distance, end in [reference_edit_distance(item, text)]
            if distance <= len(item) // 5
        ]
        for text in texts
    ]


def indexed(items):
    table = pa.table({"item_id": range(len(items)), "text": list(map(" ".join, items))})
    return decontamination._build_index(table, MatchTolerance())


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("batch_bytes", [1 << 20, 700])
def test_leaks_match_brute_force(spark, batch_bytes):
    rng = random.Random(4)
    items = [words(rng, rng.randint(5, 40)) for _ in range(9)] + [
        rng.choices("ab", k=14) for _ in range(3)
    ]
    texts = [
        words(rng, rng.randint(0, 9))
        + edited(rng, item, rng.randint(0, len(item) // 3))
        + rng.choices("ab", k=20)
        for item in items * 12
    ]
    expected = brute_force_leaks(items, texts)
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    result_df = with_leaks(
        documents(spark, map(" ".join, texts)), benchmark_df, batch_bytes=batch_bytes
    )
    assert collect_column_by_id(result_df, "leaks") == expected
    assert 0 < expected.count([]) < len(texts) / 2


@pytest.mark.parametrize("portion", [50, 1 << 18])
@pytest.mark.parametrize("stock_words", [5, 16])
def test_leaks_with_common_prefix_match_brute_force_for_any_chunk_size(
    monkeypatch, portion, stock_words
):
    monkeypatch.setattr(decontamination, "_PORTION", portion)
    rng = random.Random(stock_words)
    boilerplate = words(rng, stock_words)
    items = [boilerplate + words(rng, 22 - stock_words) for _ in range(30)]
    texts = [
        boilerplate + edited(rng, item, rng.randint(0, 8)) + boilerplate
        for item in items
    ]
    actual = decontamination._BenchmarkMatcher(indexed(items)).leaks(
        pa.array(map(" ".join, texts))
    )["leaks"]
    assert [
        sorted(leaks, key=lambda leak: leak["item_id"]) for leaks in actual
    ] == brute_force_leaks(items, texts)
    assert 0 < actual.count([]) < len(texts)


def test_common_prefix_does_not_create_hot_index_keys():
    rng = random.Random(1)
    suffixes = [
        [f"w{rng.randrange(10_000)}" for _ in range(rng.randint(18, 40))]
        for _ in range(2000)
    ]
    assert (
        indexed([["which of the following is", *suffix] for suffix in suffixes])
        .pieces.crowding()
        .max()
        < 5
    )


def collect_leaks(items, texts) -> list[list[tuple]]:
    leaks_per_text = decontamination._BenchmarkMatcher(
        indexed([item.split() for item in items])
    ).leaks(pa.array(texts))["leaks"]
    return [sorted(tuple(leak.values()) for leak in leaks) for leaks in leaks_per_text]


def test_short_items_match_only_whole_texts_or_lines():
    cases = {
        "who wrote HAMLET": [(0, 0, 3), (1, 0, 3)],
        "A quiz\r\nWho wrote Hamlet?\r\n\r\nYes.\nWho wrote Hamlet?": [
            (0, 0, 5),
            (1, 0, 5),
            (2, 0, 6),
        ],
        "Name the\nlargest planet.": [(3, 0, 4)],
        "Yes, we know who wrote Hamlet.\nWho wrote Hamlet is known.": [],
        "Who wrote": [],
        "Hamlet": [],
        "": [],
    }
    items = [
        "Who wrote Hamlet?",
        "Who wrote Hamlet",
        "yes",
        "Name the largest planet",
        "?",
    ]
    assert collect_leaks(items, list(cases)) == list(cases.values())


@pytest.mark.parametrize("length", range(5, 10))
def test_items_of_five_to_nine_words_allow_one_edit(length):
    item = QUESTION.split()[:length]
    one_edit_texts = [
        " ".join([*item[:i], "other", *item[i + 1 :]]) for i in range(length)
    ]
    *one_edit_leaks, two_edit_leaks = collect_leaks(
        [" ".join(item)], [*one_edit_texts, " ".join(["other", "other", *item[2:]])]
    )
    assert [[distance for _, distance, _ in leaks] for leaks in one_edit_leaks] == [
        [1]
    ] * length
    assert two_edit_leaks == []


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, "one two three four five"),
        (2, None),
        (3, ""),
        (4, "x"),
    ]
    contaminated_texts = [
        QUESTION.upper().replace(" ", " -\n"),
        "filler " * 200_000 + QUESTION,
        "One, two, three, four, five.",
    ]
    contaminated_texts += ["x", "x"]
    clean_texts = [
        *(text for text in EDGE_CASE_TEXTS if text != "x"),
        "solve for x",
        QUESTION[:40],
        QUESTION[40:],
    ]
    docs = with_conflicting_columns(documents(spark, clean_texts + contaminated_texts))
    clean_df = decontaminate(docs.union(docs), frame(spark, BENCHMARK_SCHEMA, items))
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "leaks") == sorted(
        [(doc_id, "mine") for doc_id in range(len(clean_texts))] * 2
    )
    assert "Exchange" not in physical_plan(clean_df)


def test_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, [QUESTION]), frame(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        decontaminate(
            documents(spark, []), frame(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
        ).count()
        == 0
    )
