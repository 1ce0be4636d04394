from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows, frame, collect_sorted_rows
from tickerhouse.llm import jaccard_join
from tickerhouse.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    hamming_lower_bound,
)


def build_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def generate_near_duplicates() -> list[str | None]:
    """Generate near-duplicate clusters around the similarity threshold, with and without their original text.

    Also includes a chain of overlapping texts whose ends are only transitively connected.
    """
    rng = random.Random(1)
    texts = []
    for cluster_id in range(8):
        original = words(rng, rng.randint(30, 160))
        texts += [
            edited(rng, original, rng.randint(cluster_id % 2, 4)) for _ in range(25)
        ]
        texts += [
            original[: len(original) * percent // 100] for percent in (72, 80, 86)
        ]
    chain = words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 6)]
    texts += [rng.choices("ab", k=rng.randint(1, 40)) for _ in range(60)]
    texts = [" ".join(text) for text in texts] + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\nwords",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_pairs_and_components_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_SALT", 7)
    texts = generate_near_duplicates()
    shingles = [build_shingles(text, width) for text in texts]
    edges = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    component_ids = list(range(len(shingles)))
    for a, b, _ in edges:
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_id if label == max_id else label for label in component_ids
        ]

    join = JaccardJoin.of(documents(spark, texts), width, percent / 100)
    assert_rows(
        join.components(),
        [
            (doc_id, len(shingles[doc_id]), component_ids[doc_id])
            for doc_id in range(len(shingles))
        ],
    )
    assert_rows(
        join.pairs(),
        [
            edge
            for edge in edges
            if all(texts.index(texts[doc_id]) == doc_id for doc_id in edge[:2])
        ],
    )


def test_verification_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    rng = random.Random(2)
    original = words(rng, 200)
    texts = [" ".join(edited(rng, original, 1)) for _ in range(1000)]
    assert set(
        collect_sorted_rows(
            JaccardJoin.of(documents(spark, texts)).components(), "component_id"
        )
    ) == {(0,)}
    assert sum(pair_counts) < 20 * len(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_doc_words = words(random.Random(3), 150_000)
    texts = [
        "a b",
        "a b",
        "A  b",
        "c",
        "z",
        " ".join(long_doc_words),
        " ".join(long_doc_words[9:]),
        None,
        None,
        "",
        "lost",
    ]
    ids = [1, 1, 2, 3, 3, 4, 5, 6, 7, 8, None]
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string", zip(ids, texts))
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "rank") == [
        (doc_id, "mine") for doc_id in (1, 3, 4, 6, 7, 8, None)
    ]


def test_empty_table_has_no_components(spark):
    assert collect_sorted_rows(JaccardJoin.of(documents(spark, [])).components()) == []


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)))
def test_hamming_lower_bound_never_exceeds_true_distance(left, right):
    arrays = [np.array(sorted(values)) for values in (left, right)]
    assert (
        hamming_lower_bound(*arrays)
        <= len(left ^ right)
        == hamming_lower_bound(*arrays, depth=9)
    )


def test_shared_template_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    candidate_dfs = []
    original_join = JaccardJoin._meetings
    monkeypatch.setattr(
        JaccardJoin,
        "_meetings",
        lambda *args: candidate_dfs.append(original_join(*args)) or candidate_dfs[-1],
    )
    template = [f"stock{i}" for i in range(91)]
    templated_texts = [
        template + [f"own{doc_id}x{i}" for i in range(12)] for doc_id in range(1500)
    ]
    excerpts = [template[:50], template[40:]]
    components_df = JaccardJoin.of(
        documents(spark, map(" ".join, templated_texts + excerpts)), 4, 0.85
    ).components()
    assert components_df.filter("doc_id = component_id").count() == len(
        templated_texts + excerpts
    )
    assert candidate_dfs[0].count() < 20 * len(templated_texts)
