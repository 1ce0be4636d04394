from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, frame, collect_sorted_rows
from tickerhouse.llm.vector_search import BitIndex, encode, random_rotation

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_estimates_are_unbiased_and_mostly_within_error_bound():
    rng = np.random.default_rng(14)
    vectors = rng.normal(size=(4000, 48)) + 0.5
    query = np.ones(48) / 48**0.5
    rotation = random_rotation(48, 256, 0)
    codes, scales, errors = encode(vectors, rotation)
    z_scores = (
        (np.unpackbits(codes, axis=1) * 2.0 - 1) @ (query @ rotation) * scales
        - vectors @ query
    ) / errors
    assert (
        codes.shape == (4000, 32)
        and abs(z_scores.mean()) < 0.1
        and (abs(z_scores) < 2.5).mean() > 0.98
    )


@pytest.mark.parametrize("shape", ["sphere", "clusters of any length"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(15)
    vectors = rng.normal(size=(4000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape != "sphere":
        vectors = (
            vectors + rng.normal(size=(9, 32))[rng.integers(9, size=4000)]
        ) * rng.lognormal(size=(4000, 1))
    vectors_df = frame(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = BitIndex.build(vectors_df, block_values=50_000)
    actual = collect_sorted_rows(
        index.search(vectors_df.filter("vec_id % 20 = 0"), 20, block_values=4000)
    )
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 4000, 20)
        for vec_id in np.argsort(-dot_products[query_id])[:20]
    }
    assert len(actual) == len(expected) and len(
        expected & {(row[0], row[2]) for row in actual}
    ) > 0.98 * len(expected)
    assert all(
        score == pytest.approx(dot_products[query_id, vec_id], rel=1e-12)
        for query_id, _, vec_id, score in actual
    )


def test_search_breaks_ties_by_id_and_skips_invalid_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("-inf"), 1],
    ]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [-1e200, 0]),
        (None, [9, 9]),
        (2, [5, 5, 5]),
        (3, [1, 1, 1]),
    ]
    rows += [
        *enumerate(invalid_embeddings, 4),
        *((vec_id, [0.5, 2]) for vec_id in range(100, 400)),
    ]
    vectors_df = with_conflicting_columns(frame(spark, VECTORS_SCHEMA, rows))
    assert_rows(
        BitIndex.build(vectors_df, block_values=200).search(
            vectors_df.filter("vec_id < 100 AND vec_id != 1"), 3
        ),
        [
            (0, 1, 100, 0.5),
            (0, 2, 101, 0.5),
            (0, 3, 102, 0.5),
            (2, 1, 3, 15.0),
            (3, 1, 2, 15.0),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = frame(spark, VECTORS_SCHEMA, rows)
    assert collect_sorted_rows(BitIndex.build(vectors_df).search(vectors_df, 20)) == []
