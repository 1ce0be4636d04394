from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.llm.corpus import with_conflicting_columns, words
from tests.support import assert_rows, frame, collect_sorted_rows
from tickerhouse.llm.mixing import cyclic_weights, mix_sources, with_copies

DOCS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = frame(
        spark,
        DOCS_SCHEMA,
        [(1, source, "") for source in ("b", None, "B", "é", "a", "b")],
    )
    assert_rows(
        cyclic_weights(docs, (3, 1, 2)),
        [("B", 3.0), ("a", 1.0), ("b", 2.0), ("é", 3.0), (None, 1.0)],
    )


def test_redistributes_excess_budget_and_allocates_full_epochs_first(spark):
    rng = random.Random(11)
    sources = ["small"] * 10 + ["middle"] * 70 + ["large"] * 200 + [None] * 120
    docs = frame(
        spark,
        DOCS_SCHEMA,
        [
            (doc_id, source, " ".join(words(rng, 10)))
            for doc_id, source in enumerate(sources)
        ],
    )
    weights = frame(
        spark, WEIGHTS_SCHEMA, [("small", 6), ("middle", 2), ("large", 1), (None, 1)]
    )
    mixed_df = with_copies(docs, weights, budget_share=1.25, max_epochs=2)
    # With a 5,000-word budget, "small" is capped at 200 immediately and "middle" at 1,400 after one redistribution.
    by_source = mixed_df.groupBy("source", "source_size", "target")
    assert_rows(
        by_source.agg(
            F.sum(col("size") * col("copies")), F.min("copies"), F.max("copies")
        ),
        [
            ("small", 100, 200.0, 200, 2, 2),
            ("middle", 700, 1400.0, 1400, 2, 2),
            ("large", 2000, 1700.0, 1700, 0, 1),
            (None, 1200, 1700.0, 1700, 1, 2),
        ],
    )
    assert collect_sorted_rows(
        with_copies(docs.repartition(7), weights, budget_share=1.25, max_epochs=2)
    ) == collect_sorted_rows(mixed_df)


def test_sampling_is_weighted_by_quality(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'web' AS source", "'a' AS text"
    )
    group = col("doc_id") % 4
    quality = when(group == 0, 4.0).when(group == 1, 1.0).when(group == 2, -1.0)
    mixed_df = mix_sources(
        docs,
        frame(spark, WEIGHTS_SCHEMA, [("web", 1)]),
        budget_share=0.1,
        quality=quality,
    )
    sampled_counts = dict(collect_sorted_rows(mixed_df.groupBy(group).count()))
    assert (
        sampled_counts.keys() == {0, 1}
        and sampled_counts[0] + sampled_counts[1] == 2000
    )
    # With exponential sampling keys, the unsampled fraction at weight 4 is the fourth power of that at weight 1.
    assert 1 - sampled_counts[0] / 5000 == pytest.approx(
        (1 - sampled_counts[1] / 5000) ** 4, abs=0.04
    )


def test_mix_sources_handles_edge_case_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z " * 300_000),
        (2, "a", None),
        (3, "b", ""),
        (4, "c", "w"),
    ]
    docs = with_conflicting_columns(frame(spark, DOCS_SCHEMA, rows))
    weights = frame(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1), ("a", 1), ("b", 1), ("c", None), ("absent", 5)],
    )
    mixed_df = mix_sources(docs, weights, budget_share=9, max_epochs=2)
    assert mixed_df.columns == docs.columns
    assert_rows(
        mixed_df.select("doc_id", "size"),
        [(doc_id, "mine") for doc_id in (1, 1, None, 2)] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    docs = frame(spark, DOCS_SCHEMA, [])
    assert collect_sorted_rows(with_copies(docs, cyclic_weights(docs, (1,)))) == []
