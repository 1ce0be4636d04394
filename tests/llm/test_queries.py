"""Tests for the production queries and the corpus pipeline, run against the sample tables."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_matches_sql, frame, collect_sorted_rows, run_sql
from tickerhouse.llm import queries
from tickerhouse.llm.statements import NEAR_DUPLICATE_GROUPS_SQL, NEAREST_VECTORS_SQL
from tickerhouse.runtime import materialize


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def test_near_duplicate_groups_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_dir),
        NEAR_DUPLICATE_GROUPS_SQL,
        sample_dir,
    )


def test_nearest_vectors_recall_against_sql(spark, sample_dir):
    expected = set(
        collect_sorted_rows(
            run_sql(NEAREST_VECTORS_SQL, sample_dir).select(["query_id", "vec_id"])
        )
    )
    actual = set(
        collect_sorted_rows(
            queries.nearest_vectors(spark, sample_dir), "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.98 * len(
        expected
    )


def test_source_mix_uses_full_budget(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).toPandas()
    sources = mix.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), largest=("size", "max")
    )
    assert sources["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    assert all((sources["taken"] - sources["target"]).abs() <= sources["largest"] / 2)
    assert all(mix["taken"] <= 2 * mix["size"])


def test_secret_digests_and_counts_match_spans(spark, sample_dir):
    rows = queries.secret_spans(spark, sample_dir).collect()
    assert any(row.spans for row in rows)
    for row in rows:
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == list(
            map(row.spans.count, ("assign", "access", "hex"))
        )


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    # These are fake test credentials.
    texts = [
        f'\U0001f600 Token = "{"ab" * 16}" passwd=short AKIA{"Q" * 12}',
        "token%3Dabcdefgh",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:43,hex:11:43,access:58:74"
    digest, empty_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (spans, "")
    )
    assert sorted(map(tuple, queries.secret_spans(spark, str(tmp_path)).collect())) == [
        (0, 1, 1, 1, digest, spans),
        (1, 0, 0, 0, empty_digest, "assign:0:16"),
        (2, 0, 0, 0, empty_digest, ""),
    ]


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.92),
        (queries.quality_scores, "quality", 5, 0, 0.98),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, label, folds, fold, accuracy):
    scores = query(spark, sample_dir).toPandas()
    assert scores["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scores["doc_id"]
    ]
    held_out = scores[scores["held_out"]].merge(table(sample_dir, "labels"))
    assert (held_out["predicted"] == held_out[label]).mean() >= accuracy


def test_page_texts_extracts_article_blocks(spark, sample_dir):
    pages = (
        queries.page_texts(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "pages"))
    )
    for page in pages.itertuples():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert page.text == "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert page.n_chars == len(page.text)


def test_document_is_contaminated_iff_it_contains_benchmark_item(spark, sample_dir):
    docs = (
        queries.benchmark_leaks(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "documents"))
    )
    benchmark_items = table(sample_dir, "benchmark")["text"]
    assert docs["contaminated"].tolist() == [
        any(item in text for item in benchmark_items) for text in docs["text"]
    ]


def test_license_is_detected_iff_document_contains_notice(spark, sample_dir):
    docs = (
        queries.document_licenses(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "documents"))
    )
    assert (
        docs["license"].notna().tolist()
        == docs["text"].str.contains("icense|rights reserved").tolist()
    )


def test_shard_sizes_are_balanced(spark, sample_dir):
    sizes = (
        queries.document_shards(spark, sample_dir)
        .toPandas()
        .groupby("shard")["size"]
        .sum()
    )
    assert sizes.index.tolist() == list(range(8)) and sizes.max() / sizes.min() < 1.03


def test_pipeline_applies_every_stage_with_edge_case_rows(spark, sample_dir):
    input_docs = table(sample_dir, "documents")
    labels = table(sample_dir, "labels")
    edge_case_rows = [
        (-i, text, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long" * 200_000], 1)
    ] * 2 + [(None, "a", None)]
    docs = queries.read_table(spark, sample_dir, "documents")
    docs = with_conflicting_columns(
        docs.unionByName(
            frame(spark, "doc_id long, text string, source string", edge_case_rows),
            True,
        )
    )
    columns = docs.columns
    id_counts = {}
    word_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir), name)
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        )
        word_counts[name] = sum(
            len((text or "").split()) for (text,) in collect_sorted_rows(docs, "text")
        )
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")

    retention_rate = (
        labels["doc_id"].isin(id_counts["toxicity"]).groupby(labels["toxic"]).mean()
    )
    assert retention_rate[0] > 0.99 and retention_rate[1] < 0.35
    assert input_docs[input_docs["doc_id"].isin(id_counts["near_duplicates"])][
        "text"
    ].is_unique
    benchmark_items = table(sample_dir, "benchmark")["text"]
    contaminated_ids = {
        doc.doc_id
        for doc in input_docs.itertuples()
        if any(item in doc.text for item in benchmark_items)
    }
    assert (
        id_counts["decontamination"].keys()
        == id_counts["near_duplicates"].keys() - contaminated_ids
        >= set(range(-7, 0))
    )
    assert word_counts["mixing"] == pytest.approx(
        1.5 * word_counts["decontamination"], rel=0.02
    )
    assert id_counts["mixing"].keys() <= id_counts["decontamination"].keys() and set(
        id_counts["mixing"].values()
    ) == {1, 2}
    assert id_counts["sharding"] == id_counts["mixing"]


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "shard", "slot"
        )
        == []
    )
