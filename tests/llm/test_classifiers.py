from __future__ import annotations

import math
import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import frame, collect_sorted_rows
from tickerhouse.llm.quality import QualityModel
from tickerhouse.llm.toxicity import ToxicityModel
from tickerhouse.llm.training import Examples, SampleLimits, fit_on_sample


def generate_toxic_sentence(rng: random.Random) -> str:
    # The toxic words are synthetic: two fixed words, and a stem with a random suffix.
    toxic_word = rng.choice(["zurg", "phlep", "grib" + words(rng, 1)[0]])
    return " ".join([*words(rng, 3), toxic_word, *words(rng, 2)]).capitalize() + "!"


def generate_low_quality_text(rng: random.Random) -> str:
    # Synthetic text, deliberately corrupted for the test.
    tokens = words(rng, rng.randint(20, 80))
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(tokens[:1] * 30),
            "### ".join(tokens),
        ]
    )


def labelled(spark, texts, labels):
    return (
        documents(spark, texts),
        frame(spark, "doc_id long, mark int", enumerate(labels)),
        "mark",
    )


@pytest.fixture(scope="module")
def toxicity(spark) -> ToxicityModel:
    rng = random.Random(5)
    labels = [int(rng.random() < 0.2) for _ in range(700)]
    texts = [
        f"{generate_prose(rng, rng.randint(1, 9))} {generate_toxic_sentence(rng) * label} {generate_prose(rng, 3)}"
        for label in labels
    ]
    return ToxicityModel.fit(
        *labelled(spark, [*texts, *EDGE_CASE_TEXTS], labels + [1, 0, None, 7, 0, 0])
    )


@pytest.fixture(scope="module")
def quality(spark) -> QualityModel:
    rng = random.Random(6)
    labels = [int(rng.random() < 0.8) for _ in range(400)]
    texts = [
        (
            generate_prose(rng, rng.randint(1, 12))
            if label
            else generate_low_quality_text(rng)
        )
        for label in labels
    ]
    return QualityModel.fit(
        *labelled(spark, [*texts, *EDGE_CASE_TEXTS], labels + [1, 0, None, 7, 0, 0])
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, toxicity):
    rng = random.Random(7)
    toxic_sentences = [generate_toxic_sentence(rng) for _ in range(60)]
    texts = [
        f"{generate_prose(rng, 6)}\n{sentence} {generate_prose(rng, 2)}"
        for sentence in toxic_sentences
    ] + [generate_prose(rng, 20) for _ in range(60)]
    scored_df = toxicity.score(documents(spark, texts))
    assert [score >= 0.7 for score in collect_column_by_id(scored_df, "toxicity")] == [
        True
    ] * 60 + [False] * 60
    flagged_sentences = [
        [text[span["start"] : span["end"]] for span in spans]
        for text, spans in zip(
            texts, collect_column_by_id(scored_df, "toxic_sentences")
        )
    ]
    assert flagged_sentences == [[sentence] for sentence in toxic_sentences] + [[]] * 60


def test_document_score_is_noisy_or_of_sentence_scores(spark, toxicity):
    low_confidence_model = toxicity._replace(weights=toxicity.weights / 40, bias=-2.0)
    [row] = low_confidence_model.score(
        documents(spark, ["Ka zurg. Lo mi? Ten phlep\nra"]), sentence_threshold=0
    ).collect()
    assert len(row.toxic_sentences) == 4
    assert row.toxicity == pytest.approx(
        1 - math.prod(1 - sentence.score for sentence in row.toxic_sentences)
    )


def test_toxicity_handles_edge_case_rows(spark, toxicity):
    texts = [*EDGE_CASE_TEXTS, "lo mi " * 200_000, "lo mi " * 200_000 + "zurg"]
    docs = with_conflicting_columns(documents(spark, texts))
    assert collect_column_by_id(toxicity.score(docs), "toxicity")[:4] == [0, 0, 0, 0]
    filtered_df = toxicity.drop_toxic(docs.union(docs))
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == sorted(
        [(doc_id,) for doc_id in range(len(texts) - 1)] * 2
    )


def test_quality_on_held_out_texts(spark, quality):
    rng = random.Random(8)
    texts = [generate_prose(rng, rng.randint(2, 30)) for _ in range(80)] + [
        generate_low_quality_text(rng) for _ in range(80)
    ]
    scores = collect_column_by_id(
        quality.score(documents(spark, texts)), "quality_score"
    )
    assert min(scores[:80]) > 0.7 and max(scores[80:]) < 0.3
    assert 0 < len(quality.slots) < 5000


def test_quality_handles_edge_case_rows(spark, quality):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 50) + "### ".join(words(rng, 200_000)),
        "x",
    ]
    scored_df = quality.score(with_conflicting_columns(documents(spark, texts)))
    scores = collect_column_by_id(quality.score(scored_df), "quality_score")
    assert scores[:3] == [pytest.approx(1 / (1 + math.exp(-quality.bias)))] * 3
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[-2] < 0.3
        and scores[-1] == scores[4]
    )


@pytest.mark.parametrize(
    ("texts", "marks"), [([], []), (["ka lo", None], [1, 1]), ([None, "mi"], [1, 0])]
)
def test_scores_are_valid_with_insufficient_training_data(spark, texts, marks):
    docs, labels_df, label_col = labelled(spark, texts, marks)
    scored_df = QualityModel.fit(docs, labels_df, label_col).score(
        ToxicityModel.fit(docs, labels_df, label_col).score(docs)
    )
    scores = collect_sorted_rows(scored_df, "toxicity", "quality_score")
    assert len(scores) == len(texts) and all(
        0 <= score <= 1 for row in scores for score in row
    )


def test_training_sample_is_bounded_deterministic_and_reweighted(spark):
    def sample_examples(*args) -> Examples:
        return Examples(*fit_on_sample(*args, fit=tuple))

    rng = random.Random(10)
    docs, labels_df, label_col = labelled(
        spark, [generate_prose(rng, 4) for _ in range(300)], [1] * 30 + [0] * 270
    )
    sample = sample_examples(docs, labels_df, label_col, SampleLimits(rows=40))
    assert sorted(sample.labels) == [0] * 20 + [1] * 20
    assert sample.weights @ sample.labels / sample.weights.sum() == pytest.approx(0.1)
    duplicated_inputs = with_conflicting_columns(
        docs.union(docs).repartition(5)
    ), labels_df.union(labels_df)
    assert (
        sample_examples(*duplicated_inputs, label_col, SampleLimits(rows=40)).texts
        == sample.texts
    )
    byte_limited_sample = sample_examples(
        docs, labels_df, label_col, SampleLimits(text_bytes=3000)
    )
    assert 2000 < len("".join(byte_limited_sample.texts.to_pylist()).encode()) <= 3000
