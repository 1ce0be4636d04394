"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its unigrams, word stems and bigrams, and the noisy-or
``1 - prod(1 - p)`` combines the sentence scores. Only documents are labelled. Maximising the likelihood of those
labels trains the sentence model, which can then identify the toxic sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerhouse.llm.frames import (
    TextAnalyser,
    analyse_text,
    sanitize_text,
    with_text_analysis,
)
from tickerhouse.llm.training import Examples, SampleLimits, fit_on_sample, sigmoid
from tickerhouse.llm.words import KeyIndex, Words, hash_ngrams, plain_words, iter_slices

_SCORES_SCHEMA = "toxicity double, toxic_sentences array<struct<start: long, end: long, score: double>>"
_STEM_BYTES = range(3, 9)
_MAX_OCCURRENCES_PER_TEXT = 3
_G_TEST_THRESHOLD = 10.83  # G-test critical value at p = 0.001
_MAX_PENALTY = 0.2
_LOGIT_RANGE = (-14.0, 20.0)
_TRAINING_STEPS = 150


class _Sentences(NamedTuple):
    """Sentences and features. Sentence ``s`` of text ``owners[s]`` is ``words.data[edges[s] : edges[s + 1]]``."""

    words: Words
    edges: np.ndarray
    owners: np.ndarray
    has_words: np.ndarray
    features: np.ndarray
    feature_sentences: np.ndarray


def _split_sentences(texts: pa.Array) -> _Sentences:
    """Split texts after newlines and after ``.``, ``!`` or ``?`` followed by whitespace, and extract features."""
    words = plain_words(texts)
    data = words.data
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    byte_bounds = np.append(
        0,
        np.flatnonzero(
            (data[:-1] == ord("\n")) | is_terminator[:-1] & (data[1:] <= ord(" "))
        )
        + 1,
    )
    word_bounds = np.searchsorted(words.starts, byte_bounds)
    by_sentence = words._replace(bounds=word_bounds)
    sentence_ids = by_sentence.owners()
    remaining = by_sentence.remaining()
    hashes = words.hashes()
    features = [hashes, hash_ngrams(hashes, remaining, 2)[remaining > 1]]
    feature_sentences = [sentence_ids, sentence_ids[remaining > 1]]
    for length in _STEM_BYTES:
        longer_words = np.flatnonzero(words.ends - words.starts > length)
        stems = words._replace(
            starts=words.starts[longer_words], ends=words.starts[longer_words] + length
        )
        features.append(~stems.hashes())
        feature_sentences.append(sentence_ids[longer_words])
    return _Sentences(
        words,
        byte_bounds,
        np.searchsorted(words.offsets, byte_bounds[1:]) - 1,
        by_sentence.counts() > 0,
        np.concatenate(features),
        np.concatenate(feature_sentences),
    )


def _iter_feature_occurrences(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of feature hashes, deduplicated per sentence and with each feature's count capped per text."""
    for batch in iter_slices(texts):
        sentences = _split_sentences(batch)
        unique_indices = np.unique(
            sentences.features + sentences.feature_sentences.view(np.uint64),
            return_index=True,
        )[1]
        features = sentences.features[unique_indices]
        text_ids = sentences.owners[sentences.feature_sentences[unique_indices]]
        _, first_indices, counts = np.unique(
            features + text_ids.view(np.uint64), return_index=True, return_counts=True
        )
        yield np.repeat(
            features[first_indices], np.minimum(counts, _MAX_OCCURRENCES_PER_TEXT)
        )


def _select_features(examples: Examples) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly overrepresented across multiple toxic texts, and an L1 penalty for each.

    The penalty is the expected number of false positives at that significance (an adaptive lasso), so marginal
    features are shrunk while strong ones keep their weight even when others explain the same documents.
    """
    is_toxic = examples.labels == 1
    toxic_features = np.concatenate(
        list(_iter_feature_occurrences(examples.texts.filter(is_toxic)))
    )
    toxic_features.sort()
    exceeds_text_cap = (
        toxic_features[_MAX_OCCURRENCES_PER_TEXT:]
        == toxic_features[:-_MAX_OCCURRENCES_PER_TEXT]
    )
    keys, excess_counts = np.unique(
        toxic_features[_MAX_OCCURRENCES_PER_TEXT:][exceeds_text_cap], return_counts=True
    )
    toxic_counts = excess_counts + _MAX_OCCURRENCES_PER_TEXT
    toxic_total = len(toxic_features)
    index = KeyIndex(keys)
    clean_counts = np.zeros(len(keys))
    clean_total = 0
    for features in _iter_feature_occurrences(examples.texts.filter(~is_toxic)):
        np.add.at(clean_counts, index.find(features)[1], 1)
        clean_total += len(features)

    def log_likelihood(count: np.ndarray, total: int) -> np.ndarray:
        return count * np.log(np.maximum(count, 1) / max(total, 1))

    pooled = log_likelihood(toxic_counts + clean_counts, toxic_total + clean_total)
    g_statistic = 2 * (
        log_likelihood(toxic_counts, toxic_total)
        + log_likelihood(clean_counts, clean_total)
        - pooled
    )
    is_selected = (g_statistic >= _G_TEST_THRESHOLD) & (
        toxic_counts * clean_total > clean_counts * toxic_total
    )
    return keys[is_selected], np.minimum(
        len(keys) * np.exp(-g_statistic[is_selected] / 2), _MAX_PENALTY
    )


def _fit_noisy_or(
    examples: Examples, keys: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise document-level log loss with Rprop, and return the weights for ``keys`` followed by the bias."""
    index = KeyIndex(keys)
    rows, columns, text_ids = [], [], []
    sentence_count = text_count = 0
    for batch in iter_slices(examples.texts):
        sentences = _split_sentences(batch)
        matches, key_indices = index.find(sentences.features)
        sentence_ids = np.cumsum(sentences.has_words) - 1 + sentence_count
        rows.append(sentence_ids[sentences.feature_sentences[matches]])
        columns.append(key_indices)
        text_ids.append(sentences.owners[sentences.has_words] + text_count)
        sentence_count = sentence_count + len(text_ids[-1])
        text_count = text_count + len(batch)
    rows, columns, text_ids = map(np.concatenate, (rows, columns, text_ids))

    min_logit, max_logit = _LOGIT_RANGE
    lower_bounds = np.append(np.zeros(len(keys)), min_logit)
    params = np.append(np.zeros(len(keys)), min_logit / 2)
    step_sizes = np.full(len(params), 0.1)
    prev_sign = np.zeros(len(params))
    for _ in range(_TRAINING_STEPS):
        logits = params[-1] + np.bincount(rows, params[columns], sentence_count)
        hazards = np.bincount(text_ids, np.logaddexp(0, logits), text_count)
        hazard_grad = examples.weights * np.where(
            examples.labels, -1 / np.expm1(hazards.clip(1e-9, 500)), 1
        )
        logit_grad = hazard_grad[text_ids] * sigmoid(logits)
        grad_sign = np.sign(
            np.append(
                np.bincount(columns, logit_grad[rows], len(keys)) + penalties,
                logit_grad.sum(),
            )
        )
        step_sizes = np.minimum(
            step_sizes
            * np.select(
                [grad_sign * prev_sign > 0, grad_sign * prev_sign < 0], [1.2, 0.5], 1
            ),
            1,
        )
        prev_sign = np.where(grad_sign * prev_sign < 0, 0, grad_sign)
        params = (params - prev_sign * step_sizes).clip(lower_bounds, max_logit)
    return params


def _fit(examples: Examples) -> tuple[np.ndarray, np.ndarray, float]:
    if not examples.labels.any():
        return np.empty(0, np.uint64), np.empty(0), _LOGIT_RANGE[0]
    keys, penalties = _select_features(examples)
    params = _fit_noisy_or(examples, keys, penalties)
    nonzero_indices = np.flatnonzero(params[:-1])
    return keys[nonzero_indices], params[nonzero_indices], float(params[-1])


def _locate_toxic_spans(
    sentences: _Sentences, scores: np.ndarray, threshold: float
) -> list[list[dict]]:
    """Return each text's sentences scoring at least ``threshold``, as whitespace-trimmed code point spans."""
    data = sentences.words.data
    offsets = sentences.words.offsets
    spans: list[list[dict]] = [[] for _ in offsets[1:]]
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    for sentence_id in np.flatnonzero(sentences.has_words & (scores >= threshold)):
        start, end = sentences.edges[sentence_id : sentence_id + 2]
        raw = data[start:end].tobytes()
        text_id = sentences.owners[sentence_id]
        byte_offsets = np.array(
            [offsets[text_id], end - len(raw.lstrip()), start + len(raw.rstrip())]
        )
        text_start, span_start, span_end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).tolist()
        spans[text_id].append(
            {
                "start": span_start - text_start,
                "end": span_end - text_start,
                "score": scores[sentence_id],
            }
        )
    return spans


def _make_scorer(
    keys: np.ndarray, weights: np.ndarray, bias: float, sentence_threshold: float
) -> TextAnalyser:
    index = KeyIndex(keys)

    def score_batch(texts: pa.Array) -> dict:
        sentences = _split_sentences(texts)
        matches, key_indices = index.find(sentences.features)
        logits = bias + np.bincount(
            sentences.feature_sentences[matches],
            weights[key_indices],
            len(sentences.owners),
        )
        hazards = np.bincount(
            sentences.owners, np.logaddexp(0, logits) * sentences.has_words, len(texts)
        )
        return {
            "toxicity": -np.expm1(-hazards),
            "toxic_sentences": _locate_toxic_spans(
                sentences, sigmoid(logits), sentence_threshold
            ),
        }

    return score_batch


class ToxicityModel(NamedTuple):
    """A sentence-level logistic model: sorted feature hashes, their log-odds weights and the bias."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        limits: SampleLimits = SampleLimits(),
    ) -> ToxicityModel:
        """Train on a bounded sample of the documents labelled 0 or 1 in ``labels``.

        With no toxic training examples, the model classifies nothing as toxic.
        """
        return cls(*fit_on_sample(docs, labels, label_col, limits, _fit))

    def score(self, docs: DataFrame, sentence_threshold: float = 0.5) -> DataFrame:
        """Add ``toxicity`` (0 to 1) and ``toxic_sentences`` (``start``, ``end``, ``score``) to every row.

        Spans are in code points, end exclusive. Rows are scored independently on their full ``text``, so
        duplicates get the same result. Existing columns with these two names are overwritten and others are
        preserved. A text that is null or has no words scores 0, ``sentence_threshold`` is inclusive, and empty
        input produces empty output.
        """
        return with_text_analysis(
            docs,
            "text",
            _SCORES_SCHEMA,
            partial(_make_scorer, *self, sentence_threshold),
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Filter to rows with toxicity below ``threshold``, leaving their columns unchanged."""
        return docs.filter(
            analyse_text(
                sanitize_text(), _SCORES_SCHEMA, partial(_make_scorer, *self, np.inf)
            )["toxicity"]
            < threshold
        )
