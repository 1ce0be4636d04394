"""A document quality classifier: logistic regression over hashed word n-grams.

It is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013), whose
L1 penalty produces sparse weights. Features are the unigram and bigram frequencies of words and of word shapes.
Shape features let the model detect all-caps text, symbol noise and repetition even in out-of-vocabulary words.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerhouse.llm.frames import TextAnalyser, with_text_analysis
from tickerhouse.llm.training import Examples, SampleLimits, fit_on_sample, sigmoid
from tickerhouse.llm.words import (
    Words,
    hash_ngrams,
    mix64,
    iter_slices,
    tokenize_whitespace,
)


class Ftrl(NamedTuple):
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.001
    epochs: int = 4


def _byte_class(code: int) -> int:
    """Map a byte to its class: lowercase (including non-ASCII), uppercase or digit. Other bytes are unchanged."""
    char = bytes([code])
    return (
        ord("a")
        if char.islower() or code > 127
        else ord("A") if char.isupper() else 48 if char.isdigit() else code
    )


_BYTE_CLASSES = np.array([_byte_class(code) for code in range(256)], np.uint64)


def _hash_features(words: Words, bits: int) -> np.ndarray:
    """Return the feature indices of the four n-grams starting at each word, with one row per n-gram type."""
    hashes = words.hashes()
    remaining = words.remaining()
    first, middle, last = (
        _BYTE_CLASSES[words.data[pos]]
        for pos in (words.starts, (words.starts + words.ends) // 2, words.ends - 1)
    )
    is_repeated = (hashes == np.roll(hashes, -1)) & (remaining > 1)
    shapes = mix64(
        np.where(is_repeated, np.uint64(1), first << 16 | middle << 8 | last)
    )
    ngrams = [
        hash_ngrams(sequence, remaining, width)
        for sequence in (hashes, shapes)
        for width in (1, 2)
    ]
    return (np.stack(ngrams) >> (64 - bits)).view(np.int64)


def _sparse_vectors(texts: pa.Array, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's feature indices and counts normalised by word count. Index ``2 ** bits`` is the bias."""
    vectors = []
    for batch in iter_slices(texts):
        words = tokenize_whitespace(batch)
        features = _hash_features(words, bits)
        for start, end in pairwise(words.bounds):
            indices, counts = np.unique(features[:, start:end], return_counts=True)
            values = np.append(counts / max(end - start, 1), 1)
            vectors.append(
                (
                    np.append(indices, 1 << bits).astype(np.int32),
                    values.astype(np.float32),
                )
            )
    return vectors


def _fit(
    examples: Examples, bits: int, ftrl: Ftrl
) -> tuple[np.ndarray, np.ndarray, float]:
    vectors = _sparse_vectors(examples.texts, bits)
    adjusted_sums = np.zeros((1 << bits) + 1)
    gradient_norms = np.zeros((1 << bits) + 1)

    def compute_weights(sums: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss over the examples seen so far."""
        return (sums.clip(-ftrl.l1, ftrl.l1) - sums) / (
            (ftrl.beta + norms) / ftrl.alpha + ftrl.l2
        )

    for _ in range(ftrl.epochs):
        for (indices, values), label, sample_weight in zip(
            vectors, examples.labels, examples.weights
        ):
            sums, norms = adjusted_sums[indices], gradient_norms[indices]
            weights = compute_weights(sums, norms)
            gradient = sample_weight * (sigmoid(weights @ values) - label) * values
            new_norms = np.sqrt(norms * norms + gradient * gradient)
            adjusted_sums[indices] = (
                sums + gradient - (new_norms - norms) / ftrl.alpha * weights
            )
            gradient_norms[indices] = new_norms
    weights = compute_weights(adjusted_sums, gradient_norms)
    nonzero_indices = np.flatnonzero(weights[:-1])
    return nonzero_indices, weights[nonzero_indices], float(weights[-1])


def _make_scorer(
    indices: np.ndarray, weights: np.ndarray, bias: float, bits: int
) -> TextAnalyser:
    dense_weights = np.zeros(1 << bits, np.float32)
    dense_weights[indices] = weights

    def score_batch(texts: pa.Array) -> dict:
        words = tokenize_whitespace(texts)
        dot_products = words.totals(
            dense_weights[_hash_features(words, bits)].sum(axis=0, dtype=np.float64)
        )
        return {
            "quality_score": sigmoid(
                bias + dot_products / np.maximum(words.counts(), 1)
            )
        }

    return score_batch


class QualityModel(NamedTuple):
    """A sparse logistic model over ``2 ** bits`` hashed features. ``slots`` holds the non-zero weights' indices."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    bits: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        limits: SampleLimits = SampleLimits(),
        bits: int = 20,
        ftrl: Ftrl = Ftrl(),
    ) -> QualityModel:
        """Train on a bounded sample of the documents labelled 0 or 1 in ``labels``.

        With no training examples, the model scores every document 0.5.
        """
        return cls(
            *fit_on_sample(
                docs, labels, label_col, limits, partial(_fit, bits=bits, ftrl=ftrl)
            ),
            bits,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``quality_score``, the predicted probability that the full ``text`` has label 1.

        Rows are scored independently, so duplicates get the same score. An existing ``quality_score`` column is
        overwritten and other columns are preserved. A text that is null or has no words is scored from the bias
        alone. Empty input produces empty output.
        """
        return with_text_analysis(
            docs, "text", "quality_score double", partial(_make_scorer, *self)
        )
