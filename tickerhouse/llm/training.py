"""Bounded, reproducible samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tickerhouse.llm.frames import sanitize_text
from tickerhouse.llm.words import plain_words, shingle_sets, iter_slices
from tickerhouse.operators.relational import first_per_key, union_all
from tickerhouse.runtime import materialize

_SKETCH_SHINGLES = 24


class SampleLimits(NamedTuple):
    """The most rows and bytes of text that a classifier is fitted on; each class may fill half of both."""

    rows: int = 20_000
    text_bytes: int = 32 << 20


class Examples(NamedTuple):
    """Texts in pseudo-random order, their 0/1 labels, and weights of mean 1 that restore the class shares."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _near_dedup_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """False for texts that mostly repeat earlier ones of their class, and so are no new evidence."""
    seen: tuple[set[int], set[int]] = (set(), set())
    original = []
    for part in iter_slices(texts):
        shingles, sizes = shingle_sets(plain_words(part), 3)
        for start, size in zip(np.cumsum(sizes) - sizes, sizes):
            sketch = set(shingles[start : start + min(size, _SKETCH_SHINGLES)].tolist())
            known = seen[labels[len(original)]]
            original.append(2 * len(sketch & known) <= _SKETCH_SHINGLES)
            known |= sketch
    return np.array(original, bool)


def _build_examples(sample: pa.Table, class_sizes: np.ndarray) -> Examples:
    sample = sample.sort_by("turn")
    texts = sample["text"].combine_chunks()
    classes = sample["label"].to_numpy()
    is_original = _near_dedup_mask(texts, classes)
    classes = classes[is_original]
    weights = class_sizes[classes] / np.bincount(classes)[classes]
    return Examples(texts.filter(is_original), classes, weights / weights.mean())


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    bound: SampleLimits,
    fit: Callable[[Examples], tuple],
) -> tuple:
    """Run ``fit`` in a task on a bounded sample, and collect only the arrays and numbers that it returns.

    Whole documents are drawn by a hash of ``doc_id`` until each class has filled its half of the bound.
    Documents whose label is missing or neither 0 nor 1 are left out. A repeated ``doc_id`` counts once, with
    its greatest label and its shortest text, and so do near copies within the sample.
    """
    marks = labels.select("doc_id", col(label).cast("double").alias("label")).filter(
        col("label").isin(0, 1)
    )
    labelled = materialize(
        docs.groupBy("doc_id")
        .agg(F.min(octet_length(sanitize_text())).alias("bytes"))
        .join(
            marks.groupBy("doc_id").agg(F.max("label").cast("int").alias("label")),
            "doc_id",
        ),
        "labelled",
    )
    draw = [xxhash64("doc_id"), col("doc_id")]
    fitting = labelled.filter(col("bytes") <= bound.text_bytes // 2)
    drawn = (
        union_all(
            fitting.filter(col("label") == value).orderBy(*draw).limit(bound.rows // 2)
            for value in (0, 1)
        )
        .withColumn(
            "filled", F.sum("bytes").over(Window.partitionBy("label").orderBy(*draw))
        )
        .filter(col("filled") <= bound.text_bytes // 2)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(drawn), "doc_id"
    )
    sample = first_per_key(texts, ["doc_id"], [octet_length("text"), xxhash64("text")])
    counts = dict(labelled.groupBy("label").count().collect())
    class_sizes = np.array([counts.get(0, 0), counts.get(1, 0)])

    def fitted(rows: pa.Table) -> pa.Table:
        return pa.table(
            {"model": [pickle.dumps(fit(_build_examples(rows, class_sizes)))]}
        )

    turns = sample.select("text", "label", xxhash64("label", "doc_id").alias("turn"))
    for (model,) in turns.groupBy().applyInArrow(fitted, "model binary").collect():
        return pickle.loads(model)
    return fit(Examples(pa.array([], pa.string()), np.empty(0, int), np.empty(0)))
