from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickerhouse.llm.words import (
    KeyIndex,
    plain_words,
    shingle_sets,
    iter_slices,
    tokenize_whitespace,
)

TEXTS_STRATEGY = st.lists(
    st.text("abé\x00\x1c\u00a0 \t\n\x0b", max_size=60), max_size=6
)


def decode_words(words) -> list[str]:
    return [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hashes_match_iff_words_are_equal(texts):
    words = tokenize_whitespace(pa.array(texts, pa.string()))
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert decode_words(words) == sum(expected, [])
    assert words.counts().tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(decode_words(words)))
        == len(set(zip(hashes, decode_words(words))))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_set_sizes_match_python_sets(texts, width):
    tokenized_texts = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    expected = [
        len(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, 1))
            }
            - {()}
        )
        for words in tokenized_texts
    ]
    assert (
        shingle_sets(tokenize_whitespace(pa.array(texts, pa.string())), width)[
            1
        ].tolist()
        == expected
    )


def test_plain_words_lowercases_strips_punctuation_and_splits_ideographs():
    words = plain_words(pa.array(["“ÉTÉ”—it's\u00a042!", "", "a中文。b"]))
    assert decode_words(words) == ["été", "it", "s", "42", "a", "中", "文", "b"]
    assert words.counts().tolist() == [4, 0, 4]


def test_iter_slices_preserves_texts_and_order():
    texts = ["x" * size for size in (0, 400_000, 3_000_000, 5, 400_000, 400_000)]
    batches = [batch.to_pylist() for batch in iter_slices(pa.array(texts))]
    assert len(batches) > 2 and sum(batches, []) == texts


def test_key_index_returns_only_exact_matches():
    keys = np.array([3, 5, 5, 1 << 63], np.uint64)
    hashes = np.array([4, 5, (1 << 63) + 1, 1 << 63], np.uint64)
    assert [indices.tolist() for indices in KeyIndex(keys).find(hashes)] == [
        [1, 3],
        [1, 3],
    ]
    assert KeyIndex(keys[:0]).find(hashes)[0].size == 0
