"""Tokenize Arrow text batches into 64-bit word and n-gram hashes without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NOT_SPACE = bytes(not bytes([code]).isspace() for code in range(256))
_LETTER_OR_DIGIT = bytes(code > 127 or bytes([code]).isalnum() for code in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about 512 KiB to bound memory usage. Individual texts are never split."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
        // _SLICE_BYTES
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
    ):
        yield texts[start:end]


class Words(NamedTuple):
    """A tokenized batch of texts.

    Text ``t`` is ``data[offsets[t]:offsets[t + 1]]``, including an appended newline, and contains words
    ``bounds[t]`` to ``bounds[t + 1]`` (exclusive). Word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners(), values, len(self.bounds) - 1)

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its eight-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return mix64(
                (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
                + bytes_left.view(np.uint64) * _HASH_MULTIPLIER
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * ranges(np.ones_like(long_words), extra_chunks)
        np.add.at(
            hashes,
            word_ids,
            hash_chunks(
                self.starts[word_ids] + chunk_offsets, lengths[word_ids] - chunk_offsets
            ),
        )
        return hashes


def _encode_lines(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as newline-terminated UTF-8, padded for eight-byte reads, and their byte offsets."""
    lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    offsets = np.append(
        0, np.cumsum(pc.binary_length(lines).to_numpy(), dtype=np.int64)
    )
    return (
        lines.buffers()[2].to_pybytes()[: offsets[-1]] if len(lines) else b""
    ) + b" " * 8, offsets


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    return edges[::2].copy(), edges[1::2].copy()


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    data, offsets = _encode_lines(texts)
    starts, ends = _find_runs(np.frombuffer(data.translate(_NOT_SPACE), bool))
    return Words(
        np.frombuffer(data, np.uint8),
        offsets,
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def plain_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric words. Each Han or kana character is a separate word."""
    raw, offsets = _encode_lines(pc.utf8_lower(texts))
    data = np.frombuffer(raw, np.uint8)
    word_mask = np.frombuffer(raw.translate(_LETTER_OR_DIGIT), bool).copy()
    # UTF-8 lead bytes: C2 is Latin-1 punctuation, E2 is general punctuation and symbols, E3 to E9 are CJK.
    latin1_leads = np.flatnonzero(data == 0xC2)
    wide_leads = np.flatnonzero((data >= 0xE2) & (data <= 0xE9))
    word_mask[
        np.concatenate(
            [latin1_leads, latin1_leads + 1, wide_leads, wide_leads + 1, wide_leads + 2]
        )
    ] = False
    starts, ends = _find_runs(word_mask)
    cjk_starts = wide_leads[
        (data[wide_leads] > 0xE3)
        | (data[wide_leads] == 0xE3) & (data[wide_leads + 1] > 0x80)
    ]
    insert_at = np.searchsorted(starts, cjk_starts)
    starts = np.insert(starts, insert_at, cjk_starts)
    ends = np.insert(ends, insert_at, cjk_starts + 3)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def hash_ngrams(
    hashes: np.ndarray, remaining: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram starting at each word, truncated to at most ``remaining`` words."""
    ngram_hashes = hashes.copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes[:-offset] += hashes[offset:] * (remaining[:-offset] > offset)
    return mix64(ngram_hashes)


def shingle_sets(words: Words, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text.

    A text with fewer than ``ngram_size`` words yields a single shingle covering all its words.
    """
    remaining = words.remaining()
    text_ids = words.owners()
    is_shingle_start = (remaining >= ngram_size) | (np.diff(text_ids, prepend=-1) > 0)
    shingles = hash_ngrams(words.hashes(), remaining, ngram_size)[is_shingle_start]
    text_ids = text_ids[is_shingle_start]
    keep_mask = np.diff(text_ids, prepend=-1) > 0
    for start, end in pairwise([*np.flatnonzero(keep_mask).tolist(), len(shingles)]):
        shingles[start:end].sort()
    keep_mask[1:] |= shingles[1:] != shingles[:-1]
    return shingles[keep_mask], np.bincount(
        text_ids[keep_mask], minlength=len(words.bounds) - 1
    )


class KeyIndex:
    """Exact hash lookup over sorted keys, with a bitmap prefilter that rejects most misses in one read."""

    def __init__(self, keys: np.ndarray):
        bits = min(max(len(keys).bit_length() + 6, 12), 25)
        self._keys, self._shift = keys, 64 - bits
        self._sieve = np.zeros(1 << bits, bool)
        self._sieve[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes, and the index of the first matching key for each."""
        candidates = np.flatnonzero(self._sieve[(hashes >> self._shift).view(np.int64)])
        key_positions = np.minimum(
            np.searchsorted(self._keys, hashes[candidates]), len(self._keys) - 1
        )
        is_match = self._keys[key_positions] == hashes[candidates]
        return candidates[is_match], key_positions[is_match]
