"""Detect benchmark contamination in documents using approximate word-level matching.

By the pigeonhole principle, an item that occurs with at most k word edits has at least one of any k + 1 disjoint
segments intact. The segments of all items are looked up exactly at every word position in the corpus, and the window
around each hit is verified with the bit-parallel edit distance of Myers (1999). Case, punctuation and whitespace are
ignored throughout.

Benchmarks repeat common phrases, such as "which of the following", across thousands of items. Since any disjoint
segments work, those items are indexed by rarer segments, so one occurrence of the phrase does not hit them all.

Very short items must match exactly and span whole lines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tickerhouse.llm.frames import (
    TextAnalyser,
    analyse_text,
    sanitize_text,
    get_unused_column_name,
)
from tickerhouse.llm.words import (
    KeyIndex,
    Words,
    hash_ngrams,
    plain_words,
    ranges,
    mix64,
    iter_slices,
)
from tickerhouse.runtime import materialize

_LEAKS_SCHEMA = "array<struct<item_id: long, distance: int, end_word: long>>"
_FREQUENT_SEGMENT_THRESHOLD = 16
_SHORT_SEGMENT_WORDS = 3
_PORTION = 1 << 18


class MatchTolerance(NamedTuple):
    """Thresholds for matching a passage to a benchmark item.

    An item of n words allows ``floor(error_rate * n)`` word edits. Items shorter than ``min_words`` occur in clean
    sentences by chance, so they only count when they exactly match a whole text or whole lines.
    """

    error_rate: float = 0.2
    min_words: int = 5


def substring_edit_distance(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` to a substring of ``text``."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    # Delta bit vectors: vp/vn are vertical +1/-1, hp/hn are horizontal +1/-1, and d0 is diagonal zero.
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        xv = symbol_masks.get(symbol, 0) | vn
        d0 = ((xv & vp) + vp) ^ vp | xv
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class _Segments(NamedTuple):
    """Item segments stored as parallel arrays.

    Segment ``i`` has hash ``keys[i]`` and covers ``widths[i]`` words of item ``items[i]``, starting at ``offsets[i]``.
    """

    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    widths: np.ndarray

    def take(self, selector: np.ndarray) -> _Segments:
        return _Segments(*(field[selector] for field in self))

    def crowding(self) -> np.ndarray:
        """Return the frequency of each segment's hash."""
        _, inverse, counts = np.unique(
            self.keys, return_inverse=True, return_counts=True
        )
        return counts[inverse]

    def sharers(
        self, positions: np.ndarray, first_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks pairing each hit position with every matching segment, given the index of its first match."""
        match_counts = (
            np.searchsorted(self.keys, self.keys[first_indices], "right")
            - first_indices
        )
        for chunk in _iter_chunk_slices(match_counts):
            yield np.repeat(positions[chunk], match_counts[chunk]), ranges(
                first_indices[chunk], match_counts[chunk]
            )


def _split_into_segments(
    hashes: np.ndarray, lengths: np.ndarray, counts: np.ndarray
) -> _Segments:
    """Split each item ``i`` into ``counts[i]`` segments of nearly equal length."""
    item_idx = np.repeat(np.arange(len(counts)), counts)
    ordinals = ranges(np.zeros_like(counts), counts)
    offsets = ordinals * lengths[item_idx] // counts[item_idx]
    widths = (ordinals + 1) * lengths[item_idx] // counts[item_idx] - offsets
    starts = (np.cumsum(lengths) - lengths)[item_idx] + offsets
    keys = np.empty(len(item_idx), np.uint64)
    for width in np.unique(widths):
        has_width = widths == width
        word_hashes = hashes[ranges(starts[has_width], widths[has_width])]
        keys[has_width] = hash_ngrams(
            word_hashes, np.full(len(word_hashes), width), width
        )[::width]
    return _Segments(keys, item_idx, offsets, widths)


def _select_segments(
    hashes: np.ndarray, lengths: np.ndarray, counts: np.ndarray
) -> _Segments:
    """Select ``counts[i]`` disjoint segments for each item ``i``, sorted by hash.

    An item with frequent segments is split more finely and uses the rarest of the finer segments, provided they have
    fewer than half as many duplicates.
    """
    coarse = _split_into_segments(hashes, lengths, counts)
    coarse_duplicates = np.bincount(coarse.items, coarse.crowding() - 1, len(counts))
    fine_counts = np.where(
        coarse_duplicates >= _FREQUENT_SEGMENT_THRESHOLD,
        np.maximum(lengths // _SHORT_SEGMENT_WORDS, counts),
        0,
    )
    fine = _split_into_segments(hashes, lengths, fine_counts)
    frequencies = fine.crowding()
    rarest = np.lexsort([frequencies, fine.items])[
        ranges(np.zeros_like(counts), fine_counts) < counts[fine.items]
    ]
    fine_duplicates = np.bincount(
        fine.items[rarest], frequencies[rarest] - 1, len(counts)
    )
    use_fine = (fine_counts > 0) & (2 * fine_duplicates < coarse_duplicates)
    parts = coarse.take(~use_fine[coarse.items]), fine.take(
        rarest[use_fine[fine.items[rarest]]]
    )
    segments = _Segments(*map(np.concatenate, zip(*parts)))
    return segments.take(np.argsort(segments.keys))


class _BenchmarkIndex(NamedTuple):
    """Word hashes and segments for a batch of benchmark items.

    Item ``i`` covers ``lengths[i]`` words of ``hashes``, starting at ``firsts[i]``, and allows ``budgets[i]`` edits.
    """

    ids: list
    hashes: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    pieces: _Segments
    short: _Segments


def _build_index(items: pa.Table, tolerance: MatchTolerance) -> _BenchmarkIndex:
    chunks = [
        (words.hashes(), words.counts())
        for words in map(plain_words, iter_slices(items["text"].combine_chunks()))
    ]
    hashes, lengths = map(np.concatenate, zip(*chunks))
    is_short = lengths < max(tolerance.min_words, 1)
    max_edits = np.where(is_short, 0, tolerance.error_rate * lengths + 1e-9).astype(
        np.int64
    )
    segments = _select_segments(hashes, lengths, np.where(is_short, 0, max_edits + 1))
    short_items = _split_into_segments(
        hashes, lengths, (is_short & (lengths > 0)).astype(np.int64)
    )
    short_items = short_items.take(np.argsort(short_items.keys))
    return _BenchmarkIndex(
        items["item_id"].to_pylist(),
        hashes,
        np.cumsum(lengths) - lengths,
        lengths,
        max_edits,
        segments,
        short_items,
    )


def _iter_chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Yield slices of rows whose sizes sum to about ``_PORTION``, to bound memory use when expanding them."""
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _PORTION, prepend=-1)
    )
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(sizes)]))


class _BenchmarkMatcher:
    """Match texts against a batch of benchmark items using per-task lookup tables."""

    def __init__(self, index: _BenchmarkIndex):
        item_idx = np.repeat(np.arange(len(index.ids), dtype=np.uint64), index.lengths)
        self._items = index
        self._widths = np.unique(index.pieces.widths)
        self._pieces = KeyIndex(index.pieces.keys)
        self._item_words = KeyIndex(np.sort(mix64(index.hashes + item_idx)))
        self._short = KeyIndex(index.short.keys)
        self._short_widths = np.unique(index.short.widths)

    def _hits(
        self, hashes: np.ndarray, remaining: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the starting word positions and segment indices of exact segment matches, in chunks."""
        hits_by_width = [
            self._pieces.find(hash_ngrams(hashes, remaining, width))
            for width in self._widths
        ]
        hits = np.hstack([np.empty((2, 0), np.int64), *hits_by_width])
        return self._items.pieces.sharers(*hits[:, np.argsort(hits[0])])

    def _whole_lines(self, words: Words, hashes: np.ndarray) -> Iterator[list[int]]:
        """Yield ``(text_idx, item_idx, end_word)`` for each match of a short item that spans whole lines."""
        if not len(self._short_widths):
            return
        is_line_boundary = np.zeros(len(hashes) + 1, bool)
        remaining = words.remaining()
        line_breaks = np.flatnonzero(
            (words.data == ord("\n")) | (words.data == ord("\r"))
        )
        is_line_boundary[np.searchsorted(words.starts, np.append(0, line_breaks))] = (
            True
        )
        for width in self._short_widths:
            starts = np.flatnonzero(is_line_boundary[:-1] & (remaining >= width))
            starts = starts[is_line_boundary[starts + width]]
            matched, first_indices = self._short.find(
                hash_ngrams(hashes, remaining, width)[starts]
            )
            for positions, segment_idx in self._items.short.sharers(
                starts[matched], first_indices
            ):
                text_idx = np.searchsorted(words.bounds, positions, "right") - 1
                end_word = positions + width - words.bounds[text_idx]
                yield from np.column_stack(
                    [text_idx, self._items.short.items[segment_idx], end_word]
                ).tolist()

    def _windows(
        self, positions: np.ndarray, segment_idx: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return candidate windows as ``(text_idx, item_idx, start, end)`` rows, merging overlapping windows."""
        index = self._items
        text_idx = np.searchsorted(bounds, positions, "right") - 1
        item_idx = index.pieces.items[segment_idx]
        item_start = positions - index.pieces.offsets[segment_idx]
        start = np.maximum(item_start - index.budgets[item_idx], bounds[text_idx])
        end = np.minimum(
            item_start + index.lengths[item_idx] + index.budgets[item_idx],
            bounds[text_idx + 1],
        )
        windows = np.column_stack([text_idx, item_idx, start, end])[
            np.lexsort([item_start, item_idx, text_idx])
        ]
        is_group_start = np.ones(len(windows), bool)
        is_group_start[1:] = (windows[1:, :2] != windows[:-1, :2]).any(axis=1) | (
            windows[1:, 2] > windows[:-1, 3]
        )
        return np.column_stack(
            [windows[is_group_start, :3], windows[np.roll(is_group_start, -1), 3]]
        )

    def _plausible(
        self, windows: np.ndarray, hashes: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield windows that share enough words with their item, in any order, to be within its edit limit."""
        for chunk in _iter_chunk_slices(windows[:, 3] - windows[:, 2]):
            _, item_idx, start, end = windows[chunk].T
            window_idx = np.repeat(np.arange(len(item_idx)), end - start)
            lookup_keys = mix64(
                hashes[ranges(start, end - start)]
                + item_idx[window_idx].astype(np.uint64)
            )
            overlap = np.bincount(
                window_idx[self._item_words.find(lookup_keys)[0]],
                minlength=len(item_idx),
            )
            yield from windows[chunk][
                overlap >= self._items.lengths[item_idx] - self._items.budgets[item_idx]
            ].tolist()

    def leaks(self, texts: pa.Array) -> dict:
        index, words = self._items, plain_words(texts)
        hashes = words.hashes()
        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for text_idx, item_idx, end_word in self._whole_lines(words, hashes):
            best_matches.setdefault((text_idx, item_idx), (0, end_word))
        for positions, segment_idx in self._hits(hashes, words.remaining()):
            for text_idx, item_idx, start, end in self._plausible(
                self._windows(positions, segment_idx, words.bounds), hashes
            ):
                pattern = index.hashes[index.firsts[item_idx] :][
                    : index.lengths[item_idx]
                ].tolist()
                distance, match_end = substring_edit_distance(
                    pattern, hashes[start:end].tolist()
                )
                if distance <= index.budgets[item_idx]:
                    match = (distance, start + match_end - words.bounds[text_idx])
                    best_matches[text_idx, item_idx] = min(
                        match, best_matches.get((text_idx, item_idx), match)
                    )
        leaks: list[list[dict]] = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), (distance, end_word) in best_matches.items():
            leaks[text_idx].append(
                {
                    "item_id": index.ids[item_idx],
                    "distance": distance,
                    "end_word": end_word,
                }
            )
        return {"leaks": leaks}


def _detect_leaks(batch_df: DataFrame, tolerance: MatchTolerance) -> Column:
    # Broadcast plain containers, because executors without this package cannot unpickle its classes.
    *fields, segments, short_items = _build_index(batch_df.toArrow(), tolerance)
    broadcast_index = batch_df.sparkSession.sparkContext.broadcast(
        (fields, tuple(segments), tuple(short_items))
    )

    def create_analyser() -> TextAnalyser:
        item_fields, segment_fields, short_fields = broadcast_index.value
        return _BenchmarkMatcher(
            _BenchmarkIndex(
                *item_fields, _Segments(*segment_fields), _Segments(*short_fields)
            )
        ).leaks

    return analyse_text(sanitize_text(), f"leaks {_LEAKS_SCHEMA}", create_analyser)[
        "leaks"
    ]


def with_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    name: str = "leaks",
    batch_bytes: int = 32 << 20,
) -> DataFrame:
    """Add a column listing the items of ``benchmark_df`` (``item_id``, ``text``) found in each row's full ``text``.

    The output column ``name`` replaces any existing column of that name. Its matches are sorted by ``item_id``, and
    each has the minimum word edit ``distance`` and the exclusive end offset ``end_word`` of the first occurrence at
    that distance. Null or empty documents and items never match. Duplicate documents get identical results, items
    are deduplicated, and an item without an id is reported with a null id. An empty benchmark produces empty lists,
    and an empty corpus produces an empty result.

    The corpus is never shuffled. The benchmark is sized and then broadcast in batches of about ``batch_bytes``,
    each of which requires one pass over the corpus.
    """
    if not 0 <= tolerance.error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items_df = benchmark_df.select(
        col("item_id").cast("long").alias("item_id"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items_df.select(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_batches = math.ceil(total_bytes / batch_bytes)
    batch_col = pmod(xxhash64("item_id", "text"), lit(num_batches))
    docs_df = docs_df.withColumn(
        name, _detect_leaks(items_df.filter(batch_col == 0), tolerance)
    )
    for batch_idx in range(1, num_batches):
        batch_leaks = _detect_leaks(items_df.filter(batch_col == batch_idx), tolerance)
        docs_df = materialize(docs_df, "screened").withColumn(
            name, concat(name, batch_leaks)
        )
    return docs_df.withColumn(name, sort_array(name))


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, leaving the remaining rows unchanged."""
    leaks_col = get_unused_column_name(docs_df, "leaks")
    return (
        with_leaks(docs_df, benchmark_df, tolerance, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )
