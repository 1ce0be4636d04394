"""Order shingle sets by ascending corpus frequency for prefix filtering.

A corpus has about as many shingles as words, so they are never shuffled as individual rows. Documents are
hash-partitioned into blocks. Each block pre-aggregates its shingle counts and sends them as packed arrays to
their hash buckets. Each bucket sums the counts and returns one byte per shingle to each block. This limits skew:
however frequent a shingle is, its bucket receives it at most once per block.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tickerhouse.llm.words import shingle_sets, iter_slices, tokenize_whitespace

SKETCH_FIELDS = ("sketch_0", "sketch_1", "sketch_2", "sketch_3")
_PREFIX_FIELDS = ("shingle", "position", *SKETCH_FIELDS)
_HASH_BITS = 56


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive slices of ``values``, of the given ``lengths``, into one binary value each."""
    offsets = (np.append(0, np.cumsum(lengths)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _build_shingle_sets(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, set sizes and shingles of the documents selected by the keys of the block's null-text rows."""
    keys = list(zip(block["doc_id"].to_pylist(), block["digest"].to_pylist()))
    has_text = block["text"].is_valid().to_pylist()
    row_by_key = {key: row for row, key in enumerate(keys) if has_text[row]}
    selected = block.take(
        np.array(
            [row_by_key[key] for row, key in enumerate(keys) if not has_text[row]],
            np.int64,
        )
    )
    batches = iter_slices(pc.ascii_lower(selected["text"].combine_chunks()))
    shingles, sizes = map(
        np.concatenate,
        zip(*[shingle_sets(tokenize_whitespace(batch), width) for batch in batches]),
    )
    return selected["doc_id"].to_numpy(), sizes, shingles


def _hash_to_counters(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each shingle to a key with its bucket in the high 32 bits and its counter id in the low 32 bits.

    Occasional hash collisions overestimate a frequency. This is harmless because all documents see the same count.
    """
    return (shingles >> 32) % num_buckets << 32 | shingles & 0xFFFFFFFF


def _build_frequency_requests(
    block: pa.Table, width: int, num_buckets: int
) -> pa.Table:
    counters, counts = np.unique(
        _hash_to_counters(_build_shingle_sets(block, width)[2], num_buckets),
        return_counts=True,
    )
    bucket_ids, lengths = np.unique(counters >> 32, return_counts=True)
    return pa.table(
        {
            "bucket": bucket_ids.view(np.int64),
            "asker": np.full(len(bucket_ids), block["block"][0].as_py()),
            "counters": _pack_binary(counters.astype(np.uint32), lengths),
            "counts": _pack_binary(counts.astype(np.uint32), lengths),
        }
    )


def _compute_frequencies(requests: pa.Table) -> pa.Table:
    """Return each requested counter's frequency, quantised as ``4 * log2(total)`` so that unique shingles get 0."""
    counter_indices = np.unique(
        _unpack_binary(requests["counters"], np.uint32), return_inverse=True
    )[1]
    totals = np.bincount(counter_indices, _unpack_binary(requests["counts"], np.uint32))
    log_freqs = np.minimum(4 * np.log2(totals), 127).astype(np.uint8)[counter_indices]
    lengths = pc.binary_length(requests["counters"]).to_numpy() // 4
    return requests.select(["asker", "bucket"]).append_column(
        "commonness", _pack_binary(log_freqs, lengths)
    )


def _build_prefix(shared: np.ndarray, num_unique: int, length: int) -> np.ndarray:
    """Return a row of ``_PREFIX_FIELDS`` for each of the first ``length`` shared shingles.

    Each sketch hashes the suffix starting at that shingle into 256 bins and stores the parity of each bin's count.
    The Hamming distance between two sketches is a lower bound on the size of their suffixes' symmetric difference.
    """
    bits = np.zeros((len(shared), len(SKETCH_FIELDS)), np.int64)
    bits[np.arange(len(shared)), (shared >> 6) % len(SKETCH_FIELDS)] = 1 << (
        shared & 63
    )
    sketches = np.bitwise_xor.accumulate(bits[::-1])[::-1]
    return np.column_stack(
        [shared[:length], num_unique + np.arange(length), sketches[:length]]
    )


def _order_block_shingles(
    block: pa.Table,
    responses: pa.Table,
    width: int,
    num_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    ids, sizes, shingles = _build_shingle_sets(block, width)
    counter_indices = np.unique(
        _hash_to_counters(shingles, num_buckets), return_inverse=True
    )[1]
    log_freqs = _unpack_binary(responses.sort_by("bucket")["commonness"], np.uint8)[
        counter_indices
    ]
    shared_sets = [np.empty(0, np.int64)]
    prefixes = [np.empty((0, len(_PREFIX_FIELDS)), np.int64)]
    shared_sizes = np.zeros_like(sizes)
    prefix_sizes = np.zeros_like(sizes)
    for row, (end, size) in enumerate(zip(np.cumsum(sizes).tolist(), sizes.tolist())):
        ranks = log_freqs[end - size : end]
        shared_size = np.count_nonzero(ranks)
        prefix_size = shared_size - math.ceil(threshold * size) + 1
        if size and prefix_size > 0:
            hashes = (shingles[end - size : end] >> (64 - _HASH_BITS)).view(np.int64)
            shared_sets.append(
                np.sort((ranks.astype(np.int64) << _HASH_BITS | hashes)[ranks > 0])
            )
            prefixes.append(
                _build_prefix(shared_sets[-1], size - shared_size, prefix_size)
            )
            shared_sizes[row], prefix_sizes[row] = shared_size, prefix_size
    entries = pa.StructArray.from_arrays(
        list(np.concatenate(prefixes).T), _PREFIX_FIELDS
    )
    return pa.table(
        {
            "id": ids,
            "size": sizes,
            "shared": _to_list_array(np.concatenate(shared_sets), shared_sizes),
            "prefix": _to_list_array(entries, prefix_sizes),
        }
    )


def build_ordered_shingle_sets(
    texts: DataFrame,
    selected_keys: DataFrame,
    width: int,
    threshold: Fraction,
    num_blocks: int,
) -> DataFrame:
    """Order the shingles of the ``(doc_id, digest, text)`` rows that match ``selected_keys`` on id and digest.

    Returns ``id`` and ``size`` for each document. ``shared`` lists the shingles that also occur in other documents,
    sorted by ascending frequency and hash; unique shingles are omitted but would sort first. ``prefix`` describes
    the shared shingles early enough to be the first match of a pair that meets ``threshold``. Both arrays are empty
    if a set has no such shingle.
    """
    partitioned = (
        texts.unionByName(selected_keys, allowMissingColumns=True)
        .withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks)))
        .repartition("block")
    )
    by_block = partitioned.select("*").groupBy("block")
    responses = (
        by_block.applyInArrow(
            lambda block: _build_frequency_requests(block, width, num_blocks),
            "bucket long, asker long, counters binary, counts binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            _compute_frequencies, "asker long, bucket long, commonness binary"
        )
    )
    entry_schema = ", ".join(f"{name}: long" for name in _PREFIX_FIELDS)
    return (
        partitioned.select("*")
        .groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(
            lambda block, block_responses: _order_block_shingles(
                block, block_responses, width, num_blocks, threshold
            ),
            f"id long, size long, shared array<long>, prefix array<struct<{entry_schema}>>",
        )
    )
