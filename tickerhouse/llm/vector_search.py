"""Maximum inner product search using binary quantization (Gao and Long, "RaBitQ", 2024).

Each vector is centred, randomly rotated and quantized to its sign bits. With two correction scalars, those bits give
an unbiased estimate of its inner product with any query, and an error bound. Only vectors whose estimate plus
bound reaches a query's k-th best exact score are reranked with exact scores.

Vectors and queries are both hash-partitioned into blocks of bounded size. Each pair of blocks is a separate task
that returns k rows per query, so neither side is broadcast or collected.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tickerhouse.operators.relational import first_per_key, top_per_key
from tickerhouse.runtime import materialize

_BLOCK_VALUES = 1 << 19
_STEP_VALUES = 1 << 20
_ARRAY_FIELDS = ("ids", "centre", "codes", "scales", "errors", "vectors")
_BLOCK_SCHEMA = "dimension int, block long, " + ", ".join(
    f"{name} binary" for name in _ARRAY_FIELDS
)


def _assign_blocks(df: DataFrame, block_values: int) -> tuple[DataFrame, int]:
    """Return the valid vectors as ``(id, vector, dimension, block)`` rows, and the number of blocks."""
    vector = col("embedding").cast("array<double>")
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid = df.filter(
        col("vec_id").isNotNull()
        & all_finite
        & exists(vector, lambda value: value != 0)
    )
    valid = valid.select(col("vec_id").cast("long").alias("id"), vector.alias("vector"))
    block_count = math.ceil(
        (df.select(F.sum(array_size("embedding"))).first()[0] or 1) / block_values
    )
    block_cols = {
        "dimension": size("vector"),
        "block": pmod(xxhash64("id"), lit(block_count)),
    }
    return (
        first_per_key(valid, ["id"], [col("vector")]).withColumns(block_cols),
        block_count,
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _normalize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, rescaling first to avoid overflow. Zero vectors stay zero."""
    max_abs = np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True), np.finfo(np.float64).tiny
    )
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return (
        vectors / max_abs / np.where(scaled_norms > 0, scaled_norms, 1),
        (scaled_norms * max_abs).ravel(),
    )


def random_rotation(dimension: int, min_bits: int, seed: int) -> np.ndarray:
    """Return a random rotation for zero-padded vectors. Using more bits than dimensions tightens the error bound."""
    bits = 64 * math.ceil(max(dimension, min_bits) / 64)
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimension)))[
        0
    ].T


def encode(
    residuals: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return packed sign bits, scales that debias their inner product with a unit query, and standard errors."""
    directions, norms = _normalize(residuals)
    rotated = directions @ rotation
    bits = rotation.shape[1]
    alignments = np.where(norms > 0, np.abs(rotated).sum(axis=1) / math.sqrt(bits), 1)
    errors = norms * np.sqrt(np.maximum(1 / alignments**2 - 1, 0) / (bits - 1))
    return (
        np.packbits(rotated > 0, axis=1),
        norms / alignments / math.sqrt(bits),
        errors,
    )


def _exact_inner_products(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products for the given index pairs, using one summation order so identical vectors tie."""
    scores = np.empty(len(rows))
    batch_size = max(_STEP_VALUES // vectors.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (queries[rows[batch]] * vectors[columns[batch]]).sum(axis=1)
    return scores


def _search_block(
    query_table: pa.Table,
    block: dict,
    rotation: np.ndarray,
    k: int,
    confidence: float,
    exclude_self: bool,
) -> pa.Table:
    ids = np.frombuffer(block["ids"], np.int64)
    centroid, scales, errors = (
        np.frombuffer(block[name]) for name in ("centre", "scales", "errors")
    )
    vectors = np.frombuffer(block["vectors"]).reshape(len(ids), -1)
    signs = (
        np.unpackbits(np.frombuffer(block["codes"], np.uint8))
        .reshape(len(ids), -1)
        .astype(np.float32)
        * 2
        - 1
    )
    shortlist_size = min(2 * k + 1, len(ids))
    batch_size = max(_STEP_VALUES // len(ids), 1)
    results = []
    for start in range(0, len(query_table), batch_size):
        batch = query_table.slice(start, batch_size)
        query_ids = batch["id"].to_numpy()
        queries = _to_matrix(batch)
        directions, norms = _normalize(queries)
        estimates = ((directions @ rotation).astype(np.float32) @ signs.T) * scales + (
            directions @ centroid
        )[:, None]

        # Score the vectors with the highest estimates exactly to get a pruning threshold for the rest.
        shortlist = np.argpartition(estimates, -shortlist_size, axis=1)[
            :, -shortlist_size:
        ]
        shortlist_scores = _exact_inner_products(
            queries,
            vectors,
            np.repeat(np.arange(len(batch)), shortlist_size),
            shortlist.ravel(),
        ).reshape(-1, shortlist_size)
        threshold = (
            np.sort(shortlist_scores, axis=1)[:, -min(k + 1, shortlist_size)] / norms
        )
        candidate_mask = (
            estimates + confidence * errors
            >= (threshold - 1e-9 * np.abs(threshold))[:, None]
        )
        np.put_along_axis(candidate_mask, shortlist, True, axis=1)
        if exclude_self:
            candidate_mask &= query_ids[:, None] != ids

        rows, columns = np.nonzero(candidate_mask)
        scores = _exact_inner_products(queries, vectors, rows, columns)
        top_k = np.lexsort([-scores, rows])[
            np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        ]
        results.append(
            pa.table(
                {
                    "query_id": query_ids[rows[top_k]],
                    "vec_id": ids[columns[top_k]],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)


class BitIndex(NamedTuple):
    """Materialized blocks of binary codes, correction scalars and original vectors for reranking. See ``build``.

    Input rows are ``(vec_id, embedding)``; other columns are never read. Both indexing and search skip rows
    whose id is null or whose vector is null, zero or has a null or non-finite component. Duplicate ids keep the
    lexicographically smallest vector. Vectors are compared only with those of the same dimension.
    """

    blocks: DataFrame
    block_count: int
    min_bits: int
    seed: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        min_bits: int = 256,
        seed: int = 0,
        block_values: int = _BLOCK_VALUES,
    ) -> BitIndex:
        """Encode the vectors in blocks of about ``block_values`` components, each with its own centroid."""

        def encode_block(table: pa.Table) -> pa.Table:
            table = table.sort_by("id")
            matrix = _to_matrix(table)
            centroid = (matrix / len(matrix)).sum(axis=0)
            codes, scales, errors = encode(
                matrix - centroid, random_rotation(len(centroid), min_bits, seed)
            )
            arrays = (table["id"].to_numpy(), centroid, codes, scales, errors, matrix)
            packed = {
                name: [array.tobytes()] for name, array in zip(_ARRAY_FIELDS, arrays)
            }
            return pa.table(
                {"dimension": table["dimension"][:1], "block": table["block"][:1]}
                | packed
            )

        vector_rows, block_count = _assign_blocks(vectors, block_values)
        blocks = vector_rows.groupBy("dimension", "block").applyInArrow(
            encode_block, _BLOCK_SCHEMA
        )
        return cls(materialize(blocks, "bit-index"), block_count, min_bits, seed)

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 2.5,
        exclude_self: bool = True,
        block_values: int = _BLOCK_VALUES,
    ) -> DataFrame:
        """Return each query's top ``k`` vectors by inner product as ``(query_id, rank, vec_id, score)``.

        Scores are exact, and ties are broken by ascending ``vec_id``. ``confidence`` is the width of the error bound
        in standard errors; higher values rerank more candidates and improve recall. ``exclude_self`` skips the vector
        with the query's id. A query with fewer than ``k`` candidates returns them all. The result is empty if
        either the index or ``queries`` is empty.
        """
        min_bits, seed = self.min_bits, self.seed

        def search_tile(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
            if not len(query_table) or not len(index_table):
                return pa.schema(
                    {
                        "query_id": pa.int64(),
                        "vec_id": pa.int64(),
                        "score": pa.float64(),
                    }
                ).empty_table()
            [block] = index_table.to_pylist()
            rotation = random_rotation(block["dimension"], min_bits, seed)
            return _search_block(
                query_table, block, rotation, k, confidence, exclude_self
            )

        def explode_block_ids(block_count: int) -> Column:
            return explode(sequence(lit(0).cast("long"), lit(block_count - 1)))

        query_rows, query_block_count = _assign_blocks(queries, block_values)
        query_rows = query_rows.withColumnRenamed("block", "query_block").withColumn(
            "block", explode_block_ids(self.block_count)
        )
        index_blocks = self.blocks.withColumn(
            "query_block", explode_block_ids(query_block_count)
        )
        tile_key = ("dimension", "block", "query_block")
        candidates = query_rows.groupBy(*tile_key).cogroup(
            index_blocks.groupBy(*tile_key)
        )
        candidates = candidates.applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )
        top_k = top_per_key(
            candidates, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")
