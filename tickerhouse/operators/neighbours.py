"""Approximate nearest-neighbour search over unit vectors, using a recall-calibrated inverted-file (IVF) index.

Vectors are grouped into cells around k-means centres, and each query probes only the cells with the nearest
centres (Jegou et al., "Product Quantization for Nearest Neighbor Search", 2011, without the quantization).
The number of probes needed for the target recall depends on the data, so it is estimated from an exact search
for a small sample of queries. Oversized cells are split into tiles that separate tasks search exhaustively, so
skew increases runtime but never drops candidates. Similarities are always exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    percentile,
    pmod,
    sequence,
    xxhash64,
)

from tickerhouse.operators.relational import join_on_keys, top_per_key
from tickerhouse.runtime import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

_TRAINING_PASSES = 3
_RECALL_SAMPLE_SIZE = 512
_MAX_PRODUCTS_PER_CHUNK = 1 << 22


def _iter_chunks(
    batches: Iterator[pd.DataFrame], num_targets: int
) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Yield ``(chunk, matrix)`` pairs, sized to limit the number of dot products with ``num_targets`` vectors."""
    chunk_size = max(_MAX_PRODUCTS_PER_CHUNK // num_targets, 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield (chunk := batch.iloc[start : start + chunk_size]), np.stack(
                chunk["vector"]
            )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, unsorted."""
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _sample_vectors(vectors: DataFrame, sample_size: int, seed: int) -> pd.DataFrame:
    return (
        vectors.orderBy(xxhash64(lit(seed), "id"), "id")
        .limit(sample_size)
        .toArrow()
        .to_pandas()
    )


def _update_centres(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run one iteration of spherical k-means over all vectors, dropping centres with no assigned vectors."""

    def sum_by_centre(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros_like(centres)
        for _, matrix in _iter_chunks(batches, len(centres)):
            np.add.at(totals, (matrix @ centres.T).argmax(axis=1), matrix)
        yield pd.DataFrame(
            {"place": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    sums = (
        vectors.mapInPandas(sum_by_centre, "place long, total double")
        .groupBy("place")
        .sum("total")
        .toArrow()
    )
    updated = np.zeros_like(centres)
    updated.flat[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    updated = updated[updated.any(axis=1)]
    return (
        (updated / np.linalg.norm(updated, axis=1, keepdims=True)).round(6)
        if len(updated)
        else centres
    )


def _estimate_probe_count(
    vectors: DataFrame, centres: np.ndarray, k: int, recall: float
) -> int:
    """Estimate the number of cells to probe for the target ``recall``, using a sample's exact neighbours."""
    sample = _sample_vectors(vectors, _RECALL_SAMPLE_SIZE, seed=1)
    query_ids = sample["id"].to_numpy()
    query_matrix = np.stack(sample["vector"])
    centre_scores = query_matrix @ centres.T
    probe_ranks = (
        np.argsort(np.argsort(-centre_scores, axis=1, kind="stable"), axis=1).astype(
            np.int32
        )
        + 1
    )

    def search_exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk, matrix in _iter_chunks(batches, max(len(query_ids), len(centres))):
            scores = query_matrix @ matrix.T
            top_idx = _top_k_indices(scores, k + 1)
            query_idx = np.repeat(np.arange(len(query_ids)), top_idx.shape[1])
            top_idx = top_idx.ravel()
            cells = (matrix @ centres.T).argmax(axis=1)
            matches = pd.DataFrame(
                {
                    "asker": query_idx,
                    "similarity": scores[query_idx, top_idx],
                    "turn": probe_ranks[query_idx, cells[top_idx]],
                }
            )
            yield matches[query_ids[query_idx] != chunk["id"].to_numpy()[top_idx]]

    candidates = vectors.mapInPandas(
        search_exact, "asker long, similarity double, turn int"
    )
    true_neighbours = top_per_key(
        candidates, ["asker"], [desc("similarity"), asc("turn")], k, "rank"
    )
    return math.ceil(true_neighbours.agg(percentile("turn", recall)).first()[0] or 1)


def _with_cells(
    vectors: DataFrame, k: int, recall: float, min_probes: int
) -> DataFrame:
    """Add ``home``, the cell each vector is indexed in, and ``cells``, the cells it probes."""
    num_vectors = vectors.count()
    if not num_vectors:
        return vectors.selectExpr("*", "0 AS home", "array(0) AS cells")
    # A billion 60-dimensional vectors yield about 8,000 centres, or 4 MB sent to each task.
    centres = np.stack(
        _sample_vectors(vectors, math.ceil(math.sqrt(num_vectors) / 4), seed=0)[
            "vector"
        ]
    )
    for _ in range(_TRAINING_PASSES):
        centres = _update_centres(vectors, centres)
    num_probes = max(_estimate_probe_count(vectors, centres, k, recall), min_probes)

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk, matrix in _iter_chunks(batches, len(centres)):
            centre_scores = matrix @ centres.T
            yield chunk.assign(
                home=centre_scores.argmax(axis=1),
                cells=list(_top_k_indices(centre_scores, num_probes)),
            )

    return materialize(
        vectors.mapInPandas(
            assign_cells, f"{vectors.schema.toDDL()}, home long, cells array<long>"
        ),
        "cells",
    )


def _replicate_to_tiles(
    df: DataFrame, shard_counts: DataFrame, shard_col: str, other_shard_col: str
) -> DataFrame:
    """Hash each row to one shard of its own side and replicate it to every shard of the other side."""
    return join_on_keys(df, shard_counts, ["cell"]).select(
        "cell",
        pmod(xxhash64("id"), shard_col).alias(shard_col),
        explode(sequence(lit(0), col(other_shard_col) - 1)).alias(other_shard_col),
        "id",
        "vector",
    )


def _search_tile(tile: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return the ``k`` most similar indexed vectors for each query, breaking ties by lowest id."""
    indexed = tile[tile["is_stored"]].sort_values("id")
    queries = tile[~tile["is_stored"]]
    if indexed.empty or queries.empty:
        return pd.DataFrame()
    query_ids = queries["id"].to_numpy()
    candidate_ids = indexed["id"].to_numpy()
    query_matrix = np.stack(queries["vector"])
    candidate_matrix = np.stack(indexed["vector"])
    scores = query_matrix @ candidate_matrix.T
    query_idx = np.arange(len(query_ids))
    self_idx = pd.Index(candidate_ids).get_indexer(query_ids)
    scores[query_idx[self_idx >= 0], self_idx[self_idx >= 0]] = -np.inf
    results = []
    for _ in range(k):
        top_idx = scores.argmax(axis=1)
        # Recompute each dot product separately so that a pair's similarity does not depend on its tile.
        similarity = (query_matrix * candidate_matrix[top_idx]).sum(axis=1).clip(-1, 1)
        matches = pd.DataFrame(
            {
                "id": query_ids,
                "neighbour": candidate_ids[top_idx],
                "similarity": similarity,
            }
        )
        results.append(matches[np.isfinite(scores[query_idx, top_idx])])
        scores[query_idx, top_idx] = -np.inf
    return pd.concat(results)


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    *,
    recall: float = 0.9,
    min_probes: int = 16,
    tile_size: int = 1500,
) -> DataFrame:
    """Return ``(id, neighbour, similarity, rank)`` for ``(id, vector)`` rows of unit vectors.

    Each vector gets ``k`` neighbours, or all other vectors if there are fewer. The fraction that are true nearest
    neighbours is roughly ``recall`` or higher. Each tile compares about ``tile_size`` queries with as many
    indexed vectors.
    """
    vectors = materialize(vectors, "vectors")
    probes = _with_cells(vectors, k, recall, max(min_probes, k + 1)).withColumn(
        "cell", explode("cells")
    )
    is_home_cell = col("cell") == col("home")
    shard_counts = probes.groupBy("cell").agg(
        ceil(count("*") / tile_size).alias("searching_shard"),
        greatest(ceil(count_if(is_home_cell) / tile_size), lit(1)).alias(
            "stored_shard"
        ),
    )
    indexed = _replicate_to_tiles(
        probes.where(is_home_cell), shard_counts, "stored_shard", "searching_shard"
    )
    queries = _replicate_to_tiles(
        probes, shard_counts, "searching_shard", "stored_shard"
    )
    tile_keys = ["cell", "stored_shard", "searching_shard"]
    id_type = vectors.schema["id"].dataType.simpleString()
    candidates = (
        indexed.withColumn("is_stored", lit(True))
        .unionByName(queries.withColumn("is_stored", lit(False)))
        .groupBy(*tile_keys)
        .applyInPandas(
            lambda tile: _search_tile(tile, k),
            f"id {id_type}, neighbour {id_type}, similarity double",
        )
    )
    return top_per_key(
        candidates, ["id"], [desc("similarity"), asc("neighbour")], k, "rank"
    )
