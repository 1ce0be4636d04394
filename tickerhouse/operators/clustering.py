"""Deterministic k-means for points with integer coordinates.

MLlib's k-means depends on how its input is partitioned and may leave clusters empty. Here every centre is sampled
from all points by a hash of their coordinates and the sums are exact, so the same input gives the same clusters.
Several trials share each pass over the points, and only their centres are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    expr,
    lit,
    sqrt,
    struct,
)

from tickerhouse.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

_NUM_TRIALS = 16
# Stop iterating once updating the centres would reduce the cost by less than this fraction.
_TOLERANCE = 2e-3


def _pairwise_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _sample_next_centre(
    points: DataFrame, trials: list[np.ndarray], k: int
) -> list[np.ndarray]:
    """Run one k-means++ step: sample a centre, weighted by squared distance, for each trial with fewer than ``k``."""
    incomplete_trials = {
        trial: centres for trial, centres in enumerate(trials) if len(centres) < k
    }

    def sample_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            matrix = batch.to_numpy(float)
            hashes = pd.util.hash_pandas_object(batch, index=False).to_numpy()
            for trial, centres in incomplete_trials.items():
                weights = (
                    _pairwise_squared_distances(matrix, centres).min(axis=1)
                    if len(centres)
                    else 1
                )
                uniform = (
                    (
                        pd.util.hash_array(hashes + np.uint64(trial * k + len(centres)))
                        >> 12
                    )
                    + 0.5
                ) / 2**52
                keys = weights / -np.log(uniform)
                yield pd.DataFrame(
                    {
                        "trial": [trial],
                        "key": [keys.max()],
                        "point": [matrix[keys.argmax()]],
                    }
                )

    samples = points.mapInPandas(
        sample_batches, "trial int, key double, point array<double>"
    ).where(col("key") > 0)
    best = dict(
        samples.groupBy("trial").agg(F.max(struct("key", "point"))["point"]).collect()
    )
    return [
        np.vstack([centres, best[trial]]) if trial in best else centres
        for trial, centres in enumerate(trials)
    ]


def _init_centres(
    points: DataFrame, trials: list[np.ndarray], k: int
) -> list[np.ndarray]:
    """Add centres until each trial has ``k`` of them or every point is a centre."""
    while min(map(len, trials)) < k:
        previous_count = sum(map(len, trials))
        trials = _sample_next_centre(points, trials, k)
        if sum(map(len, trials)) == previous_count:
            break
    return trials


def _compute_cluster_stats(
    points: DataFrame, trials: list[np.ndarray]
) -> list[np.ndarray]:
    """Return one array per trial, with a row of size, cost and coordinate sums for each non-empty cluster."""

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            matrix, partials = batch.to_numpy(), []
            for trial, centres in enumerate(trials):
                costs = _pairwise_squared_distances(matrix, centres)
                member_mask = costs.argmin(axis=1) == np.arange(len(centres))[:, None]
                stats = {
                    "size": member_mask.sum(axis=1),
                    "cost": member_mask @ costs.min(axis=1),
                }
                coordinate_sums = pd.DataFrame(
                    member_mask @ matrix, columns=batch.columns
                )
                partials.append(
                    coordinate_sums.assign(
                        trial=trial, cluster=range(len(centres)), **stats
                    )
                )
            yield pd.concat(partials)

    feature_ddl = ", ".join(f"{name} long" for name in points.columns)
    sums = [
        F.sum("size"),
        F.sum("cost"),
        *[F.sum(col(name).cast("decimal(20)")) for name in points.columns],
    ]
    partials = points.mapInPandas(
        aggregate_batches,
        f"{feature_ddl}, trial long, cluster long, size long, cost double",
    ).where("size > 0")
    totals = np.array(
        sorted(partials.groupBy("trial", "cluster").agg(*sums).collect()), dtype=float
    )
    return [totals[totals[:, 0] == trial, 2:] for trial in range(len(trials))]


def _squared_distances(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    """Build an array column of each point's squared distance to every centre."""
    sums = (
        " + ".join(
            f"pow({name} - {coord!r}D, 2)" for name, coord in zip(feature_cols, centre)
        )
        for centre in centres.tolist()
    )
    return expr(f"array({', '.join(sums)})")


def k_means(points: DataFrame, feature_cols: Sequence[str], k: int) -> DataFrame:
    """Add ``cluster_id``, ``cluster_size`` and the ``distance`` to the cluster's mean.

    Produces ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``. Clusters that
    become empty are reseeded. Iteration continues until the best trial has converged.
    """
    coordinates = points.select(*feature_cols).toDF(
        *[f"x{i}" for i in range(len(feature_cols))]
    )
    trials = _init_centres(
        coordinates, [np.empty((0, len(feature_cols)))] * _NUM_TRIALS, k
    )
    if not len(trials[0]):
        return points.selectExpr(
            "*", "0 AS cluster_id", "0L AS cluster_size", "0D AS distance"
        )
    while True:
        cluster_stats = _compute_cluster_stats(coordinates, trials)
        updated_centres = [totals[:, 2:] / totals[:, :1] for totals in cluster_stats]
        # Compare costs in single precision to ignore floating-point noise caused by summation order.
        best_trial = int(
            np.argmin([np.float32(totals[:, 1].sum()) for totals in cluster_stats])
        )
        centres, means, (sizes, costs) = (
            trials[best_trial],
            updated_centres[best_trial],
            cluster_stats[best_trial].T[:2],
        )
        if (
            len(means) == len(centres)
            and sizes @ ((means - centres) ** 2).sum(axis=1) <= _TOLERANCE * costs.sum()
        ):
            break
        trials = _init_centres(coordinates, updated_centres, k)
    distances = _squared_distances(feature_cols, centres)
    cluster_id = col("cluster_id")
    return points.withColumn(
        "cluster_id", array_position(distances, array_min(distances)).cast("int") - 1
    ).select(
        "*",
        lit(sizes.astype(int).tolist())[cluster_id]
        .cast("bigint")
        .alias("cluster_size"),
        sqrt(_squared_distances(feature_cols, means)[cluster_id]).alias("distance"),
    )
