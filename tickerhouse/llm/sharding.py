"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Identical texts form a group whose demand is a vector of the three measures. Groups are assigned largest first,
each to the shard whose residual capacity has the highest dot product with its demand (Panigrahy et al., "Heuristics
for Vector Bin Packing", 2011). Bytes are the hard constraint; tokens and rows guide the choice among shards that fit.

For parallelism, groups are packed in waves of decreasing magnitude. Each wave is hash-partitioned into batches of
bounded size (the ``parcel`` column), and each batch fills its share of the capacity left by earlier waves. Only
aggregate totals are collected to the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tickerhouse.llm.frames import analyse_text, sanitize_text, get_unused_column_name
from tickerhouse.llm.words import tokenize_whitespace
from tickerhouse.operators.relational import join_on_keys, top_per_key, union_all
from tickerhouse.operators.sequences import with_running_total
from tickerhouse.runtime import materialize, records_to_dataframe
from tickerhouse.session import enable_skew_join_optimization

_MEASURES = ("size", "tokens", "rows")
_PLACEMENT_SCHEMA = (
    "digest binary, piece long, size long, tokens long, rows long, shard int"
)
_WAVE_RATIO = 1024.0
_PIECES_PER_SHARD = 16


def pack_bins(demands: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Return the bin index for each demand vector, treating the first dimension as the hard constraint.

    Larger demands are packed first, but those in the same factor-of-four size class keep their input order: the
    dot product needs a mix of directions to balance one dimension without skewing another. A demand that fits in
    no bin goes to the one it overflows least.
    """
    residuals = capacities.astype(np.float64)
    bins = np.empty(len(demands), np.int32)
    magnitudes = demands.max(axis=1)
    for row in np.argsort(
        -(np.log2(magnitudes / magnitudes.min()) // 2), kind="stable"
    ):
        demand, free_space = demands[row], residuals[:, 0]
        max_free_bin = free_space.argmax()
        fits = free_space >= min(demand[0], free_space[max_free_bin])
        bins[row] = np.where(fits, residuals @ demand, -np.inf).argmax()
        residuals[bins[row]] -= demand
    return bins


def _pack_wave(
    groups: DataFrame,
    num_batches: int,
    target_load: np.ndarray,
    loads: np.ndarray,
    wave_demand: np.ndarray,
) -> DataFrame:
    """Assign groups totalling ``wave_demand`` to shards with existing ``loads``, normalising by ``target_load``."""
    residuals = ((loads.sum(axis=0) + wave_demand) / len(loads) - loads) / target_load

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("digest", "ascending"), ("piece", "ascending")])
        demands = np.column_stack([batch[measure].to_numpy() for measure in _MEASURES])
        shard_ids = pack_bins(
            demands / target_load,
            residuals * demands.sum(axis=0) / np.maximum(wave_demand, 1),
        )
        return batch.select(["digest", "piece", *_MEASURES]).append_column(
            "shard", pa.array(shard_ids)
        )

    batched = groups.withColumn(
        "parcel", pmod(xxhash64("digest", "piece"), lit(num_batches))
    )
    return materialize(
        batched.groupBy("parcel").applyInArrow(pack_batch, _PLACEMENT_SCHEMA),
        "placements",
    )


def _assign_shards(
    groups: DataFrame, num_shards: int, totals: np.ndarray, parcel_groups: int
) -> DataFrame:
    max_share = greatest(
        *[col(measure) / total for measure, total in zip(_MEASURES, totals.tolist())]
    )
    groups = materialize(
        groups.withColumn("wave", floor(-log(_WAVE_RATIO, max_share))), "groups"
    )
    sum_exprs = [F.sum(measure) for measure in _MEASURES]
    loads = np.zeros((num_shards, len(_MEASURES)))
    placements = [records_to_dataframe(groups.sparkSession, [], _PLACEMENT_SCHEMA)]
    for wave, count, *demand in sorted(
        groups.groupBy("wave").agg(F.count("*"), *sum_exprs).collect()
    ):
        wave_groups = groups.filter(col("wave") == wave)
        placements.append(
            _pack_wave(
                wave_groups,
                math.ceil(count / parcel_groups),
                totals / num_shards,
                loads,
                np.array(demand),
            )
        )
        for shard, *added_load in (
            placements[-1].groupBy("shard").agg(*sum_exprs).collect()
        ):
            loads[shard] += added_load
    return union_all(placements).select("digest", "piece", "shard")


def _row_key(docs: DataFrame) -> Column:
    """Build a join key that distinguishes rows unless they match in every column."""
    non_text_cols = [
        col("`" + name.replace("`", "``") + "`")
        for name in docs.columns
        if name != "text"
    ]
    return struct(
        col("doc_id"),
        unhex(sha2(sanitize_text(), 256)).alias("digest"),
        xxhash64(to_json(struct(*non_text_cols)), col("text").isNull()).alias("rest"),
    )


def build_shard_manifest(
    docs: DataFrame,
    num_shards: int,
    token_count: Column | None = None,
    parcel_groups: int = 20_000,
) -> DataFrame:
    """Build a manifest with one shard assignment per row of ``docs``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one for a separator), ``tokens`` (by default the
    number of words split on ASCII whitespace), ``text_crc32``, ``shard``, ``slot`` and ``row_key`` (the join key
    back to ``docs``). Slots are contiguous from 0, in a pseudo-random order that spreads out duplicates.

    Identical texts share a shard unless their combined size exceeds the target shard size, in which case the group
    is split. A null text is treated as empty. Duplicate rows and rows with a null id each get their own slot.
    Ties are broken by digest, so the result does not depend on row order or partitioning. A single text is never
    split, however long. Extra input columns cause no name collisions, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    enable_skew_join_optimization(docs.sparkSession)
    if token_count is None:
        token_count = analyse_text(
            sanitize_text(),
            "n long",
            lambda: lambda texts: {"n": tokenize_whitespace(texts).counts()},
        )["n"]
    row_stats = docs.select(
        _row_key(docs).alias("row_key"),
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        greatest(token_count.cast("long"), lit(0)).alias("tokens"),
        coalesce(crc32(col("text").cast("binary")), lit(0)).alias("text_crc32"),
        monotonically_increasing_id().alias("serial"),
    )
    row_stats = materialize(row_stats, "measured").withColumn(
        "digest", col("row_key.digest")
    )
    agg_exprs = [
        F.sum("size").alias("size"),
        F.sum("tokens").alias("tokens"),
        F.count("*").alias("rows"),
    ]
    totals = np.array(
        [total or 1 for total in row_stats.agg(*agg_exprs).first()], np.float64
    )

    capacity = float(totals[0] / num_shards)
    piece_id = floor(col("before") * col("size") / (capacity / _PIECES_PER_SHARD))
    row_stats = with_running_total(
        row_stats, ["digest"], [col("row_key"), col("serial")], lit(1)
    )
    row_stats = row_stats.withColumn(
        "piece", when(col("total") * col("size") > capacity, piece_id).otherwise(0)
    )
    row_stats = materialize(
        row_stats.withColumnRenamed("before", "copy").drop("total", "serial"), "copies"
    )
    placements = _assign_shards(
        row_stats.groupBy("digest", "piece").agg(*agg_exprs),
        num_shards,
        totals,
        parcel_groups,
    )

    assigned = join_on_keys(row_stats, placements, ["digest", "piece"])
    slot_order = [xxhash64("digest", "copy"), col("digest"), col("copy")]
    return with_running_total(assigned, ["shard"], slot_order, lit(1)).select(
        "row_key.doc_id",
        "size",
        "tokens",
        "text_crc32",
        "shard",
        col("before").alias("slot"),
        "row_key",
    )


def with_shards(
    docs: DataFrame, num_shards: int, token_count: Column | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot`` from ``build_shard_manifest``, overwriting any columns with those names."""
    key_col, rank_col, placement_col = (
        get_unused_column_name(docs, name) for name in ("key", "rank", "place")
    )
    placements = build_shard_manifest(docs, num_shards, token_count).select(
        struct("row_key", "shard", "slot").alias(placement_col)
    )
    deduplicated = top_per_key(
        docs.withColumn(key_col, _row_key(docs)),
        [key_col],
        [col("doc_id")],
        1,
        rank_col,
    )
    joined = deduplicated.join(
        placements, col(key_col) == col(placement_col)["row_key"]
    )
    return joined.withColumns(
        {name: col(placement_col)[name] for name in ("shard", "slot")}
    ).drop(key_col, rank_col, placement_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``with_shards`` output to a new directory as Parquet partitioned by shard. File names sort by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
