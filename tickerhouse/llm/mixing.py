"""Mix sources to target weights, using weighted sampling without replacement within each source.

A source whose target exceeds its word count is first upsampled in full epochs. The remaining fractional epoch is
sampled following Efraimidis and Spirakis (2006): each document gets an exponential key divided by its quality
weight, and documents are selected in key order until their cumulative size reaches the budget.

Sources and documents are both ranked in balanced range partitions, so neither a very large source nor a very large
number of sources ends up in a single task. Document text is never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    log,
    nanvl,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickerhouse.llm.frames import analyse_text, sanitize_text, get_unused_column_name
from tickerhouse.llm.words import tokenize_whitespace
from tickerhouse.operators.relational import join_on_keys
from tickerhouse.operators.sequences import with_running_total
from tickerhouse.runtime import materialize
from tickerhouse.session import enable_skew_join_optimization

_IS_LETTER = np.array([code > 127 or bytes([code]).isalpha() for code in range(256)])
_MIN_QUALITY = 0.05
_RESULT_FIELDS = ("size", "source_size", "target", "copies")


def _compute_text_stats(texts: pa.Array) -> dict:
    """Return word counts and heuristic quality: the fraction of words that look alphabetic and differ from the next."""
    words = tokenize_whitespace(texts)
    hashes, counts = words.hashes(), words.counts()
    is_alphabetic = (
        _IS_LETTER[words.data[words.starts]]
        & _IS_LETTER[words.data[np.maximum(words.ends - 2, words.starts)]]
    )
    is_repeated = (hashes == np.roll(hashes, -1)) & (words.remaining() > 1)
    quality = words.totals(is_alphabetic & ~is_repeated) / np.maximum(counts, 1)
    return {"size": counts, "quality": np.maximum(quality, _MIN_QUALITY)}


def _size_and_sampling_key(quality: Column | None, seed: int) -> Column:
    """Return a struct of a document's ``size`` and sampling ``key``, computed independently of other rows."""
    text_stats = analyse_text(
        sanitize_text(), "size long, quality double", lambda: _compute_text_stats
    )
    weight = (
        text_stats["quality"]
        if quality is None
        else nanvl(quality.cast("double"), lit(0.0))
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    key = when(weight > 0, -log(uniform) / weight).otherwise(float("inf"))
    return struct(text_stats["size"].alias("size"), key.alias("key"))


def _with_global_running_total(
    df: DataFrame, order: Sequence[Column], amount: Column
) -> DataFrame:
    """Apply ``with_running_total`` to the entire DataFrame as a single group."""
    return with_running_total(
        df.withColumn("everything", lit(0)), ["everything"], order, amount
    )


def cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources sorted by code point, nulls last."""
    ranked_sources = _with_global_running_total(
        docs.select("source").distinct(), [asc_nulls_last("source")], lit(1)
    )
    weights = array(*[lit(float(weight)) for weight in weight_cycle])
    return ranked_sources.select(
        "source",
        get(weights, (col("before") % len(weight_cycle)).cast("int")).alias("weight"),
    )


def _allocate_budget(
    source_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its limit.

    Uses water-filling: sources saturate in order of limit / weight. The final number of words per unit of weight is
    the maximum over all positions in that order, treating the preceding sources as saturated.
    """
    weight = col("weight").cast("double")
    valid_weights = (
        weights.filter((weight > 0) & (weight < float("inf")))
        .groupBy("source")
        .agg(F.max(weight).alias("weight"))
    )
    sources = join_on_keys(source_sizes, valid_weights, ["source"], "left").withColumn(
        "limit", col("source_size") * max_epochs
    )
    sources = materialize(sources, "sources")
    budget = budget_share * (sources.select(F.sum("source_size")).first()[0] or 0)
    order = [col("limit") / col("weight"), col("source")]
    running_totals = _with_global_running_total(
        sources.filter(weight.isNotNull()), order, col("limit")
    )
    running_totals = _with_global_running_total(
        running_totals.withColumnRenamed("before", "spent").drop("total"), order, weight
    )
    words_per_weight = try_divide(budget - col("spent"), col("total") - col("before"))
    words_per_weight = running_totals.select(F.max(words_per_weight)).first()[0] or 0.0
    target = least("limit", coalesce(weight * words_per_weight, lit(0.0)))
    return sources.select("source", "source_size", target.alias("target"))


def _with_sampling_result(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: float,
    quality: Column | None,
    seed: int,
) -> tuple[DataFrame, str]:
    """Add a struct column of ``_RESULT_FIELDS`` and return the DataFrame and the new column's name."""
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs must not be negative")
    enable_skew_join_optimization(docs.sparkSession)
    size_and_key = _size_and_sampling_key(quality, seed)
    sizes_by_key = docs.select("source", size_and_key.alias("draw")).groupBy(
        "source", "draw.key"
    )
    sizes_by_key = materialize(
        sizes_by_key.agg(F.sum("draw.size").alias("size")), "draws"
    )
    source_sizes = sizes_by_key.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = _allocate_budget(
        source_sizes, weights, float(budget_share), float(max_epochs)
    ).withColumn("epochs", epochs)

    running_totals = with_running_total(
        sizes_by_key, ["source"], [col("key")], col("size")
    )
    is_within_budget = col("before") + col("size") / 2 < col("target") - col(
        "epochs"
    ) * col("source_size")
    sampling_plans = (
        join_on_keys(running_totals, targets, ["source"])
        .groupBy(*targets.columns)
        .agg(F.max(when(is_within_budget, col("key"))).alias("last_key"))
    )
    sampling_col = get_unused_column_name(docs, "draw")
    result_col = get_unused_column_name(docs, "mix")
    sampling_plans = materialize(sampling_plans, "mix-plan").select(
        struct("*").alias(result_col)
    )
    plan = col(result_col)
    copies = plan["epochs"] + when(
        col(sampling_col)["key"] <= plan["last_key"], 1
    ).otherwise(0)
    values = (col(sampling_col)["size"], plan["source_size"], plan["target"], copies)
    result_struct = struct(
        *[value.alias(field) for value, field in zip(values, _RESULT_FIELDS)]
    )
    docs_with_plan = docs.withColumn(sampling_col, size_and_key).join(
        sampling_plans, col("source").eqNullSafe(plan["source"])
    )
    return (
        docs_with_plan.withColumn(result_col, result_struct).drop(sampling_col),
        result_col,
    )


def with_copies(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of ``docs`` (``doc_id``, ``source``, ``text``) appears in the mix.

    A budget of ``budget_share`` times the corpus word count is allocated by ``weights`` (``source``, ``weight``),
    with each source capped at ``max_epochs`` times its own word count. Adds ``size`` (word count, split on ASCII
    whitespace), ``source_size``, ``target`` and ``copies`` to every row, overwriting columns with those names. Each
    source's sampled word count is within half a document of its target.

    ``quality`` is the sampling weight for the fractional epoch and defaults to the fraction of prose-like words.
    Rows with null or non-positive quality are sampled last. A null source is treated as a regular source, and
    sources without a positive weight are not sampled. Null text has size 0. Rows with the same sampling key, such
    as duplicates, are included or excluded together. Results depend on ``seed`` but not on row order or
    partitioning. Empty input produces empty output.
    """
    docs_with_result, result_col = _with_sampling_result(
        docs, weights, budget_share, max_epochs, quality, seed
    )
    return docs_with_result.withColumns(
        {field: col(result_col)[field] for field in _RESULT_FIELDS}
    ).drop(result_col)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset, replicating each row unchanged by the count that ``with_copies`` computes."""
    docs_with_result, result_col = _with_sampling_result(
        docs, weights, budget_share, max_epochs, quality, seed
    )
    return docs_with_result.withColumn(
        result_col, explode(array_repeat(lit(0), col(result_col)["copies"].cast("int")))
    ).drop(result_col)
