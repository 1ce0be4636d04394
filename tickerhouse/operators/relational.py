"""Filtering, deduplication, join and reshaping operators."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
)

# Bloom filter size in 64-bit words; gives a false positive rate of about 1% for two million keys.
_FILTER_WORDS = 1 << 19


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return functools.reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return functools.reduce(operator.and_, conditions, lit(True))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Build an array of the names whose condition is true, in the order given."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Apply ``union_all``, adding a leading column ``name`` that holds each DataFrame's label."""
    return union_all(
        df.select(lit(label).alias(name), "*") for label, df in dfs.items()
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so a hot key shuffles at most ``limit``
    rows from each input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. Null keys are treated as equal."""
    return top_per_key(rows, keys, order, 1, "_position").drop("_position")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = ("fetched_at",)
) -> DataFrame:
    """Deduplicate by key, keeping the latest row according to ``order_cols``."""
    return first_per_key(rows, keys, [desc(name) for name in order_cols])


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left (outer, semi or anti) equi-join that tolerates key skew in ``left``.

    Spark's skew join optimization applies only if both sides come directly from a shuffle, and Spark skips the
    shuffle for a side just aggregated by the same keys. Null-safe keys hash differently, which forces that shuffle.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without moving a whole group to one task."""
    return join_on_keys(rows, rows.groupBy(*keys).agg(*agg_exprs), keys)


def matching(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other`` (null-safe left semi join)."""
    return join_on_keys(rows, other.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other`` (null-safe left anti join)."""
    return join_on_keys(rows, other.select(*keys), keys, "left_anti")


def _bloom_position(keys: Sequence[str]) -> tuple[Column, Column]:
    """Return the Bloom filter word index and three-bit mask for a row's key."""
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return expr(f"{hash_sql} & {_FILTER_WORDS - 1}"), expr(mask_sql)


def build_bloom_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys for ``apply_bloom_filter``. Its size is bounded regardless of key count."""
    word_idx, mask = _bloom_position(keys)
    return rows.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))


def apply_bloom_filter(
    rows: DataFrame, bloom: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return the rows that pass the Bloom filter, including false positives; ``left_anti`` returns the rest.

    Filtering needs no shuffle, so a subsequent exact join shuffles only these rows, even when its other side is
    too large to broadcast. Key types must match those passed to ``build_bloom_filter``.
    """
    word_idx, mask = _bloom_position(keys)
    return rows.join(
        broadcast(bloom),
        [word_idx == col("_word"), col("_bits").bitwiseAND(mask) == mask],
        how,
    )


def matching_few(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a selective semi join, using a Bloom filter to drop non-matches before shuffling. Reads ``other`` twice."""
    return matching(
        apply_bloom_filter(rows, build_bloom_filter(other, keys), keys), other, keys
    )


def compare_by_key(
    new: DataFrame, old: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Compare each new row with the old row for its key and add ``change``: inserted, unchanged or updated."""
    old_values = old.select(*keys, struct(*values).alias("_before"))
    change = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before") == struct(*values), "unchanged")
        .otherwise("updated")
    )
    return (
        join_on_keys(new, old_values, keys, "left")
        .withColumn("change", change)
        .drop("_before")
    )


def diff_rows(
    new: DataFrame, old: DataFrame, keys: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Return every key from either side with its latest values, ``change`` and, for updates, ``changed_columns``.

    ``change`` is insert, delete, update or none. Comparisons are null-safe. Finite doubles that differ by at most
    ``tolerance`` times the larger magnitude are treated as equal.
    """

    def has_changed(name: str, dtype: str) -> Column:
        new_col = f"_new.`{name}`"
        old_col = f"_old.`{name}`"
        is_equal = f"{new_col} <=> {old_col}"
        if tolerance and dtype == "double":
            diff = f"abs({new_col} - {old_col})"
            is_equal += f" OR {diff} < double('inf') AND {diff} <= {tolerance!r}D * greatest(abs({new_col}), abs({old_col}))"
        return expr(f"({is_equal}) IS NOT TRUE")

    def to_structs(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            struct(*keys).alias("_key"), struct(*new.drop(*keys).columns).alias(name)
        )

    changed_cols = names_where(
        {
            name: has_changed(name, dtype)
            for name, dtype in new.dtypes
            if name not in keys
        }
    )
    insert_or_delete = when(col("_old").isNull(), "insert").when(
        col("_new").isNull(), "delete"
    )
    joined = to_structs(new, "_new").join(to_structs(old, "_old"), "_key", "full")
    joined = with_column_evaluated_once(
        joined,
        "changed_columns",
        when(insert_or_delete.isNull(), changed_cols).otherwise(array()),
    )
    change = coalesce(
        insert_or_delete, when(size("changed_columns") > 0, "update").otherwise("none")
    )
    latest = joined.withColumn("_row", coalesce("_new", "_old"))
    columns = [
        col("_key" if name in keys else "_row")[name].alias(name)
        for name in new.columns
    ]
    return latest.select(*columns, change.alias("change"), "changed_columns")


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how downstream filters and joins use it.

    Catalyst pushes a filter below a projection by inlining the expression. It does not do so for the
    output of a generator, while filters on the other columns are still pushed down to the scan.
    """
    return rows.withColumn(name, explode(array(value)))


def compute_and_drop_nulls(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, evaluated once per row, and drop the rows where it is null."""
    return with_column_evaluated_once(rows, name, value).filter(col(name).isNotNull())


def pivot_max(
    rows: DataFrame,
    keys: Sequence[str],
    label: str,
    value: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per key, with each output column holding the maximum value for its label.

    A key that has none of the labels still gets a row. This takes one shuffle, whereas ``pivot`` takes two.
    """
    agg_exprs = [
        F.max(when(col(label) == text, col(value))).alias(name)
        for name, text in columns.items()
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)
