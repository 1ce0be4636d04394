"""Order-dependent computations over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    last,
    max_by,
    min_by,
    spark_partition_id,
    when,
)

from tickerhouse.functions.dates import to_epoch_minutes
from tickerhouse.operators.relational import join_on_keys
from tickerhouse.runtime import materialize


def with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    output_col: str,
    *,
    later: bool = False,
) -> DataFrame:
    """Add the previous non-null ``value`` for each row's key, or the next one if ``later`` is true.

    Rows must be unique by key and time. They are windowed in one-minute buckets, and only one summary row per
    bucket enters the window across buckets, so a hot key is never processed entirely by one task.
    """
    direction = desc if later else asc

    def last_non_null(column: str, partition_cols: Sequence[str], order: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(direction(order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(column, ignorenulls=True).over(window)

    bucket_keys = [*keys, "_minute"]
    df = df.withColumns({"_minute": to_epoch_minutes(col(time_col)), "_value": value})
    boundary_value = (min_by if later else max_by)(
        "_value", when(col("_value").isNotNull(), col(time_col))
    )
    fill_values = (
        df.groupBy(*bucket_keys)
        .agg(boundary_value.alias("_closing"))
        .select(
            *bucket_keys, last_non_null("_closing", keys, "_minute").alias("_carried")
        )
    )
    return (
        df.withColumn(output_col, last_non_null("_value", bucket_keys, time_col))
        .join(fill_values, bucket_keys)
        .withColumn(output_col, coalesce(output_col, "_carried"))
        .drop("_minute", "_value", "_carried")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], weight: Column
) -> DataFrame:
    """Add ``before``, the cumulative weight of the key's preceding rows, and ``total``, the key's total weight.

    Rows are range-partitioned, summed within each partition, and offset by the totals of earlier partitions.
    Range bounds come from sampling, so the partitioned data is materialized to keep it consistent across both
    sums and any task retries. ``order`` must uniquely order the rows of each key.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    partitioned = materialize(
        partitioned.withColumns({"_range": spark_partition_id(), "_weight": weight}),
        "ranges",
    )

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_weight").over(window) - col("_weight")

    range_keys = [*keys, "_range"]
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *range_keys,
            sum_preceding(keys, ["_range"]).alias("_offset"),
            F.sum("_weight").over(Window.partitionBy(*keys)).alias("total"),
        )
    )
    return (
        join_on_keys(
            partitioned.withColumn("before", sum_preceding(range_keys, order)),
            offsets,
            range_keys,
        )
        .withColumn("before", col("before") + col("_offset"))
        .drop("_range", "_weight", "_offset")
    )


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """For each key and distinct value, count equal rows (``ties``), smaller rows (``before``) and the ``total``."""
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("ties"))
    return with_running_total(counts, keys, [asc(value_col)], col("ties"))


def medians(
    distribution: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per key from a ``value_distribution``."""
    contains_midpoint = (2 * col("before") <= col("total")) & (
        2 * (col("before") + col("ties")) >= col("total")
    )
    return (
        distribution.filter(contains_midpoint)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )
