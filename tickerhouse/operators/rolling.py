"""Rolling statistics for daily series at a small, constant cost per row.

Spark recomputes a sliding window frame for every row, which takes about 250 steps per row for a one-year window.
These series have one row per key and day, so the date range bounds each window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    greatest,
    lag,
    struct,
    unix_date,
    when,
)


def with_rolling_sums(
    df: DataFrame, order: WindowSpec, value_col: str, lengths: Sequence[int]
) -> DataFrame:
    """Add ``sum_<length>``, the rolling sum of the last ``length`` rows, which is null until the window is full.

    Each length must be a multiple of the previous one, whose sums it reuses. Unlike the difference of two
    running totals, this stays accurate after a huge outlier has left the window.
    """
    prev_col, prev_length = value_col, 1
    for length in lengths:
        if length % prev_length:
            raise ValueError(f"{length} is not a multiple of {prev_length}")
        lagged_sums = [
            lag(prev_col, offset).over(order)
            for offset in range(prev_length, length, prev_length)
        ]
        df = df.withColumn(f"sum_{length}", sum(lagged_sums, col(prev_col)))
        prev_col, prev_length = f"sum_{length}", length
    return df


def with_rolling_range(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, days: int
) -> DataFrame:
    """Add ``highest`` and ``lowest``, the rolling max and min over ``days`` calendar days including the current one.

    Dates are split into window-sized blocks, so each window is a prefix of the current block plus a suffix of the
    previous block (van Herk, 1992). Both become running extrema when values are ranked by block first.
    """
    block = floor(col("_day") / days)
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    suffix_window = (
        Window.partitionBy(*keys)
        .orderBy(desc("_day"))
        .rangeBetween(Window.unboundedPreceding, days - 1)
    )
    signs = {"highest": 1, "lowest": -1}

    def running_max(rank: Column, sign: int, window: WindowSpec) -> Column:
        return F.max(
            struct(rank.alias("rank"), (sign * col(value_col)).alias("value"))
        ).over(window)

    def combine_extrema(name: str, sign: int) -> Column:
        suffix_max = when(-col(f"{name}.rank") < block, col(f"{name}.value"))
        return sign * greatest(
            running_max(block, sign, prefix_window)["value"], suffix_max
        )

    return (
        df.withColumn("_day", unix_date(date_col))
        .withColumns(
            {
                name: running_max(-block, sign, suffix_window)
                for name, sign in signs.items()
            }
        )
        .withColumns(
            {name: combine_extrema(name, sign) for name, sign in signs.items()}
        )
        .drop("_day")
    )
