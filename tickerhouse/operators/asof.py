"""As-of join of daily tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, desc, last, lit, struct

from tickerhouse.operators.relational import union_all


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_date_col: str,
    right_date_col: str,
    *,
    same_day: bool = True,
) -> DataFrame:
    """Join each left row to the latest right row for its key as of its date, or to nulls if there is none.

    All added columns come from the same right row. Rows with equal dates match unless ``same_day`` is false.
    Both sides must have at most one row per key and day, so the date range bounds each window partition.
    The sides are unioned into one timeline, which takes one shuffle and avoids pairwise comparisons.
    """
    right_cols = [name for name in right.columns if name not in keys]
    timeline = union_all(
        [
            left.withColumns({"_day": col(left_date_col), "_is_left": lit(True)}),
            right.select(
                *keys,
                col(right_date_col).alias("_day"),
                lit(False).alias("_is_left"),
                struct(*right_cols).alias("_known"),
            ),
        ]
    )
    tiebreaker = asc("_is_left") if same_day else desc("_is_left")
    window = (
        Window.partitionBy(*keys)
        .orderBy("_day", tiebreaker)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("_known", last("_known", ignorenulls=True).over(window))
        .filter("_is_left")
        .select(*left.columns, "_known.*")
    )
