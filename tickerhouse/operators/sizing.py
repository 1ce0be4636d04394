"""Partition sizing by row count, for stages that hold an entire partition in memory.

By default, Spark shuffles into a fixed number of partitions and coalesces them by compressed size. Rows with
repetitive text compress so well that a partition can need many times the memory that Spark estimates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000
WIDE_ROWS_PER_TASK = 100_000


def estimate_task_count(row_count: int, wide: bool = False) -> int:
    """Estimate the task count for ``row_count`` rows. ``wide`` rows have long text or unpivot into several rows."""
    return max(
        1, math.ceil(row_count / (WIDE_ROWS_PER_TASK if wide else ROWS_PER_TASK))
    )


def repartition_by_key(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Hash-partition by key into ``tasks`` partitions, unless Spark's default shuffle would use at least as many.

    This replaces the shuffle of a downstream step on the same keys, along with its map-side sort or aggregation.
    All rows of a key therefore go to one task.
    """
    spark = rows.sparkSession
    default_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(tasks, *keys) if tasks > default_tasks else rows
