"""Table partitioning schemes.

Tables are partitioned by date or into a fixed number of hash buckets, never by ticker, so the partition count
does not grow with the number of companies. Files within a partition are sorted by key, so readers can use
Parquet statistics to skip the row groups of other tickers.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, expr, lit

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """Partition keys, each an integer or date SQL expression over a single source column."""

    column: str | None
    keys: Mapping[str, str]

    def values(self) -> dict[str, Column]:
        """Return the column expression for each partition key."""
        return {key: expr(expression) for key, expression in self.keys.items()}


UNPARTITIONED = Partitioning(None, {})


def by_value(column: str) -> Partitioning:
    """Partition by the value of a date or year column."""
    return Partitioning(column, {column: column})


def by_day(column: str, partition_key: str) -> Partitioning:
    """Partition by the date of a timestamp column, stored as ``partition_key``."""
    return Partitioning(column, {partition_key: f"CAST({column} AS DATE)"})


def by_month(column: str) -> Partitioning:
    """Partition into ``year=/month=`` directories by a date or timestamp column."""
    return Partitioning(
        column, {"year": f"year({column})", "month": f"month({column})"}
    )


def by_hash(column: str, num_buckets: int) -> Partitioning:
    """Partition into hash buckets, for tables without a time dimension."""
    return Partitioning(column, {"bucket": f"pmod(xxhash64({column}), {num_buckets})"})


def build_partition_path(partition_values: Mapping[str, Column]) -> Column:
    """Build the ``key=value/...`` path that Spark writes for the given partition values."""
    formatted = {
        key: coalesce(value.cast("string"), lit(_NULL_PARTITION_VALUE))
        for key, value in partition_values.items()
    }
    return concat_ws(
        "/", *[concat(lit(f"{key}="), value) for key, value in formatted.items()]
    )


def calendar_position(text: str) -> tuple[int, ...]:
    """Extract the numbers in a partition path or ISO timestamp, largest unit first, as a common sort key."""
    return tuple(int(number) for number in re.findall(r"(?<!\w)-\d+|\d+", text))
