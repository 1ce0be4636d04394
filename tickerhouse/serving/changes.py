"""Incrementally sync a serving copy of the gold tables by sending only inserted, updated and deleted rows."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerhouse.lake.layout import Lake
from tickerhouse.lake.table import Table
from tickerhouse.operators.relational import diff_rows, union_with_label
from tickerhouse.runtime import run_concurrently

# Maps each serving table to its source gold table.
SERVED_TABLES = {
    "company_lookup": "mart_company",
    "health_score": "mart_health_score",
    "price_history": "mart_price_history",
    "news_articles": "mart_news",
}
# Relative tolerance for doubles; smaller differences come only from floating-point evaluation order.
_FLOAT_TOLERANCE = 1e-9


def compute_changes(
    gold_df: DataFrame, serving_df: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Return the rows to insert, update or delete, with their values, ``change`` and ``changed_columns``."""
    return diff_rows(gold_df, serving_df, keys, _FLOAT_TOLERANCE).filter(
        col("change") != "none"
    )


def served_copy(lake: Lake, name: str) -> Table:
    """Return the table that stores a serving table's currently published state."""
    gold = lake[SERVED_TABLES[name]]
    return lake.table(f"served/{name}", gold.schema, gold.keys, gold.partitioning)


def last_changes(lake: Lake, name: str) -> Table:
    """Return the table that stores a serving table's most recently published change set."""
    gold = lake[SERVED_TABLES[name]]
    return lake.table(
        f"changes/{name}",
        f"{gold.schema}, change string, changed_columns array<string>",
        gold.keys,
    )


def _publish(lake: Lake, name: str) -> None:
    gold = lake[SERVED_TABLES[name]]
    serving = served_copy(lake, name)
    changes = last_changes(lake, name)
    changes.replace(compute_changes(gold.read(), serving.read(), gold.keys))
    serving.apply_changes(
        changes.read(), is_removal=col("change") == "delete", gather=False
    )


def publish_changes(lake: Lake) -> DataFrame:
    """Store the diff between gold and the serving copy, apply it to the copy, and return it with ``table_name``.

    The copy is updated last and atomically, so a rerun after an interruption detects the same changes.
    """
    run_concurrently(
        lake.spark, *[functools.partial(_publish, lake, name) for name in SERVED_TABLES]
    )
    return union_with_label(
        {name: last_changes(lake, name).read() for name in SERVED_TABLES}, "table_name"
    )
