"""Fetch planning and fetch state tracking for the collectors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count_if,
    date_add,
    lit,
    max_by,
    when,
)

from tickerhouse.lake import schemas
from tickerhouse.lake.layout import Lake
from tickerhouse.lake.partitioning import by_day
from tickerhouse.lake.table import Table
from tickerhouse.operators.relational import anti_join, with_group_aggregates
from tickerhouse.runtime import materialize

BACKFILL_MONTHS = 24
FEED_KEY = ("ticker", "source")


def plan_price_fetches(
    tickers: DataFrame, coverage: DataFrame, today: date
) -> DataFrame:
    """Choose a fetch action and start date for each ticker.

    Tickers with no saved bars are backfilled. The rest resume on the day after their last bar, or are up to date
    if that day is today or later.
    """
    next_day = date_add("last_saved_date", 1)
    action = (
        when(next_day.isNull(), "backfill")
        .when(next_day >= today, "up_to_date")
        .otherwise("incremental")
    )
    start = when(next_day.isNull(), add_months(lit(today), -BACKFILL_MONTHS)).when(
        next_day < today, next_day
    )
    return tickers.join(coverage, "ticker", "left").select(
        "ticker", "last_saved_date", action.alias("action"), start.alias("start_date")
    )


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts to one row per fetch; ``succeeded`` is true if any attempt had no error."""
    return attempts.groupBy(*FEED_KEY, "fetched_at").agg(
        bool_or(col("error").isNull()).alias("succeeded"),
        (F.max("attempt") - 1).alias("retries"),
    )


def _merge_fetch_outcomes(outcomes: DataFrame) -> DataFrame:
    """Merge the outcomes of fetches whose attempts arrived in different loads."""
    return outcomes.groupBy(*FEED_KEY, "fetched_at").agg(
        bool_or("succeeded").alias("succeeded"), F.max("retries").alias("retries")
    )


def outcome_table(lake: Lake) -> Table:
    """Return the table that stores the ``fetch_outcomes`` of all logged attempts."""
    keys = (*FEED_KEY, "fetched_at")
    partitioning = by_day("fetched_at", "day")
    return lake.table(
        "state/fetch_outcomes",
        schemas.FETCH_OUTCOMES,
        keys,
        partitioning,
        _merge_fetch_outcomes,
    )


def _derive_fetch_states(outcomes: DataFrame) -> DataFrame:
    succeeded = col("succeeded")
    fetched_at = col("fetched_at")
    outcomes = with_group_aggregates(
        outcomes, FEED_KEY, F.max(when(succeeded, fetched_at)).alias("last_success_at")
    )
    return outcomes.groupBy(*FEED_KEY, "last_success_at").agg(
        F.max(fetched_at).alias("last_fetched_at"),
        when(max_by(succeeded, fetched_at), "successful")
        .otherwise("failed")
        .alias("status"),
        max_by("retries", fetched_at).alias("retries"),
        count_if(
            col("last_success_at").isNull() | (fetched_at > col("last_success_at"))
        ).alias("failures_since"),
    )


def update_fetch_state(lake: Lake, attempts: DataFrame) -> None:
    """Ingest any subset of the fetch log and recompute the state of feeds with new outcomes.

    Attempts may arrive late, duplicated, or split across loads. The state is written before the outcomes, so
    attempts from an interrupted run are still treated as new on retry.
    """
    table = outcome_table(lake)
    new_outcomes = materialize(
        anti_join(fetch_outcomes(attempts), table.read(), table.columns), "outcomes"
    )
    existing_outcomes = table.read_matching(new_outcomes.select(*FEED_KEY).distinct())
    lake["fetch_state"].upsert(
        _derive_fetch_states(
            _merge_fetch_outcomes(existing_outcomes.unionByName(new_outcomes))
        )
    )
    table.upsert(new_outcomes)
