"""Streaming job that builds source outage alerts from the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tickerhouse.operators.relational import join_on_keys
from tickerhouse.operators.sequences import with_adjacent_value
from tickerhouse.plans.fetching import FEED_KEY, fetch_outcomes, outcome_table
from tickerhouse.runtime import cached
from tickerhouse.streaming.base import StreamJob


def _get_recompute_start(attempts_df: DataFrame, outages_df: DataFrame) -> DataFrame:
    """Return the time to recompute from for each ticker and source with new attempts.

    This is the time of the earliest new attempt, or the start of the existing outage that it falls into.
    """
    affected_df = attempts_df.groupBy(*FEED_KEY).agg(F.min("fetched_at").alias("since"))
    reopened_df = join_on_keys(outages_df, affected_df, FEED_KEY).filter(
        "last_failed_at >= since"
    )
    start_times_df = affected_df.union(reopened_df.select(*FEED_KEY, "started_at"))
    return start_times_df.groupBy(*FEED_KEY).agg(F.min("since").alias("since"))


def _fetches_to_spans(fetches_df: DataFrame) -> DataFrame:
    """Convert each fetch to a span with the outage schema; ``failed_fetches`` is 0 for a successful fetch."""
    return fetches_df.select(
        *FEED_KEY,
        col("fetched_at").alias("started_at"),
        col("fetched_at").alias("last_failed_at"),
        (~col("succeeded")).cast("bigint").alias("failed_fetches"),
        lit(None).cast("timestamp_ntz").alias("recovered_at"),
    )


def _merge_spans_into_outages(spans_df: DataFrame) -> DataFrame:
    """Merge failed spans into outages, grouping by the time of the next successful fetch (null if there is none)."""
    success_time = when(col("failed_fetches") == 0, col("started_at"))
    return (
        with_adjacent_value(
            spans_df, FEED_KEY, "started_at", success_time, "next_success", later=True
        )
        .filter(col("failed_fetches") > 0)
        .groupBy(
            *FEED_KEY, coalesce("recovered_at", "next_success").alias("recovered_at")
        )
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("failed_fetches").alias("failed_fetches"),
        )
    )


class OutageStream(StreamJob):
    """Maintains one alert per run of consecutive failed fetches for each ticker and source.

    Late-arriving attempts may split or close an outage. Fetches are reread only from the micro-batch's earliest
    attempt, or from the start of the stored outage that it falls into. Each earlier outage contributes a single
    row, regardless of its duration.
    """

    raw_tables = ("fetch_log",)

    def define_tables(self) -> None:
        self.fetches = outcome_table(self.lake)
        schema = """
            ticker string, source string, started_at timestamp_ntz, last_failed_at timestamp_ntz,
            failed_fetches bigint, recovered_at timestamp_ntz"""
        self.output = self._table(
            "outages", schema, (*FEED_KEY, "started_at"), self.by_ticker
        )

    def update(self, batch_df: DataFrame) -> None:
        self.fetches.upsert(fetch_outcomes(batch_df))
        existing_df = self.output.read_matching(batch_df.select(*FEED_KEY).distinct())
        with cached(_get_recompute_start(batch_df, existing_df)) as start_times_df:
            (earliest_start,) = start_times_df.agg(F.min("since")).first()
            if earliest_start is None:
                return
            earlier_outages_df = (
                join_on_keys(existing_df, start_times_df, FEED_KEY)
                .filter("last_failed_at < since")
                .withColumn(
                    "recovered_at",
                    when(col("recovered_at") < col("since"), col("recovered_at")),
                )
            )
            recent_fetches_df = join_on_keys(
                self.fetches.read_from(earliest_start), start_times_df, FEED_KEY
            ).filter("fetched_at >= since")
            spans_df = earlier_outages_df.drop("since").unionByName(
                _fetches_to_spans(recent_fetches_df)
            )
            self.output.replace_groups(
                start_times_df.select(*FEED_KEY), _merge_spans_into_outages(spans_df)
            )
