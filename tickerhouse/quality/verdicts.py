"""Assign each fetch a validation status: successful, quarantined, or failed if it is unusable.

Each source has a validator that summarizes its ``batches``. The verdicts, the rejected rows and, where validation
gates ingestion, the accepted rows all derive from that small summary, which callers may cache.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    when,
)

from tickerhouse.functions.dates import fetch_date
from tickerhouse.models.financials import LINE_COLUMNS, STATEMENTS, melt
from tickerhouse.models.news import with_publish_time
from tickerhouse.operators.relational import join_on_keys, union_with_label
from tickerhouse.quality.rules import Rule, Suite, declared_suites
from tickerhouse.quality.validation import (
    fails,
    flag_rows,
    violates_any_rule,
    rejected_rows,
    split_rows,
    summarize_batches,
)
from tickerhouse.runtime import materialize
from tickerhouse.sources.raw import FETCH_KEY

STATUSES = ("successful", "quarantined", "failed")


def _with_status(
    fetches: DataFrame, failed: Mapping[str, Column], quarantined: Mapping[str, Column]
) -> DataFrame:
    """Add ``reason``, the name of the first matching condition, and the corresponding ``status``."""
    reason = coalesce(
        *[
            when(condition, name)
            for name, condition in {**failed, **quarantined}.items()
        ]
    )
    status = (
        when(col("reason").isNull(), "successful")
        .when(col("reason").isin(*failed), "failed")
        .otherwise("quarantined")
    )
    return fetches.withColumn("reason", reason).withColumn("status", status)


def _exclude_batches(
    df: DataFrame, suite: Suite, excluded_batches: DataFrame
) -> DataFrame:
    """Anti-join the excluded batches, materialized first so Spark knows they are small and need not shuffle ``df``."""
    keys = list(suite.batch_keys)
    return df.join(
        materialize(excluded_batches.select(*keys), "withheld"), keys, "left_anti"
    )


class SnapshotValidator:
    """Validate company snapshots row by row, since each fetch contains a single snapshot."""

    def __init__(self, company_info: DataFrame, suite: Suite | None = None) -> None:
        self.suite = suite or declared_suites()["company_info"]
        self.rows = company_info

    def outcomes(self) -> DataFrame:
        """Return a ``bad_snapshot`` flag for each fetch."""
        is_invalid = bool_or(violates_any_rule(self.suite)).alias("bad_snapshot")
        return flag_rows(self.suite, self.rows).groupBy(*FETCH_KEY).agg(is_invalid)

    def accepted(self, verdicts: DataFrame, valid_only: bool = False) -> DataFrame:
        """Return the snapshots of fetches that did not fail; with ``valid_only``, just those that violate no rule."""
        snapshots = split_rows(self.suite, self.rows)[0] if valid_only else self.rows
        return _exclude_batches(
            snapshots, self.suite, verdicts.filter("status = 'failed'")
        )

    def rejected(self) -> DataFrame:
        return split_rows(self.suite, self.rows)[1].withColumn(
            "quarantine_date", fetch_date()
        )


class PriceValidator:
    """Run freshness and rule checks on the price bars of each fetch."""

    def __init__(self, bars: DataFrame, suite: Suite | None = None) -> None:
        self.suite = suite or declared_suites()["stock_prices"]
        self.rows = flag_rows(self.suite, bars)
        self.batches = summarize_batches(self.suite, self.rows)

    def newest_days(self) -> DataFrame:
        """Return at least each fetch's latest ``trade_date``, from the batch summary if it is the freshness column."""
        if self.suite.freshness and self.suite.freshness.date_column == "trade_date":
            return self.batches.select(
                *FETCH_KEY, col("newest_date").alias("trade_date")
            )
        return self.rows.select(*FETCH_KEY, "trade_date")

    def rejected(self, row_level: bool = False) -> DataFrame:
        """Return rejected bars, dated by the fetch's latest trading day so they can be traced to a market session.

        If a bar's high or low contradicts its open or close, the whole fetch is rejected, or with ``row_level``
        only that bar.
        """
        return rejected_rows(
            self.suite, self.rows, self.batches, col("newest_date"), row_level
        )

    def accepted(self) -> DataFrame:
        """Return the bars of fetches that are fresh and pass every rule."""
        return _exclude_batches(
            self.rows, self.suite, self.batches.filter("is_stale OR breaks_rules")
        )

    def verdicts(
        self, snapshot_validator: SnapshotValidator, coverage: DataFrame
    ) -> DataFrame:
        """Return one verdict per fetch, based on its bars and its company snapshot; either may be missing.

        ``coverage`` records when each ticker's first bars arrived; an earlier fetch has no history and fails.
        """
        fetches = self.batches.join(
            snapshot_validator.outcomes(), list(FETCH_KEY), "full"
        )
        status_df = _with_status(
            join_on_keys(fetches, coverage, ["ticker"], "left"),
            failed={
                "no_history": ~(
                    col("first_fetched_at") <= col("fetched_at")
                ).eqNullSafe(True)
            },
            quarantined={
                "stale": col("is_stale"),
                "price_rules": col("breaks_rules"),
                "company_rules": col("bad_snapshot"),
            },
        )
        return status_df.select(
            *FETCH_KEY, coalesce("row_count", lit(0)).alias("bars"), "status", "reason"
        )


class FilingValidator:
    """Run completeness, freshness and rule checks on each fetch's three statements; a batch is one statement."""

    def __init__(self, line_items: DataFrame, suite: Suite | None = None) -> None:
        year_not_null = Rule("not_null", "year")
        self.suite = (suite or declared_suites()["financials"]).with_rule(year_not_null)
        self.lines = line_items.filter(col("statement").isin(*STATEMENTS))
        self.fetches = line_items.select(*FETCH_KEY).distinct()
        is_stale_income = (col("statement") == "income") & col("is_stale")
        # Each window partition has at most three rows, one per statement.
        fetch_window = Window.partitionBy(*FETCH_KEY)
        status_df = _with_status(
            summarize_batches(self.suite, self._flagged_cells(self.lines)).withColumn(
                "is_stale", is_stale_income
            ),
            failed={
                "incomplete": count("*").over(fetch_window) < len(STATEMENTS),
                "bad_period": bool_or(fails(year_not_null)).over(fetch_window),
            },
            quarantined={
                "stale": bool_or("is_stale").over(fetch_window),
                "rules": bool_or("breaks_rules").over(fetch_window),
            },
        )
        passes_prechecks = col("reason").isNull() | (col("reason") == "rules")
        self.batches = status_df.withColumn(
            "is_accepted", passes_prechecks & ~col("breaks_rules")
        )

    def _flagged_cells(self, line_items: DataFrame) -> DataFrame:
        passthrough_columns = [
            f"`{name}`" for name in line_items.drop(*LINE_COLUMNS, "periods").columns
        ]
        return flag_rows(self.suite, melt(line_items, passthrough_columns))

    def rejected(self) -> DataFrame:
        """Return the income cells of stale fetches and the invalid cells of fresh ones, unpivoting only their lines."""
        quarantined_batches = self.batches.filter(
            "reason = 'rules' OR reason = 'stale' AND is_stale"
        )
        return rejected_rows(
            self.suite,
            self.lines,
            quarantined_batches,
            fetch_date(),
            flag=self._flagged_cells,
        )

    def accepted(self) -> DataFrame:
        """Return the lines of accepted statements. Each is all-or-nothing; one failing does not block the other two."""
        return _exclude_batches(
            self.lines, self.suite, self.batches.filter("NOT is_accepted")
        )

    def verdicts(self) -> DataFrame:
        """Return one verdict per fetch, including fetches that have no cells and therefore no batch."""
        status_df = self.batches.groupBy(*FETCH_KEY, "status", "reason").agg(
            count_if("is_accepted").alias("statements_landed"),
            F.sum(when(col("is_accepted"), col("row_count"))).alias("cells_landed"),
        )
        return (
            self.fetches.join(status_df, list(FETCH_KEY), "left")
            .withColumn(
                "reason",
                when(col("status").isNull(), "incomplete").otherwise(col("reason")),
            )
            .fillna({"status": "failed", "statements_landed": 0, "cells_landed": 0})
        )


class NewsValidator:
    """Run freshness and rule checks on each raw feed poll, before its articles are merged."""

    def __init__(self, entries: DataFrame, suite: Suite | None = None) -> None:
        self.suite = suite or declared_suites()["news"]
        self.entries = entries
        self.rows = flag_rows(self.suite, entries, parse=with_publish_time)
        self.batches = summarize_batches(self.suite, self.rows)

    def rejected(self) -> DataFrame:
        """Return rejected entries, dated by the poll's latest publish date; an undated poll fails and yields no rows."""
        return rejected_rows(
            self.suite,
            self.rows,
            self.batches.filter("newest_date IS NOT NULL"),
            col("newest_date"),
        )

    def accepted(self) -> DataFrame:
        """Return the entries of polls that are fresh and pass every rule."""
        return _exclude_batches(
            self.entries, self.suite, self.batches.filter("is_stale OR breaks_rules")
        )

    def verdicts(self) -> DataFrame:
        status_df = _with_status(
            self.batches.withColumnsRenamed(
                {"row_count": "entries", "newest_date": "newest_day"}
            ),
            failed={"undated": col("newest_day").isNull()},
            quarantined={"stale": col("is_stale"), "rules": col("breaks_rules")},
        )
        return status_df.select(*FETCH_KEY, "entries", "newest_day", "status", "reason")


def daily_summary(verdicts: Mapping[str, DataFrame], tickers: DataFrame) -> DataFrame:
    """Count tickers per source and day by the status of their latest fetch, plus the listed tickers with no fetch."""
    return (
        union_with_label(verdicts, "source")
        .groupBy("source", fetch_date().alias("run_date"), "ticker")
        .agg(max_by("status", "fetched_at").alias("status"))
        .groupBy("source", "run_date")
        .agg(*[count_if(col("status") == status).alias(status) for status in STATUSES])
        .select(
            "source",
            "run_date",
            tickers.select(count("*")).scalar().alias("total"),
            *STATUSES,
        )
        .withColumn(
            "undelivered", col("total") - sum(col(status) for status in STATUSES)
        )
    )
