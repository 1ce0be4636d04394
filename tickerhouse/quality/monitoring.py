"""Monitoring reports on missing, duplicate and revised source data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    lag,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tickerhouse.functions.numbers import nan_as_null
from tickerhouse.models.financials import LINE_KEY, STATEMENTS, cell_priority_order
from tickerhouse.models.news import ARTICLE_KEY
from tickerhouse.models.prices import BAR_KEY, BAR_VALUES, trade_date_window
from tickerhouse.operators.relational import (
    compare_by_key,
    first_per_key,
    join_on_keys,
    matching,
    names_where,
    union_all,
)
from tickerhouse.operators.sequences import with_adjacent_value
from tickerhouse.quality.rules import declared_suites
from tickerhouse.runtime import materialize

_FILING_UNIT_MULTIPLIER = 1_000_000


def audit_ticker_list(
    ticker_list: DataFrame, source_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return each known ticker's listing count, last fetch time and status: active, silent (no data) or unlisted."""
    occurrences = union_all(
        [ticker_list, *(df.select("ticker", "fetched_at") for df in source_dfs)]
    )
    status = when(col("listings") == 0, "unlisted").when(
        col("last_fetched_at").isNull(), "silent"
    )
    return (
        occurrences.groupBy("ticker")
        .agg(
            count_if(col("fetched_at").isNull()).alias("listings"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .withColumn("status", status.otherwise("active"))
    )


def check_completeness(
    tickers: DataFrame, bars: DataFrame, lines: DataFrame, entries: DataFrame
) -> DataFrame:
    """Report whether each listed ticker has prices and news, and which statements its latest filing is missing."""

    def flag_present_tickers(df: DataFrame, flag_column: str) -> DataFrame:
        return df.select("ticker").distinct().withColumn(flag_column, lit(True))

    latest_fetches = {
        name: F.max(when(col("statement") == name, col("fetched_at")))
        for name in STATEMENTS
    }
    statement_flags = lines.groupBy("ticker").agg(
        *[
            (ts == F.max("fetched_at")).alias(name)
            for name, ts in latest_fetches.items()
        ]
    )
    missing = names_where({name: ~col(name) for name in STATEMENTS})
    return (
        tickers.join(flag_present_tickers(bars, "has_prices"), "ticker", "left")
        .join(flag_present_tickers(entries, "has_news"), "ticker", "left")
        .join(statement_flags, "ticker", "left")
        .fillna(False)
        .select("ticker", "has_prices", "has_news", missing.alias("missing_statements"))
        .withColumn(
            "is_complete",
            col("has_prices") & col("has_news") & (size("missing_statements") == 0),
        )
    )


def value_coverage(lines: DataFrame) -> DataFrame:
    """Count the populated cells per fetch and statement, and check them against the suite's not-null threshold."""
    suite = declared_suites()["financials"]
    values = coalesce(col("periods.value"), array())
    populated = F.filter(values, lambda value: nan_as_null(value).isNotNull())
    counts = lines.select(
        *LINE_KEY, size(values).alias("cells"), size(populated).alias("present")
    ).distinct()
    missing_count = col("cells") - col("present")
    failed = suite.rule("value_not_null").batch_fails(missing_count, col("cells"))
    return (
        counts.groupBy(*suite.batch_keys)
        .agg(F.sum("cells").alias("cells"), F.sum("present").alias("present"))
        .withColumns(
            {
                "present_share": try_divide("present", "cells"),
                "passed": ~failed,
                "bad_cells": when(failed, missing_count).otherwise(0),
            }
        )
    )


def find_trading_gaps(bars: DataFrame) -> DataFrame:
    """Find each ticker's ranges of missing trading days. A trading day is a date on which any ticker has a bar."""
    ticker_dates = bars.select(*BAR_KEY).distinct()
    # collect_set is safe here: its size is bounded by the calendar, regardless of the number of bars.
    dates = ticker_dates.agg(sort_array(collect_set("trade_date")).alias("dates"))
    calendar = dates.select(
        "dates", posexplode("dates").alias("number", "trade_date")
    ).select(
        "trade_date",
        "number",
        get("dates", col("number") - 1).alias("day_before"),
        get("dates", col("number") + 1).alias("day_after"),
    )
    missing_days = col("number") - lag("number").over(trade_date_window()) - 1
    return (
        ticker_dates.join(broadcast(calendar), "trade_date")
        .select(
            "ticker",
            lag("day_after").over(trade_date_window()).alias("gap_start"),
            col("day_before").alias("gap_end"),
            missing_days.cast("bigint").alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def find_bar_revisions(bars: DataFrame) -> DataFrame:
    """Find bars whose values changed since their previous fetch, and list the changed columns."""
    refetched_keys = (
        bars.groupBy(*BAR_KEY)
        .agg((F.min("fetched_at") < F.max("fetched_at")).alias("again"))
        .filter("again")
    )
    versions = matching(bars, refetched_keys, BAR_KEY).distinct()
    with_previous = with_adjacent_value(
        versions, BAR_KEY, "fetched_at", struct("fetched_at", *BAR_VALUES), "previous"
    )
    changed_columns = names_where(
        {name: ~col(name).eqNullSafe(col(f"previous.{name}")) for name in BAR_VALUES}
    )
    return (
        with_previous.filter(col("previous").isNotNull())
        .select(
            *BAR_KEY,
            "fetched_at",
            col("previous.fetched_at").alias("previous_fetched_at"),
            changed_columns.alias("changed_columns"),
            col("previous.close").alias("old_close"),
            col("close").alias("new_close"),
        )
        .filter(size("changed_columns") > 0)
    )


def find_restatements(cells: DataFrame) -> DataFrame:
    """Find statement values that changed since the previous fetch of the same label and period."""
    keys = ["ticker", "statement", "label", "period"]
    cells = cells.dropna(subset=keys)
    conflicting_keys = (
        cells.groupBy(*keys)
        .agg((F.min("value") != F.max("value")).alias("varies"))
        .filter("varies")
    )
    deduplicated = first_per_key(
        matching(cells, conflicting_keys, keys),
        [*keys, "fetched_at"],
        cell_priority_order(),
    )
    versions = materialize(
        deduplicated.select(*keys, "fetched_at", "value"), "disputed"
    )
    return (
        with_adjacent_value(
            versions, keys, "fetched_at", struct("fetched_at", "value"), "previous"
        )
        .filter(col("previous.value") != col("value"))
        .select(
            *keys,
            "fetched_at",
            col("previous.fetched_at").alias("previous_fetched_at"),
            col("previous.value").alias("old_value"),
            col("value").alias("new_value"),
        )
    )


def quarantine_outcomes(rejected: DataFrame, bars: DataFrame) -> DataFrame:
    """Count rejected bars by outcome: still current, superseded by another rejected bar, or superseded by a valid one."""
    rejected = rejected.select(
        *BAR_KEY, "fetched_at", "failed_expectation", "failed_column"
    ).distinct()
    latest = bars.groupBy(*BAR_KEY).agg(F.max("fetched_at").alias("newest"))
    latest_rejected = rejected.groupBy(*BAR_KEY).agg(
        F.max("fetched_at").alias("newest_rejected")
    )
    is_current = col("fetched_at") == col("newest")
    is_corrected = col("newest_rejected") < col("newest")
    return (
        join_on_keys(rejected, latest_rejected.join(latest, list(BAR_KEY)), BAR_KEY)
        .groupBy("ticker", "failed_expectation", "failed_column")
        .agg(
            count("*").alias("quarantined"),
            count_if(is_current).alias("still_current"),
            count_if(~is_current & ~is_corrected).alias("replaced_bad"),
            count_if(is_corrected).alias("healed"),
        )
    )


def find_conflicting_article_keys(daily_articles: DataFrame) -> DataFrame:
    """Find bronze news keys that are null or duplicated across days, violating the article table's key constraint."""
    return (
        daily_articles.groupBy(*ARTICLE_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("published_at").alias("first_published_at"),
            F.max("published_at").alias("last_published_at"),
        )
        .filter((col("copies") > 1) | col("article_id").isNull())
    )


def find_rows_behind_watermark(
    stored_df: DataFrame, full_df: DataFrame, keys: Sequence[str], watermark_column: str
) -> DataFrame:
    """Count, per ticker, the rows of a full refresh that no incremental load of ``stored_df`` will insert or update."""
    stored_df = materialize(stored_df, "stored")
    value_columns = [name for name in full_df.columns if name not in keys]
    watermark = stored_df.select(F.max(watermark_column)).scalar()
    return (
        compare_by_key(
            full_df.filter(col(watermark_column) <= watermark),
            stored_df,
            keys,
            value_columns,
        )
        .filter(col("change") != "unchanged")
        .groupBy("ticker")
        .agg(
            count_if(col("change") == "inserted").alias("missing_rows"),
            count_if(col("change") == "updated").alias("outdated_rows"),
        )
    )


def reconcile_revenue(companies: DataFrame, annual_financials: DataFrame) -> DataFrame:
    """Compare vendor revenue with the latest filed revenue, which is reported in millions and rescaled to match."""
    vendor_df = companies.select("ticker", col("revenue").alias("vendor_revenue"))
    revenue_year = when(col("total_revenue").isNotNull(), col("fiscal_year"))
    filed_df = annual_financials.groupBy("ticker").agg(
        F.max(revenue_year).alias("fiscal_year"),
        (max_by("total_revenue", revenue_year) * _FILING_UNIT_MULTIPLIER).alias(
            "filed_revenue"
        ),
    )
    has_vendor_revenue = col("vendor_revenue").isNotNull()
    has_filed_revenue = col("filed_revenue").isNotNull()
    coverage = (
        when(has_vendor_revenue & has_filed_revenue, "both")
        .when(has_vendor_revenue, "vendor_only")
        .when(has_filed_revenue, "filing_only")
        .otherwise("neither")
    )
    return vendor_df.join(filed_df, "ticker", "full").withColumns(
        {
            "revenue_ratio": try_divide("vendor_revenue", "filed_revenue"),
            "coverage": coverage,
        }
    )
