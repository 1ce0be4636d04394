"""Daily price bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lead,
    lit,
    product,
    try_divide,
    when,
)

from tickerhouse.functions.numbers import is_finite
from tickerhouse.operators.relational import latest_per_key

BAR_KEY = ("ticker", "trade_date")
PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume", "dividends", "stock_splits")
MIN_PRICE = 0.01


def trade_date_window() -> WindowSpec:
    """Return a per-ticker window ordered by trade date. One bar per day keeps partition sizes bounded."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def is_valid_price(price_col: str) -> Column:
    """Return whether a price is finite and at least one cent."""
    return is_finite(price_col) & (col(price_col) >= MIN_PRICE)


def current_bars(bars: DataFrame) -> DataFrame:
    """Return the most recently fetched bar per ticker and trade date."""
    return latest_per_key(bars, BAR_KEY)


def stage_bars(bars: DataFrame) -> DataFrame:
    """Rename the price columns to match the silver schema."""
    return bars.withColumnsRenamed({name: f"{name}_price" for name in PRICES})


def silver_prices(bars: DataFrame) -> DataFrame:
    """Build the silver price table from raw bars."""
    return stage_bars(current_bars(bars)).drop("fetched_at")


def coverage(bars: DataFrame) -> DataFrame:
    """Return the earliest fetch time and latest trade date per ticker."""
    return bars.groupBy("ticker").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("trade_date").alias("last_saved_date"),
    )


def combine_coverage(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two ``coverage`` results into one row per ticker."""
    return (
        existing.unionByName(incoming)
        .groupBy("ticker")
        .agg(
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_saved_date").alias("last_saved_date"),
        )
    )


def adjust_for_splits(staged: DataFrame) -> DataFrame:
    """Keep silver bars with a valid close and add ``split_factor``, ``adj_close`` and ``gross_return``.

    A split is still applied if its bar is dropped for having an invalid close.
    """
    date_desc_window = Window.partitionBy("ticker").orderBy(desc("trade_date"))
    split_ratio = when(
        is_finite("stock_splits") & (col("stock_splits") > 0), col("stock_splits")
    )
    cumulative_factor = product(split_ratio).over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        staged.withColumn("split_factor", coalesce(cumulative_factor, lit(1.0)))
        .filter(is_valid_price("close_price"))
        .withColumn("adj_close", try_divide("close_price", "split_factor"))
        .withColumn(
            "gross_return",
            try_divide("adj_close", lead("adj_close").over(date_desc_window)),
        )
    )
