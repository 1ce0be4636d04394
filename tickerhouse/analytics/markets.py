"""Returns, risk and chart data from daily prices."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    ln,
    max_by,
    min_by,
    regr_slope,
    sequence,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    try_sum,
    when,
)

from tickerhouse.models.news import ARTICLE_KEY
from tickerhouse.models.prices import BAR_KEY, PRICES, trade_date_window, is_valid_price
from tickerhouse.operators.asof import asof_join
from tickerhouse.operators.relational import all_of

TRADING_DAYS_PER_YEAR = 252
MIN_DAYS_FOR_BETA = 20


def resample_bars(
    daily_bars: DataFrame, grains: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to each grain, skipping bars with any invalid OHLC price. Prices are unadjusted."""
    periods = [
        struct(
            lit(grain).alias("grain"), trunc("trade_date", grain).alias("period_start")
        )
        for grain in grains
    ]
    return (
        daily_bars.filter(all_of(is_valid_price(f"{name}_price") for name in PRICES))
        .select("*", inline(array(*periods)))
        .groupBy("ticker", "grain", "period_start")
        .agg(
            min_by("open_price", "trade_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "trade_date").alias("close_price"),
            try_sum(greatest("volume", lit(0))).alias("volume"),
            count("*").alias("trading_days"),
        )
    )


def compute_risk_metrics(adjusted_prices: DataFrame) -> DataFrame:
    """Compute annualized volatility, the minimum ratio of price to running peak, and beta for each ticker.

    The daily market return is the equal-weighted mean of all tickers' log returns.
    """
    running_peak = F.max("adj_close").over(
        trade_date_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_returns = adjusted_prices.select(
        *BAR_KEY,
        ln("gross_return").alias("own"),
        try_divide("adj_close", running_peak).alias("of_peak"),
    )
    # Small enough to broadcast: one row per trade date.
    market_by_date = broadcast(
        daily_returns.groupBy("trade_date").agg(avg("own").alias("market"))
    )
    market_return = when(col("own").isNotNull(), col("market"))
    has_beta = (count("own") >= MIN_DAYS_FOR_BETA) & (
        F.min(market_return) < F.max(market_return)
    )
    return (
        daily_returns.join(market_by_date, "trade_date", "left")
        .groupBy("ticker")
        .agg(
            count("own").alias("return_days"),
            (stddev_samp("own") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias("volatility"),
            F.min("of_peak").alias("worst_peak_ratio"),
            when(has_beta, regr_slope("own", "market")).alias("beta"),
        )
    )


def compute_sector_returns(
    adjusted_prices: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute daily sector returns using each company's latest sector and market cap before the trade date."""
    returns = adjusted_prices.filter(col("gross_return").isNotNull()).select(
        *BAR_KEY, "gross_return"
    )
    profiles = snapshots.select(
        "ticker", "snapshot_date", "sector", col("market_cap").cast("double")
    )
    weighted_return = F.sum(col("gross_return") * col("market_cap")) / F.sum(
        "market_cap"
    )
    return (
        asof_join(
            returns, profiles, ["ticker"], "trade_date", "snapshot_date", same_day=False
        )
        .filter(col("sector").isNotNull() & (col("market_cap") > 0))
        .groupBy("sector", "trade_date")
        .agg(
            count("*").alias("companies"),
            avg("gross_return").alias("mean_gross_return"),
            weighted_return.alias("weighted_gross_return"),
        )
    )


def _get_nearest_closes(adjusted_prices: DataFrame, tolerance_days: int) -> DataFrame:
    """Return each ticker's nearest closes ``before`` and ``after`` every date within ``tolerance_days`` of a close.

    Each close is exploded into its trade date, the dates before the next close, and earlier dates no other close covers.
    """
    close = struct("trade_date", "adj_close")
    day = col("day")
    trade_date = col("trade_date")
    adjacent_closes = adjusted_prices.withColumns(
        {
            "previous": lag(close).over(trade_date_window()),
            "following": lead(close).over(trade_date_window()),
        }
    )
    first_day = least(
        trade_date,
        greatest(
            date_add("previous.trade_date", tolerance_days + 1),
            date_sub(trade_date, tolerance_days),
        ),
    )
    last_day = least(
        date_sub("following.trade_date", 1), date_add(trade_date, tolerance_days)
    )

    def null_if_outside_tolerance(candidate: Column) -> Column:
        return when(
            F.abs(datediff(candidate["trade_date"], day)) <= tolerance_days, candidate
        )

    return adjacent_closes.withColumn(
        "day", explode(sequence(first_day, last_day))
    ).select(
        "ticker",
        "day",
        null_if_outside_tolerance(
            when(trade_date < day, close).otherwise(col("previous"))
        ).alias("before"),
        null_if_outside_tolerance(
            when(trade_date > day, close).otherwise(col("following"))
        ).alias("after"),
    )


def compute_event_returns(
    articles: DataFrame, adjusted_prices: DataFrame, tolerance_days: int = 7
) -> DataFrame:
    """Compute the gross return from the last close before each article's publication date to the first close after it."""
    return (
        articles.filter(col("article_id").isNotNull())
        .withColumn("day", col("published_at").cast("date"))
        .join(
            _get_nearest_closes(adjusted_prices, tolerance_days),
            ["ticker", "day"],
            "left",
        )
        .select(
            *ARTICLE_KEY,
            "published_at",
            col("before.trade_date").alias("before_date"),
            col("after.trade_date").alias("after_date"),
            try_divide("after.adj_close", "before.adj_close").alias("gross_return"),
        )
    )
