"""Build the gold fact tables for the price chart and the news feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    min_by,
    sort_array,
    struct,
    timestamp_diff,
)

from tickerhouse.functions.dates import EPOCH, time_literal
from tickerhouse.lake.layout import Lake
from tickerhouse.models.news import has_article_id
from tickerhouse.models.prices import BAR_KEY, adjust_for_splits, trade_date_window
from tickerhouse.operators.rolling import with_rolling_range, with_rolling_sums
from tickerhouse.runtime import run_concurrently

ARTICLE_COLUMNS = ("headline", "summary", "source_name", "source_link", "published_at")
# 52 weeks plus the current day.
_DAYS_IN_RANGE = 365


def build_price_chart(staged_prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return split-adjusted closes with moving averages, the 52-week range, and the company's name and currency."""
    daily_prices = with_rolling_range(
        adjust_for_splits(staged_prices),
        ["ticker"],
        "trade_date",
        "adj_close",
        _DAYS_IN_RANGE,
    )
    return (
        with_rolling_sums(daily_prices, trade_date_window(), "adj_close", [10, 50, 200])
        .join(companies.select("ticker", "company_name", "currency"), "ticker", "left")
        .select(
            *BAR_KEY,
            "company_name",
            "currency",
            "close_price",
            "adj_close",
            (col("sum_50") / 50).alias("average_50"),
            (col("sum_200") / 200).alias("average_200"),
            col("highest").alias("high_52w"),
            col("lowest").alias("low_52w"),
        )
    )


def deduplicate_articles(staged_news: DataFrame) -> DataFrame:
    """Return the latest published version of each article, with a sorted array of all its tickers.

    Ties are broken by ticker in ascending order. The array size is bounded, with at most one entry per company.
    """
    age = timestamp_diff("MICROSECOND", col("published_at"), time_literal(EPOCH))
    return (
        staged_news.filter(has_article_id())
        .groupBy("article_id")
        .agg(
            min_by(struct(*ARTICLE_COLUMNS), struct(age, "ticker")).alias("latest"),
            sort_array(collect_list("ticker")).alias("tickers"),
            count("*").alias("ticker_count"),
        )
        .select("article_id", "latest.*", "tickers", "ticker_count")
    )


def replace_gold_facts(lake: Lake) -> None:
    """Rebuild both fact tables from a lake's silver tables. A stock split restates a ticker's entire price history."""
    chart = build_price_chart(
        lake["stg_stock_prices"].read(), lake["mart_company"].read()
    )
    articles = deduplicate_articles(lake["stg_news"].read())
    run_concurrently(
        lake.spark,
        lambda: lake["mart_price_history"].replace(chart),
        lambda: lake["mart_news"].replace(articles),
    )
