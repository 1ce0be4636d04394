"""Search results, company cards and news feeds."""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    translate,
)

from tickerhouse.models.prices import MIN_PRICE
from tickerhouse.operators.relational import all_of, any_of, names_where, top_per_key
from tickerhouse.operators.sequences import with_running_total
from tickerhouse.serving.gold import ARTICLE_COLUMNS


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class Search:
    """Search filters combined with AND: ticker or name substring, exact sector, and maximum share price."""

    text: str | None = None
    sector: str | None = None
    budget: float | None = None

    def matches(self) -> Column:
        """Build the filter predicate. Text matching ignores ASCII case but not accents; the budget ignores currency."""
        filters = []
        if self.text is not None:
            term = _ascii_lower(lit(self.text))
            filters.append(
                any_of(
                    _ascii_lower(col(name)).contains(term)
                    for name in ("ticker", "company_name")
                )
            )
        if self.sector is not None:
            filters.append(col("sector") == self.sector)
        if self.budget is not None:
            filters.append(col("current_price").between(MIN_PRICE, self.budget))
        return all_of(filters)


def search_companies(scored_df: DataFrame, searches: Mapping[str, Search]) -> DataFrame:
    """Run several named searches in one pass and rank each one's matches by descending health score."""
    matched_searches = names_where(
        {name: search.matches() for name, search in searches.items()}
    )
    display_cols = [
        "company_name",
        "sector",
        "current_price",
        "total_score",
        "health_label",
    ]
    results_df = scored_df.select(
        explode(matched_searches).alias("search_name"), "ticker", *display_cols
    )
    ranked_df = with_running_total(
        results_df, ["search_name"], [desc("total_score"), asc("ticker")], lit(1)
    )
    return ranked_df.select(
        "search_name", "ticker", (col("before") + 1).alias("result_rank"), *display_cols
    )


def get_latest_articles(
    staged_df: DataFrame, companies_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each company's latest articles that have a headline and an ID, ranked by ``feed_rank``."""
    valid_df = staged_df.filter(
        col("headline").isNotNull() & col("article_id").isNotNull()
    )
    return (
        top_per_key(
            valid_df,
            ["ticker"],
            [desc("published_at"), asc("article_id")],
            limit,
            "feed_rank",
        )
        .join(companies_df.select("ticker", "company_name"), "ticker")
        .select("ticker", "feed_rank", "company_name", "article_id", *ARTICLE_COLUMNS)
    )


def build_company_cards(
    scored_df: DataFrame,
    prices_df: DataFrame,
    articles_df: DataFrame,
    exchanges_df: DataFrame,
) -> DataFrame:
    """Return key metrics, health score, last close and article count for each scored company.

    ``scored_df`` must include an ``exchange`` column.
    """
    last_close_df = (
        prices_df.filter(col("close_price").isNotNull())
        .groupBy("ticker")
        .agg(
            F.max("trade_date").alias("last_trade_date"),
            max_by("close_price", "trade_date").alias("last_close"),
        )
    )
    news_stats_df = articles_df.groupBy("ticker").agg(
        count("*").alias("articles"), F.max("published_at").alias("last_published_at")
    )
    return (
        scored_df.join(last_close_df, "ticker", "left")
        .join(news_stats_df, "ticker", "left")
        .join(
            exchanges_df.withColumnRenamed("exchange_code", "exchange"),
            "exchange",
            "left",
        )
        .select(
            "ticker",
            "company_name",
            coalesce("exchange_name", "exchange").alias("exchange_name"),
            "currency",
            "current_price",
            "trailing_pe",
            "revenue",
            "trailing_eps",
            "total_score",
            "health_label",
            "last_trade_date",
            "last_close",
            coalesce("articles", lit(0)).alias("articles"),
            "last_published_at",
        )
    )
