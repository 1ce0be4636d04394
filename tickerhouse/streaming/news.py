"""Streaming jobs that build article tables and article counts from feed polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from tickerhouse.functions.dates import window_start
from tickerhouse.lake import schemas
from tickerhouse.lake.partitioning import by_day, by_month
from tickerhouse.lake.table import greatest
from tickerhouse.models.news import (
    ARTICLE_KEY,
    parse_entries,
    rename_to_silver_columns,
    with_article_id,
    with_publish_time,
)
from tickerhouse.quality.rules import Rule, Suite
from tickerhouse.quality.validation import split_rows
from tickerhouse.runtime import cached, run_concurrently
from tickerhouse.sources import feeds
from tickerhouse.sources.raw import FETCH_KEY, RawTables
from tickerhouse.streaming.base import StreamJob

_BY_PUBLISH_DAY = by_day("published_at", "publish_day")
# The fields required to key and partition an entry in the article table.
_REQUIRED_FIELDS_SUITE = Suite(
    FETCH_KEY,
    ("item_pos",),
    (
        Rule("not_null", "article_id"),
        Rule("not_null", "published", read_from="published_at"),
    ),
)


def _deduplicate_articles(articles_df: DataFrame) -> DataFrame:
    version = struct(
        *[
            name
            for name in articles_df.columns
            if name not in (*ARTICLE_KEY, "first_fetched_at")
        ]
    )
    return (
        articles_df.groupBy(*ARTICLE_KEY)
        .agg(
            F.min("first_fetched_at").alias("first_fetched_at"),
            max_by(version, struct("last_fetched_at", "item_pos")).alias("latest"),
        )
        .select(*ARTICLE_KEY, "first_fetched_at", "latest.*")
    )


class ArticleStream(StreamJob):
    """Maintains the latest version of each article per ticker, with its first and last fetch times."""

    raw_tables = ("news_entries",)

    def define_tables(self) -> None:
        schema = f"{schemas.ARTICLES}, first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz, item_pos int"
        self.output = self._table(
            "articles", schema, ARTICLE_KEY, _BY_PUBLISH_DAY, _deduplicate_articles
        )

    def update(self, batch_df: DataFrame) -> None:
        fetch_time_cols = {
            "first_fetched_at": col("fetched_at"),
            "last_fetched_at": col("fetched_at"),
        }
        with cached(with_article_id(with_publish_time(batch_df))) as entries_df:
            valid_df, rejected_df = split_rows(_REQUIRED_FIELDS_SUITE, entries_df)
            run_concurrently(
                self.spark,
                lambda: self.output.upsert(
                    rename_to_silver_columns(valid_df).withColumns(fetch_time_cols)
                ),
                lambda: self._quarantine("news", rejected_df),
            )

    def read(self) -> DataFrame:
        return self.output.read().drop("item_pos")


class FeedDocumentStream(StreamJob):
    """Parses raw RSS documents and maintains the latest version of each article per ticker."""

    raw_tables = ("news_feeds",)
    _ARRIVAL_ORDER = ("fetched_at", "feed_id", "item_pos")

    def define_tables(self) -> None:
        schema = """
            ticker string, article_id string, headline string, source_link string, summary string,
            published_at timestamp_ntz, fetched_at timestamp_ntz, feed_id bigint, item_pos int"""
        keep_latest = greatest(ARTICLE_KEY, self._ARRIVAL_ORDER)
        self.output = self._table(
            "articles", schema, ARTICLE_KEY, _BY_PUBLISH_DAY, keep_latest
        )

    def update(self, batch_df: DataFrame) -> None:
        with cached(feeds.with_items(batch_df)) as documents_df:
            entries_df = with_article_id(feeds.explode_feed_items(documents_df)).dropna(
                subset=["article_id", "published_at"]
            )
            rejected_df = feeds.find_documents_without_items(documents_df).withColumns(
                {
                    "failed_expectation": lit("expect_feed_to_have_items"),
                    "failed_column": lit("xml"),
                }
            )
            run_concurrently(
                self.spark,
                lambda: self.output.upsert(rename_to_silver_columns(entries_df)),
                lambda: self._quarantine("news_feeds", rejected_df),
            )

    def read(self) -> DataFrame:
        return self.output.read().drop(*self._ARRIVAL_ORDER)


class NewsVolumeStream(StreamJob):
    """Counts distinct articles per ticker and four-hour window of publish time.

    A state table tracks the articles in each window; only windows affected by a micro-batch are recounted.
    """

    raw_tables = ("news_entries",)
    _WINDOW_HOURS = 4
    _WINDOW_KEY = ("ticker", "window_start")

    def define_tables(self) -> None:
        window_schema = "ticker string, window_start timestamp_ntz"
        keys = (*self._WINDOW_KEY, "article_id")
        self.seen = self._table(
            "window_articles",
            f"{window_schema}, article_id string, published_at timestamp_ntz",
            keys,
            by_day("window_start", "day"),
            greatest(keys, ["published_at"]),
        )
        counts_schema = (
            f"{window_schema}, articles bigint, last_published_at timestamp_ntz"
        )
        self.output = self._table(
            "news_volume", counts_schema, self._WINDOW_KEY, by_month("window_start")
        )

    def rows(self, raw: RawTables) -> DataFrame:
        return super().rows(raw).select("ticker", "id", "link", "published")

    def update(self, batch_df: DataFrame) -> None:
        # Overlapping polls yield exact duplicates in these columns, so deduplicating drops most rows before
        # timestamp parsing.
        entries_df = parse_entries(batch_df.distinct()).filter(
            col("article_id").isNotNull()
        )
        window_start_col = window_start(col("published_at"), self._WINDOW_HOURS)
        with cached(
            entries_df.withColumn("window_start", window_start_col).select(
                *self.seen.columns
            )
        ) as articles_df:
            self.seen.upsert(articles_df)
            affected_windows_df = articles_df.select(*self._WINDOW_KEY).distinct()
            self.output.upsert(
                self.seen.read_matching(affected_windows_df)
                .groupBy(*self._WINDOW_KEY)
                .agg(
                    count("*").alias("articles"),
                    F.max("published_at").alias("last_published_at"),
                )
            )
