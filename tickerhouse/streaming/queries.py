"""Queries that replay the raw tables through a streaming job and return its final output table.

The fetches are streamed in place in several batches, each with its own checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerhouse.runtime import scratch_folder
from tickerhouse.sources.raw import RawTables
from tickerhouse.streaming.base import StreamJob
from tickerhouse.streaming.companies import (
    CompanyHistoryStream,
    FinancialsStream,
    HealthScoreStream,
)
from tickerhouse.streaming.news import (
    ArticleStream,
    FeedDocumentStream,
    NewsVolumeStream,
)
from tickerhouse.streaming.outages import OutageStream
from tickerhouse.streaming.prices import PriceStream

DEFAULT_DELIVERY_CUTOFFS = (datetime(2026, 3, 5), datetime(2026, 3, 13))


def replay_stream(
    job_class: type[StreamJob],
    raw: RawTables,
    cutoffs: Sequence[datetime] = DEFAULT_DELIVERY_CUTOFFS,
) -> DataFrame:
    """Run a new instance of a streaming job over all fetches, split into batches at ``cutoffs``."""
    job = job_class(raw.spark, scratch_folder(raw.spark, "stream"))
    job.replay(raw.split_at(cutoffs))
    return job.read()


def stream_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each streamed price bar and return the latest valid bar per ticker and day."""
    return replay_stream(PriceStream, RawTables(spark, data_dir))


def stream_news_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed feed entries into the article table; a redelivered article replaces the stored one."""
    return replay_stream(ArticleStream, RawTables(spark, data_dir))


def stream_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the article table from streamed RSS documents, quarantining invalid feeds."""
    return replay_stream(FeedDocumentStream, RawTables(spark, data_dir))


def stream_news_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct articles per ticker and four-hour window of publish time, deduplicating overlapping polls."""
    return replay_stream(NewsVolumeStream, RawTables(spark, data_dir))


def stream_financials_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build yearly financials from streamed statement lines, applying restatements and line deletions."""
    return replay_stream(FinancialsStream, RawTables(spark, data_dir))


def stream_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 company history from streamed snapshots, correcting it for late arrivals."""
    return replay_stream(CompanyHistoryStream, RawTables(spark, data_dir))


def stream_health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health scores from two independent streams: company snapshots and filings."""
    return replay_stream(HealthScoreStream, RawTables(spark, data_dir))


def stream_fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and resolved outage alerts for consecutive fetch failures per ticker and source."""
    return replay_stream(OutageStream, RawTables(spark, data_dir))
