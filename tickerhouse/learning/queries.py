"""Queries that train a model on the raw tables and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerhouse.learning import anomalies, labels, peers, sentiment
from tickerhouse.models import financials, prices
from tickerhouse.models.warehouse import Warehouse
from tickerhouse.runtime import scratch_folder
from tickerhouse.sources.raw import RawTables, read_raw


def _classify_articles(raw: RawTables) -> DataFrame:
    model_path = scratch_folder(raw.spark, "sentiment-model")
    return sentiment.learn_and_classify(
        raw.read("news_entries"), raw.read("article_labels"), model_path
    )


def news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's sentiment with a model trained on reader labels, excluding the holdout set."""
    return _classify_articles(RawTables(spark, data_dir)).select(
        "article_id", "label_use", "predicted", "confidence"
    )


def sentiment_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment model's accuracy against reader labels on the holdout set."""
    return sentiment.evaluate_holdout(_classify_articles(RawTables(spark, data_dir)))


def ticker_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate news sentiment by ticker and day."""
    warehouse = Warehouse.of(spark, data_dir)
    return sentiment.aggregate_daily_sentiment(
        warehouse.article_times(), _classify_articles(warehouse.raw)
    )


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into eight clusters by their fundamentals, regardless of sector."""
    return peers.cluster_by_fundamentals(Warehouse.of(spark, data_dir).companies())


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's top five peers by daily return correlation over the last 60 trading days."""
    return peers.find_most_correlated(Warehouse.of(spark, data_dir).prices())


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current bars that pass all data quality rules but are outliers for their ticker, such as prices in cents."""
    return anomalies.find_anomalies(
        prices.current_bars(read_raw(spark, data_dir, "price_bars"))
    )


def statement_label_mapping(
    spark: SparkSession, data_dir: str, table: str = "statement_lines"
) -> DataFrame:
    """Map each statement label to the canonical label of its line item."""
    return labels.learn_label_mapping(read_raw(spark, data_dir, table))


def harmonized_financials(
    spark: SparkSession, data_dir: str, table: str = "statement_lines"
) -> DataFrame:
    """Pivot yearly financials after canonicalizing labels, so that more companies are covered."""
    lines = read_raw(spark, data_dir, table)
    return financials.yearly_financials(
        labels.with_canonical_labels(lines, labels.learn_label_mapping(lines))
    )


def reworded_label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``statement_label_mapping`` for the companies that use non-standard labels."""
    return statement_label_mapping(spark, data_dir, "reworded_lines")


def reworded_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``harmonized_financials`` for the companies that use non-standard labels."""
    return harmonized_financials(spark, data_dir, "reworded_lines")
