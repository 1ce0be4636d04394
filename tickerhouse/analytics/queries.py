"""Queries that analyse prices, filings, sectors and news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerhouse.analytics import coverage, filings, markets, sectors
from tickerhouse.models import financials
from tickerhouse.models.prices import BAR_KEY
from tickerhouse.models.warehouse import Warehouse
from tickerhouse.runtime import scratch_folder
from tickerhouse.sources.raw import read_raw


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing prices adjusted for later stock splits, so that charts and returns are continuous."""
    adjusted_prices = Warehouse.of(spark, data_dir).adjusted_prices()
    return adjusted_prices.select(
        *BAR_KEY, "close_price", "split_factor", "adj_close", "gross_return"
    )


def price_chart_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly bars for long-range charts."""
    return markets.resample_bars(Warehouse.of(spark, data_dir).prices())


def price_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's volatility, maximum drawdown (as a price-to-peak ratio) and beta over its full history."""
    return markets.compute_risk_metrics(Warehouse.of(spark, data_dir).adjusted_prices())


def sector_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-weighted and market-cap-weighted daily sector returns without look-ahead bias."""
    warehouse = Warehouse.of(spark, data_dir)
    return markets.compute_sector_returns(
        warehouse.adjusted_prices(), warehouse.snapshots()
    )


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock's return around each article's publication date."""
    warehouse = Warehouse.of(spark, data_dir)
    return markets.compute_event_returns(
        warehouse.article_times(), warehouse.adjusted_prices()
    )


def filing_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total debt, margins, leverage, liquidity and year-over-year growth from filings."""
    return filings.compute_ratios(
        Warehouse.of(spark, data_dir).years(filings.RATIO_LABELS)
    )


def trailing_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month revenue and its year-over-year growth."""
    return filings.trailing_revenue(
        financials.melt(read_raw(spark, data_dir, "statement_lines"))
    )


def filing_health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine health metrics from filings rather than from the vendor's ratios."""
    warehouse = Warehouse.of(spark, data_dir)
    quarterly_revenue = trailing_revenue_growth(spark, data_dir)
    return filings.compute_health_metrics(
        warehouse.companies(), warehouse.years(filings.RATIO_LABELS), quarterly_revenue
    )


def health_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time health scores for each company and snapshot date."""
    warehouse = Warehouse.of(spark, data_dir)
    return filings.compute_score_history(
        warehouse.metrics(), warehouse.raw.read("statement_lines")
    )


def sector_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize financial health by industry, by sector and for the whole market."""
    return sectors.summarize_health(Warehouse.of(spark, data_dir).scored_companies())


def sector_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each company against its sector peers on each scored ratio."""
    return sectors.rank_within_sector(Warehouse.of(spark, data_dir).companies())


def approx_sector_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the scored ratios per sector, for evaluating the fixed scoring thresholds."""
    return sectors.estimate_ratio_percentiles(Warehouse.of(spark, data_dir).metrics())


def ticker_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of tickers that share articles."""
    return coverage.compute_co_mentions(read_raw(spark, data_dir, "news_entries"))


def co_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's centrality in the news co-mention graph."""
    return coverage.centrality(read_raw(spark, data_dir, "news_entries"))


def article_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same article across edits that changed the id or the link, but not both at once."""
    return coverage.group_linked_articles(read_raw(spark, data_dir, "news_entries"))


def approx_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HyperLogLog sketches and use them to estimate distinct articles and tickers per period."""
    sketch_table = coverage.get_sketch_table(spark, scratch_folder(spark, "sketches"))
    sketch_table.append(
        coverage.build_daily_sketches(read_raw(spark, data_dir, "news_entries"))
    )
    return coverage.estimate_distinct_counts(sketch_table.read())
