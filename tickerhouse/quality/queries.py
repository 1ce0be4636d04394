"""Queries that validate raw fetches, quarantine rejected rows, and report on data quality."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least

from tickerhouse.lake import landing
from tickerhouse.lake.layout import create_scratch_lake
from tickerhouse.models import financials, news, prices
from tickerhouse.models.company import SNAPSHOT_KEY
from tickerhouse.models.warehouse import Warehouse
from tickerhouse.operators.relational import union_with_label
from tickerhouse.quality import monitoring, validation
from tickerhouse.quality.profile import profile_columns
from tickerhouse.quality.rules import Rule, declared_suites
from tickerhouse.quality.verdicts import (
    FilingValidator,
    NewsValidator,
    PriceValidator,
    SnapshotValidator,
)
from tickerhouse.runtime import cached, run_concurrently, utc_now
from tickerhouse.sources.raw import DEFAULT_CUTOFFS, FETCH_KEY, RawTables, read_raw

_SOURCE_TABLES = ("price_bars", "company_info", "statement_lines", "news_entries")
_FAILURE_COLUMNS = (
    "failed_expectation",
    "failed_column",
    "quarantine_date",
    "quarantined_at",
)


def _prepare_validation_inputs(raw: RawTables) -> dict[str, DataFrame]:
    """Return each source's rows in the schema that its rule suite expects."""
    return {
        "stock_prices": raw.read("price_bars"),
        "company_info": raw.read("company_info"),
        "financials": financials.melt(raw.read("statement_lines")),
        "news": news.with_publish_time(raw.read("news_entries")),
    }


def _quarantine_and_read(
    source: str, rejected: DataFrame, *output_columns: str
) -> DataFrame:
    lake = create_scratch_lake(rejected.sparkSession)
    landing.quarantine(lake, source, rejected, utc_now())
    return (
        lake.quarantine(source)
        .read()
        .select(*FETCH_KEY, *output_columns, *_FAILURE_COLUMNS)
    )


def quarantine_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stale and invalid price fetches, with the failure reason for each bar."""
    rejected = PriceValidator(read_raw(spark, data_dir, "price_bars")).rejected()
    return _quarantine_and_read(
        "stock_prices", rejected, "trade_date", *prices.BAR_VALUES
    )


def quarantine_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine company snapshots that are missing identifiers, classification or a valid price."""
    rejected = SnapshotValidator(read_raw(spark, data_dir, "company_info")).rejected()
    return _quarantine_and_read(
        "company_info",
        rejected,
        "symbol",
        "exchange",
        "sector",
        "industry",
        "current_price",
    )


def quarantine_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the income statement cells of stale filings, and cells with an invalid label or confidence."""
    rejected = FilingValidator(read_raw(spark, data_dir, "statement_lines")).rejected()
    output_columns = [
        "statement",
        "line_no",
        "period_pos",
        "label",
        "confidence",
        "period",
        "value",
    ]
    return _quarantine_and_read("financials", rejected, *output_columns)


def quarantine_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stale feed polls, and entries with no title, no parseable timestamp or a duplicate link."""
    rejected = NewsValidator(read_raw(spark, data_dir, "news_entries")).rejected()
    return _quarantine_and_read(
        "news", rejected, "item_pos", "id", "title", "link", "published"
    )


def publish_quarantine(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
    reject_per_bar: bool = True,
) -> DataFrame:
    """Incrementally quarantine rejected rows from all four sources, and read them through the unified SQL view.

    If ``reject_per_bar`` is true, the high-low rule rejects only the violating bars rather than their entire fetch.
    """
    lake, now = create_scratch_lake(spark), utc_now()
    validators: dict[str, Callable[[RawTables], DataFrame]] = {
        "stock_prices": lambda load: PriceValidator(load.read("price_bars")).rejected(
            reject_per_bar
        ),
        "company_info": lambda load: SnapshotValidator(
            load.read("company_info")
        ).rejected(),
        "financials": lambda load: FilingValidator(
            load.read("statement_lines")
        ).rejected(),
        "news": lambda load: NewsValidator(load.read("news_entries")).rejected(),
    }

    def quarantine_source(source: str) -> None:
        for load in RawTables(spark, data_dir).split_at(cutoffs):
            landing.quarantine(lake, source, validators[source](load), now)

    run_concurrently(
        spark, *[functools.partial(quarantine_source, source) for source in validators]
    )
    keys = (
        "source",
        *FETCH_KEY,
        "trade_date",
        "statement",
        "line_no",
        "period_pos",
        "item_pos",
    )
    output_columns = ("close", "symbol", "value", "title", "source_name")
    return spark.table(lake.publish_quarantine()).select(
        *keys, *output_columns, *_FAILURE_COLUMNS
    )


def gated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the price fetches that pass validation into silver, and quarantine the rest."""
    lake = create_scratch_lake(spark)
    validator = PriceValidator(read_raw(spark, data_dir, "price_bars"))
    with cached(validator.batches):
        run_concurrently(
            spark,
            lambda: landing.quarantine(
                lake, "stock_prices", validator.rejected(), utc_now()
            ),
            lambda: lake["stg_gated_prices"].upsert(
                prices.stage_bars(validator.accepted())
            ),
        )
    return lake["stg_gated_prices"].read()


def rule_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each declared rule fails across all batches of the four sources."""
    inputs = _prepare_validation_inputs(RawTables(spark, data_dir))
    suites = declared_suites()
    return union_with_label(
        {
            source: validation.rule_report(suite, inputs[source])
            for source, suite in suites.items()
        },
        "source",
    )


def failed_batch_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the failed rules per batch, to trace failures in the suite report back to their fetches."""
    inputs = _prepare_validation_inputs(RawTables(spark, data_dir))
    suites = declared_suites()
    return union_with_label(
        {
            source: validation.failed_rules(suite, inputs[source])
            for source, suite in suites.items()
        },
        "source",
    )


def batch_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data age of each price, filing and news fetch, and whether it exceeds the source's freshness limit."""
    inputs = _prepare_validation_inputs(RawTables(spark, data_dir))
    suites = declared_suites()
    reports = {
        source: validation.freshness(suites[source], inputs[source])
        for source in ("stock_prices", "news")
    }
    income_report = validation.freshness(
        suites["financials"], inputs["financials"].filter(col("statement") == "income")
    )
    filings = read_raw(spark, data_dir, "statement_lines").select(*FETCH_KEY).distinct()
    return union_with_label(
        reports
        | {
            "financials": filings.join(
                income_report.drop("statement"), list(FETCH_KEY), "left"
            )
        },
        "source",
    )


def statement_value_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each statement against the not-null threshold, before empty cells are dropped."""
    return monitoring.value_coverage(read_raw(spark, data_dir, "statement_lines"))


def custom_rule_violations(
    spark: SparkSession, data_dir: str, *rules: Rule
) -> DataFrame:
    """Return each bar's violations of the declared column rules and the custom ``rules``.

    If no custom rules are given, check that open and close lie between low and high. Rules are deduplicated by name.
    """
    low, high = col("low"), col("high")
    ohlc_rule = Rule(
        "ohlc_consistency",
        offends=(low > least("open", "close")) | (high < greatest("open", "close")),
    )
    suite = declared_suites()["stock_prices"].without_rule(ohlc_rule.name)
    for rule in rules or [ohlc_rule]:
        suite = suite.with_rule(rule)
    return validation.violations(suite, read_raw(spark, data_dir, "price_bars"))


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the manually maintained ticker list for entries that are duplicated, have no source data, or are missing."""
    raw = RawTables(spark, data_dir)
    return monitoring.audit_ticker_list(
        raw.read("tickers"), [raw.read(name) for name in _SOURCE_TABLES]
    )


def completeness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which listed tickers are missing price history, news, or any of the three statements."""
    raw = RawTables(spark, data_dir)
    return monitoring.check_completeness(
        raw.tickers(), *map(raw.read, ("price_bars", "statement_lines", "news_entries"))
    )


def duplicate_news_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article keys in bronze news that would fail the article table's unique or not-null assertion."""
    parsed_entries = news.parse_entries(read_raw(spark, data_dir, "news_entries"))
    return monitoring.find_conflicting_article_keys(news.daily_articles(parsed_entries))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the four raw sources: null and distinct counts, numeric ranges and string lengths."""
    return union_with_label(
        {
            name: profile_columns(read_raw(spark, data_dir, name))
            for name in _SOURCE_TABLES
        },
        "table_name",
    )


def quarantine_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarantined bars that a later fetch corrected, and those that are still current."""
    bars = read_raw(spark, data_dir, "price_bars")
    return monitoring.quarantine_outcomes(PriceValidator(bars).rejected(), bars)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's price history that need a backfill."""
    return monitoring.find_trading_gaps(read_raw(spark, data_dir, "price_bars"))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily bars that the vendor revised between fetches."""
    return monitoring.find_bar_revisions(read_raw(spark, data_dir, "price_bars"))


def statement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement values that a company restated between fetches."""
    return monitoring.find_restatements(
        financials.melt(read_raw(spark, data_dir, "statement_lines"))
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile vendor revenue with the latest filed revenue to expose unit and coverage mismatches."""
    warehouse = Warehouse.of(spark, data_dir)
    return monitoring.reconcile_revenue(warehouse.companies(), warehouse.years())


def watermark_losses(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFFS[0]
) -> DataFrame:
    """Count the late-arriving and revised rows that watermarks exclude from silver tables first built at ``cutoff``."""
    full_warehouse = Warehouse.of(spark, data_dir)
    initial_warehouse = Warehouse(full_warehouse.raw.between(None, cutoff))
    tables = {
        "stg_stock_prices": (Warehouse.prices, prices.BAR_KEY, "trade_date"),
        "stg_financials": (Warehouse.line_items, financials.ITEM_KEY, "fiscal_year"),
        "stg_news": (Warehouse.articles, news.ARTICLE_KEY, "published_at"),
    }
    excluded_counts = {
        name: monitoring.find_rows_behind_watermark(
            build(initial_warehouse), build(full_warehouse), keys, watermark_column
        )
        for name, (build, keys, watermark_column) in tables.items()
    }
    return union_with_label(excluded_counts, "table_name")
