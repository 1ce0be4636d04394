"""Queries that run end-to-end jobs on a scratch lake and return the resulting data."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tickerhouse.lake.layout import Lake, create_scratch_lake
from tickerhouse.lake.table import Table, TableVersion
from tickerhouse.models import prices
from tickerhouse.models.warehouse import Warehouse
from tickerhouse.operators.relational import union_with_label
from tickerhouse.plans import fetching, migration
from tickerhouse.plans.rebuild import rebuild
from tickerhouse.quality.verdicts import (
    FilingValidator,
    NewsValidator,
    PriceValidator,
    SnapshotValidator,
    daily_summary,
)
from tickerhouse.runtime import materialize, run_concurrently
from tickerhouse.sources.raw import DEFAULT_CUTOFFS, RawTables

log = logging.getLogger(__name__)

DEFAULT_PLANNING_DAY = date(2026, 3, 20)
DEFAULT_LATE_SPAN = (datetime(2026, 3, 9), datetime(2026, 3, 12))


def _count_rows_per_ticker(lake: Lake, table_name: str, count_column: str) -> DataFrame:
    return lake[table_name].read().groupBy("ticker").agg(count("*").alias(count_column))


def _rows_and_changes(table: Table, version: TableVersion) -> DataFrame:
    """Return the ticker of each row at ``version`` (with a null ``change``) and of each subsequent change."""
    snapshot_df = table.read_folders(version.folders).select("ticker")
    return snapshot_df.unionByName(
        table.changes_since(version).select("ticker", "change"),
        allowMissingColumns=True,
    )


def import_ticker_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a legacy lake with one folder per ticker and day, and return each file's status and statistics."""
    lake = create_scratch_lake(spark)
    migration.import_files(lake, RawTables(spark, data_dir).read("lake_contents"))
    return migration.import_report(lake)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed tickers that were ingested, quarantined, failed or not delivered, per source and day."""
    raw = RawTables(spark, data_dir).listed()
    bars = raw.read("price_bars")
    validation_results = {
        "stock_prices": PriceValidator(bars).verdicts(
            SnapshotValidator(raw.read("company_info")), prices.coverage(bars)
        ),
        "financials": FilingValidator(raw.read("statement_lines")).verdicts(),
        "news": NewsValidator(raw.read("news_entries")).verdicts(),
    }
    return daily_summary(validation_results, raw.tickers())


def price_fetch_plan(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_PLANNING_DAY
) -> DataFrame:
    """Plan the incremental price fetch on ``day`` for each listed ticker, based on previously fetched bars."""
    raw = RawTables(spark, data_dir).between(None, datetime.combine(day, time()))
    return fetching.plan_price_fetches(
        raw.tickers(), prices.coverage(raw.read("price_bars")), day
    )


def ingest_state(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Load the fetch log incrementally and return the last fetch, status and retries per ticker and source."""
    lake = create_scratch_lake(spark)
    for load in RawTables(spark, data_dir).split_at(cutoffs):
        fetching.update_fetch_state(lake, load.read("fetch_log"))
    return lake["fetch_state"].read()
