"""Queries that populate an application's screens and load its serving database."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from tickerhouse.lake.layout import Lake, create_scratch_lake
from tickerhouse.models.warehouse import Warehouse
from tickerhouse.runtime import run_concurrently, scratch_folder
from tickerhouse.serving import explanations, gold, screens
from tickerhouse.serving.changes import publish_changes
from tickerhouse.serving.database import CatalogDatabase, ServingDatabase, publish
from tickerhouse.serving.screens import Search
from tickerhouse.sources.raw import DEFAULT_CUTOFFS, RawTables

DEFAULT_SEARCHES = MappingProxyType(
    {
        "by_text": Search(text="tech"),
        "by_sector": Search(sector="Energy"),
        "by_budget": Search(budget=50),
        "combined": Search(text="or", sector="Technology", budget=200),
    }
)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold price table for the chart: daily closes with company details and trend indicators."""
    warehouse = Warehouse.of(spark, data_dir)
    table = create_scratch_lake(spark)["mart_price_history"]
    table.replace(gold.build_price_chart(warehouse.prices(), warehouse.companies()))
    return table.read()


def news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold news table: one row per article, with all the tickers it appeared under."""
    table = create_scratch_lake(spark)["mart_news"]
    table.replace(
        gold.deduplicate_articles(Warehouse.of(spark, data_dir).identified_articles())
    )
    return table.read()


def recent_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest articles for each company."""
    warehouse = Warehouse.of(spark, data_dir)
    return screens.get_latest_articles(warehouse.articles(), warehouse.companies())


def company_search(
    spark: SparkSession,
    data_dir: str,
    searches: Mapping[str, Search] = DEFAULT_SEARCHES,
) -> DataFrame:
    """Return the companies that match each named search by text, sector and budget, highest health score first."""
    return screens.search_companies(
        Warehouse.of(spark, data_dir).scored_companies(), searches
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's KPI card: key figures, exchange display name, health, latest close and news count."""
    warehouse = Warehouse.of(spark, data_dir)
    exchanges = warehouse.raw.read("exchange_names")
    return screens.build_company_cards(
        warehouse.scored_companies("exchange"),
        warehouse.prices(),
        warehouse.article_times(),
        exchanges,
    )


def health_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plain-language explanations of each company's score, nine checks and key figures."""
    return explanations.explain_health(Warehouse.of(spark, data_dir).scored_companies())


def _build_company_tables(lake: Lake, warehouse: Warehouse) -> None:
    """Write the company table, then build the scores and chart from it, so the latest snapshots are selected once."""
    lake["mart_company"].replace(warehouse.companies())
    companies = lake["mart_company"].read()
    run_concurrently(
        lake.spark,
        lambda: lake["mart_health_score"].replace(
            warehouse.scored_companies(companies=companies)
        ),
        lambda: lake["mart_price_history"].replace(
            gold.build_price_chart(warehouse.prices(), companies), gather=False
        ),
    )


def _build_gold(lake: Lake, warehouse: Warehouse) -> None:
    run_concurrently(
        lake.spark,
        lambda: _build_company_tables(lake, warehouse),
        lambda: lake["mart_news"].replace(
            gold.deduplicate_articles(warehouse.identified_articles()), gather=False
        ),
    )


def gold_change_feed(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Publish the gold tables as of each cutoff and then with all data; return the keys changed by the last publish."""
    lake = create_scratch_lake(spark)
    for raw_tables in RawTables(spark, data_dir).growing_until(cutoffs):
        _build_gold(lake, Warehouse(raw_tables))
        changes = publish_changes(lake)
    return changes.select(
        "table_name", "ticker", "trade_date", "article_id", "change", "changed_columns"
    )


def publish_serving_tables(
    spark: SparkSession, data_dir: str, database: ServingDatabase | None = None
) -> DataFrame:
    """Build the four gold tables and load them into ``database``, by default a new one in Spark's catalog."""
    lake = create_scratch_lake(spark)
    _build_gold(lake, Warehouse.of(spark, data_dir))
    if database is None:
        database = CatalogDatabase(
            spark, f"serving_{uuid.uuid4().hex[:12]}", scratch_folder(spark, "serving")
        )
    return publish(lake, database)
