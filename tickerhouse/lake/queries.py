"""Queries that incrementally load a table in a new lake and return its final contents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, year

from tickerhouse.lake import landing, schemas
from tickerhouse.lake.layout import create_scratch_lake
from tickerhouse.lake.partitioning import by_month
from tickerhouse.lake.table import Table
from tickerhouse.models import company, news, prices
from tickerhouse.models.warehouse import Warehouse
from tickerhouse.operators.relational import join_on_keys, union_all
from tickerhouse.runtime import run_concurrently, scratch_folder
from tickerhouse.sources.raw import DEFAULT_CUTOFFS, RawTables, read_raw

DEFAULT_SNAPSHOT_DAYS = (
    date(2026, 2, 27),
    date(2026, 3, 6),
    date(2026, 3, 13),
    date(2026, 3, 20),
)


def land_prices(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return bronze prices after incremental loads, each upserting by ticker and trade date."""
    lake = create_scratch_lake(spark)
    for batch in RawTables(spark, data_dir).split_at(cutoffs):
        landing.land_raw(lake, batch, "price_bars")
    return lake["stock_prices"].read().select(*prices.BAR_KEY, *prices.BAR_VALUES)


def land_company(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return bronze company snapshots after incremental loads: the latest fetch per ticker and day, with all fields."""
    lake = create_scratch_lake(spark)
    for batch in RawTables(spark, data_dir).split_at(cutoffs):
        landing.land_raw(lake, batch, "company_info")
    return lake["company_info"].read()


def land_whole_payloads(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return full vendor payloads after incremental loads, exploded to one row per ticker, day and top-level key."""
    lake = create_scratch_lake(spark)
    for batch in RawTables(spark, data_dir).split_at(cutoffs):
        landing.land_payloads(lake, batch.read("company_payloads"))
    fields_df = (
        lake["company_payloads"]
        .read()
        .select(*company.SNAPSHOT_KEY, explode("fields").alias("field", "value"))
    )
    return fields_df.select(*company.SNAPSHOT_KEY, "field", "value.*")


def land_statements(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return bronze statement cells after incremental loads, each replacing the statement years it covers."""
    lake = create_scratch_lake(spark)
    for batch in RawTables(spark, data_dir).split_at(cutoffs):
        landing.land_raw(lake, batch, "statement_lines")
    table = lake["financials"]
    return table.read().select(
        *table.keys, "fetched_at", "label", "section", "confidence", "period", "value"
    )


def land_news(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return bronze news after incremental loads of overlapping polls: the latest arrival per article and publish day."""
    lake = create_scratch_lake(spark)
    for batch in RawTables(spark, data_dir).split_at(cutoffs):
        landing.land_raw(lake, batch, "news_entries")
    return (
        lake["news"]
        .read()
        .select(*news.DAY_KEY, "published_at", "title", "link", "summary", "source")
    )


def publish_bronze_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four bronze domains, publish them as SQL views, and return their row counts and year ranges per ticker."""
    lake = create_scratch_lake(spark)
    raw = RawTables(spark, data_dir)
    run_concurrently(
        spark,
        *[
            partial(landing.land_raw, lake, raw, name)
            for name in landing.RAW_TABLE_LOADERS
        ],
    )
    year_columns = {
        "stock_prices": col("year"),
        "company_info": year("snapshot_date"),
        "financials": col("year"),
        "news": year("publish_day"),
    }
    combined_df = union_all(
        spark.table(view_name).select(
            lit(domain).alias("domain"), "ticker", year_columns[domain].alias("year")
        )
        for domain, view_name in lake.publish_views().items()
    )
    return combined_df.groupBy("domain", "ticker").agg(
        count("*").alias("row_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def compact_price_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's bars to bronze, compact it, and return monthly row and file counts before and after."""
    lake = create_scratch_lake(spark)
    landing.append_bars(lake, read_raw(spark, data_dir, "price_bars"))
    stats_before = (
        lake["stock_prices"]
        .file_statistics()
        .toDF("year", "month", "files_before", "rows_before")
    )
    landing.compact_bars(lake)
    stats_after = lake["stock_prices"].file_statistics(count_distinct("ticker"))
    return stats_before.join(
        stats_after.toDF("year", "month", "files_after", "rows_after", "tickers"),
        ["year", "month"],
    ).select(
        "year",
        "month",
        "rows_before",
        "rows_after",
        "tickers",
        "files_before",
        "files_after",
    )
