"""Queries that each build a full silver or gold table from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerhouse.lake import landing
from tickerhouse.lake.layout import create_scratch_lake
from tickerhouse.models import company, financials, health
from tickerhouse.models.warehouse import Warehouse
from tickerhouse.sources.raw import read_raw


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver price table: the latest bar per ticker and trade date."""
    return Warehouse.of(spark, data_dir).prices()


def melt_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide statements to one row per line and period, parsing the year and period end from the header."""
    return financials.melt(
        financials.deduplicate_lines(read_raw(spark, data_dir, "statement_lines"))
    )


def stage_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one company snapshot per ticker and day, and write it to silver with standardized names and types."""
    lake = create_scratch_lake(spark)
    landing.land_snapshots(lake, read_raw(spark, data_dir, "company_info"))
    lake["stg_company_info"].replace(
        company.stage_snapshots(lake["company_info"].read())
    )
    return lake["stg_company_info"].read()


def stage_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-confidence value of each statement line item per fiscal year."""
    return Warehouse.of(spark, data_dir).line_items()


def stage_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver article table: one row per ticker and article, with UTC timestamps."""
    return Warehouse.of(spark, data_dir).articles()


def financials_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of measures, including free cash flow, per company and fiscal year."""
    return Warehouse.of(spark, data_dir).years()


def latest_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest fiscal year, which is used for its health score."""
    return financials.get_latest_year(Warehouse.of(spark, data_dir).years())


def company_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold company table: the latest snapshot per ticker, with ratios as percentages."""
    table = create_scratch_lake(spark)["mart_company"]
    table.replace(Warehouse.of(spark, data_dir).companies())
    return table.read()


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the SCD Type 2 company history from all daily snapshots."""
    return company.build_scd2_history(Warehouse.of(spark, data_dir).snapshots())


def health_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's pass/fail flags for the nine health checks."""
    scored = Warehouse.of(spark, data_dir).scored_companies()
    return scored.select(
        "ticker",
        "sector",
        "fiscal_year",
        "free_cash_flow",
        *health.check_flag_columns(),
    )


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold score table: a sector-adjusted score from 0 to 9 and a label for every company."""
    table = create_scratch_lake(spark)["mart_health_score"]
    table.replace(Warehouse.of(spark, data_dir).scored_companies())
    return table.read()
