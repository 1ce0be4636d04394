"""Company snapshots: one per ticker and day in silver, one per ticker in gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickerhouse.functions.dates import fetch_date
from tickerhouse.functions.numbers import round_to_long
from tickerhouse.operators.history import versions
from tickerhouse.operators.relational import latest_per_key, matching_few

SNAPSHOT_KEY = ("ticker", "snapshot_date")
# A change to any of these descriptive columns creates a new version in the company history.
TRACKED_COLUMNS = ("company_name", "description", "sector", "industry", "country")
# Ratios the vendor reports as fractions. Debt to equity and dividend yield are already percentages.
FRACTION_COLUMNS = (
    "profit_margin",
    "return_on_equity",
    "return_on_assets",
    "revenue_growth",
    "earnings_growth",
)


def with_snapshot_date(company_info: DataFrame) -> DataFrame:
    """Add ``snapshot_date``, the date the row was fetched."""
    return company_info.withColumn("snapshot_date", fetch_date())


def daily_snapshots(company_info: DataFrame) -> DataFrame:
    """Return the latest fetched row per ticker and day, with all columns."""
    return latest_per_key(with_snapshot_date(company_info), SNAPSHOT_KEY)


def stage_snapshots(snapshots: DataFrame, *extra_cols: str) -> DataFrame:
    """Rename and cast dated snapshots to the silver schema, passing through ``extra_cols``.

    Sector and industry come from the vendor's display columns; the non-display variants are only validated.
    """
    return snapshots.select(
        *SNAPSHOT_KEY,
        col("long_name").alias("company_name"),
        col("long_business_summary").alias("description"),
        col("sector_disp").alias("sector"),
        col("industry_disp").alias("industry"),
        "country",
        "currency",
        "current_price",
        "trailing_pe",
        "forward_pe",
        round_to_long(col("total_revenue")).alias("revenue"),
        "trailing_eps",
        "forward_eps",
        col("profit_margins").alias("profit_margin"),
        "return_on_equity",
        "return_on_assets",
        "revenue_growth",
        "earnings_growth",
        "debt_to_equity",
        "quick_ratio",
        "dividend_yield",
        round_to_long(col("market_cap")).alias("market_cap"),
        "beta",
        *extra_cols,
    )


def convert_ratios_to_percent(staged: DataFrame) -> DataFrame:
    """Convert the fractional ratios of staged snapshots to ``_pct`` columns."""
    return staged.select(
        *[
            (col(name) * 100).alias(f"{name}_pct") if name in FRACTION_COLUMNS else name
            for name in staged.columns
        ]
    )


def get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest daily row per ticker, without forward-filling nulls from older rows.

    The latest dates are computed from the key columns alone to avoid sorting older rows with their descriptions.
    """
    latest_dates = metrics.groupBy("ticker").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    return latest_per_key(
        matching_few(metrics, latest_dates, SNAPSHOT_KEY), ["ticker"], ["snapshot_date"]
    )


def build_scd2_history(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history, equivalent to merging the staged snapshots day by day."""
    return versions(staged, ["ticker"], "snapshot_date", TRACKED_COLUMNS)
