"""Lazy silver and gold views over the raw tables, for analyses that do not need a persisted lake."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerhouse.models import company, financials, health, news, prices
from tickerhouse.operators.relational import latest_per_key
from tickerhouse.sources.raw import RawTables


@dataclass(frozen=True)
class Warehouse:
    """Derive tables directly from raw data. Each method returns the same rows as a full build of its table."""

    raw: RawTables

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        return cls(RawTables(spark, data_dir))

    def prices(self) -> DataFrame:
        return prices.silver_prices(self.raw.read("price_bars"))

    def adjusted_prices(self) -> DataFrame:
        return prices.adjust_for_splits(self.prices())

    def snapshots(self) -> DataFrame:
        return company.stage_snapshots(
            company.daily_snapshots(self.raw.read("company_info"))
        )

    def metrics(self) -> DataFrame:
        return company.convert_ratios_to_percent(self.snapshots())

    def companies(self, *extra_cols: str) -> DataFrame:
        """Return the latest metrics for each ticker, plus the raw columns named in ``extra_cols``."""
        latest = latest_per_key(self.raw.read("company_info"), ["ticker"])
        return company.convert_ratios_to_percent(
            company.stage_snapshots(company.with_snapshot_date(latest), *extra_cols)
        )

    def line_items(
        self, labels: Mapping[str, str] | None = None, only_with_ticker: bool = False
    ) -> DataFrame:
        return financials.current_line_items(
            self.raw.read("statement_lines"), labels, only_with_ticker
        )

    def years(self, extra_labels: Mapping[str, str] | None = None) -> DataFrame:
        return financials.yearly_financials(
            self.raw.read("statement_lines"), extra_labels
        )

    def articles(self) -> DataFrame:
        return news.silver_articles(self.raw.read("news_entries"))

    def article_times(self) -> DataFrame:
        """Return the key and ``published_at`` of ``articles`` without reading the text columns."""
        return news.article_times(self.raw.read("news_entries"))

    def identified_articles(self) -> DataFrame:
        """Return the ``articles`` that have an id, ready for grouping by id."""
        return news.identified_articles(self.raw.read("news_entries"))

    def scored_companies(
        self, *extra_cols: str, companies: DataFrame | None = None
    ) -> DataFrame:
        """Return companies with their scores. Pass ``companies`` to reuse an already materialized DataFrame."""
        cash_flows = financials.pivot(
            self.line_items(financials.CASH_FLOW_LABELS, only_with_ticker=True)
        )
        return health.scored_companies(
            self.companies(*extra_cols) if companies is None else companies, cash_flows
        )
