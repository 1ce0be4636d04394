"""The location, keys and partitioning of every table in the lake."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from tickerhouse.lake import schemas
from tickerhouse.lake.partitioning import (
    UNPARTITIONED,
    Partitioning,
    by_day,
    by_month,
    by_value,
)
from tickerhouse.lake.table import Table, Transform, greatest
from tickerhouse.models.company import SNAPSHOT_KEY
from tickerhouse.models.financials import (
    CELL_KEY,
    ITEM_KEY,
    LINE_KEY,
    YEAR_KEY,
    current_cells,
)
from tickerhouse.models.news import ARRIVAL_ORDER, ARTICLE_KEY, DAY_KEY
from tickerhouse.models.prices import BAR_KEY
from tickerhouse.operators.relational import first_per_key, union_with_label
from tickerhouse.runtime import scratch_folder
from tickerhouse.session import enable_skew_join_optimization
from tickerhouse.sources.raw import FETCH_KEY
from tickerhouse.sources.raw import SCHEMAS as RAW

# Schema, key and partitioning of each table, plus an optional deduplication rule (by default, the last load wins).
_TABLE_SPECS_BY_LAYER: dict[str, dict[str, tuple]] = {
    "bronze": {
        "stock_prices": (
            schemas.BRONZE_PRICES,
            BAR_KEY,
            by_month("trade_date"),
            greatest(BAR_KEY),
        ),
        "company_info": (
            schemas.BRONZE_COMPANY,
            SNAPSHOT_KEY,
            by_value("snapshot_date"),
            greatest(SNAPSHOT_KEY),
        ),
        "financials": (
            schemas.BRONZE_FINANCIALS,
            CELL_KEY,
            by_value("year"),
            current_cells,
        ),
        "news": (
            schemas.BRONZE_NEWS,
            DAY_KEY,
            by_value("publish_day"),
            greatest(DAY_KEY, ARRIVAL_ORDER),
        ),
        "company_payloads": (
            schemas.BRONZE_PAYLOADS,
            SNAPSHOT_KEY,
            by_value("snapshot_date"),
            greatest(SNAPSHOT_KEY, ["fetched_at", "payload_id"]),
        ),
    },
    "silver": {
        "stg_stock_prices": (schemas.PRICES, BAR_KEY, by_month("trade_date")),
        "stg_gated_prices": (
            schemas.FETCHED_PRICES,
            BAR_KEY,
            by_month("trade_date"),
            greatest(BAR_KEY),
        ),
        "stg_company_info": (
            schemas.SNAPSHOTS,
            SNAPSHOT_KEY,
            by_month("snapshot_date"),
        ),
        "stg_financials": (schemas.LINE_ITEMS, ITEM_KEY, by_value("fiscal_year")),
        "stg_news": (
            schemas.ARTICLES,
            ARTICLE_KEY,
            by_day("published_at", "publish_day"),
        ),
        "int_company_metrics": (
            schemas.METRICS,
            SNAPSHOT_KEY,
            by_month("snapshot_date"),
        ),
        "int_financials_pivot": (
            schemas.ANNUAL_FINANCIALS,
            YEAR_KEY,
            by_value("fiscal_year"),
        ),
    },
    "gold": {
        "mart_company": (schemas.METRICS, ("ticker",), UNPARTITIONED),
        "mart_health_score": (schemas.SCORES, ("ticker",), UNPARTITIONED),
        "mart_price_history": (schemas.PRICE_HISTORY, BAR_KEY, by_month("trade_date")),
        "mart_news": (schemas.NEWS, ("article_id",), by_month("published_at")),
        "mart_company_history": (
            f"{schemas.COMPANY_VERSIONS}, scd_id string",
            ("ticker", "valid_from"),
            UNPARTITIONED,
        ),
    },
    "state": {
        "price_coverage": (schemas.PRICE_COVERAGE, ("ticker",), UNPARTITIONED),
        "fetch_state": (schemas.FETCH_STATE, ("ticker", "source"), UNPARTITIONED),
    },
}
BRONZE_DOMAINS = ("stock_prices", "company_info", "financials", "news")
TABLE_NAMES = tuple(
    name for tables in _TABLE_SPECS_BY_LAYER.values() for name in tables
)

# Schema and key of each source's quarantined rows.
_QUARANTINE_SPECS = {
    "stock_prices": (RAW["price_bars"], (*FETCH_KEY, "trade_date")),
    "company_info": (RAW["company_info"], FETCH_KEY),
    "financials": (schemas.BRONZE_FINANCIALS, (*LINE_KEY, "period_pos")),
    "news": (RAW["news_entries"], (*FETCH_KEY, "item_pos")),
    "news_feeds": (RAW["news_feeds"], ("ticker", "feed_id")),
}


class LayoutError(RuntimeError):
    """Raised when data files are found outside the expected directory layout."""


class Lake:
    """A directory containing the bronze, silver and gold tables, quarantined rows and job state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        for layer, table_specs in _TABLE_SPECS_BY_LAYER.items():
            if name in table_specs:
                return self.table(f"{layer}/{name}", *table_specs[name])
        raise KeyError(name)

    def tables(self) -> list[Table]:
        """Return the tables of all layers, plus the quarantine and validation result tables."""
        layer_tables = [self[name] for name in TABLE_NAMES]
        return [
            *layer_tables,
            *map(self.quarantine, _QUARANTINE_SPECS),
            *map(self.verdicts, schemas.VALIDATION_RESULTS),
        ]

    def quarantine(self, source: str) -> Table:
        """Return a source's quarantine table, which stores rejected rows in full with the failure reason."""
        source_schema, keys = _QUARANTINE_SPECS[source]
        schema = f"{source_schema}, {schemas.QUARANTINE_METADATA}"
        keys = (*keys, "quarantine_date")
        keep_earliest = partial(first_per_key, keys=keys, order=["quarantined_at"])
        return self.table(
            f"quarantine/{source}",
            schema,
            keys,
            by_value("quarantine_date"),
            keep_earliest,
        )

    def verdicts(self, source: str) -> Table:
        """Return the table of ingestion validation results for each fetch of a source."""
        return self.table(
            f"state/verdicts/{source}",
            schemas.VALIDATION_RESULTS[source],
            FETCH_KEY,
            by_month("fetched_at"),
        )

    def taken_fetches(self, job: str) -> Table:
        """Return the table of fetches processed by a job's completed runs, as recorded at processing time."""
        keys = (*FETCH_KEY, "raw_rows", "has_history")
        return self.table(f"state/taken/{job}", schemas.PROCESSED_FETCHES, keys)

    def runs(self, job: str) -> Table:
        """Return a job's run history table: one row per completed run, with counts and assertion results."""
        return self.table(
            f"state/runs/{job}", schemas.RUNS, ("started_at",), UNPARTITIONED
        )

    def publish_views(
        self, table_names: tuple[str, ...] = BRONZE_DOMAINS, prefix: str = "bronze_"
    ) -> dict[str, str]:
        """Create or replace a temporary SQL view of each table's current snapshot. Return the view names by table."""
        views = {name: prefix + name for name in table_names}
        for name, view_name in views.items():
            self[name].read().createOrReplaceTempView(view_name)
        return views

    def publish_quarantine(self, view_name: str = "quarantine") -> str:
        """Create or replace one SQL view of all quarantined rows, with their ``source`` and all their columns.

        Filtering on ``source`` or ``quarantine_date`` prunes partitions. A news entry's publisher is ``source_name``.
        """
        dfs_by_source = {
            source: self.quarantine(source).read() for source in _QUARANTINE_SPECS
        }
        dfs_by_source["news"] = dfs_by_source["news"].withColumnRenamed(
            "source", "source_name"
        )
        union_with_label(dfs_by_source, "source").createOrReplaceTempView(view_name)
        return view_name

    def audit(self, *domains: str) -> None:
        """Raise ``LayoutError`` if a bronze table has a misplaced file. A missing directory counts as an initial load."""
        for domain in domains:
            if misplaced_file := self[domain].stray_file():
                raise LayoutError(f"misplaced file: {misplaced_file}")

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        partitioning: Partitioning = UNPARTITIONED,
        combine: Transform | None = None,
    ) -> Table:
        """Get or register the table in a subdirectory of the lake. Later calls reuse the first definition."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, f"{self.folder}/{name}", schema, keys, partitioning, combine
            )
        return self._tables[name]

    def opened_tables(self) -> list[Table]:
        """Return the tables accessed so far."""
        return list(self._tables.values())


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(spark, scratch_folder(spark, "lake"))
