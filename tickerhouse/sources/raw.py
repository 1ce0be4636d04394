"""Read the raw tables written by the collectors.

A *fetch* is one response from a source for one ticker: the rows that share ``ticker`` and ``fetched_at``. Any
row may be duplicated, and timestamps are timezone-naive UTC.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerhouse.functions.dates import time_literal
from tickerhouse.functions.numbers import nan_as_null
from tickerhouse.operators.relational import matching
from tickerhouse.session import enable_skew_join_optimization

# The fields of a vendor's company snapshot.
COMPANY_TEXT_FIELDS = (
    "symbol",
    "exchange",
    "sector",
    "industry",
    "sector_disp",
    "industry_disp",
    "long_name",
    "long_business_summary",
    "country",
    "currency",
)
COMPANY_NUMBER_FIELDS = (
    "current_price",
    "trailing_pe",
    "forward_pe",
    "total_revenue",
    "trailing_eps",
    "forward_eps",
    "profit_margins",
    "return_on_equity",
    "return_on_assets",
    "revenue_growth",
    "earnings_growth",
    "debt_to_equity",
    "quick_ratio",
    "dividend_yield",
    "market_cap",
    "beta",
)

FETCH_KEY = ("ticker", "fetched_at")
_FETCH = "ticker string, fetched_at timestamp_ntz"

SCHEMAS = {
    "tickers": "ticker string",
    "price_bars": (
        f"{_FETCH}, trade_date date, open double, high double, low double, close double, volume bigint, "
        "dividends double, stock_splits double"
    ),
    "company_info": ", ".join(
        [
            _FETCH,
            *(f"{name} string" for name in COMPANY_TEXT_FIELDS),
            *(f"{name} double" for name in COMPANY_NUMBER_FIELDS),
        ]
    ),
    "company_payloads": f"payload_id bigint, {_FETCH}, payload string",
    "statement_lines": (
        f"{_FETCH}, statement string, line_no int, label string, depth int, is_abstract boolean, "
        "is_total boolean, section string, confidence double, "
        "periods array<struct<period: string, value: double>>"
    ),
    "news_entries": (
        f"{_FETCH}, item_pos int, id string, title string, link string, summary string, published string, "
        "source string"
    ),
    "news_feeds": f"feed_id bigint, {_FETCH}, xml string",
    "article_labels": "article_id string, sentiment string, is_holdout boolean",
    "fetch_log": f"attempt_id bigint, {_FETCH}, source string, attempt int, error string",
    "lake_files": "path string, size_bytes bigint, modified_at timestamp_ntz",
    "lake_contents": "path string, content binary",
    "exchange_names": "exchange_code string, exchange_name string",
}
SCHEMAS["reworded_lines"] = SCHEMAS["statement_lines"]

# Default fetch-time batch boundaries for queries that load a table incrementally.
DEFAULT_CUTOFFS = (datetime(2026, 3, 9),)


@dataclass(frozen=True)
class RawTables:
    """Reader for a folder with one ``<name>.parquet`` dataset per raw table, with optional per-run filters."""

    spark: SparkSession
    folder: str
    start: datetime | None = None
    end: datetime | None = None
    withheld: tuple[datetime, datetime] | None = None
    chosen: DataFrame | None = None
    selection: Callable[[DataFrame], DataFrame] | None = None
    scans: Mapping[str, DataFrame] = field(default_factory=dict, compare=False)

    def __post_init__(self) -> None:
        enable_skew_join_optimization(self.spark)

    def between(self, start: datetime | None, end: datetime | None) -> RawTables:
        """Filter to fetches in ``[start, end)``; ``None`` leaves that side unbounded."""
        return replace(self, start=start, end=end)

    def listed(self) -> RawTables:
        """Filter to fetches of tickers in the ``tickers`` table."""
        return self.only(self.read("tickers"))

    def only(self, keys_df: DataFrame) -> RawTables:
        """Filter to the tickers or fetches in ``keys_df``, replacing any previous key filter."""
        return replace(self, chosen=keys_df)

    def selected_by(self, filter_fn: Callable[[DataFrame], DataFrame]) -> RawTables:
        """Filter each table's fetches with ``filter_fn``."""
        return replace(self, selection=filter_fn)

    def as_of_now(self, table_names: Sequence[str]) -> RawTables:
        """Pin the given tables to their current file listings, ignoring files that arrive later."""
        return replace(self, scans={name: self._scan(name) for name in table_names})

    def without(self, start: datetime, end: datetime) -> RawTables:
        """Exclude fetches in ``[start, end)`` to simulate data that has not arrived yet."""
        return replace(self, withheld=(start, end))

    def split_at(self, cutoffs: Sequence[datetime]) -> list[RawTables]:
        """Split the fetches at ``cutoffs`` into consecutive, non-overlapping batches."""
        return [
            self.between(start, end)
            for start, end in pairwise([self.start, *cutoffs, self.end])
        ]

    def growing_until(self, cutoffs: Sequence[datetime]) -> list[RawTables]:
        """Return cumulative batches: the fetches before each cutoff, followed by all fetches."""
        return [self.between(self.start, end) for end in (*cutoffs, self.end)]

    def tickers(self) -> DataFrame:
        """Return the distinct tickers in the ``tickers`` table."""
        return self.read("tickers").distinct()

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema; NaN, which collectors also use for missing values, becomes null."""
        return self._narrowed(self._scan(name))

    def stream(self, name: str, max_bytes_per_trigger: int = 64 << 30) -> DataFrame:
        """Read a table as a file stream, processing any backlog in micro-batches of bounded size."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_trigger
        )
        # Use a glob pattern so the path can match either a single file or a directory.
        return self._narrowed(reader.parquet(f"{self.folder}/{{{name}.parquet}}"))

    def _scan(self, name: str) -> DataFrame:
        if name in self.scans:
            return self.scans[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _narrowed(self, df: DataFrame) -> DataFrame:
        if "fetched_at" not in df.columns:
            return df
        if self.start is not None:
            df = df.filter(col("fetched_at") >= time_literal(self.start))
        if self.end is not None:
            df = df.filter(col("fetched_at") < time_literal(self.end))
        if self.withheld is not None:
            start, end = map(time_literal, self.withheld)
            df = df.filter((col("fetched_at") < start) | (col("fetched_at") >= end))
        if self.chosen is not None:
            df = matching(df, self.chosen, self.chosen.columns)
        if self.selection is not None:
            df = self.selection(df)
        return replace_nan_with_null(df)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_as_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table without filters."""
    return RawTables(spark, folder).read(name)
