"""Streaming job that upserts price bars into the price table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerhouse.lake import schemas
from tickerhouse.lake.partitioning import by_month
from tickerhouse.lake.table import greatest
from tickerhouse.models.prices import BAR_KEY, stage_bars
from tickerhouse.quality.rules import declared_suites
from tickerhouse.quality.validation import split_rows
from tickerhouse.runtime import run_concurrently
from tickerhouse.streaming.base import StreamJob


class PriceStream(StreamJob):
    """Maintains the latest valid bar per ticker and day. Bars that fail validation are quarantined individually."""

    raw_tables = ("price_bars",)

    def define_tables(self) -> None:
        self.output = self._table(
            "prices",
            schemas.FETCHED_PRICES,
            BAR_KEY,
            by_month("trade_date"),
            greatest(BAR_KEY),
        )

    def update(self, batch_df: DataFrame) -> None:
        valid_df, rejected_df = split_rows(declared_suites()["stock_prices"], batch_df)
        run_concurrently(
            self.spark,
            lambda: self.output.upsert(stage_bars(valid_df)),
            lambda: self._quarantine("stock_prices", rejected_df),
        )
