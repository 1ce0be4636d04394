"""Streaming jobs that build yearly financials, company history and health scores from snapshots and statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickerhouse.lake import landing, schemas
from tickerhouse.lake.partitioning import by_value
from tickerhouse.lake.table import greatest
from tickerhouse.models import company, financials, health
from tickerhouse.operators.relational import matching, union_all
from tickerhouse.operators.sizing import estimate_task_count
from tickerhouse.runtime import cached, run_concurrently
from tickerhouse.sources.raw import RawTables
from tickerhouse.streaming.base import StreamJob


def _stage_company_snapshots(info_df: DataFrame) -> DataFrame:
    return company.stage_snapshots(company.with_snapshot_date(info_df), "fetched_at")


class FinancialsStream(StreamJob):
    """Maintains yearly financials by merging statement lines into the stored cells and re-pivoting affected tickers."""

    raw_tables = ("statement_lines",)

    def define_tables(self) -> None:
        self.cells = self._table(
            "cells",
            schemas.BRONZE_FINANCIALS,
            financials.CELL_KEY,
            self.by_ticker,
            financials.current_cells,
        )
        self.output = self._table(
            "yearly_financials",
            schemas.ANNUAL_FINANCIALS,
            financials.YEAR_KEY,
            self.by_ticker,
        )

    def update(self, batch_df: DataFrame) -> None:
        with cached(batch_df.groupBy("ticker").count()) as counts_df:
            (line_count,) = counts_df.agg(F.sum("count")).first()
            if line_count:
                landing.merge_statement_lines(
                    self.cells, batch_df, estimate_task_count(line_count, wide=True)
                )
                tickers_df = counts_df.select("ticker")
                self.output.replace_groups(tickers_df, self._years_of(tickers_df))

    def _years_of(self, tickers_df: DataFrame) -> DataFrame:
        """Recompute yearly financials for the given tickers.

        Stored cells are reduced before the shuffle; once repartitioned by ticker, they need no further shuffle.
        """
        cells_df = matching(
            financials.reduce_to_measure_cells(self.cells.read_uncombined(tickers_df)),
            tickers_df,
            ["ticker"],
        )
        return financials.pivot(
            financials.line_items(
                financials.current_cells(cells_df.repartition("ticker"))
            )
        )


class CompanyHistoryStream(StreamJob):
    """Maintains the SCD Type 2 company history; a late-arriving snapshot may split or merge stored versions.

    Each ticker's history is recomputed from its earliest snapshot date in the micro-batch. Versions that start
    before that date are used in place of the older snapshots, which are not read.
    """

    raw_tables = ("company_info",)

    def define_tables(self) -> None:
        tracked_schema = ", ".join(f"{name} string" for name in company.TRACKED_COLUMNS)
        schema = f"ticker string, snapshot_date date, fetched_at timestamp_ntz, {tracked_schema}"
        keys = company.SNAPSHOT_KEY
        self.days = self._table(
            "daily_profiles", schema, keys, by_value("snapshot_date"), greatest(keys)
        )
        self.output = self._table(
            "company_history",
            schemas.COMPANY_VERSIONS,
            ("ticker", "valid_from"),
            self.by_ticker,
        )

    def rows(self, raw: RawTables) -> DataFrame:
        return _stage_company_snapshots(super().rows(raw)).select(*self.days.columns)

    def update(self, batch_df: DataFrame) -> None:
        (earliest_date,) = batch_df.agg(F.min("snapshot_date")).first()
        if earliest_date is None:
            return
        self.days.upsert(batch_df)
        affected_df = batch_df.groupBy("ticker").agg(
            F.min("snapshot_date").alias("changed_from")
        )
        is_before_change = col("snapshot_date") < col("changed_from")
        existing_df = self.output.read_matching(affected_df.select("ticker"))
        versions_df = existing_df.withColumnRenamed("valid_from", "snapshot_date").join(
            affected_df, "ticker"
        )
        snapshots_df = self.days.read_from(earliest_date).join(affected_df, "ticker")
        history_df = company.build_scd2_history(
            union_all(
                [
                    versions_df.filter(is_before_change),
                    snapshots_df.filter(~is_before_change),
                ]
            )
        )
        self.output.replace_groups(affected_df.select("ticker"), history_df)


class HealthScoreStream(StreamJob):
    """Maintains health scores from company snapshots and filings.

    The two file streams are unioned into one query, so the score table has a single writer. Each micro-batch
    takes the data available from either stream, so neither blocks the other.
    """

    raw_tables = ("company_info", "statement_lines")

    def define_tables(self) -> None:
        self.financials = FinancialsStream(self.spark, self.lake, self.buckets)
        ratios_schema = ", ".join(
            f"{check.metric} double" for check in health.RATIO_CHECKS
        )
        schema = f"ticker string, fetched_at timestamp_ntz, snapshot_date date, sector string, {ratios_schema}"
        self.companies = self._table(
            "companies", schema, ["ticker"], self.by_ticker, greatest(["ticker"])
        )
        scores_schema = "ticker string, snapshot_date date, fiscal_year int, total_score double, health_label string"
        self.output = self._table(
            "health_scores", scores_schema, ["ticker"], self.by_ticker
        )

    def rows(self, raw: RawTables) -> DataFrame:
        info_df, lines_df = map(raw.stream, self.raw_tables)
        return union_all(
            [
                company.convert_ratios_to_percent(
                    _stage_company_snapshots(info_df)
                ).select(*self.companies.columns),
                lines_df,
            ]
        )

    def update(self, batch_df: DataFrame) -> None:
        is_snapshot = col("snapshot_date").isNotNull()
        run_concurrently(
            self.spark,
            lambda: self.companies.upsert(batch_df.filter(is_snapshot)),
            lambda: self.financials.update(batch_df.filter(~is_snapshot)),
        )
        with cached(batch_df.select("ticker").distinct()) as tickers_df:
            companies_df = self.companies.read_matching(tickers_df)
            financials_df = self.financials.output.read_matching(tickers_df)
            self.output.upsert(health.scored_companies(companies_df, financials_df))
