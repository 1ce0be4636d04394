"""Tests for scheduled jobs: incremental loads, idempotent reruns, late data and compaction."""

from __future__ import annotations
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.records import bar, make_news_entry, filing, make_snapshot
from tests.support import (
    assert_rows,
    parse_timestamp,
    create_raw_df,
    collect_sorted_rows,
    write_tables,
)
from tickerhouse.lake import landing
from tickerhouse.lake.queries import compact_price_lake
from tickerhouse.lake.table import Table
from tickerhouse.models.prices import stage_bars
from tickerhouse.plans.fetching import update_fetch_state
from tickerhouse.sources.raw import RawTables

FIRST = "2026-03-02 22:00"
SECOND = "2026-03-10 22:00"
CUTOFF = parse_timestamp("2026-03-09")


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory) -> RawTables:
    tables = {
        "tickers": [{"ticker": ticker} for ticker in ("A", "BAD", "LATE")],
        "price_bars": [
            bar("A", FIRST, "2026-03-02"),
            bar("A", SECOND, "2026-03-02", close=11.0),
            bar("A", SECOND, "2026-03-10"),
            bar("BAD", SECOND, "2026-03-10", close=None),
            bar("LATE", SECOND, "2026-02-02"),
            bar("LATE", SECOND, "2026-03-10"),
            bar("UNLISTED", FIRST, "2026-03-02"),
        ],
        "company_info": [
            make_snapshot("A", FIRST, return_on_equity=6.0),
            make_snapshot("A", "2026-03-09 22:00"),
            make_snapshot("A", SECOND, long_name="Renamed"),
            make_snapshot("BAD", SECOND, symbol=None),
            make_snapshot("LATE", FIRST),
            make_snapshot("LATE", SECOND, exchange=None),
        ],
        "statement_lines": [
            *filing("A", FIRST),
            *filing("A", SECOND, "FY 2026"),
            *filing("BAD", SECOND, "FY 2020"),
        ],
        "news_entries": [
            make_news_entry("A", FIRST, 0, "a"),
            make_news_entry("A", SECOND, 0, "a"),
            make_news_entry("BAD", SECOND, 0, "b", title=None),
        ],
    }
    return RawTables(spark, write_tables(tmp_path_factory.mktemp("raw"), tables))


def test_republishing_views_shows_new_rows_and_preserves_other_views(spark, raw, lake):
    spark.range(1).createOrReplaceTempView("company_info")
    for load, expected_count in zip(raw.split_at([CUTOFF]), [2, 6]):
        landing.land_bars(lake, load.read("price_bars"))
        assert (
            spark.table(lake.publish_views()["stock_prices"]).count() == expected_count
        )
    assert spark.table("company_info").columns == ["id"]


def test_fetch_state_update_is_idempotent(spark, awkward_dir, lake):
    attempts_df = RawTables(spark, awkward_dir).read("fetch_log")
    update_fetch_state(lake, attempts_df)
    rows_before = collect_sorted_rows(lake["fetch_state"].read())
    update_fetch_state(lake, attempts_df)
    assert collect_sorted_rows(lake["fetch_state"].read()) == rows_before


def test_late_arriving_attempts_update_fetch_state(spark, lake):
    def record_attempt(day: int, attempt: int, error: str | None) -> list[tuple]:
        fetch = {
            "ticker": "A",
            "source": "news",
            "fetched_at": parse_timestamp(f"2026-03-0{day}"),
        }
        update_fetch_state(
            lake,
            create_raw_df(
                spark, "fetch_log", [fetch | {"attempt": attempt, "error": error}]
            ),
        )
        return collect_sorted_rows(
            lake["fetch_state"].read(), "status", "retries", "failures_since"
        )

    assert record_attempt(3, 1, "timeout") == [("failed", 0, 1)]
    assert record_attempt(1, 3, "timeout") == [("failed", 0, 2)]
    assert record_attempt(2, 1, None) == [("failed", 0, 1)]
    assert record_attempt(3, 2, None) == [("successful", 1, 0)]


def test_compaction_deduplicates_bars_into_one_file_per_month(spark, awkward_dir):
    bars_by_month: dict[tuple, list] = {}
    raw_bars_df = RawTables(spark, awkward_dir).read("price_bars")
    for ticker, day, fetched_at in collect_sorted_rows(
        raw_bars_df, "ticker", "trade_date", "fetched_at"
    ):
        bars_by_month.setdefault((day.year, day.month), []).append(
            (ticker, day, fetched_at.date())
        )
    expected = [
        (
            *month,
            len(bars),
            len({row[:2] for row in bars}),
            len({row[0] for row in bars}),
            len({row[2] for row in bars}),
            1,
        )
        for month, bars in bars_by_month.items()
    ]
    assert_rows(compact_price_lake(spark, awkward_dir), expected)
