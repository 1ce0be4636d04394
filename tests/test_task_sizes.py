"""Tests that memory-intensive steps scale partitions with row count without changing results. All data is synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests.records import bar, make_news_entry, filing, make_snapshot
from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    on,
    physical_plan,
    write_tables,
)
from tickerhouse.lake.queries import publish_bronze_views
from tickerhouse.learning.sentiment import get_labelled_articles
from tickerhouse.models.company import get_latest_metrics
from tickerhouse.models.queries import stage_news
from tickerhouse.operators import sizing
from tickerhouse.plans.rebuild import rebuild
from tickerhouse.portable_sql import load_sql
from tickerhouse.sources.raw import RawTables


@pytest.fixture
def large_dir(spark, tmp_path, monkeypatch) -> str:
    """Write duplicated fetches for three companies on two days, with one row per task to simulate a large input."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(sizing, "WIDE_ROWS_PER_TASK", 1)
    fetches = [
        (ticker, day) for ticker in "ABC" for day in ("2026-02-27", "2026-03-02")
    ] * 2
    tables = {
        "news_entries": [
            make_news_entry(ticker, day, 0, "a", title=f"{ticker} {day}")
            for ticker, day in fetches
        ],
        "article_labels": [
            {"article_id": "a", "sentiment": "positive", "is_holdout": False}
        ],
        "price_bars": [bar(ticker, day, "2026-02-27") for ticker, day in fetches],
        "company_info": [make_snapshot(ticker, day) for ticker, day in fetches],
        "statement_lines": [
            line for ticker, day in fetches for line in filing(ticker, day)
        ],
    }
    return write_tables(tmp_path, tables)


def _get_normalized_plans(*dfs: DataFrame) -> str:
    """Return the concatenated physical plans with expression IDs and default sort orders removed."""
    return re.sub(r"#\d+L?| ASC NULLS FIRST", "", "".join(map(physical_plan, dfs)))


def test_article_ranking_partitions_scale_with_entry_count(spark, large_dir):
    articles_df = stage_news(spark, large_dir)
    assert "hashpartitioning(ticker, article_id, 12)" in _get_normalized_plans(
        articles_df
    )
    assert "row_number(), 1, Partial" not in _get_normalized_plans(articles_df)
    assert_matches_sql(articles_df, load_sql("stage_news"), large_dir)


def test_latest_text_selection_partitions_scale_with_entry_count(spark, large_dir):
    raw = RawTables(spark, large_dir)
    articles_df = get_labelled_articles(
        raw.read("news_entries"), raw.read("article_labels")
    )
    assert "hashpartitioning(article_id, 12)" in _get_normalized_plans(articles_df)
    assert "row_number(), 1, Partial" not in _get_normalized_plans(articles_df)
    assert_rows(articles_df, [("a", "C 2026-03-02", None, "positive", "train")])


def test_daily_company_write_partitions_scale_with_row_count(
    spark, lake, large_dir, written
):
    rebuild(lake, RawTables(spark, large_dir), ["company_info"])
    assert (
        _get_normalized_plans(*written).count(
            "rangepartitioning(year, month, ticker, snapshot_date, 12)"
        )
        == 2
    )
    for name in ("stg_company_info", "int_company_metrics"):
        assert_rows(
            lake[name].file_statistics().drop("files"), [(2026, 2, 3), (2026, 3, 3)]
        )


def test_older_metrics_are_filtered_out_before_sorting(spark):
    latest_rows = [
        ("A", on("2026-03-03"), None),
        (None, on("2026-03-02"), "no ticker"),
        ("B", None, "no day"),
    ]
    older_rows = [
        ("A", on("2026-03-02"), "old"),
        ("A", None, "old"),
        (None, on("2026-03-01"), "old"),
    ]
    latest_df = get_latest_metrics(
        frame(
            spark,
            "ticker string, snapshot_date date, description string",
            older_rows + latest_rows * 2,
        )
    )
    operators = _get_normalized_plans(latest_df).partition("\n\n")[0]
    assert "LeftSemi" in operators.rpartition("Sort ")[2]
    assert_rows(latest_df, latest_rows)


def test_bronze_landing_partitions_scale_with_raw_row_count(spark, large_dir, written):
    assert_matches_sql(
        publish_bronze_views(spark, large_dir),
        load_sql("publish_bronze_views"),
        large_dir,
    )
    last_shuffles = {
        re.findall(r"hashpartitioning\((.*?)\)", _get_normalized_plans(df))[-1]
        for df in written
    }
    assert last_shuffles == {
        "ticker, trade_date, 12",
        "ticker, snapshot_date, 12",
        "ticker, statement, 48",
        "ticker, publish_day, article_id, 12",
    }
