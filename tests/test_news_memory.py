"""Tests that entries from overlapping polls are deduplicated on read, so no task has to sort all the duplicates."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tests.records import bar, make_news_entry, filing, make_snapshot
from tests.support import assert_rows, parse_timestamp, frame, write_tables
from tickerhouse.lake.queries import land_news, publish_bronze_views
from tickerhouse.learning.queries import (
    news_sentiment,
    sentiment_holdout_accuracy,
    ticker_daily_sentiment,
)
from tickerhouse.models import news
from tickerhouse.models.queries import stage_news
from tickerhouse.serving.queries import news_articles, recent_news


def test_deduplication_keeps_latest_entry_for_extreme_timestamps_and_positions(spark):
    latest_rows = [
        ("later poll", parse_timestamp("2026-03-08 02:30:00.000001"), -(2**31)),
        ("same poll", parse_timestamp("2026-11-01 01:30"), 2**31 - 1),
        ("before 1970", parse_timestamp("1969-12-31 23:59:59.999999"), 7),
        ("far off", parse_timestamp("9999-12-31 23:59:59.999999"), None),
        (None, None, 0),
    ]
    earlier_rows = [
        ("later poll", parse_timestamp("2026-03-08 02:30"), 2**31 - 1),
        ("same poll", parse_timestamp("2026-11-01 01:30"), 3),
        ("before 1970", None, 9),
        ("far off", parse_timestamp("0001-01-01"), 1),
        (None, None, None),
    ]
    entries_df = frame(
        spark,
        "title string, fetched_at timestamp_ntz, item_pos int",
        [*latest_rows, *earlier_rows, *latest_rows],
    )
    assert_rows(news.deduplicate_entries(entries_df), latest_rows)


def _find_first_buffering_operators(df) -> list[str]:
    """Return the name of the first buffering or shuffle operator above each news_entries scan in the physical plan."""

    def walk(node, buffering_operator):
        name, children = node.nodeName(), node.children()
        if (
            name.startswith("Scan")
            and "news_entries" in node.relation().location().rootPaths().toString()
        ):
            yield buffering_operator
        if name.endswith(
            ("Aggregate", "Sort", "Window", "WindowGroupLimit", "Exchange")
        ):
            buffering_operator = name
        for i in range(children.size()):
            yield from walk(children.apply(i), buffering_operator)

    if not any("news_entries" in file for file in df.inputFiles()):
        return []
    return list(walk(df._jdf.queryExecution().sparkPlan(), None))


@pytest.mark.parametrize(
    "query",
    [
        recent_news,
        news_articles,
        stage_news,
        sentiment_holdout_accuracy,
        ticker_daily_sentiment,
        news_sentiment,
        land_news,
        publish_bronze_views,
    ],
)
def test_entries_are_deduplicated_before_sorting(spark, tmp_path, monkeypatch, query):
    tables = {
        "news_entries": [
            make_news_entry("A", f"2026-03-{day}", 0, "a") for day in ("02", "03", "10")
        ],
        "article_labels": [
            {"article_id": "a", "sentiment": "positive", "is_holdout": False}
        ],
        "price_bars": [bar("A", "2026-03-02", "2026-03-02")],
        "company_info": [make_snapshot("A", "2026-03-02")],
        "statement_lines": filing("A", "2026-03-02"),
    }
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    captured_dfs.append(query(spark, write_tables(tmp_path, tables)))
    assert {
        operator
        for df in captured_dfs
        for operator in _find_first_buffering_operators(df)
    } == {"HashAggregate"}
