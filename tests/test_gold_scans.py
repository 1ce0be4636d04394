"""Tests that publishing the gold tables scans each raw table only once."""

from __future__ import annotations

from tests.records import bar, make_news_entry, filing, make_snapshot
from tests.support import (
    assert_rows,
    with_read_counter,
    on,
    collect_sorted_rows,
    write_tables,
)
from tickerhouse.models.warehouse import Warehouse
from tickerhouse.serving.queries import gold_change_feed
from tickerhouse.sources.raw import RawTables, read_raw

FIRST = "2026-03-02 22:00"
SECOND = "2026-03-10 22:00"


def test_publish_scans_each_raw_table_once(spark, tmp_path, monkeypatch):
    tables = {
        "price_bars": [bar("A", FIRST, "2026-03-02")],
        "company_info": [make_snapshot("A", FIRST)],
        "statement_lines": filing("A", FIRST),
        "news_entries": [make_news_entry("A", FIRST, 0, "a")],
    }
    data_dir = write_tables(tmp_path, tables)
    instrumented = {
        name: with_read_counter(read_raw(spark, data_dir, name)) for name in tables
    }
    monkeypatch.setattr(RawTables, "_scan", lambda self, name: instrumented[name][0])
    assert gold_change_feed(spark, data_dir, cutoffs=()).count() == 4
    assert {
        name: reads.value / len(tables[name])
        for name, (_, reads) in instrumented.items()
    } == dict.fromkeys(tables, 1)


def test_duplicates_are_ignored_and_null_tickers_do_not_join(spark, tmp_path):
    tables = {
        "price_bars": [],
        "company_info": [],
        "statement_lines": [],
        "news_entries": [],
    }
    for ticker in ("", "", None, None):
        tables["price_bars"] += [bar(ticker, FIRST, "2026-03-02")]
        tables["company_info"] += [
            make_snapshot(ticker, FIRST),
            make_snapshot(ticker, SECOND, long_name=None),
        ]
        tables["statement_lines"] += filing(ticker, FIRST) + filing(
            ticker, SECOND, cash_flow=1.0
        )
    data_dir = write_tables(tmp_path, tables)
    assert_rows(
        gold_change_feed(spark, data_dir),
        [
            (
                "company_lookup",
                "",
                None,
                None,
                "update",
                ["snapshot_date", "company_name"],
            ),
            (
                "company_lookup",
                None,
                None,
                None,
                "update",
                ["snapshot_date", "company_name"],
            ),
            ("health_score", "", None, None, "update", ["total_score"]),
            ("price_history", "", on("2026-03-02"), None, "update", ["company_name"]),
        ],
    )
    assert set(
        collect_sorted_rows(Warehouse.of(spark, data_dir).line_items(), "ticker")
    ) == {("",), (None,)}
