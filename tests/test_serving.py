from __future__ import annotations

import math
import uuid

import pytest
from pyspark.sql.functions import col

from tests.records import bar, make_news_entry, filing, make_snapshot
from tests.support import (
    assert_rows,
    parse_timestamp,
    frame,
    on,
    collect_sorted_rows,
    write_tables,
)
from tickerhouse.lake.layout import Lake
from tickerhouse.plans.rebuild import rebuild
from tickerhouse.serving import queries
from tickerhouse.serving.changes import (
    SERVED_TABLES,
    compute_changes,
    last_changes,
    publish_changes,
    served_copy,
)
from tickerhouse.serving.database import CatalogDatabase, JdbcDatabase, publish
from tickerhouse.serving.gold import replace_gold_facts
from tickerhouse.sources.raw import RawTables

FIRST = "2026-03-02 22:00"
SECOND = "2026-03-10 22:00"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    bank_fields = {
        "sector_disp": "Financial Services",
        "currency": "EUR",
        "total_revenue": 4.12e9,
        "quick_ratio": 3.0,
    }
    tables = {
        "price_bars": [
            bar("A", FIRST, "2026-03-02"),
            bar("A", FIRST, "2026-03-01"),
            bar("A", SECOND, "2026-03-01", close=None),
            bar("A", SECOND, "2026-03-10", close=2.5, stock_splits=4.0),
        ],
        "company_info": [
            make_snapshot("A", FIRST),
            make_snapshot(
                "A",
                SECOND,
                long_name="A Bank",
                profit_margins=0.25,
                revenue_growth=-0.031,
                trailing_pe=-4.0,
                **bank_fields,
            ),
        ],
        "statement_lines": filing("A", FIRST),
        "news_entries": [
            make_news_entry("A", FIRST, 0, "a"),
            make_news_entry("A", FIRST, 1, "same"),
            make_news_entry("A", SECOND, 0, "b"),
            make_news_entry("B", SECOND, 0, "a", published="1 Mar 2026 00:00:00 GMT"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("raw"), tables)


@pytest.fixture(scope="module")
def lakes(spark, data_dir, tmp_path_factory) -> list[Lake]:
    """Build two snapshots of the lake: after the initial fetches and after all fetches."""
    snapshots = []
    for raw in RawTables(spark, data_dir).growing_until(
        [parse_timestamp("2026-03-09")]
    ):
        snapshots.append(Lake(spark, str(tmp_path_factory.mktemp("lake"))))
        rebuild(snapshots[-1], raw)
        replace_gold_facts(snapshots[-1])
    return snapshots


@pytest.mark.parametrize("kind", ["catalog", "jdbc"])
def test_publish_overwrites_dimensions_and_writes_only_new_or_changed_facts(
    spark, lakes, tmp_path, kind
):
    db_name = f"serving_{uuid.uuid4().hex}"
    # Derby is bundled with Spark. It runs embedded and in memory here, so no port is opened.
    url = f"jdbc:derby:memory:{db_name};create=true"
    database = (
        JdbcDatabase(spark, url, text_type="VARCHAR(999)")
        if kind == "jdbc"
        else CatalogDatabase(spark, db_name, str(tmp_path))
    )

    def read_served_rows(table: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(
            (
                spark.read.jdbc(url, f'"{table}"')
                if kind == "jdbc"
                else spark.table(f"{db_name}.{table}")
            ),
            *columns,
        )

    for lake, bar_count, article_count in zip(
        [*lakes, lakes[-1]], [2, 3, 0], [2, 2, 0]
    ):
        rows_written = dict(
            collect_sorted_rows(publish(lake, database), "table_name", "rows_written")
        )
        assert rows_written == {
            "company_lookup": 1,
            "health_score": 1,
            "price_history": bar_count,
            "news": article_count,
        }
    assert read_served_rows("company_lookup", "company_name") == [("A Bank",)]
    assert read_served_rows("price_history", "close_price", "adj_close") == [
        (10.0, 2.5),
        (2.5, 2.5),
    ]
    assert read_served_rows("news", "article_id", "ticker_count") == [
        ("a", 2),
        ("b", 1),
        ("same", 1),
    ]


def test_change_feed_reports_change_type_and_changed_columns(spark, data_dir):
    changes_df = queries.gold_change_feed(spark, data_dir).filter(
        "table_name != 'company_lookup'"
    )
    changed_columns = ["company_name", "currency", "adj_close", "high_52w", "low_52w"]
    assert_rows(
        changes_df,
        [
            ("health_score", "A", None, None, "update", ["total_score"]),
            ("price_history", "A", on("2026-03-01"), None, "delete", []),
            ("price_history", "A", on("2026-03-02"), None, "update", changed_columns),
            ("price_history", "A", on("2026-03-10"), None, "insert", []),
            ("news_articles", None, None, "a", "update", ["tickers", "ticker_count"]),
            ("news_articles", None, None, "b", "insert", []),
        ],
    )


def test_applying_changes_is_idempotent_and_served_copy_matches_gold(lakes, lake):
    for snapshot in lakes:
        for gold_table in SERVED_TABLES.values():
            lake[gold_table].replace(snapshot[gold_table].read())
        publish_changes(lake)
    for name, gold_table in SERVED_TABLES.items():
        served_copy(lake, name).apply_changes(
            last_changes(lake, name).read(), col("change") == "delete"
        )
        assert collect_sorted_rows(
            served_copy(lake, name).read()
        ) == collect_sorted_rows(lake[gold_table].read())
    assert publish_changes(lake).isEmpty()


def test_compute_changes_ignores_float_differences_within_tolerance(spark):
    value_pairs = [
        (1.0, 1.0 + 1e-10),
        (1.0, 1.0 + 1e-8),
        (math.inf, math.inf),
        (math.inf, 1.0),
        (None, 0.0),
        (None, None),
    ]
    old_df, new_df = (
        frame(spark, "key int, value double", zip([None, 1, 2, 3, 4, 5], values))
        for values in zip(*value_pairs)
    )
    assert collect_sorted_rows(
        compute_changes(new_df, old_df, ("key",)), "key", "change"
    ) == [(key, "update") for key in (1, 3, 4)]


def test_publishes_serving_tables_from_raw_tables(spark, data_dir):
    report_df = queries.publish_serving_tables(spark, data_dir)
    dimensions = [
        ("company_lookup", "overwrite", 1, 1),
        ("health_score", "overwrite", 1, 1),
    ]
    assert_rows(
        report_df,
        [*dimensions, ("price_history", "append", 2, 2), ("news", "append", 3, 3)],
    )


def test_health_explanations_describe_each_company_metric(spark, data_dir):
    rows_by_topic = {
        row.topic: row for row in queries.health_explanations(spark, data_dir).collect()
    }
    expected = {
        "health_score": (
            "Weak",
            "A Bank passes 2 of the 6 checks that count for its sector. That makes 3 points",
        ),
        "profit_margin": (
            "passed",
            "keeps 25.0% of its sales as profit. The check asks for a figure above 10%",
        ),
        "revenue_growth": ("failed", "Sales fell by 3.1%."),
        "trailing_pe": ("passed", "made a loss"),
        "quick_ratio": ("not_counted", "not counted for Financial Services companies"),
        "dividend_yield": ("no_data", "No usable figure"),
        "revenue": (None, "It sells 4.1 billion EUR a year."),
    }
    assert sorted(row.position for row in rows_by_topic.values()) == list(range(14))
    for topic, (outcome, expected_text) in expected.items():
        assert (
            rows_by_topic[topic].outcome == outcome
            and expected_text in rows_by_topic[topic].explanation
        )
