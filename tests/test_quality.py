"""Tests for data quality rules, validators and quarantine, with hand-computed expected results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, current_date

from tests.records import bar, make_news_entry, filing, make_snapshot
from tests.support import (
    assert_rows,
    parse_timestamp,
    frame,
    on,
    create_raw_df,
    collect_sorted_rows,
    write_tables,
)
from tickerhouse.quality import validation
from tickerhouse.quality.queries import publish_quarantine
from tickerhouse.quality.rules import Rule, declared_suites, parse_suites
from tickerhouse.quality.verdicts import FilingValidator, NewsValidator, PriceValidator


@pytest.mark.parametrize(
    "declaration",
    [
        {"kind": "positive"},
        {"kind": "not_null"},
        {"kind": "between", "column": "x"},
        {"kind": "unique", "column": "x", "mostly": 2},
    ],
)
def test_invalid_rule_declaration_raises_value_error(declaration):
    with pytest.raises(ValueError):
        Rule(**declaration)


def test_custom_rule_is_added_only_once(spark):
    suite = declared_suites()["stock_prices"].with_rule(
        Rule("heavy trade", offends=col("volume") > 99)
    )
    suite = suite.with_rule(Rule("heavy trade", offends="true"))
    bars = [
        bar("A", "2026-03-02", "2026-03-02", volume=100, open=None),
        bar("B", "2026-03-02", "2026-03-02", volume=None),
    ]
    violations_df = validation.violations(
        suite, create_raw_df(spark, "price_bars", bars * 2)
    )
    assert_rows(
        violations_df.select("ticker", "failed_rules"),
        [("A", ["open_not_null", "heavy trade"])],
    )


@pytest.mark.parametrize("key_type", ["int", "string"])
def test_mostly_rule_passes_at_threshold_and_counts_duplicates_once(spark, key_type):
    suite_config = """
        [readings]
        batch_keys = ["batch"]
        row_keys = ["position"]
        rules = [{ kind = "not_null", column = "value", mostly = 0.8 }]"""
    suite = parse_suites(suite_config)["readings"]
    batches = {"passes": [1, 1, 1, 1, None], "fails": [1, 1, 1, None, None]}
    rows = [
        (name, *row)
        for name, values in batches.items()
        for row in zip([-64, -1, 0, 63, 64], values)
    ]
    readings_df = frame(
        spark, "batch string, position int, value int", [*rows, rows[4], rows[4]]
    )
    flagged_df = validation.flag_rows(
        suite, readings_df.withColumn("position", col("position").cast(key_type))
    )
    summary_df = validation.summarize_batches(suite, flagged_df)
    assert_rows(
        summary_df.select("batch", "row_count", "breaks_rules"),
        [("passes", 5, False), ("fails", 5, True)],
    )
    assert (
        collect_sorted_rows(
            validation.rejected_rows(suite, flagged_df, summary_df, current_date()),
            "batch",
        )
        == [("fails",)] * 2
    )


def test_price_validator_attributes_failures_to_most_specific_rows_and_column(spark):
    fetched_at = "2026-03-06 22:00"
    bars = [
        bar("TWO-FAULTS", fetched_at, "2026-03-06", low=0.0, volume=-1),
        bar("TWO-FAULTS", fetched_at, "2026-03-05", high=9.0),
        bar("INSIDE", fetched_at, "2026-03-06", high=9.0),
        bar("INSIDE", fetched_at, "2026-03-05"),
        bar("AT-LIMIT", fetched_at, "2026-03-03", low=0.01, high=None),
        bar("STALE", fetched_at, "2026-03-02", close=None),
        bar("FUTURE", fetched_at, "2026-03-07"),
    ]
    validator = PriceValidator(create_raw_df(spark, "price_bars", bars))
    expected_rejected = [
        ("TWO-FAULTS", "volume"),
        ("INSIDE", "multi-column"),
        ("INSIDE", "multi-column"),
        ("STALE", "index"),
    ]
    assert_rows(
        validator.rejected().select("ticker", "failed_column"), expected_rejected
    )
    assert_rows(validator.accepted().select("ticker"), [("AT-LIMIT",), ("FUTURE",)])


def test_invalid_statement_is_quarantined_while_others_are_accepted(spark):
    lines = filing("A", "2026-03-02")
    lines[-1]["confidence"] = 1.2
    validator = FilingValidator(create_raw_df(spark, "statement_lines", lines))
    assert_rows(validator.accepted().select("statement"), [("income",), ("balance",)])
    assert_rows(
        validator.rejected().select("statement", "line_no", "failed_column"),
        [("cash", 1, "confidence")],
    )
    assert_rows(
        validator.verdicts(),
        [("A", parse_timestamp("2026-03-02"), "quarantined", "rules", 2, 2)],
    )


def test_filing_without_cells_is_reported_as_incomplete(spark):
    empty_lines = [
        record | {"periods": None} for record in filing("EMPTY", "2026-03-02")
    ]
    equity_lines = [filing("OTHER", "2026-03-02")[0] | {"statement": "equity"}]
    results_df = FilingValidator(
        create_raw_df(spark, "statement_lines", empty_lines + equity_lines)
    ).verdicts()
    assert_rows(
        results_df,
        [
            (ticker, parse_timestamp("2026-03-02"), "failed", "incomplete", 0, 0)
            for ticker in ("EMPTY", "OTHER")
        ],
    )


def test_links_must_be_unique_only_within_a_poll(spark):
    entries = [
        make_news_entry("A", "2026-03-02", 0, "x", link="same"),
        make_news_entry("A", "2026-03-02", 1, "y", link="same"),
        *[make_news_entry("B", "2026-03-02", 0, "x", link="same")] * 2,
        *[
            make_news_entry("B", "2026-03-02", position, "z", link=None)
            for position in (1, 2)
        ],
    ]
    rejected_df = NewsValidator(
        create_raw_df(spark, "news_entries", entries)
    ).rejected()
    assert_rows(
        rejected_df.select("ticker", "item_pos", "failed_column"),
        [("A", 0, "link"), ("A", 1, "link")],
    )


@pytest.fixture
def flawed_dir(tmp_path) -> str:
    """Write raw tables with one rule violation per source, spanning both sides of the load cutoff."""
    tables = {
        "price_bars": [
            bar("A", "2026-03-03", "2026-03-02", high=9.0),
            bar("A", "2026-03-03", "2026-03-03"),
        ]
        * 2,
        "company_info": [
            make_snapshot("A", "2026-03-10", exchange=None, profit_margins=-6.0)
        ],
        "statement_lines": [
            row | {"label": None} if row["line_no"] else row
            for row in filing("A", "2026-03-02")
        ],
        "news_entries": [
            make_news_entry("A", "2026-03-10", 7, "a", title=None, source="Wire")
        ],
    }
    return write_tables(tmp_path, tables)


def test_quarantine_view_includes_all_sources_and_identifies_individual_bars(
    spark, flawed_dir
):
    columns = [
        "source",
        "trade_date",
        "symbol",
        "value",
        "source_name",
        "failed_column",
    ]
    assert_rows(
        publish_quarantine(spark, flawed_dir).select(*columns),
        [
            ("stock_prices", on("2026-03-02"), None, None, None, "multi-column"),
            ("company_info", None, "x", None, None, "exchange"),
            ("financials", None, None, 4.0, None, "label"),
            ("news", None, None, None, "Wire", "title"),
        ],
    )
