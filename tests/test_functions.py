from __future__ import annotations

from pyspark.sql.functions import col

from tests.support import assert_rows, parse_timestamp, frame, on
from tickerhouse.functions import dates, numbers


def test_parse_feed_timestamp_returns_utc_or_null(spark):
    cases = {
        "Tue, 06 Jan 2026 23:30:00 -0500": parse_timestamp("2026-01-07 04:30"),
        "Fri, 06 Jan 2026 23:30:00 +0530": parse_timestamp("2026-01-06 18:00"),
        "  sun, 8 MAR 2026 02:30:00 gmt ": parse_timestamp("2026-03-08 02:30"),
        "1 Nov 2026 05:30:00 -0000": parse_timestamp("2026-11-01 05:30"),
        "29 Feb 2026 10:00:00 GMT": None,
        "3 Mar 2026 24:00:00 GMT": None,
        "3 Mar 2026 23:59:60 GMT": None,
        "3 Mar 2026 10:00:00 +0060": None,
        "3 March 2026 10:00:00 GMT": None,
        "3 Mar 26 10:00:00 GMT": None,
        "3 Mar 2026 10:00 GMT": None,
        "3 Mar 2026 10:00:00 EST": None,
        "3 Mar 2026 10:00:00 GMT or so": None,
        "": None,
        None: None,
    }
    df = frame(spark, "text string", [(text,) for text in cases])
    assert_rows(
        df.select("text", dates.parse_feed_timestamp(col("text"))), cases.items()
    )


def test_extracts_year_fiscal_year_and_period_end_from_headers(spark):
    cases = [
        ("FY 2025", 2025, 2025, on("2025-12-31")),
        ("FY 2024-2025", 2024, 2025, on("2025-12-31")),
        ("Mar 28, 2026 (Q2)", 2026, 2026, on("2026-03-28")),
        (" mar 8, 2026 ", 2026, 2026, on("2026-03-08")),
        ("Feb 30, 2026 (Q1)", 2026, 2026, on("2026-12-31")),
        ("FY 2024-2025\n", 2024, 2024, on("2024-12-31")),
        ("FY ２０２５", None, None, None),
        ("TTM", None, None, None),
        (None, None, None, None),
    ]
    header = col("header")
    year = dates.extract_period_year(header)
    fiscal_year = dates.fiscal_year(header, year)
    df = frame(spark, "header string", [case[:1] for case in cases])
    assert_rows(
        df.select(header, year, fiscal_year, dates.period_end(header, fiscal_year)),
        cases,
    )


def test_windows_are_start_inclusive_and_end_exclusive(spark):
    cases = [
        (parse_timestamp("2026-03-08 03:59:59"), parse_timestamp("2026-03-08 00:00")),
        (parse_timestamp("2026-03-08 04:00"), parse_timestamp("2026-03-08 04:00")),
        (parse_timestamp("1969-12-31 23:00"), parse_timestamp("1969-12-31 20:00")),
    ]
    df = frame(spark, "time timestamp_ntz", [case[:1] for case in cases])
    assert_rows(df.select("time", dates.window_start(col("time"), 4)), cases)


def test_round_to_long_rounds_half_to_even_and_returns_null_on_overflow(spark):
    cases = [
        (2.7, 3),
        (2.5, 2),
        (3.5, 4),
        (-2.5, -2),
        (2.0**63, None),
        (-(2.0**63), -(2**63)),
        (float("nan"), None),
    ]
    df = frame(spark, "value double", [case[:1] for case in cases])
    assert_rows(df.select("value", numbers.round_to_long(col("value"))), cases)
