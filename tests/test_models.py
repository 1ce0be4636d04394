"""Tests for the silver and gold models, with hand-computed expected results."""

from __future__ import annotations

from tests.records import make_statement_line
from tests.support import assert_rows, parse_timestamp, frame, create_raw_df
from tickerhouse.models import financials, health
from tickerhouse.models.financials import MEASURE_LABELS

NAN = float("nan")
# Ticker, sector, the eight ratios in RATIO_CHECKS order, free cash flow, expected score and expected label.
SCORE_CASES = [
    ("ALL", "Technology", (20, 20, 15, 50, 2, 2, 10, 10), 1, 9.0, "Strong"),
    ("EDGE", "Technology", (10, 15, 25, 100, 1, 1, 5, 5), 0, 0.0, "Weak"),
    ("BLANK", None, (None,) * 8, None, 0.0, "Weak"),
    ("NAN", None, (NAN,) * 8, NAN, 0.0, "Weak"),
    ("NEGATIVE", "Technology", (-5, -5, -3, -10, 0.5, None, -1, -1), -1, 2.0, "Weak"),
    ("NO-FILING", "Technology", (20, 20, 15, 50, 2, 2, 10, 10), None, 8.0, "Strong"),
    ("SEVEN", "Technology", (20, 20, 15, 50, 2, 2, 10, 0), 0, 7.0, "Strong"),
    ("THREE", "Technology", (20, 20, 15, 500, 0.1, 0, 0, 0), 0, 3.0, "Weak"),
    (
        "BANK5",
        "Financial Services",
        (20, 20, 15, 500, 0.1, 2, 10, 0),
        -1,
        8.0,
        "Strong",
    ),
    (
        "BANK3",
        "Financial Services",
        (20, 20, 15, 500, 0.1, 0, 0, 0),
        1,
        5.0,
        "Moderate",
    ),
    ("BANK1", "Financial Services", (20, 0, 30, 50, 2, 0, 0, 0), 1, 2.0, "Weak"),
    (
        "NOT-A-BANK",
        "financial services",
        (20, 0, 30, 50, 2, 0, 0, 0),
        1,
        4.0,
        "Moderate",
    ),
    ("OIL5", "Energy", (20, 20, 15, 50, 2, 2, 0, 0), 1, 6.0, "Moderate"),
    ("INDUSTRY3", "Industrials", (20, 20, 30, 50, 2, 0, 0, 0), 1, 4.0, "Moderate"),
]


def test_health_scores_and_labels(spark):
    ratio_schema = ", ".join(f"{check.metric} double" for check in health.RATIO_CHECKS)
    companies_df = frame(
        spark,
        f"ticker string, sector string, {ratio_schema}",
        [(*case[:2], *case[2]) for case in SCORE_CASES],
    )
    cash_flow_rows = [
        (case[0], 2025, case[3]) for case in SCORE_CASES if case[3] is not None
    ]
    yearly_df = frame(
        spark, "ticker string, fiscal_year int, free_cash_flow double", cash_flow_rows
    )
    scores_df = health.scored_companies(companies_df, yearly_df).select(
        "ticker", "total_score", "health_label"
    )
    assert_rows(scores_df, [(case[0], *case[4:]) for case in SCORE_CASES])


def test_pivot_selects_highest_confidence_cell_then_max_across_statements(spark):
    income_label = MEASURE_LABELS["net_income"]
    lines = [
        make_statement_line(
            "A",
            "2026-03-02",
            "income",
            0,
            income_label,
            {"FY 2024": 5.0},
            confidence=0.9,
        ),
        make_statement_line(
            "A",
            "2026-03-02",
            "income",
            1,
            income_label,
            {"FY 2024": 20.0},
            confidence=0.5,
        ),
        make_statement_line(
            "A",
            "2026-03-02",
            "income",
            2,
            income_label,
            {"FY 2024": 30.0},
            confidence=None,
        ),
        make_statement_line(
            "A", "2026-03-02", "cash", 0, income_label, {"FY 2024": 7.0}, confidence=0.1
        ),
        make_statement_line(
            "A",
            "2026-03-02",
            "cash",
            1,
            MEASURE_LABELS["operating_cash_flow"],
            {"FY 2024": 10.0},
        ),
        make_statement_line(
            "A", "2026-03-02", "cash", 2, MEASURE_LABELS["capex"], {"FY 2024": 4.0}
        ),
        make_statement_line(
            "A",
            "2026-03-02",
            "cash",
            3,
            "Something Else",
            {"FY 2025": 1.0, "FY 2026": None},
        ),
    ]
    yearly_df = financials.yearly_financials(
        create_raw_df(spark, "statement_lines", lines)
    )
    assert_rows(
        yearly_df.select("fiscal_year", "net_income", "free_cash_flow"),
        [(2024, 7.0, 6.0), (2025, None, None)],
    )
    assert_rows(
        financials.get_latest_year(yearly_df).select("fiscal_year", "free_cash_flow"),
        [(2025, None)],
    )


def test_newer_fetch_drops_omitted_lines_but_preserves_omitted_years(spark):
    lines = [
        make_statement_line(
            "A", "2026-03-02", "balance", 0, "Assets", {"FY 2025": 1.0, "FY 2024": 2.0}
        ),
        make_statement_line(
            "A", "2026-03-09", "balance", 0, "Liabilities", {"FY 2025": 3.0}
        ),
    ]
    line_items_df = financials.current_line_items(
        create_raw_df(spark, "statement_lines", lines)
    )
    assert_rows(
        line_items_df.select("fiscal_year", "label", "value"),
        [(2025, "Liabilities", 3.0), (2024, "Assets", 2.0)],
    )


def test_unpivots_statements_with_one_column_per_period(spark):
    schema = """
        ticker string, fetched_at timestamp_ntz, statement string, line_no int, label string, depth int,
        is_abstract boolean, is_total boolean, section string, confidence double,
        `FY 2024` double, `Mar. 28, 2026 (Q2)` bigint"""
    wide_df = frame(
        spark,
        schema,
        [
            (
                "A",
                parse_timestamp("2026-04-06"),
                "income",
                0,
                "Sales",
                1,
                False,
                True,
                None,
                1.0,
                None,
                10,
            )
        ],
    )
    cells_df = financials.melt(financials.collect_period_columns(wide_df))
    assert_rows(
        cells_df.select("period_pos", "period", "value", "year"),
        [(1, "Mar. 28, 2026 (Q2)", 10.0, 2026)],
    )
