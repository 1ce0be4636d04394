"""Test analytics and reports on small synthetic datasets against hand-calculated results for boundary cases."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest

from tests.records import (
    bar,
    make_news_entry,
    filing,
    make_statement_line,
    make_snapshot,
)
from tests.support import assert_rows, parse_timestamp, on, write_tables
from tickerhouse.analytics import queries as analytics
from tickerhouse.models.financials import MEASURE_LABELS
from tickerhouse.plans import queries as plans
from tickerhouse.quality import queries as quality
from tickerhouse.serving import queries as serving
from tickerhouse.sources import queries as sources
from tickerhouse.sources.raw import SCHEMAS

EARLY, LATE = "2026-03-02", "2026-03-16"
REVENUE = MEASURE_LABELS["total_revenue"]
INCOME = MEASURE_LABELS["net_income"]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given raw tables; all others are empty."""
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)
    )


def march_date(day: int):
    return on("2026-02-28") + timedelta(days=day)


def make_bars_from_closes(ticker: str, closes_by_day: dict[int, float]) -> list[dict]:
    return [
        bar(ticker, str(march_date(day)), str(march_date(day)), close=close)
        for day, close in closes_by_day.items()
    ]


def test_chart_bars_start_weeks_on_monday_and_skip_invalid_prices(run):
    bars = [
        bar("A", LATE, "2026-03-01", open=2.0, close=3.0, high=4.0),
        bar(
            "A", LATE, "2026-03-02", open=5.0, close=6.0, high=9.0, low=0.01, volume=-1
        ),
        bar("A", LATE, "2026-03-03", low=0.009),
    ]
    assert_rows(
        run(analytics.price_chart_bars, price_bars=bars).drop("ticker"),
        [
            ("week", on("2026-02-23"), 2.0, 4.0, 1.0, 3.0, 5, 1),
            ("week", march_date(2), 5.0, 9.0, 0.01, 6.0, 0, 1),
            ("month", march_date(1), 2.0, 9.0, 0.01, 6.0, 5, 2),
        ],
    )


def test_beta_requires_twenty_return_days(run):
    # All prices alternately double and halve, so each ticker's return equals the market return.
    bars = make_bars_from_closes("TWENTY", {day: 1.0 + day % 2 for day in range(21)})
    bars += make_bars_from_closes(
        "NINETEEN", {day: 1.0 + day % 2 for day in range(20)}
    ) + make_bars_from_closes("ONE", {0: 1.0, 1: 2.0})
    assert_rows(
        run(analytics.price_risk, price_bars=bars),
        [
            ("TWENTY", 20, math.log(2) * math.sqrt(252 * 20 / 19), 0.5, 1.0),
            (
                "NINETEEN",
                19,
                math.log(2) * math.sqrt(252 * (19 - 1 / 19) / 18),
                0.5,
                None,
            ),
            ("ONE", 1, None, 1.0, None),
        ],
    )


def test_sector_returns_use_latest_snapshot_before_trade_date(run):
    snapshots = [
        make_snapshot("A", EARLY, sector_disp="Energy", market_cap=300.0),
        make_snapshot("A", "2026-03-03", sector_disp="Other", market_cap=1.0),
        make_snapshot("B", EARLY, sector_disp="Energy", market_cap=100.0),
        make_snapshot("C", "2026-03-01", sector_disp="Energy", market_cap=100.0),
        make_snapshot("C", EARLY, sector_disp="Energy", market_cap=0.0),
    ]
    bars = [
        row
        for ticker, close in zip("ABC", (12.0, 8.0, 99.0))
        for row in make_bars_from_closes(ticker, {2: 10.0, 3: close})
    ]
    returns = run(
        analytics.sector_daily_returns, price_bars=bars, company_info=snapshots
    )
    assert_rows(returns, [("Energy", march_date(3), 2, 1.0, 1.1)])


def test_price_reaction_uses_closes_within_seven_days(run):
    entries = [
        make_news_entry("A", str(march_date(day)), 0, f"on {day}")
        for day in (1, 7, 8, 9)
    ]
    reactions = run(
        analytics.news_price_reaction,
        price_bars=make_bars_from_closes("A", {1: 10.0, 15: 15.0}),
        news_entries=entries,
    )
    assert_rows(
        reactions.drop("ticker", "published_at"),
        [
            ("on 1", None, None, None),
            ("on 7", march_date(1), None, None),
            ("on 8", march_date(1), march_date(15), 1.5),
            ("on 9", None, march_date(15), None),
        ],
    )


def test_trailing_revenue_and_growth_enforce_300_and_380_day_limits(run):
    def make_revenue_line(ticker: str, span_days: int, year_days: int) -> dict:
        revenue_by_offset = {0: 3.0, 90: 3.0, 180: 3.0, span_days: 3.0} | {
            year_days + 90 * quarter: 2.0 for quarter in range(4)
        }
        cells = {
            f"{march_date(1 - days_ago):%b %d, %Y} (Q1)": value
            for days_ago, value in revenue_by_offset.items()
        }
        return make_statement_line(ticker, LATE, "income", 0, REVENUE, cells)

    lines = [
        make_revenue_line("WITHIN", 300, 380),
        make_revenue_line("LONG SPAN", 301, 380),
        make_revenue_line("LONG YEAR", 300, 381),
    ]
    growth = run(analytics.trailing_revenue_growth, statement_lines=lines).filter(
        "period_end = '2026-03-01'"
    )
    expected = [
        ("WITHIN", 12.0, 1.5),
        ("LONG SPAN", None, None),
        ("LONG YEAR", 12.0, None),
    ]
    assert_rows(growth.select("ticker", "trailing_revenue", "growth_factor"), expected)


def test_computes_ratios_and_health_metrics_from_filings(run):
    line_items = {
        REVENUE: {"FY 2025": 200.0, "FY 2024": 160.0, "FY 2022": 1.0},
        INCOME: {"FY 2025": 30.0},
        "Earnings Per Share": {"FY 2025": 2.0, "FY 2024": -4.0},
        "Total Equity": {"FY 2025": -60.0},
        "Commercial Paper": {"FY 2025": 5.0},
        "Term Debt, Noncurrent": {"FY 2025": 10.0},
        "Current Assets": {"FY 2025": 9.0, "FY 2024": 9.0},
        "Current Liabilities": {"FY 2025": 6.0, "FY 2024": 0.0},
    }
    lines = [
        make_statement_line("A", LATE, "income", line_number, *item)
        for line_number, item in enumerate(line_items.items())
    ]
    assert_rows(
        run(analytics.filing_ratios, statement_lines=lines)
        .filter("fiscal_year > 2022")
        .drop("ticker"),
        [
            (2025, 15.0, 2.0, 15.0, -50.0, -25.0, 1.5, 25.0, 150.0),
            (2024, None, -4.0, *[None] * 6),
        ],
    )
    snapshots = [make_snapshot("A", LATE, dividend_yield=0.1), make_snapshot("B", LATE)]
    assert_rows(
        run(analytics.filing_health_metrics, company_info=snapshots),
        [
            ("A", 2025, 15.0, -50.0, 5.0, -25.0, 1.5, 150.0, True, None, None),
            ("B", *[None] * 7, False, None, None),
        ],
    )


def test_score_history_uses_filings_from_their_fetch_date(run):
    lines = [
        *filing("A", "2026-03-03 23:00"),
        *filing("A", "2026-03-04", cash_flow=1.0),
    ]
    snapshots = [make_snapshot("A", str(march_date(day))) for day in (2, 3, 4)]
    history = run(
        analytics.health_score_history, statement_lines=lines, company_info=snapshots
    )
    expected = [
        (march_date(2), None, 0.0, None),
        (march_date(3), 5.0, 1.0, "Weak"),
        (march_date(4), -3.0, 0.0, "Weak"),
    ]
    assert_rows(history.drop("ticker", "health_label"), expected)


def test_sector_summary_and_peer_ranks(run):
    companies = {
        "A": ("Oil", -5.0),
        "B": ("Oil", 20.0),
        "C": (None, 20.0),
        "D": (None, 40.0),
        "E": (None, math.inf),
    }
    snapshots = [
        make_snapshot(
            ticker, LATE, sector_disp="S", industry_disp=industry, trailing_pe=ratio
        )
        for ticker, (industry, ratio) in companies.items()
    ]
    assert_rows(
        run(analytics.sector_health_summary, company_info=snapshots),
        [
            ("industry", "S", "Oil", 2, 0, 0, 2, 1.0, 7.5),
            ("industry", "S", None, 3, 0, 0, 3, 1 / 3, 30.0),
            ("sector", "S", None, 5, 0, 0, 5, 0.6, 20.0),
            ("market", None, None, 5, 0, 0, 5, 0.6, 20.0),
        ],
    )
    ranks = run(analytics.sector_peer_ranks).select(
        "ticker", "peers", "peer_rank", "sector_median"
    )
    assert_rows(
        ranks, [(ticker, 4, rank, 20.0) for ticker, rank in zip("ABCD", (1, 2, 2, 4))]
    )


def test_centrality_of_hub_and_spoke_graph(run):
    mentions = {"1": "HA", "2": "HA", "3": "HA", "4": "HB", "alone": "Z", "trio": "UVW"}
    entries = [
        make_news_entry(ticker, EARLY, index, article)
        for index, article in enumerate(mentions)
        for ticker in mentions[article]
    ]
    # The three ranks sum to 3, so the hub's rank h iterates as 0.15 + 0.85 (3 - h), converging from 1 to 2.7 / 1.85.
    hub_rank, prev_hub_rank = (
        2.7 / 1.85 + (1 - 2.7 / 1.85) * (-0.85) ** iterations for iterations in (20, 19)
    )
    ranks = [
        ("H", 2, hub_rank),
        ("A", 1, 0.15 + 0.85 * prev_hub_rank * 3 / 4),
        ("B", 1, 0.15 + 0.85 * prev_hub_rank / 4),
    ]
    ranks += [(ticker, 2, 1.0) for ticker in "UVW"]
    assert_rows(
        run(analytics.co_mention_rank, news_entries=entries),
        [(*node, rank / 6) for *node, rank in ranks],
    )


def test_kpi_cards_and_ten_latest_articles(run):
    entries = [
        make_news_entry("A", EARLY, index, f"a{index:02}") for index in range(11)
    ]
    entries += [
        make_news_entry("A", LATE, 0, "newest"),
        make_news_entry("A", LATE, 1, "untitled", title=None),
        make_news_entry("X", LATE, 0, "x"),
    ]
    cards = run(
        serving.kpi_cards,
        company_info=[
            make_snapshot("A", EARLY),
            make_snapshot("A", LATE, exchange="NMS"),
            make_snapshot("B", LATE, exchange="nms"),
        ],
        exchange_names=[{"exchange_code": "NMS", "exchange_name": "NASDAQ"}],
        price_bars=make_bars_from_closes("A", {2: 7.0, 3: None}),
        news_entries=entries,
    )
    assert_rows(
        cards.select(
            "ticker",
            "exchange_name",
            "last_trade_date",
            "last_close",
            "articles",
            "last_published_at",
        ),
        [
            ("A", "NASDAQ", march_date(2), 7.0, 13, parse_timestamp(LATE)),
            ("B", "nms", None, None, 0, None),
        ],
    )
    latest_articles = run(serving.recent_news).select("feed_rank", "article_id")
    assert_rows(
        latest_articles,
        enumerate(["newest", *(f"a{index:02}" for index in range(9))], 1),
    )


def test_inventory_date_range_excludes_invalid_dates_and_empty_files(run):
    sizes_by_partition = {
        "02/date=30": 5,
        "03/date=01": 0,
        "03/date=02": 7,
        "03/date=09": 1,
        "3/date=10": 100,
    }
    files = [
        {
            "path": f"bronze/news/ticker=007/year=2026/month={partition}/x.parquet",
            "size_bytes": size,
            "modified_at": parse_timestamp(LATE),
        }
        for partition, size in sizes_by_partition.items()
    ]
    assert_rows(
        run(sources.lake_inventory, lake_files=files),
        [("news", "007", 4, 13, 1, 1, march_date(2), march_date(9))],
    )


def test_fetch_plan_skips_ticker_saved_yesterday(run):
    bars = (
        make_bars_from_closes("YESTERDAY", {19: 1.0})
        + make_bars_from_closes("BEHIND", {18: 1.0, 20: 1.0})
        + make_bars_from_closes("UNLISTED", {1: 1.0})
    )
    tickers = [{"ticker": ticker} for ticker in ("YESTERDAY", "BEHIND", "NEW", "NEW")]
    assert_rows(
        run(plans.price_fetch_plan, price_bars=bars, tickers=tickers),
        [
            ("YESTERDAY", march_date(19), "up_to_date", None),
            ("BEHIND", march_date(18), "incremental", march_date(19)),
            ("NEW", None, "backfill", on("2024-03-20")),
        ],
    )


def test_run_summary_uses_latest_daily_fetch_and_completeness_uses_latest_filing(run):
    summary = run(
        plans.run_summary,
        tickers=[{"ticker": ticker} for ticker in "ABCD"],
        price_bars=[
            bar("A", "2026-03-06 10:00", "2026-03-02"),
            bar("A", "2026-03-06 11:00", "2026-03-03"),
            bar("B", "2026-03-06 10:00", "2026-03-02"),
        ],
        company_info=[make_snapshot("C", "2026-03-06")],
        statement_lines=[*filing("A", EARLY), *filing("A", LATE)[1:]],
    )
    expected = [
        ("financials", march_date(2), 4, 1, 0, 0, 3),
        ("financials", march_date(16), 4, 0, 0, 1, 3),
    ]
    assert_rows(summary, [("stock_prices", march_date(6), 4, 1, 1, 1, 1), *expected])
    assert_rows(
        run(quality.completeness_gate).filter("ticker = 'A'"),
        [("A", True, False, ["income"], False)],
    )


def test_gaps_exclude_non_trading_days(run):
    bars = make_bars_from_closes(
        "MARKET", dict.fromkeys([5, 6, 9, 10, 11, 12, 13], 1.0)
    ) + make_bars_from_closes("A", {5: 1.0, 10: None, 12: 1.0})
    gaps = run(quality.missing_trading_days, price_bars=bars)
    assert_rows(
        gaps,
        [
            ("A", march_date(6), march_date(9), 2),
            ("A", march_date(11), march_date(11), 1),
        ],
    )


def test_price_revisions_quarantine_outcomes_and_source_profile(run):
    bars = [
        bar("A", EARLY, EARLY, close=math.nan),
        bar("A", "2026-03-03", EARLY, close=None),
    ]
    bars += [
        bar("A", "2026-03-04", EARLY, close=2.0, volume=6),
        *[bar("BB", EARLY, EARLY, close=None)] * 2,
    ]
    assert_rows(
        run(quality.price_revisions, price_bars=bars),
        [
            (
                "A",
                march_date(2),
                parse_timestamp("2026-03-04"),
                parse_timestamp("2026-03-03"),
                ["close", "volume"],
                None,
                2.0,
            )
        ],
    )
    outcomes = run(quality.quarantine_outcomes).drop("failed_expectation")
    assert_rows(outcomes, [("A", "close", 2, 0, 0, 2), ("BB", "close", 1, 1, 0, 0)])
    profile = run(quality.source_profile).filter(
        "table_name = 'price_bars' AND column_name IN ('ticker', 'close')"
    )
    assert_rows(
        profile.drop("table_name"),
        [("ticker", 5, 0, 2, None, None, 2), ("close", 5, 4, 1, 2.0, 2.0, None)],
    )


def test_restated_revenue_is_reported_reconciled_and_dropped_by_watermark(run):
    revenue_by_date = {EARLY: 4.0, "2026-03-09": 4.0, LATE: 5.0}
    lines = [
        make_statement_line("A", day, "income", 0, REVENUE, {"FY 2025": value})
        for day, value in revenue_by_date.items()
    ]
    lines.append(
        make_statement_line(
            "B", LATE, "income", 0, REVENUE, {"FY 2026": 1.0, "FY 2025": 2.0}
        )
    )
    restatements = run(quality.statement_restatements, statement_lines=lines)
    assert_rows(
        restatements,
        [
            (
                "A",
                "income",
                REVENUE,
                "FY 2025",
                parse_timestamp(LATE),
                parse_timestamp("2026-03-09"),
                4.0,
                5.0,
            )
        ],
    )
    assert_rows(
        run(
            quality.revenue_reconciliation,
            company_info=[make_snapshot("A", LATE, total_revenue=4e6)],
        ),
        [
            ("A", 4_000_000, 2025, 5e6, 0.8, "both"),
            ("B", None, 2026, 1e6, None, "filing_only"),
        ],
    )
    assert_rows(
        run(quality.watermark_losses),
        [("stg_financials", "A", 0, 1), ("stg_financials", "B", 1, 0)],
    )


def test_value_coverage_passes_at_exactly_80_percent(run):
    cells = dict(zip("abcde", [1.0, 2.0, 3.0, 4.0, math.nan]))
    lines = [
        make_statement_line("A", LATE, "cash", 0, "x", cells),
        make_statement_line("B", LATE, "cash", 0, "x", cells | {"d": None}),
    ]
    coverage = run(quality.statement_value_coverage, statement_lines=lines * 2).drop(
        "fetched_at", "statement"
    )
    assert_rows(coverage, [("A", 5, 4, 0.8, True, 0), ("B", 5, 3, 0.6, False, 2)])
