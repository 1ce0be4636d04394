"""Factories for synthetic raw records with valid defaults that tests can override."""

from __future__ import annotations

from tests.support import parse_timestamp, on
from tickerhouse.models.financials import MEASURE_LABELS


def bar(ticker: str, fetched_at: str, trade_date: str, **fields) -> dict:
    defaults = {
        "open": 10.0,
        "high": 1000.0,
        "low": 1.0,
        "close": 10.0,
        "volume": 5,
        "stock_splits": 0.0,
    }
    return (
        {
            "ticker": ticker,
            "fetched_at": parse_timestamp(fetched_at),
            "trade_date": on(trade_date),
        }
        | defaults
        | fields
    )


def make_snapshot(ticker: str, fetched_at: str, **fields) -> dict:
    defaults = dict.fromkeys(
        ["symbol", "exchange", "sector", "industry", "sector_disp", "long_name"], "x"
    )
    return (
        {
            "ticker": ticker,
            "fetched_at": parse_timestamp(fetched_at),
            "current_price": 10.0,
        }
        | defaults
        | fields
    )


def make_statement_line(
    ticker: str,
    fetched_at: str,
    statement: str,
    line_no: int,
    label: str | None,
    cells: dict,
    **fields,
) -> dict:
    key = {
        "ticker": ticker,
        "fetched_at": parse_timestamp(fetched_at),
        "statement": statement,
        "line_no": line_no,
    }
    periods = [{"period": period, "value": value} for period, value in cells.items()]
    return key | {"label": label, "confidence": 1.0, "periods": periods} | fields


def filing(
    ticker: str, fetched_at: str, period: str = "FY 2025", cash_flow: float = 9.0
) -> list[dict]:
    """Return the lines of complete income, balance sheet and cash flow statements, with capex set to 4."""
    return [
        make_statement_line(
            ticker,
            fetched_at,
            "income",
            0,
            MEASURE_LABELS["total_revenue"],
            {period: 100.0},
        ),
        make_statement_line(
            ticker,
            fetched_at,
            "balance",
            0,
            MEASURE_LABELS["total_assets"],
            {period: 50.0},
        ),
        make_statement_line(
            ticker,
            fetched_at,
            "cash",
            0,
            MEASURE_LABELS["operating_cash_flow"],
            {period: cash_flow},
        ),
        make_statement_line(
            ticker, fetched_at, "cash", 1, MEASURE_LABELS["capex"], {period: 4.0}
        ),
    ]


def make_news_entry(
    ticker: str, fetched_at: str, item_pos: int, article_id: str | None, **fields
) -> dict:
    published = f"{parse_timestamp(fetched_at):%d %b %Y %H:%M:%S} GMT"
    key = {
        "ticker": ticker,
        "fetched_at": parse_timestamp(fetched_at),
        "item_pos": item_pos,
    }
    return (
        key
        | {
            "id": article_id,
            "link": f"link-{article_id}",
            "title": "Title",
            "published": published,
        }
        | fields
    )
