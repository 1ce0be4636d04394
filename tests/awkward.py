"""Synthetic raw tables with many ties, gaps, duplicates, boundary values and deliberately corrupted text."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from tickerhouse.analytics.filings import RATIO_LABELS
from tickerhouse.models.financials import MEASURE_LABELS, STATEMENTS
from tickerhouse.sources.raw import COMPANY_NUMBER_FIELDS

NAN, INF = float("nan"), float("inf")
TICKERS = [
    "0700",
    "700",
    "BRK.B",
    "A-1",
    "a/b=c",
    "TECHOR",
    "ÅÄÖ",
    "ﬁn",
    "😀",
    "",
    *(f"T{n}" for n in range(14)),
]
_FIRST_FETCH = datetime(2026, 2, 23)
# Timestamps around the cutoffs, at midnight, and in New York's daylight saving time gap.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2026, 3, 9),
    datetime(2026, 3, 8, 23, 59, 59, 999999),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 7),
    datetime(2026, 3, 20),
    datetime(2026, 3, 22, 1),
]


class _RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *edge_cases, share: float = 0.1):
        return self.choice(edge_cases) if self.random() < share else default

    def fetch_times(self, max_samples: int) -> list[datetime]:
        start_day = self.pick(0, 0, 0, 16)
        times = {
            self.mostly(
                _FIRST_FETCH
                + timedelta(days=self.randint(start_day, 25), hours=self.pick(3, 22)),
                *_EDGE_CASE_TIMESTAMPS,
            )
            for _ in range(self.randint(0, max_samples))
        }
        return sorted(
            times
            | {
                time + timedelta(seconds=1)
                for time in sorted(times)
                if self.random() < 0.2
            }
        )


def _generate_bar(dice: _RandomDataGenerator, corruption_rate: float) -> dict:
    close = dice.pick(10.0, 10.5, 11.0, 9.25, round(dice.uniform(8, 12), 2))
    valid_prices = {"open": close, "high": close + 1, "low": close - 1, "close": close}
    bar = {
        name: dice.mostly(
            value, None, NAN, INF, 0.0, -0.0, 0.01, 0.009, 50.0, share=corruption_rate
        )
        for name, value in valid_prices.items()
    }
    return bar | {
        "volume": dice.mostly(
            100, None, -1, 0, 2**53 + 1, 2**53, share=corruption_rate
        ),
        "dividends": dice.mostly(0.0, None, NAN, 0.5),
        "stock_splits": dice.mostly(0.0, None, NAN, INF, 2.0, 0.1, -3.0, share=0.04),
    }


def _generate_price_bars(dice: _RandomDataGenerator, ticker: str):
    for fetch_index, fetched_at in enumerate(dice.fetch_times(9)):
        latest_date = fetched_at.date() - timedelta(
            days=dice.mostly(0, 1, 3, 4, 9, -1, share=0.3)
        )
        num_days = dice.pick(1, 30, 30, 500) if fetch_index == 0 else dice.randint(1, 4)
        corruption_rate = dice.pick(0, 0, 0.01, 0.2)
        for days_back in range(num_days):
            trade_date = latest_date - timedelta(days=days_back)
            if days_back == 0 or (trade_date.weekday() < 5 and dice.random() < 0.9):
                yield {
                    "fetched_at": fetched_at,
                    "trade_date": trade_date,
                } | _generate_bar(dice, corruption_rate)


def _generate_company_info(dice: _RandomDataGenerator, ticker: str):
    sector = dice.pick(
        "Technology",
        "Technology",
        "Energy",
        "Industrials",
        "Financial Services",
        "energy",
        None,
    )
    name = dice.pick("Orbit TECH", "Téchno", "İstanbul Works", "Minor Corp", None)
    numbers = (
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        0.01,
        0.05,
        0.1,
        0.15,
        0.3,
        1.0,
        2.5,
        3.5,
        5.0,
        -5.01,
        25.0,
        100.0,
    )
    for fetched_at in dice.fetch_times(9):
        yield {field: dice.choice(numbers) for field in COMPANY_NUMBER_FIELDS} | {
            "fetched_at": fetched_at,
            "symbol": dice.mostly(ticker, None),
            "exchange": dice.mostly("NMS", None, "nms", "OTC", share=0.3),
            "sector": dice.mostly("x", None, ""),
            "industry": dice.mostly("y", None, ""),
            "sector_disp": dice.mostly(sector, "Energy ", None, ""),
            "industry_disp": dice.mostly("Tools", None, "Parts"),
            "long_name": dice.mostly(name, "", None),
            "long_business_summary": dice.mostly(
                "Makes things.", "Makes things. ", None, "😀" * 300
            ),
            "country": dice.mostly("Norway", None),
            "currency": dice.pick("NOK", None),
            "current_price": dice.mostly(
                dice.pick(0.01, 50.0, 200.0, 200.5), None, NAN, 0.0, share=0.2
            ),
            "total_revenue": dice.pick(
                2.5, 3.5, -2.5, 1e9 + 0.7, 2.0**63, -(2.0**63), 1e30, INF, None
            ),
            "market_cap": dice.pick(0.4, 7e9, 9e18, 9e18, -1.0, NAN),
        }


def _generate_statement_lines(dice: _RandomDataGenerator, ticker: str):
    quarter_ends = [
        date(2025, 12, 27) - timedelta(days=91 * quarters_back)
        for quarters_back in range(10)
    ]
    quarters = [
        f"{end:%b} {end.day}, {end.year} (Q{4 - i % 4})"
        for i, end in enumerate(quarter_ends)
    ]
    edge_case_headers = [
        "FY 2024-2025",
        "FY 2025-2026",
        "FY 2026",
        "feb 30, 2026 (Q1)",
        " NOV 8, 2025 ",
        "2023",
        "x12025",
        "TTM",
        None,
    ]
    headers = dice.pick(
        quarters,
        ["FY 2025", "FY 2024", "FY 2022"],
        ["FY 2024", "FY 2023"],
        quarters[2:],
    )
    labels = [
        *MEASURE_LABELS.values(),
        *RATIO_LABELS.values(),
        "total revenue",
        "Assets ",
    ]
    labels_by_statement = {
        "income": ["Total Revenue"],
        "cash": [MEASURE_LABELS["operating_cash_flow"], MEASURE_LABELS["capex"]],
    }
    for fetched_at in dice.fetch_times(5):
        new_headers = (
            ["FY 2027"]
            if fetched_at >= datetime(2026, 3, 9) and dice.random() < 0.3
            else []
        )
        columns = new_headers + dice.mostly(
            headers, headers[:1], headers[1:], share=0.3
        )
        columns += dice.sample(edge_case_headers, dice.pick(0, 0, 2))
        for statement in dice.mostly(
            STATEMENTS, ["income"], ["equity"], [*STATEMENTS, ""]
        ):
            corruption_rate = dice.pick(0, 0, 0, 0.2)
            for line_no, label in enumerate(
                labels_by_statement.get(statement, []) + dice.choices(labels, k=5)
            ):
                cells = [
                    {
                        "period": header,
                        "value": dice.mostly(float(dice.randint(-2, 9)), None, NAN),
                    }
                    for header in columns
                ]
                yield {
                    "fetched_at": fetched_at,
                    "statement": statement,
                    "line_no": line_no * 40,
                    "label": dice.mostly(label, None, share=corruption_rate),
                    "depth": dice.pick(0, None),
                    "section": dice.pick("a", "B", None),
                    "confidence": dice.mostly(
                        dice.pick(0.0, 0.5, 1.0, None, NAN),
                        1.2,
                        -0.1,
                        share=corruption_rate,
                    ),
                    "periods": dice.mostly(cells, None, [], [None, *cells]),
                }


def _generate_published_date(
    dice: _RandomDataGenerator, base_time: datetime
) -> str | None:
    published_at = base_time.replace(microsecond=0) - timedelta(
        hours=dice.pick(-2, 0, 1, 4, 24, 50, 90)
    )
    valid_date = f"{published_at:%a, %d %b %Y %H:%M:%S} {dice.pick('+0000', '-0500', '+0530', 'GMT')}"
    return dice.mostly(
        valid_date,
        f"  {valid_date.lower()} ",
        f"{published_at.day} {published_at:%b %Y %H:%M:%S} -0000",
        "Sun, 08 Mar 2026 02:30:00 GMT",
        "30 Feb 2026 10:00:00 GMT",
        "3 Mar 2026 24:00:00 GMT",
        "3 Mar 2026 10:00:00 EST",
        published_at.isoformat(),
        "",
        None,
        share=0.25,
    )


def _generate_news_entries(dice: _RandomDataGenerator, ticker: str):
    for fetched_at in dice.fetch_times(10):
        base_time = fetched_at - timedelta(days=dice.mostly(0, 3, 4, share=0.3))
        for position in range(dice.randint(1, 5)):
            story_id = dice.randint(0, 60)
            yield {
                "fetched_at": fetched_at,
                "item_pos": position * 32,
                "id": dice.mostly(
                    f"id{story_id}",
                    None,
                    None,
                    "",
                    f"😀{story_id}",
                    f"ﬁ{story_id}",
                    share=0.25,
                ),
                "link": dice.mostly(
                    f"link{story_id}", None, None, "", f"link{story_id + 1}", share=0.25
                ),
                "title": dice.mostly(f"Title {dice.randint(0, 3)}", None, ""),
                "summary": dice.pick(" Text ", None),
                "published": _generate_published_date(dice, base_time),
                "source": dice.pick("Wire", None),
            }


def _generate_fetch_log(dice: _RandomDataGenerator, ticker: str):
    for source in ("stock_prices", "news"):
        for fetched_at in dice.fetch_times(12):
            for attempt in range(1, dice.randint(1, 3) + 1):
                error = dice.pick("timeout", "timeout", "", None)
                yield {
                    "source": source,
                    "fetched_at": fetched_at,
                    "attempt": attempt,
                    "error": error,
                }


def _generate_company_payloads(dice: _RandomDataGenerator, ticker: str):
    values = (
        1,
        -2.5,
        1e21,
        "Infinity",
        "1.5",
        'a "b" \\ é\n',
        "",
        None,
        True,
        [1],
        {"symbol": "inner"},
    )
    keys = (
        "symbol",
        "longName",
        "trailingPE",
        "MARKETCAP",
        "beta",
        "long_name",
        "",
        "a.b",
        "staff",
    )
    for fetched_at in dice.fetch_times(4):
        text = json.dumps(
            {key: dice.choice(values) for key in dice.sample(keys, 6)},
            indent=dice.pick(None, 1),
        )
        edge_cases = (
            text[:-1],
            text[:20],
            text + "x",
            text + text,
            f"[{text}]",
            f" {text}\n",
            "{}",
            "null",
            "",
            None,
        )
        yield {
            "fetched_at": fetched_at,
            "payload": dice.mostly(text, *edge_cases, share=0.4),
        }


def _generate_lake_files(dice: _RandomDataGenerator) -> list[dict]:
    paths = {
        "/".join(
            [
                dice.mostly("bronze", "Bronze", "x/bronze"),
                dice.pick(
                    "stock_prices", "company_info", "news", "financials", "news_old"
                ),
                dice.mostly(f"ticker={dice.pick('0700', 'A')}", "ticker=", "Ticker=A"),
                dice.mostly("year=2026", "statement=cash/year=2025", "year=26"),
                dice.mostly("month=02", "month=13", "month=2"),
                dice.pick("date=01", "date=28", "date=29", "update=01", "day=01"),
                dice.mostly(
                    "a.parquet",
                    ".parquet",
                    "a.PARQUET",
                    "_SUCCESS",
                    "b c.parquet",
                    share=0.4,
                ),
            ]
        )
        for _ in range(400)
    }
    return [
        {
            "path": path,
            "size_bytes": dice.pick(0, 7, 2**40),
            "modified_at": _FIRST_FETCH,
        }
        for path in sorted(paths)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate records for each raw table. Table keys are respected, but other values may be invalid."""
    rng = _RandomDataGenerator(seed)
    generators = {
        "price_bars": _generate_price_bars,
        "company_info": _generate_company_info,
        "statement_lines": _generate_statement_lines,
        "news_entries": _generate_news_entries,
        "fetch_log": _generate_fetch_log,
        "company_payloads": _generate_company_payloads,
    }
    tables = {}
    for name, generate_rows in generators.items():
        rows = [
            row | {"ticker": ticker}
            for ticker in TICKERS
            for row in generate_rows(rng, ticker)
        ]
        rows = [
            row | {"attempt_id": row_id, "payload_id": row_id}
            for row_id, row in enumerate(rows)
        ]
        rows += rng.choices(rows, k=len(rows) // 5)
        tables[name] = rng.sample(rows, len(rows))
    return tables | {
        "tickers": [
            {"ticker": ticker} for ticker in [*TICKERS[:-3], "0700", "NO-DATA"]
        ],
        "lake_files": _generate_lake_files(rng),
        "exchange_names": [{"exchange_code": "NMS", "exchange_name": "North Market"}],
    }
