"""End-to-end CLI tests, from importing a legacy lake to querying the new one."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pytest

from tests.records import make_news_entry
from tests.support import (
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    on,
    write_tables,
)
from tickerhouse import cli
from tickerhouse.portable_sql import load_sql
from tickerhouse.streaming.outages import OutageStream


@pytest.fixture
def old_bronze(tmp_path) -> Path:
    """Write a synthetic ticker-partitioned bronze layer with pandas, including vendor column names and type drift."""
    prices = {
        "Open": [1.0],
        "High": [3.0],
        "Low": [1.0],
        "Close": [2.0],
        "Volume": [7],
        "Stock Splits": [0.0],
    }
    cell = {
        "label": ["Assets"],
        "confidence": [0.9],
        "fiscal_year": ["FY 2025"],
        "value": [5],
        "year": [2025],
    }
    article = {
        "ticker": ["0700"],
        "id": [None],
        "link": ["l"],
        "published": pd.to_datetime(["2026-03-08 02:30+00:00"]),
    }
    files = {
        "stock_prices/ticker=0700/year=2026/month=03/date=05": prices,
        "stock_prices/ticker=0700/year=2026/month=03/date=06": prices
        | {"Close": [3], "Volume": [8.0]},
        "company_info/ticker=0700/year=2026/month=03/date=05": {
            "longName": [None],
            "trailingPE": ["Infinity"],
        },
        "company_info/ticker=0700/year=2026/month=03/date=06": {
            "longName": ["Old Co"],
            "trailingPE": [9],
            "x": [[1]],
        },
        "financials/ticker=0700/statement=balance/year=2025": cell,
        "news/ticker=0700/year=2026/month=03/date=08": article,
    }
    for partition_dir, columns in files.items():
        (tmp_path / "old" / partition_dir).mkdir(parents=True)
        pd.DataFrame(columns).to_parquet(
            tmp_path / "old" / partition_dir / "data.parquet", index=False
        )
    return tmp_path / "old"


def test_imported_lake_can_be_checked_searched_and_queried(lake, old_bronze, capsys):
    def run_cli(*args: str) -> int:
        return cli.main(["--lake", lake.folder, *args])

    pd.DataFrame({"x": [1]}).to_parquet(old_bronze / "news" / "stray.parquet")
    assert run_cli("import", str(old_bronze)) == 0
    assert "bronze/news/stray.parquet" in capsys.readouterr().out
    bars = (
        lake["stg_stock_prices"]
        .read()
        .select("ticker", "trade_date", "close_price", "volume")
    )
    assert_rows(
        bars, [("0700", on("2026-03-05"), 2.0, 7), ("0700", on("2026-03-06"), 3.0, 8)]
    )
    assert_rows(
        lake["int_financials_pivot"].read().select("fiscal_year", "total_assets"),
        [(2025, 5.0)],
    )
    assert_rows(
        lake["stg_news"].read().select("article_id", "published_at"),
        [("l", parse_timestamp("2026-03-08 02:30"))],
    )
    assert_rows(lake["mart_health_score"].read(), [("0700", 1.0, "Weak")])

    assert run_cli("check") == cli.EXIT_ASSERTIONS_FAILED
    assert run_cli("search", "--text", "old c") == 0
    assert "Old Co" in capsys.readouterr().out
    assert (
        run_cli(
            "sql",
            "SELECT sum(volume) * 1000 FROM stock_prices JOIN mart_company USING (ticker)",
        )
        == 0
    )
    assert "15000" in capsys.readouterr().out
    assert run_cli("compact", "stock_prices") == 0
    assert "load=000001" in capsys.readouterr().out
    assert run_cli("compact") == 0
    assert "state/imported_files/load=000001" in capsys.readouterr().out


def test_misplaced_file_fails_job_with_layout_error_code(lake, awkward_dir):
    misplaced_file = Path(lake.folder, "bronze", "news", "stray.parquet")
    misplaced_file.parent.mkdir(parents=True)
    misplaced_file.touch()
    assert (
        cli.main(["--lake", lake.folder, "run", "news", "--data", awkward_dir])
        == cli.EXIT_LAYOUT_ERROR
    )


def test_stream_supports_single_file_source_table(spark, lake, sample_dir):
    assert (
        cli.main(
            [
                "--lake",
                lake.folder,
                "stream",
                "outages",
                "--data",
                sample_dir,
                "--buckets",
                "2",
            ]
        )
        == 0
    )
    stream_dir = f"{lake.folder}/streams/outages"
    assert_matches_sql(
        OutageStream(spark, stream_dir, buckets=2).read(),
        load_sql("stream_fetch_outages"),
        sample_dir,
    )
    with pytest.raises(ValueError, match="is partitioned by"):
        OutageStream(spark, stream_dir, buckets=3).read()


def test_job_exits_with_error_when_assertions_fail(lake, tmp_path, capsys):
    tables = {
        "tickers": [{"ticker": "A"}],
        "news_entries": [
            make_news_entry("A", "2026-03-02", 0, None, link=None, title=None)
        ],
    }
    data_dir = write_tables(tmp_path / "raw", tables)
    assert (
        cli.main(["--lake", lake.folder, "run", "news", "--data", data_dir])
        == cli.EXIT_ASSERTIONS_FAILED
    )
    assert lake["stg_news"].read().count() == 1
    assert (
        cli.main(
            [
                "--lake",
                lake.folder,
                "sql",
                "SELECT source || ':' || failed_column FROM quarantine",
            ]
        )
        == 0
    )
    assert "news:title" in capsys.readouterr().out
