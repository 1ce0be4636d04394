"""Load raw rows into bronze. The latest fetch always wins, so loads are idempotent and may arrive out of order.

Each task holds the rows it deduplicates and writes, so large loads set ``tasks`` to the minimum parallelism they need.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tickerhouse.functions.dates import fetch_date, time_literal
from tickerhouse.lake.layout import Lake
from tickerhouse.lake.table import Table
from tickerhouse.models import company, financials, news, prices
from tickerhouse.operators.sizing import repartition_by_key, estimate_task_count
from tickerhouse.sources.payloads import with_fields
from tickerhouse.sources.raw import RawTables


def land_bars(lake: Lake, bars: DataFrame, tasks: int = 1) -> None:
    """Upsert price bars into bronze by ticker and trade date."""
    table = lake["stock_prices"]
    table.upsert(
        repartition_by_key(bars, prices.BAR_KEY, tasks).withColumns(
            table.partitioning.values()
        ),
        gather=False,
    )


def append_bars(lake: Lake, bars: DataFrame) -> None:
    """Append bars as is, one load per fetch date, deferring deduplication to ``compact_bars``."""
    table = lake["stock_prices"]
    table.append(
        bars.withColumns(table.partitioning.values()), separate_by=fetch_date()
    )


def compact_bars(lake: Lake) -> None:
    """Compact appended loads, keeping only the latest bar per ticker and trade date."""
    lake["stock_prices"].compact(prices.current_bars)


def land_snapshots(lake: Lake, company_info: DataFrame, tasks: int = 1) -> None:
    """Upsert one company snapshot per ticker and fetch date."""
    lake["company_info"].upsert(
        repartition_by_key(
            company.with_snapshot_date(company_info), company.SNAPSHOT_KEY, tasks
        ),
        gather=False,
    )


def land_payloads(lake: Lake, payloads: DataFrame) -> None:
    """Upsert the latest complete payload per ticker and day, both verbatim and as a schemaless ``fields`` map."""
    lake["company_payloads"].upsert(company.with_snapshot_date(with_fields(payloads)))


def merge_statement_lines(table: Table, lines: DataFrame, tasks: int = 1) -> None:
    """Unpivot statement lines into cells and upsert them into ``table``.

    A newer fetch replaces each ticker, statement and year that it covers; lines from the same fetch accumulate.
    """
    table.upsert(financials.melt_by_statement(lines, tasks), gather=False)


def land_lines(lake: Lake, lines: DataFrame, tasks: int = 1) -> None:
    """Upsert statement lines into bronze financials using ``merge_statement_lines``."""
    merge_statement_lines(lake["financials"], lines, tasks)


def land_entries(lake: Lake, entries: DataFrame, tasks: int = 1) -> None:
    """Upsert feed entries with a parseable timestamp into their publish day partitions; the latest arrival wins."""
    lake["news"].upsert(
        repartition_by_key(
            news.parse_entries(news.deduplicate_entries(entries)), news.DAY_KEY, tasks
        ),
        gather=False,
    )


# Maps each raw table to its loader and whether its rows are wide.
RAW_TABLE_LOADERS = {
    "price_bars": (land_bars, False),
    "company_info": (land_snapshots, True),
    "statement_lines": (land_lines, True),
    "news_entries": (land_entries, False),
}


def land_raw(lake: Lake, raw: RawTables, name: str) -> None:
    """Load one raw table into bronze, estimating the task count from its row count and width."""
    (loader, is_wide), df = RAW_TABLE_LOADERS[name], raw.read(name)
    loader(lake, df, estimate_task_count(df.count(), is_wide))


def quarantine(lake: Lake, source: str, rejected_df: DataFrame, now: datetime) -> None:
    """Upsert rejected rows into quarantine. Duplicates keep their earliest ``quarantined_at`` timestamp."""
    lake.quarantine(source).upsert(
        rejected_df.withColumn("quarantined_at", time_literal(now))
    )
