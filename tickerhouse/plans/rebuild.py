"""Full refresh of the silver and gold tables, which recovers rows skipped by watermark filters.

Each table is replaced atomically, so an interrupted rebuild leaves no partially written table and is safe to rerun.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from tickerhouse.lake.layout import BRONZE_DOMAINS, Lake
from tickerhouse.models import company, financials, news, prices
from tickerhouse.models.warehouse import Warehouse
from tickerhouse.operators.sizing import estimate_task_count
from tickerhouse.plans.refresh import replace_scores
from tickerhouse.runtime import run_concurrently
from tickerhouse.sources.raw import RawTables


def _rebuild_prices(lake: Lake, full: Warehouse | None) -> None:
    lake["stg_stock_prices"].replace(
        full.prices() if full else prices.stage_bars(lake["stock_prices"].read())
    )


def _rebuild_companies(lake: Lake, full: Warehouse | None) -> None:
    snapshots = lake["stg_company_info"]
    metrics = lake["int_company_metrics"]
    source_df = full.raw.read("company_info") if full else lake["company_info"].read()
    num_tasks = estimate_task_count(source_df.count(), wide=True)
    snapshots.replace(
        full.snapshots() if full else company.stage_snapshots(source_df),
        tasks=num_tasks,
    )
    metrics.replace(
        company.convert_ratios_to_percent(snapshots.read()), tasks=num_tasks
    )
    lake["mart_company"].replace(company.get_latest_metrics(metrics.read()))


def _rebuild_financials(lake: Lake, full: Warehouse | None) -> None:
    line_items = lake["stg_financials"]
    line_items.replace(
        full.line_items() if full else financials.line_items(lake["financials"].read())
    )
    lake["int_financials_pivot"].replace(financials.pivot(line_items.read()))


def _rebuild_articles(lake: Lake, full: Warehouse | None) -> None:
    lake["stg_news"].replace(
        full.articles() if full else news.stage_articles(lake["news"].read())
    )


_REBUILD_FUNCTIONS = {
    "stock_prices": _rebuild_prices,
    "company_info": _rebuild_companies,
    "financials": _rebuild_financials,
    "news": _rebuild_articles,
}


def rebuild(
    lake: Lake, raw: RawTables | None = None, sources: Sequence[str] = BRONZE_DOMAINS
) -> None:
    """Rebuild the tables downstream of ``sources`` from all raw fetches, or from bronze if ``raw`` is omitted."""
    full = Warehouse(raw) if raw else None
    run_concurrently(
        lake.spark,
        *[
            functools.partial(_REBUILD_FUNCTIONS[source], lake, full)
            for source in set(sources)
        ],
    )
    if {"company_info", "financials"} & set(sources):
        replace_scores(lake)
