"""Migrate historical data from a legacy lake that stores one folder per ticker.

``import_files`` loads all rows of every readable file into dedicated bronze tables and records each file's status.
``merge_imports`` then merges those rows into the lake's current tables, deduplicated by key.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tickerhouse.lake import landing
from tickerhouse.lake.layout import Lake
from tickerhouse.lake.partitioning import by_value
from tickerhouse.lake.table import Table
from tickerhouse.models import prices
from tickerhouse.operators.relational import anti_join, union_all
from tickerhouse.plans.rebuild import rebuild
from tickerhouse.runtime import materialize, run_concurrently
from tickerhouse.sources import ticker_folders
from tickerhouse.sources.ticker_folders import PATH_COLUMNS, STORED_COLUMNS

_LANDING_FUNCTIONS = {
    "stock_prices": landing.land_bars,
    "company_info": landing.land_snapshots,
    "financials": landing.land_lines,
    "news": landing.land_entries,
}
# Columns whose per-file maximum is included in the import report.
_REPORT_COLUMNS = {
    "stock_prices": ("close", "volume", "stock_splits"),
    "company_info": ("long_name", "market_cap", "trailing_pe", "trailing_eps"),
    "financials": ("value",),
    "news": ("published",),
}


def imported_rows(lake: Lake, domain: str) -> Table:
    """Return the table of all rows imported for a domain, including duplicate and invalid rows."""
    schema = f"path string, row_no int, {PATH_COLUMNS}, {STORED_COLUMNS[domain]}"
    return lake.table(
        f"bronze/imported_{domain}",
        schema,
        ("year", "path", "row_no"),
        by_value("year"),
    )


def import_ledger(lake: Lake) -> Table:
    """Return the table tracking each file's ``status``: ignored (no bronze data), misplaced, unreadable or imported."""
    return lake.table("state/imported_files", "path string, status string", ["path"])


def import_files(lake: Lake, source: str | DataFrame) -> None:
    """Import a bronze folder, or a DataFrame of ``(path, content)`` whose paths start with ``bronze/``.

    The source is never modified, and bad files do not fail the import. The import is idempotent: existing rows are
    skipped, so it can be rerun to resume after an interruption or to pick up repaired files.
    """
    files = (
        ticker_folders.read_bronze_files(lake.spark, source)
        if isinstance(source, str)
        else source
    )

    def import_domain(domain: str) -> DataFrame:
        domain_df = materialize(ticker_folders.read_domain(files, domain), "imported")
        imported_rows(lake, domain).insert_missing(
            domain_df.filter(col("row_no").isNotNull())
        )
        return domain_df.filter(col("row_no").isNull()).select("path")

    unreadable = union_all(
        run_concurrently(
            lake.spark,
            *[functools.partial(import_domain, domain) for domain in STORED_COLUMNS],
        )
    )
    remaining = ticker_folders.with_path_columns(
        anti_join(files.select("path"), unreadable, ["path"])
    )
    status = (
        when(col("domain").isNull(), "ignored")
        .when(col("is_placed"), "imported")
        .otherwise("misplaced")
    )
    statuses = [
        remaining.select("path", status.alias("status")),
        unreadable.withColumn("status", lit("unreadable")),
    ]
    import_ledger(lake).upsert(union_all(statuses))


def import_report(lake: Lake) -> DataFrame:
    """Return each file's status, plus path metadata, row count and column maximums for imported files."""
    ledger = import_ledger(lake).read()
    file_stats = union_all(
        imported_rows(lake, domain)
        .read()
        .groupBy("path")
        .agg(
            count("*").alias("row_count"),
            *[F.max(name).alias(name) for name in report_columns],
        )
        for domain, report_columns in _REPORT_COLUMNS.items()
    )
    imported = ticker_folders.with_path_columns(
        ledger.filter("status = 'imported'")
    ).drop("is_placed")
    imported_with_stats = imported.join(file_stats, "path", "left").fillna(
        0, ["row_count"]
    )
    return union_all([imported_with_stats, ledger.filter("status != 'imported'")])


def merge_imports(lake: Lake) -> list[str]:
    """Merge the imported rows into bronze, rebuild downstream tables, and return the merged domains."""
    imported_domains = [
        domain
        for domain in _LANDING_FUNCTIONS
        if imported_rows(lake, domain).version().folders
    ]

    def merge_domain(domain: str) -> None:
        raw_df = ticker_folders.to_raw_table(imported_rows(lake, domain).read(), domain)
        _LANDING_FUNCTIONS[domain](lake, raw_df)
        if domain == "stock_prices":
            coverage = lake["price_coverage"]
            coverage.replace(
                prices.combine_coverage(coverage.read(), prices.coverage(raw_df))
            )

    run_concurrently(
        lake.spark,
        *[functools.partial(merge_domain, domain) for domain in imported_domains],
    )
    rebuild(lake, sources=imported_domains)
    return imported_domains
