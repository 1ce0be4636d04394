"""The command line that a scheduler or an operator calls: ``python -m tickerhouse --lake FOLDER COMMAND``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from tickerhouse.lake.layout import BRONZE_DOMAINS, TABLE_NAMES, Lake, LayoutError
from tickerhouse.lake.table import Table
from tickerhouse.plans import migration
from tickerhouse.plans.checks import check_tables
from tickerhouse.plans.fetching import (
    outcome_table,
    plan_price_fetches,
    update_fetch_state,
)
from tickerhouse.plans.jobs import JOBS, Policy, run_job
from tickerhouse.plans.rebuild import rebuild
from tickerhouse.quality.assertions import ASSERTIONS, passes
from tickerhouse.quality.rules import parse_suites
from tickerhouse.runtime import utc_now
from tickerhouse.serving.changes import SERVED_TABLES, publish_changes, served_copy
from tickerhouse.serving.database import CatalogDatabase, JdbcDatabase, publish
from tickerhouse.serving.gold import replace_gold_facts
from tickerhouse.serving.screens import Search, search_companies
from tickerhouse.session import get_spark
from tickerhouse.sources.raw import RawTables
from tickerhouse.streaming.base import DEFAULT_BUCKETS
from tickerhouse.streaming.companies import (
    CompanyHistoryStream,
    FinancialsStream,
    HealthScoreStream,
)
from tickerhouse.streaming.news import (
    ArticleStream,
    FeedDocumentStream,
    NewsVolumeStream,
)
from tickerhouse.streaming.outages import OutageStream
from tickerhouse.streaming.prices import PriceStream

log = logging.getLogger(__name__)

# Exit codes that a scheduler can tell from a crash (1) and from wrong arguments (2).
EXIT_ASSERTIONS_FAILED = 3
EXIT_LAYOUT_ERROR = 4

STREAMS = {
    "prices": PriceStream,
    "articles": ArticleStream,
    "feed-documents": FeedDocumentStream,
    "news-volume": NewsVolumeStream,
    "financials": FinancialsStream,
    "company-history": CompanyHistoryStream,
    "health-scores": HealthScoreStream,
    "outages": OutageStream,
}


def _run(lake: Lake, args: argparse.Namespace) -> int | None:
    """Run a scheduled job on the fetches that it has not taken yet."""
    suites = parse_suites(args.rules.read_text("utf-8")) if args.rules else {}
    policy = Policy(suites, args.gate, args.per_ticker, args.repair, args.blame_bars)
    raw = RawTables(lake.spark, args.data, start=args.horizon)
    report = run_job(args.job, raw, lake, args.cutoff, since=args.since, policy=policy)
    return EXIT_ASSERTIONS_FAILED if report.status == "failed" else None


def _rebuild(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild silver and gold in full, from bronze or from all raw fetches."""
    rebuild(
        lake,
        args.data and RawTables(lake.spark, args.data),
        args.source or BRONZE_DOMAINS,
    )


def _check(lake: Lake, _args: argparse.Namespace) -> int | None:
    """Evaluate the assertions of all silver and gold tables."""
    return (
        None if passes(check_tables(lake, list(ASSERTIONS))) else EXIT_ASSERTIONS_FAILED
    )


def _plan(lake: Lake, args: argparse.Namespace) -> None:
    """Update the fetch state from the log, and write where price fetching resumes for each ticker."""
    raw = RawTables(lake.spark, args.data)
    update_fetch_state(lake, raw.read("fetch_log"))
    plan_price_fetches(
        raw.tickers(), lake["price_coverage"].read(), args.day
    ).write.parquet(args.output)


def _stream(lake: Lake, args: argparse.Namespace) -> None:
    """Keep a table current as raw files arrive."""
    job = STREAMS[args.name](
        lake.spark, f"{lake.folder}/streams/{args.name}", args.buckets
    )
    job.start(args.data, args.every).awaitTermination()
    if args.compact:
        job.compact()


def _publish(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild the gold fact tables, and load all gold tables into the serving database."""
    replace_gold_facts(lake)
    if args.database.startswith("jdbc:"):
        database = JdbcDatabase(lake.spark, args.database)
    else:
        database = CatalogDatabase(
            lake.spark, args.database, f"{lake.folder}/serving/{args.database}"
        )
    publish(lake, database).show(truncate=False)


def _changes(lake: Lake, _args: argparse.Namespace) -> None:
    """Rebuild the gold fact tables, and store and apply how the served copy differs from gold."""
    replace_gold_facts(lake)
    publish_changes(lake).groupBy("table_name", "change").count().show()


def _import(lake: Lake, args: argparse.Namespace) -> None:
    """Take over a bronze tree that has one folder per ticker."""
    migration.import_files(lake, args.bronze)
    log.info("adopted %s", ", ".join(migration.merge_imports(lake)) or "nothing")
    migration.import_ledger(lake).read().groupBy("status").agg(
        {"*": "count", "path": "min"}
    ).show(truncate=False)


def _list_all_tables(lake: Lake) -> list[Table]:
    return [
        *lake.tables(),
        *(state(job) for job in JOBS for state in (lake.runs, lake.taken_fetches)),
        *(served_copy(lake, name) for name in SERVED_TABLES),
        outcome_table(lake),
        migration.import_ledger(lake),
    ]


def _compact(lake: Lake, args: argparse.Namespace) -> None:
    """Fold the loads of one table, or of all, into few files, and print the folders that are no longer needed."""
    for table in [lake[args.table]] if args.table else _list_all_tables(lake):
        table.compact(table.combine)
        for folder in table.superseded_folders():
            print(f"{table.root.path}/{folder}")


def _search(lake: Lake, args: argparse.Namespace) -> None:
    """Find companies, healthiest first."""
    scored = (
        lake["mart_company"].read().join(lake["mart_health_score"].read(), "ticker")
    )
    results = search_companies(
        scored, {"search": Search(args.text, args.sector, args.budget)}
    )
    results.drop("search_name").orderBy("result_rank").show(args.rows, truncate=False)


def _sql(lake: Lake, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement, with every table and the whole quarantine available as views."""
    lake.publish_quarantine()
    lake.publish_views(TABLE_NAMES, prefix="")
    lake.spark.sql(args.statement).show(args.rows, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickerhouse")
    parser.add_argument("--lake", required=True, help="the lake's folder")
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(required=True)

    def command(action) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    run = command(_run)
    run.add_argument("job", choices=JOBS)
    run.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="leave fetches from this UTC time on for later",
    )
    run.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="take the fetches from this UTC time on again",
    )
    run.add_argument(
        "--horizon",
        type=datetime.fromisoformat,
        help="do not look for fetches before this UTC time",
    )
    run.add_argument(
        "--rules",
        type=Path,
        help="a TOML file of rule suites that replace the declared ones",
    )
    run.add_argument(
        "--gate", action="store_true", help="land only what passes validation"
    )
    run.add_argument(
        "--per-ticker",
        action="store_true",
        help="keep a watermark per ticker, not per table",
    )
    run.add_argument(
        "--repair",
        action="store_true",
        help="keep no watermark: carry late rows into silver and gold",
    )
    run.add_argument(
        "--blame-bars",
        action="store_true",
        help="quarantine only the bars that break the high-low rule",
    )

    full = command(_rebuild)
    full.add_argument(
        "--data", help="the folder of raw tables; without it, bronze is the input"
    )
    full.add_argument(
        "--source",
        action="append",
        choices=BRONZE_DOMAINS,
        help="only this source's dependants",
    )

    command(_check)

    plan = command(_plan)
    plan.add_argument("--day", type=date.fromisoformat, default=utc_now().date())
    plan.add_argument("--output", required=True, help="a new folder for the plan")

    stream = command(_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help='an interval such as "5 minutes"; without it, stop when caught up',
    )
    stream.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="partitions of tables keyed by ticker",
    )
    stream.add_argument(
        "--compact",
        action="store_true",
        help="fold the increments together once caught up",
    )

    serve = command(_publish)
    serve.add_argument(
        "database", help="a JDBC URL, or the name of a database in Spark's catalog"
    )
    command(_changes)

    command(_import).add_argument(
        "bronze", help="the folder holding stock_prices, company_info, financials, news"
    )
    command(_compact).add_argument("table", nargs="?", choices=TABLE_NAMES)

    search = command(_search)
    search.add_argument("--text", help="part of a ticker or name")
    search.add_argument("--sector")
    search.add_argument("--budget", type=float, help="the highest price per share")

    sql = command(_sql)
    sql.add_argument("statement")

    for reading in (run, plan, stream):
        reading.add_argument("--data", required=True, help="the folder of raw tables")
    for printing in (search, sql):
        printing.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.action(Lake(get_spark(args.master), args.lake), args) or 0
    except LayoutError as error:
        log.error("%s", error)
        return EXIT_LAYOUT_ERROR
