"""Tests for physical plan properties and runtime behavior that matter at cluster scale."""

from __future__ import annotations

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import parse_timestamp, physical_plan, collect_sorted_rows, settings
from tickerhouse.analytics import queries as analytics
from tickerhouse.lake import landing
from tickerhouse.lake.table import Table
from tickerhouse.models.warehouse import Warehouse
from tickerhouse.operators.relational import with_group_aggregates
from tickerhouse.quality import queries as quality
from tickerhouse.runtime import materialize, run_concurrently, scratch_folder
from tickerhouse.serving import queries as serving
from tickerhouse.sources import queries as sources
from tickerhouse.sources.raw import RawTables
from tickerhouse.streaming.companies import FinancialsStream
from tickerhouse.streaming.news import ArticleStream


def test_score_prunes_long_text_columns_and_reduces_before_shuffle(spark, sample_dir):
    plan = physical_plan(
        Warehouse.of(spark, sample_dir)
        .scored_companies()
        .select("ticker", "total_score")
    )
    assert "long_business_summary" not in plan
    assert (
        plan.count("row_number(), 1, Partial")
        == plan.count("row_number(), 1, Final")
        > 0
    )


def test_time_filter_is_pushed_down_and_timestamps_are_parsed_once(spark, sample_dir):
    plan = physical_plan(
        Warehouse(
            RawTables(spark, sample_dir).between(parse_timestamp("2026-03-09"), None)
        ).articles()
    )
    assert "GreaterThanOrEqual(fetched_at,2026-03-09" in plan
    assert plan.count("gettimestamp(") == 1


@pytest.mark.parametrize(
    "query",
    [
        sources.parse_company_payloads,
        quality.missing_trading_days,
        quality.price_revisions,
        analytics.health_score_history,
        analytics.news_price_reaction,
        analytics.sector_daily_returns,
        analytics.sector_peer_ranks,
        analytics.ticker_co_mentions,
        serving.company_search,
    ],
)
def test_plans_have_no_python_udfs_nested_loop_joins_or_global_windows(
    spark, sample_dir, query
):
    plan = physical_plan(query(spark, sample_dir))
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


def test_group_aggregate_join_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, -1) AS key"
    )
    with settings(spark, skew_join_conf):
        result_df = with_group_aggregates(df, ["key"], F.count("*").alias("size"))
        assert Counter(size for *_, size in collect_sorted_rows(result_df)) == {
            45_000: 45_000,
            1: 5_000,
        }
        assert "skew=true" in physical_plan(result_df)


def test_ticker_filter_returns_same_rows_without_broadcast(spark, awkward_dir):
    raw = RawTables(spark, awkward_dir)
    broadcast_rows = collect_sorted_rows(raw.listed().read("fetch_log"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_df = raw.listed().read("fetch_log")
        assert collect_sorted_rows(
            shuffled_df
        ) == broadcast_rows and "Broadcast" not in physical_plan(shuffled_df)
    assert 0 < len(broadcast_rows) < raw.read("fetch_log").count()


def _count_stored_rows(tables) -> int:
    return sum(
        count
        for table in tables
        for (count,) in collect_sorted_rows(table.file_statistics(), "rows")
    )


@pytest.mark.parametrize(
    ("raw_table", "land"),
    [
        ("price_bars", landing.land_bars),
        ("statement_lines", landing.land_lines),
        ("news_entries", landing.land_entries),
    ],
)
def test_reingesting_one_ticker_writes_only_its_rows(
    spark, sample_dir, lake, monkeypatch, raw_table, land
):
    raw_df = RawTables(spark, sample_dir).read(raw_table)
    land(lake, raw_df)
    [table] = lake.opened_tables()
    ticker, ticker_row_count = table.read().groupBy("ticker").count().first()
    initial_count = _count_stored_rows([table])
    with monkeypatch.context() as no_scan_patch:
        no_scan_patch.delattr(Table, "_scan")
        land(lake, raw_df.where(col("ticker") == ticker))
    assert (
        _count_stored_rows([table]) == initial_count + ticker_row_count
        and table.read().count() == initial_count
    )


@pytest.mark.parametrize("stream", [ArticleStream, FinancialsStream])
def test_stream_update_writes_only_rows_of_affected_tickers(
    spark, sample_dir, tmp_path, stream
):
    job = stream(spark, str(tmp_path))
    raw_df = RawTables(spark, sample_dir).read(stream.raw_tables[0])
    job.update(raw_df)
    ticker_filter = col("ticker").isin(
        [
            ticker
            for (ticker,) in collect_sorted_rows(raw_df.select("ticker").distinct())[:3]
        ]
    )
    tables = job.lake.opened_tables()
    initial_count = _count_stored_rows(tables)
    affected_count = sum(table.read().where(ticker_filter).count() for table in tables)
    job.update(raw_df.where(ticker_filter))
    assert 0 < _count_stored_rows(tables) - initial_count <= affected_count
    job.compact()
    assert _count_stored_rows(tables) == initial_count


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "anything")


def test_concurrent_steps_finish_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
