"""Tests that the gold fact tables are built and served without redundant shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from tests.support import physical_plan
from tickerhouse.serving.queries import gold_change_feed


def test_fact_tables_are_written_without_extra_shuffle(spark, awkward_dir, monkeypatch):
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args):
        plans[path.split("/load=")[0].rpartition("/")[2]] = physical_plan(writer._df)
        original_write(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    assert gold_change_feed(spark, awkward_dir).count()
    assert not any("REBALANCE" in plan for plan in plans.values())
    assert plans["mart_news"].count("hashpartitioning(") == 2
