"""Tests that stored statement cells from multiple loads are merged in a single shuffle."""

from __future__ import annotations

import re

import pytest

from tests.records import filing, make_statement_line, make_snapshot
from tests.support import (
    physical_plan,
    create_raw_df,
    collect_sorted_rows,
    settings,
    write_tables,
)
from tickerhouse.streaming.companies import FinancialsStream, HealthScoreStream


@pytest.mark.parametrize(
    "stream",
    [
        HealthScoreStream,
        FinancialsStream,
    ],
)
def test_stored_cells_are_shuffled_once(spark, lake, tmp_path, stream):
    job = stream(spark, lake)
    for lines in (
        filing("A", "2026-03-02"),
        filing("A", "2026-03-09", cash_flow=7.0)[:3] * 2,
    ):
        tables = {
            "statement_lines": lines,
            "company_info": [make_snapshot("A", "2026-03-02")],
        }
        job.catch_up(write_tables(tmp_path / "inbox", tables))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cells = FinancialsStream(spark, lake).cells.read()
        assert physical_plan(cells).count("hashpartitioning(") == 1
        assert sorted(collect_sorted_rows(cells, "value")) == [
            (7.0,),
            (50.0,),
            (100.0,),
        ]


def test_pivot_reflects_deleted_lines_and_prunes_columns_before_shuffle(
    spark, lake, written
):
    job = FinancialsStream(spark, lake)
    batches = [
        filing("A", "2026-03-02") + filing("B", "2026-03-02"),
        [
            make_statement_line(
                "A", "2026-03-09", "cash", 0, "Other", {"FY 2025": 1.0, "FY 2024": 2.0}
            )
        ]
        * 2,
        filing("A", "2026-02-23", cash_flow=3.0),
    ]
    for lines in batches:
        job.update(create_raw_df(spark, "statement_lines", lines))
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", "".join(map(physical_plan, written))
    )
    assert shuffle_inputs and not any(
        "period_pos" in columns for columns in shuffle_inputs
    )
    assert collect_sorted_rows(
        job.read(), "ticker", "fiscal_year", "total_revenue", "operating_cash_flow"
    ) == [
        ("A", 2024, None, None),
        ("A", 2025, 100.0, None),
        ("B", 2025, 100.0, 9.0),
    ]
    assert collect_sorted_rows(
        job.cells.read().filter("label = 'Other'"), "year", "value"
    ) == [(2024, 2.0), (2025, 1.0)]
