"""Tests that every query with a SQL equivalent returns the same rows as that SQL does in DuckDB."""

from __future__ import annotations

import importlib
from datetime import timedelta

import pytest

from tests.support import assert_matches_sql, collect_sorted_rows
from tickerhouse.models.queries import health_score
from tickerhouse.portable_sql import load_sql, sql_files
from tickerhouse.quality import queries as quality
from tickerhouse.runtime import utc_now


def _find_queries_with_sql():
    """Yield a pytest parameter for each query that has a SQL file of the same name in its package."""
    for name, path in sql_files().items():
        package = path.parent.parent.name
        query = getattr(
            importlib.import_module(f"tickerhouse.{package}.queries"), name, None
        )
        if query:
            yield pytest.param(query, id=name)


@pytest.mark.parametrize("query", list(_find_queries_with_sql()))
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), load_sql(query.__name__), awkward_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (quality.quarantine_prices, "quarantined_bars"),
        (quality.quarantine_company, "quarantined_snapshots"),
        (quality.quarantine_statements, "quarantined_cells"),
        (quality.quarantine_news, "quarantined_entries"),
    ],
)
def test_quarantine_matches_sql_on_edge_cases(spark, awkward_dir, query, statement):
    quarantined_df = query(spark, awkward_dir)
    assert_matches_sql(
        quarantined_df.drop("quarantined_at"), load_sql(statement), awkward_dir
    )
    [(quarantined_at,)] = set(collect_sorted_rows(quarantined_df, "quarantined_at"))
    assert timedelta(0) < utc_now() - quarantined_at < timedelta(minutes=10)


def test_health_score_matches_sql_on_sample_companies(spark, sample_dir):
    assert_matches_sql(
        health_score(spark, sample_dir), load_sql("health_score"), sample_dir
    )
