"""Tests for filtering and change detection on a small set of keys in a large table."""

from __future__ import annotations

from pyspark.sql.functions import lit

from tests.support import assert_rows, frame, physical_plan, settings
from tickerhouse.lake.table import Table
from tickerhouse.operators import relational
from tickerhouse.operators.relational import (
    build_bloom_filter,
    matching_few,
    apply_bloom_filter,
)
from tickerhouse.runtime import materialize


def test_bloom_filter_drops_unmatched_rows_without_shuffle(spark):
    df = spark.range(20_000)
    bloom_filter = materialize(
        build_bloom_filter(df.filter("id % 100 = 0"), ["id"]), "words"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = apply_bloom_filter(df, bloom_filter, ["id"])
        assert (
            filtered_df.filter("id % 100 = 0").count() == 200
            and filtered_df.count() < 210
        )
        assert "hashpartitioning" not in physical_plan(filtered_df)


def test_matches_are_exact_when_bloom_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(relational, "_FILTER_WORDS", 1)
    df = spark.range(300).selectExpr("nullif(id, 0) AS key")
    matched_df = matching_few(df, df.filter("key IS NULL OR key < 100"), ["key"])
    assert_rows(matched_df, [(key or None,) for key in range(100)])


def test_changes_since_handles_upserts_deletes_and_overwrites(spark, tmp_path):
    schema = "key string, value int"
    table = Table(spark, str(tmp_path), schema, ["key"])
    table.append(
        frame(
            spark, schema, [(key, 1) for key in ("left alone", "resent", "gone", None)]
        )
    )
    version = table.version()
    assert_rows(table.changes_since(version), [])
    table.upsert(
        frame(spark, schema, [("resent", 1), (None, 2), ("new", 3), ("fleeting", 4)])
    )
    table.apply_changes(
        frame(spark, schema, [("gone", 1), ("fleeting", 4)]), is_removal=lit(True)
    )
    expected = [
        (None, 2, "update", ["value"]),
        ("new", 3, "insert", []),
        ("gone", 1, "delete", []),
    ]
    assert_rows(table.changes_since(version), expected)
    table.replace(table.read())
    assert_rows(table.changes_since(version), expected)
