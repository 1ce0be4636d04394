from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.support import (
    assert_rows,
    frame,
    mount,
    on,
    physical_plan,
    collect_sorted_rows,
)
from tickerhouse.lake.partitioning import by_month
from tickerhouse.lake.table import ConcurrentWriteError, Table, greatest

SCHEMA = "ticker string, day date, value int"
JAN = on("2026-01-05")
FEB = on("2026-02-05")
OCT = on("2026-10-05")
INITIAL_ROWS = [("0700", JAN, 1), ("0700", FEB, 2), (None, FEB, 3)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(
        spark, str(tmp_path / "a table"), SCHEMA, ["ticker", "day"], by_month("day")
    )
    assert table.read().isEmpty() and table.newest() is None
    table.append(frame(spark, SCHEMA, INITIAL_ROWS))
    return table


def _count_stored_rows(table: Table) -> int:
    return sum(
        count for (count,) in collect_sorted_rows(table.file_statistics(), "rows")
    )


def test_upsert_writes_only_incoming_rows_and_compaction_merges_them(spark, table):
    table.upsert(
        frame(spark, SCHEMA, [(None, FEB, 30), ("NEW", JAN, 4), ("NEW", None, 5)])
    )
    table.upsert(frame(spark, SCHEMA, [("NEW", None, 50)]))
    expected = [*INITIAL_ROWS[:2], (None, FEB, 30), ("NEW", JAN, 4), ("NEW", None, 50)]
    assert_rows(table.read(), expected)
    assert _count_stored_rows(table) == 3 + 4 and table.superseded_folders() == []
    load_folders = sorted(table.version().folders)
    table.compact()
    assert_rows(table.read(), expected)
    assert _count_stored_rows(table) == 5 and table.superseded_folders() == load_folders
    assert "Exchange" not in physical_plan(table.read())


def test_read_shuffles_only_partitions_with_overlapping_loads(spark, table):
    table.upsert(frame(spark, SCHEMA, [("0700", JAN, 10), ("0700", OCT, 9)]))
    assert "Exchange" in physical_plan(
        table.read()
    ) and "Exchange" not in physical_plan(table.read_from(FEB))
    assert_rows(table.read_where(col("value") < 3), [("0700", FEB, 2)])
    assert_rows(
        table.read_matching(frame(spark, "day date", [(JAN,)])), [("0700", JAN, 10)]
    )


def test_custom_merge_handles_out_of_order_upserts_on_mounted_file_system(
    spark, tmp_path
):
    keys = ["ticker", "day"]
    table = Table(
        spark,
        mount(spark, tmp_path),
        SCHEMA,
        keys,
        by_month("day"),
        greatest(keys, ["value"]),
    )
    for values in ([2, 3, 3], [1], [3]):
        table.upsert(frame(spark, SCHEMA, [("A", JAN, value) for value in values]))
    assert_rows(table.read(), [("A", JAN, 3)])


@pytest.mark.parametrize("place", ["", "old/deep", "{load}", "{load}/year=2026/mnth=1"])
def test_unexpected_file_is_detected_at_any_depth(spark, table, place):
    table.replace(table.read())
    assert table.stray_file() is None
    unexpected_file = Path(
        table.root.path,
        place.format(load=table.version().folders[0].split("/")[0]),
        "stray.parquet",
    )
    unexpected_file.parent.mkdir(parents=True, exist_ok=True)
    unexpected_file.touch()
    assert table.stray_file() == f"file:{unexpected_file}"


def test_upsert_can_move_row_to_another_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, ["ticker"], by_month("day"))
    for day in (JAN, FEB):
        table.upsert(frame(spark, SCHEMA, [("A", day, 1)]))
    assert_rows(table.read(), [("A", FEB, 1)])


def test_empty_upsert_is_noop(spark, table):
    folders = table.version().folders
    table.upsert(frame(spark, SCHEMA, []))
    assert table.version().folders == folders


def test_replace_is_atomic_and_isolated_from_existing_readers(spark, table):
    snapshot_df = table.read()
    failing_df = frame(spark, SCHEMA, INITIAL_ROWS).withColumn(
        "value", raise_error(lit("stopped")).cast("int")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert_rows(table.read(), INITIAL_ROWS)
    table.replace(frame(spark, SCHEMA, [("B", OCT, 9)]))
    assert_rows(table.read(), [("B", OCT, 9)])
    assert_rows(snapshot_df, INITIAL_ROWS)


def test_write_based_on_stale_version_is_rejected(spark, table):
    stale_version = table.version()
    table.append(frame(spark, SCHEMA, [("B", OCT, 9)]))
    with pytest.raises(ConcurrentWriteError):
        table.replace(frame(spark, SCHEMA, [("LOST", OCT, 0)]), based_on=stale_version)
    assert_rows(table.read(), [*INITIAL_ROWS, ("B", OCT, 9)])


def test_insert_missing_preserves_existing_rows(spark, table):
    table.insert_missing(frame(spark, SCHEMA, [(None, FEB, 30), ("B", FEB, 4)]))
    assert_rows(table.read(), [*INITIAL_ROWS, ("B", FEB, 4)])


def test_replace_groups_can_empty_a_partition(spark, table):
    table.replace_groups(
        frame(spark, "ticker string", [("0700",)]),
        frame(spark, SCHEMA, [("0700", OCT, 7)]),
    )
    assert_rows(table.read(), [(None, FEB, 3), ("0700", OCT, 7)])
    table.compact()
    assert_rows(table.read(), [(None, FEB, 3), ("0700", OCT, 7)])


def test_partition_values_are_compared_numerically_not_lexicographically(spark, table):
    table.append(frame(spark, SCHEMA, [("B", OCT, 9)]))
    assert table.newest() == str(OCT)
    assert {Path(file).parent.name for file in table.read_from(FEB).inputFiles()} == {
        "month=2",
        "month=10",
    }


def test_interrupted_compaction_resumes_without_data_loss(spark, table):
    table.append(frame(spark, SCHEMA, INITIAL_ROWS), separate_by=col("value"))
    calls = []

    def fail_on_second_call(df):
        calls.append(df)
        if len(calls) == 2:
            raise InterruptedError
        return df.distinct()

    with pytest.raises(InterruptedError):
        table.compact(fail_on_second_call, partitions_per_step=1)
    assert_rows(table.file_statistics(), [(2026, 1, 1, 1), (2026, 2, 3, 4)])
    table.compact(fail_on_second_call, partitions_per_step=1)
    table.compact(fail_on_second_call)
    assert len(calls) == 3
    assert_rows(table.file_statistics(), [(2026, 1, 1, 1), (2026, 2, 1, 2)])
    assert_rows(table.read(), INITIAL_ROWS)
