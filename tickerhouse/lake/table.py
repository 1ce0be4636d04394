"""Merge-on-read Parquet tables with atomic writes whose cost depends only on the incoming data.

Overwriting Parquet in place deletes the old files before the new ones exist, so a job that fails mid-write
loses rows. Here every write is an ordinary Spark write to a new load directory::

    <table>/load=000007-1f3a9c2e/year=2026/month=3/part-....parquet

followed by a small commit file under ``<table>/_commits`` listing the directories that now make up the table.
Until that file exists, readers see the previous version.

An upsert neither reads nor rewrites existing rows. Readers deduplicate by key in the partitions where loads
may overlap, until ``compact`` merges the loads. Files are never deleted;
``superseded_folders`` lists the directories that a retention policy may remove.

By default, a write first shuffles rows by partition to minimize the file count. With ``gather=False`` each task
writes its own rows. This avoids a shuffle when the data was just repartitioned by key, or comes from a table with
the same partitioning, at the cost of one file per task and partition until ``compact`` runs.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tickerhouse.lake.partitioning import (
    UNPARTITIONED,
    Partitioning,
    calendar_position,
    build_partition_path,
)
from tickerhouse.operators.relational import (
    first_per_key,
    latest_per_key,
    matching,
    matching_few,
    anti_join,
    diff_rows,
)
from tickerhouse.sources.files import Folder, Journal

LOAD_COLUMN = "load"
TOMBSTONE_COLUMN = "_removed"
_UPSERTED_SUFFIX = "-upserted"
_COMPACTED_SUFFIX = "-compacted"

Transform = Callable[[DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first, so this write did not take effect."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: a commit number and the directories that make up the table at that commit."""

    number: int
    folders: tuple[str, ...]


def greatest(
    keys: Sequence[str], order_by: Sequence[str] = ("fetched_at",)
) -> Transform:
    """Return a transform that keeps the row with the greatest ``order_by`` values per key, regardless of load order."""
    return lambda df: latest_per_key(df, keys, order_by)


def _get_load_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def _may_overlap(folders: Iterable[str]) -> bool:
    load_dirs = set(map(_get_load_dir, folders))
    return len(load_dirs) > 1 and any(
        load_dir.endswith(_UPSERTED_SUFFIX) for load_dir in load_dirs
    )


class Table:
    """A keyed table with a declared schema. It reads as empty until the first write.

    ``combine`` deduplicates rows by key. Its result must not depend on how rows are split into loads or repeated.
    Without it, the last write wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partitioning: Partitioning = UNPARTITIONED,
        combine: Transform | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.keys = tuple(keys)
        self.partitioning = partitioning
        self.combine = combine
        self._commits = Journal(self.root, "_commits")
        self._rows_stay = partitioning.column in self.keys

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_folders(self.version().folders)

    def read_from(self, start: datetime | date | int | str | None) -> DataFrame:
        """Read at least the date partitions from the one containing ``start`` onward; pruned ones are not listed."""
        lower_bound = () if start is None else calendar_position(str(start))
        recent_groups = [
            group
            for name, group in self.parts().items()
            if (sort_key := calendar_position(name)) >= lower_bound[: len(sort_key)]
        ]
        return self.read_folders(
            [folder for group in recent_groups for folder in group]
        )

    def read_matching(self, keys: DataFrame, selective: bool = False) -> DataFrame:
        """Semi-join the table with ``keys`` on all columns of ``keys``, which must be some or all of the table's key.

        Set ``selective`` if few stored rows are expected to match, to filter out the rest before any shuffle.
        """
        semi_join = matching_few if selective else matching
        return self.read_folders(
            self._in_partitions_of(keys), lambda df: semi_join(df, keys, keys.columns)
        )

    def read_uncombined(self, keys: DataFrame) -> DataFrame:
        """Read all loads in the partitions of ``keys`` without deduplicating, for callers that reduce the rows first."""
        return self._live(self._scan(self._in_partitions_of(keys)))

    def read_where(self, condition: Column) -> DataFrame:
        """Read rows matching a selective predicate, first using Parquet statistics to find the relevant partitions."""
        candidates_df = self._scan(self.version().folders).filter(condition)
        return self.read_folders(self._in_partitions_of(candidates_df)).filter(
            condition
        )

    def read_folders(
        self, folders: Collection[str], key_filter: Transform = lambda df: df
    ) -> DataFrame:
        """Read complete directory groups from ``parts``; ``key_filter`` may drop entire keys before any shuffle."""
        overlapping = [
            folder
            for group in self._parts(folders).values()
            if _may_overlap(group)
            for folder in group
        ]
        if not overlapping:
            return self._live(key_filter(self._scan(folders)))
        df = key_filter(self._scan(overlapping))
        if self.combine:
            deduplicated_df = self._declared(self.combine(self._declared(df)))
        else:
            deduplicated_df = self._live(self._last_written(df))
        non_overlapping = set(folders).difference(overlapping)
        return (
            deduplicated_df.union(self.read_folders(non_overlapping, key_filter))
            if non_overlapping
            else deduplicated_df
        )

    def changes_since(self, version: TableVersion) -> DataFrame:
        """Return the rows inserted, updated or deleted after ``version``, in the ``diff_rows`` format.

        If loads have only been added since then and the last write wins, only the keys in those loads are compared.
        """
        folders = set(self.version().folders)
        old_df = self.read_folders(version.folders)
        added_folders = folders.difference(version.folders)
        if self.combine or not added_folders or not folders.issuperset(version.folders):
            new_df = self.read_folders(folders)
        else:
            added_df = self._scan(added_folders)
            new_df = self._live(self._last_written(added_df))
            old_df = matching_few(old_df, added_df, self.keys)
        return diff_rows(new_df, old_df, self.keys).filter(col("change") != "none")

    def parts(self) -> dict[str, list[str]]:
        """Return directory groups with disjoint keys: one per partition, or just one if rows can change partition."""
        return self._parts(self.version().folders)

    def part_name(self) -> Column:
        """Return an expression for the name of the ``parts`` group that a row belongs to."""
        return (
            build_partition_path(self.partitioning.values())
            if self._rows_stay
            else lit("")
        )

    def newest(self) -> str | None:
        """Return the maximum of the partitioning column, scanning only the latest partition, or None if there is none.

        The value is a string because Spark supports a wider range of years than Python's dates do.
        """
        sort_keys = {
            folder: calendar_position(_get_partition_path(folder))
            for folder in self.version().folders
        }
        if not sort_keys:
            return None
        max_sort_key = max(sort_keys.values())
        df = self._scan(
            folder for folder, sort_key in sort_keys.items() if sort_key == max_sort_key
        )
        return df.agg(F.max(self.partitioning.column).cast("string")).first()[0]

    def replace(
        self,
        df: DataFrame,
        based_on: TableVersion | None = None,
        gather: bool = True,
        tasks: int = 1,
    ) -> None:
        """Overwrite the table. If ``based_on`` is given, fail unless the table is still at that version.

        With multiple ``tasks``, rows are range-partitioned evenly by row count, regardless of compressed size.
        """
        version = based_on or self.version()
        self._write(
            self._declared(df),
            version,
            instead_of=version.folders,
            gather=gather,
            tasks=tasks,
        )

    def append(
        self, df: DataFrame, separate_by: Column | None = None, gather: bool = True
    ) -> None:
        """Append rows without replacing existing ones, writing one load per value of ``separate_by`` if given."""
        self._write(
            self._declared(df), self.version(), separate_by=separate_by, gather=gather
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Insert rows whose key does not exist yet. ``df`` is evaluated twice, so cache it if it is expensive."""
        version = self.version()
        existing_df = self.read_folders(self._in_partitions_of(df))
        self._write(self._declared(anti_join(df, existing_df, self.keys)), version)

    def upsert(self, df: DataFrame, gather: bool = True) -> None:
        """Insert or update rows by key. ``df`` may contain duplicate keys only if the table defines ``combine``."""
        df = self._declared(df)
        df = self._declared(self.combine(df)) if self.combine else df
        self._write(df, self.version(), suffix=_UPSERTED_SUFFIX, gather=gather)

    def apply_changes(
        self, df: DataFrame, is_removal: Column, gather: bool = True
    ) -> None:
        """Upsert rows with unique keys, writing a tombstone to delete the key where ``is_removal`` is true."""
        if self.combine:
            raise ValueError(
                f"{self.root.path} combines its loads in any order, so it cannot remove keys"
            )
        changes_df = df.select(
            *self.columns, when(is_removal, True).alias(TOMBSTONE_COLUMN)
        )
        self._write(changes_df, self.version(), suffix=_UPSERTED_SUFFIX, gather=gather)

    def replace_groups(self, group_keys: DataFrame, df: DataFrame) -> None:
        """Delete existing rows that match a row of ``group_keys`` on all its columns, and upsert ``df``."""
        tombstones_df = self.read_matching(group_keys).withColumn(
            TOMBSTONE_COLUMN, lit(True)
        )
        changes_df = (
            self._declared(df)
            .withColumn(TOMBSTONE_COLUMN, lit(False))
            .union(tombstones_df)
        )
        self.apply_changes(
            first_per_key(changes_df, self.keys, [col(TOMBSTONE_COLUMN)]),
            col(TOMBSTONE_COLUMN),
        )

    def compact(
        self, transform: Transform | None = None, partitions_per_step: int = 24
    ) -> None:
        """Compact each ``parts`` group written to since its last compaction, optionally applying ``transform``.

        Each batch is committed separately, so an interrupted compaction resumes with the remaining groups.
        """
        uncompacted = self._parts(
            folder
            for folder in self.version().folders
            if not _get_load_dir(folder).endswith(_COMPACTED_SUFFIX)
        )
        for batch in batched(
            sorted(uncompacted, key=calendar_position), partitions_per_step
        ):
            version = self.version()
            groups = self._parts(version.folders)
            old_folders = {folder for name in batch for folder in groups[name]}
            df = self.read_folders(old_folders)
            self._write(
                self._declared(transform(df)) if transform else df,
                version,
                instead_of=old_folders,
                suffix=_COMPACTED_SUFFIX,
            )

    def file_statistics(self, *aggregates: Column) -> DataFrame:
        """Return the number of ``files`` and stored ``rows`` per partition, plus any extra ``aggregates``."""
        counts = [count_distinct("_file").alias("files"), count("*").alias("rows")]
        df = self._scan(self.version().folders).withColumn(
            "_file", col("_metadata.file_path")
        )
        return (
            df.withColumns(self.partitioning.values())
            .groupBy(*self.partitioning.keys)
            .agg(*counts, *aggregates)
        )

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        number, commit = self._commits.last()
        if not number:
            return TableVersion(0, ())
        if commit["partitioning"] != self.partitioning.keys:
            raise ValueError(
                f"{self.root.path} is partitioned by {commit['partitioning']}"
            )
        return TableVersion(number, tuple(commit["folders"]))

    def superseded_folders(self) -> list[str]:
        """List the directories replaced or orphaned by later commits, excluding those of in-progress writes."""
        version = self.version()
        unreferenced = set(self._find_folders("*")) - set(version.folders)
        return sorted(
            folder
            for folder in unreferenced
            if calendar_position(folder)[0] <= version.number
        )

    def stray_file(self) -> str | None:
        """Return a Parquet file outside the table's partition layout, or None if there is none.

        Only the ancestor directories of current partitions are listed, not data files or superseded loads.
        """
        paths = [folder.split("/") for folder in self.version().folders]
        for depth, key in enumerate([LOAD_COLUMN, *self.partitioning.keys]):
            for parent in sorted(
                {"/".join(path[:depth]) for path in paths} if depth else {""}
            ):
                for child in self.root.children(parent):
                    is_expected = child.startswith((f"{key}=", "_", "."))
                    if not is_expected and (
                        file := self.root.any_parquet_file(f"{parent}/{child}")
                    ):
                        return file
        return None

    def _parts(self, folders: Iterable[str]) -> dict[str, list[str]]:
        groups = defaultdict(list)
        for folder in folders:
            groups[_get_partition_path(folder) if self._rows_stay else ""].append(
                folder
            )
        return groups

    def _in_partitions_of(self, df: DataFrame) -> Collection[str]:
        """Prune directories to the partitions in ``df``. The collect is bounded by the date range or bucket count."""
        folders = self.version().folders
        if (
            not folders
            or not self._rows_stay
            or self.partitioning.column not in df.columns
        ):
            return folders
        partition_paths = {
            name for (name,) in df.select(self.part_name()).distinct().collect()
        }
        return [
            folder
            for folder in folders
            if _get_partition_path(folder) in partition_paths
        ]

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.columns)

    def _last_written(self, df: DataFrame) -> DataFrame:
        return first_per_key(
            df, self.keys, [substring_index(LOAD_COLUMN, "-", 1).cast("bigint").desc()]
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return self._declared(df.filter(f"{TOMBSTONE_COLUMN} IS NULL"))

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.root.path}/{folder}" for folder in sorted(folders)]
        reader = self.spark.read.schema(f"{self.schema}, {TOMBSTONE_COLUMN} boolean")
        if not paths:
            return reader.parquet().filter("false")
        return reader.option("basePath", self.root.path).parquet(*paths)

    def _find_folders(self, load_pattern: str) -> list[str]:
        return self.root.glob(
            "/".join(
                [
                    f"{LOAD_COLUMN}={load_pattern}",
                    *(f"{key}=*" for key in self.partitioning.keys),
                ]
            )
        )

    def _write(
        self,
        df: DataFrame,
        version: TableVersion,
        instead_of: Collection[str] = (),
        separate_by: Column | None = None,
        suffix: str = "",
        gather: bool = True,
        tasks: int = 1,
    ) -> None:
        """Write ``df`` as a new load and commit it. Rebalancing spreads a skewed partition across several tasks."""
        load_id = f"{version.number + 1:06d}-{uuid.uuid4().hex[:8]}{suffix}"
        output_path = f"{self.root.path}/{LOAD_COLUMN}={load_id}"
        partition_columns = self.partitioning.values()
        if separate_by is not None:
            output_path = self.root.path
            partition_columns = {
                LOAD_COLUMN: concat(lit(f"{load_id}-"), separate_by.cast("string")),
                **partition_columns,
            }
        df = df.withColumns(partition_columns)
        if gather and tasks > 1:
            df = df.repartitionByRange(tasks, *partition_columns, *self.keys)
        elif gather and partition_columns:
            df = df.hint("rebalance", *partition_columns)
        df.sortWithinPartitions(*partition_columns, *self.keys).write.parquet(
            output_path, "append", list(partition_columns), "zstd"
        )
        folders = sorted(
            {*version.folders, *self._find_folders(f"{load_id}*")}.difference(
                instead_of
            )
        )
        try:
            self._commits.add(
                version.number + 1,
                {"partitioning": self.partitioning.keys, "folders": folders},
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(self.root.path) from error
