"""Publish the gold tables to a serving database: full loads for dimensions, incremental loads for facts."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, to_json, year

from tickerhouse.lake.layout import Lake
from tickerhouse.lake.table import Table
from tickerhouse.operators.relational import anti_join, union_all
from tickerhouse.runtime import materialize, run_concurrently
from tickerhouse.serving.changes import compute_changes

# Maps each serving table to its source gold table.
DIMENSIONS = {"company_lookup": "mart_company", "health_score": "mart_health_score"}
FACTS = {"price_history": "mart_price_history", "news": "mart_news"}


class ServingDatabase(Protocol):
    """Interface for a target database that ``publish`` loads tables into."""

    def read(self, name: str, source: Table) -> DataFrame | None:
        """Read the table loaded from ``source``, or return None if it does not exist."""

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Convert the columns to the database's storage types."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or overwrite a table."""

    def apply(self, name: str, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert, update or delete rows according to ``change``, which must be the last column."""


@dataclass(frozen=True)
class CatalogDatabase:
    """A database in the session's catalog, for the SQL clients of the cluster's own metastore.

    A table is overwritten by pointing it at a new location, so readers never see a partial load. Parquet files
    are immutable, so changed facts are replaced the same way.
    """

    spark: SparkSession
    name: str
    location: str

    def read(self, name: str, source: Table) -> DataFrame | None:
        table = f"{self.name}.{name}"
        return (
            self.spark.table(table) if self.spark.catalog.tableExists(table) else None
        )

    def as_stored(self, df: DataFrame) -> DataFrame:
        return df

    def apply(self, name: str, changes: DataFrame, keys: Sequence[str]) -> None:
        existing = self.spark.table(f"{self.name}.{name}")
        upserts = changes.filter("change != 'delete'").drop("change")
        if changes.filter("change != 'insert'").isEmpty():
            upserts.write.insertInto(f"{self.name}.{name}")
        else:
            self.replace(name, anti_join(existing, changes, keys).union(upserts))

    def replace(self, name: str, df: DataFrame) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {{folder}}",
            folder=self.location,
        )
        table = f"{self.name}.{name}"
        path = f"{self.location}/{name}-{uuid.uuid4().hex[:12]}"
        if not self.spark.catalog.tableExists(table):
            df.write.saveAsTable(table, format="parquet", path=path)
        else:
            df.write.parquet(path)
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {{folder}}", folder=path)
            self.spark.catalog.refreshTable(table)


@dataclass(frozen=True)
class JdbcDatabase:
    """A relational database such as PostgreSQL, whose JDBC driver must be on the classpath.

    Executors write to a staging table, and one transaction moves its distinct rows to the target. Readers therefore
    never see a partial load, and a task that is retried after it committed adds no duplicates. Arrays are stored as
    JSON strings. ``text_type`` is the type to cast strings to in databases that cannot compare Spark's default
    text type.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    text_type: str | None = None

    def read(self, name: str, source: Table) -> DataFrame | None:
        if not self._has_table(name):
            return None
        partition_col = source.partitioning.column
        in_range_df = partition_col and source.read().filter(
            year(partition_col).between(1, 9999)
        )
        min_time, max_time = (
            in_range_df.agg(F.min(partition_col), F.max(partition_col)).first()
            if partition_col
            else (None, None)
        )
        split_indices = range(1, self.connections) if min_time is not None else ()
        bounds = sorted(
            {
                f"'{min_time + (max_time - min_time) * i / self.connections}'"
                for i in split_indices
            }
        )
        lower_predicates = [
            "1 = 1",
            *(f'"{partition_col}" >= {bound}' for bound in bounds),
        ]
        upper_predicates = [
            *(
                f'("{partition_col}" < {bound} OR "{partition_col}" IS NULL)'
                for bound in bounds
            ),
            "1 = 1",
        ]
        predicates = [
            f"{lower} AND {upper}"
            for lower, upper in zip(lower_predicates, upper_predicates)
        ]
        properties = {"preferTimestampNTZ": "true", **self.properties}
        return self.spark.read.jdbc(
            self.url, f'"{name}"', predicates=predicates, properties=properties
        )

    def as_stored(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                column: to_json(column)
                for column, dtype in df.dtypes
                if dtype.startswith("array")
            }
        )

    def replace(self, name: str, df: DataFrame) -> None:
        df.filter("false").write.jdbc(
            self.url, f'"{name}"', "append", dict(self.properties)
        )
        self._move(
            name, df.withColumn("change", lit("insert")), f'DELETE FROM "{name}"'
        )

    def apply(self, name: str, changes: DataFrame, keys: Sequence[str]) -> None:
        target_keys, staging_keys = (
            self._comparable(table, changes.select(*keys))
            for table in (name, f"{name}_staging")
        )
        join_condition = " AND ".join(
            f"{left} = {right}" for left, right in zip(target_keys, staging_keys)
        )
        is_changed = f'EXISTS (SELECT 1 FROM "{name}_staging" WHERE {join_condition})'
        self._move(name, changes, f'DELETE FROM "{name}" WHERE {is_changed}')

    def _comparable(self, table: str, df: DataFrame) -> list[str]:
        columns = {
            f'"{table}"."{column}"': self.text_type and dtype == "string"
            for column, dtype in df.dtypes
        }
        return [
            f"CAST({column} AS {self.text_type})" if needs_cast else column
            for column, needs_cast in columns.items()
        ]

    def _move(self, name: str, changes: DataFrame, delete_sql: str) -> None:
        """Stage the changes, then run ``delete_sql`` and insert the new and updated rows in one transaction."""
        staging_table = f'"{name}_staging"'
        changes.coalesce(self.connections).write.jdbc(
            self.url, staging_table, "overwrite", dict(self.properties)
        )
        *columns, change_col = self._comparable(f"{name}_staging", changes)
        select_sql = f"SELECT DISTINCT {', '.join(columns)} FROM {staging_table} WHERE {change_col} <> 'delete'"
        self._transact(
            delete_sql,
            f'INSERT INTO "{name}" {select_sql}',
            f"DROP TABLE {staging_table}",
        )

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _has_table(self, name: str) -> bool:
        connection = self._connect()
        try:
            return (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), name, None)
                .next()
            )
        finally:
            connection.close()

    def _transact(self, *statements: str) -> None:
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _load(database: ServingDatabase, name: str, source: Table, mode: str) -> DataFrame:
    df = database.as_stored(source.read())
    if mode == "append" and (existing := database.read(name, source)) is not None:
        df = materialize(
            compute_changes(df, existing, source.keys).drop("changed_columns"),
            "unpublished",
        )
        database.apply(name, df, source.keys)
    else:
        database.replace(name, df)
    return database.read(name, source).select(
        lit(name).alias("table_name"),
        lit(mode).alias("load_mode"),
        lit(df.count()).cast("bigint").alias("rows_written"),
        count("*").alias("rows_served"),
    )


def publish(lake: Lake, database: ServingDatabase) -> DataFrame:
    """Sync the four serving tables with gold, and return the counts of rows written and served.

    Republishing writes no fact rows unless they changed in gold, as when a split restates a ticker's earlier closes.
    """
    modes = dict.fromkeys(DIMENSIONS, "overwrite") | dict.fromkeys(FACTS, "append")
    load_steps = [
        functools.partial(_load, database, name, lake[gold_name], modes[name])
        for name, gold_name in (DIMENSIONS | FACTS).items()
    ]
    return union_all(run_concurrently(lake.spark, *load_steps))
