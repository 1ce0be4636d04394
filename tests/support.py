"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerhouse.runtime import records_to_dataframe
from tickerhouse.sources.raw import SCHEMAS, replace_nan_with_null


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def on(text: str) -> date:
    return date.fromisoformat(text)


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    columns = records_to_dataframe(spark, [], schema).columns
    return records_to_dataframe(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_raw_df(
    spark: SparkSession, table_name: str, records: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame matching the raw table reader's output. Omitted fields are null."""
    return replace_nan_with_null(
        records_to_dataframe(spark, records, SCHEMAS[table_name])
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Append a Parquet file of records to each given raw table under ``data_dir``."""
    for name, records in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
        pq.write_table(
            arrow_table,
            table_dir / f"{uuid.uuid4().hex}.parquet",
            write_statistics=False,
        )
    return str(data_dir)


def mount(spark: SparkSession, local_dir: str | Path) -> str:
    """Mount a directory in ViewFS and return a URI that Hadoop can resolve but local file APIs cannot."""
    name = f"mount{uuid.uuid4().hex}"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{name}.link./data", f"file://{local_dir}"
    )
    return f"viewfs://{name}/data"


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def physical_plan(rows: DataFrame) -> str:
    """Return the formatted ``explain`` output without using stdout, which concurrent writes share."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def with_read_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator incremented on every row read."""
    read_counter = rows.sparkSession.sparkContext.accumulator(0)

    def count_read() -> bool:
        read_counter.add(1)
        return True

    return rows.where(udf(count_read, "boolean")()), read_counter


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in result.columns)), key=_sort_key
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match within floating-point tolerance, ignoring row order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row!r:.600} != {expected_row!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert expected.num_rows, "the statement finds nothing to compare"
    assert actual.columns == expected.column_names
    assert_rows(actual, collect_sorted_rows(expected))
