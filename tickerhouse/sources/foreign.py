"""Read externally written Parquet files one by one on the executors and conform them to a declared schema.

The input is a DataFrame of files, so paths and contents stay distributed regardless of the file count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerhouse.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

_BATCH_BYTES = 8 << 20
_BATCH_FILES = 512


def ddl_to_arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def _is_numeric_type(dtype: pa.DataType) -> bool:
    return (
        pa.types.is_integer(dtype)
        or pa.types.is_floating(dtype)
        or pa.types.is_decimal(dtype)
    )


def _cast_numeric(values: pa.Array, target: pa.DataType) -> pa.Array:
    """Cast numbers to ``target``, mapping NaN to null. Integer casts round half to even and return null on overflow."""
    doubles = (
        values.cast(pa.string()) if pa.types.is_decimal(values.type) else values
    ).cast(pa.float64(), safe=False)
    if not pa.types.is_integer(target):
        return pc.if_else(pc.is_nan(doubles), None, doubles).cast(target, safe=False)
    if (
        pa.types.is_signed_integer(values.type)
        and values.type.bit_width <= target.bit_width
    ):
        return values.cast(target)
    rounded = pc.round(doubles)
    limit = 2.0 ** (target.bit_width - 1)
    in_range = pc.and_(pc.greater_equal(rounded, -limit), pc.less(rounded, limit))
    return pc.if_else(
        in_range, values if pa.types.is_integer(values.type) else rounded, None
    ).cast(target, safe=False)


def convert(values: pa.Array, target: pa.DataType) -> pa.Array:
    """Cast values to ``target`` within their type family (numeric, string or timestamp).

    Values of an incompatible type become null. Timezone-naive timestamps are assumed to be UTC.
    """
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    dtype = values.type
    if (
        _is_numeric_type(dtype)
        and _is_numeric_type(target)
        and not (dtype == target and pa.types.is_decimal(dtype))
    ):
        return _cast_numeric(values, target)
    if pa.types.is_timestamp(dtype) and pa.types.is_timestamp(target):
        utc_values = values.cast(pa.timestamp(dtype.unit))
        return (
            pc.floor_temporal(utc_values, unit="microsecond")
            if dtype.unit == "ns"
            else utc_values
        ).cast(target, safe=False)
    is_string = dtype in (pa.string(), pa.large_string(), pa.string_view())
    return (
        values.cast(target)
        if dtype == target or is_string and target == pa.string()
        else pa.nulls(len(values), target)
    )


def conform_to_schema(
    table: pa.Table,
    schema: pa.Schema,
    normalize_name: Callable[[str], str] = str,
    converter: Callable[[pa.Array, pa.DataType], pa.Array] = convert,
) -> pa.Table:
    """Select and cast the columns of ``schema``, filling missing ones with null.

    Column names are compared after applying ``normalize_name``, and the first match is used.
    """
    index_by_name = {
        normalize_name(name): col_idx
        for col_idx, name in reversed(list(enumerate(table.column_names)))
    }

    def conform_column(field: pa.Field) -> pa.Array:
        col_idx = index_by_name.get(normalize_name(field.name))
        if col_idx is None:
            return pa.nulls(len(table), field.type)
        return converter(table.column(col_idx).combine_chunks(), field.type)

    return pa.table(list(map(conform_column, schema)), schema)


def coalesce_into_batches(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Concatenate small per-file tables into larger record batches to reduce transfer overhead."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.get_total_buffer_size()
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_FILES:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()


def _try_read_parquet(content: pa.BinaryScalar) -> pa.Table | None:
    try:
        return pq.ParquetFile(pa.BufferReader(content.as_py() or b"")).read(
            use_threads=False
        )
    except (pa.ArrowException, OSError, ValueError):
        return None


def read_parquet_contents(
    files_df: DataFrame,
    schema_ddl: str,
    transform: Callable[[pa.Table, pa.Schema], pa.Table],
) -> DataFrame:
    """Read ``(path, content)`` rows as Parquet and map each file to ``schema_ddl`` with a row-preserving ``transform``.

    Every output row includes its ``path`` and its position ``row_no``. An unreadable file never fails the
    job; it produces a single row with a null ``row_no``.
    """
    schema = ddl_to_arrow_schema(schema_ddl)

    def build_file_rows(path: str, table: pa.Table | None) -> pa.Table:
        if table is None:
            rows = pa.Table.from_pylist([{}], schema)
            row_numbers = pa.nulls(1, pa.int32())
        else:
            rows = transform(table, schema)
            row_numbers = pa.array(np.arange(len(table), dtype=np.int32))
        return rows.add_column(0, "row_no", row_numbers).add_column(
            0, "path", pa.repeat(path, len(rows))
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return coalesce_into_batches(
            build_file_rows(path.as_py(), _try_read_parquet(content))
            for batch in batches
            for path, content in zip(*batch.columns)
        )

    return files_df.select("path", "content").mapInArrow(
        read_partition, f"path string, row_no int, {schema_ddl}"
    )
