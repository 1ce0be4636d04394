"""Read Parquet files with schema drift (added, dropped, reordered or retyped columns) as one table.

``mergeSchema`` handles added columns but fails on a column that is an integer in one file and a double in
another. Here executors read the footers, and only the distinct schemas are collected. Spark then scans the files of
each schema, a bounded batch of paths at a time, and casts them to the common types. The result is materialized once
as a regular table that supports pruning and predicate pushdown.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bround,
    col,
    floor,
    isnan,
    lit,
    regexp_replace,
    struct,
    timestamp_micros,
    to_json,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tickerhouse.runtime import materialize, scratch_folder, pickle_module_by_value
from tickerhouse.sources.files import Folder

pickle_module_by_value(__name__)

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_NUMERIC_TYPES = _INTEGER_TYPES | {"float", "double", "decimal"}
_TIMESTAMP_TYPES = {"timestamp", "timestamp_ntz"}
_MAX_PATHS_PER_SCAN = 4096
_SCANS_PER_WRITE = 16
_SCAN_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.caseSensitive": "true",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.session.timeZone": "UTC",
}
_UNITS_PER_SECOND = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}
_ARROW_LIST_TYPES = (pa.ListType, pa.LargeListType, pa.FixedSizeListType)


def _list_source_files(folder: Folder) -> DataFrame:
    """List each file's glob-escaped ``path`` and the ``source`` from which executors read its footer.

    If Arrow supports the file system, ``source`` is the URI and Arrow seeks directly to the footer.
    Otherwise it is the full file content, which Spark limits to 2 GB per file.
    """
    source = regexp_replace(regexp_replace("uri", "^s3a:", "s3:"), "^file:", "")
    try:
        FileSystem.from_uri(folder.uri.replace("s3a:", "s3:", 1).removeprefix("file:"))
    except (pa.ArrowException, OSError):
        source = col("content")
    path = regexp_replace("uri", r"[\\\[\]{}*?]", r"\\$0")
    return folder.parquet_files().select(path.alias("path"), source.alias("source"))


def _read_footer_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_serialized_schema(source: str | bytes) -> bytes:
        input_file = pa.BufferReader(source) if isinstance(source, bytes) else source
        with pq.ParquetFile(input_file, coerce_int96_timestamp_unit="us") as file:
            return file.schema_arrow.remove_metadata().serialize().to_pybytes()

    for batch in batches:
        schemas = pa.array(
            [read_serialized_schema(source.as_py()) for source in batch["source"]],
            pa.binary(),
        )
        yield pa.record_batch({"path": batch["path"], "layout": schemas})


def _deserialize_fields(schema_bytes: bytes) -> list[pa.Field]:
    return [
        field
        for field in pa.ipc.read_schema(pa.py_buffer(schema_bytes))
        if not pa.types.is_null(field.type)
    ]


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _to_spark_type(dtype: pa.DataType) -> str:
    if pa.types.is_unsigned_integer(dtype):
        return "bigint"
    return (
        "timestamp_ntz"
        if pa.types.is_timestamp(dtype)
        else from_arrow_type(dtype).simpleString()
    )


def _resolve_common_type(dtypes: set[str]) -> str:
    if len(dtypes) == 1:
        return next(iter(dtypes))
    if dtypes == {"timestamp_ntz", "date"}:
        return "timestamp_ntz"
    if dtypes <= _INTEGER_TYPES:
        return "bigint"
    return (
        "double"
        if {dtype.split("(")[0] for dtype in dtypes} <= _NUMERIC_TYPES
        else "string"
    )


def _infer_merged_schema(footers_df: DataFrame) -> dict[str, str]:
    types_by_column = defaultdict(set)
    for (schema_bytes,) in footers_df.select("layout").distinct().toLocalIterator():
        for field in _deserialize_fields(schema_bytes):
            types_by_column[field.name.lower()].add(_to_spark_type(field.type))
    return {
        name: _resolve_common_type(types_by_column[name])
        for name in sorted(types_by_column)
    }


def _get_scan_type(dtype: pa.DataType) -> str:
    """Return the Spark type used to scan an Arrow type. Durations and nanosecond timestamps are read as bigint."""
    if pa.types.is_struct(dtype):
        return f"struct<{', '.join(f'{_quote_identifier(field.name)}: {_get_scan_type(field.type)}' for field in dtype)}>"
    if pa.types.is_map(dtype):
        return (
            f"map<{_get_scan_type(dtype.key_type)}, {_get_scan_type(dtype.item_type)}>"
        )
    if isinstance(dtype, _ARROW_LIST_TYPES):
        return f"array<{_get_scan_type(dtype.value_type)}>"
    if (
        pa.types.is_duration(dtype)
        or pa.types.is_timestamp(dtype)
        and dtype.unit == "ns"
    ):
        return "bigint"
    return {
        pa.uint8(): "smallint",
        pa.uint16(): "int",
        pa.uint64(): "decimal(20,0)",
    }.get(dtype) or _to_spark_type(dtype)


def _restore_temporal_types(value: Column, dtype: pa.DataType) -> Column:
    """Recursively convert timestamps and durations that were scanned as bigint back to temporal types."""
    if pa.types.is_struct(dtype):
        fields = [
            _restore_temporal_types(value[field.name], field.type).alias(field.name)
            for field in dtype
        ]
        return when(value.isNotNull(), struct(*fields))
    if pa.types.is_map(dtype):
        with_restored_keys = transform_keys(
            value, lambda key, _: _restore_temporal_types(key, dtype.key_type)
        )
        return transform_values(
            with_restored_keys,
            lambda _, item: _restore_temporal_types(item, dtype.item_type),
        )
    if isinstance(dtype, _ARROW_LIST_TYPES):
        return transform(
            value, lambda item: _restore_temporal_types(item, dtype.value_type)
        )
    if pa.types.is_duration(dtype):
        return (value.cast("decimal(19,0)") / _UNITS_PER_SECOND[dtype.unit]).cast(
            "interval day to second"
        )
    if pa.types.is_timestamp(dtype) and dtype.unit == "ns":
        return timestamp_micros(
            floor(value.cast("decimal(19,0)") / 1000).cast("bigint")
        ).cast("timestamp_ntz")
    return value


def _cast_column(field: pa.Field | None, target_type: str, any_kind: bool) -> Column:
    """Cast a source column to ``target_type``, rounding half to even for integer targets.

    Incompatible types and overflows become null. With ``any_kind``, every cast is attempted and failures raise.
    """
    if field is None:
        return lit(None).cast(target_type)
    source_type = _to_spark_type(field.type)
    value = _restore_temporal_types(col(_quote_identifier(field.name)), field.type)
    base_types = {source_type.split("(")[0], target_type.split("(")[0]}
    if not (
        any_kind
        or source_type == target_type
        or base_types <= _NUMERIC_TYPES
        or base_types <= _TIMESTAMP_TYPES
    ):
        return lit(None).cast(target_type)
    if pa.types.is_floating(field.type):
        value = when(~isnan(value), value)
    if target_type in _INTEGER_TYPES and source_type not in _INTEGER_TYPES:
        value = bround(value)
    if target_type == "string" and pa.types.is_nested(field.type):
        return to_json(value)
    # A value that does not fit the inferred common type must fail the read, not silently become null.
    return value.cast(target_type) if any_kind else value.try_cast(target_type)


def _build_scans(
    footers_df: DataFrame, columns: Mapping[str, str], any_kind: bool
) -> Iterator[DataFrame]:
    """Yield one scan per schema and batch of paths, using a separate session to preserve the caller's settings."""
    session = footers_df.sparkSession.newSession()
    for key, setting in (footers_df.sparkSession.conf.getAll | _SCAN_SETTINGS).items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, setting)
    for schema_bytes, files in groupby(
        footers_df.orderBy("layout").toLocalIterator(), lambda file: file.layout
    ):
        fields = {
            field.name.lower(): field
            for field in reversed(_deserialize_fields(schema_bytes))
        }
        scan_schema = ", ".join(
            f"{_quote_identifier(field.name)} {_get_scan_type(field.type)}"
            for field in fields.values()
        )
        cast_cols = [
            _cast_column(fields.get(name.lower()), dtype, any_kind).alias(name)
            for name, dtype in columns.items()
        ]
        for paths in batched((file.path for file in files), _MAX_PATHS_PER_SCAN):
            yield session.read.schema(scan_schema or StructType()).parquet(
                *paths
            ).select(*cast_cols)


def read_with_schema_drift(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read every Parquet file under ``path`` as one table.

    Columns are merged by lowercase name; missing columns and NaN become null. Mixed integer types widen to bigint,
    mixed numeric types to double, timestamps to timezone-naive UTC, and any other mix to string. Pass ``columns``
    (name to type) to set the output schema explicitly; values of an incompatible type then become null.
    """
    footers_df = materialize(
        _list_source_files(Folder(spark, path)).mapInArrow(
            _read_footer_schemas, "path string, layout binary"
        ),
        "footers",
    )
    column_types = columns or _infer_merged_schema(footers_df)
    if not column_types:
        raise FileNotFoundError(f"no Parquet files under {path}")
    schema = StructType.fromDDL(
        ", ".join(
            f"{_quote_identifier(name)} {dtype}" for name, dtype in column_types.items()
        )
    )
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    output_folder = Folder(spark, scratch_folder(spark, "undrifted"))
    for scans in batched(
        _build_scans(footers_df, target_types, any_kind=not columns), _SCANS_PER_WRITE
    ):
        reduce(DataFrame.unionByName, scans).write.parquet(output_folder.path, "append")
    return spark.read.schema(schema).parquet(
        *[output_folder.path] if output_folder.exists() else []
    )
