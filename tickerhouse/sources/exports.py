"""Parse wide-format statement exports, which have one column per period and headers that vary by company."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract

from tickerhouse.runtime import pickle_module_by_value
from tickerhouse.sources.foreign import (
    conform_to_schema,
    convert,
    read_parquet_contents,
)

pickle_module_by_value(__name__)

EXPORT_LINE_KEY = ("path", "line_no", "ticker", "statement")
_EXPORT_PATH_PATTERN = r"^exports/ticker=([^/]+)/statement=([^/]+)/[^/]+\.parquet\z"
_LINE_SCHEMA = """
    label string, depth int, is_abstract boolean, is_total boolean, section string, confidence double,
    periods array<struct<period: string, value: double>>"""


def _nest_period_columns(wide: pa.Table, schema: pa.Schema) -> pa.Table:
    """Keep the line metadata columns and nest all other columns into a ``periods`` array."""
    metadata_schema = schema.remove(schema.get_field_index("periods"))
    period_indices = [
        col_idx
        for col_idx, name in enumerate(wide.column_names)
        if name not in metadata_schema.names
    ]
    values = np.empty((len(wide), len(period_indices)))
    for i, col_idx in enumerate(period_indices):
        values[:, i] = convert(
            wide.column(col_idx).combine_chunks(), pa.float64()
        ).to_numpy(zero_copy_only=False)
    headers = pa.array(
        [wide.column_names[col_idx] for col_idx in period_indices] * len(wide),
        pa.string(),
    )
    cells = pa.StructArray.from_arrays([headers, values.ravel()], ["period", "value"])
    offsets = np.arange(len(wide) + 1, dtype=np.int32) * len(period_indices)
    periods = pa.ListArray.from_arrays(offsets, cells, schema.field("periods").type)
    return conform_to_schema(wide, metadata_schema).append_column("periods", periods)


def parse_export_lines(files_df: DataFrame) -> DataFrame:
    """Parse statement lines from the ``(path, content)`` rows under ``exports/ticker=/statement=/``.

    Non-numeric cells are treated as missing, and unreadable files are skipped.
    """
    lines_df = read_parquet_contents(
        files_df.filter(col("path").rlike(_EXPORT_PATH_PATTERN)),
        _LINE_SCHEMA,
        _nest_period_columns,
    )
    partition_cols = {
        name: regexp_extract("path", _EXPORT_PATH_PATTERN, group)
        for group, name in enumerate(["ticker", "statement"], 1)
    }
    return (
        lines_df.filter(col("row_no").isNotNull())
        .withColumnRenamed("row_no", "line_no")
        .withColumns(partition_cols)
    )
