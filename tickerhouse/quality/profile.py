"""Column profiling with exact statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from tickerhouse.runtime import records_to_dataframe


def _to_typed_cell(position: int, field: StructField) -> Column:
    """Wrap a column's value in a struct with one field per type category, so all columns can be unpivoted losslessly."""
    value = col(field.name)
    data_type = field.dataType
    category_types = {
        "text": "string",
        "whole": "bigint",
        "fraction": "double",
        "other": "string",
    }
    if isinstance(data_type, StringType):
        category = "text"
    elif isinstance(data_type, IntegralType):
        category = "whole"
    else:
        category = "fraction" if isinstance(data_type, FractionalType) else "other"
    typed_values = [
        (value if name == category else lit(None)).cast(sql_type).alias(name)
        for name, sql_type in category_types.items()
    ]
    return struct(lit(position).alias("position"), *typed_values)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts, numeric range and maximum string length for each atomic column.

    All columns share one scan and one shuffle: the table is unpivoted and value counts are partially aggregated
    before the shuffle, so skewed values add no extra cost.
    """
    fields = [field for field in df.schema if isinstance(field.dataType, AtomicType)]
    column_names = records_to_dataframe(
        df.sparkSession,
        [
            {"position": position, "column_name": field.name}
            for position, field in enumerate(fields)
        ],
        "position int, column_name string",
    )
    value_counts = (
        df.select(
            inline(
                array(
                    *[
                        _to_typed_cell(position, field)
                        for position, field in enumerate(fields)
                    ]
                )
            )
        )
        .groupBy("position", "text", "whole", "fraction", "other")
        .count()
    )
    numeric_value = coalesce(col("whole").cast("double"), "fraction")
    is_present = (
        numeric_value.isNotNull() | col("text").isNotNull() | col("other").isNotNull()
    )
    column_stats = value_counts.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(~is_present, col("count"))).alias("missing"),
        count_if(is_present).alias("distinct_values"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.max(length("text")).alias("max_length"),
    )
    profile = column_names.join(column_stats, "position", "left").drop("position")
    return profile.fillna(0, ["row_count", "missing", "distinct_values"])
