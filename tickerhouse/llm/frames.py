"""Shared Spark helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickerhouse.llm.words import iter_slices
from tickerhouse.runtime import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TextAnalyser = Callable[[pa.Array], dict]


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def analyse_text(
    text_col: Column, schema: str, analyser_factory: Callable[[], TextAnalyser]
) -> Column:
    """Apply a text analyser in Arrow batches and return a struct column matching ``schema``.

    ``analyser_factory`` runs once per task. It returns a function that maps a batch of texts to a dict of values
    keyed by field name.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(struct_type))

    def analyse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        analyser = analyser_factory()
        for batch in batches:
            for chunk in iter_slices(batch):
                values = analyser(chunk)
                arrays = [
                    pa.array(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return arrow_udf(analyse_batches, struct_type)(text_col)


def with_text_analysis(
    df: DataFrame,
    column: str,
    schema: str,
    analyser_factory: Callable[[], TextAnalyser],
) -> DataFrame:
    """Add the fields returned by ``analyse_text`` as columns, replacing existing columns with the same names."""
    result = analyse_text(sanitize_text(column), schema, analyser_factory)
    return df.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def materialize_with_shuffle_cleanup(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df``, letting Spark clean up its shuffle files as soon as the result is stored."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
