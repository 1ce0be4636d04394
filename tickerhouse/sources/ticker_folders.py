"""Read an existing bronze directory partitioned by ticker and day, as written by single-machine collectors.

The files use the vendor's column names, have types that drift from file to file, and store their date only in
the path. They have no fetch timestamp, so the start of the partition's day or year is used instead.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_format,
    lit,
    make_date,
    nullif,
    regexp_extract,
    row_number,
    struct,
    substring,
)

from tickerhouse.functions.dates import date_from_parts
from tickerhouse.runtime import pickle_module_by_value
from tickerhouse.sources.files import Folder
from tickerhouse.sources.foreign import conform_to_schema, read_parquet_contents
from tickerhouse.sources.raw import COMPANY_NUMBER_FIELDS, COMPANY_TEXT_FIELDS

pickle_module_by_value(__name__)

PATH_COLUMNS = "ticker string, year int, day date, statement string"
# The target schema for each domain's files.
STORED_COLUMNS = {
    "stock_prices": """
        open double, high double, low double, close double, volume bigint, dividends double, stock_splits double""",
    "company_info": ", ".join(
        [
            *(f"{name} string" for name in COMPANY_TEXT_FIELDS),
            *(f"{name} double" for name in COMPANY_NUMBER_FIELDS),
        ]
    ),
    "financials": """
        label string, depth int, is_abstract boolean, is_total boolean, section string, confidence double,
        fiscal_year string, value double""",
    "news": "id string, title string, link string, summary string, source string, published timestamp_ntz",
}

_DATA_FILE_PATTERN = rf"(?s)^bronze/({'|'.join(STORED_COLUMNS)})/.*\.parquet\z"
_DAILY_FILE_PATTERN = r"^bronze/(?!financials/)[^/]+/ticker=([^/]+)/year=(\d{4})/month=(\d\d)/date=(\d\d)/[^/]+\.parquet\z"
_YEARLY_FILE_PATTERN = (
    r"^bronze/financials/ticker=([^/]+)/statement=([^/]+)/year=(\d{4})/[^/]+\.parquet\z"
)


def read_bronze_files(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Read the Parquet files in a bronze folder as ``(path, content)``, with paths prefixed by ``bronze/``."""
    files_df = Folder(spark, bronze_dir).parquet_files()
    return files_df.select(concat(lit("bronze/"), "name").alias("path"), "content")


def with_path_columns(files_df: DataFrame) -> DataFrame:
    """Add ``domain`` (null for non-bronze files), ``is_placed`` (valid partition path) and the ``PATH_COLUMNS``."""

    def extract_from_path(pattern: str, group: int) -> Column:
        return nullif(regexp_extract("path", pattern, group), lit(""))

    parsed_df = files_df.withColumns(
        {
            "domain": extract_from_path(_DATA_FILE_PATTERN, 1),
            "ticker": coalesce(
                extract_from_path(_DAILY_FILE_PATTERN, 1),
                extract_from_path(_YEARLY_FILE_PATTERN, 1),
            ),
            "year": coalesce(
                extract_from_path(_DAILY_FILE_PATTERN, 2),
                extract_from_path(_YEARLY_FILE_PATTERN, 3),
            ).cast("int"),
            "day": date_from_parts(
                *[extract_from_path(_DAILY_FILE_PATTERN, group) for group in (2, 3, 4)]
            ),
            "statement": extract_from_path(_YEARLY_FILE_PATTERN, 2),
        }
    )
    return parsed_df.withColumn(
        "is_placed", col("day").isNotNull() | col("statement").isNotNull()
    )


def _normalize_columns(stored: pa.Table, schema: pa.Schema) -> pa.Table:
    return conform_to_schema(
        stored, schema, lambda name: re.sub("[ _]", "", name.lower())
    )


def read_domain(files_df: DataFrame, domain: str) -> DataFrame:
    """Read a domain's files that have a valid partition path, using ``read_parquet_contents``.

    Column name matching ignores case, spaces and underscores.
    """
    valid_files_df = with_path_columns(
        files_df.filter(col("path").startswith(f"bronze/{domain}/"))
    ).filter("is_placed")
    return with_path_columns(
        read_parquet_contents(
            valid_files_df, STORED_COLUMNS[domain], _normalize_columns
        )
    )


def _row_number_in_folder(*partition_cols: str) -> Column:
    """Return the zero-based row number within each source folder, which is assumed to be small."""
    return (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("path", "row_no"))
        - 1
    )


def to_raw_table(df: DataFrame, domain: str) -> DataFrame:
    """Add the columns that the domain's raw table requires to the output of ``read_domain``."""
    timestamped_df = df.withColumn(
        "fetched_at",
        coalesce("day", make_date("year", lit(1), lit(1))).cast("timestamp_ntz"),
    )
    if domain == "financials":
        periods = array(struct(col("fiscal_year").alias("period"), "value"))
        return timestamped_df.withColumns(
            {
                "line_no": _row_number_in_folder("ticker", "statement", "year"),
                "periods": periods,
            }
        )
    if domain == "news":
        date_prefix = date_format(col("published").cast("date"), "d MMM yyyy ")
        published = concat(
            date_prefix, substring(col("published").cast("string"), 12, 8), lit(" GMT")
        )
        return timestamped_df.withColumns(
            {"item_pos": _row_number_in_folder("ticker", "day"), "published": published}
        )
    return timestamped_df.withColumn("trade_date", col("day"))
