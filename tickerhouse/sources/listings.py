"""Partition audits and inventories of a data lake, built from a storage listing without opening any files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    size,
    split,
    substr,
    when,
)

from tickerhouse.functions.dates import date_from_parts
from tickerhouse.operators.relational import names_where
from tickerhouse.runtime import records_to_dataframe

Layouts = Mapping[str, Sequence[str]]

# The partition keys of each bronze domain in a lake partitioned by ticker.
TICKER_LAYOUTS: Layouts = {
    "stock_prices": ("ticker", "year", "month", "date"),
    "company_info": ("ticker", "year", "month", "date"),
    "news": ("ticker", "year", "month", "date"),
    "financials": ("ticker", "statement", "year"),
}

_DAILY_FILE_PATTERN = (
    r"^bronze/(?:stock_prices|company_info|news)/ticker=[^/]+"
    r"/year=\d{4}/month=\d\d/date=\d\d/[^/]+\.parquet\z"
)


def _audit_partition_keys(files_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Return the data files of the bronze domains, each with the partition keys missing from its path."""
    path = col("path")
    missing_key_exprs = [
        when(
            col("domain") == domain,
            names_where({key: ~path.contains(f"{key}=") for key in keys}),
        )
        for domain, keys in layouts.items()
    ]
    return (
        files_df.filter(path.startswith("bronze/") & path.endswith(".parquet"))
        .select("path", regexp_extract(path, "^bronze/([^/]+)/", 1).alias("domain"))
        .filter(col("domain").isin(*layouts))
        .withColumn("missing_keys", coalesce(*missing_key_exprs))
    )


def misplaced_files(
    files_df: DataFrame, layouts: Layouts = TICKER_LAYOUTS
) -> DataFrame:
    """Return ``path``, ``domain`` and ``missing_keys`` for data files that violate their domain's partition layout."""
    return _audit_partition_keys(files_df, layouts).filter(size("missing_keys") > 0)


def validate_domain_layouts(
    files_df: DataFrame, layouts: Layouts = TICKER_LAYOUTS
) -> DataFrame:
    """Validate each domain's partition layout. ``verdict`` is pass, fail, or missing if it has no data files."""
    is_misplaced = size("missing_keys") > 0
    domains_df = records_to_dataframe(
        files_df.sparkSession,
        [{"domain": domain} for domain in layouts],
        "domain string",
    )
    return (
        _audit_partition_keys(files_df, layouts)
        .unionByName(domains_df, allowMissingColumns=True)
        .groupBy("domain")
        .agg(
            count("path").alias("files"),
            count_if(is_misplaced).alias("misplaced_files"),
            F.min(when(is_misplaced, col("path"))).alias("first_misplaced"),
        )
        .withColumn(
            "verdict",
            when(col("files") == 0, "missing")
            .when(col("misplaced_files") > 0, "fail")
            .otherwise("pass"),
        )
    )


def build_inventory(files_df: DataFrame) -> DataFrame:
    """Aggregate file count, size and date range per ticker for the domains partitioned by ticker and day."""

    def get_partition_value(level: int, key: str) -> Column:
        return substr(col("folders")[level], lit(len(key) + 2))

    day = date_from_parts(
        get_partition_value(3, "year"),
        get_partition_value(4, "month"),
        get_partition_value(5, "date"),
    )
    non_empty_day = when(col("size_bytes") > 0, col("day"))
    return (
        files_df.filter(col("path").rlike(_DAILY_FILE_PATTERN))
        .select(split("path", "/").alias("folders"), "size_bytes")
        .withColumn("day", day)
        .groupBy(
            col("folders")[1].alias("domain"),
            get_partition_value(2, "ticker").alias("ticker"),
        )
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            count_if(col("size_bytes") == 0).alias("empty_files"),
            count_if(col("day").isNull()).alias("bad_dates"),
            F.min(non_empty_day).alias("first_day"),
            F.max(non_empty_day).alias("last_day"),
        )
    )
