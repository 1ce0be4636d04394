"""Queries that parse raw source data and inspect storage listings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from tickerhouse.models.financials import LINE_COLUMNS, melt
from tickerhouse.runtime import materialize
from tickerhouse.sources import exports, feeds, listings, payloads
from tickerhouse.sources.raw import read_raw

log = logging.getLogger(__name__)


def parse_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw RSS documents into one row per item, and log the counts of documents without items."""
    documents_df = feeds.with_items(read_raw(spark, data_dir, "news_feeds"))
    documents_df = materialize(
        documents_df.withColumn("xml", when(size("items") == 0, col("xml"))),
        "documents",
    )
    reason_counts_df = (
        feeds.find_documents_without_items(documents_df)
        .groupBy("reason")
        .agg(F.count("*"), F.min("feed_id"))
    )
    for reason, count, example_feed_id in reason_counts_df.collect():
        log.info(
            "%d feed document(s) yield no item (%s), such as feed %d",
            count,
            reason,
            example_feed_id,
        )
    return feeds.explode_feed_items(documents_df)


def itemless_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RSS documents that have no items, with the reason: empty, not_rss, broken or no_items."""
    return feeds.find_documents_without_items(
        feeds.with_items(read_raw(spark, data_dir, "news_feeds"))
    ).drop("xml")


def parse_company_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the vendor's JSON payloads into typed company snapshots."""
    return payloads.decode_company_payloads(
        read_raw(spark, data_dir, "company_payloads")
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize schema drift in the vendor's payloads: keys, JSON types, and first and last dates seen."""
    return payloads.summarize_field_drift(read_raw(spark, data_dir, "company_payloads"))


def melt_wide_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot statement exports into one row per populated cell.

    The year, fiscal year and period end date are parsed from the cell's column header.
    """
    cells_df = melt(
        exports.parse_export_lines(read_raw(spark, data_dir, "lake_contents")),
        exports.EXPORT_LINE_KEY,
    )
    return cells_df.select(
        "path",
        "line_no",
        "period",
        "ticker",
        "statement",
        *LINE_COLUMNS,
        "value",
        "year",
        "fiscal_year",
        "period_end",
    )


def partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed data files that violate their domain's partition layout, and log each domain's verdict."""
    files_df = read_raw(spark, data_dir, "lake_files")
    for row in listings.validate_domain_layouts(files_df).collect():
        log.info(
            "layout of %(domain)s: %(verdict)s, %(misplaced_files)d of %(files)d files misplaced",
            row.asDict(),
        )
    return listings.misplaced_files(files_df)


def layout_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition layout audit result for each bronze domain: pass, fail or missing."""
    return listings.validate_domain_layouts(read_raw(spark, data_dir, "lake_files"))


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's file count, size and date range, derived from the storage listing."""
    return listings.build_inventory(read_raw(spark, data_dir, "lake_files"))
