"""Parse RSS 2.0 documents into items.

Spark's ``from_xml`` rejects the whole document on the first error. Feeds are often truncated, and their
complete items are still needed, so documents are parsed with expat instead, in Arrow batches.
"""

from __future__ import annotations

from contextlib import suppress
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf, posexplode, size, when

from tickerhouse.functions.dates import parse_feed_timestamp
from tickerhouse.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

_ITEM_PATH = ["rss", "channel", "item"]
# Maps an item's child elements to output columns.
_TAG_TO_COLUMN = {
    "guid": "id",
    "title": "title",
    "link": "link",
    "description": "summary",
    "pubDate": "published",
}
_ITEMS_TYPE = (
    f"array<struct<{', '.join(f'{name}: string' for name in _TAG_TO_COLUMN.values())}>>"
)


def _parse_items(document: str | None) -> list[dict[str, str | None]]:
    """Return the items that were fully parsed before the first XML error, if any."""
    items: list[dict[str, str | None]] = []
    tag_stack: list[str] = []
    fields: dict[str, str] = {}
    text_chunks: list[str] = []

    def on_start(tag: str, _attributes: dict) -> None:
        if tag_stack == _ITEM_PATH:
            text_chunks.clear()
        tag_stack.append(tag)

    def on_end(tag: str) -> None:
        if tag_stack == _ITEM_PATH:
            items.append(
                {
                    column: fields.get(element)
                    for element, column in _TAG_TO_COLUMN.items()
                }
            )
            fields.clear()
        tag_stack.pop()
        if tag_stack == _ITEM_PATH:
            fields.setdefault(tag, "".join(text_chunks).strip())

    parser = expat.ParserCreate()
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (on_start, on_end, text_chunks.append)
    with suppress(expat.ExpatError):
        parser.Parse(document or "", True)
    return items


def _parse_documents(documents: pd.Series) -> pd.Series:
    return documents.map(_parse_items)


def with_items(feeds_df: DataFrame) -> DataFrame:
    """Deduplicate documents by ``feed_id`` and add ``items``, a possibly empty array of parsed items."""
    return feeds_df.dropDuplicates(["feed_id"]).withColumn(
        "items", pandas_udf(_parse_documents, _ITEMS_TYPE)("xml")
    )


def explode_feed_items(documents: DataFrame) -> DataFrame:
    """Explode the output of ``with_items`` into one row per item, with its publish time in UTC."""
    items_df = documents.select(
        "feed_id", "ticker", "fetched_at", posexplode("items").alias("item_pos", "item")
    )
    return items_df.select(
        "feed_id",
        "item_pos",
        "ticker",
        "fetched_at",
        "item.id",
        "item.title",
        "item.link",
        "item.summary",
        parse_feed_timestamp(col("item.published")).alias("published_at"),
    )


def find_documents_without_items(documents: DataFrame) -> DataFrame:
    """Return the documents from ``with_items`` that have no items, with the likely ``reason``."""
    xml = col("xml")
    reason = (
        when(xml.isNull() | ~xml.rlike(r"\S"), "empty")
        .when(~xml.contains("<rss"), "not_rss")
        .when(xml.contains("<item") | ~xml.contains("</rss>"), "broken")
        .otherwise("no_items")
    )
    return (
        documents.where(size("items") == 0).drop("items").withColumn("reason", reason)
    )
