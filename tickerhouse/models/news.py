"""News articles. Polls overlap, so the same article is ingested many times, often under several tickers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tickerhouse.functions.dates import parse_feed_timestamp
from tickerhouse.operators.relational import latest_per_key, compute_and_drop_nulls
from tickerhouse.operators.sizing import repartition_by_key, estimate_task_count

ARTICLE_KEY = ("ticker", "article_id")
DAY_KEY = ("ticker", "publish_day", "article_id")
ARRIVAL_ORDER = ("fetched_at", "item_pos")


def with_article_id(entries: DataFrame) -> DataFrame:
    """Add ``article_id`` from the feed entry's id, falling back to its link."""
    return entries.withColumn("article_id", coalesce("id", "link"))


def has_article_id() -> Column:
    """Return whether ``article_id`` is non-null and non-empty, and therefore comparable across tickers."""
    return col("article_id") != ""


def with_publish_time(entries: DataFrame) -> DataFrame:
    """Add ``published_at`` and ``publish_day`` in UTC. Both are null if ``published`` cannot be parsed."""
    return _with_publish_day(
        entries.withColumn("published_at", parse_feed_timestamp(col("published")))
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Add the publish time and article id to raw entries, dropping those without a valid timestamp."""
    return with_article_id(_with_valid_publish_time(entries))


def _with_valid_publish_time(entries: DataFrame) -> DataFrame:
    return _with_publish_day(
        compute_and_drop_nulls(
            entries, "published_at", parse_feed_timestamp(col("published"))
        )
    )


def _with_publish_day(entries: DataFrame) -> DataFrame:
    return entries.withColumn("publish_day", col("published_at").cast("date"))


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries, keeping the ``fetched_at`` and ``item_pos`` of the latest arrival.

    Hash aggregation holds only the distinct entries in each task, whereas ranking would sort every duplicate with
    its text. It needs a fixed-width buffer, so arrival order is packed into one decimal: microseconds in the integer
    part and the position, offset to be positive, in the fractional part. Null times and positions sort lowest.
    """
    epoch = "TIMESTAMP_NTZ '1970-01-01'"
    null_time_sentinel = "-9999999999999999999BD"
    null_pos_sentinel = "-2147483649L"
    micros = (
        f"CAST(CAST(fetched_at - {epoch} AS decimal(19, 6)) * 1000000 AS decimal(19))"
    )
    position = f"CAST(coalesce(item_pos - ({null_pos_sentinel}), 0) AS decimal(10))"
    arrival_key = F.expr(
        f"coalesce({micros}, {null_time_sentinel}) + {position} * 0.0000000001BD"
    )
    unpack_exprs = {
        "fetched_at": f"{epoch} + CAST(nullif(floor(_arrival), {null_time_sentinel}) * 0.000001BD AS INTERVAL SECOND)",
        "item_pos": f"CAST(nullif(_arrival - floor(_arrival), 0) * 10000000000 + ({null_pos_sentinel}) AS int)",
    }
    return (
        entries.groupBy(*entries.drop(*ARRIVAL_ORDER).columns)
        .agg(F.max(arrival_key).alias("_arrival"))
        .withColumns({name: F.expr(expr) for name, expr in unpack_exprs.items()})
        .select(*entries.columns)
    )


def daily_articles(parsed_entries: DataFrame) -> DataFrame:
    """Return the latest entry per ticker, publish day and article."""
    return latest_per_key(parsed_entries, DAY_KEY, ARRIVAL_ORDER)


def rename_to_silver_columns(entries: DataFrame) -> DataFrame:
    """Rename the feed's title, link and source columns to match the silver article table."""
    return entries.withColumnsRenamed(
        {"title": "headline", "link": "source_link", "source": "source_name"}
    )


def _get_latest_versions(parsed_entries: DataFrame) -> DataFrame:
    return latest_per_key(parsed_entries, ARTICLE_KEY, ["publish_day", *ARRIVAL_ORDER])


def stage_articles(parsed_entries: DataFrame) -> DataFrame:
    """Return one silver row per ticker and article, keeping the latest by publish day, then arrival order."""
    return rename_to_silver_columns(_get_latest_versions(parsed_entries)).select(
        *ARTICLE_KEY,
        "headline",
        "source_link",
        "published_at",
        "source_name",
        "summary",
    )


def silver_articles(entries: DataFrame) -> DataFrame:
    """Build the silver article table from raw entries. Triggers a count to size the ranking tasks."""
    return stage_articles(
        repartition_by_key(
            parse_entries(deduplicate_entries(entries)),
            ARTICLE_KEY,
            estimate_task_count(entries.count()),
        )
    )


def article_times(entries: DataFrame) -> DataFrame:
    """Return only the key and ``published_at`` columns of ``silver_articles``."""
    projected = with_article_id(entries).select(
        *ARTICLE_KEY, *ARRIVAL_ORDER, "published"
    )
    return _get_latest_versions(
        _with_valid_publish_time(deduplicate_entries(projected))
    ).select(*ARTICLE_KEY, "published_at")


def identified_articles(entries: DataFrame) -> DataFrame:
    """Return the ``silver_articles`` that have an id, partitioned by it so grouping by article avoids a shuffle."""
    parsed_entries = parse_entries(deduplicate_entries(entries)).filter(
        has_article_id()
    )
    return stage_articles(parsed_entries.repartition("article_id"))
