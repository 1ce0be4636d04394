"""News coverage analytics: ticker co-mentions, linked articles and news volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    when,
    xxhash64,
)

from tickerhouse.functions.dates import fetch_date
from tickerhouse.lake.table import Table
from tickerhouse.models.news import ARTICLE_KEY, has_article_id, with_article_id
from tickerhouse.operators.graph import (
    connected_components,
    page_rank,
    count_shared_groups,
)
from tickerhouse.operators.relational import join_on_keys, with_group_aggregates
from tickerhouse.runtime import materialize

# 2^14 registers give a standard error of about 0.8 percent.
_HLL_LG_CONFIG_K = 14


def _get_distinct_mentions(entries: DataFrame) -> DataFrame:
    return (
        with_article_id(entries)
        .filter(has_article_id())
        .select(*ARTICLE_KEY)
        .distinct()
    )


def compute_co_mentions(entries: DataFrame) -> DataFrame:
    """Return the shared article count and Jaccard similarity for each pair of co-mentioned tickers."""
    mentions = materialize(_get_distinct_mentions(entries), "mentions")
    article_counts = mentions.groupBy("ticker").count()
    pairs = count_shared_groups(mentions, "article_id", "ticker")
    for side in ("a", "b"):
        pairs = join_on_keys(pairs, article_counts.toDF(side, f"under_{side}"), [side])
    return pairs.select(
        col("a").alias("ticker_a"),
        col("b").alias("ticker_b"),
        col("shared").alias("shared_articles"),
        (col("shared") / (col("under_a") + col("under_b") - col("shared"))).alias(
            "overlap"
        ),
    )


def centrality(entries: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each ticker's PageRank in the co-mention graph, with edges weighted by shared article count."""
    mentions = materialize(_get_distinct_mentions(entries), "mentions")
    ranks = page_rank(mentions.select("article_id", "ticker"), iterations).toDF(
        "ticker", "centrality"
    )
    # Pairs are only needed to count distinct neighbours, so they are read once and not materialized.
    endpoints = count_shared_groups(mentions, "article_id", "ticker").select(
        explode(array("a", "b")).alias("ticker")
    )
    return (
        endpoints.groupBy("ticker")
        .agg(count("*").alias("neighbours"))
        .join(ranks, "ticker")
    )


def group_linked_articles(entries: DataFrame) -> DataFrame:
    """Group article ids into connected components based on shared links.

    Each id is connected to the minimum id for its link rather than to every other id, so the edge count
    stays linear in the number of ids that share a link.
    """
    link = when(col("link") != "", col("link")).alias("link")
    id_links = entries.filter(col("id") != "").select("id", link).distinct()
    min_ids = (
        id_links.filter(col("link").isNotNull())
        .groupBy("link")
        .agg(F.min("id").alias("anchor"))
    )
    edges = materialize(
        join_on_keys(id_links, min_ids, ["link"], "left").drop("link"), "anchors"
    )
    components = connected_components(edges.toDF("a", "b")).toDF("id", "component")
    article_groups = (
        edges.groupBy("id")
        .agg(count_if(col("anchor") == col("id")).alias("anchored_links"))
        .join(components, "id", "left")
        .withColumn("group_id", coalesce("component", "id"))
    )
    count_exprs = [
        count("*").alias("group_ids"),
        F.sum("anchored_links").alias("group_links"),
    ]
    return with_group_aggregates(article_groups, ["group_id"], *count_exprs).select(
        "id", "group_id", "group_ids", "group_links"
    )


def get_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table for ``build_daily_sketches``. A day may have several rows, which ``estimate_distinct_counts`` merges."""
    return Table(
        spark,
        path,
        "day date, entries bigint, articles binary, tickers binary",
        ["day"],
    )


def build_daily_sketches(entries: DataFrame) -> DataFrame:
    """Count entries and build HyperLogLog sketches of articles and tickers for each fetch date.

    Strings are hashed first because sketches ignore the empty string.
    """
    return (
        with_article_id(entries)
        .filter(col("article_id").isNotNull())
        .groupBy(fetch_date().alias("day"))
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg(xxhash64("article_id"), _HLL_LG_CONFIG_K).alias("articles"),
            hll_sketch_agg(xxhash64("ticker"), _HLL_LG_CONFIG_K).alias("tickers"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Return entry counts and approximate distinct article and ticker counts per day, per week and overall."""
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    distinct_counts = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("articles", "tickers")
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(F.sum("entries").alias("entries"), *distinct_counts)
    )
