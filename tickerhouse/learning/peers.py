"""Find peer companies by clustering fundamentals and by correlating returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    desc,
    lit,
    ln,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from tickerhouse.functions.numbers import is_finite
from tickerhouse.models.prices import adjust_for_splits, is_valid_price
from tickerhouse.operators.clustering import k_means
from tickerhouse.operators.neighbours import nearest_neighbours
from tickerhouse.operators.relational import (
    all_of,
    join_on_keys,
    pivot_max,
    with_column_evaluated_once,
)
from tickerhouse.operators.sequences import value_distribution
from tickerhouse.runtime import materialize

FUNDAMENTALS = (
    "profit_margin_pct",
    "return_on_equity_pct",
    "revenue_growth_pct",
    "debt_to_equity",
    "quick_ratio",
)


def cluster_by_fundamentals(companies: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Cluster the companies that have all five fundamentals using k-means.

    Each feature is a percentile rank (the fraction of companies with a smaller value), so that extreme
    ratios do not dominate. Clustering runs on the underlying integer counts, which keeps its sums exact.
    """
    complete = companies.filter(all_of(is_finite(name) for name in FUNDAMENTALS))
    metrics = complete.unpivot("ticker", list(FUNDAMENTALS), "metric", "value")
    ranked = join_on_keys(
        metrics, value_distribution(metrics, ["metric"], "value"), ["metric", "value"]
    )
    features = pivot_max(
        ranked,
        ["ticker", "total"],
        "metric",
        "before",
        {name: name for name in FUNDAMENTALS},
    )
    return k_means(materialize(features, "points"), FUNDAMENTALS, num_clusters).select(
        "ticker",
        "cluster_id",
        "cluster_size",
        (col("distance") / col("total")).alias("distance"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def build_return_vectors(staged: DataFrame, lookback_days: int) -> DataFrame:
    """Build vectors of the latest daily log returns, centred and L2-normalized so that a dot product is a correlation.

    A ticker is included only if it has a return on every trading day in the lookback and its returns are not constant.
    """
    dates = staged.filter(is_valid_price("close_price")).select("trade_date").distinct()
    recent_dates = [
        day for (day,) in dates.orderBy(desc("trade_date")).take(lookback_days)
    ]
    log_return = ln("gross_return")
    series = (
        adjust_for_splits(staged)
        .filter(col("trade_date").isin(recent_dates) & is_finite(log_return))
        .groupBy("ticker")
        .agg(
            sort_array(collect_list(struct("trade_date", log_return.alias("value"))))[
                "value"
            ].alias("returns")
        )
        .filter(
            (size("returns") == len(recent_dates))
            & (array_min("returns") < array_max("returns"))
        )
    )
    series = with_column_evaluated_once(
        series, "mean", _array_sum(col("returns")) / size("returns")
    )
    centred = transform("returns", lambda x: x - col("mean"))
    series = with_column_evaluated_once(
        series, "length", sqrt(_array_sum(transform(centred, lambda x: x * x)))
    )
    return series.select(
        col("ticker").alias("id"),
        transform(centred, lambda x: x / col("length")).alias("vector"),
    )


def find_most_correlated(
    staged: DataFrame, lookback_days: int = 60, num_peers: int = 5
) -> DataFrame:
    """Return each ticker's top peers, ranked by the correlation of their recent daily returns."""
    return nearest_neighbours(
        build_return_vectors(staged, lookback_days), num_peers
    ).select(
        col("id").alias("ticker"),
        col("rank").alias("peer_rank"),
        col("neighbour").alias("peer"),
        col("similarity").alias("correlation"),
    )
