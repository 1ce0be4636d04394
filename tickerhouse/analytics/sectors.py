"""Sector peer comparisons. Exact ranks and medians avoid shuffling a whole sector into one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from tickerhouse.functions.numbers import is_finite
from tickerhouse.models.health import LABELS, RATIO_CHECKS
from tickerhouse.operators.relational import join_on_keys
from tickerhouse.operators.sequences import medians, value_distribution
from tickerhouse.runtime import materialize

_PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error of an estimate is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def _unpivot_scored_ratios(companies: DataFrame) -> DataFrame:
    """Unpivot the health score ratios to one row per company and metric, keeping only finite values."""
    metrics = [check.metric for check in RATIO_CHECKS]
    return companies.unpivot(["ticker", "sector"], metrics, "metric", "value").filter(
        is_finite("value")
    )


def summarize_health(scored_companies: DataFrame) -> DataFrame:
    """Compute label counts, mean score and median P/E per industry, per sector and for the whole market."""
    null_string = lit(None).cast("string")
    levels = {
        "industry": (col("sector"), col("industry")),
        "sector": (col("sector"), null_string),
        "market": (null_string, null_string),
    }
    grouping_sets = [
        struct(
            lit(level).alias("level"),
            sector.alias("sector"),
            industry.alias("industry"),
        )
        for level, (sector, industry) in levels.items()
    ]
    metric_cols = ["total_score", "health_label", "trailing_pe"]
    companies = materialize(
        scored_companies.select("sector", "industry", *metric_cols), "scores"
    )
    companies_by_level = companies.select(inline(array(*grouping_sets)), *metric_cols)
    keys = ["level", "sector", "industry"]
    summary = companies_by_level.groupBy(*keys).agg(
        count("*").alias("companies"),
        *[
            count_if(col("health_label") == label).alias(label.lower())
            for label in LABELS
        ],
        avg("total_score").alias("mean_score"),
    )
    pe_distribution = value_distribution(
        companies_by_level.filter(is_finite("trailing_pe")), keys, "trailing_pe"
    )
    return join_on_keys(
        summary,
        medians(pe_distribution, keys, "trailing_pe", "median_pe"),
        keys,
        "left",
    )


def rank_within_sector(companies: DataFrame) -> DataFrame:
    """Rank each scored ratio within its sector, best first, and include the sector median. Ties share a rank."""
    keys = ["sector", "metric"]
    ratios = _unpivot_scored_ratios(companies.filter(col("sector").isNotNull()))
    distribution = value_distribution(ratios, keys, "value")
    lower_is_better = col("metric").isin(
        [check.metric for check in RATIO_CHECKS if check.lower_is_better]
    )
    greater_count = col("total") - col("before") - col("ties")
    rank_stats = join_on_keys(
        distribution, medians(distribution, keys, "value", "sector_median"), keys
    )
    return join_on_keys(ratios, rank_stats, [*keys, "value"]).select(
        "ticker",
        "metric",
        "sector",
        "value",
        col("total").alias("peers"),
        (1 + when(lower_is_better, col("before")).otherwise(greater_count)).alias(
            "peer_rank"
        ),
        "sector_median",
    )


def estimate_ratio_percentiles(metrics: DataFrame) -> DataFrame:
    """Estimate percentiles of each scored ratio per sector in a single pass, using mergeable sketches."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        _unpivot_scored_ratios(metrics)
        .groupBy("sector", "metric")
        .agg(count("*").alias("observations"), estimates.alias("estimates"))
        .withColumns(
            {
                f"p{percentile:02d}": col("estimates")[index]
                for index, percentile in enumerate(_PERCENTILES)
            }
        )
        .drop("estimates")
    )
