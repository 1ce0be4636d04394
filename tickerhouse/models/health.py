"""The nine-point financial health check."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tickerhouse.functions.numbers import nan_as_null
from tickerhouse.models.financials import get_latest_year


@dataclass(frozen=True)
class Check:
    """A strict threshold check on one metric. Null and NaN values fail."""

    metric: str
    threshold: float
    lower_is_better: bool = False
    exempt_sectors: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.metric.removesuffix("_pct")

    def passes(self) -> Column:
        """Return whether a row passes the check. The result is never null."""
        value = nan_as_null(self.metric)
        return (
            value < self.threshold if self.lower_is_better else value > self.threshold
        ).eqNullSafe(True)

    def applies(self) -> Column:
        """Return whether the check applies to a row's sector. All checks apply if the sector is unknown."""
        return ~col("sector").isin(*self.exempt_sectors).eqNullSafe(True)


# Debt and liquidity ratios are poor indicators for lenders and heavy industry, as is cash flow for lenders.
_FINANCIAL_SECTORS = ("Financial Services",)
_HEAVY_INDUSTRY_SECTORS = ("Energy", "Industrials")

# The nine checks and their thresholds.
CHECKS = (
    Check("profit_margin_pct", 10),
    Check("return_on_equity_pct", 15),
    Check("trailing_pe", 25, lower_is_better=True),
    Check(
        "debt_to_equity",
        100,
        lower_is_better=True,
        exempt_sectors=_FINANCIAL_SECTORS + _HEAVY_INDUSTRY_SECTORS,
    ),
    Check(
        "quick_ratio", 1, exempt_sectors=_FINANCIAL_SECTORS + _HEAVY_INDUSTRY_SECTORS
    ),
    Check("dividend_yield", 1),
    Check("revenue_growth_pct", 5),
    Check("earnings_growth_pct", 5),
    Check("free_cash_flow", 0, exempt_sectors=_FINANCIAL_SECTORS),
)
# Checks on vendor-supplied ratios; only free cash flow comes from filings.
RATIO_CHECKS = tuple(check for check in CHECKS if check.metric != "free_cash_flow")

MAX_SCORE = 9
STRONG_THRESHOLD = 7
MODERATE_THRESHOLD = 4
LABELS = ("Strong", "Moderate", "Weak")


def with_latest_cash_flow(
    companies: DataFrame, yearly_measures: DataFrame
) -> DataFrame:
    """Add each company's latest ``fiscal_year`` and its ``free_cash_flow``. Both are null if it has no filings."""
    return companies.join(
        get_latest_year(yearly_measures).select(
            "ticker", "fiscal_year", "free_cash_flow"
        ),
        "ticker",
        "left",
    )


def check_flag_columns() -> list[Column]:
    """Return a 0/1 flag column for each check, ignoring sector exemptions."""
    return [check.passes().cast("int").alias(f"{check.name}_score") for check in CHECKS]


def with_score(df: DataFrame) -> DataFrame:
    """Add ``total_score`` and ``health_label`` to a DataFrame with a sector and the nine metrics.

    The score is ``checks_passed`` divided by the sector's ``checks_counted``, scaled to nine and rounded half up.
    """
    counts = {
        "checks_passed": sum(
            (check.passes() & check.applies()).cast("int") for check in CHECKS
        ),
        "checks_counted": sum(check.applies().cast("int") for check in CHECKS),
    }
    score = col("total_score")
    strong, moderate, weak = LABELS
    label = (
        when(score >= STRONG_THRESHOLD, strong)
        .when(score >= MODERATE_THRESHOLD, moderate)
        .otherwise(weak)
    )
    return (
        df.withColumns(counts)
        .withColumn(
            "total_score",
            F.round(col("checks_passed") * MAX_SCORE / col("checks_counted")),
        )
        .withColumn("health_label", label)
    )


def scored_companies(companies: DataFrame, yearly_measures: DataFrame) -> DataFrame:
    """Return the company table with each company's health score and label."""
    return with_score(with_latest_cash_flow(companies, yearly_measures))
