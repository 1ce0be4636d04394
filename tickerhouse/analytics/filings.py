"""Financial ratios, growth and point-in-time scores derived from filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    dense_rank,
    desc,
    desc_nulls_last,
    explode,
    lag,
    lit,
    sequence,
    try_divide,
    when,
)

from tickerhouse.functions.dates import fetch_date
from tickerhouse.functions.numbers import percent_change, percent_of
from tickerhouse.models import financials
from tickerhouse.models.company import SNAPSHOT_KEY
from tickerhouse.models.financials import (
    CASH_FLOW_LABELS,
    ITEM_KEY,
    MEASURE_LABELS,
    STATEMENT_YEAR,
    YEAR_KEY,
)
from tickerhouse.models.health import with_score
from tickerhouse.operators.asof import asof_join
from tickerhouse.operators.relational import first_per_key, latest_per_key, pivot_max

# Statement labels required for the ratios in addition to the standard measures. Filings have no total debt line item.
_DEBT_LABELS = {
    "commercial_paper": "Commercial Paper",
    "current_debt": "Term Debt, Current",
    "noncurrent_debt": "Term Debt, Noncurrent",
}
RATIO_LABELS = _DEBT_LABELS | {
    "eps": "Earnings Per Share",
    "equity": "Total Equity",
    "current_assets": "Current Assets",
    "current_liabilities": "Current Liabilities",
}

# Maximum days between period end dates to count as four consecutive quarters and as one year, respectively.
_FOUR_QUARTERS_DAYS = 300
_ONE_YEAR_DAYS = 380


def compute_ratios(annual_financials: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute annual debt, margins, leverage, liquidity and growth from a pivot that includes ``RATIO_LABELS``."""
    prior_year_window = (
        Window.partitionBy("ticker").orderBy("fiscal_year").rangeBetween(-1, -1)
    )

    def yoy_growth(name: str) -> Column:
        return percent_change(col(name), F.max(name).over(prior_year_window))

    debt = when(
        coalesce(*_DEBT_LABELS).isNotNull(),
        sum(coalesce(name, lit(0.0)) for name in _DEBT_LABELS),
    )
    return annual_financials.select(
        *YEAR_KEY,
        debt.alias("total_debt"),
        "eps",
        percent_of(col("net_income"), col("total_revenue")).alias("net_margin_pct"),
        percent_of(col("net_income"), col("equity")).alias("return_on_equity_pct"),
        percent_of(debt, col("equity")).alias("debt_to_equity_pct"),
        try_divide("current_assets", "current_liabilities").alias("current_ratio"),
        yoy_growth("total_revenue").alias("revenue_growth_pct"),
        yoy_growth("eps").alias("eps_growth_pct"),
        *extra_cols,
    )


def trailing_revenue(cells: DataFrame) -> DataFrame:
    """Compute quarterly revenue, trailing twelve-month (TTM) revenue and the year-over-year TTM growth factor."""
    quarterly_revenue = cells.filter(
        (col("statement") == "income")
        & (col("label") == MEASURE_LABELS["total_revenue"])
        & col("period").contains("(Q")
        & col("year").isNotNull()
    )
    dedup_order = [desc("fetched_at"), desc_nulls_last("confidence"), desc("value")]
    quarter_window = Window.partitionBy("ticker").orderBy("period_end")

    def days_since_quarter(offset: int) -> Column:
        return datediff("period_end", lag("period_end", offset).over(quarter_window))

    ttm_revenue = when(
        days_since_quarter(3) <= _FOUR_QUARTERS_DAYS,
        F.sum("value").over(quarter_window.rowsBetween(-3, 0)),
    )
    prior_ttm = lag("trailing_revenue", 4).over(quarter_window)
    growth = when(
        (days_since_quarter(4) <= _ONE_YEAR_DAYS) & (prior_ttm > 0),
        try_divide("trailing_revenue", prior_ttm),
    )
    return (
        first_per_key(quarterly_revenue, ["ticker", "period_end"], dedup_order)
        .select(
            "ticker",
            "period_end",
            col("value").alias("revenue"),
            ttm_revenue.alias("trailing_revenue"),
        )
        .withColumn("growth_factor", growth)
    )


def compute_health_metrics(
    companies: DataFrame, annual_financials: DataFrame, quarterly_revenue: DataFrame
) -> DataFrame:
    """Compute the nine health metrics per company, using vendor data only for price and dividend yield."""
    latest_growth = latest_per_key(quarterly_revenue, ["ticker"], ["period_end"])
    return (
        companies.select("ticker", "current_price", "dividend_yield")
        .join(
            financials.get_latest_year(
                compute_ratios(annual_financials, "free_cash_flow")
            ),
            "ticker",
            "left",
        )
        .join(latest_growth, "ticker", "left")
        .select(
            *YEAR_KEY,
            "net_margin_pct",
            "return_on_equity_pct",
            try_divide("current_price", "eps").alias("price_to_earnings"),
            "debt_to_equity_pct",
            "current_ratio",
            "eps_growth_pct",
            (col("dividend_yield") > 0).eqNullSafe(True).alias("pays_dividend"),
            col("growth_factor").alias("revenue_growth_factor"),
            "free_cash_flow",
        )
    )


def _forward_fill_cells(cells: DataFrame) -> DataFrame:
    """Forward-fill each cell over ``filing``, the ticker's fetch date index, until a later fetch supersedes it."""
    candidates = first_per_key(
        financials.get_last_reported_cells(
            cells.withColumn("fetched_on", fetch_date())
        ),
        [*ITEM_KEY, "year", "fetched_on"],
        [desc("fetched_at"), *financials.cell_priority_order()],
    )
    # Each ticker now has at most three labels per statement, year and day, so the date range bounds window size.
    ticker_window = Window.partitionBy("ticker")
    statement_year_window = Window.partitionBy(*STATEMENT_YEAR).orderBy("filing")
    ranked_cells = candidates.withColumn(
        "filing", dense_rank().over(ticker_window.orderBy("fetched_on"))
    )
    later_filings_window = (
        Window.partitionBy(*STATEMENT_YEAR)
        .orderBy(desc("filing"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    last_filing = coalesce(
        F.min("filing").over(later_filings_window) - 1,
        F.max("filing").over(ticker_window),
    )
    is_last_of_day = col("fetched_at") == F.max("fetched_at").over(
        statement_year_window
    )
    return (
        ranked_cells.withColumns(
            {"last_filing": last_filing, "is_last_of_day": is_last_of_day}
        )
        .filter("is_last_of_day")
        .withColumn("filing", explode(sequence("filing", "last_filing")))
    )


def get_point_in_time_cash_flow(lines: DataFrame) -> DataFrame:
    """Return each ticker's latest known free cash flow as of each statement fetch date."""
    cells = _forward_fill_cells(financials.get_candidate_cells(lines, CASH_FLOW_LABELS))
    line_items = first_per_key(
        cells.withColumn(
            "known_from",
            F.max("fetched_on").over(Window.partitionBy("ticker", "filing")),
        ),
        [*ITEM_KEY, "known_from"],
        financials.cell_priority_order(),
    )
    annual_cash_flows = pivot_max(
        line_items, [*YEAR_KEY, "known_from"], "label", "value", CASH_FLOW_LABELS
    )
    return latest_per_key(
        annual_cash_flows, ["ticker", "known_from"], ["fiscal_year"]
    ).select(
        "ticker", "known_from", financials.free_cash_flow().alias("free_cash_flow")
    )


def compute_score_history(metrics: DataFrame, lines: DataFrame) -> DataFrame:
    """Score each daily snapshot using only filings fetched by that date, and include the previous health label."""
    scored_snapshots = with_score(
        asof_join(
            metrics,
            get_point_in_time_cash_flow(lines),
            ["ticker"],
            "snapshot_date",
            "known_from",
        )
    )
    previous_label = lag("health_label").over(
        Window.partitionBy("ticker").orderBy("snapshot_date")
    )
    return scored_snapshots.select(
        *SNAPSHOT_KEY,
        "free_cash_flow",
        "total_score",
        "health_label",
        previous_label.alias("previous_label"),
    )
