"""Financial statements: unpivot wide lines to cells, deduplicate to line items and pivot to yearly measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    lit,
    posexplode,
    struct,
    when,
)

from tickerhouse.functions.dates import fiscal_year, period_end, extract_period_year
from tickerhouse.functions.numbers import nan_as_null
from tickerhouse.operators.relational import (
    first_per_key,
    latest_per_key,
    matching,
    pivot_max,
    compute_and_drop_nulls,
)
from tickerhouse.operators.sizing import repartition_by_key, estimate_task_count

STATEMENTS = ("income", "balance", "cash")
LINE_KEY = ("ticker", "fetched_at", "statement", "line_no")
LINE_COLUMNS = ("label", "depth", "is_abstract", "is_total", "section", "confidence")
STATEMENT_KEY = ("ticker", "statement")
# A fetch overwrites all rows stored under this key, so lines missing from it are deleted.
STATEMENT_YEAR = (*STATEMENT_KEY, "year")
CELL_KEY = (*STATEMENT_YEAR, "line_no", "period_pos")
ITEM_KEY = ("ticker", "fiscal_year", "statement", "label")
YEAR_KEY = ("ticker", "fiscal_year")
_ITEM_CONTENT_COLUMNS = ("label", "section", "confidence", "value")

# Maps each yearly measure to the exact statement label it is read from.
MEASURE_LABELS = {
    "total_revenue": "Total Revenue",
    "net_income": "Net Income (Loss) Attributable to Parent",
    "operating_cash_flow": "Net Cash Provided by (Used in) Operating Activities",
    "capex": "Payments to Acquire Property, Plant, and Equipment",
    "total_assets": "Assets",
    "total_liabilities": "Liabilities",
}
CASH_FLOW_LABELS = {
    name: MEASURE_LABELS[name] for name in ("operating_cash_flow", "capex")
}
MEASURES = (
    "total_revenue",
    "net_income",
    "operating_cash_flow",
    "capex",
    "free_cash_flow",
    "total_assets",
    "total_liabilities",
)


def collect_period_columns(wide: DataFrame) -> DataFrame:
    """Build statement lines by collecting per-period columns, such as ``FY 2025``, into a ``periods`` array."""
    headers = [name for name in wide.columns if name not in (*LINE_KEY, *LINE_COLUMNS)]
    cells = [
        struct(
            lit(header).alias("period"),
            col(f"`{header}`").try_cast("double").alias("value"),
        )
        for header in headers
    ]
    return wide.select(*LINE_KEY, *LINE_COLUMNS, array(*cells).alias("periods"))


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep one row per ``LINE_KEY``."""
    return first_per_key(lines, LINE_KEY, [asc("line_no")])


def explode_non_null_cells(
    lines: DataFrame, keys: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Explode ``periods`` into one row per line and period, dropping null and NaN values."""
    return (
        lines.select(
            *keys, *LINE_COLUMNS, posexplode("periods").alias("period_pos", "cell")
        )
        .select(
            *keys,
            "period_pos",
            *LINE_COLUMNS,
            "cell.period",
            nan_as_null("cell.value").alias("value"),
        )
        .filter(col("value").isNotNull())
    )


def _with_period_dates(cells: DataFrame) -> DataFrame:
    with_fiscal_year = cells.withColumn(
        "fiscal_year", fiscal_year(col("period"), col("year"))
    )
    return with_fiscal_year.withColumn(
        "period_end", period_end(col("period"), col("fiscal_year"))
    )


def melt(lines: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """Unpivot lines to non-null cells, parsing the year, fiscal year and end date from each period header."""
    return _with_period_dates(
        explode_non_null_cells(lines, keys).withColumn(
            "year", extract_period_year("period")
        )
    )


def deduplicate_fetches(cells: DataFrame) -> DataFrame:
    """Deduplicate cells or lines across fetches, keeping the latest ``fetched_at`` for each."""
    content_cols = [name for name in cells.columns if name != "fetched_at"]
    return cells.groupBy(*content_cols).agg(F.max("fetched_at").alias("fetched_at"))


def get_last_reported_cells(cells: DataFrame) -> DataFrame:
    """Deduplicate non-null cells across fetches and add period dates, dropping cells whose header has no year.

    Every fetch resends full statements, so most cells are eliminated before the shuffle and before header parsing.
    """
    return _filter_known_years(deduplicate_fetches(cells))


def _filter_known_years(cells: DataFrame) -> DataFrame:
    return _with_period_dates(
        compute_and_drop_nulls(cells, "year", extract_period_year("period"))
    )


def melt_by_statement(lines: DataFrame, task_count: int = 1) -> DataFrame:
    """Deduplicate lines across fetches and unpivot them, dropping cells whose header has no year.

    Lines are partitioned by statement before unpivoting, so ``current_cells`` does not need to shuffle the cells.
    """
    deduplicated = deduplicate_fetches(
        lines.select(*LINE_KEY, *LINE_COLUMNS, "periods")
    )
    return _filter_known_years(
        explode_non_null_cells(
            repartition_by_key(
                deduplicated.repartition(*STATEMENT_KEY), STATEMENT_KEY, task_count
            )
        )
    )


def filter_latest_fetch(cells: DataFrame) -> DataFrame:
    """Keep only cells from the latest fetch per ticker, statement and year."""
    latest_fetches = cells.groupBy(*STATEMENT_YEAR).agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return matching(cells, latest_fetches, latest_fetches.columns)


def current_cells(cells: DataFrame) -> DataFrame:
    """Filter unpivoted cells from any number of loads as ``filter_latest_fetch`` does, then deduplicate them.

    Requires one shuffle. Each window partition holds one year of one company's statement, with one copy per load.
    """
    latest_fetched_at = F.max("fetched_at").over(Window.partitionBy(*STATEMENT_YEAR))
    return deduplicate_fetches(
        cells.withColumn("_newest", latest_fetched_at)
        .filter("fetched_at <=> _newest")
        .drop("_newest")
    )


def cell_priority_order() -> list[Column]:
    """Return the sort order used to rank candidate cells for a line item."""
    return [
        desc_nulls_last("confidence"),
        desc("value"),
        asc_nulls_last("section"),
        desc("year"),
    ]


def line_items(cells: DataFrame) -> DataFrame:
    """Select the highest-confidence cell per ticker, fiscal year, statement and label."""
    return first_per_key(cells, ITEM_KEY, cell_priority_order()).select(
        *ITEM_KEY,
        "section",
        col("confidence").alias("confidence_score"),
        "value",
        col("year").alias("ingestion_year"),
    )


def get_candidate_cells(
    lines: DataFrame, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Return non-null cells with only the columns needed to select line items.

    If ``labels`` is given, cells with other labels have their content nulled so they deduplicate early. They are
    not filtered out, because a year with none of the labels still counts as a reported year.
    """
    cells = explode_non_null_cells(lines).select(
        "ticker", "fetched_at", "statement", "period", *_ITEM_CONTENT_COLUMNS
    )
    return cells if labels is None else _nullify_other_labels(cells, labels)


def _nullify_other_labels(cells: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    is_target_label = col("label").isin(*labels.values())
    return cells.withColumns(
        {name: when(is_target_label, col(name)) for name in _ITEM_CONTENT_COLUMNS}
    )


def reduce_to_measure_cells(cells: DataFrame) -> DataFrame:
    """Reduce unpivoted cells from any number of loads to those needed for the yearly measures.

    All other lines collapse to one null placeholder per statement and year, which records their latest fetch.
    """
    projected = cells.select(
        *STATEMENT_YEAR, "fiscal_year", "fetched_at", *_ITEM_CONTENT_COLUMNS
    )
    return deduplicate_fetches(_nullify_other_labels(projected, MEASURE_LABELS))


def current_line_items(
    lines: DataFrame,
    labels: Mapping[str, str] | None = None,
    only_with_ticker: bool = False,
) -> DataFrame:
    """Build ``line_items`` from the raw lines of any number of fetches. See ``get_candidate_cells`` for ``labels``.

    Set ``only_with_ticker`` when ticker will be a join key. Spark would infer the not-null filter itself, but push
    it down to only one side of ``filter_latest_fetch``, preventing the two sides from sharing a scan and a shuffle.
    """
    reported = get_last_reported_cells(get_candidate_cells(lines, labels))
    cells = filter_latest_fetch(
        reported.filter(col("ticker").isNotNull()) if only_with_ticker else reported
    )
    if labels is None:
        cells = repartition_by_key(
            cells, ITEM_KEY, estimate_task_count(lines.count(), wide=True)
        )
    return line_items(cells)


def free_cash_flow() -> Column:
    """Return operating cash flow minus capex, using the sign of capex as filed."""
    return col("operating_cash_flow") - col("capex")


def pivot(items: DataFrame, extra_labels: Mapping[str, str] | None = None) -> DataFrame:
    """Pivot line items to one row of measures per ticker and fiscal year. ``extra_labels`` adds more columns."""
    extra_measures = dict(extra_labels or {})
    return (
        pivot_max(items, YEAR_KEY, "label", "value", MEASURE_LABELS | extra_measures)
        .withColumn("free_cash_flow", free_cash_flow())
        .select(*YEAR_KEY, *MEASURES, *extra_measures)
    )


def yearly_financials(
    lines: DataFrame, extra_labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Build the pivoted yearly measures directly from raw statement lines."""
    return pivot(
        current_line_items(lines, {**MEASURE_LABELS, **(extra_labels or {})}),
        extra_labels,
    )


def get_latest_year(yearly_measures: DataFrame) -> DataFrame:
    """Return the latest fiscal year per ticker, even if its measures are null."""
    return latest_per_key(yearly_measures, ["ticker"], ["fiscal_year"])
