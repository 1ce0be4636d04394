"""DDL schemas for the lake's tables."""

from __future__ import annotations

from tickerhouse.sources.raw import SCHEMAS as RAW

BRONZE_PRICES = f"{RAW['price_bars']}, year int, month int"
BRONZE_COMPANY = f"{RAW['company_info']}, snapshot_date date"
BRONZE_FINANCIALS = """
    ticker string, fetched_at timestamp_ntz, statement string, line_no int, period_pos int, label string,
    depth int, is_abstract boolean, is_total boolean, section string, confidence double, period string,
    value double, year int, fiscal_year int, period_end date"""
BRONZE_NEWS = f"{RAW['news_entries']}, article_id string, published_at timestamp_ntz, publish_day date"
BRONZE_PAYLOADS = f"""{RAW['company_payloads']}, snapshot_date date, fields map<string, struct<
    json_type: string, text_value: string, number_value: double, flag_value: boolean, nested_json: string>>"""

_BAR_VALUE_COLUMNS = """
    open_price double, high_price double, low_price double, close_price double, volume bigint,
    dividends double, stock_splits double"""
PRICES = f"ticker string, trade_date date, {_BAR_VALUE_COLUMNS}"
FETCHED_PRICES = (
    f"ticker string, trade_date date, fetched_at timestamp_ntz, {_BAR_VALUE_COLUMNS}"
)

_COMPANY_TEMPLATE = """
    ticker string, snapshot_date date, company_name string, description string, sector string,
    industry string, country string, currency string, current_price double, trailing_pe double,
    forward_pe double, revenue bigint, trailing_eps double, forward_eps double, profit_margin{unit} double,
    return_on_equity{unit} double, return_on_assets{unit} double, revenue_growth{unit} double,
    earnings_growth{unit} double, debt_to_equity double, quick_ratio double, dividend_yield double,
    market_cap bigint, beta double"""
SNAPSHOTS = _COMPANY_TEMPLATE.format(unit="")
METRICS = _COMPANY_TEMPLATE.format(unit="_pct")

LINE_ITEMS = """
    ticker string, fiscal_year int, statement string, label string, section string, confidence_score double,
    value double, ingestion_year int"""
ANNUAL_FINANCIALS = """
    ticker string, fiscal_year int, total_revenue double, net_income double, operating_cash_flow double,
    capex double, free_cash_flow double, total_assets double, total_liabilities double"""
ARTICLES = """
    ticker string, article_id string, headline string, source_link string, published_at timestamp_ntz,
    source_name string, summary string"""

SCORES = "ticker string, total_score double, health_label string"
COMPANY_VERSIONS = """
    ticker string, valid_from date, valid_to date, company_name string, description string, sector string,
    industry string, country string"""
PRICE_HISTORY = """
    ticker string, trade_date date, company_name string, currency string, close_price double,
    adj_close double, average_50 double, average_200 double, high_52w double, low_52w double"""
NEWS = """
    article_id string, headline string, summary string, source_name string, source_link string,
    published_at timestamp_ntz, tickers array<string>, ticker_count bigint"""

QUARANTINE_METADATA = "failed_expectation string, failed_column string, quarantine_date date, quarantined_at timestamp_ntz"

PRICE_COVERAGE = "ticker string, first_fetched_at timestamp_ntz, last_saved_date date"
PROCESSED_FETCHES = (
    "ticker string, fetched_at timestamp_ntz, raw_rows bigint, has_history boolean"
)
FETCH_OUTCOMES = "ticker string, source string, fetched_at timestamp_ntz, succeeded boolean, retries int"
FETCH_STATE = """
    ticker string, source string, last_fetched_at timestamp_ntz, status string, retries int,
    last_success_at timestamp_ntz, failures_since bigint"""
_VALIDATION_RESULT_TEMPLATE = "ticker string, fetched_at timestamp_ntz, {}"
VALIDATION_RESULTS = {
    "stock_prices": _VALIDATION_RESULT_TEMPLATE.format(
        "bars bigint, status string, reason string"
    ),
    "financials": _VALIDATION_RESULT_TEMPLATE.format(
        "status string, reason string, statements_landed bigint, cells_landed bigint"
    ),
    "news": _VALIDATION_RESULT_TEMPLATE.format(
        "entries bigint, newest_day date, status string, reason string"
    ),
}
ASSERTION_REPORT = """
    table_name string, assertion string, column_name string, severity string, failures bigint, status string"""
RUNS = f"""
    started_at timestamp_ntz, status string, fetched_from timestamp_ntz, last_fetched_at timestamp_ntz,
    successful bigint, quarantined bigint, failed bigint, assertions array<struct<{ASSERTION_REPORT}>>"""
