"""Plain-language explanations of a company's health checks and key figures, for people new to investing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    format_number,
    format_string,
    lit,
    posexplode,
    struct,
    when,
)

from tickerhouse.functions.numbers import is_finite, nan_as_null
from tickerhouse.models.health import CHECKS, MAX_SCORE, Check


@dataclass(frozen=True)
class ExplanationTemplate:
    """Explanation text for one metric. In ``reading`` and ``if_negative``, ``{}`` is a placeholder for its magnitude."""

    title: str
    meaning: str
    reading: str
    unit: str = ""
    if_negative: str | None = None


_PERCENT = "%"
_MONEY = "money"
_MILLIONS = " million"

_CHECK_TEMPLATES = {
    "profit_margin_pct": ExplanationTemplate(
        "Profit margin",
        "This is how much of each sale is left after all costs.",
        "The company keeps {} of its sales as profit.",
        _PERCENT,
        "The company loses money: its loss is {} of its sales.",
    ),
    "return_on_equity_pct": ExplanationTemplate(
        "Return on equity",
        "This is how well the company uses its owners' money.",
        "It earns {} a year on that money.",
        _PERCENT,
        "It loses {} a year of that money.",
    ),
    "trailing_pe": ExplanationTemplate(
        "Price to earnings (P/E)",
        "This is how many years of profit a share costs; lower is cheaper.",
        "A share costs {} times last year's profit.",
        if_negative="The ratio is minus {}, so the company made a loss; that does not make the share cheap.",
    ),
    "debt_to_equity": ExplanationTemplate(
        "Debt to equity",
        "This is how much the company has borrowed, compared with its owners' money; lower is safer.",
        "Its debt is {} of that money.",
        _PERCENT,
        "The ratio is minus {}, so it owes more than it owns; treat this check with care.",
    ),
    "quick_ratio": ExplanationTemplate(
        "Quick ratio",
        "This is whether the company could pay its near-term bills right away.",
        "Its ready money covers them {} times.",
    ),
    "dividend_yield": ExplanationTemplate(
        "Dividend yield",
        "This is the cash a company pays you for holding its shares.",
        "It pays out {} of the share price a year.",
        _PERCENT,
    ),
    "revenue_growth_pct": ExplanationTemplate(
        "Revenue growth",
        "This is whether the company sells more than before.",
        "Sales grew by {}.",
        _PERCENT,
        "Sales fell by {}.",
    ),
    "earnings_growth_pct": ExplanationTemplate(
        "Earnings growth",
        "This is whether the company earns more than before.",
        "Profit grew by {}.",
        _PERCENT,
        "Profit fell by {}.",
    ),
    "free_cash_flow": ExplanationTemplate(
        "Free cash flow",
        "This is the cash left after running the business and investing in it.",
        "Its latest filed year left {} over.",
        _MILLIONS,
        "Its latest filed year used up {} more than it brought in.",
    ),
}

_FIGURE_TEMPLATES = {
    "current_price": ExplanationTemplate(
        "Share price",
        "This is what one piece of the company costs.",
        "A share costs {}.",
        _MONEY,
    ),
    "revenue": ExplanationTemplate(
        "Revenue",
        "This is all the money from sales, before any costs.",
        "It sells {} a year.",
        _MONEY,
    ),
    "trailing_eps": ExplanationTemplate(
        "Earnings per share (EPS)",
        "This is last year's profit, divided among all shares.",
        "Each share earned {}.",
        _MONEY,
        "Each share lost {}.",
    ),
    "market_cap": ExplanationTemplate(
        "Market value",
        "This is what all shares together cost.",
        "The company is valued at {}.",
        _MONEY,
    ),
}

_LARGE_UNITS = {"trillion": 1e12, "billion": 1e9, "million": 1e6}


def _format_number(value: Column, unit: str) -> Column:
    """Format a number as human-readable text, such as "12.5%" or "4.1 billion EUR"."""
    if unit != _MONEY:
        return concat(format_number(value, 1 if unit else 2), lit(unit))
    scaled_amounts = [
        when(
            F.abs(value) >= scale,
            concat(format_number(value / scale, 1), lit(f" {name}")),
        )
        for name, scale in _LARGE_UNITS.items()
    ]
    return concat_ws(
        " ", coalesce(*scaled_amounts, format_number(value, 2)), "currency"
    )


def _describe_value(value: Column, template: ExplanationTemplate) -> Column:
    def render_sentence(pattern: str, number: Column) -> Column:
        prefix, suffix = pattern.split("{}")
        return concat(lit(prefix), _format_number(number, template.unit), lit(suffix))

    description = when(
        ~is_finite(value).eqNullSafe(True), "No usable figure is available."
    )
    if template.if_negative:
        description = description.when(
            value < 0, render_sentence(template.if_negative, -value)
        )
    return description.otherwise(render_sentence(template.reading, value))


def _row(
    kind: str,
    topic: str,
    title: str,
    value: Column,
    outcome: Column,
    *sentences: Column,
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        lit(topic).alias("topic"),
        lit(title).alias("title"),
        value.alias("value"),
        outcome.cast("string").alias("outcome"),
        concat_ws(" ", *sentences).alias("explanation"),
    )


def _explain_check(check: Check) -> Column:
    template = _CHECK_TEMPLATES[check.metric]
    value = nan_as_null(check.metric)
    direction = "below" if check.lower_is_better else "above"
    unit_suffix = _PERCENT if template.unit == _PERCENT else ""
    target = f"{direction} {check.threshold:g}{unit_suffix}"
    outcome_cases = {
        "not_counted": (
            ~check.applies(),
            format_string("This check is not counted for %s companies.", "sector"),
        ),
        "passed": (
            check.passes(),
            lit(f"The check asks for a figure {target}, so it is passed."),
        ),
        "no_data": (value.isNull(), lit("The check therefore earns no point.")),
        "failed": (
            lit(True),
            lit(f"The check asks for a figure {target}, so it is not passed."),
        ),
    }
    outcome = coalesce(
        *[when(condition, name) for name, (condition, _) in outcome_cases.items()]
    )
    outcome_text = coalesce(
        *[when(condition, text) for condition, text in outcome_cases.values()]
    )
    return _row(
        "check",
        check.name,
        template.title,
        value,
        outcome,
        lit(template.meaning),
        _describe_value(value, template),
        outcome_text,
    )


def _explain_figure(name: str, template: ExplanationTemplate) -> Column:
    value = col(name).cast("double")
    return _row(
        "key_figure",
        name,
        template.title,
        value,
        lit(None),
        lit(template.meaning),
        _describe_value(value, template),
    )


def _explain_score() -> Column:
    summary = format_string(
        f"%s passes %d of the %d checks that count for its sector. That makes %.0f points out of {MAX_SCORE}, "
        "so its financial health is rated %s.",
        coalesce("company_name", "ticker"),
        "checks_passed",
        "checks_counted",
        "total_score",
        "health_label",
    )
    return _row(
        "summary",
        "health_score",
        "Financial health",
        col("total_score"),
        col("health_label"),
        summary,
    )


def explain_health(scored_companies: DataFrame) -> DataFrame:
    """Return each company's explanations with their display ``position``: a summary, nine checks and four key figures."""
    explanations = [
        _explain_score(),
        *(_explain_check(check) for check in CHECKS),
        *(
            _explain_figure(name, template)
            for name, template in _FIGURE_TEMPLATES.items()
        ),
    ]
    exploded = scored_companies.select(
        "ticker", posexplode(array(*explanations)).alias("position", "row")
    )
    return exploded.select("ticker", "position", "row.*")
