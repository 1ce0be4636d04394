"""Declarative data quality rules and rule suites."""

from __future__ import annotations

import functools
import tomllib
from dataclasses import dataclass, replace
from fractions import Fraction
from importlib import resources

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from tickerhouse.operators.relational import any_of

MULTI_COLUMN = "multi-column"

# Expectation names recorded in the quarantine tables for the built-in rule kinds.
_EXPECTATION_NAMES = {
    "not_null": "expect_column_values_to_not_be_null",
    "between": "expect_column_values_to_be_between",
    "unique": "expect_column_values_to_be_unique",
}


@dataclass(frozen=True, eq=False)
class Rule:
    """A data quality check on the rows of a batch. Nulls violate only ``not_null``.

    For a custom rule, use a ``kind`` that is not built in and set ``offends`` to a Column or SQL violation predicate.
    """

    kind: str
    column: str = MULTI_COLUMN
    min: float | None = None
    max: float | None = None
    offends: Column | str | None = None
    read_from: str | None = None
    mostly: float = 1.0

    def __post_init__(self) -> None:
        if self.kind not in _EXPECTATION_NAMES and self.offends is None:
            raise ValueError(
                f"rule {self.kind!r} is not built in, so it needs an 'offends' condition"
            )
        if self.kind in _EXPECTATION_NAMES and self.column == MULTI_COLUMN:
            raise ValueError(f"rule {self.kind!r} needs a column")
        if self.kind == "between" and self.min is None and self.max is None:
            raise ValueError(f"rule {self.name!r} needs a bound")
        if not 0 <= self.mostly <= 1:
            raise ValueError(f"'mostly' of rule {self.name!r} must lie between 0 and 1")

    @property
    def name(self) -> str:
        """The rule's identifier within a suite, such as ``open_between``."""
        return (
            self.kind if self.column == MULTI_COLUMN else f"{self.column}_{self.kind}"
        )

    @property
    def expectation(self) -> str:
        """The expectation name recorded in the quarantine tables for this rule kind."""
        return _EXPECTATION_NAMES.get(self.kind, f"expect_{self.kind}")

    @property
    def checked_column(self) -> str:
        return self.read_from or self.column

    def row_offends(self) -> Column:
        """Return whether a row violates this rule (never null). Does not support ``unique``, which needs the whole batch."""
        value = col(self.checked_column)
        if self.kind == "not_null":
            return value.isNull()
        if self.kind == "between":
            below_min = [] if self.min is None else [value < self.min]
            above_max = [] if self.max is None else [value > self.max]
            return any_of(below_min + above_max).eqNullSafe(True)
        return (
            expr(self.offends) if isinstance(self.offends, str) else self.offends
        ).eqNullSafe(True)

    def batch_fails(self, violation_count: Column, row_count: Column) -> Column:
        """Return whether the pass rate is below ``mostly``, using integer arithmetic so an exactly equal rate passes."""
        min_pass_rate = Fraction(str(self.mostly))
        return (
            row_count - violation_count
        ) * min_pass_rate.denominator < row_count * min_pass_rate.numerator


@dataclass(frozen=True)
class Freshness:
    """The maximum allowed age of a batch's latest row, relative to the fetch date."""

    date_column: str
    max_age_days: int
    reported_as: str


@dataclass(frozen=True)
class Suite:
    """The ordered rules for one source. See ``suites.toml`` for field descriptions."""

    batch_keys: tuple[str, ...]
    row_keys: tuple[str, ...]
    rules: tuple[Rule, ...]
    freshness: Freshness | None = None

    @property
    def keys(self) -> list[str]:
        return [*self.batch_keys, *self.row_keys]

    def rule(self, name: str) -> Rule:
        return {rule.name: rule for rule in self.rules}[name]

    def with_rule(self, rule: Rule) -> Suite:
        """Return a copy with ``rule`` appended, or this suite unchanged if it already has a rule with that name."""
        if any(rule.name == existing.name for existing in self.rules):
            return self
        return replace(self, rules=(*self.rules, rule))

    def without_rule(self, name: str) -> Suite:
        return replace(
            self, rules=tuple(rule for rule in self.rules if rule.name != name)
        )


def parse_suites(toml_text: str) -> dict[str, Suite]:
    """Parse suites from TOML text in the same format as ``suites.toml``."""
    return {
        source: Suite(
            batch_keys=tuple(config["batch_keys"]),
            row_keys=tuple(config["row_keys"]),
            rules=tuple(Rule(**rule) for rule in config["rules"]),
            freshness=(
                Freshness(**config["freshness"]) if "freshness" in config else None
            ),
        )
        for source, config in tomllib.loads(toml_text).items()
    }


@functools.cache
def declared_suites() -> dict[str, Suite]:
    """Load the suites bundled with the package, keyed by source."""
    return parse_suites(
        resources.files(__package__).joinpath("suites.toml").read_text(encoding="utf-8")
    )
