"""Validate all batches of a table against a rule suite at once.

Rows are flagged within their partitions, partially aggregated before the shuffle, and joined to the few failing
batches. No step sorts or collects a whole batch, so there is no limit on batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegerType

from tickerhouse.functions.dates import fetch_date
from tickerhouse.operators.relational import (
    all_of,
    any_of,
    join_on_keys,
    build_bloom_filter,
    names_where,
    apply_bloom_filter,
)
from tickerhouse.quality.rules import MULTI_COLUMN, Rule, Suite
from tickerhouse.runtime import materialize


def _flag_name(rule: Rule) -> str:
    return f"offends_{rule.name}"


def violation_column(rule: Rule) -> Column:
    """Return a rule's violation column: a row flag after ``flag_rows``, or a count after ``summarize_batches``."""
    return col(f"`{_flag_name(rule)}`")


def violates_any_rule(suite: Suite) -> Column:
    """Return whether a row from ``flag_rows`` violates any rule."""
    return any_of(violation_column(rule) for rule in suite.rules)


def fails(rule: Rule) -> Column:
    """Return whether a batch from ``summarize_batches`` fails the rule."""
    return col(f"`fails_{rule.name}`")


def _flag_duplicates(df: DataFrame, suite: Suite, rule: Rule) -> DataFrame:
    """Flag every row whose value also occurs on another row of its batch.

    Only a hash of the batch key and value is shuffled; actual values are compared only for duplicate hashes.
    Those few candidate rows are flagged once and materialized, so each use of the result scans ``df`` only for
    the remaining rows, which are not shuffled.
    """
    if not suite.row_keys:
        return df.withColumn(_flag_name(rule), lit(False))
    unique_key = [*suite.batch_keys, rule.checked_column]
    is_duplicate = any_of(F.min(key) != F.max(key) for key in suite.row_keys).alias(
        _flag_name(rule)
    )
    hashed = df.withColumn("_hash", xxhash64(*unique_key))

    def find_duplicates(input_df: DataFrame, keys: list[str]) -> DataFrame:
        non_null = input_df.filter(all_of(col(key).isNotNull() for key in unique_key))
        return non_null.groupBy(*keys).agg(is_duplicate).filter(violation_column(rule))

    bloom_filter = materialize(
        build_bloom_filter(find_duplicates(hashed, ["_hash"]), ["_hash"]),
        "repeated-hashes",
    )
    candidates = materialize(
        apply_bloom_filter(hashed, bloom_filter, ["_hash"]).drop("_hash"), "suspects"
    )
    checked = materialize(
        join_on_keys(
            candidates, find_duplicates(candidates, unique_key), unique_key, "left"
        ),
        "repeats",
    )
    non_candidates = apply_bloom_filter(
        hashed, bloom_filter, ["_hash"], "left_anti"
    ).drop("_hash")
    flagged = checked.unionByName(non_candidates, allowMissingColumns=True)
    return flagged.withColumn(_flag_name(rule), violation_column(rule).isNotNull())


def flag_rows(
    suite: Suite, df: DataFrame, parse: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Add a boolean violation column per rule, and the columns that ``parse`` derives.

    Uniqueness checks run before parsing, unless the rule needs a parsed column.
    """
    for rule in suite.rules:
        if rule.kind == "unique":
            needs_parsing = not {*suite.keys, rule.checked_column}.issubset(df.columns)
            df = _flag_duplicates(parse(df) if needs_parsing else df, suite, rule)
    flags = {
        _flag_name(rule): rule.row_offends()
        for rule in suite.rules
        if rule.kind != "unique"
    }
    return parse(df).withColumns(flags)


def _with_age(suite: Suite, batches: DataFrame) -> DataFrame:
    age = datediff(fetch_date(), "newest_date")
    return batches.withColumns(
        {"age_days": age, "is_stale": age > suite.freshness.max_age_days}
    )


def freshness(suite: Suite, df: DataFrame) -> DataFrame:
    """Return ``newest_date``, ``age_days`` and ``is_stale`` per batch, all null if the batch has no date."""
    latest_date = F.max(suite.freshness.date_column).alias("newest_date")
    return _with_age(suite, df.groupBy(*suite.batch_keys).agg(latest_date))


def _row_bitmap_position(
    suite: Suite, df: DataFrame
) -> tuple[list[Column | str], Column]:
    """Return a row's bitmap bucket keys and its bitmask within that bucket of up to 64 rows of a batch.

    Duplicate rows set the same bit, so the bit count gives the distinct row count while shuffling only buckets.
    """
    key_type = df.schema[suite.row_keys[-1]].dataType if suite.row_keys else None
    if not isinstance(key_type, IntegerType | DateType):
        return list(suite.row_keys), lit(1)
    *leading_keys, last_key = suite.row_keys
    index_expr = (
        f"unix_date({last_key})" if isinstance(key_type, DateType) else last_key
    )
    return [*leading_keys, expr(f"shiftright({index_expr}, 6)")], expr(
        f"shiftleft(1L, {index_expr} & 63)"
    )


def summarize_batches(suite: Suite, flagged: DataFrame) -> DataFrame:
    """Aggregate flagged rows into one row per batch, counting duplicate rows once.

    The result has ``row_count``, each rule's violation count (``violation_column``) and failure flag (``fails``),
    an overall ``breaks_rules`` flag, and the columns of ``freshness``.
    """
    bucket_keys, row_mask = _row_bitmap_position(suite, flagged)
    masks = {"row_count": row_mask} | {
        _flag_name(rule): when(violation_column(rule), row_mask).otherwise(0)
        for rule in suite.rules
    }
    date_col = (
        col(suite.freshness.date_column) if suite.freshness else lit(None).cast("date")
    )
    failure_flags = {
        f"fails_{rule.name}": rule.batch_fails(violation_column(rule), col("row_count"))
        for rule in suite.rules
    }
    batches = (
        flagged.groupBy(*suite.batch_keys, *bucket_keys)
        .agg(
            F.max(date_col).alias("day"),
            *[bit_count(bit_or(mask)).alias(name) for name, mask in masks.items()],
        )
        .groupBy(*suite.batch_keys)
        .agg(
            F.max("day").alias("newest_date"),
            *[F.sum(f"`{name}`").alias(name) for name in masks],
        )
        .withColumns(failure_flags | {"breaks_rules": any_of(failure_flags.values())})
    )
    return (
        _with_age(suite, batches)
        if suite.freshness
        else batches.withColumn("is_stale", lit(False))
    )


def _with_first_reason(
    df: DataFrame, reasons: Iterable[tuple[Column, str, str]]
) -> DataFrame:
    """Keep the rows that match any condition, labeled with the expectation and column of the first match."""
    conditions, expectations, columns = zip(*reasons)
    labels = {"failed_expectation": expectations, "failed_column": columns}
    return df.filter(any_of(conditions)).withColumns(
        {
            column: coalesce(*map(when, conditions, values))
            for column, values in labels.items()
        }
    )


def rejected_rows(
    suite: Suite,
    df: DataFrame,
    batches: DataFrame,
    quarantine_date: Column,
    row_level: bool = False,
    flag: Callable[[DataFrame], DataFrame] = lambda flagged: flagged,
) -> DataFrame:
    """Return the rows to quarantine from the summarized ``batches``, with ``failed_expectation`` and ``failed_column``.

    A stale batch is rejected entirely. Otherwise a row is labeled with the last failed single-column rule it
    violates. A batch that fails only multi-column rules is rejected entirely, since these suggest an unreliable
    delivery. With ``row_level``, multi-column rules are treated like the others and reject only the violating rows.
    ``df`` must come from ``flag_rows``, unless ``flag`` is given to flag just the rows of the failing batches.
    """
    failed_batches = batches.filter("is_stale OR breaks_rules").select(
        *suite.batch_keys,
        "is_stale",
        *map(fails, suite.rules),
        quarantine_date.alias("quarantine_date"),
    )
    row_rules = [
        rule
        for rule in reversed(suite.rules)
        if row_level or rule.column != MULTI_COLUMN
    ]
    batch_rules = [rule for rule in reversed(suite.rules) if rule not in row_rules]
    passes_row_rules = ~any_of(map(fails, row_rules))
    reasons = [
        *(
            [(col("is_stale"), "freshness", suite.freshness.reported_as)]
            if suite.freshness
            else []
        ),
        *(
            (fails(rule) & violation_column(rule), rule.expectation, rule.column)
            for rule in row_rules
        ),
        *(
            (fails(rule) & passes_row_rules, rule.expectation, rule.column)
            for rule in batch_rules
        ),
    ]
    failed_batches = materialize(failed_batches, "failing")
    keys = list(suite.batch_keys)
    return _with_first_reason(
        flag(
            apply_bloom_filter(df, build_bloom_filter(failed_batches, keys), keys).join(
                failed_batches, keys
            )
        ),
        reasons,
    )


def split_rows(suite: Suite, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate row by row and return the valid rows, and the invalid rows labeled with their last violated rule."""
    flagged = flag_rows(suite, df)
    reasons = [
        (violation_column(rule), rule.expectation, rule.column)
        for rule in reversed(suite.rules)
    ]
    return flagged.filter(~violates_any_rule(suite)), _with_first_reason(
        flagged, reasons
    )


def violations(suite: Suite, df: DataFrame) -> DataFrame:
    """Return the key of every invalid row, with all the rules it violates as ``failed_rules``."""
    return (
        flag_rows(suite, df)
        .filter(violates_any_rule(suite))
        .select(
            *suite.keys,
            names_where(
                {rule.name: violation_column(rule) for rule in suite.rules}
            ).alias("failed_rules"),
        )
        .distinct()
    )


def _rule_metadata_columns(rule: Rule) -> list[Column]:
    return [lit(rule.kind).alias("rule"), lit(rule.column).alias("column_name")]


def failed_rules(suite: Suite, df: DataFrame) -> DataFrame:
    """Return one row per batch and failed rule, with the counts ``offending_rows`` and ``row_count``."""
    rule_results = [
        struct(
            *_rule_metadata_columns(rule),
            violation_column(rule).alias("offending_rows"),
            fails(rule).alias("failed"),
        )
        for rule in suite.rules
    ]
    batches = summarize_batches(suite, flag_rows(suite, df)).filter("breaks_rules")
    return (
        batches.select(*suite.batch_keys, inline(array(*rule_results)), "row_count")
        .filter("failed")
        .drop("failed")
    )


def rule_report(suite: Suite, df: DataFrame) -> DataFrame:
    """Return one row per rule, with counts of checked batches, failed batches and violating rows."""
    rule_metrics = [
        struct(
            *_rule_metadata_columns(rule),
            count("*").alias("batches"),
            count_if(fails(rule)).alias("failed_batches"),
            coalesce(F.sum(violation_column(rule)), lit(0)).alias("offending_rows"),
        )
        for rule in suite.rules
    ]
    return (
        summarize_batches(suite, flag_rows(suite, df))
        .agg(array(*rule_metrics).alias("rules"))
        .select(inline("rules"))
    )
