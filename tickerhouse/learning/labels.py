"""Learn which financial statement labels refer to the same line item.

Text similarity is not enough: "Other Assets" is not "Assets". Two labels are merged only if they normalize to the
same *wording* (ignoring case, word order, plurals, punctuation and note references), or if companies renamed one to
the other, which is inferred from the same values reappearing under the new label. In both cases the match is rejected
if companies report both labels at the same time. No step needs an all-pairs comparison of labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    to_json,
    when,
)

from tickerhouse.models.financials import MEASURE_LABELS, explode_non_null_cells
from tickerhouse.operators.graph import connected_components
from tickerhouse.operators.relational import (
    first_per_key,
    join_on_keys,
    with_group_aggregates,
)
from tickerhouse.runtime import materialize

# Words such as "to" and "from" are not stop words, because they indicate a line item's direction.
_STOP_WORDS = ["", "a", "an", "and", "of", "the"]
_NOTE_REFERENCE_PATTERN = r"\(\s*notes?\s+\d+\s*\)"
_MIN_MATCHING_VALUES = 2
_MAX_COOCCURRENCE_RATIO = 0.05


def _normalize_label() -> Column:
    """Normalize the label to sorted, lowercase, singular tokens, e.g. ``current debt term``."""
    cleaned = regexp_replace(lower("label"), _NOTE_REFERENCE_PATTERN, " ")
    singular = regexp_replace(
        regexp_replace(cleaned, r"ies\b", "y"), r"(?<=\p{L}[\p{L}&&[^s]])s\b", ""
    )
    tokens = array_except(split(singular, r"[^\p{L}\p{N}]+"), lit(_STOP_WORDS))
    return when(size(tokens) > 0, array_join(sort_array(tokens), " ")).otherwise(
        col("label")
    )


def _summarize_label_usage(lines: DataFrame) -> DataFrame:
    """Return the first and last fetch time per company and label. ``name`` is the composite (statement, label) key."""
    return (
        lines.filter(col("label").isNotNull())
        .groupBy("ticker", "statement", "label")
        .agg(F.min("fetched_at").alias("since"), F.max("fetched_at").alias("until"))
        .withColumn("name", to_json(array("statement", "label")))
    )


def _find_spelling_variants(labels: DataFrame) -> DataFrame:
    """Pair each label with the most common label that has the same statement and normalized wording."""
    most_common = F.max(struct("tickers", "name"))["name"].alias("b")
    variants = with_group_aggregates(labels, ["statement", "wording"], most_common)
    return variants.select(col("name").alias("a"), "b", lit(0).alias("renamings"))


def _find_renamed_labels(lines: DataFrame, usage: DataFrame) -> DataFrame:
    """Pair dropped labels with new ones, counting the companies that report the same non-zero values under both.

    A value that also appears under a third added or dropped label is ambiguous and is ignored.
    """
    statement_key = ["ticker", "statement"]
    filing_bounds = [
        F.min("since").alias("first_filed"),
        F.max("until").alias("last_filed"),
    ]
    transient = with_group_aggregates(usage, statement_key, *filing_bounds).filter(
        "since > first_filed OR until < last_filed"
    )
    is_carried_over = (count("*") == 2) & (F.min("until") < F.max("since"))
    return (
        explode_non_null_cells(lines)
        .join(materialize(transient, "passing"), [*statement_key, "label"])
        .filter(col("value") != 0)
        .select(*statement_key, "period", "value", "name", "since", "until")
        .distinct()
        .groupBy(*statement_key, "period", "value")
        .agg(
            F.min("name").alias("a"),
            F.max("name").alias("b"),
            is_carried_over.alias("carried"),
        )
        .filter("carried")
        .groupBy("ticker", "a", "b")
        .agg(count_distinct("value").alias("figures"))
        .filter(col("figures") >= _MIN_MATCHING_VALUES)
        .groupBy("a", "b")
        .agg(count("*").alias("renamings"))
    )


def _select_merge_pairs(
    items: DataFrame, usage: DataFrame, pairs: DataFrame
) -> DataFrame:
    """For each item ``a``, select the best-supported merge target ``b`` among the more widely used items.

    Keeping only the best match prevents a label that a few companies use differently from linking two distinct items.
    """
    intervals = (
        join_on_keys(usage, items, ["name"])
        .groupBy("ticker", "item")
        .agg(F.min("since"), F.max("until"))
    )
    intervals = materialize(
        intervals.toDF("ticker", "item", "since", "until"), "item-uses"
    )
    item_counts = items.join(intervals.groupBy("item").count(), "item").select(
        "name", struct("count", "item")
    )
    for side in ("a", "b"):
        pairs = pairs.join(item_counts.toDF(side, f"{side}_item"), side)
    source = least("a_item", "b_item")["item"]
    target = greatest("a_item", "b_item")["item"]
    candidates = pairs.filter(source != target).groupBy(
        source.alias("a"), target.alias("b")
    )
    candidates = materialize(
        candidates.agg(F.sum("renamings").alias("renamings")), "candidates"
    )

    def alias_intervals(side: str) -> DataFrame:
        return intervals.toDF("ticker", side, f"{side}_since", f"{side}_until")

    cooccurrences = count_if(expr("a_since <= b_until AND b_since <= a_until"))
    rarely_cooccur = (cooccurrences <= _MAX_COOCCURRENCE_RATIO * count("*")) | (
        2 * cooccurrences < col("renamings")
    )
    substitutes = (
        join_on_keys(alias_intervals("a"), candidates, ["a"])
        .join(alias_intervals("b"), ["ticker", "b"], "left")
        .groupBy("a", "b", "renamings")
        .agg(rarely_cooccur.alias("is_substitute"))
        .filter("is_substitute")
    )
    return first_per_key(substitutes, ["a"], [desc("renamings"), asc("b")]).select(
        "a", "b"
    )


def _apply_merges(items: DataFrame, components: DataFrame) -> DataFrame:
    joined = items.join(components.toDF("item", "component"), "item", "left")
    return materialize(
        joined.select("name", coalesce("component", "item").alias("item")), "items"
    )


def learn_label_mapping(lines: DataFrame) -> DataFrame:
    """Return one row per statement and label, with the ``canonical_label`` of its line item.

    The canonical label is the one the pivot expects, if the item has one, and otherwise the one most ``tickers`` use.
    ``match`` is the match type: canonical, spelling (same normalized wording) or synonym.
    """
    usage = materialize(_summarize_label_usage(lines), "label-uses")
    labels = usage.groupBy("statement", "label", "name").agg(
        count("*").alias("tickers")
    )
    labels = materialize(labels.withColumn("wording", _normalize_label()), "labels")
    items = labels.select("name", col("name").alias("item"))
    items = _apply_merges(
        items,
        connected_components(
            _select_merge_pairs(items, usage, _find_spelling_variants(labels))
        ),
    )
    rename_pairs = materialize(_find_renamed_labels(lines, usage), "renamings")
    while not (
        components := connected_components(
            _select_merge_pairs(items, usage, rename_pairs)
        )
    ).isEmpty():
        items = _apply_merges(items, components)

    item_labels = labels.join(items, "name")
    priority_order = [
        col("label").isin(*MEASURE_LABELS.values()).desc(),
        desc("tickers"),
        asc("label"),
    ]
    canonical = first_per_key(item_labels, ["item"], priority_order).select(
        "item",
        col("label").alias("canonical_label"),
        col("wording").alias("canonical_wording"),
    )
    match_type = (
        when(col("label") == col("canonical_label"), "canonical")
        .when(col("wording") == col("canonical_wording"), "spelling")
        .otherwise("synonym")
    )
    return item_labels.join(canonical, "item").select(
        "statement", "label", "canonical_label", match_type.alias("match"), "tickers"
    )


def with_canonical_labels(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each mapped label in statement lines or cells with its canonical label.

    The lookup table is materialized first so that Spark knows it is small and can avoid shuffling lines by label.
    """
    replacements = mapping.filter("label != canonical_label").select(
        "statement", "label", "canonical_label"
    )
    relabelled = lines.join(
        materialize(replacements, "relabelling"), ["statement", "label"], "left"
    )
    return relabelled.withColumn("label", coalesce("canonical_label", "label")).select(
        *lines.columns
    )
