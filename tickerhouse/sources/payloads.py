"""Parse vendor JSON into company snapshots entirely in the JVM.

``from_json`` can read any object into a map of strings, but it then cannot distinguish the string "1.5" from the
number, and it ignores trailing content. So every string literal is first prefixed with a one-letter marker, and the
payload is wrapped in an envelope whose final key is parsed only if there is no trailing content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    btrim,
    col,
    concat,
    count,
    count_distinct,
    from_json,
    get,
    inline,
    lit,
    lower,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)

from tickerhouse.functions.dates import fetch_date
from tickerhouse.operators.relational import with_column_evaluated_once
from tickerhouse.sources.raw import COMPANY_NUMBER_FIELDS, COMPANY_TEXT_FIELDS

_STRING_MARKER = "s"
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_members(payloads_df: DataFrame) -> DataFrame:
    """Add ``members``, a map of top-level keys and values with string markers; null if the payload is not an object."""
    marked_json = regexp_replace(
        "payload", _STRING_LITERAL_PATTERN, f'"{_STRING_MARKER}$1'
    )
    wrapped_json = concat(lit('{"body":'), marked_json, lit(',"end":{}}'))
    parsed_df = with_column_evaluated_once(
        payloads_df,
        "envelope",
        from_json(
            wrapped_json, "map<string, map<string, string>>", _STRICT_JSON_OPTIONS
        ),
    )
    is_complete = map_keys("envelope") == array(lit("body"), lit("end"))
    return parsed_df.withColumn(
        "members", when(is_complete, col("envelope")["body"])
    ).drop("envelope")


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(len(_STRING_MARKER) + 1))


def _parse_number(value: Column) -> Column:
    """Parse a JSON number as a double. Out-of-range numbers arrive as a quoted "Infinity" with no string marker."""
    return btrim(value, lit('"')).try_cast("double")


def _infer_json_type(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def decode_company_payloads(payloads_df: DataFrame) -> DataFrame:
    """Decode each payload into a typed snapshot; ``is_valid`` indicates whether it was a single complete JSON object.

    Field names, with underscores removed, are matched to JSON keys case-insensitively. A type mismatch
    sets only that field to null.
    """
    normalized_df = _with_members(payloads_df).withColumns(
        {"keys": transform(map_keys("members"), lower), "values": map_values("members")}
    )
    extracted_df = normalized_df.withColumns(
        {
            name: get(
                "values",
                array_position("keys", _STRING_MARKER + name.replace("_", "")).cast(
                    "int"
                )
                - 1,
            )
            for name in (*COMPANY_TEXT_FIELDS, *COMPANY_NUMBER_FIELDS)
        }
    )
    text_cols = [
        when(col(name).startswith(_STRING_MARKER), _strip_marker(col(name))).alias(name)
        for name in COMPANY_TEXT_FIELDS
    ]
    numeric_cols = [
        _parse_number(col(name)).alias(name) for name in COMPANY_NUMBER_FIELDS
    ]
    return extracted_df.select(
        "payload_id",
        "ticker",
        "fetched_at",
        col("members").isNotNull().alias("is_valid"),
        *text_cols,
        *numeric_cols,
    ).distinct()


def _deduplicate_members() -> Column:
    """Return the entries of ``members``, keeping the first value for duplicate keys."""
    keys = map_keys("members")
    return when(
        size(array_distinct(keys)) == size(keys), map_entries("members")
    ).otherwise(
        F.filter(
            map_entries("members"),
            lambda entry, idx: array_position(keys, entry["key"]) == idx + 1,
        )
    )


def with_fields(payloads_df: DataFrame) -> DataFrame:
    """Keep payloads that are a single complete JSON object and add ``fields``, mapping top-level keys to typed values."""

    def to_typed_entry(entry: Column) -> Column:
        value = entry["value"]
        json_type = _infer_json_type(entry["value"])
        nested_json = regexp_replace(
            value, _STRING_LITERAL_PATTERN.replace('"', f'"{_STRING_MARKER}?', 1), '"$1'
        )
        field = struct(
            json_type.alias("json_type"),
            when(json_type == "string", _strip_marker(value)).alias("text_value"),
            when(json_type == "number", _parse_number(value)).alias("number_value"),
            when(json_type == "boolean", value == "true").alias("flag_value"),
            when(json_type.isin("array", "object"), nested_json).alias("nested_json"),
        )
        return struct(_strip_marker(entry["key"]), field)

    valid_df = _with_members(payloads_df).filter(col("members").isNotNull())
    return valid_df.withColumn(
        "fields", map_from_entries(transform(_deduplicate_members(), to_typed_entry))
    ).drop("members")


def summarize_field_drift(payloads_df: DataFrame) -> DataFrame:
    """Count payloads and tickers per top-level key and JSON type, with the first and last dates seen."""
    members_df = _with_members(payloads_df.dropDuplicates(["payload_id"]))
    return (
        members_df.select(
            "ticker", fetch_date().alias("day"), inline(_deduplicate_members())
        )
        .groupBy(
            _strip_marker(col("key")).alias("field"),
            _infer_json_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("payloads"),
            count_distinct("ticker").alias("tickers"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )
