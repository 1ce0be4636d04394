"""Tests for parsing feeds, payloads and files with schema drift. Documents are synthetic, some deliberately corrupt."""

from __future__ import annotations

import json
import re
from datetime import UTC
from email.utils import parsedate_to_datetime
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_rows,
    parse_timestamp,
    mount,
    physical_plan,
    create_raw_df,
    collect_sorted_rows,
    write_tables,
)
from tickerhouse.lake.queries import land_whole_payloads
from tickerhouse.sources import feeds, payloads, queries
from tickerhouse.sources.drift import read_with_schema_drift
from tickerhouse.sources.raw import read_raw

FETCH_FIELDS = {"ticker": "A", "fetched_at": parse_timestamp("2026-03-02")}


def _build_rss(items: str) -> str:
    return f'<?xml version="1.0" encoding="ISO-8859-1"?><rss><channel><title>Feed</title>{items}</channel></rss>'


def _parse_feeds(spark, *documents: str | None):
    records = [
        FETCH_FIELDS | {"feed_id": feed_id, "xml": xml}
        for feed_id, xml in enumerate(documents)
    ]
    return feeds.with_items(create_raw_df(spark, "news_feeds", records * 2))


def test_item_text_is_unescaped_and_trimmed(spark):
    document = _build_rss("""<item>
            <media:title>Other</media:title><source><title>Nested</title></source>
            <pubDate> Tue, 03 Mar 2026 23:30:00 -0500
            </pubDate><guid isPermaLink="false">a</guid><link/>
            <title> R&amp;D &#8212; 市場 </title><title>Second</title>
            <description><![CDATA[<p>Up &amp; away</p>]]> &lt;b&gt;</description>
        </item><item/><image><item><guid>elsewhere</guid></item></image>""")
    entries_df = feeds.explode_feed_items(_parse_feeds(spark, document)).drop(
        "feed_id", *FETCH_FIELDS
    )
    first_entry = (
        0,
        "a",
        "R&D — 市場",
        "",
        "<p>Up &amp; away</p> <b>",
        parse_timestamp("2026-03-04 04:30"),
    )
    assert_rows(entries_df, [first_entry, (1, None, None, None, None, None)])


def test_malformed_documents_yield_items_before_first_error(spark):
    valid_item = "<item><guid>a</guid></item>"
    documents_df = _parse_feeds(
        spark,
        _build_rss(valid_item + "<item><guid>b</guid></item>")[:-20],
        _build_rss(valid_item + "<item><title>A & B</title></item>" + valid_item),
        _build_rss(valid_item) + "trailing",
        _build_rss("<item><title></item>" + valid_item),
        _build_rss(""),
        f"<html><channel>{valid_item}</channel></html>",
        " ",
        None,
    )
    assert_rows(
        feeds.explode_feed_items(documents_df).select("feed_id", "id"),
        [(0, "a"), (1, "a"), (2, "a")],
    )
    reasons = [
        (3, "broken"),
        (4, "no_items"),
        (5, "not_rss"),
        (6, "empty"),
        (7, "empty"),
    ]
    assert_rows(
        feeds.find_documents_without_items(documents_df).select("feed_id", "reason"),
        reasons,
    )


def test_sample_feeds_match_per_item_elementtree_parsing(spark, sample_dir):
    def get_text(item: ElementTree.Element, tag: str) -> str | None:
        return None if item.find(tag) is None else item.findtext(tag).strip()

    def parse_to_utc(published: str | None):
        try:
            return parsedate_to_datetime(published).astimezone(UTC).replace(tzinfo=None)
        except ValueError:
            return None

    expected = [
        (
            feed_id,
            position,
            *(get_text(item, tag) for tag in ("guid", "title", "link", "description")),
            parse_to_utc(get_text(item, "pubDate")),
        )
        for feed_id, xml in set(
            collect_sorted_rows(
                read_raw(spark, sample_dir, "news_feeds"), "feed_id", "xml"
            )
        )
        for position, item in enumerate(
            map(ElementTree.fromstring, re.findall("(?s)<item>.*?</item>", xml or ""))
        )
    ]
    assert_rows(
        queries.parse_feed_documents(spark, sample_dir).drop(*FETCH_FIELDS), expected
    )
    itemless_feed_ids = set(
        collect_sorted_rows(read_raw(spark, sample_dir, "news_feeds"), "feed_id")
    ) - {row[:1] for row in expected}
    assert_rows(
        queries.itemless_feed_documents(spark, sample_dir).select("feed_id"),
        itemless_feed_ids,
    )


def _create_payloads_df(spark, texts):
    records = [
        FETCH_FIELDS | {"payload_id": payload_id, "payload": text}
        for payload_id, text in enumerate(texts)
    ]
    return create_raw_df(spark, "company_payloads", records)


def _decode_payloads(spark, texts):
    decoded_df = payloads.decode_company_payloads(_create_payloads_df(spark, texts))
    return decoded_df.select("payload_id", "is_valid", "symbol", "beta")


def test_payload_fields_accept_only_values_of_declared_type(spark):
    long_text = 'a "quoted" \\ word ' * 3000
    cases = {
        '{"SYMBOL": "\\u00e9\\n", "Beta": 2}': (True, "é\n", 2.0),
        '{"symbol": 7, "beta": "1.5"}': (True, None, None),
        '{"symbol": ["s"], "beta": "Infinity"}': (True, None, None),
        '{"\\u0062eta": 1e999, "symbol": ""}': (True, "", float("inf")),
        '{"x": {"beta": 1, "beta": 2}, "beta": 3, "beta": 3}': (True, None, 3.0),
        json.dumps({"symbol": long_text}): (True, long_text, None),
        '{"beta": NaN}': (False, None, None),
        "{'beta': 1}": (False, None, None),
        '{"beta": 1}}': (False, None, None),
        '{"beta": 1},"end":{}}': (False, None, None),
        '{"beta": 1},"more":{}': (False, None, None),
        '"{}"': (False, None, None),
    }
    assert_rows(
        _decode_payloads(spark, cases),
        [(payload_id, *decoded) for payload_id, decoded in enumerate(cases.values())],
    )


def test_field_drift_counts_duplicate_keys_once(spark):
    drift_df = payloads.summarize_field_drift(
        _create_payloads_df(spark, ['{"a": 1, "a": "x", "A": null}'])
    )
    assert_rows(
        drift_df.select("field", "json_type", "payloads"),
        [("a", "number", 1), ("A", "null", 1)],
    )


def test_landing_whole_payloads_preserves_undeclared_fields(spark, tmp_path):
    responses = [
        ("2026-03-02 10:00", '{"replaced": 1}'),
        ("2026-03-02 11:00", '{"tied": 1}'),
        ("2026-03-02 11:00", '{"n": 15, "N": "15", "n": 15, "none": null}'),
        ("2026-03-02 12:00", '{"cut off": '),
        ("2026-03-03 10:00", "{}"),
        (
            "2026-03-10 10:00",
            '{"new": {"s": ["s\\"x", 1]}, "flag": false, "": "\\u00e9"}',
        ),
    ]
    records = [
        {
            "payload_id": payload_id,
            "ticker": "A",
            "fetched_at": parse_timestamp(fetched_at),
            "payload": text,
        }
        for payload_id, (fetched_at, text) in enumerate(responses)
    ]
    landed_df = land_whole_payloads(
        spark, write_tables(tmp_path, {"company_payloads": records * 2})
    )
    assert_rows(
        landed_df.drop("ticker", "snapshot_date"),
        [
            ("n", "number", None, 15.0, None, None),
            ("N", "string", "15", None, None, None),
            ("none", "null", None, None, None, None),
            ("new", "object", None, None, None, '{"s":["s\\"x",1]}'),
            ("flag", "boolean", None, None, False, None),
            ("", "string", "é", None, None, None),
        ],
    )


_JSON_STRINGS = st.text('s"\\{}[],:e1 é\n', max_size=6)
_JSON_NUMBERS = st.integers(-(10**20), 10**20) | st.floats(
    allow_nan=False, allow_infinity=False
)
_JSON_VALUES = st.recursive(
    st.none() | st.booleans() | _JSON_NUMBERS | _JSON_STRINGS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(_JSON_STRINGS, children, max_size=2),
    max_leaves=3,
)
_JSON_OBJECTS = st.dictionaries(
    st.sampled_from(["symbol", "beta"]) | _JSON_STRINGS, _JSON_VALUES, max_size=4
).map(json.dumps)


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_JSON_OBJECTS, min_size=15, max_size=15))
def test_payload_decoding_matches_python_json_after_single_character_corruption(
    spark, valid_payloads
):
    def decode(text: str) -> tuple:
        try:
            fields = json.loads(text, parse_int=float)
        except ValueError:
            return False, None, None
        symbol = fields.get("symbol")
        beta = fields.get("beta")
        return (
            True,
            symbol if isinstance(symbol, str) else None,
            beta if isinstance(beta, float) else None,
        )

    corrupted_payloads = [
        text[:i] + replacement + text[i + 1 :]
        for text in valid_payloads
        for i in range(len(text))
        for replacement in ("", '"', "}")
    ]
    texts = valid_payloads + corrupted_payloads
    assert_rows(
        _decode_payloads(spark, texts),
        [(payload_id, *decode(text)) for payload_id, text in enumerate(texts)],
    )


@pytest.fixture
def drifting_folder(tmp_path) -> str:
    noon = parse_timestamp("2026-03-08 12:00")
    files = {
        "a b.parquet": {
            "key": ["a"],
            "size": pa.array([1], pa.int32()),
            "seen": pa.array([noon], pa.timestamp("ns", "UTC")),
        },
        "deep/er/b.parquet": {
            "Size": [2.5],
            "key": ["b"],
            "code": [7],
            "seen": pa.array([noon], pa.timestamp("us", "UTC")),
        },
        "c[1].parquet": {
            "code": ["x"],
            "key": ["c"],
            "size": pa.nulls(1),
            "seen": pa.array([noon], pa.timestamp("us")),
        },
    }
    for name, columns in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / name)
    return str(tmp_path)


def test_schema_drift_reader_merges_columns_and_widens_types(spark, drifting_folder):
    noon = parse_timestamp("2026-03-08 12:00")
    df = read_with_schema_drift(spark, drifting_folder).select(
        "key", "size", "code", "seen"
    )
    assert_rows(
        df, [("a", 1.0, None, noon), ("b", 2.5, "7", noon), ("c", None, "x", noon)]
    )
    assert "EqualTo(key,b)" in physical_plan(df.filter("key = 'b'"))


def test_schema_drift_reader_supports_hadoop_only_file_systems(spark, drifting_folder):
    mounted_path = mount(spark, drifting_folder)
    assert_rows(
        read_with_schema_drift(spark, mounted_path).select("key", "size"),
        [("a", 1.0), ("b", 2.5), ("c", None)],
    )


def test_schema_drift_reader_splits_large_file_across_tasks(spark, tmp_path):
    pq.write_table(
        pa.table({"key": range(40_000)}),
        tmp_path / "large.parquet",
        row_group_size=10_000,
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    df = read_with_schema_drift(session, str(tmp_path))
    assert len(df.inputFiles()) > 1
    assert sorted(df.toArrow()["key"].to_pylist()) == list(range(40_000))


def test_schema_drift_reader_preserves_values_of_unsupported_types(spark, tmp_path):
    noon = parse_timestamp("2026-03-08 12:00")
    duration = parse_timestamp("2026-03-08 12:01") - noon
    columns = {
        "a.b": pa.array([2**62], pa.uint64()),
        "A.B": ["second of its name"],
        "half": [2.5],
        "times": pa.array([[noon]], pa.list_(pa.timestamp("ns", "UTC"))),
        "wait": pa.array([duration], pa.duration("ns")),
    }
    pq.write_table(pa.table(columns), tmp_path / "odd.parquet")
    df = read_with_schema_drift(spark, str(tmp_path)).selectExpr(
        "`a.b`", "unix_seconds(times[0])", "wait"
    )
    assert df.collect() == [
        (
            str(2**62),
            (noon - parse_timestamp("1970-01-01 00:00")).total_seconds(),
            duration,
        )
    ]
    assert read_with_schema_drift(spark, str(tmp_path), {"half": "long"}).collect() == [
        (2,)
    ]


def test_declared_schema_overrides_stored_types(spark, drifting_folder):
    df = read_with_schema_drift(
        spark, drifting_folder, {"key": "string", "code": "double", "absent": "int"}
    )
    assert_rows(df, [("a", None, None), ("b", 7.0, None), ("c", None, None)])
