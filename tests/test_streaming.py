"""Tests that streaming output is the same regardless of arrival order, batch boundaries and restarts."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.records import bar, filing, make_snapshot
from tests.support import (
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    on,
    create_raw_df,
    collect_sorted_rows,
    write_tables,
)
from tickerhouse.portable_sql import load_sql
from tickerhouse.sources.queries import parse_feed_documents
from tickerhouse.streaming import queries
from tickerhouse.streaming.base import StreamJob
from tickerhouse.streaming.companies import (
    CompanyHistoryStream,
    FinancialsStream,
    HealthScoreStream,
)
from tickerhouse.streaming.news import (
    ArticleStream,
    FeedDocumentStream,
    NewsVolumeStream,
)
from tickerhouse.streaming.outages import OutageStream
from tickerhouse.streaming.prices import PriceStream


@contextmanager
def _fail_before_final_commit(job: StreamJob):
    """Fail a micro-batch after the job's other tables commit, but before its output table and checkpoint do."""

    def fail_commit(_name: str, _text: str) -> None:
        raise InterruptedError("stopped on purpose")

    job.output.root.create_text = fail_commit
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        yield job


@pytest.mark.parametrize(
    ("stream", "statement"),
    [
        (PriceStream, "stream_price_ingest"),
        (ArticleStream, "stream_news_upsert"),
        (NewsVolumeStream, "stream_news_volume"),
        (FinancialsStream, "financials_pivot"),
        (CompanyHistoryStream, "company_history"),
        (HealthScoreStream, "stream_health_score"),
        (OutageStream, "stream_fetch_outages"),
    ],
)
def test_stream_matches_batch_after_out_of_order_input_and_restart(
    spark, awkward_dir, tmp_path, stream, statement
):
    tables = generate_edge_case_tables()
    job_dir = str(tmp_path / "job")
    for batch_index in range(2):
        input_dir = write_tables(
            tmp_path / "inbox",
            {name: tables[name][batch_index::2] for name in stream.raw_tables},
        )
        if batch_index:
            with _fail_before_final_commit(stream(spark, job_dir)) as job:
                job.catch_up(input_dir)
        stream(spark, job_dir).catch_up(input_dir)
    assert_matches_sql(stream(spark, job_dir).read(), load_sql(statement), awkward_dir)


def test_in_order_fetch_replay_matches_batch_outages(spark, awkward_dir):
    assert_matches_sql(
        queries.stream_fetch_outages(spark, awkward_dir),
        load_sql("stream_fetch_outages"),
        awkward_dir,
    )


def test_feed_replay_keeps_latest_version_of_each_item(spark, sample_dir):
    latest_versions = {}
    items = parse_feed_documents(spark, sample_dir).collect()
    for item in sorted(
        items, key=lambda item: (item.fetched_at, item.feed_id, item.item_pos)
    ):
        article_id = item.link if item.id is None else item.id
        if article_id is not None and item.published_at is not None:
            latest_versions[item.ticker, article_id] = (
                item.title,
                item.link,
                item.summary,
                item.published_at,
            )
    assert_rows(
        queries.stream_feed_documents(spark, sample_dir),
        [(*key, *version) for key, version in latest_versions.items()],
    )


def test_invalid_bar_is_quarantined_once_and_does_not_overwrite_valid_bar(
    spark, tmp_path
):
    job = PriceStream(spark, str(tmp_path))
    valid_bar = bar("A", "2026-03-02", "2026-03-02")
    invalid_bar = bar("A", "2026-03-03", "2026-03-02", volume=-1)
    for batch in ([valid_bar, invalid_bar, invalid_bar], [invalid_bar]):
        job.update(create_raw_df(spark, "price_bars", batch))
    assert collect_sorted_rows(job.read(), "volume") == [(5,)]
    assert collect_sorted_rows(
        job.lake.quarantine("stock_prices").read(), "volume", "failed_column"
    ) == [(-1, "volume")]


def test_ticker_is_scored_after_first_snapshot_and_rescored_when_filings_change(
    spark, tmp_path
):
    job = HealthScoreStream(spark, str(tmp_path / "job"))
    snapshot_date = on("2026-03-03")
    batches = [
        ({"company_info": [], "statement_lines": filing("A", "2026-03-02")}, []),
        (
            {"company_info": [make_snapshot("A", "2026-03-03")]},
            [("A", snapshot_date, 2025, 1.0, "Weak")],
        ),
        (
            {"statement_lines": filing("A", "2026-03-09", cash_flow=1.0)},
            [("A", snapshot_date, 2025, 0.0, "Weak")],
        ),
    ]
    for tables, expected in batches:
        job.catch_up(write_tables(tmp_path / "inbox", tables))
        assert_rows(job.read(), expected)


def test_feed_stream_upserts_articles_and_quarantines_malformed_documents(
    spark, tmp_path
):
    def make_document(feed_id: int, fetched_at: str, *items: str) -> dict:
        # Synthetic feeds, truncated before their closing tags.
        xml = "<rss><channel>" + "".join(f"<item>{item}</item>" for item in items)
        return {
            "feed_id": feed_id,
            "ticker": "A",
            "fetched_at": parse_timestamp(fetched_at),
            "xml": xml,
        }

    def make_item(title: str, day: int, id_element: str = "<guid>a</guid>") -> str:
        return f"{id_element}<title>{title}</title><pubDate>{day} Mar 2026 10:00:00 GMT</pubDate>"

    latest_doc = make_document(
        2,
        "2026-03-05",
        make_item("first", 4),
        make_item("last", 1),
        make_item("undated", 40),
        make_item("unknown", 1, ""),
    )
    malformed_doc = make_document(3, "2026-03-06")
    late_arriving_docs = [
        make_document(
            9,
            "2026-03-04",
            make_item("older", 3),
            make_item("by link", 3, "<link>b</link>"),
        ),
        make_document(1, "2026-03-05", make_item("tied", 2)),
    ]
    job = FeedDocumentStream(spark, str(tmp_path / "job"))
    for batch in ([latest_doc, malformed_doc], [*late_arriving_docs, malformed_doc]):
        job.catch_up(write_tables(tmp_path / "inbox", {"news_feeds": batch}))
    expected = [
        ("A", "a", "last", None, None, parse_timestamp("2026-03-01 10:00")),
        ("A", "b", "by link", "b", None, parse_timestamp("2026-03-03 10:00")),
    ]
    assert_rows(job.read(), expected)
    assert collect_sorted_rows(
        job.lake.quarantine("news_feeds").read(), "feed_id", "xml"
    ) == [(3, malformed_doc["xml"])]
