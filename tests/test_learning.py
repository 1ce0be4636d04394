"""Tests for ML models and estimates, using holdout labels, injected anomalies and brute-force references."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.records import bar, make_news_entry, make_statement_line, make_snapshot
from tests.support import (
    assert_rows,
    parse_timestamp,
    frame,
    on,
    create_raw_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tickerhouse.analytics import coverage
from tickerhouse.analytics import queries as analytics
from tickerhouse.learning import anomalies, queries, sentiment
from tickerhouse.learning.peers import FUNDAMENTALS
from tickerhouse.models.financials import MEASURE_LABELS
from tickerhouse.models.health import RATIO_CHECKS
from tickerhouse.portable_sql import load_sql
from tickerhouse.sources.raw import read_raw


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_sentiment_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path
):
    entries_df = read_raw(spark, sample_dir, "news_entries")
    labels_df = read_raw(spark, sample_dir, "article_labels")
    result = collect_sorted_rows(queries.news_sentiment(spark, sample_dir))
    true_labels = dict(collect_sorted_rows(labels_df, "article_id", "sentiment"))
    article_ids = {
        article_id
        for (article_id,) in collect_sorted_rows(
            entries_df.selectExpr("coalesce(id, link)")
        )
    }
    assert {row[0] for row in result} == article_ids - {None, ""}
    assert (
        np.mean(
            [
                predicted == true_labels[article_id]
                for article_id, split, predicted, _ in result
                if split == "holdout"
            ]
        )
        > 0.8
    )
    assert all(0 <= confidence <= 1 for *_, confidence in result)

    corrupted_label = when(
        col("is_holdout") & col("sentiment").isNotNull(), "negative"
    ).otherwise(col("sentiment"))
    reclassified_df = sentiment.learn_and_classify(
        entries_df.repartition(3),
        labels_df.withColumn("sentiment", corrupted_label),
        str(tmp_path / "m"),
    )
    assert_rows(
        reclassified_df.select("article_id", "label_use", "predicted", "confidence"),
        result,
    )


@pytest.mark.parametrize(
    ("label", "is_holdout", "expected"),
    [("positive", True, "neutral"), ("negative", False, "negative")],
)
def test_sentiment_handles_empty_or_single_class_training_set(
    spark, tmp_path, label, is_holdout, expected
):
    entries_df = create_raw_df(
        spark,
        "news_entries",
        [
            make_news_entry("A", "2026-03-02", 0, "a"),
            make_news_entry("A", "2026-03-02", 1, "b", title=None),
        ],
    )
    labels_df = frame(
        spark,
        "article_id string, sentiment string, is_holdout boolean",
        [("a", label, is_holdout), ("b", "meh", False)],
    )
    classified_df = sentiment.learn_and_classify(
        entries_df, labels_df, str(tmp_path / "model")
    )
    expected_rows = [
        ("a", "holdout" if is_holdout else "train", expected),
        ("b", "unlabelled", expected),
    ]
    assert_rows(
        classified_df.where("confidence BETWEEN 0 AND 1").select(
            "article_id", "label_use", "predicted"
        ),
        expected_rows,
    )


def test_daily_sentiment_uses_latest_article_text_instead_of_label(spark, tmp_path):
    titles = {"positive": "Profit soars", "negative": "Profit sinks"}
    training_examples = [(f"{label}{i}", label) for label in titles for i in range(10)]
    labels = [
        {"article_id": article_id, "sentiment": label, "is_holdout": False}
        for article_id, label in training_examples
    ]
    entries = [
        *(
            make_news_entry("TAUGHT", "2026-03-02", i, article_id, title=titles[label])
            for i, (article_id, label) in enumerate(training_examples)
        ),
        make_news_entry("A", "2026-03-02", 0, "edited", title="Sales SINKS"),
        *[
            make_news_entry(
                "B", "2026-03-03", 0, "edited", title="市場 " * 5000 + "soars"
            )
        ]
        * 2,
        make_news_entry(
            "B", "2026-03-03", 1, None, title="It sinks", link="known-by-link"
        ),
        make_news_entry("B", "2026-03-03", 2, "", title="It sinks"),
    ]
    labels += [
        {"article_id": article_id, "sentiment": "negative", "is_holdout": True}
        for article_id in ("edited", "known-by-link")
    ]
    data_dir = write_tables(
        tmp_path, {"news_entries": entries, "article_labels": labels}
    )
    sentiment_df = queries.ticker_daily_sentiment(spark, data_dir).select(
        "ticker", "negative", "neutral", "positive"
    )
    assert_rows(sentiment_df, [("TAUGHT", 10, 0, 10), ("A", 0, 0, 1), ("B", 1, 0, 1)])
    expected_accuracy = [("negative", 2, 1, 0.5), ("all", 2, 1, 0.5)]
    assert_rows(queries.sentiment_holdout_accuracy(spark, data_dir), expected_accuracy)


def test_rolling_sentiment_window_spans_seven_calendar_days(spark):
    articles = [
        ("a", "2026-03-01", "positive"),
        ("b", "2026-03-07", "negative"),
        ("c", "2026-03-07", "neutral"),
        ("d", "2026-03-08", "neutral"),
    ]
    staged_df = frame(
        spark,
        "ticker string, article_id string, published_at timestamp_ntz",
        [("A", article_id, parse_timestamp(day)) for article_id, day, _ in articles],
    )
    classified_df = frame(
        spark,
        "article_id string, predicted string",
        [(article_id, label) for article_id, _, label in articles],
    )
    assert_rows(
        sentiment.aggregate_daily_sentiment(staged_df, classified_df),
        [
            ("A", on("2026-03-01"), 1, 0, 0, 1, 1.0, 1.0),
            ("A", on("2026-03-07"), 2, 1, 1, 0, -0.5, 0.0),
            ("A", on("2026-03-08"), 1, 0, 1, 0, 0.0, -1 / 3),
        ],
    )


def test_correlated_peers_match_exact_top_five(spark, sample_dir):
    prices = run_sql(load_sql("split_adjusted_prices"), sample_dir).to_pandas()
    returns = np.log(
        prices.pivot(index="trade_date", columns="ticker", values="gross_return")
        .tail(60)
        .dropna(axis=1)
    )
    correlations = returns.loc[:, returns.nunique() > 1].corr()
    expected = [
        (ticker, rank, peer, value)
        for ticker in correlations
        for rank, (peer, value) in enumerate(
            correlations[ticker].drop(ticker).nlargest(5).items(), start=1
        )
    ]
    assert_rows(queries.correlated_peers(spark, sample_dir), expected)


def test_peers_exclude_incomplete_or_constant_series_and_break_ties_by_ticker(
    spark, tmp_path
):
    days = [str(on("2026-01-01") + timedelta(days=day)) for day in range(61)]
    alternating_closes = [10.0 + day % 2 for day in range(61)]
    closes = dict.fromkeys(["A", "B", "C"], alternating_closes) | {
        "OPPOSITE": [21 - close for close in alternating_closes],
        "FLAT": [10.0] * 61,
        "HOLE": [*alternating_closes[:30], None, *alternating_closes[31:]],
    }
    bars = [
        bar(ticker, "2026-03-09", day, close=close)
        for ticker in closes
        for day, close in zip(days, closes[ticker])
    ]
    peers_df = queries.correlated_peers(
        spark, write_tables(tmp_path, {"price_bars": bars * 2})
    )
    expected = [("A", 1, "B", 1.0), ("A", 2, "C", 1.0), ("A", 3, "OPPOSITE", -1.0)]
    assert_rows(peers_df.where("ticker IN ('A', 'FLAT', 'HOLE')"), expected)


def test_peer_clusters_group_equal_fundamentals_and_exclude_null_or_non_finite_values(
    spark, tmp_path
):
    fields = [
        "profit_margins",
        "return_on_equity",
        "revenue_growth",
        "debt_to_equity",
        "quick_ratio",
    ]
    values = {
        "A": 0.0,
        "TWIN": -0.0,
        "FAR": 1e300,
        "NAN": float("nan"),
        "INFINITE": float("inf"),
        "BLANK": None,
    }
    snapshots = [
        make_snapshot(ticker, "2026-03-02", **dict.fromkeys(fields, value))
        for ticker, value in values.items()
    ]
    clusters_df = queries.peer_clusters(
        spark, write_tables(tmp_path, {"company_info": snapshots * 2})
    )
    assert_rows(
        clusters_df.drop("cluster_id"),
        [("A", 2, 0.0), ("TWIN", 2, 0.0), ("FAR", 1, 0.0)],
    )


def test_peer_cluster_inertia_is_close_to_best_of_random_restarts(spark, sample_dir):
    companies = (
        run_sql(load_sql("company_lookup"), sample_dir)
        .to_pandas()
        .set_index("ticker")[list(FUNDAMENTALS)]
    )
    companies = companies[np.isfinite(companies).all(axis=1)]
    points = (companies.rank(method="min") - 1) / len(companies)
    result = (
        queries.peer_clusters(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("ticker")
    )
    assert set(result.index) == set(points.index) and set(result.cluster_id) == set(
        range(8)
    )
    result = result.loc[points.index]
    assert np.allclose(
        result.distance,
        np.linalg.norm(
            points - points.groupby(result.cluster_id).transform("mean"), axis=1
        ),
    )
    assert (
        result.cluster_size == result.groupby("cluster_id").cluster_id.transform("size")
    ).all()

    def compute_lloyd_inertia(
        seed: int, values: np.ndarray = points.to_numpy()
    ) -> float:
        centroids = np.random.default_rng(seed).choice(values, 8, replace=False)
        for _ in range(15):
            squared_distances = ((values[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    values[squared_distances.argmin(axis=1) == cluster_id].mean(axis=0)
                    for cluster_id in set(squared_distances.argmin(axis=1))
                ]
            )
        return squared_distances.min(axis=1).sum()

    assert (result.distance**2).sum() <= 1.15 * min(
        map(compute_lloyd_inertia, range(200))
    )


def test_detects_injected_price_anomalies_and_ignores_normal_moves(spark):
    rng = random.Random(5)
    days = [on("2026-01-01") + timedelta(days=day) for day in range(60)]

    def generate_bars(ticker: str, scale, volatility: float = 0.01, **day_30_overrides):
        level = 50.0
        for i, day in enumerate(days):
            level *= math.exp(rng.gauss(0, volatility))
            prices = dict.fromkeys(["open", "high", "low", "close"], level * scale(i))
            base_bar = bar(
                ticker, "2026-03-02", str(day), volume=rng.randint(900, 1100), **prices
            )
            yield base_bar | day_30_overrides if i == 30 else base_bar

    bars = [
        *generate_bars("CENTS", lambda day: 100 if day in (0, 30, 31, 59) else 1),
        *generate_bars("SPIKE", lambda day: 3 if day == 30 else 1),
        *generate_bars("UNRECORDED", lambda day: 0.5 if day >= 30 else 1),
        *generate_bars(
            "RECORDED", lambda day: 0.5 if day >= 30 else 1, stock_splits=2.0
        ),
        *generate_bars("LIVELY", lambda day: 1, volatility=0.15),
        *generate_bars("HEAVY", lambda day: 1, volume=10**6),
        *generate_bars("BREAKS-A-RULE", lambda day: 100 if day == 30 else 1, volume=-1),
    ]
    anomalies_df = anomalies.find_anomalies(
        create_raw_df(spark, "price_bars", bars)
    ).select("ticker", "trade_date", "anomaly")
    other_anomalies = {
        "SPIKE": "price_spike",
        "UNRECORDED": "level_shift",
        "HEAVY": "volume_spike",
    }
    unit_anomalies = [("CENTS", days[day], "wrong_unit") for day in (0, 30, 31, 59)]
    assert_rows(
        anomalies_df,
        unit_anomalies
        + [(ticker, days[30], kind) for ticker, kind in other_anomalies.items()],
    )


def test_flags_each_consecutive_bar_priced_in_cents(spark):
    days = [on("2026-01-01") + timedelta(days=day) for day in range(60)]
    cents_ranges = {
        "FIRST": range(6),
        "LAST": range(54, 60),
        "TEN": range(20, 30),
        "HALF": range(15, 45),
    }
    bars = [
        bar(
            ticker,
            "2026-03-02",
            str(day),
            high=1e6,
            close=(50.0 + i % 3) * (100 if i in cents_range else 1),
        )
        for ticker, cents_range in cents_ranges.items()
        for i, day in enumerate(days)
    ]
    anomalies_df = anomalies.find_anomalies(create_raw_df(spark, "price_bars", bars))
    expected = [
        (ticker, days[i], "wrong_unit", 50.0 + i % 3)
        for ticker in cents_ranges
        for i in cents_ranges[ticker]
    ]
    assert_rows(
        anomalies_df.select("ticker", "trade_date", "anomaly", "expected"), expected
    )


def test_label_mapping_matches_spelling_variants_and_renames_but_not_similar_labels(
    spark, tmp_path
):
    def make_income_statement(ticker: str, fetched_at: str, *labels: str) -> list[dict]:
        return [
            make_statement_line(
                ticker,
                fetched_at,
                "income",
                line_no,
                label,
                {"FY 2025": 10.0 + line_no, "FY 2024": 20.0 + line_no},
            )
            for line_no, label in enumerate(labels)
        ]

    lines = [
        *(
            row
            for i in range(6)
            for row in make_income_statement(
                f"T{i}",
                "2026-03-02",
                "Total Revenue",
                "Cost of Sales",
                "Other Revenue Total",
            )
        ),
        *make_income_statement(
            "SPELT", "2026-03-02", "revenues, total ", "Sales Costs"
        ),
        *make_income_statement(
            "NEAR", "2026-03-02", "Total Net Revenue", "Cost of Sales"
        ),
        *make_income_statement(
            "RENAMED", "2026-03-02", "Total Revenue", "Cost of Sales"
        ),
        *make_income_statement("RENAMED", "2026-03-09", "Turnover", "Cost of Sales"),
    ]
    data_dir = write_tables(tmp_path, {"statement_lines": lines})
    assert_rows(
        queries.statement_label_mapping(spark, data_dir).drop("statement", "tickers"),
        [
            ("Total Revenue", "Total Revenue", "canonical"),
            ("revenues, total ", "Total Revenue", "spelling"),
            ("Total Net Revenue", "Total Net Revenue", "canonical"),
            ("Turnover", "Total Revenue", "synonym"),
            ("Other Revenue Total", "Other Revenue Total", "canonical"),
            ("Cost of Sales", "Cost of Sales", "canonical"),
            ("Sales Costs", "Cost of Sales", "spelling"),
        ],
    )
    revenue_counts = Counter(
        collect_sorted_rows(
            queries.harmonized_financials(spark, data_dir), "total_revenue"
        )
    )
    assert revenue_counts == {(10.0,): 8, (20.0,): 8, (None,): 2}


def test_distinct_line_items_with_similar_labels_are_not_merged(spark, tmp_path):
    cash_flow_template = "Net Cash Provided by (Used in) {} Activities"
    common_labels = [
        cash_flow_template.format("Operating"),
        "Assets",
        "Liabilities",
        "Due to Related Parties",
        "A to B",
        "B to A",
    ]
    rare_labels = [
        cash_flow_template.format("Financing"),
        "Other Assets",
        "Current Liabilities",
        "Due from Related Parties",
    ]
    lines = [
        make_statement_line(
            ticker, "2026-03-02", "cash", line_no, label, {"FY 2025": 70.0 + line_no}
        )
        for ticker, labels in {
            "A": common_labels,
            "B": common_labels,
            "C": common_labels,
            "ODD": rare_labels,
        }.items()
        for line_no, label in enumerate([*labels, MEASURE_LABELS["capex"]])
    ]
    data_dir = write_tables(tmp_path, {"statement_lines": lines})
    assert set(
        collect_sorted_rows(queries.statement_label_mapping(spark, data_dir), "match")
    ) == {("canonical",)}
    financials_df = queries.harmonized_financials(spark, data_dir).where(
        "ticker = 'ODD'"
    )
    assert collect_sorted_rows(
        financials_df, "free_cash_flow", "total_assets", "total_liabilities"
    ) == [(None, None, None)]


def test_label_mapping_resolves_reworded_sample_labels(spark, sample_dir):
    mapping = dict(
        collect_sorted_rows(
            queries.reworded_label_mapping(spark, sample_dir),
            "label",
            "canonical_label",
        )
    )
    assert (
        mapping["Net Sales"] == mapping["Turnover"] == "Total Revenue"
        and mapping["Total Assets"] == "Assets"
    )
    distinct_labels = [
        "Assets",
        "Net Assets",
        "Other Assets",
        "Current Assets",
        "Liabilities and Equity",
        "Liabilities",
    ]
    distinct_labels += [
        "Current Liabilities",
        "Term Debt, Current",
        "Total Revenue",
        "Product Revenue",
        "Cost of Revenue",
    ]
    assert len({mapping[label] for label in distinct_labels}) == len(distinct_labels)


def test_article_counts_are_estimated_within_five_percent(spark, data_dir):
    entries_by_period = defaultdict(list)
    entries_df = read_raw(spark, data_dir, "news_entries").selectExpr(
        "coalesce(id, link)", "ticker", "fetched_at"
    )
    for article_id, ticker, fetched_at in collect_sorted_rows(entries_df.dropna()):
        day = fetched_at.date()
        for period in [
            ("day", day),
            ("week", day - timedelta(days=day.weekday())),
            ("all", None),
        ]:
            entries_by_period[period].append((article_id, ticker))
    estimates = collect_sorted_rows(analytics.approx_article_counts(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(list(entries_by_period))
    for grain, start, count, *approx_counts in estimates:
        assert count == len(entries_by_period[grain, start])
        assert approx_counts == pytest.approx(
            [len(set(values)) for values in zip(*entries_by_period[grain, start])],
            rel=0.05,
        )


def test_sketches_from_multiple_loads_of_same_day_are_merged(spark, tmp_path):
    sketch_table = coverage.get_sketch_table(spark, str(tmp_path))
    for article_ids in ("ab", "bc"):
        entries = [
            make_news_entry("A", "2026-03-02", i, article_id)
            for i, article_id in enumerate(article_ids)
        ]
        sketch_table.append(
            coverage.build_daily_sketches(create_raw_df(spark, "news_entries", entries))
        )
    assert set(
        collect_sorted_rows(
            coverage.estimate_distinct_counts(sketch_table.read()),
            "entries",
            "articles",
        )
    ) == {(4, 3)}
