"""Tests for the generic operators against brute-force references, on inputs with skewed keys."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col

from tests.support import (
    assert_rows,
    parse_timestamp,
    frame,
    on,
    collect_sorted_rows,
    settings,
)
from tickerhouse.operators import graph, rolling, sequences
from tickerhouse.operators.asof import asof_join
from tickerhouse.operators.clustering import k_means
from tickerhouse.operators.neighbours import nearest_neighbours
from tickerhouse.operators.relational import (
    compare_by_key,
    latest_per_key,
    anti_join,
    union_all,
)


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_key_matching_is_null_safe(spark):
    old_df = frame(
        spark, "key string, value int", [(None, 1), ("a", None), ("b", 2), ("gone", 0)]
    )
    new_df = frame(
        spark, "key string, value int", [(None, 5), ("a", None), ("b", None), ("c", 3)]
    )
    expected_changes = [
        (None, 5, "updated"),
        ("a", None, "unchanged"),
        ("b", None, "updated"),
        ("c", 3, "inserted"),
    ]
    assert_rows(compare_by_key(new_df, old_df, ["key"], ["value"]), expected_changes)
    assert_rows(anti_join(old_df, new_df, ["key"]), [("gone", 0)])


def test_latest_per_key_returns_latest_row_including_nulls(spark):
    older_df = frame(spark, "key string, time int, value int", [("a", 1, 7)])
    newer_df = frame(spark, "time int, key string", [(2, "a"), (2, "a")])
    assert_rows(
        latest_per_key(union_all([older_df, newer_df]), ["key"], ["time"]),
        [("a", 2, None)],
    )


@pytest.mark.parametrize("later", [False, True])
def test_adjacent_values_are_found_across_minute_boundaries(
    spark, dice, many_partitions, later
):
    rows = [
        (
            dice.choice(["hot"] * 8 + ["a", "b"]),
            parse_timestamp("1969-12-31 23:50") + timedelta(seconds=second),
            value,
        )
        for second in dice.sample(range(1500), 300)
        for value in [dice.choice([None] * 9 + [second])]
    ]
    expected, last_value_by_key = [], {}
    for key, time, value in sorted(rows, key=lambda row: row[1], reverse=later):
        expected.append((key, time, value, last_value_by_key.get(key)))
        if value is not None:
            last_value_by_key[key] = value
    events_df = frame(spark, "key string, time timestamp_ntz, value int", rows)
    assert_rows(
        sequences.with_adjacent_value(
            events_df, ["key"], "time", col("value"), "near", later=later
        ),
        expected,
    )


def test_distribution_gives_exact_ranks_and_medians(spark, dice, many_partitions):
    groups = {
        "hot": [float(dice.randint(-40, 40)) for _ in range(400)],
        None: [1.0, 4.0],
        "one": [-0.0],
        "odd": [3.0, 3.0, 9.0],
    }
    values_df = frame(
        spark,
        "key string, value double",
        [(key, value) for key, group in groups.items() for value in group],
    )
    distribution_df = sequences.value_distribution(values_df, ["key"], "value")
    assert_rows(
        distribution_df,
        [
            (
                key,
                value,
                group.count(value),
                sum(other < value for other in group),
                len(group),
            )
            for key, group in groups.items()
            for value in set(group)
        ],
    )
    expected_medians = [
        (key, statistics.median(group)) for key, group in groups.items()
    ]
    assert_rows(
        sequences.medians(distribution_df, ["key"], "value", "median"), expected_medians
    )


@pytest.mark.parametrize(
    ("same_day", "expected"), [(True, [None, 1, 1, None]), (False, [None, None, 1, 1])]
)
def test_asof_join_matches_latest_row_including_nulls(spark, same_day, expected):
    days = [on(f"2026-01-0{day}") for day in (1, 2, 3, 4)]
    left_df = frame(spark, "key string, day date", [("a", day) for day in days])
    right_df = frame(
        spark,
        "key string, since date, value int",
        [("a", days[1], 1), ("a", days[3], None), ("b", days[0], 9)],
    )
    joined_df = asof_join(left_df, right_df, ["key"], "day", "since", same_day=same_day)
    assert_rows(joined_df.select("day", "value"), zip(days, expected))


def test_rolling_statistics_handle_gaps_and_outliers(spark, dice):
    days = sorted(dice.sample(range(-60, 200), 90))
    values = [1e300 if i == 20 else dice.uniform(-5, 5) for i in range(len(days))]
    dates = [on("1970-01-01") + timedelta(days=day) for day in days]
    series_df = frame(
        spark,
        "key string, day date, value double",
        [("a", *row) for row in zip(dates, values)],
    )
    ranges_df = rolling.with_rolling_range(series_df, ["key"], "day", "value", 9)
    sums_df = rolling.with_rolling_sums(
        ranges_df, Window.partitionBy("key").orderBy("day"), "value", [2, 6]
    )
    expected = []
    for i, day in enumerate(days):
        window = [
            value
            for other_day, value in zip(days, values)
            if day - 9 < other_day <= day
        ]
        total = sum(values[i - 5 : i + 1]) if i >= 5 else None
        expected.append((dates[i], max(window), min(window), total))
    assert_rows(sums_df.select("day", "highest", "lowest", "sum_6"), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark, dice):
    chain = dice.sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 1400)),
        (2000, 2000),
        (2002, 2001),
        (2001, 2002),
    ]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in [*range(1001, 1400), 1500]),
        (2002, 2001),
    ]
    assert_rows(
        graph.connected_components(frame(spark, "a int, b int", edges)), expected
    )


def test_shared_groups_are_counted_across_blocks(spark, dice):
    groups = [
        range(40),
        range(40),
        [5],
        *(dice.sample(range(50), dice.randint(2, 9)) for _ in range(30)),
    ]
    memberships_df = frame(
        spark,
        "story int, member int",
        [
            (group_id, member)
            for group_id, group in enumerate(groups)
            for member in group
        ],
    )
    expected_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    counts_df = graph.count_shared_groups(
        memberships_df, "story", "member", block_size=4
    )
    assert_rows(counts_df, [(*pair, count) for pair, count in expected_counts.items()])


def _generate_factor_vectors(count: int) -> np.ndarray:
    """Generate unit vectors from a shared market factor, one of 40 industry factors and random noise."""
    rng = np.random.default_rng(3)
    factors = rng.normal(size=(41, 60))
    vectors = (
        0.6 * factors[40]
        + 0.7 * factors[rng.integers(40, size=count)]
        + rng.normal(size=(count, 60))
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_neighbours(
    spark, vectors: np.ndarray, **options
) -> tuple[list[tuple], np.ndarray]:
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    vectors_df = frame(
        spark, "id int, vector array<double>", enumerate(vectors.tolist())
    )
    return (
        collect_sorted_rows(nearest_neighbours(vectors_df, 5, **options)),
        similarities,
    )


def test_nearest_neighbours_are_exact_across_tiles_for_small_inputs(spark):
    result, similarities = _compute_neighbours(
        spark, _generate_factor_vectors(90), tile_size=20
    )
    exact_neighbours = np.argsort(-similarities, axis=1)
    assert len(result) == 90 * 5
    assert all(
        neighbour_id == exact_neighbours[query_id, rank - 1]
        for query_id, neighbour_id, _, rank in result
    )


def test_index_finds_approximate_neighbours_despite_cell_skew(spark):
    vectors = _generate_factor_vectors(3000)
    vectors[:1000] = vectors[0]
    result, similarities = _compute_neighbours(
        spark, vectors, min_probes=1, tile_size=400
    )
    top_5_cutoffs = np.sort(similarities, axis=1)[:, -5]
    assert (
        len({(query_id, neighbour_id) for query_id, neighbour_id, _, _ in result})
        == 3000 * 5
    )
    assert all(
        abs(similarity - similarities[query_id, neighbour_id]) < 1e-12
        for query_id, neighbour_id, similarity, _ in result
    )
    assert (
        np.mean(
            [
                similarity >= top_5_cutoffs[query_id] - 0.01
                for query_id, _, similarity, _ in result
                if query_id >= 1000
            ]
        )
        > 0.9
    )


def test_default_neighbour_search_maintains_recall_on_independent_series(spark):
    vectors = np.random.default_rng(4).normal(size=(30_000, 60))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = frame(
        spark, "id int, vector array<double>", enumerate(vectors.tolist())
    )
    result = [
        row
        for row in collect_sorted_rows(nearest_neighbours(vectors_df, 5))
        if row[0] < 1000
    ]
    top_5_cutoffs = np.partition(vectors[:1000] @ vectors.T, -6, axis=1)[:, -6]
    assert (
        len(result) == 5000
        and np.mean(
            [
                similarity >= top_5_cutoffs[query_id] - 1e-9
                for query_id, _, similarity, _ in result
            ]
        )
        > 0.85
    )


def test_k_means_recovers_synthetic_clusters_regardless_of_partitioning(spark, dice):
    points = [
        (true_label, 1000 * true_label + dice.randint(0, 99), dice.randint(0, 99))
        for true_label in range(8)
        for _ in range(150)
    ]
    points_df = frame(spark, "planted int, x bigint, y bigint", points)
    result = collect_sorted_rows(k_means(points_df, ["x", "y"], 8))
    assert result == collect_sorted_rows(
        k_means(points_df.repartition(5), ["x", "y"], 8)
    )
    members = defaultdict(list)
    for true_label, x, y, cluster_id, _, _ in result:
        members[true_label, cluster_id].append((x, y))
    assert sorted(cluster_id for _, cluster_id in members) == list(range(8))
    centroids = {key: np.mean(group, axis=0) for key, group in members.items()}
    for true_label, x, y, cluster_id, size, distance in result:
        assert (size, distance) == (
            150,
            pytest.approx(np.linalg.norm((x, y) - centroids[true_label, cluster_id])),
        )


def test_k_means_creates_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    points_df = frame(spark, "x bigint", [(1,), (1,), (5,)])
    assert_rows(
        k_means(points_df, ["x"], 8).drop("cluster_id"),
        [(1, 2, 0.0), (1, 2, 0.0), (5, 1, 0.0)],
    )
    assert k_means(points_df.filter("x > 9"), ["x"], 8).isEmpty()
