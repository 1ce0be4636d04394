from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns, words
from tests.support import frame, collect_sorted_rows
from tickerhouse.llm.sharding import (
    pack_bins,
    build_shard_manifest,
    with_shards,
    write_shards,
)


def assert_contiguous_slots(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def test_pack_bins_aligns_demand_with_residual_capacity():
    capacities = np.array([[10, 1, 9], [10, 9, 1], [1, 99, 99]])
    assert pack_bins(
        np.array([[2, 4, 0], [2, 0, 4], [1, 1, 1]]), capacities
    ).tolist() == [1, 0, 2]
    assert pack_bins(np.array([[2, 4, 0], [50, 1, 0]]), capacities).tolist() == [0, 1]


def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(spark):
    rng = random.Random(12)
    texts = [
        rng.choice([" ", " ", "_"]).join(words(rng, int(rng.lognormvariate(3, 1)) + 2))
        for _ in range(5000)
    ]
    texts += rng.choices(texts[:40], k=600)
    docs = documents(spark, texts)
    manifest = build_shard_manifest(docs, 8, parcel_groups=1000).drop("row_key")
    manifest_pdf = manifest.toPandas().sort_values("doc_id")
    assert manifest_pdf["size"].tolist() == [len(text.encode()) + 1 for text in texts]
    assert manifest_pdf["text_crc32"].tolist() == [
        zlib.crc32(text.encode()) for text in texts
    ]
    shard_totals = (
        manifest_pdf.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
    )
    assert len(shard_totals) == 8 and all(
        shard_totals.max() / shard_totals.min() < [1.01, 1.05, 1.1]
    )
    assert len(set(zip(texts, manifest_pdf["shard"]))) == len(set(texts))
    assert_contiguous_slots(list(zip(manifest_pdf["shard"], manifest_pdf["slot"])))
    assert collect_sorted_rows(
        build_shard_manifest(docs.repartition(5), 8, parcel_groups=1000).drop("row_key")
    ) == collect_sorted_rows(manifest)


def test_splits_duplicate_group_larger_than_shard(spark):
    rng = random.Random(13)
    texts = [" ".join(words(rng, 20)) for _ in range(2000)]
    sizes = (
        build_shard_manifest(documents(spark, texts + texts[:1] * 1000), 8)
        .toPandas()
        .groupby("shard")["size"]
        .sum()
    )
    assert sizes.max() / sizes.min() < 1.01


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (9, "same", "a"),
        (9, "same", "a"),
        (9, "same", "b"),
        (None, None, None),
        (10, "long " * 200_000, "a"),
    ]
    docs = with_conflicting_columns(
        frame(spark, "doc_id long, text string, source string", rows)
    )
    write_shards(with_shards(docs, 3), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(stored_df.drop("shard", "slot")) == collect_sorted_rows(
        docs
    )
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(with_shards(documents(spark, []), 8)) == []
