"""Queries that run the corpus operators with production settings on the tables in a directory.

The tables are ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tickerhouse.llm.decontamination import with_leaks
from tickerhouse.llm.html_classifier import fit_classifier
from tickerhouse.llm.html_extraction import with_main_text
from tickerhouse.llm.jaccard_join import JaccardJoin
from tickerhouse.llm.licenses import with_licenses
from tickerhouse.llm.mixing import cyclic_weights, with_copies
from tickerhouse.llm.quality import QualityModel
from tickerhouse.llm.secret_scan import DETECTORS, with_secrets
from tickerhouse.llm.sharding import build_shard_manifest
from tickerhouse.llm.toxicity import ToxicityModel
from tickerhouse.llm.vector_search import BitIndex

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def _select_predictions(
    scored: DataFrame,
    score_col: str,
    threshold: float,
    held_out: Column,
    *extra_cols: str,
) -> DataFrame:
    predicted = (col(score_col) >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        col(score_col).alias("score"),
        predicted,
        *extra_cols,
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each id divisible by 20, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return BitIndex.build(vectors).search(vectors.filter(col("vec_id") % 20 == 0), 20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    mixed = with_copies(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secret spans, plus all spans including encoded ones."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter("secrets", lambda secret: size(secret["layers"]) == 0)
    return with_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_secrets, DETECTORS),
        sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and toxic sentences, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        model.score(docs), "toxicity", TOXICITY_THRESHOLD, held_out, "toxic_sentences"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using a block classifier fitted to the same pages."""
    pages = read_table(spark, data_dir, "pages")
    extracted = with_main_text(pages, fit_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size.

    Changing the shard count can reassign any document, so ``grown_shard`` is null.
    """
    return build_shard_manifest(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by benchmark items, and list the matched items with their distances."""
    docs = with_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    num_leaks = size("leaks")
    return docs.select(
        "doc_id",
        (num_leaks > 0).alias("contaminated"),
        num_leaks.alias("n_items"),
        "leaks",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence (null if none) and all its licence notices."""
    best_match = get("licenses", 0)
    return with_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "licenses",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        model.score(docs), "quality_score", QUALITY_THRESHOLD, held_out
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linked by Jaccard similarity >= 0.85 on four-word shingles."""
    return JaccardJoin.of(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    ).components()
