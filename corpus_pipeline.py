"""Pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``documents``, ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. All stages except the last preserve the
input columns, regardless of their names. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerhouse.llm import queries
from tickerhouse.llm.decontamination import decontaminate
from tickerhouse.llm.frames import materialize_with_shuffle_cleanup
from tickerhouse.llm.jaccard_join import drop_near_duplicates
from tickerhouse.llm.mixing import cyclic_weights, mix_sources
from tickerhouse.llm.sharding import with_shards
from tickerhouse.llm.toxicity import ToxicityModel


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it flags.

    Empty texts are kept, and duplicate rows are all kept or all dropped.
    """
    training_docs = queries.read_table(spark, sf_dir, "documents")
    model = ToxicityModel.fit(
        training_docs, queries.read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs, queries.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Empty texts and rows with a null id are all kept. Duplicate ids are reduced to one row.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Empty texts are kept, and duplicate rows are all kept or all dropped.
    """
    return decontaminate(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including the null source, to its target weight. A document appears at most twice."""
    return mix_sources(
        docs,
        cyclic_weights(docs, queries.SOURCE_WEIGHTS),
        queries.BUDGET_SHARE,
        queries.MAX_EPOCHS,
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique ``shard`` and ``slot`` pair to every row, including duplicates, overwriting those columns."""
    return with_shards(docs, queries.NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result as Parquet under ``spark.checkpoint.dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir), name)
    return docs
