"""News sentiment: sparse logistic regression on title and summary tokens, trained on reader labels.

The saved model is a small table with one weight per term and class, quantized to integer hundredths. Quantizing
removes the noise caused by floating-point summation order during training, so predictions are deterministic.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    lower,
    pmod,
    transform,
    unix_date,
    when,
    xxhash64,
)

from tickerhouse.models.news import (
    ARRIVAL_ORDER,
    has_article_id,
    deduplicate_entries,
    with_article_id,
)
from tickerhouse.operators.relational import latest_per_key
from tickerhouse.operators.sizing import repartition_by_key, estimate_task_count
from tickerhouse.runtime import cached, materialize, records_to_dataframe

log = logging.getLogger(__name__)

CLASSES = ("negative", "neutral", "positive")
_MODEL_SCHEMA = "term string, weights array<bigint>"
_WEIGHT_SCALE = 100
# Log-odds magnitude at which a class probability is effectively 0 or 1.
_SINGLE_CLASS_WEIGHT = 50.0
# Feature hashing bounds the size of the broadcast model without dropping any tokens.
_NUM_HASH_FEATURES = 1 << 20
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 500
# Bias term added to every article; its weights are the intercepts.
_INTERCEPT_TERM = "<article>"


def _extract_hashed_terms() -> Column:
    """Return an article's distinct hashed tokens. Title and summary tokens are hashed as separate features."""

    def hash_tokens(col_name: str) -> Column:
        tokens = F.split(lower(coalesce(col_name, lit(""))), r"[^\p{L}\p{N}]+")
        return transform(
            tokens,
            lambda token: pmod(xxhash64(lit(col_name), token), lit(_NUM_HASH_FEATURES)),
        )

    return array_union(hash_tokens("title"), hash_tokens("summary")).cast(
        "array<string>"
    )


def get_labelled_articles(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each article's latest text, its reader-assigned ``sentiment`` if valid, and its split (``label_use``)."""
    order_by = [*ARRIVAL_ORDER, "ticker"]
    versions = (
        with_article_id(entries)
        .filter(has_article_id())
        .select("article_id", "title", "summary", *order_by)
    )
    deduped = repartition_by_key(
        deduplicate_entries(versions),
        ["article_id"],
        estimate_task_count(entries.count()),
    )
    latest = latest_per_key(deduped, ["article_id"], order_by)
    split = (
        when(col("sentiment").isNull(), "unlabelled")
        .when(col("is_holdout"), "holdout")
        .otherwise("train")
    )
    return latest.join(
        labels.filter(col("sentiment").isin(*CLASSES)), "article_id", "left"
    ).select("article_id", "title", "summary", "sentiment", split.alias("label_use"))


def _fit(examples: DataFrame) -> dict[str, np.ndarray]:
    """Fit per-class weights for each term. With no examples or only one class, return an intercept-only model."""
    seen_labels = [
        label for (label,) in examples.select("label").distinct().collect()
    ] or [CLASSES.index("neutral")]
    intercepts = np.full(len(CLASSES), -_SINGLE_CLASS_WEIGHT)
    if len(seen_labels) == 1:
        intercepts[seen_labels] = 0
        return {_INTERCEPT_TERM: intercepts}
    stages = [
        CountVectorizer(
            inputCol="terms",
            outputCol="features",
            vocabSize=_NUM_HASH_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial",
            regParam=0.02,
            elasticNetParam=0.5,
            tol=_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
        ),
    ]
    vectorizer, lr_model = Pipeline(stages=stages).fit(examples).stages
    if lr_model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the sentiment model did not converge in {_MAX_ITERATIONS} iterations"
        )
    weights = np.zeros((lr_model.numFeatures, len(CLASSES)))
    weights[:, seen_labels] = lr_model.coefficientMatrix.toArray().T[:, seen_labels]
    intercepts[seen_labels] = lr_model.interceptVector.toArray()[seen_labels]
    return {
        term: row for term, row in zip(vectorizer.vocabulary, weights) if row.any()
    } | {_INTERCEPT_TERM: intercepts}


def train(articles: DataFrame, model_path: str) -> None:
    """Fit a model on the articles whose ``label_use`` is train, and save it to a new directory."""
    label = array_position(lit(list(CLASSES)), col("sentiment")) - 1
    with cached(
        articles.filter("label_use = 'train'").select(
            _extract_hashed_terms().alias("terms"), label.alias("label")
        )
    ) as examples:
        weights = _fit(examples)
    rows = [
        {"term": term, "weights": np.rint(row * _WEIGHT_SCALE).astype(int)}
        for term, row in weights.items()
    ]
    records_to_dataframe(articles.sparkSession, rows, _MODEL_SCHEMA).write.parquet(
        model_path
    )


def classify(articles: DataFrame, model_path: str) -> DataFrame:
    """Score distinct articles with a saved model, replacing title and summary with ``predicted`` and ``confidence``."""
    model = articles.sparkSession.read.schema(_MODEL_SCHEMA).parquet(model_path)
    group_cols = articles.drop("title", "summary").columns
    logits = [
        F.sum(col("weights")[class_index]) / _WEIGHT_SCALE
        for class_index in range(len(CLASSES))
    ]
    max_logit = greatest(*logits)
    return (
        articles.select(
            *group_cols,
            explode(array_append(_extract_hashed_terms(), _INTERCEPT_TERM)).alias(
                "term"
            ),
        )
        .join(broadcast(model), "term")
        .groupBy(*group_cols)
        .agg(
            coalesce(
                *[
                    when(logit == max_logit, name)
                    for name, logit in zip(CLASSES, logits)
                ]
            ).alias("predicted"),
            (1 / sum(exp(logit - max_logit) for logit in logits)).alias("confidence"),
        )
    )


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Compute holdout accuracy per true label, plus an overall row with ``sentiment`` set to "all"."""
    is_correct = col("predicted") == col("sentiment")
    return (
        predictions.filter(col("label_use") == "holdout")
        .select(
            explode(array("sentiment", lit("all"))).alias("sentiment"),
            is_correct.alias("is_right"),
        )
        .groupBy("sentiment")
        .agg(count("*").alias("articles"), count_if("is_right").alias("correct"))
        .withColumn("accuracy", col("correct") / col("articles"))
    )


def learn_and_classify(
    entries: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a model, log its holdout accuracy, and classify every article with it."""
    articles = materialize(get_labelled_articles(entries, labels), "articles")
    train(articles, model_path)
    predictions = classify(articles, model_path)
    for result in evaluate_holdout(predictions).collect():
        log.info(
            "holdout accuracy on %(sentiment)s: %(accuracy).3f of %(articles)d articles",
            result.asDict(),
        )
    return predictions


def aggregate_daily_sentiment(staged: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count articles by class per ticker and publish day, and compute daily and rolling seven-day net sentiment."""
    daily_counts = (
        staged.join(predictions.select("article_id", "predicted"), "article_id")
        .groupBy("ticker", col("published_at").cast("date").alias("publish_day"))
        .agg(
            count("*").alias("articles"),
            *[count_if(col("predicted") == name).alias(name) for name in CLASSES],
        )
    )
    window_7d = (
        Window.partitionBy("ticker")
        .orderBy(unix_date("publish_day"))
        .rangeBetween(-6, 0)
    )
    net_count = col("positive") - col("negative")
    return daily_counts.withColumns(
        {
            "net_sentiment": net_count / col("articles"),
            "net_sentiment_7d": F.sum(net_count).over(window_7d)
            / F.sum("articles").over(window_7d),
        }
    )
