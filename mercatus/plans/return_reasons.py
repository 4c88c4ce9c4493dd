"""Predict a customer's stated return reason from the free-text return comment.

A Spark ML pipeline over the return events: the comment is lower-cased and
trimmed, split into words (any script; separators are white space and
punctuation) and into character trigrams (robust to spelling, inflection
and scripts without spaces), hashed into a sparse term-count vector and
classified with multinomial naive Bayes. Fitting is a single distributed
aggregation of term counts per label (no iterations), scoring is a map over
the rows, and the model is small (one weight per hashed feature and label).
The fit is deterministic for a given input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.functions.text import strip_text
from mercatus.plans import reports as R
from mercatus.sources.tables import read_table

DEFAULT_SPLIT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
NUM_FEATURES = 1 << 18


def comment_terms(comment: Column) -> Column:
    """Word and character-trigram terms of a comment, case and edge spaces ignored."""
    text = F.lower(strip_text(comment))
    words = F.filter(F.split(text, r"[\s\p{Punct}]+"), lambda w: F.length(w) > 0)
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1))),
                        lambda i: F.substring(padded, i, 3))
    terms = F.concat(F.transform(words, lambda w: F.concat(F.lit("w:"), w)),
                     F.transform(grams, lambda g: F.concat(F.lit("c:"), g)))
    # never NULL: the optimizer may evaluate the hashing stage before the
    # filter that drops blank comments
    return F.coalesce(terms, F.array().cast("array<string>"))


def labelled_returns(returns: DataFrame) -> DataFrame:
    """Returns with a non-blank comment and reason, with their terms."""
    r = returns.select("return_key", "returned_at", strip_text("reason").alias("reason"), "comments")
    r = r.where((F.length(F.col("reason")) > 0) & (F.length(strip_text("comments")) > 0))
    return r.withColumn("terms", comment_terms(F.col("comments")))


def fit_reason_model(train: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    """Fit hashing, label indexing and naive Bayes on labelled returns."""
    indexer = StringIndexer(inputCol="reason", outputCol="label", stringOrderType="frequencyDesc")
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=smoothing)
    fitted = Pipeline(stages=[indexer, tf, nb]).fit(train)
    to_reason = IndexToString(inputCol="prediction", outputCol="predicted_reason",
                              labels=fitted.stages[0].labels)
    return PipelineModel(stages=[*fitted.stages[1:], to_reason])


def predict_reasons(model: PipelineModel, returns: DataFrame) -> DataFrame:
    return model.transform(returns).select("return_key", "predicted_reason")


def return_reason_model(spark: SparkSession, base: str, split_at=DEFAULT_SPLIT) -> DataFrame:
    """Train on returns before ``split_at`` and label the returns from then on."""
    returns = labelled_returns(R.import_returns(read_table(spark, base, "fba_report_rows")))
    cut = F.lit(split_at).cast("timestamp")
    train = returns.where(F.col("returned_at") < cut)
    test = returns.where(F.col("returned_at") >= cut)
    return predict_reasons(fit_reason_model(train), test)
