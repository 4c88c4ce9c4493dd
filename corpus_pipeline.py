"""A training corpus from raw documents: filtered, de-duplicated, cleaned and packed.

Each stage takes (spark, documents, folder of landed tables) and returns a
DataFrame, which is written as Parquet and read again as the next stage's
documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mercatus.llm.decontamination import without_benchmark
from mercatus.llm.importance import kept_documents
from mercatus.llm.near_duplicates import one_of_each_group
from mercatus.llm.packing import pack_documents
from mercatus.llm.secrets import without_secrets
from mercatus.llm.storage import read_table
from mercatus.session import checkpoint_root


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents unlike those labelled good."""
    return kept_documents(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return without_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality classifier", quality),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scan", secrets),
    ("sequence packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the written result of the one before."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
