"""Tables of a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The landed table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_key(docs: DataFrame) -> Column:
    """Names a document by its id and text, so that rows which repeat an id are told apart."""
    return F.concat_ws(":", docs["doc_id"].cast("string"), F.xxhash64(docs["text"]).cast("string"))
