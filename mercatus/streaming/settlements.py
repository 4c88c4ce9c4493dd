"""Settlement import as a stream over landed settlement rows.

Each micro-batch (whole files) is prepared with the batch code; the lines
and quarantine of every document in it are written under the batch id,
together with the document list. Reading the table picks, per settlement,
the document landed last across all batches, so a document landed later
replaces an earlier one and an older one changes nothing, whatever the
batch boundaries. Replayed batches overwrite their own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercatus.plans import settlements as S
from mercatus.streaming.common import read_batches, state_folder, stream_table, write_batch

DOC_SCHEMA = T.StructType([
    T.StructField("instance_id", T.LongType()), T.StructField("settlement_id", T.StringType()),
    T.StructField("file", T.StringType()), T.StructField("file_landed_at", T.TimestampType())])


def _line_schema(spark: SparkSession) -> T.StructType:
    fields = [
        ("instance_id", T.LongType()), ("settlement_id", T.StringType()), ("file", T.StringType()),
        ("row_no", T.LongType()), ("transaction_type", T.StringType()), ("amount_type", T.StringType()),
        ("amount_description", T.StringType()), ("order_id", T.StringType()), ("order_item_code", T.StringType()),
        ("adjustment_id", T.StringType()), ("sku", T.StringType()), ("promotion_id", T.StringType()),
        ("quantity", T.LongType()), ("posted_at", T.TimestampType()), ("amount", T.DecimalType(18, 4)),
        ("currency", T.StringType()), ("category", T.StringType()), ("fee_subtype", T.StringType())]
    return T.StructType([T.StructField(n, t) for n, t in fields])


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("instance_id", T.LongType()), T.StructField("settlement_id", T.StringType()),
    T.StructField("file", T.StringType()), T.StructField("row_no", T.LongType()),
    T.StructField("reason", T.StringType())])


def process_batch(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Store the documents, lines and rejected rows of one micro-batch."""
    prepared = S.prepare_rows(batch).persist()
    try:
        docs = prepared.where(~F.col("orphan")).select(
            "instance_id", "settlement_id", "file", "file_landed_at").distinct()
        write_batch(docs, f"{folder}/documents", batch_id)
        rows = S.document_rows(prepared)
        write_batch(S.lines_from_latest(rows), f"{folder}/lines", batch_id, "instance_id")
        bad = rows.where(~F.col("amount_ok")).unionByName(
            prepared.where("orphan").withColumn("currency", F.lit(None).cast("string")))
        reason = (F.when(F.col("orphan"), "no_settlement_id")
                  .when(F.col("amount_blank"), "blank_amount").otherwise("malformed_amount"))
        write_batch(bad.select("instance_id", "settlement_id", "file", "row_no", reason.alias("reason")),
                    f"{folder}/quarantine", batch_id)
    finally:
        prepared.unpersist()


def start(source: DataFrame, folder: str, available_now: bool = True):
    """Start the stream; ``folder`` holds its checkpoint and output."""
    writer = (source.writeStream.foreachBatch(lambda df, bid: process_batch(df, folder, bid))
              .option("checkpointLocation", f"{folder}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_docs(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_batches(spark, f"{folder}/documents", DOC_SCHEMA)
    return (docs.groupBy("instance_id", "settlement_id")
            .agg(F.max(F.struct("file_landed_at", "file")).alias("d"))
            .select("instance_id", "settlement_id", F.col("d.file").alias("file")))


def current_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The settlement lines table as of the last processed batch."""
    lines = read_batches(spark, f"{folder}/lines", _line_schema(spark)).dropDuplicates(["file", "row_no"])
    return lines.join(_latest_docs(spark, folder), ["instance_id", "settlement_id", "file"], "left_semi")


def current_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows of latest documents, plus rows above the first id of any file."""
    q = read_batches(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA).dropDuplicates(["file", "row_no"])
    orphans = q.where(F.col("settlement_id").isNull())
    live = q.join(_latest_docs(spark, folder), ["instance_id", "settlement_id", "file"], "left_semi")
    return live.unionByName(orphans)


def settlement_stream_import(spark: SparkSession, base: str) -> DataFrame:
    """Run the stream over the landed table until caught up, then read the lines table."""
    folder = state_folder(spark, "settlement_stream_import", base)
    start(stream_table(spark, base, "settlement_rows"), folder).awaitTermination()
    return current_lines(spark, folder).select("instance_id", "settlement_id", "file", "row_no", "amount",
                                               "category", "posted_at")
