"""Report rows as a stream into per-type event tables with upserts.

Each micro-batch (whole files) is typed with the batch code: canonical
cells, event keys and validation. Typed rows are written per report type
under the batch id; an event table is read as the last typed row per key
(by landed_at, file, row_no) across all batches, so later corrections
replace earlier rows and a replayed batch overwrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.plans import reports as R
from mercatus.streaming.common import state_folder, stream_table, write_batch

# Report types with an event table: typed-row builder, merge, and key column.
EVENT_TABLES = {
    "customer_returns": (R.return_rows, R.merge_returns, "return_key"),
    "inventory_ledger": (R.ledger_rows, R.merge_ledger, "event_key"),
    "reimbursements": (R.reimbursement_rows, R.merge_reimbursements, "reimbursement_key"),
    "removal_orders": (R.removal_rows, R.merge_removal_lines, None),
}


def removal_line_key() -> F.Column:
    """Event key of a removal line: SHA-256 of its identifying parts."""
    return F.sha2(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                     for c in R.LINE_KEY]), 256)


def process_batch(batch: DataFrame, folder: str, batch_id: int) -> None:
    rows = batch.persist()
    try:
        for report_type, (typed, _, _) in EVENT_TABLES.items():
            write_batch(typed(rows), f"{folder}/{report_type}", batch_id)
    finally:
        rows.unpersist()


def start(source: DataFrame, folder: str, available_now: bool = True):
    writer = (source.writeStream.foreachBatch(lambda df, bid: process_batch(df, folder, bid))
              .option("checkpointLocation", f"{folder}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def event_table(spark: SparkSession, folder: str, report_type: str) -> DataFrame:
    """Current event table of one report type (same rows as the batch import)."""
    _, merge, _ = EVENT_TABLES[report_type]
    typed = spark.read.parquet(f"{folder}/{report_type}").drop("batch_id")
    return merge(typed.dropDuplicates(["file", "row_no"]))


def report_stream_upserts(spark: SparkSession, base: str) -> DataFrame:
    """Run the stream over the landed report rows until caught up; list the event keys per type."""
    folder = state_folder(spark, "report_stream_upserts", base)
    start(stream_table(spark, base, "fba_report_rows"), folder).awaitTermination()
    parts = []
    for report_type, (_, _, key) in EVENT_TABLES.items():
        t = event_table(spark, folder, report_type)
        k = F.col(key) if key else removal_line_key()
        parts.append(t.select(F.lit(report_type).alias("report_type"), "instance_id", k.alias("event_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
