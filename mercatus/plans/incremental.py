"""Incremental slices of the landed feeds, with a cursor per account and feed.

Settlement rows, order fetches and each type of report are feeds of their own.
A run takes, per seller account and feed, the rows landed since the stored
cursor minus an overlap: late arrivals are picked up again, which is harmless,
as imports are keyed by content. No slice reaches back further than its feed
allows, so a bound known before the job starts limits every scan.

A cursor moves on to the newest row taken. Rejected rows hold it in place until
they are resolved, except in feeds that are corrected by later documents.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.functions.amounts import amount_parts
from mercatus.plans.orders import prepare_documents
from mercatus.plans.reports import quarantined_rows
from mercatus.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
CURSOR_SCHEMA = "instance_id long, feed string, cursor timestamp"


@dataclass(frozen=True)
class Reach:
    """How far a feed's slice goes: before its cursor, back at most, and short of the present."""
    overlap: dt.timedelta = dt.timedelta(days=2)
    look_back: dt.timedelta = dt.timedelta(days=30)
    delay: dt.timedelta = dt.timedelta(0)
    held_by_rejects: bool = True


FEEDS = {
    "settlements": Reach(overlap=dt.timedelta(days=7), look_back=dt.timedelta(days=90)),
    # the marketplace doesn't list the orders of the last minutes reliably
    "orders": Reach(overlap=dt.timedelta(minutes=10), delay=dt.timedelta(minutes=3), held_by_rejects=False),
    "reimbursements": Reach(overlap=dt.timedelta(days=7)),
    "inventory_ledger": Reach(held_by_rejects=False),
}
OTHER_FEEDS = Reach()
FURTHEST = max(reach.look_back for reach in (*FEEDS.values(), OTHER_FEEDS))


def _by_feed(value) -> Column:
    """A value of each row's feed."""
    chosen = F
    for feed, reach in FEEDS.items():
        chosen = chosen.when(F.col("feed") == feed, F.lit(value(reach)))
    return chosen.otherwise(F.lit(value(OTHER_FEEDS)))


def sliced(rows: DataFrame, cursors: DataFrame, time: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The rows of this run, whole, with the ``cursor`` they were taken by.

    ``rows`` are of any shape, with instance_id, feed and the column ``time``,
    when they landed. Without a cursor a feed begins at its greatest look-back.
    Rows without a time are never taken.
    """
    now = F.lit(as_of).cast("timestamp")
    since = F.greatest(F.col("cursor") - _by_feed(lambda r: r.overlap), now - _by_feed(lambda r: r.look_back))
    return (rows.where((F.col(time) >= F.lit(as_of - FURTHEST)) & (F.col(time) < now))
            # one row for each account and feed
            .join(cursors.select("instance_id", "feed", "cursor"), ["instance_id", "feed"], "left")
            .where((F.col(time) >= since) & (F.col(time) < now - _by_feed(lambda r: r.delay))))


def advanced(taken: DataFrame, cursors: DataFrame) -> DataFrame:
    """Cursors after a run, with its rows and rejects; feeds without new rows keep theirs.

    ``taken`` has instance_id, feed, landed_at and rejected.
    """
    run = taken.groupBy("instance_id", "feed").agg(
        F.max("landed_at").alias("newest"), F.count("*").alias("rows"), F.count(F.when(F.col("rejected"), 1)).alias("rejects"))
    held = _by_feed(lambda r: r.held_by_rejects) & (F.coalesce("rejects", F.lit(0)) > 0)
    return (cursors.select("instance_id", "feed", "cursor").join(run, ["instance_id", "feed"], "full")
            .select("instance_id", "feed", F.col("cursor").alias("cursor_before"),
                    F.when(held, F.col("cursor")).otherwise(F.greatest("cursor", "newest")).alias("cursor"),
                    F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("rejects", F.lit(0)).alias("rejects")))


def feed_rows(settlement_rows: DataFrame, orders: DataFrame, report_rows: DataFrame) -> DataFrame:
    """What names each landed row: account, feed, file and line or order, time, and whether imports reject it."""
    _, _, readable = amount_parts("amount")
    settlements = settlement_rows.select("instance_id", F.lit("settlements").alias("feed"), "file", "row_no", "landed_at",
                                         (~readable).alias("rejected"))
    fetches = prepare_documents(orders).select("instance_id", F.lit("orders").alias("feed"), "order_id",
                                               F.col("fetched_at").alias("landed_at"),
                                               F.col("reject_reason").isNotNull().alias("rejected"))
    refused = quarantined_rows(report_rows).select("file", "row_no", F.lit(True).alias("refused")).distinct()
    reports = (report_rows.join(refused, ["file", "row_no"], "left")
               .select("instance_id", F.col("report_type").alias("feed"), "file", "row_no", "landed_at",
                       F.coalesce("refused", F.lit(False)).alias("rejected")))
    return settlements.unionByName(fetches, allowMissingColumns=True).unionByName(reports, allowMissingColumns=True)


def _taken(spark: SparkSession, base: str, cursors: DataFrame | None, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    cursors = spark.createDataFrame([], CURSOR_SCHEMA) if cursors is None else cursors
    # older report rows needn't be checked for rejects
    reports = read_table(spark, base, "fba_report_rows").where(F.col("landed_at") >= F.lit(as_of - FURTHEST))
    rows = feed_rows(read_table(spark, base, "settlement_rows"), read_table(spark, base, "marketplace_orders"), reports)
    return sliced(rows, cursors, "landed_at", as_of), cursors


def incremental_slice(spark: SparkSession, base: str, cursors: DataFrame | None = None,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The rows that the next run of each import takes."""
    return _taken(spark, base, cursors, as_of)[0]


def feed_cursors(spark: SparkSession, base: str, cursors: DataFrame | None = None,
                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Where each feed's cursor stands once that run is done."""
    return advanced(*_taken(spark, base, cursors, as_of))
