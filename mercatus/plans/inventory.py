"""Marketplace inventory snapshots, ERP book stock and the stock audit.

* Book stock comes from the ERP's stock moves: each done move adds its
  quantity to the destination bucket and takes it from the source bucket.
* Inventory snapshots arrive as pages of a run; a run with a missing page,
  an unfinished last page or a malformed summary is rejected whole, because
  absence from a partial snapshot must never read as zero stock.
* The audit compares each accepted run with book stock as of the run.

Book stock as of every run is computed without joining each move to every
later run: moves are first summed per run interval (the interval index is
found against the account's sorted run times, a short array per account),
then a running sum over intervals gives the balance at each run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.functions.amounts import MONEY
from mercatus.functions.text import strip_text
from mercatus.functions.timestamps import parse_iso_utc
from mercatus.session import checkpointed
from mercatus.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

# Marketplace buckets compared by the audit.
AUDIT_BUCKETS = ("sellable", "reserved", "unsellable", "transit")


def _signed_moves(moves: DataFrame) -> DataFrame:
    """Two rows per done move: +quantity into to_bucket, -quantity out of from_bucket."""
    done = moves.where(F.col("state") == "done")
    legs = F.array(
        F.struct(F.col("to_bucket").alias("bucket"), F.col("quantity").alias("delta")),
        F.struct(F.col("from_bucket").alias("bucket"), (-F.col("quantity")).alias("delta")))
    return done.select("instance_id", "product_id", "done_at", F.explode(legs).alias("leg")).select(
        "instance_id", "product_id", "done_at", "leg.bucket", "leg.delta")


def balances(moves: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """On-hand quantity per (instance, product, bucket) from done moves before as_of."""
    signed = _signed_moves(moves.where(F.col("done_at") < F.lit(as_of).cast("timestamp")))
    return (signed.groupBy("instance_id", "product_id", "bucket")
            .agg(F.sum("delta").cast(MONEY).alias("on_hand")))


# Book stock per account, product and bucket as of 2026-07-01 00:00 UTC, in
# DuckDB SQL over the ``stock_moves`` table; a test compares it with
# :func:`balances`.
BOOK_STOCK_SQL = """
SELECT instance_id, product_id, bucket, CAST(SUM(delta) AS DECIMAL(18,4)) AS on_hand
FROM (
    SELECT instance_id, product_id, to_bucket AS bucket, quantity AS delta
    FROM stock_moves WHERE state = 'done' AND done_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
    UNION ALL
    SELECT instance_id, product_id, from_bucket AS bucket, -quantity AS delta
    FROM stock_moves WHERE state = 'done' AND done_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
) AS legs
GROUP BY instance_id, product_id, bucket
"""


# --------------------------------------------------------------------------
# Snapshots
# --------------------------------------------------------------------------

_QTY_FIELDS = {
    "total": "totalQuantity",
    "fulfillable": "inventoryDetails.fulfillableQuantity",
    "inbound_working": "inventoryDetails.inboundWorkingQuantity",
    "inbound_shipped": "inventoryDetails.inboundShippedQuantity",
    "inbound_receiving": "inventoryDetails.inboundReceivingQuantity",
    "reserved": "inventoryDetails.reservedQuantity.totalReservedQuantity",
    "pending_customer_order": "inventoryDetails.reservedQuantity.pendingCustomerOrderQuantity",
    "pending_transshipment": "inventoryDetails.reservedQuantity.pendingTransshipmentQuantity",
    "fc_processing": "inventoryDetails.reservedQuantity.fcProcessingQuantity",
    "unfulfillable": "inventoryDetails.unfulfillableQuantity.totalUnfulfillableQuantity",
}


def _distinct_pages(pages: DataFrame) -> DataFrame:
    return pages.dropDuplicates(["run_id", "page_no"])


def run_verdicts(pages: DataFrame) -> DataFrame:
    """Per run: accepted flag, reasons and run time (earliest fetch)."""
    p = _distinct_pages(pages)
    s = F.col("s")
    bad_summary = (F.length(F.coalesce(strip_text(s["sellerSku"]), F.lit(""))) == 0) | s["inventoryDetails"].isNull()
    negative = F.lit(False)
    for path in _QTY_FIELDS.values():
        negative = negative | F.coalesce(F.col("s." + path) < 0, F.lit(False))
    summaries = p.select("run_id", F.explode_outer("summaries").alias("s")).where(F.col("s").isNotNull())
    flags = summaries.groupBy("run_id").agg(
        F.max(bad_summary.cast("int")).alias("malformed"), F.max(negative.cast("int")).alias("negative"))
    per_run = p.groupBy("instance_id", "run_id").agg(
        F.count(F.lit(1)).alias("pages"), F.min("page_no").alias("first_page"), F.max("page_no").alias("last_page"),
        F.max_by("next_token", "page_no").alias("last_token"), F.min("fetched_at").alias("run_at"),
        F.count(F.when(F.col("summaries").isNull(), 1)).alias("null_pages"))
    v = per_run.join(flags, "run_id", "left")
    reasons = F.array_compact(F.array(
        F.when((F.col("first_page") != 1) | (F.col("pages") != F.col("last_page")), F.lit("page_gap")),
        F.when(F.col("last_token").isNotNull(), F.lit("unfinished")),
        F.when(F.coalesce(F.col("malformed"), F.lit(0)) > 0, F.lit("malformed_summary")),
        F.when(F.coalesce(F.col("negative"), F.lit(0)) > 0, F.lit("negative_quantity"))))
    return v.select("instance_id", "run_id", "run_at", reasons.alias("reasons"),
                    (F.size(reasons) == 0).alias("accepted"))


def _nonblank(c: Column) -> Column:
    return F.when(F.length(strip_text(c)) > 0, c)


def snapshot(pages: DataFrame) -> DataFrame:
    """One row per accepted run and trimmed SKU with summed quantities."""
    verdicts = run_verdicts(pages).where("accepted").select("run_id", "run_at")
    p = _distinct_pages(pages).join(verdicts, "run_id", "left_semi")
    s = p.select("instance_id", "run_id", F.explode("summaries").alias("s"))
    aggs = [F.sum(F.coalesce(F.col("s." + path), F.lit(0))).cast("bigint").alias(name)
            for name, path in _QTY_FIELDS.items()]
    agg = s.groupBy("instance_id", "run_id", strip_text(F.col("s.sellerSku")).alias("sku")).agg(
        *aggs,
        F.array_sort(F.collect_set(_nonblank(F.col("s.asin")))).alias("asins"),
        F.array_sort(F.collect_set(_nonblank(F.col("s.fnSku")))).alias("fnskus"),
        F.array_sort(F.collect_set(_nonblank(F.col("s.condition")))).alias("conditions"),
        F.max(parse_iso_utc(F.col("s.lastUpdatedTime"))).alias("last_updated"))
    return agg.join(verdicts, "run_id").select(
        "instance_id", "run_id", "run_at", "sku", *_QTY_FIELDS, "asins", "fnskus", "conditions", "last_updated")


# --------------------------------------------------------------------------
# Book stock as of each run
# --------------------------------------------------------------------------

def balances_at_runs(moves: DataFrame, runs: DataFrame) -> DataFrame:
    """Book stock per (run, product, bucket) counting done moves before run_at.

    ``runs`` has one row per run (instance_id, run_id, run_at). Each signed
    move leg gets the index of the first run after it; legs are summed per
    index, and a running sum over indexes gives the balance at each run.
    """
    ordered = runs.select("instance_id", "run_id", "run_at",
                          F.row_number().over(Window.partitionBy("instance_id").orderBy("run_at", "run_id"))
                          .alias("k"))
    # One short array of run times per seller account; its size is the
    # number of runs of the account.
    times = runs.groupBy("instance_id").agg(F.array_sort(F.collect_list("run_at")).alias("run_times"))
    legs = _signed_moves(moves).join(times, "instance_id")
    # first run strictly after the move: index = runs at or before done_at, plus one
    legs = legs.withColumn("k", F.size(F.filter("run_times", lambda t: t <= F.col("done_at"))) + 1)
    legs = legs.where(F.col("k") <= F.size("run_times"))
    per_k = legs.groupBy("instance_id", "product_id", "bucket", "k").agg(F.sum("delta").alias("delta"))
    n_runs = times.select("instance_id", F.size("run_times").alias("n"))
    first_k = per_k.groupBy("instance_id", "product_id", "bucket").agg(F.min("k").alias("k0"))
    grid = first_k.join(n_runs, "instance_id").select(
        "instance_id", "product_id", "bucket", F.explode(F.sequence("k0", "n")).alias("k"))
    filled = grid.join(per_k, ["instance_id", "product_id", "bucket", "k"], "left")
    w = Window.partitionBy("instance_id", "product_id", "bucket").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    cum = filled.withColumn("on_hand", F.sum(F.coalesce("delta", F.lit(0))).over(w))
    return cum.join(ordered, ["instance_id", "k"]).select("run_id", "instance_id", "product_id", "bucket",
                                                         F.col("on_hand").cast(MONEY).alias("on_hand"))


# --------------------------------------------------------------------------
# Audit
# --------------------------------------------------------------------------

def audit(pages: DataFrame, listings: DataFrame, products: DataFrame, moves: DataFrame) -> DataFrame:
    """Remote versus book stock per accepted run and SKU, classified."""
    snap = checkpointed(snapshot(pages))
    # an accepted run may have no summaries at all
    runs = checkpointed(run_verdicts(pages).where("accepted").select("instance_id", "run_id", "run_at"))
    lst = listings.select("instance_id", strip_text("sku").alias("sku"), "channel")
    afn = lst.where(F.col("channel") == "AFN").select("instance_id", "sku").distinct()
    remote = snap.select(
        "instance_id", "run_id", "sku",
        F.col("fulfillable").alias("r_sellable"), F.col("reserved").alias("r_reserved"),
        F.col("unfulfillable").alias("r_unsellable"),
        (F.col("inbound_shipped") + F.col("inbound_receiving")).alias("r_transit"),
        F.lit(True).alias("in_snapshot"))
    expected = runs.join(afn, "instance_id").select("instance_id", "run_id", "sku")
    skus = remote.join(expected, ["instance_id", "run_id", "sku"], "full")
    # one listing per (instance, trimmed sku): the earliest listing id wins
    first_listing = (listings.groupBy("instance_id", strip_text("sku").alias("sku"))
                     .agg(F.min_by("product_id", "listing_id").alias("product_id")))
    mapping = first_listing.join(products.select("product_id", "is_storable"), "product_id", "left").select(
        "instance_id", "sku", "product_id", F.lit(True).alias("listed"),
        F.coalesce("is_storable", F.lit(False)).alias("storable"))
    book = (balances_at_runs(moves, runs).where(F.col("bucket").isin(*AUDIT_BUCKETS))
            .groupBy("run_id", "product_id").pivot("bucket", list(AUDIT_BUCKETS)).agg(F.first("on_hand")))
    book = book.select("run_id", "product_id", *[F.col(b).alias(f"b_{b}") for b in AUDIT_BUCKETS])
    j = skus.join(mapping, ["instance_id", "sku"], "left").join(book, ["run_id", "product_id"], "left")
    zero = F.lit(0).cast(MONEY)
    not_returned = F.col("in_snapshot").isNull()
    unmapped = F.col("listed").isNull() | F.col("product_id").isNull() | ~F.col("storable")
    cols = {}
    for b in AUDIT_BUCKETS:
        r = F.col(f"r_{b}").cast(MONEY)
        bk = F.when(unmapped & ~not_returned, zero).otherwise(F.coalesce(F.col(f"b_{b}"), zero))
        d = F.when(not_returned, zero).otherwise(r - bk)
        cols[b] = (r, bk, d)
    any_diff = F.lit(False)
    non_transit_diff = F.lit(False)
    for b in AUDIT_BUCKETS:
        nz = F.round(cols[b][2], 2) != 0
        any_diff = any_diff | nz
        if b != "transit":
            non_transit_diff = non_transit_diff | nz
    status = (F.when(not_returned, "not_returned").when(unmapped, "unmapped")
              .when(~any_diff, "matched").otherwise("mismatch"))
    severity = (F.when(status == "not_returned", "warning").when(status == "unmapped", "critical")
                .when(status == "matched", "info")
                .when(non_transit_diff, "critical").otherwise("warning"))
    return j.select(
        "run_id", "instance_id", "sku",
        *[cols[b][0].cast(MONEY).alias(f"remote_{b}") for b in AUDIT_BUCKETS],
        *[cols[b][1].cast(MONEY).alias(f"book_{b}") for b in AUDIT_BUCKETS],
        *[cols[b][2].cast(MONEY).alias(f"diff_{b}") for b in AUDIT_BUCKETS],
        status.alias("status"), severity.alias("severity"))


def summarise_audit(lines: DataFrame) -> DataFrame:
    """Counts per audit run."""
    st = F.col("status")
    agg = lines.groupBy("run_id", "instance_id").agg(
        F.count(F.lit(1)).alias("checked"), F.count(F.when(st == "matched", 1)).alias("matched"),
        F.count(F.when(st == "mismatch", 1)).alias("mismatch"), F.count(F.when(st == "unmapped", 1)).alias("unmapped"),
        F.count(F.when(st == "not_returned", 1)).alias("not_returned"),
        F.count(F.when(F.col("severity") == "critical", 1)).alias("critical"))
    return agg.select("run_id", "instance_id", *[F.col(c).cast("bigint").alias(c) for c in ("checked", "matched")],
                      (F.col("checked") - F.col("matched")).cast("bigint").alias("issues"),
                      *[F.col(c).cast("bigint").alias(c) for c in ("mismatch", "unmapped", "not_returned", "critical")])


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def stock_balances(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return balances(read_table(spark, base, "stock_moves"), as_of)


def inventory_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return snapshot(read_table(spark, base, "inventory_pages"))


def rejected_runs(spark: SparkSession, base: str) -> DataFrame:
    return run_verdicts(read_table(spark, base, "inventory_pages")).where(~F.col("accepted"))


def _audit(spark: SparkSession, base: str) -> DataFrame:
    return audit(read_table(spark, base, "inventory_pages"), read_table(spark, base, "listings"),
                 read_table(spark, base, "products"), read_table(spark, base, "stock_moves"))


def inventory_audit(spark: SparkSession, base: str) -> DataFrame:
    return _audit(spark, base)


def audit_summary(spark: SparkSession, base: str) -> DataFrame:
    return summarise_audit(_audit(spark, base))
