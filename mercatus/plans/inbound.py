"""Inbound shipments to the marketplace warehouse: dispatch, receiving and progress.

The seller dispatches shipment lines (``inbound_lines``); the marketplace
reports cumulative received counts per shipment item in successive polls
(``receiving_polls``). The jobs here match poll items to dispatched lines,
turn cumulative counts into stock moves from transit to received, list
open discrepancies and summarise each shipment's progress.

Receiving rule, per mapped line over accepted polls in poll order, with
d = dispatched, r = received in this poll and p = received in the previous
poll: a count is accepted when p <= r <= d; processed is the running
maximum of accepted counts and each increase is a move. Overages and
decreases therefore never move stock; they surface as discrepancies.
All per-line sequences are windows partitioned by (shipment, sku), whose
size is the number of polls of one shipment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.functions.text import strip_text
from mercatus.session import checkpointed
from mercatus.sources.tables import read_table

SHIPMENT_KEY = ["instance_id", "shipment_id"]
LINE_KEY = ["instance_id", "shipment_id", "sku"]
POLL_KEY = ["instance_id", "shipment_id", "poll_no"]

# Shipment statuses after which nothing more will be received.
TERMINAL_STATUSES = ("ABANDONED", "CANCELLED", "CLOSED", "DELETED")


def first_listings(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Per (instance, trimmed sku): the first listing's product and whether it is storable."""
    first = (listings.groupBy("instance_id", strip_text("sku").alias("sku"))
             .agg(F.min_by("product_id", "listing_id").alias("listing_product_id")))
    return first.join(products.select(F.col("product_id").alias("listing_product_id"),
                                      F.col("is_storable").alias("listing_storable")), "listing_product_id", "left")


def shipment_lines(lines: DataFrame, listings: DataFrame, products: DataFrame) -> DataFrame:
    """Per (shipment, trimmed sku): line count, FNSKU, dispatched quantity and storability."""
    lp = first_listings(listings, products)
    prod = products.select("product_id", "is_storable")
    l = (lines.withColumn("sku", strip_text("sku")).join(prod, "product_id", "left")
         .join(lp, ["instance_id", "sku"], "left"))
    storable = F.coalesce(F.when(F.col("product_id").isNotNull(), F.col("is_storable")), F.col("listing_storable"),
                          F.lit(False))
    return l.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("line_count"), F.first(strip_text("fnsku")).alias("line_fnsku"),
        F.sum("quantity_dispatched").alias("dispatched"), F.min(storable).alias("storable"))


def distinct_polls(polls: DataFrame) -> DataFrame:
    return polls.dropDuplicates(POLL_KEY)


def poll_items(polls: DataFrame) -> DataFrame:
    """Items of distinct polls with the poll's rejection flag."""
    p = distinct_polls(polls)
    it = F.col("it")
    items = p.select(*POLL_KEY, "shipment_status", F.explode_outer("items").alias("it"))
    bad = (F.coalesce(it["QuantityShipped"] < 0, F.lit(False)) | F.coalesce(it["QuantityReceived"] < 0, F.lit(False))
           | F.coalesce(it["QuantityInCase"] < 0, F.lit(False))
           | (it.isNotNull() & (F.length(F.coalesce(strip_text(it["SellerSKU"]), F.lit(""))) == 0))
           | (it.isNotNull() & ~F.coalesce(it["ShipmentId"] == F.col("shipment_id"), F.lit(False))))
    w = Window.partitionBy(*POLL_KEY)
    return items.select(*POLL_KEY, "shipment_status", strip_text(it["SellerSKU"]).alias("sku"),
                        strip_text(it["FulfillmentNetworkSKU"]).alias("fnsku"),
                        it["QuantityShipped"].alias("shipped"), it["QuantityReceived"].alias("received"),
                        F.max(bad).over(w).alias("rejected"), it.isNull().alias("no_item"))


def match_items(polls: DataFrame, lines: DataFrame, listings: DataFrame, products: DataFrame) -> DataFrame:
    """One row per poll and SKU (poll items and shipment lines) with a match status."""
    items = poll_items(polls)
    per_sku = (items.where(~F.col("no_item")).groupBy(*POLL_KEY, "sku").agg(
        F.sum("received").alias("received"), F.sum("shipped").alias("shipped"),
        F.collect_set(F.when(F.length(F.col("fnsku")) > 0, F.col("fnsku"))).alias("fnskus")))
    poll_info = items.groupBy(*POLL_KEY).agg(F.first("shipment_status").alias("shipment_status"),
                                            F.max("rejected").alias("rejected"))
    sl = shipment_lines(lines, listings, products)
    line_skus = poll_info.join(sl.select(*LINE_KEY), SHIPMENT_KEY).select(*POLL_KEY, "sku")
    keys = per_sku.select(*POLL_KEY, "sku").unionByName(line_skus).distinct()
    j = (keys.join(poll_info, POLL_KEY).join(per_sku, POLL_KEY + ["sku"], "left")
         .join(sl, LINE_KEY, "left"))
    in_poll = F.col("received").isNotNull() | F.col("shipped").isNotNull() | F.col("fnskus").isNotNull()
    fnsku_ok = F.col("line_fnsku").isNull() | F.forall(F.coalesce("fnskus", F.array()),
                                                       lambda f: f == F.col("line_fnsku"))
    mapped = in_poll & (F.col("line_count") == 1) & fnsku_ok & F.coalesce("storable", F.lit(False))
    status = (F.when(F.col("rejected"), "rejected").when(mapped, "mapped")
              .when(~in_poll & F.col("line_count").isNotNull(), "missing").otherwise("unmapped"))
    return j.select(*POLL_KEY, "sku", F.col("received").cast("bigint").alias("received"),
                    F.col("shipped").cast("bigint").alias("shipped"),
                    F.col("dispatched").cast("bigint").alias("dispatched"), status.alias("status"),
                    "shipment_status")


def _mapped_series(matched: DataFrame) -> DataFrame:
    """Mapped rows of accepted polls with d, r, p, accepted and processed."""
    m = matched.where(F.col("status") == "mapped")
    w = Window.partitionBy(*LINE_KEY).orderBy("poll_no")
    d, r = F.col("dispatched"), F.coalesce(F.col("received"), F.lit(0))
    m = m.withColumn("r", r).withColumn("p", F.coalesce(F.lag("r").over(w), F.lit(0)))
    accepted = F.when((F.col("p") <= F.col("r")) & (F.col("r") <= d), F.col("r")).otherwise(F.lit(0))
    m = m.withColumn("accepted", accepted)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    m = m.withColumn("processed", F.max("accepted").over(running))
    return m.withColumn("delta", F.col("processed") - F.coalesce(F.lag("processed").over(w), F.lit(0)))


def deltas(matched: DataFrame) -> DataFrame:
    """Transit-to-received moves: one row per mapped line and poll with a positive increase."""
    s = _mapped_series(matched).where(F.col("delta") > 0)
    return s.select(*LINE_KEY, "poll_no", F.col("processed").cast("bigint").alias("processed"),
                    F.col("delta").cast("bigint").alias("delta"))


def discrepancies(matched: DataFrame) -> DataFrame:
    """Open discrepancies per shipment, SKU and type from the latest poll where positive."""
    s = _mapped_series(matched)
    terminal = F.col("shipment_status").isin(*TERMINAL_STATUSES)
    d = F.col("dispatched")
    mapped_types = F.array(
        F.struct(F.lit("overage").alias("type"), (F.col("r") - d).alias("q")),
        F.struct(F.lit("decrease").alias("type"), (F.col("p") - F.col("r")).alias("q")),
        F.struct(F.lit("shipped_mismatch").alias("type"), F.abs(F.col("shipped") - d).alias("q")),
        F.struct(F.lit("shortage").alias("type"), F.when(terminal, d - F.col("r")).alias("q")))
    from_mapped = s.select(*LINE_KEY, "poll_no", F.explode(mapped_types).alias("c"))
    others = matched.where(F.col("status").isin("unmapped", "missing"))
    other_c = F.when(F.col("status") == "unmapped",
                     F.struct(F.lit("unmapped_sku").alias("type"),
                              F.greatest(F.coalesce("received", F.lit(0)), F.coalesce("shipped", F.lit(0))).alias("q"))
                     ).otherwise(F.struct(F.lit("missing_item").alias("type"), d.alias("q")))
    from_others = others.select(*LINE_KEY, "poll_no", other_c.alias("c"))
    cands = from_mapped.unionByName(from_others).select(*LINE_KEY, "poll_no", F.col("c.type").alias("type"),
                                                        F.col("c.q").cast("bigint").alias("quantity"))
    positive = cands.where(F.col("quantity") > 0)
    latest = positive.groupBy(*LINE_KEY, "type").agg(F.max_by(F.struct("quantity", "poll_no"), "poll_no").alias("x"))
    return latest.select(*LINE_KEY, "type", F.col("x.quantity").alias("quantity"), F.col("x.poll_no").alias("poll_no"))


def progress(lines: DataFrame, matched: DataFrame) -> DataFrame:
    """Dispatched, reported, processed and in-transit units and a receiving state per shipment."""
    disp = lines.groupBy(*SHIPMENT_KEY).agg(F.sum("quantity_dispatched").alias("dispatched"))
    last_poll = (matched.groupBy(*SHIPMENT_KEY)
                 .agg(F.max_by("shipment_status", "poll_no").alias("raw_status"),
                      F.max(F.when(F.col("status") != "rejected", F.col("poll_no"))).alias("last_ok_poll")))
    reported = (matched.join(last_poll, SHIPMENT_KEY).where(F.col("poll_no") == F.col("last_ok_poll"))
                .groupBy(*SHIPMENT_KEY).agg(F.sum(F.coalesce("received", F.lit(0))).alias("reported")))
    last_processed = (_mapped_series(matched).groupBy(*LINE_KEY)
                      .agg(F.max_by("processed", "poll_no").alias("processed"))
                      .groupBy(*SHIPMENT_KEY).agg(F.sum("processed").alias("processed")))
    disc = discrepancies(matched).select(*SHIPMENT_KEY).distinct().withColumn("has_disc", F.lit(True))
    j = (disp.join(last_poll, SHIPMENT_KEY, "left").join(reported, SHIPMENT_KEY, "left")
         .join(last_processed, SHIPMENT_KEY, "left").join(disc, SHIPMENT_KEY, "left"))
    processed = F.coalesce("processed", F.lit(0))
    state = (F.when(F.coalesce("has_disc", F.lit(False)), "discrepancy")
             .when(F.col("raw_status").isin(*TERMINAL_STATUSES), "closed")
             .when((processed == F.col("dispatched")) & (processed > 0), "received")
             .when(processed > 0, "partially_received")
             .otherwise(F.coalesce(F.lower("raw_status"), F.lit("waiting"))))
    return j.select(*SHIPMENT_KEY, F.col("dispatched").cast("bigint").alias("dispatched"),
                    F.coalesce("reported", F.lit(0)).cast("bigint").alias("reported"),
                    processed.cast("bigint").alias("processed"),
                    (F.col("dispatched") - processed).cast("bigint").alias("in_transit"), "raw_status",
                    state.alias("state"))


def _line_checks(lines: DataFrame, listings: DataFrame, products: DataFrame) -> DataFrame:
    lp = first_listings(listings, products)
    l = lines.withColumn("tsku", strip_text("sku")).join(
        lp.withColumnRenamed("sku", "tsku").withColumn("listed", F.lit(True)), ["instance_id", "tsku"], "left")
    reason = (F.when(F.col("listed").isNull(), "unknown_sku").when(F.col("listing_product_id").isNull(), "unmapped")
              .when(~F.coalesce("listing_storable", F.lit(False)), "not_storable")
              .when(F.col("quantity_dispatched") <= 0, "bad_quantity"))
    return l.withColumn("reason", reason)


def dispatch(lines: DataFrame, listings: DataFrame, products: DataFrame) -> DataFrame:
    """Warehouse-to-transit moves for shipments whose every line is valid."""
    checked = _line_checks(lines, listings, products)
    bad = checked.where(F.col("reason").isNotNull()).select(*SHIPMENT_KEY).distinct()
    ok = checked.join(bad, SHIPMENT_KEY, "left_anti")
    return ok.select("line_id", *SHIPMENT_KEY, F.col("listing_product_id").alias("product_id"),
                     F.col("quantity_dispatched").cast("bigint").alias("quantity"),
                     F.lit("warehouse").alias("from_bucket"), F.lit("transit").alias("to_bucket"))


def rejected_shipments(lines: DataFrame, listings: DataFrame, products: DataFrame) -> DataFrame:
    """Shipments refused for dispatch, with the sorted reasons of their bad lines."""
    checked = _line_checks(lines, listings, products).where(F.col("reason").isNotNull())
    return checked.groupBy(*SHIPMENT_KEY).agg(F.array_sort(F.collect_set("reason")).alias("reasons"))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def _matched(spark: SparkSession, base: str) -> DataFrame:
    return checkpointed(match_items(read_table(spark, base, "receiving_polls"), read_table(spark, base, "inbound_lines"),
                       read_table(spark, base, "listings"), read_table(spark, base, "products")))


def receiving_item_match(spark: SparkSession, base: str) -> DataFrame:
    return _matched(spark, base).drop("shipment_status")


def receiving_deltas(spark: SparkSession, base: str) -> DataFrame:
    return deltas(_matched(spark, base))


def receiving_discrepancies(spark: SparkSession, base: str) -> DataFrame:
    return discrepancies(_matched(spark, base))


def inbound_progress(spark: SparkSession, base: str) -> DataFrame:
    return progress(read_table(spark, base, "inbound_lines"), _matched(spark, base))


def dispatch_moves(spark: SparkSession, base: str) -> DataFrame:
    return dispatch(read_table(spark, base, "inbound_lines"), read_table(spark, base, "listings"),
                    read_table(spark, base, "products"))
