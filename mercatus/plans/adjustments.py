"""Stock moves proposed from warehouse ledger adjustments.

Under the ``event_moves`` stock policy of a seller account, each lost,
damaged, destroyed or found adjustment becomes one stock move between
marketplace buckets, once: an event whose move is already in the ERP
(``origin`` = event key) is skipped. Routes: lost is sellable to disposal,
damaged is sellable to unsellable, destroyed is unsellable to disposal,
and found reverses the single earlier loss it is linked to (disposal back
to sellable).

A move needs stock in its source bucket. Requests on the same (account,
product, source bucket) are taken in event order and accepted while their
running total fits the book stock, so concurrent requests never overdraw
a bucket; a refused request waits for review rather than being resized.
The running total is a window over one product's requests in one bucket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.functions.amounts import MONEY
from mercatus.functions.text import strip_text
from mercatus.plans import reports as R
from mercatus.plans.inventory import balances
from mercatus.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

# Ledger category and the bucket route of its move.
ROUTES = {
    "lost": ("sellable", "disposal"),
    "damaged": ("sellable", "unsellable"),
    "destroyed": ("unsellable", "disposal"),
    "found": ("disposal", "sellable"),
}


def propose_moves(events: DataFrame, found_links: DataFrame, resolution: DataFrame, instances: DataFrame,
                  moves: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Proposed or held move per adjustment event of event-moves accounts."""
    policy = F.broadcast(instances.where(F.col("stock_policy") == "event_moves").select("instance_id"))
    routes = F.create_map(*[x for cat, (a, b) in ROUTES.items()
                            for x in (F.lit(cat), F.struct(F.lit(a).alias("src"), F.lit(b).alias("dst")))])
    ev = (events.where(F.col("category").isin(*ROUTES)).join(policy, "instance_id", "left_semi")
          .withColumn("route", routes[F.col("category")]))
    ev = ev.join(resolution.where(F.col("kind") == "ledger").select(F.col("event_key"), "product_id"),
                 "event_key", "left")
    ev = ev.join(found_links.select("event_key", "link_status"), "event_key", "left")
    applied = (moves.where(F.col("origin").isNotNull() & (F.col("state") == "done"))
               .select(F.col("origin").alias("event_key")).distinct())
    ev = ev.join(applied, "event_key", "left_anti")
    stock = balances(moves, as_of).select("instance_id", "product_id", F.col("bucket").alias("src"), "on_hand")
    req = ev.select("event_key", "instance_id", "product_id", "event_at", "category", "link_status",
                    F.col("route.src").alias("src"), F.col("route.dst").alias("dst"),
                    F.abs(F.col("quantity")).cast(MONEY).alias("quantity"))
    blocked = (F.when(F.col("product_id").isNull(), "unmapped")
               .when((F.col("category") == "found") & ~F.coalesce(F.col("link_status") == "linked", F.lit(False)),
                     "loss_not_linked")
               .when(F.coalesce(F.col("quantity"), F.lit(0)) <= 0, "no_quantity"))
    req = req.withColumn("blocked", blocked)
    eligible = req.where(F.col("blocked").isNull()).join(stock, ["instance_id", "product_id", "src"], "left")
    w = (Window.partitionBy("instance_id", "product_id", "src").orderBy("event_at", "event_key")
         .rowsBetween(Window.unboundedPreceding, 0))
    eligible = eligible.withColumn("running", F.sum("quantity").over(w))
    fits = F.col("running") <= F.coalesce(F.col("on_hand"), F.lit(0))
    eligible = eligible.withColumn("blocked", F.when(~fits, F.lit("insufficient_stock")))
    out = eligible.drop("running", "on_hand").unionByName(req.where(F.col("blocked").isNotNull()))
    state = F.when(F.col("blocked").isNull(), "proposed").otherwise("review")
    return out.select("event_key", "instance_id", "product_id", "category", F.col("src").alias("from_bucket"),
                      F.col("dst").alias("to_bucket"), "quantity", state.alias("state"), F.col("blocked").alias("reason"))


def adjustment_moves(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    rows = R.canonical_rows(read_table(spark, base, "fba_report_rows"))
    events = R.import_ledger_events(rows)
    resolution = R.resolve_products(R._events_for_resolution(rows), rows, read_table(spark, base, "listings"),
                                    read_table(spark, base, "inventory_pages"))
    return propose_moves(events, R.link_found_to_lost(events), resolution, read_table(spark, base, "instances"),
                         read_table(spark, base, "stock_moves"), as_of)


# --------------------------------------------------------------------------
# Removals: moves to removal transit and disposal audit
# --------------------------------------------------------------------------

def _source_bucket(disposition: str) -> Column:
    d = F.lower(F.coalesce(F.col(disposition), F.lit("")))
    return F.when(d == "sellable", "sellable").when(d.isin("unsellable", "customer damaged", "carrier damaged",
                                                           "defective", "damaged", "expired"), "unsellable")


def _line_products(listings: DataFrame) -> DataFrame:
    return (listings.groupBy("instance_id", strip_text("sku").alias("sku"))
            .agg(F.min_by("product_id", "listing_id").alias("product_id")))


def _moved_so_far(moves: DataFrame, to_bucket: str) -> DataFrame:
    """Units already moved per removal line reference (origin 'removal:<order>:<sku>')."""
    return (moves.where((F.col("state") == "done") & (F.col("to_bucket") == to_bucket) & F.col("origin").isNotNull())
            .groupBy(F.col("origin").alias("ref")).agg(F.sum("quantity").alias("moved")))


def _line_ref() -> Column:
    return F.concat_ws(":", F.lit("removal"), F.col("removal_id"), F.coalesce(F.col("sku"), F.lit("")))


def removal_transit_moves(lines: DataFrame, listings: DataFrame, moves: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Moves of newly shipped removal units to removal transit, or the reason they are held.

    Per removal line: quantity = shipped minus units already moved for it.
    Held, in order: not a return, unmapped, above requested, unknown
    disposition, above the book stock of the source bucket.
    """
    stock = balances(moves, as_of).select("instance_id", "product_id", F.col("bucket").alias("src"), "on_hand")
    l = (lines.join(_line_products(listings), ["instance_id", "sku"], "left")
         .withColumn("ref", _line_ref()).withColumn("src", _source_bucket("disposition"))
         .join(_moved_so_far(moves, "removal_transit"), "ref", "left")
         .join(stock, ["instance_id", "product_id", "src"], "left"))
    qty = F.greatest(F.col("shipped") - F.coalesce("moved", F.lit(0)), F.lit(0)).cast(MONEY)
    l = l.withColumn("quantity", qty).where(F.col("quantity") > 0)
    reason = (F.when(F.col("removal_type") != "return_to_address", "not_return")
              .when(F.col("product_id").isNull(), "unmapped")
              .when(F.col("shipped") > F.col("requested"), "above_requested")
              .when(F.col("src").isNull(), "unknown_disposition")
              .when(F.col("quantity") > F.coalesce("on_hand", F.lit(0)), "above_stock"))
    return l.select("instance_id", "removal_id", "sku", "product_id", F.col("src").alias("from_bucket"),
                    F.lit("removal_transit").alias("to_bucket"), "quantity", "ref",
                    F.when(reason.isNull(), "proposed").otherwise("review").alias("state"), reason.alias("reason"))


def audit_disposals(lines: DataFrame, listings: DataFrame, moves: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Flags for disposed removal units; never moves stock.

    Flags, first that holds: unmapped, above requested, unknown
    disposition, disposed above the book stock of the source bucket.
    """
    stock = balances(moves, as_of).select("instance_id", "product_id", F.col("bucket").alias("src"), "on_hand")
    l = (lines.where(F.col("disposed") > 0).join(_line_products(listings), ["instance_id", "sku"], "left")
         .withColumn("src", _source_bucket("disposition")).join(stock, ["instance_id", "product_id", "src"], "left"))
    flag = (F.when(F.col("product_id").isNull(), "unmapped")
            .when(F.col("disposed") > F.col("requested"), "above_requested")
            .when(F.col("src").isNull(), "unknown_disposition")
            .when(F.col("disposed") > F.coalesce("on_hand", F.lit(0)), "above_stock")
            .otherwise("ok"))
    return l.select("instance_id", "removal_id", "sku", "fnsku", "disposition", "product_id", "requested", "disposed",
                    F.coalesce("on_hand", F.lit(0)).cast(MONEY).alias("book_stock"), flag.alias("flag"))


def removal_moves(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lines = R.import_removal_lines(read_table(spark, base, "fba_report_rows"))
    return removal_transit_moves(lines, read_table(spark, base, "listings"), read_table(spark, base, "stock_moves"),
                                 as_of)


def disposal_audit(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lines = R.import_removal_lines(read_table(spark, base, "fba_report_rows"))
    return audit_disposals(lines, read_table(spark, base, "listings"), read_table(spark, base, "stock_moves"), as_of)
