"""Units the marketplace lost or damaged and neither found again nor paid for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.functions.amounts import MONEY
from mercatus.plans import reports as R
from mercatus.plans.matching import link_originals
from mercatus.session import checkpointed
from mercatus.sources.tables import read_table

EVENTS = ("lost", "damaged", "found")
PAID = ("lost_inventory", "damaged_inventory")


def loss_records(rows: DataFrame, listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Every event and reimbursement that bears on losses: kind, event_key, instance_id, listing_id, category, units.

    Reversals count where they take back a payment for a loss. ``listing_id`` is
    null where the identifiers name no single listing.
    """
    events = R.import_ledger_events(rows).where(F.col("category").isin(*EVENTS)).select(
        F.lit("ledger").alias("kind"), "event_key", "instance_id", "sku", "fnsku", "asin", "category",
        F.abs(F.coalesce("quantity", F.lit(0))).alias("units"))
    paid = checkpointed(R.merge_reimbursements(R.reimbursement_rows(rows)))
    losses = paid.where(F.col("class").isin(*PAID))
    taken_back = (link_originals(paid).where("link_status = 'linked'")
                  .join(losses.select(F.col("reimbursement_key").alias("original_key")), "original_key", "left_semi")
                  .join(paid.where(F.col("class") == "reversal"), "reimbursement_key"))
    units = F.coalesce("quantity_total", F.coalesce("quantity_cash", F.lit(0)) + F.coalesce("quantity_inventory", F.lit(0)))
    payments = losses.unionByName(taken_back.select(*losses.columns)).select(
        F.lit("reimbursements").alias("kind"), F.col("reimbursement_key").alias("event_key"), "instance_id", "sku", "fnsku",
        "asin", F.lit("reimbursed").alias("category"), units.alias("units"))
    records = events.unionByName(payments)
    resolved = R.resolve_products(records, rows, listings, pages).select("kind", "event_key", "listing_id")
    return (records.join(resolved, ["kind", "event_key"], "left")
            .select("kind", "event_key", "instance_id", "listing_id", "category", F.col("units").cast(MONEY).alias("units")))


def open_losses(records: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listing with a loss: units lost, damaged, found and reimbursed, what is still open, and its value."""
    total = lambda c: F.coalesce(F.sum(F.when(F.col("category") == c, F.col("units"))), F.lit(0)).cast(MONEY).alias(c)
    sums = (records.where("listing_id IS NOT NULL").groupBy("listing_id")
            .agg(*[total(c) for c in (*EVENTS, "reimbursed")],
                 F.max(F.col("category").isin("lost", "damaged")).alias("has_loss")).where("has_loss"))
    units = F.greatest(F.col("lost") + F.col("damaged") - F.col("found") - F.col("reimbursed"), F.lit(0)).cast(MONEY)
    return (sums.join(listings.select("listing_id", "instance_id", "sku", "price"), "listing_id")
            .withColumn("open_units", units)
            .select("listing_id", "instance_id", "sku", "lost", "damaged", "found", "reimbursed", "open_units",
                    F.round(F.col("open_units") * F.col("price"), 4).cast(MONEY).alias("open_value")))


def _records(spark: SparkSession, base: str) -> DataFrame:
    rows = R.canonical_rows(read_table(spark, base, "fba_report_rows").where(
        F.col("report_type").isin("inventory_ledger", "reimbursements")))
    return loss_records(rows, read_table(spark, base, "listings"), read_table(spark, base, "inventory_pages"))


def unreimbursed_losses(spark: SparkSession, base: str) -> DataFrame:
    return open_losses(_records(spark, base), read_table(spark, base, "listings"))


def losses_without_listing(spark: SparkSession, base: str) -> DataFrame:
    """Events and reimbursements of losses that belong to no single listing, for a person to assign."""
    return _records(spark, base).where("listing_id IS NULL").drop("listing_id")
