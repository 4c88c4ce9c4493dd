"""Units that come back from the marketplace, booked in at the seller's warehouse.

A package of a removal holds one or more reported shipment rows per product.
What the warehouse counts is dealt out to them in the order they were shipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.functions.amounts import MONEY
from mercatus.functions.text import clean_text, strip_text
from mercatus.operators.latest import latest_per_key
from mercatus.operators.overlap import dealt_out
from mercatus.plans import reports as R
from mercatus.sources.tables import read_table

PACKAGE = ["instance_id", "removal_id", "tracking_number", "product_id"]


def expected_units(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Every distinct removal shipment row with its package and product."""
    shipments = latest_per_key(R.removal_shipment_rows(rows), ["shipment_key"], list(R.ROW_ORDER))
    products = (listings.groupBy("instance_id", strip_text("sku").alias("sku"))
                .agg(F.min_by("product_id", "listing_id").alias("product_id")))
    return (shipments.join(products, ["instance_id", "sku"], "left")
            .select("shipment_key", *PACKAGE, "sku", "shipped_at", "shipped"))


def allocated(expected: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per shipment row with the units received for it, and one per receipt with units nobody shipped.

    ``state`` is received, partially_received, not_received or, for receipts
    beyond all that was shipped in their package, surplus; these have a
    ``record_id`` and no shipment_key. Blank tracking numbers name the one
    package of a removal without a number. Products that no listing maps can't
    be received. Receipts without a positive quantity count for nothing.
    """
    package = lambda df: (df.withColumn("tracking_number", F.coalesce(clean_text("tracking_number"), F.lit("")))
                          .where(F.col("product_id").isNotNull() & F.col("removal_id").isNotNull()))
    demand = package(expected).select(*PACKAGE, F.col("shipment_key").alias("id"), F.col("shipped_at").alias("place"),
                                      F.col("shipped").alias("amount"))
    supply = package(receipts).select(*PACKAGE, F.col("record_id").cast("string").alias("id"),
                                      F.col("received_at").alias("place"), F.col("quantity").cast(MONEY).alias("amount"))
    met = (dealt_out(demand, supply, PACKAGE)
           .join(receipts.select(F.col("record_id").cast("string").alias("supply_id"), "received_at"), "supply_id"))
    taken = (met.where("demand_id IS NOT NULL").groupBy(F.col("demand_id").alias("shipment_key"))
             .agg(F.sum("amount").alias("received"), F.max("received_at").alias("last_received_at")))
    received = F.coalesce("received", F.lit(0)).cast(MONEY)
    state = (F.when((F.col("shipped") > 0) & (received >= F.col("shipped")), "received")
             .when(received > 0, "partially_received").otherwise("not_received"))
    rows = expected.join(taken, "shipment_key", "left").select(
        "shipment_key", *PACKAGE, "sku", "shipped_at", "shipped", received.alias("received"), "last_received_at",
        state.alias("state"), F.lit(None).cast("string").alias("record_id"))
    surplus = (met.where("demand_id IS NULL").groupBy(*PACKAGE, F.col("supply_id").alias("record_id"))
               .agg(F.sum("amount").cast(MONEY).alias("received"), F.max("received_at").alias("last_received_at"))
               .withColumn("state", F.lit("surplus")))
    return rows.unionByName(surplus, allowMissingColumns=True)


def receipt_allocation(spark: SparkSession, base: str) -> DataFrame:
    receipts = read_table(spark, base, "seller_records").where("kind = 'receipt'")
    return allocated(expected_units(read_table(spark, base, "fba_report_rows"), read_table(spark, base, "listings")), receipts)
