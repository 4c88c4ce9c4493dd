"""Outbound feed messages: prices, stock levels and listing documents.

Feeds are built as DataFrames of numbered messages per seller account and
written as one JSON-lines file set per account, partitioned by
``instance_id``. Message numbers follow the SKU order within an account, so
a rerun produces the same file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.functions.text import clean_text, strip_text
from mercatus.operators.numbering import numbered
from mercatus.plans.inventory import balances
from mercatus.plans.orders import load_orders, order_lines
from mercatus.sources.tables import read_table, write_version

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
MAX_IMAGES = 9
OTHER_CARRIER = "Other"


def _numbered(df: DataFrame) -> DataFrame:
    return numbered(df, "instance_id", ["sku", "listing_id"], "message_id")


def money_text(c: Column) -> Column:
    """Amount rounded half-up to two decimals, '.' as decimal mark, no grouping."""
    return F.round(c, 2).cast("decimal(20,2)").cast("string")


def price_messages(listings: DataFrame, instances: DataFrame) -> DataFrame:
    """Numbered price updates for mapped listings with a non-zero price."""
    inst = F.broadcast(instances.select("instance_id", "currency"))
    l = listings.where(F.col("product_id").isNotNull() & F.col("price").isNotNull() & (F.col("price") != 0))
    df = _numbered(l.join(inst, "instance_id", "left")).withColumn("price_text", money_text(F.col("price")))
    offer = F.struct(F.col("currency").alias("currency"),
                     F.array(F.struct(F.col("price_text").alias("value_with_tax"))).alias("our_price"))
    body = F.to_json(F.array(F.struct(F.lit("replace").alias("op"), F.lit("/attributes/purchasable_offer").alias("path"),
                                      F.array(offer).alias("value"))))
    return df.select("instance_id", "message_id", "sku", "price_text", "currency", body.alias("body"))


def stock_messages(listings: DataFrame, moves: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Numbered sellable quantities of seller-fulfilled listings from warehouse book stock."""
    on_hand = (balances(moves, as_of).where(F.col("bucket") == "warehouse")
               .groupBy("product_id").agg(F.sum("on_hand").alias("on_hand")))
    l = listings.where((F.col("channel") == "MFN") & F.col("product_id").isNotNull())
    df = _numbered(l.join(on_hand, "product_id", "left"))
    qty = F.greatest(F.lit(0), F.coalesce(F.col("on_hand"), F.lit(0)).cast("bigint"))
    body = F.to_json(F.array(F.struct(F.lit("replace").alias("op"), F.lit("/attributes/fulfillment_availability")
                                      .alias("path"), F.array(F.struct(qty.alias("quantity"))).alias("value"))))
    return df.select("instance_id", "message_id", "sku", qty.alias("quantity"), body.alias("body"))


def listing_documents(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Listing attribute documents with ERP fallbacks.

    Title falls back to the product name; bullets keep their order, blanks
    dropped; at most nine image URLs (first main, the rest gallery);
    search terms split into a list; barcode falls back to the product's.
    """
    p = products.select("product_id", F.col("name").alias("product_name"),
                        F.col("barcode").alias("product_barcode"))
    l = listings.join(p, "product_id", "left")
    title = F.coalesce(F.nullif(strip_text("title"), F.lit("")), F.col("product_name"))
    bullets = F.filter(F.transform(F.coalesce("bullets", F.array()), lambda b: strip_text(b)),
                       lambda b: F.length(b) > 0)
    images = F.slice(F.filter(F.coalesce("image_urls", F.array()), lambda u: F.length(strip_text(u)) > 0), 1, MAX_IMAGES)
    terms = F.filter(F.split(F.coalesce(strip_text("search_terms"), F.lit("")), r"[,;]\s*|\s+"),
                     lambda t: F.length(t) > 0)
    barcode = F.coalesce(F.nullif(strip_text("barcode"), F.lit("")), F.col("product_barcode"))
    doc = F.struct(
        title.alias("item_name"), F.nullif(strip_text("brand"), F.lit("")).alias("brand"),
        F.lower(strip_text("product_type")).alias("product_type"), F.col("description").alias("product_description"),
        bullets.alias("bullet_point"), F.get(images, 0).alias("main_image"),
        F.slice(images, 2, MAX_IMAGES - 1).alias("other_images"), terms.alias("generic_keyword"),
        barcode.alias("externally_assigned_product_identifier"),
        F.col("barcode_exempt").alias("supplier_declared_has_product_identifier_exemption"),
        F.greatest("list_price", "price").cast("string").alias("list_price"))
    df = _numbered(l)
    return df.select("instance_id", "message_id", "sku", F.to_json(doc).alias("document"))


def shipment_confirmations(orders: DataFrame, lines: DataFrame, tracking: DataFrame) -> DataFrame:
    """One numbered message per seller-fulfilled order with a tracking number, with all its lines.

    Of several numbers for an order the latest shipment's counts. Cancelled
    orders get no message; a blank carrier becomes ``Other``.
    """
    sent = (tracking.select("instance_id", strip_text("order_id").alias("order_id"), "shipped_at",
                            clean_text("tracking_number").alias("tracking_number"),
                            F.coalesce(clean_text("carrier"), F.lit(OTHER_CARRIER)).alias("carrier"))
            .where("tracking_number IS NOT NULL").groupBy("instance_id", "order_id")
            .agg(F.max(F.struct("shipped_at", "tracking_number", "carrier")).alias("sent")))
    items = (lines.where("order_item_id IS NOT NULL").groupBy("instance_id", "order_id")
             .agg(F.sort_array(F.collect_list(F.struct("order_item_id", "quantity"))).alias("items")))
    own = orders.where((F.col("channel") == "MFN") & ~F.col("status").eqNullSafe("Canceled"))
    messages = (own.select("instance_id", "order_id").join(sent, ["instance_id", "order_id"])
                .join(items, ["instance_id", "order_id"]))
    return (numbered(messages, "instance_id", ["order_id"], "message_id")
            .select("instance_id", "message_id", "order_id", "sent.*", "items"))


def write_feed_files(messages: DataFrame, path: str, version: str) -> str:
    """One JSON-lines file set per seller account, as a new version of ``path``."""
    ordered = messages.repartition("instance_id").sortWithinPartitions("message_id")
    return write_version(ordered, path, version, "instance_id", fmt="json")


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def price_feed(spark: SparkSession, base: str) -> DataFrame:
    return price_messages(read_table(spark, base, "listings"), read_table(spark, base, "instances")).drop("body")


def stock_feed(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return stock_messages(read_table(spark, base, "listings"), read_table(spark, base, "stock_moves"), as_of) \
        .drop("body")


def listing_feed(spark: SparkSession, base: str) -> DataFrame:
    return listing_documents(read_table(spark, base, "listings"), read_table(spark, base, "products"))


def fulfillment_feed(spark: SparkSession, base: str) -> DataFrame:
    return shipment_confirmations(load_orders(spark, base), order_lines(read_table(spark, base, "marketplace_orders")),
                                  read_table(spark, base, "seller_records").where("kind = 'tracking'"))
