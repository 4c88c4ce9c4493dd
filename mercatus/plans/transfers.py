"""Reviewed stock transfers between marketplace buckets, checked against the latest stock audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.functions.text import clean_text, strip_text
from mercatus.plans.inventory import audit, balances, run_verdicts
from mercatus.session import checkpointed
from mercatus.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
# buckets that a transfer may take from, and what it may fill from them
ROUTES = {"received": ("sellable", "reserved", "unsellable"), "sellable": ("reserved", "unsellable"),
          "reserved": ("sellable", "unsellable"), "unsellable": ("sellable", "reserved")}
LARGE_UNITS = 100
LARGE_SHARE = 0.5


def check_transfers(transfers: DataFrame, runs: DataFrame, lines: DataFrame, listings: DataFrame,
                    stock: DataFrame) -> DataFrame:
    """Every transfer with the reasons that speak against it; ``accepted`` if there are none.

    ``runs`` are the verdicts of inventory runs, ``lines`` the audit, ``stock``
    the book stock per bucket. A transfer must answer its account's latest
    complete run, fill a shortage and take from an excess of its SKU there (the
    received bucket isn't audited), and leave no bucket below zero. One of 100
    units or more, or of over half the stock, needs a confirmation. Each
    transfer is checked by itself.
    """
    complete = runs.where("accepted")
    latest = complete.groupBy("instance_id").agg(F.max_by("run_id", F.struct("run_at", "run_id")).alias("latest_run"))
    product = (listings.where("product_id IS NOT NULL").groupBy("instance_id", strip_text("sku").alias("sku"))
               .agg(F.min_by("product_id", "listing_id").alias("product_id")))
    source, target = F.split_part("action", F.lit("_to_"), F.lit(1)), F.split_part("action", F.lit("_to_"), F.lit(2))
    known = F.lit(False)
    for bucket, fills in ROUTES.items():
        known = known | ((source == bucket) & target.isin(*fills))
    t = (transfers.select("record_id", "instance_id", "run_id", strip_text("sku").alias("sku"), "action", "quantity",
                          "reason", "large_confirmed")
         .withColumns({"source": source, "target": target, "known": F.coalesce(known, F.lit(False))})
         .join(latest, "instance_id", "left")
         .join(complete.select("run_id", F.lit(True).alias("complete")).distinct(), "run_id", "left")
         .join(lines.select("run_id", "instance_id", "sku", "status", "diff_sellable", "diff_reserved",
                            "diff_unsellable"), ["run_id", "instance_id", "sku"], "left")
         .join(product, ["instance_id", "sku"], "left")
         .join(stock.select("instance_id", "product_id", F.col("bucket").alias("source"), "on_hand"),
               ["instance_id", "product_id", "source"], "left")
         .withColumn("available", F.coalesce("on_hand", F.lit(0))))

    def difference(bucket: str) -> Column:
        value = F.lit(None)
        for name in ("sellable", "reserved", "unsellable"):
            value = F.when(F.col(bucket) == name, F.col(f"diff_{name}")).otherwise(value)
        return F.coalesce(value, F.lit(0))

    quantity = F.col("quantity")
    positive = F.coalesce(quantity > 0, F.lit(False))
    judged = F.col("known") & positive
    large = (quantity >= LARGE_UNITS) | (quantity > F.col("available") * LARGE_SHARE)
    reasons = {
        "run_incomplete": F.col("complete").isNull(),
        "newer_run": F.col("complete") & (F.col("run_id") != F.col("latest_run")),
        "no_mismatch": F.coalesce(F.col("status") != "mismatch", F.lit(True)),
        "no_reason": clean_text("reason").isNull(),
        "unknown_action": ~F.col("known"),
        "quantity_not_positive": ~positive,
        "exceeds_shortage": judged & (quantity > difference("target")),
        "exceeds_excess": judged & (F.col("source") != "received") & (quantity > -difference("source")),
        "exceeds_stock": judged & (quantity > F.col("available")),
        "large_unconfirmed": judged & large & ~F.coalesce("large_confirmed", F.lit(False)),
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in reasons.items()]))
    return t.select("record_id", "instance_id", "run_id", "sku", "product_id", "action", "quantity", "available",
                    found.alias("reasons"), (F.size(found) == 0).alias("accepted"))


def transfer_checks(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Checks of every reviewed transfer among the folder's ``seller_records``."""
    pages, listings = read_table(spark, base, "inventory_pages"), read_table(spark, base, "listings")
    moves = read_table(spark, base, "stock_moves")
    lines = checkpointed(audit(pages, listings, read_table(spark, base, "products"), moves))
    transfers = read_table(spark, base, "seller_records").where("kind = 'transfer'")
    return check_transfers(transfers, run_verdicts(pages), lines, listings, balances(moves, as_of))
