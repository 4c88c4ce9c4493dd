"""How stock held at the marketplace came to be: its age, and what moved it between inventory runs.

* Aging: units leave first in, first out, so those on hand are the ones that
  arrived last. Arrivals are summed per day of age before they are ordered, so
  a busy product costs one row per day of its history.
* Roll-forward: stock of one run, plus and minus what reports say has moved
  since, against the stock of the next run. What is left is unexplained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.functions.amounts import MONEY, parse_plain_decimal
from mercatus.functions.text import clean_text
from mercatus.functions.timestamps import parse_iso_utc
from mercatus.plans import inbound
from mercatus.plans import reports as R
from mercatus.plans.inventory import DEFAULT_AS_OF, run_verdicts, snapshot
from mercatus.session import checkpointed
from mercatus.sources.tables import read_table

HELD_BUCKETS = ("received", "sellable", "reserved", "unsellable")
# column: last day of age that counts in it
AGE_BANDS = {"units_90": 90, "units_180": 180, "units_365": 365, "units_older": None}

MOVEMENTS = ("received", "returned", "adjusted", "sold", "removed")


# --------------------------------------------------------------------------
# Aging
# --------------------------------------------------------------------------

def aged_stock(moves: DataFrame, products: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Units on hand per account and product by days since they arrived, with their cost.

    Moves between two held buckets neither bring nor take units. Products whose
    departures reach their arrivals have no row. ``value`` is null without a cost.
    """
    end = F.lit(as_of).cast("timestamp")
    held = lambda bucket: F.coalesce(F.col(bucket).isin(*HELD_BUCKETS), F.lit(False))
    quantity = F.when(held("to_bucket"), F.col("quantity"))
    crossing = (moves.where((F.col("state") == "done") & (F.col("done_at") < end) & (held("to_bucket") != held("from_bucket")))
                .select("instance_id", "product_id", "done_at", quantity.alias("arrived"),
                        F.coalesce(quantity, -F.col("quantity")).alias("change"),
                        F.floor((F.unix_micros(end) - F.unix_micros("done_at")) / F.lit(86_400_000_000)).alias("age")))
    product = Window.partitionBy("instance_id", "product_id")
    newer = product.orderBy("age").rowsBetween(Window.unboundedPreceding, -1)
    days = (crossing.groupBy("instance_id", "product_id", "age").agg(F.sum("arrived").alias("arrived"), F.sum("change").alias("change"))
            .select("*", F.sum("change").over(product).alias("on_hand"),
                    F.coalesce(F.sum("arrived").over(newer), F.lit(0)).alias("newer"))
            .where("arrived > 0 AND on_hand > newer")
            .withColumn("units", F.least("arrived", F.col("on_hand") - F.col("newer"))))
    bands, first_day = [], 0
    for name, last_day in AGE_BANDS.items():
        inside = F.col("age") >= first_day if last_day is None else F.col("age").between(first_day, last_day)
        bands.append(F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0)).cast(MONEY).alias(name))
        first_day = (last_day or 0) + 1
    stock = days.groupBy("instance_id", "product_id").agg(
        F.max("on_hand").cast(MONEY).alias("on_hand"), *bands, F.max("age").alias("age"), F.max_by("units", "age").alias("needed"))

    # only the oldest day's arrivals are looked at one by one
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("instance_id", "product_id", "age")]
    arrivals = crossing.where("arrived > 0").groupBy("instance_id", "product_id", "age", "done_at").agg(F.sum("arrived").alias("arrived"))
    oldest = (arrivals.alias("a").join(stock.alias("s"), same).select("s.*", "a.done_at", "a.arrived")
              .withColumn("later", F.coalesce(F.sum("arrived").over(
                  product.orderBy(F.desc("done_at")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .where("later < needed"))
    figures = ["on_hand", *AGE_BANDS]
    costs = products.groupBy("product_id").agg(F.max(F.struct("updated_at", "cost"))["cost"].alias("cost"))
    return (oldest.groupBy("instance_id", "product_id").agg(*[F.first(c).alias(c) for c in figures], F.min("done_at").alias("oldest_at"))
            .join(costs, "product_id", "left")
            .select("instance_id", "product_id", *figures, "oldest_at",
                    F.round(F.col("on_hand") * F.col("cost"), 4).cast(MONEY).alias("value")))


# --------------------------------------------------------------------------
# Roll-forward
# --------------------------------------------------------------------------

def _shipped(rows: DataFrame, report_type: str, quantity: str, kind: str) -> DataFrame:
    """Shipment rows of a report; rows equal in account and all cells count once."""
    content = F.to_json(F.map_from_entries(F.array_sort(F.map_entries("c"))))
    return (R.report_rows(rows, report_type).withColumn("content", content)
            .groupBy("instance_id", "content").agg(F.min(F.struct("file", "row_no")).alias("at"), F.first("c").alias("c"))
            .select("instance_id", F.lit(kind).alias("kind"), F.concat_ws(":", "at.file", "at.row_no").alias("record"),
                    R.cell("sku").alias("sku"), parse_iso_utc(R.cell("shipmentdate")).alias("moved_at"),
                    parse_plain_decimal(R.cell(quantity)).alias("quantity")))


def stock_movements(report_rows: DataFrame, polls: DataFrame, deltas: DataFrame) -> DataFrame:
    """Every reported movement of marketplace stock: instance_id, kind, record, sku, moved_at and quantity.

    ``deltas`` are the newly received units per inbound line and poll. Units
    adjusted carry their sign; unreadable quantities are 0. ``record`` says
    where a movement was reported: an event's key, a file and row, or a
    shipment and poll.
    """
    polled = polls.groupBy(*inbound.POLL_KEY).agg(F.min("polled_at").alias("moved_at"))
    received = deltas.join(polled, inbound.POLL_KEY).select(
        "instance_id", F.lit("received").alias("kind"), F.concat_ws(":", "shipment_id", "poll_no").alias("record"), "sku",
        "moved_at", F.col("delta").alias("quantity"))
    returned = R.import_returns(report_rows).select(
        "instance_id", F.lit("returned").alias("kind"), F.col("return_key").alias("record"), "sku",
        F.col("returned_at").alias("moved_at"), "quantity")
    adjusted = R.import_ledger_events(report_rows).select(
        "instance_id", F.lit("adjusted").alias("kind"), F.col("event_key").alias("record"), "sku",
        F.col("event_at").alias("moved_at"), "quantity")
    sold = _shipped(report_rows, "fulfilled_shipments", "quantityshipped", "sold")
    removed = _shipped(report_rows, "removal_shipments", "shippedquantity", "removed")
    every = received.unionByName(returned).unionByName(adjusted).unionByName(sold).unionByName(removed)
    return every.withColumns({"sku": clean_text("sku"), "quantity": F.coalesce("quantity", F.lit(0)).cast(MONEY)})


def rolled_forward(pages: DataFrame, movements: DataFrame) -> DataFrame:
    """Stock of each accepted inventory run explained from the account's run before it.

    One row per run and SKU with stock in either run or any movement between
    them; an account's first run has none. Movements count from after the
    earlier run up to and including the later. Those without SKU or date are
    left out here, see :func:`unplaced`.
    """
    in_order = Window.partitionBy("instance_id").orderBy("run_at", "run_id")
    runs = checkpointed(run_verdicts(pages).where("accepted").select(
        "instance_id", "run_id", "run_at", F.lag("run_id").over(in_order).alias("previous_run_id"),
        F.lead("run_id").over(in_order).alias("next_run_id")))
    # each run's stock closes it and opens the next
    units = F.col("fulfillable") + F.col("reserved") + F.col("unfulfillable")
    ends = F.array(F.struct(F.lit("closing").alias("kind"), "run_id", "previous_run_id"),
                   F.struct(F.lit("opening").alias("kind"), F.col("next_run_id").alias("run_id"), F.col("run_id").alias("previous_run_id")))
    stock = (snapshot(pages).where(units != 0).select("run_id", "sku", units.alias("quantity"))
             .join(runs, "run_id").select("instance_id", "sku", "quantity", F.inline(ends)))
    # an account's runs are few; each movement belongs to the first one not before it
    times = runs.groupBy("instance_id").agg(
        F.array_sort(F.collect_list(F.struct("run_at", "run_id", "previous_run_id"))).alias("runs"))
    moved = (movements.where("sku IS NOT NULL AND moved_at IS NOT NULL").join(times, "instance_id")
             .withColumn("run", F.get(F.filter("runs", lambda r: r["run_at"] >= F.col("moved_at")), 0))
             .select("instance_id", "sku", "quantity", "kind", "run.run_id", "run.previous_run_id"))

    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("quantity"))), F.lit(0)).cast(MONEY).alias(kind)
    figures = ["opening", *MOVEMENTS, "closing"]
    explained: Column = (F.col("opening") + F.col("received") + F.col("returned") + F.col("adjusted")
                         - F.col("sold") - F.col("removed"))
    return (stock.unionByName(moved).where("run_id IS NOT NULL AND previous_run_id IS NOT NULL")
            .groupBy("instance_id", "run_id", "previous_run_id", "sku").agg(*map(total, figures))
            .withColumn("unexplained", (F.col("closing") - explained).cast(MONEY)))


def unplaced(movements: DataFrame) -> DataFrame:
    """Movements that no roll-forward can count, with the reason."""
    reasons = F.array_compact(F.array(F.when(F.col("sku").isNull(), F.lit("missing_sku")),
                                      F.when(F.col("moved_at").isNull(), F.lit("missing_date"))))
    return movements.withColumn("reasons", reasons).where(F.size("reasons") > 0)


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def _movements(spark: SparkSession, base: str) -> DataFrame:
    return stock_movements(read_table(spark, base, "fba_report_rows"), read_table(spark, base, "receiving_polls"),
                           inbound.receiving_deltas(spark, base))


def stock_aging(spark: SparkSession, base: str) -> DataFrame:
    """How long the units held at the marketplace have been there."""
    return aged_stock(read_table(spark, base, "stock_moves"), read_table(spark, base, "products"))


def stock_rollforward(spark: SparkSession, base: str) -> DataFrame:
    """What moved each SKU's stock from one inventory run to the next."""
    return rolled_forward(read_table(spark, base, "inventory_pages"), _movements(spark, base))


def unplaced_movements(spark: SparkSession, base: str) -> DataFrame:
    """Reported stock movements without a SKU or a readable date."""
    return unplaced(_movements(spark, base))
