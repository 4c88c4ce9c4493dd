"""Money that buyers were charged but settlements never paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.functions.amounts import MONEY
from mercatus.plans.orders import load_orders, order_lines
from mercatus.plans.settlements import import_settlements
from mercatus.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
SHIPPED = ("Shipped", "PartiallyShipped", "InvoiceUnconfirmed")
ORDER = ["instance_id", "order_id"]


def check_cash(orders: DataFrame, lines: DataFrame, settled: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What each shipped order's buyer was charged against what its settlement lines sum up to.

    Only settlement lines in the order's currency count; the others, and those
    without a currency, are counted in ``foreign_lines``. An order is
    ``unsettled`` without a sale line, else ``matched``, ``short`` or ``over``.
    """
    now = F.lit(as_of).cast("timestamp")
    shipped = (orders.where(F.col("status").isin(*SHIPPED) & (F.col("purchased_at") < now))
               .select(*ORDER, "currency", "purchased_at"))
    charged = lines.groupBy(*ORDER).agg(F.sum("price").alias("charged"))
    amount = lambda *categories: F.sum(F.when(F.col("category").isin(*categories), F.col("amount")))
    # one row for each order and currency, before anything is joined
    paid = settled.where("order_id IS NOT NULL").groupBy(*ORDER, F.col("currency").alias("paid_in")).agg(
        amount("sale").alias("sales"), amount("refund").alias("refunds"),
        amount("fba_fee", "marketplace_fee").alias("fees"), F.sum("amount").alias("net"),
        F.count(F.when(F.col("category") == "sale", 1)).alias("sale_lines"), F.count("*").alias("n_lines"))
    own = F.coalesce(F.col("paid_in") == F.col("currency"), F.lit(False))
    money = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY)
    sums = (shipped.join(paid, ORDER, "left").groupBy(*ORDER, "currency", "purchased_at").agg(
        *[money(F.sum(F.when(own, F.col(c)))).alias(c) for c in ("sales", "refunds", "fees", "net")],
        F.coalesce(F.sum(F.when(own, F.col("sale_lines"))), F.lit(0)).alias("sale_lines"),
        F.coalesce(F.sum(F.when(~own, F.col("n_lines"))), F.lit(0)).alias("foreign_lines")))
    difference = (F.col("sales") - F.col("charged")).cast(MONEY)
    state = (F.when(F.col("sale_lines") == 0, "unsettled").when(difference == 0, "matched")
             .when(difference < 0, "short").otherwise("over"))
    age = F.floor((F.unix_micros(now) - F.unix_micros("purchased_at")) / F.lit(86_400_000_000))
    return (sums.join(charged, ORDER, "left").withColumn("charged", money(F.col("charged")))
            .select(*ORDER, "currency", "charged", "sales", "refunds", "fees", "net", difference.alias("difference"),
                    "foreign_lines", age.cast("bigint").alias("age_days"), state.alias("state")))


def order_cash_check(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cash check of every shipped order in a folder of landed tables."""
    return check_cash(load_orders(spark, base), order_lines(read_table(spark, base, "marketplace_orders")),
                      import_settlements(read_table(spark, base, "settlement_rows")), as_of)
