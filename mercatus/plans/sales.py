"""Seller analytics over imported orders: dashboards, rankings and demand.

All figures are computed as of an explicit instant ``as_of`` (never the
clock), over orders purchased before it. Series are zero-filled against a
spine of seller accounts times days or weeks; the spine is built from the
small ``instances`` table, whose size is bounded by the number of seller
accounts, so it is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.functions.amounts import MONEY
from mercatus.functions.text import strip_text
from mercatus.plans.orders import CONFIRMED_STATUSES, load_orders, order_lines, with_order
from mercatus.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def _before(orders: DataFrame, as_of) -> DataFrame:
    return orders.where(F.col("purchased_at") < _ts(as_of))


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _instance_revenue(orders: DataFrame, instances: DataFrame) -> DataFrame:
    """Orders with ``revenue_part`` = total when in the account's currency, else 0."""
    inst = F.broadcast(instances.select("instance_id", F.col("currency").alias("instance_currency")))
    return orders.join(inst, "instance_id").withColumn(
        "revenue_part", F.when(F.col("currency") == F.col("instance_currency"), F.col("total")).otherwise(_zero()))


def daily_series(orders: DataFrame, instances: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Orders and revenue per account and UTC day over ``days`` days before as_of."""
    if not 1 <= days <= 90:
        raise ValueError("days must lie between 1 and 90")
    end_day = F.to_date(_ts(as_of))
    spine = F.broadcast(instances.select("instance_id").distinct()).select(
        "instance_id", F.explode(F.sequence(F.date_sub(end_day, days), F.date_sub(end_day, 1))).alias("day"))
    o = _instance_revenue(_before(orders, as_of), instances).withColumn("day", F.to_date("purchased_at"))
    o = o.where((F.col("day") >= F.date_sub(end_day, days)) & (F.col("day") < end_day))
    agg = o.groupBy("instance_id", "day").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue_part").alias("revenue"))
    return spine.join(agg, ["instance_id", "day"], "left").select(
        "instance_id", "day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", _zero()).cast(MONEY).alias("revenue"))


def weekly_series(orders: DataFrame, instances: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Orders and revenue per account and Monday-based week, the last n weeks before as_of."""
    n = min(days // 7 + 1, 12)
    last_week = F.to_date(F.date_trunc("week", _ts(as_of) - F.expr("INTERVAL 1 MICROSECOND")))
    first_week = F.date_sub(last_week, 7 * (n - 1))
    spine = F.broadcast(instances.select("instance_id").distinct()).select(
        "instance_id", F.explode(F.sequence(first_week, last_week, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    o = _instance_revenue(_before(orders, as_of), instances).withColumn(
        "week_start", F.to_date(F.date_trunc("week", "purchased_at")))
    o = o.where(F.col("week_start") >= first_week)
    agg = o.groupBy("instance_id", "week_start").agg(F.count(F.lit(1)).alias("orders"),
                                                     F.sum("revenue_part").alias("revenue"))
    return spine.join(agg, ["instance_id", "week_start"], "left").select(
        "instance_id", "week_start", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", _zero()).cast(MONEY).alias("revenue"))


def kpis(orders: DataFrame, listings: DataFrame, as_of=DEFAULT_AS_OF, period_days: int = 30) -> DataFrame:
    """Dashboard figures per (account, currency) in one conditional aggregate."""
    o = _before(orders, as_of)
    ts = _ts(as_of)
    in_period = F.col("purchased_at") >= ts - F.expr(f"INTERVAL {int(period_days)} DAYS")
    today = F.col("purchased_at") >= ts - F.expr("INTERVAL 1 DAYS")
    name = F.nullif(strip_text("ship_name"), F.lit(""))
    agg = o.groupBy("instance_id", "currency").agg(
        F.count(F.when(today, 1)).alias("orders_today"),
        F.count(F.when(in_period, 1)).alias("orders_period"),
        F.count(F.lit(1)).alias("orders_all"),
        F.coalesce(F.sum(F.when(in_period, F.col("total"))), _zero()).alias("revenue_period"),
        F.count(F.when(F.col("status") == "Pending", 1)).alias("pending"),
        F.count(F.when(F.col("status") == "Shipped", 1)).alias("shipped"),
        F.count(F.when(F.col("status") == "Canceled", 1)).alias("cancelled"),
        F.count(F.when(F.col("channel") == "AFN", 1)).alias("afn_orders"),
        F.count(F.when(F.col("channel") == "MFN", 1)).alias("mfn_orders"),
        F.countDistinct(name).alias("customers"),
    )
    active = F.col("status") == "active"
    stock = listings.groupBy("instance_id").agg(
        F.count(F.when(active, 1)).alias("active_listings"),
        F.count(F.when(active & (F.col("quantity") > 0) & (F.col("quantity") < 10), 1)).alias("low_stock"),
        F.count(F.when(active & (F.col("quantity") <= 0), 1)).alias("out_of_stock"),
    )
    avg = F.when(F.col("orders_period") > 0,
                 F.round(F.col("revenue_period") / F.col("orders_period"), 4)).otherwise(_zero())
    out = agg.join(stock, "instance_id", "left")
    longs = ["orders_today", "orders_period", "orders_all"]
    return out.select(
        "instance_id", "currency", *[F.col(c).cast("bigint").alias(c) for c in longs],
        F.col("revenue_period").cast(MONEY).alias("revenue_period"), avg.cast(MONEY).alias("avg_order"),
        *[F.col(c).cast("bigint").alias(c) for c in ("pending", "shipped", "cancelled", "afn_orders",
                                                     "mfn_orders", "customers")],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("active_listings", "low_stock", "out_of_stock")])


def top_products_by_units(orders: DataFrame | None, lines: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30,
                          k: int = 10) -> DataFrame:
    """The k best-selling labels by units per account; ties by label (binary order)."""
    ts = _ts(as_of)
    start = ts - F.expr(f"INTERVAL {int(days)} DAYS")
    lw = with_order(lines, orders).where((F.col("purchased_at") >= start) & (F.col("purchased_at") < ts))
    title, sku = F.col("title"), F.col("sku")
    label = (F.when(F.length(title) > 0, title).when(F.length(F.coalesce(sku, F.lit(""))) > 0, sku)
             .otherwise(F.lit("Unknown")))
    units = lw.groupBy("instance_id", label.alias("label")).agg(F.sum("quantity").alias("units"))
    w = Window.partitionBy("instance_id").orderBy(F.col("units").desc(), F.col("label").asc())
    ranked = units.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("instance_id", F.col("rank").cast("int").alias("rank"), "label",
                         F.substring("label", 1, 25).alias("label_short"), F.col("units").cast("bigint").alias("units"))


def best_worst(orders: DataFrame, lines: DataFrame, as_of=DEFAULT_AS_OF, windows=(7, 30)) -> DataFrame:
    """Per account and window: orders, revenue, average order, best and worst SKU by units."""
    ts = _ts(as_of)
    o = _before(orders, as_of)
    ow = (o.withColumn("window_days", F.explode(F.array(*[F.lit(int(w)) for w in windows])))
          .where(F.col("purchased_at") >= ts - F.make_dt_interval(days=F.col("window_days"))))
    head = ow.groupBy("instance_id", "window_days").agg(F.count(F.lit(1)).alias("orders"),
                                                         F.sum("total").alias("revenue"))
    sku = F.nullif(strip_text("sku"), F.lit(""))
    lw = lines.where(sku.isNotNull()).withColumn("sku", sku).join(
        ow.select("instance_id", "order_id", "window_days"), ["instance_id", "order_id"])
    units = lw.groupBy("instance_id", "window_days", "sku").agg(F.sum("quantity").alias("units")).where("units > 0")
    picks = units.groupBy("instance_id", "window_days").agg(
        F.min_by(F.struct("sku", "units"), F.struct(-F.col("units"), F.col("sku"))).alias("best"),
        F.min_by(F.struct("sku", "units"), F.struct(F.col("units"), F.col("sku"))).alias("worst"),
    )
    out = head.join(picks, ["instance_id", "window_days"], "left")
    return out.select(
        "instance_id", F.col("window_days").cast("int").alias("window_days"), F.col("orders").cast("bigint").alias("orders"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.round(F.col("revenue") / F.col("orders"), 4).cast(MONEY).alias("avg_order"),
        F.col("best.sku").alias("best_sku"), F.col("best.units").cast("bigint").alias("best_units"),
        F.col("worst.sku").alias("worst_sku"), F.col("worst.units").cast("bigint").alias("worst_units"))


def status_breakdown(orders: DataFrame) -> DataFrame:
    """Orders per account by status, channel and ship-to country in one pass."""
    dims = F.array(
        F.struct(F.lit("status").alias("dimension"), F.col("status").alias("value")),
        F.struct(F.lit("channel").alias("dimension"), F.col("channel").alias("value")),
        F.struct(F.lit("country").alias("dimension"), F.coalesce("ship_country", F.lit("unknown")).alias("value")))
    exploded = orders.select("instance_id", F.explode(dims).alias("d"))
    return (exploded.groupBy("instance_id", F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("orders")))


# log2 of the distinct values a sketch holds exactly; beyond it the error is about 0.8 %
BUYER_SKETCH = 14


def distinct_buyers(orders: DataFrame) -> DataFrame:
    """Orders and approximate distinct buyers per account and month, from one pass over the orders.

    A theta sketch per group counts up to 16,384 buyers exactly.
    """
    buyer = F.nullif(F.lower(strip_text("ship_name")), F.lit(""))
    month = F.to_date(F.date_trunc("month", "purchased_at"))
    sketch = F.theta_sketch_agg(buyer, BUYER_SKETCH)
    return orders.groupBy("instance_id", month.alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), F.theta_sketch_estimate(sketch).cast("bigint").alias("buyers"))


def demand(orders: DataFrame | None, lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Confirmed units per SKU: last 7 and 30 days and thirteen weekly buckets."""
    ts = _ts(as_of)
    lw = with_order(lines, orders).where(
        F.col("status").isin(*CONFIRMED_STATUSES) & (F.length(F.coalesce("sku", F.lit(""))) > 0)
        & (F.col("purchased_at") >= ts - F.expr("INTERVAL 91 DAYS")) & (F.col("purchased_at") < ts))
    age_days = (F.unix_micros(ts) - F.unix_micros(F.col("purchased_at"))) / F.lit(86400 * 1_000_000)
    bucket = (13 - F.ceil(age_days / 7)).cast("int")
    lw = lw.withColumn("bucket", bucket)
    agg = lw.groupBy("instance_id", "sku").agg(
        F.sum(F.when(F.col("purchased_at") >= ts - F.expr("INTERVAL 7 DAYS"), F.col("quantity")).otherwise(0))
        .alias("units_7d"),
        F.sum(F.when(F.col("purchased_at") >= ts - F.expr("INTERVAL 30 DAYS"), F.col("quantity")).otherwise(0))
        .alias("units_30d"),
        *[F.sum(F.when(F.col("bucket") == i, F.col("quantity")).otherwise(0)).alias(f"w{i}") for i in range(13)],
    )
    weekly = F.array(*[F.col(f"w{i}").cast("bigint") for i in range(13)])
    return agg.select("instance_id", "sku", F.col("units_7d").cast("bigint").alias("units_7d"),
                      F.col("units_30d").cast("bigint").alias("units_30d"), weekly.alias("weekly"),
                      (F.aggregate(weekly, F.lit(0).cast("bigint"), lambda a, x: a + x) / F.lit(91.0))
                      .cast("double").alias("daily_avg"))


def economics(listings: DataFrame, products: DataFrame, units: DataFrame, referral_rate: float = 0.15,
              tax_rate: float = 0.18, fulfillment: float = 50.0, packaging: float = 10.0,
              other: float = 0.0) -> DataFrame:
    """Unit cost, profit, margin, return on cost and tier per priced, costed listing."""
    p = products.where(F.col("cost").isNotNull()).select("product_id", "cost")
    lst = listings.where(F.col("price").isNotNull() & F.col("product_id").isNotNull())
    u = units.select("instance_id", "sku", "units_30d")
    df = lst.join(p, "product_id").join(u, ["instance_id", "sku"], "left")
    price = F.col("price").cast("double")
    unit_cost = (F.col("cost").cast("double") + price * referral_rate + price * tax_rate
                 + fulfillment + packaging + other)
    df = df.withColumn("unit_cost", unit_cost).withColumn("profit", price - F.col("unit_cost"))
    margin = F.when(price != 0, F.col("profit") / price * 100).otherwise(0.0)
    roi = F.when(F.col("unit_cost") != 0, F.col("profit") / F.col("unit_cost") * 100).otherwise(0.0)
    df = df.withColumn("margin", margin).withColumn("roi", roi)
    tier = (F.when(F.col("margin") >= 25, "highly_profitable").when(F.col("margin") >= 10, "profitable")
            .when(F.col("margin") >= 0, "break_even").otherwise("loss_making"))
    return df.select("listing_id", "instance_id", "sku", "unit_cost", "profit", "margin", "roi",
                     (F.col("profit") * F.coalesce("units_30d", F.lit(0)).cast("double")).alias("profit_30d"),
                     tier.alias("tier"))


DEFAULT_FORECAST_CUTOFF = dt.datetime(2026, 6, 3, tzinfo=dt.timezone.utc)
HISTORY_WEEKS = 13


def forecast_demand(orders: DataFrame | None, lines: DataFrame, cutoff=DEFAULT_FORECAST_CUTOFF,
                    horizon_weeks: int = 4) -> DataFrame:
    """Confirmed units expected per SKU in the weeks after ``cutoff``.

    The forecast is the median weekly quantity of the thirteen weeks before
    the cutoff times the horizon. Demand per SKU is intermittent, and the
    median is the point forecast that minimises absolute error (the WAPE
    used to score restocking forecasts); it also ignores one-off spikes.
    Only history before the cutoff is used, and the result is deterministic.
    """
    hist = demand(orders, lines, cutoff)
    median_week = F.get(F.array_sort("weekly"), HISTORY_WEEKS // 2)
    return hist.select("instance_id", "sku",
                       (median_week.cast("double") * F.lit(float(horizon_weeks))).alias("forecast"))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def daily_sales(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return daily_series(load_orders(spark, base), read_table(spark, base, "instances"), as_of, days)


def weekly_revenue(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return weekly_series(load_orders(spark, base), read_table(spark, base, "instances"), as_of, days)


def sales_kpis(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, period_days: int = 30) -> DataFrame:
    return kpis(load_orders(spark, base), read_table(spark, base, "listings"), as_of, period_days)


def top_products(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, days: int = 30, k: int = 10) -> DataFrame:
    return top_products_by_units(None, order_lines(read_table(spark, base, "marketplace_orders")), as_of, days, k)


def best_worst_sellers(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return best_worst(load_orders(spark, base), order_lines(read_table(spark, base, "marketplace_orders")), as_of)


def order_status_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return status_breakdown(load_orders(spark, base))


def approx_distinct_buyers(spark: SparkSession, base: str) -> DataFrame:
    return distinct_buyers(load_orders(spark, base))


def demand_history(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return demand(None, order_lines(read_table(spark, base, "marketplace_orders")), as_of)


def unit_economics(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    units = demand_history(spark, base, as_of)
    return economics(read_table(spark, base, "listings"), read_table(spark, base, "products"), units)


def demand_forecast(spark: SparkSession, base: str, cutoff=DEFAULT_FORECAST_CUTOFF) -> DataFrame:
    return forecast_demand(None, order_lines(read_table(spark, base, "marketplace_orders")), cutoff)
