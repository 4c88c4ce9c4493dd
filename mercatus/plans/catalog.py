"""Catalog jobs: ERP links, listing defaults, barcode audit, health scores and alerts.

A listing is a seller's marketplace product, identified by
(instance_id, sku); it maps to at most one ERP product. Jobs here link
listings to products by code, fill missing commercial fields with the
catalog's default rules, audit barcodes, score listing health and raise
per-listing alerts. Everything is column expressions and aggregate joins;
candidate sets are aggregated per key before they are joined, so no pairs
of listings and products are ever formed beyond exact key matches.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.functions.amounts import MONEY
from mercatus.functions.text import strip_text
from mercatus.plans.inventory import balances
from mercatus.plans.orders import order_lines, with_order
from mercatus.plans.sales import demand
from mercatus.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


# --------------------------------------------------------------------------
# Links and defaults
# --------------------------------------------------------------------------

def link_catalog(listings: DataFrame, products: DataFrame, instances: DataFrame,
                 create_missing: bool = False) -> DataFrame:
    """Link each listing to the ERP product whose code equals its SKU, within the company.

    Existing links are kept; exactly one candidate links; several are
    ambiguous; none is ``create`` when allowed, else ``missing``.
    """
    inst = F.broadcast(instances.select("instance_id", "company_id"))
    cands = (products.select("company_id", strip_text("code").alias("key"), "product_id")
             .groupBy("company_id", "key").agg(F.count(F.lit(1)).alias("candidate_count"),
                                               F.min("product_id").alias("only_product")))
    l = listings.join(inst, "instance_id", "left").withColumn("key", strip_text("sku"))
    j = l.join(cands, ["company_id", "key"], "left")
    n = F.coalesce("candidate_count", F.lit(0))
    status = (F.when(F.col("product_id").isNotNull(), "kept").when(n == 1, "linked").when(n > 1, "ambiguous")
              .when(F.lit(create_missing), "create").otherwise("missing"))
    product = F.when(F.col("product_id").isNotNull(), F.col("product_id")).when(n == 1, F.col("only_product"))
    return j.select("listing_id", "instance_id", "sku", product.alias("product_id"), status.alias("link_status"),
                    n.cast("bigint").alias("candidate_count"))


def fill_defaults(listings: DataFrame) -> DataFrame:
    """Default price, list price and brand per listing, with the fields that were filled."""
    price, list_price = F.col("price"), F.col("list_price")
    price_out = F.round(F.when(price.isNull() & list_price.isNotNull(), list_price * F.lit(Decimal("0.7"))).otherwise(price), 4)
    df = listings.withColumn("price_out", price_out.cast(MONEY))
    lp = F.when(F.col("price_out").isNotNull() & (list_price.isNull() | (list_price <= F.col("price_out"))),
                F.round(F.col("price_out") * F.lit(Decimal("1.5")), 4)).otherwise(list_price)
    brand = strip_text("brand")
    first_word = F.get(F.split(strip_text("title"), " "), 0)
    brand_out = F.when(F.length(brand) > 0, brand).otherwise(first_word)
    df = df.withColumns({"list_price_out": lp.cast(MONEY), "brand_out": brand_out})
    filled = F.array_sort(F.array_compact(F.array(
        F.when(~F.col("price_out").eqNullSafe(price), F.lit("price")),
        F.when(~F.col("list_price_out").eqNullSafe(list_price), F.lit("list_price")),
        F.when(~F.col("brand_out").eqNullSafe(F.col("brand")), F.lit("brand")))))
    return df.select("listing_id", "price_out", "list_price_out", "brand_out", filled.alias("filled"))


# --------------------------------------------------------------------------
# Catalog groups
# --------------------------------------------------------------------------

# Catalog groups in precedence order, each with the product types of landed
# listings that belong to it. Sellers with other types pass their own groups.
CATALOG_GROUPS = {
    "beauty": ["BEAUTY"],
    "clothing": ["SHIRT"],
    "electronics": ["ELECTRONIC", "HEADPHONES"],
    "footwear": ["SHOES"],
    "home": ["HOME", "KITCHEN"],
    "luggage": ["LUGGAGE"],
    "office": ["OFFICE_PRODUCTS"],
    "outdoor": ["OUTDOOR_LIVING", "SPORTING_GOODS"],
    "pets": ["PET_SUPPLIES"],
    "toys": ["TOYS_AND_GAMES"],
    "watches": ["WATCH"],
}


def _substrings(c: Column, min_len: int, max_len: int) -> Column:
    """All substrings of ``c`` with lengths in [min_len, max_len]."""
    n = F.length(c)
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    per_start = F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(min_len), F.greatest(F.least(F.lit(max_len), n - i + 1), F.lit(min_len))),
        lambda k: F.substring(c, i, k)))
    return F.array_distinct(F.flatten(per_start))


def categorize_listings(listings: DataFrame, groups: dict[str, list[str]] | None = None) -> DataFrame:
    """Catalog group of each listing from its product type, else ``general``.

    A listing belongs to the first of ``groups`` with a keyword that contains,
    or is contained in, its normalised product type.

    Containment either way is turned into equi-joins: the substrings of each
    distinct normalised type are matched against the keywords, and the type
    itself against the substrings of the fixed keyword table. No pairs of
    types and keywords are formed.
    """
    spark = listings.sparkSession
    groups = groups or CATALOG_GROUPS
    taxonomy = spark.createDataFrame([(i, g, kw) for i, (g, kws) in enumerate(groups.items()) for kw in kws],
                                     "group_rank int, product_type_group string, keyword string")
    lengths = [len(kw) for kws in groups.values() for kw in kws]
    norm = F.translate(F.upper(F.coalesce("product_type", F.lit(""))), "- ", "__")
    l = listings.withColumn("ptype", norm)
    types = l.select("ptype").distinct().where(F.length("ptype") > 0)
    kw_in_type = (types.select("ptype", F.explode(_substrings(F.col("ptype"), min(lengths), max(lengths)))
                               .alias("keyword"))
                  .join(F.broadcast(taxonomy), "keyword"))
    kw_parts = taxonomy.select("group_rank", "product_type_group",
                               F.explode(_substrings(F.col("keyword"), 1, max(lengths))).alias("ptype"))
    type_in_kw = types.join(F.broadcast(kw_parts), "ptype")
    hits = kw_in_type.select("ptype", "group_rank", "product_type_group").unionByName(
        type_in_kw.select("ptype", "group_rank", "product_type_group"))
    best = hits.groupBy("ptype").agg(F.min_by("product_type_group", "group_rank").alias("product_type_group"))
    return l.join(best, "ptype", "left").select(
        "listing_id", "instance_id", "sku", "product_type",
        F.coalesce("product_type_group", F.lit("general")).alias("product_type_group"))


# --------------------------------------------------------------------------
# Barcodes
# --------------------------------------------------------------------------

def check_digit(code: Column) -> Column:
    """GTIN check digit of a 12- or 13-digit code from its leading digits.

    EAN-13 weights the first twelve digits 1,3,1,3,...; UPC-A weights the
    first eleven 3,1,3,...; check = (10 - weighted sum mod 10) mod 10.
    """
    n = F.length(code)
    odd_weight = F.when(n == 13, F.lit(1)).otherwise(F.lit(3))
    even_weight = F.when(n == 13, F.lit(3)).otherwise(F.lit(1))
    total = F.aggregate(
        F.sequence(F.lit(1), n - 1), F.lit(0),
        lambda acc, i: acc + F.substring(code, i, 1).cast("int")
        * F.when(i % 2 == 1, odd_weight).otherwise(even_weight))
    return F.pmod(F.lit(10) - F.pmod(total, F.lit(10)), F.lit(10))


def audit_barcodes(listings: DataFrame) -> DataFrame:
    """Listings with a missing (not exempt), malformed or wrongly checked barcode."""
    code = F.nullif(strip_text("barcode"), F.lit(""))
    df = listings.withColumn("code", code)
    well_formed = F.col("code").rlike(r"^[0-9]{12,13}$")
    expected = F.when(well_formed, check_digit(F.col("code")))
    df = df.withColumn("expected", expected)
    finding = (F.when(F.col("code").isNull(), F.when(~F.coalesce("barcode_exempt", F.lit(False)), "missing"))
               .when(~well_formed, "bad_format")
               .when(F.substring("code", -1, 1).cast("int") != F.col("expected"), "bad_check"))
    out = df.withColumn("finding", finding).where(F.col("finding").isNotNull())
    return out.select("listing_id", "instance_id", F.col("code").alias("barcode"), "finding",
                      F.when(F.col("finding") == "bad_check", F.col("expected")).cast("int").alias("expected_check"))


# --------------------------------------------------------------------------
# Stock per listing, health and alerts
# --------------------------------------------------------------------------

def listing_stock(listings: DataFrame, moves: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Book stock per listing (sellable for AFN, warehouse for MFN), else marketplace quantity."""
    bal = balances(moves, as_of).where(F.col("bucket").isin("sellable", "warehouse"))
    bucket = F.when(F.col("channel") == "AFN", F.lit("sellable")).otherwise(F.lit("warehouse"))
    l = listings.withColumn("bucket", bucket)
    j = l.join(bal, ["instance_id", "product_id", "bucket"], "left")
    book = F.coalesce("on_hand", F.lit(0))
    return j.withColumn("stock", F.when(book != 0, book).otherwise(F.col("quantity").cast(MONEY)))


def raise_alerts(listings: DataFrame, products: DataFrame, moves: DataFrame, lines: DataFrame,
                 orders: DataFrame | None, calls: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Independent per-listing alerts plus repeated sync failures per account."""
    ts = _ts(as_of)
    l = listing_stock(listings, moves, as_of).join(products.select("product_id", "cost"), "product_id", "left")
    sold = (with_order(lines, orders)
            .where((F.col("purchased_at") >= ts - F.expr("INTERVAL 7 DAYS")) & (F.col("purchased_at") < ts))
            .select("instance_id", "sku").distinct().withColumn("sold", F.lit(True)))
    l = l.join(sold, ["instance_id", "sku"], "left")
    active = F.col("status") == "active"
    conds = F.array(
        F.when(active & (F.col("stock") <= 0), F.struct(F.lit("stockout").alias("t"), F.lit("critical").alias("s"))),
        F.when(active & (F.col("stock") > 0) & (F.col("stock") < 10),
               F.struct(F.lit("low_stock").alias("t"), F.lit("urgent").alias("s"))),
        F.when(active & F.col("price").isNotNull() & (F.col("price") != 0) & (F.col("price") < F.col("cost")),
               F.struct(F.lit("negative_margin").alias("t"), F.lit("critical").alias("s"))),
        F.when(active & F.col("product_id").isNotNull() & (F.col("quantity") > 0) & F.col("sold").isNull(),
               F.struct(F.lit("no_sales").alias("t"), F.lit("warning").alias("s"))),
        F.when(F.col("status") == "inactive", F.struct(F.lit("inactive").alias("t"), F.lit("urgent").alias("s"))),
        F.when(F.col("status") == "incomplete",
               F.struct(F.lit("incomplete").alias("t"), F.lit("warning").alias("s"))))
    per_listing = l.select("instance_id", "sku", F.explode(F.array_compact(conds)).alias("a")).select(
        "instance_id", "sku", F.col("a.t").alias("alert_type"), F.col("a.s").alias("severity"))
    window = (calls.where((F.col("called_at") >= ts - F.expr("INTERVAL 24 HOURS")) & (F.col("called_at") < ts)
                          & F.col("operation").isin("createFeed", "patchListingsItem")))
    failed = (F.col("status").isNull() | (F.col("status") >= 400)
              | F.coalesce(F.length(strip_text("error_message")) > 0, F.lit(False)))
    sync = (window.where(failed).groupBy("instance_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 3)
            .select("instance_id", F.lit(None).cast("string").alias("sku"), F.lit("sync_failures").alias("alert_type"),
                    F.lit("urgent").alias("severity")))
    return per_listing.unionByName(sync).dropDuplicates(["instance_id", "sku", "alert_type"])


def _listing_score() -> Column:
    title = F.coalesce(F.length("title"), F.lit(0))
    bullets = F.coalesce(F.size("bullets"), F.lit(0))
    images = F.coalesce(F.size("image_urls"), F.lit(0))
    return ((F.when(title >= 50, 20).when(title > 0, 10).otherwise(0))
            + F.least(bullets * 4, F.lit(20))
            + F.when(F.coalesce(F.length("description"), F.lit(0)) >= 100, 15).otherwise(0)
            + F.when(images >= 5, 20).when(images == 1, 10).otherwise(images * 4)
            + F.when(F.length(strip_text("search_terms")) > 0, 10).otherwise(0)
            + F.when(F.length(strip_text("brand")) > 0, 10).otherwise(0)
            + F.when((F.length(strip_text("barcode")) > 0) | F.coalesce("barcode_exempt", F.lit(False)), 5)
            .otherwise(0))


def _pricing_score() -> Column:
    price, cost = F.col("price").cast("double"), F.col("cost").cast("double")
    margin = (price - cost) / price * 100
    return (F.when(F.coalesce(price, F.lit(0.0)) <= 0, 10).when(F.coalesce(cost, F.lit(0.0)) <= 0, 70)
            .when(margin >= 30, 100).when(margin >= 15, 90).when(margin >= 0, 80).otherwise(40))


def _threshold_score(c: Column, steps) -> Column:
    expr = None
    for limit, score in steps:
        expr = F.when(c > limit, score) if expr is None else expr.when(c > limit, score)
    return expr.otherwise(0)


# Weights of the five component scores in the health total.
HEALTH_WEIGHTS = {"listing": 0.25, "pricing": 0.20, "stock": 0.25, "sales": 0.20, "review": 0.10}
NEUTRAL_REVIEW = 50


def health(listings: DataFrame, products: DataFrame, moves: DataFrame, units: DataFrame,
           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Five component scores, weighted total, grade, critical flag and days of stock per active listing."""
    l = (listing_stock(listings.where(F.col("status") == "active"), moves, as_of)
         .join(products.select("product_id", "cost"), "product_id", "left")
         .join(units.select("instance_id", "sku", "units_7d", "units_30d"), ["instance_id", "sku"], "left"))
    stock = F.col("stock").cast("double")
    sales_30d = F.coalesce("units_30d", F.lit(0))
    scores = {
        "listing_score": F.least(_listing_score(), F.lit(100)),
        "pricing_score": _pricing_score(),
        "stock_score": _threshold_score(stock, ((50, 100), (20, 80), (10, 60), (0, 30))),
        "sales_score": _threshold_score(sales_30d, ((100, 100), (50, 80), (20, 60), (5, 40), (0, 20))),
        "review_score": F.lit(NEUTRAL_REVIEW),
    }
    df = l.withColumns(scores)
    total = (F.col("listing_score") * HEALTH_WEIGHTS["listing"] + F.col("pricing_score") * HEALTH_WEIGHTS["pricing"]
             + F.col("stock_score") * HEALTH_WEIGHTS["stock"] + F.col("sales_score") * HEALTH_WEIGHTS["sales"]
             + F.col("review_score") * HEALTH_WEIGHTS["review"])
    df = df.withColumn("health_score", F.greatest(F.least(F.floor(total), F.lit(100)), F.lit(0)).cast("int"))
    grade = (F.when(F.col("health_score") >= 85, "A").when(F.col("health_score") >= 70, "B")
             .when(F.col("health_score") >= 50, "C").when(F.col("health_score") >= 30, "D").otherwise("F"))
    daily = sales_30d / F.lit(30.0)
    dos = F.when((daily > 0) & (stock > 0), F.floor(stock / daily)).otherwise(F.lit(999))
    return df.select("listing_id", "instance_id", "sku", *[F.col(c).cast("int").alias(c) for c in scores],
                     "health_score", grade.alias("grade"),
                     ((F.col("health_score") < 30) | (F.col("stock_score") < 20)).alias("critical"),
                     dos.cast("bigint").alias("days_of_stock"),
                     F.coalesce("units_7d", F.lit(0)).cast("bigint").alias("sales_7d"),
                     sales_30d.cast("bigint").alias("sales_30d"))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def catalog_links(spark: SparkSession, base: str, create_missing: bool = False) -> DataFrame:
    return link_catalog(read_table(spark, base, "listings"), read_table(spark, base, "products"),
                        read_table(spark, base, "instances"), create_missing)


def listing_defaults(spark: SparkSession, base: str) -> DataFrame:
    return fill_defaults(read_table(spark, base, "listings"))


def barcode_audit(spark: SparkSession, base: str) -> DataFrame:
    return audit_barcodes(read_table(spark, base, "listings"))


def product_alerts(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    mo = read_table(spark, base, "marketplace_orders")
    return raise_alerts(read_table(spark, base, "listings"), read_table(spark, base, "products"),
                        read_table(spark, base, "stock_moves"), order_lines(mo), None,
                        read_table(spark, base, "api_calls"), as_of)


def product_health(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    units = demand(None, order_lines(read_table(spark, base, "marketplace_orders")), as_of)
    return health(read_table(spark, base, "listings"), read_table(spark, base, "products"),
                  read_table(spark, base, "stock_moves"), units, as_of)


def listing_categories(spark: SparkSession, base: str) -> DataFrame:
    return categorize_listings(read_table(spark, base, "listings"))

