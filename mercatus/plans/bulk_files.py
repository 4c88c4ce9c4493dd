"""Catalog data that lands in files: listing reports and bulk changes.

* Listing reports give the marketplace's view of the catalog. Several reports
  of an account, each with gaps and its own header spelling, complete one row
  per SKU.
* Bulk files change the catalog: ``import`` adds listings and changes them,
  ``map``, ``price``, ``stock`` and ``content`` change listings that exist.
  Changes are folded field by field, so each field holds its last valid value.

Both read the whole landing history. Running them again gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.functions.amounts import amount_parts
from mercatus.functions.text import clean_text, strip_text
from mercatus.plans.reports import canonical_cells
from mercatus.sources.tables import read_table

# canonical header names in order of preference
REPORT_COLUMNS = {
    "sku": ("sellersku", "sku"),
    "asin": ("asin1", "asin"),
    "title": ("itemname", "name", "productname"),
    "price": ("price", "itemprice"),
    "quantity": ("quantity", "qty"),
    "description": ("itemdescription", "description"),
    "image_url": ("imageurl",),
    "channel": ("fulfillmentchannel",),
    "status": ("status",),
}
# how reports name listings that the marketplace fulfils; all others are the seller's
FULFILLED = r"^(AFN|MARKETPLACE(_[A-Z]+)?)$"
CHANGES = ("import", "map", "price", "stock", "content")
FIELDS = ("product_id", "title", "description", "price", "quantity")
ORDER = ("landed_at", "row_id")


def one_line(text: Column) -> Column:
    """Trimmed text with line breaks as spaces; blank is null."""
    return clean_text(F.regexp_replace(text, r"[\r\n]+", " "))


def read_report_rows(files: DataFrame) -> DataFrame:
    """Typed rows of listing reports, one per landed line, null where a cell is blank or unreadable."""
    rows = files.where("kind = 'listing_report'").withColumn("c", canonical_cells(F.col("cells")))
    value = {name: F.coalesce(*[one_line(F.col("c").getItem(a)) for a in aliases])
             for name, aliases in REPORT_COLUMNS.items()}
    status = F.lower(value["status"])
    typed = value | {
        "price": amount_parts(value["price"])[0],
        "quantity": amount_parts(value["quantity"])[0],
        "channel": F.when(F.upper(value["channel"]).rlike(FULFILLED), "AFN")
                    .when(value["channel"].isNotNull(), "MFN"),
        "status": F.when(status.isin("inactive", "closed"), "inactive").when(status.isin("incomplete", "suppressed"), status)
                   .when(status.isNotNull(), "active"),
    }
    return rows.select("instance_id", "file", "row_no", *ORDER, *[v.alias(k) for k, v in typed.items()])


def reported_listings(files: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per account and SKU from all its listing reports.

    Each field takes the value that landed last among those given. The title
    defaults to the SKU, the channel to MFN and the status to active. Price and
    quantity stay null where no report has a readable one. ``listing_id`` is
    null for SKUs that are new to the catalog.
    """
    order = F.struct(*ORDER)
    fields = [c for c in REPORT_COLUMNS if c != "sku"]
    merged = (read_report_rows(files).where("sku IS NOT NULL").groupBy("instance_id", "sku")
              .agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in fields],
                   F.max("landed_at").alias("reported_at")))
    known = listings.groupBy("instance_id", strip_text("sku").alias("sku")).agg(F.min("listing_id").alias("listing_id"))
    return (merged.join(known, ["instance_id", "sku"], "left")
            .select("instance_id", "sku", "listing_id", "asin", F.coalesce("title", "sku").alias("title"), "price", "quantity",
                    "description", "image_url", F.coalesce("channel", F.lit("MFN")).alias("channel"),
                    F.coalesce("status", F.lit("active")).alias("status"), "reported_at"))


def rejected_report_rows(files: DataFrame) -> DataFrame:
    """Rows of listing reports that no listing can be made of, with the reason."""
    return (read_report_rows(files).where("sku IS NULL")
            .select("instance_id", "file", "row_no", F.lit("missing_sku").alias("reason")))


def referenced_products(products: DataFrame, instances: DataFrame) -> DataFrame:
    """(instance_id, product_ref, n_products, product_id): what an ERP code or barcode stands for in an account."""
    refs = products.where("active").select("company_id", "product_id", F.explode(
        F.array(strip_text("code"), strip_text("barcode"))).alias("product_ref"))
    found = (refs.where("product_ref <> ''").groupBy("company_id", "product_ref")
             .agg(F.countDistinct("product_id").alias("n_products"), F.min("product_id").alias("found_id")))
    return instances.select("instance_id", "company_id").join(found, "company_id").drop("company_id")


def read_changes(files: DataFrame, products: DataFrame, instances: DataFrame) -> DataFrame:
    """Every line of the bulk files, typed, with a ``reason`` where the line itself is invalid."""
    cells = canonical_cells(F.col("cells"))
    rows = files.where(F.col("kind").isin(*CHANGES)).withColumn("c", cells)
    price, _, price_ok = amount_parts(F.col("c").getItem("price"))
    quantity, _, quantity_ok = amount_parts(F.col("c").getItem("quantity"))
    given = lambda name: clean_text(F.col("c").getItem(name))
    kind = lambda *names: F.col("kind").isin(*names)
    typed = rows.select(
        "instance_id", "file", "row_no", *ORDER, "kind", given("sku").alias("sku"),
        F.when(kind("map"), given("productref")).alias("product_ref"),
        *[F.when(kind("import", "content"), given(c)).alias(c) for c in ("title", "description")],
        F.when(kind("import", "price"), price).alias("price"), F.when(kind("import", "stock"), quantity).alias("quantity"),
        (given("price").isNotNull() & ~price_ok & kind("import", "price")).alias("bad_price"),
        (given("quantity").isNotNull() & ~quantity_ok & kind("import", "stock")).alias("bad_quantity"))
    nothing = F.coalesce(*[F.col(c).cast("string") for c in ("product_ref", *FIELDS[1:])]).isNull() & ~kind("import")
    reason = (F.when(F.col("sku").isNull(), "missing_sku").when(F.col("bad_price"), "unreadable_price")
              .when(F.col("bad_quantity"), "unreadable_quantity").when(nothing, "nothing_to_change")
              .when(F.col("product_ref").isNotNull() & F.col("n_products").isNull(), "unknown_product")
              .when(F.col("n_products") > 1, "ambiguous_product"))
    return (typed.join(referenced_products(products, instances), ["instance_id", "product_ref"], "left")
            .withColumn("reason", reason).withColumn("product_id", F.when(F.col("n_products") == 1, F.col("found_id")))
            .drop("bad_price", "bad_quantity", "n_products", "found_id"))


def existing_skus(listings: DataFrame) -> DataFrame:
    """The first listing of each account and trimmed SKU, with the fields that bulk files change."""
    first = F.struct("listing_id", *[F.col(c).alias(f"old_{c}") for c in FIELDS])
    return (listings.groupBy("instance_id", strip_text("sku").alias("sku")).agg(F.min_by(first, "listing_id").alias("l"))
            .select("instance_id", "sku", "l.*"))


def folded(changes: DataFrame, listings: DataFrame) -> DataFrame:
    """Per changed SKU: the last valid value and its time for each field, and when an import first named it.

    Values are summed up before the shuffle, so a SKU may have any number of changes.
    """
    order = F.struct(*ORDER)
    last = [f(F.when(F.col(c).isNotNull(), order)) for c in FIELDS for f in (
        lambda o, c=c: F.max_by(c, o).alias(c), lambda o, c=c: F.max(o).alias(f"{c}_at"))]
    return (changes.where("reason IS NULL").groupBy("instance_id", "sku")
            .agg(*last, F.min(F.when(F.col("kind") == "import", order)).alias("imported"))
            .join(existing_skus(listings), ["instance_id", "sku"], "left"))


def updated_catalog(listings: DataFrame, files: DataFrame, products: DataFrame, instances: DataFrame) -> DataFrame:
    """Every listing that bulk files name, as it stands after all of them, with the fields that changed.

    ``action`` is created, updated or unchanged. A SKU that is new to the catalog
    starts with its first import; what other files said of it before then has no
    effect. New listings are titled by their SKU until a title is given.
    """
    f = folded(read_changes(files, products, instances), listings)
    new = F.col("listing_id").isNull()
    value = {}
    for c in FIELDS:
        counts = ~new | (F.col(f"{c}_at") >= F.col("imported"))
        value[c] = F.coalesce(F.when(counts, F.col(c)), F.col(f"old_{c}"))
    value["title"] = F.coalesce(value["title"], F.col("sku"))
    changed = F.array_compact(F.array(*[F.when(~v.eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c, v in value.items()]))
    return (f.where(~new | F.col("imported").isNotNull())
            .select("instance_id", "sku", "listing_id", *[v.alias(c) for c, v in value.items()], changed.alias("changed"))
            .withColumn("action", F.when(F.col("listing_id").isNull(), "created").when(F.size("changed") > 0, "updated")
                        .otherwise("unchanged")))


def rejected_changes(listings: DataFrame, files: DataFrame, products: DataFrame, instances: DataFrame) -> DataFrame:
    """Lines of bulk files that had no effect, with file, line and reason."""
    changes = read_changes(files, products, instances)
    imported = folded(changes, listings).select("instance_id", "sku", "listing_id", "imported")
    late = F.col("listing_id").isNull() & (F.col("imported").isNull() | (F.struct(*ORDER) < F.col("imported")))
    unknown = changes.where("reason IS NULL").join(imported, ["instance_id", "sku"]).where(late)
    columns = ["instance_id", "file", "row_no", "kind", "sku", "reason"]
    return (changes.where("reason IS NOT NULL").select(*columns)
            .unionByName(unknown.withColumn("reason", F.lit("unknown_sku")).select(*columns)))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def listing_report_import(spark: SparkSession, base: str) -> DataFrame:
    return reported_listings(read_table(spark, base, "landed_files"), read_table(spark, base, "listings"))


def _catalog_tables(spark: SparkSession, base: str) -> list[DataFrame]:
    return [read_table(spark, base, t) for t in ("listings", "landed_files", "products", "instances")]


def catalog_updates(spark: SparkSession, base: str) -> DataFrame:
    return updated_catalog(*_catalog_tables(spark, base))


def catalog_update_rejects(spark: SparkSession, base: str) -> DataFrame:
    return rejected_changes(*_catalog_tables(spark, base))
