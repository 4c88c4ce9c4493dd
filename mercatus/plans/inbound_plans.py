"""Requests that announce inbound shipments to the marketplace.

A plan is one nested document of all its lines. The marketplace takes a plan
whole or not at all, so one bad line rejects its plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.functions.text import strip_text
from mercatus.plans.inbound import first_listings
from mercatus.sources.tables import read_table

MAX_LINES = 2000
MAX_QUANTITY = 500_000
MAX_NAME = 40
MAX_SKU = 255
OWNERS = ("SELLER", "MARKETPLACE", "NONE")
# where the marketplace itself neither prepares nor labels goods
SELLER_PREPARES = ("US",)
PLAN = ["instance_id", "plan_id"]
# longest values of an address
ADDRESS_LIMITS = {"name": 50, "companyName": 50, "addressLine1": 180, "addressLine2": 60, "city": 30,
                  "stateOrProvinceCode": 64, "postalCode": 32, "countryCode": 2, "phoneNumber": 20, "email": 1024}
ADDRESS_NEEDS = ("name", "addressLine1", "city", "postalCode", "countryCode", "phoneNumber")


def checked_address(address: dict[str, str]) -> dict[str, str]:
    """The given values of a ship-from address, trimmed; an error names all that are missing, unknown or too long."""
    given = {k: v.strip() for k, v in address.items() if v and v.strip()}
    wrong = [f"{k} is missing" for k in ADDRESS_NEEDS if k not in given]
    wrong += [f"{k} is unknown" for k in given if k not in ADDRESS_LIMITS]
    wrong += [f"{k} has more than {n} characters" for k, n in ADDRESS_LIMITS.items() if len(given.get(k, "")) > n]
    if wrong:
        raise ValueError("ship-from address: " + ", ".join(wrong))
    return given


def checked_lines(lines: DataFrame, listings: DataFrame, products: DataFrame, instances: DataFrame) -> DataFrame:
    """Lines of active plans with the ``reasons`` why they can't be sent. Owners of preparation and labels are columns."""
    known = first_listings(listings, products).select("instance_id", "sku", F.lit(True).alias("listed"), "listing_product_id")
    country = instances.select("instance_id", "country_code")
    found = (lines.where("plan_state = 'active'").withColumn("sku", strip_text("sku"))
             .join(known, ["instance_id", "sku"], "left").join(country, "instance_id", "left"))

    def owner(name: str) -> list:
        value, wrong = F.col(f"{name}_owner"), F.lit(f"{name}_owner")
        by_seller = F.col("country_code").isin(*SELLER_PREPARES) & (value == "MARKETPLACE")
        return [F.when(~F.coalesce(value.isin(*OWNERS), F.lit(False)) | F.coalesce(by_seller, F.lit(False)), wrong)]

    reasons = F.array_compact(F.array(
        F.when(F.length("sku") == 0, "missing_sku").when(F.length("sku") > MAX_SKU, "long_sku")
        .when(F.col("listed").isNull(), "unknown_sku").when(F.col("listing_product_id").isNull(), "unmapped"),
        F.when(~F.col("quantity_dispatched").between(1, MAX_QUANTITY), "bad_quantity"), *owner("prep"), *owner("label")))
    return found.withColumn("reasons", reasons)


def plan_documents(lines: DataFrame, listings: DataFrame, products: DataFrame, instances: DataFrame,
                   address: dict[str, str] | None = None) -> DataFrame:
    """One row per active plan: its request as JSON, or all ``reasons`` why it is rejected.

    ``lines`` has prep_owner and label_owner. Lines of a plan are ordered by
    line_id. Lines are gathered only after their plan is known to be small enough.
    """
    checked = checked_lines(lines, listings, products, instances)
    plans = (checked.groupBy(*PLAN).agg(F.count("*").alias("n_lines"),
                                        F.array_distinct(F.flatten(F.collect_set("reasons"))).alias("line_reasons"))
             .withColumn("reasons", F.array_sort(F.concat("line_reasons", F.array_compact(F.array(
                 F.when(F.col("n_lines") > MAX_LINES, "too_many_lines"),
                 F.when(F.length(strip_text("plan_id")) > MAX_NAME, "long_name"),
                 F.when(F.length(F.coalesce(strip_text("plan_id"), F.lit(""))) == 0, "missing_name"))))))
             .drop("line_reasons"))
    item = F.struct("line_id", F.col("sku").alias("msku"), F.col("quantity_dispatched").alias("quantity"),
                    F.col("prep_owner").alias("prepOwner"), F.col("label_owner").alias("labelOwner"))
    items = (checked.join(plans.where(F.size("reasons") == 0).select(*PLAN), PLAN, "left_semi")
             .groupBy(*PLAN).agg(F.sort_array(F.collect_list(item)).alias("items")))
    source = [] if address is None else [
        F.struct(*[F.lit(v).alias(k) for k, v in checked_address(address).items()]).alias("sourceAddress")]
    body = F.to_json(F.struct(strip_text("plan_id").alias("name"), F.array("marketplace_code").alias("destinationMarketplaces"),
                              *source, F.transform("items", lambda i: i.dropFields("line_id")).alias("items")))
    return (plans.join(items, PLAN, "left").join(instances.select("instance_id", "marketplace_code"), "instance_id", "left")
            .select(*PLAN, "n_lines", "reasons", F.when(F.col("items").isNotNull(), body).alias("document")))


def inbound_plan_feed(spark: SparkSession, base: str, prep_owner: str = "SELLER", label_owner: str = "SELLER",
                      address: dict[str, str] | None = None) -> DataFrame:
    """Requests for all active plans, prepared and labelled by the given owners."""
    lines = (read_table(spark, base, "inbound_lines").withColumn("prep_owner", F.lit(prep_owner))
             .withColumn("label_owner", F.lit(label_owner)))
    return plan_documents(lines, *[read_table(spark, base, t) for t in ("listings", "products", "instances")], address)
