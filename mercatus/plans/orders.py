"""Order documents: merge fetches into current orders, lines and status history.

``marketplace_orders`` holds one row per fetch of an order document; an
order is fetched several times as its status moves on, sometimes twice
with identical content, sometimes late with an older version. Documents of
an order are ordered by the marketplace's ``lastUpdatedTime``, then by
``fetched_at``, so a stale fetch never overrides a newer document.

Plan shape: every per-order result is one grouped aggregate keyed by
(instance_id, order_id) with ``max_by`` over an explicit ordering struct;
partial aggregation runs before the shuffle and an order holds only a few
fetches, so no key can grow hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.functions.amounts import MONEY, parse_plain_decimal
from mercatus.functions.text import clean_text, strip_text
from mercatus.functions.timestamps import parse_iso_utc
from mercatus.sources.tables import read_table

ORDER_KEY = ["instance_id", "order_id"]

# Statuses reported by the marketplace for an order's fulfilment.
CONFIRMED_STATUSES = ("Unshipped", "PartiallyShipped", "Shipped", "InvoiceUnconfirmed")


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Add order key, parsed times, reject reason and two hashes.

    ``doc_hash``, of the whole fetched row, identifies exact re-deliveries,
    which count once. ``doc_tie`` puts documents of the same times in order; it
    reads short fields only, so jobs that need no more read no more.
    """
    ids = F.col("orderItems.orderItemId")
    valid_items = F.coalesce(F.forall(ids, lambda i: F.coalesce(F.length(strip_text(i)) > 0, F.lit(False))), F.lit(True))
    reason = (F.when(clean_text("orderId").isNull(), "missing_order_id").when(~valid_items, "missing_item_id"))
    return docs.select(
        "*",
        clean_text("orderId").alias("order_id"),
        parse_iso_utc("lastUpdatedTime").alias("doc_updated_at"),
        F.xxhash64(*[F.col(c) for c in docs.columns]).alias("doc_hash"),
        F.xxhash64("fulfillment.fulfillmentStatus", "createdTime", "lastUpdatedTime", "proceeds.grandTotal.amount").alias("doc_tie"),
        reason.alias("reject_reason"),
        # read as fields here, next to the scan, so that Spark leaves out the rest of their columns
        F.size(ids).alias("item_count"), F.col("salesChannel.channelName").alias("channel_name"),
        F.col("proceeds.grandTotal").alias("grand_total"), F.col("fulfillment.fulfillmentStatus").alias("doc_status"))


def _newest(value: Column, counts: Column | None = None) -> Column:
    """The value of an order's newest document, among those for which ``counts`` holds."""
    order = F.struct("doc_updated_at", "fetched_at", "doc_tie", F.xxhash64(value))
    return F.max_by(value, order if counts is None else F.when(counts, order))


def _order_parts() -> dict[str, Column]:
    """What an order's documents say together, as aggregates over them."""
    status, address = F.col("doc_status"), F.col("recipient.deliveryAddress")
    return {
        "head": _newest(F.struct("createdTime", "doc_updated_at", "programs", "channel_name", "grand_total", "item_count")),
        "status": _newest(status, F.length(strip_text(status)) > 0),
        "address": _newest(address, address.isNotNull()),
        "items": _newest(F.col("orderItems")),
    }


def rejected_documents(docs: DataFrame) -> DataFrame:
    """Fetched documents that cannot be imported, with the reason."""
    return (prepare_documents(docs).where(F.col("reject_reason").isNotNull())
            .select("instance_id", F.col("orderId").alias("order_id_raw"), "fetched_at", "reject_reason")
            .distinct())


def current_documents(docs: DataFrame) -> DataFrame:
    """One row per order from its newest valid documents.

    Each part is an aggregate of its own, so Spark neither reads nor shuffles
    the parts that a job leaves out: item lists and addresses above all.
    """
    valid = prepare_documents(docs).where(F.col("reject_reason").isNull())
    return valid.groupBy(*ORDER_KEY).agg(
        *[part.alias(name) for name, part in _order_parts().items()],
        F.size(F.collect_set(F.struct("fetched_at", "doc_hash"))).cast("bigint").alias("fetch_count"),
    )


def import_orders(docs: DataFrame, instances: DataFrame) -> DataFrame:
    """Current order rows: status, channel, dates, total, currency and address."""
    cur = current_documents(docs)
    inst = F.broadcast(instances.select("instance_id", F.col("currency").alias("instance_currency")))
    total = F.coalesce(parse_plain_decimal(F.col("head.grand_total.amount")), F.lit(0).cast(MONEY))
    currency = F.coalesce(clean_text(F.col("head.grand_total.currencyCode")), F.col("instance_currency"))
    programs = F.coalesce(F.col("head.programs"), F.array().cast("array<string>"))
    return cur.join(inst, "instance_id", "left").select(
        "instance_id", "order_id",
        F.col("status"),
        F.when(F.col("head.channel_name") == "MARKETPLACE", "AFN").otherwise("MFN").alias("channel"),
        parse_iso_utc(F.col("head.createdTime")).alias("purchased_at"),
        F.col("head.doc_updated_at").alias("updated_at"),
        total.cast(MONEY).alias("total"),
        currency.alias("currency"),
        F.array_contains(programs, "PRIME").alias("is_prime"),
        F.array_contains(programs, "BUSINESS").alias("is_business"),
        strip_text(F.col("address.name")).alias("ship_name"),
        F.col("address.city").alias("ship_city"),
        F.col("address.countryCode").alias("ship_country"),
        F.greatest(F.coalesce("head.item_count", F.lit(0)), F.lit(0)).cast("int").alias("item_count"),
        "fetch_count",
        F.col("address").alias("address"),
    )


ORDER_COLUMNS = ["instance_id", "order_id", "status", "channel", "purchased_at", "updated_at", "total",
                 "currency", "is_prime", "is_business", "ship_name", "ship_city", "ship_country",
                 "item_count", "fetch_count"]


def _money(c: Column) -> Column:
    return F.coalesce(parse_plain_decimal(c), F.lit(0).cast(MONEY))


def order_lines(docs: DataFrame) -> DataFrame:
    """One row per item of each order's current document, with its amounts and the order's status and time.

    Jobs over sold items need no second look at the orders then.
    """
    cur = current_documents(docs).select(*ORDER_KEY, "status", parse_iso_utc(F.col("head.createdTime")).alias("purchased_at"),
                                         F.explode("items").alias("item"))
    breakdowns = F.coalesce(F.col("item.proceeds.breakdowns"), F.array())

    def first_of(kind: str) -> Column:
        return F.get(F.filter(breakdowns, lambda b: b["type"] == kind), 0)

    item = first_of("ITEM")
    tax = F.get(F.filter(F.coalesce(item["detailedBreakdowns"], F.array()), lambda d: d["subtype"] == "TAX"), 0)
    lines = cur.select(
        *ORDER_KEY, "status", "purchased_at",
        F.col("item.orderItemId").alias("order_item_id"),
        strip_text(F.col("item.product.sellerSku")).alias("sku"),
        strip_text(F.col("item.product.asin")).alias("asin"),
        strip_text(F.col("item.product.title")).alias("title"),
        F.col("item.quantityOrdered").cast("bigint").alias("quantity"),
        _money(item["subtotal"]["amount"]).alias("price"),
        _money(tax["value"]["amount"]).alias("tax"),
        _money(first_of("SHIPPING")["subtotal"]["amount"]).alias("shipping"),
        F.abs(_money(first_of("DISCOUNT")["subtotal"]["amount"])).alias("discount"),
    )
    return lines.withColumn("line_total", (F.col("price") + F.col("tax") + F.col("shipping")
                                           - F.col("discount")).cast(MONEY))


def with_order(lines: DataFrame, orders: DataFrame | None) -> DataFrame:
    """Order lines with the status and time of their order in ``orders``; without it, lines that have them already."""
    if orders is None:
        return lines
    return lines.drop("status", "purchased_at").join(orders.select(*ORDER_KEY, "status", "purchased_at"), ORDER_KEY)


def status_changes(docs: DataFrame) -> DataFrame:
    """Every real status transition per order, in marketplace update order.

    A window per order walks its valid documents; a blank status keeps the
    current one and a repeated status emits nothing, so replays and stale
    fetches add no transitions.
    """
    valid = prepare_documents(docs).where(F.col("reject_reason").isNull())
    status = F.col("doc_status")
    known = F.when(F.length(strip_text(status)) > 0, status)
    w = Window.partitionBy(*ORDER_KEY).orderBy("doc_updated_at", "fetched_at", "doc_tie")
    before = F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    walked = valid.select(*ORDER_KEY, known.alias("status"), before.alias("previous_status"),
                          F.col("doc_updated_at").alias("changed_at"), "fetched_at", "doc_tie")
    changes = walked.where(F.col("status").isNotNull() & ~F.col("status").eqNullSafe(F.col("previous_status")))
    seq = F.row_number().over(Window.partitionBy(*ORDER_KEY).orderBy("changed_at", "fetched_at", "doc_tie"))
    return changes.select(*ORDER_KEY, seq.cast("int").alias("seq"), "previous_status", "status", "changed_at")


def import_log(docs: DataFrame) -> DataFrame:
    """What each fetch did to its order: created, updated, unchanged or rejected, with the reason.

    Documents count in the order in which they were fetched. One that is older
    than what is known, or says the same, leaves its order unchanged, as
    does a repeated delivery. The time of its last update alone is no change.
    Documents of one order fetched at the same moment count as one fetch.
    """
    known = prepare_documents(docs)
    refused = (known.where(F.col("reject_reason").isNotNull())
               .select(*ORDER_KEY, "fetched_at", F.lit("rejected").alias("outcome"), "reject_reason").distinct())
    order = Window.partitionBy(*ORDER_KEY)
    # all documents up to and including a fetch; an order has few
    so_far = order.orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = known.where(F.col("reject_reason").isNull()).select(
        *ORDER_KEY, "fetched_at", *[part.over(so_far).alias(name) for name, part in _order_parts().items()])
    content = F.xxhash64(F.col("head").dropFields("doc_updated_at"), "status", "address", "items")
    fetches = merged.select(*ORDER_KEY, "fetched_at", content.alias("content")).dropDuplicates([*ORDER_KEY, "fetched_at"])
    before = F.lag("content").over(order.orderBy("fetched_at"))
    outcome = (F.when(before.isNull(), "created").when(before == F.col("content"), "unchanged").otherwise("updated"))
    return (fetches.select(*ORDER_KEY, "fetched_at", outcome.alias("outcome"), F.lit(None).cast("string").alias("reject_reason"))
            .unionByName(refused))


def delivery_status(orders: DataFrame) -> DataFrame:
    """Delivery status and a one-line address per imported order."""
    st = F.col("status")
    ds = (F.when(st == "Canceled", "pending").when(st == "Unshipped", "processing")
          .when(st.isin("PartiallyShipped", "Shipped", "InvoiceUnconfirmed"), "shipped")
          .when(st == "Unfulfillable", "failed").otherwise("pending"))
    parts = F.array(*[clean_text(F.col(f"address.{p}")) for p in
                      ("addressLine1", "addressLine2", "city", "stateOrRegion", "postalCode", "countryCode")])
    line = F.when(F.col("address").isNotNull(), F.concat_ws(", ", parts))
    name = F.coalesce(clean_text(F.col("address.name")), F.lit("Marketplace Customer"))
    return orders.select("instance_id", "order_id", ds.alias("delivery_status"), line.alias("address"),
                         name.alias("customer_name"))


def resolve_customers(orders: DataFrame) -> DataFrame:
    """One customer per distinct trimmed ship-to name across all accounts.

    Blank names share one placeholder customer (NULL name). The first order
    is the earliest by (purchased_at, instance_id, order_id).
    """
    name = F.nullif(F.col("ship_name"), F.lit(""))
    first = F.struct("purchased_at", "instance_id", "order_id", F.col("address.city").alias("city"),
                     F.col("address.countryCode").alias("country_code"))
    agg = orders.withColumn("customer_name", name).groupBy("customer_name").agg(
        F.min(first).alias("first"), F.count(F.lit(1)).alias("order_count"))
    return agg.select("customer_name", F.col("first.instance_id").alias("first_instance_id"),
                      F.col("first.order_id").alias("first_order_id"), F.col("first.city").alias("city"),
                      F.col("first.country_code").alias("country_code"), "order_count")


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def load_orders(spark: SparkSession, base: str) -> DataFrame:
    """Imported orders (with the address struct) from a folder of landed tables."""
    return import_orders(read_table(spark, base, "marketplace_orders"), read_table(spark, base, "instances"))


def order_import(spark: SparkSession, base: str) -> DataFrame:
    """One current row per order."""
    return load_orders(spark, base).select(*ORDER_COLUMNS)


def order_import_log(spark: SparkSession, base: str) -> DataFrame:
    """What each fetch did to its order."""
    return import_log(read_table(spark, base, "marketplace_orders"))


def order_lines_import(spark: SparkSession, base: str) -> DataFrame:
    """One row per item of each order's current document."""
    return order_lines(read_table(spark, base, "marketplace_orders")).drop("status", "purchased_at")


def order_status_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every real status transition of every order."""
    return status_changes(read_table(spark, base, "marketplace_orders"))


def order_delivery_status(spark: SparkSession, base: str) -> DataFrame:
    """Delivery status and formatted address per order."""
    return delivery_status(load_orders(spark, base))


def customer_resolution(spark: SparkSession, base: str) -> DataFrame:
    """One customer per distinct ship-to name."""
    return resolve_customers(load_orders(spark, base))


# --------------------------------------------------------------------------
# Sales-order conversion
# --------------------------------------------------------------------------

def _mapped_listings(listings: DataFrame) -> DataFrame:
    return (listings.where(F.col("product_id").isNotNull())
            .groupBy("instance_id", "sku").agg(F.min_by("product_id", "listing_id").alias("product_id")))


def conversion_lines(orders: DataFrame, lines: DataFrame, listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sales-order lines of convertible orders, skipped orders with a reason).

    An order converts when it has lines and every line's SKU names a mapped
    listing of its account. Output rows are keyed by order item, so writing
    them by key converts an order once however often the job runs.
    """
    l = lines.join(_mapped_listings(listings), ["instance_id", "sku"], "left")
    per_order = l.groupBy(*ORDER_KEY).agg(F.count(F.lit(1)).alias("n"),
                                         F.count(F.when(F.col("product_id").isNull(), 1)).alias("unmapped"))
    o = orders.select(*ORDER_KEY, "channel").join(per_order, ORDER_KEY, "left")
    reason = F.when(F.coalesce("n", F.lit(0)) == 0, "no_lines").when(F.col("unmapped") > 0, "unmapped_line")
    o = o.withColumn("reason", reason)
    ok = o.where(F.col("reason").isNull()).select(*ORDER_KEY, "channel")
    out = l.join(ok, ORDER_KEY)
    unit = F.round(F.when(F.col("quantity") == 0, F.col("price")).otherwise(F.col("price") / F.col("quantity")), 4)
    converted = out.select(*ORDER_KEY, "order_item_id", "product_id", "quantity", unit.cast(MONEY).alias("unit_price"),
                           F.when(F.col("channel") == "AFN", "marketplace").otherwise("seller").alias("warehouse"))
    skipped = o.where(F.col("reason").isNotNull()).select(*ORDER_KEY, "reason")
    return converted, skipped


def sales_order_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Sales-order lines of every order whose lines all map to ERP products."""
    converted, _ = conversion_lines(load_orders(spark, base), order_lines(read_table(spark, base, "marketplace_orders")),
                                    read_table(spark, base, "listings"))
    return converted


# --------------------------------------------------------------------------
# Actions on the linked ERP sales order
# --------------------------------------------------------------------------

REVIEW_STATUSES = ("PartiallyShipped", "InvoiceUnconfirmed", "Unfulfillable")
KNOWN_STATUSES = ("Pending", "Unshipped", "PartiallyShipped", "Shipped", "InvoiceUnconfirmed", "Canceled",
                  "Unfulfillable")


def _decide(status: Column, erp: Column) -> Column:
    """(action, ERP state after) for one status change given the ERP state before."""
    def out(action: str, state) -> Column:
        return F.struct(F.lit(action).alias("action"), (state if isinstance(state, Column) else F.lit(state))
                        .alias("state"))

    return (F.when(erp.isNull(), out("skip", erp))
            .when(~status.isin(*KNOWN_STATUSES) | status.isin(*REVIEW_STATUSES), out("review", erp))
            .when(status == "Pending", out("skip", erp))
            .when(status == "Unshipped", F.when(erp == "draft", out("confirm", "confirmed")).otherwise(out("skip", erp)))
            .when(status == "Shipped", F.when(erp == "draft", out("confirm", "confirmed"))
                  .when(erp == "confirmed", out("invoice", "invoiced")).otherwise(out("skip", erp)))
            .when(status == "Canceled", F.when(erp.isin("draft", "confirmed"), out("cancel", "cancelled"))
                  .when(erp == "cancelled", out("skip", erp)).otherwise(out("review", erp)))
            .otherwise(out("skip", erp)))


def decide_actions(changes: DataFrame, converted_orders: DataFrame) -> DataFrame:
    """Confirm, invoice, cancel, review or skip per status change of each order.

    Orders that converted into an ERP sales order start as a draft; others
    have no sales order and every change is skipped. The ERP state is
    carried through an order's changes in sequence with a JVM-side fold
    over the order's few changes.
    """
    start = converted_orders.select(*ORDER_KEY).distinct().withColumn("erp0", F.lit("draft"))
    per_order = (changes.groupBy(*ORDER_KEY)
                 .agg(F.array_sort(F.collect_list(F.struct("seq", "status", "changed_at"))).alias("steps"))
                 .join(start, ORDER_KEY, "left"))
    row_t = "struct<seq:int,status:string,erp_before:string,action:string>"

    def step(acc, x):
        d = _decide(x["status"], acc["erp"])
        row = F.struct(x["seq"].alias("seq"), x["status"].alias("status"), acc["erp"].alias("erp_before"),
                       d["action"].alias("action"))
        return F.struct(d["state"].alias("erp"), F.concat(acc["rows"], F.array(row)).alias("rows"))

    init = F.struct(F.col("erp0").alias("erp"), F.array().cast(f"array<{row_t}>").alias("rows"))
    walked = per_order.select(*ORDER_KEY, F.explode(F.aggregate("steps", init, step)["rows"]).alias("r"))
    return walked.select(*ORDER_KEY, "r.seq", "r.status", "r.erp_before", "r.action")


def order_actions(spark: SparkSession, base: str) -> DataFrame:
    """Action on the linked ERP sales order for every real status change."""
    docs = read_table(spark, base, "marketplace_orders")
    converted, _ = conversion_lines(load_orders(spark, base), order_lines(docs), read_table(spark, base, "listings"))
    return decide_actions(status_changes(docs), converted)
