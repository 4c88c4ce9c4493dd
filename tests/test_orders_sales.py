import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from mercatus.plans import orders as O
from mercatus.plans import sales as SA

MONEY_T = T.StructType([T.StructField("amount", T.StringType()), T.StructField("currencyCode", T.StringType())])
ITEM_T = T.StructType([
    T.StructField("orderItemId", T.StringType()), T.StructField("quantityOrdered", T.LongType()),
    T.StructField("product", T.StructType([T.StructField("sellerSku", T.StringType()),
                                           T.StructField("asin", T.StringType()),
                                           T.StructField("title", T.StringType())])),
    T.StructField("proceeds", T.StructType([T.StructField("breakdowns", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()), T.StructField("subtotal", MONEY_T),
        T.StructField("detailedBreakdowns", T.ArrayType(T.StructType([
            T.StructField("subtype", T.StringType()), T.StructField("value", MONEY_T)])))])))]))])
ADDR_T = T.StructType([T.StructField(n, T.StringType()) for n in
                       ("name", "addressLine1", "addressLine2", "city", "stateOrRegion", "postalCode", "countryCode")])
DOC_T = T.StructType([
    T.StructField("instance_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("orderId", T.StringType()), T.StructField("createdTime", T.StringType()),
    T.StructField("lastUpdatedTime", T.StringType()), T.StructField("programs", T.ArrayType(T.StringType())),
    T.StructField("salesChannel", T.StructType([T.StructField("marketplaceName", T.StringType()),
                                                T.StructField("channelName", T.StringType())])),
    T.StructField("fulfillment", T.StructType([T.StructField("fulfillmentStatus", T.StringType()),
                                               T.StructField("fulfilledBy", T.StringType()),
                                               T.StructField("fulfillmentServiceLevel", T.StringType())])),
    T.StructField("proceeds", T.StructType([T.StructField("grandTotal", MONEY_T)])),
    T.StructField("recipient", T.StructType([T.StructField("deliveryAddress", ADDR_T)])),
    T.StructField("orderItems", T.ArrayType(ITEM_T))])


def item(item_id, sku, qty, price, tax="1.00", shipping=None, discount=None, title="Mug"):
    breakdowns = [("ITEM", (price, "EUR"), [("TAX", (tax, "EUR"))])]
    if shipping:
        breakdowns.append(("SHIPPING", (shipping, "EUR"), []))
    if discount:
        breakdowns.append(("DISCOUNT", (discount, "EUR"), []))
    return (item_id, qty, (sku, "B0", title), (breakdowns,))


def doc(order_id, updated, fetched, status, total="10.00", items=None, name="Ann Example", channel="MERCHANT",
        created="2026-06-20T10:00:00Z", instance=1, currency="EUR"):
    # made-up order documents for the tests
    address = (name, "1 Road", "", "Town", "ST", "12345", "DE") if name is not None else None
    return (instance, fetched, order_id, created, updated, ["PRIME"], ("shop.de", channel),
            (status, "MFN", "Std"), ((total, currency),), (address,) if address else None,
            items if items is not None else [item("I1", "SKU-1", 1, "9.00")])


F1 = dt.datetime(2026, 6, 21, 9)
F2 = dt.datetime(2026, 6, 22, 9)
F3 = dt.datetime(2026, 6, 23, 9)


def docs_df(spark, rows):
    return spark.createDataFrame(rows, DOC_T)


def instances_df(spark):
    return spark.createDataFrame([(1, 10, "EUR"), (2, 10, "EUR")], "instance_id long, company_id long, currency string")


def test_import_keeps_newest_document_and_counts_fetches(spark):
    rows = [
        doc("A", "2026-06-20T12:00:00Z", F1, "Pending", name=None),
        doc("A", "2026-06-21T12:00:00Z", F2, "Shipped"),
        doc("A", "2026-06-21T12:00:00Z", F2, "Shipped"),             # exact re-delivery
        doc("A", "2026-06-20T12:00:00Z", F3, "Pending", name=None),  # stale fetch after the newer one
        doc("B", "2026-06-21T12:00:00Z", F1, "", total="abc"),
        doc("B", "2026-06-20T12:00:00Z", F2, "Unshipped"),
        doc(" ", "2026-06-21T12:00:00Z", F1, "Shipped"),
        doc("C", "2026-06-21T12:00:00Z", F1, "Shipped", items=[item(None, "X", 1, "1")]),
    ]
    got = {r["order_id"]: r for r in O.import_orders(docs_df(spark, rows), instances_df(spark)).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"]["status"] == "Shipped" and got["A"]["fetch_count"] == 3
    assert got["A"]["ship_name"] == "Ann Example"
    assert got["B"]["status"] == "Unshipped" and got["B"]["total"] == Decimal("0.0000")
    assert got["B"]["currency"] == "EUR"


def test_status_changes_ignore_replays_and_blanks(spark):
    rows = [
        doc("A", "2026-06-20T12:00:00Z", F1, "Pending"),
        doc("A", "2026-06-21T12:00:00Z", F2, ""),
        doc("A", "2026-06-22T12:00:00Z", F3, "Shipped"),
        doc("A", "2026-06-22T12:00:00Z", F3, "Shipped"),
        doc("A", "2026-06-21T13:00:00Z", F3 + dt.timedelta(hours=1), "Pending"),
    ]
    got = sorted((r["seq"], r["previous_status"], r["status"]) for r in O.status_changes(docs_df(spark, rows)).collect())
    assert got == [(1, None, "Pending"), (2, "Pending", "Shipped")]


def test_order_lines_amounts(spark):
    rows = [doc("A", "2026-06-20T12:00:00Z", F1, "Shipped",
                items=[item("I1", " SKU-1 ", 2, "20.00", tax="3.80", shipping="4.00", discount="-2.00")])]
    line = O.order_lines(docs_df(spark, rows)).first()
    assert line["sku"] == "SKU-1" and line["quantity"] == 2
    assert line["line_total"] == Decimal("25.8000") and line["discount"] == Decimal("2.0000")


def test_daily_series_zero_filled(spark):
    rows = [doc("A", "2026-06-21T12:00:00Z", F1, "Shipped", created="2026-06-29T10:00:00Z", total="10.00"),
            doc("B", "2026-06-21T12:00:00Z", F1, "Canceled", created="2026-06-29T11:00:00Z", total="5.00"),
            doc("C", "2026-06-21T12:00:00Z", F1, "Shipped", created="2026-06-29T12:00:00Z", total="7.00",
                currency="USD"),
            doc("D", "2026-06-21T12:00:00Z", F1, "Shipped", created="2026-07-01T00:00:00Z")]
    orders = O.import_orders(docs_df(spark, rows), instances_df(spark))
    daily = SA.daily_series(orders, instances_df(spark), days=7).collect()
    assert len(daily) == 14
    day = {(r["instance_id"], r["day"]): (r["orders"], r["revenue"]) for r in daily}
    assert day[(1, dt.date(2026, 6, 29))] == (3, Decimal("15.0000"))
    assert day[(2, dt.date(2026, 6, 29))] == (0, Decimal("0.0000"))


def test_weekly_buckets_and_top_products(spark):
    rows = [doc("A", "2026-06-21T12:00:00Z", F1, "Shipped", created="2026-06-29T10:00:00Z",
                items=[item("I1", "S1", 3, "9", title="Tea"), item("I2", "S2", 3, "9", title="")]),
            doc("B", "2026-06-21T12:00:00Z", F1, "Shipped", created="2026-06-15T10:00:00Z",
                items=[item("I3", "S3", 5, "9", title="A very long product title that is cut")])]
    d = docs_df(spark, rows)
    orders = O.import_orders(d, instances_df(spark))
    weeks = SA.weekly_series(orders, instances_df(spark), days=30).where("instance_id = 1").orderBy("week_start")
    assert [r["week_start"] for r in weeks.collect()] == [dt.date(2026, 6, 1), dt.date(2026, 6, 8),
                                                         dt.date(2026, 6, 15), dt.date(2026, 6, 22),
                                                         dt.date(2026, 6, 29)]
    top = SA.top_products_by_units(orders, O.order_lines(d), k=2).orderBy("rank").collect()
    assert [(r["label"], r["units"]) for r in top] == [("A very long product title that is cut", 5), ("S2", 3)]
    assert top[0]["label_short"] == "A very long product title"


def test_demand_buckets(spark):
    rows = [doc("A", "2026-06-21T12:00:00Z", F1, "Shipped", created="2026-06-24T00:00:00Z",
                items=[item("I1", "S1", 2, "9")]),
            doc("B", "2026-06-21T12:00:00Z", F1, "Pending", created="2026-06-25T00:00:00Z",
                items=[item("I2", "S1", 7, "9")])]
    d = docs_df(spark, rows)
    r = SA.demand(O.import_orders(d, instances_df(spark)), O.order_lines(d)).first()
    assert r["units_7d"] == 2 and r["units_30d"] == 2
    assert r["weekly"] == [0] * 12 + [2]


def test_distinct_buyers_exact_when_small(spark):
    rows = [doc(f"O{i}", "2026-06-21T12:00:00Z", F1, "Shipped", name=f"Buyer {i % 3}") for i in range(9)]
    orders = O.import_orders(docs_df(spark, rows), instances_df(spark))
    r = SA.distinct_buyers(orders).first()
    assert r["orders"] == 9 and r["buyers"] == 3


def test_import_log_names_what_each_fetch_did(spark):
    late = dt.datetime(2026, 6, 24, 9)
    rows = [
        doc("A", "2026-06-20T12:00:00Z", F1, "Pending", name=None),
        doc("A", "2026-06-21T12:00:00Z", F2, "Shipped"), doc("A", "2026-06-21T12:00:00Z", F2, "Shipped"),
        doc("A", "2026-06-20T18:00:00Z", F3, "Unshipped"),             # older than what is known
        doc("A", "2026-06-22T12:00:00Z", late, "", name=None),         # newer, but says nothing new
        doc("B", "2026-06-21T12:00:00Z", F1, "Shipped"), doc("B", "2026-06-21T13:00:00Z", F2, "Shipped", total="11.00"),
        doc("B", "2026-06-21T12:00:00Z", F2, "Shipped", instance=2),
        doc(" ", "2026-06-21T12:00:00Z", F1, "Shipped"),
        doc("C", "2026-06-21T12:00:00Z", F1, "Shipped", items=[item(None, "X", 1, "1")]),
        doc("C", "2026-06-21T12:00:00Z", F2, "Shipped"),
    ]
    got = O.import_log(docs_df(spark, rows)).collect()
    assert sorted((r.instance_id, r.order_id or "", r.fetched_at.day, r.outcome, r.reject_reason) for r in got) == [
        (1, "", 21, "rejected", "missing_order_id"),
        (1, "A", 21, "created", None), (1, "A", 22, "updated", None), (1, "A", 23, "unchanged", None), (1, "A", 24, "unchanged", None),
        (1, "B", 21, "created", None), (1, "B", 22, "updated", None),
        (1, "C", 21, "rejected", "missing_item_id"), (1, "C", 22, "created", None), (2, "B", 22, "created", None)]
