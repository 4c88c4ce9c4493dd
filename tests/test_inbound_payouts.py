import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from mercatus.plans import inbound as I

ITEM = T.StructType([T.StructField("ShipmentId", T.StringType()), T.StructField("SellerSKU", T.StringType()),
                     T.StructField("FulfillmentNetworkSKU", T.StringType()), T.StructField("QuantityShipped", T.LongType()),
                     T.StructField("QuantityReceived", T.LongType()), T.StructField("QuantityInCase", T.LongType())])
POLLS = T.StructType([T.StructField("instance_id", T.LongType()), T.StructField("shipment_id", T.StringType()),
                      T.StructField("poll_no", T.LongType()), T.StructField("polled_at", T.TimestampType()),
                      T.StructField("shipment_status", T.StringType()), T.StructField("items", T.ArrayType(ITEM))])
T0 = dt.datetime(2026, 1, 1)


def polls_df(spark, received, status="RECEIVING", last_status=None, shipment="S1", sku="A", d_shipped=100):
    rows = []
    for i, r in enumerate(received, start=1):
        st = last_status if (last_status and i == len(received)) else status
        rows.append((1, shipment, i, T0 + dt.timedelta(days=i), st, [(shipment, sku, "X1", d_shipped, r, 0)]))
    return spark.createDataFrame(rows, POLLS)


def static(spark, dispatched=100):
    lines = spark.createDataFrame([(1, 1, "P1", "active", "S1", "A", "X1", 7, dispatched, T0)],
                                  "line_id long, instance_id long, plan_id string, plan_state string, shipment_id string,"
                                  " sku string, fnsku string, product_id long, quantity_dispatched long,"
                                  " dispatched_at timestamp")
    listings = spark.createDataFrame([(1, 1, "A", 7)], "listing_id long, instance_id long, sku string, product_id long")
    products = spark.createDataFrame([(7, True)], "product_id long, is_storable boolean")
    return lines, listings, products


def deltas_for(spark, received, **kw):
    lines, listings, products = static(spark)
    matched = I.match_items(polls_df(spark, received, **kw), lines, listings, products)
    return [r["delta"] for r in I.deltas(matched).orderBy("poll_no").collect()]


def test_receiving_rule_examples(spark):
    assert deltas_for(spark, [30, 80, 100]) == [30, 50, 20]
    assert deltas_for(spark, [30, 30]) == [30]
    assert deltas_for(spark, [105]) == []
    assert deltas_for(spark, [105, 100, 100]) == [100]
    assert deltas_for(spark, [80, 78]) == [80]


def test_shortage_on_closed_poll(spark):
    lines, listings, products = static(spark)
    matched = I.match_items(polls_df(spark, [98], last_status="CLOSED"), lines, listings, products)
    got = {(r["type"], r["quantity"]) for r in I.discrepancies(matched).collect()}
    assert ("shortage", 2) in got


def test_rejected_poll_and_missing_line(spark):
    lines, listings, products = static(spark)
    polls = spark.createDataFrame([(1, "S1", 1, T0, "RECEIVING", [("S1", "A", "X1", 100, -1, 0)]),
                                   (1, "S1", 2, T0, "RECEIVING", [("S1", "B", "X9", 5, 5, 0)])], POLLS)
    got = {(r["poll_no"], r["sku"]): r["status"] for r in I.match_items(polls, lines, listings, products).collect()}
    assert got == {(1, "A"): "rejected", (2, "A"): "missing", (2, "B"): "unmapped"}


PAYOUTS = ("payout_id long, instance_id long, source string, reference string, payout_date date, currency string,"
           " received decimal(18,4), receipt_state string, matched_flag boolean,"
           " allocations array<struct<settlement_id:string,allocated:decimal(18,4)>>")


def recon_df(spark, reported="78000"):
    return spark.createDataFrame([(1, "S1", "EUR", Decimal(reported))],
                                 "instance_id long, settlement_id string, currency string, reported decimal(18,4)")
