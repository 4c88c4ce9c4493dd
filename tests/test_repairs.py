"""Cases that need exact times, null keys, missing rows, long chains or tables stored as folders."""

import datetime as dt

from pyspark.sql import functions as F

from mercatus.operators import connected_components
from mercatus.plans import apilog, inventory, reports, sales

UTC = dt.timezone.utc


def test_long_chain_is_one_component(spark):
    links = spark.range(150).select("id", (F.col("id") + 1).alias("next"))
    found = connected_components(links).collect()
    assert len(found) == 150 and {r.component for r in found} == {0}


def test_a_later_call_in_the_same_second_is_not_counted(spark):
    start = dt.datetime(2026, 3, 1, 10, 59, 59, tzinfo=UTC)
    rows = [(1, 0.1, 200, "a"), (2, 0.2, 503, "a"), (3, 0.3, 503, "b"), (4, 0.9, 401, "c"), (5, 1.5, 503, "d")]
    calls = spark.createDataFrame([(i, 7, start + dt.timedelta(seconds=s), status, op) for i, s, status, op in rows],
                                  "log_id long, instance_id long, called_at timestamp, status int, operation string")
    labelled = calls.withColumn("category", F.when(F.col("status") == 503, "marketplace_service"))
    got = {r.log_id: (r.distinct_ops, r.auth_healthy, r.incident) for r in apilog.incidents(calls, labelled).collect()}
    assert got == {2: (1, True, False), 3: (2, True, True), 5: (3, False, False)}


def test_losses_without_date_or_quantity_are_not_linked(spark):
    day = dt.datetime(2026, 1, 5, tzinfo=UTC)
    events = spark.createDataFrame([
        ("f1", 1, "X1", day, 2, "found"), ("l1", 1, "X1", None, -2, "lost"),
        ("f2", 1, "X2", day, None, "found"), ("l2", 1, "X2", day, None, "lost"),
        ("f3", 1, "X3", day, 1, "found"), ("l3", 1, "X3", day, -1, "lost")],
        "event_key string, instance_id long, fnsku string, event_at timestamp, quantity int, category string")
    got = {r.event_key: (r.link_status, r.lost_event_key) for r in reports.link_found_to_lost(events).collect()}
    assert got == {"f1": ("not_found", None), "f2": ("not_found", None), "f3": ("linked", "l3")}


def test_skus_without_units_are_not_the_worst_seller(spark):
    at = sales.DEFAULT_AS_OF - dt.timedelta(days=1)
    orders = spark.createDataFrame([(1, "o", at, 5.0)],
                                   "instance_id long, order_id string, purchased_at timestamp, total double")
    lines = spark.createDataFrame([(1, "o", "none", 0), (1, "o", "two", 2), (1, "o", "five", 5)],
                                  "instance_id long, order_id string, sku string, quantity long")
    assert {(r.best_sku, r.worst_sku) for r in sales.best_worst(orders, lines).collect()} == {("five", "two")}


def test_default_instants_name_their_zone():
    for module in (apilog, inventory, sales):
        assert module.DEFAULT_AS_OF == dt.datetime(2026, 7, 1, tzinfo=UTC)


def test_removal_lines_with_blank_keys_keep_their_flags(spark):
    at = dt.datetime(2026, 2, 1, tzinfo=UTC)
    line = {"order-id": "R1", "sku": "A", "disposition": "Sellable", "order-type": "Return", "requested-quantity": "5"}
    ship = {"order-id": "R1", "sku": "A", "disposition": "Sellable", "shipped-quantity": "9", "carrier": "c",
            "tracking-number": "t", "removal-order-type": "Return", "shipment-date": "2026-02-01T00:00:00Z"}
    rows = spark.createDataFrame([("removal_orders", 1, "a", 2, at, line), ("removal_shipments", 1, "b", 2, at, ship)],
                                 "report_type string, instance_id long, file string, row_no int, landed_at timestamp, "
                                 "cells map<string,string>")
    listings = spark.createDataFrame([(1, "A", 10)], "instance_id long, sku string, product_id long")
    assert [r.flag for r in reports.link_removal_shipments(rows, listings).collect()] == ["above_requested"]
