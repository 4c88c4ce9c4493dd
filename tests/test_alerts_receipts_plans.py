"""Alerts, warehouse receipts, inbound plans and losses over small made-up rows."""

import datetime as dt
import json
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from mercatus.operators.overlap import dealt_out
from mercatus.plans import alerts, inbound_plans, losses, operations, receipts, reports

NOW = dt.datetime(2026, 7, 1)


def at(day, hour=0):
    return dt.datetime(2026, 6, day, hour)


# ---------------------------------------------------------------- alerts

@pytest.fixture(scope="module")
def stored(spark):
    rows = [(1, 1, "stuck_job", 5, None, None, "new", at(1), None),
            (2, 1, "stuck_job", 6, None, None, "acknowledged", at(1), None),
            (3, 1, "critical_inventory_mismatch", None, 7, "S", "resolved", at(1), at(2)),
            (4, 1, "stuck_job", 8, None, None, "new", at(1), None),
            (5, 1, "event_review", None, None, None, "new", at(1), None),
            (6, 2, "stuck_job", 9, None, None, "dismissed", at(1), None),
            # an older alert about the same matter as record 1
            (7, 1, "stuck_job", 5, None, None, "resolved", at(1) - dt.timedelta(9), at(1))]
    return spark.createDataFrame(rows, "record_id long, instance_id long, alert_type string, job_id long, run_id long, "
                                       "subject string, state string, raised_at timestamp, resolved_at timestamp")


@pytest.fixture(scope="module")
def conditions(spark):
    rows = [(1, "stuck_job", 5, None, None), (1, "stuck_job", 6, None, None), (1, "stuck_job", 6, None, None),
            (1, "critical_inventory_mismatch", None, 7, "S"), (3, "authorization_revoked", None, None, None)]
    return alerts.with_severity(spark.createDataFrame(
        rows, "instance_id long, alert_type string, job_id long, run_id long, subject string").withColumn("detail", F.lit("d")))


def test_alerts_open_renew_and_resolve(stored, conditions):
    got = alerts.lifecycle(stored, conditions, as_of=NOW)
    found = {(r.record_id, r.alert_type, r.state, r.raised_at, r.resolved_at, r.change) for r in got.collect()}
    assert found == {
        (1, "stuck_job", "new", at(1), None, "unchanged"), (2, "stuck_job", "new", at(1), None, "renewed"),
        (3, "critical_inventory_mismatch", "new", NOW, None, "reopened"), (4, "stuck_job", "resolved", at(1), NOW, "resolved"),
        (5, "event_review", "new", at(1), None, "unchanged"), (6, "stuck_job", "dismissed", at(1), None, "unchanged"),
        (7, "stuck_job", "resolved", at(1) - dt.timedelta(9), at(1), "unchanged"),
        (None, "authorization_revoked", "new", NOW, None, "opened")}
    # the same evaluation of what is stored now changes nothing
    later = NOW + dt.timedelta(1)
    again = alerts.lifecycle(got.withColumn("record_id", F.coalesce("record_id", F.lit(99))), conditions, as_of=later)
    assert {r.change for r in again.collect()} == {"unchanged"}


def test_types_not_evaluated_stay(stored, conditions):
    got = alerts.lifecycle(stored, conditions, ("critical_inventory_mismatch",), NOW).where("change <> 'unchanged'")
    assert [(r.record_id, r.change) for r in got.collect()] == [(3, "reopened")]


def test_jobs_that_need_a_person(spark):
    rows = [(1, "order_import", None, "failed", 5, None, at(30)), (2, "inbound_operation", "create_plan", "running", 0, None, at(29)),
            (3, "report_import", None, "running", 0, None, at(29)), (4, "report_import", None, "done", 9, None, at(29)),
            (5, "inbound_operation", "create_plan", "partial", 0, None, at(29)), (6, "order_import", None, "running", 0, "w1", at(29))]
    jobs = spark.createDataFrame(rows, "job_id long, kind string, operation string, state string, retry_count long, worker string, "
                                       "last_activity_at timestamp")
    absent = {"operation_ref": "string", "max_retries": "long", "records_found": "long", "http_status": "int", "error_code": "string",
              "error_message": "string", "retry_after": "double", "started_at": "timestamp", "finished_at": "timestamp",
              "next_run_at": "timestamp", "created_at": "timestamp"}
    jobs = jobs.withColumns({c: F.lit(None).cast(t) for c, t in absent.items()})
    jobs = jobs.withColumns({"instance_id": F.lit(1), "records_processed": F.lit(0)})
    got = {(r.alert_type, r.job_id) for r in alerts.job_conditions(jobs, NOW).collect()}
    assert got == {("retry_exhausted", 1), ("stuck_job", 2), ("inbound_blocked", 2), ("stuck_job", 3), ("inbound_blocked", 5)}


def test_first_supplier(spark):
    rows = [(1, "supplier", 7, "late", 2, D("1"), 3), (2, "supplier", 7, "tied", 1, D("0"), None), (3, "supplier", 7, "tied too", 1, D("5"), 4),
            (4, "offer", 8, None, None, D("2"), None), (5, "supplier", 9, "only", None, D("6"), 2)]
    notes = spark.createDataFrame(rows, "note_id long, kind string, product_id long, supplier string, position long, "
                                        "price decimal(18,4), lead_days long")
    assert {tuple(r) for r in operations.first_suppliers(notes).collect()} == {(7, "tied", None, None), (9, "only", D("6.0000"), 2)}


# ---------------------------------------------------------------- receipts

def test_amounts_are_dealt_out_in_order(spark):
    rng = random.Random(5)
    sides = [[(k, f"{side}{i}", i // 2, rng.randrange(4)) for k in range(4) for i in range(rng.randrange(1, 9))] for side in "ds"]
    frames = [spark.createDataFrame(rows, "k long, id string, place long, amount long") for rows in sides]
    want = set()
    for k in range(4):
        # one unit after another
        units = [[r[1] for r in sorted((r for r in side if r[0] == k), key=lambda r: (r[2], r[1])) for _ in range(r[3])] for side in sides]
        n = max(map(len, units))
        pairs = list(zip(*(u + [None] * (n - len(u)) for u in units)))
        want |= {(k, *p, pairs.count(p)) for p in pairs}
    assert {tuple(r) for r in dealt_out(*frames, ["k"]).collect()} == want


def test_receipts_fill_shipments_first_in_first_out(spark):
    expected = spark.createDataFrame(
        [("a", 1, "R", "T", 5, "S", at(1), D(10)), ("b", 1, "R", "T", 5, "S", at(2), D(4)), ("c", 1, "R", None, 5, "S", at(1), D(3)),
         ("d", 1, "R", "T", None, "?", at(1), D(3)), ("e", 1, "R", "U", 5, "S", at(1), D(2))],
        "shipment_key string, instance_id long, removal_id string, tracking_number string, product_id long, sku string, "
        "shipped_at timestamp, shipped decimal(18,4)")
    schema = "record_id long, instance_id long, removal_id string, tracking_number string, product_id long, quantity decimal(18,4), received_at timestamp"

    def run(*rows):
        found = receipts.allocated(expected, spark.createDataFrame([(i, 1, "R", *r) for i, r in enumerate(rows)], schema)).collect()
        return {(r.shipment_key or f"record {r.record_id}", r.received, r.state) for r in found}

    rest = {("c", D("3.0000"), "received"), ("d", D("0.0000"), "not_received"), ("e", D("2.0000"), "received"),
            ("record 1", D("1.0000"), "surplus")}
    others = [(" ", 5, D(3), at(3)), ("U", 5, D(3), at(3))]
    two = run(*others, ("T", 5, D(7), at(3)), ("T", 5, D(5), at(4)), ("T", 5, D(-2), at(4)))
    one = run(*others, ("T", 5, D(12), at(3)))
    assert two == one == rest | {("a", D("10.0000"), "received"), ("b", D("2.0000"), "partially_received")}


# ---------------------------------------------------------------- inbound plans

@pytest.fixture(scope="module")
def catalog(spark):
    listings = spark.createDataFrame([(i, 1 + i % 2, f"S{i} ", 7 if i != 4 else None) for i in range(6)],
                                     "listing_id long, instance_id long, sku string, product_id long")
    return (listings, spark.createDataFrame([(7, True)], "product_id long, is_storable boolean"),
            spark.createDataFrame([(1, "MP1", "DE"), (2, "MP2", "US")], "instance_id long, marketplace_code string, country_code string"))


PLAN_LINE = "line_id long, instance_id long, plan_id string, plan_state string, sku string, quantity_dispatched long, prep_owner string, label_owner string"


def test_one_bad_line_rejects_its_plan(spark, catalog):
    own = ("SELLER", "NONE")
    rows = [(2, 1, "good", "active", "S2", 5, *own), (1, 1, "good", "active", " S0", 500_000, *own),
            (3, 1, "bad", "active", "S0", 1, *own), (4, 1, "bad", "active", "S4", 0, "SELLER", None), (5, 1, "bad", "active", "", 500_001, *own),
            (6, 2, "us", "active", "S1", 1, "MARKETPLACE", "SELLER"), (7, 1, "gone", "cancelled", "S0", 1, *own),
            (8, 1, "n" * 41, "active", "S0", 1, *own), (9, 1, "n" * 40, "active", "S0", 1, "MARKETPLACE", "SELLER")]
    address = {"name": "Shop ", "addressLine1": "Way 1", "city": "Bonn", "postalCode": "5", "countryCode": "DE", "phoneNumber": "1"}
    got = {r.plan_id: r for r in inbound_plans.plan_documents(spark.createDataFrame(rows, PLAN_LINE), *catalog, address).collect()}
    assert {k: r.reasons for k, r in got.items()} == {
        "good": [], "bad": ["bad_quantity", "label_owner", "missing_sku", "unmapped"], "us": ["prep_owner"], "n" * 41: ["long_name"], "n" * 40: []}
    assert json.loads(got["good"].document) == {
        "name": "good", "destinationMarketplaces": ["MP1"], "sourceAddress": address | {"name": "Shop"},
        "items": [{"msku": "S0", "quantity": 500_000, "prepOwner": "SELLER", "labelOwner": "NONE"},
                  {"msku": "S2", "quantity": 5, "prepOwner": "SELLER", "labelOwner": "NONE"}]}
    assert got["bad"].document is None


def test_plans_hold_2000_lines_at_most(spark, catalog):
    lines = spark.range(4001).select(F.col("id").alias("line_id"), F.lit(1).alias("instance_id"),
                                     F.when(F.col("id") < 2000, "fits").otherwise("over").alias("plan_id"), F.lit("active").alias("plan_state"),
                                     F.lit("S0").alias("sku"), F.lit(1).alias("quantity_dispatched"), F.lit("SELLER").alias("prep_owner"),
                                     F.lit("SELLER").alias("label_owner"))
    got = {r.plan_id: r for r in inbound_plans.plan_documents(lines, *catalog).collect()}
    assert got["fits"].n_lines == 2000 and len(json.loads(got["fits"].document)["items"]) == 2000
    assert got["over"].n_lines == 2001 and got["over"].reasons == ["too_many_lines"] and got["over"].document is None


def test_addresses_name_all_that_is_wrong():
    with pytest.raises(ValueError, match="city is missing.*countryCode has more than 2"):
        inbound_plans.checked_address({"name": "n", "addressLine1": "a", "postalCode": "1", "countryCode": "DEU", "phoneNumber": "1", "city": " "})


# ---------------------------------------------------------------- report rows

def report(spark, rows):
    """Rows of (report type, cells), each in a file of its own line number."""
    return spark.createDataFrame([(t, 1, "f", i, at(1), c) for i, (t, c) in enumerate(rows)],
                                 "report_type string, instance_id long, file string, row_no long, landed_at timestamp, cells map<string,string>")


def test_losses_less_what_was_found_and_paid(spark):
    def event(reason, quantity, sku="A", ref="1"):
        return "inventory_ledger", {"Event Type": "Adjustments", "Date": "2026-05-01", "MSKU": sku, "Reason": reason, "Quantity": quantity,
                                    "Reference ID": ref}

    def paid(number, reason, total, sku="A", **cells):
        return "reimbursements", {"reimbursement-id": number, "approval-date": "2026-05-09T00:00:00Z", "sku": sku, "reason": reason,
                                  "quantity-reimbursed-total": total} | cells

    rows = report(spark, [
        event("Lost_warehouse", "-5"), event("Lost_warehouse", "-5"), event("Found", "2"), event("Damaged", None, ref="2"),
        paid("R1", "Lost_warehouse", "3"), paid("R2", "Reimbursement_Reversal", "-2", **{"original-reimbursement-id": "R1"}),
        paid("R3", "CustomerReturn", "9"), paid("R4", "Reimbursement_Reversal", "-9", **{"original-reimbursement-id": "R3"}),
        event("Damaged", "-1", "B"), paid("R5", "Damaged_Warehouse", None, "B", **{"quantity-reimbursed-cash": "4"}),
        event("Found", "1", "C"), event("Lost", "-1", "unlisted")])
    listings = spark.createDataFrame([(1, 1, "A", None, None, None, D("1.2345")), (2, 1, "B", None, None, None, None), (3, 1, "C", None, None, None, D(1))],
                                     "listing_id long, instance_id long, sku string, fnsku string, asin string, product_id long, price decimal(18,4)")
    pages = spark.createDataFrame([], "instance_id long, summaries array<struct<sellerSku:string,fnSku:string>>")
    records = losses.loss_records(reports.canonical_rows(rows), listings, pages)
    got = {tuple(r) for r in losses.open_losses(records, listings).collect()}
    money = lambda *values: [D(v).quantize(D("0.0001")) for v in values]
    assert got == {(1, 1, "A", *money(5, 0, 2, 1, 2, "2.4690")), (2, 1, "B", *money(0, 1, 0, 4, 0), None)}
    assert [(r.category, r.units) for r in records.where("listing_id IS NULL").collect()] == [("lost", D("1.0000"))]


def test_refused_rows_keep_their_reasons(spark):
    rows = report(spark, [
        ("reimbursements", {"reimbursement-id": "", "approval-date": "soon"}), ("reimbursements", {"reimbursement-id": "1", "approval-date": "2026-05-01"}),
        ("removal_orders", {"order-id": "R", "requested-quantity": "-1"}), ("removal_orders", {"order-id": " ", "requested-quantity": "1"}),
        ("removal_orders", {"order-id": "R", "requested-quantity": "1"})])
    got = reports.quarantined_rows(reports.canonical_rows(rows)).orderBy("row_no").collect()
    assert [tuple(r) for r in got] == [
        ("reimbursements", 1, "f", 0, ["missing_reimbursement_id", "unreadable_approval_date"]),
        ("removal_orders", 1, "f", 2, ["bad_quantity"]), ("removal_orders", 1, "f", 3, ["missing_order_id"])]
