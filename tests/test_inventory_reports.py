import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from mercatus.plans import inventory as INV
from mercatus.plans import reports as R

T0 = dt.datetime(2026, 1, 1)
MOVES = ("move_id long, instance_id long, product_id long, from_bucket string, to_bucket string,"
         " quantity decimal(18,4), state string, done_at timestamp, origin string")


def test_balances_and_balances_at_runs(spark):
    moves = spark.createDataFrame([
        (1, 1, 7, "warehouse", "transit", Decimal("10"), "done", T0, None),
        (2, 1, 7, "transit", "sellable", Decimal("6"), "done", T0 + dt.timedelta(days=2), None),
        (3, 1, 7, "sellable", "customer", Decimal("1"), "cancel", T0 + dt.timedelta(days=3), None),
        (4, 1, 7, "sellable", "customer", Decimal("2"), "done", T0 + dt.timedelta(days=5), None)], MOVES)
    got = {r["bucket"]: r["on_hand"] for r in INV.balances(moves, T0 + dt.timedelta(days=3)).collect()}
    assert got == {"warehouse": Decimal("-10.0000"), "transit": Decimal("4.0000"), "sellable": Decimal("6.0000")}
    runs = spark.createDataFrame([(1, 100, T0 + dt.timedelta(days=1)), (1, 101, T0 + dt.timedelta(days=4)),
                                  (1, 102, T0 + dt.timedelta(days=9))], "instance_id long, run_id long, run_at timestamp")
    at = {(r["run_id"], r["bucket"]): r["on_hand"] for r in INV.balances_at_runs(moves, runs).collect()}
    for run_id, day in ((100, 1), (101, 4), (102, 9)):
        brute = {r["bucket"]: r["on_hand"] for r in INV.balances(moves, T0 + dt.timedelta(days=day)).collect()}
        assert {b: v for (rid, b), v in at.items() if rid == run_id} == brute


SUMMARY = T.StructType([
    T.StructField("sellerSku", T.StringType()), T.StructField("asin", T.StringType()),
    T.StructField("fnSku", T.StringType()), T.StructField("condition", T.StringType()),
    T.StructField("lastUpdatedTime", T.StringType()), T.StructField("totalQuantity", T.LongType()),
    T.StructField("inventoryDetails", T.StructType([
        T.StructField("fulfillableQuantity", T.LongType()), T.StructField("inboundWorkingQuantity", T.LongType()),
        T.StructField("inboundShippedQuantity", T.LongType()), T.StructField("inboundReceivingQuantity", T.LongType()),
        T.StructField("reservedQuantity", T.StructType([
            T.StructField("totalReservedQuantity", T.LongType()),
            T.StructField("pendingCustomerOrderQuantity", T.LongType()),
            T.StructField("pendingTransshipmentQuantity", T.LongType()),
            T.StructField("fcProcessingQuantity", T.LongType())])),
        T.StructField("unfulfillableQuantity", T.StructType([
            T.StructField("totalUnfulfillableQuantity", T.LongType())]))]))])
PAGES = T.StructType([T.StructField("instance_id", T.LongType()), T.StructField("run_id", T.LongType()),
                      T.StructField("page_no", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
                      T.StructField("next_token", T.StringType()), T.StructField("summaries", T.ArrayType(SUMMARY))])


def summary(sku, fulfillable, shipped=0):
    return (sku, "B1", "X1", "NewItem", "2026-01-02T00:00:00Z", fulfillable + shipped,
            (fulfillable, 0, shipped, 0, (0, 0, 0, 0), (0,)))


def test_snapshot_rejects_partial_runs_and_audit(spark):
    pages = spark.createDataFrame([
        (1, 10, 1, T0, "t", [summary("A", 5)]), (1, 10, 1, T0, "t", [summary("A", 5)]),
        (1, 10, 2, T0, None, [summary("B", 3, shipped=2)]),
        (1, 11, 1, T0, "t", [summary("A", 5)]), (1, 11, 3, T0, None, [summary("B", 3)]),
        (1, 12, 1, T0, "more", [summary("A", 5)])], PAGES)
    verdicts = {r["run_id"]: r["reasons"] for r in INV.run_verdicts(pages).collect()}
    assert verdicts == {10: [], 11: ["page_gap"], 12: ["unfinished"]}
    snap = {r["sku"]: r["fulfillable"] for r in INV.snapshot(pages).collect()}
    assert snap == {"A": 5, "B": 3}
    listings = spark.createDataFrame([(1, 1, "A", 7, "AFN"), (2, 1, "C", 8, "AFN"), (3, 1, "B", None, "AFN")],
                                     "listing_id long, instance_id long, sku string, product_id long, channel string")
    products = spark.createDataFrame([(7, True), (8, True)], "product_id long, is_storable boolean")
    moves = spark.createDataFrame([(1, 1, 7, "received", "sellable", Decimal("5"), "done", T0 - dt.timedelta(days=1),
                                    None)], MOVES)
    audit = {r["sku"]: (r["status"], r["severity"], r["diff_sellable"], r["diff_transit"])
             for r in INV.audit(pages, listings, products, moves).collect()}
    assert audit["A"] == ("matched", "info", Decimal("0.0000"), Decimal("0.0000"))
    assert audit["B"][0:2] == ("unmapped", "critical")
    assert audit["C"][0:2] == ("not_returned", "warning")


ROWS = ("report_type string, instance_id long, file string, row_no long, landed_at timestamp,"
        " cells map<string,string>")


def test_canonical_cells_and_padding(spark):
    rows = spark.createDataFrame([
        ("inventory_ledger", 1, "f1", 2, T0, {"Reference ID": " 77 ", "Event Type": "Adjustments"}),
        ("inventory_ledger", 1, "f1", 3, T0, {"ReferenceID": "78"}),
        ("inventory_ledger", 1, "f1", 3, T0, {"ReferenceID": "78"})], ROWS)
    got = {r["row_no"]: r["cells"] for r in R.normalise_cells(rows).collect()}
    assert got == {2: {"referenceid": "77", "eventtype": "Adjustments"}, 3: {"referenceid": "78", "eventtype": ""}}


def _return_cells(order="111-1", qty="1", date="2026-01-05T10:00:00Z", sku="A", disposition="SELLABLE"):
    return {"return-date": date, "order-id": order, "sku": sku, "asin": "", "fnsku": "X1", "quantity": qty,
            "fulfillment-center-id": "FC1", "detailed-disposition": disposition, "reason": "DEFECTIVE",
            "status": "ok", "license-plate-number": "LPN1", "customer-comments": "made-up comment"}


def test_returns_import_dedupes_and_quarantines(spark):
    rows = spark.createDataFrame([
        ("customer_returns", 1, "a.tsv", 2, T0, _return_cells()),
        ("customer_returns", 1, "b.tsv", 2, T0 + dt.timedelta(days=1), _return_cells()),
        ("customer_returns", 1, "a.tsv", 3, T0, _return_cells(qty="0")),
        ("customer_returns", 1, "a.tsv", 4, T0, _return_cells(date="2026-01-05")),
        ("customer_returns", 1, "a.tsv", 5, T0, _return_cells(order="", disposition="Carrier Damaged"))], ROWS)
    rets = R.import_returns(rows).collect()
    assert len(rets) == 1 and rets[0]["quantity"] == Decimal("1.0000") and rets[0]["disposition_class"] == "sellable"
    import hashlib
    key = hashlib.sha256("1|111-1|A|X1|2026-01-05T10:00:00Z|1.0|FC1|LPN1|SELLABLE|DEFECTIVE".encode()).hexdigest()
    assert rets[0]["return_key"] == key
    q = {r["row_no"]: r["reasons"] for r in R.quarantined_returns(rows).collect()}
    assert q == {3: ["bad_quantity"], 4: ["bad_return_date"], 5: ["missing_order_id"]}


def _ledger(ref, qty, reason, fnsku="X1", date="2026-01-05"):
    return {"Date": date, "FNSKU": fnsku, "ASIN": "B1", "MSKU": "A", "Event Type": "Adjustments",
            "Reference ID": ref, "Quantity": qty, "Fulfillment Center": "FC", "Disposition": "SELLABLE",
            "Reason": reason, "Country": "DE"}


def test_found_links_need_a_unique_loss(spark):
    rows = spark.createDataFrame([
        ("inventory_ledger", 1, "l.tsv", 2, T0, _ledger("1", "-2", "Lost_Warehouse", date="2026-01-01")),
        ("inventory_ledger", 1, "l.tsv", 3, T0, _ledger("2", "2", "Found", date="2026-01-02")),
        ("inventory_ledger", 1, "l.tsv", 4, T0, _ledger("3", "-3", "Missing", date="2026-01-01")),
        ("inventory_ledger", 1, "l.tsv", 5, T0, _ledger("4", "-3", "lost", date="2026-01-01")),
        ("inventory_ledger", 1, "l.tsv", 6, T0, _ledger("5", "3", "Found", date="2026-01-03")),
        ("inventory_ledger", 1, "l.tsv", 7, T0, _ledger("6", "5", "Found", date="2026-01-03"))], ROWS)
    events = R.import_ledger_events(rows)
    cats = {r["reference_id"]: r["category"] for r in events.collect()}
    assert cats == {"1": "lost", "2": "found", "3": "lost", "4": "lost", "5": "found", "6": "found"}
    keys = {r["reference_id"]: r["event_key"] for r in events.collect()}
    got = {r["event_key"]: (r["link_status"], r["lost_event_key"]) for r in R.link_found_to_lost(events).collect()}
    assert got[keys["2"]] == ("linked", keys["1"])
    assert got[keys["5"]] == ("review", None)
    assert got[keys["6"]] == ("not_found", None)
