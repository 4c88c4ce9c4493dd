import datetime as dt
from decimal import Decimal

from mercatus.plans import adjustments as ADJ
from mercatus.plans import catalog as C
from mercatus.plans import feeds as FD
from mercatus.plans import matching as M
from mercatus.plans import orders as O

T0 = dt.datetime(2026, 1, 1)


def test_price_messages_numbered_by_sku(spark):
    listings = spark.createDataFrame(
        [(1, 1, "b", 7, Decimal("1234.505")), (2, 1, "a", 8, Decimal("10")), (3, 1, "c", None, Decimal("5")),
         (4, 1, "d", 9, Decimal("0")), (5, 2, "z", 9, Decimal("3.1"))],
        "listing_id long, instance_id long, sku string, product_id long, price decimal(18,4)")
    instances = spark.createDataFrame([(1, "EUR"), (2, "JPY")], "instance_id long, currency string")
    got = sorted((r["instance_id"], r["message_id"], r["sku"], r["price_text"], r["currency"])
                 for r in FD.price_messages(listings, instances).collect())
    assert got == [(1, 1, "a", "10.00", "EUR"), (1, 2, "b", "1234.51", "EUR"), (2, 1, "z", "3.10", "JPY")]


MOVES = ("move_id long, instance_id long, product_id long, from_bucket string, to_bucket string,"
         " quantity decimal(18,4), state string, done_at timestamp, origin string")


def test_adjustment_requests_never_overdraw_a_bucket(spark):
    events = spark.createDataFrame(
        [("e1", 1, T0, Decimal("-3"), "lost"), ("e2", 1, T0 + dt.timedelta(days=1), Decimal("-3"), "lost"),
         ("e3", 1, T0 + dt.timedelta(days=2), Decimal("-1"), "damaged"), ("e4", 2, T0, Decimal("-1"), "lost"),
         ("e5", 1, T0, Decimal("-1"), "lost")],
        "event_key string, instance_id long, event_at timestamp, quantity decimal(18,4), category string")
    links = spark.createDataFrame([], "event_key string, link_status string")
    resolution = spark.createDataFrame([("ledger", k, 7) for k in ("e1", "e2", "e3", "e4", "e5")],
                                       "kind string, event_key string, product_id long")
    instances = spark.createDataFrame([(1, "event_moves"), (2, "report_only")], "instance_id long, stock_policy string")
    moves = spark.createDataFrame([(1, 1, 7, "received", "sellable", Decimal("5"), "done", T0 - dt.timedelta(days=1),
                                    None),
                                   (2, 1, 7, "sellable", "disposal", Decimal("1"), "done", T0, "e5")], MOVES)
    got = {r["event_key"]: (r["state"], r["reason"]) for r in
           ADJ.propose_moves(events, links, resolution, instances, moves, T0 + dt.timedelta(days=10)).collect()}
    # a small request after a refused one waits too: requests are taken strictly in event order
    assert got == {"e1": ("proposed", None), "e2": ("review", "insufficient_stock"),
                   "e3": ("review", "insufficient_stock")}


def test_refund_links_need_one_return(spark):
    lines = spark.createDataFrame(
        [("f", 2, 1, "O1", "A", None, "refund"), ("f", 3, 1, "O2", None, None, "refund"),
         ("f", 4, 1, None, None, None, "refund"), ("f", 5, 1, "O1", "A", None, "sale")],
        "file string, row_no long, instance_id long, order_id string, sku string, order_item_code string,"
        " category string")
    returns = spark.createDataFrame([("r1", 1, "O1", "A"), ("r2", 1, "O2", "B"), ("r3", 1, "O2", "C")],
                                    "return_key string, instance_id long, order_id string, sku string")
    links = spark.createDataFrame([], "return_key string, order_item_id string")
    got = {r["row_no"]: (r["link_status"], r["return_key"]) for r in M.link_refunds(lines, returns, links).collect()}
    assert got == {2: ("linked", "r1"), 3: ("ambiguous", None), 4: ("return_not_found", None)}


def test_order_actions_follow_the_sales_order_state(spark):
    changes = spark.createDataFrame(
        [(1, "A", 1, "Pending", T0), (1, "A", 2, "Unshipped", T0), (1, "A", 3, "Shipped", T0),
         (1, "A", 4, "Canceled", T0), (1, "B", 1, "Shipped", T0), (1, "C", 1, "Canceled", T0),
         (1, "D", 1, "Shipped", T0)],
        "instance_id long, order_id string, seq int, status string, changed_at timestamp")
    converted = spark.createDataFrame([(1, "A"), (1, "B"), (1, "C")], "instance_id long, order_id string")
    got = {(r["order_id"], r["seq"]): r["action"] for r in O.decide_actions(changes, converted).collect()}
    assert got == {("A", 1): "skip", ("A", 2): "confirm", ("A", 3): "invoice", ("A", 4): "review",
                   ("B", 1): "confirm", ("C", 1): "cancel", ("D", 1): "skip"}


def test_catalog_groups(spark):
    listings = spark.createDataFrame(
        [(1, 1, "a", "Running Shoes"), (2, 1, "b", "phone-case"), (3, 1, "c", "tv"), (4, 1, "d", "widget"),
         (5, 1, "e", None)], "listing_id long, instance_id long, sku string, product_type string")
    groups = {"feet": ["SHOES"], "calls": ["PHONE_CASE_LEATHER", "PHONE"], "screens": ["TV", "PHONE_CASE"]}
    got = {r["listing_id"]: r["product_type_group"] for r in C.categorize_listings(listings, groups).collect()}
    assert got == {1: "feet", 2: "calls", 3: "screens", 4: "general", 5: "general"}
    defaults = {r["listing_id"]: r["product_type_group"] for r in C.categorize_listings(listings).collect()}
    assert defaults == {1: "footwear", 2: "general", 3: "general", 4: "general", 5: "general"}


def test_reimbursement_cascade_tiers_and_ambiguity(spark):
    reimb = spark.createDataFrame([
        ("k1", 1, "lost_inventory", None, None, "R1", T0, "A", "X1", None, Decimal("2"), "2", []),
        ("k2", 1, "lost_inventory", None, None, "R2", T0, "B", "X2", None, Decimal("1"), "1", []),
        ("k3", 1, "customer_return", None, "O1", "R3", T0, "C", None, None, Decimal("1"), "1", []),
        ("k4", 1, "other", None, None, "R4", T0, "D", None, None, Decimal("1"), "1", [])],
        "reimbursement_key string, instance_id long, class string, case_id string, order_id string,"
        " reimbursement_id string, approved_at timestamp, sku string, fnsku string, asin string,"
        " quantity_total decimal(18,4), total_text string, issues array<string>")
    events = spark.createDataFrame([
        ("e1", 1, "lost", "R1", T0 - dt.timedelta(days=3), "A", "X1", None, Decimal("-2")),
        ("e2", 1, "lost", "9", T0 - dt.timedelta(days=10), "B", "X2", None, Decimal("-1")),
        ("e3", 1, "lost", "8", T0 - dt.timedelta(days=20), "B", "X2", None, Decimal("-1")),
        ("e4", 1, "lost", "7", T0 - dt.timedelta(days=90), "B", "X2", None, Decimal("-1"))],
        "event_key string, instance_id long, category string, reference_id string, event_at timestamp,"
        " sku string, fnsku string, asin string, quantity decimal(18,4)")
    returns = spark.createDataFrame([("r1", 1, "O1", "C", None, None, Decimal("1"))],
                                    "return_key string, instance_id long, order_id string, sku string, fnsku string,"
                                    " asin string, quantity decimal(18,4)")
    removals = spark.createDataFrame([], "instance_id long, removal_id string, sku string, fnsku string")
    resolution = spark.createDataFrame([], "kind string, event_key string, listing_id long")
    originals = spark.createDataFrame([], "reimbursement_key string, link_status string, original_key string")
    found = spark.createDataFrame([], "event_key string, link_status string, lost_event_key string")
    got = {r["reimbursement_key"]: (r["state"], r["tier"], r["target_key"]) for r in
           M.match_reimbursements(reimb, events, returns, removals, resolution, originals, found).collect()}
    assert got == {"k1": ("matched", 2, "e1"), "k2": ("ambiguous", 5, None), "k3": ("matched", 3, "r1"),
                   "k4": ("unmatched", None, None)}
