"""Age of stock and its way from one inventory run to the next, against plain Python and small made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest

from mercatus.plans import stock_history

END = dt.datetime(2026, 7, 1)
HELD = {"received", "sellable", "reserved", "unsellable"}
MOVE = ("move_id long, instance_id long, product_id long, from_bucket string, to_bucket string, quantity decimal(18,4), "
        "state string, done_at timestamp")


def unit_by_unit(moves):
    """Ages of stock by a queue of single units."""
    came, gone = defaultdict(list), defaultdict(int)
    for move, account, product, source, target, quantity, state, done in moves:
        if state == "done" and done is not None and done < END and (source in HELD) != (target in HELD):
            if target in HELD:
                came[account, product] += [(done, move)] * int(quantity)
            else:
                gone[account, product] += int(quantity)
    out = {}
    for key, units in came.items():
        left = sorted(units)[gone[key]:]
        if left:
            days = [(END - done).days for done, _ in left]
            out[key] = (len(left), sum(d <= 90 for d in days), sum(90 < d <= 180 for d in days),
                        sum(180 < d <= 365 for d in days), sum(d > 365 for d in days), left[0][0])
    return out


def test_ages_equal_a_queue_of_units(spark):
    rnd = random.Random(5)
    buckets = [*HELD, "warehouse", "customer", "transit", None]
    moves = [(i, rnd.choice([1, 2]), rnd.choice([1, 2, 3, 4, None]), rnd.choice(buckets), rnd.choice(buckets), D(rnd.randint(1, 9)),
              rnd.choice(["done", "done", "done", "draft", "cancel"]),
              # few different times, so that ties and whole days occur
              rnd.choice([None, END - dt.timedelta(hours=rnd.choice([0, 1, 24, 30, 36, 90 * 24, 91 * 24, 180 * 24, 181 * 24,
                                                                      365 * 24, 366 * 24, 8900, 12000]))]))
             for i in range(900)]
    # more came than went
    moves += [(1000 + i, 1, 1, "transit", "received", D(40), "done", END - dt.timedelta(days=i * 37, hours=i)) for i in range(1, 12)]
    products = spark.createDataFrame([(1, D("2.3456"), END), (2, None, END)], "product_id long, cost decimal(18,4), updated_at timestamp")
    rows = stock_history.aged_stock(spark.createDataFrame(moves, MOVE), products, END.replace(tzinfo=dt.timezone.utc)).collect()
    want = unit_by_unit(moves)
    assert len(want) > 3
    assert {(r.instance_id, r.product_id): (*map(int, (r.on_hand, r.units_90, r.units_180, r.units_365, r.units_older)), r.oldest_at)
            for r in rows} == want
    assert {r.value for r in rows if r.product_id == 1} == {D(want[a, p][0]) * D("2.3456") for a, p in want if p == 1}
    assert {r.value for r in rows if r.product_id != 1} == {None}


def test_part_of_an_arrival_and_rounded_value(spark):
    moves = [(1, 1, 1, "transit", "received", D("3.5"), "done", END - dt.timedelta(100)),
             (2, 1, 1, "sellable", "customer", D("1.25"), "done", END - dt.timedelta(5)),
             (3, 1, 1, "received", "sellable", D("3.5"), "done", END - dt.timedelta(9)),
             (4, 1, 2, "transit", "received", D(1), "done", END - dt.timedelta(9)),
             (5, 1, 2, "sellable", "customer", D(1), "done", END - dt.timedelta(8)),
             (6, 1, 1, "transit", "received", D(7), "done", END)]
    products = spark.createDataFrame([(1, D("0.0002"), END)], "product_id long, cost decimal(18,4), updated_at timestamp")
    (row,) = stock_history.aged_stock(spark.createDataFrame(moves, MOVE), products, END.replace(tzinfo=dt.timezone.utc)).collect()
    assert (row.on_hand, row.units_90, row.units_180, row.value) == (D("2.25"), D(0), D("2.25"), D("0.0005"))
    assert row.oldest_at == END - dt.timedelta(100)


def day(n, hour=0):
    return dt.datetime(2026, 6, n, hour)


@pytest.fixture(scope="module")
def pages(spark):
    def page(run, at, stock, account=1, token=None):
        return (account, run, 1, at, token, [(sku, (f, (r,), (u,), 0, 0, 0)) for sku, (f, r, u) in stock.items()])
    rows = [page(10, day(1), {"A": (5, 1, 1), "B": (2, 0, 0), "Z": (0, 0, 0)}),
            page(11, day(10), {"A": (9, 0, 0), " N ": (0, 0, 4), "Z": (0, 0, 0)}),
            # unfinished, so the next run is compared with the one before
            page(12, day(12), {"A": (999, 0, 0)}, token="more"),
            page(13, day(20), {}),
            page(20, day(1), {"A": (1, 0, 0)}, account=2)]
    got = spark.createDataFrame(rows, (
        "instance_id long, run_id long, page_no long, fetched_at timestamp, next_token string, summaries array<struct<"
        "sellerSku: string, inventoryDetails: struct<fulfillableQuantity: long, reservedQuantity: struct<totalReservedQuantity: long>,"
        "unfulfillableQuantity: struct<totalUnfulfillableQuantity: long>, inboundWorkingQuantity: long, inboundShippedQuantity: long,"
        "inboundReceivingQuantity: long>>>"))
    # fields that the job reads but this test doesn't need
    return got.selectExpr("* EXCEPT (summaries)", """transform(summaries, s -> named_struct('sellerSku', s.sellerSku, 'asin', '',
        'fnSku', '', 'condition', '', 'lastUpdatedTime', '', 'totalQuantity', 0L, 'inventoryDetails', named_struct(
        'fulfillableQuantity', s.inventoryDetails.fulfillableQuantity, 'inboundWorkingQuantity', 0L, 'inboundShippedQuantity', 0L,
        'inboundReceivingQuantity', 0L, 'reservedQuantity', named_struct('totalReservedQuantity',
        s.inventoryDetails.reservedQuantity.totalReservedQuantity, 'pendingCustomerOrderQuantity', 0L,
        'pendingTransshipmentQuantity', 0L, 'fcProcessingQuantity', 0L), 'unfulfillableQuantity',
        s.inventoryDetails.unfulfillableQuantity))) AS summaries""")


def test_stock_rolls_from_run_to_run(spark, pages):
    moves = [(1, "received", "A", day(1), 100),  # counted by run 10 already
             (1, "received", "A", day(1, 1), 6), (1, "sold", "A", day(10), 3), (1, "returned", "A", day(9), 1),
             (1, "removed", "B", day(5), 2), (1, "adjusted", "A", day(11), -4), (1, "adjusted", "M", day(13), 0),
             (1, "sold", "A", day(21), 50),  # after the last run
             (2, "sold", "A", day(2), 1), (1, "sold", None, day(5), 7), (1, "sold", "A", None, 7)]
    moves = spark.createDataFrame([(a, k, "r", s, t, D(q)) for a, k, s, t, q in moves],
                                  "instance_id long, kind string, record string, sku string, moved_at timestamp, quantity decimal(18,4)")
    got = stock_history.rolled_forward(pages, moves)
    figures = [c for c in got.columns if c not in ("instance_id", "run_id", "previous_run_id", "sku")]
    assert figures == ["opening", "received", "returned", "adjusted", "sold", "removed", "closing", "unexplained"]
    assert {(r.run_id, r.previous_run_id, r.sku): tuple(int(r[c]) for c in figures) for r in got.collect()} == {
        (11, 10, "A"): (7, 6, 1, 0, 3, 0, 9, -2), (11, 10, "B"): (2, 0, 0, 0, 0, 2, 0, 0), (11, 10, "N"): (0, 0, 0, 0, 0, 0, 4, 4),
        (13, 11, "A"): (9, 0, 0, -4, 0, 0, 0, -5), (13, 11, "N"): (4, 0, 0, 0, 0, 0, 0, -4), (13, 11, "M"): (0,) * 8}
    assert {(r.sku, tuple(r.reasons)) for r in stock_history.unplaced(moves).collect()} == {
        (None, ("missing_sku",)), ("A", ("missing_date",))}


def test_reported_movements(spark):
    def row(kind, file, row_no, **cells):
        return (kind, 1, file, row_no, day(1), {k.replace("_", "-"): v for k, v in cells.items()})
    shipment = {"sku": " S ", "shipment_date": "2026-06-02T00:00:00+00:00", "tracking_number": "T"}
    rows = spark.createDataFrame([
        row("fulfilled_shipments", "f", 2, quantity_shipped="3", **shipment),
        row("fulfilled_shipments", "g", 9, quantity_shipped="3", **shipment),  # landed again
        row("fulfilled_shipments", "g", 10, quantity_shipped="x", **shipment),
        row("removal_shipments", "h", 2, shipped_quantity="4", **{**shipment, "shipment_date": "soon"}),
        row("customer_returns", "r", 2, order_id="O", sku="S", return_date="2026-06-03T00:00:00Z", quantity="2"),
        row("customer_returns", "r", 3, order_id="O", sku="S", return_date="2026-06-03T00:00:00Z", quantity="0"),
        row("inventory_ledger", "l", 2, event_type="Adjustments", msku="S", date="06/04/2026", quantity="-5", reason="lost")],
        "report_type string, instance_id long, file string, row_no long, landed_at timestamp, cells map<string,string>")
    polls = spark.createDataFrame([(1, "P", 1, day(6)), (1, "P", 1, day(5))],
                                  "instance_id long, shipment_id string, poll_no long, polled_at timestamp")
    deltas = spark.createDataFrame([(1, "P", "S", 1, 8, 8)],
                                   "instance_id long, shipment_id string, sku string, poll_no long, processed long, delta long")
    got = stock_history.stock_movements(rows, polls, deltas).collect()
    assert sorted((r.kind, r.sku, r.moved_at and r.moved_at.day, int(r.quantity)) for r in got) == [
        ("adjusted", "S", 4, -5), ("received", "S", 5, 8), ("removed", "S", None, 4), ("returned", "S", 3, 2), ("sold", "S", 2, 0),
        ("sold", "S", 2, 3)]
    assert {r.record for r in got if r.kind == "sold"} == {"f:2", "g:10"}
