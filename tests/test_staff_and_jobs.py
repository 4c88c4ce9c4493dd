"""Jobs, prices, answers, transfers and the cash check on small literal rows, all made up for these tests."""

import datetime as dt
from decimal import Decimal as D

from mercatus.plans import feeds, jobs, order_cash, pricing, responses, transfers

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def test_jobs_that_need_attention(spark):
    old = NOW - 5 * HOUR
    row = lambda i, kind, state, **more: {"job_id": i, "instance_id": 1, "kind": kind, "state": state,
                                          "created_at": old, "started_at": old, **more}
    rows = [row(1, "order_import", "done", records_found=0, records_processed=3, finished_at=old + HOUR),
            row(2, "order_import", "failed", http_status=429, retry_count=1, retry_after=600.0, finished_at=old),
            row(3, "order_import", "failed", http_status=429, retry_count=5, finished_at=old),
            row(4, "order_import", "partial", http_status=429, records_found=4, records_processed=1),
            row(5, "order_import", "running", next_run_at=NOW + HOUR),
            row(6, "inbound_operation", "in_progress", operation="create_plan"),
            row(7, "inbound_operation", "in_progress", operation="create_plan", operation_ref="a"),
            row(8, "order_import", "running", worker="w"), row(9, "order_import", "running", last_activity_at=NOW),
            row(10, "inbound_operation", "failed", operation="create_plan", http_status=503)]
    schema = ("job_id long, instance_id long, kind string, operation string, state string, operation_ref string,"
              " retry_count long, max_retries long, records_found long, records_processed long, http_status int,"
              " error_code string, error_message string, retry_after double, worker string, created_at timestamp,"
              " started_at timestamp, last_activity_at timestamp, finished_at timestamp, next_run_at timestamp")
    names = [part.split()[0] for part in schema.split(",")]
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
    got = {r.job_id: r for r in jobs.monitored(df, NOW).collect()}
    assert [got[i].exception for i in range(1, 11)] == [
        None, "retry_pending", "exhausted", "manual_review", "waiting", "unclear", "abandoned", None, None,
        "manual_review"]
    assert (got[1].progress, got[1].duration_seconds, got[4].progress) == (100.0, 3600.0, 25.0)
    late = jobs.monitored(df, NOW).selectExpr("job_id", "unix_timestamp(retry_at) AS at").where("job_id = 2").first()
    assert late["at"] == old.timestamp() + 600


def test_positions_impacts_and_keywords(spark):
    listings = spark.createDataFrame(
        [(i, 1, f"s{i}", D(price) if price else None, 7, "Red Lamp", ["bright LED"], None)
         for i, price in enumerate(["10", "10.5", "11.5", "12", "9", None])],
        "listing_id long, instance_id long, sku string, price decimal(18,4), product_id long, title string,"
        " bullets array<string>, search_terms string")
    offers = spark.createDataFrame([(i, D(p), n) for i in range(4) for p, n in (("10", 2), ("0", None), ("20", 1))],
                                   "listing_id long, price decimal(18,4), seller_count long")
    got = {r.listing_id: (r.position, r.sellers) for r in pricing.positions(listings, offers).collect()}
    assert got == {0: ("lowest", 3), 1: ("competitive", 3), 2: ("above_average", 3), 3: ("highest", 3),
                   4: ("competitive", 0)}
    new = spark.createDataFrame([(1, 0, D("20"), NOW), (2, 0, D("0"), NOW), (3, 5, D("8"), NOW), (4, 0, None, NOW)],
                                "note_id long, listing_id long, price decimal(18,4), suggested_at timestamp")
    products = spark.createDataFrame([(7, D("5"))], "product_id long, cost decimal(18,4)")
    got = {r.note_id: (r.margin_percent, r.change_percent)
           for r in pricing.price_impacts(new, listings, products).collect()}
    assert got == {1: (D("75"), D("100")), 2: (0, 0), 3: (D("37.5"), 0), 4: (0, 0)}
    words = [(0, 1, "LAMP"), (0, 2, " "), (0, 3, "lamp"), (0, 4, "Led"), (0, 5, None)]
    words += [(1, k, f"word{k:02}") for k in range(30)]
    keywords = spark.createDataFrame(words, "listing_id long, position long, keyword string")
    rows = pricing.keywords_covered(keywords, listings).collect()
    assert sorted((r.rank, r.keyword, r.in_title, r.in_bullets, r.in_search_terms) for r in rows
                  if r.listing_id == 0) == [(1, "lamp", True, False, False), (2, "led", False, True, False)]
    assert sorted(r.keyword for r in rows if r.listing_id == 1) == [f"word{k:02}" for k in range(25)]


def test_errors_in_answers(spark):
    result = lambda code, text: f"<Result><ResultCode>{code}</ResultCode>{text}</Result>"
    report = ("<?xml version='1.0'?><Envelope><Message><ProcessingReport>"
              + result("Error", "<ResultDescription>a &amp; b</ResultDescription>") + result("Warning", "")
              + result("FATAL", "<ResultMessageCode>7</ResultMessageCode>")
              + "</ProcessingReport></Message></Envelope>")
    documents = [(1, "feed", report), (2, "feed", "result-description\tresult-code\nx\tError\ny\tInfo\nz"),
                 (3, "listing", '{"status":"INVALID","issues":[{"code":"5","message":"m","severity":"ERROR"}]}'),
                 (4, "listing", '{"status":"ACCEPTED","issues":[{"code":"5","message":"m","severity":"ERROR"}]}'),
                 (5, "inbound", '{"operationStatus":"FAILED","operationProblems":[]}'), (6, "inbound", "no json"),
                 (7, "feed", None), (8, "feed", ""), (9, "import", "x")]
    df = spark.createDataFrame([(i, k, 1, "f", d) for i, k, d in documents],
                               "row_id long, kind string, instance_id long, file string, document string")
    got = sorted((r.row_id, r.nth, r.severity, r.code or "", r.message or "")
                 for r in responses.response_errors(df).collect())
    assert got == [(1, 0, "ERROR", "", "a & b"), (1, 1, "FATAL", "7", ""), (2, 0, "ERROR", "", "x"),
                   (3, 0, "ERROR", "5", "m"), (5, 0, "ERROR", "", "")]


def test_transfers_against_the_latest_audit(spark):
    run = spark.createDataFrame([(1, 10, NOW - HOUR, True), (1, 11, NOW, True), (1, 12, NOW + HOUR, False)],
                                "instance_id long, run_id long, run_at timestamp, accepted boolean")
    lines = spark.createDataFrame([(r, 1, "a", "mismatch", D(5), D(0), D(-5)) for r in (10, 11)],
                                  "run_id long, instance_id long, sku string, status string,"
                                  " diff_sellable decimal(18,4), diff_reserved decimal(18,4),"
                                  " diff_unsellable decimal(18,4)")
    listings = spark.createDataFrame([(1, 1, "a ", 7)], "listing_id long, instance_id long, sku string, product_id long")
    stock = spark.createDataFrame([(1, 7, "unsellable", D(6))],
                                  "instance_id long, product_id long, bucket string, on_hand decimal(18,4)")
    rows = [(11, "unsellable_to_sellable", 3, "seen", False), (10, "unsellable_to_sellable", 3, "seen", False),
            (11, "unsellable_to_sellable", 5, "seen", None), (11, "unsellable_to_sellable", 7, " ", True),
            (11, "sellable_to_customer", 1, "seen", True), (12, "unsellable_to_sellable", 0, "seen", True)]
    asked = spark.createDataFrame([(i, 1, r, "a", a, D(q), why, big, None) for i, (r, a, q, why, big) in enumerate(rows)],
                                  "record_id long, instance_id long, run_id long, sku string, action string,"
                                  " quantity decimal(18,4), reason string, large_confirmed boolean, product_id long")
    got = {r.record_id: r.reasons for r in transfers.check_transfers(asked, run, lines, listings, stock).collect()}
    assert got == {0: [], 1: ["newer_run"], 2: ["large_unconfirmed"],
                   3: ["no_reason", "exceeds_shortage", "exceeds_excess", "exceeds_stock"], 4: ["unknown_action"],
                   5: ["run_incomplete", "no_mismatch", "quantity_not_positive"]}


def test_cash_that_never_arrived(spark):
    day = lambda n: NOW - dt.timedelta(days=n)
    orders = spark.createDataFrame(
        [(1, "a", "Shipped", "EUR", day(2) + HOUR), (1, "b", "Shipped", "EUR", day(1)), (1, "c", "Pending", "EUR", day(1)),
         (1, "d", "PartiallyShipped", None, day(1)), (1, "e", "Shipped", "EUR", NOW), (1, "f", "Shipped", "EUR", day(9))],
        "instance_id long, order_id string, status string, currency string, purchased_at timestamp")
    lines = spark.createDataFrame([(1, "a", D(10)), (1, "a", D(5)), (1, "b", D(8)), (1, "d", None), (1, "f", D(2))],
                                  "instance_id long, order_id string, price decimal(18,4)")
    paid = [("a", "EUR", "sale", 15), ("a", "EUR", "fba_fee", -2), ("a", "EUR", "other", 1), ("a", "USD", "sale", 9),
            ("b", "EUR", "refund", -8), ("b", None, "sale", 8), ("d", None, "sale", 4), ("f", "EUR", "sale", 1)]
    settled = spark.createDataFrame([(1, o, c, k, D(v)) for o, c, k, v in paid],
                                    "instance_id long, order_id string, currency string, category string,"
                                    " amount decimal(18,4)")
    got = {r.order_id: (r.charged, r.sales, r.fees, r.net, r.foreign_lines, r.age_days, r.state)
           for r in order_cash.check_cash(orders, lines, settled, NOW).collect()}
    assert got == {"a": (15, 15, -2, 14, 1, 1, "matched"), "b": (8, 0, 0, -8, 1, 1, "unsettled"),
                   "d": (0, 0, 0, 0, 1, 1, "unsettled"), "f": (2, 1, 0, 1, 0, 9, "short")}


def test_shipment_confirmations(spark):
    orders = spark.createDataFrame([(1, "b", "Shipped", "MFN"), (1, "a", None, "MFN"), (1, "c", "Canceled", "MFN"),
                                    (1, "d", "Shipped", "AFN")],
                                   "instance_id long, order_id string, status string, channel string")
    lines = spark.createDataFrame([(1, o, i, 1) for o in "abcd" for i in ("2", "1", None)],
                                  "instance_id long, order_id string, order_item_id string, quantity long")
    tracking = spark.createDataFrame(
        [(1, "a ", " ", "X", NOW), (1, "a", "T1", None, NOW), (1, "b", "T2", "Y", NOW - HOUR), (1, "b", "T3", " ", NOW),
         (1, "c", "T4", "Y", NOW), (1, "d", "T5", "Y", NOW)],
        "instance_id long, order_id string, tracking_number string, carrier string, shipped_at timestamp")
    got = sorted((r.message_id, r.order_id, r.tracking_number, r.carrier, [i.order_item_id for i in r["items"]])
                 for r in feeds.shipment_confirmations(orders, lines, tracking).collect())
    assert got == [(1, "a", "T1", "Other", ["1", "2"]), (2, "b", "T3", "Other", ["1", "2"])]
