import datetime as dt
import json
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from mercatus.plans import apilog as A
from mercatus.plans import catalog as C
from mercatus.plans import identity as ID

CALLS = ("log_id long, instance_id long, called_at timestamp, operation string, method string, url string,"
         " status int, headers map<string,string>, response_body string, error_message string, duration_ms long,"
         " record_ref string")
T0 = dt.datetime(2026, 6, 30, 12)


def call(log_id, status, minutes=0, op="getOrders", headers=None, body=None, error=None, ref=None, instance=1,
         url="https://api.example.test/orders/v0/orders?token=abc"):
    return (log_id, instance, T0 + dt.timedelta(minutes=minutes), op, "GET", url, status, headers or {}, body, error,
            10, ref)


def test_typed_log_headers_and_errors(spark):
    # made-up request log rows for the test
    rows = [call(1, 429, headers={"Retry-After": "5", "retry-after": "9", "X-RateLimit-Limit": "0.5"},
                 body='{"errors":[{"code":"QuotaExceeded","message":"slow down"}]}'),
            call(2, 200, body="not json"), call(3, None, error="connection reset by peer")]
    got = {r["log_id"]: r for r in A.typed_log(spark.createDataFrame(rows, CALLS)).collect()}
    assert got[1]["throttled"] and got[1]["failed"] and got[1]["retry_after"] == 5.0
    assert got[1]["rate_limit"] == 0.5 and got[1]["error_code"] == "QuotaExceeded"
    assert got[1]["path"] == "/orders/v0/orders"
    assert not got[2]["failed"] and got[2]["error_code"] is None
    assert got[3]["failed"]


def test_error_categories(spark):
    rows = [call(1, 429), call(2, 403), call(3, 503), call(4, None, error="Connection reset"),
            call(5, 400), call(6, 422, error="Invalid SKU given"), call(7, 418, error="odd"),
            call(8, 404, body='{"errors":[{"code":"InvalidInput","message":"bad"}]}')]
    typed = A.typed_log(spark.createDataFrame(rows, CALLS))
    got = {r["log_id"]: (r["category"], r["retry_safe"]) for r in A.classify_errors(typed).collect()}
    assert got == {1: ("rate_limit", True), 2: ("authorization", False), 3: ("marketplace_service", True),
                   4: ("transient", True), 5: ("validation", False), 6: ("data", False), 7: ("unknown", False),
                   8: ("validation", False)}


def test_redaction_masks_every_secret_and_is_idempotent(spark):
    # made-up credentials for the test
    body = json.dumps({"payload": {"items": [{"refresh_token": "r-123", "n": 1}], "clientSecret": {"x": 1}}})
    rows = [call(1, 200, headers={"Authorization": "Bearer abc", "x-request-id": "q"}, body=body),
            call(2, 200, body="password=hunter2", url="https://api.example.test/x")]
    once = A.redact(spark.createDataFrame(rows, CALLS))
    got = {r["log_id"]: r for r in once.collect()}
    assert got[1]["headers"] == {"Authorization": "***", "x-request-id": "q"}
    parsed = json.loads(got[1]["response_body"])
    assert parsed["payload"]["items"][0] == {"refresh_token": "***", "n": 1}
    assert parsed["payload"]["clientSecret"] == "***"
    assert got[1]["url"].endswith("?***") and got[2]["url"] == "https://api.example.test/x"
    assert got[2]["response_body"] == "***"
    again = A.redact(once.join(spark.createDataFrame(rows, CALLS).drop("url", "headers", "response_body"), "log_id"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_metrics_and_retention(spark):
    as_of = dt.datetime(2026, 7, 1)
    rows = [call(i, 429, minutes=690 + i, headers={"retry-after": "4"}) for i in range(1, 4)]
    rows += [call(10, 200, minutes=-200 * 24 * 60), call(11, 200, minutes=-200 * 24 * 60, ref="order:1"),
             call(12, 500, minutes=-200 * 24 * 60)]
    typed = A.typed_log(spark.createDataFrame(rows, CALLS))
    m = A.metrics(typed, as_of).first()
    assert (m["requests"], m["throttles_24h"], m["throttles_1h"], m["repeated_throttling"]) == (3, 3, 3, True)
    assert m["avg_retry_delay"] == 4.0 and m["throttle_rate"] == 100.0
    kept = {r["log_id"] for r in A.retained(typed, as_of).collect()}
    assert kept == {1, 2, 3, 11, 12}


def test_check_digits(spark):
    df = spark.createDataFrame([("4006381333931",), ("036000291452",), ("4006381333932",)], "code string")
    got = [r[0] for r in df.select(C.check_digit(F.col("code"))).collect()]
    assert got == [1, 2, 1]


def test_barcode_findings(spark):
    listings = spark.createDataFrame(
        [(1, 1, "4006381333931", False), (2, 1, "4006381333932", False), (3, 1, "12AB", False), (4, 1, " ", False),
         (5, 1, None, True)], "listing_id long, instance_id long, barcode string, barcode_exempt boolean")
    got = {r["listing_id"]: (r["finding"], r["expected_check"]) for r in C.audit_barcodes(listings).collect()}
    assert got == {2: ("bad_check", 1), 3: ("bad_format", None), 4: ("missing", None)}


def test_catalog_links(spark):
    listings = spark.createDataFrame([(1, 1, "A ", None), (2, 1, "B", None), (3, 1, "C", 9), (4, 1, "D", None)],
                                     "listing_id long, instance_id long, sku string, product_id long")
    products = spark.createDataFrame([(10, 100, "A"), (11, 100, "B"), (12, 100, "B"), (13, 200, "D")],
                                     "product_id long, company_id long, code string")
    instances = spark.createDataFrame([(1, 100)], "instance_id long, company_id long")
    got = {r["listing_id"]: (r["link_status"], r["product_id"])
           for r in C.link_catalog(listings, products, instances).collect()}
    assert got == {1: ("linked", 10), 2: ("ambiguous", None), 3: ("kept", 9), 4: ("missing", None)}


def test_listing_defaults(spark):
    listings = spark.createDataFrame(
        [(1, None, Decimal("100"), None, "Acme Mug"), (2, Decimal("10"), Decimal("12"), "Brand", "x")],
        "listing_id long, price decimal(18,4), list_price decimal(18,4), brand string, title string")
    got = {r["listing_id"]: r for r in C.fill_defaults(listings).collect()}
    assert got[1]["price_out"] == Decimal("70.0000") and got[1]["list_price_out"] == Decimal("100.0000")
    assert got[1]["brand_out"] == "Acme" and got[1]["filled"] == ["brand", "price"]
    assert got[2]["filled"] == []


def test_identity_components_match_union_find(spark):
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp())
    nodes = spark.createDataFrame([(1, n) for n in ("sku:a", "fnsku:b", "asin:c", "sku:d", "asin:e", "sku:f")]
                                  + [(2, "sku:a")], "instance_id long, node string")
    e = [(1, "sku:a", "fnsku:b"), (1, "fnsku:b", "asin:c"), (1, "sku:d", "asin:e")]
    edges = spark.createDataFrame(e + [(i, d, s) for i, s, d in e], "instance_id long, src string, dst string")
    got = {(r["instance_id"], r["node"]): r["label"] for r in ID.components(nodes, edges).collect()}
    assert got == {(1, "sku:a"): "asin:c", (1, "fnsku:b"): "asin:c", (1, "asin:c"): "asin:c",
                   (1, "sku:d"): "asin:e", (1, "asin:e"): "asin:e", (1, "sku:f"): "sku:f", (2, "sku:a"): "sku:a"}
