import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercatus.functions.amounts import with_amount
from mercatus.functions.timestamps import parse_utc_timestamp
from mercatus.plans import settlements as S

CELLS = [
    "settlement_id", "settlement_start_date", "settlement_end_date", "deposit_date", "total_amount",
    "currency", "transaction_type", "order_id", "merchant_order_id", "adjustment_id", "shipment_id",
    "marketplace_name", "amount_type", "amount_description", "amount", "fulfillment_id", "posted_date",
    "posted_date_time", "order_item_code", "merchant_order_item_id", "merchant_adjustment_item_id", "sku",
    "quantity_purchased", "promotion_id",
]
SCHEMA = T.StructType(
    [T.StructField("instance_id", T.LongType()), T.StructField("file", T.StringType()),
     T.StructField("row_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CELLS]
    + [T.StructField("landed_at", T.TimestampType())])
LANDED = dt.datetime(2025, 2, 1, 4, 0)


def rows_df(spark, rows):
    full = []
    for r in rows:
        base = {"instance_id": 1, "landed_at": LANDED}
        base.update({c: "" for c in CELLS})
        base.update(r)
        full.append(tuple(base[f.name] for f in SCHEMA.fields))
    return spark.createDataFrame(full, SCHEMA)


def sale(file, row_no, sid, amount, **kw):
    r = {"file": file, "row_no": row_no, "settlement_id": sid, "transaction_type": "Order",
         "amount_type": "ItemPrice", "amount_description": "Principal", "amount": amount,
         "order_id": "111-1", "posted_date": "2025-01-10", "quantity_purchased": "1"}
    r.update(kw)
    return r


def header(file, sid, total, amount, currency="EUR", **kw):
    r = sale(file, 2, sid, amount, total_amount=total, currency=currency,
             settlement_start_date="2025-01-01T00:00:00Z", settlement_end_date="2025-01-14T23:59:59Z",
             deposit_date="17.01.2025")
    r.update(kw)
    return r


@pytest.mark.parametrize("cell,value,ok", [
    ("1,234.56", "1234.56", True),
    ("1.234,56", "1234.56", True),
    ("(12.50)", "-12.50", True),
    (" -58,45 ", "-58.45", True),
    ("1.234", "1234", True),
    ("1,234", "1234", True),
    ("7200", "7200", True),
    ("1'234.5", "1234.5", True),
    ("12..50", None, False),
    ("--", None, False),
    ("n/a", None, False),
    ("1 2O.00", None, False),
    ("", None, False),
])
def test_amount_cells(spark, cell, value, ok):
    df = with_amount(spark.createDataFrame([(cell,)], "c string"), "c", "v")
    row = df.first()
    assert row["v_ok"] is ok
    assert row["v"] == (Decimal(value) if value else None)


def test_amounts_match_brute_force(spark):
    """Random cells built from digits and separators agree with a direct reading of the rule."""
    import random
    import re
    rnd = random.Random(7)
    cells = ["".join(rnd.choice("0123456789.,-() '") for _ in range(rnd.randint(0, 9))) for _ in range(3000)]

    def expected(v):
        s = re.sub(r"[\s ']", "", v)
        if not s:
            return None
        neg = False
        m = re.fullmatch(r"\((.*)\)", s)
        if m:
            s, neg = m.group(1), True
        if s.startswith("-"):
            s, neg = s[1:], True
        c, d = s.rfind(","), s.rfind(".")
        if c >= 0 and d >= 0:
            s = s.replace(".", "").replace(",", ".") if c > d else s.replace(",", "")
        elif c >= 0 or d >= 0:
            k = "," if c >= 0 else "."
            s = s.replace(k, ".") if len(s.split(k)[-1]) in (1, 2) else s.replace(k, "")
        if not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", s) or len(s.split(".")[0]) > 14:
            return None
        x = Decimal(s).quantize(Decimal("0.0001"))
        return -x if neg else x

    df = with_amount(spark.createDataFrame([(c,) for c in cells], "c string"), "c", "v")
    got = {r["c"]: r["v"] for r in df.collect()}
    for c in cells:
        assert got[c] == expected(c), c


@pytest.mark.parametrize("cell,expected", [
    ("2025-01-03T03:43:30Z", dt.datetime(2025, 1, 3, 3, 43, 30)),
    ("2025-03-17 07:34:12 UTC", dt.datetime(2025, 3, 17, 7, 34, 12)),
    ("2025-01-16T01:27:47+02:00", dt.datetime(2025, 1, 15, 23, 27, 47)),
    ("2025-01-16T01:27:47.125-01:30", dt.datetime(2025, 1, 16, 2, 57, 47)),
    ("2025-01-16 01:27:47", dt.datetime(2025, 1, 16, 1, 27, 47)),
    ("03.01.2025", dt.datetime(2025, 1, 3)),
    ("02/27/2025", dt.datetime(2025, 2, 27)),
    ("2026/05/22", dt.datetime(2026, 5, 22)),
    (" 2025-01-03 ", dt.datetime(2025, 1, 3)),
    ("2025-02-30", None),
    ("2026", None),
    ("13/01/2025", None),
    ("", None),
])
def test_timestamp_cells(spark, cell, expected):
    df = spark.createDataFrame([(cell,)], "c string").select(parse_utc_timestamp("c").alias("t"))
    assert df.first()["t"] == expected


def test_categories(spark):
    cases = [
        ({"transaction_type": "Order", "amount_type": "ItemPrice", "amount_description": "Principal"}, "sale", None),
        ({"transaction_type": "Order", "amount_type": "ItemFees", "amount_description": "Commission"},
         "marketplace_fee", "referral_commission"),
        ({"transaction_type": "Order", "amount_type": "ItemFees", "amount_description": "FBAPerUnitFulfillmentFee"},
         "fba_fee", "fba_fulfillment"),
        ({"transaction_type": "other-transaction", "amount_type": "other-transaction",
          "amount_description": "Storage Fee"}, "fba_fee", "storage"),
        ({"transaction_type": "Refund", "amount_type": "ItemPrice", "amount_description": "Principal"}, "refund", None),
        ({"transaction_type": "Refund", "amount_type": "ItemFees", "amount_description": "RefundCommission"},
         "marketplace_fee", "referral_commission"),
        ({"transaction_type": "Order", "amount_type": "ItemPrice", "amount_description": "Tax"}, "tax", None),
        ({"transaction_type": "Order", "amount_type": "Promotion", "amount_description": "Shipping"},
         "promotion", None),
        ({"transaction_type": "Order", "amount_type": "ItemPrice", "amount_description": "x", "promotion_id": "P1"},
         "promotion", None),
        ({"transaction_type": "FBA Inventory Reimbursement", "amount_type": "x", "amount_description": "Lost"},
         "reimbursement", None),
        ({"transaction_type": "Adjustment", "amount_type": "x", "amount_description": "y"}, "adjustment", None),
        ({"transaction_type": "Order", "amount_type": "ItemPrice", "amount_description": "Shipping"}, "sale", None),
        ({"transaction_type": "Order", "amount_type": "ShippingCharge", "amount_description": "x"}, "shipping", None),
        ({"transaction_type": "other", "amount_type": "x", "amount_description": "y", "amount": "-3"},
         "other_debit", None),
        ({"transaction_type": "Other", "amount_type": "x", "amount_description": "y", "amount": "3"},
         "other_credit", None),
        ({"transaction_type": "Mystery", "amount_type": "x", "amount_description": "y"}, "unknown", None),
    ]
    rows = []
    for i, (cells, _, _) in enumerate(cases):
        r = {"file": "f", "row_no": i + 2, "settlement_id": "S", "amount": "1.00"}
        r.update(cells)
        rows.append(r)
    got = {r["row_no"]: (r["category"], r["fee_subtype"])
           for r in S.categorise_lines(rows_df(spark, rows)).collect()}
    for i, (_, cat, sub) in enumerate(cases):
        assert got[i + 2] == (cat, sub), cases[i]


def test_import_carries_ids_and_keeps_latest_document(spark):
    rows = [
        header("a.tsv", "S1", "90.00", "100.00"),
        sale("a.tsv", 3, "", "-10.00", amount_type="ItemFees", amount_description="Commission"),
        sale("a.tsv", 4, "", "oops"),
        # the same document landed again later under another name
        dict(header("b.tsv", "S1", "90.00", "100.00"), landed_at=LANDED + dt.timedelta(days=1)),
        dict(sale("b.tsv", 3, "", "-10.00", amount_type="ItemFees", amount_description="Commission"),
             landed_at=LANDED + dt.timedelta(days=1)),
        dict(sale("b.tsv", 3, "", "-10.00", amount_type="ItemFees", amount_description="Commission"),
             landed_at=LANDED + dt.timedelta(days=1)),
    ]
    df = rows_df(spark, rows)
    lines = S.import_settlements(df).orderBy("row_no").collect()
    assert [(r["file"], r["row_no"], r["settlement_id"]) for r in lines] == [("b.tsv", 2, "S1"), ("b.tsv", 3, "S1")]
    assert {r["currency"] for r in lines} == {"EUR"}
    assert lines[0]["quantity"] == 1
    q = S.quarantine(df).collect()
    assert q == []
    rec = S.reconcile_settlements(df).collect()
    assert len(rec) == 1 and rec[0]["state"] == "matched" and rec[0]["calculated"] == Decimal("90.0000")


def test_reconciliation_states(spark):
    rows = [
        header("m.tsv", "M", "65.00", "100"),
        sale("m.tsv", 3, "", "-15", amount_type="ItemFees", amount_description="Commission"),
        sale("m.tsv", 4, "", "-20", amount_type="ItemFees", amount_description="FBA fee"),
        header("x.tsv", "X", "70.00", "100"),
        sale("x.tsv", 3, "X", "-15", amount_type="ItemFees", amount_description="Commission"),
        header("i.tsv", "I", "100.00", "100"),
        sale("i.tsv", 3, "", "bad"),
        header("j.tsv", "J", "1000", "1000.4", currency="JPY"),
        dict(header("c.tsv", "C", "100.00", "100"), row_no=3),
        {"file": "c.tsv", "row_no": 2, "settlement_id": "", "amount": "5"},
    ]
    got = {r["settlement_id"]: r for r in S.reconcile_settlements(rows_df(spark, rows)).collect()}
    assert got["M"]["state"] == "matched"
    assert got["M"]["calculated"] == Decimal("65.0000")
    assert got["M"]["fees"] == Decimal("-35.0000") and got["M"]["sales"] == Decimal("100.0000")
    assert got["X"]["state"] == "mismatch" and got["X"]["difference"] == Decimal("-15.0000")
    assert got["I"]["state"] == "incomplete"
    assert got["J"]["state"] == "matched"
    assert got["C"]["state"] == "incomplete"


def test_journal_balances_and_blockers(spark):
    rows = [
        header("m.tsv", "M", "85.00", "100"),
        sale("m.tsv", 3, "", "-15", amount_type="ItemFees", amount_description="Commission"),
        header("u.tsv", "U", "5.00", "5", transaction_type="Mystery", amount_type="?", amount_description="?"),
    ]
    df = rows_df(spark, rows)
    orders = spark.createDataFrame([(1, "111-1")], "instance_id long, orderId string")
    prepared = S.prepare_rows(df)
    lines = S.lines_from_latest(S.latest_rows(prepared))
    blockers = {r["settlement_id"]: r for r in
                S.posting_blockers(S.settlement_figures(prepared), S.link_orders(lines, orders)).collect()}
    assert blockers["M"]["accounting_state"] == "ready"
    assert blockers["M"]["posting_date"] == dt.date(2025, 1, 17)
    assert blockers["U"]["reasons"] == ["unknown_line"]
    legs = S.journal_legs(lines, S.posting_blockers(S.settlement_figures(prepared), S.link_orders(lines, orders)))
    got = sorted((r["source_row"], r["account"], r["debit"], r["credit"]) for r in legs.collect())
    assert got == [(0, "clearing", Decimal("85.0000"), Decimal("0.0000")),
                   (2, "sale", Decimal("0.0000"), Decimal("100.0000")),
                   (3, "marketplace_fee", Decimal("15.0000"), Decimal("0.0000"))]
    total = legs.agg(F.sum("balance")).first()[0]
    assert total == 0


def test_journal_parses_rows_once_and_only_links_of_the_latest_document_count(spark, tmp_path):
    """N names an unknown order only in its older document, O only in its newer one; P has no date, one row no id."""
    later = {"landed_at": LANDED + dt.timedelta(days=1)}
    rows = [header("n1.tsv", "N", "7", "7", order_id="999-9"), header("n2.tsv", "N", "7", "7", **later),
            header("o1.tsv", "O", "8", "8"), header("o2.tsv", "O", "8", "8", order_id="999-9", **later),
            header("p.tsv", "P", "9", "9", settlement_end_date=None, deposit_date=None),
            {"file": "q.tsv", "row_no": 2, "settlement_id": None, "amount": None}]
    rows_df(spark, rows).write.parquet(f"{tmp_path}/settlement_rows.parquet")
    orders = spark.createDataFrame([(1, "111-1"), (1, None)], "instance_id long, orderId string")
    orders.write.parquet(f"{tmp_path}/marketplace_orders.parquet")
    legs = S.settlement_journal(spark, str(tmp_path))
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    scans = re.findall(r"ReadSchema: (.*)", legs._jdf.queryExecution().executedPlan().toString())
    assert scans and not [s for s in scans if "amount_description" in s]
    assert {(r.settlement_id, r.source_row, r.balance) for r in legs.collect()} == {("N", 2, -7), ("N", 0, 7)}
    reasons = {r.settlement_id: r.reasons for r in S.settlement_posting_blockers(spark, str(tmp_path)).collect()}
    assert reasons == {"N": [], "O": ["unlinked_order"], "P": ["no_date"]}


def test_order_links(spark):
    rows = [header("m.tsv", "M", "100", "100"),
            sale("m.tsv", 3, "", "5", order_id="222-2"),
            sale("m.tsv", 4, "", "5", order_id="")]
    orders = spark.createDataFrame([(1, "111-1"), (1, " 111-1"), (2, "222-2")], "instance_id long, orderId string")
    lines = S.import_settlements(rows_df(spark, rows))
    got = {r["row_no"]: r["link_status"] for r in S.link_orders(lines, orders).collect()}
    assert got == {2: "linked", 3: "order_not_found", 4: "not_applicable"}


def test_scope_is_idempotent(spark):
    rows = [header("m.tsv", "M", "100", "100"), sale("m.tsv", 3, "", "5", posted_date="2025-02-10")]
    lines = S.import_settlements(rows_df(spark, rows))
    instances = spark.createDataFrame([(1, 10)], "instance_id long, company_id long")
    once = S.scope_lines(lines, instances, [1], [10], "2025-01-01", "2025-02-01")
    twice = S.scope_lines(once, instances, [1], [10], "2025-01-01", "2025-02-01")
    assert [r["row_no"] for r in once.collect()] == [2]
    assert once.collect() == twice.collect()


def test_sf_data_runs_and_keys_unique(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rec = S.settlement_reconciliation(spark, base)
    assert rec.count() == rec.select("instance_id", "settlement_id").distinct().count()
    lines = S.settlement_import(spark, base)
    assert lines.count() == lines.select("file", "row_no").distinct().count()
