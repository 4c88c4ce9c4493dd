"""Listing reports and bulk catalog files over small made-up rows."""

import datetime as dt
from decimal import Decimal as D

import pytest

from mercatus.plans import bulk_files

FILES = "row_id long, kind string, instance_id long, file string, row_no long, landed_at timestamp, cells map<string,string>"


def landed(spark, rows):
    """Rows of (kind, hour, cells) in order; the account is 1 unless a fourth value names it."""
    return spark.createDataFrame([(i, r[0], r[3] if len(r) > 3 else 1, f"f{r[1]}", i, dt.datetime(2026, 6, 1, r[1]), r[2])
                                  for i, r in enumerate(rows)], FILES)


@pytest.fixture(scope="module")
def catalog(spark):
    listings = spark.createDataFrame(
        [(10, 1, "A-1 ", 5, "Old title", "old", D("2.0000"), 4), (11, 1, "B-1", None, "Bee", None, None, 0),
         (12, 2, "A-1", None, "Elsewhere", None, D("9.0000"), 1)],
        "listing_id long, instance_id long, sku string, product_id long, title string, description string, "
        "price decimal(18,4), quantity long")
    products = spark.createDataFrame(
        [(5, 7, "P5 ", "111", True), (6, 7, "P6", "222", True), (7, 7, "P7", "222", True), (8, 8, "P8", None, True),
         (9, 7, "OLD", None, False)], "product_id long, company_id long, code string, barcode string, active boolean")
    instances = spark.createDataFrame([(1, 7), (2, 8)], "instance_id long, company_id long")
    return listings, products, instances


def test_reports_complete_each_other(spark, catalog):
    files = landed(spark, [
        ("listing_report", 1, {"seller-sku": "A-1 ", "asin1": "B0", "item-name": "Cup\nblue", "price": "1,200.50", "quantity": "",
                               "fulfillment-channel": "MARKETPLACE_EU", "status": "closed"}),
        ("listing_report", 2, {"sku": "A-1", "product-name": "", "item-price": "on request", "qty": "3", "status": ""}),
        ("listing_report", 3, {"SKU": "N-9", "fulfillment_channel": "DEFAULT", "item-name": None}),
        ("listing_report", 3, {"sku": " ", "product-name": "no sku"}),
        ("price", 4, {"sku": "A-1", "price": "7"})])
    got = bulk_files.reported_listings(files, catalog[0]).orderBy("sku").collect()
    assert [tuple(r)[:11] for r in got] == [
        (1, "A-1", 10, "B0", "Cup blue", D("1200.5000"), D("3.0000"), None, None, "AFN", "inactive"),
        (1, "N-9", None, None, "N-9", None, None, None, None, "MFN", "active")]
    assert [tuple(r) for r in bulk_files.rejected_report_rows(files).collect()] == [(1, "f3", 3, "missing_sku")]


def test_changes_are_folded_field_by_field(spark, catalog):
    listings, products, instances = catalog
    files = landed(spark, [
        ("price", 1, {"sku": "A-1", "price": "3.00"}), ("price", 1, {"sku": "A-1 ", "price": "4.00"}),
        ("price", 2, {"sku": "A-1", "price": "on request"}), ("content", 2, {"sku": "A-1", "title": "New title"}),
        ("stock", 1, {"sku": "C-1", "quantity": "8"}),  # before C-1 exists
        ("import", 3, {"sku": "C-1", "price": "5,5", "title": ""}), ("stock", 4, {"sku": "C-1", "quantity": "9"}),
        ("map", 4, {"sku": "C-1", "product_ref": "111"}), ("map", 5, {"sku": "C-1", "product_ref": "222"}),
        ("map", 5, {"sku": "B-1", "product_ref": "OLD"}), ("map", 6, {"sku": "B-1", "product_ref": "P8"}),
        ("stock", 6, {"sku": "B-1", "quantity": "0"}), ("content", 6, {"sku": "B-1"}), ("price", 6, {"sku": "Z", "price": "1"}),
        ("price", 6, {"sku": "", "price": "1"})])
    got = bulk_files.updated_catalog(listings, files, products, instances).orderBy("sku").collect()
    assert [tuple(r) for r in got] == [
        (1, "A-1", 10, 5, "New title", "old", D("4.0000"), 4, ["title", "price"], "updated"),
        (1, "B-1", 11, None, "Bee", None, None, 0, [], "unchanged"),
        (1, "C-1", None, 5, "C-1", None, D("5.5000"), 9, ["product_id", "title", "price", "quantity"], "created")]
    rejects = bulk_files.rejected_changes(listings, files, products, instances).orderBy("row_no").collect()
    assert [(r.row_no, r.reason) for r in rejects] == [
        (2, "unreadable_price"), (4, "unknown_sku"), (8, "ambiguous_product"), (9, "unknown_product"),
        (10, "unknown_product"), (12, "nothing_to_change"), (13, "unknown_sku"), (14, "missing_sku")]


def test_a_second_run_changes_nothing(spark, catalog):
    listings, products, instances = catalog
    files = landed(spark, [("import", 1, {"sku": "N", "price": "1", "quantity": "2"}), ("price", 2, {"sku": "A-1", "price": "8"})])
    first = bulk_files.updated_catalog(listings, files, products, instances)
    assert {r.action for r in first.collect()} == {"created", "updated"}
    after = first.selectExpr("coalesce(listing_id, 99) AS listing_id", *[c for c in listings.columns if c != "listing_id"])
    assert {r.action for r in bulk_files.updated_catalog(after, files, products, instances).collect()} == {"unchanged"}
