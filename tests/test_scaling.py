"""Plans read what they need, and numbers don't depend on how rows are spread."""

import os
import re
from decimal import Decimal as D

import pytest

from mercatus.operators.numbering import numbered
from mercatus.plans import catalog, orders, sales


def order_scans(df):
    """Fields read by each scan of the order documents."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "5000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [s for s in re.findall(r"ReadSchema: (.*)", plan) if "fetched_at" in s]


def test_daily_sales_reads_no_item_details(spark, data_dir):
    [read] = order_scans(sales.daily_sales(spark, os.path.join(data_dir, "sf0.001")))
    assert "orderItems:array<struct<orderItemId:string>>" in read and "deliveryAddress" not in read


@pytest.mark.parametrize("job", [sales.demand_history, sales.top_products, orders.order_lines_import])
def test_jobs_on_order_lines_scan_orders_once(spark, data_dir, job):
    assert len(order_scans(job(spark, os.path.join(data_dir, "sf0.001")))) == 1


def test_numbers_run_through_all_ranges_of_a_group(spark):
    rows = [(1 + (i % 10 == 0), f"{i:04}") for i in range(600)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = numbered(spark.createDataFrame(rows, "k long, v string").repartition(5), "k", ["v"], "n").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for k in (1, 2):
        assert sorted((r.n, r.v) for r in got if r.k == k) == list(enumerate(sorted(v for g, v in rows if g == k), 1))


def test_default_prices_are_exact(spark):
    rows = [(1, None, D("0.0025")), (2, D("12345678901234.5677"), None)]
    listings = spark.createDataFrame([(*r, "b", "t") for r in rows],
                                     "listing_id long, price decimal(18,4), list_price decimal(18,4), brand string, title string")
    got = {r.listing_id: r for r in catalog.fill_defaults(listings).collect()}
    assert got[1].price_out == D("0.0018") and got[1].filled == ["price"]
    assert got[2].price_out == rows[1][1] and got[2].filled == ["list_price"]
