"""Operations: open work per seller account, and what to order again.

* ``operations_summary`` counts open work per seller account.
* ``reorder_suggestions`` scales recent daily demand (units moved to the
  customer in the ERP) to 30, 60 and 90 days and proposes purchase lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.functions.amounts import MONEY
from mercatus.plans import apilog as A
from mercatus.plans import reports as R
from mercatus.plans.inventory import balances
from mercatus.plans.jobs import monitored
from mercatus.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

DEFAULT_LEAD_DAYS = 7
DEMAND_DAYS = 30


# unfinished jobs are counted by what they are for
JOB_BACKLOG = {"open_order_jobs": ("order_import", "order_status_sync"), "open_inbound_operations": ("inbound_operation",),
               "open_audits": ("inventory_audit",), "open_report_jobs": ("report_import",)}


def job_backlog(jobs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per account: unfinished jobs by purpose, and failed or stalled ones that a person must look at."""
    unfinished = F.col("state").isin("waiting", "running")
    return monitored(jobs, as_of).groupBy("instance_id").agg(
        *[F.count(F.when(unfinished & F.col("kind").isin(*kinds), 1)).alias(name) for name, kinds in JOB_BACKLOG.items()],
        F.count(F.when(F.col("exception").isin("exhausted", "manual_review", "unclear"), 1)).alias("jobs_to_review"))


def backlog(typed: DataFrame, rows: DataFrame, instances: DataFrame, jobs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open work per seller account: jobs, returns to review, removals in process, losses, reimbursements."""
    returns = R.import_returns(rows)
    review = (returns.where(F.col("disposition_class") == "review").groupBy("instance_id")
              .agg(F.count(F.lit(1)).alias("returns_to_review")))
    removals = (R.removal_orders_progress(rows).where(F.col("state").isin("processing", "manual_review"))
                .groupBy("instance_id").agg(F.count(F.lit(1)).alias("open_removals")))
    ledger = R.import_ledger_events(rows)
    losses = ledger.where(F.col("category") == "lost").groupBy("instance_id").agg(F.count(F.lit(1)).alias("losses"))
    reimb = (R.merge_reimbursements(R.reimbursement_rows(rows)).groupBy("instance_id")
             .agg(F.count(F.lit(1)).alias("reimbursements")))
    api = typed.groupBy("instance_id").agg(
        F.coalesce(F.avg(F.when(F.col("throttled") & (F.col("retry_after") > 0), F.col("retry_after"))), F.lit(0.0))
        .alias("mean_retry_delay"),
        F.max(F.when(~F.col("failed"), F.col("called_at"))).alias("last_success_at"),
        F.count(F.when(F.col("failed"), 1)).alias("failed_calls"))
    out = instances.select("instance_id")
    for part in (review, removals, losses, reimb, api, job_backlog(jobs, as_of)):
        out = out.join(part, "instance_id", "left")
    counts = ["returns_to_review", "open_removals", "losses", "reimbursements", "failed_calls", *JOB_BACKLOG,
              "jobs_to_review"]
    return out.select("instance_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                      F.coalesce("mean_retry_delay", F.lit(0.0)).alias("mean_retry_delay"), "last_success_at")


def first_suppliers(notes: DataFrame) -> DataFrame:
    """The supplier to order each product from: the one in first place, on a tie the one noted first."""
    offer = F.struct("supplier", F.nullif("price", F.lit(0).cast(MONEY)).alias("supplier_price"), "lead_days")
    return (notes.where("kind = 'supplier' AND product_id IS NOT NULL").groupBy("product_id")
            .agg(F.min_by(offer, F.struct(F.coalesce("position", F.lit(1 << 62)), "note_id")).alias("s"))
            .select("product_id", "s.*"))


def reorder_lines(listings: DataFrame, products: DataFrame, moves: DataFrame, notes: DataFrame, as_of=DEFAULT_AS_OF,
                  lead_days: int = DEFAULT_LEAD_DAYS) -> DataFrame:
    """Demand over 30/60/90 days, stock cover and a purchase line per account and product.

    Daily demand is the units moved to the customer in the last 30 days,
    divided by 30. Stock is book stock in sellable and warehouse. The line
    orders enough for the supplier's lead time (``lead_days`` where unknown) plus
    30 days, at the first supplier's price or else at the product's cost.
    """
    ts = F.lit(as_of).cast("timestamp")
    recent = moves.where((F.col("state") == "done") & (F.col("to_bucket") == "customer")
                         & (F.col("done_at") >= ts - F.make_dt_interval(days=F.lit(DEMAND_DAYS)))
                         & (F.col("done_at") < ts))
    daily = (recent.groupBy("instance_id", "product_id")
             .agg((F.sum("quantity").cast("double") / DEMAND_DAYS).alias("daily")))
    stock = (balances(moves, as_of).where(F.col("bucket").isin("sellable", "warehouse"))
             .groupBy("instance_id", "product_id").agg(F.sum("on_hand").cast("double").alias("stock")))
    mapped = listings.where(F.col("product_id").isNotNull()).select("instance_id", "product_id").distinct()
    j = (mapped.join(daily, ["instance_id", "product_id"], "left").join(stock, ["instance_id", "product_id"], "left")
         .join(products.select("product_id", "cost"), "product_id", "left")
         .join(first_suppliers(notes), "product_id", "left"))
    d = F.coalesce("daily", F.lit(0.0))
    s = F.coalesce("stock", F.lit(0.0))
    cover = F.when((d > 0) & (s > 0), F.floor(s / d)).otherwise(F.lit(999))
    lead = F.coalesce("lead_days", F.lit(lead_days).cast("long"))
    price = F.coalesce("supplier_price", "cost")
    qty = F.greatest(F.lit(0), F.ceil(d * (lead + DEMAND_DAYS) - F.greatest(s, F.lit(0.0)))).cast("bigint")
    return j.select("instance_id", "product_id", d.alias("daily_demand"), (d * 30).alias("demand_30d"),
                    (d * 60).alias("demand_60d"), (d * 90).alias("demand_90d"), s.alias("stock"),
                    cover.cast("bigint").alias("cover_days"), lead.alias("lead_days"),
                    qty.alias("order_quantity"), "supplier", price.cast(MONEY).alias("unit_price"),
                    (qty * price).cast(MONEY).alias("line_total"))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def operations_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    typed = A.typed_log(read_table(spark, base, "api_calls"))
    rows = R.canonical_rows(read_table(spark, base, "fba_report_rows"))
    return backlog(typed, rows, read_table(spark, base, "instances"), read_table(spark, base, "jobs"), as_of)


def reorder_suggestions(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reorder_lines(read_table(spark, base, "listings"), read_table(spark, base, "products"),
                         read_table(spark, base, "stock_moves"), read_table(spark, base, "market_notes"), as_of)
