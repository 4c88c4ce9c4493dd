"""Evidence links between settlements, returns and reimbursements.

Every link here follows the same rule: gather the candidates that share
the exact identifiers, narrow them by the stated preference, and link only
when exactly one distinct candidate remains; several candidates are
reported as ambiguous, never guessed. Candidates are found with equi-joins
on (instance, identifier); identifiers that come in alternatives
(adjustment id or merchant adjustment item id, reimbursement id or original
id) are exploded into one row each, so the join stays an equi-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.functions.text import clean_text, strip_text
from mercatus.plans import reports as R
from mercatus.plans import settlements as S
from mercatus.plans.orders import load_orders, order_lines, with_order
from mercatus.session import checkpointed
from mercatus.sources.tables import read_table


DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _status(n: Column, linked: str = "linked", none: str = "not_found") -> Column:
    return F.when(n == 1, linked).when(n > 1, "ambiguous").otherwise(none)


def link_refunds(lines: DataFrame, returns: DataFrame, return_links: DataFrame) -> DataFrame:
    """The single customer return each refund line pays for."""
    refunds = lines.where(F.col("category") == "refund").select("file", "row_no", "instance_id", "order_id", "sku",
                                                                 "order_item_code")
    rets = (returns.select("return_key", F.col("instance_id").alias("r_instance"), F.col("order_id").alias("r_order"),
                           strip_text("sku").alias("r_sku"))
            .join(return_links.select("return_key", F.col("order_item_id").alias("r_item")), "return_key", "left"))
    cond = (F.col("instance_id") == F.col("r_instance")) & (F.col("order_id") == F.col("r_order"))
    j = refunds.join(rets, cond, "left")
    keep = (F.col("return_key").isNotNull()
            & (F.col("sku").isNull() | (strip_text("sku") == F.col("r_sku")))
            & (F.col("order_item_code").isNull() | (F.col("order_item_code") == F.col("r_item"))))
    agg = j.groupBy("file", "row_no").agg(F.countDistinct(F.when(keep, F.col("return_key"))).alias("n"),
                                          F.min(F.when(keep, F.col("return_key"))).alias("key"))
    return agg.select("file", "row_no", _status(F.col("n"), none="return_not_found").alias("link_status"),
                      F.when(F.col("n") == 1, F.col("key")).alias("return_key"))


def link_reimbursement_lines(lines: DataFrame, reimbursements: DataFrame) -> DataFrame:
    """The reimbursement report entry each reimbursement line pays, preferring the same SKU."""
    rl = lines.where(F.col("category") == "reimbursement")
    ids = F.array_distinct(F.array_compact(F.array(clean_text("adjustment_id"),
                                                   clean_text("merchant_adjustment_item_id"))))
    exploded = rl.select("file", "row_no", "instance_id", strip_text("sku").alias("sku"),
                         F.explode_outer(ids).alias("ident"))
    rids = F.array_distinct(F.array_compact(F.array(F.col("reimbursement_id"), F.col("original_id"))))
    cands = (reimbursements.select("reimbursement_key", F.col("instance_id").alias("c_instance"),
                                   strip_text("sku").alias("c_sku"), F.explode(rids).alias("c_ident")))
    cond = (F.col("instance_id") == F.col("c_instance")) & (F.col("ident") == F.col("c_ident"))
    j = exploded.join(cands, cond, "left")
    same_sku = F.coalesce(F.col("c_sku") == F.col("sku"), F.lit(False))
    agg = j.groupBy("file", "row_no").agg(
        F.countDistinct("reimbursement_key").alias("n_all"), F.min("reimbursement_key").alias("k_all"),
        F.countDistinct(F.when(same_sku, F.col("reimbursement_key"))).alias("n_sku"),
        F.min(F.when(same_sku, F.col("reimbursement_key"))).alias("k_sku"))
    n = F.when(F.col("n_sku") > 0, F.col("n_sku")).otherwise(F.col("n_all"))
    k = F.when(F.col("n_sku") > 0, F.col("k_sku")).otherwise(F.col("k_all"))
    return agg.select("file", "row_no", _status(n).alias("link_status"),
                      F.when(n == 1, k).alias("reimbursement_key"))


def link_originals(reimbursements: DataFrame) -> DataFrame:
    """The original reimbursement each reversal or follow-up refers to."""
    r = reimbursements.select("reimbursement_key", "instance_id", F.nullif(strip_text("original_id"), F.lit(""))
                              .alias("original_id"), strip_text("sku").alias("sku"),
                              strip_text("fnsku").alias("fnsku"), strip_text("asin").alias("asin"))
    cands = reimbursements.select(F.col("reimbursement_key").alias("c_key"), F.col("instance_id").alias("c_instance"),
                                  F.col("reimbursement_id").alias("c_id"), strip_text("sku").alias("c_sku"),
                                  strip_text("fnsku").alias("c_fnsku"), strip_text("asin").alias("c_asin"))
    cond = ((F.col("instance_id") == F.col("c_instance")) & (F.col("original_id") == F.col("c_id"))
            & (F.col("reimbursement_key") != F.col("c_key")))
    j = r.join(cands, cond, "left")

    def shares(a: str) -> Column:
        return F.coalesce((F.length(F.col(a)) > 0) & (F.col(a) == F.col(f"c_{a}")), F.lit(False))

    agg = j.groupBy("reimbursement_key", "original_id").agg(
        F.countDistinct("c_key").alias("n_all"), F.min("c_key").alias("k_all"),
        *[F.countDistinct(F.when(shares(a), F.col("c_key"))).alias(f"n_{a}") for a in ("fnsku", "sku", "asin")],
        *[F.min(F.when(shares(a), F.col("c_key"))).alias(f"k_{a}") for a in ("fnsku", "sku", "asin")])
    n = (F.when(F.col("n_fnsku") > 0, F.col("n_fnsku")).when(F.col("n_sku") > 0, F.col("n_sku"))
         .when(F.col("n_asin") > 0, F.col("n_asin")).otherwise(F.col("n_all")))
    k = (F.when(F.col("n_fnsku") > 0, F.col("k_fnsku")).when(F.col("n_sku") > 0, F.col("k_sku"))
         .when(F.col("n_asin") > 0, F.col("k_asin")).otherwise(F.col("k_all")))
    status = F.when(F.col("original_id").isNull(), "not_applicable").otherwise(_status(n))
    return agg.select("reimbursement_key", status.alias("link_status"),
                      F.when((status == "linked"), k).alias("original_key"))


def triage(returns: DataFrame, resolution: DataFrame, line_links: DataFrame) -> DataFrame:
    """audit_only or manual_review per customer return, with the issues found."""
    res = resolution.where(F.col("kind") == "returns").select(F.col("event_key").alias("return_key"), "product_id")
    j = (returns.select("return_key", "disposition_class").join(res, "return_key", "left")
         .join(line_links.select("return_key", "link_status"), "return_key", "left"))
    issues = F.array_sort(F.array_compact(F.array(
        F.when(F.col("product_id").isNull(), F.lit("unmapped_product")),
        F.when(~F.coalesce(F.col("link_status") == "line_linked", F.lit(False)), F.lit("link_issue")),
        F.when(F.col("disposition_class") == "review", F.lit("review_disposition")))))
    return j.select("return_key", issues.alias("issues"),
                    F.when(F.size(issues) > 0, "manual_review").otherwise("audit_only").alias("review_state"),
                    "disposition_class")


def return_rates(orders: DataFrame | None, lines: DataFrame, returns: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Returns per hundred orders per SKU over the window, with a risk level and the top reason."""
    ts = F.lit(as_of or DEFAULT_AS_OF).cast("timestamp")
    start = ts - F.make_dt_interval(days=F.lit(days))
    sold = (with_order(lines, orders).where((F.col("purchased_at") >= start) & (F.col("purchased_at") < ts)
                                            & (F.length(F.coalesce("sku", F.lit(""))) > 0))
            .groupBy("instance_id", "sku").agg(F.countDistinct("order_id").alias("orders")))
    r = (returns.where((F.col("returned_at") >= start) & (F.col("returned_at") < ts))
         .select("instance_id", strip_text("sku").alias("sku"), F.nullif(strip_text("reason"), F.lit("")).alias("reason"))
         .where(F.length(F.coalesce("sku", F.lit(""))) > 0))
    per_reason = r.groupBy("instance_id", "sku", "reason").agg(F.count(F.lit(1)).alias("n"))
    top = (per_reason.where(F.col("reason").isNotNull()).groupBy("instance_id", "sku")
           .agg(F.min_by("reason", F.struct(-F.col("n"), F.col("reason"))).alias("top_reason")))
    counts = per_reason.groupBy("instance_id", "sku").agg(F.sum("n").alias("returns"))
    j = sold.join(counts, ["instance_id", "sku"], "full").join(top, ["instance_id", "sku"], "left")
    orders_n, returns_n = F.coalesce("orders", F.lit(0)), F.coalesce("returns", F.lit(0))
    rate = F.when(orders_n > 0, returns_n.cast("double") / orders_n * 100).otherwise(F.lit(0.0))
    level = (F.when(rate >= 20, "critical").when(rate >= 10, "high").when(rate >= 5, "medium").otherwise("low"))
    return j.select("instance_id", "sku", orders_n.cast("bigint").alias("orders"),
                    returns_n.cast("bigint").alias("returns"), rate.alias("rate"), level.alias("level"),
                    F.when(returns_n > 0, F.col("top_reason")).alias("top_reason"))


# Reimbursement class and the ledger category of the event that causes it.
COMPATIBLE = {"lost_inventory": "lost", "damaged_inventory": "damaged", "removal": "destroyed", "reversal": "found"}
WINDOW_DAYS = 45


def _same_product() -> Column:
    """Equal on the first of FNSKU, SKU, ASIN that both sides carry, else on the resolved listing."""
    def both(a: str) -> Column:
        return (F.length(F.coalesce(F.col(f"r_{a}"), F.lit(""))) > 0) & (F.length(F.coalesce(F.col(f"e_{a}"), F.lit(""))) > 0)

    return (F.when(both("fnsku"), F.col("r_fnsku") == F.col("e_fnsku"))
            .when(both("sku"), F.col("r_sku") == F.col("e_sku"))
            .when(both("asin"), F.col("r_asin") == F.col("e_asin"))
            .otherwise(F.coalesce(F.col("r_listing") == F.col("e_listing"), F.lit(False))))


def _same_quantity() -> Column:
    return (F.col("r_reported") & F.coalesce(F.abs(F.abs(F.col("r_qty")) - F.abs(F.col("e_qty"))) < F.lit(0.00001),
                                             F.lit(False)))


def match_reimbursements(reimbursements: DataFrame, events: DataFrame, returns: DataFrame, removal_lines: DataFrame,
                         resolution: DataFrame, originals: DataFrame, found_links: DataFrame) -> DataFrame:
    """Five-tier evidence cascade per reimbursement: matched, ambiguous or unmatched, with tier and target.

    Each tier is an equi-join on the account and an identifier, with the
    product, quantity or date tests as residual conditions; the first tier
    with any candidate decides, and several candidates stop the cascade as
    ambiguous. Reversals (tier 1) follow the found event that reverses the
    loss their original reimbursement matched, so they are decided after a
    first pass over tiers 2-5.
    """
    lst = resolution.select("kind", "event_key", F.col("listing_id"))
    compat = F.create_map(*[x for k, v in COMPATIBLE.items() for x in (F.lit(k), F.lit(v))])
    r = (reimbursements.join(lst.where(F.col("kind") == "reimbursements")
                             .select(F.col("event_key").alias("reimbursement_key"), "listing_id"), "reimbursement_key",
                             "left")
         .select("reimbursement_key", F.col("instance_id").alias("r_instance"), "class", "case_id", "order_id",
                 "reimbursement_id", "approved_at",
                 strip_text("sku").alias("r_sku"), strip_text("fnsku").alias("r_fnsku"),
                 strip_text("asin").alias("r_asin"), F.col("listing_id").alias("r_listing"),
                 F.col("quantity_total").alias("r_qty"),
                 (F.col("total_text").isNotNull() & ~F.array_contains("issues", "total_mismatch")).alias("r_reported"),
                 compat[F.col("class")].alias("r_category")))
    ev = (events.join(lst.where(F.col("kind") == "ledger").select("event_key", "listing_id"), "event_key", "left")
          .select("event_key", F.col("instance_id").alias("e_instance"), "category", "reference_id", "event_at",
                  strip_text("sku").alias("e_sku"), strip_text("fnsku").alias("e_fnsku"),
                  strip_text("asin").alias("e_asin"), F.col("listing_id").alias("e_listing"),
                  F.col("quantity").alias("e_qty")))
    ids = F.array_distinct(F.array_compact(F.array("case_id", "reimbursement_id", "order_id")))
    r_ids = r.withColumn("ident", F.explode(ids))
    t2 = (r_ids.join(ev, (F.col("r_instance") == F.col("e_instance")) & (F.col("ident") == F.col("reference_id"))
                     & (F.col("r_category") == F.col("category")))
          .where(_same_product()).select("reimbursement_key", F.lit(2).alias("tier"),
                                         F.col("event_key").alias("target")))
    ret = returns.select(F.col("return_key").alias("target"), F.col("instance_id").alias("e_instance"),
                         F.col("order_id").alias("e_order"), strip_text("sku").alias("e_sku"),
                         strip_text("fnsku").alias("e_fnsku"), strip_text("asin").alias("e_asin"),
                         F.lit(None).cast("long").alias("e_listing"), F.col("quantity").alias("e_qty"))
    t3 = (r.where(F.col("class") == "customer_return")
          .join(ret, (F.col("r_instance") == F.col("e_instance")) & (F.col("order_id") == F.col("e_order")))
          .where(_same_product() & _same_quantity()).select("reimbursement_key", F.lit(3).alias("tier"), "target"))
    rem = removal_lines.select(F.col("instance_id").alias("e_instance"), F.col("removal_id").alias("e_removal"),
                               strip_text("sku").alias("e_sku"), strip_text("fnsku").alias("e_fnsku"))
    rem_ids = r.where(F.col("class") == "removal").withColumn(
        "ident", F.explode(F.array_distinct(F.array_compact(F.array("case_id", "order_id")))))
    shares = (F.coalesce((F.length("r_fnsku") > 0) & (F.col("r_fnsku") == F.col("e_fnsku")), F.lit(False))
              | F.coalesce((F.length("r_sku") > 0) & (F.col("r_sku") == F.col("e_sku")), F.lit(False)))
    t4 = (rem_ids.join(rem, (F.col("r_instance") == F.col("e_instance")) & (F.col("ident") == F.col("e_removal")))
          .where(shares).select("reimbursement_key", F.lit(4).alias("tier"), F.col("e_removal").alias("target")))
    best_id = F.coalesce(F.nullif("r_fnsku", F.lit("")), F.nullif("r_sku", F.lit("")), F.nullif("r_asin", F.lit("")))
    ev_ids = ev.select("*", F.explode(F.array_distinct(F.array_compact(F.array(
        F.nullif("e_fnsku", F.lit("")), F.nullif("e_sku", F.lit("")), F.nullif("e_asin", F.lit("")))))).alias("e_id"))
    near = F.abs(F.datediff(F.to_date("approved_at"), F.to_date("event_at"))) <= WINDOW_DAYS
    t5 = (r.withColumn("r_id", best_id)
          .join(ev_ids, (F.col("r_instance") == F.col("e_instance")) & (F.col("r_id") == F.col("e_id"))
                & (F.col("r_category") == F.col("category")))
          .where(near & _same_product() & _same_quantity())
          .select("reimbursement_key", F.lit(5).alias("tier"), F.col("event_key").alias("target")))

    def decide(cands: DataFrame) -> DataFrame:
        per_tier = cands.groupBy("reimbursement_key", "tier").agg(F.countDistinct("target").alias("n"),
                                                                  F.min("target").alias("target"))
        return per_tier.groupBy("reimbursement_key").agg(
            F.min_by(F.struct("tier", "n", "target"), "tier").alias("d")).select(
            "reimbursement_key", F.col("d.tier").alias("tier"), F.col("d.n").alias("n"), F.col("d.target").alias("target"))

    first = decide(t2.unionByName(t3).unionByName(t4).unionByName(t5))
    matched_loss = first.where(F.col("n") == 1).select(F.col("reimbursement_key").alias("original_key"),
                                                       F.col("target").alias("lost_event_key"))
    rev = (originals.where(F.col("link_status") == "linked").select("reimbursement_key", "original_key")
           .join(matched_loss, "original_key")
           .join(found_links.where(F.col("link_status") == "linked").select(F.col("event_key").alias("found_key"),
                                                                            "lost_event_key"), "lost_event_key"))
    t1 = (rev.join(r.where(F.col("class") == "reversal"), "reimbursement_key")
          .join(ev, F.col("found_key") == F.col("event_key"))
          .where(_same_product() & (~F.col("r_reported") | _same_quantity()))
          .select("reimbursement_key", F.lit(1).alias("tier"), F.col("event_key").alias("target")))
    final = decide(t1.unionByName(t2).unionByName(t3).unionByName(t4).unionByName(t5))
    out = reimbursements.select("reimbursement_key").join(final, "reimbursement_key", "left")
    state = F.when(F.col("n") == 1, "matched").when(F.col("n") > 1, "ambiguous").otherwise("unmatched")
    return out.select("reimbursement_key", state.alias("state"), F.col("tier").cast("int").alias("tier"),
                      F.when(F.col("n") == 1, F.col("target")).alias("target_key"))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def _lines(spark: SparkSession, base: str) -> DataFrame:
    prepared = S.prepare_rows(read_table(spark, base, "settlement_rows"))
    return S.lines_from_latest(S.latest_rows(prepared), extra=("merchant_adjustment_item_id",))


def _return_links(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    mo = read_table(spark, base, "marketplace_orders")
    return checkpointed(R.link_returns_to_lines(rows, load_orders(spark, base), order_lines(mo),
                                                read_table(spark, base, "listings"),
                                                read_table(spark, base, "inventory_pages")))


def settlement_refund_links(spark: SparkSession, base: str) -> DataFrame:
    rows = R.canonical_rows(read_table(spark, base, "fba_report_rows"))
    return link_refunds(_lines(spark, base), R.import_returns(rows), _return_links(spark, base, rows))


def settlement_reimbursement_links(spark: SparkSession, base: str) -> DataFrame:
    rows = read_table(spark, base, "fba_report_rows")
    return link_reimbursement_lines(_lines(spark, base), R.merge_reimbursements(R.reimbursement_rows(rows)))


def original_reimbursement_links(spark: SparkSession, base: str) -> DataFrame:
    rows = read_table(spark, base, "fba_report_rows")
    return link_originals(R.merge_reimbursements(R.reimbursement_rows(rows)))


def return_triage(spark: SparkSession, base: str) -> DataFrame:
    rows = R.canonical_rows(read_table(spark, base, "fba_report_rows"))
    resolution = R.resolve_products(R._events_for_resolution(rows), rows, read_table(spark, base, "listings"),
                                    read_table(spark, base, "inventory_pages"))
    return triage(R.import_returns(rows), resolution, _return_links(spark, base, rows))


def return_risk(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    mo = read_table(spark, base, "marketplace_orders")
    returns = R.import_returns(read_table(spark, base, "fba_report_rows"))
    return return_rates(None, order_lines(mo), returns, as_of)


def reimbursement_matching(spark: SparkSession, base: str) -> DataFrame:
    rows = R.canonical_rows(read_table(spark, base, "fba_report_rows"))
    reimb = checkpointed(R.import_reimbursements(rows, load_orders(spark, base), read_table(spark, base, "listings"),
                                                 read_table(spark, base, "inventory_pages")))
    base_r = R.merge_reimbursements(R.reimbursement_rows(rows)).select("reimbursement_key", "sku", "fnsku", "asin",
                                                                        "total_text")
    reimb = reimb.join(base_r, "reimbursement_key")
    events = checkpointed(R.import_ledger_events(rows))
    resolution = R.resolve_products(R._events_for_resolution(rows), rows, read_table(spark, base, "listings"),
                                    read_table(spark, base, "inventory_pages"))
    originals = link_originals(R.merge_reimbursements(R.reimbursement_rows(rows)))
    return match_reimbursements(reimb, events, R.import_returns(rows), R.merge_removal_lines(R.removal_rows(rows)),
                                checkpointed(resolution), originals, R.link_found_to_lost(events))

