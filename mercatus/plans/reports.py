"""Marketplace fulfilment reports: normalised cells, event imports and links.

Report files (returns, inventory ledger, reimbursements, removal orders and
shipments, feedback, tax invoices, fulfilled shipments) are landed row by
row into ``fba_report_rows`` with a raw ``cells`` map whose header spelling
varies by file. Every job reads cells through canonical names (lower-cased,
spaces, hyphens and underscores removed), so 'Reference ID', 'ReferenceID'
and 'reference-id' agree.

Imports are idempotent: an event's key is a SHA-256 of its identifying
cells, so a report landed again (for example in an overlapping re-run file)
adds no rows. Rows that fail validation are kept in a quarantine with
reasons instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.functions.amounts import MONEY, parse_plain_decimal
from mercatus.functions.text import strip_text
from mercatus.functions.timestamps import parse_utc_timestamp
from mercatus.plans.orders import load_orders, order_lines
from mercatus.session import checkpointed
from mercatus.sources.tables import read_table

ROW_ORDER = ["landed_at", "file", "row_no"]


def canonical_name(c: Column) -> Column:
    """Header name as compared: lower-cased, spaces, hyphens and underscores removed."""
    return F.translate(F.lower(c), " -_", "")


def canonical_cells(cells: Column, trim: bool = True) -> Column:
    """Map of canonical name to non-empty value; the first non-empty value wins.

    Values are trimmed unless ``trim`` is false (keys built from raw cells).
    """
    entries = F.filter(
        F.transform(F.map_entries(cells),
                    lambda e: F.struct(canonical_name(e["key"]).alias("k"),
                                       (strip_text(e["value"]) if trim else e["value"]).alias("v"))),
        lambda e: F.coalesce(F.length(strip_text(e["v"])) > 0, F.lit(False)))
    keys = F.array_distinct(F.transform(entries, lambda e: e["k"]))
    return F.map_from_arrays(keys, F.transform(keys, lambda k: F.filter(entries, lambda e: e["k"] == k)[0]["v"]))


def report_rows(rows: DataFrame, report_type: str | None = None) -> DataFrame:
    """Distinct landed rows (copies of a file line count once) with canonical cells ``c``.

    The canonical map is built before the de-duplicating aggregate, so the
    aggregate materialises it once per row; later filters on cells cannot be
    pushed below the aggregate and so never re-evaluate the map expression.
    """
    r = rows if report_type is None else rows.where(F.col("report_type") == report_type)
    if "c" in r.columns:
        return r
    return r.withColumn("c", canonical_cells(F.col("cells"))).dropDuplicates(["file", "row_no"])


def canonical_rows(rows: DataFrame) -> DataFrame:
    """All distinct report rows with canonical cells, materialised once for jobs reading several types."""
    return checkpointed(report_rows(rows))


def cell(name: str) -> Column:
    return F.col("c").getItem(name)


def _key(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined by '|', absent parts as ''."""
    return F.sha2(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]), 256)


def _latest(df: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """One row per key, taken from the last row by landed_at, file, row_no."""
    order = F.struct(*[F.col(c) for c in ROW_ORDER])
    agg = df.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("r"))
    return agg.select(*key, *[F.col(f"r.{c}").alias(c) for c in cols])


# --------------------------------------------------------------------------
# Normalised cells
# --------------------------------------------------------------------------

def normalise_cells(rows: DataFrame) -> DataFrame:
    """Every row with canonical names and the full set of its file's columns ('' when absent)."""
    r = rows.withColumn("c", canonical_cells(F.col("cells"))).dropDuplicates(["file", "row_no"])
    names = (r.select("file", F.explode(F.map_keys("cells")).alias("raw"))
             .select("file", canonical_name(F.col("raw")).alias("name")).distinct()
             .groupBy("file").agg(F.array_sort(F.collect_list("name")).alias("names")))
    j = r.join(names, "file")
    full = F.map_from_arrays(F.col("names"),
                             F.transform("names", lambda n: F.coalesce(F.col("c")[n], F.lit(""))))
    return j.select("report_type", "instance_id", "file", "row_no", full.alias("cells"))


# --------------------------------------------------------------------------
# Customer returns
# --------------------------------------------------------------------------

_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def _returns_base(rows: DataFrame) -> DataFrame:
    r = report_rows(rows, "customer_returns")
    qty = parse_plain_decimal(cell("quantity"))
    returned_at = F.when(cell("returndate").rlike(_ZONED), parse_utc_timestamp(cell("returndate")))
    reasons = F.array_compact(F.array(
        F.when(returned_at.isNull(), F.lit("bad_return_date")),
        F.when(cell("orderid").isNull(), F.lit("missing_order_id")),
        F.when(cell("sku").isNull() & cell("fnsku").isNull() & cell("asin").isNull(), F.lit("missing_identifier")),
        F.when(F.coalesce(qty <= 0, F.lit(True)), F.lit("bad_quantity"))))
    key = _key(F.col("instance_id"), cell("orderid"), cell("sku"), cell("fnsku"), cell("returndate"),
               qty.cast("double").cast("string"), cell("fulfillmentcenterid"), cell("licenseplatenumber"),
               cell("detaileddisposition"), cell("reason"))
    return r.select("instance_id", "file", "row_no", "landed_at", key.alias("return_key"), reasons.alias("reasons"),
                    cell("orderid").alias("order_id"), cell("sku").alias("sku"), cell("asin").alias("asin"),
                    cell("fnsku").alias("fnsku"), returned_at.alias("returned_at"), qty.alias("quantity"),
                    cell("fulfillmentcenterid").alias("fulfillment_center"),
                    cell("detaileddisposition").alias("disposition"), cell("reason").alias("reason"),
                    cell("status").alias("status"), cell("customercomments").alias("comments"))


def disposition_class(d: Column) -> Column:
    """sellable, unsellable or review from the detailed disposition."""
    u = F.regexp_replace(F.upper(F.coalesce(d, F.lit(""))), " ", "_")
    return (F.when(u == "SELLABLE", "sellable")
            .when(u.isin("CUSTOMER_DAMAGED", "CARRIER_DAMAGED", "DAMAGED", "DEFECTIVE", "EXPIRED", "UNSELLABLE"),
                  "unsellable").otherwise("review"))


RETURN_COLUMNS = ["instance_id", "order_id", "sku", "asin", "fnsku", "returned_at", "quantity",
                  "fulfillment_center", "disposition", "disposition_class", "reason", "status", "comments"]


def return_rows(rows: DataFrame) -> DataFrame:
    """Every customer-return row with its key and validation reasons (empty when valid)."""
    return _returns_base(rows)


def merge_returns(typed: DataFrame) -> DataFrame:
    """One row per return key from typed rows; the last row by landed_at, file, row_no wins."""
    base = typed.where(F.size("reasons") == 0).withColumn(
        "disposition_class", disposition_class(F.col("disposition")))
    out = _latest(base, ["return_key"], RETURN_COLUMNS)
    return out.select("return_key", *RETURN_COLUMNS).withColumn("quantity", F.col("quantity").cast(MONEY))


def import_returns(rows: DataFrame) -> DataFrame:
    """One row per distinct valid return event."""
    return merge_returns(_returns_base(rows))


def quarantined_returns(rows: DataFrame) -> DataFrame:
    """Return rows that failed validation, with file, row number and reasons."""
    return _returns_base(rows).where(F.size("reasons") > 0).select("instance_id", "file", "row_no", "reasons")


# --------------------------------------------------------------------------
# Inventory ledger adjustments
# --------------------------------------------------------------------------

# Ledger reason words and the category they give, in precedence order.
LEDGER_CATEGORIES = (
    ("lost", ("lost", "missing")),
    ("found", ("found",)),
    ("damaged", ("damaged", "warehouse damage")),
    ("destroyed", ("destroyed", "disposed")),
    ("transfer", ("transfer",)),
    ("correction", ("correction",)),
    ("reimbursement", ("reimburse",)),
)


def ledger_category(reason: Column) -> Column:
    r = F.lower(F.translate(F.coalesce(reason, F.lit("")), "_", " "))
    expr = None
    for cat, words in LEDGER_CATEGORIES:
        cond = F.lit(False)
        for w in words:
            cond = cond | F.contains(r, F.lit(w))
        expr = F.when(cond, cat) if expr is None else expr.when(cond, cat)
    return expr.otherwise("unknown")


def ledger_rows(rows: DataFrame) -> DataFrame:
    """Every inventory-ledger adjustment row with its event key."""
    r = report_rows(rows, "inventory_ledger").where(F.lower(cell("eventtype")) == "adjustments")
    key = _key(F.col("instance_id"), cell("referenceid"), cell("date"), cell("fnsku"), cell("asin"), cell("msku"),
               cell("eventtype"), cell("fulfillmentcenter"), cell("disposition"), cell("reason"), cell("quantity"),
               cell("country"))
    ev = r.select("instance_id", "file", "row_no", "landed_at", key.alias("event_key"),
                  parse_utc_timestamp(cell("date")).alias("event_at"), cell("fnsku").alias("fnsku"),
                  cell("asin").alias("asin"), cell("msku").alias("sku"), cell("referenceid").alias("reference_id"),
                  parse_plain_decimal(cell("quantity")).cast(MONEY).alias("quantity"),
                  cell("fulfillmentcenter").alias("fulfillment_center"), cell("disposition").alias("disposition"),
                  cell("reason").alias("reason"))
    return ev


LEDGER_COLUMNS = ["instance_id", "event_at", "fnsku", "asin", "sku", "reference_id", "quantity", "fulfillment_center",
                  "disposition", "reason"]


def merge_ledger(typed: DataFrame) -> DataFrame:
    """One row per event key from typed ledger rows, with its category."""
    return _latest(typed, ["event_key"], LEDGER_COLUMNS).withColumn("category", ledger_category(F.col("reason")))


def import_ledger_events(rows: DataFrame) -> DataFrame:
    """One row per distinct inventory-ledger adjustment event."""
    return merge_ledger(ledger_rows(rows))


def link_found_to_lost(events: DataFrame) -> DataFrame:
    """Link each found event to the single earlier loss of the same FNSKU and opposite quantity.

    Found and lost events meet in one window per (instance, fnsku, size);
    a running count of losses at or before each found event decides, so no
    pairs of events are ever formed.
    """
    found = events.where(F.col("category") == "found").select(
        "event_key", "instance_id", "fnsku", "event_at", F.col("quantity").alias("size"), F.lit(1).alias("is_found"))
    lost = events.where(F.col("category") == "lost").select(
        "event_key", "instance_id", "fnsku", "event_at", (-F.col("quantity")).alias("size"), F.lit(0).alias("is_found"))
    # events without a readable date or quantity can't be matched
    both = found.unionByName(lost).where((F.length(F.coalesce("fnsku", F.lit(""))) > 0)
                                         & F.col("event_at").isNotNull() & F.col("size").isNotNull())
    w = (Window.partitionBy("instance_id", "fnsku", "size").orderBy("event_at", "is_found", "event_key")
         .rowsBetween(Window.unboundedPreceding, 0))
    walked = both.select(
        "event_key", "is_found", F.sum(1 - F.col("is_found")).over(w).alias("losses"),
        F.first(F.when(F.col("is_found") == 0, F.col("event_key")), ignorenulls=True).over(w).alias("first_loss"))
    res = walked.where("is_found = 1")
    all_found = events.where(F.col("category") == "found").select("event_key")
    j = all_found.join(res, "event_key", "left")
    status = (F.when(F.coalesce("losses", F.lit(0)) == 1, "linked")
              .when(F.coalesce("losses", F.lit(0)) > 1, "review").otherwise("not_found"))
    return j.select("event_key", status.alias("link_status"),
                    F.when(F.col("losses") == 1, F.col("first_loss")).alias("lost_event_key"))


# --------------------------------------------------------------------------
# Removal orders
# --------------------------------------------------------------------------

_REMOVAL_QTY = {"requested": "requestedquantity", "cancelled": "cancelledquantity", "disposed": "disposedquantity",
                "shipped": "shippedquantity", "in_process": "inprocessquantity"}
LINE_KEY = ["instance_id", "removal_id", "sku", "fnsku", "disposition"]


def removal_type(order_type: Column) -> Column:
    t = F.lower(F.coalesce(order_type, F.lit("")))
    return (F.when(F.contains(t, F.lit("dispos")), "disposal").when(F.contains(t, F.lit("liquid")), "liquidation")
            .when(F.contains(t, F.lit("return")), "return_to_address").otherwise("other"))


def _removal_rows(rows: DataFrame) -> DataFrame:
    r = report_rows(rows, "removal_orders")
    qty_ok = F.lit(True)
    for name in _REMOVAL_QTY.values():
        v = parse_plain_decimal(cell(name))
        qty_ok = qty_ok & (cell(name).isNull() | F.coalesce(v >= 0, F.lit(False)))
    valid = cell("orderid").isNotNull() & qty_ok
    return r.select(
        "instance_id", "file", "row_no", "landed_at", valid.alias("valid"), qty_ok.alias("quantities_ok"),
        cell("orderid").alias("removal_id"), cell("sku").alias("sku"), cell("fnsku").alias("fnsku"),
        cell("disposition").alias("disposition"), cell("ordertype").alias("order_type"),
        cell("orderstatus").alias("raw_status"),
        parse_utc_timestamp(cell("lastupdateddate")).alias("last_updated_at"),
        *[F.coalesce(parse_plain_decimal(cell(n)), F.lit(0)).cast(MONEY).alias(k) for k, n in _REMOVAL_QTY.items()],
        F.to_json(F.map_from_entries(F.array_sort(F.map_entries("c")))).alias("content"))


def removal_rows(rows: DataFrame) -> DataFrame:
    """Every removal-order row, typed, with a validity flag and its content for de-duplication."""
    return _removal_rows(rows)


def import_removal_lines(rows: DataFrame) -> DataFrame:
    """One row per removal line with its last reported quantities."""
    return merge_removal_lines(_removal_rows(rows))


def merge_removal_lines(typed: DataFrame) -> DataFrame:
    """One row per removal line from typed rows: last observation's quantities and count."""
    r = typed.where("valid")
    order = F.struct("last_updated_at", *ROW_ORDER)
    vals = F.struct("order_type", "last_updated_at", *_REMOVAL_QTY)
    agg = r.groupBy(*LINE_KEY).agg(F.max_by(vals, order).alias("v"),
                                   F.size(F.collect_set("content")).cast("bigint").alias("observation_count"))
    return agg.select(*LINE_KEY, removal_type(F.col("v.order_type")).alias("removal_type"),
                      *[F.col(f"v.{k}").alias(k) for k in _REMOVAL_QTY],
                      F.col("v.last_updated_at").alias("last_updated_at"), "observation_count")


def removal_orders_progress(rows: DataFrame) -> DataFrame:
    """Per removal order: summed quantities, type, raw status and state."""
    lines = import_removal_lines(rows)
    sums = lines.groupBy("instance_id", "removal_id").agg(
        *[F.sum(k).cast(MONEY).alias(k) for k in _REMOVAL_QTY], F.count(F.lit(1)).cast("bigint").alias("line_count"))
    r = _removal_rows(rows).where("valid")
    last = r.groupBy("instance_id", "removal_id").agg(
        F.max_by(F.struct("order_type", "raw_status"), F.struct("last_updated_at", *ROW_ORDER)).alias("v"))
    st = F.lower(strip_text(F.coalesce(F.col("v.raw_status"), F.lit(""))))
    state = (F.when(st.isin("pending", "planning", "processing", "in process"), "processing")
             .when(st == "completed", "completed").when(st.isin("cancelled", "canceled"), "cancelled")
             .otherwise("manual_review"))
    j = sums.join(last, ["instance_id", "removal_id"])
    return j.select("instance_id", "removal_id", removal_type(F.col("v.order_type")).alias("removal_type"),
                    F.col("v.raw_status").alias("raw_status"), *_REMOVAL_QTY, "line_count", state.alias("state"))


def _shipment_rows(rows: DataFrame) -> DataFrame:
    """Distinct removal-shipment rows (all cells equal count once) with their key."""
    r = report_rows(rows, "removal_shipments").withColumn("raw", canonical_cells(F.col("cells"), trim=False))
    content = F.to_json(F.map_from_entries(F.array_sort(F.map_entries("c"))))
    r = r.withColumn("content", content)
    order = F.struct(*[F.col(c) for c in ROW_ORDER])
    r = (r.groupBy("instance_id", "content")
         .agg(F.max_by(F.struct("c", "raw", *ROW_ORDER), order).alias("x"))
         .select("instance_id", "content", "x.*"))

    def raw(name: str) -> Column:
        return F.col("raw").getItem(name)

    key = _key(F.col("instance_id"), raw("orderid"), raw("shipmentdate"), raw("sku"), raw("fnsku"),
               raw("disposition"), raw("carrier"), raw("trackingnumber"), raw("removalordertype"))
    return r.select("instance_id", *ROW_ORDER, key.alias("shipment_key"), cell("orderid").alias("removal_id"),
                    cell("sku").alias("sku"), cell("fnsku").alias("fnsku"), cell("disposition").alias("disposition"),
                    cell("carrier").alias("carrier"), cell("trackingnumber").alias("tracking_number"),
                    cell("removalordertype").alias("order_type"),
                    parse_utc_timestamp(cell("shipmentdate")).alias("shipped_at"),
                    F.coalesce(parse_plain_decimal(cell("shippedquantity")), F.lit(0)).cast(MONEY).alias("shipped"))


def removal_shipment_rows(rows: DataFrame) -> DataFrame:
    """Every distinct removal-shipment row, typed, with its key."""
    return _shipment_rows(rows)


def removal_observation_deltas(rows: DataFrame) -> DataFrame:
    """Per removal line and distinct observation: cumulative shipped, increment and decrease flag.

    Observations and shipment rows of a line meet in one window ordered by
    time; a running sum of shipped units gives, at each observation, the
    units shipped at or before it.
    """
    obs = _removal_rows(rows).where("valid")
    first = (obs.groupBy(*LINE_KEY, "content")
             .agg(F.min(F.struct("last_updated_at", *ROW_ORDER, "shipped")).alias("o"))
             .select(*LINE_KEY, "o.*"))
    ships = _shipment_rows(rows)
    ev_obs = first.select(*LINE_KEY, F.col("last_updated_at").alias("t"), F.lit(1).alias("kind"),
                          F.struct(*ROW_ORDER).alias("tie"), F.col("shipped").alias("reported"),
                          F.lit(0).cast(MONEY).alias("ship_qty"))
    ev_ship = ships.select(*LINE_KEY, F.col("shipped_at").alias("t"), F.lit(0).alias("kind"),
                           F.struct(*ROW_ORDER).alias("tie"), F.lit(None).cast(MONEY).alias("reported"),
                           F.col("shipped").alias("ship_qty"))
    ev = ev_obs.unionByName(ev_ship).where(F.col("t").isNotNull() | (F.col("kind") == 1))
    w = Window.partitionBy(*LINE_KEY).orderBy(F.col("t").asc_nulls_first(), "kind", "tie")
    ev = ev.withColumn("shipped_so_far", F.sum("ship_qty").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    o = ev.where("kind = 1").withColumn("shipped", F.greatest("reported", "shipped_so_far").cast(MONEY))
    wo = Window.partitionBy(*LINE_KEY).orderBy(F.col("t").asc_nulls_first(), "tie")
    o = o.withColumn("obs_no", F.row_number().over(wo).cast("int"))
    prev = F.coalesce(F.lag("shipped").over(wo), F.lit(0).cast(MONEY))
    return o.select(*LINE_KEY, "obs_no", "shipped",
                    F.greatest(F.col("shipped") - prev, F.lit(0)).cast(MONEY).alias("delta"),
                    (F.col("shipped") < prev).alias("decreased"))


def link_removal_shipments(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Removal line and trust flag of every distinct removal shipment row."""
    ships = _shipment_rows(rows)
    ships = ships.groupBy("shipment_key").agg(F.max_by(F.struct(*[c for c in ships.columns if c != "shipment_key"]),
                                                       F.struct(*ROW_ORDER)).alias("x")).select("shipment_key", "x.*")
    lines = merge_removal_lines(_removal_rows(rows))
    orders = lines.select("instance_id", "removal_id").distinct().withColumn("known_order", F.lit(True))
    cand = lines.select(F.col("instance_id").alias("c_instance"), F.col("removal_id").alias("c_removal"),
                        F.col("sku").alias("line_sku"), F.col("fnsku").alias("line_fnsku"),
                        F.col("disposition").alias("line_disposition"), "removal_type", "requested")
    cond = ((F.col("instance_id") == F.col("c_instance")) & (F.col("removal_id") == F.col("c_removal"))
            & F.col("sku").eqNullSafe(F.col("line_sku")) & F.col("fnsku").eqNullSafe(F.col("line_fnsku"))
            & F.lower(F.col("disposition")).eqNullSafe(F.lower(F.col("line_disposition"))))
    j = ships.join(cand, cond, "left").drop("c_instance", "c_removal")
    line_pick = F.min(F.struct("line_sku", "line_fnsku", "line_disposition", "removal_type", "requested"))
    per = j.groupBy("shipment_key").agg(F.first(F.struct(*ships.columns)).alias("s"), line_pick.alias("l"))
    per = per.select("s.*", F.col("l.line_sku").alias("line_sku"), F.col("l.line_fnsku").alias("line_fnsku"),
                     F.col("l.line_disposition").alias("line_disposition"), F.col("l.removal_type").alias("removal_type"),
                     F.col("l.requested").alias("requested"))
    dec = (removal_observation_deltas(rows).groupBy(*LINE_KEY).agg(F.max("decreased").alias("line_decreased"))
           .withColumnsRenamed({"sku": "line_sku", "fnsku": "line_fnsku", "disposition": "line_disposition"}))
    shipped_per_line = (per.groupBy("instance_id", "removal_id", "line_sku", "line_fnsku", "line_disposition")
                        .agg(F.sum("shipped").alias("line_shipped")))
    lst = (listings.groupBy("instance_id", strip_text("sku").alias("sku"))
           .agg(F.max(F.col("product_id").isNotNull()).alias("mapped")))
    keys = ["instance_id", "removal_id", "line_sku", "line_fnsku", "line_disposition"]

    def with_line(left: DataFrame, right: DataFrame) -> DataFrame:
        # blank line keys are null and belong to one line all the same
        right = right.withColumnsRenamed({k: f"of_{k}" for k in keys})
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"of_{k}"))
        return left.join(right, same, "left").drop(*[f"of_{k}" for k in keys])

    full = (with_line(with_line(per, dec), shipped_per_line)
            .join(orders, ["instance_id", "removal_id"], "left")
            .join(lst, ["instance_id", "sku"], "left"))
    flag = (F.when(F.col("known_order").isNull(), "unknown_order")
            .when(F.coalesce("line_decreased", F.lit(False)), "decreased")
            .when(F.coalesce(F.col("line_shipped") > F.col("requested"), F.lit(False)), "above_requested")
            .when(~F.coalesce("mapped", F.lit(False)), "unmapped")
            .when(~F.coalesce(F.col("removal_type") == "return_to_address", F.lit(False)), "not_return")
            .otherwise("ok"))
    return full.select("shipment_key", "instance_id", "removal_id", "line_sku", "shipped", flag.alias("flag"))


def return_packages(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Expected units per product in each package of a return-type removal."""
    ships = _shipment_rows(rows).where(F.lower(F.coalesce("order_type", F.lit(""))).contains("return"))
    lst = (listings.groupBy("instance_id", strip_text("sku").alias("sku"))
           .agg(F.min_by("product_id", "listing_id").alias("product_id")))
    j = ships.join(lst, ["instance_id", "sku"], "left")
    ref = F.coalesce(F.col("tracking_number"), F.col("shipment_key"))
    return (j.groupBy("instance_id", "removal_id", ref.alias("package_ref"), "carrier",
                      F.to_date("shipped_at").alias("shipment_date"), "product_id")
            .agg(F.sum("shipped").cast(MONEY).alias("expected")))


# --------------------------------------------------------------------------
# Feedback, tax invoices, fulfilled shipments
# --------------------------------------------------------------------------

# Ratings per feedback file and seller account, in DuckDB SQL over the
# ``fba_report_rows`` table; a test compares it with :func:`ratings`.
FEEDBACK_RATINGS_SQL = """
WITH rows AS (
    SELECT DISTINCT ON (file, row_no) instance_id, file, row_no,
           trim(list_filter(map_entries(cells),
                            lambda e: replace(replace(replace(lower(e.key), ' ', ''), '-', ''), '_', '') = 'rating'
                                      AND length(trim(e.value)) > 0)[1].value) AS rating
    FROM fba_report_rows
    WHERE report_type = 'feedback'
), typed AS (
    SELECT instance_id, file,
           CASE WHEN regexp_full_match(rating, '[+-]?[0-9]+') AND TRY_CAST(rating AS BIGINT) > 0
                THEN TRY_CAST(rating AS BIGINT) END AS rating
    FROM rows
)
SELECT instance_id, file, COUNT(*) AS row_count, COUNT(rating) AS rating_count,
       COALESCE(AVG(rating), 0.0) AS mean_rating
FROM typed
GROUP BY instance_id, file
"""


def ratings(rows: DataFrame) -> DataFrame:
    r = report_rows(rows, "feedback")
    rating = F.when(cell("rating").rlike(r"^[+-]?\d+$"), cell("rating").try_cast("bigint"))
    pos = F.when(rating > 0, rating)
    agg = r.groupBy("instance_id", "file").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                                              F.count(pos).cast("bigint").alias("rating_count"),
                                              F.avg(pos).alias("mean_rating"))
    return agg.select("instance_id", "file", "row_count", "rating_count",
                      F.coalesce("mean_rating", F.lit(0.0)).cast("double").alias("mean_rating"))


def tax_invoices(rows: DataFrame, orders: DataFrame) -> DataFrame:
    r = report_rows(rows, "tax_invoices").where(cell("orderid").isNotNull()).select(
        "instance_id", cell("orderid").alias("order_id"), *ROW_ORDER,
        cell("invoicenumber").alias("invoice_number"), cell("vatnumber").alias("vat_number"),
        parse_plain_decimal(cell("taxamount")).alias("tax_amount"),
        parse_plain_decimal(cell("invoiceamount")).alias("invoice_amount"), cell("currency").alias("currency"))
    last = _latest(r, ["instance_id", "order_id"],
                   ["invoice_number", "vat_number", "tax_amount", "invoice_amount", "currency"])
    known = orders.select("instance_id", "order_id", F.lit(True).alias("order_found"))
    return last.join(known, ["instance_id", "order_id"], "left").withColumn(
        "order_found", F.coalesce("order_found", F.lit(False)))


def shipped_orders(rows: DataFrame, orders: DataFrame) -> DataFrame:
    r = (report_rows(rows, "fulfilled_shipments").select("instance_id", cell("marketplaceorderid").alias("order_id"))
         .where(F.col("order_id").isNotNull()).distinct().withColumn("in_report", F.lit(True)))
    j = orders.select("instance_id", "order_id", "status").join(r, ["instance_id", "order_id"], "left")
    in_report = F.coalesce("in_report", F.lit(False))
    new_status = F.when(in_report, F.lit("Shipped")).otherwise(F.col("status"))
    return j.select("instance_id", "order_id", "status", in_report.alias("in_report"), new_status.alias("new_status"),
                    (~new_status.eqNullSafe(F.col("status"))).alias("changed"))


# --------------------------------------------------------------------------
# Reimbursements and product resolution
# --------------------------------------------------------------------------

# Reimbursement classes from reason and original type, in precedence order.
REIMBURSEMENT_CLASSES = (
    ("reversal", ("reversal",)),
    ("removal", ("removal", "destroy", "dispos")),
    ("customer_return", ("return",)),
    ("damaged_inventory", ("damage",)),
    ("lost_inventory", ("lost", "warehouse")),
)


def reimbursement_class(reason: Column, original_type: Column) -> Column:
    t = F.lower(F.concat_ws(" ", F.coalesce(reason, F.lit("")), F.coalesce(original_type, F.lit(""))))
    expr = None
    for cls, words in REIMBURSEMENT_CLASSES:
        cond = F.lit(False)
        for w in words:
            cond = cond | F.contains(t, F.lit(w))
        expr = F.when(cond, cls) if expr is None else expr.when(cond, cls)
    return expr.otherwise("other")


def _reimbursement_rows(rows: DataFrame) -> DataFrame:
    r = report_rows(rows, "reimbursements")
    ids_absent = cell("sku").isNull() & cell("fnsku").isNull() & cell("asin").isNull()
    key = _key(F.col("instance_id"), cell("reimbursementid"), cell("caseid"), cell("marketplaceorderid"),
               cell("sku"), cell("fnsku"), cell("asin"), F.when(ids_absent, cell("productname")), cell("reason"),
               cell("condition"), cell("originalreimbursementid"), cell("originalreimbursementtype"))
    approved = parse_utc_timestamp(cell("approvaldate"))
    return r.select(
        "instance_id", *ROW_ORDER, key.alias("reimbursement_key"),
        (cell("reimbursementid").isNotNull() & approved.isNotNull()).alias("valid"),
        cell("reimbursementid").alias("reimbursement_id"), cell("caseid").alias("case_id"),
        cell("marketplaceorderid").alias("order_id"), approved.alias("approved_at"),
        reimbursement_class(cell("reason"), cell("originalreimbursementtype")).alias("class"),
        parse_plain_decimal(cell("quantityreimbursedcash")).cast(MONEY).alias("quantity_cash"),
        parse_plain_decimal(cell("quantityreimbursedinventory")).cast(MONEY).alias("quantity_inventory"),
        parse_plain_decimal(cell("quantityreimbursedtotal")).cast(MONEY).alias("quantity_total"),
        parse_plain_decimal(cell("amounttotal")).cast(MONEY).alias("amount_total"),
        cell("currencyunit").alias("currency"), cell("originalreimbursementid").alias("original_id"),
        cell("sku").alias("sku"), cell("fnsku").alias("fnsku"), cell("asin").alias("asin"),
        cell("quantityreimbursedtotal").alias("total_text"))


_REIMB_COLS = ["instance_id", "reimbursement_id", "case_id", "order_id", "approved_at", "class", "quantity_cash",
               "quantity_inventory", "quantity_total", "amount_total", "currency", "original_id", "sku", "fnsku",
               "asin", "total_text"]


def reimbursement_rows(rows: DataFrame) -> DataFrame:
    """Every reimbursement row, typed, with its key and a validity flag."""
    return _reimbursement_rows(rows)


def merge_reimbursements(typed: DataFrame) -> DataFrame:
    """One row per reimbursement key from typed rows; the last row wins."""
    return _latest(typed.where("valid"), ["reimbursement_key"], _REIMB_COLS)


def _reimbursements_base(rows: DataFrame) -> DataFrame:
    return merge_reimbursements(_reimbursement_rows(rows))


def _events_for_resolution(rows: DataFrame) -> DataFrame:
    ret = import_returns(rows).select(F.lit("returns").alias("kind"), F.col("return_key").alias("event_key"),
                                      "instance_id", "sku", "fnsku", "asin")
    led = import_ledger_events(rows).select(F.lit("ledger").alias("kind"), "event_key", "instance_id", "sku",
                                            "fnsku", "asin")
    rei = _reimbursements_base(rows).select(F.lit("reimbursements").alias("kind"),
                                            F.col("reimbursement_key").alias("event_key"), "instance_id", "sku",
                                            "fnsku", "asin")
    return ret.unionByName(led).unionByName(rei)


def _tier(pairs: DataFrame, name: str) -> DataFrame:
    """Per (instance, identifier): number of distinct candidate listings and the single one."""
    return (pairs.distinct().groupBy("instance_id", "ident")
            .agg(F.count(F.lit(1)).alias(f"{name}_n"), F.min("listing_id").alias(f"{name}_listing"))
            .withColumnRenamed("instance_id", f"{name}_instance").withColumnRenamed("ident", f"{name}_ident"))


def resolve_products(events: DataFrame, rows: DataFrame, listings: DataFrame, pages: DataFrame) -> DataFrame:
    """One listing per event by SKU, then FNSKU, then ASIN; a tier must hold exactly one listing."""
    lst = listings.select("listing_id", "instance_id", strip_text("sku").alias("sku"),
                          strip_text("fnsku").alias("fnsku"), strip_text("asin").alias("asin"), "product_id")

    def pairs(col: str) -> DataFrame:
        return lst.where(F.length(F.col(col)) > 0).select("instance_id", F.col(col).alias("ident"), "listing_id")

    ledger_pairs = report_rows(rows, "inventory_ledger").select(
        "instance_id", cell("msku").alias("sku"), cell("fnsku").alias("fnsku"))
    page_pairs = pages.select("instance_id", F.explode("summaries").alias("s")).select(
        "instance_id", strip_text(F.col("s.sellerSku")).alias("sku"), strip_text(F.col("s.fnSku")).alias("fnsku"))
    reported = (ledger_pairs.unionByName(page_pairs).where((F.length("sku") > 0) & (F.length("fnsku") > 0)).distinct()
                .join(lst.select("instance_id", "sku", "listing_id"), ["instance_id", "sku"])
                .select("instance_id", F.col("fnsku").alias("ident"), "listing_id"))
    by_sku = _tier(pairs("sku"), "sku")
    by_fnsku = _tier(pairs("fnsku").unionByName(reported), "fnsku")
    by_asin = _tier(pairs("asin"), "asin")
    ev = events.select("kind", "event_key", "instance_id", strip_text("sku").alias("e_sku"),
                       strip_text("fnsku").alias("e_fnsku"), strip_text("asin").alias("e_asin"))
    j = ev
    for name, tier in (("sku", by_sku), ("fnsku", by_fnsku), ("asin", by_asin)):
        cond = (F.col("instance_id") == F.col(f"{name}_instance")) & (F.col(f"e_{name}") == F.col(f"{name}_ident"))
        j = j.join(tier, cond, "left").drop(f"{name}_instance", f"{name}_ident")
    method = (F.when(F.col("sku_n") == 1, "sku").when(F.col("fnsku_n") == 1, "fnsku")
              .when(F.col("asin_n") == 1, "asin").otherwise("none"))
    listing = (F.when(F.col("sku_n") == 1, F.col("sku_listing")).when(F.col("fnsku_n") == 1, F.col("fnsku_listing"))
               .when(F.col("asin_n") == 1, F.col("asin_listing")))
    res = j.select("kind", "event_key", listing.alias("listing_id"), method.alias("method"))
    return res.join(lst.select("listing_id", "product_id"), "listing_id", "left").select(
        "kind", "event_key", "listing_id", "product_id", "method")


def import_reimbursements(rows: DataFrame, orders: DataFrame, listings: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per distinct reimbursement with its class and data issues."""
    base = _reimbursements_base(rows)
    resolved = resolve_products(_events_for_resolution(rows), rows, listings, pages).where(
        F.col("kind") == "reimbursements").select(F.col("event_key").alias("reimbursement_key"), "product_id")
    known = orders.select("instance_id", "order_id", F.lit(True).alias("order_known"))
    j = base.join(resolved, "reimbursement_key", "left").join(known, ["instance_id", "order_id"], "left")
    total, cash, inv = (F.coalesce(F.col(c), F.lit(0)) for c in ("quantity_total", "quantity_cash",
                                                                 "quantity_inventory"))
    issues = F.array_sort(F.array_compact(F.array(
        F.when(F.col("total_text").isNull(), F.lit("total_missing")),
        F.when(F.col("total_text").isNotNull() & (F.abs(total - cash - inv) > F.lit(0.00001)), F.lit("total_mismatch")),
        F.when(F.coalesce(F.col("amount_total") != 0, F.lit(False)) & F.col("currency").isNull(),
               F.lit("missing_currency")),
        F.when(F.col("order_id").isNotNull() & F.col("order_known").isNull(), F.lit("order_not_found")),
        F.when(F.col("product_id").isNull(), F.lit("unmapped_product")))))
    return j.select("reimbursement_key", "instance_id", "reimbursement_id", "case_id", "order_id", "approved_at",
                    "class", "quantity_cash", "quantity_inventory", "quantity_total", "amount_total", "currency",
                    "original_id", issues.alias("issues"))


def link_returns_to_lines(rows: DataFrame, orders: DataFrame, lines: DataFrame, listings: DataFrame,
                          pages: DataFrame) -> DataFrame:
    """Order line of each return: by SKU, then ASIN, then the resolved listing's SKU."""
    returns = import_returns(rows)
    resolved = resolve_products(_events_for_resolution(rows), rows, listings, pages).where(
        F.col("kind") == "returns").select(F.col("event_key").alias("return_key"), "listing_id")
    lsku = listings.select("listing_id", strip_text("sku").alias("resolved_sku"))
    r = (returns.select("return_key", "instance_id", "order_id", "sku", "asin")
         .join(resolved, "return_key", "left").join(lsku, "listing_id", "left"))
    known = orders.select("instance_id", "order_id", F.lit(True).alias("order_known"))
    r = r.join(known, ["instance_id", "order_id"], "left")
    ln = lines.select("instance_id", "order_id", "order_item_id", F.col("sku").alias("l_sku"),
                      F.col("asin").alias("l_asin"))
    j = r.join(ln, ["instance_id", "order_id"], "left")

    def nonblank_eq(a: str, b: str) -> Column:
        return F.coalesce((F.length(F.col(a)) > 0) & (F.col(a) == F.col(b)), F.lit(False))

    agg = j.groupBy("return_key", "order_known").agg(
        *[F.count(F.when(cond, 1)).alias(f"{n}_n") for n, cond in
          (("sku", nonblank_eq("sku", "l_sku")), ("asin", nonblank_eq("asin", "l_asin")),
           ("res", nonblank_eq("resolved_sku", "l_sku")))],
        *[F.min(F.when(cond, F.col("order_item_id"))).alias(f"{n}_item") for n, cond in
          (("sku", nonblank_eq("sku", "l_sku")), ("asin", nonblank_eq("asin", "l_asin")),
           ("res", nonblank_eq("resolved_sku", "l_sku")))])
    n = F.when(F.col("sku_n") > 0, F.col("sku_n")).when(F.col("asin_n") > 0, F.col("asin_n")).otherwise(F.col("res_n"))
    item = F.when(F.col("sku_n") > 0, F.col("sku_item")).when(F.col("asin_n") > 0, F.col("asin_item")) \
        .otherwise(F.col("res_item"))
    status = (F.when(F.col("order_known").isNull(), "order_not_found").when(n == 1, "line_linked")
              .when(n > 1, "line_ambiguous").otherwise("order_linked"))
    return agg.select("return_key", status.alias("link_status"),
                      F.when(status == "line_linked", item).alias("order_item_id"))


def quarantined_rows(rows: DataFrame) -> DataFrame:
    """Rows of returns, reimbursements and removal orders that no import takes, with all reasons."""
    columns = ["report_type", "instance_id", "file", "row_no", "reasons"]
    wrong = lambda *reasons: F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in reasons]))
    returns = quarantined_returns(rows).withColumn("report_type", F.lit("customer_returns"))
    payments = reimbursement_rows(rows).where("NOT valid").withColumn("report_type", F.lit("reimbursements"))
    payments = payments.withColumn("reasons", wrong(("missing_reimbursement_id", F.col("reimbursement_id").isNull()),
                                                    ("unreadable_approval_date", F.col("approved_at").isNull())))
    removals = removal_rows(rows).where("NOT valid").withColumn("report_type", F.lit("removal_orders"))
    removals = removals.withColumn("reasons", wrong(("missing_order_id", F.col("removal_id").isNull()),
                                                    ("bad_quantity", ~F.col("quantities_ok"))))
    return returns.select(*columns).unionByName(payments.select(*columns)).unionByName(removals.select(*columns))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def _rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fba_report_rows")


def report_cells_normalize(spark: SparkSession, base: str) -> DataFrame:
    return normalise_cells(_rows(spark, base))


def customer_returns_import(spark: SparkSession, base: str) -> DataFrame:
    return import_returns(_rows(spark, base))


def ledger_events_import(spark: SparkSession, base: str) -> DataFrame:
    return import_ledger_events(_rows(spark, base))


def found_lost_links(spark: SparkSession, base: str) -> DataFrame:
    return link_found_to_lost(import_ledger_events(_rows(spark, base)))


def removal_lines_import(spark: SparkSession, base: str) -> DataFrame:
    return import_removal_lines(_rows(spark, base))


def removal_progress(spark: SparkSession, base: str) -> DataFrame:
    return removal_orders_progress(_rows(spark, base))


def removal_deltas(spark: SparkSession, base: str) -> DataFrame:
    return removal_observation_deltas(_rows(spark, base))


def removal_shipment_links(spark: SparkSession, base: str) -> DataFrame:
    return link_removal_shipments(canonical_rows(_rows(spark, base)), read_table(spark, base, "listings"))


def removal_packages(spark: SparkSession, base: str) -> DataFrame:
    return return_packages(_rows(spark, base), read_table(spark, base, "listings"))


def rating_summary(spark: SparkSession, base: str) -> DataFrame:
    return ratings(_rows(spark, base))


def tax_invoice_links(spark: SparkSession, base: str) -> DataFrame:
    return tax_invoices(_rows(spark, base), load_orders(spark, base))


def shipped_from_report(spark: SparkSession, base: str) -> DataFrame:
    return shipped_orders(_rows(spark, base), load_orders(spark, base))


def product_resolution(spark: SparkSession, base: str) -> DataFrame:
    rows = canonical_rows(_rows(spark, base))
    return resolve_products(_events_for_resolution(rows), rows, read_table(spark, base, "listings"),
                            read_table(spark, base, "inventory_pages"))


def reimbursement_import(spark: SparkSession, base: str) -> DataFrame:
    return import_reimbursements(canonical_rows(_rows(spark, base)), load_orders(spark, base),
                                 read_table(spark, base, "listings"), read_table(spark, base, "inventory_pages"))


def return_line_links(spark: SparkSession, base: str) -> DataFrame:
    mo = read_table(spark, base, "marketplace_orders")
    return link_returns_to_lines(canonical_rows(_rows(spark, base)), load_orders(spark, base), order_lines(mo),
                                 read_table(spark, base, "listings"), read_table(spark, base, "inventory_pages"))


def report_row_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return quarantined_rows(canonical_rows(_rows(spark, base).where(
        F.col("report_type").isin("customer_returns", "reimbursements", "removal_orders"))))
