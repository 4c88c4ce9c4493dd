"""Settlement flat files: cleaning, import, reconciliation and journals.

A settlement document is a tab-separated file of signed amounts for one
period of a seller account. Files are landed row by row into
``settlement_rows`` (``file``, ``row_no`` = line number). The jobs here:

* read amount and date cells written in several locales and formats,
* carry the settlement id down each file and keep, per settlement, only the
  document landed last, so re-landed documents add nothing,
* categorise each line by its transaction and amount labels,
* compare each settlement's reported total with the sum of its lines,
* link lines to imported orders, list posting blockers and draft balanced
  journal legs for settlements that are ready.

Plan shape: one shuffle by ``file`` carries ids down and removes copied
lines. Figures are added up per document in the same partitions, before the
latest document of each settlement is chosen; jobs that need its lines
shuffle these by settlement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.functions.amounts import MONEY, amount_columns, with_amount
from mercatus.functions.money import round_money
from mercatus.functions.text import clean_text, strip_text
from mercatus.functions.timestamps import parse_utc_timestamp, with_timestamp
from mercatus.operators.keys import spread_null_key
from mercatus.session import stored
from mercatus.sources.tables import read_table, write_version

ROW_KEY = ["file", "row_no"]
SETTLEMENT_KEY = ["instance_id", "settlement_id"]

# Text cells of a settlement line, as landed (hyphens turned to underscores).
LINE_TEXT_COLUMNS = (
    "transaction_type", "amount_type", "amount_description", "order_id",
    "order_item_code", "adjustment_id", "sku", "promotion_id", "merchant_adjustment_item_id",
)


# --------------------------------------------------------------------------
# Cell cleaning
# --------------------------------------------------------------------------

def clean_amounts(rows: DataFrame) -> DataFrame:
    """Typed amount and total per row, with flags for unreadable cells."""
    df = with_amount(rows.select("file", "row_no", "amount", F.col("total_amount").alias("total_raw")),
                     "amount", "amount")
    df = with_amount(df, "total_raw", "total_amount")
    return df.select("file", "row_no", "amount", "amount_ok", "total_amount",
                     (F.col("total_amount_blank") | F.col("total_amount_ok")).alias("total_ok"))


def posted_columns() -> dict[str, Column]:
    """``posted_at`` (posted_date_time, else posted_date) and ``posted_ok``."""
    posted_at = F.coalesce(parse_utc_timestamp("posted_date_time"), parse_utc_timestamp("posted_date"))
    any_cell = clean_text("posted_date_time").isNotNull() | clean_text("posted_date").isNotNull()
    return {"posted_at": posted_at, "posted_ok": ~any_cell | posted_at.isNotNull()}


def with_posted_at(df: DataFrame) -> DataFrame:
    """Add ``posted_at`` and ``posted_ok``."""
    return df.withColumns(posted_columns())


def clean_timestamps(rows: DataFrame) -> DataFrame:
    """UTC timestamps of the posted, period and deposit cells per row."""
    df = rows.withColumns({
        **posted_columns(),
        "period_start": parse_utc_timestamp("settlement_start_date"),
        "period_end": parse_utc_timestamp("settlement_end_date"),
        "deposit_at": parse_utc_timestamp("deposit_date"),
    })
    return df.select("file", "row_no", "posted_at", "period_start", "period_end", "deposit_at", "posted_ok")


def _has(c: Column, *needles: str) -> Column:
    """Case-insensitive substring test on an already lower-cased label."""
    cond = F.lit(False)
    for n in needles:
        cond = cond | F.contains(c, F.lit(n))
    return cond


def fee_subtype(d: Column) -> Column:
    """Fee subtype from the lower-cased amount description, first match wins."""
    return (F.when(_has(d, "commission", "referral"), "referral_commission")
            .when(_has(d, "storage"), "storage")
            .when(_has(d, "refund"), "refund_administration")
            .when(_has(d, "fba", "fulfillment"), "fba_fulfillment")
            .when(_has(d, "shipping", "service"), "shipping_service")
            .otherwise("other"))


def line_category(t: Column, a: Column, d: Column, has_promotion: Column, amount: Column,
                  subtype: Column) -> Column:
    """One of twelve categories from lower-cased transaction type, amount type and description.

    The first rule that holds wins: reimbursement, promotion, adjustment,
    fee (fba_fee for storage and fulfilment fees, else marketplace_fee),
    refund, tax, sale, shipping, other credit or debit, else unknown.
    """
    is_fee = _has(a, "fee") | _has(d, "fee", "commission", "referral")
    return (F.when(_has(t, "reimburse") | _has(a, "reimburse") | _has(d, "reimburse"), "reimbursement")
            .when(has_promotion | _has(a, "promotion") | _has(d, "promotion"), "promotion")
            .when(_has(t, "adjust") | _has(a, "adjust"), "adjustment")
            .when(is_fee, F.when(subtype.isin("storage", "fba_fulfillment"), "fba_fee").otherwise("marketplace_fee"))
            .when(_has(t, "refund"), "refund")
            .when(_has(a, "tax") | _has(d, "tax"), "tax")
            .when(_has(a, "itemprice", "item price", "principal"), "sale")
            .when(_has(a, "shipping") | _has(d, "shipping"), "shipping")
            .when(_has(t, "other") | _has(a, "other"),
                  F.when(amount >= 0, "other_credit").otherwise("other_debit"))
            .otherwise("unknown"))


def _categorised(df: DataFrame) -> DataFrame:
    """Add ``category`` and ``fee_subtype`` from cleaned label columns, unless they are there."""
    if "category" in df.columns:
        return df
    labels = {"__t": "transaction_type", "__a": "amount_type", "__d": "amount_description"}
    df = df.withColumns({tmp: F.lower(F.coalesce(F.col(c), F.lit(""))) for tmp, c in labels.items()})
    sub = fee_subtype(F.col("__d"))
    cat = line_category(F.col("__t"), F.col("__a"), F.col("__d"), F.col("promotion_id").isNotNull(),
                        F.col("amount"), sub)
    df = df.withColumns({"__sub": sub, "category": cat})
    fee = F.when(F.col("category").isin("fba_fee", "marketplace_fee"), F.col("__sub"))
    return df.select(*[c for c in df.columns if c not in labels and c != "__sub"], fee.alias("fee_subtype"))


def categorise_lines(rows: DataFrame) -> DataFrame:
    """Category and fee subtype for every row whose amount is readable."""
    df = rows.select(
        "file", "row_no", F.col("amount").alias("amount_raw"),
        *[clean_text(c).alias(c) for c in ("transaction_type", "amount_type", "amount_description", "promotion_id")],
    )
    df = with_amount(df, "amount_raw", "amount").where("amount_ok")
    return _categorised(df).select("file", "row_no", "category", "fee_subtype")


# --------------------------------------------------------------------------
# Import: carry ids down, pick the latest document, split lines and rejects
# --------------------------------------------------------------------------

def prepare_rows(rows: DataFrame, categorise: bool = False) -> DataFrame:
    """Typed rows with the settlement id carried down each file.

    Copies of a line (same file and row number) count once. Rows above the
    first settlement id of their file get a NULL id and ``orphan`` true;
    ``file_has_orphans`` marks every row of such a file. One shuffle by
    ``file`` serves the carry-down, the de-duplication and the per-file flags.
    Cells are parsed before it. With ``categorise`` so are the labels, for jobs
    that need the category but not the label texts: these aren't shuffled then.
    """
    running = Window.partitionBy("file").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    whole_file = Window.partitionBy("file")
    parsed = rows.select(
        "instance_id", "file", "row_no", "landed_at", clean_text("settlement_id").alias("own_id"),
        *[clean_text(c).alias(c) for c in LINE_TEXT_COLUMNS],
        clean_text("currency").alias("row_currency"),
        clean_text("total_amount").alias("total_text"),
        clean_text("quantity_purchased").alias("quantity_text"),
        F.col("amount").alias("amount_raw"), F.col("total_amount").alias("total_raw"),
        "posted_date_time", "posted_date", "settlement_end_date", "deposit_date",
    )
    parsed = parsed.withColumns({
        **posted_columns(),
        "period_end": parse_utc_timestamp("settlement_end_date"),
        "deposit_at": parse_utc_timestamp("deposit_date"),
        **amount_columns("amount_raw", "amount"),
        **amount_columns("total_raw", "total_amount"),
        "quantity": _quantity(),
    })
    if categorise:
        parsed = _categorised(parsed)
    keep = [c for c in parsed.columns if c not in (
        "posted_date_time", "posted_date", "settlement_end_date", "deposit_date", "posted_ok", "amount_raw",
        "total_raw", "quantity_text", "own_id")]
    prepared = parsed.select(
        *keep, F.last("own_id", ignorenulls=True).over(running).alias("settlement_id"),
        F.max("landed_at").over(whole_file).alias("file_landed_at"))
    prepared = prepared.withColumn("orphan", F.col("settlement_id").isNull()).dropDuplicates(ROW_KEY)
    return prepared.withColumn("file_has_orphans", F.max("orphan").over(whole_file))


def of_latest_document(df: DataFrame) -> DataFrame:
    """What ``df`` has of each settlement's latest document.

    That is the file landed last that holds the settlement (ties: greater file
    name).
    """
    latest = F.max(F.struct("file_landed_at", "file")).over(Window.partitionBy(*SETTLEMENT_KEY))
    return df.withColumn("__latest", latest).where(F.col("file") == F.col("__latest.file")).drop("__latest")


def latest_rows(prepared: DataFrame) -> DataFrame:
    """Rows of each settlement's latest document, with the settlement's currency.

    ``currency`` is the currency cell of the settlement's first row in that
    file. Both windows share one shuffle by settlement; a settlement's rows are
    one document, so a partition is bounded by the document size.
    """
    first = F.min(F.struct("row_no", "row_currency")).over(Window.partitionBy(*SETTLEMENT_KEY))
    return of_latest_document(prepared.where(~F.col("orphan"))).withColumn("currency", first["row_currency"])


def document_rows(prepared: DataFrame) -> DataFrame:
    """Rows of every (settlement, file) document, with the document's currency.

    Unlike :func:`latest_rows` it keeps every document; an incremental job
    stores these per batch and picks the latest document when reading.
    """
    doc = Window.partitionBy("instance_id", "settlement_id", "file")
    first = F.min(F.struct("row_no", "row_currency")).over(doc)
    return prepared.where(~F.col("orphan")).withColumn("currency", first["row_currency"])


def quarantine(rows: DataFrame) -> DataFrame:
    """Rows that are not lines, with a reason: no_settlement_id, blank_amount, malformed_amount.

    Covers unreadable rows of latest documents and rows above the first id
    of every file.
    """
    prepared = prepare_rows(rows)
    bad = latest_rows(prepared).where(~F.col("amount_ok")).unionByName(
        prepared.where("orphan").withColumn("currency", F.lit(None).cast("string")))
    reason = (F.when(F.col("orphan"), "no_settlement_id")
              .when(F.col("amount_blank"), "blank_amount").otherwise("malformed_amount"))
    return bad.select("instance_id", "settlement_id", "file", "row_no", reason.alias("reason"))


def _quantity() -> Column:
    q = F.col("quantity_text")
    return F.when(q.rlike(r"^[+-]?[0-9]+$"), q.try_cast("bigint"))


LINE_COLUMNS = [
    "instance_id", "settlement_id", "file", "row_no", "transaction_type", "amount_type",
    "amount_description", "order_id", "order_item_code", "adjustment_id", "sku", "promotion_id",
    "quantity", "posted_at", "amount", "currency", "category", "fee_subtype",
]


def lines_from_latest(latest: DataFrame, extra: tuple[str, ...] = (), columns: list[str] = LINE_COLUMNS) -> DataFrame:
    """Typed, categorised lines from rows of latest documents (plus ``extra`` columns)."""
    return _categorised(latest.where("amount_ok")).select(*columns, *extra)


def import_settlements(rows: DataFrame) -> DataFrame:
    """Settlement lines: one row per readable line of each latest document."""
    return lines_from_latest(latest_rows(prepare_rows(rows)))


# --------------------------------------------------------------------------
# Reconciliation
# --------------------------------------------------------------------------

_CATEGORY_TOTALS = [
    ("sales", ("sale",)),
    ("refunds", ("refund",)),
    ("fees", ("fba_fee", "marketplace_fee")),
    ("promotions", ("promotion",)),
    ("tax", ("tax",)),
    ("reimbursements", ("reimbursement",)),
    ("adjustments", ("adjustment",)),
    ("other_credit", ("other_credit",)),
    ("other_debit", ("other_debit",)),
]


def settlement_figures(prepared: DataFrame) -> DataFrame:
    """Per settlement of its latest document: that file, totals, counts and flags.

    Documents are added up first, which reuses the partitioning by file of
    :func:`prepare_rows`. Only their figures are shuffled to find the latest.
    """
    zero = F.lit(0).cast(MONEY)
    is_line = F.col("amount_ok")
    total_row = F.when(F.col("total_text").isNotNull(), F.struct("row_no", "total_amount", "row_currency"))
    aggs = [
        F.max("file_landed_at").alias("file_landed_at"),
        F.min(total_row).alias("total_row"),
        F.min(F.struct("row_no", "period_end", "deposit_at")).alias("first_row"),
        F.coalesce(F.sum(F.when(is_line, F.col("amount"))), zero).alias("calculated"),
        F.count(F.when(is_line, 1)).alias("line_count"),
        F.count(F.when(~is_line, 1)).alias("quarantined"),
        F.countDistinct(F.when(is_line, F.col("order_id"))).alias("order_count"),
        F.collect_set("row_currency").alias("row_currencies"),
        F.count(F.when(F.col("category") == "unknown", 1)).alias("unknown_lines"),
        F.max("file_has_orphans").alias("file_has_orphans"),
    ]
    for name, cats in _CATEGORY_TOTALS:
        aggs.append(F.coalesce(F.sum(F.when(F.col("category").isin(*cats), F.col("amount"))), zero).alias(name))
    with_cat = _categorised(prepared.where(~F.col("orphan"))).withColumn("category", F.when(is_line, F.col("category")))
    figures = of_latest_document(with_cat.groupBy(*SETTLEMENT_KEY, "file").agg(*aggs))
    return figures.select(
        *SETTLEMENT_KEY, "file",
        F.col("total_row.row_currency").alias("currency"),
        F.col("total_row.total_amount").alias("reported"),
        "calculated", *[n for n, _ in _CATEGORY_TOTALS],
        "order_count", "line_count", "quarantined", "row_currencies", "unknown_lines",
        F.coalesce("file_has_orphans", F.lit(False)).alias("file_has_orphans"),
        F.col("first_row.period_end").alias("period_end"),
        F.col("first_row.deposit_at").alias("deposit_at"),
    )


def _currency_error() -> Column:
    others = F.filter("row_currencies", lambda c: c != F.col("currency"))
    return F.coalesce(F.size(others) > 0, F.lit(False))


def _state() -> Column:
    incomplete = ((F.col("quarantined") > 0) | _currency_error() | (F.col("line_count") == 0)
                  | F.col("reported").isNull() | F.col("file_has_orphans"))
    agree = round_money("reported", "currency") == round_money("calculated", "currency")
    return (F.when(incomplete, "incomplete")
            .when(F.coalesce(agree, F.lit(False)), "matched").otherwise("mismatch"))


def reconcile(figures: DataFrame) -> DataFrame:
    """Matched, mismatch or incomplete per settlement, with category totals."""
    return figures.select(
        *SETTLEMENT_KEY, "currency", "reported", F.col("calculated").cast(MONEY).alias("calculated"),
        (F.col("reported") - F.col("calculated")).cast(MONEY).alias("difference"),
        *[F.col(n).cast(MONEY).alias(n) for n, _ in _CATEGORY_TOTALS],
        F.col("order_count").cast("bigint").alias("order_count"),
        F.col("line_count").cast("bigint").alias("line_count"),
        _state().alias("state"),
    )


def reconcile_settlements(rows: DataFrame) -> DataFrame:
    """Reconciliation of every settlement in the landed rows."""
    return reconcile(settlement_figures(prepare_rows(rows, categorise=True)))


# --------------------------------------------------------------------------
# Links, blockers and journal
# --------------------------------------------------------------------------

def order_candidates(orders: DataFrame) -> DataFrame:
    """Distinct (instance_id, order_id) of fetched order documents."""
    return (orders.select("instance_id", clean_text("orderId").alias("order_id"))
            .where(F.col("order_id").isNotNull()).distinct())


def link_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """linked, order_not_found or not_applicable per settlement line.

    Candidates are distinct, so an exact key matches at most one order;
    lines without an order id get a unique unmatched join key so they do
    not pile up in one shuffle partition.
    """
    cands = order_candidates(orders).select(
        "instance_id", F.col("order_id").alias("cand_order_id"), F.lit(1).alias("hits"))
    keyed = lines.withColumn("__k", spread_null_key("order_id", "file", "row_no"))
    joined = keyed.join(cands, (keyed["instance_id"] == cands["instance_id"]) & (keyed["__k"] == cands["cand_order_id"]),
                        "left")
    status = (F.when(F.col("order_id").isNull(), "not_applicable")
              .when(F.col("hits") == 1, "linked").otherwise("order_not_found"))
    return joined.select("file", "row_no", keyed["order_id"].alias("order_id"), status.alias("link_status"),
                         keyed["instance_id"].alias("instance_id"), "settlement_id", "category")


def posting_blockers(figures: DataFrame, links: DataFrame) -> DataFrame:
    """Every reason a settlement cannot be journaled, its state and posting date.

    Of ``links``, only those of the latest document count.
    """
    document = [*SETTLEMENT_KEY, "file"]
    unlinked = (links.where(F.col("category").isin("sale", "refund")
                            & F.col("link_status").isin("order_not_found", "ambiguous"))
                .select(*document).distinct().withColumn("has_unlinked", F.lit(True)))
    f = figures.withColumn("state", _state()).join(unlinked, document, "left")
    posting_date = F.to_date(F.coalesce("deposit_at", "period_end"))
    reason_list = F.array(
        F.when(F.col("state") != "matched", F.lit("not_matched")),
        F.when(F.col("quarantined") > 0, F.lit("parse_error")),
        F.when(_currency_error(), F.lit("currency_error")),
        F.when(F.col("line_count") == 0, F.lit("no_lines")),
        F.when(posting_date.isNull(), F.lit("no_date")),
        F.when(F.col("unknown_lines") > 0, F.lit("unknown_line")),
        F.when(F.coalesce("has_unlinked", F.lit(False)), F.lit("unlinked_order")),
    )
    reasons = F.array_sort(F.array_compact(reason_list))
    return f.select(
        *SETTLEMENT_KEY,
        reasons.alias("reasons"),
        F.when(F.size(reasons) > 0, "blocked").otherwise("ready").alias("accounting_state"),
        posting_date.alias("posting_date"),
    )


def journal_legs(lines: DataFrame, blockers: DataFrame) -> DataFrame:
    """Balanced legs per ready settlement: one per line plus a clearing leg.

    balance = -amount for a line; the clearing leg balances the entry. A
    positive balance is a debit. Legs are keyed by (settlement, source_row),
    so a rerun produces the same legs rather than a second set. The
    clearing leg is emitted beside the settlement's first line from a
    window total, in the same pass over the lines.
    """
    ready = blockers.where("accounting_state = 'ready'").select(*SETTLEMENT_KEY, "posting_date")
    settlement = Window.partitionBy(*SETTLEMENT_KEY)
    legs = lines.join(ready, SETTLEMENT_KEY).select(
        *SETTLEMENT_KEY, "row_no", "category", "currency", "posting_date",
        (-F.col("amount")).cast(MONEY).alias("balance"),
        F.sum(-F.col("amount")).over(settlement).alias("total"),
        F.min("row_no").over(settlement).alias("first_row"))
    line_leg = F.struct(F.col("row_no").cast("bigint").alias("source_row"), F.col("category").alias("account"),
                        F.col("balance").alias("balance"))
    clearing_leg = F.struct(F.lit(0).cast("bigint").alias("source_row"), F.lit("clearing").alias("account"),
                            (-F.col("total")).cast(MONEY).alias("balance"))
    both = F.when(F.col("row_no") == F.col("first_row"), F.array(line_leg, clearing_leg)).otherwise(F.array(line_leg))
    out = legs.select(*SETTLEMENT_KEY, "currency", "posting_date", F.explode(both).alias("leg"))
    zero = F.lit(0).cast(MONEY)
    return out.select(
        *SETTLEMENT_KEY, "leg.source_row", "leg.account", "leg.balance",
        F.greatest("leg.balance", zero).cast(MONEY).alias("debit"),
        F.greatest(-F.col("leg.balance"), zero).cast(MONEY).alias("credit"),
        "currency", "posting_date",
    )


def scope_lines(lines: DataFrame, instances: DataFrame, instance_ids=(), company_ids=(),
                start=None, end=None) -> DataFrame:
    """Lines of chosen seller accounts and companies posted in [start, end).

    Empty lists mean all; a NULL bound is open. Lines without a posting time
    stay only when both bounds are open. Idempotent.
    """
    out = lines
    if instance_ids:
        out = out.where(F.col("instance_id").isin(list(instance_ids)))
    if company_ids:
        chosen = instances.where(F.col("company_id").isin(list(company_ids))).select("instance_id")
        out = out.join(F.broadcast(chosen), "instance_id", "left_semi")
    if start is not None or end is not None:
        cond = F.col("posted_at").isNotNull()
        if start is not None:
            cond = cond & (F.col("posted_at") >= F.lit(start).cast("timestamp"))
        if end is not None:
            cond = cond & (F.col("posted_at") < F.lit(end).cast("timestamp"))
        out = out.where(cond)
    return out


# --------------------------------------------------------------------------
# Sinks
# --------------------------------------------------------------------------

def write_partitioned(df: DataFrame, path: str, version: str, partition_by: str = "instance_id") -> str:
    """Write a result partitioned by seller account as version ``version`` of ``path``.

    A rerun or a resumed job with the same version finds the committed
    folder and writes nothing, so no line is written twice; nothing is
    overwritten.
    """
    return write_version(df, path, version, partition_by)


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def amount_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Typed amount and total cells of every settlement row."""
    return clean_amounts(read_table(spark, base, "settlement_rows"))


def timestamp_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """UTC timestamps of the date cells of every settlement row."""
    return clean_timestamps(read_table(spark, base, "settlement_rows"))


def settlement_line_categories(spark: SparkSession, base: str) -> DataFrame:
    """Category and fee subtype of every readable settlement row."""
    return categorise_lines(read_table(spark, base, "settlement_rows"))


def settlement_import(spark: SparkSession, base: str) -> DataFrame:
    """Typed, categorised lines of every settlement's latest document."""
    return import_settlements(read_table(spark, base, "settlement_rows"))


def settlement_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Reported versus calculated net per settlement, with its state."""
    return reconcile_settlements(read_table(spark, base, "settlement_rows"))


def settlement_order_links(spark: SparkSession, base: str) -> DataFrame:
    """Link status of every settlement line to the imported orders."""
    lines = import_settlements(read_table(spark, base, "settlement_rows"))
    links = link_orders(lines, read_table(spark, base, "marketplace_orders"))
    return links.select("file", "row_no", "order_id", "link_status")


# What links and journal legs need of a line, and what figures need besides.
POSTING_LINE_COLUMNS = [*SETTLEMENT_KEY, "file", "row_no", "order_id", "amount", "currency", "category"]
POSTING_COLUMNS = [*SETTLEMENT_KEY, "file", "row_no", "order_id", "amount", "category", "amount_ok", "row_currency",
                   "total_text", "total_amount", "period_end", "deposit_at", "file_landed_at", "orphan", "file_has_orphans"]


def posting_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prepared rows, figures and posting blockers of all settlements.

    The rows are parsed and carried down once and stored, as all three are
    made from them. Lines of every document are linked to orders, which spares
    a shuffle of all lines to find the latest documents first.
    """
    rows = prepare_rows(read_table(spark, base, "settlement_rows"), categorise=True)
    prepared = stored(rows.select(*POSTING_COLUMNS), "settlement-rows")
    lines = lines_from_latest(document_rows(prepared), columns=POSTING_LINE_COLUMNS)
    figures = settlement_figures(prepared)
    links = link_orders(lines, read_table(spark, base, "marketplace_orders"))
    return prepared, figures, posting_blockers(figures, links)


def settlement_posting_blockers(spark: SparkSession, base: str) -> DataFrame:
    """Why each settlement cannot be journaled yet, if it cannot."""
    return posting_inputs(spark, base)[2]


def settlement_journal(spark: SparkSession, base: str) -> DataFrame:
    """Journal legs of every settlement that is ready to post."""
    prepared, _, blockers = posting_inputs(spark, base)
    return journal_legs(lines_from_latest(latest_rows(prepared), columns=POSTING_LINE_COLUMNS), blockers)


def tenant_period_scope(spark: SparkSession, base: str, instance_ids=(), company_ids=(),
                        start=None, end=None) -> DataFrame:
    """Settlement lines restricted to accounts, companies and a posting period."""
    lines = import_settlements(read_table(spark, base, "settlement_rows"))
    scoped = scope_lines(lines, read_table(spark, base, "instances"), instance_ids, company_ids, start, end)
    return scoped.select("file", "row_no", "instance_id", "settlement_id", "posted_at", "amount")


# --------------------------------------------------------------------------
# Profit per SKU and fee-rate percentiles
# --------------------------------------------------------------------------

def _is_principal_sale() -> Column:
    return (F.col("category") == "sale") & (F.lower(F.coalesce("amount_description", F.lit(""))) == "principal")


def sku_profit(lines: DataFrame, listings: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly settled proceeds, fees, refunds, cost and profit per seller SKU."""
    zero = F.lit(0).cast(MONEY)
    l = lines.where(F.col("sku").isNotNull()).withColumn("month", F.to_date(F.date_trunc("month", "posted_at")))

    def cat_sum(*cats: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("category").isin(*cats), F.col("amount"))), zero)

    agg = l.groupBy("instance_id", "sku", "month").agg(
        F.coalesce(F.sum(F.when(_is_principal_sale(), F.col("quantity"))), F.lit(0)).alias("units"),
        cat_sum("sale").alias("sales"), cat_sum("refund").alias("refunds"),
        cat_sum("fba_fee", "marketplace_fee").alias("fees"), cat_sum("promotion").alias("promotions"),
        cat_sum("reimbursement").alias("reimbursements"), F.sum("amount").alias("net"))
    cost = (listings.where(F.col("product_id").isNotNull())
            .groupBy("instance_id", "sku").agg(F.min_by("product_id", "listing_id").alias("product_id"))
            .join(products.select("product_id", "cost"), "product_id")
            .select("instance_id", "sku", "cost"))
    j = agg.join(cost, ["instance_id", "sku"], "left")
    product_cost = (F.col("units") * F.col("cost")).cast(MONEY)
    return j.select("instance_id", "sku", "month", F.col("units").cast("bigint").alias("units"),
                    *[F.col(c).cast(MONEY).alias(c) for c in ("sales", "refunds", "fees", "promotions",
                                                              "reimbursements", "net")],
                    product_cost.alias("product_cost"), (F.col("net") - product_cost).cast(MONEY).alias("profit"))


def fee_rates(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Item count and approximate p50, p90, p99 of the fee rate per seller account.

    ``percentile_approx`` keeps a bounded summary per account (relative rank
    error 1/accuracy), merged across partitions, so one large account does
    not need its values sorted in one task.
    """
    items = (lines.where(F.col("order_id").isNotNull() & F.col("order_item_code").isNotNull())
             .groupBy("instance_id", "order_id", "order_item_code").agg(
                 F.sum(F.when(_is_principal_sale(), F.col("amount"))).alias("sales"),
                 F.sum(F.when(F.col("category").isin("fba_fee", "marketplace_fee"), F.col("amount"))).alias("fees"))
             .where(F.col("sales") > 0))
    rate = -F.coalesce(F.col("fees"), F.lit(0)).cast("double") / F.col("sales").cast("double")
    q = F.percentile_approx(rate, [0.5, 0.9, 0.99], accuracy)
    return items.groupBy("instance_id").agg(F.count(F.lit(1)).cast("bigint").alias("item_count"), q.alias("q")).select(
        "instance_id", "item_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def sku_settlement_profit(spark: SparkSession, base: str) -> DataFrame:
    """Monthly profit per seller SKU across all settlements."""
    lines = import_settlements(read_table(spark, base, "settlement_rows"))
    return sku_profit(lines, read_table(spark, base, "listings"), read_table(spark, base, "products"))


def fee_rate_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate fee-rate percentiles per seller account."""
    return fee_rates(import_settlements(read_table(spark, base, "settlement_rows")))
