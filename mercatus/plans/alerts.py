"""Conditions that need a person, and the alerts stored about them.

Nine conditions are evaluated from the API log, job histories, stock audits and
receiving polls. A condition is named by its type and what it is about, so it
meets the alert that an earlier evaluation stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.plans import apilog as A
from mercatus.plans import inbound as IB
from mercatus.plans import inventory as INV
from mercatus.plans.jobs import monitored
from mercatus.session import checkpointed
from mercatus.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

# every condition that is evaluated here, and how grave it is
SEVERITY = {
    "authorization_revoked": "critical",
    "consecutive_api_failures": "urgent",
    "repeated_throttling": "urgent",
    "possible_marketplace_incident": "urgent",
    "stuck_job": "urgent",
    "retry_exhausted": "critical",
    "inbound_blocked": "urgent",
    "critical_inventory_mismatch": "critical",
    "receiving_discrepancy": "urgent",
}
FAILURE_STREAK_LIMIT = 5
THROTTLES_PER_HOUR = 3
AUDIT_DIFFERENCE_LIMIT = 10
DISCREPANCY_LIMIT = 5
OPEN = ("new", "acknowledged")
ABOUT = ("job_id", "run_id", "subject")


def issue_key() -> Column:
    """SHA-256 of a condition's account, type and what it is about."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("instance_id", "alert_type", *ABOUT)]
    return F.sha2(F.concat_ws("|", *parts), 256)


def _condition(rows: DataFrame, alert_type: str, detail: Column, **about: Column) -> DataFrame:
    kinds = {"job_id": "long", "run_id": "long", "subject": "string"}
    return rows.select("instance_id", F.lit(alert_type).alias("alert_type"),
                       *[about.get(c, F.lit(None)).cast(kinds[c]).alias(c) for c in ABOUT], detail.cast("string").alias("detail"))


def account_conditions(typed: DataFrame, classified: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Conditions of whole accounts: rejected authorization, failures in a row, throttling in the last hour, incidents."""
    now = F.lit(as_of).cast("timestamp")
    health = A.health(typed)
    rejected = (F.col("authorization_health") == "error") | (F.col("token_health") == "error")
    hour = typed.where(F.col("throttled") & (F.col("called_at") <= now) & (F.col("called_at") > now - F.expr("INTERVAL 1 HOUR")))
    throttled = hour.groupBy("instance_id").agg(F.count("*").alias("n")).where(F.col("n") >= THROTTLES_PER_HOUR)
    # an incident is over once a call succeeds again
    over = health.select("instance_id", "last_success_at")
    incidents = (A.incidents(typed, classified).where("incident").groupBy("instance_id").agg(F.max("called_at").alias("at"))
                 .join(over, "instance_id").where("last_success_at IS NULL OR at > last_success_at"))
    return (_condition(health.where(rejected), "authorization_revoked", F.col("last_failure_at"))
            .unionByName(_condition(health.where(F.col("failure_streak") >= FAILURE_STREAK_LIMIT), "consecutive_api_failures",
                                    F.col("failure_streak")))
            .unionByName(_condition(throttled, "repeated_throttling", F.col("n")))
            .unionByName(_condition(incidents, "possible_marketplace_incident", F.col("at"))))


def job_conditions(jobs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Jobs that are stuck or out of retries, and inbound operations that need a person."""
    found = monitored(jobs, as_of)
    why = F.coalesce("error_message", "exception")
    exception = lambda *names: found.where(F.col("exception").isin(*names))
    blocked = exception("manual_review", "exhausted", "unclear").where("kind = 'inbound_operation'")
    return (_condition(exception("abandoned", "unclear"), "stuck_job", why, job_id=F.col("job_id"))
            .unionByName(_condition(exception("exhausted"), "retry_exhausted", why, job_id=F.col("job_id")))
            .unionByName(_condition(blocked, "inbound_blocked", why, job_id=F.col("job_id"))))


def stock_conditions(audit: DataFrame, discrepancies: DataFrame) -> DataFrame:
    """Critical differences of stock audits, and large discrepancies of inbound shipments."""
    largest = F.greatest(*[F.abs(F.col(f"diff_{b}")) for b in INV.AUDIT_BUCKETS])
    differs = audit.where((F.col("severity") == "critical") & (largest >= AUDIT_DIFFERENCE_LIMIT))
    short = discrepancies.where(F.col("quantity") >= DISCREPANCY_LIMIT)
    return (_condition(differs, "critical_inventory_mismatch", largest, run_id=F.col("run_id"), subject=F.col("sku"))
            .unionByName(_condition(short, "receiving_discrepancy", F.col("quantity"),
                                    subject=F.concat_ws("/", "shipment_id", "sku", "type"))))


def with_severity(conditions: DataFrame) -> DataFrame:
    severity = F.create_map(*[F.lit(x) for pair in SEVERITY.items() for x in pair])
    return conditions.withColumn("severity", severity[F.col("alert_type")]).withColumn("issue_key", issue_key())


def lifecycle(alerts: DataFrame, conditions: DataFrame, evaluated: tuple[str, ...] = tuple(SEVERITY),
              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored alerts after an evaluation, with what became of each in ``change``.

    A condition without an alert opens one, and one whose alert was resolved or
    dismissed opens it again. Live alerts are new again, acknowledged ones too.
    Open alerts whose condition has passed are resolved. Alerts of types not in
    ``evaluated`` stay as they are, as do older alerts about the same matter
    once they are closed. The same evaluation again changes nothing.
    """
    now = F.lit(as_of).cast("timestamp")
    newest = Window.partitionBy("issue_key").orderBy(F.desc("raised_at"), F.desc("record_id"))
    stored = (alerts.select("record_id", "instance_id", "alert_type", *ABOUT, "state", "raised_at", "resolved_at")
              .withColumn("issue_key", issue_key()).withColumn("current", F.row_number().over(newest) == 1))
    live = conditions.where(F.col("alert_type").isin(*evaluated)).dropDuplicates(["issue_key"])
    both = stored.alias("a").join(live.alias("c"), (F.col("a.issue_key") == F.col("c.issue_key")) & F.col("a.current"), "full_outer")
    known, lives, is_open = F.col("a.issue_key").isNotNull(), F.col("c.issue_key").isNotNull(), F.col("a.state").isin(*OPEN)
    passed = ~lives & is_open & F.col("a.alert_type").isin(*evaluated)
    change = (F.when(~known, "opened").when(lives & ~is_open, "reopened").when(lives & (F.col("a.state") != "new"), "renewed")
              .when(passed, "resolved").otherwise("unchanged"))
    same = [F.coalesce(f"a.{c}", f"c.{c}").alias(c) for c in ("issue_key", "instance_id", "alert_type", *ABOUT)]
    return both.select("a.record_id", *same, F.when(lives, "new").when(passed, "resolved").otherwise(F.col("a.state")).alias("state"),
                       F.when(known & (is_open | ~lives), F.col("a.raised_at")).otherwise(now).alias("raised_at"),
                       F.when(passed, now).when(~lives, F.col("a.resolved_at")).alias("resolved_at"),
                       "c.severity", "c.detail", change.alias("change"))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def operational_alerts(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every condition that holds, with its severity and issue key."""
    table = lambda name: read_table(spark, base, name)
    typed = checkpointed(A.typed_log(table("api_calls")))
    audit = INV.audit(table("inventory_pages"), table("listings"), table("products"), table("stock_moves"))
    matched = checkpointed(IB.match_items(table("receiving_polls"), table("inbound_lines"), table("listings"), table("products")))
    return with_severity(account_conditions(typed, checkpointed(A.classify_errors(typed)), as_of)
                         .unionByName(job_conditions(table("jobs"), as_of))
                         .unionByName(stock_conditions(audit, IB.discrepancies(matched))))


def alert_lifecycle(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The stored alerts after evaluating all conditions."""
    alerts = read_table(spark, base, "seller_records").where("kind = 'alert'")
    return lifecycle(alerts, operational_alerts(spark, base, as_of), as_of=as_of)
