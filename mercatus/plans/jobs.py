"""Background jobs: one view over all kinds, and those that failed or stalled.

Job histories name their states in the words of their kind. They are brought
to five states, and each job that needs attention gets a reason: may it be
tried again, does it only wait, or must a person look at it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.plans.apilog import RETRY_SAFE, error_category
from mercatus.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

STATES = {
    "waiting": ("draft", "pending", "queued", "waiting_marketplace"),
    "running": ("running", "in_progress"),
    "done": ("done", "completed"),
    "partial": ("partial",),
    "failed": ("failed",),
}
# inbound operations that only read, so that a second try changes nothing at the marketplace
READING_OPERATIONS = ("refresh_packing_options", "refresh_placement_options", "refresh_shipment_status",
                      "sync_receiving")
DEFAULT_RETRIES = 5
STALLED_AFTER = dt.timedelta(minutes=60)
FIRST_DELAY = 60
LONGEST_DELAY = 86_400


def monitored(jobs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every job with its common state, progress, duration and, if it needs attention, ``exception``.

    Failed and partly done jobs are ``exhausted`` when no retry is left,
    ``retry_pending`` when a retry is safe, else for ``manual_review``. Running
    jobs without activity for an hour that no worker holds are ``waiting`` for
    their next run, ``abandoned`` (safe to resume) or ``unclear``. A job that
    never reported activity counts from its start. Progress is a percentage of
    the records found, null while none are known.
    """
    now = F.lit(as_of).cast("timestamp")
    state = F.lit(None).cast("string")
    for name, words in STATES.items():
        state = F.when(F.lower(F.trim("state")).isin(*words), name).otherwise(state)
    j = jobs.withColumn("raw_state", F.col("state")).withColumn("state", state)
    failed = F.col("state").isin("failed", "partial")
    category = F.when(failed, error_category(F.col("http_status"), F.col("error_code"), F.col("error_message")))
    resumable = F.coalesce((F.col("kind") != "inbound_operation") | F.col("operation").isin(*READING_OPERATIONS)
                           | F.col("operation_ref").isNotNull(), F.lit(False))
    retries = F.coalesce("retry_count", F.lit(0))
    active_at = F.coalesce("last_activity_at", "started_at", "created_at")
    stalled = (F.col("state") == "running") & F.col("worker").isNull() & (active_at <= now - F.lit(STALLED_AFTER))
    j = j.withColumn("error_category", category)
    exception = (F.when(failed & (retries >= F.coalesce("max_retries", F.lit(DEFAULT_RETRIES))), "exhausted")
                 .when((F.col("state") == "failed") & F.col("error_category").isin(*RETRY_SAFE) & resumable,
                       "retry_pending")
                 .when(failed, "manual_review")
                 .when(stalled & (F.col("next_run_at") > now), "waiting")
                 .when(stalled & resumable, "abandoned")
                 .when(stalled, "unclear"))
    # twice as long after every try, and never sooner than the marketplace asked for
    delay = F.least(F.greatest(FIRST_DELAY * F.pow(F.lit(2.0), F.least(retries, F.lit(8))),
                               F.coalesce("retry_after", F.lit(0.0))), F.lit(float(LONGEST_DELAY)))
    ended = F.coalesce("finished_at", active_at)
    retry_at = F.timestamp_micros((F.unix_micros(ended) + delay * 1_000_000).cast("bigint"))
    progress = F.when(F.col("state") == "done", 100.0).when(
        F.col("records_found") > 0,
        F.least(F.lit(100.0), F.round(100.0 * F.col("records_processed") / F.col("records_found"), 1)))
    until = F.coalesce("finished_at", F.when(F.col("state") == "running", now))
    return j.withColumn("exception", exception).select(
        "job_id", "instance_id", "kind", "operation", "state", "raw_state", progress.alias("progress"),
        ((F.unix_micros(until) - F.unix_micros("started_at")) / 1_000_000).alias("duration_seconds"),
        retries.cast("bigint").alias("retry_count"), "error_category", "exception",
        F.when(F.col("exception") == "retry_pending", retry_at).when(F.col("exception") == "abandoned", now)
        .alias("retry_at"), "error_code", "error_message", active_at.alias("last_activity_at"))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def job_monitor(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return monitored(read_table(spark, base, "jobs"), as_of)


def job_exceptions(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return job_monitor(spark, base, as_of).where("exception IS NOT NULL")
