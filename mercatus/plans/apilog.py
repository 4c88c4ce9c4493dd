"""Marketplace API request log: typing, error classes, redaction and health.

Every call the connector makes is logged in ``api_calls`` with its status,
headers and response body. The jobs here type that log, classify failures,
scrub credentials, apply the retention rule and derive per-account metrics,
connection health and incident signals.

Everything is JVM-side except JSON redaction at arbitrary depth, which has
no built-in equivalent; it runs as an Arrow-batched pandas UDF over the
response bodies only.
"""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from mercatus.functions.text import strip_text
from mercatus.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

# Words that mark a header, JSON key or text as carrying a credential.
SECRET_WORDS = ("token", "secret", "password", "authorization", "signature", "aws_access_key")
MASK = "***"

# Error categories, in precedence order: the status test, then phrases
# looked for in the lower-cased "error code + ' ' + error message".
ERROR_PHRASES = {
    "rate_limit": ("http429", "quotaexceeded", "throttl"),
    "authorization": ("unauthorized", "forbidden", "accessdenied", "invalid_grant", "revoked authorization",
                      "role is not authorized"),
    "marketplace_service": ("internalfailure", "serviceunavailable", "http 50"),
    "transient": ("connection reset", "connection aborted", "connection error", "timeout", "timed out",
                  "temporary failure", "name resolution", "network error", "in_progress", "in progress",
                  "not_started", "not started", "operation is pending", "still processing"),
    "configuration": ("missing configuration", "not configured", "missing required fields", "configure "),
    "validation": ("invalidinput", "invalid input", "invalid address", "malformed", "invalid workflow state",
                   "validationerror", "validation error"),
    "data": ("invalid sku", "unknown sku", "sku mapping", "could not be mapped", "missing sku", "duplicate sku",
             "missing product mapping"),
}
RETRY_SAFE = ("rate_limit", "marketplace_service", "transient")


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def header_value(headers: Column, name: str) -> Column:
    """Value of a header matched case-insensitively; the smallest matching key wins."""
    matches = F.map_entries(F.map_filter(headers, lambda k, v: F.lower(k) == name))
    return F.get(F.array_sort(matches), 0)["value"]


def typed_log(calls: DataFrame) -> DataFrame:
    """Failure and throttle flags, URL path, first error and rate headers per call."""
    failed = (F.col("status").isNull() | (F.col("status") >= 400)
              | F.coalesce(F.length(strip_text("error_message")) > 0, F.lit(False)))
    path = F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)", 1)
    return calls.select(
        "log_id", "instance_id", "called_at", "operation", "status",
        failed.alias("failed"),
        F.coalesce(F.col("status") == 429, F.lit(False)).alias("throttled"),
        path.alias("path"),
        F.get_json_object("response_body", "$.errors[0].code").alias("error_code"),
        F.get_json_object("response_body", "$.errors[0].message").alias("error_text"),
        strip_text(header_value(F.col("headers"), "retry-after")).try_cast("double").alias("retry_after"),
        strip_text(header_value(F.col("headers"), "x-ratelimit-limit")).try_cast("double").alias("rate_limit"),
        "error_message", "url", "record_ref",
    )


def _phrase_test(t: Column, phrases) -> Column:
    cond = F.lit(False)
    for p in phrases:
        cond = cond | F.contains(t, F.lit(p))
    return cond


def error_category(status: Column, error_code: Column, error_message: Column) -> Column:
    """One of eight categories for a failed call."""
    t = F.lower(F.concat(F.coalesce(error_code, F.lit("")), F.lit(" "), F.coalesce(error_message, F.lit(""))))
    s = F.coalesce(status, F.lit(0))
    status_tests = {
        "rate_limit": s == 429,
        "authorization": s.isin(401, 403),
        "marketplace_service": s >= 500,
        "validation": s == 400,
    }
    expr = None
    for cat, phrases in ERROR_PHRASES.items():
        cond = _phrase_test(t, phrases)
        if cat in status_tests:
            cond = status_tests[cat] | cond
        expr = F.when(cond, cat) if expr is None else expr.when(cond, cat)
    return expr.otherwise("unknown")


def classify_errors(typed: DataFrame) -> DataFrame:
    """Category, transient and retry-safe flags per failed call."""
    failed = typed.where("failed").withColumn(
        "category", error_category(F.col("status"), F.col("error_code"), F.col("error_message")))
    retry = F.col("category").isin(*RETRY_SAFE)
    return failed.select("log_id", "category", retry.alias("transient"), retry.alias("retry_safe"),
                         "instance_id", "called_at", "operation", "status")


def _is_secret_key(k: Column) -> Column:
    return _phrase_test(F.lower(k), SECRET_WORDS)


def _redact_value(value):
    if isinstance(value, dict):
        return {k: (MASK if any(w in k.lower() for w in SECRET_WORDS) else _redact_value(v))
                for k, v in value.items()}
    if isinstance(value, list):
        return [_redact_value(v) for v in value]
    return value


def redact_body_text(text):
    """Mask secret members of a JSON body at any depth; mask non-JSON text holding a secret word."""
    if text is None:
        return None
    try:
        parsed = json.loads(text)
    except (ValueError, TypeError):
        lowered = text.lower()
        return MASK if any(w in lowered for w in SECRET_WORDS) else text
    return json.dumps(_redact_value(parsed), ensure_ascii=False, separators=(",", ":"))


@pandas_udf(StringType())
def redact_body(bodies: pd.Series) -> pd.Series:
    return bodies.map(redact_body_text, na_action="ignore")


def redact(calls: DataFrame) -> DataFrame:
    """Masked header values, masked JSON members and masked URL query strings.

    Idempotent: masked values are masked again to the same text.
    """
    headers = F.transform_values("headers", lambda k, v: F.when(_is_secret_key(k), F.lit(MASK)).otherwise(v))
    url = F.regexp_replace("url", r"\?.*$", "?" + MASK)
    return calls.select("log_id", url.alias("url"), headers.alias("headers"),
                        redact_body("response_body").alias("response_body"))


def retained(typed: DataFrame, as_of=DEFAULT_AS_OF, retention_days: int = 90) -> DataFrame:
    """Calls kept by the retention rule (drop only old, successful, unlinked calls)."""
    unlinked = F.coalesce(F.length(strip_text("record_ref")) == 0, F.lit(True))
    old = F.col("called_at") < _ts(as_of) - F.make_dt_interval(days=F.lit(retention_days))
    drop = ~F.col("failed") & unlinked & old
    return typed.where(~drop)


def metrics(typed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Requests, errors and throttling per account and operation over the last day."""
    ts = _ts(as_of)
    day = typed.where((F.col("called_at") >= ts - F.expr("INTERVAL 24 HOURS")) & (F.col("called_at") < ts))
    thr = F.col("throttled")
    hour = F.col("called_at") >= ts - F.expr("INTERVAL 1 HOURS")
    delay = F.when(thr & F.col("retry_after").isNotNull() & (F.col("retry_after") != 0), F.col("retry_after"))
    agg = day.groupBy("instance_id", "operation").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("failed"), 1)).alias("errors"),
        F.count(F.when(thr, 1)).alias("throttles_24h"),
        F.count(F.when(thr & hour, 1)).alias("throttles_1h"),
        F.coalesce(F.avg(delay), F.lit(0.0)).alias("avg_retry_delay"),
        F.max(F.when(thr, F.col("called_at"))).alias("last_throttled_at"),
    )
    return agg.select(
        "instance_id", "operation", *[F.col(c).cast("bigint").alias(c) for c in
                                      ("requests", "errors", "throttles_24h", "throttles_1h")],
        (F.lit(100.0) * F.col("throttles_24h") / F.col("requests")).alias("throttle_rate"),
        F.col("avg_retry_delay").cast("double").alias("avg_retry_delay"), "last_throttled_at",
        (F.col("throttles_1h") >= 3).alias("repeated_throttling"))


def incidents(typed: DataFrame, classified: DataFrame) -> DataFrame:
    """Marketplace service errors that look like a provider-wide incident.

    distinct_ops counts operations among the account's service errors in the
    hour up to the call. Authorization is healthy when the latest call at or
    before it with a 2xx, 401 or 403 status was 2xx.
    """
    hour = F.lit(3_600_000_000)
    at = F.unix_micros("called_at")
    # each error is also shown to the next hour's bucket, so that no window spans a whole account
    service = classified.where(F.col("category") == "marketplace_service").select(
        "log_id", "instance_id", "called_at", "operation", at.alias("at"), F.floor(at / hour).alias("own"))
    within = Window.partitionBy("instance_id", "bucket").orderBy("at").rangeBetween(-3_600_000_000, 0)
    service = (service.withColumn("bucket", F.explode(F.array("own", F.col("own") + 1)))
               .withColumn("distinct_ops", F.size(F.collect_set("operation").over(within)).cast("bigint"))
               .where("bucket = own"))
    # the latest decisive call: within the hour if there is one, else from the hours before
    ok = F.col("status").between(200, 299)
    decisive = F.when(ok | F.col("status").isin(401, 403), F.struct(at.alias("at"), "log_id", ok.alias("ok")))
    marked = typed.select("log_id", "instance_id", at.alias("at"), F.floor(at / hour).alias("own"),
                          decisive.alias("decisive"))
    earlier = Window.partitionBy("instance_id").orderBy("own").rowsBetween(Window.unboundedPreceding, -1)
    hours = (marked.groupBy("instance_id", "own").agg(F.max("decisive").alias("newest"))
             .select("instance_id", "own", F.max("newest").over(earlier).alias("before")))
    upto = Window.partitionBy("instance_id", "own").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    authorized = (marked.withColumn("newest", F.max("decisive").over(upto)).join(hours, ["instance_id", "own"])
                  .select("log_id", F.coalesce("newest", "before")["ok"].alias("latest_ok")))
    healthy = F.coalesce("latest_ok", F.lit(True))
    return service.join(authorized, "log_id").select(
        "log_id", "instance_id", "called_at", "distinct_ops", healthy.alias("auth_healthy"),
        ((F.col("distinct_ops") >= 2) & healthy).alias("incident"))


def newest_calls(calls: DataFrame, k: int = 10) -> DataFrame:
    """The k newest calls per account with a short summary line."""
    w = Window.partitionBy("instance_id").orderBy(F.col("called_at").desc(), F.col("log_id").desc())
    msg = F.when(F.length(strip_text("error_message")) > 0, F.col("error_message")).otherwise(F.lit("ok"))
    ranked = calls.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("instance_id", F.col("rank").cast("int").alias("rank"), "log_id", "called_at",
                         F.substring(F.concat_ws(" ", "operation", msg), 1, 60).alias("summary"))


# The ten newest calls per account with their summary line, in DuckDB SQL
# over the ``api_calls`` table; a test compares it with :func:`newest_calls`.
NEWEST_CALLS_SQL = """
SELECT instance_id, CAST(rank AS INTEGER) AS rank, log_id, called_at, summary
FROM (
    SELECT instance_id, log_id, called_at,
           substr(operation || ' ' || CASE WHEN length(trim(coalesce(error_message, ''))) > 0
                                           THEN error_message ELSE 'ok' END, 1, 60) AS summary,
           row_number() OVER (PARTITION BY instance_id ORDER BY called_at DESC, log_id DESC) AS rank
    FROM api_calls
) AS ranked
WHERE rank <= 10
"""

# Requests, errors and throttles per account and operation over the day
# before 2026-07-01 00:00 UTC, in DuckDB SQL over ``api_calls``.
DAILY_API_COUNTS_SQL = """
SELECT instance_id, operation, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE status IS NULL OR status >= 400
                        OR length(trim(coalesce(error_message, ''))) > 0) AS errors,
       COUNT(*) FILTER (WHERE status = 429) AS throttles_24h,
       COUNT(*) FILTER (WHERE status = 429 AND called_at >= TIMESTAMPTZ '2026-06-30 23:00:00+00') AS throttles_1h
FROM api_calls
WHERE called_at >= TIMESTAMPTZ '2026-06-30 00:00:00+00' AND called_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
GROUP BY instance_id, operation
"""


# Weights of the connection score.
TOKEN_POINTS = {"healthy": 25, "warning": 12}
AUTH_POINTS = {"healthy": 35, "warning": 17}
RATE_POINTS = {"healthy": 20, "warning": 10}
SUCCESS_POINTS = 20
FAILURE_STREAK_LIMIT = 5
TOKEN_PATH = "/auth/o2/token"


def _points(c: Column, table: dict) -> Column:
    expr = F.lit(0)
    for state, pts in table.items():
        expr = F.when(c == state, F.lit(pts)).otherwise(expr)
    return expr


def health(typed: DataFrame) -> DataFrame:
    """Per account: failure streak, token, authorization and throttle health, score and state.

    Derived from the whole log in two aggregates: the latest success per
    account, then a count of failures after it plus the latest decisive
    token and authorization outcomes.
    """
    log = typed.withColumn("category", F.when(F.col("failed"), error_category(
        F.col("status"), F.col("error_code"), F.col("error_message"))))
    order = F.struct("called_at", "log_id")
    is_token = F.contains(F.coalesce(F.col("path"), F.lit("")), F.lit(TOKEN_PATH))
    ok = ~F.col("failed")
    auth_err = F.col("failed") & (F.col("category") == "authorization")
    decisive = ok | auth_err
    last_ok = log.groupBy("instance_id").agg(F.max(F.when(ok, order)).alias("last_ok"))
    j = log.join(F.broadcast(last_ok), "instance_id")
    after_ok = F.col("last_ok").isNull() | (order > F.col("last_ok"))
    svc = F.col("failed") & (F.col("category") == "marketplace_service")
    agg = j.groupBy("instance_id").agg(
        F.count(F.when(F.col("failed") & after_ok, 1)).alias("failure_streak"),
        F.max_by(F.when(ok, "healthy").otherwise("error"), F.when(decisive & is_token, order)).alias("token_health"),
        F.max_by(F.when(ok, "healthy").otherwise("error"), F.when(decisive & ~is_token, order))
        .alias("authorization_health"),
        F.max(F.when(ok, F.col("called_at"))).alias("last_success_at"),
        F.max(F.when(F.col("failed"), F.col("called_at"))).alias("last_failure_at"),
        F.max(F.when(F.col("throttled"), F.col("called_at"))).alias("last_throttled_at"),
        F.max_by(F.when(F.col("failed"), F.coalesce("category", F.lit("unknown"))), order).alias("last_failure_kind"),
        F.max_by(svc, order).alias("last_is_service_error"),
    )
    token = F.coalesce("token_health", F.lit("unknown"))
    auth = F.coalesce("authorization_health", F.lit("unknown"))
    rate = (F.when(F.col("last_throttled_at").isNotNull()
                   & (F.col("last_success_at").isNull()
                      | (F.col("last_success_at") < F.col("last_throttled_at") + F.expr("INTERVAL 24 HOURS"))),
                   "warning")
            .when(F.col("last_success_at").isNotNull(), "healthy").otherwise("unknown"))
    agg = agg.withColumn("token_health", token).withColumn("authorization_health", auth).withColumn("rate_limit_health",
                                                                                                  rate)
    score = (_points(F.col("token_health"), TOKEN_POINTS) + _points(F.col("authorization_health"), AUTH_POINTS)
             + _points(F.col("rate_limit_health"), RATE_POINTS)
             + F.when(F.col("last_success_at").isNotNull(), SUCCESS_POINTS).otherwise(0))
    state = (F.when((F.col("authorization_health") == "error") | (F.col("token_health") == "error"), "error")
             # the newest call failed on the marketplace's side
             .when(F.coalesce("last_is_service_error", F.lit(False)), "incident")
             .when(F.col("failure_streak") >= FAILURE_STREAK_LIMIT, "error")
             .when(F.col("rate_limit_health") == "warning", "warning")
             .when((F.col("authorization_health") == "healthy") & (F.col("token_health") == "healthy"), "healthy")
             .otherwise("unknown"))
    return agg.select("instance_id", F.col("failure_streak").cast("bigint").alias("failure_streak"), "token_health",
                      "authorization_health", "rate_limit_health", "last_success_at", "last_failure_at",
                      "last_throttled_at", F.least(score, F.lit(100)).cast("int").alias("score"),
                      state.alias("state"))


# --------------------------------------------------------------------------
# Jobs over a folder of landed tables
# --------------------------------------------------------------------------

def _typed(spark: SparkSession, base: str) -> DataFrame:
    return typed_log(read_table(spark, base, "api_calls"))


def api_log_import(spark: SparkSession, base: str) -> DataFrame:
    return _typed(spark, base).select("log_id", "instance_id", "called_at", "operation", "status", "failed",
                                      "throttled", "path", "error_code", "error_text", "retry_after", "rate_limit")


def error_classification(spark: SparkSession, base: str) -> DataFrame:
    return classify_errors(_typed(spark, base)).select("log_id", "category", "transient", "retry_safe")


def log_redaction(spark: SparkSession, base: str) -> DataFrame:
    return redact(read_table(spark, base, "api_calls"))


def log_retention(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, retention_days: int = 90) -> DataFrame:
    return retained(_typed(spark, base), as_of, retention_days).select("log_id", "called_at")


def api_metrics(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return metrics(_typed(spark, base), as_of)


def incident_detection(spark: SparkSession, base: str) -> DataFrame:
    typed = _typed(spark, base)
    return incidents(typed, classify_errors(typed))


def recent_activity(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return newest_calls(read_table(spark, base, "api_calls"), k)


def connection_health(spark: SparkSession, base: str) -> DataFrame:
    typed = _typed(spark, base)
    return health(typed)
