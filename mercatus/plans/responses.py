"""Errors in the marketplace's answers to feeds, listing changes and inbound operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.functions.text import clean_text
from mercatus.sources.tables import read_table

ERRORS = ("ERROR", "FATAL")
REPORT = ("Message array<struct<ProcessingReport: struct<Result: array<struct<"
          "ResultCode: string, ResultMessageCode: string, ResultDescription: string>>>>>")
ISSUES = "array<struct<code: string, message: string, severity: string>>"
ANSWER = f"status string, issues {ISSUES}, operationStatus string, operationProblems {ISSUES}"


def _issue(severity: Column, code: Column, message: Column) -> Column:
    return F.struct(F.upper(F.trim(severity)).alias("severity"), clean_text(code).alias("code"),
                    clean_text(message).alias("message"))


def _table_issues(document: Column) -> Column:
    """Issues of a tab-separated report, whatever the order of its columns."""
    lines = F.split(document, r"\r?\n")
    header = F.transform(F.split(F.get(lines, 0), "\t"), lambda name: F.lower(F.trim(name)))
    cell = lambda cells, name: F.get(cells, (F.array_position(header, name) - 1).cast("int"))
    rows = F.transform(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda line: F.split(line, "\t"))
    return F.transform(rows, lambda c: _issue(cell(c, "result-code"), cell(c, "result-message-code"),
                                              cell(c, "result-description")))


def response_errors(documents: DataFrame) -> DataFrame:
    """One row per error or fatal result: where it stands (row_id, nth), its severity, code and message.

    ``documents`` has row_id, kind (feed, listing or inbound), instance_id, file
    and document. Only refused listing changes are looked at. A refused change
    or failed operation that names no error gives one row without code and
    message. Null, empty and unreadable documents give none.
    """
    text = F.col("document")
    reports = F.from_xml(text, REPORT)["Message"]
    results = F.flatten(F.transform(reports, lambda m: F.coalesce(m["ProcessingReport"]["Result"], F.array())))
    xml = F.transform(results, lambda r: _issue(r["ResultCode"], r["ResultMessageCode"], r["ResultDescription"]))
    answer = F.from_json(text, ANSWER)
    named = lambda issues: F.transform(F.coalesce(issues, F.array()),
                                       lambda i: _issue(i["severity"], i["code"], i["message"]))
    wrong = lambda issues: F.filter(issues, lambda i: i["severity"].isin(*ERRORS))
    unnamed = F.array(_issue(F.lit("ERROR"), F.lit(None).cast("string"), F.lit(None).cast("string")))
    refused = lambda bad, issues: F.when(bad & (F.size(wrong(issues)) == 0), unnamed).otherwise(wrong(issues))
    invalid = answer["status"] == "INVALID"
    found = (F.when((F.col("kind") == "feed") & F.ltrim(text).startswith("<"), wrong(xml))
             .when(F.col("kind") == "feed", wrong(_table_issues(text)))
             .when((F.col("kind") == "listing") & invalid, refused(invalid, named(answer["issues"])))
             .when(F.col("kind") == "inbound",
                   refused(answer["operationStatus"] == "FAILED", named(answer["operationProblems"]))))
    return (documents.where(F.col("kind").isin("feed", "listing", "inbound") & clean_text(text).isNotNull())
            .select("row_id", "kind", "instance_id", "file", F.posexplode(found).alias("nth", "issue"))
            .select("row_id", "kind", "instance_id", "file", "nth", "issue.*"))


def feed_error_import(spark: SparkSession, base: str) -> DataFrame:
    """Errors in all landed answers of the folder's ``landed_files``."""
    return response_errors(read_table(spark, base, "landed_files"))
