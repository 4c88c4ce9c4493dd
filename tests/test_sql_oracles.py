"""Queries compared with SQL statements of what they compute, run in DuckDB over the same tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from mercatus.plans import apilog as A
from mercatus.plans import inventory as INV
from mercatus.plans import reports as R


def _duck(base, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _compare(spark_df, cols, rows):
    got = sorted(tuple(_norm(r[c]) for c in cols) for r in spark_df.collect())
    want = sorted(tuple(_norm(v) for v in row) for row in rows)
    assert got == want


def test_book_stock_matches_sql(spark, base):
    cols, rows = _duck(base, INV.BOOK_STOCK_SQL, ["stock_moves"])
    _compare(INV.stock_balances(spark, base), cols, rows)


def test_newest_calls_match_sql(spark, base):
    cols, rows = _duck(base, A.NEWEST_CALLS_SQL, ["api_calls"])
    _compare(A.recent_activity(spark, base), cols, rows)


def test_daily_api_counts_match_sql(spark, base):
    cols, rows = _duck(base, A.DAILY_API_COUNTS_SQL, ["api_calls"])
    _compare(A.api_metrics(spark, base).select(*cols), cols, rows)


def test_feedback_ratings_match_sql(spark, base):
    cols, rows = _duck(base, R.FEEDBACK_RATINGS_SQL, ["fba_report_rows"])
    _compare(R.rating_summary(spark, base), cols, rows)

