"""Slices of feeds and their cursors over small made-up rows."""

import datetime as dt

from mercatus.plans import incremental

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
ROW = "instance_id long, feed string, landed_at timestamp, rejected boolean, note string"


def ago(**span):
    return NOW - dt.timedelta(**span)


def notes(df):
    return sorted(r.note for r in df.collect())


def test_each_feed_has_its_own_reach(spark):
    rows = spark.createDataFrame([
        (1, "orders", ago(minutes=2), False, "too fresh"), (1, "orders", ago(minutes=3), False, "too fresh as well"),
        (1, "orders", ago(minutes=4), False, "o1"),
        (1, "orders", ago(hours=1, minutes=10), False, "o2"), (1, "orders", ago(hours=1, minutes=11), False, "seen"),
        (2, "orders", ago(days=30), False, "o3"), (2, "orders", ago(days=31), False, "beyond look-back"),
        (1, "settlements", ago(days=8), False, "s1"), (2, "settlements", ago(days=89), False, "s2"),
        (1, "feedback", ago(days=3), False, "f1"), (1, "feedback", ago(days=4), False, "seen too"),
        (3, "feedback", None, False, "no time"), (1, "feedback", NOW, False, "future")], ROW)
    cursors = spark.createDataFrame([(1, "orders", ago(hours=1)), (1, "settlements", ago(days=1)), (1, "feedback", ago(days=1)),
                                     # a cursor older than the look-back reaches no further
                                     (2, "orders", ago(days=300))], incremental.CURSOR_SCHEMA)
    assert notes(incremental.sliced(rows, cursors, "landed_at", NOW)) == ["f1", "o1", "o2", "o3", "s1", "s2"]


def test_cursors_advance_unless_held(spark):
    rows = spark.createDataFrame([
        (1, "orders", ago(days=2), True, ""), (1, "orders", ago(days=1), False, ""),
        (1, "settlements", ago(days=2), True, ""), (1, "settlements", ago(days=1), False, ""),
        (1, "feedback", ago(days=2), False, ""), (2, "feedback", ago(days=1), None, "")], ROW)
    cursors = spark.createDataFrame([(1, "settlements", ago(days=3)), (1, "feedback", ago(days=1)), (9, "orders", ago(days=5))],
                                    incremental.CURSOR_SCHEMA)
    plain = lambda t: t and t.replace(tzinfo=None)
    assert {(r.instance_id, r.feed): (r.cursor, r.rows, r.rejects) for r in incremental.advanced(rows, cursors).collect()} == {
        (1, "orders"): (plain(ago(days=1)), 2, 1), (1, "settlements"): (plain(ago(days=3)), 2, 1),
        (1, "feedback"): (plain(ago(days=1)), 1, 0), (2, "feedback"): (plain(ago(days=1)), 1, 0), (9, "orders"): (plain(ago(days=5)), 0, 0)}


def test_a_second_run_starts_where_the_first_ended(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    first = incremental.incremental_slice(spark, base, as_of=NOW)
    cursors = incremental.feed_cursors(spark, base, as_of=NOW).where("cursor IS NOT NULL")
    second = incremental.incremental_slice(spark, base, cursors.select("instance_id", "feed", "cursor"), NOW)
    free = second.where("cursor IS NOT NULL")
    assert 0 < free.count() <= first.count()
    assert free.where("landed_at < cursor - INTERVAL 7 DAYS").count() == 0
