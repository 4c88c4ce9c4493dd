import datetime as dt
import random

from pyspark.sql import functions as F

from mercatus.plans import return_reasons as RR

# Made-up return comments for the test, in several languages and scripts.
PHRASES = {
    "DEFECTIVE": ["arrived broken", "does not turn on", "kaputt angekommen", "لا يعمل", "stopped working after a day"],
    "MISSING_PARTS": ["cable missing", "no charger included", "Teile fehlen", "piece manquante", "missing screws"],
    "FOUND_BETTER_PRICE": ["cheaper elsewhere", "found a better deal", "woanders billiger", "moins cher ailleurs"],
}


def _rows(n, seed, start):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        reason = rnd.choice(sorted(PHRASES))
        comment = rnd.choice(PHRASES[reason])
        comment = rnd.choice([comment, comment.upper(), f"  {comment} 👍 ", f"{comment}!!"])
        out.append((f"{start}-{i}", dt.datetime(2025, 6, 1) if start == "train" else dt.datetime(2026, 2, 1),
                    f" {reason} ", comment))
    return out


def test_held_out_accuracy_beats_majority(spark):
    df = spark.createDataFrame(_rows(120, 1, "train") + _rows(60, 2, "test"),
                               "return_key string, returned_at timestamp, reason string, comments string")
    labelled = RR.labelled_returns(df)
    cut = F.lit("2026-01-01").cast("timestamp")
    model = RR.fit_reason_model(labelled.where(F.col("returned_at") < cut))
    test = labelled.where(F.col("returned_at") >= cut)
    pred = RR.predict_reasons(model, test).join(test.select("return_key", "reason"), "return_key")
    n = pred.count()
    acc = pred.where(F.col("reason") == F.col("predicted_reason")).count() / n
    majority = test.groupBy("reason").count().agg(F.max("count")).first()[0] / n
    assert acc >= 0.5 and acc >= majority + 0.2
    assert {r[0] for r in pred.select("predicted_reason").distinct().collect()} <= set(PHRASES)


def test_case_and_spaces_do_not_change_prediction(spark):
    df = spark.createDataFrame(_rows(90, 3, "train"),
                               "return_key string, returned_at timestamp, reason string, comments string")
    model = RR.fit_reason_model(RR.labelled_returns(df))
    probe = spark.createDataFrame([("a", dt.datetime(2026, 2, 1), "X", "cable missing"),
                                   ("b", dt.datetime(2026, 2, 1), "X", "  CABLE MISSING  ")],
                                  "return_key string, returned_at timestamp, reason string, comments string")
    got = {r["return_key"]: r["predicted_reason"] for r in RR.predict_reasons(model, RR.labelled_returns(probe)).collect()}
    assert got["a"] == got["b"] == "MISSING_PARTS"
