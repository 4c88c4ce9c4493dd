"""Operators that learn, measured on rows they were not fitted on."""

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from invented import prose
from mercatus.llm import importance, language_id, secrets

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
STOCK = {"en": "the water house people through little before great answer thought",
         "de": "zwischen straße arbeit nicht schule menschen freund wieder mädchen woche",
         "es": "siempre mañana trabajo pueblo ciudad nunca tiempo mientras señor noche"}


def test_language_is_learned(spark):
    rows = [(i, prose(i, 30, STOCK[lang]), lang) for i, lang in enumerate(list(STOCK) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    fitted = language_id.fit(docs.where("doc_id < 45"), MODEL)
    odd = spark.createDataFrame([(-1, None), (-2, "123 !"), (-3, "w" * 3000), (-4, "漢字")], "doc_id long, text string")
    found = language_id.predict(docs.where("doc_id >= 45").select("doc_id", "text").union(odd), *fitted, MODEL).collect()
    got = {r.doc_id: r for r in found}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[45:])
    assert all(0 <= r.score <= 1 for r in found)
    assert [got[-1].lang_pred, got[-2].lang_pred] == ["und", "und"] and got[-3].lang_pred in STOCK
    nothing = language_id.fit(docs.limit(0), MODEL)
    assert {r.lang_pred for r in language_id.predict(docs, *nothing, MODEL).collect()} == {"und"}


def test_few_documents_are_ranked_for_the_language_sample(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 30, "de").otherwise("en").alias("lang"))
    found = language_id.lowest_hashes(docs, 500).collect()
    hashes = {lang: sorted(r.hash for r in docs.where(F.col("lang") == lang).select(F.xxhash64("doc_id").alias("hash"))
                           .collect()) for lang in ("de", "en")}
    got = {lang: sorted(r.hash for r in found if r.lang == lang) for lang in hashes}
    assert got["de"] == hashes["de"] and 500 <= len(got["en"]) < 700
    assert got["en"] == hashes["en"][:len(got["en"])]


def test_resampling_keeps_what_resembles_the_target(spark):
    junk = lambda i: " ".join(w + "%%" for w in prose(i, 60).split())
    rows = [(i, prose(i, 60) if i % 4 else junk(i)) for i in range(400)] + [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i in range(200) if i % 4], "doc_id long")
    kept = {r.doc_id for r in importance.resample(docs, good).where("kept").collect()}
    assert not kept & {i for i in range(200, 400) if i % 4 == 0} and not kept & {1000, 1001}
    assert len(kept & {i for i in range(200, 400) if i % 4}) > 140
    assert importance.resample(docs.limit(0), good).count() == 0


def test_resampling_leaves_out_long_texts_with_a_few_insults(spark):
    # the insult is made up for the test and has many endings
    insult = lambda i: " ".join(f"{prose(3 * i + k, 60)} grolm{'aeiou'[k]}{i % 7}" for k in range(3))
    rows = [(i, prose(3 * i, 180) if i % 4 else insult(i)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i in range(400) if i % 4], "doc_id long")
    kept = {r.doc_id for r in importance.resample(docs, good).where("kept").collect()}
    assert not [i for i in kept if i % 4 == 0]
    assert len([i for i in kept if i >= 400]) > 135


def test_kth_largest(spark):
    values = [random.Random(1).gauss(0, 1) for _ in range(3000)] + [0.5] * 20
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 700, 3020):
        assert importance.kth_largest(rows, "v", k) == sorted(values, reverse=True)[k - 1]


def test_secrets_are_replaced_and_prose_is_left(spark):
    # all credentials here are made up for the test
    rng = random.Random(3)
    digest = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f'{prose(i, 20)} token = "{digest(40)}" incomprehensibilities {prose(-i, 5)}', "a/b.py", 0)
            for i in range(40)]
    rows += [(100, None, "x", 0), (101, "", None, 0), (102, "counterrevolutionaries internationalization", "x", 43)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    clean = {r.doc_id: r for r in secrets.without_secrets(docs).collect()}
    assert len(clean) == len(rows)
    for i, text, *_ in rows[:40]:
        left, right = text.split('"')[0], text.split('"')[2]
        assert clean[i].text == f'{left}"[secret]"{right}' and clean[i].n_chars == len(clean[i].text)
    assert clean[100].text is None and clean[102].text == rows[-1][1]
    found = secrets.findings(docs).where("nth = 0 AND doc_id < 40").collect()
    assert all(rows[r.doc_id][1][r.start:].startswith(r.candidate) for r in found)
    assert secrets.without_secrets(docs.limit(0)).count() == 0


def test_keys_in_an_issuers_format_are_secrets_whatever_the_forest_learned(spark):
    # all credentials here are made up for the test
    schema = "doc_id long, text string, source string"
    rng = random.Random(5)
    pick = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    capitals, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    words = secrets.dictionary(spark)
    serial = [(i, f"part {pick(capitals + digits, 20)} of", "x") for i in range(60)]
    named = [(100 + i, f"password = {pick(digits + 'abcdef', 40)} end", "x") for i in range(60)]
    found = secrets.findings(spark.createDataFrame(serial + named, schema))
    labelled = secrets.with_features(found.withColumn("finding", F.monotonically_increasing_id()), words).withColumn(
        "label", (F.col("doc_id") >= 100).cast("double"))
    docs = spark.createDataFrame([(1, f"part AKIA{pick(capitals, 16)} of", "x"), (2, serial[0][1], "x"),
                                  (3, f"part: AKIA{pick(capitals, 16)}.", "x")], schema)
    got = {r.doc_id: r.probability for r in secrets.judged_findings(docs, words, labelled).collect()}
    assert got[1] == got[3] == 1.0 and got[2] < secrets.LIKELY


def test_rare_formats_are_in_the_training_sample(spark):
    # all credentials here are made up for the test
    rows = [(i, f"{i:040x}", 1.0) for i in range(300)] + [(300 + i, f"AKIA{i:016}", 1.0) for i in range(2)]
    rows += [(400 + i, "sk_live_" + f"{i:016}", 1.0) for i in range(100)] + [(600 + i, "word", 0.0) for i in range(9)]
    labelled = spark.createDataFrame([*rows, (700, "unknown", None)], "finding long, candidate string, label double")
    got = Counter(r.candidate[:4] if r.finding >= 300 else "" for r in secrets.training_sample(labelled, 12).collect())
    assert got == {"": 5, "AKIA": 2, "sk_l": 5, "word": 9}


def test_quoted_values_are_found_whole(spark):
    """Made-up passwords with punctuation."""
    texts = ['password = "p@ss!Word#2024x"', "token: 'Tr0ub4dor&3xyz'", 'he said: "no secret words" and left']
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {(r.doc_id, r.candidate) for r in secrets.findings(docs).collect()}
    assert got == {(0, "p@ss!Word#2024x"), (1, "Tr0ub4dor&3xyz")}
