"""Licence notices in texts, found by their rarest words.

Each notice template is indexed by its highest-IDF words, with their places in
it. A text's index words are looked up there; those that agree on where a
template would start give a candidate, which must also hold the template's key
phrases in place; they name family and version, so relatives aren't mixed up. Document frequencies are counted over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.llm.storage import read_table
from mercatus.session import stored

# licences named by family and version: label, name in words, version in words
VERSIONED = [
    ("apache-2.0", "apache license", "2 0"),
    ("gpl-2.0", "gnu general public license", "2"),
    ("gpl-3.0", "gnu general public license", "3"),
    ("lgpl-2.1", "gnu lesser general public license", "2 1"),
    ("lgpl-3.0", "gnu lesser general public license", "3"),
    ("agpl-3.0", "gnu affero general public license", "3"),
]
# label, notice, key phrases that must all stand in it
NOTICES = [
    ("mit", "released under the mit license", ("mit license",)),
    ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                  "and associated documentation files", ("free of charge to any person",)),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ("mozilla public license v 2 0",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", ("source and binary forms",)),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", ("with or without fee",)),
    ("cc-by-4.0", "licensed under cc by 4 0", ("cc by 4 0",)),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", ("cc by sa 4 0",)),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", ("cc by nc 4 0",)),
    ("unlicense", "this is free and unencumbered software released into the public domain", ("unencumbered software",)),
    *[(label, f"licensed under the {name} version {version}", (f"{name} version {version}",))
      for label, name, version in VERSIONED],
    # the header that its authors advise for each file
    *[(label, f"under the terms of the {name} as published by the free software foundation either version {version} of the license",
       (name, f"version {version} of the license")) for label, name, version in VERSIONED if name.startswith("gnu")],
]
# words that alone say which licence is meant, each counted wherever it stands
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
INDEX_WORDS = 3
AGREEING = 2

BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def notice_words(text: Column) -> Column:
    """Words of letters and digits with A to Z in lower case; a null text has none."""
    # two characters beyond ASCII have lower-case forms within it
    odd = text.contains("K") | text.contains("İ")
    low = F.when(odd, F.translate(text, CAPITALS, CAPITALS.lower())).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(low, F.lit("")), BREAKS), "")


def phrase_measures(words: Column) -> list[Column]:
    """n_base, first_word, last_word and base_labels: where the phrases stand among the words."""
    # two spaces between words, so that neighbouring phrases don't share one
    joined = F.concat(F.lit(" "), F.array_join(words, "  "), F.lit(" "))

    def places(phrase: str) -> tuple[Column, Column, Column]:
        sought = " " + phrase.replace(" ", "  ") + " "
        n = (F.length(joined) - F.length(F.replace(joined, F.lit(sought), F.lit("")))) / len(sought)
        before = F.substring_index(joined, sought, 1)
        after = F.substring_index(joined, sought, -1)
        count = lambda part: F.size(F.array_remove(F.split(part, " +"), ""))
        return (n.cast("long"), F.when(n > 0, count(before)),
                F.when(n > 0, F.size(words) - count(after) - len(phrase.split())))

    found = {label: places(phrase) for label, phrase in PHRASES.items()}
    labels = F.array_compact(F.array(*[F.when(n > 0, F.lit(label)) for label, (n, _, _) in found.items()]))
    return [sum((n for n, _, _ in found.values()), F.lit(0)).cast("long").alias("n_base"),
            F.least(*[first for _, first, _ in found.values()]).cast("long").alias("first_word"),
            F.greatest(*[last for _, _, last in found.values()]).cast("long").alias("last_word"),
            labels.alias("base_labels")]


def notice_index(spark: SparkSession, texts: DataFrame, notices: list[tuple[str, str, tuple[str, ...]]]) -> DataFrame:
    """(word, label, place, notice, phrases): the words of each notice that are rarest in the corpus.

    ``texts`` has an array of words per document, each word of which counts once.
    """
    templates = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("label"), F.split(F.lit(notice), " ").alias("notice"),
                 F.array(*map(F.lit, phrases)).alias("phrases")) for label, notice, phrases in notices])))
    known = sorted({w for _, notice, _ in notices for w in notice.split()})
    frequency = (texts.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, known)))).alias("word"))
                 .groupBy("word").agg(F.count("*").alias("n_docs")))
    placed = templates.select("label", "notice", "phrases", F.posexplode("notice").alias("place", "word"))
    rarest = (placed.join(frequency, "word", "left").fillna(0, ["n_docs"]).groupBy("notice")
              .agg(F.slice(F.sort_array(F.collect_set(F.struct("n_docs", "word"))), 1, INDEX_WORDS).alias("rare"))
              .select("notice", F.explode("rare.word").alias("word")))
    return placed.join(rarest, ["notice", "word"])


def notices_in(docs: DataFrame, notices: list[tuple[str, str, tuple[str, ...]]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Documents numbered by ``row`` with their phrase measures, and the notices found in them.

    Notices are (row, label, start, score); the score is the share of the
    notice's words that stand in their places. A text may open in the middle of
    a notice, as licence titles do; ``start`` is negative then. Null and empty
    texts have no words. Columns other than doc_id and text are not read.
    """
    notices = notices or NOTICES
    spark = docs.sparkSession
    texts = docs.select("doc_id", notice_words(F.col("text")).alias("words"))
    # a few rows for each notice
    index = stored(notice_index(spark, texts, notices), "licence-index")
    rare = sorted({r.word for r in index.select("word").distinct().collect()})
    rare = F.array(*map(F.lit, rare)).cast("array<string>")
    reach = max(len(n.split()) for _, n, _ in notices)
    # only texts with index words are searched for their places
    near = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda x: F.array_contains(rare, x["word"]))
    near = F.transform(near, lambda x: F.struct(
        x["word"].alias("word"), x["at"].alias("at"), F.least(x["at"], F.lit(reach)).alias("before"),
        F.slice("words", F.greatest(x["at"] - reach, F.lit(0)) + 1, 2 * reach).alias("around")))
    phrase = F.array_join(F.col("words"), " ")
    some = F.lit(False)
    for text in PHRASES.values():
        some = some | phrase.contains(text)
    measures = phrase_measures(F.col("words"))
    empty = [F.lit(0).cast("long"), F.lit(None).cast("long"), F.lit(None).cast("long"), F.array().cast("array<string>")]
    names = ["n_base", "first_word", "last_word", "base_labels"]
    found = stored(texts.withColumn("some", some).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.size("words").cast("long").alias("n_words"),
        *[F.when(F.col("some"), m).otherwise(e).alias(n) for m, e, n in zip(measures, empty, names)],
        F.when(F.arrays_overlap("words", rare), near).alias("near")), "licence-words")
    lined = (found.where("near IS NOT NULL").select("row", F.inline("near")).join(F.broadcast(index), "word")
             .withColumn("start", F.col("at") - F.col("place"))
             # nulls stand for the notice's words before the text
             .withColumn("missing", F.greatest(-F.col("start"), F.lit(0)))
             .withColumn("text", F.expr("concat(array_repeat(cast(null AS string), missing), slice("
                                        "around, before - place + missing + 1, size(notice) - missing))")))
    score = F.size(F.filter(F.arrays_zip("text", "notice"), lambda x: x["text"] == x["notice"])) / F.size("notice")
    standing = F.concat(F.lit(" "), F.array_join("text", " "), F.lit(" "))
    hits = (lined.groupBy("row", "label", "notice", "start")
            .agg(F.count_distinct("word").alias("agreeing"), F.first("phrases").alias("phrases"),
                 F.first("text").alias("text"), F.max(score).alias("score"))
            .where((F.col("agreeing") >= AGREEING)
                   & F.forall("phrases", lambda p: standing.contains(F.concat(F.lit(" "), p, F.lit(" ")))))
            # notices of one licence may agree on a place
            .groupBy("row", "label", "start").agg(F.max("score").alias("score")))
    return found.drop("near"), hits.select("row", "label", "start", "score")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found, notices = notices_in(read_table(spark, folder, "documents"))
    best = notices.groupBy("row").agg(F.collect_set("label").alias("more"), F.max("score").alias("score"))
    labels = F.array_distinct(F.concat("base_labels", F.coalesce("more", F.array().cast("array<string>"))))
    return (found.join(best, "row", "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word",
                    F.array_join(F.sort_array("base_labels"), ",").alias("base_labels"),
                    F.array_join(F.sort_array(labels), ",").alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
