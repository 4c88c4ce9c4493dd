"""Conversation trees, collocations and class models against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from invented import prose
from mercatus.llm import class_model, collocations, conversation_tree

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TURNS = "conv_id long, turn long, role string, text string, n_convs string"


def same(got, want):
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def tree(conversations):
    members, ends, children, below = defaultdict(list), defaultdict(list), defaultdict(set), {}
    for conv, turns in conversations.items():
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    for node in sorted(members, key=len, reverse=True):
        last = len(node[-1][1].encode()) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1,
                       sum(below[c][1] for c in children[node]) + (len(members[node]) - 1) * last)
    return [(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *below[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
            for node, m in members.items()]


@pytest.mark.parametrize("partitions", [1, 7])
def test_opening_tree(spark, monkeypatch, partitions):
    """Made-up turns from few texts, so that many conversations open alike; one is long, many are equal."""
    monkeypatch.setattr(conversation_tree, "LISTED", 3)
    rng = random.Random(3)
    talks = {i: tuple((rng.choice("ua"), rng.choice(["", "hello", "né"])) for _ in range(rng.randrange(6)))
             for i in range(-5, 150)}
    talks |= {i: (("u", "same"),) * 3 for i in range(200, 260)} | {300: (("a", "on"),) * 90, 301: (("a", "on"),) * 60}
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "u", "nobody's", "x")], TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        same(conversation_tree.opening_tree(turns, ids).collect(), tree(talks))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_opening_tree_of_nothing(spark):
    assert conversation_tree.opening_tree(spark.createDataFrame([], TURNS)).count() == 0


def strongest(rows, least, longest, top):
    counts, total, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOW)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= count[p[i:j]]}
        scored = []
        for p in often.keys() - inside:
            score, _, left, right = min((1000 * often[p] * total[lang] // (count[p[:k]] * count[p[k:]]), k, count[p[:k]],
                                         count[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -often[p], " ".join(p).encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return found


def test_collocations(spark, docs, rows):
    same(collocations.collocations(docs, least=3, top=40).collect(), strongest([(r[1], r[2]) for r in rows], 3, 5, 40))


def test_collocations_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 200)
    texts = [("a b a b a b. a b\tc! \0 x, x", None)] * 3 + [("A  B c", "en"), (None, "en"), ("...", "de"), ("é à\né à", "fr")]
    texts += [(prose(i, 60), lang) for i in range(5) for lang in ("en", "fr")]
    docs = spark.createDataFrame(texts, "text string, lang string")
    for longest in (2, 4):
        same(collocations.collocations(docs, 2, longest, 1000).collect(), strongest(texts, 2, longest, 1000))
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_texts_of_rare_phrases_are_not_counted(spark):
    """Every pair of 'x y z w' is frequent, but none of its triples."""
    texts = ["x y", "y z", "z w", "one two three", None, ""] * 2 + ["x y z w", "one rare two"]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    short = collocations.key_bitmap(collocations.frequent_keys(docs, 2, range(1, 3)))
    triples = collocations.key_bitmap(collocations.frequent_keys(docs, 2, range(3, 4), short))
    got = {(r.phrase, r.n) for r in collocations.phrase_counts(docs, 5, short | triples).collect()}
    assert got == {("", 25), ("x", 3), ("y", 5), ("z", 5), ("w", 3), ("one", 3), ("two", 3), ("three", 2), ("x y", 3),
                   ("y z", 3), ("z w", 3), ("one two", 2), ("two three", 2), ("one two three", 2)}


def test_products_beyond_64_bits(spark):
    """The score divides products of decimals without rounding."""
    a, n, left, right = 999_999_999_937, 10**14 + 7, 10**12 + 39, 999_999_999_989
    row = spark.range(1).select(*[F.lit(v).cast("decimal(18,0)").alias(c) for c, v in zip("anlr", (a, n, left, right))])
    assert row.selectExpr("(a * n * 1000BD) div (l * r)").first()[0] == 1000 * a * n // (left * right)


def test_text_scores(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT", 20)
    held_out = F.col("doc_id") % 4 == 1
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").translate(LOW)) + [None] for r in rows]
    out = [r[0] is not None and r[0] % 4 == 1 for r in rows]
    counts = Counter(t for words, o in zip(tokens, out) if not o for t in words)
    total = sum(counts.values())
    want = [(r[0], o, len(t), sum(counts[w] > 0 for w in t), total,
             round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), 4))
            for r, t, o in zip(rows, tokens, out)]
    got = class_model.text_scores(docs, held_out).collect()
    same([(*r[:5], round(r[5], 4)) for r in got], want)


def test_classes_make_held_out_texts_likelier(spark):
    """Made-up sentences in which two kinds of words take turns, which single words can't tell."""
    rng = random.Random(1)
    kinds = [[f"{a}{i}" for i in range(30)] for a in ("noun", "verb")]
    texts = [(i, " ".join(rng.choice(kinds[j % 2]) for j in range(60))) for i in range(1000)]
    scores = class_model.text_scores(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 5 == 0)
    n, base, score = scores.where("held_out").agg(F.sum("n_tokens"), F.sum("base_score"), F.sum("score")).first()
    # knowing the kind of the next word doubles its probability
    assert (score - base) / n > 0.8 * math.log10(2)


def test_nothing_to_learn_from(spark):
    texts = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    rows = class_model.text_scores(texts, F.lit(True)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert all(r.score < 0 for r in rows)
