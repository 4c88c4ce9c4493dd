"""How likely a text is under a model of word classes learned from a corpus.

A word is drawn from its class, and the class from that of the word before.
Exchange clustering decides the classes: word after word moves to the class that
makes the corpus most likely. The most frequent words move alone, all others in
groups of one ending, so every word has a class and the classes fit into every
task. Words are counted over the whole corpus, however many there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.llm.storage import read_table
from mercatus.llm.words import NOT_SPACE, Words, find_words, mixed, slices
from mercatus.session import stored

CLASSES = 64
# words that choose their class alone, and groups of the others
SINGLE = 4096
GROUPS = 512
# words whose counts every task holds (4 MB); the others are joined
FREQUENT = 1 << 18
SWEEPS = 6
# weight of the class model beside single words, and how much is added to the counts of what follows a class
SHARE = 0.9
ADDED = 10
END = 0
ITEMS = 1 + SINGLE + GROUPS


def endings(words: Words) -> np.ndarray:
    """Group of each word by its last three bytes."""
    last = np.zeros(len(words.end), np.uint64)
    for back in (3, 2, 1):
        at = words.end - back
        byte = np.where(at >= words.start, words.data[np.maximum(at, 0)] if len(at) else 0, 0)
        last = last * np.uint64(256) + byte.astype(np.uint64)
    return (mixed(last) % np.uint64(GROUPS)).astype(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, ending, n) of every word, named by its hash."""
    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), NOT_SPACE)
                found, first, n = np.unique(words.hashes().view(np.int64), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(endings(words)[first]), pa.array(n)],
                                                 names=["word", "ending", "n"])

    return (docs.select("text").mapInArrow(count, "word long, ending long, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """Frequent words in order of their hashes, how often each occurs, and the item that chooses its class."""

    words: np.ndarray
    counts: np.ndarray
    items: np.ndarray

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, count and item of each word; the count is -1 where the word is not a frequent one."""
        hashes = words.hashes().view(np.int64)
        place = np.searchsorted(self.words, hashes)
        place[place == len(self.words)] = 0
        known = self.words[place] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        item = np.where(known, self.items[place], 0) if len(self.words) else np.zeros(len(hashes), np.int64)
        count = np.where(known, self.counts[place], -1) if len(self.words) else np.full(len(hashes), -1)
        return hashes, count, np.where(item, item, 1 + SINGLE + endings(words))


def frequent_words(counts: DataFrame) -> Vocabulary:
    """The ``FREQUENT`` most frequent words, of which the first ``SINGLE`` are items of their own."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n").toArrow()
    rank = np.arange(top.num_rows)
    order = np.argsort(top["word"].to_numpy())
    return Vocabulary(top["word"].to_numpy()[order], top["n"].to_numpy()[order],
                      np.where(rank < SINGLE, rank + 1, 0)[order])


def in_sequence(items: np.ndarray, words: Words) -> np.ndarray:
    """Items of all texts in a row, with an end before, between and after the texts."""
    return np.append(np.insert(items, words.first[:-1], END), END)


def item_pairs(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(left, right, n): how often two items stand side by side; at most ``ITEMS`` squared rows."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), NOT_SPACE)
                items = in_sequence(shared.value.look_up(words)[2], words)
                pair, n = np.unique(items[:-1] * ITEMS + items[1:], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])

    return (docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
            .select(F.floor(F.col("pair") / ITEMS).alias("left"), (F.col("pair") % ITEMS).alias("right"), "n"))


def neighbours(pairs: DataFrame, classes: np.ndarray) -> np.ndarray:
    """For each item, how often each class stands after it [0] and before it [1]."""
    shape = 2, ITEMS, CLASSES + 1

    def count(batches):
        total = np.zeros(shape, np.int64)
        for batch in batches:
            left, right, n = (c.to_numpy() for c in batch.columns)
            np.add.at(total[0], (left, classes[right]), n)
            np.add.at(total[1], (right, classes[left]), n)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], names=["place", "n"])

    # the sums have a bounded number of places
    found = pairs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(shape, np.int64)
    total.ravel()[found["place"].to_numpy()] = found["n"].to_numpy()
    return total


def x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def class_pairs(after: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other one."""
    total = np.zeros((CLASSES + 1, CLASSES + 1), np.int64)
    np.add.at(total, classes, after)
    return total


def likelihood(pairs: np.ndarray) -> float:
    """Log likelihood of the classes' sequence and of the words in them, but for what no exchange changes."""
    return x_log_x(pairs).sum() - x_log_x(pairs.sum(0)).sum() - x_log_x(pairs.sum(1)).sum()


def exchanged(around: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Move each item in turn to the class that makes its neighbours most likely, their own classes held."""
    classes = classes.copy()
    size = around[0].sum(1)
    sums = np.zeros((2, CLASSES + 1, CLASSES + 1))
    for side in (0, 1):
        np.add.at(sums[side], classes, around[side])
    total = np.bincount(classes, size, CLASSES + 1)
    for item in np.argsort(-size, kind="stable"):
        if item == END or not size[item]:
            continue
        own, n = around[:, item], size[item]
        sums[:, classes[item]] -= own
        total[classes[item]] -= n
        gain = (x_log_x(sums + own[:, None]) - x_log_x(sums)).sum((0, 2)) - 2 * (x_log_x(total + n) - x_log_x(total))
        classes[item] = np.argmax(gain[:CLASSES])
        sums[:, classes[item]] += own
        total[classes[item]] += n
    return classes


def cluster(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Class of each item, and how often classes follow each other. The end of a text has the last class for itself."""
    classes = np.arange(ITEMS) % CLASSES
    classes[END] = CLASSES
    best = None
    for _ in range(SWEEPS + 1):
        around = neighbours(pairs, classes)
        counts = class_pairs(around[0], classes)
        if best is None or likelihood(counts) > best[0]:
            best = likelihood(counts), classes, counts
        classes = exchanged(around, classes)
    return best[1:]


@dataclass
class ClassModel:
    """Everything a task needs to score a text, but for the counts of rare words.

    ``chance[a, b]`` is the probability that a word of class ``b`` with count 0
    follows class ``a``, and ``single`` that of such a word without regard to
    classes; each count adds as much again.
    """

    vocabulary: Vocabulary
    classes: np.ndarray
    chance: np.ndarray
    n_tokens: int
    n_texts: int
    single: float


def fit(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Learn a model from ``text``; also returns the counts of all words as (word, ending, n)."""
    counts = stored(word_counts(docs), "word-counts")
    vocabulary = frequent_words(counts)
    classes, pairs = cluster(stored(item_pairs(docs, vocabulary), "item-pairs"))
    # every text adds one end to the tokens
    n_texts = int(pairs[:, CLASSES].sum())
    distinct = np.zeros(CLASSES + 1)
    distinct[CLASSES] = n_texts > 0
    alone = vocabulary.items > 0
    np.add.at(distinct, classes[vocabulary.items[alone]], 1)
    names = docs.sparkSession.createDataFrame(pa.table({"word": pa.array(vocabulary.words[alone], pa.int64())}))
    groups = counts.join(F.broadcast(names), "word", "left_anti").groupBy("ending").count().toArrow()
    np.add.at(distinct, classes[1 + SINGLE + groups["ending"].to_numpy()], groups["count"].to_numpy())
    # what is added follows the classes' own frequency
    usual = (pairs.sum(0) + 1) / (pairs.sum() + CLASSES + 1)
    follows = (pairs + ADDED * usual) / (pairs.sum(1, keepdims=True) + ADDED)
    single = 1 / (pairs.sum() + distinct.sum() + 1)
    chance = SHARE * follows / (pairs.sum(0) + distinct + 1) + (1 - SHARE) * single
    return ClassModel(vocabulary, classes, chance, int(pairs.sum()), n_texts, single), counts


def score(docs: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row, and its other columns but ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    numbered = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("record"), "text")

    def measure(batches):
        model = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), NOT_SPACE)
                hashes, count, item = model.vocabulary.look_up(words)
                classes = model.classes[in_sequence(item, words)]
                # text i has the tokens from bounds[i] to bounds[i + 1], its end the last of them
                n = np.diff(words.first) + 1
                text = np.repeat(np.arange(len(n)), n)
                chance = np.bincount(text, np.log10(model.chance[classes[:-1], classes[1:]]), len(n))
                of = np.repeat(np.arange(len(n)), n - 1)
                frequent = count > 0
                logs = np.bincount(of[frequent], np.log10(count[frequent] + 1), len(n)) + np.log10(model.n_texts + 1)
                known = np.bincount(of[frequent], minlength=len(n)) + (model.n_texts > 0)
                # each rare word of a text once, with how often it stands there
                word, of = hashes[~frequent], of[~frequent]
                order = np.lexsort([word, of])
                word, of = word[order], of[order]
                new = np.ones(len(word), bool)
                new[1:] = (word[1:] != word[:-1]) | (of[1:] != of[:-1])
                times = np.diff(np.append(np.flatnonzero(new), len(word)))
                bounds = pa.array(np.searchsorted(of[new], np.arange(len(n) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("record"), pa.array(n), pa.array(known), pa.array(logs), pa.array(chance),
                     pa.ListArray.from_arrays(bounds, pa.array(word[new])),
                     pa.ListArray.from_arrays(bounds, pa.array(times))],
                    names=["record", "n_tokens", "n_known", "logs", "chance", "rare", "times"])

    record = numbered.schema["record"].dataType.simpleString()
    measured = stored(numbered.mapInArrow(measure, f"record {record}, n_tokens long, n_known long, logs double, "
                                          "chance double, rare array<long>, times array<long>")
                      .withColumn("row", F.monotonically_increasing_id()), "text-measures")
    rare = (measured.select("row", F.explode(F.arrays_zip("rare", "times")).alias("found"))
            .select("row", F.col("found.rare").alias("word"), "found.times")
            .join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.sum("times").alias("rare_known"),
                                F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs")))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return (measured.drop("rare", "times").join(rare, "row", "left")
            .select("record.*", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(model.n_tokens).cast("long").alias("train_tokens"),
                    (logs + F.col("n_tokens") * float(np.log10(model.single))).alias("base_score"),
                    (logs + F.col("chance")).alias("score")))


def text_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text by a model of the texts that are not ``held_out``.

    ``docs`` has doc_id and text; other columns are not read. ``score`` is the
    log10 probability of the text's words and its end, ``base_score`` the same by
    counts of single words plus one. ``n_known`` of the ``n_tokens`` occur in the
    ``train_tokens`` the model has seen. A null text is empty and has its end
    only. Repeated rows are learned from and scored again. If all texts are held
    out, no word is known, and all scores follow from the smoothing alone.
    """
    marked = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return score(marked, *fit(marked.where("NOT held_out")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document of ``documents`` by a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    return text_scores(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
