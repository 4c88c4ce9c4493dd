"""Phrases whose words stand together more often than chance.

Every slice of the corpus becomes an index over word numbers. Its intervals hold
the places where a phrase begins; looking up the words before them extends all
phrases by one word at a time, up to the longest. The counts of all slices are
summed. Phrases are only sought where all words, pairs and triples in them are
frequent in the whole corpus, as no other phrase can be. Hashes, counted before,
tell which are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.llm.storage import read_table
from mercatus.llm.words import BYTES, Words, byte_class, find_words, grams, slices
from mercatus.session import stored

LEAST = 100
LONGEST = 5
TOP = 2000
SHARD_BYTES = 1 << 20
# short phrases are first counted by hashes of this many bits; those that share one cost time only
KEY_BITS = 40
# frequent ones are marked in a bitmap of this many bits (8 MB); further ones that share a bit cost time only
FILTER_BITS = 26
UNKNOWN = "und"
# beyond so many, the word totals of languages are no longer sent to every task
MANY_LANGUAGES = 10_000
SPACE = pa.scalar(" ", pa.large_string())

ENDS = np.isin(BYTES, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
PHRASE_WORD = byte_class(lambda b: b not in (0x20, 0x09)) & ~ENDS


class PhraseIndex:
    """Backward search over the words of a text: the places of all phrases of one length, grouped by phrase.

    ``words`` are numbers from 0, and ``follows`` tells which stand in one piece
    with the word before. Places of a phrase form an interval of ``places``.
    """

    def __init__(self, words: np.ndarray, follows: np.ndarray, places: np.ndarray):
        self.words, self.follows = words.astype(np.uint64), follows
        self.size = 0
        self._sort(places, np.zeros(len(places), np.int64))

    def _sort(self, places: np.ndarray, rest: np.ndarray) -> None:
        """Order places by their word, those of one word as before; ``rest`` numbers the phrase after it."""
        order = np.sort((self.words[places] << np.uint64(32)) | np.arange(len(places), dtype=np.uint64))
        order = (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.places, rest = places[order], rest[order]
        word = self.words[self.places]
        new = np.ones(len(order), bool)
        new[1:] = (word[1:] != word[:-1]) | (rest[1:] != rest[:-1])
        self.bounds = np.append(np.flatnonzero(new), len(order))
        self.size += 1

    def extend(self) -> None:
        """Put the word before each place in front of its phrase."""
        phrase = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        inside = self.follows[self.places]
        self._sort(self.places[inside] - 1, phrase[inside])

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """One place of each phrase, and how often it occurs."""
        return self.places[self.bounds[:-1]], np.diff(self.bounds)


def frequent_keys(docs: DataFrame, least: int, sizes: range, frequent: np.ndarray | None = None) -> DataFrame:
    """Short hashes of all phrases of these sizes that may occur ``least`` times.

    Most phrases of a corpus are rare, and as numbers they take a fraction of the
    room of their texts in the shuffle. Languages are counted together. With
    ``frequent``, a bitmap of hashes, phrases that hold another pair are left out.
    """
    shared = None if frequent is None else docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                words, follows = phrase_words(part.column("text"))
                hashes = words.hashes()
                if shared is not None:
                    follows[1:] &= marked(shared.value, grams(hashes, 2)[:-1])
                whole, found = np.ones(len(hashes), bool), []
                for size in range(1, sizes[-1] + 1):
                    if size > 1:
                        whole = whole[:-1] & follows[size - 1:]
                    if size in sizes:
                        found.append(grams(hashes, size)[:len(whole)][whole])
                keys, n = np.unique(np.concatenate(found) & np.uint64((1 << KEY_BITS) - 1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n)], names=["key", "n"])
            # Spark's own memory needs the room
            pa.default_memory_pool().release_unused()

    return (docs.select("text").mapInArrow(count, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key"))


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """Packed bitmap of the last bits of hashes."""
    bit = F.col("key") % (1 << FILTER_BITS)
    parts = (keys.groupBy(F.shiftright(bit, 15).alias("part"))
             .agg(F.bitmap_construct_agg(bit % (1 << 15)).alias("bits")).collect())
    packed = np.zeros((1 << (FILTER_BITS - 15), 1 << 12), np.uint8)
    for part in parts:
        packed[part.part] = np.frombuffer(part.bits, np.uint8)
    return packed.ravel()


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set."""
    bit = (hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def phrase_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of all texts, and which of them stand in one piece with the word before."""
    words = find_words(texts, PHRASE_WORD)
    ends = np.cumsum(ENDS[words.data], dtype=np.int32)[words.start]
    follows = np.zeros(len(ends), bool)
    follows[1:] = ends[1:] == ends[:-1]
    follows[words.first[:-1][np.diff(words.first) > 0]] = False
    return words, follows


def phrase_counts(docs: DataFrame, longest: int, frequent: np.ndarray) -> DataFrame:
    """(lang, size, phrase, n) of phrases of up to ``longest`` words; size 0 counts all words of a language.

    Phrases with a word, pair or triple that isn't in ``frequent``, a bitmap of hashes, are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches):
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                for lang in pc.unique(part.column("lang")):
                    texts = part.column("text").filter(pc.equal(part.column("lang"), lang))
                    yield from counted(lang.as_py(), texts)
            pa.default_memory_pool().release_unused()

    def counted(lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        words, follows = phrase_words(texts)
        if not len(words.start):
            return
        yield rows(lang, 0, pa.array([""]), np.array([len(words.start)]))
        hashes = words.hashes()
        known = lambda size: marked(shared.value, grams(hashes, size))
        follows[1:] &= known(2)[:-1]
        coded = words.strings().dictionary_encode()
        number = coded.indices.to_numpy()
        index = PhraseIndex(number, follows, np.flatnonzero(known(1)))
        while len(index.places):
            at, n = index.phrases()
            yield rows(lang, index.size, pc.binary_join_element_wise(
                *[coded.dictionary.take(pa.array(number[at + i])) for i in range(index.size)], SPACE), n)
            if index.size == longest:
                break
            if index.size == 2:
                # from here on, the word before a place begins a triple
                index.follows[1:-1] &= known(3)[:-2]
            index.extend()

    def rows(lang: str, size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([lang]).take(pa.array(np.zeros(len(n), np.int32))), pa.array(np.full(len(n), size, np.int32)),
             phrases.cast(pa.string()), pa.array(n)], names=["lang", "size", "phrase", "n"])

    return (docs.select(F.coalesce(docs["lang"].cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")
            .mapInArrow(count, "lang string, size int, phrase string, n long")
            .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """Counts of all phrases of up to ``longest`` words that occur ``least`` times in their language, and of all words."""
    frequent = key_bitmap(frequent_keys(docs, least, range(1, 3)))
    if longest > 2:
        frequent |= key_bitmap(frequent_keys(docs, least, range(3, 4), frequent))
    found = phrase_counts(docs, longest, frequent)
    return stored(found.where((F.col("n") >= least) | (F.col("size") == 0)), "phrases")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would meet by chance.

    ``docs`` has text and lang; other columns are not read. A null text is
    empty, a null lang is ``und``, repeated rows count again. A phrase of two
    words or more is cut where its parts are most likely to meet: ``l`` and ``r``
    count these, ``a`` the phrase and ``n`` all words. Phrases that only occur
    inside a longer one are left out. Ties go to the phrase that occurs more
    often, then to the first in byte order.
    """
    found = frequent_phrases(docs, least, longest)
    phrases = found.where("size >= 2")
    part = lambda words: F.expr(f"substring_index(phrase, ' ', {words})")
    longer = (phrases.where("size >= 3").select("lang", "n", F.explode(F.array(part("size - 1"), part("1 - size"))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    whole = (phrases.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n")
             .select("lang", "phrase", "size", F.col("n").alias("a")))
    counted = found.select("lang", "phrase", "n")
    totals = found.where("size = 0").select("lang", "n")
    cuts = (whole.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
            .withColumn("left", part("k")).withColumn("right", part("k - size"))
            .join(counted.toDF("lang", "left", "l"), ["lang", "left"])
            .join(counted.toDF("lang", "right", "r"), ["lang", "right"])
            .join(F.broadcast(totals) if totals.count() <= MANY_LANGUAGES else totals, "lang"))
    # products of counts need more than 64 bits
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    scored = (cuts.withColumn("met", exact("a") * exact("n") * F.lit(1000).cast("decimal(4,0)"))
              .withColumn("chance", exact("l") * exact("r")).withColumn("score", F.expr("met div chance"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
