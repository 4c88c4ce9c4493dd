"""Language of a text from the probabilities of its word pieces.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut the word
into pieces, computed by a forward pass over its characters. A text's is the
product over its words.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.llm.storage import read_table
from mercatus.llm.words import FACTOR, mixed, slices

# labelled documents a language's model is fitted on, chosen by a hash of their ids
SAMPLE_PER_LANGUAGE = 2000
HASH_RANGE_BITS = 8
UNKNOWN = "und"
LONGEST = 12
WORD_START = "▁"
SMOOTHING = 0.1


@cache
def vocabulary(model: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the vocabulary's lower-case pieces of letters, and their lengths."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model)
    texts = {pieces.id_to_piece(i).lower() for i in range(pieces.vocab_size()) if not pieces.is_byte(i)}
    texts = [t for t in texts if t.replace(WORD_START, "", 1).isalpha() and len(t) <= LONGEST]
    hashes = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        value = 0
        for c in text:
            value = (value * FACTOR + ord(c)) % (1 << 64)
        hashes[i] = value
    order = np.argsort(hashes)
    return hashes[order], np.array([len(t) for t in texts])[order]


def letter_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Runs of letters in lower case: number of the distinct word at each place, distinct words, n + 1 text bounds."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL]+", " ")
    lists = pc.utf8_split_whitespace(letters)
    words = lists.flatten()
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(filled)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    coded = words.filter(pa.array(filled)).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary, bounds


class Ends:
    """The pieces that end at each character of many words, one character position after another.

    Words are sorted from the longest, so that those still running come first.
    """

    def __init__(self, words: pa.Array, known: np.ndarray):
        texts = [WORD_START + w for w in words.to_pylist()]
        length = np.array([len(t) for t in texts])
        self.order = np.argsort(-length, kind="stable")
        self.length = length[self.order]
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.start = (np.cumsum(length) - length)[self.order]
        self.known = known

    def __iter__(self):
        """Yield (position, running words, [(piece length, words, pieces)])."""
        tails = np.zeros((LONGEST + 1, len(self.length)), np.uint64)
        for at in range(int(self.length[0]) if len(self.length) else 0):
            running = int(np.searchsorted(-self.length, -at))
            code = self.codes[self.start[:running] + at]
            found = []
            for size in range(min(LONGEST, at + 1), 0, -1):
                tails[size, :running] = tails[size - 1, :running] * np.uint64(FACTOR) + code
                place = np.searchsorted(self.known, tails[size, :running])
                place[place == len(self.known)] = 0
                hit = np.flatnonzero(self.known[place] == tails[size, :running])
                found.append((size, hit, place[hit]))
            yield at, running, found


def word_scores(words: pa.Array, known: np.ndarray, chance: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, summed over all segmentations.

    ``chance`` has a row for each piece; ``missing`` is the probability of a
    character that is no piece.
    """
    n, languages = len(words), chance.shape[1]
    forward = np.zeros((LONGEST + 1, n, languages))
    forward[0] = 1
    scale, out = np.zeros(n), np.zeros((n, languages))
    ends = Ends(words, known)
    for at, running, found in ends:
        here = forward[(at + 1) % (LONGEST + 1)]
        here[:running] = forward[at % (LONGEST + 1), :running] * missing
        for size, hit, piece in found:
            here[hit] += forward[(at + 1 - size) % (LONGEST + 1), hit] * chance[piece]
        done = int(np.searchsorted(-ends.length, -at - 1))
        out[done:running] = np.log(here[done:running]) + scale[done:running, None]
        if at % LONGEST == LONGEST - 1:
            top = here[:done].max(axis=1)
            forward[:, :done] /= top[:, None]
            scale[:done] += np.log(top)
    scores = np.empty_like(out)
    scores[ends.order] = out
    return scores


def piece_counts(docs: DataFrame, model: str) -> DataFrame:
    """How often each vocabulary piece occurs in the texts of each language: (lang, piece, n)."""
    def count(batches):
        known, _ = vocabulary(model)
        for batch in batches:
            for part in slices(batch, "text"):
                index, words, bounds = letter_words(part.column("text"))
                langs = part.column("lang").dictionary_encode()
                each = np.repeat(langs.indices.to_numpy(), np.diff(bounds))
                ends = Ends(words, known)
                for k, lang in enumerate(langs.dictionary.to_pylist()):
                    often = np.bincount(index[each == k], minlength=len(words))[ends.order]
                    total = np.zeros(len(known))
                    for _, _, found in ends:
                        for _, hit, piece in found:
                            np.add.at(total, piece, often[hit])
                    seen = np.flatnonzero(total)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "piece": seen.astype(np.int32),
                                                      "n": total[seen].astype(np.int64)})

    rows = docs.select("lang", "text").mapInArrow(count, "lang string, piece int, n long")
    return rows.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def lowest_hashes(labelled: DataFrame, sample: int) -> DataFrame:
    """(doc_id, lang, hash) of each language's rows with the smallest hashes: ``sample`` or somewhat more, or all.

    Rows are counted by ranges of hashes, so that few have to be ranked.
    """
    ids = labelled.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    part = F.shiftright("hash", 64 - HASH_RANGE_BITS)
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    last = (ids.groupBy("lang", part.alias("part")).agg(F.count("*").alias("n")).withColumn("before", before)
            .where(F.coalesce("before", F.lit(0)) < sample).groupBy("lang").agg(F.max("part").alias("last")))
    return ids.join(F.broadcast(last), "lang").where(part <= F.col("last")).select("doc_id", "lang", "hash")


def fit(labelled: DataFrame, model: str, sample: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, piece probabilities and the probability of unlisted characters, from at most ``sample`` texts each."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id"))
    chosen = (lowest_hashes(labelled, sample).withColumn("rank", rank).where(F.col("rank") <= sample)
              .select("doc_id", "lang"))
    # one row for each language and piece of the vocabulary at most
    counts = piece_counts(labelled.join(chosen.distinct(), ["doc_id", "lang"], "left_semi"), model).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(vocabulary(model)[0]), len(languages)), SMOOTHING)
    for i, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        table[own["piece"], i] += own["n"]
    total = table.sum(axis=0)
    return languages, table / total, SMOOTHING / total


def predict(docs: DataFrame, languages: list[str], chance: np.ndarray, missing: np.ndarray, model: str) -> DataFrame:
    """(doc_id, lang_pred, score) of every row: the likeliest language and its share of the total likelihood.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no language was learned. Of equally likely languages the first by
    name is taken.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast((chance, missing))

    def score(batches):
        known, _ = vocabulary(model)
        chance, missing = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                index, words, bounds = letter_words(part.column("text"))
                names, sure = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
                full = np.flatnonzero(np.diff(bounds))
                if len(full) and languages:
                    each = word_scores(words, known, chance, missing)[index]
                    total = np.add.reduceat(each, bounds[full], axis=0)
                    names[full] = np.array(languages, object)[total.argmax(axis=1)]
                    sure[full] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()),
                                                  pa.array(sure)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Language of every document, learned from the two thirds of the labelled ones that aren't held out."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    languages, chance, missing = fit(docs.where(~held_out), model)
    return (predict(docs, languages, chance, missing, model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"))
