"""Documents chosen by importance resampling.

Words, cut to their first bytes so that inflected forms meet, and pairs of whole
words are hashed into buckets. Two models give each bucket's share in the target texts
(those labelled good) and in all raw text. A document's weight is the mean log
ratio of the two over its n-grams, in which words that the target avoids count
more: a few insults decide about a long text that is otherwise good. Documents
are drawn without replacement by the Gumbel top-k rule: noise is added to every
weight and the k largest sums are kept.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.llm.storage import document_key, read_table
from mercatus.llm.words import NOT_SPACE, find_words, grams, slices
from mercatus.session import stored

# half of them for single words, half for pairs
BUCKETS = 1 << 17
STEM_BYTES = 4
# words with a log ratio below this count so many times
AVOIDED = -2.0
EMPHASIS = 11
# good documents the target model is fitted on, and as many again that set how many documents to keep
TARGET_SAMPLE = 15_000
# n-grams of evidence before a bucket's ratio departs from 1
PRIOR = 5.0
# share of the good documents that may be lost
LOSS = 0.01
# scale of the noise in units of the weight
TEMPERATURE = 0.002
SEED = 42
BINS = 4096


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, and the number of the text it stands in."""
    words = find_words(texts, NOT_SPACE)
    hashes = words.hashes()
    stems = replace(words, end=np.minimum(words.end, words.start + STEM_BYTES)).hashes()
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    paired = np.arange(len(hashes)) + 2 <= words.last()
    half = np.uint64(BUCKETS // 2)
    both = np.concatenate([stems % half, grams(hashes, 2)[paired] % half + half])
    return both.astype(np.int64), np.concatenate([text, text[paired]])


def bucket_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """N-grams in each bucket over all rows, and over those with ``target``."""
    def count(batches):
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                bucket, text = buckets(part.column("text"))
                raw += np.bincount(bucket, minlength=BUCKETS)
                chosen = part.column("target").to_numpy(zero_copy_only=False)
                target += np.bincount(bucket[chosen[text]], minlength=BUCKETS)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])],
                                         names=["bucket", "raw", "target"])

    counts = (docs.select("text", "target").mapInArrow(count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], target[counts["bucket"]] = counts["raw"], counts["target"]
    return raw, target


def log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of each bucket's share in the target over its share in raw text, drawn to 0 where little was seen.

    Those of single words that the target avoids are multiplied by ``EMPHASIS``.
    """
    expected = raw * (target.sum() / max(raw.sum(), 1))
    ratios = np.log((target + PRIOR) / (expected + PRIOR))
    ratios[: BUCKETS // 2][ratios[: BUCKETS // 2] < AVOIDED] *= EMPHASIS
    return ratios


def weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(doc_id, log_weight) of every row; null if the text has no word."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batches):
        ratios = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                bucket, text = buckets(part.column("text"))
                n = np.bincount(text, minlength=part.num_rows)
                total = np.bincount(text, ratios[bucket], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(total / np.maximum(n, 1), mask=n == 0)],
                    names=["doc_id", "log_weight"])

    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, log_weight double")


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value, found by counting rows in ever narrower bins."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        place = F.least(F.floor((F.col(column) - low) / (high - low) * BINS), F.lit(BINS - 1))
        bins = (rows.where(F.col(column).between(low, high)).groupBy(place.alias("bin"))
                .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect())
        for found in sorted(bins, key=lambda b: -b.bin):
            if k <= found.n:
                low, high = found.low, found.high
                break
            k -= found.n
    return high


def resample(docs: DataFrame, good: DataFrame, loss: float = LOSS) -> DataFrame:
    """(doc_id, log_weight, kept) of every row of ``docs``.

    ``good`` lists the doc_id of documents of the wanted kind. As many documents
    are drawn as weigh at least what all but ``loss`` of the good ones weigh.
    Texts that are null or have no word are never kept. Rows equal in id and
    text share their noise and are kept or left together; so are rows tied at
    the k-th place. Without good documents every text with a word is kept.
    """
    order = F.xxhash64("doc_id", F.lit(SEED))
    sample = good.where("doc_id IS NOT NULL").distinct().orderBy(order, "doc_id").limit(2 * TARGET_SAMPLE)
    sample = sample.select("doc_id", (order % 2 == 0).alias("fitted"))
    # the sample is bounded, so every task can hold it
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")
    raw, target = bucket_counts(marked.withColumn("target", F.coalesce("fitted", F.lit(False))))
    found = stored(weights(docs.select(F.struct("doc_id", document_key(docs).alias("key")).alias("doc_id"), "text"),
                           log_ratios(raw, target)).select("doc_id.*", "log_weight"), "weights")
    unseen = found.join(F.broadcast(sample.where("NOT fitted")), "doc_id")
    cut = unseen.agg(F.percentile_approx("log_weight", loss, 10_000)).first()[0]
    noise = -F.log(-F.log((F.pmod(F.xxhash64("key", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / (1 << 52)))
    drawn = found.withColumn("drawn", F.col("log_weight") + TEMPERATURE * noise)
    k = found.where(F.col("log_weight") >= (cut if cut is not None else float("-inf"))).count()
    least = kth_largest(drawn.where("drawn IS NOT NULL"), "drawn", k) if k else float("inf")
    return drawn.withColumn("kept", F.coalesce(F.col("drawn") >= least, F.lit(False))).drop("drawn")


def good_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled of high quality and not toxic."""
    return labels.where("quality = 1 AND toxic = 0").select("doc_id")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document, and whether it is kept."""
    return resample(read_table(spark, folder, "documents"),
                    good_documents(read_table(spark, folder, "labels"))).drop("key")


def kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that importance resampling keeps, with all their columns."""
    kept = resample(docs, good_documents(labels)).where("kept").select(F.col("key").alias("kept_key")).distinct()
    return docs.join(kept, document_key(docs) == kept["kept_key"], "left_semi")
