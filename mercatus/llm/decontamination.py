"""Benchmark passages in training documents, found by winnowing.

Of every ``span`` consecutive words, the ``GRAM``-word piece with the smallest
hash becomes a fingerprint. Documents and benchmark items choose by the same
rule, so any ``span`` words that they share also share a fingerprint. A join on
fingerprints finds the places, and comparing the words around them gives the
exact shared spans. Items shorter than ``span`` words are fingerprinted whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.llm.storage import document_key, read_table
from mercatus.llm.words import ALPHANUMERIC, Words, find_words, grams, slices
from mercatus.session import stored

SPAN = 10
GRAM = 5
# bits of the filter of benchmark fingerprints that tasks hold (2 MB, whatever the benchmark's size)
FILTER_BITS = 24

PLACE = "array<struct<print:bigint,start:int,before:int,context:string>>"


def winnowed(words: Words, hashes: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each fingerprint: the last smallest piece of every ``span`` words."""
    width = span - gram + 1
    n = len(hashes) - span + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    pieces = grams(hashes, gram)
    least, at = pieces[:n].copy(), np.zeros(n, np.int64)
    for i in range(1, width):
        here = pieces[i: i + n]
        lower = here <= least
        least[lower] = here[lower]
        at[lower] = i
    start = np.arange(n)
    whole = start + span <= words.last()[:n]
    chosen = np.unique((start + at)[whole])
    return pieces[chosen], chosen


def places(words: Words, prints: np.ndarray, at: np.ndarray, length: int, around: int) -> list[tuple[int, dict]]:
    """(text number, fingerprint with the words around it) for each chosen place."""
    text = np.searchsorted(words.first, at, side="right") - 1
    found = []
    for p, i, t in zip(prints.view(np.int64).tolist(), at.tolist(), text.tolist()):
        low, high = int(words.first[t]), int(words.first[t + 1])
        start = max(low, i - around)
        found.append((t, {"print": p, "start": i - low, "before": i - start,
                          "context": words.text(start, min(high, i + length + around))}))
    return found


def short_prints(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the ``length`` words from each word on, apart from those of other lengths."""
    return grams(hashes, length) ^ np.uint64(length)


def benchmark_prints(items: DataFrame, span: int, gram: int) -> DataFrame:
    """Fingerprints of benchmark items: item_id, n_words (0 unless the item is short), print, before, context."""
    def find(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), ALPHANUMERIC)
                hashes, sizes = words.hashes(), np.diff(words.first)
                ids = part.column("item_id").to_pylist()
                rows = [(ids[t], 0, p) for t, p in places(words, *winnowed(words, hashes, span, gram), gram,
                                                          span - gram)]
                for n in range(1, span):
                    at = words.first[:-1][sizes == n]
                    if len(at):
                        rows += [(ids[t], n, p) for t, p in places(words, short_prints(hashes, n)[at], at, n, 0)]
                yield pa.RecordBatch.from_pydict({
                    "item_id": pa.array([r[0] for r in rows], pa.string()),
                    "n_words": pa.array([r[1] for r in rows], pa.int32()),
                    "print": pa.array([r[2]["print"] for r in rows], pa.int64()),
                    "before": pa.array([r[2]["before"] for r in rows], pa.int32()),
                    "context": pa.array([r[2]["context"] for r in rows], pa.string())})

    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return rows.mapInArrow(find, "item_id string, n_words int, print long, before int, context string")


def print_filter(prints: DataFrame) -> np.ndarray:
    """Bitmap of the fingerprints' low bits, of one size for any benchmark."""
    bit = F.expr(f"print & {(1 << FILTER_BITS) - 1}")
    rows = (prints.groupBy(F.shiftright(bit, 15).alias("part"))
            .agg(F.bitmap_construct_agg(bit % (1 << 15)).alias("bits")).collect())
    out = np.zeros((1 << (FILTER_BITS - 15), 1 << 15), bool)
    for row in rows:
        out[row.part] = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
    return out.ravel()


def document_places(docs: DataFrame, known: np.ndarray, lengths: list[int], span: int, gram: int) -> DataFrame:
    """Each document's number of words, and its fingerprints that the benchmark may have too.

    ``lengths`` are the word counts of the benchmark's short items.
    """
    packed = np.packbits(known)
    kept = [f for f in docs.schema if f.name == "doc_id"]
    schema = "doc_id " + kept[0].dataType.simpleString() + f", n_words long, places {PLACE}"
    mask = np.uint64((1 << FILTER_BITS) - 1)
    listed = pa.list_(pa.struct([("print", pa.int64()), ("start", pa.int32()), ("before", pa.int32()),
                                 ("context", pa.string())]))

    def find(batches):
        known = np.unpackbits(packed).astype(bool)
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), ALPHANUMERIC)
                hashes = words.hashes()
                prints, at = winnowed(words, hashes, span, gram)
                hit = known[prints & mask]
                found = places(words, prints[hit], at[hit], gram, span - gram)
                for n in lengths:
                    prints = short_prints(hashes, n)
                    at = np.flatnonzero(known[prints & mask] & (np.arange(len(hashes)) + n <= words.last()))
                    found += places(words, prints[at], at, n, 0)
                lists: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for t, place in found:
                    lists[t].append(place)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), pa.array(lists, listed)],
                    names=["doc_id", "n_words", "places"])

    return docs.select("doc_id", "text").mapInArrow(find, schema)


def shared_spans(pairs: DataFrame, span: int, gram: int) -> DataFrame:
    """Extend each pair of equal fingerprints over the equal words around it; keep spans that are long enough."""
    def extend(frames):
        for frame in frames:
            rows = []
            for p in frame.itertuples(index=False):
                a, b, i, j = p.context.split(" "), p.item_context.split(" "), p.before, p.item_before
                size = p.n_words or gram
                if a[i: i + size] != b[j: j + size]:
                    continue
                left, right = 0, size
                if not p.n_words:
                    while left < min(i, j) and a[i - left - 1] == b[j - left - 1]:
                        left += 1
                    while i + right < len(a) and j + right < len(b) and a[i + right] == b[j + right]:
                        right += 1
                if p.n_words or left + right >= span:
                    rows.append((p.row, p.item_id, p.start - left, p.start + right))
            yield pd.DataFrame(rows, columns=["row", "item_id", "start", "end"])

    return pairs.mapInPandas(extend, "row long, item_id string, start int, end int")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, span: int = SPAN,
                       gram: int = GRAM) -> tuple[DataFrame, DataFrame]:
    """Documents numbered by ``row`` (doc_id, n_words), and the spans they share with benchmark items.

    Spans are (row, item_id, start, end) in words, end excluded; every run of
    ``span`` or more shared words lies in their union, and so does each place of
    a whole shorter item. Null and empty texts have no words. Rows that repeat a
    doc_id are documents of their own. Other columns are not read.
    """
    prints = stored(benchmark_prints(benchmark, span, gram), "benchmark-prints")
    lengths = sorted(r.n_words for r in prints.where("n_words > 0").select("n_words").distinct().collect())
    found = document_places(docs, print_filter(prints), lengths, span, gram)
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "document-prints")
    pairs = (found.where(F.size("places") > 0).select("row", F.inline("places"))
             .join(prints.select("item_id", "n_words", "print", F.col("before").alias("item_before"),
                                 F.col("context").alias("item_context")), "print"))
    return found.drop("places"), shared_spans(pairs, span, gram)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: how many of its words lie in benchmark passages, and which items they come from."""
    numbered, spans = benchmark_overlaps(docs, benchmark)
    spans = stored(spans.distinct(), "benchmark-spans")
    reached = F.max("end").over(Window.partitionBy("row").orderBy("start", "end")
                                .rowsBetween(Window.unboundedPreceding, -1))
    words = (spans.select("row", "start", "end").distinct().withColumn("reached", F.coalesce(reached, F.lit(0)))
             .groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached")))
                                 .alias("n_hit")))
    items = spans.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return (numbered.join(words.join(items, "row"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(listed).cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", listed), 256).alias("items_sha256"),
                    (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document of ``documents``."""
    return benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    keyed = docs.select(document_key(docs).alias("doc_id"), "text")
    hits = benchmark_hits(keyed, benchmark).where("contaminated").select(F.col("doc_id").alias("hit_key"))
    return docs.join(hits, document_key(docs) == hits["hit_key"], "left_anti")
