"""Groups of near copies by SimHash fingerprints.

Fingerprints within ``DISTANCE`` bits are linked. Cut into three segments, two
such fingerprints differ by at most one bit in one of them. Each fingerprint is
therefore indexed under its segments with one bit left out, 64 entries in all;
equal entries meet in a shuffle, and the bits of those that meet are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.llm.storage import read_table
from mercatus.llm.words import NOT_SPACE, Words, find_words, slices
from mercatus.operators.components import connected_components
from mercatus.session import stored

SHINGLE = 4
DISTANCE = 4
SEED = 42
# small enough for the arrays of a slice to stay in the processor's cache
BATCH_BYTES = 1 << 19
# shingles whose bits are held at once
BLOCK = 1 << 16
# up to this many entries under one key are compared pair by pair in one sweep
SMALL_GROUP = 16


def segments(distance: int) -> list[tuple[int, int]]:
    """Bit ranges of the fewest segments of which one differs by one bit at most."""
    n = distance // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    return list(zip(edges, edges[1:]))


def simhashes(words: Words, size: int) -> np.ndarray:
    """Fingerprint of each text: the majority of every bit over its shingles' hashes, repeats included."""
    count = np.diff(words.first)
    length = words.end - words.start
    before = np.cumsum(length) - length
    # the words again, with one space after each
    place = before + np.arange(len(length))
    joined = np.full(int(length.sum()) + len(length), 32, np.uint8)
    byte = np.arange(int(length.sum()))
    joined[byte + np.repeat(np.arange(len(length)), length)] = words.data[byte + np.repeat(words.start - before, length)]
    last = np.minimum(np.arange(len(length)) + size, words.last()) - 1
    start = np.flatnonzero((last - np.arange(len(length)) == size - 1)
                           | ((np.repeat(count, count) < size) & np.isin(np.arange(len(length)), words.first[:-1])))
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    shingles = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    of = np.repeat(np.arange(len(count)), shingles)
    ones = np.zeros((len(count), 64), np.int64)
    for at in range(0, len(start), BLOCK):
        block = start[at: at + BLOCK]
        low, high = place[block].tolist(), (place[last[block]] + length[last[block]]).tolist()
        hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(low, high)), np.uint64, len(block))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        texts, first = np.unique(of[at: at + BLOCK], return_index=True)
        ones[texts] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    major = (2 * ones > shingles[:, None]).astype(np.uint8)
    return np.packbits(major, axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(doc_id, simhash) of every row; a text without words, or null, has fingerprint 0."""
    def compute(batches):
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                prints = simhashes(find_words(part.column("text"), NOT_SPACE), size)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))],
                                                 names=["doc_id", "simhash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, simhash long")


def group_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all members of a group which near fingerprints connect: one fewer than members at most."""
    left, right = [], []
    rest = prints
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            found = rest[near]
            left.append(np.full(len(found), at))
            right.append(found)
            queue.extend(found)
            rest = rest[~near]
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def equal_entry_links(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``group`` numbers, which must be in order."""
    sizes = np.bincount(group)[group]
    small = sizes <= SMALL_GROUP
    g, p = group[small], prints[small]
    left, right = [], []
    for step in range(1, SMALL_GROUP):
        same = np.flatnonzero(g[step:] == g[:-step])
        if not len(same):
            break
        a, b = p[same], p[same + step]
        near = np.bitwise_count(a ^ b) <= distance
        left.append(a[near])
        right.append(b[near])
    for n in np.unique(group[~small]):
        a, b = group_links(prints[np.searchsorted(group, n): np.searchsorted(group, n, side="right")], distance)
        left.append(a)
        right.append(b)
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits, directly or over others.

    Any two fingerprints that near each other lie in one component of the links;
    not every such pair is a link of its own. A group under one key holds eight
    bytes for each distinct fingerprint.
    """
    entries = []
    for low, high in segments(distance):
        mask = ((1 << high) - 1) ^ ((1 << low) - 1)
        for bit in range(low, high):
            kept = mask & ~(1 << bit)
            entries.append(kept - (1 << 64) if kept >> 63 else kept)
    masks = F.array(*[F.lit(m).cast("long") for m in entries])
    keyed = (prints.select("simhash", F.posexplode(masks).alias("entry", "mask"))
             .select(F.col("entry").cast("int"), F.col("simhash").bitwiseAND(F.col("mask")).alias("value"), "simhash")
             .repartition("entry", "value").sortWithinPartitions("entry", "value"))

    def compare(batches):
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, [c.to_numpy().astype(np.int64) for c in batch.columns]], axis=1)
            new = np.flatnonzero((held[0, 1:] != held[0, :-1]) | (held[1, 1:] != held[1, :-1]))
            if len(new):
                # the last group may go on in the next batch
                yield linked(held[:, : new[-1] + 1])
                held = held[:, new[-1] + 1:]
        yield linked(held)

    def linked(rows):
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])
        a, b = equal_entry_links(np.cumsum(new) - 1, rows[2].view(np.uint64), distance)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return keyed.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(simhash, component_id): the smallest doc_id that links lead to, for each distinct fingerprint.

    ``prints`` has doc_id and simhash. Documents without an id still link others.
    """
    distinct = stored(prints.groupBy("simhash").agg(F.min("doc_id").alias("least")), "fingerprints")
    groups = connected_components(near_links(distinct, distance))
    groups = groups.select(F.col("node").alias("simhash"), "component")
    grouped = distinct.join(groups, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))
    # summed up before the shuffle, as one group may hold a large part of all fingerprints
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return grouped.join(least, "component").select("simhash", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    prints = stored(fingerprints(read_table(spark, folder, "documents")), "simhashes")
    return (prints.join(near_duplicate_groups(prints), "simhash")
            .select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, and one of its rows if it has several."""
    numbered = stored(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"),
                                  F.monotonically_increasing_id().alias("row")), "documents")
    members = numbered.select(F.struct("record.doc_id", "row").alias("doc_id"), "record.text")
    first = near_duplicate_groups(stored(fingerprints(members), "simhashes"))
    first = first.select(F.col("component_id.row").alias("row")).distinct()
    return numbered.join(first, "row", "left_semi").select("record.*")
