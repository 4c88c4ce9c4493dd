"""Byte strings that occur twice or more in a corpus, found with suffix arrays and removed.

Every ``LENGTH``-byte string is filed under its ``GRAM``-byte piece with the
smallest hash, so equal strings meet in one group wherever they stand. Strings
in a row that share a piece travel as one snippet. A suffix array over the
snippets of some groups at a time puts equal strings side by side. Groups too
large for that are split by more of what their strings hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.llm.storage import read_table
from mercatus.llm.suffix_array import repeated
from mercatus.llm.words import FACTOR, mixed, slices, text_bytes
from mercatus.session import stored

LENGTH = 200
GRAM = 64
# snippets under pieces that occur once are left out with the help of a bitmap of this many bits (8 MB)
FILTER_BITS = 26
# small enough for the arrays of a slice to stay in the processor's cache
BATCH_BYTES = 1 << 19
SHARD_BYTES = 2 << 20
# larger groups of different snippets are split, by this many neighbouring strings at a time, then by single ones
GROUP_BYTES = 4 << 20
NEIGHBOURS = (16, 1)
PLACE_BITS = 24


def piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each byte on, by doubling."""
    # a random value for each byte spares the hash from regular texts
    out = mixed(np.arange(1, 257, dtype=np.uint64))[data]
    step, factor = 1, FACTOR
    while step < size:
        out = out[:-step] * np.uint64(factor) + out[step:]
        factor = factor * factor % (1 << 64)
        step *= 2
    return mixed(out)


def string_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share their smallest piece: piece hash and place, first start, number of starts.

    ``GRAM`` is a power of two. Of equal pieces in a string the first counts.
    """
    none = np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    if len(data) < length:
        return none
    pieces = piece_hashes(data, GRAM)
    bits = np.uint64(max(PLACE_BITS, len(data).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = (pieces & ~low) | np.arange(len(pieces), dtype=np.uint64)
    width, step = length - GRAM + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[: step - width], least[width - step:])
    at = (least & low).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = text[: len(at)] == text[length - 1:]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1: len(at)] != text[: len(at) - 1])
    start = np.flatnonzero(new)
    # starts whose string would leave its text stand at the end of a run
    count = np.add.reduceat(whole.astype(np.int64), start)
    start, count = start[count > 0], count[count > 0]
    return pieces[at[start]], at[start], start, count


def repeated_pieces(texts: DataFrame, length: int) -> np.ndarray:
    """Packed bitmap of the low hash bits that two or more runs share."""
    mask = np.uint64((1 << FILTER_BITS) - 1)

    def find(batches):
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                pieces, *_ = string_runs(*text_bytes(part.column("text")), length)
                yield pa.RecordBatch.from_arrays([pa.array((pieces & mask).astype(np.int32))], names=["bit"])

    shared = texts.select("text").mapInArrow(find, "bit int").groupBy("bit").agg(F.count("*").alias("n")).where("n > 1")
    rows = (shared.groupBy(F.shiftright("bit", 15).alias("part"))
            .agg(F.bitmap_construct_agg((F.col("bit") % (1 << 15)).cast("long")).alias("bits")).collect())
    packed = np.zeros((1 << (FILTER_BITS - 15), 1 << 12), np.uint8)
    for row in rows:
        packed[row.part] = np.frombuffer(row.bits, np.uint8)
    return packed.ravel()


def snippets(texts: DataFrame, length: int) -> DataFrame:
    """(piece, place, text_id, start, snippet) of the runs whose piece may occur again; ``place`` is in the snippet."""
    shared = texts.sparkSession.sparkContext.broadcast(repeated_pieces(texts, length))
    mask = np.uint64((1 << FILTER_BITS) - 1)

    def cut(batches):
        known = shared.value
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                data, bounds = text_bytes(part.column("text"))
                pieces, at, start, count = string_runs(data, bounds, length)
                bit = (pieces & mask).astype(np.int64)
                kept = (known[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                pieces, at, start, count = pieces[kept], at[kept], start[kept], count[kept]
                text = np.searchsorted(bounds, start, side="right") - 1
                raw = data.tobytes()
                found = [raw[a:b] for a, b in zip(start.tolist(), (start + count + length - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pieces.view(np.int64)), pa.array((at - start).astype(np.int32)),
                     part.column("text_id").take(pa.array(text)),
                     pa.array((start - bounds[text]).astype(np.int32)), pa.array(found, pa.binary())],
                    names=["piece", "place", "text_id", "start", "snippet"])

    return texts.mapInArrow(cut, "piece long, place int, text_id binary, start int, snippet binary")


def split_snippets(found: DataFrame, length: int, neighbours: int) -> DataFrame:
    """Snippets of at most ``neighbours`` strings, under a ``piece`` that also stands for the bytes these share.

    Strings are dealt out by the place of the piece in them, so equal ones get
    the same neighbours' places and the same shared bytes.
    """
    strings = F.length("snippet") - (length - 1)
    block = lambda place: F.floor(place / neighbours).cast("int")
    # the last string of a block starts where its shared bytes do
    last = F.col("place") - F.col("block") * neighbours
    return (found.withColumn("strings", strings)
            .withColumn("block", F.explode(F.sequence(block(F.col("place") - F.col("strings") + 1),
                                                      block(F.col("place")))))
            .withColumn("last", last).withColumn("low", F.greatest(F.col("last") - (neighbours - 1), F.lit(0)))
            .withColumn("high", F.least("last", F.col("strings") - 1))
            .withColumn("bytes", F.substring("snippet", F.col("last") + 1, F.lit(length - neighbours + 1)))
            .select(F.xxhash64("piece", "block", "bytes").alias("piece"), (F.col("place") - F.col("low")).alias("place"), "text_id",
                    (F.col("start") + F.col("low")).alias("start"),
                    F.substring("snippet", F.col("low") + 1, F.col("high") - F.col("low") + length).alias("snippet")))


def shard_repeats(found: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """(snippet number, first byte, end) of the bytes covered by strings that occur twice in the snippets."""
    size = np.array([len(s) for s in found])
    # 1 ends a snippet, 0 the whole; no string crosses them
    text = np.frombuffer(b"".join(s + b"\0" for s in found) + b"\0", np.uint8).astype(np.uint16) + 2
    end = np.cumsum(size + 1) - 1
    text[end], text[-1] = 1, 0
    starts = np.zeros(len(text) + 1, bool)
    starts[:-1] = repeated(text, length)
    first = end - size
    of = np.repeat(np.arange(len(size)), size + 1)
    inside = np.zeros(len(text) + 1, bool)
    inside[:-2] = np.arange(len(of)) + length <= end[of]
    starts &= inside
    edge = np.diff(np.concatenate([[0], starts.astype(np.int8)]))
    low, high = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + length - 1
    return list(zip(of[low].tolist(), (low - first[of[low]]).tolist(), (high - first[of[low]]).tolist()))


def search_groups(found: DataFrame, length: int, group_bytes: int | None) -> DataFrame:
    """(text_id, start, end) of repeated bytes, and as (piece, place, text_id, start, snippet) the groups too large.

    Snippets stream through in order of piece and content, equal ones are kept
    once, and a suffix array covers the different snippets of whole groups. Of a
    group with more than ``group_bytes`` of them, each is handed on instead.
    """
    ordered = (found.withColumn("content", F.xxhash64("snippet")).repartition("piece")
               .sortWithinPartitions("piece", "content", "snippet"))
    schema = pa.schema([("text_id", pa.binary()), ("start", pa.int32()), ("end", pa.int32()), ("piece", pa.int64()),
                        ("place", pa.int32()), ("snippet", pa.binary())])

    def search(batches):
        group: list[tuple[bytes, int, bytes, int, int]] = []  # text_id, start, snippet, copies, place: of one piece
        shard: list[tuple[bytes, int, bytes, int, int]] = []
        held, size, piece, large = 0, 0, None, False

        def emit(rows):
            columns = list(zip(*rows)) or [()] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        def span(text_id, start, end):
            return text_id, start, end, None, None, None

        def handed_on(s):
            return s[0], s[1], None, piece, s[4], s[2]

        def searched():
            return [span(shard[i][0], shard[i][1] + a, shard[i][1] + b)
                    for i, a, b in (shard_repeats([s[2] for s in shard], length) if shard else []) if shard[i][3] == 1]

        for batch in batches:
            out = []
            for new, place, text_id, start, snippet in zip(*(batch.column(c).to_pylist() for c in
                                                             ("piece", "place", "text_id", "start", "snippet"))):
                if new != piece:
                    if len(group) > 1 and not large:
                        shard += group
                        held += size
                    group, size, piece, large = [], 0, new, False
                    if held > SHARD_BYTES:
                        yield emit(searched())
                        shard, held = [], 0
                if group and group[-1][2] == snippet:
                    same = group[-1]
                    if same[3] == 1:
                        out.append(span(same[0], same[1], same[1] + len(snippet)))
                        group[-1] = (*same[:3], 2, same[4])
                    out.append(span(text_id, start, start + len(snippet)))
                    continue
                group.append((text_id, start, snippet, 1, place))
                size += len(snippet)
                if large or group_bytes is not None and len(group) > 1 and size > group_bytes:
                    out += map(handed_on, group[1:] if large else group)
                    # the last one stays to be compared with the next
                    group, large = group[-1:], True
            yield emit(out)
        if len(group) > 1 and not large:
            shard += group
        yield emit(searched())

    return ordered.select("piece", "place", "text_id", "start", "snippet").mapInArrow(
        search, "text_id binary, start int, end int, piece long, place int, snippet binary")


def repeated_spans(texts: DataFrame, length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """(text_id, start, end) in bytes; their union is what strings of ``length`` bytes cover that occur elsewhere too.

    ``texts`` has text and text_id; rows may share both. Different surroundings
    of one piece are held in memory together up to ``group_bytes``. Beyond, their
    strings meet in smaller groups, in the end only with equal ones.
    """
    found, spans = snippets(texts, length), None
    for neighbours in (*NEIGHBOURS, None):
        searched = stored(search_groups(found, length, neighbours and group_bytes), "repeated-spans")
        part = searched.where("snippet IS NULL").select("text_id", "start", "end")
        spans = part if spans is None else spans.union(part)
        large = searched.where("snippet IS NOT NULL")
        if neighbours is None or large.isEmpty():
            return spans
        found = split_snippets(large, length, neighbours)


def text_id(text: Column) -> Column:
    """Digest that stands for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def without_repeats(docs: DataFrame, length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Each document's ``n_bytes``, the removed ``spans``, and the ``kept`` bytes.

    Bytes are removed where a string of ``length`` bytes covers them that also
    starts anywhere else in the corpus or the same text. Null texts are empty.
    Columns other than doc_id and text are not read.
    """
    texts = docs.select(text_id(F.col("text")).alias("text_id"), "text")
    spans = repeated_spans(texts, length, group_bytes).distinct()
    spans = spans.groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                data, bounds = text_bytes(part.column("text"))
                lists = part.column("spans")
                size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                flat = lists.flatten()
                base = np.repeat(bounds[:-1], size)
                edge = np.zeros(len(data) + 1, np.int32)
                np.add.at(edge, base + flat.field("start").to_numpy(), 1)
                np.add.at(edge, base + flat.field("end").to_numpy(), -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept, removed = [], []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    ends = np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b].astype(np.int8), [0]])))
                    removed.append([{"start": s, "end": e} for s, e in ends.reshape(-1, 2).tolist()])
                    kept.append(data[a:b][~gone[a:b]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    named = docs.select("doc_id", "text", text_id(F.col("text")).alias("text_id"))
    return named.join(spans, "text_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``documents`` without its repeated byte strings."""
    size = lambda span: (span["end"] - span["start"]).cast("long")
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + size(s)).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
