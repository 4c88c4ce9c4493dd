"""Documents packed into training sequences of fixed length.

Best fit is planned over the histogram of lengths, not over documents: a plan
has a few thousand rows however many documents there are. Each document then
takes a planned slot by its rank among those of its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.llm.storage import read_table
from mercatus.llm.words import slices
from mercatus.session import stored

CAPACITY = 2048
END = 0
SPECIAL = "<|endoftext|>"
# documents of one length and one part are ranked in one task
PART_ROWS = 100_000
# the split pattern that belongs to the vocabulary
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def encoder(folder: str):
    """Encoder of the byte-level vocabulary ``byte_bpe_50k`` in ``folder``."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: 50256})


@cache
def slow_encoder(folder: str):
    """Encoder of the same vocabulary for texts of any shape."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> list[int]:
    """Token ids of a text.

    The fast encoder gives up on long runs of one kind of character, such as a
    million spaces; such texts take the slow one.
    """
    try:
        return encoder(folder).encode(text, allowed_special={SPECIAL}, disallowed_special=())
    except ValueError:
        return slow_encoder(folder).encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizers: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Token pieces of every document, each closed by id 0: doc_id, piece, start, length, ids_crc32 and, if asked, ids.

    Documents longer than ``capacity`` are cut into full pieces, the first of
    which may be shorter. A null text is empty and gives one piece of one id.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def encode(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rows, pieces = [], []
                for row, text in enumerate(part.column("text")):
                    ids = np.array([*token_ids(text.as_py() or "", tokenizers), END], "<u4")
                    start = 0
                    for piece in range(-(-len(ids) // capacity)):
                        end = start + (len(ids) - start - 1) % capacity + 1
                        rows.append(row)
                        pieces.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes()),
                                       ids[start:end].astype(np.int32) if with_ids else None))
                        start = end
                columns = list(zip(*pieces))
                arrays = [part.column("doc_id").take(pa.array(rows)), pa.array(columns[0], pa.int32()),
                          *(pa.array(c, pa.int64()) for c in columns[1:4])]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    arrays.append(pa.array(columns[4], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Sequences with the same contents are planned together. A slot row (length,
    from_rank, to_rank, sequence, each, offset) says that the pieces of that
    length with those ranks go, ``each`` to a sequence, to the sequences from
    ``sequence`` on, at ``offset``.
    """
    slots, opened = [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free ids -> runs of (first sequence, how many)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                free, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            else:
                first, many = room[free].pop()
                if not room[free]:
                    del room[free]
            each = min(free // length, left)
            used = min(many, left // each)
            slots.append((length, rank, rank + used * each, first, each, capacity - free))
            if free - each * length:
                room[free - each * length].append((first, used))
            if many > used:
                room[free].append((first + used, many - used))
            rank, left = rank + used * each, left - used * each
    return slots


def ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, without a task that sees all pieces of a length."""
    parts = 1 + pieces.count() // PART_ROWS
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (split.groupBy("length", "part").count()
             .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    return (split.withColumn("within", within).join(sizes, ["length", "part"])
            .withColumn("rank", F.col("before") + F.col("within") - 1).drop("part", "within", "before"))


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence_id and its offset there; offsets leave no gaps."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    names = ["length", "from_rank", "to_rank", "sequence", "each", "base"]
    plan = np.array(plan_slots(counts, capacity), np.int64).reshape(-1, len(names))
    slots = spark.createDataFrame(pa.table(dict(zip(names, plan.T))))
    nth = F.col("rank") - F.col("from_rank")
    return (ranked(pieces).join(F.broadcast(slots), "length").where("rank >= from_rank AND rank < to_rank")
            .withColumn("sequence_id", F.col("sequence") + F.floor(nth / F.col("each")))
            .withColumn("offset", F.col("base") + nth % F.col("each") * F.col("length"))
            .drop("rank", *names[1:]))


def pack_documents(docs: DataFrame, tokenizers: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenize documents and pack them; ``tokenizers`` defaults to the folder named by TOKENIZER_DIR."""
    pieces = token_pieces(docs, tokenizers or os.environ["TOKENIZER_DIR"], with_ids=with_ids)
    return packed(stored(pieces, "token-pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents``, packed into sequences of 2048 tokens."""
    return (pack_documents(read_table(spark, folder, "documents"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))
