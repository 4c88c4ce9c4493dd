"""Records shuffled into shards by a two-pass external shuffle.

The first pass scatters records by seeded hashes into buckets that fit in
memory. The second shuffles each bucket and lays the buckets of a shard one
after another. A record's shard depends only on its id and the shard count:
it goes where the hash of id and shard is largest, so one more shard takes
records only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercatus.llm.storage import read_table

SHARDS = 16
SEED = 42
BUCKET_BYTES = 16 << 20


def shard_of(key: str, shards: int, seed: int = SEED) -> Column:
    """The shard from 0 to ``shards`` - 1 whose hash with the key is largest."""
    scores = [F.struct(F.xxhash64(F.col(key), F.lit(i), F.lit(seed)).alias("score"), F.lit(i).alias("shard"))
              for i in range(shards)]
    return F.greatest(*scores)["shard"] if shards > 1 else F.lit(0)


def text_bytes() -> Column:
    """Bytes that a record takes: those of its text and a line end."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def shuffled(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every record with its ``shard`` and its ``slot`` there, from 0 without gaps.

    All columns of ``docs`` are kept, but for any called shard or slot. Records with a null id go to one shard.
    Rows that repeat an id share its shard and are spread over its buckets.
    """
    total = docs.agg(F.sum(text_bytes())).first()[0] or 0
    buckets = 1 + total // (shards * bucket_bytes)
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    placed = docs.select(shard_of("doc_id", shards, seed).alias("shard"),
                         F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(buckets)).alias("bucket"),
                         F.struct(F.xxhash64("doc_id", F.lit(seed)).alias("order"),
                                  F.struct(*[docs[c] for c in names]).alias("record")).alias("item"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
             .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    # Sorting first makes the shuffle independent of the order in which records
    # arrive. It also draws on the number of its task, so buckets are dealt to
    # tasks by their own count, whatever the session's number of partitions.
    items = (placed.repartition(shards * buckets, "shard", "bucket").groupBy("shard", "bucket")
             .agg(F.collect_list("item").alias("items")))
    items = items.select("shard", "bucket", F.posexplode(F.shuffle(F.array_sort("items"), seed)).alias("place", "item"))
    return (items.join(sizes, ["shard", "bucket"])
            .select("item.record.*", "shard", (F.col("first") + F.col("place")).cast("long").alias("slot")))


def write_shards(records: DataFrame, folder: str) -> None:
    """Write shuffled records as one folder per shard, whose files in order of their names hold the slots in order."""
    (records.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document of ``documents`` goes among 16 shards, and among 17."""
    return (shuffled(read_table(spark, folder, "documents"))
            .select("doc_id", text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                    F.lit("key").alias("law"), "shard", "slot", shard_of("doc_id", SHARDS + 1).alias("grown_shard")))
