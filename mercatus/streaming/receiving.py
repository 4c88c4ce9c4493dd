"""Receiving polls as a stream: transit-to-received moves with per-line state.

Poll items are joined to the static shipment lines (stream-static join),
then grouped per shipment into a stateful function. The state holds the
highest accepted poll number and, per mapped line, the previous received
count and the processed count. A poll not newer than the highest accepted
one is ignored; each positive increase of processed is emitted once. State
of open shipments is never dropped, so a restart continues exactly.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mercatus.functions.text import strip_text
from mercatus.plans.inbound import shipment_lines
from mercatus.sources.tables import read_table
from mercatus.streaming.common import state_folder, stream_table

MOVE_SCHEMA = T.StructType([
    T.StructField("instance_id", T.LongType()), T.StructField("shipment_id", T.StringType()),
    T.StructField("sku", T.StringType()), T.StructField("poll_no", T.LongType()),
    T.StructField("processed", T.LongType()), T.StructField("delta", T.LongType())])
STATE_SCHEMA = T.StructType([T.StructField("max_poll", T.LongType()), T.StructField("lines", T.StringType())])


def _apply_polls(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    instance_id, shipment_id = key
    max_poll, lines_json = state.get if state.exists else (None, "{}")
    lines = json.loads(lines_json)
    polls = {}
    # plain loops: a shipment has few items, and grouping them in pandas takes far longer than the rule itself
    for item in pd.concat(list(batches), ignore_index=True).itertuples(index=False):
        if pd.notna(item.poll_no):
            # copies of a poll delivered twice carry the same (poll_no, item position)
            polls.setdefault(item.poll_no, {}).setdefault(item.pos, item)
    out = []
    for poll_no, poll in sorted(polls.items(), key=lambda kv: kv[0]):
        if max_poll is not None and poll_no <= max_poll:
            continue
        if any(item.bad for item in poll.values()):
            continue
        max_poll = int(poll_no)
        by_sku = {}
        for item in poll.values():
            if isinstance(item.sku, str):
                by_sku.setdefault(item.sku, []).append(item)
        for sku, rows in by_sku.items():
            first = rows[0]
            if first.line_count != 1 or not first.storable:
                continue
            fnskus = {item.fnsku for item in rows if isinstance(item.fnsku, str) and item.fnsku}
            if isinstance(first.line_fnsku, str) and fnskus - {first.line_fnsku}:
                continue
            d = int(first.dispatched)
            r = int(sum(item.received for item in rows if pd.notna(item.received)))
            p, processed = lines.get(sku, (0, 0))
            accepted = r if p <= r <= d else 0
            new_processed = max(processed, accepted)
            if new_processed > processed:
                out.append((instance_id, shipment_id, sku, max_poll, new_processed, new_processed - processed))
            lines[sku] = (r, new_processed)
    state.update((max_poll, json.dumps(lines)))
    yield pd.DataFrame(out, columns=[f.name for f in MOVE_SCHEMA.fields])


def moves_stream(polls: DataFrame, lines: DataFrame) -> DataFrame:
    """Moves emitted as polls arrive (streaming polls, static shipment lines)."""
    it = F.col("it")
    items = polls.select("instance_id", "shipment_id", "poll_no", F.posexplode_outer("items").alias("pos", "it"))
    bad = (F.coalesce(it["QuantityShipped"] < 0, F.lit(False)) | F.coalesce(it["QuantityReceived"] < 0, F.lit(False))
           | F.coalesce(it["QuantityInCase"] < 0, F.lit(False))
           | (it.isNotNull() & (F.length(F.coalesce(strip_text(it["SellerSKU"]), F.lit(""))) == 0))
           | (it.isNotNull() & ~F.coalesce(it["ShipmentId"] == F.col("shipment_id"), F.lit(False))))
    flat = items.select("instance_id", "shipment_id", "poll_no", "pos", strip_text(it["SellerSKU"]).alias("sku"),
                        strip_text(it["FulfillmentNetworkSKU"]).alias("fnsku"),
                        it["QuantityReceived"].alias("received"), bad.alias("bad"))
    joined = flat.join(lines, ["instance_id", "shipment_id", "sku"], "left").select(
        "instance_id", "shipment_id", "poll_no", "pos", "sku", "fnsku", "received", "bad",
        F.col("line_count").cast("long").alias("line_count"), "line_fnsku",
        F.col("dispatched").cast("long").alias("dispatched"), F.coalesce("storable", F.lit(False)).alias("storable"))
    return joined.groupBy("instance_id", "shipment_id").applyInPandasWithState(
        _apply_polls, MOVE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start(polls: DataFrame, lines: DataFrame, folder: str, available_now: bool = True):
    writer = (moves_stream(polls, lines).writeStream.format("parquet").outputMode("append")
              .option("path", f"{folder}/moves").option("checkpointLocation", f"{folder}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def receiving_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the receiving stream over the landed polls until caught up; read the moves."""
    folder = state_folder(spark, "receiving_stream", base)
    lines = shipment_lines(read_table(spark, base, "inbound_lines"), read_table(spark, base, "listings"),
                           read_table(spark, base, "products"))
    start(stream_table(spark, base, "receiving_polls"), lines, folder).awaitTermination()
    return spark.read.schema(MOVE_SCHEMA).parquet(f"{folder}/moves")
