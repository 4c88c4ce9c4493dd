"""Deal one series of amounts out to another, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dealt_out(demand: DataFrame, supply: DataFrame, keys: list[str]) -> DataFrame:
    """(*keys, demand_id, supply_id, amount): which demand takes how much of which supply.

    Both sides have the keys, ``id``, ``place`` (their order within a key) and a
    positive ``amount``. Laid end to end, the amounts of either side cover a
    line; where two of them overlap, supply meets demand. What one side has
    beyond the other comes out with a null id. One shuffle by key does it, and
    no pairs are formed. Keys must not be null.
    """
    place = Window.partitionBy(*keys, "side").orderBy("place", "id")
    both = (demand.select(*keys, "id", "place", "amount", F.lit("demand").alias("side"))
            .unionByName(supply.select(*keys, "id", "place", "amount", F.lit("supply").alias("side")))
            .where("amount > 0").repartition(*keys))
    ends = both.withColumn("end", F.sum("amount").over(place.rowsBetween(Window.unboundedPreceding, 0)))
    # from the far end back, so that the next end of each side is a row already seen
    back = Window.partitionBy(*keys).orderBy(F.desc("end"), "side")
    seen = back.rowsBetween(Window.unboundedPreceding, 0)
    owner = lambda side: F.last(F.when(F.col("side") == side, F.col("id")), ignorenulls=True).over(seen)
    return (ends.select(*keys, owner("demand").alias("demand_id"), owner("supply").alias("supply_id"),
                        (F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))).alias("amount"))
            .where("amount > 0"))
