"""Number the rows of each group in order, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercatus.session import checkpointed


def numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``, counting from 1 within each ``group`` by ``order``, which must break all ties.

    Rows are cut into ranges that one task each can sort. A range starts where
    the counts of those before it end. Groups must not be null.
    """
    ranges = checkpointed(df.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy(group, "range").count()
              .select(group, "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order))
    return (ranges.withColumn(name, within).join(before, [group, "range"])
            .withColumn(name, (F.col(name) + F.col("before")).cast("int")).drop("range", "before"))
