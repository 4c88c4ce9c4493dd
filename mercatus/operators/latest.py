"""Pick the latest row per key by an explicit, total ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list, desc: bool = True) -> DataFrame:
    """Keep one row per ``keys``: the greatest (or least) by ``order_cols``.

    ``order_cols`` must break all ties, so the result does not depend on
    partitioning or arrival order.
    """
    ordering = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last()
                for c in order_cols] if all(isinstance(c, str) for c in order_cols) else order_cols
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")
