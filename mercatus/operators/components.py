"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercatus.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked value's component: (node, component).

    ``links`` has two columns of one type; nulls link nothing. Alternates two
    steps until nothing changes: every node passes its smallest neighbour on to
    its larger neighbours, then to its smaller ones. Paths shorten in each
    round, so long chains need few rounds. Nodes without links aren't returned.
    """
    a, b = links.columns
    edges = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("component", "node"))
        larger = (with_smallest(both).where("component > node")
                  .select(F.col("component").alias("node"), F.col("smallest").alias("component")))
        smaller = with_smallest(larger.distinct())
        edges = stored(smaller.select(F.col("component").alias("node"), F.col("smallest").alias("component"))
                       .union(smaller.select("node", "smallest")).where("node != component").distinct(), "links")
    return edges


def with_smallest(edges: DataFrame) -> DataFrame:
    """Each (node, component) link with the smallest of the node and all its neighbours."""
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    return edges.join(least, "node").withColumn("smallest", F.least("node", "least"))
