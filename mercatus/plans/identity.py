"""Product identities: connected components of co-occurring SKUs, FNSKUs and ASINs.

Nodes are (instance_id, kind, value) identifiers; two nodes are linked
when they appear in the same catalog row, report row or inventory summary.
A product identity is a connected component, labelled by its smallest
``kind:value``.

Chains of any length are followed. A row contributes at most three edges, so
no group ever emits pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercatus.functions.text import strip_text
from mercatus.operators import connected_components
from mercatus.plans.reports import cell, report_rows
from mercatus.sources.tables import read_table


def _node(kind: str, value: Column) -> Column:
    v = strip_text(value)
    return F.when(F.length(v) > 0, F.concat(F.lit(kind + ":"), v))


def _triples(listings: DataFrame, rows: DataFrame, pages: DataFrame) -> DataFrame:
    """(instance_id, sku node, fnsku node, asin node) for every source row."""
    parts = [listings.select("instance_id", _node("sku", F.col("sku")).alias("s"), _node("fnsku", F.col("fnsku"))
                             .alias("f"), _node("asin", F.col("asin")).alias("a"))]
    ledger = report_rows(rows, "inventory_ledger")
    parts.append(ledger.select("instance_id", _node("sku", cell("msku")).alias("s"), _node("fnsku", cell("fnsku"))
                               .alias("f"), _node("asin", cell("asin")).alias("a")))
    other = report_rows(rows).where(F.col("report_type").isin("customer_returns", "reimbursements", "removal_orders",
                                                              "removal_shipments"))
    parts.append(other.select("instance_id", _node("sku", cell("sku")).alias("s"), _node("fnsku", cell("fnsku"))
                              .alias("f"), _node("asin", cell("asin")).alias("a")))
    summaries = pages.select("instance_id", F.explode("summaries").alias("x"))
    parts.append(summaries.select("instance_id", _node("sku", F.col("x.sellerSku")).alias("s"),
                                  _node("fnsku", F.col("x.fnSku")).alias("f"), _node("asin", F.col("x.asin")).alias("a")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def graph(listings: DataFrame, rows: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct nodes and undirected edges (both directions) of the identifier graph."""
    t = _triples(listings, rows, pages)
    nodes = (t.select("instance_id", F.explode(F.array_compact(F.array("s", "f", "a"))).alias("node"))
             .distinct())
    pairs = F.array(F.struct(F.col("s").alias("x"), F.col("f").alias("y")),
                    F.struct(F.col("f").alias("x"), F.col("a").alias("y")),
                    F.struct(F.col("s").alias("x"), F.col("a").alias("y")))
    e = (t.select("instance_id", F.explode(pairs).alias("p"))
         .where(F.col("p.x").isNotNull() & F.col("p.y").isNotNull())
         .select("instance_id", F.col("p.x").alias("src"), F.col("p.y").alias("dst")))
    edges = e.unionByName(e.select("instance_id", F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return nodes, edges


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(instance_id, node, label): the smallest node of each node's connected component."""
    links = edges.select(F.struct("instance_id", F.col("src").alias("node")).alias("a"),
                         F.struct("instance_id", F.col("dst").alias("node")).alias("b"))
    linked = connected_components(links).select("node.*", F.col("component.node").alias("label"))
    return (nodes.join(linked, ["instance_id", "node"], "left")
            .select("instance_id", "node", F.coalesce("label", "node").alias("label")))


def clusters(listings: DataFrame, rows: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per identifier with its identity cluster and the cluster size."""
    nodes, edges = graph(listings, rows, pages)
    labels = components(nodes, edges)
    sizes = labels.groupBy("instance_id", "label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    out = labels.join(sizes, ["instance_id", "label"])
    kind = F.substring_index("node", ":", 1)
    value = F.expr("substring(node, instr(node, ':') + 1)")
    return out.select("instance_id", kind.alias("kind"), value.alias("value"), F.col("label").alias("cluster"),
                      "cluster_size")


def sku_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    return clusters(read_table(spark, base, "listings"), read_table(spark, base, "fba_report_rows"),
                    read_table(spark, base, "inventory_pages"))
