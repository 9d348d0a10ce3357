"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.store import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node id reachable from every node: node, component.

    ``edges`` has long columns a and b.  Every round hangs each node's larger neighbours, then the node itself, on the
    smallest neighbour it knows, until all edges of a component point at its smallest node.  Nodes that are only linked
    with themselves are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        outer = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(smallest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = inner.union(smallest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(links.select("b", "b").distinct())
        state = seen
