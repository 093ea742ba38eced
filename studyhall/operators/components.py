"""Connected components of a graph given as a table of links.

Alternating star contraction: every node hands its larger neighbours to its
smallest one, then every node hands all its smaller neighbours to the smallest.
Links turn into stars around each component's smallest node within a number of
rounds that grows with the logarithm of the graph's size.  Each round is two
grouped minima and joins; the links stay in distributed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyhall.sources.tables import written


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (node, other) redirected to the smallest node among each node and its others."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    hub = F.least("node", "least")
    joined = links.join(least, "node")
    return (
        joined.select(F.col("other").alias("node"), hub.alias("other"))
        .union(least.select("node", hub.alias("other")))
        .where("node > other")
        .distinct()
    )


def _round(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    hub = F.least("node", "least")
    large = (
        both.where("other > node").join(least, "node").select(F.col("other").alias("node"), hub.alias("other"))
    )
    return _to_smallest(large.where("node > other").distinct())


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns ``node`` and ``root``.

    ``links`` has two columns of one orderable type; ``root`` is the smallest
    node reachable.  Roots are listed too.  Self-links and repeated links do no
    harm, nulls are dropped, and no links give an empty result.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    current = written(pairs.where("node > other").distinct(), "links")
    state = None
    while True:
        new = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
        current = written(_round(current), "links")
    return current.select("node", F.col("other").alias("root")).union(
        current.select("other", F.col("other").alias("root")).distinct()
    )
