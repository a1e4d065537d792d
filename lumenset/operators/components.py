"""Connected components of a graph of any size and shape.

The links are rewritten in rounds until each node is linked straight to the least node it can reach.
A round first links every node's greater neighbours to the least of its neighbours, then each node
and its lesser neighbours to the least of them. Both steps keep every component connected, and the
number of rounds grows with the logarithm of the longest chain. The rounds are joins and minima that
Spark combines before each shuffle, so a node with very many links is split over tasks. Each round's
links are written to the shared folder, so lost executors cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenset.session import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Each row of ``links`` (node, other) with ``least``, the least of the node and its others."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least.select("node", F.least("node", "least").alias("least")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link, named by its least node.

    ``links`` has two columns of one orderable type; their names and the direction of a link do not
    matter. Links with a null end are ignored; a link of a node to itself only makes the node known.
    The result has columns ``node`` and ``component`` and one row for each node.
    """
    one, other = links.columns
    pairs = links.select(F.col(one).alias("a"), F.col(other).alias("b")).where("a is not null and b is not null")
    lone = stored(pairs.where("a = b").select("a").distinct(), "lone-nodes")
    current = stored(
        pairs.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
        "component-links",
    )
    mark = None
    while True:
        found = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if found == mark:
            break
        mark = found
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        greater = _to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        lesser = _to_least(greater.distinct())
        current = stored(
            lesser.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(lesser.select("node", F.col("least").alias("other")))
            .distinct(),
            "component-links",
        )
    roots = current.select(F.col("other").alias("node")).unionByName(
        lone.select(F.col("a").alias("node")).join(current, "node", "left_anti")
    )
    return current.select("node", F.col("other").alias("component")).unionByName(
        roots.distinct().select("node", F.col("node").alias("component"))
    )
