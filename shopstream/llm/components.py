"""Connected components of a link table, on Spark and within one batch."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored


def smallest_connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by pairs (a, b): the smallest node each one is connected to."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(up := root[root], root):
            root = up


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node, on either side, to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (
        both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        .where("node <> low").distinct()
    )


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = links.join(least, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two bigint columns ``node`` and ``low`` with ``low < node``.
    Returns ``node, component`` for every node that is not itself the smallest
    of its component; a table without links gives no rows.

    Two alternating steps pull every node towards the smallest one until
    nothing changes. A node with very many links costs one partial minimum in
    each task and a join that adaptive execution splits; links never meet on
    the driver. The number of rounds grows with the logarithm of the longest chain.
    """
    links = stored(links.distinct(), "links")
    state = None
    while True:
        row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if row[0] == 0 or tuple(row) == state:
            return links.withColumnRenamed("low", "component")
        state = tuple(row)
        links = stored(_to_smallest_below(_to_smallest_neighbour(links)), "links")
