"""Connected components of a large graph, by alternating star contractions in Spark."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of `edges` (a, b: long) to the smallest node it is connected to.

    Each round links neighbours to the smallest node around them, first the larger ones, then
    the smaller ones, until every component is a star; their number grows with the logarithm
    of the longest chain. Each round is checkpointed in the cluster's shared folder. Returns
    node and root for nodes that are not themselves a root.
    """
    a, b = F.col("a"), F.col("b")
    stars = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.unionAll(stars.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where(b > a).join(lowest, "a").select(b.alias("a"), F.col("low").alias("b"))
        larger = larger.unionAll(lowest.where("a <> low").select("a", F.col("low").alias("b"))).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(b.alias("a"), F.col("low").alias("b"))
        stars = smaller.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
    return stars.select(a.alias("node"), b.alias("root"))


def _fingerprint(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def local_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest index connected to each of `size` nodes by the links a-b."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
