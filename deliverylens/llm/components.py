"""Connected components of a link table that is too large for one machine.

``connected_components`` alternates the large-star and small-star steps: each
round rewires every node to the smallest id it can see, until only stars with
the component's smallest id in the centre are left. Each round is written to
the shared folder, so a lost executor costs one round at most.

``LocalForest`` merges the links that one task found, so a task hands on at
most one link per node however dense its group of links is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.sources.tables import discard, materialise


class LocalForest:
    """Union-find over 0..n-1 with links given as arrays; the root is the smallest member."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        found = self.parent[nodes]
        while True:
            up = self.parent[found]
            if np.array_equal(up, found):
                return found
            found = up

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(self.parent, b, a)
        self.parent = self.roots(np.arange(len(self.parent)))


def _rewire(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step over edges (a > b): larger neighbours, or the smaller ones and the node, go to the minimum.

    The minimum per node is a partial aggregate and the join back can be
    split, so a hub that holds most links does not end up in one task.
    """
    if both_ways:
        around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    low = around.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = around.join(low, "a")
    if both_ways:
        rewired = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        rewired = joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            low.select("a", F.col("low").alias("b")))
    return rewired.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its component.

    ``edges`` has two bigint columns ``a`` and ``b``. Rows with a null or
    with a = b are ignored; the order within a row and repeats do not matter.
    Returns (node, component), one row for each node that has a link.
    """
    spark = edges.sparkSession
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, path = materialise(now, "links")
    mark = None
    while True:
        # The set of links as one row: unchanged sums mean that the stars are complete.
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == found or not found[0]:
            break
        mark = found
        following, following_path = materialise(_rewire(_rewire(now, True), False), "links")
        discard(spark, path)
        now, path = following, following_path
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(stars.select(F.col("component").alias("node"), "component").distinct())
