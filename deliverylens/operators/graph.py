"""Walks over parent links, done by pointer doubling.

Each round joins the current pointers with themselves, so every pointer
jumps twice as far: a chain of length L resolves in about log2(L) rounds,
each one a distributed join. Rows that are already resolved leave the loop,
and the state is checkpointed to the shared checkpoint folder every round so
the plan stays one join deep and a lost executor recomputes one round only.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.session import checkpoint_root


def root_ancestors(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent") -> DataFrame:
    """Each node's top-most ancestor and the number of links to it.

    A parent that names no existing node counts as absent, so that node is a
    root (depth 0). Nodes on or leading into a cycle get NULL root and depth.
    Node ids are assumed unique.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    ids = nodes.select(F.col(id_col).alias("x")).filter(F.col("x").isNotNull())
    links = nodes.select(F.col(id_col).alias("x"), F.col(parent_col).alias("p")).filter(F.col("x").isNotNull())
    # Resolve parents to existing nodes; a dangling parent makes a root.
    resolved = (links.join(ids.select(F.col("x").alias("p")), "p", "left_semi").select("x", "p"))
    state = (links.select("x").join(resolved, "x", "left")
             .select("x", F.coalesce("p", "x").alias("a"), F.when(F.col("p").isNull(), 0).otherwise(1).cast("long").alias("d"),
                     F.col("p").isNull().alias("done")))
    state = state.checkpoint()
    total = state.count()
    # Finished nodes stay where they were written; a round writes only the nodes still moving.
    finished, pending = state.filter(F.col("done")), state.filter(~F.col("done"))
    rounds = 0
    limit = max(1, math.ceil(math.log2(max(total, 2)))) + 1
    while rounds < limit:
        if pending.isEmpty():
            break
        hop = finished.unionByName(pending).select(F.col("x").alias("a"), F.col("a").alias("a2"), F.col("d").alias("d2"),
                           F.col("done").alias("done2"))
        moved = (pending.join(hop, "a", "left")
                 .select("x", F.col("a2").alias("a"), (F.col("d") + F.col("d2")).alias("d"),
                         F.col("done2").alias("done"))).checkpoint()
        finished, pending = finished.unionByName(moved.filter(F.col("done"))), moved.filter(~F.col("done"))
        rounds += 1
    return finished.unionByName(pending).select(F.col("x").alias(id_col),
                        F.when(F.col("done"), F.col("a")).alias("root"),
                        F.when(F.col("done"), F.col("d")).cast("int").alias("depth"))


def ancestors_of(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """The seeds and all that parent links lead to from them; one column, ``id``.

    ``links`` has ``id`` and ``parent``. Each round looks twice as far as the one
    before, so long chains take few rounds, and cycles end when nothing new turns up.
    """
    checkpoint_root(seeds.sparkSession)
    reached = seeds.select("id").distinct().checkpoint()
    found, jumps = [reached], links.select("id", "parent").where("parent is not null").distinct().checkpoint()
    while True:
        known = reduce(DataFrame.unionByName, found)
        reached = (known.join(jumps, "id").select(F.col("parent").alias("id")).distinct()
                   .join(known, "id", "left_anti").checkpoint())
        if reached.isEmpty():
            return known
        found.append(reached)
        jumps = jumps.join(jumps.select(F.col("id").alias("parent"), F.col("parent").alias("next")), "parent").select(
            "id", F.col("next").alias("parent")).distinct().checkpoint()
