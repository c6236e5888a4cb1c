"""Exactly-once output for streaming aggregates.

A streaming aggregate in update mode emits, per micro-batch, the groups that
changed. ``write_epoch_deltas`` writes those rows to ``<out>/epoch=<id>``:
a batch that is retried after a failure rewrites its own folder, so replays
change nothing. The current table is the row of the latest epoch per key
(``current_view``), a partial aggregation over the deltas. The checkpoint
holds the source offsets and the aggregation state, so a restarted query
resumes where it stopped without counting anything twice.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def numbered(spark: SparkSession, out: str, prefix: str) -> list[int]:
    """Numbers of the ``<prefix>=<n>`` folders under ``out`` (listed through Hadoop's FileSystem)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def shard(keys: list[str], shards: int) -> Column:
    """The part of a store that holds a key."""
    return F.pmod(F.xxhash64(*keys), F.lit(shards)).cast("int")


def write_epoch_deltas(out: str, keys: list[str] | None = None, columns: list[str] | None = None,
                       compact_every: int = 100, schema: str | None = None, shards: int = 0):
    """A ``foreachBatch`` function writing each micro-batch to its own epoch folder.

    With ``keys`` and ``columns`` given, every ``compact_every`` epochs the
    current view is also written as ``base=<epoch>``, so readers skip the
    deltas before it. Rewriting the same base on a retry gives the same rows.
    With ``shards`` the rows, of the given schema, are partitioned by a hash of their keys, so that
    ``current_view`` can read some of them only.
    """

    def save(rows: DataFrame, name: str, epoch_id: int) -> None:
        rows = rows.withColumn("epoch", F.lit(epoch_id).cast("long"))
        if shards:
            rows = rows.withColumn("shard", shard(keys, shards)).hint("rebalance", "shard")
        writer = rows.write.mode("overwrite")
        (writer.partitionBy("shard") if shards else writer).parquet(os.path.join(out, f"{name}={epoch_id}"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        save(batch, "epoch", epoch_id)
        if keys and columns and compact_every and epoch_id > 0 and epoch_id % compact_every == 0:
            spark = batch.sparkSession
            save(current_view(spark, out, keys, columns, epoch_id, schema), "base", epoch_id)

    return write


def current_view(spark: SparkSession, out: str, keys: list[str], schema_columns: list[str],
                 upto: int | None = None, schema: str | None = None, only: list[int] | None = None) -> DataFrame:
    """The latest emitted row per key: the newest base plus the epoch deltas after it.

    For output written in shards, ``schema`` is that of its rows, and ``only``
    lists the shards to read.
    """
    bases = [b for b in numbered(spark, out, "base") if upto is None or b < upto]
    first = bases[-1] if bases else -1
    paths = [os.path.join(out, f"base={first}")] if bases else []
    paths += [os.path.join(out, f"epoch={e}") for e in numbered(spark, out, "epoch")
              if e > first and (upto is None or e <= upto)]
    if not paths:
        raise ValueError(f"no output under {out}")
    if schema is None:
        deltas = spark.read.parquet(*paths)
    else:  # partitioned folders need their root, and batches without rows leave no files to read a schema from
        reader = spark.read.schema(f"{schema}, epoch long, shard int")
        parts = [reader.option("basePath", path).parquet(path) for path in paths if bases and path == paths[0]]
        if len(paths) > len(parts):
            parts.append(reader.option("basePath", out).parquet(*paths[len(parts):]))
        deltas = reduce(DataFrame.unionByName, parts)
    if only is not None:
        deltas = deltas.where(F.col("shard").isin(only))
    latest = F.max_by(F.struct(*[F.col(c) for c in schema_columns]), F.col("epoch")).alias("r")
    return deltas.groupBy(*keys).agg(latest).select(*keys, *[F.col("r")[c].alias(c) for c in schema_columns])


def run_available_now(stream_writer) -> None:
    """Process everything the source holds now, then stop."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def epochs(spark: SparkSession, out: str) -> list[int]:
    """Epoch numbers written under ``out``."""
    return numbered(spark, out, "epoch")
