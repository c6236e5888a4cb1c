"""Endpoint calls applied continuously, exactly once across restarts.

Each micro-batch is folded into the store as the earlier batches left it
(``plans.apply``). The store is kept in shards by a hash of table and id, and a
batch reads only those that hold a row it writes or requires, so what it reads does
not grow with the rest. Only the rows that it touches are written, to the batch's
own epoch folder, together with the call ids it delivered; every
``COMPACT_EVERY`` batches both logs are merged into a base. A retried batch
reads the same earlier epochs and rewrites the same folders, and a delivery
seen in an earlier batch is skipped, so neither a restart nor a replay changes
the result. The source offsets live in the checkpoint.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.plans.apply import apply_writes, looked_up_rows, projected_writes, store_summary
from deliverylens.session import checkpoint_root
from deliverylens.sources.tables import make_folder, stream_reader, table_path
from deliverylens.streaming.sinks import current_view, epochs, numbered, run_available_now, shard, write_epoch_deltas


COMPACT_EVERY = 50
SHARDS = 32  # of a new store; a store keeps the number that it was made with
STORE_KEYS = ["table_name", "id"]
STORE_COLUMNS = ["origin", "refreshedAt", "values"]
STORE_SCHEMA = "table_name string, id string, origin string, refreshedAt timestamp, values map<string,string>"
SEEN_SCHEMA = "call_id long, batch long"


@dataclass
class ShardedLog:
    """Rows by key, as the batches left them, in shards that can be read one by one."""

    spark: SparkSession
    folder: str
    keys: list[str]
    columns: list[str]
    schema: str
    shards: int
    compact_every: int = COMPACT_EVERY

    def view(self, upto: int | None = None, wanted: DataFrame | None = None) -> DataFrame | None:
        """The rows after the batches up to ``upto``; with ``wanted``, only the shards that hold its keys."""
        if not any(upto is None or e <= upto for e in epochs(self.spark, self.folder)):
            return None
        only = None if wanted is None else [
            r.shard for r in wanted.select(shard(self.keys, self.shards).alias("shard")).distinct().collect()]
        return current_view(self.spark, self.folder, self.keys, self.columns, upto, self.schema, only)

    def write(self, rows: DataFrame, epoch_id: int) -> None:
        write_epoch_deltas(self.folder, self.keys, self.columns, self.compact_every, self.schema, self.shards)(rows, epoch_id)


def _logs(spark: SparkSession, work: str, compact_every: int = COMPACT_EVERY, shards: int = SHARDS) -> tuple[ShardedLog, ShardedLog]:
    """The store and the delivered calls; the number of shards is the name of a folder beside them."""
    known = numbered(spark, os.path.join(work, "layout"), "shards")
    shards = known[0] if known else shards
    if not known:
        make_folder(spark, os.path.join(work, "layout", f"shards={shards}"))
    return (ShardedLog(spark, os.path.join(work, "store"), STORE_KEYS, STORE_COLUMNS, STORE_SCHEMA, shards, compact_every),
            ShardedLog(spark, os.path.join(work, "processed"), ["call_id"], ["batch"], SEEN_SCHEMA, shards, compact_every))


def apply_batch_fn(spark: SparkSession, work: str, compact_every: int = COMPACT_EVERY, shards: int = SHARDS):
    store, processed = _logs(spark, work, compact_every, shards)

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        calls = batch.persist()
        delivered = calls.select("call_id").distinct()
        seen = processed.view(epoch_id - 1, delivered)
        fresh = calls if seen is None else calls.join(seen.select("call_id"), "call_id", "left_anti")
        writes = projected_writes(fresh).persist()
        current = store.view(epoch_id - 1, looked_up_rows(writes))
        store.write(apply_writes(writes, current, touched_only=True), epoch_id)
        processed.write(delivered.withColumn("batch", F.lit(epoch_id).cast("long")), epoch_id)
        writes.unpersist()
        calls.unpersist()

    return apply_batch


def current_store(spark: SparkSession, work: str) -> DataFrame:
    store = _logs(spark, work)[0].view()
    return spark.createDataFrame([], STORE_SCHEMA) if store is None else store


def run_apply_stream(spark: SparkSession, source: str, schema, work: str, max_files: int | None = None,
                     compact_every: int = COMPACT_EVERY, shards: int = SHARDS) -> DataFrame:
    """Apply every call file available now and return the current store."""
    reader, folder = stream_reader(spark, source, schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = (reader.parquet(folder).writeStream.option("checkpointLocation", os.path.join(work, "checkpoint"))
              .foreachBatch(apply_batch_fn(spark, work, compact_every, shards)))
    run_available_now(writer)
    return current_store(spark, work)


def run_stream_apply_api_calls(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """All canonical tables kept current from a stream of endpoint calls (store summary form)."""
    work = work or os.path.join(checkpoint_root(spark), "streams", f"apply-{uuid.uuid4().hex}")
    source = table_path(root, "api_calls")
    schema = spark.read.parquet(source).schema
    return store_summary(run_apply_stream(spark, source, schema, work))
