"""Streaming jobs: live counts and continuously maintained tables.

Each job reads a folder of Parquet files (new files are new input) with an
explicit schema, keeps its state in a checkpoint, and writes exactly-once
epoch deltas (``sinks``). Running a job again with the same checkpoint only
processes files it has not seen; restarting after a stop loses and repeats
nothing. No watermark is set: late rows must still count in their week or
day, and the state is bounded by the number of groups (weeks x repositories,
days x categories, one row per entity), not by the number of rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.timefn import sunday_week, utc_date
from deliverylens.session import checkpoint_root
from deliverylens.sources import cicd_events as C
from deliverylens.sources import sync_records as R
from deliverylens.sources.tables import stream_reader, table_path
from deliverylens.streaming.sinks import current_view, run_available_now, write_epoch_deltas


def _read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    reader, folder = stream_reader(spark, source, schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


# ---- live counts -------------------------------------------------------------------

def merged_pr_counts(prs: DataFrame) -> DataFrame:
    """Merged pull requests per repository and Sunday week of mergedAt (streaming or batch)."""
    return (prs.filter(F.col("mergedAt").isNotNull())
            .groupBy("repository", sunday_week("mergedAt").alias("week")).agg(F.count(F.lit(1)).alias("count")))


def build_status_counts(builds: DataFrame) -> DataFrame:
    """Builds per UTC day of createdAt and status category (streaming or batch)."""
    return (builds.filter(F.col("createdAt").isNotNull())
            .groupBy(utc_date("createdAt").alias("day"), F.col("status.category").alias("statusCategory"))
            .agg(F.count(F.lit(1)).alias("count")))


def run_counts(spark: SparkSession, source: str, schema, counts_fn, keys: list[str], out: str, checkpoint: str,
               max_files: int | None = None, compact_every: int = 100) -> DataFrame:
    """Run a counting job over everything available now and return the current counts."""
    stream = counts_fn(_read_stream(spark, source, schema, max_files))
    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_epoch_deltas(out, keys, ["count"], compact_every)))
    run_available_now(writer)
    return current_view(spark, out, keys, ["count"])


# ---- latest row per key ----------------------------------------------------------------

DEPLOYMENT_COLUMNS = ["uid", "source", "application", "envCategory", "statusCategory", "startedAt", "endedAt",
                      "artifact", "origin"]


def latest_deployments_stream(events: DataFrame) -> DataFrame:
    """Streaming latest event per deployment id (as ``cicd_events.deployments`` in batch)."""
    rows = C.cd_rows(events)
    order = F.struct(F.col("received_at").alias("_r"), F.col("deploy_end_time").try_cast("decimal(38,0)").alias("_t"),
                     "deploy_id", "deploy_source", "application", "environment", "deploy_status",
                     "deploy_start_time", "deploy_end_time", "artifact_id", "origin", "run")
    best = rows.groupBy("id").agg(F.max(order).alias("w"))
    return best.select(
        "id", F.col("w.deploy_id").alias("uid"), F.col("w.deploy_source").alias("source"),
        F.col("w.application").alias("application"), F.col("w.environment").alias("envCategory"),
        F.col("w.deploy_status").alias("statusCategory"),
        C.epoch_ms("w.deploy_start_time").alias("startedAt"),
        C.epoch_ms("w.deploy_end_time").alias("endedAt"),
        F.col("w.artifact_id").alias("artifact"), F.col("w.origin").alias("origin"))


RECORD_COLUMNS = ["cursor", "emitted_at", "line"]
RECORD_KEYS = ["origin", "source", "stream", "record_key"]


def latest_records_stream(records: DataFrame) -> DataFrame:
    """Streaming latest record per (origin, source, stream, key) (as ``sync_records.latest_records``)."""
    usable = R.usable_records(records)
    return (usable.groupBy(*RECORD_KEYS).agg(F.max(F.struct("cursor", "emitted_at", "line")).alias("b"))
            .select(*RECORD_KEYS, "b.cursor", "b.emitted_at", "b.line"))


def run_latest(spark: SparkSession, stream: DataFrame, keys: list[str], columns: list[str], out: str,
               checkpoint: str, compact_every: int = 100) -> DataFrame:
    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_epoch_deltas(out, keys, columns, compact_every)))
    run_available_now(writer)
    return current_view(spark, out, keys, columns)


def run_quarantine(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append rejected rows to a quarantine table (the file sink is exactly-once)."""
    writer = (stream.writeStream.outputMode("append").format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    run_available_now(writer)


# ---- jobs over a folder of tables -------------------------------------------

def _scratch(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_root(spark), "streams", f"{name}-{uuid.uuid4().hex}")


def run_stream_live_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Weekly merged pull requests per repository, maintained from a stream of PR rows."""
    work = work or _scratch(spark, "live_counts")
    source = table_path(root, "vcs_pull_request")
    schema = spark.read.parquet(source).schema
    return run_counts(spark, source, schema, merged_pr_counts, ["repository", "week"],
                      os.path.join(work, "out"), os.path.join(work, "checkpoint"))


def run_stream_build_status_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Daily builds per status category, maintained from a stream of build rows."""
    work = work or _scratch(spark, "build_status_counts")
    source = table_path(root, "cicd_build")
    schema = spark.read.parquet(source).schema
    return run_counts(spark, source, schema, build_status_counts, ["day", "statusCategory"],
                      os.path.join(work, "out"), os.path.join(work, "checkpoint"))


def run_stream_cicd_events(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The deployment table kept current from a stream of CI/CD events; malformed events quarantined."""
    work = work or _scratch(spark, "cicd_events")
    source = table_path(root, "cicd_events")
    schema = spark.read.parquet(source).schema
    events = _read_stream(spark, source, schema)
    run_quarantine(C.invalid_events(events), os.path.join(work, "quarantine"), os.path.join(work, "ckpt-q"))
    return run_latest(spark, latest_deployments_stream(_read_stream(spark, source, schema)), ["id"],
                      DEPLOYMENT_COLUMNS, os.path.join(work, "out"), os.path.join(work, "checkpoint"))


def run_stream_sync_records(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per-stream latest records kept current from a stream of sync lines; bad lines quarantined."""
    work = work or _scratch(spark, "sync_records")
    source = table_path(root, "sync_records")
    schema = spark.read.parquet(source).schema
    run_quarantine(R.invalid_records(_read_stream(spark, source, schema)), os.path.join(work, "quarantine"),
                   os.path.join(work, "ckpt-q"))
    return run_latest(spark, latest_records_stream(_read_stream(spark, source, schema)), RECORD_KEYS,
                      RECORD_COLUMNS, os.path.join(work, "out"), os.path.join(work, "checkpoint"))
