"""History of synced records: every version of a record with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.sources import sync_records as R
from deliverylens.sources.tables import has_table, read_table, save_tables

KEYS = ["origin", "source", "stream", "record_key"]
TABLE = "sync_record_history"


def record_history(records: DataFrame) -> DataFrame:
    """One row per version: the record's keys, valid_from, valid_to (NULL for the current one) and its line.

    A version is dated by the record's cursor, in streams without one by its
    emission. Of the records with the same date the last emitted counts, then
    the greatest line; a version without a date comes before all others.
    """
    dated = [F.struct(F.lit(source), F.lit(stream)) for (source, stream), (_, cursor) in R.CATALOG.items() if cursor]
    time = F.when(F.struct("source", "stream").isin(dated), F.col("cursor")).otherwise(F.col("emitted_at"))
    versions = (R.usable_records(records).groupBy(*KEYS, time.alias("valid_from"))
                .agg(F.max(F.struct("emitted_at", "line")).alias("last")))
    by_time = Window.partitionBy(*KEYS).orderBy(F.asc_nulls_first("valid_from"))
    return versions.select(*KEYS, "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "last.line")


def extended_history(history: DataFrame, records: DataFrame) -> DataFrame:
    """The history with a later batch; late records take their place by time.

    Only records that the batch names are worked out anew. Adding the same batch
    again changes nothing.
    """
    named = R.usable_records(records).select(*KEYS).distinct()
    lines = history.join(named, KEYS, "left_semi").select("line").unionByName(records.select("line"))
    return history.join(named, KEYS, "left_anti").unionByName(record_history(lines))


def state_at(history: DataFrame, time) -> DataFrame:
    """The versions that were valid at a time."""
    at = F.lit(time).cast("timestamp")
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def run_sync_record_history(spark: SparkSession, root: str, store: str | None = None, output: str | None = None) -> DataFrame:
    """Write every version of the synced records as a table, extending the one in ``store`` if it has one."""
    records = read_table(spark, root, "sync_records")
    history = (extended_history(read_table(spark, store, TABLE), records) if store and has_table(spark, store, TABLE)
               else record_history(records))
    return save_tables(spark, {TABLE: history}, output)[TABLE]
