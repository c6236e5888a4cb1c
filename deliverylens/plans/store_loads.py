"""Loading all three kinds of raw input into one store of canonical tables.

Endpoint calls come first, then CI and CD events, then sync records. A row that
was written later than an input says stays as it is, so the order of runs does
not matter for records, and a second run on the same input changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.plans import cicd_loads
from deliverylens.plans.apply import apply_calls, typed_table, write_specs
from deliverylens.plans.loads import merge_records
from deliverylens.sources import api_calls as A
from deliverylens.sources import cicd_events as C
from deliverylens.sources import sync_records as R
from deliverylens.sources.tables import materialise, new_folder, read_tables, save_tables, stored_tables, table_names

APPLIED = "applied_calls"


def stored_name(table: str) -> str:
    """The stored table of an endpoint's table: vcs_PullRequest is in vcs_pull_request."""
    return re.sub("(?<=[a-z])(?=[A-Z])", "_", table).lower()


def with_written_columns(old: DataFrame, written: DataFrame, keys: DataFrame) -> DataFrame:
    """A table with the columns that calls wrote (``keys``: id, columns); rows written later keep theirs."""
    new = written.join(keys, "id").select("id", F.struct("*").alias("_new"))
    both = old.join(new, "id", "full_outer")
    inserted = F.col("refreshedAt").isNull()
    newer = F.col("_new").isNotNull() & (inserted | (F.col("_new.refreshedAt") >= F.col("refreshedAt")))

    def value(name: str):
        ours = name == "origin" or name == "refreshedAt"
        given = newer if ours else newer & F.array_contains("_new.columns", name)
        if name not in written.columns:
            return F.col(name)
        fresh = F.col("_new")[name]
        return F.when(given, fresh.cast(old.schema[name].dataType) if name in old.columns else fresh).otherwise(
            F.col(name) if name in old.columns else F.lit(None)).alias(name)

    names = [*old.columns, *[c for c in written.columns if c not in old.columns]]
    return both.select("id", *[value(name) for name in names if name != "id"])


def merged_calls(calls: DataFrame, store: str | None) -> dict[str, DataFrame]:
    """The tables of ``store`` after all calls that were not applied to it before."""
    spark, existing = calls.sparkSession, stored_tables(calls.sparkSession, store)
    names = sorted({spec[1] for spec in write_specs()})
    known = {name: table for name in names if (table := existing(stored_name(name))) is not None}
    current = None
    for name, table in known.items():
        rows = table.select(F.lit(name).alias("table_name"), "id", "origin", "refreshedAt",
                            F.create_map().cast("map<string,string>").alias("values"))
        current = rows if current is None else current.unionAll(rows)
    applied = existing(APPLIED)
    # Sorted by table, so that each table reads only its own part.
    written, _ = materialise(apply_calls(calls, current, applied, touched_only=True).sortWithinPartitions("table_name"), "written-rows")
    tables = {}
    for name in names:
        rows = typed_table(written, name)
        keys = written.where(F.col("table_name") == name).select("id", F.map_keys("values").alias("columns"))
        tables[stored_name(name)] = with_written_columns(known[name], rows, keys) if name in known else rows
    ids = calls.select("call_id")
    tables[APPLIED] = (ids if applied is None else ids.unionByName(applied)).distinct()
    return tables


def load_report(t: dict, rejected: dict[str, DataFrame]) -> DataFrame:
    """Per input: how many records, deliveries or events were received, and how many could not be read."""
    count, report = F.count("*"), None
    for name, invalid in rejected.items():
        received = t[name].select("call_id").distinct() if name == "api_calls" else t[name]
        row = received.agg(count.alias("received")).join(invalid.agg(count.alias("invalid")))  # one row each
        row = row.select(F.lit(name).alias("input"), "received", "invalid")
        report = row if report is None else report.unionAll(row)
    return report


def run_load_store(spark: SparkSession, root: str, store: str | None = None, output: str | None = None) -> DataFrame:
    """Load sync output, endpoint calls and CI/CD events into one store; a row per input tells what was received.

    ``store`` is an earlier result to start from (default: an empty store), and
    ``output`` the new folder for all tables (default: one in the shared folder).
    What cannot be loaded is written there with its reason, as ``sync_rejected``,
    ``calls_rejected`` and ``cicd_rejected``.
    """
    t = read_tables(spark, root, "sync_records", "api_calls", "cicd_events")
    output = output or new_folder(spark, "store")
    after_calls, after_events = new_folder(spark, "store-calls"), new_folder(spark, "store-events")
    calls = save_tables(spark, merged_calls(t["api_calls"], store) | {"calls_rejected": A.invalid_calls(t["api_calls"])}, after_calls)
    rows, _ = materialise(cicd_loads.canonical_rows(t["cicd_events"]).sortWithinPartitions("table_name"), "event-rows")
    events = save_tables(spark, cicd_loads.merged_tables(rows, after_calls, store)
                         | {"cicd_rejected": C.invalid_events(t["cicd_events"])}, after_events)
    merge_records(t["sync_records"], output, after_events, after_calls, store)
    done, folders = set(table_names(spark, output)), [f for f in (after_events, after_calls, store) if f]
    latest = stored_tables(spark, *folders)
    rest = {name for folder in folders for name in table_names(spark, folder)} - done
    save_tables(spark, {name: latest(name) for name in rest}, output)
    return load_report(t, {"sync_records": R.invalid_records(t["sync_records"]), "api_calls": calls["calls_rejected"],
                           "cicd_events": events["cicd_rejected"]})
