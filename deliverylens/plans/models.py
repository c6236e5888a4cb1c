"""Running the transform models, and bringing a whole store to the current schema."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.catalog import GENERATED_COLUMNS, OPTIONAL_TABLES, STORE_SCHEMA
from deliverylens.functions.timefn import report_as_of
from deliverylens.operators import store as S
from deliverylens.plans.store import deployments_from_builds, incidents_from_tasks
from deliverylens.plans.tasks import task_creators
from deliverylens.sources.tables import has_table, new_folder, read_table, read_tables, table_path, write_table

INCREMENTAL_MODELS = {"deployment": deployments_from_builds, "incident": incidents_from_tasks}
CREATOR_COLUMNS = ["month", "year", "creator_identity_id", "num_tasks_created", "rank"]


def refresh_models(spark: SparkSession, t: dict, output: str, as_of, previous: str | None = None,
                   full_refresh: bool = False, on_schema_change: str = "ignore") -> DataFrame:
    """Write all models to the new folder ``output``; rows and failed rows of each.

    Deployments and incidents start from the tables in ``previous``, if there
    are any, and read only what was refreshed after them. Task creators are
    rebuilt, and fail where a value is missing.
    """
    for name, model in INCREMENTAL_MODELS.items():
        target = None
        if previous and not full_refresh and has_table(spark, previous, name):
            target = read_table(spark, previous, name)
        fresh = model(t, as_of, S.incremental_mark(target))
        write_table(S.materialize(target, fresh, "id", full_refresh, on_schema_change), table_path(output, name), "errorifexists")
    write_table(task_creators(t), table_path(output, "task_creators"), "errorifexists")
    missing = functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in CREATOR_COLUMNS])
    reports = [read_table(spark, output, name).agg(F.count(F.lit(1)).alias("row_count"), F.count_if(failed).alias("failed_rows"))
               .select(F.lit(name).alias("model"), "row_count", "failed_rows")
               for name, failed in [("deployment", F.lit(False)), ("incident", F.lit(False)), ("task_creators", missing)]]
    return functools.reduce(DataFrame.unionByName, reports)


def upgraded(df: DataFrame, name: str, as_of) -> DataFrame:
    """A table in the current schema with its generated columns; columns of its own are kept."""
    schema = STORE_SCHEMA[name] if name in STORE_SCHEMA else OPTIONAL_TABLES[name]
    generated = GENERATED_COLUMNS.get(name, [])
    known = {c for c, _ in schema} | {c for c, _, _ in generated}
    own = [(f.name, f.dataType.simpleString()) for f in df.schema if f.name not in known]
    return S.conform(df, schema + own, generated, as_of)


def fill_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, filled rows and distinct values of each table's id and generated columns.

    Values are counted before they are compared, so a value that fills a third
    of a table is combined before the shuffle.
    """
    columns = {name: [c for c, _, _ in GENERATED_COLUMNS.get(name, [])] + ["id"] for name in tables}
    values = [df.select(*[F.col(c).cast("string").alias(c) for c in columns[name]])
              .unpivot([], columns[name], "column_name", "value").withColumn("table_name", F.lit(name))
              for name, df in tables.items()]
    counts = (functools.reduce(DataFrame.unionByName, values).groupBy("table_name", "column_name", "value")
              .agg(F.count(F.lit(1)).alias("n")).groupBy("table_name", "column_name")
              .agg(F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
                   F.count("value").alias("distinct_values")))
    spark = next(iter(tables.values())).sparkSession
    every = spark.createDataFrame([(n, c) for n, cs in columns.items() for c in cs], "table_name string, column_name string")
    return every.join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *[F.coalesce(c, F.lit(0).cast("long")).alias(c)
                                       for c in ("row_count", "filled", "distinct_values")])


# ---- jobs over a folder of tables -------------------------------------------

def run_transform_models(spark: SparkSession, root: str, as_of=None, full_refresh: bool = False, previous: str | None = None,
                         output: str | None = None, on_schema_change: str = "ignore") -> DataFrame:
    """Refresh deployments and incidents, rebuild task creators and test the result."""
    t = read_tables(spark, root, "cicd_build", "cicd_pipeline", "tms_task")
    return refresh_models(spark, t, output or new_folder(spark, "models"), report_as_of(spark, as_of), previous,
                          full_refresh, on_schema_change)


def run_upgrade_store(spark: SparkSession, root: str, as_of=None, output: str | None = None) -> DataFrame:
    """Write all tables in the current schema to a new folder and report how well generated columns are filled."""
    output = output or new_folder(spark, "upgraded-store")
    names = list(STORE_SCHEMA) + [n for n in OPTIONAL_TABLES if has_table(spark, root, n)]
    for name in names:
        write_table(upgraded(read_table(spark, root, name), name, report_as_of(spark, as_of)), table_path(output, name),
                    "errorifexists")
    return fill_report(read_tables(spark, output, *names))
