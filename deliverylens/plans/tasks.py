"""Task dashboard jobs, task-stage durations and task models.

Stage durations are computed inside each task's ``statusChangelog`` array
with higher-order functions: entries are ordered, paired with their
successor and turned into durations within the row, so ordering a task's
history needs no shuffle. Only the per-(task, stage) sums are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.functions.common import not_equal_or_null
from deliverylens.functions.timefn import (
    in_range, last_days_window, parse_instant, report_as_of, utc_date,
)
from deliverylens.sources.tables import read_tables

DEFAULT_STAGE_ORIGIN = "myjirasrc"


def _status_is(value: str) -> Column:
    return F.col("status.category") == F.lit(value)


def total_tasks(t: dict) -> DataFrame:
    """All tasks of any source, type or status."""
    return t["tms_task"].agg(F.count(F.lit(1)).alias("count"))


def tasks_open(t: dict) -> DataFrame:
    """Tasks whose status category is exactly 'Todo'."""
    return t["tms_task"].filter(_status_is("Todo")).agg(F.count(F.lit(1)).alias("count"))


def tasks_created(t: dict, as_of) -> DataFrame:
    """Tasks created in ``[today-30, today)``, today excluded."""
    window = last_days_window(as_of, 30, include_today=False)
    return t["tms_task"].filter(in_range("createdAt", window)).agg(F.count(F.lit(1)).alias("count"))


def tasks_completed(t: dict, as_of) -> DataFrame:
    """Done tasks with updatedAt in the last 30 days."""
    window = last_days_window(as_of, 30)
    return (t["tms_task"].filter(_status_is("Done") & in_range("updatedAt", window))
            .agg(F.count(F.lit(1)).alias("count")))


def tasks_created_by_day(t: dict, as_of) -> DataFrame:
    """Tasks created in the last 30 days that are still 'Todo', per UTC day."""
    window = last_days_window(as_of, 30)
    return (t["tms_task"].filter(_status_is("Todo") & in_range("createdAt", window))
            .groupBy(utc_date("createdAt").alias("day")).agg(F.count(F.lit(1)).alias("count")))


def tasks_completed_by_day(t: dict, as_of) -> DataFrame:
    """Done tasks per UTC day of updatedAt, last 30 days."""
    window = last_days_window(as_of, 30)
    return (t["tms_task"].filter(_status_is("Done") & in_range("updatedAt", window))
            .groupBy(utc_date("updatedAt").alias("day")).agg(F.count(F.lit(1)).alias("count")))


_STAGE = "struct<category:string,detail:string>"


def _stage_of(entry: Column) -> Column:
    # A NULL status object still names a stage: (NULL, NULL).
    return F.struct(entry["status"]["category"].alias("category"),
                    entry["status"]["detail"].alias("detail"))


def stage_durations(tasks: DataFrame, as_of) -> DataFrame:
    """One row per changelog entry: the task's columns, the stage and its milliseconds.

    Entries are ordered by changedAt (NULLs last), ties by array position. A
    stage lasts until the next entry's changedAt; the last one until
    ``as_of``. A NULL bound gives a NULL duration.
    """
    as_of_ms = int(parse_instant(as_of).timestamp() * 1000)
    keyed = F.transform(F.coalesce(F.col("statusChangelog"), F.array()),
                        lambda e, i: F.struct(e["changedAt"].isNull().alias("n"),
                                              e["changedAt"].alias("t"), i.alias("p"),
                                              _stage_of(e).alias("s")))
    # The outer transform binds the sorted history, so it is sorted once and not again for each entry.
    with_end = F.transform(F.array(F.array_sort(keyed)), lambda ordered: F.transform(
        ordered,
        lambda e, i: F.struct(
            e["s"].alias("s"),
            (F.when(i + 1 < F.size(ordered), F.get(ordered, i + 1)["t"]).otherwise(F.lit(as_of_ms))
             - e["t"]).alias("d"))))[0]
    return (tasks.withColumn("entry", F.explode(with_end))
            .select("*", F.col("entry.s").alias("stage"), F.col("entry.d").alias("d"))
            .drop("entry"))


def task_status_detail(t: dict, as_of, origin: str = DEFAULT_STAGE_ORIGIN) -> DataFrame:
    """Milliseconds each task of one origin spent in each stage.

    Done tasks (``lower(status.category) = 'done'``) also get a 0 row for
    every stage measured on any kept task that they lack; a stage with a
    NULL part never counts as present, so it always gets a 0 row.
    """
    tasks = (t["tms_task"].filter(F.col("origin") == F.lit(origin))
             .select("id", "uid", "name", F.col("createdAt").alias("created_at"),
                     F.col("status.category").alias("current_status_category"),
                     F.col("statusChangedAt").alias("current_status_changed_at"), "statusChangelog"))
    task_cols = ["id", "uid", "name", "created_at", "current_status_category", "current_status_changed_at"]
    durations = stage_durations(tasks, as_of)
    measured = (durations.groupBy(*task_cols, "stage").agg(F.sum("d").alias("status_stage_duration")))

    # The stage vocabulary: one row holding every distinct stage measured.
    vocabulary = durations.agg(F.collect_set("stage").alias("all_stages"))

    # A done task's own stages, taken from its own row. Stages with a NULL
    # part never match, except that a 0 row identical to a measured one
    # (a NULL-part stage whose total is exactly 0) is not repeated.
    own = F.transform(F.coalesce(F.col("statusChangelog"), F.array()), _stage_of)
    complete_own = F.filter(own, lambda s: s["category"].isNotNull() & s["detail"].isNotNull())
    done = tasks.filter(F.lower(F.col("current_status_category")) == F.lit("done"))
    zero_measured = (durations.filter(F.lower(F.col("current_status_category")) == F.lit("done"))
                     .filter(F.col("stage.category").isNull() | F.col("stage.detail").isNull())
                     .groupBy("id", "stage").agg(F.sum("d").alias("total"))
                     .filter(F.col("total") == 0)
                     .groupBy("id").agg(F.collect_list("stage").alias("zero_null_stages")))
    zero_rows = (done.withColumn("own", F.array_distinct(complete_own))
                 .join(zero_measured, "id", "left")
                 # the vocabulary is a single row: every done task gets the same stage list
                 .crossJoin(F.broadcast(vocabulary))
                 .withColumn("missing", F.array_except(
                     "all_stages", F.array_union("own", F.coalesce("zero_null_stages", F.array().cast(f"array<{_STAGE}>")))))
                 .select(*task_cols, F.explode("missing").alias("stage"))
                 .withColumn("status_stage_duration", F.lit(0).cast("long")))
    out = measured.unionByName(zero_rows)
    return out.select(*task_cols, F.col("stage.category").alias("status_stage_category"),
                      F.col("stage.detail").alias("status_stage_detail"),
                      F.col("status_stage_duration").cast("long").alias("status_stage_duration"))


def task_cycle_time_distribution(t: dict, as_of, origin: str = DEFAULT_STAGE_ORIGIN) -> DataFrame:
    """Distinct tasks per not-done stage and day band.

    days = milliseconds * 1.15e-8 (this factor, as the dashboard uses, not
    1/86,400,000). Bands: < 2 '0-1', < 5 '2-4', < 9 '5-8', < 13 '9-12', else
    'over 12'; a NULL duration lands in 'over 12'.
    """
    rows = task_status_detail(t, as_of, origin).filter(
        not_equal_or_null("status_stage_category", "Done"))
    days = F.col("status_stage_duration") * F.lit(1.15e-8)
    band = (F.when(days < 2, "0-1").when(days < 5, "2-4").when(days < 9, "5-8")
            .when(days < 13, "9-12").otherwise("over 12"))
    return (rows.groupBy("status_stage_category", "status_stage_detail", band.alias("band"))
            .agg(F.count_distinct("id").alias("count")))


def task_creators(t: dict) -> DataFrame:
    """Tasks created per creator per UTC calendar month, ranked within the month."""
    d = utc_date("createdAt")
    tasks = t["tms_task"].select("id", F.month(d).alias("month"), F.year(d).alias("year"),
                                 F.col("creator").alias("creator_identity_id"))
    counts = (tasks.groupBy("month", "year", "creator_identity_id")
              .agg(F.count_distinct("id").alias("num_tasks_created")))
    w = Window.partitionBy("month", "year").orderBy(F.desc("num_tasks_created"))
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def not_null_failures(df: DataFrame, columns) -> DataFrame:
    """Failing-row counts of a not-null test per column, in one pass."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, failures)")


def tasks_by_additional_field(t: dict, field: str = "team", value: str = "Alpha") -> DataFrame:
    """Tasks whose open JSON attributes hold ``field`` with the exact text ``value``.

    Only a JSON string equal to the value matches: numbers, NULL,
    unparsable or non-object attributes never do.
    """
    v = F.try_parse_json(F.col("additionalFields"))
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    path = "$." + field if field.isidentifier() else "$['" + field.replace("'", "\\'") + "']"
    field_value = F.try_variant_get(v, path, "variant")
    is_text = F.schema_of_variant(field_value) == F.lit("STRING")
    text = F.try_variant_get(v, path, "string")
    cond = v.isNotNull() & is_object & is_text & (text == F.lit(value))
    return t["tms_task"].filter(F.coalesce(cond, F.lit(False))).select(
        "id", "uid", F.col("status.category").alias("statusCategory"))


def sprint_commitment(t: dict) -> DataFrame:
    """Planned and reported points of each sprint beside the points of its done tasks."""
    tasks = (t["tms_task"].filter(F.col("sprint").isNotNull())
             .groupBy(F.col("sprint").alias("id"))
             .agg(F.sum(F.when(_status_is("Done"), F.col("points"))).alias("done"),
                  F.count(F.lit(1)).alias("tasks")))
    sprints = t["tms_sprint"].select("id", "name", F.col("plannedPoints").cast("double").alias("plannedPoints"),
                                     F.col("completedPoints").cast("double").alias("completedPoints"))
    return (sprints.join(tasks, "id", "left")
            .select("id", "name", "plannedPoints", "completedPoints",
                    F.round(F.coalesce(F.col("done").cast("double"), F.lit(0.0)), 9).alias("done_points"),
                    F.coalesce("tasks", F.lit(0)).cast("long").alias("tasks")))


# ---- jobs over a folder of tables -------------------------------------------

def _tasks(spark, root, *extra):
    return read_tables(spark, root, "tms_task", *extra)


def run_total_tasks(spark: SparkSession, root: str):
    return total_tasks(_tasks(spark, root))


def run_tasks_open(spark: SparkSession, root: str):
    return tasks_open(_tasks(spark, root))


def run_tasks_created(spark: SparkSession, root: str, as_of=None):
    return tasks_created(_tasks(spark, root), report_as_of(spark, as_of))


def run_tasks_completed(spark: SparkSession, root: str, as_of=None):
    return tasks_completed(_tasks(spark, root), report_as_of(spark, as_of))


def run_tasks_created_by_day(spark: SparkSession, root: str, as_of=None):
    return tasks_created_by_day(_tasks(spark, root), report_as_of(spark, as_of))


def run_tasks_completed_by_day(spark: SparkSession, root: str, as_of=None):
    return tasks_completed_by_day(_tasks(spark, root), report_as_of(spark, as_of))


def run_task_status_detail(spark: SparkSession, root: str, as_of=None, origin: str = DEFAULT_STAGE_ORIGIN):
    return task_status_detail(_tasks(spark, root), report_as_of(spark, as_of), origin)


def run_task_cycle_time_distribution(spark: SparkSession, root: str, as_of=None,
                                     origin: str = DEFAULT_STAGE_ORIGIN):
    return task_cycle_time_distribution(_tasks(spark, root), report_as_of(spark, as_of), origin)


def run_task_creators(spark: SparkSession, root: str):
    return task_creators(_tasks(spark, root))


def run_tasks_by_additional_field(spark: SparkSession, root: str, field: str = "team", value: str = "Alpha"):
    return tasks_by_additional_field(_tasks(spark, root), field, value)


def run_sprint_commitment(spark: SparkSession, root: str):
    return sprint_commitment(_tasks(spark, root, "tms_sprint"))
