"""Epic overview and epic detail jobs.

Input tasks: source exactly 'Jira', type detail not 'Epic' (a NULL type is
kept), joined to the epic whose id equals ``task.epic``; points are
``coalesce(points, 1)``. Filters: ``names`` (exact epic names, ``None`` for
all) and, for the overview jobs, ``epic_status`` (the epic's status
detail, default 'In Progress', ``None`` for all).

Scale plan: one epic may hold a large share of tasks. Tasks are reduced to
per-epic-id partial aggregates (or distinct keys) before they meet the
epics, so the hot epic is combined map-side; the epic rows are then
filtered and joined to those small results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.functions.common import not_empty, report_double, safe_ratio
from deliverylens.functions.keys import after_first_separator
from deliverylens.functions.timefn import sunday_week
from deliverylens.sources.tables import read_tables

IN_PROGRESS = "In Progress"


def epic_tasks(t: dict) -> DataFrame:
    """Jira tasks that are not epics themselves, with imputed points."""
    return (t["tms_task"]
            .filter((F.col("source") == F.lit("Jira")) & ~F.col("type.detail").eqNullSafe("Epic")
                    & F.col("epic").isNotNull())
            .withColumn("pts", F.coalesce(F.col("points").cast("double"), F.lit(1.0))))


def selected_epics(t: dict, names=None, epic_status=None) -> DataFrame:
    e = t["tms_epic"]
    if names is not None:
        e = e.filter(F.col("name").isin(list(names)) if names else F.lit(False))
    if epic_status is not None:
        e = e.filter(F.col("status.detail") == F.lit(epic_status))
    return e.select(F.col("id").alias("epic_id"), F.col("name").alias("epic"))


def _per_epic(agg_input: DataFrame, t: dict, names, epic_status, keys, aggs) -> DataFrame:
    """Aggregate per (epic id, keys), then attach the selected epics."""
    per = agg_input.groupBy(F.col("epic").alias("epic_id"), *keys).agg(*aggs)
    return per.join(selected_epics(t, names, epic_status), "epic_id", "inner")


def _done() -> Column:
    return F.col("status.category") == F.lit("Done")


def _completion(done_sum: Column, all_sum: Column) -> Column:
    return report_double(safe_ratio(done_sum, all_sum))


# ---- overview (per epic) -------------------------------------------------------

def epics_points_by_status(t: dict, names=None, epic_status=IN_PROGRESS) -> DataFrame:
    """Points per epic name and task status detail."""
    per = _per_epic(epic_tasks(t), t, names, epic_status, [F.col("status.detail").alias("statusDetail")],
                    [F.sum("pts").alias("s")])
    return per.groupBy("epic", "statusDetail").agg(report_double(F.sum("s")).alias("sum"))


def _assignment_weeks(t: dict, tasks: DataFrame) -> DataFrame:
    """Tasks left-joined to their assignments, with the Sunday week of assignment."""
    a = t["tms_task_assignment"].select(F.col("task").alias("id"), "assignee", "assignedAt")
    return (tasks.select("id", "epic").join(a, "id", "left")
            .withColumn("week", sunday_week("assignedAt")))


def epics_developers_by_week(t: dict, names=None, epic_status=IN_PROGRESS) -> DataFrame:
    """Distinct assignees per epic name and Sunday week of assignment."""
    pairs = (_assignment_weeks(t, epic_tasks(t))
             .groupBy(F.col("epic").alias("epic_id"), "week", "assignee").agg(F.lit(1).alias("one")))
    named = pairs.join(selected_epics(t, names, epic_status), "epic_id", "inner")
    return named.groupBy("epic", "week").agg(F.count_distinct("assignee").alias("count"))


def _epic_rows(t: dict, names, epic_status, with_description: bool) -> DataFrame:
    e = t["tms_epic"].filter((F.col("source") == F.lit("Jira")) & not_empty("name"))
    if names is not None:
        e = e.filter(F.col("name").isin(list(names)) if names else F.lit(False))
    if epic_status is not None:
        e = e.filter(F.col("status.detail") == F.lit(epic_status))
    cols = ["uid", "name", F.col("status.detail").alias("statusDetail")]
    if with_description:
        cols.append("description")
    e = e.select(*cols)
    # Reduce tasks to the uids of the kept epics before the outer join, so
    # only matching task rows are shuffled (epics are the small side).
    tasks = (t["tms_task"].select("uid", "statusChangedAt")
             .join(e.select("uid").distinct(), "uid", "left_semi"))
    out = e.join(tasks, "uid", "left")
    cols = ["uid", "name", "statusDetail", "statusChangedAt"] + (["description"] if with_description else [])
    return out.select(*cols).orderBy(F.desc_nulls_first("statusChangedAt"), F.asc("uid"))


def epics_list(t: dict, names=None, epic_status=IN_PROGRESS) -> DataFrame:
    """Named Jira epics with the latest change of the same-uid task, latest first."""
    return _epic_rows(t, names, epic_status, with_description=False)


def epics_completion(t: dict, names=None, epic_status=IN_PROGRESS) -> DataFrame:
    """Done points over all points, per epic name."""
    per = _per_epic(epic_tasks(t), t, names, epic_status, [],
                    [F.sum(F.when(_done(), F.col("pts")).otherwise(0.0)).alias("d"), F.sum("pts").alias("a")])
    return per.groupBy("epic").agg(_completion(F.sum("d"), F.sum("a")).alias("Completion"))


def epics_assignments(t: dict, names=None, epic_status=IN_PROGRESS) -> DataFrame:
    """Assignments per epic name and assigned user name.

    The user name is the assignee id after its source prefix
    (``Jira|ann`` gives ``ann``); NULL or empty names are left out.
    """
    a = t["tms_task_assignment"].select(F.col("task").alias("id"), "assignee")
    per = (epic_tasks(t).select("id", "epic").join(a, "id", "inner")
           .withColumn("user", after_first_separator("assignee")).filter(not_empty("user")))
    named = _per_epic(per, t, names, epic_status, ["user"], [F.count(F.lit(1)).alias("n")])
    return named.groupBy("epic", "user").agg(F.sum("n").cast("long").alias("count"))


def epics_done_by_week(t: dict, names=None, epic_status=IN_PROGRESS) -> DataFrame:
    """Done points per epic name and Sunday week of statusChangedAt."""
    per = _per_epic(epic_tasks(t).filter(_done()), t, names, epic_status,
                    [sunday_week("statusChangedAt").alias("week")], [F.sum("pts").alias("s")])
    return per.groupBy("epic", "week").agg(report_double(F.sum("s")).alias("sum"))


# ---- detail (over the selected epics together) ------------------------------------

def _selected_tasks(t: dict, names) -> DataFrame:
    """Epic tasks whose epic is selected (a semi join keeps one row per task)."""
    return epic_tasks(t).join(selected_epics(t, names).select(F.col("epic_id").alias("epic")),
                              "epic", "left_semi")


def epic_completion(t: dict, names=None) -> DataFrame:
    """One completion ratio over the selected epics."""
    tasks = _selected_tasks(t, names)
    return tasks.agg(_completion(F.sum(F.when(_done(), F.col("pts")).otherwise(0.0)), F.sum("pts"))
                     .alias("Completion"))


def epic_detail(t: dict, names=None) -> DataFrame:
    """Selected named Jira epics with status, latest change and description."""
    return _epic_rows(t, names, None, with_description=True)


def epic_points_by_status(t: dict, names=None) -> DataFrame:
    """Points per task status detail over the selected epics."""
    return (_selected_tasks(t, names).groupBy(F.col("status.detail").alias("statusDetail"))
            .agg(report_double(F.sum("pts")).alias("sum")))


def _running_total(weekly: DataFrame) -> DataFrame:
    # Weeks are few (one row per week after aggregation), so one ordered
    # window over them is cheap.
    w = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.select("week", report_double(F.sum("s").over(w)).alias("sum"))


def epic_cumulative_done(t: dict, names=None) -> DataFrame:
    """Running done points by Sunday week of statusChangedAt."""
    weekly = (_selected_tasks(t, names).filter(_done() & F.col("statusChangedAt").isNotNull())
              .groupBy(sunday_week("statusChangedAt").alias("week")).agg(F.sum("pts").alias("s")))
    return _running_total(weekly)


def epic_cumulative_scope(t: dict, names=None) -> DataFrame:
    """Running points by Sunday week of createdAt."""
    weekly = (_selected_tasks(t, names).filter(F.col("createdAt").isNotNull())
              .groupBy(sunday_week("createdAt").alias("week")).agg(F.sum("pts").alias("s")))
    return _running_total(weekly)


def epic_developers_by_week(t: dict, names=None) -> DataFrame:
    """Distinct assignees per Sunday week of assignment over the selected epics."""
    return (_assignment_weeks(t, _selected_tasks(t, names))
            .groupBy("week").agg(F.count_distinct("assignee").alias("count")))


def epic_top_assignees(t: dict, names=None, k: int = 3) -> DataFrame:
    """The k user names with the most assignments in the selected epics.

    Ties are broken by user name so the report is stable; the limit is the
    feature (a top-k card).
    """
    a = t["tms_task_assignment"].select(F.col("task").alias("id"), "assignee")
    per = (_selected_tasks(t, names).select("id").join(a, "id", "inner")
           .withColumn("user", after_first_separator("assignee")).filter(not_empty("user"))
           .groupBy("user").agg(F.count(F.lit(1)).alias("count")))
    return per.orderBy(F.desc("count"), F.asc("user")).limit(k)


def epic_points_by_type(t: dict, names=None) -> DataFrame:
    """Points per task type detail over the selected epics."""
    return (_selected_tasks(t, names).groupBy(F.col("type.detail").alias("typeDetail"))
            .agg(report_double(F.sum("pts")).alias("sum")))


# ---- jobs over a folder of tables -------------------------------------------

def _t(spark, root, *extra):
    return read_tables(spark, root, "tms_task", "tms_epic", *extra)


def run_epics_points_by_status(spark: SparkSession, root: str, names=None, epic_status=IN_PROGRESS):
    return epics_points_by_status(_t(spark, root), names, epic_status)


def run_epics_developers_by_week(spark: SparkSession, root: str, names=None, epic_status=IN_PROGRESS):
    return epics_developers_by_week(_t(spark, root, "tms_task_assignment"), names, epic_status)


def run_epics_list(spark: SparkSession, root: str, names=None, epic_status=IN_PROGRESS):
    return epics_list(_t(spark, root), names, epic_status)


def run_epics_completion(spark: SparkSession, root: str, names=None, epic_status=IN_PROGRESS):
    return epics_completion(_t(spark, root), names, epic_status)


def run_epics_assignments(spark: SparkSession, root: str, names=None, epic_status=IN_PROGRESS):
    return epics_assignments(_t(spark, root, "tms_task_assignment"), names, epic_status)


def run_epics_done_by_week(spark: SparkSession, root: str, names=None, epic_status=IN_PROGRESS):
    return epics_done_by_week(_t(spark, root), names, epic_status)


def run_epic_completion(spark: SparkSession, root: str, names=None):
    return epic_completion(_t(spark, root), names)


def run_epic_detail(spark: SparkSession, root: str, names=None):
    return epic_detail(_t(spark, root), names)


def run_epic_points_by_status(spark: SparkSession, root: str, names=None):
    return epic_points_by_status(_t(spark, root), names)


def run_epic_cumulative_done(spark: SparkSession, root: str, names=None):
    return epic_cumulative_done(_t(spark, root), names)


def run_epic_cumulative_scope(spark: SparkSession, root: str, names=None):
    return epic_cumulative_scope(_t(spark, root), names)


def run_epic_developers_by_week(spark: SparkSession, root: str, names=None):
    return epic_developers_by_week(_t(spark, root, "tms_task_assignment"), names)


def run_epic_top_assignees(spark: SparkSession, root: str, names=None):
    return epic_top_assignees(_t(spark, root, "tms_task_assignment"), names)


def run_epic_points_by_type(spark: SparkSession, root: str, names=None):
    return epic_points_by_type(_t(spark, root), names)
