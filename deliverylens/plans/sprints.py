"""Sprint velocity jobs.

Done tasks (status category exactly 'Done') whose sprint equals a sprint
id, grouped by the sprint's name and the UTC date of its end (``end_day``).
``ended`` optionally bounds the sprint's ``endedAt`` as ``(lo, hi)``.

Scale plan: tasks are first aggregated per sprint id (map-side, so a hot
sprint is combined before the shuffle); only that small result meets the
sprint rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.common import report_double
from deliverylens.functions.timefn import in_range, utc_date
from deliverylens.sources.tables import read_tables


def _sprints(t: dict, ended=None) -> DataFrame:
    s = t["tms_sprint"]
    if ended is not None:
        s = s.filter(in_range("endedAt", ended))
    return s.select(F.col("id").alias("sprint_id"), F.col("name").alias("sprint"),
                    utc_date("endedAt").alias("end_day"))


def _done_tasks(t: dict, jira_only: bool) -> DataFrame:
    tasks = t["tms_task"].filter((F.col("status.category") == F.lit("Done")) & F.col("sprint").isNotNull())
    if jira_only:
        tasks = tasks.filter(F.col("source") == F.lit("Jira"))
    return tasks


def sprint_velocity(t: dict, ended=None) -> DataFrame:
    """Raw story points of done Jira tasks per sprint; NULL points are ignored."""
    per = (_done_tasks(t, True).groupBy(F.col("sprint").alias("sprint_id"))
           .agg(F.sum(F.col("points").cast("double")).alias("s")))
    return (per.join(_sprints(t, ended), "sprint_id", "inner")
            .groupBy("sprint", "end_day").agg(report_double(F.sum("s")).alias("sum")))


def sprint_developers(t: dict, ended=None) -> DataFrame:
    """Distinct assignees of done Jira tasks per sprint; 0 when none are assigned."""
    a = t["tms_task_assignment"].select(F.col("task").alias("id"), "assignee")
    pairs = (_done_tasks(t, True).select("id", F.col("sprint").alias("sprint_id")).join(a, "id", "left")
             .groupBy("sprint_id", "assignee").agg(F.lit(1).alias("one")))
    return (pairs.join(_sprints(t, ended), "sprint_id", "inner")
            .groupBy("sprint", "end_day").agg(F.count_distinct("assignee").alias("count")))


def sprint_points_by_epic(t: dict, ended=None) -> DataFrame:
    """Raw points of done tasks (any source) per sprint and epic name."""
    per = (_done_tasks(t, False).groupBy(F.col("sprint").alias("sprint_id"), F.col("epic").alias("epic_id"))
           .agg(F.sum(F.col("points").cast("double")).alias("s")))
    epics = t["tms_epic"].select(F.col("id").alias("epic_id"), F.col("name").alias("epic"))
    return (per.join(_sprints(t, ended), "sprint_id", "inner").join(epics, "epic_id", "left")
            .groupBy("sprint", "epic", "end_day").agg(report_double(F.sum("s")).alias("sum"))
            .select("sprint", "epic", "end_day", "sum"))


def run_sprint_velocity(spark: SparkSession, root: str, ended=None):
    return sprint_velocity(read_tables(spark, root, "tms_task", "tms_sprint"), ended)


def run_sprint_developers(spark: SparkSession, root: str, ended=None):
    return sprint_developers(read_tables(spark, root, "tms_task", "tms_sprint", "tms_task_assignment"), ended)


def run_sprint_points_by_epic(spark: SparkSession, root: str, ended=None):
    return sprint_points_by_epic(read_tables(spark, root, "tms_task", "tms_sprint", "tms_epic"), ended)
