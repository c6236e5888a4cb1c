"""Release cards: done Jira tasks per release, per release and epic, and their developers.

Inputs beyond tasks: ``tms_release`` (id, name, releasedAt),
``tms_task_release_relationship`` (task, release) and, for the board
filter, ``tms_task_board_relationship`` (task, board) with ``tms_task_board``
(id, name). Tasks are done (status category exactly 'Done'), from source
exactly 'Jira', and linked to a release. ``released`` bounds the release's
``releasedAt`` as ``(lo, hi)``; ``boards`` keeps tasks on boards with those
exact names. Every count is distinct, so the fan-out of a task on several
boards does not change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.common import safe_ratio
from deliverylens.functions.timefn import in_range, month_start, seconds_between, utc_date
from deliverylens.sources.tables import read_tables


def _released_tasks(t: dict, released=None, boards=None) -> DataFrame:
    tasks = t["tms_task"].filter((F.col("status.category") == F.lit("Done")) & (F.col("source") == F.lit("Jira")))
    rel = t["tms_release"]
    if released is not None:
        rel = rel.filter(in_range("releasedAt", released))
    links = t["tms_task_release_relationship"].select(F.col("task").alias("id"), F.col("release").alias("release_id"))
    out = (tasks.select("id", "epic").join(links, "id", "inner")
           .join(rel.select(F.col("id").alias("release_id"), F.col("name").alias("release"),
                            utc_date("releasedAt").alias("day")), "release_id", "inner"))
    if boards is not None:
        on_board = (t["tms_task_board_relationship"].select(F.col("task").alias("id"), F.col("board").alias("bid"))
                    .join(t["tms_task_board"].filter(F.col("name").isin(list(boards)))
                          .select(F.col("id").alias("bid")), "bid", "inner").select("id").distinct())
        out = out.join(on_board, "id", "left_semi")
    return out


def release_issues(t: dict, released=None, boards=None) -> DataFrame:
    """Distinct done Jira tasks per release and release day."""
    return (_released_tasks(t, released, boards).groupBy("release", "day")
            .agg(F.count_distinct("id").alias("count")).orderBy("day", "release"))


def release_issues_by_epic(t: dict, released=None, boards=None) -> DataFrame:
    """Distinct done Jira tasks per release, release day and epic name."""
    epics = t["tms_epic"].select(F.col("id").alias("epic"), F.col("name").alias("epic_name"))
    return (_released_tasks(t, released, boards).join(epics, "epic", "left")
            .groupBy("release", "day", F.col("epic_name").alias("epic"))
            .agg(F.count_distinct("id").alias("count")).orderBy("day", "release"))


def release_developers(t: dict, released=None, boards=None) -> DataFrame:
    """Distinct assignees of done Jira tasks per release and release day."""
    a = t["tms_task_assignment"].select(F.col("task").alias("id"), "assignee")
    return (_released_tasks(t, released, boards).join(a, "id", "left").groupBy("release", "day")
            .agg(F.count_distinct("assignee").alias("count")).orderBy("day", "release"))


RELEASE_TABLES = ("tms_task", "tms_release", "tms_task_release_relationship")


def release_delivery_metrics(t: dict) -> DataFrame:
    """The four delivery metrics per UTC month, with releases as deployments and bugs as failures.

    For teams without CI/CD events: releases; tasks that came out with their
    first release and the mean seconds since their creation; bugs created, also
    per release, and the mean seconds until those done were done.
    """
    seconds = lambda start, end: seconds_between(start, end).cast("double").alias("seconds")
    none = F.lit(None).cast("double").alias("seconds")
    releases = t["tms_release"].filter(F.col("releasedAt").isNotNull())
    out = (t["tms_task_release_relationship"].join(releases.select(F.col("id").alias("release"), "releasedAt"), "release")
           .groupBy(F.col("task").alias("id")).agg(F.min("releasedAt").alias("at")))
    tasks = t["tms_task"].select("id", "createdAt").join(out, "id")
    bugs = t["tms_task"].filter(F.col("type.category") == F.lit("Bug"))
    until_done = F.when(F.col("status.category") == F.lit("Done"), seconds("createdAt", "statusChangedAt"))
    facts = (releases.select(F.col("releasedAt").alias("at"), F.lit("release").alias("kind"), none)
             .unionAll(tasks.select("at", F.lit("task"), seconds("createdAt", "at")))
             .unionAll(bugs.select("createdAt", F.lit("bug"), until_done)))
    number = lambda kind: F.count_if(F.col("kind") == F.lit(kind))
    mean = lambda kind: F.avg(F.when(F.col("kind") == F.lit(kind), F.col("seconds")))
    return (facts.filter(F.col("at").isNotNull()).groupBy(month_start("at").alias("month"))
            .agg(number("release").alias("releases"), number("task").alias("tasks"), mean("task").alias("lead_seconds"),
                 number("bug").alias("bugs"), safe_ratio(number("bug"), number("release")).alias("bugs_per_release"),
                 mean("bug").alias("restore_seconds")))


def run_release_issues(spark: SparkSession, root: str):
    return release_issues(read_tables(spark, root, *RELEASE_TABLES))


def run_release_issues_by_epic(spark: SparkSession, root: str):
    return release_issues_by_epic(read_tables(spark, root, *RELEASE_TABLES, "tms_epic"))


def run_release_developers(spark: SparkSession, root: str):
    return release_developers(read_tables(spark, root, *RELEASE_TABLES, "tms_task_assignment"))


def run_release_delivery_metrics(spark: SparkSession, root: str):
    return release_delivery_metrics(read_tables(spark, root, "tms_release", "tms_task_release_relationship", "tms_task"))
