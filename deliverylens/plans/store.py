"""Store maintenance jobs: checks, conform, updates, deletes, incremental models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.catalog import CANONICAL_TABLES
from deliverylens.functions.keys import pkey
from deliverylens.functions.timefn import parse_instant, report_as_of
from deliverylens.operators import checks
from deliverylens.operators import store as S
from deliverylens.operators.graph import root_ancestors
from deliverylens.sources.tables import read_table, read_tables, save_tables

EPOCH = "1970-01-01T00:00:00Z"
DEMO_ORIGIN = "mock-writer"


def check_keys(t: dict) -> DataFrame:
    """Duplicate ids, missing required values and ids that differ from their key parts, per table."""
    return checks.check_keys(t)


def check_references(t: dict) -> DataFrame:
    """Foreign keys naming no parent row, per edge: orphan rows and distinct missing values."""
    return checks.check_references(t)


def origin_row_counts(t: dict) -> DataFrame:
    """Rows per writer in every canonical table, NULL origin a group of its own."""
    return checks.origin_row_counts(t)


def conform_builds(t: dict, as_of) -> DataFrame:
    """Builds in the current schema with their generated status columns."""
    return S.conform_builds(t["cicd_build"], as_of)


def conform_pull_requests(t: dict) -> DataFrame:
    """The generated pull-request columns: state fields and the three diff counts."""
    return S.expand_pull_requests(t["vcs_pull_request"])


def update_rows_where(t: dict, origin_equals: str, new_priority, as_of) -> DataFrame:
    """Tasks with priority and refreshedAt set on those of one origin, which ``changed`` marks."""
    hit = F.coalesce(F.col("origin") == F.lit(origin_equals), F.lit(False))
    return S.update_where(t["tms_task"].withColumn("changed", hit), hit,
                          {"priority": F.lit(new_priority).cast("string"), "refreshedAt": F.lit(parse_instant(as_of))})


def deployments_from_builds(t: dict, as_of, mark=EPOCH) -> DataFrame:
    """Deployments derived from builds of pipelines named like '%deploy%'.

    Builds refreshed after ``mark``; id = 'transformed_build|' + build uid;
    builds sharing a uid keep the latest refreshedAt, then the greatest id.
    """
    pipes = t["cicd_pipeline"].filter(F.col("name").like("%deploy%")).select(F.col("id").alias("pipeline"))
    builds = (t["cicd_build"].filter(F.col("refreshedAt") > F.lit(parse_instant(mark)))
              .join(pipes, "pipeline", "left_semi"))
    best = (builds.groupBy("uid")
            .agg(F.max(F.struct("refreshedAt", "id", "origin", "startedAt", "endedAt", "status")).alias("b")))
    return best.select(
        pkey(F.lit("transformed_build"), "uid").alias("id"), "uid", F.lit("transformed_build").alias("source"),
        F.col("b.origin").alias("origin"), F.col("b.startedAt").alias("startedAt"), F.col("b.endedAt").alias("endedAt"),
        F.col("b.status.category").alias("statusCategory"), F.col("b.status.detail").alias("statusDetail"),
        F.lit(None).cast("string").alias("env"), F.lit(None).cast("string").alias("application"),
        F.col("b.id").alias("build"), F.lit(parse_instant(as_of)).alias("refreshedAt"))


def incidents_from_tasks(t: dict, as_of, mark=EPOCH) -> DataFrame:
    """Incidents derived from tasks typed 'Incident'; id = source|uid."""
    tasks = t["tms_task"].filter((F.col("refreshedAt") > F.lit(parse_instant(mark)))
                                 & (F.col("type.detail") == F.lit("Incident")))
    row = F.struct("refreshedAt", "id", "uid", "source", "origin", "name", "description", "url", "priority", "status",
                   "createdAt", "updatedAt")
    best = tasks.groupBy(pkey("source", "uid").alias("iid")).agg(F.max(row).alias("b"))
    has_priority = F.col("b.priority").isNotNull()
    return best.select(
        F.col("iid").alias("id"), F.col("b.uid").alias("uid"), F.col("b.source").alias("source"),
        F.col("b.origin").alias("origin"), F.col("b.name").alias("title"), F.col("b.description").alias("description"),
        F.col("b.url").alias("url"), F.when(has_priority, F.lit("Custom")).alias("priorityCategory"),
        F.col("b.priority").alias("priorityDetail"), F.lit(None).cast("string").alias("severity"),
        F.col("b.status.category").alias("statusCategory"), F.col("b.status.detail").alias("statusDetail"),
        F.col("b.createdAt").alias("createdAt"), F.col("b.updatedAt").alias("updatedAt"),
        F.lit(None).cast("timestamp").alias("acknowledgedAt"), F.lit(None).cast("timestamp").alias("resolvedAt"),
        F.lit(parse_instant(as_of)).alias("refreshedAt"))


def refresh_model(spark: SparkSession, model_fn, t: dict, target_path: str | None, output_path: str, as_of,
                  full_refresh: bool = False) -> str:
    """Run an incremental model against its target and write the merged table to a new path.

    The mark is the target's greatest refreshedAt (the epoch when there is
    no target); a full refresh rebuilds from everything.
    """
    target = spark.read.parquet(target_path) if target_path else None
    mark = EPOCH if (target is None or full_refresh) else S.incremental_mark(target)
    model = model_fn(t, as_of, mark)
    S.materialize(target, model, "id", full_refresh).write.mode("overwrite").parquet(output_path)
    return output_path


def task_root_ancestor(t: dict) -> DataFrame:
    """Each task's top-most ancestor and depth; tasks on or into a parent cycle get NULLs."""
    return root_ancestors(t["tms_task"].select("id", "parent"))


# ---- jobs over a folder of tables -------------------------------------------

def _canonical(spark, root):
    return read_tables(spark, root, *CANONICAL_TABLES)


def run_check_keys(spark: SparkSession, root: str):
    return check_keys(_canonical(spark, root))


def run_check_references(spark: SparkSession, root: str):
    return check_references(_canonical(spark, root))


def run_origin_row_counts(spark: SparkSession, root: str):
    return origin_row_counts(_canonical(spark, root))


def run_conform_builds(spark: SparkSession, root: str, as_of=None):
    return conform_builds(read_tables(spark, root, "cicd_build"), report_as_of(spark, as_of))


def run_conform_pull_requests(spark: SparkSession, root: str):
    return conform_pull_requests(read_tables(spark, root, "vcs_pull_request"))


def run_update_rows_where(spark: SparkSession, root: str, origin_equals: str = DEMO_ORIGIN,
                          new_priority: str | None = "High", as_of=None, output: str | None = None):
    """Set the priority of one writer's tasks; writes the table to ``output`` and reports which rows changed."""
    updated = update_rows_where(read_tables(spark, root, "tms_task"), origin_equals, new_priority, report_as_of(spark, as_of))
    save_tables(spark, {"tms_task": updated.drop("changed")}, output)
    return updated.select("id", "priority", "refreshedAt", "changed")


def run_delete_by_origin(spark: SparkSession, root: str, origin: str = DEMO_ORIGIN, output: str | None = None):
    """Delete one writer's tasks; the remaining ones are written to ``output``, the counts returned."""
    kept, report = S.delete_by_origin(read_table(spark, root, "tms_task"), origin)
    save_tables(spark, {"tms_task": kept}, output)
    return report


def run_purge_origin(spark: SparkSession, root: str, origin: str = DEMO_ORIGIN, output: str | None = None):
    """Delete one writer's rows from every table; returns deleted and blocked counts.

    The new folder ``output`` (default: one in the shared folder) gets all tables
    without the deleted rows, and ``purge_blocked`` with the ids that had to stay.
    """
    survivors, report, blocked = S.purge_origin(_canonical(spark, root), origin)
    save_tables(spark, survivors | {"purge_blocked": blocked}, output)
    return report


def run_deployments_from_builds(spark: SparkSession, root: str, as_of=None, mark=EPOCH):
    return deployments_from_builds(read_tables(spark, root, "cicd_build", "cicd_pipeline"),
                                   report_as_of(spark, as_of), mark)


def run_incidents_from_tasks(spark: SparkSession, root: str, as_of=None, mark=EPOCH):
    return incidents_from_tasks(read_tables(spark, root, "tms_task"), report_as_of(spark, as_of), mark)


def run_task_root_ancestor(spark: SparkSession, root: str):
    return task_root_ancestor(read_tables(spark, root, "tms_task"))


def run_base_build(spark: SparkSession, root: str, as_of=None):
    return base_build(read_tables(spark, root, "cicd_build"), report_as_of(spark, as_of))


def run_base_pipeline(spark: SparkSession, root: str):
    return base_pipeline(read_tables(spark, root, "cicd_pipeline"))


def run_base_task(spark: SparkSession, root: str):
    return base_task(read_tables(spark, root, "tms_task"))


# ---- staging views ------------------------------------------------------------------

# Column renames of the staging views, in the order the views list them
# (source column, view column).
BASE_BUILD_COLUMNS = [
    ("id", "id"), ("origin", "origin"), ("refreshedAt", "refreshed_at"), ("uid", "uid"), ("name", "name"),
    ("number", "number"), ("createdAt", "created_at"), ("startedAt", "started_at"), ("endedAt", "ended_at"),
    ("status", "status"), ("url", "url"), ("pipeline", "pipeline"), ("statusDetail", "status_detail"),
    ("statusCategory", "status_category"),
]
BASE_PIPELINE_COLUMNS = [("id", "id"), ("name", "name")]
BASE_TASK_COLUMNS = [
    ("id", "task_id"), ("uid", "task_uid"), ("name", "task_name"), ("origin", "task_origin"),
    ("description", "task_description"), ("url", "task_url"), ("status", "task_status"),
    ("priority", "task_priority"), ("createdAt", "task_created_at"), ("updatedAt", "task_updated_at"),
    ("refreshedAt", "refreshed_at"), ("creator", "creator_identity_id"), ("typeDetail", "type_detail"),
    ("source", "task_source"),
]


def _rename(df: DataFrame, mapping) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def base_build(t: dict, as_of=EPOCH) -> DataFrame:
    """Builds with snake-case columns; generated status columns are recomputed."""
    return _rename(S.conform_builds(t["cicd_build"], as_of), BASE_BUILD_COLUMNS)


def base_pipeline(t: dict) -> DataFrame:
    """Pipeline ids and names."""
    return _rename(t["cicd_pipeline"], BASE_PIPELINE_COLUMNS)


def base_task(t: dict) -> DataFrame:
    """Tasks with prefixed snake-case columns; the creator becomes creator_identity_id."""
    return _rename(t["tms_task"].withColumn("typeDetail", F.col("type.detail")), BASE_TASK_COLUMNS)


def task_creator_checks(t: dict, output_path: str | None = None) -> DataFrame:
    """Not-null test of the task-creator report: failing rows per column.

    When ``output_path`` is given the report itself is written there first.
    """
    from deliverylens.plans.tasks import not_null_failures, task_creators
    report = task_creators(t)
    if output_path:
        report.write.mode("overwrite").parquet(output_path)
        report = report.sparkSession.read.parquet(output_path)
    return not_null_failures(report, ["month", "year", "creator_identity_id", "num_tasks_created", "rank"])
