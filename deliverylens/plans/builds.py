"""Builds dashboard and build read jobs.

Dashboard filters: ``created`` bounds ``createdAt`` and defaults to the
last 30 days before ``as_of`` (``[today-30, today+1)``); pass ``None`` for no
date filter or a ``(lo, hi)`` pair. ``names`` keeps builds of pipelines with
those exact names; ``None`` keeps all.

Scale plan: builds are the largest table and one pipeline may own a large
share of them. Every job first aggregates builds per pipeline id, which
Spark does map-side (partial aggregation), so a hot pipeline never lands
whole in one task. Only the small per-pipeline result is joined to
pipelines; Spark broadcasts it when its measured size is below the
broadcast threshold and sort-merge joins it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.functions.common import isin_if_set, not_equal_or_null, report_double, safe_ratio
from deliverylens.functions.timefn import (
    in_range, last_days_window, minutes_between, monday_week, report_as_of, seconds_between,
    sunday_week,
)
from deliverylens.sources.tables import read_tables

DEFAULT = "last_30_days"


def _created_bounds(as_of, created):
    if created is None:
        return None
    if isinstance(created, str) and created == DEFAULT:
        return last_days_window(as_of, 30, include_today=True)
    return created


def filtered_builds(t: dict, as_of, created=DEFAULT, names=None) -> DataFrame:
    """Builds under the date filter, before any pipeline lookup."""
    builds = t["cicd_build"]
    bounds = _created_bounds(as_of, created)
    if bounds is not None:
        builds = builds.filter(in_range("createdAt", bounds))
    return builds


def _pipelines(t: dict, names=None) -> DataFrame:
    p = t["cicd_pipeline"].select(F.col("id").alias("pipeline"), "name")
    if names is not None:
        p = p.filter(isin_if_set("name", names))
    return p


def _per_pipeline_then_named(per_pipeline: DataFrame, t: dict, names, how: str) -> DataFrame:
    """Attach pipeline names to an aggregate keyed by pipeline id.

    ``how='left'`` keeps builds whose pipeline row is missing under a NULL
    name (dropped again when a names filter is set, since NULL never
    matches); ``how='inner'`` requires the pipeline to exist.
    """
    joined = per_pipeline.join(_pipelines(t, names), "pipeline", how)
    if names is not None:
        joined = joined.filter(isin_if_set("name", names))
    return joined


def builds_by_ci_job(t: dict, as_of, created=DEFAULT, names=None) -> DataFrame:
    """Builds per pipeline name, largest first."""
    per = filtered_builds(t, as_of, created).groupBy("pipeline").agg(F.count(F.lit(1)).alias("n"))
    named = _per_pipeline_then_named(per, t, names, "left")
    return (named.groupBy("name").agg(F.sum("n").cast("long").alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_last("name")))


def builds_by_status(t: dict, as_of, created=DEFAULT, names=None) -> DataFrame:
    """Builds per status category; NULL status is its own group."""
    builds = filtered_builds(t, as_of, created).withColumn("statusCategory", F.col("status.category"))
    if names is None:
        return builds.groupBy("statusCategory").agg(F.count(F.lit(1)).alias("count"))
    per = builds.groupBy("pipeline", "statusCategory").agg(F.count(F.lit(1)).alias("n"))
    named = _per_pipeline_then_named(per, t, names, "inner")
    return named.groupBy("statusCategory").agg(F.sum("n").cast("long").alias("count"))


def _duration_sums(builds: DataFrame, *keys) -> DataFrame:
    minutes = minutes_between("startedAt", "endedAt")
    return builds.groupBy(*keys).agg(F.sum(minutes).alias("m_sum"), F.count(minutes).alias("m_n"))


def avg_build_time(t: dict, as_of, created=DEFAULT, names=None) -> DataFrame:
    """Mean of endedAt - startedAt in minutes.

    Only builds with a createdAt whose pipeline exists count; negative
    durations are kept.
    """
    builds = filtered_builds(t, as_of, created).filter(F.col("createdAt").isNotNull())
    per = _duration_sums(builds, "pipeline")
    named = _per_pipeline_then_named(per, t, names, "inner")
    return named.agg(report_double(safe_ratio(F.sum("m_sum"), F.sum("m_n"))).alias("minutes"))


def avg_build_time_by_job_week(t: dict, as_of, created=DEFAULT, names=None) -> DataFrame:
    """Mean build minutes per pipeline name and Monday week of createdAt."""
    builds = (filtered_builds(t, as_of, created).filter(F.col("createdAt").isNotNull())
              .withColumn("week", monday_week("createdAt")))
    per = _duration_sums(builds, "pipeline", "week")
    named = _per_pipeline_then_named(per, t, names, "inner")
    return (named.groupBy("name", "week")
            .agg(report_double(safe_ratio(F.sum("m_sum"), F.sum("m_n"))).alias("build_time"))
            .select("build_time", "name", "week"))


def unsuccessful_ci_jobs(t: dict, as_of, created=DEFAULT, names=None) -> DataFrame:
    """Builds whose status category is not exactly 'Success', per pipeline name.

    NULL status or category counts as unsuccessful.
    """
    builds = filtered_builds(t, as_of, created).filter(not_equal_or_null("status.category", "Success"))
    per = builds.groupBy("pipeline").agg(F.count(F.lit(1)).alias("n"))
    named = _per_pipeline_then_named(per, t, names, "left")
    return (named.groupBy("name").agg(F.sum("n").cast("long").alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_last("name")))


def _named_builds(t: dict, as_of, created, names) -> DataFrame:
    builds = filtered_builds(t, as_of, created)
    if names is None:
        return builds
    # A semi join keeps one row per build; pipeline ids are unique.
    return builds.join(_pipelines(t, names), "pipeline", "left_semi")


def avg_build_steps(t: dict, as_of, created=DEFAULT, names=None) -> DataFrame:
    """Mean number of steps per build, a build without steps counting as one."""
    builds = _named_builds(t, as_of, created, names).select("id")
    steps = (t["cicd_build_step"].filter(F.col("build").isNotNull())
             .groupBy(F.col("build").alias("id")).agg(F.count(F.lit(1)).alias("n")))
    per_build = builds.join(steps, "id", "left")
    return per_build.agg(report_double(F.avg(F.coalesce("n", F.lit(1)))).alias("avg"))


def builds_per_week(t: dict, as_of, created=DEFAULT, names=None) -> DataFrame:
    """Mean weekly build count over Sunday weeks that have builds."""
    weekly = (_named_builds(t, as_of, created, names).filter(F.col("createdAt").isNotNull())
              .groupBy(sunday_week("createdAt").alias("week")).agg(F.count(F.lit(1)).alias("n")))
    return weekly.agg(report_double(F.avg("n")).alias("avg"))


def build_reliability(t: dict, as_of, created=DEFAULT, names=None) -> DataFrame:
    """Share of builds whose status category is exactly 'Success'."""
    builds = _named_builds(t, as_of, created, names)
    ok = F.when(F.col("status.category").eqNullSafe("Success"), 1).otherwise(0)
    return builds.agg(report_double(safe_ratio(F.sum(ok), F.count(F.lit(1)))).alias("reliability"))


def total_builds(t: dict) -> DataFrame:
    """Count of all builds, stubs included."""
    return t["cicd_build"].agg(F.count(F.lit(1)).alias("count"))


def weekly_build_health(t: dict) -> DataFrame:
    """Per pipeline and Sunday week of createdAt: builds, success share, mean minutes."""
    minutes = minutes_between("startedAt", "endedAt")
    ok = F.when(F.col("status.category").eqNullSafe("Success"), 1).otherwise(0)
    return (t["cicd_build"].filter(F.col("createdAt").isNotNull())
            .groupBy("pipeline", sunday_week("createdAt").alias("week"))
            .agg(F.count(F.lit(1)).alias("builds"),
                 report_double(safe_ratio(F.sum(ok), F.count(F.lit(1)))).alias("success_share"),
                 report_double(F.avg(minutes)).alias("mean_minutes")))


def build_aggregate_by_job(t: dict) -> DataFrame:
    """Relationship aggregate of builds per pipeline: count and time statistics."""
    secs = seconds_between("startedAt", "endedAt")
    return (t["cicd_build"].filter(F.col("pipeline").isNotNull())
            .groupBy("pipeline")
            .agg(F.count(F.lit(1)).alias("builds"),
                 F.min("createdAt").alias("first_created"),
                 F.max("createdAt").alias("last_created"),
                 report_double(F.avg(secs)).alias("avg_seconds"),
                 report_double(F.min(secs)).alias("min_seconds"),
                 report_double(F.max(secs)).alias("max_seconds"),
                 report_double(F.stddev_samp(secs)).alias("stddev_seconds")))


def builds_with_parent_job(t: dict) -> DataFrame:
    """Builds with their pipeline's columns attached; a missing pipeline gives NULLs."""
    pipelines = t["cicd_pipeline"].select(
        F.col("id").alias("pipeline_id"), F.col("name").alias("pipeline_name"),
        F.col("organization").alias("pipeline_organization"))
    builds = t["cicd_build"].select("id", "uid", F.col("status.category").alias("statusCategory"),
                                    "createdAt", "pipeline")
    return (builds.join(pipelines, builds["pipeline"] == pipelines["pipeline_id"], "left")
            .select("id", "uid", "statusCategory", "createdAt", "pipeline_id", "pipeline_name",
                    "pipeline_organization"))


def recent_builds_page(t: dict, pipeline: str, limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of a pipeline's builds, newest first.

    Order: createdAt descending with NULLs first, then id ascending, so pages
    are stable. The limit is the feature here: a list page.
    """
    if limit <= 0 or offset < 0:
        raise ValueError("limit must be positive and offset non-negative")
    builds = t["cicd_build"].filter(F.col("pipeline") == F.lit(pipeline))
    order = [F.desc_nulls_first("createdAt"), F.asc("id")]
    page = builds.orderBy(*order).offset(offset).limit(limit)
    w = Window.orderBy(*order)
    return (page.withColumn("position", (F.row_number().over(w) + F.lit(offset)).cast("long"))
            .select("position", "id", "uid", "createdAt", F.col("status.category").alias("statusCategory")))


def builds_with_failed_steps(t: dict) -> DataFrame:
    """Builds with at least one step whose status category is exactly 'Failed'."""
    failed = (t["cicd_build_step"].filter(F.col("status.category") == F.lit("Failed"))
              .groupBy(F.col("build").alias("id")).agg(F.count(F.lit(1)).alias("failed_steps")))
    return (t["cicd_build"].select("id", "pipeline", F.col("status.category").alias("statusCategory"))
            .join(failed, "id", "inner"))


def build_duration_quantiles(t: dict, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 build seconds per pipeline.

    ``percentile_approx`` keeps a mergeable quantile sketch per pipeline, so
    the work is partial-aggregated and a hot pipeline costs no more memory
    than a small one. With the default accuracy the rank error is at most
    1/accuracy of the pipeline's builds.
    """
    secs = seconds_between("startedAt", "endedAt")
    q = F.percentile_approx(secs, [0.5, 0.9, 0.99], accuracy)
    return (t["cicd_build"].filter(F.col("startedAt").isNotNull() & F.col("endedAt").isNotNull()
                                   & (F.col("endedAt") >= F.col("startedAt")))
            .groupBy("pipeline").agg(F.count(F.lit(1)).alias("builds"), q.alias("q"))
            .select("pipeline", "builds", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


DAY_MICROS = 86_400_000_000


def ci_concurrency(t: dict) -> DataFrame:
    """Most builds that ran at once, and build hours, per CI organisation and UTC day.

    Builds are cut at midnight. Starts and ends are summed up per instant first, so
    only the instants of one organisation and day are put in order.
    """
    owner = t["cicd_pipeline"].groupBy(F.col("id").alias("pipeline")).agg(F.max("organization").alias("organization"))
    builds = t["cicd_build"].where("endedAt > startedAt").select(
        "pipeline", F.unix_micros("startedAt").alias("start"), F.unix_micros("endedAt").alias("end")).join(owner, "pipeline", "left")
    days = builds.select("organization", "start", "end", F.explode(
        F.sequence(F.expr(f"cast(floor(start / {DAY_MICROS}) as int)"), F.expr(f"cast(floor((end - 1) / {DAY_MICROS}) as int)"))).alias("day"))
    midnight = F.col("day").cast("long") * DAY_MICROS
    parts = days.select("organization", "day", F.greatest("start", midnight).alias("start"), F.least("end", midnight + DAY_MICROS).alias("end"))
    changes = parts.select("organization", "day", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("ran")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("ran")))).alias("x"))
    instants = changes.groupBy("organization", "day", F.col("x.at").alias("at")).agg(
        F.sum("x.change").alias("change"), F.sum("x.ran").alias("ran"))
    running = F.sum("change").over(Window.partitionBy("organization", "day").orderBy("at"))
    return instants.withColumn("running", running).groupBy("organization", "day").agg(
        F.max("running").alias("peak"), (F.sum("ran") / 3_600_000_000).alias("build_hours")).select(
        "organization", F.date_from_unix_date("day").alias("day"), "peak", "build_hours")


def run_ci_concurrency(spark: SparkSession, root: str):
    return ci_concurrency(read_tables(spark, root, "cicd_build", "cicd_pipeline"))


# ---- jobs over a folder of tables -------------------------------------------

_BUILD_TABLES = ("cicd_build", "cicd_pipeline")


def _dashboard_job(fn, spark: SparkSession, root: str, as_of=None, created=DEFAULT, names=None,
                   extra=()):
    t = read_tables(spark, root, *_BUILD_TABLES, *extra)
    return fn(t, report_as_of(spark, as_of), created, names)


def run_builds_by_ci_job(spark: SparkSession, root: str, as_of=None, created=DEFAULT, names=None):
    return _dashboard_job(builds_by_ci_job, spark, root, as_of, created, names)


def run_builds_by_status(spark: SparkSession, root: str, as_of=None, created=DEFAULT, names=None):
    return _dashboard_job(builds_by_status, spark, root, as_of, created, names)


def run_avg_build_time(spark: SparkSession, root: str, as_of=None, created=DEFAULT, names=None):
    return _dashboard_job(avg_build_time, spark, root, as_of, created, names)


def run_avg_build_time_by_job_week(spark: SparkSession, root: str, as_of=None, created=DEFAULT,
                                   names=None):
    return _dashboard_job(avg_build_time_by_job_week, spark, root, as_of, created, names)


def run_unsuccessful_ci_jobs(spark: SparkSession, root: str, as_of=None, created=DEFAULT, names=None):
    return _dashboard_job(unsuccessful_ci_jobs, spark, root, as_of, created, names)


def run_avg_build_steps(spark: SparkSession, root: str, as_of=None, created=DEFAULT, names=None):
    return _dashboard_job(avg_build_steps, spark, root, as_of, created, names, extra=("cicd_build_step",))


def run_builds_per_week(spark: SparkSession, root: str, as_of=None, created=DEFAULT, names=None):
    return _dashboard_job(builds_per_week, spark, root, as_of, created, names)


def run_build_reliability(spark: SparkSession, root: str, as_of=None, created=DEFAULT, names=None):
    return _dashboard_job(build_reliability, spark, root, as_of, created, names)


def run_total_builds(spark: SparkSession, root: str):
    return total_builds(read_tables(spark, root, "cicd_build"))


def run_weekly_build_health(spark: SparkSession, root: str):
    return weekly_build_health(read_tables(spark, root, "cicd_build"))


def run_build_aggregate_by_job(spark: SparkSession, root: str):
    return build_aggregate_by_job(read_tables(spark, root, "cicd_build"))


def run_builds_with_parent_job(spark: SparkSession, root: str):
    return builds_with_parent_job(read_tables(spark, root, *_BUILD_TABLES))


def run_recent_builds_page(spark: SparkSession, root: str, pipeline: str | None = None,
                           limit: int = 50, offset: int = 0):
    """A page of builds of one pipeline; by default the pipeline with the most builds."""
    t = read_tables(spark, root, "cicd_build")
    if pipeline is None:
        busiest = (t["cicd_build"].filter(F.col("pipeline").isNotNull()).groupBy("pipeline").count()
                   .orderBy(F.desc("count"), F.asc("pipeline")).limit(1).collect())
        pipeline = busiest[0]["pipeline"] if busiest else ""
    return recent_builds_page(t, pipeline, limit, offset)


def run_builds_with_failed_steps(spark: SparkSession, root: str):
    return builds_with_failed_steps(read_tables(spark, root, "cicd_build", "cicd_build_step"))


def run_build_duration_quantiles(spark: SparkSession, root: str):
    return build_duration_quantiles(read_tables(spark, root, "cicd_build"))
