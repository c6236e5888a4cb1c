import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from deliverylens.plans import builds as B
from deliverylens.plans import builds_sql as S

CASES = [
    (B.run_builds_by_ci_job, S.BUILDS_PER_PIPELINE_NAME_SQL),
    (B.run_builds_by_status, S.BUILDS_PER_STATUS_SQL),
    (B.run_avg_build_time, S.MEAN_BUILD_MINUTES_SQL),
    (B.run_avg_build_time_by_job_week, S.MEAN_BUILD_MINUTES_BY_PIPELINE_MONDAY_WEEK_SQL),
    (B.run_unsuccessful_ci_jobs, S.UNSUCCESSFUL_BUILDS_PER_PIPELINE_NAME_SQL),
    (B.run_avg_build_steps, S.MEAN_STEPS_PER_BUILD_SQL),
    (B.run_builds_per_week, S.MEAN_BUILDS_PER_SUNDAY_WEEK_SQL),
    (B.run_build_reliability, S.BUILD_SUCCESS_SHARE_SQL),
    (B.run_total_builds, S.ALL_BUILDS_COUNT_SQL),
    (B.run_weekly_build_health, S.WEEKLY_BUILD_HEALTH_SQL),
    (B.run_build_aggregate_by_job, S.BUILD_STATS_PER_PIPELINE_SQL),
    (B.run_builds_with_parent_job, S.BUILDS_WITH_PIPELINE_COLUMNS_SQL),
    (B.run_builds_with_failed_steps, S.BUILDS_WITH_FAILED_STEPS_SQL),
    (B.run_ci_concurrency, S.BUILDS_AT_ONCE_PER_ORGANIZATION_DAY_SQL),
    (B.run_recent_builds_page, S.BUSIEST_PIPELINE_FIRST_PAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_build_jobs_match_sql(spark, root, job, sql):
    assert_same(job(spark, root), sql, root)


def _builds(spark, rows):
    schema = ("id string, origin string, refreshedAt timestamp, uid string, createdAt timestamp, "
              "startedAt timestamp, endedAt timestamp, status struct<category:string,detail:string>, "
              "pipeline string")
    return spark.createDataFrame(rows, schema)


def _pipelines(spark, rows):
    return spark.createDataFrame(rows, "id string, name string")


def test_dashboard_semantics_on_small_rows(spark):
    # builds, pipelines and steps made up for the test
    t0 = dt.datetime(2025, 6, 10, 12, 0)
    as_of = "2025-06-15T08:00:00Z"
    rows = [
        ("b1", "o", t0, "1", t0, t0, t0 + dt.timedelta(minutes=10), ("Success", "ok"), "p1"),
        ("b2", "o", t0, "2", t0, t0, t0 + dt.timedelta(minutes=20), ("Failed", "x"), "p1"),
        ("b3", "o", t0, "3", t0, None, None, None, "p1"),
        ("b4", "o", t0, "4", t0, t0, t0 - dt.timedelta(minutes=5), (None, "odd"), "missing"),
        ("b5", "o", t0, "5", None, None, None, ("Success", None), "p2"),
        # outside the 30-day window
        ("b6", "o", t0, "6", dt.datetime(2025, 1, 1), t0, t0, ("Failed", None), "p2"),
    ]
    t = {"cicd_build": _builds(spark, rows),
         "cicd_pipeline": _pipelines(spark, [("p1", "ci"), ("p2", None)]),
         "cicd_build_step": spark.createDataFrame(
             [("s1", "b1", ("Failed", None)), ("s2", "b1", ("Success", None)), ("s3", "b1", None)],
             "id string, build string, status struct<category:string,detail:string>")}
    rel = B.build_reliability(t, as_of).collect()[0][0]
    assert rel == pytest.approx(1 / 4)  # Success, Failed, NULL, NULL category
    unsucc = {r["name"]: r["count"] for r in B.unsuccessful_ci_jobs(t, as_of).collect()}
    assert unsucc == {"ci": 2, None: 1}
    by_job = {r["name"]: r["count"] for r in B.builds_by_ci_job(t, as_of).collect()}
    assert by_job == {"ci": 3, None: 1}
    assert B.builds_by_ci_job(t, as_of, names=["ci"]).count() == 1
    mins = B.avg_build_time(t, as_of).collect()[0][0]
    assert mins == pytest.approx(15.0)  # b4's pipeline is missing; b3 has no times
    steps = B.avg_build_steps(t, as_of).collect()[0][0]
    assert steps == pytest.approx((3 + 1 + 1 + 1) / 4)
    failed = B.builds_with_failed_steps(t).collect()
    assert [(r["id"], r["failed_steps"]) for r in failed] == [("b1", 1)]
    none = B.build_reliability(t, "2020-01-01").collect()[0][0]
    assert none is None


def test_monday_and_sunday_weeks(spark):
    from deliverylens.functions.timefn import monday_week, sunday_week
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 30),)], "ts timestamp")
    r = df.select(monday_week("ts").alias("m"), sunday_week("ts").alias("s")).collect()[0]
    assert r["m"] == dt.date(2024, 1, 1)
    assert r["s"] == dt.date(2024, 1, 7)


def test_page_is_stable(spark, root):
    first = B.run_recent_builds_page(spark, root, limit=5, offset=0).collect()
    second = B.run_recent_builds_page(spark, root, limit=5, offset=5).collect()
    both = B.run_recent_builds_page(spark, root, limit=10, offset=0).collect()
    assert [r["id"] for r in first + second] == [r["id"] for r in both]
    assert [r["position"] for r in both] == list(range(1, 11))


def test_quantiles_close_to_exact(spark, root):
    import math
    approx = {r["pipeline"]: r for r in B.run_build_duration_quantiles(spark, root).collect()}
    durations = (spark.read.parquet(f"{root}/cicd_build.parquet")
                 .filter("startedAt is not null and endedAt is not null and endedAt >= startedAt")
                 .select("pipeline", ((F.unix_micros("endedAt") - F.unix_micros("startedAt")) / 1e6).alias("d"))
                 .toPandas())
    for pipeline, group in durations.groupby("pipeline", dropna=False):
        values = sorted(group["d"])
        key = None if (isinstance(pipeline, float) and math.isnan(pipeline)) else pipeline
        row = approx[key]
        assert row["builds"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(row[col] - exact) <= 0.01 * abs(exact) + 1e-9
