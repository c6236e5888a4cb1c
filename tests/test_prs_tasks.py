import datetime as dt

import pytest

from compare import assert_same
from deliverylens.plans import pull_requests as P
from deliverylens.plans import pull_requests_sql as PS
from deliverylens.plans import tasks as T
from deliverylens.plans import tasks_sql as TS

CASES = [
    (P.run_total_prs, PS.ALL_PRS_COUNT_SQL),
    (P.run_prs_merged, PS.RECENT_MERGES_COUNT_SQL),
    (P.run_prs_merged_by_author, PS.RECENT_MERGES_PER_AUTHOR_SQL),
    (P.run_prs_by_repo_week, PS.RECENT_MERGES_PER_REPO_WEEK_SQL),
    (P.run_pr_avg_reviews, PS.MEAN_REVIEWS_PER_REVIEWED_MERGE_SQL),
    (P.run_pr_cycle_time, PS.MEAN_CYCLE_TIME_TEXT_SQL),
    (P.run_pr_first_review_latency, PS.FIRST_REVIEW_LATENCY_PER_REPO_SQL),
    (P.run_pull_requests_with_reviews, PS.PRS_WITH_NESTED_REVIEWS_SQL),
    (T.run_total_tasks, TS.ALL_TASKS_COUNT_SQL),
    (T.run_tasks_open, TS.OPEN_TASKS_COUNT_SQL),
    (T.run_tasks_created, TS.TASKS_CREATED_BEFORE_TODAY_SQL),
    (T.run_tasks_completed, TS.TASKS_DONE_RECENTLY_SQL),
    (T.run_tasks_created_by_day, TS.TODO_TASKS_CREATED_PER_DAY_SQL),
    (T.run_tasks_completed_by_day, TS.DONE_TASKS_PER_UPDATE_DAY_SQL),
    (T.run_task_status_detail, TS.TASK_STAGE_MILLISECONDS_SQL),
    (T.run_task_cycle_time_distribution, TS.TASK_STAGE_DAY_BANDS_SQL),
    (T.run_task_creators, TS.TASKS_PER_CREATOR_MONTH_SQL),
    (T.run_tasks_by_additional_field, TS.TASKS_WITH_TEAM_ALPHA_SQL),
    (T.run_sprint_commitment, TS.SPRINT_COMMITMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, root, job, sql):
    assert_same(job(spark, root), sql, root)


def test_cycle_time_text(spark):
    from pyspark.sql import functions as F
    from deliverylens.functions.timefn import humanize_seconds
    df = spark.createDataFrame([(31 * 86400 + 90.0,), (None,), (0.4,)], "s double")
    out = [r[0] for r in df.select(humanize_seconds(F.col("s"))).collect()]
    assert out == ["1 months 1 days 1 minutes 30 seconds", "", ""]


def test_stage_rows_on_small_tasks(spark):
    cl = "array<struct<status:struct<category:string,detail:string>,changedAt:bigint>>"
    schema = (f"id string, origin string, uid string, name string, createdAt timestamp, "
              f"status struct<category:string,detail:string>, statusChangedAt timestamp, statusChangelog {cl}")
    day = 86_400_000
    # tasks and changelogs made up for the test
    rows = [
        # two visits to Todo add up; equal changedAt keeps array order
        ("t1", "o", "1", "a", None, ("Done", "Done"), None,
         [(("Todo", "To Do"), 0), (("InProgress", "Doing"), day), (("Todo", "To Do"), 2 * day),
          (("Done", "Done"), 3 * day)]),
        # a NULL changedAt sorts last and gives NULL durations around it
        ("t2", "o", "2", "b", None, ("InProgress", "Doing"), None,
         [(("Todo", "To Do"), None), (("Blocked", None), day)]),
        ("t3", "o", "3", "c", None, ("done", "Done"), None, None),
        ("t4", "other", "4", "d", None, ("Done", "Done"), None, [(("Todo", "To Do"), 0)]),
    ]
    t = {"tms_task": spark.createDataFrame(rows, schema)}
    as_of = dt.datetime.fromtimestamp(4 * day / 1000, dt.timezone.utc)
    out = {(r["id"], r["status_stage_category"], r["status_stage_detail"]): r["status_stage_duration"]
           for r in T.task_status_detail(t, as_of, origin="o").collect()}
    assert out[("t1", "Todo", "To Do")] == 2 * day
    assert out[("t1", "InProgress", "Doing")] == day
    assert out[("t1", "Done", "Done")] == day
    assert out[("t1", "Blocked", None)] == 0  # a stage with a NULL part always gets a 0 row
    assert out[("t2", "Blocked", None)] is None  # its successor has no time
    assert out[("t2", "Todo", "To Do")] is None
    # t3 is done (any case) and has no history: a 0 row for every stage
    assert {k[1:] for k in out if k[0] == "t3"} == {("Todo", "To Do"), ("InProgress", "Doing"),
                                                  ("Done", "Done"), ("Blocked", None)}
    assert not any(k[0] == "t4" for k in out)
    bands = {(r[0], r[1], r[2]): r[3] for r in T.task_cycle_time_distribution(t, as_of, origin="o").collect()}
    assert ("Done", "Done") not in {k[:2] for k in bands}
    assert bands[("Todo", "To Do", "0-1")] == 2  # t1 (2 days * 1.15e-8 factor < 2) and t3
    assert bands[("Todo", "To Do", "over 12")] == 1  # t2's NULL duration


def test_approx_authors_close(spark, root):
    import duckdb
    exact = dict(duckdb.sql(
        f"select cast(timezone('UTC', createdAt) as date) as d0, count(distinct author) from "
        f"'{root}/vcs_pull_request.parquet' where author is not null and createdAt is not null "
        f"group by 1").fetchall())
    import collections
    weekly = collections.defaultdict(set)
    rows = duckdb.sql(f"select author, cast(timezone('UTC', createdAt) as date) from "
                      f"'{root}/vcs_pull_request.parquet' where author is not null and createdAt is not null").fetchall()
    for author, d in rows:
        weekly[d - dt.timedelta(days=(d.weekday() + 1) % 7)].add(author)
    got = {r["week"]: r["authors"] for r in P.run_approx_weekly_active_authors(spark, root).collect()}
    assert set(got) == set(weekly)
    for w, s in weekly.items():
        assert abs(got[w] - len(s)) <= 0.05 * len(s)
    assert exact  # the table has dated authors


def test_top_reviewers_match_sql(spark, root):
    assert_same(P.run_top_reviewers_per_month(spark, root), PS.TOP_FIVE_REVIEWERS_PER_MONTH_SQL, root)
