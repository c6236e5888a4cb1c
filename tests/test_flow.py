"""Flow metrics against their reference SQL and hand-computed values."""

import datetime as dt
import os

import pytest
from compare import assert_same

from deliverylens.plans import flow, flow_sql, releases
from deliverylens.sources.tables import read_tables

CASES = [
    (flow.run_deployment_rework_rate, flow_sql.DEPLOYMENTS_REWORKED_WITHIN_A_DAY_SQL),
    (flow.run_review_turnaround_by_reviewer, flow_sql.FIRST_REVIEWS_PER_REVIEWER_MONTH_SQL),
    (flow.run_cumulative_flow, flow_sql.TASKS_PER_CATEGORY_AND_DAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES)
def test_job_matches_its_sql(spark, folder, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if os.path.isdir(root):
        assert_same(job(spark, root), sql, root)


def test_journey_keeps_every_pull_request(spark, root):
    prs = read_tables(spark, root, "vcs_pull_request")["vcs_pull_request"].count()
    rows = flow.run_pull_request_journey(spark, root).collect()
    assert len(rows) == prs
    assert any(r.deployedAt for r in rows) and any(r.firstApprovedAt for r in rows)
    assert all(r.firstReviewAt <= r.firstApprovedAt for r in rows if r.firstApprovedAt)


def test_a_repeated_use_of_an_assistant_counts_once(spark):
    body = ('{{"data_user_source": "GitHub", "data_user_uid": "{u}", "data_org_source": "GitHub", "data_org_uid": "o", '
            '"data_tool": {{"category": "Helper", "detail": "x"}}, "data_used_at": "{t}", "data_recorded_at": "{t}", '
            '"data_inclusion": null, "data_origin": "test"}}')
    at = dt.datetime(2025, 3, 5)
    rows = [(1, "a", "2025-03-05T10:00:00.0001Z"), (2, "a", "2025-03-05T10:00:00.0002Z"), (3, "b", "2025-03-08T23:59:59Z"),
            (3, "c", "2025-03-08T23:59:59Z"), (4, "a", "2025-03-09T00:00:00Z"), (5, "a", "10:00:00")]
    calls = spark.createDataFrame([(i, "vcs_user_tool_usage", at, body.format(u=u, t=t)) for i, u, t in rows],
                                  "call_id long, endpoint string, posted_at timestamp, body string")
    got = sorted((r.week, r.organization, r.tool, r.uses, r.users) for r in flow.assistant_usage_per_week({"api_calls": calls}).collect())
    assert got == [(dt.date(2025, 3, 2), "GitHub|o", "Helper", 2, 2), (dt.date(2025, 3, 9), "GitHub|o", "Helper", 1, 1)]


def test_release_reports_cover_the_tables(spark, root):
    assert releases.run_release_issues(spark, root).count() > 0
    assert releases.run_release_issues_by_epic(spark, root).count() > 0
    assert releases.run_release_developers(spark, root).count() > 0
