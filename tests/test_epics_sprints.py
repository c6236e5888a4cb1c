import pytest

from compare import assert_same
from deliverylens.plans import epics as E
from deliverylens.plans import epics_sql as ES
from deliverylens.plans import sprints as SP

CASES = [
    (E.run_epics_points_by_status, ES.POINTS_PER_EPIC_AND_STATUS_SQL),
    (E.run_epics_developers_by_week, ES.ASSIGNEES_PER_EPIC_WEEK_SQL),
    (E.run_epics_list, ES.EPICS_LIST_SQL),
    (E.run_epics_completion, ES.COMPLETION_PER_EPIC_SQL),
    (E.run_epics_assignments, ES.ASSIGNMENTS_PER_EPIC_USER_SQL),
    (E.run_epics_done_by_week, ES.DONE_POINTS_PER_EPIC_WEEK_SQL),
    (E.run_epic_completion, ES.ALL_EPICS_COMPLETION_SQL),
    (E.run_epic_detail, ES.EPIC_DETAIL_SQL),
    (E.run_epic_points_by_status, ES.ALL_EPICS_POINTS_PER_STATUS_SQL),
    (E.run_epic_cumulative_done, ES.ALL_EPICS_RUNNING_DONE_POINTS_SQL),
    (E.run_epic_cumulative_scope, ES.ALL_EPICS_RUNNING_SCOPE_SQL),
    (E.run_epic_developers_by_week, ES.ALL_EPICS_ASSIGNEES_PER_WEEK_SQL),
    (E.run_epic_points_by_type, ES.ALL_EPICS_POINTS_PER_TYPE_SQL),
    (SP.run_sprint_velocity, ES.SPRINT_POINTS_SQL),
    (SP.run_sprint_developers, ES.SPRINT_ASSIGNEES_SQL),
    (SP.run_sprint_points_by_epic, ES.SPRINT_POINTS_PER_EPIC_SQL),
    (E.run_epic_top_assignees, ES.TOP_THREE_ASSIGNEES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, root, job, sql):
    assert_same(job(spark, root), sql, root)


def test_epic_ordering_nulls_first(spark, root):
    rows = E.run_epic_detail(spark, root).collect()
    times = [r["statusChangedAt"] for r in rows]
    nulls = [t is None for t in times]
    assert nulls == sorted(nulls, reverse=True)
    present = [t for t in times if t is not None]
    assert present == sorted(present, reverse=True)


def test_completion_rules(spark):
    # tasks and epics made up for the test
    tasks = spark.createDataFrame(
        [("t1", "Jira", None, ("Done", "Done"), None, "e1"),
         ("t2", "Jira", None, ("Todo", "To Do"), 3.0, "e1"),
         ("t3", "Jira", ("Custom", "Epic"), ("Done", "Done"), 5.0, "e1"),
         ("t4", "jira", None, ("Done", "Done"), 5.0, "e1"),
         ("t5", "Jira", None, ("Todo", "To Do"), 2.0, "e2")],
        "id string, source string, type struct<category:string,detail:string>, "
        "status struct<category:string,detail:string>, points float, epic string")
    epics = spark.createDataFrame([("e1", "One", ("InProgress", "In Progress")),
                                   ("e2", "Two", ("InProgress", "In Progress"))],
                                  "id string, name string, status struct<category:string,detail:string>")
    t = {"tms_task": tasks, "tms_epic": epics}
    got = {r["epic"]: r["Completion"] for r in E.epics_completion(t).collect()}
    assert got == {"One": pytest.approx(0.25), "Two": 0.0}
    assert E.epic_completion(t, names=["One"]).collect()[0][0] == pytest.approx(0.25)
    assert E.epic_completion(t, names=["None"]).collect()[0][0] is None
