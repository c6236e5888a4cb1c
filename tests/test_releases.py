import datetime as dt

from deliverylens.plans import releases as R


def _tables(spark):
    # tasks, releases, boards and assignments made up for the test
    status = "struct<category:string,detail:string>"
    tasks = spark.createDataFrame(
        [("t1", "Jira", ("Done", "Done"), "e1"), ("t2", "Jira", ("Done", "Done"), None),
         ("t3", "jira", ("Done", "Done"), "e1"), ("t4", "Jira", ("Todo", "To Do"), "e1"),
         ("t5", "Jira", None, "e1")],
        f"id string, source string, status {status}, epic string")
    return {
        "tms_task": tasks,
        "tms_release": spark.createDataFrame([("r1", "1.0", dt.datetime(2025, 3, 1, 23, 0)),
                                              ("r2", "2.0", dt.datetime(2025, 6, 1))],
                                             "id string, name string, releasedAt timestamp"),
        "tms_task_release_relationship": spark.createDataFrame(
            [("t1", "r1"), ("t2", "r1"), ("t3", "r1"), ("t4", "r1"), ("t5", "r1"), ("t1", "r2")],
            "task string, release string"),
        "tms_task_board_relationship": spark.createDataFrame([("t1", "b1"), ("t1", "b2"), ("t2", "b2")],
                                                             "task string, board string"),
        "tms_task_board": spark.createDataFrame([("b1", "Core"), ("b2", "Web")], "id string, name string"),
        "tms_epic": spark.createDataFrame([("e1", "Checkout")], "id string, name string"),
        "tms_task_assignment": spark.createDataFrame([("t1", "Jira|ann"), ("t1", "Jira|bo"), ("t2", "Jira|ann")],
                                                     "task string, assignee string"),
    }


def test_release_cards(spark):
    t = _tables(spark)
    issues = {(r["release"], r["day"]): r["count"] for r in R.release_issues(t).collect()}
    assert issues == {("1.0", dt.date(2025, 3, 1)): 2, ("2.0", dt.date(2025, 6, 1)): 1}
    by_epic = {(r["release"], r["epic"]): r["count"] for r in R.release_issues_by_epic(t).collect()}
    assert by_epic == {("1.0", "Checkout"): 1, ("1.0", None): 1, ("2.0", "Checkout"): 1}
    devs = {r["release"]: r["count"] for r in R.release_developers(t).collect()}
    assert devs == {"1.0": 2, "2.0": 2}
    # a task on two boards still counts once; the board filter keeps only its tasks
    core = {r["release"]: r["count"] for r in R.release_issues(t, boards=["Core"]).collect()}
    assert core == {"1.0": 1, "2.0": 1}
    window = (dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc), None)
    assert [r["release"] for r in R.release_issues(t, released=window).collect()] == ["2.0"]
