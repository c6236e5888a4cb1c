import datetime as dt

import pytest
from pyspark.sql import functions as F

from deliverylens.operators import reads as R
from deliverylens.plans import store as ST
from deliverylens.sources.tables import read_tables


@pytest.fixture(scope="module")
def builds(spark):
    # builds made up for the test, with NULL origin, status and times
    rows = [("b1", "o1", "p1", ("Success", "ok"), dt.datetime(2025, 1, 1), 10),
            ("b2", "o2", "p1", ("Failed", None), dt.datetime(2025, 1, 2), None),
            ("b3", None, "p2", None, None, 30),
            ("b4", "o1", "missing", ("Success", None), dt.datetime(2025, 1, 3), 40)]
    return spark.createDataFrame(rows, "id string, origin string, pipeline string, "
                                       "status struct<category:string,detail:string>, createdAt timestamp, number int")


def test_where_expressions(builds):
    def ids(expr):
        return sorted(r["id"] for r in builds.filter(R.where(expr)).collect())

    assert ids({"origin": {"_eq": "o1"}}) == ["b1", "b4"]
    assert ids({"origin": {"_neq": "o1"}}) == ["b2"]  # NULL never matches a comparison
    assert ids({"origin": {"_is_null": True}}) == ["b3"]
    assert ids({"status.category": {"_in": ["Failed", "Success"]}, "number": {"_gte": 20}}) == ["b4"]
    assert ids({"_or": [{"pipeline": {"_like": "p%"}}, {"number": {"_lt": 0}}]}) == ["b1", "b2", "b3"]
    assert ids({"_not": {"pipeline": {"_regex": "^p[0-9]$"}}}) == ["b4"]
    assert ids({"origin": {"_ilike": "O%"}}) == ["b1", "b2", "b4"]
    assert ids({}) == ["b1", "b2", "b3", "b4"]
    with pytest.raises(ValueError):
        R.where({"origin": {"_unknown": 1}})


def test_parents_children_relations(spark, builds):
    pipes = spark.createDataFrame([("p1", "ci"), ("p2", "deploy")], "id string, name string")
    with_parent = {r["id"]: r["pipe"] for r in R.lookup_parent(builds, "pipeline", pipes, ["name"], "pipe").collect()}
    assert with_parent["b1"]["name"] == "ci" and with_parent["b4"] is None
    nested = {r["id"]: r["builds"] for r in
              R.nest_children(pipes, builds, "pipeline", ["id", "createdAt"], ["createdAt"], "builds").collect()}
    assert [b["id"] for b in nested["p1"]] == ["b1", "b2"]
    assert [b["id"] for b in nested["p2"]] == ["b3"]
    kept = R.filter_by_relation(pipes, "id", builds, "pipeline", {"status.category": {"_eq": "Failed"}})
    assert [r["id"] for r in kept.collect()] == ["p1"]


def test_aggregate_and_page(builds):
    agg = R.table_aggregate(builds, {"n": ("count", "*"), "top": ("max", "number"), "mean": ("avg", "number")},
                            by=["pipeline"])
    got = {r["pipeline"]: (r["n"], r["top"], r["mean"]) for r in agg.collect()}
    assert got["p1"] == (2, 10, 10.0)
    first = R.page(builds, [F.desc_nulls_first("createdAt")], limit=2).collect()
    second = R.page(builds, [F.desc_nulls_first("createdAt")], limit=2, offset=2).collect()
    assert [r["id"] for r in first + second] == ["b3", "b4", "b2", "b1"]


def test_staging_views(spark, root):
    t = read_tables(spark, root, "cicd_build", "cicd_pipeline", "tms_task")
    b = ST.base_build(t)
    assert b.columns[:3] == ["id", "origin", "refreshed_at"] and b.columns[-1] == "status_category"
    assert b.count() == t["cicd_build"].count()
    task = ST.base_task(t)
    assert "creator_identity_id" in task.columns and task.count() == t["tms_task"].count()
    assert ST.base_pipeline(t).columns == ["id", "name"]
    checks = {r["column_name"]: r["failures"] for r in ST.task_creator_checks(t).collect()}
    # month and year are NULL only for tasks without createdAt; the rank is never NULL
    assert checks["rank"] == 0 and checks["num_tasks_created"] == 0
