"""Reads through related rows: SQL results, nesting over several levels, NULLs, and rejected names."""


import pytest
from compare import assert_same
from conftest import data_root

from deliverylens.__main__ import parameters
from deliverylens.operators.related import read_rows
from deliverylens.plans import reads, reads_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (reads.run_filtered_read, reads_sql.OPEN_AND_HEAVY_TASKS_SQL),
    (reads.run_related_read, reads_sql.TASKS_OF_ACTIVE_EPICS_SQL),
])
def test_default_reads_match_sql(spark, job, sql, scale):
    assert_same(job(spark, data_root(scale)), sql, data_root(scale))


@pytest.fixture(scope="module")
def t(spark):
    # pipelines, builds and steps made up for the test
    frame = lambda rows, schema: spark.createDataFrame(rows, "id string, refreshedAt timestamp, " + schema)
    return {
        "cicd_pipeline": frame([("p1", None, "ci"), ("p2", None, None), ("p3", None, "old")], "name string"),
        "cicd_build": frame([("b1", None, "p1", 1), ("b2", None, "p1", None), ("b3", None, "p2", 3), ("b4", None, "gone", 4), ("b5", None, None, 5)],
                            "pipeline string, number int"),
        "cicd_build_step": frame([("s1", None, "b1", "test"), ("s2", None, "b1", "lint"), ("s3", None, "b3", None)], "build string, name string"),
    }


def ids(rows):
    return [r.id for r in rows.collect()]


def test_filters_on_related_rows(t):
    find = lambda table, where: sorted(ids(read_rows(t, table, where, ["id"])))
    tested = {"cicd_build_step_by_build": {"name": {"_eq": "test"}}}
    assert find("cicd_build", tested) == ["b1"]
    assert find("cicd_build", {"_not": tested}) == ["b2", "b3", "b4", "b5"]
    assert find("cicd_pipeline", {"cicd_build_by_pipeline": tested}) == ["p1"]
    assert find("cicd_pipeline", {"_not": {"cicd_build_by_pipeline": {}}}) == ["p3"]
    assert find("cicd_build", {"_or": [{"pipeline": {"name": {"_is_null": True}}}, {"number": {"_gt": 4}}]}) == ["b3", "b5"]
    assert find("cicd_build_step", {"build": {"pipeline": {"name": {"_eq": "ci"}}}}) == ["s1", "s2"]
    # A test of a NULL value is unknown, and so is its negation; a missing related row is not.
    assert find("cicd_build", {"_not": {"number": {"_eq": 1}}}) == ["b3", "b4", "b5"]
    assert find("cicd_build", {"_not": {"pipeline": {"name": {"_eq": "ci"}}}}) == ["b3", "b4", "b5"]


def test_related_rows_are_nested(t):
    rows = read_rows(t, "cicd_pipeline", None, {"id": "id", "builds": {"cicd_build_by_pipeline": {
        "number": "number", "steps": {"cicd_build_step_by_build": ["name"]}}}}, ["-name"])
    found = [(r.id, [(b.number, [s.name for s in b.steps]) for b in r.builds]) for r in rows.collect()]
    assert found == [("p2", [(3, [None])]), ("p3", []), ("p1", [(1, ["test", "lint"]), (None, [])])]
    rows = read_rows(t, "cicd_build_step", None, {"id": "id", "pipeline": "build.pipeline.name", "build": {"build": ["id", "number"]}})
    assert {r.id: (r.pipeline, r.build.number) for r in rows.collect()} == {"s1": ("ci", 1), "s2": ("ci", 1), "s3": (None, 3)}


def test_pages(t):
    assert ids(read_rows(t, "cicd_build", None, ["id"], ["number"], limit=2, offset=1)) == ["b3", "b4"]
    assert ids(read_rows(t, "cicd_build", None, ["id"], limit=2)) == ["b1", "b2"]
    assert read_rows(t, "cicd_build").columns == t["cicd_build"].columns


@pytest.mark.parametrize("table, where, columns, order", [
    ("nothing", None, None, None), ("cicd_build", {"colour": {"_eq": 1}}, None, None), ("cicd_build", {"number": {"_near": 1}}, None, None),
    ("cicd_build", {"cicd_build_by_pipeline": {}}, None, None), ("cicd_build", None, ["colour"], None), ("cicd_build", None, None, ["colour"]),
    ("cicd_build", None, {"x": {"steps": ["id"]}}, None), ("cicd_build", None, {"x": "pipeline.colour"}, None),
])
def test_unknown_names_are_rejected(t, table, where, columns, order):
    with pytest.raises(ValueError, match="unknown"):
        read_rows(t, table, where, columns, order)


def test_parameters_from_the_command_line():
    given = parameters(reads.run_filtered_read, ['where={"points": {"_gt": 3}}', "table=tms_task", "limit=5"])
    assert given == {"where": {"points": {"_gt": 3}}, "table": "tms_task", "limit": 5}
    with pytest.raises(ValueError, match="unknown parameter"):
        parameters(reads.run_filtered_read, ["colour=red"])
