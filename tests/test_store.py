import os

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from deliverylens.operators.graph import ancestors_of
from deliverylens.plans import store as ST
from deliverylens.plans import store_sql as SS
from deliverylens.sources.tables import read_tables

CASES = [
    (ST.run_check_keys, SS.KEY_CHECKS_SQL),
    (ST.run_check_references, SS.REFERENCE_CHECKS_SQL),
    (ST.run_origin_row_counts, SS.ROWS_PER_ORIGIN_SQL),
    (ST.run_conform_pull_requests, SS.PULL_REQUEST_GENERATED_COLUMNS_SQL),
    (ST.run_conform_builds, SS.BUILDS_CONFORMED_SQL),
    (ST.run_update_rows_where, SS.TASK_PRIORITY_UPDATE_SQL),
    (ST.run_delete_by_origin, SS.TASK_DELETE_COUNTS_SQL),
    (ST.run_deployments_from_builds, SS.DEPLOYMENTS_FROM_DEPLOY_BUILDS_SQL),
    (ST.run_incidents_from_tasks, SS.INCIDENTS_FROM_INCIDENT_TASKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, root, job, sql):
    assert_same(job(spark, root), sql, root)


def _brute_roots(pairs):
    parent = dict(pairs)
    out = {}
    for node in parent:
        seen, cur, depth = set(), node, 0
        while True:
            p = parent.get(cur)
            if p is None or p not in parent:
                out[node] = (cur, depth)
                break
            if cur in seen:
                out[node] = (None, None)
                break
            seen.add(cur)
            cur, depth = p, depth + 1
    return out


def test_root_ancestor_on_table(spark, root):
    pairs = duckdb.sql(f"select id, parent from '{root}/tms_task.parquet'").fetchall()
    expected = _brute_roots(pairs)
    got = {r["id"]: (r["root"], r["depth"]) for r in ST.run_task_root_ancestor(spark, root).collect()}
    assert got == expected


def test_root_ancestor_cycles_and_chains(spark):
    # a long chain, a two-node cycle with a tail, a self-loop and a dangling parent
    rows = [(f"c{i}", f"c{i - 1}" if i else None) for i in range(40)]
    rows += [("x", "y"), ("y", "x"), ("tail", "x"), ("self", "self"), ("orphan", "missing")]
    df = spark.createDataFrame(rows, "id string, parent string")
    got = {r["id"]: (r["root"], r["depth"]) for r in ST.task_root_ancestor({"tms_task": df}).collect()}
    assert got == _brute_roots(rows)
    assert got["c39"] == ("c0", 39)
    assert got["tail"] == (None, None)
    assert got["orphan"] == ("orphan", 0)


def _brute_purge(tables, origin):
    edges = [("cicd_build_step", "build", "cicd_build"), ("cicd_build", "pipeline", "cicd_pipeline"),
             ("vcs_pull_request_review", "pullRequest", "vcs_pull_request"),
             ("tms_task_assignment", "task", "tms_task"), ("tms_task", "epic", "tms_epic"),
             ("tms_task", "sprint", "tms_sprint"), ("tms_task", "parent", "tms_task")]
    cand = {n: {r["id"] for r in rows if r["origin"] == origin} for n, rows in tables.items()}
    kept = {n: set() for n in tables}
    changed = True
    while changed:
        changed = False
        for child, col, parent in edges:
            for r in tables[child]:
                survives = r["id"] not in cand[child] or r["id"] in kept[child]
                v = r[col]
                if survives and v in cand[parent] and v not in kept[parent]:
                    kept[parent].add(v)
                    changed = True
    return {n: (len(cand[n]) - len(kept[n]), len(kept[n])) for n in tables}


@pytest.mark.parametrize("origin", ["mock-writer", "myjirasrc", "github-sync"])
def test_purge_matches_brute_force(spark, root, scratch, origin):
    names = ["cicd_pipeline", "cicd_build", "cicd_build_step", "vcs_pull_request", "vcs_pull_request_review",
             "tms_task", "tms_epic", "tms_sprint", "tms_task_assignment"]
    cols = {"cicd_build_step": "build", "cicd_build": "pipeline", "vcs_pull_request_review": "pullRequest",
            "tms_task_assignment": "task"}
    tables = {}
    for n in names:
        extra = {"tms_task": ", epic, sprint, parent"}.get(n, f", {cols[n]}" if n in cols else "")
        rows = duckdb.sql(f"select id, origin{extra} from '{root}/{n}.parquet'").fetchall()
        keys = ["id", "origin"] + [c.strip() for c in extra.split(",") if c.strip()]
        tables[n] = [dict(zip(keys, r)) for r in rows]
    expected = _brute_purge(tables, origin)
    output = os.path.join(scratch, "purged")
    report = ST.run_purge_origin(spark, root, origin, output)
    assert {r["table_name"]: (r["affected_rows"], r["blocked_rows"]) for r in report.collect()} == expected
    blocked = {}
    for r in spark.read.parquet(f"{output}/purge_blocked.parquet").collect():
        blocked.setdefault(r["table_name"], set()).add(r["id"])
    for name, rows in tables.items():
        stay = blocked.get(name, set())
        assert len(stay) == expected[name][1]
        assert sorted(r["id"] for r in spark.read.parquet(f"{output}/{name}.parquet").select("id").collect()) == sorted(
            r["id"] for r in rows if r["origin"] != origin or r["id"] in stay)


def test_ancestors_of_long_chains_and_cycles(spark):
    links = [(f"c{i}", f"c{i - 1}") for i in range(1, 40)] + [("x", "y"), ("y", "z"), ("z", "x"), ("a", None), ("c7", "side")]
    frame = spark.createDataFrame(links, "id string, parent string")
    found = ancestors_of(spark.createDataFrame([("c20",), ("y",), ("c20",), ("lone",)], "id string"), frame)
    assert sorted(r.id for r in found.collect()) == sorted([f"c{i}" for i in range(21)] + ["x", "y", "z", "side", "lone"])


def test_incremental_rerun_changes_nothing(spark, root, scratch):
    t = read_tables(spark, root, "cicd_build", "cicd_pipeline")
    first = os.path.join(scratch, "deployments_1")
    second = os.path.join(scratch, "deployments_2")
    ST.refresh_model(spark, ST.deployments_from_builds, t, None, first, "2026-01-01T00:00:00Z")
    # same report time: re-processed rows come out identical
    ST.refresh_model(spark, ST.deployments_from_builds, t, first, second, "2026-01-01T00:00:00Z")
    a = spark.read.parquet(first)
    b = spark.read.parquet(second)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0


def test_delete_requires_origin(spark, root):
    with pytest.raises(ValueError):
        ST.run_delete_by_origin(spark, root, None)


def test_update_keeps_row_count(spark, root):
    t = read_tables(spark, root, "tms_task")
    out = ST.update_rows_where(t, "myjirasrc", None, "2026-01-01T00:00:00Z")
    assert out.count() == t["tms_task"].count()
    assert out.filter(F.col("changed") & F.col("priority").isNotNull()).count() == 0


def test_generated_columns_of_other_tables(spark):
    from deliverylens.operators import store as S
    quality = spark.createDataFrame([('{"value": "3", "unit": "count"}', None, '{"value": 81.5}')],
                                    "bugs string, coverage string, duplications string")
    q = S.expand_quality(quality.withColumns({m: F.col(m) if m in quality.columns else F.lit(None).cast("string")
                                              for m in S.QUALITY_MEASURES})).first()
    assert (q["bugsValue"], q["coverageValue"], q["duplicationsValue"]) == ("3", None, "81.5")
    cases = spark.createDataFrame([('{"description": "logged in", "condition": "ok"}', None)],
                                  "before string, after string")
    c = S.expand_test_case(cases).first()
    assert (c["beforeDescription"], c["beforeCondition"], c["afterDescription"]) == ("logged in", "ok", None)
    runs = spark.createDataFrame([('{"failure": 2, "success": "x", "total": 5}', '{"name": "Pixel", "os": null}')],
                                 "testCaseResultsStats string, deviceInfo string")
    r = S.expand_test_execution(runs).first()
    assert (r["testCaseResultsStatsFailure"], r["testCaseResultsStatsSuccess"], r["testCaseResultsStatsTotal"]) == (2, None, 5)
    assert r["deviceInfoName"] == '"Pixel"' and r["deviceInfoOs"] == "null" and r["deviceInfoBrowser"] is None
    cd = S.expand_category_detail(spark.createDataFrame([(("A", "b"),)], "status struct<category:string,detail:string>"),
                                  ["status"]).first()
    assert (cd["statusCategory"], cd["statusDetail"]) == ("A", "b")
