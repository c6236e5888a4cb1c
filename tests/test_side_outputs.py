"""The side outputs jobs write: related tables, quarantines, orphan rows, saved state."""

import os

import duckdb
from pyspark.sql import functions as F

from deliverylens.operators import checks
from deliverylens.operators import reads as R
from deliverylens.sources.tables import read_tables


def test_orphan_rows_match_reference_counts(spark, root):
    names = ["cicd_pipeline", "cicd_build", "cicd_build_step", "vcs_pull_request", "vcs_pull_request_review",
             "tms_task", "tms_epic", "tms_sprint", "tms_task_assignment"]
    t = read_tables(spark, root, *names)
    per_edge = {(r["child_table"], r["child_column"]): r["orphans"] for r in checks.check_references(t).collect()}
    rows = checks.orphan_rows(t).groupBy("child_table", "child_column").count().collect()
    assert {(r[0], r[1]): r[2] for r in rows} == {k: v for k, v in per_edge.items() if v}
    missing = duckdb.sql(f"select count(*) from '{root}/cicd_build_step.parquet' s where s.build is not null and "
                         f"not exists (select 1 from '{root}/cicd_build.parquet' b where b.id = s.build)").fetchall()[0][0]
    assert per_edge[("cicd_build_step", "build")] == missing


def test_select_where(spark, root):
    builds = read_tables(spark, root, "cicd_build")["cicd_build"]
    got = R.select_where(builds, ["id", "uid"], {"status.category": {"_eq": "Failed"}})
    assert got.columns == ["id", "uid"]
    assert got.count() == builds.filter(F.col("status.category") == "Failed").count()
