"""Rows of CI and CD events against a plain reading of each event, and loads on top of a store."""

import os

import pytest

from deliverylens.plans import cicd_loads
from deliverylens.sources.tables import read_table, write_table


def plain_rows(e):
    ids = {uri: e[uri].replace("://", "/").split("/") if e[uri] else None for uri in ("run", "artifact", "commit", "deploy")}
    key = lambda *parts: "|".join(parts)
    run, artifact, commit, deploy = ids.values()
    for parts, tables in ((run, ("cicd_build", "cicd_pipeline", "cicd_organization")),
                          (artifact, ("cicd_artifact", "cicd_repository", "cicd_organization")),
                          (commit if e["kind"] == "CI" else None, ("vcs_commit", "vcs_repository", "vcs_organization"))):
        if parts:
            yield from zip(tables, (key(*parts), key(*parts[:3]), key(*parts[:2])))
    if e["kind"] == "CI" and commit:
        yield "cicd_artifact_commit_association", key(*artifact, *commit)
        if e["pull_request_number"] is not None:
            request = key(*commit[:3], str(e["pull_request_number"]))
            yield "vcs_pull_request", request
            yield "vcs_pull_request_commit", key(request, *commit)
    if e["kind"] == "CD":
        deployment = key(deploy[0], deploy[3])
        yield from (("cicd_deployment", deployment), ("compute_application", deploy[1]), ("cicd_artifact_deployment", key(*artifact, deployment)))


def test_loads_keep_what_parents_hold_and_run_again(spark, root, scratch):
    first, second, store = (os.path.join(scratch, name) for name in ("first", "second", "store"))
    pipeline = cicd_loads.run_load_cicd_events(spark, root, None, os.path.join(scratch, "new")).where(
        "table_name = 'cicd_pipeline'").first().id
    write_table(spark.createDataFrame([(pipeline, "known"), ("other", "stays")], "id string, name string"),
                os.path.join(store, "cicd_pipeline.parquet"))
    cicd_loads.run_load_cicd_events(spark, root, store, first)
    cicd_loads.run_load_cicd_events(spark, root, first, second)
    for name in [*cicd_loads.SUPPLIED, "cicd_rejected"]:
        a, b = read_table(spark, first, name), read_table(spark, second, name)
        assert not a.isEmpty() and a.exceptAll(b.select(*a.columns)).isEmpty() and a.count() == b.count(), name
    names = {r.id: r.name for r in read_table(spark, first, "cicd_pipeline").collect()}
    assert names[pipeline] == "known" and names["other"] == "stays"
    builds = read_table(spark, first, "cicd_build")
    assert builds.where("status is not null and startedAt is not null").count() > builds.count() / 2
