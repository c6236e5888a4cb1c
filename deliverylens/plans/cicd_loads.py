"""Loading CI and CD events into the canonical tables.

An event names up to a dozen things: its build, pipeline and organisation, the
artifact with its repository, the commit, the pull request, the deployment and its
application. Each becomes a row of its own table. What an event is about carries its
status and times; what it merely mentions gets a row only where there is none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.catalog import CATEGORY_DETAIL
from deliverylens.functions.keys import pkey
from deliverylens.operators.store import merge_supplied
from deliverylens.sources import cicd_events as C
from deliverylens.sources.tables import materialise, read_table, save_tables, stored_tables

# Columns that events supply, by table.
SUPPLIED = {
    "cicd_build": f"uid string, pipeline string, status {CATEGORY_DETAIL}, startedAt timestamp, endedAt timestamp",
    "cicd_pipeline": "uid string, organization string",
    "cicd_organization": "uid string, source string",
    "cicd_artifact": "uid string, repository string, build string",
    "cicd_repository": "uid string, organization string",
    "vcs_commit": "uid string, sha string, repository string",
    "vcs_repository": "uid string, organization string",
    "vcs_organization": "uid string, source string",
    "vcs_pull_request": "uid string, number int, repository string",
    "vcs_pull_request_commit": "pullRequest string, commit string",
    "cicd_artifact_commit_association": "artifact string, commit string",
    "cicd_deployment": f"uid string, source string, application string, env {CATEGORY_DETAIL}, status {CATEGORY_DETAIL}, "
                       "startedAt timestamp, endedAt timestamp",
    "compute_application": "uid string",
    "cicd_artifact_deployment": "artifact string, deployment string",
}


def _row(table: str, when: Column, id_: Column, main: Column | bool = False, **values: Column) -> Column:
    """One row that an event gives if ``when`` holds; ``main`` rows update what is there."""
    main = F.lit(main) if isinstance(main, bool) else main
    return F.when(when, F.struct(F.lit(table).alias("table_name"), id_.alias("id"), main.alias("main"),
                                 F.to_json(F.struct(*[v.alias(n) for n, v in values.items()])).alias("values")))


def _category(category: Column, detail: Column) -> Column:
    return F.when(category.isNotNull(), F.struct(category.alias("category"), detail.alias("detail")))


def event_rows(events: DataFrame) -> DataFrame:
    """(table_name, id, main, values, origin, received_at): every row that the valid events give."""
    ci, cd = F.col("kind") == "CI", F.col("kind") == "CD"
    part = lambda uri, upto: pkey(*[C.uri_part(uri, n) for n in range(1, upto + 1)])
    run, artifact, commit = (part(uri, 4) for uri in ("run", "artifact", "commit"))
    deployment, nothing = pkey(C.uri_part("deploy", 1), C.uri_part("deploy", 4)), F.lit(None).cast("string")
    number = F.col("pull_request_number").cast("string")
    request = pkey(part("commit", 3), number)
    has_run, has_artifact = F.col("run").isNotNull(), F.col("artifact").isNotNull()
    has_commit = ci & F.col("commit").isNotNull()
    has_request = has_commit & number.isNotNull()
    rows = [
        _row("cicd_build", has_run, run, ci, uid=C.uri_part("run", 4), pipeline=part("run", 3),
             status=F.when(ci, _category(F.col("run_status"), F.col("run_status_details"))),
             startedAt=F.when(ci, C.epoch_ms("run_start_time")), endedAt=F.when(ci, C.epoch_ms("run_end_time"))),
        _row("cicd_artifact", has_artifact, artifact, ci, uid=C.uri_part("artifact", 4), repository=part("artifact", 3),
             build=F.when(ci, run)),
        _row("vcs_commit", has_commit, commit, uid=C.uri_part("commit", 4), sha=C.uri_part("commit", 4), repository=part("commit", 3)),
        _row("cicd_artifact_commit_association", has_commit & has_artifact, pkey(artifact, commit), artifact=artifact, commit=commit),
        _row("vcs_pull_request", has_request, request, uid=number, number=number, repository=part("commit", 3)),
        _row("vcs_pull_request_commit", has_request, pkey(request, commit), pullRequest=request, commit=commit),
        _row("cicd_deployment", cd, deployment, True, uid=C.uri_part("deploy", 4), source=C.uri_part("deploy", 1),
             application=C.uri_part("deploy", 2), env=_category(C.uri_part("deploy", 3), nothing),
             status=_category(F.col("deploy_status"), nothing), startedAt=C.epoch_ms("deploy_start_time"),
             endedAt=C.epoch_ms("deploy_end_time")),
        _row("compute_application", cd, C.uri_part("deploy", 2), uid=C.uri_part("deploy", 2)),
        _row("cicd_artifact_deployment", cd & has_artifact, pkey(artifact, deployment), artifact=artifact, deployment=deployment),
    ]
    for uri, when, table, owner in (("run", has_run, "cicd_pipeline", "cicd_organization"),
                                    ("artifact", has_artifact, "cicd_repository", "cicd_organization"),
                                    ("commit", has_commit, "vcs_repository", "vcs_organization")):
        rows += [_row(table, when, part(uri, 3), uid=C.uri_part(uri, 3), organization=part(uri, 2)),
                 _row(owner, when, part(uri, 2), uid=C.uri_part(uri, 2), source=C.uri_part(uri, 1))]
    valid = C.with_trimmed_uris(events).where(C.rejection_reason().isNull())
    return valid.select("origin", "received_at", F.explode(F.array_compact(F.array(*rows))).alias("row")).select(
        "row.*", "origin", "received_at")


def canonical_rows(events: DataFrame) -> DataFrame:
    """One row per table and id: what the latest event about it says, else the latest that mentions it."""
    best = F.max(F.struct("main", "received_at", "values", "origin")).alias("best")
    return event_rows(events).groupBy("table_name", "id").agg(best, F.max("received_at").alias("refreshedAt")).select(
        "table_name", "id", "refreshedAt", "best.main", "best.values", "best.origin")


def merged_tables(rows: DataFrame, *store: str | None) -> dict[str, DataFrame]:
    """The tables of ``store`` with the rows of events; rows that are only mentioned keep what they hold."""
    existing, tables = stored_tables(rows.sparkSession, *store), {}
    for name, schema in SUPPLIED.items():
        new = rows.where(F.col("table_name") == name).select(
            "id", "origin", "refreshedAt", "main", F.from_json("values", schema).alias("v")).select(
            "id", "origin", "refreshedAt", "main", "v.*")
        old = existing(name)
        if old is not None:
            new = merge_supplied(old, new.where("main").drop("main")).unionByName(
                new.where("not main").drop("main").join(old.select("id"), "id", "left_anti"), allowMissingColumns=True)
        else:
            new = new.drop("main")
        tables[name] = new
    return tables


def run_load_cicd_events(spark: SparkSession, root: str, store: str | None = None, output: str | None = None) -> DataFrame:
    """Load CI and CD events into every table they touch; one row per loaded row.

    ``store`` holds the tables to merge into (default: none yet), ``output`` is the
    new folder to write (default: one in the shared folder). It also gets the
    rejected events with their reasons, as ``cicd_rejected``.
    """
    events = read_table(spark, root, "cicd_events")
    rows, _ = materialise(canonical_rows(events), "event-rows")
    save_tables(spark, merged_tables(rows, store) | {"cicd_rejected": C.invalid_events(events)}, output)
    return rows.select("table_name", "id", "refreshedAt")
