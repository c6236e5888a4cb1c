"""Loading sync output, running the transform models and upgrading a store."""

import json
import os

import pytest

from compare import assert_same
from deliverylens.operators.store import materialize
from deliverylens.plans import loads, models
from deliverylens.sources.tables import read_table, read_tables, write_table


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def expected_id(row):
    """Table, id and name of one latest record, by plain Python."""
    data = json.loads(row.line)["record"]["data"]

    def text(value):
        return "" if value is None else str(int(value)) if isinstance(value, float) and value.is_integer() else str(value)

    def in_repository(full_name, key):
        parts = (full_name or "").split("/")
        return "|".join(["GitHub", *parts, text(key)]) if len(parts) == 2 and all(parts) and text(key) else None

    def plain(prefix, key):
        return f"{prefix}|{text(key)}" if text(key) else None

    return {
        "pull_requests": lambda: ("vcs_pull_request", in_repository(
            ((data.get("base") or {}).get("repo") or {}).get("full_name"), data.get("number")), data.get("title")),
        "commits": lambda: ("vcs_commit", in_repository(data.get("repository"), data.get("sha")), None),
        "collaborators": lambda: ("vcs_user", plain("GitHub", data.get("login")), None),
        "issues": lambda: ("tms_task", plain("Jira", data.get("key")), (data.get("fields") or {}).get("summary")),
        "sprints": lambda: ("tms_sprint", plain("Jira", data.get("id")), data.get("name")),
        "incidents": lambda: ("ims_incident", plain("PagerDuty", data.get("id")), None),
    }.get(row.stream, lambda: (None, None, None))()


def test_loading_merges_tables_and_a_rerun_changes_nothing(spark, root, scratch):
    store = os.path.join(scratch, "store")
    old = spark.sql("select 'GitHub|gone' id, 'gh1' origin, 'Gone' name union all select 'GitHub|other', 'elsewhere', 'Other'")
    write_table(old, os.path.join(store, "vcs_user.parquet"))
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    loads.run_load_sync_records(spark, root, store, first)
    loads.run_load_sync_records(spark, root, first, second)
    for name in ["vcs_pull_request", "vcs_commit", "vcs_user", "vcs_repository", "vcs_organization", "tms_task", "tms_sprint",
                 "ims_incident", "sync_cursor", "sync_rejected"]:
        a, b = read_table(spark, first, name), read_table(spark, second, name)
        assert not a.isEmpty() and same_rows(a, b.select(*a.columns)), name
    users = {r.id: r.name for r in read_table(spark, first, "vcs_user").collect()}
    assert "GitHub|gone" not in users and users["GitHub|other"] == "Other"
    repositories = read_table(spark, first, "vcs_repository").select("id")
    assert read_table(spark, first, "vcs_pull_request").join(repositories.withColumnRenamed("id", "repository"), "repository",
                                                             "left_anti").isEmpty()


def test_files_can_be_loaded_in_any_order(spark, root, scratch):
    records = read_table(spark, root, "sync_records").dropDuplicates()
    emitted = records.selectExpr("line", "get_json_object(line, '$.record.emitted_at') as at")
    middle = emitted.selectExpr("percentile(cast(at as double), 0.5)").first()[0]
    for name, part in (("early", f"at is null or at < {middle}"), ("late", f"at >= {middle}")):
        write_table(emitted.where(part).select("line"), os.path.join(scratch, name, "sync_records.parquet"))
    stores = []
    for order in (("early", "late"), ("late", "early")):
        store = None
        for step, name in enumerate(order):
            output = os.path.join(scratch, f"{order[0]}-first-{step}")
            loads.run_load_sync_records(spark, os.path.join(scratch, name), store, output)
            store = output
        stores.append(store)
    for name in ["vcs_pull_request", "vcs_commit", "tms_task", "tms_sprint", "ims_incident"]:
        a, b = (read_table(spark, store, name) for store in stores)
        assert not a.isEmpty() and same_rows(a, b.select(*a.columns)), name


def test_models_run_again_on_their_own_result(spark, root, scratch):
    t = read_tables(spark, root, "cicd_build", "cicd_pipeline", "tms_task")
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    a = models.refresh_models(spark, t, first, "2026-01-01")
    b = models.refresh_models(spark, t, second, "2026-01-01", previous=first)
    assert same_rows(a, b)


def test_schema_change_modes(spark):
    target, model = spark.sql("select 1 id, 'a' kept, 'b' gone"), spark.sql("select 2 id, 'c' kept, 'd' added")
    columns = {mode: materialize(target, model, on_schema_change=mode).columns
               for mode in ("ignore", "append_new_columns", "sync_all_columns")}
    assert columns == {"ignore": ["id", "kept", "gone"], "append_new_columns": ["id", "kept", "gone", "added"],
                       "sync_all_columns": ["id", "kept", "added"]}
    with pytest.raises(ValueError):
        materialize(target, model, on_schema_change="fail")


def test_upgrade_fills_what_older_tables_lack(spark):
    old = spark.sql("select 's1' id, struct('Closed' category, null detail) state, 7 extra")
    row = models.upgraded(old, "tms_sprint", "2026-01-01").first()
    assert (row.stateCategory, row.stateDetail, row.plannedPoints, row.extra) == ("Closed", None, None, 7)
    assert row.refreshedAt is not None
    survey = spark.sql("select 's' id, struct(3 questionCount, 9 invitationCount, 2 responseCount) stats")
    assert models.upgraded(survey, "survey_survey", "2026-01-01").first().responseCount == 2
