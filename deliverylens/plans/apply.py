"""Apply a mixed, ordered batch of endpoint calls to every canonical table.

Each endpoint is a tree of writes: the root row and the parent rows it
names (created as stubs when missing). A write sets some columns on insert
and updates a listed subset on conflict; parent stubs only refresh
``refreshedAt`` on conflict and keep their first writer. Stubs marked
``anonymous`` are created with a NULL origin.

All writes of all endpoints are projected into one long DataFrame
(table, id, seq, values) and folded per (table, id) in apply order with one
partial aggregation, so a hot parent (one pipeline named by a third of all
calls) is combined map-side. The result is the store in long form; typed
tables come out with ``table_rows``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.keys import category_detail_key_part, epoch_key_part
from deliverylens.sources import api_calls as A
from deliverylens.sources.tables import materialise, read_tables

# table -> the columns its id joins, in key order
TABLE_KEYS: dict[str, list[str]] = {
    "cicd_Organization": ["source", "uid"], "cicd_Pipeline": ["organization", "uid"],
    "cicd_Repository": ["organization", "uid"], "cicd_Build": ["pipeline", "uid"],
    "cicd_Artifact": ["repository", "uid"], "cicd_ArtifactCommitAssociation": ["artifact", "commit"],
    "cicd_ArtifactDeployment": ["artifact", "deployment"], "cicd_Deployment": ["source", "uid"],
    "compute_Application": ["uid"], "ims_Incident": ["source", "uid"],
    "ims_IncidentApplicationImpact": ["incident", "application"], "tms_Task": ["source", "uid"],
    "vcs_PullRequest": ["repository", "uid"], "vcs_User": ["source", "uid"], "vcs_Commit": ["repository", "uid"],
    "vcs_Repository": ["organization", "uid"], "vcs_Organization": ["source", "uid"],
    "vcs_PullRequestCommit": ["pullRequest", "commit"], "vcs_PullRequestReview": ["pullRequest", "uid"],
    "vcs_UserTool": ["user", "organization", "tool"], "vcs_UserToolUsage": ["userTool", "usedAt"],
    "core_Tag": ["uid"], "core_MetricDefinition": ["uid"], "core_MetricValue": ["definition", "uid"],
    "core_MetricValueTag": ["value", "tag"], "survey_Survey": ["uid", "source"], "survey_Question": ["uid", "source"],
    "survey_SurveyQuestionAssociation": ["survey", "question"],
    "survey_QuestionResponse": ["uid", "surveyQuestion"],
}


@dataclass
class Write:
    """One row an endpoint writes: its table, set columns, parents and conflict updates."""
    table: str
    fields: dict[str, tuple[str, str]] = field(default_factory=dict)  # column -> (parameter, kind)
    parents: dict[str, "Write"] = field(default_factory=dict)  # foreign-key column -> parent write
    updates: list[str] = field(default_factory=list)
    anonymous: bool = False  # created with a NULL origin
    must_exist: bool = False  # the row must already exist; the call is rejected otherwise


def _t(p):
    return (p, A.TEXT)


def cicd_org(org, src):
    return Write("cicd_Organization", {"uid": _t(org), "source": _t(src)})


def cicd_pipeline(pipe, org, src):
    return Write("cicd_Pipeline", {"uid": _t(pipe)}, {"organization": cicd_org(org, src)})


def cicd_build(anonymous=False):
    return Write("cicd_Build", {"uid": _t("data_run_id")},
                 {"pipeline": cicd_pipeline("data_run_pipeline", "data_run_organization", "data_run_source")},
                 anonymous=anonymous)


def cicd_repo():
    return Write("cicd_Repository", {"uid": _t("data_artifact_repository")},
                 {"organization": cicd_org("data_artifact_organization", "data_artifact_source")})


def cicd_artifact():
    return Write("cicd_Artifact", {"uid": _t("data_artifact_id")}, {"repository": cicd_repo()})


def vcs_org(org, src, anonymous=False):
    return Write("vcs_Organization", {"uid": _t(org), "source": _t(src)}, anonymous=anonymous)


def vcs_repo(repo, org, src):
    return Write("vcs_Repository", {"uid": _t(repo)}, {"organization": vcs_org(org, src)})


def vcs_user(uid, src, anonymous=False):
    return Write("vcs_User", {"uid": _t(uid), "source": _t(src)}, anonymous=anonymous)


def application():
    return Write("compute_Application", {"uid": _t("compute_Application")}, must_exist=True)


def user_tool(anonymous=False):
    return Write("vcs_UserTool", {"tool": ("data_tool", A.CATEGORY)},
                 {"user": vcs_user("data_user_uid", "data_user_source", True),
                  "organization": vcs_org("data_org_uid", "data_org_source", True)}, anonymous=anonymous)


def survey(anonymous=True):
    return Write("survey_Survey", {"uid": _t("data_survey_uid"), "source": _t("data_survey_source")},
                 anonymous=anonymous)


def question(anonymous=True):
    return Write("survey_Question", {"uid": _t("data_question_uid"), "source": _t("data_question_source")},
                 anonymous=anonymous)


_TS, _CAT = A.TIMESTAMP, A.CATEGORY

# The root write of each endpoint, with its parents.
ENDPOINT_WRITES: dict[str, Write] = {
    "cicd_organization": cicd_org("data_artifact_organization", "data_artifact_source"),
    "cicd_organization_from_run": cicd_org("data_run_organization", "data_run_source"),
    "cicd_pipeline": cicd_pipeline("data_run_pipeline", "data_run_organization", "data_run_source"),
    "cicd_repository": cicd_repo(),
    "cicd_build": Write("cicd_Build", {"uid": _t("data_run_id"), "status": ("run_status", _CAT)},
                        {"pipeline": cicd_pipeline("data_run_pipeline", "data_run_organization", "data_run_source")},
                        ["status"]),
    "cicd_build_with_start_end": Write(
        "cicd_Build", {"uid": _t("data_run_id"), "status": ("run_status", _CAT),
                       "startedAt": ("run_start_time", _TS), "endedAt": ("run_end_time", _TS)},
        {"pipeline": cicd_pipeline("data_run_pipeline", "data_run_organization", "data_run_source")},
        ["status", "startedAt", "endedAt"]),
    "cicd_artifact": cicd_artifact(),
    "cicd_artifact_with_build": Write("cicd_Artifact", {"uid": _t("data_artifact_id")},
                                      {"repository": cicd_repo(), "build": cicd_build(anonymous=True)}),
    "cicd_artifact_commit_association": Write(
        "cicd_ArtifactCommitAssociation", {},
        {"artifact": cicd_artifact(),
         "commit": Write("vcs_Commit", {"uid": _t("data_commit_sha")},
                         {"repository": vcs_repo("data_commit_repository", "data_commit_organization",
                                                 "data_commit_source")}, anonymous=True)}),
    "cicd_artifact_deployment": Write(
        "cicd_ArtifactDeployment", {},
        {"artifact": cicd_artifact(),
         "deployment": Write("cicd_Deployment", {"uid": _t("data_deploy_id"), "source": _t("data_deploy_source")})}),
    "cicd_deployment": Write(
        "cicd_Deployment", {"uid": _t("data_deploy_id"), "source": _t("data_deploy_source"), "status": ("status", _CAT),
                            "env": ("env", _CAT), "startedAt": ("deploy_start_time", _TS),
                            "endedAt": ("deploy_end_time", _TS)},
        {"application": application()}, ["application", "status", "env", "startedAt", "endedAt"]),
    "cicd_deployment_with_build": Write(
        "cicd_Deployment", {"uid": _t("data_deploy_id"), "source": _t("data_deploy_source"), "status": ("status", _CAT),
                            "env": ("env", _CAT), "startedAt": ("deploy_start_time", _TS),
                            "endedAt": ("deploy_end_time", _TS)},
        {"application": application(), "build": cicd_build()},
        ["application", "status", "env", "startedAt", "endedAt"]),
    "compute_application": Write("compute_Application", {"uid": _t("uid"), "name": _t("name"),
                                                         "platform": _t("platform")}, updates=["name", "platform"]),
    "ims_incident_application_impact": Write(
        "ims_IncidentApplicationImpact", {},
        {"incident": Write("ims_Incident", {"uid": _t("data_incident_id"), "status": ("data_incident_status", _CAT),
                                            "severity": ("data_incident_severity", _CAT),
                                            "createdAt": ("data_created_at", _TS),
                                            "resolvedAt": ("data_resolved_at", _TS)}),
         "application": application()}),
    "tms_task": Write(
        "tms_Task", {"uid": _t("data_task_id"), "source": _t("data_task_source"),
                     "createdAt": ("data_task_created_at", _TS), "type": ("data_task_type", _CAT),
                     "status": ("data_task_status", _CAT), "points": ("data_task_points", A.FLOAT),
                     "priority": _t("data_task_priority"),
                     "statusChangelog": ("data_task_status_changelog", A.JSON),
                     "updatedAt": ("data_task_updated_at", _TS)},
        updates=["createdAt", "type", "points", "priority", "status", "statusChangelog", "updatedAt"]),
    "vcs_pull_request": Write(
        "vcs_PullRequest", {"uid": _t("data_pull_request_id"), "state": ("data_pull_request_state", _CAT),
                            "createdAt": ("data_pull_request_create_time", _TS),
                            "mergedAt": ("data_pull_request_merge_time", _TS),
                            "linesAdded": ("data_pull_request_lines_added", A.INT),
                            "linesDeleted": ("data_pull_request_lines_deleted", A.INT)},
        {"author": vcs_user("data_pull_request_author", "data_pull_request_source"),
         "mergeCommit": Write("vcs_Commit", {"uid": _t("data_merge_commit_sha")},
                              {"repository": vcs_repo("data_pull_request_repository", "data_pull_request_organization",
                                                      "data_pull_request_source")}),
         "repository": vcs_repo("data_pull_request_repository", "data_pull_request_organization",
                                "data_pull_request_source")},
        ["state", "createdAt", "mergedAt"]),
    "vcs_pull_request_commit": Write(
        "vcs_PullRequestCommit", {},
        {"commit": Write("vcs_Commit", {"uid": _t("data_commit_sha")},
                         {"repository": vcs_repo("data_commit_repository", "data_commit_organization",
                                                 "data_commit_source")}, anonymous=True),
         "pullRequest": Write("vcs_PullRequest", {"uid": _t("data_pull_request_uid"),
                                                  "number": ("data_pull_request_number", A.INT)},
                              {"repository": vcs_repo("data_commit_repository", "data_commit_organization",
                                                      "data_commit_source")})}),
    "vcs_pull_request_review": Write(
        "vcs_PullRequestReview", {"uid": _t("data_review_id"), "state": ("data_review_state", _CAT),
                                  "submittedAt": ("data_review_submitted_at", _TS)},
        {"pullRequest": Write("vcs_PullRequest", {"uid": _t("data_pull_request_id")},
                              {"repository": vcs_repo("data_review_repository", "data_review_organization",
                                                      "data_review_source")})},
        ["state", "submittedAt"]),
    "vcs_user_tool": Write(
        "vcs_UserTool", {"tool": ("data_tool", _CAT), "inactive": ("data_inactive", A.BOOLEAN),
                         "startedAt": ("data_started_at", _TS), "endedAt": ("data_ended_at", _TS)},
        {"user": vcs_user("data_user_uid", "data_user_source", True),
         "organization": vcs_org("data_org_uid", "data_org_source", True)},
        ["inactive", "startedAt", "endedAt"]),
    "vcs_user_tool_usage": Write(
        "vcs_UserToolUsage", {"usedAt": ("data_used_at", _TS), "recordedAt": ("data_recorded_at", _TS),
                              "branch": ("", A.TEXT), "repository": ("", A.TEXT), "file": ("", A.TEXT),
                              "charactersAdded": ("", A.TEXT)},
        {"userTool": user_tool(anonymous=True)},
        ["recordedAt", "branch", "repository", "file", "charactersAdded"]),
    "core_tag": Write("core_Tag", {"uid": _t("data_uid"), "key": _t("data_key"), "value": _t("data_value")},
                      updates=["key", "value"]),
    "core_metric_definition": Write("core_MetricDefinition", {"uid": _t("data_uid"), "name": _t("data_name"),
                                                              "valueType": ("data_value_type", _CAT)}),
    "core_metric_value": Write(
        "core_MetricValue", {"uid": _t("data_uid"), "computedAt": ("data_computedAt", _TS), "value": _t("data_value")},
        {"definition": Write("core_MetricDefinition", {"uid": _t("data_definition")}, anonymous=True)},
        ["computedAt", "value", "definition"]),
    "core_metric_value_tag": Write(
        "core_MetricValueTag", {},
        {"tag": Write("core_Tag", {"uid": _t("data_tag_id")}, anonymous=True),
         "value": Write("core_MetricValue", {"uid": _t("data_value_uid")},
                        {"definition": Write("core_MetricDefinition", {"uid": _t("data_value_definition_uid")},
                                             must_exist=True)}, anonymous=True)}),
    "survey_survey": Write(
        "survey_Survey", {"uid": _t("data_uid"), "name": _t("data_name"), "source": _t("data_source"),
                          "typeCategory": _t("data_type_category"), "typeDetail": _t("data_type_detail")},
        updates=["name", "typeCategory", "typeDetail"]),
    "survey_question": Write(
        "survey_Question", {"uid": _t("data_uid"), "question": _t("data_question"), "source": _t("data_source"),
                            "responseTypeCategory": _t("data_response_category"),
                            "responseTypeDetail": _t("data_response_detail"),
                            "questionCategoryCategory": _t("data_question_category"),
                            "questionCategoryDetail": _t("data_question_detail")},
        updates=["question", "responseTypeCategory", "responseTypeDetail", "questionCategoryCategory",
                 "questionCategoryDetail"]),
    "survey_survey_question_association": Write(
        "survey_SurveyQuestionAssociation", {}, {"survey": survey(), "question": question()}),
    "survey_question_response": Write(
        "survey_QuestionResponse", {"uid": _t("data_uid"), "submittedAt": ("data_submitted_at", _TS),
                                    "response": _t("data_response")},
        {"surveyQuestion": Write("survey_SurveyQuestionAssociation", {}, {"survey": survey(), "question": question()},
                                 anonymous=True)}),
}


_PART = "struct<param:string,kind:string>"
_VALUE = f"struct<column:string,parts:array<{_PART}>,is_id:boolean>"
WRITE_SPEC_SCHEMA = (f"endpoint string, table string, id_parts array<{_PART}>, value_specs array<{_VALUE}>, "
                     f"updates array<string>, anonymous boolean, requires array<struct<table:string,parts:array<{_PART}>>>")


def _id_parts(w: Write) -> list[tuple[str, str]]:
    """The leaf parameters an id joins, in order (a parent's id embeds its own key parts)."""
    parts: list[tuple[str, str]] = []
    for k in TABLE_KEYS[w.table]:
        if k in w.parents:
            parts.extend(_id_parts(w.parents[k]))
        elif k in w.fields:
            parts.append(w.fields[k])
        else:
            # A key part the endpoint never supplies stays empty (an incident without a source).
            parts.append(("", A.TEXT))
    return parts


def write_specs() -> list[tuple]:
    """The endpoint catalog flattened to one row per write (root and parents)."""
    rows = []

    def walk(endpoint, w, is_root, requires):
        values = [(c, [(p, k)], False) for c, (p, k) in w.fields.items()]
        for col, parent in w.parents.items():
            values.append((col, _id_parts(parent), True))
            if parent.must_exist:
                requires.append((parent.table, _id_parts(parent)))
            else:
                walk(endpoint, parent, False, requires)
        updates = (w.updates + ["origin"]) if is_root else []
        rows.append([endpoint, w.table, _id_parts(w), values, updates, w.anonymous])

    for endpoint, root in ENDPOINT_WRITES.items():
        requires: list = []
        start = len(rows)
        walk(endpoint, root, True, requires)
        for row in rows[start:]:
            row.append(requires)
    return [tuple(r) for r in rows]


def _key_text(v: Column, kind: Column) -> Column:
    """A parameter as an id part: text, epoch milliseconds for times, printed JSON for objects."""
    as_text = F.try_variant_get(v, "$", "string")
    return (F.when(kind == F.lit(A.CATEGORY),
                   category_detail_key_part(F.when(F.schema_of_variant(v).startswith("OBJECT"),
                                                   F.try_variant_get(v, "$", A.CATEGORY_TYPE))))
            .when(kind == F.lit(A.TIMESTAMP),
                  epoch_key_part(F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_to_timestamp(as_text))))
            .otherwise(as_text))


def _value_text(v: Column, kind: Column) -> Column:
    """A parameter as stored text: JSON text for objects and arrays, ISO text for times."""
    as_text = F.try_variant_get(v, "$", "string")
    present = v.isNotNull() & (F.schema_of_variant(v) != F.lit("VOID"))
    ts = F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_to_timestamp(as_text))
    return (F.when(kind == F.lit(A.TIMESTAMP), F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
            .when(kind.isin(A.CATEGORY, A.JSON), F.when(present, F.to_json(v)))
            .otherwise(as_text))


def _join_key(parts: Column) -> Column:
    m = F.col("_m")
    return F.array_join(F.transform(parts, lambda p: F.coalesce(_key_text(m[p["param"]], p["kind"]), F.lit(""))),
                        "|")


def projected_writes(calls: DataFrame) -> DataFrame:
    """One row per write of every valid call: table, id, seq, origin, refreshedAt, values, updates.

    The write catalog (one row per write of each endpoint, a fixed set of
    about a hundred rows) is broadcast to the calls; ids and values are
    computed with higher-order functions over each write's specification,
    so the expressions have the same small size for every endpoint.
    """
    spark = calls.sparkSession
    valid = A.valid_calls(calls, list(ENDPOINT_WRITES))
    specs = spark.createDataFrame(write_specs(), WRITE_SPEC_SCHEMA)
    rows = valid.join(F.broadcast(specs), "endpoint", "inner")
    m = F.col("_m")
    value_entries = F.transform(
        "value_specs",
        lambda c: F.struct(c["column"].alias("key"),
                           F.when(c["is_id"], _join_key(c["parts"]))
                           .otherwise(_value_text(m[F.get(c["parts"], 0)["param"]], F.get(c["parts"], 0)["kind"]))
                           .alias("value")))
    requires = F.transform("requires", lambda r: F.struct(r["table"].alias("table"), _join_key(r["parts"]).alias("id")))
    return rows.select(
        "seq", F.col("posted_at").alias("refreshedAt"), A.text("data_origin").alias("origin"),
        requires.alias("requires"), "table", _join_key(F.col("id_parts")).alias("id"),
        F.map_from_entries(value_entries).alias("values"), "updates", "anonymous")


def _accept(writes: DataFrame, current: DataFrame | None) -> DataFrame:
    """Drop every write of a call that needs a row that neither the store nor an earlier call holds."""
    # Only tables that a call can require are looked up (a fixed, small set).
    required_tables = sorted({r[0] for spec in write_specs() for r in spec[6]})
    created = (writes.filter(F.col("table").isin(required_tables))
               .groupBy("table", "id").agg(F.min("seq").alias("first_seq")))
    needs = (writes.filter(F.size("requires") > 0).select("seq", F.explode("requires").alias("r")).distinct()
             .select("seq", F.col("r.table").alias("table"), F.col("r.id").alias("id")))
    checked = needs.join(created, ["table", "id"], "left")
    if current is not None:
        stored = current.select(F.col("table_name").alias("table"), "id", F.lit(True).alias("stored"))
        checked = checked.join(stored, ["table", "id"], "left")
    else:
        checked = checked.withColumn("stored", F.lit(None).cast("boolean"))
    missing = F.col("stored").isNull() & (F.col("first_seq").isNull() | (F.col("first_seq") >= F.col("seq")))
    rejected = checked.filter(missing).select("seq").distinct()
    return writes.join(rejected, "seq", "left_anti")


def apply_calls(calls: DataFrame, current: DataFrame | None = None,
                processed: DataFrame | None = None, touched_only: bool = False) -> DataFrame:
    """The store after applying ``calls`` in (posted_at, call_id) order on top of ``current``.

    ``processed`` holds the ``call_id`` of deliveries already applied or
    rejected; they are skipped, so replaying a batch changes nothing. With
    ``touched_only`` the rows that no call writes are left out.

    Store rows: table_name, id, origin, refreshedAt, values (column -> text).
    A new row takes its first write's values and origin, then every later
    update; an existing row keeps its values and origin except where a
    write updates them. Every write refreshes ``refreshedAt``.
    """
    if processed is not None:
        calls = calls.join(processed.select("call_id").distinct(), "call_id", "left_anti")
    # Written once, as every step below reads them and bodies are costly to parse.
    writes, _ = materialise(projected_writes(calls), "call-writes")
    return apply_writes(writes, current, touched_only)


def looked_up_rows(writes: DataFrame) -> DataFrame:
    """(table_name, id) of every store row that applying the writes reads: those written and those required."""
    required = writes.select(F.explode("requires").alias("r")).select(F.col("r.table").alias("table_name"), "r.id")
    return writes.select(F.col("table").alias("table_name"), "id").unionByName(required)


def apply_writes(writes: DataFrame, current: DataFrame | None = None, touched_only: bool = False) -> DataFrame:
    """The store after the writes of ``projected_writes``; ``current`` need only hold the rows they look up."""
    writes = _accept(writes, current).withColumn(
        "origin", F.when(F.col("anonymous"), F.lit(None).cast("string")).otherwise(F.col("origin")))
    first = F.min_by(F.struct("origin", "values"), "seq").alias("first")
    new_origin = F.max_by(F.struct("origin"), F.when(F.array_contains("updates", "origin"), F.col("seq")))
    folded = writes.groupBy("table", "id").agg(first, new_origin.alias("upd_origin"),
                                                F.max_by("refreshedAt", "seq").alias("refreshedAt"))
    updates = (writes.select("table", "id", "seq", F.explode("updates").alias("c"), "values")
               .filter(F.col("c") != F.lit("origin"))
               .groupBy("table", "id", "c").agg(F.max_by(F.col("values")[F.col("c")], "seq").alias("v"))
               .groupBy("table", "id").agg(F.map_from_entries(F.collect_list(F.struct("c", "v"))).alias("upd")))
    delta = folded.join(updates, ["table", "id"], "left").withColumnRenamed("table", "table_name")
    empty = F.create_map().cast("map<string,string>")
    if current is None:
        current = delta.sparkSession.createDataFrame(
            [], "table_name string, id string, origin string, refreshedAt timestamp, values map<string,string>")
    cur = current.select(F.col("table_name").alias("_t"), F.col("id").alias("_i"), F.col("origin").alias("_o"),
                         F.col("refreshedAt").alias("_r"), F.col("values").alias("_v"))
    both = delta.join(cur, (delta["table_name"] == cur["_t"]) & (delta["id"] == cur["_i"]),
                      "left" if touched_only else "full_outer")
    exists, touched = F.col("_i").isNotNull(), F.col("id").isNotNull()
    upd = F.coalesce(F.col("upd"), empty)
    base_values = F.when(exists, F.col("_v")).otherwise(F.col("first.values"))
    base_origin = F.when(exists, F.col("_o")).otherwise(F.col("first.origin"))

    def overlay(base):
        return F.map_concat(F.map_filter(base, lambda k, v: ~F.array_contains(F.map_keys(upd), k)), upd)

    return both.select(
        F.coalesce("table_name", "_t").alias("table_name"), F.coalesce("id", "_i").alias("id"),
        F.when(~touched, F.col("_o")).when(F.col("upd_origin").isNotNull(), F.col("upd_origin.origin"))
        .otherwise(base_origin).alias("origin"),
        F.when(touched, F.col("refreshedAt")).otherwise(F.col("_r")).alias("refreshedAt"),
        F.when(~touched, F.col("_v")).otherwise(overlay(base_values)).alias("values"))


def store_summary(store: DataFrame) -> DataFrame:
    """The store with values as JSON text with sorted keys, for reports and comparisons."""
    ordered = F.map_from_entries(F.array_sort(F.map_entries("values")))
    return store.select("table_name", "id", "origin", "refreshedAt", F.to_json(ordered).alias("values"))


def table_rows(store: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One canonical table out of the store, its columns as text."""
    rows = store.filter(F.col("table_name") == F.lit(table))
    return rows.select("id", "origin", "refreshedAt", *[F.col("values")[c].alias(c) for c in columns])


def apply_api_calls(t: dict) -> DataFrame:
    """All canonical rows after applying every endpoint call in order, values as sorted JSON text."""
    return store_summary(apply_calls(t["api_calls"]))


def run_apply_api_calls(spark: SparkSession, root: str):
    return apply_api_calls(read_tables(spark, root, "api_calls"))


_CATEGORY_COLUMNS = {"status", "state", "type", "env", "severity", "tool", "valueType"}
_INT_COLUMNS = {"number", "linesAdded", "linesDeleted", "charactersAdded"}


def _typed(column: str) -> Column:
    """A stored text value converted to the column's canonical type, chosen by its name."""
    v = F.col("values")[column]
    if column in _CATEGORY_COLUMNS:
        return F.from_json(v, A.CATEGORY_TYPE)
    if column == "statusChangelog":
        return F.try_variant_get(F.try_parse_json(v), "$", A.CHANGELOG_TYPE)
    if column.endswith("At"):
        return F.try_to_timestamp(v)
    if column in _INT_COLUMNS:
        return v.try_cast("int")
    if column == "points":
        return v.try_cast("double")
    if column == "inactive":
        return v.try_cast("boolean")
    return v


def table_columns(table: str) -> list[str]:
    """Every column any endpoint writes to ``table``, in first-seen order."""
    seen: dict[str, None] = {}
    for spec in write_specs():
        if spec[1] == table:
            for column, _, _ in spec[3]:
                seen.setdefault(column, None)
    return list(seen)


def typed_table(store: DataFrame, table: str) -> DataFrame:
    """One canonical table out of the store with typed columns (objects as structs, times as timestamps)."""
    rows = store.filter(F.col("table_name") == F.lit(table))
    return rows.select("id", "origin", "refreshedAt", *[_typed(c).alias(c) for c in table_columns(table)])
