"""Posts to the write endpoints: parsing, validation and delivery order.

Each call is a flat JSON object of the endpoint's parameters plus
``data_origin``. The body is parsed once into a Variant, and every
parameter is read from it with a literal path, so validation and
projection stay JVM-side expressions.

A retried delivery repeats its ``call_id``; the copy with the earliest
``posted_at`` (then the smallest body text) is the delivery. Calls apply
in ``(posted_at, call_id)`` order, carried as the ``seq`` struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverylens.functions.timefn import instant_from_text

TEXT, TIMESTAMP, CATEGORY, TASK_TYPE, FLOAT, INT, BOOLEAN, JSON = (
    "text", "timestamp", "category", "task_type", "float", "int", "boolean", "json")

# The 28 write endpoints with their parameters in signature order:
# (parameter, type, required). Category parameters are {category, detail}
# objects; a task type may also be a bare string.
ENDPOINTS: dict[str, list[tuple[str, str, bool]]] = {
    "cicd_organization": [
        ("data_artifact_organization", TEXT, True), ("data_artifact_source", TEXT, False),
        ("data_origin", TEXT, False)],
    "cicd_organization_from_run": [
        ("data_run_organization", TEXT, True), ("data_run_source", TEXT, False), ("data_origin", TEXT, False)],
    "cicd_pipeline": [
        ("data_run_pipeline", TEXT, True), ("data_run_organization", TEXT, False),
        ("data_run_source", TEXT, False), ("data_origin", TEXT, False)],
    "cicd_repository": [
        ("data_artifact_repository", TEXT, True), ("data_artifact_organization", TEXT, True),
        ("data_artifact_source", TEXT, True), ("data_origin", TEXT, False)],
    "cicd_build": [
        ("data_run_source", TEXT, True), ("data_run_pipeline", TEXT, True), ("data_run_organization", TEXT, True),
        ("run_status", CATEGORY, True), ("data_run_id", TEXT, True), ("data_origin", TEXT, False)],
    "cicd_build_with_start_end": [
        ("run_start_time", TIMESTAMP, True), ("data_run_source", TEXT, True), ("data_run_pipeline", TEXT, True),
        ("run_end_time", TIMESTAMP, True), ("data_run_organization", TEXT, True), ("run_status", CATEGORY, True),
        ("data_run_id", TEXT, True), ("data_origin", TEXT, False)],
    "cicd_artifact": [
        ("data_artifact_repository", TEXT, True), ("data_artifact_id", TEXT, True),
        ("data_artifact_organization", TEXT, True), ("data_artifact_source", TEXT, True),
        ("data_origin", TEXT, False)],
    "cicd_artifact_with_build": [
        ("data_artifact_repository", TEXT, True), ("data_run_source", TEXT, True), ("data_run_pipeline", TEXT, True),
        ("data_artifact_id", TEXT, True), ("data_run_organization", TEXT, True),
        ("data_artifact_organization", TEXT, True), ("data_run_id", TEXT, True),
        ("data_artifact_source", TEXT, True), ("data_origin", TEXT, False)],
    "cicd_artifact_commit_association": [
        ("data_artifact_repository", TEXT, True), ("data_commit_organization", TEXT, True),
        ("data_artifact_id", TEXT, True), ("data_commit_repository", TEXT, True),
        ("data_artifact_organization", TEXT, True), ("data_commit_sha", TEXT, True),
        ("data_commit_source", TEXT, True), ("data_artifact_source", TEXT, True), ("data_origin", TEXT, False)],
    "cicd_artifact_deployment": [
        ("data_artifact_id", TEXT, True), ("data_artifact_organization", TEXT, True),
        ("data_artifact_repository", TEXT, True), ("data_artifact_source", TEXT, True),
        ("data_deploy_id", TEXT, True), ("data_deploy_source", TEXT, True), ("data_origin", TEXT, False)],
    "cicd_deployment": [
        ("data_deploy_id", TEXT, True), ("data_deploy_source", TEXT, True), ("compute_Application", TEXT, True),
        ("status", CATEGORY, True), ("env", CATEGORY, True), ("deploy_start_time", TIMESTAMP, True),
        ("deploy_end_time", TIMESTAMP, True), ("data_origin", TEXT, False)],
    "cicd_deployment_with_build": [
        ("data_deploy_id", TEXT, True), ("data_deploy_source", TEXT, True), ("compute_Application", TEXT, True),
        ("status", CATEGORY, True), ("env", CATEGORY, True), ("data_run_id", TEXT, True),
        ("data_run_pipeline", TEXT, True), ("data_run_organization", TEXT, True), ("data_run_source", TEXT, True),
        ("deploy_start_time", TIMESTAMP, True), ("deploy_end_time", TIMESTAMP, True), ("data_origin", TEXT, False)],
    "compute_application": [
        ("uid", TEXT, True), ("name", TEXT, True), ("platform", TEXT, True), ("data_origin", TEXT, False)],
    "ims_incident_application_impact": [
        ("data_incident_id", TEXT, True), ("data_incident_status", CATEGORY, True),
        ("data_incident_severity", CATEGORY, True), ("data_created_at", TIMESTAMP, True),
        ("data_resolved_at", TIMESTAMP, True), ("compute_Application", TEXT, True), ("data_origin", TEXT, False)],
    "tms_task": [
        ("data_task_id", TEXT, True), ("data_task_created_at", TIMESTAMP, True), ("data_task_type", TASK_TYPE, True),
        ("data_task_status", CATEGORY, True), ("data_task_points", FLOAT, True), ("data_task_priority", TEXT, True),
        ("data_task_status_changelog", JSON, True), ("data_task_updated_at", TIMESTAMP, True),
        ("data_task_source", TEXT, True), ("data_origin", TEXT, False)],
    "vcs_pull_request": [
        ("data_pull_request_id", TEXT, True), ("data_pull_request_author", TEXT, True),
        ("data_pull_request_state", CATEGORY, True), ("data_merge_commit_sha", TEXT, True),
        ("data_pull_request_create_time", TIMESTAMP, True), ("data_pull_request_merge_time", TIMESTAMP, True),
        ("data_pull_request_lines_added", INT, False), ("data_pull_request_lines_deleted", INT, False),
        ("data_pull_request_repository", TEXT, True), ("data_pull_request_organization", TEXT, True),
        ("data_pull_request_source", TEXT, True), ("data_origin", TEXT, False)],
    "vcs_pull_request_commit": [
        ("data_commit_organization", TEXT, True), ("data_commit_repository", TEXT, True),
        ("data_commit_sha", TEXT, True), ("data_commit_source", TEXT, True), ("data_pull_request_uid", TEXT, True),
        ("data_pull_request_number", INT, True), ("data_origin", TEXT, True)],
    "vcs_pull_request_review": [
        ("data_review_id", TEXT, True), ("data_pull_request_id", TEXT, True), ("data_review_state", CATEGORY, True),
        ("data_review_submitted_at", TIMESTAMP, True), ("data_review_repository", TEXT, True),
        ("data_review_organization", TEXT, True), ("data_review_source", TEXT, True), ("data_origin", TEXT, False)],
    "vcs_user_tool": [
        ("data_user_uid", TEXT, True), ("data_user_source", TEXT, True), ("data_org_uid", TEXT, True),
        ("data_org_source", TEXT, True), ("data_tool", CATEGORY, True), ("data_inactive", BOOLEAN, True),
        ("data_started_at", TIMESTAMP, True), ("data_ended_at", TIMESTAMP, False), ("data_origin", TEXT, False)],
    "vcs_user_tool_usage": [
        ("data_user_uid", TEXT, True), ("data_user_source", TEXT, True), ("data_org_uid", TEXT, True),
        ("data_org_source", TEXT, True), ("data_tool", CATEGORY, True), ("data_used_at", TIMESTAMP, True),
        ("data_recorded_at", TIMESTAMP, False), ("data_origin", TEXT, False)],
    "core_tag": [
        ("data_uid", TEXT, True), ("data_key", TEXT, True), ("data_value", TEXT, True), ("data_origin", TEXT, False)],
    "core_metric_definition": [
        ("data_uid", TEXT, True), ("data_name", TEXT, True), ("data_value_type", CATEGORY, False),
        ("data_origin", TEXT, False)],
    "core_metric_value": [
        ("data_uid", TEXT, True), ("data_computedAt", TIMESTAMP, True), ("data_value", TEXT, True),
        ("data_definition", TEXT, True), ("data_origin", TEXT, False)],
    "core_metric_value_tag": [
        ("data_value_uid", TEXT, True), ("data_value_definition_uid", TEXT, True), ("data_tag_id", TEXT, True),
        ("data_origin", TEXT, False)],
    "survey_survey": [
        ("data_uid", TEXT, True), ("data_name", TEXT, False), ("data_type_category", TEXT, False),
        ("data_type_detail", TEXT, False), ("data_source", TEXT, True), ("data_origin", TEXT, False)],
    "survey_question": [
        ("data_uid", TEXT, True), ("data_question", TEXT, False), ("data_response_category", TEXT, False),
        ("data_response_detail", TEXT, False), ("data_question_category", TEXT, False),
        ("data_question_detail", TEXT, False), ("data_source", TEXT, True), ("data_origin", TEXT, True)],
    "survey_survey_question_association": [
        ("data_survey_uid", TEXT, True), ("data_survey_source", TEXT, True), ("data_question_uid", TEXT, True),
        ("data_question_source", TEXT, True), ("data_origin", TEXT, True)],
    "survey_question_response": [
        ("data_uid", TEXT, True), ("data_origin", TEXT, True), ("data_submitted_at", TIMESTAMP, False),
        ("data_response", TEXT, False), ("data_survey_uid", TEXT, False), ("data_survey_source", TEXT, False),
        ("data_question_uid", TEXT, False), ("data_question_source", TEXT, False)],
}

CATEGORY_TYPE = "struct<category:string,detail:string>"
CHANGELOG_TYPE = "array<struct<status:struct<category:string,detail:string>,changedAt:bigint>>"
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def raw(param: str) -> Column:
    """The parameter as a Variant: SQL NULL when absent, a Variant null for JSON null.

    ``parsed`` turns the body into a map of parameter to Variant once, so
    each parameter is a small map lookup and the validation and projection
    expressions stay compact enough for generated code.
    """
    return F.col("_m")[param]


def json_type(param: str) -> Column:
    """The parameter's JSON type as Spark names it (STRING, BIGINT, OBJECT<...>, VOID for null)."""
    return F.schema_of_variant(raw(param))


def text(param: str) -> Column:
    """The parameter as text (numbers as their JSON text)."""
    return F.try_variant_get(raw(param), "$", "string")


def timestamp(param: str) -> Column:
    """An ISO timestamp given as JSON text; anything else gives NULL."""
    return F.when(json_type(param) == F.lit("STRING"), instant_from_text(text(param)))


def category(param: str) -> Column:
    """A {category, detail} object; a non-object gives a NULL struct."""
    return F.when(json_type(param).startswith("OBJECT"), F.try_variant_get(raw(param), "$", CATEGORY_TYPE))


def number(param: str, spark_type: str = "double") -> Column:
    t = json_type(param)
    numeric = t.startswith("DECIMAL") | t.isin(*_INTEGRAL) | (t == F.lit("DOUBLE")) | (t == F.lit("FLOAT"))
    return F.when(numeric, F.try_variant_get(raw(param), "$", spark_type))


def changelog(param: str) -> Column:
    return F.try_variant_get(raw(param), "$", CHANGELOG_TYPE)


def _type_ok_of(kind: Column, t: Column, v: Column) -> Column:
    """Whether Variant ``v`` of JSON type ``t`` converts to parameter type ``kind``."""
    numeric = t.startswith("DECIMAL") | t.isin(*_INTEGRAL) | t.isin("DOUBLE", "FLOAT")
    return (F.when(kind == F.lit(TIMESTAMP),
                   (t == F.lit("STRING")) & instant_from_text(F.try_variant_get(v, "$", "string")).isNotNull())
            .when(kind == F.lit(CATEGORY), t.startswith("OBJECT"))
            .when(kind == F.lit(TASK_TYPE), t.startswith("OBJECT") | (t == F.lit("STRING")))
            .when(kind == F.lit(FLOAT), numeric)
            .when(kind == F.lit(INT), t.isin(*_INTEGRAL) | t.rlike(r"^DECIMAL\(\d+,0\)$"))
            .when(kind == F.lit(BOOLEAN), t == F.lit("BOOLEAN"))
            .otherwise(F.lit(True)))


SPEC_SCHEMA = "endpoint string, _specs array<struct<param:string,kind:string,required:boolean>>"


def parameter_specs(spark) -> DataFrame:
    """The endpoint catalog as a small table: endpoint -> array of (param, kind, required)."""
    return spark.createDataFrame([(name, [(p, k, r) for p, k, r in params]) for name, params in ENDPOINTS.items()],
                                 SPEC_SCHEMA)


def parsed(calls: DataFrame) -> DataFrame:
    """Deliveries (from ``deliveries``) with the endpoint's parameter catalog and an ``is_object`` flag."""
    # The catalog is a fixed table of 28 rows, so broadcasting it is always cheap.
    specs = F.broadcast(parameter_specs(calls.sparkSession))
    return calls.join(specs, "endpoint", "left").withColumn("is_object", F.col("_m").isNotNull())


def rejection_reason() -> Column:
    """First reason a parsed call cannot be applied, or NULL.

    Order: bad_json, unknown_endpoint, missing_required, bad_type. Names are
    case-sensitive. The call's parameter list comes from the catalog; each
    parameter is looked up and typed once, then checked, so the expression
    has the same small size for any number of endpoints.
    """
    endpoint = F.col("endpoint")
    specs = F.coalesce(F.col("_specs"), F.array().cast("array<struct<param:string,kind:string,required:boolean>>"))
    m = F.col("_m")
    with_value = F.transform(specs, lambda sp: F.struct(sp["kind"].alias("kind"), sp["required"].alias("required"),
                                                        m[sp["param"]].alias("v")))
    typed = F.transform(with_value, lambda x: F.struct(x["kind"].alias("kind"), x["required"].alias("required"),
                                                       x["v"].alias("v"), F.schema_of_variant(x["v"]).alias("t")))

    def absent(x):
        return x["v"].isNull() | (x["t"] == F.lit("VOID"))

    missing = F.exists(typed, lambda x: x["required"] & absent(x))
    bad = F.exists(typed, lambda x: ~absent(x) & ~_type_ok_of(x["kind"], x["t"], x["v"]))
    return (F.when(~F.col("is_object"), "bad_json")
            .when(endpoint.isNull() | ~endpoint.isin(*ENDPOINTS.keys()), "unknown_endpoint")
            .when(missing, "missing_required")
            .when(bad, "bad_type"))


def deliveries(calls: DataFrame) -> DataFrame:
    """One row per call_id: the copy with the earliest posted_at, then smallest body.

    The body is parsed before the aggregation into a map of parameter to
    Variant (``_m``, NULL unless it is a JSON object), so it is parsed once
    per row and reaches later checks as a plain column. ``min_by`` is a
    partial aggregation, so a delivery repeated many times is combined
    map-side.
    """
    as_map = F.try_variant_get(F.try_parse_json(F.col("body")), "$", "map<string,variant>")
    first = F.min_by(F.struct("endpoint", "posted_at", "body", "_m"), F.struct("posted_at", "body")).alias("d")
    return (calls.withColumn("_m", as_map).groupBy("call_id").agg(first)
            .select("call_id", F.col("d.endpoint").alias("endpoint"), F.col("d.posted_at").alias("posted_at"),
                    F.col("d.body").alias("body"), F.col("d._m").alias("_m")))


def valid_calls(calls: DataFrame, endpoints) -> DataFrame:
    """Deliveries of the given endpoints that pass validation, with ``seq``."""
    # Copies of a call are settled over all endpoints first: only the earliest counts.
    d = parsed(deliveries(calls).filter(F.col("endpoint").isin(*endpoints)))
    return (d.withColumn("reason", rejection_reason()).filter(F.col("reason").isNull()).drop("reason")
            .withColumn("seq", F.struct("posted_at", "call_id")))


def invalid_calls(calls: DataFrame) -> DataFrame:
    """One row per delivery that cannot be applied, with the first reason."""
    d = parsed(deliveries(calls))
    return (d.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull())
            .select("call_id", "endpoint", "reason"))
