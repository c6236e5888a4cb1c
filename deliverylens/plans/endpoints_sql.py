"""Reference SQL (DuckDB dialect) for the tables maintained from endpoint calls.

One delivery per call_id (earliest posted_at, then smallest body), only
calls whose body is a JSON object with every required parameter present and
typed parameters converting; calls apply in (posted_at, call_id) order.
"""


def _present(p: str) -> str:
    return f"(json_type(body, '$.{p}') IS NOT NULL AND json_type(body, '$.{p}') <> 'NULL')"


def _ts_ok(p: str) -> str:
    return (f"(json_type(body, '$.{p}') = 'VARCHAR' "
            f"AND TRY_CAST(json_extract_string(body, '$.{p}') AS TIMESTAMPTZ) IS NOT NULL)")


def _int_ok_if_present(p: str) -> str:
    return f"(NOT {_present(p)} OR json_type(body, '$.{p}') IN ('BIGINT', 'UBIGINT'))"


def _obj(p: str) -> str:
    return f"(json_type(body, '$.{p}') = 'OBJECT')"


def _text(p: str) -> str:
    return f"json_extract_string(body, '$.{p}')"


def _key(*parts: str) -> str:
    return " || '|' || ".join(f"COALESCE({_text(p)}, '')" for p in parts)


_DELIVERIES = """
d AS (SELECT call_id, endpoint, posted_at, body FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY call_id ORDER BY posted_at, body) AS rn FROM api_calls)
      WHERE rn = 1 AND json_valid(body) AND json_type(body) = 'OBJECT')
"""

_PR_REQUIRED = ["data_pull_request_id", "data_pull_request_author", "data_pull_request_state", "data_merge_commit_sha",
                "data_pull_request_create_time", "data_pull_request_merge_time", "data_pull_request_repository",
                "data_pull_request_organization", "data_pull_request_source"]

PULL_REQUESTS_FROM_CALLS_SQL = "WITH " + _DELIVERIES + f""",
c AS (
  SELECT posted_at, call_id,
         {_key('data_pull_request_source', 'data_pull_request_organization', 'data_pull_request_repository', 'data_pull_request_id')} AS id,
         {_text('data_pull_request_id')} AS uid,
         {_key('data_pull_request_source', 'data_pull_request_organization', 'data_pull_request_repository')} AS repository,
         {_key('data_pull_request_source', 'data_pull_request_author')} AS author,
         {_key('data_pull_request_source', 'data_pull_request_organization', 'data_pull_request_repository', 'data_merge_commit_sha')} AS mergeCommit,
         json_extract_string(body, '$.data_pull_request_state.category') AS stateCategory,
         json_extract_string(body, '$.data_pull_request_state.detail') AS stateDetail,
         CAST({_text('data_pull_request_create_time')} AS TIMESTAMPTZ) AS createdAt,
         CAST({_text('data_pull_request_merge_time')} AS TIMESTAMPTZ) AS mergedAt,
         TRY_CAST({_text('data_pull_request_lines_added')} AS INTEGER) AS linesAdded,
         TRY_CAST({_text('data_pull_request_lines_deleted')} AS INTEGER) AS linesDeleted,
         {_text('data_origin')} AS origin, posted_at AS refreshedAt
  FROM d
  WHERE endpoint = 'vcs_pull_request' AND {' AND '.join(_present(p) for p in _PR_REQUIRED)}
    AND {_obj('data_pull_request_state')} AND {_ts_ok('data_pull_request_create_time')}
    AND {_ts_ok('data_pull_request_merge_time')}
    AND {_int_ok_if_present('data_pull_request_lines_added')} AND {_int_ok_if_present('data_pull_request_lines_deleted')}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY posted_at, call_id) AS first_rank,
             ROW_NUMBER() OVER (PARTITION BY id ORDER BY posted_at DESC, call_id DESC) AS last_rank FROM c)
SELECT f.id, f.uid, f.repository, f.author, f.mergeCommit, l.stateCategory, l.stateDetail, l.createdAt, l.mergedAt,
       f.linesAdded, f.linesDeleted, l.origin, l.refreshedAt
FROM r f JOIN r l ON l.id = f.id AND l.last_rank = 1
WHERE f.first_rank = 1
"""

_BUILD_REQUIRED = ["data_run_source", "data_run_pipeline", "data_run_organization", "run_status", "data_run_id"]

BUILDS_FROM_CALLS_SQL = "WITH " + _DELIVERIES + f""",
c AS (
  SELECT posted_at, call_id, endpoint = 'cicd_build_with_start_end' AS timed,
         {_key('data_run_source', 'data_run_organization', 'data_run_pipeline', 'data_run_id')} AS id,
         {_text('data_run_id')} AS uid,
         {_key('data_run_source', 'data_run_organization', 'data_run_pipeline')} AS pipeline,
         json_extract_string(body, '$.run_status.category') AS statusCategory,
         json_extract_string(body, '$.run_status.detail') AS statusDetail,
         CASE WHEN endpoint = 'cicd_build_with_start_end' THEN CAST({_text('run_start_time')} AS TIMESTAMPTZ) END AS startedAt,
         CASE WHEN endpoint = 'cicd_build_with_start_end' THEN CAST({_text('run_end_time')} AS TIMESTAMPTZ) END AS endedAt,
         {_text('data_origin')} AS origin, posted_at AS refreshedAt
  FROM d
  WHERE endpoint IN ('cicd_build', 'cicd_build_with_start_end')
    AND {' AND '.join(_present(p) for p in _BUILD_REQUIRED)} AND {_obj('run_status')}
    AND (endpoint = 'cicd_build' OR ({_ts_ok('run_start_time')} AND {_ts_ok('run_end_time')}))),
last_call AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY posted_at DESC, call_id DESC) AS rn
                             FROM c) WHERE rn = 1),
last_timed AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY posted_at DESC, call_id DESC) AS rn
                              FROM c WHERE timed) WHERE rn = 1)
SELECT l.id, l.uid, l.pipeline, l.statusCategory, l.statusDetail, t.startedAt, t.endedAt, l.origin, l.refreshedAt
FROM last_call l LEFT JOIN last_timed t ON t.id = l.id
"""

_TASK_REQUIRED = ["data_task_id", "data_task_created_at", "data_task_type", "data_task_status", "data_task_points",
                  "data_task_priority", "data_task_status_changelog", "data_task_updated_at", "data_task_source"]

TASKS_FROM_CALLS_SQL = "WITH " + _DELIVERIES + f""",
c AS (
  SELECT posted_at, call_id, {_key('data_task_source', 'data_task_id')} AS id, {_text('data_task_id')} AS uid,
         {_text('data_task_source')} AS source, {_text('data_origin')} AS origin,
         CASE WHEN {_obj('data_task_type')} THEN json_extract_string(body, '$.data_task_type.category') END AS typeCategory,
         CASE WHEN {_obj('data_task_type')} THEN json_extract_string(body, '$.data_task_type.detail') END AS typeDetail,
         json_extract_string(body, '$.data_task_status.category') AS statusCategory,
         json_extract_string(body, '$.data_task_status.detail') AS statusDetail,
         CAST({_text('data_task_points')} AS DOUBLE) AS points, {_text('data_task_priority')} AS priority,
         CAST({_text('data_task_created_at')} AS TIMESTAMPTZ) AS createdAt,
         CAST({_text('data_task_updated_at')} AS TIMESTAMPTZ) AS updatedAt,
         CASE WHEN json_type(body, '$.data_task_status_changelog') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.data_task_status_changelog') AS INTEGER) END AS changelog_entries,
         posted_at AS refreshedAt
  FROM d
  WHERE endpoint = 'tms_task' AND {' AND '.join(_present(p) for p in _TASK_REQUIRED)}
    AND json_type(body, '$.data_task_type') IN ('OBJECT', 'VARCHAR') AND {_obj('data_task_status')}
    AND json_type(body, '$.data_task_points') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND {_ts_ok('data_task_created_at')} AND {_ts_ok('data_task_updated_at')}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY posted_at DESC, call_id DESC) AS rn FROM c)
SELECT id, uid, source, origin, typeCategory, typeDetail, statusCategory, statusDetail, points, priority, createdAt,
       updatedAt, changelog_entries, refreshedAt
FROM r WHERE rn = 1
"""

_REVIEW_REQUIRED = ["data_review_id", "data_pull_request_id", "data_review_state", "data_review_submitted_at",
                    "data_review_repository", "data_review_organization", "data_review_source"]

REVIEWS_FROM_CALLS_SQL = "WITH " + _DELIVERIES + f""",
c AS (
  SELECT posted_at, call_id,
         {_key('data_review_source', 'data_review_organization', 'data_review_repository', 'data_pull_request_id', 'data_review_id')} AS id,
         {_text('data_review_id')} AS uid,
         {_key('data_review_source', 'data_review_organization', 'data_review_repository', 'data_pull_request_id')} AS pullRequest,
         json_extract_string(body, '$.data_review_state.category') AS stateCategory,
         json_extract_string(body, '$.data_review_state.detail') AS stateDetail,
         CAST({_text('data_review_submitted_at')} AS TIMESTAMPTZ) AS submittedAt,
         {_text('data_origin')} AS origin, posted_at AS refreshedAt
  FROM d
  WHERE endpoint = 'vcs_pull_request_review' AND {' AND '.join(_present(p) for p in _REVIEW_REQUIRED)}
    AND {_obj('data_review_state')} AND {_ts_ok('data_review_submitted_at')}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY posted_at DESC, call_id DESC) AS rn FROM c)
SELECT id, uid, pullRequest, stateCategory, stateDetail, submittedAt, origin, refreshedAt FROM r WHERE rn = 1
"""

PARENT_STUBS_FROM_CALLS_SQL = "WITH " + _DELIVERIES + f""",
c AS (
  SELECT posted_at, call_id, endpoint, {_text('data_origin')} AS origin,
         {_key('data_run_source', 'data_run_organization')} AS org_id,
         {_key('data_run_source', 'data_run_organization', 'data_run_pipeline')} AS pipeline_id
  FROM d
  WHERE (endpoint IN ('cicd_build', 'cicd_build_with_start_end')
         AND {' AND '.join(_present(p) for p in _BUILD_REQUIRED)} AND {_obj('run_status')}
         AND (endpoint = 'cicd_build' OR ({_ts_ok('run_start_time')} AND {_ts_ok('run_end_time')})))
     OR (endpoint = 'cicd_pipeline' AND {_present('data_run_pipeline')})
     OR (endpoint = 'cicd_organization_from_run' AND {_present('data_run_organization')})),
named AS (
  SELECT 'organization' AS kind, org_id AS id, origin, posted_at, call_id FROM c
  UNION ALL
  SELECT 'pipeline', pipeline_id, origin, posted_at, call_id FROM c WHERE endpoint <> 'cicd_organization_from_run'),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY kind, id ORDER BY posted_at, call_id) AS first_rank FROM named)
SELECT kind, id, regexp_extract(id, '[^|]*$') AS uid, MAX(CASE WHEN first_rank = 1 THEN origin END) AS origin,
       MAX(posted_at) AS refreshedAt
FROM r GROUP BY kind, id
"""

METRIC_VALUES_FROM_CALLS_SQL = "WITH " + _DELIVERIES + f""",
v AS (
  SELECT posted_at, call_id, {_key('data_definition', 'data_uid')} AS id, {_text('data_definition')} AS definition,
         {_text('data_uid')} AS uid, CAST({_text('data_computedAt')} AS TIMESTAMPTZ) AS computedAt,
         {_text('data_value')} AS value
  FROM d
  WHERE endpoint = 'core_metric_value' AND {_present('data_uid')} AND {_present('data_value')}
    AND {_present('data_definition')} AND {_ts_ok('data_computedAt')}),
last AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY posted_at DESC, call_id DESC) AS rn
                        FROM v) WHERE rn = 1),
tags AS (
  SELECT {_key('data_value_definition_uid', 'data_value_uid')} AS id, list_sort(list_distinct(list({_text('data_tag_id')}))) AS tags
  FROM d
  WHERE endpoint = 'core_metric_value_tag' AND {_present('data_value_uid')} AND {_present('data_value_definition_uid')}
    AND {_present('data_tag_id')}
  GROUP BY 1)
SELECT l.id, l.definition, l.uid, l.computedAt, l.value, TRY_CAST(l.value AS DOUBLE) AS value_number,
       COALESCE(t.tags, []) AS tags
FROM last l LEFT JOIN tags t ON t.id = l.id
"""

SURVEY_RESULTS_SQL = "WITH " + _DELIVERIES + f""",
r AS (
  SELECT {_key('data_survey_uid', 'data_survey_source')} AS survey, {_key('data_question_uid', 'data_question_source')} AS question,
         {_text('data_response')} AS answer,
         ROW_NUMBER() OVER (PARTITION BY {_text('data_uid')}, survey, question ORDER BY posted_at, call_id) AS rn
  FROM d
  WHERE endpoint = 'survey_question_response' AND {_present('data_uid')} AND {_present('data_origin')}
    AND (NOT {_present('data_submitted_at')} OR {_ts_ok('data_submitted_at')})
    AND {_present('data_survey_uid')} AND {_present('data_question_uid')}),
q AS (
  SELECT {_key('data_uid', 'data_source')} AS question, {_text('data_question')} AS question_text,
         ROW_NUMBER() OVER (PARTITION BY question ORDER BY posted_at DESC, call_id DESC) AS rn
  FROM d
  WHERE endpoint = 'survey_question' AND {_present('data_uid')} AND {_present('data_source')} AND {_present('data_origin')}),
s AS (SELECT *, CASE WHEN regexp_full_match(answer, '-?[0-9]+([.][0-9]+)?') THEN CAST(answer AS DOUBLE) END AS score FROM r WHERE rn = 1)
SELECT survey, s.question, ANY_VALUE(question_text) AS question_text, COUNT(*) AS responses, COUNT(score) AS scored,
       AVG(score) AS mean_score
FROM s LEFT JOIN (SELECT * FROM q WHERE rn = 1) q ON q.question = s.question
GROUP BY survey, s.question
"""
