"""Reference SQL (DuckDB dialect) for the store maintenance jobs at their defaults.

Defaults: report date 2026-01-01T00:00:00Z; the demo writer 'mock-writer'
for updates and deletes; new priority 'High'; incremental mark the epoch.
"""

_KEYS = {
    "cicd_pipeline": ("organization", "uid"), "cicd_build": ("pipeline", "uid"),
    "cicd_build_step": ("build", "uid"), "vcs_pull_request": ("repository", "uid"),
    "vcs_pull_request_review": ("pullRequest", "uid"), "tms_task": ("source", "uid"),
    "tms_epic": ("source", "uid"), "tms_sprint": ("source", "uid"), "tms_task_assignment": ("task", "assignee"),
}


def _check_keys_sql() -> str:
    parts = []
    for name, (a, b) in _KEYS.items():
        required = "id IS NULL OR refreshedAt IS NULL" + ("" if name == "tms_task_assignment" else " OR uid IS NULL")
        parts.append(f"""
SELECT '{name}' AS table_name, 'duplicate_id' AS check_name,
       (SELECT COUNT(*) FROM (SELECT id FROM {name} GROUP BY id HAVING COUNT(*) > 1))::BIGINT AS failures
UNION ALL SELECT '{name}', 'null_required', (SELECT COUNT(*) FROM {name} WHERE {required})::BIGINT
UNION ALL SELECT '{name}', 'id_mismatch',
       (SELECT COUNT(*) FROM {name}
        WHERE id IS DISTINCT FROM COALESCE({a}, '') || '|' || COALESCE({b}, ''))::BIGINT""")
    return "\nUNION ALL".join(parts)


KEY_CHECKS_SQL = _check_keys_sql()

_EDGES = [("cicd_build", "pipeline", "cicd_pipeline"), ("cicd_build_step", "build", "cicd_build"),
          ("vcs_pull_request_review", "pullRequest", "vcs_pull_request"), ("tms_task", "epic", "tms_epic"),
          ("tms_task", "sprint", "tms_sprint"), ("tms_task", "parent", "tms_task"),
          ("tms_task_assignment", "task", "tms_task")]

REFERENCE_CHECKS_SQL = "\nUNION ALL".join(f"""
SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table,
       COUNT(*)::BIGINT AS orphans, COUNT(DISTINCT x.{col})::BIGINT AS distinct_missing
FROM {c} x WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.id = x.{col})""" for c, col, p in _EDGES)

ROWS_PER_ORIGIN_SQL = "\nUNION ALL".join(
    f"\nSELECT '{name}' AS table_name, origin, COUNT(*)::BIGINT AS rows FROM {name} GROUP BY origin" for name in _KEYS)

PULL_REQUEST_GENERATED_COLUMNS_SQL = """
SELECT id, uid, repository, state.category AS stateCategory, state.detail AS stateDetail,
       TRY_CAST(diffStats.linesAdded AS INTEGER) AS linesAdded,
       TRY_CAST(diffStats.linesDeleted AS INTEGER) AS linesDeleted,
       TRY_CAST(diffStats.filesChanged AS INTEGER) AS filesChanged
FROM vcs_pull_request
"""

BUILDS_CONFORMED_SQL = """
SELECT id, origin, COALESCE(refreshedAt, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS refreshedAt, uid, name, number,
       createdAt, startedAt, endedAt, status, url, pipeline, runAttempt,
       status.category AS statusCategory, status.detail AS statusDetail
FROM cicd_build
"""

TASK_PRIORITY_UPDATE_SQL = """
SELECT id,
       CASE WHEN origin = 'mock-writer' THEN 'High' ELSE priority END AS priority,
       CASE WHEN origin = 'mock-writer' THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE refreshedAt END AS refreshedAt,
       COALESCE(origin = 'mock-writer', false) AS changed
FROM tms_task
"""

TASK_DELETE_COUNTS_SQL = """
SELECT COUNT(*) FILTER (WHERE origin = 'mock-writer')::BIGINT AS affected_rows,
       COUNT(*) FILTER (WHERE origin IS DISTINCT FROM 'mock-writer')::BIGINT AS remaining_rows
FROM tms_task
"""

DEPLOYMENTS_FROM_DEPLOY_BUILDS_SQL = """
WITH b AS (
  SELECT b.*, ROW_NUMBER() OVER (PARTITION BY b.uid ORDER BY b.refreshedAt DESC, b.id DESC) AS rn
  FROM cicd_build b
  WHERE b.refreshedAt > TIMESTAMPTZ '1970-01-01 00:00:00+00'
    AND b.pipeline IN (SELECT id FROM cicd_pipeline WHERE name LIKE '%deploy%'))
SELECT 'transformed_build|' || COALESCE(uid, '') AS id, uid, 'transformed_build' AS source, origin, startedAt,
       endedAt, status.category AS statusCategory, status.detail AS statusDetail, CAST(NULL AS VARCHAR) AS env,
       CAST(NULL AS VARCHAR) AS application, id AS build, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS refreshedAt
FROM b WHERE rn = 1
"""

INCIDENTS_FROM_INCIDENT_TASKS_SQL = """
WITH t AS (
  SELECT *, COALESCE(source, '') || '|' || COALESCE(uid, '') AS iid,
         ROW_NUMBER() OVER (PARTITION BY COALESCE(source, '') || '|' || COALESCE(uid, '')
                            ORDER BY refreshedAt DESC, id DESC) AS rn
  FROM tms_task WHERE refreshedAt > TIMESTAMPTZ '1970-01-01 00:00:00+00' AND type.detail = 'Incident')
SELECT iid AS id, uid, source, origin, name AS title, description, url,
       CASE WHEN priority IS NOT NULL THEN 'Custom' END AS priorityCategory, priority AS priorityDetail,
       CAST(NULL AS VARCHAR) AS severity, status.category AS statusCategory, status.detail AS statusDetail,
       createdAt, updatedAt, CAST(NULL AS TIMESTAMPTZ) AS acknowledgedAt, CAST(NULL AS TIMESTAMPTZ) AS resolvedAt,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS refreshedAt
FROM t WHERE rn = 1
"""
