"""Reference SQL (DuckDB dialect) for the CI/CD ingestion and DORA jobs.

Tables are views named after the raw tables (``cicd_events``,
``vcs_pull_request``).
"""

_URI = r"^([^/]+)://([^/]+)/([^/]+)/([^/]+)$"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


_TRIMMED = f"""
ev AS (SELECT received_at, kind, origin, run AS input_run, {_trim('run')} AS run, run_status, run_status_details,
              run_start_time, run_end_time, {_trim('"commit"')} AS "commit", pull_request_number,
              {_trim('artifact')} AS artifact, {_trim('deploy')} AS deploy, deploy_status, deploy_start_time,
              deploy_end_time
       FROM cicd_events)
"""

_DEPLOYMENTS = "WITH " + _TRIMMED + f""",
cd AS (
  SELECT *, regexp_extract(deploy, '{_URI}', 1) AS dsrc, regexp_extract(deploy, '{_URI}', 2) AS app,
         regexp_extract(deploy, '{_URI}', 3) AS env, regexp_extract(deploy, '{_URI}', 4) AS did,
         concat_ws('|', regexp_extract(artifact, '{_URI}', 1), regexp_extract(artifact, '{_URI}', 2),
                   regexp_extract(artifact, '{_URI}', 3), regexp_extract(artifact, '{_URI}', 4)) AS art
  FROM ev
  WHERE kind = 'CD' AND regexp_matches(deploy, '{_URI}') AND regexp_matches(artifact, '{_URI}')
    AND regexp_matches(deploy_start_time, '^[0-9]+$') AND regexp_matches(deploy_end_time, '^[0-9]+$')),
ranked AS (
  SELECT *, dsrc || '|' || did AS id,
         ROW_NUMBER() OVER (PARTITION BY dsrc || '|' || did
                            ORDER BY received_at DESC, CAST(deploy_end_time AS DECIMAL(38,0)) DESC,
                                     did DESC, dsrc DESC, app DESC, env DESC, deploy_status DESC,
                                     deploy_start_time DESC, deploy_end_time DESC, art DESC, origin DESC) AS rn
  FROM cd),
dep AS (
  SELECT id, did AS uid, dsrc AS source, app AS application, env AS envCategory, deploy_status AS statusCategory,
         make_timestamp(CAST(deploy_start_time AS BIGINT) * 1000) AS startedAt,
         make_timestamp(CAST(deploy_end_time AS BIGINT) * 1000) AS endedAt, art AS artifact, origin
  FROM ranked WHERE rn = 1)
"""

CD_DEPLOYMENTS_SQL = _DEPLOYMENTS + "SELECT * FROM dep"

PROD_DEPLOYMENTS_PER_APP_WEEK_SQL = _DEPLOYMENTS + """
, p AS (SELECT application, CAST(startedAt AS DATE) AS d FROM dep WHERE envCategory = 'Prod' AND statusCategory = 'Success')
SELECT application, d - CAST(dayofweek(d) AS INTEGER) AS week, COUNT(*)::BIGINT AS count FROM p GROUP BY 1, 2
"""

TIME_IN_ENVIRONMENT_SQL = _DEPLOYMENTS + """
, g AS (SELECT application, envCategory AS env,
               (epoch_us(LEAD(startedAt) OVER (PARTITION BY artifact ORDER BY startedAt, id)) - epoch_us(startedAt))
                 / 1000000.0 AS gap
        FROM dep WHERE startedAt IS NOT NULL)
SELECT application, env, COUNT(*)::BIGINT AS moves, ROUND(AVG(gap), 9) AS mean_seconds
FROM g WHERE gap IS NOT NULL GROUP BY 1, 2
"""

_LINKS = f"""
, links AS (
  SELECT DISTINCT
    concat_ws('|', regexp_extract("commit", '{_URI}', 1), regexp_extract("commit", '{_URI}', 2),
              regexp_extract("commit", '{_URI}', 3), regexp_extract("commit", '{_URI}', 4)) AS "commit",
    concat_ws('|', regexp_extract(artifact, '{_URI}', 1), regexp_extract(artifact, '{_URI}', 2),
              regexp_extract(artifact, '{_URI}', 3), regexp_extract(artifact, '{_URI}', 4)) AS artifact
  FROM ev WHERE kind = 'CI' AND regexp_matches("commit", '{_URI}') AND regexp_matches(artifact, '{_URI}'))
"""

LEAD_TIME_FOR_CHANGES_SQL = _DEPLOYMENTS + _LINKS + """
, first AS (
  SELECT p.id, p.createdAt, d.application, MIN(d.endedAt) AS deployedAt
  FROM vcs_pull_request p JOIN links l ON l."commit" = p.mergeCommit
  JOIN dep d ON d.artifact = l.artifact AND d.envCategory = 'Prod' AND d.statusCategory = 'Success'
  WHERE p.createdAt IS NOT NULL AND p.mergeCommit IS NOT NULL
  GROUP BY 1, 2, 3),
lead AS (SELECT application, (epoch_us(deployedAt) - epoch_us(createdAt)) / 1000000.0 AS s FROM first)
SELECT application, COUNT(*)::BIGINT AS prs, ROUND(AVG(s), 9) AS mean_seconds, ROUND(MEDIAN(s), 9) AS median_seconds
FROM lead GROUP BY 1
"""

CI_BUILDS_SQL = "WITH " + _TRIMMED + f""",
ci AS (
  SELECT *, regexp_extract(run, '{_URI}', 1) AS s, regexp_extract(run, '{_URI}', 2) AS o,
         regexp_extract(run, '{_URI}', 3) AS p, regexp_extract(run, '{_URI}', 4) AS r
  FROM ev WHERE kind = 'CI' AND regexp_matches(run, '{_URI}')
    AND regexp_matches(run_start_time, '^[0-9]+$') AND regexp_matches(run_end_time, '^[0-9]+$')),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY s, o, p, r
                               ORDER BY received_at DESC, CAST(run_end_time AS DECIMAL(38,0)) DESC,
                                        run_status DESC, run_status_details DESC, run_start_time DESC,
                                        origin DESC, "commit" DESC, artifact DESC, pull_request_number DESC) AS rn
  FROM ci)
SELECT s || '|' || o || '|' || p || '|' || r AS id, r AS uid, s || '|' || o || '|' || p AS pipeline,
       run_status AS statusCategory, run_status_details AS statusDetail,
       make_timestamp(CAST(run_start_time AS BIGINT) * 1000) AS startedAt,
       make_timestamp(CAST(run_end_time AS BIGINT) * 1000) AS endedAt, origin
FROM ranked WHERE rn = 1
"""

INVALID_CICD_EVENTS_SQL = "WITH " + _TRIMMED + f""",
chk AS (
  SELECT *,
    (kind = 'CI' AND (run IS NULL OR run = '' OR artifact IS NULL OR artifact = ''))
      OR (kind = 'CD' AND (deploy IS NULL OR deploy = '' OR artifact IS NULL OR artifact = '')) AS missing,
    (run IS NOT NULL AND NOT regexp_matches(run, '{_URI}'))
      OR ("commit" IS NOT NULL AND NOT regexp_matches("commit", '{_URI}'))
      OR (artifact IS NOT NULL AND NOT regexp_matches(artifact, '{_URI}'))
      OR (deploy IS NOT NULL AND NOT regexp_matches(deploy, '{_URI}')) AS bad_uri,
    (kind = 'CI' AND ((run_start_time IS NOT NULL AND NOT regexp_matches(run_start_time, '^[0-9]+$'))
                      OR (run_end_time IS NOT NULL AND NOT regexp_matches(run_end_time, '^[0-9]+$'))))
      OR (kind = 'CD' AND ((deploy_start_time IS NOT NULL AND NOT regexp_matches(deploy_start_time, '^[0-9]+$'))
                      OR (deploy_end_time IS NOT NULL AND NOT regexp_matches(deploy_end_time, '^[0-9]+$')))) AS bad_time
  FROM ev),
r AS (
  SELECT received_at, kind, origin, input_run AS run,
         CASE WHEN kind IS NULL OR kind NOT IN ('CI', 'CD') THEN 'bad_kind'
              WHEN missing THEN 'missing_uri' WHEN bad_uri THEN 'bad_uri' WHEN bad_time THEN 'bad_time' END AS reason
  FROM chk)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def _present(p: str) -> str:
    return f"(json_type(body, '$.{p}') IS NOT NULL AND json_type(body, '$.{p}') <> 'NULL')"


def _timestamp_ok(p: str) -> str:
    return (f"(json_type(body, '$.{p}') = 'VARCHAR' "
            f"AND TRY_CAST(json_extract_string(body, '$.{p}') AS TIMESTAMPTZ) IS NOT NULL)")


_IMPACTS = f"""
d AS (SELECT call_id, endpoint, posted_at, body FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY call_id ORDER BY posted_at, body) AS rn FROM api_calls)
      WHERE rn = 1 AND json_valid(body) AND json_type(body) = 'OBJECT'),
apps AS (SELECT json_extract_string(body, '$.uid') AS app, posted_at, call_id FROM d
         WHERE endpoint = 'compute_application' AND {_present('uid')} AND {_present('name')} AND {_present('platform')}),
calls AS (
  SELECT call_id, posted_at, '|' || json_extract_string(body, '$.data_incident_id') AS incident,
         json_extract_string(body, '$.compute_Application') AS application,
         json_extract_string(body, '$.data_origin') AS origin,
         json_extract_string(body, '$.data_incident_severity.category') AS severityCategory,
         json_extract_string(body, '$.data_incident_status.category') AS statusCategory,
         TRY_CAST(json_extract_string(body, '$.data_created_at') AS TIMESTAMPTZ) AS createdAt,
         TRY_CAST(json_extract_string(body, '$.data_resolved_at') AS TIMESTAMPTZ) AS resolvedAt
  FROM d
  WHERE endpoint = 'ims_incident_application_impact' AND {_present('data_incident_id')}
    AND {_present('compute_Application')}
    AND json_type(body, '$.data_incident_status') = 'OBJECT' AND json_type(body, '$.data_incident_severity') = 'OBJECT'
    AND {_timestamp_ok('data_created_at')} AND {_timestamp_ok('data_resolved_at')}),
accepted AS (
  SELECT c.* FROM calls c
  WHERE EXISTS (SELECT 1 FROM apps a WHERE a.app = c.application
                AND (a.posted_at < c.posted_at OR (a.posted_at = c.posted_at AND a.call_id < c.call_id)))),
fixed AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY incident ORDER BY posted_at, call_id) AS rn
                         FROM accepted) WHERE rn = 1),
impacts AS (
  SELECT DISTINCT a.incident, a.application, f.severityCategory, f.createdAt, f.resolvedAt
  FROM accepted a JOIN fixed f ON f.incident = a.incident)
"""

TIME_TO_RESTORE_SQL = "WITH " + _IMPACTS + """
SELECT application, severityCategory AS severity, COUNT(DISTINCT incident)::BIGINT AS incidents,
       ROUND(AVG((epoch_us(resolvedAt) - epoch_us(createdAt)) / 1000000.0), 9) AS mean_seconds
FROM impacts WHERE createdAt IS NOT NULL AND resolvedAt IS NOT NULL GROUP BY 1, 2
"""

INCIDENT_COUNT_SQL = "WITH " + _IMPACTS + """,
ids AS (
  SELECT COALESCE(source, '') || '|' || COALESCE(uid, '') AS id FROM tms_task
  WHERE type.detail = 'Incident' AND refreshedAt > TIMESTAMPTZ '1970-01-01 00:00:00+00'
  UNION SELECT incident FROM impacts)
SELECT COUNT(*)::BIGINT AS count FROM ids
"""

CHANGE_FAILURE_RATE_SQL = _DEPLOYMENTS + ", " + _IMPACTS + """,
prod AS (SELECT * FROM dep WHERE envCategory = 'Prod' AND statusCategory = 'Success'),
failed AS (
  SELECT i.application,
         (SELECT p.id FROM prod p
          WHERE p.application = i.application AND p.startedAt <= timezone('UTC', i.createdAt)
          ORDER BY p.startedAt DESC, p.id DESC LIMIT 1) AS dep_id
  FROM impacts i WHERE i.createdAt IS NOT NULL),
per_app AS (SELECT application, COUNT(*) AS deployments FROM prod GROUP BY 1),
failures AS (SELECT application, COUNT(DISTINCT dep_id) AS n FROM failed WHERE dep_id IS NOT NULL GROUP BY 1)
SELECT a.application, a.deployments::BIGINT AS deployments, COALESCE(f.n, 0)::BIGINT AS failed,
       ROUND(COALESCE(f.n, 0)::DOUBLE / a.deployments, 9) AS rate
FROM per_app a LEFT JOIN failures f ON f.application = a.application
"""

INCIDENT_IMPACTS_FROM_CALLS_SQL = "WITH " + _IMPACTS + """,
pairs AS (SELECT incident, application, origin FROM (
            SELECT *, ROW_NUMBER() OVER (PARTITION BY incident, application ORDER BY posted_at, call_id) AS rn
            FROM accepted) WHERE rn = 1)
SELECT p.incident, p.application, f.statusCategory, f.severityCategory, f.createdAt, f.resolvedAt, p.origin
FROM pairs p JOIN fixed f ON f.incident = p.incident
"""

FIRST_DEPLOYMENT_PER_PULL_REQUEST_SQL = _DEPLOYMENTS + _LINKS + """
, prs AS (SELECT DISTINCT id, repository, mergedAt, mergeCommit FROM vcs_pull_request
          WHERE mergedAt IS NOT NULL AND mergeCommit IS NOT NULL AND repository IS NOT NULL),
shipped AS (
  SELECT d.application, d.id, d.startedAt, p.repository, MAX(p.mergedAt) AS upto
  FROM dep d JOIN links l ON d.artifact = l.artifact JOIN prs p ON p.mergeCommit = l."commit"
  WHERE d.envCategory = 'Prod' AND d.statusCategory = 'Success' GROUP BY ALL)
SELECT s.application, p.id AS pull_request, s.id AS deployment, p.mergeCommit AS "commit"
FROM prs p JOIN shipped s ON s.repository = p.repository AND p.mergedAt <= s.upto
QUALIFY ROW_NUMBER() OVER (PARTITION BY s.application, p.id ORDER BY s.startedAt NULLS LAST, s.id) = 1
"""

RELEASES_AS_DEPLOYMENTS_PER_MONTH_SQL = """
WITH released AS (
  SELECT l.task, MIN(r.releasedAt) AS moment FROM tms_task_release_relationship l JOIN tms_release r ON r.id = l.release
  WHERE r.releasedAt IS NOT NULL GROUP BY 1),
facts AS (
  SELECT releasedAt AS moment, 'release' AS kind, NULL::DOUBLE AS seconds FROM tms_release
  UNION ALL SELECT r.moment, 'task', (epoch_us(r.moment) - epoch_us(t.createdAt)) / 1e6 FROM released r JOIN tms_task t ON t.id = r.task
  UNION ALL SELECT createdAt, 'bug', CASE WHEN status.category = 'Done' THEN (epoch_us(statusChangedAt) - epoch_us(createdAt)) / 1e6 END
  FROM tms_task WHERE type.category = 'Bug'),
months AS (
  SELECT CAST(date_trunc('month', moment) AS DATE) AS month, COUNT(*) FILTER (kind = 'release') AS releases,
         COUNT(*) FILTER (kind = 'task') AS tasks, AVG(seconds) FILTER (kind = 'task') AS lead_seconds,
         COUNT(*) FILTER (kind = 'bug') AS bugs, AVG(seconds) FILTER (kind = 'bug') AS restore_seconds
  FROM facts WHERE moment IS NOT NULL GROUP BY 1)
SELECT month, releases, tasks, lead_seconds, bugs, bugs / NULLIF(releases, 0) AS bugs_per_release, restore_seconds FROM months
"""
