"""Reference SQL (DuckDB dialect) for the task jobs at their default parameters.

``as_of`` is 2026-01-01T00:00:00Z (epoch ms 1767225600000); the stage jobs
keep origin 'myjirasrc'. Tables are views named after the canonical tables.
"""

_LAST_30 = ("TIMESTAMPTZ '2025-12-02 00:00:00+00'", "TIMESTAMPTZ '2026-01-02 00:00:00+00'")

ALL_TASKS_COUNT_SQL = "SELECT COUNT(*)::BIGINT AS count FROM tms_task"

OPEN_TASKS_COUNT_SQL = "SELECT COUNT(*)::BIGINT AS count FROM tms_task WHERE status.category = 'Todo'"

TASKS_CREATED_BEFORE_TODAY_SQL = """
SELECT COUNT(*)::BIGINT AS count FROM tms_task
WHERE createdAt >= TIMESTAMPTZ '2025-12-02 00:00:00+00' AND createdAt < TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""

TASKS_DONE_RECENTLY_SQL = f"""
SELECT COUNT(*)::BIGINT AS count FROM tms_task
WHERE status.category = 'Done' AND updatedAt >= {_LAST_30[0]} AND updatedAt < {_LAST_30[1]}
"""

TODO_TASKS_CREATED_PER_DAY_SQL = f"""
SELECT CAST(timezone('UTC', createdAt) AS DATE) AS day, COUNT(*)::BIGINT AS count FROM tms_task
WHERE status.category = 'Todo' AND createdAt >= {_LAST_30[0]} AND createdAt < {_LAST_30[1]}
GROUP BY 1
"""

DONE_TASKS_PER_UPDATE_DAY_SQL = f"""
SELECT CAST(timezone('UTC', updatedAt) AS DATE) AS day, COUNT(*)::BIGINT AS count FROM tms_task
WHERE status.category = 'Done' AND updatedAt >= {_LAST_30[0]} AND updatedAt < {_LAST_30[1]}
GROUP BY 1
"""

_STAGE_CTES = """
kept AS (SELECT * FROM tms_task WHERE origin = 'myjirasrc'),
e AS (SELECT id, unnest(statusChangelog) AS e, generate_subscripts(statusChangelog, 1) AS pos FROM kept),
d AS (SELECT id, e.status.category AS cat, e.status.detail AS det,
             LEAD(e.changedAt, 1, 1767225600000) OVER (PARTITION BY id ORDER BY e.changedAt NULLS LAST, pos)
               - e.changedAt AS dur
      FROM e),
measured AS (SELECT id, cat, det, CAST(SUM(dur) AS BIGINT) AS s FROM d GROUP BY 1, 2, 3),
stages AS (SELECT DISTINCT cat, det FROM d),
zero AS (SELECT k.id, st.cat, st.det, CAST(0 AS BIGINT) AS s
         FROM kept k CROSS JOIN stages st
         WHERE lower(k.status.category) = 'done'
           AND NOT EXISTS (SELECT 1 FROM d x WHERE x.id = k.id AND x.cat = st.cat AND x.det = st.det)),
rows_ AS (SELECT * FROM measured UNION SELECT * FROM zero),
detail AS (
  SELECT DISTINCT k.id, k.uid, k.name, k.createdAt AS created_at, k.status.category AS current_status_category,
         k.statusChangedAt AS current_status_changed_at, r.cat AS status_stage_category,
         r.det AS status_stage_detail, r.s AS status_stage_duration
  FROM rows_ r JOIN kept k ON k.id = r.id)
"""

TASK_STAGE_MILLISECONDS_SQL = "WITH " + _STAGE_CTES + "SELECT * FROM detail"

TASK_STAGE_DAY_BANDS_SQL = "WITH " + _STAGE_CTES + """,
banded AS (
  SELECT *, CASE WHEN status_stage_duration * 1.15e-8 < 2 THEN '0-1'
                 WHEN status_stage_duration * 1.15e-8 < 5 THEN '2-4'
                 WHEN status_stage_duration * 1.15e-8 < 9 THEN '5-8'
                 WHEN status_stage_duration * 1.15e-8 < 13 THEN '9-12'
                 ELSE 'over 12' END AS band
  FROM detail WHERE status_stage_category IS DISTINCT FROM 'Done')
SELECT status_stage_category, status_stage_detail, band, COUNT(DISTINCT id)::BIGINT AS count
FROM banded GROUP BY 1, 2, 3
"""

TASKS_PER_CREATOR_MONTH_SQL = """
WITH c AS (
  SELECT CAST(month(timezone('UTC', createdAt)) AS INTEGER) AS month,
         CAST(year(timezone('UTC', createdAt)) AS INTEGER) AS year,
         creator AS creator_identity_id, COUNT(DISTINCT id) AS n
  FROM tms_task GROUP BY 1, 2, 3)
SELECT month, year, creator_identity_id, n::BIGINT AS num_tasks_created,
       CAST(RANK() OVER (PARTITION BY month, year ORDER BY n DESC) AS INTEGER) AS rank
FROM c
"""

TASKS_WITH_TEAM_ALPHA_SQL = """
SELECT id, uid, status.category AS statusCategory FROM tms_task
WHERE json_valid(additionalFields) AND json_type(additionalFields) = 'OBJECT'
  AND json_type(additionalFields, '$.team') = 'VARCHAR'
  AND json_extract_string(additionalFields, '$.team') = 'Alpha'
"""

SPRINT_COMMITMENT_SQL = """
WITH t AS (SELECT sprint, SUM(CASE WHEN status.category = 'Done' THEN points END) AS done, COUNT(*) AS n
           FROM tms_task WHERE sprint IS NOT NULL GROUP BY 1)
SELECT s.id, s.name, CAST(s.plannedPoints AS DOUBLE) AS plannedPoints,
       CAST(s.completedPoints AS DOUBLE) AS completedPoints,
       ROUND(COALESCE(CAST(t.done AS DOUBLE), 0.0), 9) AS done_points, COALESCE(t.n, 0)::BIGINT AS tasks
FROM tms_sprint s LEFT JOIN t ON t.sprint = s.id
"""
