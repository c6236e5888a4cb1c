"""Reference SQL (DuckDB dialect) for the epic and sprint jobs at their defaults.

Overview jobs keep epics whose status detail is 'In Progress'; no epic-name
or sprint-end filter is set. Tables are views named after the canonical
tables.
"""

_EPIC_TASKS = """
et AS (SELECT t.*, COALESCE(CAST(t.points AS DOUBLE), 1.0) AS pts, e.name AS epic_name,
              e.status.detail AS epic_status
       FROM tms_task t JOIN tms_epic e ON e.id = t.epic
       WHERE t.source = 'Jira' AND t.type.detail IS DISTINCT FROM 'Epic')
"""
_OVERVIEW = "WITH " + _EPIC_TASKS + ", ov AS (SELECT * FROM et WHERE epic_status = 'In Progress')\n"
_WEEK = "CAST(timezone('UTC', {c}) AS DATE) - CAST(dayofweek(CAST(timezone('UTC', {c}) AS DATE)) AS INTEGER)"

POINTS_PER_EPIC_AND_STATUS_SQL = _OVERVIEW + """
SELECT epic_name AS epic, status.detail AS statusDetail, ROUND(SUM(pts), 9) AS sum FROM ov GROUP BY 1, 2
"""

ASSIGNEES_PER_EPIC_WEEK_SQL = _OVERVIEW + f"""
SELECT ov.epic_name AS epic, {_WEEK.format(c='a.assignedAt')} AS week, COUNT(DISTINCT a.assignee)::BIGINT AS count
FROM ov LEFT JOIN tms_task_assignment a ON a.task = ov.id GROUP BY 1, 2
"""

EPICS_LIST_SQL = """
SELECT e.uid, e.name, e.status.detail AS statusDetail, t.statusChangedAt
FROM tms_epic e LEFT JOIN tms_task t ON t.uid = e.uid
WHERE e.source = 'Jira' AND e.name IS NOT NULL AND e.name <> '' AND e.status.detail = 'In Progress'
"""

COMPLETION_PER_EPIC_SQL = _OVERVIEW + """
SELECT epic_name AS epic,
       ROUND(SUM(CASE WHEN status.category = 'Done' THEN pts ELSE 0 END) / NULLIF(SUM(pts), 0), 9) AS Completion
FROM ov GROUP BY 1
"""

ASSIGNMENTS_PER_EPIC_USER_SQL = _OVERVIEW + """
, u AS (SELECT ov.epic_name AS epic,
               CASE WHEN strpos(a.assignee, '|') > 0 THEN substr(a.assignee, strpos(a.assignee, '|') + 1)
                    WHEN a.assignee IS NOT NULL THEN '' END AS "user"
        FROM ov JOIN tms_task_assignment a ON a.task = ov.id)
SELECT epic, "user", COUNT(*)::BIGINT AS count FROM u WHERE "user" IS NOT NULL AND "user" <> '' GROUP BY 1, 2
"""

DONE_POINTS_PER_EPIC_WEEK_SQL = _OVERVIEW + f"""
SELECT epic_name AS epic, {_WEEK.format(c='statusChangedAt')} AS week, ROUND(SUM(pts), 9) AS sum
FROM ov WHERE status.category = 'Done' GROUP BY 1, 2
"""

ALL_EPICS_COMPLETION_SQL = "WITH " + _EPIC_TASKS + """
SELECT ROUND(SUM(CASE WHEN status.category = 'Done' THEN pts ELSE 0 END) / NULLIF(SUM(pts), 0), 9) AS Completion
FROM et
"""

EPIC_DETAIL_SQL = """
SELECT e.uid, e.name, e.status.detail AS statusDetail, t.statusChangedAt, e.description
FROM tms_epic e LEFT JOIN tms_task t ON t.uid = e.uid
WHERE e.source = 'Jira' AND e.name IS NOT NULL AND e.name <> ''
"""

ALL_EPICS_POINTS_PER_STATUS_SQL = "WITH " + _EPIC_TASKS + """
SELECT status.detail AS statusDetail, ROUND(SUM(pts), 9) AS sum FROM et GROUP BY 1
"""

ALL_EPICS_RUNNING_DONE_POINTS_SQL = "WITH " + _EPIC_TASKS + f"""
, w AS (SELECT {_WEEK.format(c='statusChangedAt')} AS week, SUM(pts) AS s FROM et
        WHERE status.category = 'Done' AND statusChangedAt IS NOT NULL GROUP BY 1)
SELECT week, ROUND(SUM(s) OVER (ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 9) AS sum FROM w
"""

ALL_EPICS_RUNNING_SCOPE_SQL = "WITH " + _EPIC_TASKS + f"""
, w AS (SELECT {_WEEK.format(c='createdAt')} AS week, SUM(pts) AS s FROM et WHERE createdAt IS NOT NULL GROUP BY 1)
SELECT week, ROUND(SUM(s) OVER (ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 9) AS sum FROM w
"""

ALL_EPICS_ASSIGNEES_PER_WEEK_SQL = "WITH " + _EPIC_TASKS + f"""
SELECT {_WEEK.format(c='a.assignedAt')} AS week, COUNT(DISTINCT a.assignee)::BIGINT AS count
FROM et LEFT JOIN tms_task_assignment a ON a.task = et.id GROUP BY 1
"""

ALL_EPICS_POINTS_PER_TYPE_SQL = "WITH " + _EPIC_TASKS + """
SELECT type.detail AS typeDetail, ROUND(SUM(pts), 9) AS sum FROM et GROUP BY 1
"""

_SPRINT_DONE = """
d AS (SELECT t.*, s.name AS sprint_name, CAST(timezone('UTC', s.endedAt) AS DATE) AS end_day
      FROM tms_task t JOIN tms_sprint s ON s.id = t.sprint
      WHERE t.status.category = 'Done')
"""

SPRINT_POINTS_SQL = "WITH " + _SPRINT_DONE + """
SELECT sprint_name AS sprint, end_day, ROUND(SUM(CAST(points AS DOUBLE)), 9) AS sum
FROM d WHERE source = 'Jira' GROUP BY 1, 2
"""

SPRINT_ASSIGNEES_SQL = "WITH " + _SPRINT_DONE + """
SELECT d.sprint_name AS sprint, d.end_day, COUNT(DISTINCT a.assignee)::BIGINT AS count
FROM d LEFT JOIN tms_task_assignment a ON a.task = d.id WHERE d.source = 'Jira' GROUP BY 1, 2
"""

SPRINT_POINTS_PER_EPIC_SQL = "WITH " + _SPRINT_DONE + """
SELECT d.sprint_name AS sprint, e.name AS epic, d.end_day, ROUND(SUM(CAST(d.points AS DOUBLE)), 9) AS sum
FROM d LEFT JOIN tms_epic e ON e.id = d.epic GROUP BY 1, 2, 3
"""

TOP_THREE_ASSIGNEES_SQL = "WITH " + _EPIC_TASKS + """
, u AS (SELECT CASE WHEN strpos(a.assignee, '|') > 0 THEN substr(a.assignee, strpos(a.assignee, '|') + 1)
                    WHEN a.assignee IS NOT NULL THEN '' END AS "user"
        FROM et JOIN tms_task_assignment a ON a.task = et.id)
SELECT "user", COUNT(*)::BIGINT AS count FROM u WHERE "user" IS NOT NULL AND "user" <> ''
GROUP BY 1 ORDER BY count DESC, "user" LIMIT 3
"""
