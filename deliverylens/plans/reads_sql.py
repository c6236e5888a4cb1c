"""Results of the default reads as DuckDB SQL."""

OPEN_AND_HEAVY_TASKS_SQL = """
SELECT id, name, priority, points, source, createdAt FROM tms_task
WHERE status.category IN ('Todo', 'InProgress') AND (points >= 5 OR priority ILIKE 'high%') AND NOT (source = 'GitHub')
"""

TASKS_OF_ACTIVE_EPICS_SQL = """
SELECT t.id, t.name, (SELECT max(e.name) FROM tms_epic e WHERE e.id = t.epic) AS epic_name,
       (SELECT max(s.name) FROM tms_sprint s WHERE s.id = t.sprint) AS sprint_name,
       coalesce((SELECT list({'id': a.id, 'assignee': a.assignee} ORDER BY a.id, a.assignee NULLS FIRST)
                 FROM tms_task_assignment a WHERE a.task = t.id), []) AS assignees
FROM tms_task t
WHERE EXISTS (SELECT 1 FROM tms_epic e WHERE e.id = t.epic AND e.status.category = 'InProgress')
  AND NOT EXISTS (SELECT 1 FROM tms_sprint s WHERE s.id = t.sprint AND s.state.category = 'Closed')
  AND NOT EXISTS (SELECT 1 FROM tms_task c WHERE c.parent = t.id AND c.status.category = 'Todo')
"""
