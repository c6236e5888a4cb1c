"""Reads of any canonical table, as a data API answers them.

The defaults are two common questions about tasks; every part can be given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deliverylens.operators.related import Tables, read_rows

#: Open tasks that are large or urgent and not tracked on GitHub.
OPEN_AND_HEAVY = {
    "status.category": {"_in": ["Todo", "InProgress"]},
    "_or": [{"points": {"_gte": 5}}, {"priority": {"_ilike": "high%"}}],
    "_not": {"source": {"_eq": "GitHub"}},
}
#: Tasks of epics in progress, outside closed sprints and without subtasks that are still to do.
OF_ACTIVE_EPICS = {
    "epic": {"status.category": {"_eq": "InProgress"}},
    "_and": [{"_not": {"sprint": {"state.category": {"_eq": "Closed"}}}},
             {"_not": {"tms_task_by_parent": {"status.category": {"_eq": "Todo"}}}}],
}
WITH_ASSIGNEES = {
    "id": "id", "name": "name", "epic_name": "epic.name", "sprint_name": "sprint.name",
    "assignees": {"tms_task_assignment_by_task": ["id", "assignee"]},
}


def run_filtered_read(spark: SparkSession, root: str, table: str = "tms_task", where: dict | None = None,
                      columns: list | dict | None = None, order_by: list[str] | None = None, limit: int | None = None,
                      offset: int = 0) -> DataFrame:
    """Rows of a table through a nested filter; by default open tasks that are large or urgent."""
    if table == "tms_task" and where is None:
        where, columns = OPEN_AND_HEAVY, columns or ["id", "name", "priority", "points", "source", "createdAt"]
    return read_rows(Tables(spark, root), table, where, columns, order_by, limit, offset)


def run_related_read(spark: SparkSession, root: str, table: str = "tms_task", where: dict | None = None,
                     columns: list | dict | None = None, order_by: list[str] | None = None, limit: int | None = None,
                     offset: int = 0) -> DataFrame:
    """Rows through filters on related rows; by default tasks of active epics, with their assignees nested."""
    if table == "tms_task" and where is None:
        where, columns = OF_ACTIVE_EPICS, columns or WITH_ASSIGNEES
    return read_rows(Tables(spark, root), table, where, columns, order_by, limit, offset)
