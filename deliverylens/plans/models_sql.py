"""Reference SQL (DuckDB dialect) for the transform models and the store upgrade."""

from deliverylens.catalog import GENERATED_COLUMNS, STORE_SCHEMA
from deliverylens.plans.store_sql import DEPLOYMENTS_FROM_DEPLOY_BUILDS_SQL, INCIDENTS_FROM_INCIDENT_TASKS_SQL
from deliverylens.plans.tasks_sql import TASKS_PER_CREATOR_MONTH_SQL

TRANSFORM_MODEL_ROWS_SQL = f"""
SELECT 'deployment' AS model, COUNT(*) AS row_count, 0::BIGINT AS failed_rows FROM ({DEPLOYMENTS_FROM_DEPLOY_BUILDS_SQL})
UNION ALL
SELECT 'incident', COUNT(*), 0 FROM ({INCIDENTS_FROM_INCIDENT_TASKS_SQL})
UNION ALL
SELECT 'task_creators', COUNT(*), COUNT(*) FILTER (
         month IS NULL OR year IS NULL OR creator_identity_id IS NULL OR num_tasks_created IS NULL OR rank IS NULL)
FROM ({TASKS_PER_CREATOR_MONTH_SQL})
"""

GENERATED_COLUMN_FILL_SQL = "\nUNION ALL".join(
    f"\nSELECT '{table}' AS table_name, '{name}' AS column_name, COUNT(*) AS row_count, COUNT({value}) AS filled, "
    f"COUNT(DISTINCT {value}) AS distinct_values FROM {table}"
    for table in STORE_SCHEMA
    for name, value in [("id", "id")] + [(c, f"{struct}.{field}") for c, struct, field in GENERATED_COLUMNS.get(table, [])])
