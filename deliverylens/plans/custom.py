"""User-defined metrics: parameterised Spark SQL over the canonical tables.

A metric is SQL text. Tables are referenced as ``{table_name}`` and bound
to DataFrames (no session-wide views are created), named parameters are
``:name`` markers bound from ``args``, and a metric can read another
metric's result by naming it the same way. Spark plans the whole stack as
one query, so filters still reach the Parquet scans.

Metrics can call the functions in ``SQL_FUNCTIONS``, which build and take apart
row ids as the library does.
"""

from __future__ import annotations

import re
from graphlib import CycleError, TopologicalSorter
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from deliverylens.functions.keys import KEY_SEPARATOR
from deliverylens.sources.tables import read_tables

# Signature and body of each function; Spark puts the body in place of the call.
SQL_FUNCTIONS = {
    "pkey(parts ARRAY<STRING>)": f"array_join(parts, '{KEY_SEPARATOR}', '')",
    "after_first_separator(id STRING)":
        f"CASE WHEN instr(id, '{KEY_SEPARATOR}') > 0 THEN substr(id, instr(id, '{KEY_SEPARATOR}') + 1) WHEN id IS NOT NULL THEN '' END",
    "after_last_separator(id STRING)": f"substring_index(id, '{KEY_SEPARATOR}', -1)",
    "epoch_key_part(time TIMESTAMP)": "CAST(unix_millis(time) AS STRING)",
}


def register_functions(spark: SparkSession) -> None:
    """Make the key functions known to the SQL of this session."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING RETURN {body}")


def names_read(sql: str) -> set[str]:
    """Names of the tables and metrics that a metric refers to in braces."""
    return {re.split(r"[.\[]", field)[0] for _, field, _, _ in Formatter().parse(sql) if field}


def reading_order(sql: str, tables: dict[str, DataFrame], metrics: dict[str, str]) -> list[str]:
    """The metrics that ``sql`` needs, directly or through others, each after those it reads.

    A metric hides a table of the same name, except from itself. Raises
    ValueError for an unknown name and for metrics that read each other in a circle.
    """
    reads, todo = {}, names_read(sql) & metrics.keys()
    unknown = names_read(sql) - metrics.keys() - tables.keys()
    while todo:
        name = todo.pop()
        found = names_read(metrics[name])
        unknown |= found - metrics.keys() - tables.keys()
        reads[name] = {n for n in found & metrics.keys() if n != name or n not in tables}
        todo |= reads[name] - reads.keys()
    if unknown:
        raise ValueError(f"no table or metric is named {', '.join(sorted(unknown))}")
    try:
        return list(TopologicalSorter(reads).static_order())
    except CycleError as error:
        raise ValueError(f"metrics read each other in a circle: {' -> '.join(error.args[1])}") from None


def custom_metric(spark: SparkSession, sql: str, tables: dict[str, DataFrame], args: dict | None = None,
                  metrics: dict[str, str] | None = None) -> DataFrame:
    """Run ``sql`` with ``tables`` bound; ``metrics`` are other metrics it may read, by name and in any order."""
    register_functions(spark)
    bound = dict(tables)
    for name in reading_order(sql, tables, metrics or {}):
        bound[name] = spark.sql(metrics[name], args or None, **bound)
    return spark.sql(sql, args or None, **bound)


# An example metric stack: weekly builds per pipeline name, then the pipelines
# whose mean weekly build count reaches a parameter, beside their merged pull
# requests and done tasks.
WEEKLY_BUILDS_METRIC = """
SELECT p.name AS pipeline_name, date_trunc('week', b.createdAt) AS week, count(*) AS builds,
       avg(CASE WHEN b.status.category = 'Success' THEN 1.0 ELSE 0.0 END) AS success_share
FROM {cicd_build} b JOIN {cicd_pipeline} p ON b.pipeline = p.id
WHERE b.createdAt IS NOT NULL
GROUP BY p.name, date_trunc('week', b.createdAt)
"""

BUSY_PIPELINES_METRIC = """
SELECT w.pipeline_name, round(avg(w.builds), 6) AS mean_weekly_builds,
       round(avg(w.success_share), 6) AS mean_success_share,
       (SELECT count(*) FROM {vcs_pull_request} pr WHERE pr.mergedAt IS NOT NULL) AS merged_prs,
       (SELECT count(*) FROM {tms_task} t WHERE t.status.category = 'Done') AS done_tasks
FROM {weekly_builds} w
GROUP BY w.pipeline_name
HAVING avg(w.builds) >= :min_weekly_builds
"""


def run_custom_metric(spark: SparkSession, root: str, min_weekly_builds: float = 1.0) -> DataFrame:
    tables = read_tables(spark, root, "cicd_build", "cicd_pipeline", "vcs_pull_request", "tms_task")
    return custom_metric(spark, BUSY_PIPELINES_METRIC, tables, {"min_weekly_builds": min_weekly_builds},
                         {"weekly_builds": WEEKLY_BUILDS_METRIC})
