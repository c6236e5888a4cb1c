"""DuckDB statements of the flow metrics, for comparison in tests."""

from deliverylens.plans.delivery_sql import CD_DEPLOYMENTS_SQL

DEPLOYMENTS_REWORKED_WITHIN_A_DAY_SQL = f"""
WITH d AS (SELECT * FROM ({CD_DEPLOYMENTS_SQL})
           WHERE envCategory = 'Prod' AND statusCategory = 'Success' AND startedAt IS NOT NULL),
r AS (SELECT application, EXISTS (SELECT 1 FROM d AS n WHERE n.application = d.application AND n.startedAt > d.startedAt
                                  AND n.startedAt <= d.startedAt + INTERVAL 24 HOUR) AS again FROM d)
SELECT application, COUNT(*) AS deployments, CAST(COUNT(*) FILTER (WHERE again) AS BIGINT) AS reworked,
       COUNT(*) FILTER (WHERE again) / COUNT(*) AS rate
FROM r GROUP BY application
"""

FIRST_REVIEWS_PER_REVIEWER_MONTH_SQL = """
WITH f AS (SELECT pullRequest, reviewer, MIN(submittedAt) AS first FROM vcs_pull_request_review
           WHERE reviewer IS NOT NULL AND submittedAt IS NOT NULL GROUP BY ALL),
s AS (SELECT CAST(date_trunc('month', first) AS DATE) AS month, reviewer,
             (epoch_us(first) - epoch_us(createdAt)) / 1000000.0 AS seconds
      FROM f JOIN vcs_pull_request AS p ON p.id = f.pullRequest WHERE createdAt IS NOT NULL)
SELECT month, reviewer, COUNT(*) AS prs, AVG(seconds) AS mean_seconds, MAX(seconds) AS max_seconds FROM s GROUP BY ALL
"""

TASKS_PER_CATEGORY_AND_DAY_SQL = """
WITH t AS (SELECT row_number() OVER () AS task, statusChangelog AS log FROM tms_task),
e AS (SELECT task, unnest(log) AS entry, generate_subscripts(log, 1) AS place FROM t),
c AS (SELECT task, entry.status.category AS category, entry.changedAt AS moved, place FROM e WHERE entry.changedAt IS NOT NULL),
d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)),
l AS (SELECT day, task, arg_max({'c': category}, (moved, place)) AS last
      FROM d JOIN c ON c.moved < (epoch_ms(CAST(day AS TIMESTAMP)) + 86400000) GROUP BY day, task)
SELECT day, last.c AS category, COUNT(*) AS tasks FROM l GROUP BY ALL
"""
