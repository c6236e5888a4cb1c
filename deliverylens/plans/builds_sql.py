"""Reference SQL (DuckDB dialect) for the builds jobs at their default parameters.

Each constant states what the matching job in ``builds`` returns when run
with the default report date (``as_of`` 2026-01-01T00:00:00Z, so the last
30 days are [2025-12-02, 2026-01-02)) and no pipeline-name filter. Tables
are views named after the canonical tables. Used by the tests as an
independent statement of each result.
"""

_WINDOW = ("createdAt >= TIMESTAMPTZ '2025-12-02 00:00:00+00' "
           "AND createdAt < TIMESTAMPTZ '2026-01-02 00:00:00+00'")

BUILDS_PER_PIPELINE_NAME_SQL = f"""
SELECT p.name AS name, COUNT(*)::BIGINT AS count
FROM cicd_build b LEFT JOIN cicd_pipeline p ON b.pipeline = p.id
WHERE b.{_WINDOW}
GROUP BY p.name
"""

BUILDS_PER_STATUS_SQL = f"""
SELECT b.status.category AS statusCategory, COUNT(*)::BIGINT AS count
FROM cicd_build b
WHERE b.{_WINDOW}
GROUP BY 1
"""

MEAN_BUILD_MINUTES_SQL = f"""
SELECT ROUND(AVG((epoch_us(b.endedAt) - epoch_us(b.startedAt)) / 60000000.0), 9) AS minutes
FROM cicd_build b JOIN cicd_pipeline p ON b.pipeline = p.id
WHERE b.createdAt IS NOT NULL AND b.{_WINDOW}
"""

MEAN_BUILD_MINUTES_BY_PIPELINE_MONDAY_WEEK_SQL = f"""
WITH b AS (
  SELECT p.name AS name,
         CAST(timezone('UTC', b.createdAt) AS DATE) AS d,
         (epoch_us(b.endedAt) - epoch_us(b.startedAt)) / 60000000.0 AS m
  FROM cicd_build b JOIN cicd_pipeline p ON b.pipeline = p.id
  WHERE b.createdAt IS NOT NULL AND b.{_WINDOW})
SELECT ROUND(AVG(m), 9) AS build_time, name, CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS week
FROM b GROUP BY 2, 3
"""

UNSUCCESSFUL_BUILDS_PER_PIPELINE_NAME_SQL = f"""
SELECT p.name AS name, COUNT(*)::BIGINT AS count
FROM cicd_build b LEFT JOIN cicd_pipeline p ON b.pipeline = p.id
WHERE b.{_WINDOW} AND (b.status.category IS NULL OR b.status.category <> 'Success')
GROUP BY p.name
"""

MEAN_STEPS_PER_BUILD_SQL = f"""
WITH s AS (SELECT build, COUNT(*) AS n FROM cicd_build_step WHERE build IS NOT NULL GROUP BY build)
SELECT ROUND(AVG(COALESCE(s.n, 1)), 9) AS avg
FROM cicd_build b LEFT JOIN s ON s.build = b.id
WHERE b.{_WINDOW}
"""

MEAN_BUILDS_PER_SUNDAY_WEEK_SQL = f"""
WITH w AS (
  SELECT CAST(timezone('UTC', createdAt) AS DATE) AS d FROM cicd_build
  WHERE createdAt IS NOT NULL AND {_WINDOW}),
c AS (SELECT d - CAST(dayofweek(d) AS INTEGER) AS week, COUNT(*) AS n FROM w GROUP BY 1)
SELECT ROUND(AVG(n), 9) AS avg FROM c
"""

BUILD_SUCCESS_SHARE_SQL = f"""
SELECT ROUND(CASE WHEN COUNT(*) = 0 THEN NULL
  ELSE SUM(CASE WHEN status.category = 'Success' THEN 1 ELSE 0 END)::DOUBLE / COUNT(*) END, 9) AS reliability
FROM cicd_build WHERE {_WINDOW}
"""

ALL_BUILDS_COUNT_SQL = "SELECT COUNT(*)::BIGINT AS count FROM cicd_build"

WEEKLY_BUILD_HEALTH_SQL = """
WITH b AS (
  SELECT pipeline, CAST(timezone('UTC', createdAt) AS DATE) AS d,
         CASE WHEN status.category = 'Success' THEN 1 ELSE 0 END AS ok,
         (epoch_us(endedAt) - epoch_us(startedAt)) / 60000000.0 AS m
  FROM cicd_build WHERE createdAt IS NOT NULL)
SELECT pipeline, d - CAST(dayofweek(d) AS INTEGER) AS week, COUNT(*)::BIGINT AS builds,
       ROUND(SUM(ok)::DOUBLE / COUNT(*), 9) AS success_share, ROUND(AVG(m), 9) AS mean_minutes
FROM b GROUP BY 1, 2
"""

BUILD_STATS_PER_PIPELINE_SQL = """
WITH b AS (
  SELECT pipeline, createdAt, (epoch_us(endedAt) - epoch_us(startedAt)) / 1000000.0 AS s
  FROM cicd_build WHERE pipeline IS NOT NULL)
SELECT pipeline, COUNT(*)::BIGINT AS builds, MIN(createdAt) AS first_created, MAX(createdAt) AS last_created,
       ROUND(AVG(s), 9) AS avg_seconds, ROUND(MIN(s), 9) AS min_seconds, ROUND(MAX(s), 9) AS max_seconds,
       ROUND(STDDEV_SAMP(s), 9) AS stddev_seconds
FROM b GROUP BY pipeline
"""

BUILDS_WITH_PIPELINE_COLUMNS_SQL = """
SELECT b.id, b.uid, b.status.category AS statusCategory, b.createdAt,
       p.id AS pipeline_id, p.name AS pipeline_name, p.organization AS pipeline_organization
FROM cicd_build b LEFT JOIN cicd_pipeline p ON b.pipeline = p.id
"""

BUILDS_WITH_FAILED_STEPS_SQL = """
WITH f AS (SELECT build, COUNT(*)::BIGINT AS failed_steps FROM cicd_build_step
           WHERE status.category = 'Failed' GROUP BY build)
SELECT b.id, b.pipeline, b.status.category AS statusCategory, f.failed_steps
FROM cicd_build b JOIN f ON f.build = b.id
"""

BUSIEST_PIPELINE_FIRST_PAGE_SQL = """
WITH busiest AS (SELECT pipeline FROM cicd_build WHERE pipeline IS NOT NULL
                 GROUP BY pipeline ORDER BY COUNT(*) DESC, pipeline LIMIT 1),
ordered AS (
  SELECT ROW_NUMBER() OVER (ORDER BY b.createdAt DESC NULLS FIRST, b.id) AS position, b.id, b.uid, b.createdAt,
         b.status.category AS statusCategory
  FROM cicd_build b JOIN busiest USING (pipeline))
SELECT position::BIGINT AS position, id, uid, createdAt, statusCategory FROM ordered WHERE position <= 50
"""

BUILDS_AT_ONCE_PER_ORGANIZATION_DAY_SQL = """
WITH b AS (SELECT (SELECT max(organization) FROM cicd_pipeline p WHERE p.id = b.pipeline) AS org, startedAt AS s, endedAt AS e
           FROM cicd_build b WHERE endedAt > startedAt),
d AS (SELECT org, s, e, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM b),
c AS (SELECT org, day, greatest(s, day) AS f, least(e, day + INTERVAL 1 DAY) AS t FROM d),
n AS (SELECT x.org, x.day, x.f, count(*) AS running
      FROM (SELECT DISTINCT org, day, f FROM c) x JOIN c y ON x.org IS NOT DISTINCT FROM y.org AND x.day = y.day AND y.f <= x.f AND y.t > x.f
      GROUP BY ALL),
h AS (SELECT org, day, sum(epoch_us(t) - epoch_us(f)) / 3600000000.0 AS hours FROM c GROUP BY ALL)
SELECT n.org AS organization, CAST(n.day AS DATE) AS day, max(running) AS peak, CAST(any_value(hours) AS DOUBLE) AS build_hours
FROM n JOIN h ON n.org IS NOT DISTINCT FROM h.org AND n.day = h.day GROUP BY n.org, n.day
"""
