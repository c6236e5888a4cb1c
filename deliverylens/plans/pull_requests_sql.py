"""Reference SQL (DuckDB dialect) for the pull-request jobs at the default report date.

``as_of`` is 2026-01-01T00:00:00Z, so "the last 30 days" is
[2025-12-02, 2026-01-02). Tables are views named after the canonical tables.
"""

_MERGED = ("mergedAt >= TIMESTAMPTZ '2025-12-02 00:00:00+00' "
           "AND mergedAt < TIMESTAMPTZ '2026-01-02 00:00:00+00'")

ALL_PRS_COUNT_SQL = "SELECT COUNT(*)::BIGINT AS count FROM vcs_pull_request"

RECENT_MERGES_COUNT_SQL = f"SELECT COUNT(*)::BIGINT AS count FROM vcs_pull_request WHERE {_MERGED}"

RECENT_MERGES_PER_AUTHOR_SQL = f"""
SELECT CASE WHEN strpos(author, '|') > 0 THEN substr(author, strpos(author, '|') + 1)
            WHEN author IS NOT NULL THEN '' END AS uid,
       COUNT(*)::BIGINT AS count
FROM vcs_pull_request WHERE {_MERGED} GROUP BY 1
"""

RECENT_MERGES_PER_REPO_WEEK_SQL = f"""
WITH m AS (SELECT regexp_extract(repository, '[^|]*$') AS name,
                  CAST(timezone('UTC', mergedAt) AS DATE) AS d
           FROM vcs_pull_request WHERE {_MERGED})
SELECT name, d - CAST(dayofweek(d) AS INTEGER) AS week, COUNT(*)::BIGINT AS count FROM m GROUP BY 1, 2
"""

MEAN_REVIEWS_PER_REVIEWED_MERGE_SQL = f"""
WITH r AS (SELECT pullRequest, COUNT(*) AS n FROM vcs_pull_request_review GROUP BY 1)
SELECT ROUND(AVG(r.n), 9) AS avg FROM vcs_pull_request p JOIN r ON r.pullRequest = p.id WHERE p.{_MERGED}
"""

MEAN_CYCLE_TIME_TEXT_SQL = """
WITH m AS (SELECT AVG(epoch_us(mergedAt) - epoch_us(createdAt)) AS us
           FROM vcs_pull_request
           WHERE mergedAt >= TIMESTAMPTZ '2025-12-02 00:00:00+00' AND createdAt IS NOT NULL),
r AS (SELECT CAST(ROUND(us) AS BIGINT) // 60000000 * 60 AS x, CAST(ROUND((CAST(ROUND(us) AS BIGINT) % 60000000) / 1000000.0) AS BIGINT) AS se FROM m),
p AS (SELECT x, x // 31104000 AS y, (x % 31104000) // 2592000 AS mo, (x % 2592000) // 86400 AS d,
             (x % 86400) // 3600 AS h, (x % 3600) // 60 AS mi, se FROM r)
SELECT CASE WHEN x IS NULL THEN '' ELSE concat_ws(' ',
  CASE WHEN y <> 0 THEN y || ' years' END, CASE WHEN mo <> 0 THEN mo || ' months' END,
  CASE WHEN d <> 0 THEN d || ' days' END, CASE WHEN h <> 0 THEN h || ' hours' END,
  CASE WHEN mi <> 0 THEN mi || ' minutes' END, CASE WHEN se <> 0 THEN se || ' seconds' END) END AS timeparts
FROM p
"""

FIRST_REVIEW_LATENCY_PER_REPO_SQL = """
WITH f AS (SELECT pullRequest, MIN(submittedAt) AS first FROM vcs_pull_request_review
           WHERE submittedAt IS NOT NULL GROUP BY 1),
l AS (SELECT p.repository, (epoch_us(f.first) - epoch_us(p.createdAt)) / 1000000.0 AS s
      FROM vcs_pull_request p JOIN f ON f.pullRequest = p.id WHERE p.createdAt IS NOT NULL)
SELECT repository, COUNT(*)::BIGINT AS prs, ROUND(AVG(s), 9) AS mean_seconds, ROUND(MAX(s), 9) AS max_seconds
FROM l GROUP BY 1
"""

PRS_WITH_NESTED_REVIEWS_SQL = """
WITH r AS (
  SELECT pullRequest,
         list({'id': id, 'stateCategory': state.category, 'submittedAt': submittedAt}
              ORDER BY submittedAt NULLS LAST, id) AS reviews
  FROM vcs_pull_request_review WHERE pullRequest IS NOT NULL GROUP BY 1)
SELECT p.id, p.title, COALESCE(r.reviews, []) AS reviews, CAST(len(COALESCE(r.reviews, [])) AS INTEGER) AS review_count
FROM vcs_pull_request p LEFT JOIN r ON r.pullRequest = p.id
"""

TOP_FIVE_REVIEWERS_PER_MONTH_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', timezone('UTC', submittedAt)) AS DATE) AS month, reviewer, COUNT(*)::BIGINT AS reviews
  FROM vcs_pull_request_review WHERE reviewer IS NOT NULL AND submittedAt IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY reviews DESC, reviewer) AS INTEGER) AS rank FROM c)
SELECT month, rank, reviewer, reviews FROM r WHERE rank <= 5
"""
