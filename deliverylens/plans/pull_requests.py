"""Pull-request dashboard and read jobs.

"Last 30 days" is ``[today-30, today+1)`` on ``mergedAt``, with ``today`` the
UTC date of ``as_of``. Reviews are aggregated per pull request before they
meet the pull requests, so a pull request with many reviews is combined
map-side instead of being shuffled row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.functions.common import report_double
from deliverylens.functions.keys import after_first_separator, after_last_separator
from deliverylens.functions.timefn import (
    humanize_seconds, in_range, last_days_window, month_start, parse_instant, report_as_of, seconds_between,
    sunday_week, utc_midnight,
)
from deliverylens.sources.tables import read_tables


def merged_recently(t: dict, as_of) -> DataFrame:
    return t["vcs_pull_request"].filter(in_range("mergedAt", last_days_window(as_of, 30)))


def total_prs(t: dict) -> DataFrame:
    """All pull requests, stubs included."""
    return t["vcs_pull_request"].agg(F.count(F.lit(1)).alias("count"))


def prs_merged(t: dict, as_of) -> DataFrame:
    """Pull requests merged in the last 30 days."""
    return merged_recently(t, as_of).agg(F.count(F.lit(1)).alias("count"))


def prs_merged_by_author(t: dict, as_of) -> DataFrame:
    """Recent merges per author uid; equal uids from two sources merge."""
    return (merged_recently(t, as_of).groupBy(after_first_separator("author").alias("uid"))
            .agg(F.count(F.lit(1)).alias("count")))


def prs_by_repo_week(t: dict, as_of) -> DataFrame:
    """Recent merges per repository name and Sunday week of mergedAt."""
    return (merged_recently(t, as_of)
            .groupBy(after_last_separator("repository").alias("name"), sunday_week("mergedAt").alias("week"))
            .agg(F.count(F.lit(1)).alias("count")))


def _reviews_per_pr(t: dict) -> DataFrame:
    return (t["vcs_pull_request_review"].filter(F.col("pullRequest").isNotNull())
            .groupBy(F.col("pullRequest").alias("id")).agg(F.count(F.lit(1)).alias("reviews")))


def pr_avg_reviews(t: dict, as_of) -> DataFrame:
    """Mean reviews per reviewed pull request merged in the last 30 days."""
    prs = merged_recently(t, as_of).select("id")
    return prs.join(_reviews_per_pr(t), "id", "inner").agg(report_double(F.avg("reviews")).alias("avg"))


def pr_cycle_time(t: dict, as_of) -> DataFrame:
    """Mean mergedAt - createdAt over merges since today-30, as text parts."""
    today = parse_instant(as_of).date()
    lo = utc_midnight(today - dt.timedelta(days=30))
    prs = t["vcs_pull_request"].filter(in_range("mergedAt", (lo, None)) & F.col("createdAt").isNotNull())
    mean_micros = F.avg(F.unix_micros("mergedAt") - F.unix_micros("createdAt"))
    return prs.agg(humanize_seconds(mean_micros / F.lit(1_000_000.0)).alias("timeparts"))


def pr_first_review_latency(t: dict) -> DataFrame:
    """Seconds from creation to first review, per repository."""
    first = (t["vcs_pull_request_review"].filter(F.col("submittedAt").isNotNull())
             .groupBy(F.col("pullRequest").alias("id")).agg(F.min("submittedAt").alias("first")))
    prs = t["vcs_pull_request"].filter(F.col("createdAt").isNotNull()).select("id", "repository", "createdAt")
    lat = prs.join(first, "id", "inner").withColumn("latency", seconds_between("createdAt", "first"))
    return lat.groupBy("repository").agg(F.count(F.lit(1)).alias("prs"),
                                         report_double(F.avg("latency")).alias("mean_seconds"),
                                         report_double(F.max("latency")).alias("max_seconds"))


def pull_requests_with_reviews(t: dict) -> DataFrame:
    """Pull requests with their reviews nested as a sorted list.

    Reviews sort by submittedAt ascending with NULLs last, then review id.
    A pull request without reviews gets an empty list.
    """
    review = F.struct(F.col("submittedAt").isNull().alias("k"), F.col("submittedAt").alias("t"),
                      F.col("id").alias("id"), F.col("state.category").alias("c"))
    nested = (t["vcs_pull_request_review"].filter(F.col("pullRequest").isNotNull())
              .groupBy(F.col("pullRequest").alias("pr")).agg(F.collect_list(review).alias("r")))
    shaped = F.transform(F.sort_array(F.col("r")),
                         lambda x: F.struct(x["id"].alias("id"), x["c"].alias("stateCategory"),
                                            x["t"].alias("submittedAt")))
    prs = t["vcs_pull_request"].select("id", "title")
    empty = F.array().cast("array<struct<id:string,stateCategory:string,submittedAt:timestamp>>")
    out = prs.join(nested, prs["id"] == nested["pr"], "left")
    reviews = F.coalesce(shaped, empty)
    return out.select("id", "title", reviews.alias("reviews"), F.size(reviews).cast("int").alias("review_count"))


def approx_weekly_active_authors(t: dict, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per Sunday week of createdAt.

    HyperLogLog++ sketches merge map-side, so memory per week is fixed no
    matter how many pull requests a week holds.
    """
    return (t["vcs_pull_request"].filter(F.col("author").isNotNull() & F.col("createdAt").isNotNull())
            .groupBy(sunday_week("createdAt").alias("week"))
            .agg(F.approx_count_distinct("author", relative_sd).cast("double").alias("authors")))


# ---- jobs over a folder of tables -------------------------------------------

def _prs(spark, root, *extra):
    return read_tables(spark, root, "vcs_pull_request", *extra)


def run_total_prs(spark: SparkSession, root: str):
    return total_prs(_prs(spark, root))


def run_prs_merged(spark: SparkSession, root: str, as_of=None):
    return prs_merged(_prs(spark, root), report_as_of(spark, as_of))


def run_prs_merged_by_author(spark: SparkSession, root: str, as_of=None):
    return prs_merged_by_author(_prs(spark, root), report_as_of(spark, as_of))


def run_prs_by_repo_week(spark: SparkSession, root: str, as_of=None):
    return prs_by_repo_week(_prs(spark, root), report_as_of(spark, as_of))


def run_pr_avg_reviews(spark: SparkSession, root: str, as_of=None):
    return pr_avg_reviews(_prs(spark, root, "vcs_pull_request_review"), report_as_of(spark, as_of))


def run_pr_cycle_time(spark: SparkSession, root: str, as_of=None):
    return pr_cycle_time(_prs(spark, root), report_as_of(spark, as_of))


def run_pr_first_review_latency(spark: SparkSession, root: str):
    return pr_first_review_latency(_prs(spark, root, "vcs_pull_request_review"))


def run_pull_requests_with_reviews(spark: SparkSession, root: str):
    return pull_requests_with_reviews(_prs(spark, root, "vcs_pull_request_review"))


def run_approx_weekly_active_authors(spark: SparkSession, root: str):
    return approx_weekly_active_authors(_prs(spark, root))


def top_reviewers_per_month(t: dict, k: int = 5) -> DataFrame:
    """The k reviewers with the most reviews in each UTC calendar month.

    Reviews are counted per (month, reviewer) first, so the ranking window
    only sees one row per reviewer and month; ties go to the reviewer name
    in ascending order. The limit per month is the feature (a top-k card).
    """
    counts = (t["vcs_pull_request_review"].filter(F.col("reviewer").isNotNull() & F.col("submittedAt").isNotNull())
              .groupBy(month_start("submittedAt").alias("month"), "reviewer").agg(F.count(F.lit(1)).alias("reviews")))
    w = Window.partitionBy("month").orderBy(F.desc("reviews"), F.asc("reviewer"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("month", "rank", "reviewer", "reviews"))


def run_top_reviewers_per_month(spark: SparkSession, root: str, k: int = 5):
    return top_reviewers_per_month(_prs(spark, root, "vcs_pull_request_review"), k)
