"""How work flows: from review to deployment, through workflow states, and with coding assistants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverylens.functions.common import report_double, safe_ratio
from deliverylens.functions.keys import pkey
from deliverylens.functions.timefn import month_start, seconds_between, sunday_week
from deliverylens.operators.quantiles import exact_median
from deliverylens.plans.delivery import merge_leads
from deliverylens.sources import api_calls as A
from deliverylens.sources import cicd_events as C
from deliverylens.sources.tables import read_tables


def lead_time_by_repository(t: dict) -> DataFrame:
    """Lead time for changes per application and repository; pull requests without a repository form a group."""
    lead = merge_leads(t).withColumn("group", F.to_json(F.struct("application", "repository")))
    stats = lead.groupBy("group", "application", "repository").agg(F.count("*").alias("prs"), F.avg("lead").alias("mean"))
    return stats.join(exact_median(lead, "group", "lead", out="median"), "group", "left").select(
        "application", "repository", "prs", report_double("mean").alias("mean_seconds"),
        report_double("median").alias("median_seconds"))


def deployment_rework_rate(t: dict, within_seconds: int = 86_400) -> DataFrame:
    """Share of production deployments followed within a day by another one of the same application.

    The next later start is looked up among the starts of the same day and the
    first start of the next day, so a busy application is never sorted whole.
    """
    starts = C.production(C.deployments(t["cicd_events"])).filter(F.col("startedAt").isNotNull()).groupBy(
        "application", "startedAt").agg(F.count("*").alias("n")).withColumn(
        "day", F.floor(F.unix_seconds("startedAt") / within_seconds))
    first = starts.groupBy("application", (F.col("day") - 1).alias("day")).agg(F.min("startedAt").alias("next_day_start"))
    same_day = F.lead("startedAt").over(Window.partitionBy("application", "day").orderBy("startedAt"))
    following = starts.withColumn("next", same_day).join(first, ["application", "day"], "left")
    gap = seconds_between("startedAt", F.coalesce("next", "next_day_start"))
    return following.groupBy("application").agg(
        F.sum("n").alias("deployments"), F.coalesce(F.sum(F.when(gap <= within_seconds, F.col("n"))), F.lit(0)).alias("reworked")
    ).withColumn("rate", report_double(safe_ratio(F.col("reworked"), F.col("deployments"))))


def assistant_usage_per_week(t: dict) -> DataFrame:
    """Uses and users of coding assistants per Sunday week, organisation and tool; a repeated use counts once."""
    calls = A.valid_calls(t["api_calls"], ["vcs_user_tool_usage"])
    tool = A.category("data_tool")
    uses = calls.select(
        pkey(A.text("data_user_source"), A.text("data_user_uid")).alias("user"),
        pkey(A.text("data_org_source"), A.text("data_org_uid")).alias("organization"), tool["category"].alias("tool"),
        tool["detail"].alias("detail"), F.date_trunc("millisecond", A.timestamp("data_used_at")).alias("used")).distinct()
    return uses.groupBy(sunday_week("used").alias("week"), "organization", "tool").agg(
        F.count("*").alias("uses"), F.count_distinct("user").alias("users"))


def review_turnaround_by_reviewer(t: dict) -> DataFrame:
    """Seconds from a pull request's creation to each reviewer's first review of it, per reviewer and month."""
    first = t["vcs_pull_request_review"].filter(F.col("reviewer").isNotNull()).groupBy(
        F.col("pullRequest").alias("id"), "reviewer").agg(F.min("submittedAt").alias("first"))
    created = t["vcs_pull_request"].filter(F.col("createdAt").isNotNull()).select("id", "createdAt")
    turnaround = seconds_between("createdAt", "first")
    return created.join(first.filter(F.col("first").isNotNull()), "id").groupBy(
        month_start("first").alias("month"), "reviewer").agg(
        F.count("*").alias("prs"), report_double(F.avg(turnaround)).alias("mean_seconds"),
        report_double(F.max(turnaround)).alias("max_seconds"))


def pull_request_journey(t: dict) -> DataFrame:
    """One row per pull request: creation, reviews, first approval, merge and first production deployment."""
    approved = F.when(F.col("state.category") == "Approved", F.col("submittedAt"))
    reviews = t["vcs_pull_request_review"].groupBy(F.col("pullRequest").alias("id")).agg(
        F.count("*").alias("n"), F.min("submittedAt").alias("firstReviewAt"), F.min(approved).alias("firstApprovedAt"))
    deployed = C.commit_links(t["cicd_events"]).join(
        C.production(C.deployments(t["cicd_events"])).select("artifact", "endedAt"), "artifact").groupBy(
        F.col("commit").alias("mergeCommit")).agg(F.min("endedAt").alias("deployedAt"))
    return t["vcs_pull_request"].join(reviews, "id", "left").join(deployed, "mergeCommit", "left").select(
        "id", "repository", "author", "createdAt", F.coalesce("n", F.lit(0)).cast("long").alias("reviews"), "firstReviewAt",
        "firstApprovedAt", "mergedAt", "deployedAt")


def cumulative_flow(t: dict, from_day: dt.date = dt.date(2025, 1, 1), to_day: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Tasks in each workflow category at the end of each day.

    A task enters the category of its last change of a day and leaves it on the
    day of its next change, so only sums per day and category are accumulated.
    """
    entries = F.filter("statusChangelog", lambda e: e["changedAt"].isNotNull())
    days = F.transform(entries, lambda e, n: F.struct(
        e["changedAt"].alias("at"), n.alias("n"), F.floor(e["changedAt"] / 86_400_000).alias("day"),
        e["status"]["category"].alias("category")))
    # The outer transform binds the sorted history, so it is sorted once.
    changes = F.transform(F.array(F.array_sort(days)), lambda all_: F.flatten(F.transform(all_, lambda e, n: F.when(
        F.get(all_, n + 1)["day"] == e["day"], F.array().cast("array<struct<day:bigint,category:string,change:int>>")).otherwise(
        F.array(F.struct(e["day"].alias("day"), e["category"].alias("category"), F.lit(1).alias("change")),
                F.struct(F.get(all_, n + 1)["day"].alias("day"), e["category"].alias("category"), F.lit(-1).alias("change")))))))[0]
    first, last = ((d - dt.date(1970, 1, 1)).days for d in (from_day, to_day))
    moved = t["tms_task"].select(F.explode(changes).alias("c")).select("c.*").filter(F.col("day") <= last).groupBy(
        F.greatest("day", F.lit(first)).alias("day"), "category").agg(F.sum("change").alias("change"))
    every = moved.select("category").distinct().withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    so_far = Window.partitionBy("category").orderBy("day")
    counted = every.unionByName(moved, allowMissingColumns=True).groupBy("day", "category").agg(
        F.coalesce(F.sum("change"), F.lit(0)).alias("change")).withColumn("tasks", F.sum("change").over(so_far))
    return counted.filter(F.col("tasks") > 0).select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "category", "tasks")


def run_lead_time_by_repository(spark: SparkSession, root: str):
    return lead_time_by_repository(read_tables(spark, root, "vcs_pull_request", "cicd_events"))


def run_deployment_rework_rate(spark: SparkSession, root: str):
    return deployment_rework_rate(read_tables(spark, root, "cicd_events"))


def run_assistant_usage_per_week(spark: SparkSession, root: str):
    return assistant_usage_per_week(read_tables(spark, root, "api_calls"))


def run_review_turnaround_by_reviewer(spark: SparkSession, root: str):
    return review_turnaround_by_reviewer(read_tables(spark, root, "vcs_pull_request", "vcs_pull_request_review"))


def run_pull_request_journey(spark: SparkSession, root: str):
    return pull_request_journey(read_tables(spark, root, "vcs_pull_request", "vcs_pull_request_review", "cicd_events"))


def run_cumulative_flow(spark: SparkSession, root: str):
    return cumulative_flow(read_tables(spark, root, "tms_task"))
