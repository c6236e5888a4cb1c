"""Change log of production: which pull requests each deployment shipped first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.operators.asof import best_at_or_before
from deliverylens.sources import cicd_events as C
from deliverylens.sources.tables import materialise, read_tables, save_tables

TABLE = "deployment_changeset"


def deployment_changesets(t: dict) -> DataFrame:
    """Per application and pull request: the first production deployment that contains it, and its merge commit.

    A deployment contains everything merged into a repository up to the latest
    pull request whose merge commit its artifact was built from. So a pull
    request goes to the earliest of the deployments that reach its merge time
    or a later one, which an as-of match finds without listing them all.
    """
    prs = t["vcs_pull_request"].dropna(subset=["mergedAt", "mergeCommit", "repository"]).select(
        F.col("id").alias("pull_request"), "repository", "mergedAt", F.col("mergeCommit").alias("commit")).distinct()
    prod = C.production(C.deployments(t["cicd_events"])).select("id", "application", "artifact", "startedAt")
    built = C.commit_links(t["cicd_events"]).join(prs, "commit").groupBy("artifact", "repository").agg(
        F.max("mergedAt").alias("upto"))
    order = F.struct(F.col("startedAt").isNull().alias("undated"), "startedAt", "id")
    reached = prod.join(built, "artifact").groupBy("application", "repository", "upto").agg(F.min(order).alias("first"))
    reached, _ = materialise(reached, "shipped-states")
    shipped = reached.groupBy("application", "repository").agg(F.max("upto").alias("last"))
    contained = prs.join(shipped, "repository").where("mergedAt <= last")
    matched = best_at_or_before(contained, reached, ["application", "repository"], -F.unix_micros("mergedAt"),
                                -F.unix_micros("upto"), F.col("first"), "first", smallest=True)
    return matched.select("application", "pull_request", F.col("first.id").alias("deployment"), "commit")


def run_deployment_changesets(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the change log of all production deployments as a table (default: in the shared folder)."""
    rows = deployment_changesets(read_tables(spark, root, "vcs_pull_request", "cicd_events"))
    return save_tables(spark, {TABLE: rows}, output)[TABLE]
