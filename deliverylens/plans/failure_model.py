"""Chance that a new build of a pipeline fails, learned from past builds.

An empirical-Bayes estimate per pipeline: the pipeline's failures and
finished builds before the cutoff, shrunk towards the overall failure rate
with ``prior_builds`` pseudo-builds, so a pipeline with few builds gets a
cautious estimate and a busy one its own rate. Training is two partial
aggregations (per pipeline, then overall); scoring is one join of recent
builds to the small per-pipeline model. Only finished builds (status
category Success or Failed) are outcomes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.functions.common import report_double
from deliverylens.functions.timefn import in_range, parse_instant, report_as_of
from deliverylens.sources.tables import read_tables

DEFAULT_PRIOR_BUILDS = 20.0


def _finished(builds: DataFrame) -> DataFrame:
    cat = F.col("status.category")
    return (builds.filter(cat.isin("Success", "Failed") & F.col("createdAt").isNotNull())
            .withColumn("failed", (cat == F.lit("Failed")).cast("int")))


def train(builds: DataFrame, cutoff, prior_builds: float = DEFAULT_PRIOR_BUILDS) -> tuple[DataFrame, float]:
    """Per-pipeline model and the overall failure rate, from finished builds before ``cutoff``.

    The overall rate is one number, fetched to the driver as the prior.
    """
    past = _finished(builds).filter(F.col("createdAt") < F.lit(parse_instant(cutoff)))
    per = past.groupBy("pipeline").agg(F.count(F.lit(1)).alias("n"), F.sum("failed").alias("f"))
    totals = per.agg(F.sum("f").alias("f"), F.sum("n").alias("n")).first()
    p0 = float(totals["f"]) / float(totals["n"]) if totals and totals["n"] else 0.0
    model = per.select("pipeline", F.col("n").alias("pipeline_builds"),
                       ((F.col("f") + F.lit(prior_builds * p0)) / (F.col("n") + F.lit(prior_builds))).alias("p_fail"))
    return model, p0


def score(builds: DataFrame, model: DataFrame, p0: float, window) -> DataFrame:
    """Failure chance of each build created in ``window``; unseen pipelines get the overall rate."""
    recent = builds.filter(in_range("createdAt", window)).select(
        "id", "pipeline", "createdAt", F.col("status.category").alias("statusCategory"))
    scored = recent.join(model, "pipeline", "left")
    return scored.select("id", "pipeline", "createdAt", "statusCategory",
                         F.coalesce("pipeline_builds", F.lit(0)).cast("long").alias("pipeline_builds"),
                         report_double(F.coalesce("p_fail", F.lit(p0))).alias("p_fail"))


def build_failure_model(t: dict, as_of, recent_days: int = 30,
                        prior_builds: float = DEFAULT_PRIOR_BUILDS) -> DataFrame:
    """Learn from builds before ``as_of - recent_days`` and score the builds since then."""
    cutoff = parse_instant(as_of) - dt.timedelta(days=recent_days)
    model, p0 = train(t["cicd_build"], cutoff, prior_builds)
    return score(t["cicd_build"], model, p0, (cutoff, parse_instant(as_of) + dt.timedelta(days=1)))


def run_build_failure_model(spark: SparkSession, root: str, as_of=None):
    return build_failure_model(read_tables(spark, root, "cicd_build"), report_as_of(spark, as_of))
