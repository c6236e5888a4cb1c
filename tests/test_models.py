import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import endpoint_model as M
from deliverylens.plans import custom, failure_model
from deliverylens.sources.tables import read_tables


def test_failure_model_on_held_out_builds(spark, root):
    builds = read_tables(spark, root, "cicd_build")["cicd_build"]
    as_of = dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc)
    scored = failure_model.build_failure_model({"cicd_build": builds}, as_of, recent_days=120)
    held = (scored.filter(F.col("statusCategory").isin("Success", "Failed"))
            .select((F.col("statusCategory") == "Failed").cast("int").alias("y"), "p_fail", "pipeline").toPandas())
    assert len(held) > 50
    # calibrated: the mean predicted chance is close to the observed failure share
    assert abs(held["p_fail"].mean() - held["y"].mean()) < 0.05
    # shrinkage never does worse than each pipeline's raw past rate on held-out builds
    raw, _ = failure_model.train(builds, as_of - dt.timedelta(days=120), prior_builds=0.0)
    raw_p = {r["pipeline"]: r["p_fail"] for r in raw.collect()}

    def loss(p, y):
        p = min(max(p, 1e-6), 1 - 1e-6)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    seen = held[held["pipeline"].isin(list(raw_p))]
    shrunk = sum(loss(p, y) for p, y in zip(seen["p_fail"], seen["y"]))
    unshrunk = sum(loss(raw_p[pl], y) for pl, y in zip(seen["pipeline"], seen["y"]))
    assert shrunk <= unshrunk


def test_failure_model_small_rows(spark):
    # builds made up for the test
    t0 = dt.datetime(2025, 1, 1)
    rows = [(f"b{i}", "p1", t0 + dt.timedelta(days=i), ("Failed" if i % 2 else "Success", None)) for i in range(10)]
    rows += [("b99", "p2", t0, ("Success", None)), ("late", "p3", t0 + dt.timedelta(days=40), ("Running", None)),
             ("nulls", "p1", None, None)]
    builds = spark.createDataFrame(rows, "id string, pipeline string, createdAt timestamp, "
                                         "status struct<category:string,detail:string>")
    model, p0 = failure_model.train(builds, t0 + dt.timedelta(days=30), prior_builds=2.0)
    assert p0 == pytest.approx(5 / 11)
    got = {r["pipeline"]: r["p_fail"] for r in model.collect()}
    assert got["p1"] == pytest.approx((5 + 2 * p0) / 12)
    scored = failure_model.score(builds, model, p0, (t0 + dt.timedelta(days=30), t0 + dt.timedelta(days=60)))
    assert [(r["id"], r["p_fail"]) for r in scored.collect()] == [("late", pytest.approx(p0))]


def test_custom_metric_binds_tables_params_and_metrics(spark, root):
    out = custom.run_custom_metric(spark, root, min_weekly_builds=2.0)
    assert out.count() > 0
    assert out.filter(F.col("mean_weekly_builds") < 2.0).count() == 0
    t = read_tables(spark, root, "cicd_build")
    direct = custom.custom_metric(spark, "SELECT count(*) AS n FROM {cicd_build} WHERE uid = :u", t, {"u": "1"})
    assert direct.first()["n"] == t["cicd_build"].filter(F.col("uid") == "1").count()
