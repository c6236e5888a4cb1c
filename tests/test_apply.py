import datetime as dt

import pytest
from pyspark.sql import functions as F

from deliverylens.plans import apply as AP
from deliverylens.sources.tables import read_tables


@pytest.fixture(scope="module")
def calls(spark, root):
    return read_tables(spark, root, "api_calls")["api_calls"]


@pytest.fixture(scope="module")
def store(calls):
    return AP.apply_calls(calls).cache()


def _rows(df):
    return sorted(tuple(r) for r in AP.store_summary(df).collect())


def test_split_batches_equal_one_batch(spark, calls, store):
    cut = calls.agg(F.percentile_approx("posted_at", 0.5)).first()[0]
    # the same delivery may repeat; keep every copy of a call on one side of the cut
    first_post = calls.groupBy("call_id").agg(F.min("posted_at").alias("first"))
    tagged = calls.join(first_post, "call_id")
    early = tagged.filter(F.col("first") < F.lit(cut)).drop("first")
    late = tagged.filter(F.col("first") >= F.lit(cut)).drop("first")
    stepwise = AP.apply_calls(late, current=AP.apply_calls(early))
    assert _rows(stepwise) == _rows(store)


def test_replay_changes_nothing(spark, calls, store):
    replayed = AP.apply_calls(calls, current=store, processed=calls.select("call_id"))
    assert _rows(replayed) == _rows(store)


def test_rejected_calls_leave_nothing(spark):
    # made-up calls for the test: a deployment naming an application that no call created
    rows = [
        (1, "cicd_deployment", dt.datetime(2025, 1, 1), '{"data_deploy_id": "d1", "data_deploy_source": "Argo", '
         '"compute_Application": "ghost", "status": {"category": "Success", "detail": null}, '
         '"env": {"category": "Prod", "detail": null}, "deploy_start_time": "2025-01-01T00:00:00Z", '
         '"deploy_end_time": "2025-01-01T00:05:00Z", "data_origin": "t"}'),
        (2, "compute_application", dt.datetime(2025, 1, 2), '{"uid": "real", "name": "r", "platform": "k8s", "data_origin": "t"}'),
        (3, "cicd_deployment", dt.datetime(2025, 1, 3), '{"data_deploy_id": "d2", "data_deploy_source": "Argo", '
         '"compute_Application": "real", "status": {"category": "Success", "detail": null}, '
         '"env": {"category": "Prod", "detail": null}, "deploy_start_time": "2025-01-03T00:00:00Z", '
         '"deploy_end_time": "2025-01-03T00:05:00Z", "data_origin": "t"}'),
        (4, "cicd_build", dt.datetime(2025, 1, 4), '{"data_run_source": "GitHub", "data_run_pipeline": "ci", '
         '"data_run_organization": "acme", "run_status": "not an object", "data_run_id": "9"}'),
    ]
    calls = spark.createDataFrame(rows, "call_id long, endpoint string, posted_at timestamp, body string")
    out = {(r["table_name"], r["id"]): r for r in AP.apply_calls(calls).collect()}
    assert ("cicd_Deployment", "Argo|d2") in out
    assert ("cicd_Deployment", "Argo|d1") not in out
    assert not any(t == "cicd_Build" or t == "cicd_Pipeline" for t, _ in out)
    assert out[("cicd_Deployment", "Argo|d2")]["values"]["application"] == "real"


def test_bodies_are_parsed_once_for_all_steps(calls):
    plan = AP.apply_calls(calls)._jdf.queryExecution().optimizedPlan().toString()
    assert "body" not in plan and "updates" in plan
