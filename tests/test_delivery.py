import datetime as dt

import pytest

import endpoint_model as M
from compare import assert_same
from deliverylens.operators.asof import latest_at_or_before


def _impacts(root):
    ordered = M.valid(M.load_calls(root), {"ims_incident_application_impact", "compute_application"})
    apps, incidents, pairs = set(), {}, set()
    for _, _, endpoint, o in ordered:
        if endpoint == "compute_application":
            apps.add(o["uid"])
        elif o["compute_Application"] in apps:
            inc = "|" + o["data_incident_id"]
            incidents.setdefault(inc, (M.cat(o["data_incident_severity"], "category"),
                                       M.parse_ts(o["data_created_at"]), M.parse_ts(o["data_resolved_at"])))
            pairs.add((inc, o["compute_Application"]))
    return [(i, a) + incidents[i] for i, a in pairs]


def test_asof_edges(spark):
    # deployments and incidents made up for the test
    t = dt.datetime(2025, 3, 1, 12, 0)
    refs = spark.createDataFrame(
        [("a", t - dt.timedelta(days=3), "d1"), ("a", t, "d2"), ("a", t, "d3"),  # same instant: greatest id wins
         ("a", t + dt.timedelta(seconds=1), "d4"), ("b", t + dt.timedelta(days=2), "d5"),
         ("a", t - dt.timedelta(days=40), "d0")],
        "k string, ts timestamp, id string")
    probes = spark.createDataFrame(
        [("p1", "a", t), ("p2", "a", t - dt.timedelta(hours=1)), ("p3", "a", t - dt.timedelta(days=50)),
         ("p4", "b", t), ("p5", "a", None), ("p6", "c", t)],
        "pid string, k string, at timestamp")
    out = {r["pid"]: r["m"] for r in latest_at_or_before(probes, refs, "k", "at", "ts", "id", "m").collect()}
    assert out == {"p1": "d3", "p2": "d1", "p3": None, "p4": None, "p6": None}  # p5 has no time


def test_exact_median_with_a_hot_group(spark):
    import random
    from deliverylens.operators.quantiles import exact_median
    rng = random.Random(7)
    rows = [("hot", rng.random() * 1000) for _ in range(20001)]
    rows += [("hot", 500.0)] * 50 + [("even", 1.0), ("even", 4.0), ("one", 2.5), ("one", None), ("ties", 3.0),
                                     ("ties", 3.0), ("ties", 9.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["median"] for r in exact_median(df, "k", "v").collect()}
    hot = sorted(v for k, v in rows if k == "hot")
    assert got["hot"] == hot[len(hot) // 2]
    assert got["even"] == 2.5 and got["one"] == 2.5 and got["ties"] == 3.0
