"""Forecasts against exact distributions. Epics and tasks are made up for the test."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from deliverylens.plans.forecast import epic_forecast, weeks_needed


def exact_weeks(remaining, progress, chance):
    sums, weeks = Counter({0: 1.0}), 0
    while sum(share for points, share in sums.items() if points >= remaining) < chance - 1e-9:
        weeks, before, sums = weeks + 1, sums, Counter()
        for points, share in before.items():
            for more in progress:
                sums[min(points + more, remaining)] += share / len(progress)
    return weeks


def test_weeks_match_exact_distributions():
    rng = random.Random(1)
    for _ in range(150):
        progress = [rng.choice([0, 0, 1, 2, 3, 5, 8, 13]) for _ in range(rng.choice([1, 4, 12]))]
        remaining = rng.choice([1, 3, 11, 40, 150, 900])
        got = weeks_needed(remaining, np.array(progress, float))
        if not any(progress):
            assert got == [None, None]
            continue
        for weeks, chance in zip(got, (0.5, 0.85)):
            exact = exact_weeks(remaining, progress, chance)
            assert weeks == pytest.approx(exact, abs=max(1, 0.05 * exact)), (remaining, progress, chance)


def test_forecast_per_epic(spark):
    today = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    ago = lambda **past: today - dt.timedelta(**past)
    tasks = [("a", 6.0, "Todo", ago(days=1)), ("a", None, "Todo", None), ("a", float("nan"), None, None), ("a", 4.0, None, None),
             ("a", 5.0, "Done", ago(days=7)), ("a", 5.0, "Done", ago(days=8)), ("a", 9.0, "Done", today), ("a", 9.0, "Done", ago(days=15)),
             ("b", 2.0, "Done", ago(days=3)), ("c", 2.0, "Todo", ago(days=3)), (None, 7.0, "Todo", None)]
    t = {"tms_task": spark.createDataFrame([(e, p, (c, None), at) for e, p, c, at in tasks],
                                           "epic string, points float, status struct<category:string, detail:string>, statusChangedAt timestamp"),
         "tms_epic": spark.createDataFrame([("a",), ("b",), ("c",), ("none",)], "id string")}
    got = {r.epic: tuple(r)[1:] for r in epic_forecast(t, today, spans=2).collect()}
    assert got == {"a": (10.0, 2.0, 2.0), "b": (0.0, 0.0, 0.0), "c": (2.0, None, None), "none": (0.0, 0.0, 0.0)}
