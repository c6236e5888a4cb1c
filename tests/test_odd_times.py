"""Times that name no instant leave the other rows alone; durations and histories at their limits."""

import time

import pytest
from pyspark.sql import functions as F

from deliverylens.functions.timefn import humanize_seconds, instant_from_text
from deliverylens.plans.tasks import stage_durations

FAR = ["9" * 19, "1" * 25, "7" * 40]


def test_a_time_needs_a_date(spark):
    rows = spark.createDataFrame([("12:30:00",), ("2025-03-01T12:30:00Z",), ("T12",), (None,)], "t string")
    assert [r.x is not None for r in rows.select(instant_from_text("t").alias("x")).collect()] == [False, True, False, False]


@pytest.mark.parametrize("seconds, text", [(59.7, "60 seconds"), (59.4, "59 seconds"), (119.5, "1 minutes 60 seconds"),
                                           (31 * 86400 + 90.0, "1 months 1 days 1 minutes 30 seconds"), (0.2, "")])
def test_seconds_are_rounded_after_the_split(spark, seconds, text):
    assert spark.range(1).select(humanize_seconds(F.lit(seconds)).alias("x")).first().x == text


def test_a_long_history_is_sorted_once(spark):
    tasks = spark.range(3).select("id", F.transform(F.sequence(F.lit(1), F.lit(5000)), lambda n: F.struct(
        F.struct(F.lit("Todo").alias("category"), F.lit("x").alias("detail")).alias("status"),
        (F.lit(10_000_000) - n).cast("long").alias("changedAt"))).alias("statusChangelog"))
    began = time.time()
    assert stage_durations(tasks, "2026-01-01").count() == 15_000
    assert time.time() - began < 20
