"""When epics will be done, judged by their progress of the last weeks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from deliverylens.functions.timefn import report_as_of, utc_midnight
from deliverylens.sources.tables import read_tables

CHANCES = {0.5: 0.0, 0.85: 1.0364334}  # chance: the normal distribution's quantile
#: The remaining points are divided into this many steps, a number that most whole shares divide.
STEPS = 5040
#: Epics further away than this many of their best weeks are forecast by the normal distribution.
FAR = 50


def weeks_needed(remaining: float, progress: np.ndarray) -> list[float | None]:
    """The weeks after which the sum of random past weeks reaches ``remaining`` with each of the chances."""
    if remaining <= 0:
        return [0.0] * len(CHANCES)
    if not progress.max(initial=0) > 0:
        return [None] * len(CHANCES)
    if remaining > FAR * progress.max():
        mean, spread = progress.mean(), progress.std()
        return [float(math.ceil(((z * spread + math.sqrt((z * spread) ** 2 + 4 * mean * remaining)) / (2 * mean)) ** 2))
                for z in CHANCES.values()]
    open_share, weeks, found = np.zeros(STEPS), 0, []  # the chance of each sum short of what remains
    open_share[0] = 1
    steps = np.minimum(progress / remaining, 1) * STEPS
    whole = np.floor(steps + 1e-6).astype(int)
    part = np.clip(steps - whole, 0, 1)  # a sum between two steps counts for both by its distance
    moves = np.bincount(np.concatenate([whole, whole + 1]), np.concatenate([1 - part, part]) / len(progress), STEPS + 2)
    moves = [(step, share) for step, share in enumerate(moves[:STEPS]) if share > 0]
    for chance in CHANCES:
        while 1 - open_share.sum() < chance - 1e-9:
            after = np.zeros(STEPS)
            for step, share in moves:
                after[step:] += share * open_share[:STEPS - step]
            open_share, weeks = after, weeks + 1
        found.append(float(weeks))
    return found


WEEKS = StructType([StructField("weeks_50", DoubleType()), StructField("weeks_85", DoubleType())])


@F.pandas_udf(WEEKS)
def _forecast(remaining: pd.Series, progress: pd.Series) -> pd.DataFrame:
    weeks = [weeks_needed(points, np.asarray(past, float)) for points, past in zip(remaining, progress)]
    return pd.DataFrame(weeks, columns=["weeks_50", "weeks_85"], dtype="float64")


def epic_forecast(t: dict, as_of, spans: int = 12) -> DataFrame:
    """Per epic: points not done, and the weeks until they are with a chance of 50% and 85%.

    Every coming week is assumed to repeat one of the last ``spans`` weeks before
    the report date, each with equal chance. Without any progress in these weeks
    there is no forecast. Points that are not positive numbers count as 0.
    """
    today = utc_midnight(as_of.date())
    points = F.col("points").cast("double")
    points = F.when((points > 0) & (points < float("inf")), points).otherwise(0.0)
    done = F.coalesce(F.col("status.category") == F.lit("Done"), F.lit(False))
    # a change exactly at the start of a week belongs to it, one at the report date to none
    week = F.when(done & (F.col("statusChangedAt") < F.lit(today)),
                  F.floor((F.unix_micros(F.lit(today)) - F.unix_micros("statusChangedAt") - 1) / F.lit(7 * 86_400_000_000)))
    per_epic = (t["tms_task"].filter(F.col("epic").isNotNull()).select("epic", points.alias("points"), done.alias("done"), week.alias("week"))
                .groupBy("epic").agg(F.sum(F.when(~F.col("done"), F.col("points"))).alias("remaining"), F.array(*[
                    F.coalesce(F.sum(F.when(F.col("week") == n, F.col("points"))), F.lit(0.0)) for n in range(spans)]).alias("progress")))
    epics = t["tms_epic"].select(F.col("id").alias("epic")).distinct().join(per_epic, "epic", "left")
    epics = epics.select("epic", F.coalesce("remaining", F.lit(0.0)).alias("remaining"),
                         F.coalesce("progress", F.array().cast("array<double>")).alias("progress"))
    return epics.withColumn("weeks", _forecast("remaining", "progress")).select("epic", "remaining", "weeks.*")


def run_epic_forecast(spark: SparkSession, root: str, as_of=None, spans: int = 12) -> DataFrame:
    return epic_forecast(read_tables(spark, root, "tms_epic", "tms_task"), report_as_of(spark, as_of), spans)
