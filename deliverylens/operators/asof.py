"""As-of matching: for each probe row, the best reference row at or before it.

Spark has no as-of join. A plain window over the union of both sides,
partitioned by the match key, would put every row of a hot key (one
application with a third of all deployments) into one task. Instead the
time line of each key is cut into day buckets:

1. the best reference of every (key, day) is a partial aggregate, and a running
   aggregate over those few rows per key gives the best one of all earlier days;
2. inside a (key, day) a running aggregate gives the best reference at or before
   each probe of that day.

The answer for a probe is the better of the two. Only step 2 orders raw rows, and
it is split by day as well as by key. Probe rows travel with the window, so no
join has to find them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_BUCKET = 86_400_000_000


def best_at_or_before(probes: DataFrame, refs: DataFrame, keys: list[str], probe_at: Column, ref_at: Column,
                      value: Column, out: str, smallest: bool = False) -> DataFrame:
    """Attach to each probe the greatest (or smallest) ``value`` of the refs of its keys at or before it.

    ``probe_at`` and ``ref_at`` are whole numbers, such as microseconds; negated
    ones give matches at or after the probe. Probes without a time are left out;
    those with a NULL key or no earlier ref get NULL. Both inputs are read twice,
    so an expensive one should be a written table.
    """
    best, better = (F.min, F.least) if smallest else (F.max, F.greatest)
    named = [F.col(k).alias(f"_k{n}") for n, k in enumerate(keys)]
    at = lambda c: [F.floor(c / F.lit(_MICROS_PER_BUCKET)).alias("_day"), c.alias("_at")]
    names = [f"_k{n}" for n in range(len(keys))]
    rows = (refs.select(*named, *at(ref_at), value.alias("_value")).dropna(subset=[*names, "_at"])
            .unionByName(probes.select(*named, *at(probe_at), F.struct("*").alias("_row")).dropna(subset=["_at"]),
                         allowMissingColumns=True))
    days = Window.partitionBy(*names).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy(*names, "_day").agg(best("_value").alias("_of_day"))
               .select(*names, "_day", best("_of_day").over(days).alias("_earlier")))
    within = (Window.partitionBy(*names, "_day").orderBy("_at", F.col("_row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("_here", best("_value").over(within)).filter(F.col("_row").isNotNull())
            .join(earlier, [*names, "_day"], "left").select("_row.*", better("_here", "_earlier").alias(out)))


def latest_at_or_before(probes: DataFrame, refs: DataFrame, key: str, probe_time: str, ref_time: str,
                        ref_id: str, out: str = "match") -> DataFrame:
    """Attach to each probe the ``ref_id`` of the latest ref with ``ref_time <= probe_time``.

    Among refs at the same time the greatest id wins.
    """
    latest = best_at_or_before(probes, refs, [key], F.unix_micros(probe_time), F.unix_micros(ref_time),
                               F.struct(F.col(ref_time).alias("t"), F.col(ref_id).alias("id")), out)
    return latest.withColumn(out, F.col(out)["id"])
