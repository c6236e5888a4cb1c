"""Exact medians without sorting or collecting a group.

Spark's exact ``median`` keeps every value of a group in one aggregation
buffer, so one application holding a third of all rows would hold a third
of the data in memory. Here the range that holds the middle is narrowed instead:
the values between its ends fall into equally wide bins, the bins are counted by
partial aggregation, and the one or two bins with the middle ranks are the next
range. After that, equal values are counted, and a running total over these few
counts shows the middle values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverylens.sources.tables import materialise

BINS = 4096


def _with_totals(counts: DataFrame, order: str) -> DataFrame:
    """Keep the counted rows that hold one of the ranks ``_low`` and ``_high``, with the number of values before each."""
    so_far = Window.partitionBy("_k").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = counts.withColumn("_upto", F.sum("_n").over(so_far)).withColumn("_before", F.col("_upto") - F.col("_n"))
    return totals.where("_upto >= _low and _before < _high")


def narrowed(values: DataFrame) -> DataFrame:
    """The values (_k, _x) near the ranks ``_low`` and ``_high``, which then count within them."""
    ends = values.groupBy("_k").agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"))
    share = (F.col("_x") - F.col("_min")) / F.nullif(F.col("_max") - F.col("_min"), F.lit(0.0))
    bins = (values.join(ends, "_k").groupBy("_k", "_low", "_high", F.coalesce(F.floor(share * BINS), F.lit(0)).alias("_bin"))
            .agg(F.count("*").alias("_n"), F.min("_x").alias("_from"), F.max("_x").alias("_to")))
    ranges = _with_totals(bins, "_bin").groupBy("_k").agg(
        F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.min("_before").alias("_before"))
    return values.join(ranges, "_k").where("_x between _from and _to").select(
        "_k", "_x", *[(F.col(rank) - F.col("_before")).alias(rank) for rank in ("_low", "_high")])


def exact_median(df: DataFrame, key: str, value: str, out: str = "median", rounds: int = 2) -> DataFrame:
    """Per ``key``: the middle value, or the mean of the two middle values (NULLs ignored).

    Each of the ``rounds`` narrows the range 4,096-fold; the result is exact with any number.
    """
    rows = df.select(F.col(key).alias("_k"), F.col(value).cast("double").alias("_x")).dropna()
    rows, _ = materialise(rows, "median-values")
    sizes = rows.groupBy("_k").agg(F.floor((F.count("*") + 1) / 2).alias("_low"), (F.floor(F.count("*") / 2) + 1).alias("_high"))
    values = rows.join(sizes, "_k")
    for _ in range(rounds):
        values, _ = materialise(narrowed(values), "median-range")
    middle = _with_totals(values.groupBy("_k", "_low", "_high", "_x").agg(F.count("*").alias("_n")), "_x")
    return middle.groupBy(F.col("_k").alias(key)).agg(((F.min("_x") + F.max("_x")) / 2).alias(out))
