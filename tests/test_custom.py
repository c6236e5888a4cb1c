"""User metrics: key functions in SQL, and metrics that read other metrics."""

import datetime

import pytest
from pyspark.sql import functions as F

from deliverylens.functions import keys
from deliverylens.plans.custom import custom_metric


def test_key_functions_in_sql_equal_those_of_the_library(spark):
    rows = [("a", None, "c", datetime.datetime(2024, 5, 1, 12)), ("", "x|y", "z", None), (None, None, None, None), ("p", "q", "|", None)]
    t = spark.createDataFrame(rows, "a string, b string, c string, at timestamp")
    got = custom_metric(spark, """SELECT pkey(array(a, b, c)), after_first_separator(b), after_last_separator(b),
                                         after_first_separator(c), epoch_key_part(at) FROM {t}""", {"t": t})
    want = t.select(keys.pkey("a", "b", "c"), keys.after_first_separator("b"), keys.after_last_separator("b"),
                    keys.after_first_separator("c"), keys.epoch_key_part(F.col("at")))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_metrics_run_after_those_they_read_in_any_order(spark):
    t = spark.range(10)
    metrics = {"twice": "SELECT n * 2 AS n FROM {large}", "unused": "SELECT * FROM {absent}",
               "large": "SELECT id AS n FROM {t} WHERE id >= :least"}
    assert custom_metric(spark, "SELECT sum(n) AS n FROM {twice}", {"t": t}, {"least": 8}, metrics).first().n == 34


def test_a_metric_can_refine_the_table_whose_name_it_takes(spark):
    got = custom_metric(spark, "SELECT count(*) AS n FROM {t}", {"t": spark.range(10)}, metrics={"t": "SELECT * FROM {t} WHERE id < 3"})
    assert got.first().n == 3


def test_circles_and_unknown_names_are_named(spark):
    with pytest.raises(ValueError, match="circle: .*one.*two|circle: .*two.*one"):
        custom_metric(spark, "SELECT * FROM {one}", {}, metrics={"one": "SELECT * FROM {two}", "two": "SELECT * FROM {one}"})
    with pytest.raises(ValueError, match="circle: self -> self"):
        custom_metric(spark, "SELECT * FROM {self}", {}, metrics={"self": "SELECT * FROM {self}"})
    with pytest.raises(ValueError, match="named nothing"):
        custom_metric(spark, "SELECT * FROM {nothing}", {"t": spark.range(1)})
