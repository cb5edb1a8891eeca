"""Exact ranks and order statistics against a full sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riskforge.operators.order_stats import kth_smallest, lower_median


def test_kth_smallest_matches_sort(spark):
    rng = random.Random(3)
    vals = [rng.random() for _ in range(20_000)] + [0.5] * 3000 + [None] * 50
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    ordered = sorted(v for v in vals if v is not None)
    for k in (0, 1, 999, 11_500, len(ordered) - 1):
        assert kth_smallest(df, F.col("x"), k) == ordered[k]
    assert kth_smallest(df, F.col("x"), len(ordered)) is None


def test_lower_median_is_an_actual_value(spark):
    df = spark.createDataFrame([(v,) for v in [4.0, 1.0, 3.0, 2.0, None]], "x double")
    assert lower_median(df, F.col("x")) == 2.0
    assert lower_median(df.where("x is null"), F.col("x")) is None
