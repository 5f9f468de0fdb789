"""Exact quantiles without collecting groups, and the totals that need them."""

from __future__ import annotations

import random

from compare import assert_same, diff_rows, rows_of_spark
from pyspark.sql import functions as F

from heliogrid.operators.quantiles import exact_quantiles
from heliogrid.plans import corrections


def test_quantiles_equal_sorting(spark):
    pick = random.Random(5)
    rows = [("far", pick.choice([-1, 1]) * 10 ** pick.uniform(-6, 9)) for _ in range(300)]
    rows += [("many", round(pick.gauss(50, 20), 2)) for _ in range(5000)] + [("ties", 7.0)] * 40 + [("ties", 8.0)] * 40
    rows += [("one", 3.0), ("none", None), ("nan", float("nan")), ("nan", 1.0), ("nan", 2.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    levels = {"low": 0.05, "median": 0.5, "most": 1.0}
    valid = df.where("k is not null and v is not null and not isnan(v)")
    expected = valid.groupBy("k").agg(F.count("v").alias("n"), *[F.percentile("v", p).alias(n) for n, p in levels.items()])
    assert not diff_rows(rows_of_spark(exact_quantiles(df, ["k"], "v", levels)), rows_of_spark(expected))
    assert exact_quantiles(df.limit(0), ["k"], "v", levels).count() == 0


def test_corrected_totals_match_sql(spark, sf001, duck001):
    got = corrections.correct_regional_totals(spark, sf001)
    assert_same(got, duck001, corrections.CORRECT_REGIONAL_TOTALS_SQL)
    assert got.where("n_outliers > 0").count() > 0
