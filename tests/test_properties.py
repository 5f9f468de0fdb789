"""Properties: quantile accuracy, idempotence, interpolation bounds, partition
independence, and plan shape."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import diff_rows, rows_of_spark
from heliogrid.functions.values import bounded
from heliogrid.operators.timeseries import regularize_hourly
from heliogrid.plans import feeds, hourly, profiling

T0 = dt.datetime(2026, 1, 1)


def _rank_ok(sorted_vals, q, p):
    """q is one of the values and some rank of it lies within 0.01 n (at least 1) of ceil(p n)."""
    n = len(sorted_vals)
    target = math.ceil(p * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == q]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol


def test_approx_regional_quantiles_within_rank_tolerance(spark, sf001):
    got = {r["region"]: r for r in profiling.approx_regional_quantiles(spark, sf001).collect()}
    values = {}
    readings = feeds.regional_readings(spark, sf001).where("region IS NOT NULL AND solar_production_mw IS NOT NULL")
    for r in readings.groupBy("region").agg(F.sort_array(F.collect_list("solar_production_mw")).alias("v")).collect():
        values[r["region"]] = r["v"]
    for region, row in got.items():
        vals = values.get(region, [])
        assert row["n"] == len(vals)
        for name, p in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            if vals:
                assert _rank_ok(vals, row[name], p), (region, name)
            else:
                assert row[name] is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-2000, 3000, allow_nan=False)), min_size=1, max_size=12))
def test_bounds_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    once = df.select(bounded("v", 1400.0).alias("v"))
    twice = once.select(bounded("v", 1400.0).alias("v"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.one_of(st.none(), st.floats(-100, 100, allow_nan=False))),
                min_size=1, max_size=10, unique_by=lambda x: x[0]))
def test_interpolation_keeps_known_values_and_stays_between_neighbours(spark, points):
    rows = [("k", T0 + dt.timedelta(hours=h), v) for h, v in points]
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    out = {r["t"]: r["v"] for r in regularize_hourly(df, ["k"], "t", ["v"]).collect()}
    hours = sorted(h for h, _ in points)
    assert len(out) == hours[-1] - hours[0] + 1
    known = sorted((h, v) for h, v in points if v is not None)
    for h, v in points:
        if v is not None:
            assert out[T0 + dt.timedelta(hours=h)] == v
    for t, v in out.items():
        h = int((t - T0).total_seconds() // 3600)
        before = [kv for kv in known if kv[0] <= h]
        after = [kv for kv in known if kv[0] >= h]
        if not before:
            assert v is None
        elif not after:
            assert v == before[-1][1]
        else:
            lo, hi = sorted([before[-1][1], after[0][1]])
            assert lo - 1e-9 <= v <= hi + 1e-9


def test_series_ignores_partitioning(spark, sf0001):
    readings = feeds.regional_readings(spark, sf0001)
    a = rows_of_spark(hourly.regional_series(readings))
    b = rows_of_spark(hourly.regional_series(readings.repartition(5, "file_id")))
    # Double sums depend on the order rows meet, so values agree to rounding.
    assert not diff_rows(a, b)


def test_flagship_plan_has_no_python_and_no_global_window(spark, sf0001):
    # The plan as a whole: the job itself stores the hourly means of each feed in between.
    points, sky, readings = (f(spark, sf0001) for f in (feeds.national_points, feeds.irradiance_points, feeds.regional_readings))
    plan = hourly.build_hourly(points, sky, readings).dataset._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("[region#" in line for line in windows)
