"""Hand-computed cases for the cleaning, parsing and time-series rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from heliogrid.functions.csvline import split_fields
from heliogrid.functions.time import hour_floor, parse_instant, try_parse_instant, try_parse_naive_utc, utc_date, utc_hour_of_day
from heliogrid.functions.values import bounded, nan_to_null, to_decimal
from heliogrid.operators.cleaning import dedup_auto, dedup_mean, find_duplicates
from heliogrid.operators.stats import quartile_box, tukey_box
from heliogrid.operators.timeseries import regularize_hourly, regularize_series
from heliogrid.plans.model import regression_metrics
from heliogrid.sources.regional import count_rejected_lines, parse_regional_lines, quarantine_regional_lines

T0 = dt.datetime(2026, 3, 1)


def ts(h, m=0):
    return T0 + dt.timedelta(hours=h, minutes=m)


def test_bounds_nan_and_null(spark):
    rows = [(-1.0,), (0.0,), (1400.0,), (1400.1,), (None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "ghi double")
    out = [r[0] for r in df.select(bounded(nan_to_null("ghi"), 1400.0)).collect()]
    assert out == [0.0, 0.0, 1400.0, None, None, None]


def test_decimal_parse_is_strict(spark):
    df = spark.createDataFrame([("12.5",), ("1,5",), ("-3",), ("1e3",), ("abc",), (None,)], "s string")
    assert [r[0] for r in df.select(to_decimal("s")).collect()] == [12.5, None, -3.0, 1000.0, None, None]


def test_times_without_offset_are_utc_in_any_session(spark):
    # Texts made up for the test; the second is an hour that New York skips.
    texts = ["2025-10-20T05:30", "2025-03-09 02:30:59", "2025-03-09T02:30:00.25", "2025-02-30T00:00", "2025-10-20T24:00", "2025-10-20", None]
    seconds = [1760938200.0, 1741487459.0, 1741487400.25, None, None, None, None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = df.select("i", F.unix_micros(try_parse_naive_utc("s")) / 1e6).orderBy("i").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[1] for r in out] == seconds


def test_split_fields_respects_quotes(spark):
    df = spark.createDataFrame([('x;"a;b";ND',), ("1;2;3;",), ("",), ('"Nord";1',), ('"a""b";c',)], "line string")
    out = [list(r[0]) for r in df.select(split_fields("line")).collect()]
    assert out == [["x", "a;b", "ND"], ["1", "2", "3", ""], [""], ["Nord", "1"], ['a"b', "c"]]


def test_offsets_give_two_utc_hours(spark):
    df = spark.createDataFrame([("2026-10-25T02:00:00+02:00",), ("2026-10-25T02:00:00+01:00",),
                                ("2026-10-25 03:30:00+01:00",)], "t string")
    out = [r[0] for r in df.select(hour_floor(parse_instant("t"))).collect()]
    assert out == [dt.datetime(2026, 10, 25, 0), dt.datetime(2026, 10, 25, 1), dt.datetime(2026, 10, 25, 2)]


def test_unparseable_time_fails(spark):
    df = spark.createDataFrame([("not a time",)], "t string")
    with pytest.raises(Exception, match="unparseable"):
        df.select(parse_instant("t")).collect()
    assert df.select(try_parse_instant("t")).first()[0] is None


def test_time_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2026-03-01T23:30:00+00:00",)], "t string").select(parse_instant("t").alias("t"))
        r = df.select(utc_date("t").alias("d"), utc_hour_of_day("t").alias("h"),
                      F.unix_seconds(hour_floor("t")).alias("f")).first()
        assert r["d"] == dt.date(2026, 3, 1) and r["h"] == 23
        assert r["f"] == int(dt.datetime(2026, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Made-up export file for the test: repeated header, short and long lines, a
# quoted field with a separator, missing tokens and a blank line.
EXPORT = [
    "Région;Date;Date - Heure;Consommation (MW);Solaire (MW)",
    "Nord;2026-03-01;2026-03-01T10:00:00+01:00;1000;10",
    "Nord;2026-03-01;2026-03-01T10:00:00+01:00;1000;30",
    "Nord;2026-03-01;2026-03-01T10:30:00+01:00;1200;50",
    "Région;Date;Date - Heure;Consommation (MW);Solaire (MW)",
    "Nord;2026-03-01;2026-03-01T13:00:00+01:00;1400;95",
    "Nord;2026-03-01;2026-03-01T14:00:00+01:00;1500;ND",
    "Sud;2026-03-01;2026-03-01T09:00:00+01:00;2000;N/A",
    "Sud;2026-03-01;2026-03-01T10:00:00+01:00;-;100",
    "Sud;2026-03-01;2026-03-01T11:00:00+01:00;9;9;extra",
    "Sud;2026-03-01;2026-03-01T11:00:00+01:00;2400",
    "",
    "Sud;2026-03-01;2026-03-01T12:00:00+01:00;2500;7;",
    '"Est;Ouest";2026-03-01;ND;1;2',
]


def export_lines(spark, lines=EXPORT, file_id=7):
    rows = [(i + 1, file_id, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_id long, line_no int, line string")


def test_parse_counts_and_quarantine(spark):
    lines = export_lines(spark)
    parsed = parse_regional_lines(lines).orderBy("line_no").collect()
    assert [r["line_no"] for r in parsed] == [2, 3, 4, 6, 7, 8, 9, 11, 14]
    by_line = {r["line_no"]: r for r in parsed}
    assert by_line[8]["solar_production_mw"] is None and by_line[8]["consumption_mw"] == 2000.0
    assert by_line[9]["consumption_mw"] is None
    assert by_line[11]["solar_production_mw"] is None and by_line[11]["consumption_mw"] == 2400.0
    assert by_line[14]["region"] == "Est;Ouest" and by_line[14]["timestamp"] is None
    assert by_line[2]["timestamp"] == dt.datetime(2026, 3, 1, 9)
    counts = count_rejected_lines(lines).first()
    # 13 lines after the header: blank, one surplus value and one trailing ';' are rejected;
    # the repeated header counts as a row.
    assert (counts["n_lines"], counts["n_rows"], counts["n_rejected"]) == (13, 10, 3)
    reasons = {r["line_no"]: r["reason"] for r in quarantine_regional_lines(lines).collect()}
    assert reasons == {5: "repeated_header", 10: "too_many_fields", 12: "blank", 13: "too_many_fields",
                       14: "no_time"}


def test_regularize_mean_of_means_and_interpolation(spark):
    lines = export_lines(spark, EXPORT[:12])
    series = regularize_series(parse_regional_lines(lines), ["region"], "timestamp",
                               ["solar_production_mw", "consumption_mw"])
    got = {(r["region"], r["timestamp"].hour): (r["solar_production_mw"], r["consumption_mw"])
           for r in series.collect()}
    expected = {
        ("Nord", 9): (35.0, 1100.0), ("Nord", 10): (55.0, 1200.0), ("Nord", 11): (75.0, 1300.0),
        ("Nord", 12): (95.0, 1400.0), ("Nord", 13): (95.0, 1500.0),
        ("Sud", 8): (None, 2000.0), ("Sud", 9): (100.0, 2200.0), ("Sud", 10): (100.0, 2400.0),
    }
    assert got == expected


def test_interpolation_edges(spark):
    rows = [("a", ts(h), v) for h, v in [(0, None), (1, 10.0), (2, None), (3, None), (4, 40.0), (5, None)]]
    rows += [("b", ts(0), 0.0), ("b", ts(4), 8.0)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    out = regularize_hourly(df, ["k"], "t", ["v"]).orderBy("k", "t").collect()
    assert [r["v"] for r in out if r["k"] == "a"] == [None, 10.0, 20.0, 30.0, 40.0, 40.0]
    assert [r["v"] for r in out if r["k"] == "b"] == [0.0, 2.0, 4.0, 6.0, 8.0]


def test_resample_leaves_gaps_null(spark):
    df = spark.createDataFrame([("a", ts(0), 1.0), ("a", ts(3), 4.0)], "k string, t timestamp, v double")
    out = regularize_hourly(df, ["k"], "t", ["v"], interpolate=False).orderBy("t").collect()
    assert [r["v"] for r in out] == [1.0, None, None, 4.0]


def test_missing_keys_and_first_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0), (None, 7.0)], "k string, v double")
    assert [tuple(r) for r in dedup_mean(df, ["k"], ["v"]).collect()] == [("a", 2.0)]
    ordered = spark.createDataFrame([(1, "a", 1.0), (2, "a", 3.0), (3, None, 5.0), (4, None, 7.0)],
                                    "o int, k string, v double")
    dups = sorted(r["o"] for r in find_duplicates(ordered, ["k"], ["o"]).collect())
    assert dups == [2, 4]
    auto = spark.createDataFrame([(1, "k", 1.0, None), (2, "k", None, "b"), (3, "k", 6.0, "c")],
                                 "o int, key string, x double, s string")
    r = dedup_auto(auto, ["key"], order_by="o").first()
    assert (r["x"], r["s"]) == (3.5, "b")


def test_box_statistics(spark):
    df = spark.createDataFrame([("x", float(v)) for v in [1, 2, 3, 4, 5, 100]], "variable string, value double")
    t = tukey_box(df, ["variable"]).first()
    assert (t["lower_hinge"], t["upper_hinge"], t["lower_whisker"], t["upper_whisker"], t["n_outliers"]) == (
        2.0, 5.0, 1.0, 5.0, 1)
    q = quartile_box(df, ["variable"]).first()
    assert (q["q1"], q["q3"]) == (2.25, 4.75)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "actual double, prediction double")
    r = regression_metrics(df).first()
    assert math.isclose(r["mae"], 0.666667, abs_tol=1e-6)
    assert math.isclose(r["rmse"], 1.154701, abs_tol=1e-6)
    assert math.isclose(r["r2"], -1.0, abs_tol=1e-9)


def test_empty_or_incomplete_feed_stops_the_build(spark):
    from heliogrid.plans.quality import FeedCheckError, require_feeds

    nat = spark.createDataFrame([(ts(1), 5.0)], "timestamp timestamp, solar_production_mw double")
    irr = spark.createDataFrame([(ts(1), 1.0, 2.0, 3.0)], "timestamp timestamp, ghi double, dni double, dhi double")
    reg = parse_regional_lines(export_lines(spark))
    require_feeds(nat, irr, reg)
    with pytest.raises(FeedCheckError, match="national feed has no rows"):
        require_feeds(nat.limit(0), irr, reg)
    with pytest.raises(FeedCheckError, match="irradiance feed lacks columns"):
        require_feeds(nat, irr.drop("dhi"), reg)


def test_a_time_is_parsed_once_per_text(spark):
    df = spark.createDataFrame([("2026-03-01T23:30:00+00:00",)], "t string")
    plan = df.select(parse_instant("t").alias("t"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1
