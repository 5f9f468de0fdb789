"""Choosing weather sites, the export of every day, and regional forecasts."""

from __future__ import annotations

import datetime as dt
import math

from compare import assert_same, diff_rows, rows_of_spark
from pyspark.sql import functions as F

from heliogrid.plans import daily_exports, export, regional_forecast, site_choice
from heliogrid.schemas import IRRADIANCE_POINTS, REGIONAL_READINGS
from heliogrid.sources.files import read_dataset_csv

UTC = dt.timezone.utc
NATIONAL = "timestamp timestamp, solar_production_mw double"


def at(hour):
    return dt.datetime(2025, 11, 1, tzinfo=UTC) + dt.timedelta(hours=hour)


def test_chosen_sites_match_sql(spark, sf001, duck001):
    assert_same(site_choice.select_weather_sites(spark, sf001), duck001, site_choice.SELECT_WEATHER_SITES_SQL)


def test_sites_are_chosen_for_what_they_add(spark):
    output = [10.0 + h % 7 + h % 3 for h in range(24)]
    national = spark.createDataFrame([(at(h), v) for h, v in enumerate(output)] + [(at(24), None)], NATIONAL)
    ghi = {
        # Together, 3 and 8 follow output exactly.
        3: [v + (6 if h % 2 else -6) for h, v in enumerate(output)],
        8: [v - (6 if h % 2 else -6) for h, v in enumerate(output)],
        4: [7.0] * 24,
        6: output[:11] + [None] * 13,
    }
    sites = [(s, at(h), v) for s, values in ghi.items() for h, v in enumerate(values)]
    found = site_choice.choose_sites(national, spark.createDataFrame(sites, "site_id long, timestamp timestamp, ghi double"))
    rows = found.orderBy("step").collect()
    # Site 6 has too few hours. A constant site is of no use alone, but may join others.
    assert [r["site_id"] for r in rows][1:] == [3 if rows[0]["site_id"] == 8 else 8, 4]
    assert math.isclose(rows[1]["correlation"], 1) and {r["n_hours"] for r in rows} == {24}
    none = site_choice.choose_sites(national.limit(0), spark.createDataFrame(sites, "site_id long, timestamp timestamp, ghi double"))
    assert none.count() == 0 and none.columns == found.columns


def test_daily_runs_match_sql(spark, sf001, duck001):
    assert_same(daily_exports.run_daily_exports(spark, sf001), duck001, daily_exports.RUN_DAILY_EXPORTS_SQL)


def test_daily_run_equals_the_export_of_its_period(spark, sf0001, tmp_path):
    runs = daily_exports.export_days(spark, sf0001, str(tmp_path))
    written = sorted(r["run_day"] for r in runs.where("status = 'written'").collect())
    assert len([p for p in tmp_path.iterdir() if p.is_dir()]) == len(written)
    day = written[len(written) // 2]
    before = day - dt.timedelta(days=1)
    folder = f"{tmp_path}/{export.dataset_folder_name(before, day)}"
    expected = export.export_period(spark, sf0001, before, day)
    again = read_dataset_csv(spark, folder)
    assert expected.count() > 0 and not diff_rows(rows_of_spark(again), rows_of_spark(expected))


def test_runs_without_a_feed_fail_alone(spark):
    national = spark.createDataFrame([(at(0), -1.0), (at(24 * 5), 5.0)], NATIONAL)
    irradiance = spark.createDataFrame([(1, 1, 0, at(1), 3000.0, None, 5.0)], IRRADIANCE_POINTS)
    readings = spark.createDataFrame([(1, 2, at(0), "Nord", 1.0, 2.0)], REGIONAL_READINGS)
    log, rows = daily_exports.plan_runs(national, irradiance, readings)
    found = {r["run_day"].day: tuple(r)[1:] for r in log.collect()}
    # The feeds share no hour, so the dataset of the first run is empty.
    assert found == {1: ("written", 1, 1, 0, 0, 1, 1), 6: ("failed", 1, 0, None, None, None, None)}
    assert rows.count() == 0
    log, _ = daily_exports.plan_runs(national, irradiance, readings.limit(0))
    assert {r["status"] for r in log.collect()} == {"failed"}


def test_regional_forecasts_follow_irradiance(spark, sf001):
    found = regional_forecast.forecast_regions_next_day(spark, sf001)
    assert found.where("predicted is null or predicted < 0 or n_train < 24").count() == 0
    assert found.groupBy("region", "timestamp").count().where("count > 1").count() == 0
    errors = found.where("n_train >= 150").groupBy("region").agg(
        F.count("actual").alias("n"), (F.avg(F.abs(F.col("actual") - F.col("predicted"))) / F.stddev("actual")).alias("share")
    )
    shares = [r["share"] for r in errors.where("n >= 12").collect()]
    assert len(shares) > 10 and sum(s < 0.5 for s in shares) >= 0.9 * len(shares)


def test_forecasts_learn_from_earlier_days_only(spark):
    irradiance = spark.createDataFrame([(at(h), 10.0 * (h % 24), 1.0, None if h == 50 else 1.0) for h in range(72)], "timestamp timestamp, ghi double, dni double, dhi double")

    def forecast(last_day):
        rows = [("a", at(h), 2.0 * 10 * (h % 24)) for h in range(48)] + [("a", at(48 + h), last_day) for h in range(5)]
        rows += [("new", at(h), 1.0) for h in range(30, 50)]
        found = regional_forecast.forecast_last_day(spark.createDataFrame(rows, "region string, timestamp timestamp, solar_production_mw double"), irradiance)
        return [tuple(r) for r in found.orderBy("timestamp").collect()]

    first, second = forecast(7.0), forecast(9e9)
    # One hour lacks a measure; the region that is new has too few hours.
    assert len(first) == 23 and {r[0] for r in first} == {"a"} and {r[2] for r in first} == {48}
    assert [r[4] for r in first] == [r[4] for r in second] and math.isclose(first[-1][4], 460.0)
    assert [r[3] for r in first].count(None) == 19
