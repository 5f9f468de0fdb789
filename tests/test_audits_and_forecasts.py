"""Backfill plans, the overcount audit, and models against held-out hours."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from compare import assert_same
from heliogrid.plans import backfill, diagnostics, export, hourly, model
from heliogrid.schemas import LANDED_TABLES, REGIONAL_READINGS

DAY = dt.date(2025, 11, 1)


def days(n):
    return DAY + dt.timedelta(days=n)


def at(hour, minute=0):
    return dt.datetime(2025, 11, 1, hour, minute, tzinfo=dt.timezone.utc)


def test_days_with_missing_hours_form_runs(spark):
    series = spark.createDataFrame([("a", 1, days(0), days(4)), ("a", 2, days(0), days(0))], "feed string, site_id long, first_day date, last_day date")
    there = {0: 24, 1: 20, 3: 24, 4: 23}
    rows = [("a", 1, days(d)) for d, n in there.items() for _ in range(n)] + [("a", 2, days(0))] * 24 + [("a", 2, days(9))]
    found = backfill.missing_day_ranges(series, spark.createDataFrame(rows, "feed string, site_id long, day date"))
    assert {tuple(r) for r in found.collect()} == {("a", 1, days(1), days(2), 28), ("a", 1, days(4), days(4), 1)}


def test_backfill_plan_matches_sql(spark, sf001, duck001):
    assert_same(backfill.plan_backfill_requests(spark, sf001), duck001, backfill.PLAN_BACKFILL_REQUESTS_SQL)


def test_overcount_of_repeats_and_spellings(spark):
    def audit(*readings):
        rows = [(1, i, time, region, solar, None) for i, (region, time, solar) in enumerate(readings)]
        found = diagnostics.overcount_steps(spark.createDataFrame(rows, REGIONAL_READINGS)).orderBy("timestamp")
        return [tuple(r)[1:] for r in found.collect()]

    repeated = [("Nord", at(9), 10.0), ("Nord", at(9), 10.0), ("Nord", at(9, 30), 30.0)]
    assert audit(*repeated) == [(50.0, 40.0, 20.0, 20.0, 20.0)]
    assert audit(*repeated, *repeated) == [(100.0, 40.0, 20.0, 20.0, 20.0)]
    assert audit(("Nord", at(9), None), (None, at(9), 5.0), ("Nord", None, 5.0)) == [(0.0,) * 5]
    # The upper-case spelling ends a gap of the other one only where both are one region.
    assert audit(("Nord", at(9), 10.0), ("NORD ", at(9), 20.0), ("Nord", at(11), 30.0)) == [
        (30.0, 30.0, 30.0, 30.0, 15.0),
        (0.0, 0.0, 0.0, 20.0, 22.5),
        (30.0, 30.0, 30.0, 30.0, 30.0),
    ]


def test_models_are_ranked_by_held_out_error(spark, sf001):
    rows = model.compare_production_models(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5, 6] and len({r["model"] for r in rows}) == 6
    assert [r["rmse"] for r in rows] == sorted(r["rmse"] for r in rows)
    assert len({(r["n_train"], r["n_test"]) for r in rows}) == 1
    assert all(r["mae"] <= r["rmse"] and r["r2"] >= 0.5 for r in rows)


def test_forecasts_use_earlier_hours_only(spark, sf001):
    complete = hourly.complete_hourly_rows(spark, sf001)
    irradiance, national = hourly.irradiance_hourly(spark, sf001), hourly.national_hourly(spark, sf001)
    found = model.backtest(complete, irradiance, national, n_days=1)
    last = found.agg(F.max("forecast_day")).first()[0]
    later = F.col("timestamp") >= F.lit(last).cast("timestamp")
    changed = complete.withColumn(model.LABEL, F.when(later, 0.0).otherwise(F.col(model.LABEL)))
    again = model.backtest(changed, irradiance, national, n_days=1)
    assert found.count() == irradiance.where(later).dropna().count()
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in again.collect()}
    assert found.where("predicted is null").count() == 0


def test_written_dataset_is_found_again(spark, sf0001):
    written = export.write_dataset_csv(spark, sf0001)
    assert export.read_dataset_csv(spark, sf0001).exceptAll(written).count() == 0
    assert export.latest_dataset(spark, export.csv_root(spark, sf0001) + "-none") is None


def test_whole_dataset_is_read_after_period_exports_and_later_landings(spark, sf0001, tmp_path):
    for name in LANDED_TABLES:
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copyfile(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet" / "0.parquet")
    folder = str(tmp_path)
    whole = export.write_dataset_csv(spark, folder)
    first, last = export.data_period(whole)
    export.export_period(spark, folder, first + dt.timedelta(days=1), first + dt.timedelta(days=3))
    assert export.data_period(export.read_dataset_csv(spark, folder)) == (first, last)
    # Another file lands.
    lines = spark.read.parquet(f"{folder}/regional_export_lines.parquet")
    lines.limit(0).write.mode("append").parquet(f"{folder}/regional_export_lines.parquet")
    assert export.latest_dataset(spark, export.whole_csv_root(spark, folder)) is None
    assert export.read_dataset_csv(spark, folder).count() == whole.count()
    assert export.latest_dataset(spark, export.whole_csv_root(spark, folder)) is not None
