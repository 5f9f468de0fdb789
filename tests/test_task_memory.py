"""Plans whose tasks hold a bounded part of the input, however large it gets."""

from __future__ import annotations

import datetime as dt

import pytest

from heliogrid.operators.timeseries import regularize_hourly
from heliogrid.plans import diagnostics, export, hourly
from heliogrid.plans.period import irradiance_in_period
from heliogrid.schemas import IRRADIANCE_PAYLOADS
from heliogrid.sources.irradiance import extract_irradiance_points
from heliogrid.sources.regional import parse_regional_lines
from heliogrid.streaming.national import RUNNING_SCHEMA, upsert_by_key
from heliogrid.streaming.sources import announced_rows, landing_schema

AT = dt.datetime(2025, 10, 21, 9, tzinfo=dt.timezone.utc)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def before_first_shuffle(df) -> str:
    return plan(df).rpartition("Exchange ")[2]


@pytest.fixture
def no_small_tables(spark):
    """Spark broadcasts no table on its own, as when all are large."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_site_means_are_not_built_before_the_shuffle(spark):
    points = spark.createDataFrame([(1, AT, 1.0, 2.0, 3.0)], "site_id long, timestamp timestamp, ghi double, dni double, dhi double")
    assert "Aggregate" not in before_first_shuffle(hourly.site_irradiance_means(points))


def test_regional_means_are_not_built_before_the_shuffle(spark):
    readings = spark.createDataFrame([("r", AT, 1.0, 2.0)], "region string, timestamp timestamp, solar_production_mw double, consumption_mw double")
    assert "Aggregate" not in before_first_shuffle(hourly.regional_series(readings))
    seen = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(diagnostics, "materialize", lambda df: seen.append(df) or df)
        diagnostics.overcount_steps(readings)
    assert "Aggregate" not in before_first_shuffle(seen[0])


def test_irradiance_arrays_are_not_zipped(spark):
    assert "arrays_zip" not in plan(extract_irradiance_points(spark.createDataFrame([], IRRADIANCE_PAYLOADS)))


def test_lines_of_announced_files_are_not_sorted(spark, tmp_path, no_small_tables):
    lines = spark.createDataFrame([(1, 7, 1, "a;b", AT, 0), (2, 8, 1, "a;b", AT, 0)], landing_schema("regional"))
    lines.write.partitionBy("landing_group").parquet(f"{tmp_path}/regional")
    rows = announced_rows(spark, str(tmp_path), "regional", spark.createDataFrame([(7, 0)], "file_id long, landing_group int"))
    assert "SortMergeJoin" not in plan(rows)
    assert [r["file_id"] for r in rows.collect()] == [7]


def test_running_hours_are_not_merged_in_one_task(spark):
    class Table:
        def read(self, before):
            return spark.createDataFrame([(AT, 1.0, 1, 1)], RUNNING_SCHEMA)

        def commit(self, df, version):
            self.plan, self.rows = plan(df), df.collect()

    table = Table()
    upsert_by_key(table, spark.createDataFrame([(AT, 5.0, 2, 2)], RUNNING_SCHEMA), ["timestamp"], 1)
    assert "Coalesce" not in table.plan
    assert [r["v_sum"] for r in table.rows] == [5.0]


def test_a_series_is_sorted_once(spark):
    hours = spark.createDataFrame([("Nord", AT, 1.0)], "region string, timestamp timestamp, mw double")
    assert plan(regularize_hourly(hours, ["region"], "timestamp", ["mw"])).count("Sort [") == 1


def test_a_line_is_split_once(spark):
    lines = spark.createDataFrame([(1, 1, 1, "Date")], "line_id long, file_id long, line_no int, line string")
    # Once for the lines and once for the headers.
    assert plan(parse_regional_lines(lines)).count("regexp_extract_all") == 2


def test_an_irradiance_time_is_parsed_once(spark):
    points = extract_irradiance_points(spark.createDataFrame([], IRRADIANCE_PAYLOADS))
    in_period = irradiance_in_period(points, AT.date(), AT.date())
    assert plan(hourly.site_irradiance_means(in_period)).lower().count("rlike") == 1


def test_a_period_is_checked_and_built_from_one_reading_of_irradiance(spark, monkeypatch):
    class Checked(Exception):
        pass

    def check(national, irradiance, regional):
        raise Checked(plan(irradiance))

    points = extract_irradiance_points(spark.createDataFrame([], IRRADIANCE_PAYLOADS))
    monkeypatch.setattr(export.feeds, "irradiance_points", lambda *_: points)
    monkeypatch.setattr(export.feeds, "national_points", lambda *_: points)
    monkeypatch.setattr(export.feeds, "regional_readings", lambda *_: points)
    monkeypatch.setattr(export, "feed_checks", check)
    with pytest.raises(Checked) as checked:
        export.period_dataset(spark, "", AT.date(), AT.date())
    assert "Generate" not in str(checked.value)
