"""Past states of the hourly dataset against datasets built as of those days."""

from __future__ import annotations

import datetime as dt

from compare import diff_rows, rows_of_spark
from pyspark.sql import functions as F

from heliogrid.plans import history, versions
from heliogrid.schemas import IRRADIANCE_POINTS, REGIONAL_READINGS

UTC = dt.timezone.utc


def known_on(states, day):
    """The rows that were valid on ``day``."""
    valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return states.where(valid).drop("valid_from", "valid_to")


def test_states_equal_datasets_as_of_their_day(spark, sf0001):
    states = history.hourly_dataset_history(spark, sf0001)
    days = sorted(r[0] for r in states.select("valid_from").distinct().collect())
    assert len(days) > 3
    for day in (days[0] - dt.timedelta(days=1), days[1], days[len(days) // 2], days[-1]):
        end = dt.datetime.combine(day, dt.time(23, 59, 59, 999999), UTC)
        expected = versions.dataset_as_of(spark, sf0001, end)
        assert not diff_rows(rows_of_spark(known_on(states, day)), rows_of_spark(expected)), day


def test_a_state_lasts_until_a_value_changes(spark):
    def at(hour):
        return dt.datetime(2025, 11, 1, hour, tzinfo=UTC)

    def day(n):
        return dt.date(2025, 11, n)

    national = [(at(9), 10.0, day(2)), (at(10), 20.0, day(2)), (at(9), 10.0, day(4)), (at(11), None, day(2)), (at(11), 5.0, day(6))]
    irradiance = [(1, 1, 0, at(h), 1.0, 2.0, 3.0, day(2)) for h in (9, 10, 11)]
    # The reading of 10:00 lands last and replaces what was drawn between its neighbours.
    readings = [(1, 2, at(9), "Nord", 0.0, 1.0, day(3)), (1, 3, at(11), "Nord", 20.0, 1.0, day(3)), (2, 2, at(10), "Nord", 16.0, 1.0, day(5))]
    found = history.dataset_states(
        spark.createDataFrame(national, "timestamp timestamp, solar_production_mw double, day date"),
        spark.createDataFrame(irradiance, IRRADIANCE_POINTS.simpleString()[7:-1].replace(":", " ") + ", day date"),
        spark.createDataFrame(readings, REGIONAL_READINGS.simpleString()[7:-1].replace(":", " ") + ", day date"),
    )
    rows = found.select(F.hour("timestamp"), "valid_from", "valid_to", "solar_production_mw", "solar_production_mw_csv")
    assert {tuple(r) for r in rows.collect()} == {
        (9, day(3), None, 10.0, 0.0),
        (10, day(3), day(5), 20.0, 10.0),
        (10, day(5), None, 20.0, 16.0),
        (11, day(3), day(6), None, 20.0),
        (11, day(6), None, 5.0, 20.0),
    }


def test_a_late_reading_rebuilds_only_the_hours_around_it(spark):
    def at(hour):
        return dt.datetime(2025, 11, 1, hour, tzinfo=UTC)

    first, late = dt.date(2025, 11, 2), dt.date(2025, 11, 3)
    hours = [("Nord", at(h), first, None, None if h == 10 else 1.0) for h in range(0, 20, 2)] + [("Nord", at(9), late, None, 5.0)]
    states = spark.createDataFrame(hours, "region string, timestamp timestamp, day date, _until date, mw double")
    found = history.changed_stretches(states, ["mw"]).where(F.col("version") == F.lit(late))
    # 10:00 has no value, so what is drawn there depends on 12:00.
    assert sorted(r[0] for r in found.select(F.hour("timestamp")).collect()) == [8, 9, 10, 12]
