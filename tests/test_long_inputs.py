"""Cases with hand-computed answers: very long gaps and fields, files sent again,
repeated readings, feeders that stop and sites that read high."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heliogrid.functions.csvline import split_fields
from heliogrid.operators.timeseries import regularize_series
from heliogrid.plans import quality
from heliogrid.plans.export import FILES_PER_DAY, store_readings, stored_table

UTC = dt.timezone.utc


def test_a_gap_of_eleven_years_is_interpolated(spark):
    rows = [("a", dt.datetime(2010, 1, 1, tzinfo=UTC), 0.0), ("a", dt.datetime(2021, 1, 1, tzinfo=UTC), 96_432.0)]
    series = regularize_series(spark.createDataFrame(rows, "region string, ts timestamp, mw double"), ["region"], "ts", ["mw"])
    hour = (F.unix_micros("ts") - F.unix_micros(F.lit(rows[0][1]))) / 3_600_000_000
    got = series.agg(F.count("*"), F.count_distinct("ts"), F.max(F.abs(F.col("mw") - hour))).first()
    assert got[0] == got[1] == 96_433
    assert got[2] < 1e-6


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ('"' + "x" * 20_000 + '";b', ["x" * 20_000, "b"]),
        ('a;"' + "x" * 20_000, ["a", "x" * 20_000]),
        ('"' + '""' * 10_000 + '";b', ['"' * 10_000, "b"]),
        ('"a;b";c', ["a;b", "c"]),
    ],
)
def test_long_quoted_fields(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(split_fields("line")).first()[0] == fields


def readings(spark, rows):
    at = [(f, n, dt.datetime(2025, 10, day, 12, tzinfo=UTC), "r", value, None) for f, n, day, value in rows]
    schema = "file_id long, line_no int, timestamp timestamp, region string, solar_production_mw double, consumption_mw double"
    return spark.createDataFrame(at, schema)


def test_a_file_sent_again_with_fewer_days_leaves_only_its_new_rows(spark, tmp_path):
    table = str(tmp_path / "stored")
    store_readings(readings(spark, [(1, 2, 20, 1.0), (1, 3, 21, 2.0), (1, 4, 22, 3.0), (2, 2, 21, 4.0)]), table)
    store_readings(readings(spark, [(1, 2, 20, 5.0)]), table)
    got = {(r.file_id, r.day.day, r.solar_production_mw) for r in stored_table(spark, table).collect()}
    assert got == {(1, 20, 5.0), (2, 21, 4.0)}
    # Sent once more, without any valid reading.
    files = spark.createDataFrame([(1,)], "file_id long")
    store_readings(readings(spark, []), table, files)
    assert [r.file_id for r in stored_table(spark, table).collect()] == [2]


def test_a_stored_day_has_few_files(spark, tmp_path):
    rows = readings(spark, [(f, n, 20, 1.0) for f in range(40) for n in range(20)]).repartition(16)
    store_readings(rows, str(tmp_path / "stored"))
    assert 0 < len(list((tmp_path / "stored").glob("day=*/*.parquet"))) <= FILES_PER_DAY


HEADER = "Région;Date;Date - Heure;Solaire (MW);Consommation (MW);Nature;Eolien (MW)"


@pytest.fixture
def landed(spark, tmp_path):
    """Two made-up regions; one stops sending after the first day."""
    lines = [
        HEADER,
        "A;d;2025-10-20T10:00+00:00;10;100;ND;1",
        "A;d;2025-10-20T10:00+00:00;30;ND;real;2",
        "A;d;2025-10-20T10:30+00:00;5;50;real;ND",
        "B;d;2025-10-22T10:00+00:00;7;70;final;3",
        "B;d;2025-10-22T10:00+00:00;ND;ND;final;3",
    ]
    rows = [(i, 1, i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, file_id long, line_no int, line string").write.parquet(
        str(tmp_path / "regional_export_lines.parquet")
    )
    return str(tmp_path)


def test_repeated_readings_become_one_record(spark, landed):
    got = {(r.region, r.timestamp.minute): tuple(r)[2:] for r in quality.merge_repeated_readings(spark, landed).collect()}
    assert got == {("A", 0): (20.0, 100.0, 1.5, "real"), ("A", 30): (5.0, 50.0, None, "real"), ("B", 0): (7.0, 70.0, 3.0, "final")}


def test_feeders_that_stop_end_in_zeros(spark, landed):
    got = {(r.region, r.day.day): (r.n_minutes, r.n_lines) for r in quality.regional_feeder_coverage(spark, landed).collect()}
    assert got == {("A", 20): (2, 3), ("A", 21): (0, 0), ("A", 22): (0, 0), ("B", 22): (1, 1)}


def test_site_differences_from_the_average(spark, tmp_path):
    # Sites 1 and 2 differ by 20 and 40 from each other; site 3 has no values.
    def site(i, values):
        return (i, 1, i, 0.0, 0.0, "2025-10-20", "2025-10-20", (["2025-10-20T10:00", "2025-10-20T11:00"], values, values, values))

    rows = [site(1, [100.0, 200.0]), site(2, [120.0, 240.0]), site(3, [None, None])]
    schema = (
        "payload_id long, file_id long, site_id long, latitude double, longitude double, start_date string, end_date string, "
        "hourly struct<time: array<string>, shortwave_radiation_instant: array<double>, "
        "direct_radiation_instant: array<double>, diffuse_radiation_instant: array<double>>"
    )
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "irradiance_payloads.parquet"))
    got = {r.site_id: (r.n_hours, r.mean_diff, r.sd_diff) for r in quality.site_bias_report(spark, str(tmp_path)).collect()}
    assert got[1] == (2, -15.0, pytest.approx(50**0.5))
    assert got[2] == (2, 15.0, pytest.approx(50**0.5))
    assert got[3] == (0, None, None)
