"""Comparing stored datasets, and period exports in either format."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import diff_rows, rows_of_spark
from conftest import data_root
from heliogrid.plans import export, versions
from heliogrid.schemas import HOURLY, LANDED_TABLES
from heliogrid.session import job_dir

START, END = dt.date(2025, 10, 21), dt.date(2025, 10, 31)


def hour(h, *values):
    return (dt.datetime(2025, 10, 20, h, tzinfo=dt.timezone.utc), *values)


def test_differences_between_two_datasets(spark):
    old = spark.createDataFrame([hour(1, 1.0, 2.0, 3.0, 4.0, 5.0, None), hour(2, *[1.0] * 6)], HOURLY)
    new = spark.createDataFrame([hour(1, 1.0 + 1e-9, 2.5, None, 4.0, 5.0, None), hour(3, None, *[1.0] * 5)], HOURLY)
    measures = HOURLY.names[1:]

    def found(a, b):
        return {(r.timestamp.hour, r.measure, r.change, r.old_value, r.new_value) for r in versions.compare_datasets(a, b).collect()}

    expected = {(1, measures[1], "changed", 2.0, 2.5), (1, measures[2], "changed", 3.0, None)}
    expected |= {(2, m, "removed", 1.0, None) for m in measures}
    expected |= {(3, m, "added", None, None if m == measures[0] else 1.0) for m in measures}
    assert found(old, new) == expected
    assert found(old, old) == set()
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert found(new, old) == {(h, m, swap[c], b, a) for h, m, c, a, b in expected}


def test_late_files_change_the_dataset(spark):
    folder = os.path.join(data_root(), "sf0.001")
    assert versions.hourly_dataset_diff(spark, folder).count() > 0
    never = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    assert versions.hourly_dataset_diff(spark, folder, never).count() == 0
    before_all = versions.hourly_dataset_diff(spark, folder, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    assert {r.change for r in before_all.select("change").distinct().collect()} == {"added"}


def test_both_formats_hold_the_same_rows(spark):
    folder = os.path.join(data_root(), "sf0.001")
    both = export.export_period_in_format(spark, folder)
    csv, json = (both.where(both.output_format == f).drop("output_format") for f in ("csv", "json"))
    assert csv.count() > 0
    assert not diff_rows(rows_of_spark(csv), rows_of_spark(json))
    assert not diff_rows(rows_of_spark(csv), rows_of_spark(export.export_period_dataset(spark, folder)))


def test_a_period_without_a_common_hour_gives_an_empty_dataset_with_counts(spark):
    # One value of each feed, each in another hour; made up for the test.
    folder = job_dir(spark, "no-common-hour", fresh=True)
    point = [{"production_type": "SOLAR", "values": [{"start_date": "2025-10-22T01:00:00+00:00", "value": -5.0}]}]
    sky = {"time": ["2025-10-22T02:00"], "shortwave_radiation_instant": [1500.0], "direct_radiation_instant": [1.0], "diffuse_radiation_instant": [1.0]}
    lines = ["Région;Date;Date - Heure;Consommation (MW);Solaire (MW)", "north;2025-10-22;2025-10-22T03:00+00:00;1;2"]
    rows = {
        "generation_payloads": [{"file_id": 1, "actual_generations_per_production_type": point}],
        "irradiance_payloads": [{"payload_id": 1, "file_id": 2, "site_id": 1, "hourly": sky}],
        "regional_export_lines": [{"line_id": i, "file_id": 3, "line_no": i + 1, "line": x} for i, x in enumerate(lines)],
    }
    for name, table in rows.items():
        schema = LANDED_TABLES[name]
        df = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in table], schema)
        df.write.parquet(f"{folder}/{name}.parquet")
    for output_format in ("csv", "json"):
        out = f"{folder}/out-{output_format}"
        assert export.export_period_as(spark, folder, START, END, output_format, out).collect() == []
        written = f"{out}/{export.dataset_folder_name(START, END)}.{output_format}"
        counts = {(r["source"], r["column"], r["problem"]): r["n"] for r in export.read_counts(spark, written).collect()}
        assert {k for k, n in counts.items() if n} == {("national", "solar_production_mw", "negative"), ("irradiance", "ghi", "above_maximum")}
        assert counts["dataset", "ghi", "missing"] == 0


def test_wrong_format_or_period_fails_before_reading(spark):
    with pytest.raises(ValueError, match="output_format"):
        export.export_period_as(spark, "/nowhere", START, END, "CSV")
    with pytest.raises(ValueError):
        export.export_period_as(spark, "/nowhere", END, START)


def test_both_formats_are_written_from_one_build(spark, monkeypatch):
    built, build = [], export.period_dataset
    monkeypatch.setattr(export, "period_dataset", lambda *args: built.append(args) or build(*args))
    rows = export.export_period_in_format(spark, os.path.join(data_root(), "sf0.001"))
    assert {r[0] for r in rows.select("output_format").distinct().collect()} == {"csv", "json"}
    assert len(built) == 1


def test_an_earlier_version_reads_stored_lines(spark):
    dataset = versions.dataset_as_of(spark, os.path.join(data_root(), "sf0.001"), versions.DEFAULT_AS_OF)
    assert not [f for f in dataset.inputFiles() if "regional_export_lines.parquet" in f]
