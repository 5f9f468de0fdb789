"""The stored hourly dataset under late deliveries, made up here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import diff_rows, rows_of_spark

from heliogrid.plans import hourly
from heliogrid.session import job_dir
from heliogrid.sources.generation import extract_solar_generation
from heliogrid.sources.irradiance import extract_irradiance_points
from heliogrid.sources.regional import parse_regional_lines
from heliogrid.streaming import dataset
from heliogrid.streaming.sources import landing_schema

START = dt.datetime(2025, 1, 1)
HEADER = "Région;Date;Date - Heure;Consommation (MW);Solaire (MW)"


def deliver(spark, root: str, group: int, days: list[int], regions: dict[str, list[int]], parts: int = 1) -> None:
    """One delivery: national and irradiance values for ``days``, and readings
    every five hours for the days of each region. ``west`` never has consumption."""
    hours = [START + dt.timedelta(days=d, hours=h) for d in days for h in range(24)]
    points = [{"start_date": f"{t.isoformat()}+00:00", "value": 100.0 * group + t.hour} for t in hours]
    sky = [float(t.hour) for t in hours]
    hourly_arrays = {"time": [t.isoformat(timespec="minutes") for t in hours]}
    hourly_arrays |= {f"{k}_radiation_instant": sky for k in ("shortwave", "direct", "diffuse")}
    lines = [HEADER]
    for region, its_days in regions.items():
        for d in its_days:
            for h in range(1, 24, 5):
                t = START + dt.timedelta(days=d, hours=h)
                lines.append(f"{region};{t.date()};{t.isoformat()}+00:00;{'ND' if region == 'west' else d * 7 + h};{d * 10 + h}")
    same = {"file_id": group, "landed_at": START + dt.timedelta(days=60 + group)}
    tables = {
        "generation": [same | {"actual_generations_per_production_type": [{"production_type": "SOLAR", "values": points}]}] if days else [],
        "irradiance": [same | {"payload_id": group, "site_id": 1, "hourly": hourly_arrays}] if days else [],
        "regional": [same | {"line_id": 10_000 * group + i, "line_no": i + 1, "line": x} for i, x in enumerate(lines)],
        "manifest": [same | {"feed": f, "file_name": f} for f in ("generation", "irradiance", "regional")],
    }
    for folder, rows in tables.items():
        schema = landing_schema(folder)
        rows = [tuple(r.get(f.name) for f in schema if f.name != "landing_group") for r in rows]
        df = spark.createDataFrame(rows, type(schema)([f for f in schema if f.name != "landing_group"]))
        df.repartition(parts).write.parquet(f"{root}/landing/{folder}/landing_group={group}")


def built_at_once(spark, root: str):
    tables = {f: spark.read.schema(landing_schema(f)).parquet(f"{root}/landing/{f}") for f in ("generation", "irradiance", "regional")}
    points = extract_irradiance_points(tables["irradiance"], keep=("file_id",))
    return hourly.build_hourly(extract_solar_generation(tables["generation"]), points, parse_regional_lines(tables["regional"])).dataset


def files_by_day(root: str) -> dict[str, dict[str, set[str]]]:
    state = f"{root}/out/state"
    return {
        table: {day: set(os.listdir(f"{state}/{table}/{day}")) for day in os.listdir(f"{state}/{table}") if day.startswith("day=")}
        for table in os.listdir(state)
    }


@pytest.mark.parametrize("run", [dataset.refresh_dataset, dataset.stream_dataset])
def test_a_late_day_changes_only_the_days_it_reaches(spark, run):
    root = job_dir(spark, "incremental", fresh=True)
    everywhere = list(range(12))

    def refreshed():
        got = run(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint")
        problems = diff_rows(rows_of_spark(got), rows_of_spark(built_at_once(spark, root)))
        assert not problems, problems
        return files_by_day(root)

    deliver(spark, root, 1, everywhere, {"north": [0, 1, 2, 3, 5, 6, 7, 10, 11], "west": everywhere}, parts=3)
    before = refreshed()
    # The missing day lies between known hours of the days beside it.
    deliver(spark, root, 2, [], {"north": [4]})
    after = refreshed()
    for table in before:
        changed = {d for d in after[table] if after[table][d] != before[table].get(d)}
        assert changed and changed <= {f"day=2025-01-0{d}" for d in (4, 5, 6)}, (table, changed)
    # A series that grows at both ends, and a region without any earlier hour.
    deliver(spark, root, 3, [12, 13], {"north": [13], "west": [12], "south": [6, 7]})
    refreshed()


def test_a_batch_that_failed_half_way_is_repeated(spark, monkeypatch):
    root = job_dir(spark, "incremental-failure", fresh=True)
    deliver(spark, root, 1, [0, 1, 2, 3], {"north": [0, 3]})
    args = (spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint")
    dataset.refresh_dataset(*args)
    deliver(spark, root, 2, [2], {"north": [1]})
    join = hourly.join_on_hour
    monkeypatch.setattr(hourly, "join_on_hour", lambda *_: 1 / 0)
    with pytest.raises(Exception, match="division by zero"):
        dataset.refresh_dataset(*args)
    monkeypatch.setattr(hourly, "join_on_hour", join)
    assert not diff_rows(rows_of_spark(dataset.refresh_dataset(*args)), rows_of_spark(built_at_once(spark, root)))


def test_more_files_do_not_make_more_batches(spark):
    root = job_dir(spark, "incremental-files", fresh=True)
    deliver(spark, root, 1, [0, 1, 2, 3], {"north": [0, 1, 2, 3]}, parts=9)
    got = dataset.stream_dataset(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint")
    assert not diff_rows(rows_of_spark(got), rows_of_spark(built_at_once(spark, root)))
    assert [f for f in os.listdir(f"{root}/checkpoint/commits") if f.isdigit()] == ["0"]
