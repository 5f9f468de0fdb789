"""The hourly dataset built from small made-up raw files of each feed."""

from __future__ import annotations

import datetime as dt
import json

from heliogrid.plans.hourly import build_hourly
from heliogrid.sources.files import read_generation_json, read_irradiance_json, read_regional_csv, read_lines
from heliogrid.sources.generation import extract_solar_generation
from heliogrid.sources.irradiance import extract_irradiance_points
from test_rules import EXPORT

# Made-up national response: another production type, a negative value, two
# points in one hour, a value above the maximum, one equal to it.
GENERATION = {"actual_generations_per_production_type": [
    {"production_type": "WIND", "values": [{"start_date": "2026-03-01T10:00:00+01:00", "value": 7000}]},
    {"production_type": "SOLAR", "values": [
        {"start_date": "2026-03-01T09:00:00+01:00", "value": -5},
        {"start_date": "2026-03-01T10:00:00+01:00", "value": 120},
        {"start_date": "2026-03-01T10:15:00+01:00", "value": 140},
        {"start_date": "2026-03-01T11:00:00+01:00", "value": 25000},
        {"start_date": "2026-03-01T12:00:00+01:00", "value": 22000},
        {"start_date": "2026-03-01T15:00:00+01:00", "value": 80}]}]}

# Made-up weather response with two sites, a null and out-of-bounds means.
TIMES = ["2026-03-01T08:00", "2026-03-01T09:00", "2026-03-01T10:00", "2026-03-01T11:00", "2026-03-01T12:00"]
IRRADIANCE = [
    {"hourly": {"time": TIMES, "shortwave_radiation_instant": [100, 200, 300, 1500, 500],
                "direct_radiation_instant": [50, 100, None, 200, 250],
                "diffuse_radiation_instant": [-4, 20, 30, 40, 50]}},
    {"hourly": {"time": TIMES, "shortwave_radiation_instant": [120, 220, 320, 1400, 520],
                "direct_radiation_instant": [70, 120, 170, 220, 270],
                "diffuse_radiation_instant": [2, 40, 50, 60, 70]}},
]


def test_dataset_from_raw_files(spark, tmp_path):
    (tmp_path / "gen").mkdir()
    (tmp_path / "irr").mkdir()
    (tmp_path / "reg").mkdir()
    (tmp_path / "gen" / "g.json").write_text(json.dumps(GENERATION))
    (tmp_path / "irr" / "i.json").write_text(json.dumps(IRRADIANCE))
    (tmp_path / "reg" / "r.csv").write_text("\n".join(EXPORT[:12]) + "\n", encoding="utf-8")
    nat = extract_solar_generation(read_generation_json(spark, str(tmp_path / "gen")))
    irr = extract_irradiance_points(read_irradiance_json(spark, str(tmp_path / "irr")))
    reg = read_regional_csv(spark, str(tmp_path / "reg"))
    build = build_hourly(nat, irr, reg)
    rows = [tuple(r) for r in build.dataset.collect()]

    def h(hour):
        return dt.datetime(2026, 3, 1, hour)

    assert rows == [
        (h(8), 0.0, 110.0, 60.0, 0.0, 0.0, 2000.0),
        (h(9), 130.0, 210.0, 110.0, 30.0, 135.0, 3300.0),
        (h(10), None, 310.0, 170.0, 40.0, 155.0, 3600.0),
        (h(11), 22000.0, None, 210.0, 50.0, 75.0, 1300.0),
    ]
    counts = {(r["source"], r["column"], r["problem"]): r["n"] for r in build.counts.where("n > 0").collect()}
    assert counts["dataset", "solar_production_mw", "missing"] == counts["dataset", "ghi", "missing"] == 1
    assert counts["national", "solar_production_mw", "negative"] == counts["national", "solar_production_mw", "above_maximum"] == 1
    assert sum(n for (source, _, _), n in counts.items() if source == "dataset") == 2


def test_large_files_are_numbered_across_their_splits(spark, tmp_path):
    # Lines of many lengths, some empty, with either line break.
    files = {name: [("x" * (i * 7 % 90)) + str(i) if i % 11 else "" for i in range(n)] for name, n in (("a.txt", 5000), ("b.txt", 3))}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(x + ("\r\n" if i % 2 else "\n") for i, x in enumerate(lines)).encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    for name, lines in files.items():
        mine = sorted((r["line_no"], r["line"]) for r in rows if r["file_path"].endswith(name))
        assert mine == list(enumerate(lines, 1))
    assert len({r["line_id"] for r in rows}) == 5003


def test_dataset_csv_reader_is_tolerant(spark, tmp_path):
    from heliogrid.sources.files import read_dataset_csv

    folder = tmp_path / "ds"
    folder.mkdir()
    # Made-up dataset file: columns in another order, missing tokens, a line
    # with one field too many and a blank line.
    (folder / "part-0.csv").write_text("\n".join([
        "ghi,timestamp,dni,dhi,solar_production_mw,consumption_mw,solar_production_mw_csv",
        "1.5,2026-03-01 05:00:00+00:00,ND,0.0,12.0,,7.25",
        "2.0,2026-03-01 06:00:00+00:00,3.0,N/A,1e3,50000.0,8.0,extra",
        "",
        "NaN,2026-03-01 07:00:00+01:00,4.0,1.0,-,60000.0,9.0",
    ]) + "\n", encoding="utf-8")
    rows = [tuple(r) for r in read_dataset_csv(spark, str(folder)).orderBy("timestamp").collect()]
    assert rows == [
        (dt.datetime(2026, 3, 1, 5), 12.0, 1.5, None, 0.0, 7.25, None),
        (dt.datetime(2026, 3, 1, 6), None, None, 4.0, 1.0, 9.0, 60000.0),
    ]
