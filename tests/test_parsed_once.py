"""Landed lines are parsed once, however many reports read them."""

from __future__ import annotations

import pytest
from compare import diff_rows, rows_of_spark

from heliogrid.plans import feeds
from heliogrid.schemas import LANDED_TABLES
from heliogrid.session import job_dir
from heliogrid.sources import parsed
from heliogrid.sources.regional import parse_regional_lines

HEADER = "Région;Date;Date - Heure;Consommation (MW);Solaire (MW)"


def land(spark, folder: str, file_id: int, values: list[int]) -> None:
    # Readings made up for the test.
    lines = [HEADER, *[f"north;2025-01-01;2025-01-01T{i:02}:00+00:00;1;{v}" for i, v in enumerate(values)]]
    rows = [(100 * file_id + i, file_id, i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, file_id long, line_no int, line string")
    df.select(*LANDED_TABLES[parsed.TABLE].names).write.mode("append").parquet(f"{folder}/{parsed.TABLE}.parquet")


def test_only_new_files_are_parsed(spark, monkeypatch):
    folder, seen = job_dir(spark, "landed", fresh=True), []
    classify = parsed.classify_lines

    def counting(lines, **kwargs):
        if "broadcast_rows" not in kwargs:
            seen.append({r[0] for r in lines.select("file_id").distinct().collect()})
        return classify(lines, **kwargs)

    monkeypatch.setattr(parsed, "classify_lines", counting)

    def readings() -> None:
        expected = parse_regional_lines(spark.read.parquet(f"{folder}/{parsed.TABLE}.parquet"))
        assert not diff_rows(rows_of_spark(feeds.regional_readings(spark, folder)), rows_of_spark(expected))

    land(spark, folder, 1, [5, 6])
    land(spark, folder, 2, [7])
    readings()
    assert feeds.count_rejected_lines(spark, folder).count() == 2
    assert seen == [{1, 2}]
    land(spark, folder, 3, [8, 9])
    readings()
    readings()
    assert seen == [{1, 2}, {3}]
    # More lines of a known file: nothing stored can be trusted.
    land(spark, folder, 1, [10])
    readings()
    assert seen == [{1, 2}, {3}, {1, 2, 3}]


def test_text_that_is_no_time_fails_only_jobs_that_use_it(spark):
    folder = job_dir(spark, "landed", fresh=True)
    rows = [(1, 1, 1, HEADER), (2, 1, 2, "north;x;soon;1;2")]
    df = spark.createDataFrame(rows, "line_id long, file_id long, line_no int, line string")
    df.write.parquet(f"{folder}/{parsed.TABLE}.parquet")
    assert [r["n_rows"] for r in feeds.count_rejected_lines(spark, folder).collect()] == [1]
    with pytest.raises(Exception, match="unparseable regional time: soon"):
        feeds.regional_readings(spark, folder).collect()
